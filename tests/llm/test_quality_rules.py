"""Test that quality metrics match a pure Python reference and the covariance fit is robust to outliers."""

import random
from collections import Counter

import numpy as np

from effortbook.llm.quality_rules import drop_low_quality, evaluate_quality
from effortbook.llm.queries import quality_verdicts
from effortbook.llm.robust_fit import fit_robust_covariance
from effortbook.workspace import write_through
from tests.llm.corpus import (
    documents,
    generate_low_quality_text,
    make_edge_case_rows,
    generate_prose,
    read_sample_rows,
    words,
    write_documents,
)
from tests.support import assert_same_rows, read_rows, collect_rows


def compute_expected_quality_metrics(doc_id, text, *_):
    tokens = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    ngrams = [tuple(tokens[i : i + 8]) for i in range(len(tokens) - 7)]
    ngram_counts = Counter(ngrams)
    repeated_word_count = len(
        {
            i + offset
            for i, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for offset in range(8)
        }
    )
    symbol_count = sum(character in "#*$%&|<>" for character in text or "")
    failed = len(tokens) < 20 or 100 * repeated_word_count > 30 * len(tokens)
    return (
        doc_id,
        len(tokens),
        sum(map(len, tokens)),
        symbol_count,
        len(lines) - len(set(lines)),
        repeated_word_count,
        failed,
    )


def test_quality_metrics_and_verdicts(spark, sample_data, tmp_path):
    rng = random.Random(0)
    fragments = ["a ", "b ", "a ", "b\n", "\n", " \r\n", "<😀>\t"]
    rows = (
        read_sample_rows(sample_data)
        + make_edge_case_rows()
        + [(2_000 + n, "x " * n) for n in range(12)]
    )
    rows += [(3_000 + n, "".join(rng.choices(fragments, k=n))) for n in range(150)]
    actual = collect_rows(quality_verdicts(spark, write_documents(tmp_path, rows)))
    assert_same_rows(
        [row[:7] for row in actual],
        [compute_expected_quality_metrics(*row) for row in rows],
    )
    assert not any(failed and is_kept for *_, failed, is_kept, _ in actual)

    kept_by_id = {row[0]: row[7] for row in actual if not row[6]}
    labels = [
        row for row in read_rows(sample_data, "labels") if row["doc_id"] in kept_by_id
    ]
    assert (
        np.mean([kept_by_id[row["doc_id"]] for row in labels if row["quality"]]) >= 0.99
    )
    assert (
        np.mean([kept_by_id[row["doc_id"]] for row in labels if not row["quality"]])
        <= 0.05
    )


def test_fit_is_robust_to_25_percent_outliers(spark):
    rng = np.random.default_rng(0)
    covariance = np.array([[1, 0.8, 0], [0.8, 1, 0.3], [0, 0.3, 2]])
    inliers = rng.multivariate_normal([1, 2, 3], covariance, 6_000).tolist()
    groups = {
        "clean": inliers,
        "dirty": inliers + rng.normal([5, -2, 3], 0.3, (2_000, 3)).tolist(),
        "few": inliers[:9],
    }
    points_df = spark.createDataFrame(
        [(name, x) for name in groups for x in groups[name]], ["scope", "x"]
    )
    fits = {
        name: fit
        for name, *fit in collect_rows(
            fit_robust_covariance(points_df.coalesce(2).cache(), [0.01] * 3, 0.7, 10)
        )
    }
    assert fits.keys() == {"clean", "dirty"}
    assert np.allclose([fit[0] for fit in fits.values()], [1, 2, 3], atol=0.1)
    fitted_covariances = {
        name: np.linalg.inv(np.reshape(fit[1], (3, 3))) for name, fit in fits.items()
    }
    assert np.allclose(fitted_covariances["clean"], covariance, atol=0.25)
    assert np.allclose(
        fitted_covariances["dirty"] / fitted_covariances["dirty"][0, 0],
        covariance,
        atol=0.25,
    )


def test_fit_is_independent_of_other_groups_and_partitioning(spark):
    rng = np.random.default_rng(1)
    unscaled_rows = [("plain", x) for x in rng.normal(size=(3_000, 2)).tolist()]
    scaled_rows = [
        ("stretched", x) for x in (rng.normal(size=(3_000, 2)) * [1, 30]).tolist()
    ]

    def fit_parameters(rows, num_partitions):
        points_df = write_through(
            spark.createDataFrame(rows, ["scope", "x"]).repartition(num_partitions)
        )
        [(centre, inverse_covariance)] = collect_rows(
            fit_robust_covariance(points_df, [0.01] * 2, 0.6, 10)
            .where("scope = 'plain'")
            .drop("scope")
        )
        return centre + inverse_covariance

    assert np.allclose(
        fit_parameters(unscaled_rows, 1),
        fit_parameters(unscaled_rows + scaled_rows, 5),
        rtol=0,
        atol=1e-9,
    )


def test_outlier_baseline_is_per_source_and_ignores_duplicates(spark):
    def generate_shop_text(seed):
        return " ".join(word + "$" for word in generate_prose(seed, 100 + seed).split())

    good_rows = [(n, generate_prose(n, 100 + n)) for n in range(120)] + [
        (200 + n, generate_shop_text(n), "en", "shop") for n in range(60)
    ]
    good_rows += [(300, generate_prose(300), "en", "tiny"), *make_edge_case_rows()[7:]]
    bad_rows = [(400 + n, generate_low_quality_text(n)) for n in range(12)] + [
        (500 + n, generate_shop_text(0)) for n in range(300)
    ]
    bad_rows += [
        (900, generate_low_quality_text(0), "xx", "tiny"),
        (901, generate_prose(901), "en", "shop"),
        *make_edge_case_rows()[:7],
    ]
    docs_df = documents(spark, good_rows + bad_rows)
    filtered_df = drop_low_quality(docs_df)
    assert filtered_df.columns == docs_df.columns
    assert_same_rows(
        collect_rows(filtered_df, "doc_id", "kept"),
        [(row[0], "extra") for row in good_rows],
    )


def test_small_corpus_falls_back_to_fixed_rules(spark):
    evaluated_df = evaluate_quality(
        documents(spark, [(1, generate_low_quality_text(0)), (2, "Too short")])
    )
    assert sorted(collect_rows(evaluated_df, "doc_id", "distance", "kept")) == [
        (1, None, True),
        (2, None, False),
    ]


def test_empty_input(spark):
    assert evaluate_quality(documents(spark, [])).isEmpty()
