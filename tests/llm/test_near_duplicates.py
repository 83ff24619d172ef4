"""Test that the similarity join finds the same clusters as an all-pairs comparison."""

import random
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest

from effortbook.llm import chosen_paths
from effortbook.llm import near_duplicates as module
from effortbook.llm.arrays import mix64
from effortbook.llm.chosen_paths import compute_minhash_signatures, required_tree_count
from effortbook.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    near_duplicate_groups,
)
from effortbook.llm.queries import near_duplicates
from effortbook.llm.set_overlaps import cluster_similar_sets
from effortbook.workspace import write_through
from tests.llm.corpus import (
    documents,
    replace_random_words,
    lowercase_ascii,
    make_edge_case_rows,
    generate_prose,
    read_sample_rows,
    words,
    write_documents,
)
from tests.support import assert_same_rows, get_physical_plan, collect_rows


def find_cluster_representatives(sets):
    representatives = list(range(len(sets)))
    for a, b in combinations(range(len(sets)), 2):
        min_size, max_size = sorted([len(sets[a]), len(sets[b])])
        if (
            representatives[a] != representatives[b]
            and 0 < 3 * max_size <= 4 * min_size
            and 7 * len(sets[a] & sets[b]) >= 3 * (min_size + max_size)
        ):
            low, high = sorted([representatives[a], representatives[b]])
            representatives = [low if rep == high else rep for rep in representatives]
    return representatives


def compute_expected_clusters(rows):
    rows = sorted(rows, key=lambda row: row[0])
    tokenized = [words(lowercase_ascii(row[1])) for row in rows]
    sets = [
        {" ".join(tokens[i : i + 5]) for i in range(max(len(tokens) - 4, bool(tokens)))}
        for tokens in tokenized
    ]
    ids = [row[0] for row in rows]
    return [
        (ids[n], len(sets[n]), ids[rep], ids[n] == ids[rep])
        for n, rep in enumerate(find_cluster_representatives(sets))
    ]


def test_large_batch_clustering_matches_brute_force():
    rng = random.Random(0)
    bases = [rng.sample(range(3_000), 30) for _ in range(150)]
    sets = [
        set(rng.sample(rng.choice(bases), rng.randrange(21, 28))) for _ in range(700)
    ]
    assert list(
        cluster_similar_sets(
            [np.array(sorted(elements)) for elements in sets], Fraction(3, 4)
        )
    ) == find_cluster_representatives(sets)


def test_minhash_agreement_estimates_jaccard_similarity():
    elements = np.concatenate(
        [n // 2 * 100 + n % 2 * 10 + np.arange(70) for n in range(800)]
    )
    signatures = np.frombuffer(
        b"".join(compute_minhash_signatures(mix64(elements), 70 * np.arange(801))),
        np.uint16,
    ).reshape(400, 2, -1)
    agreement = (signatures[:, 0] == signatures[:, 1]).mean(axis=1)
    assert agreement.mean() == pytest.approx(0.75, abs=0.01)
    assert agreement.std() == pytest.approx((0.75 * 0.25 / 128) ** 0.5, rel=0.15)
    assert (
        required_tree_count(1.0, 0.999)
        == 1
        < required_tree_count(0.75, 0.9)
        < required_tree_count(0.75, 0.999)
    )


def test_clusters_sample_documents_and_pairs_at_threshold(spark, sample_data, tmp_path):
    rows = read_sample_rows(sample_data) + make_edge_case_rows()[:10]
    for n in range(100):
        tokens = [f"w{n}x{i}" for i in range(44)]
        rows += [
            (2_000 + n, " ".join(tokens)),
            (3_000 + n, " ".join(tokens[:34])),
            (4_000 + n, " ".join(tokens[11:])),
        ]
    rows += [
        (5_000 + n, " ".join(f"c{i}" for i in range(5 * n, 5 * n + 50)))
        for n in range(30)
    ]
    rows += [
        (6_000, "ONE\n"),
        (6_001, "É"),
        (6_002, "é"),
        (6_003, "a a a a"),
        (6_004, "a a a a a"),
        (6_005, None),
    ]
    actual = collect_rows(near_duplicates(spark, write_documents(tmp_path, rows)))
    assert_same_rows(actual, compute_expected_clusters(rows))
    assert {
        (3_000, 30, 2_000, False),
        (4_000, 29, 4_000, True),
        (5_029, 46, 5_000, False),
    } <= set(actual)


def test_batch_size_is_bounded_for_large_duplicate_clusters(spark, monkeypatch):
    base_text = generate_prose(1, 150)
    max_batch_sizes = []
    original_confirmed_links = module._confirmed_links
    rows = [(n, replace_random_words(base_text, n, 1 + n % 2)) for n in range(300)] + [
        (1_000 + n, base_text) for n in range(200)
    ]
    rows += [
        (2_000 + n, replace_random_words(base_text, f"far{n}", 4 + n % 4))
        for n in range(120)
    ]
    rows += [
        (3_000 + n, replace_random_words(text, f"next{n}", 1))
        for n, (_, text) in enumerate(rows[-40:])
    ]

    def spy_confirmed_links(batches_df, similarity):
        max_batch_sizes.append(
            batches_df.groupBy("batch").count().agg({"count": "max"}).first()[0]
        )
        return original_confirmed_links(batches_df, similarity)

    monkeypatch.setattr(module, "_confirmed_links", spy_confirmed_links)
    clusters_df = near_duplicate_groups(
        documents(spark, rows), SimilarityConfig(node_size=64)
    )
    assert_same_rows(collect_rows(clusters_df), compute_expected_clusters(rows))
    assert len(max_batch_sizes) > 2, "the crowd did not have to branch again"
    assert max(max_batch_sizes) < 3 * 64


def test_finds_isolated_pairs_at_threshold_among_templated_documents(spark):
    # Synthetic templates of 60 shingles. Two documents per template add 10 unique shingles (Jaccard 0.75); the rest add 11 (0.74).
    rows, expected = [], []
    for template_id in range(40):
        for n in range(150):
            doc_id, unique_count = 1_000 * template_id + n, 10 if n >= 148 else 11
            tokens = [f"t{template_id}x{i}" for i in range(64)] + [
                f"o{doc_id}x{i}" for i in range(unique_count)
            ]
            rows.append((doc_id, " ".join(tokens)))
            expected.append((doc_id, 60 + unique_count, doc_id - (n == 149), n != 149))
    actual = collect_rows(
        near_duplicate_groups(documents(spark, rows), SimilarityConfig(node_size=4))
    )
    assert not set(expected) - set(actual)
    assert len(actual) == len(expected)


def test_templated_documents_without_rare_shingles_are_compared_in_blocks(spark):
    # Synthetic texts: a template, four of twelve boilerplate passages, and a variable-length suffix.
    rng = random.Random(0)
    passages = [generate_prose(f"stock{n}", 12) for n in range(12)]
    rows = [
        (
            n,
            " ".join(
                [
                    generate_prose(1, 100),
                    *rng.sample(passages, 4),
                    generate_prose(f"end{n}", n % 9),
                ]
            ),
        )
        for n in range(400)
    ]
    clusters_df = near_duplicate_groups(
        documents(spark, rows), SimilarityConfig(node_size=8)
    )
    assert_same_rows(collect_rows(clusters_df), compute_expected_clusters(rows))


def test_keeps_one_row_per_cluster(spark):
    docs_df = documents(
        spark,
        [
            *make_edge_case_rows(),
            (7, replace_random_words(generate_prose("c"), 0, 1)),
            (None, generate_prose("e")),
            (9_999, generate_prose("b")),
        ],
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    expected = [*range(9_000, 9_008), 9_050, 9_051, 9_051, 9_052, 7, None]
    assert_same_rows(
        collect_rows(deduplicated_df, "doc_id", "key"),
        [(doc_id, "extra") for doc_id in expected],
    )


def test_empty_input(spark):
    assert near_duplicate_groups(documents(spark, [])).isEmpty()


def test_corpus_paths_and_shingles_are_not_broadcast(spark, monkeypatch):
    plans = []

    def spy_write_through(df):
        plans.append(get_physical_plan(df))
        return write_through(df)

    monkeypatch.setattr(chosen_paths, "write_through", spy_write_through)
    sets_df = spark.range(9).selectExpr(
        "id AS set_id", "1L AS load", "8L AS size", "sequence(id, id + 7) AS elements"
    )
    chosen_paths._build_prefix_nodes(write_through(sets_df), Fraction(3, 4))
    deduplicated_df = drop_near_duplicates(
        documents(spark, [(n, generate_prose(n % 5)) for n in range(10)])
    )
    assert sorted(collect_rows(deduplicated_df, "doc_id")) == [(n,) for n in range(5)]
    assert [("Generate" in plan, "Broadcast" in plan) for plan in plans[:2]] == [
        (True, False)
    ] * 2
