"""Tests that sources are sampled to their target sizes and blocks are distributed across shards as in a random shuffle."""

import math
from collections import Counter

import numpy as np
import pytest

from effortbook.llm.mixing import MixConfig, mix_documents, mix_report, plan_mix
from effortbook.llm.queries import source_mix
from effortbook.llm.shard_quotas import assign_blocks_to_shards, hypergeometric
from tests.llm.corpus import (
    documents,
    make_edge_case_rows,
    generate_prose,
    read_sample_rows,
    words,
    write_documents,
)
from tests.support import assert_same_rows, get_physical_plan, collect_rows


def compute_target_sizes(source_sizes):
    weights = {
        source: 1 + n % 3
        for n, source in enumerate(
            sorted(source_sizes, key=lambda name: (name is None, name))
        )
    }
    capped = {}
    while True:
        words_per_weight = (sum(source_sizes.values()) - sum(capped.values())) / sum(
            weights[source] for source in source_sizes if source not in capped
        )
        next_capped = {
            source: 3 * source_sizes[source]
            for source in source_sizes
            if words_per_weight * weights[source] > 3 * source_sizes[source]
        }
        if next_capped == capped:
            return {
                source: capped.get(source, words_per_weight * weights[source])
                for source in source_sizes
            }
        capped = next_capped


def test_samples_follow_hypergeometric_distribution(spark):
    samples_df = spark.range(20_000).selectExpr(
        f"{hypergeometric('20L', '14L', '9L', 'id')} AS x"
    )
    observed_counts = dict(collect_rows(samples_df.groupBy("x").count()))
    expected = {
        x: math.comb(14, x) * math.comb(6, 9 - x) / math.comb(20, 9)
        for x in range(3, 10)
    }
    assert {x: count / 20_000 for x, count in observed_counts.items()} == pytest.approx(
        expected, abs=0.01
    )


def test_assigns_each_block_once_to_balanced_shards(spark):
    quotas = {0: 9_000, 1: 0, 2: 1, 3: 3_006}
    assignments = collect_rows(
        assign_blocks_to_shards(
            spark.createDataFrame(quotas.items(), "source_no int, blocks long"), 150, 0
        )
    )
    assert sorted(row[:2] for row in assignments) == [
        (source, block) for source in quotas for block in range(quotas[source])
    ]
    assert (
        sorted(Counter(row[2] for row in assignments).values()) == [80] * 143 + [81] * 7
    )
    first_source_counts = list(
        Counter(shard for source, _, shard in assignments if source == 0).values()
    )
    assert np.std(first_source_counts) == pytest.approx(
        (80 * 0.75 * 0.25) ** 0.5, rel=0.2
    )
    assert (
        abs(
            np.corrcoef([row[1:] for row in assignments if row[0] == 0], rowvar=False)[
                0, 1
            ]
        )
        < 0.1
    )


def test_shards_stay_balanced_with_many_sources(spark, cluster_like):
    quotas = {source: source % 4 for source in range(1_500)} | {700: 2_000}
    assignments = collect_rows(
        assign_blocks_to_shards(
            spark.createDataFrame(quotas.items(), "source_no int, blocks long"), 37, 0
        )
    )
    assert sorted(row[:2] for row in assignments) == [
        (source, block) for source in quotas for block in range(quotas[source])
    ]
    shard_sizes = Counter(row[2] for row in assignments)
    assert (
        sorted(shard_sizes) == list(range(37))
        and max(shard_sizes.values()) - min(shard_sizes.values()) == 1
    )
    assert {shard for source, _, shard in assignments if source == 700} == set(
        shard_sizes
    )


def test_sampled_word_counts_match_source_targets(spark, sample_data, tmp_path):
    rows = read_sample_rows(sample_data) + [
        (2_000, None, "en", "blank"),
        (2_001, generate_prose(1), "en", None),
    ]
    rows += [
        (
            3_000 + n,
            generate_prose(n, 100 + 20 * n),
            "en",
            ["Z", "é", "\uff21", "😀"][n % 4],
        )
        for n in range(40)
    ]
    source_sizes = Counter()
    sampled_sizes = Counter()
    max_doc_sizes = Counter()
    for _, text, _, source in rows:
        source_sizes[source] += len(words(text))
        max_doc_sizes[source] = max(max_doc_sizes[source], len(words(text)))
    targets = compute_target_sizes(source_sizes)
    result = sorted(collect_rows(source_mix(spark, write_documents(tmp_path, rows))))
    expected = [
        (doc_id, len(words(text)), source_sizes[source], targets[source])
        for doc_id, text, _, source in rows
    ]
    assert_same_rows(
        [row[:4] for row in result], [(*row[:3], float(row[3])) for row in expected]
    )
    for (_, doc_size, source_size, target, sampled_words), row in zip(result, rows):
        sampled_sizes[row[3]] += sampled_words
        epochs = target / max(source_size, 1)
        assert sampled_words in (
            doc_size * math.floor(epochs),
            doc_size * math.ceil(epochs),
        )
    assert all(
        abs(sampled_sizes[source] - targets[source]) <= max_doc_sizes[source] / 2
        for source in source_sizes
    )
    assert sampled_sizes[None] == 3 * source_sizes[None]
    assert (
        sorted(collect_rows(source_mix(spark, write_documents(tmp_path, rows[::-1]))))
        == result
    )


def test_shard_contents_match_mix_report(spark):
    rows = [
        (n, generate_prose(n, 40), "en", "abc"[n % 3]) for n in range(300)
    ] + make_edge_case_rows()
    docs_df = documents(spark, rows)
    mix_plan = plan_mix(
        docs_df,
        MixConfig(
            {"a": 1, "b": 2, "web": 9, None: 1},
            budget=1.2,
            block_words=80,
            min_shards=4,
        ),
    )
    mixed_df = mix_documents(docs_df, mix_plan)
    report_rows = collect_rows(mix_report(mix_plan), "doc_id", "taken")
    mixed_rows = collect_rows(mixed_df, "*", "spark_partition_id()")
    assert mixed_df.columns == docs_df.columns and len(report_rows) == len(rows)
    assert "Python" not in get_physical_plan(
        mixed_df
    ) and "Arrow" not in get_physical_plan(mixed_df)

    reported_words = Counter()
    actual_words = Counter()
    for doc_id, sampled_words in report_rows:
        reported_words[doc_id] += sampled_words
    for doc_id, text, *_ in mixed_rows:
        actual_words[doc_id] += len(words(text))
    assert (
        +reported_words == actual_words
        and actual_words[9_050] >= 240
        and actual_words[None] >= 120
    )
    for shard in range(4):
        sources = [row[3] for row in mixed_rows if row[-1] == shard]
        assert {"a", "b"} <= set(sources) and "c" not in sources
        assert (
            sum(previous != current for previous, current in zip(sources, sources[1:]))
            > len(sources) / 4
        )


@pytest.mark.parametrize("rows", [[], [(1, None)]])
def test_handles_corpus_with_no_words(spark, rows):
    mix_plan = plan_mix(documents(spark, rows), MixConfig([1]))
    assert collect_rows(mix_report(mix_plan)) == [(1, 0, 0, 0.0, 0)] * len(rows)


def test_meets_targets_with_skew_and_too_many_sources_to_broadcast(
    spark, cluster_like, tmp_path
):
    rows = [
        (n, "word " * (1 + n % 7), "en", f"site-{n}" if n % 3 else None)
        for n in range(18_000)
    ]
    source_sizes, sampled_sizes = Counter(), Counter()
    result = sorted(collect_rows(source_mix(spark, write_documents(tmp_path, rows))))
    for (_, text, _, source), row in zip(rows, result, strict=True):
        source_sizes[source] += len(words(text))
        sampled_sizes[source] += row[4]
    targets = compute_target_sizes(source_sizes)
    assert [row[3] for row in result] == pytest.approx(
        [targets[row[3]] for row in rows]
    )
    assert all(
        abs(sampled_sizes[source] - targets[source]) <= 7 / 2 for source in source_sizes
    )
