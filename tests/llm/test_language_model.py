"""Tests that token counts are exact, probabilities sum to 1, and the network beats the unigram baseline on held-out text."""

import math
import random
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from effortbook.llm import language_model
from effortbook.llm.language_model import score_texts, train_language_model
from effortbook.llm.log_bilinear import END, RARE, LogBilinear, Scorer, Trainer
from effortbook.llm.queries import language_model_scores
from tests.llm.corpus import (
    documents,
    lowercase_ascii,
    make_edge_case_rows,
    generate_prose,
    read_sample_rows,
    words,
)
from tests.support import assert_same_rows, collect_rows


def tokenize(text):
    return [*words(lowercase_ascii(text)), None]


def compute_expected_scores(rows, train_rows):
    counts = Counter(token for row in train_rows for token in tokenize(row[1]))
    smoothed_total = counts.total() + len(counts) + 1
    counts_by_doc = [
        (row[0], [counts[token] for token in tokenize(row[1])]) for row in rows
    ]
    return [
        (
            doc_id,
            len(token_counts),
            sum(map(bool, token_counts)),
            sum(math.log10((c + 1) / smoothed_total) for c in token_counts),
        )
        for doc_id, token_counts in counts_by_doc
    ]


def test_network_learns_from_both_context_tokens_and_is_normalized():
    rng = random.Random(0)
    prefixes = [(rng.randrange(2, 12), rng.randrange(2, 12)) for _ in range(30_000)]
    token_ids = np.array([[a, b, a + 10, END] for a, b in prefixes]).ravel()
    trainer = Trainer(
        LogBilinear.untrained(
            np.bincount(token_ids) + 1, contexts=20, dimensions=24, seed=0
        ),
        [0],
    )
    trainer.learn(token_ids, np.arange(0, len(token_ids) + 1, 4))
    eval_ids = np.array([[3, 7, token] for token in range(22)]).ravel()
    probabilities = np.exp(
        Scorer(trainer.model).log_probabilities(eval_ids, np.arange(0, 67, 3))[2::3]
    )
    assert probabilities.sum() == pytest.approx(1, abs=1e-4)
    assert probabilities[13] > 0.8


def test_network_beats_unigram_baseline_on_held_out_sample_documents(
    spark, sample_data
):
    rows = read_sample_rows(sample_data)
    result = language_model_scores(spark, sample_data).collect()
    train_rows = [row for row in rows if zlib.crc32(str(row[0]).encode()) % 7 != 2]
    assert_same_rows(
        [(r.doc_id, r.n_tokens, r.n_known, r.base_score) for r in result],
        compute_expected_scores(rows, train_rows),
    )
    assert {row.doc_id for row in result if not row.held_out} == {
        row[0] for row in train_rows
    }
    assert {row.train_tokens for row in result} == {
        sum(len(tokenize(row[1])) for row in train_rows)
    }
    held_out = [row for row in result if row.held_out]
    assert sum(row.score - row.base_score for row in held_out) > 0.1 * sum(
        row.n_tokens for row in held_out
    )


def test_context_affects_scores_of_rare_words_in_large_vocabulary(spark):
    # Synthetic vocabulary: 17,000 words that occur 41 times each, ranked above 50 fixed bigrams that occur 40 times each.
    texts = [
        " ".join(f"filler{100 * line + n}" for n in range(100)) for line in range(170)
    ] * 41
    texts += [f"left{n} right{n}" for n in range(50)] * 40 + [
        f"once{n}" for n in range(320)
    ]
    model = train_language_model(documents(spark, list(enumerate(texts))))
    eval_texts = [f"left{n} right{n}" for n in range(50)] + [
        f"left{n} right{(n + 25) % 50}" for n in range(50)
    ]
    eval_texts += [f"once{n}" for n in range(50)]
    scores = [
        row.score
        for row in sorted(
            score_texts(documents(spark, list(enumerate(eval_texts))), model).collect()
        )
    ]
    assert sum(scores[:50]) > sum(scores[50:100]) + 1
    assert len({round(score, 5) for score in scores[100:]}) > 10
    assert model.network.contexts > model.network.vocabulary == 17_102


def test_bounded_network_predicts_oov_words_with_hash_buckets(spark, monkeypatch):
    for name, limit in (("_MAX_IDS", 8), ("_MAX_BUCKETS", 32), ("_MAX_COMMON", 50)):
        monkeypatch.setattr(language_model, name, limit, raising=False)
    # Synthetic vocabulary: 6 words that exhaust the token IDs, 20 fixed bigrams, and 1,000 words that occur twice.
    texts = ["a b c d e f"] * 500 + [f"left{n} right{n}" for n in range(20)] * 400
    rows = list(enumerate(texts + [f"twice{n}" for n in range(1_000)] * 2))
    model = train_language_model(documents(spark, rows))
    assert model.network.contexts == 40 and len(model.counts.common) <= 52

    counts = Counter(word for _, text in rows[500:] for word in text.split())
    buckets = language_model._hash_to_buckets(pa.array(list(counts)), 32)
    expected_masses = 1 + np.bincount(buckets, np.array(list(counts.values())) + 1)
    assert [*model.masses[8:], model.masses[RARE]] == expected_masses.tolist()

    bigrams = [
        f"left{n} right{(n + shift) % 20}" for shift in (0, 10) for n in range(20)
    ]
    eval_rows = list(enumerate([*bigrams, "twice7 never-seen a"]))
    result = sorted(score_texts(documents(spark, eval_rows), model).collect())
    assert_same_rows(
        [row[:4] for row in result], compute_expected_scores(eval_rows, rows)
    )
    assert (
        sum(row.score for row in result[:20])
        > sum(row.score for row in result[20:40]) + 1
    )


def test_probabilities_sum_to_one_over_large_vocabulary():
    masses = 1 + 10**6 // np.arange(1, 50_001)
    model = LogBilinear.untrained(masses, contexts=len(masses), dimensions=8, seed=0)
    token_ids = np.arange(len(masses))
    offsets = np.arange(len(token_ids) + 1)
    assert np.allclose(
        Scorer(model).log_probabilities(token_ids, offsets),
        np.log(masses / masses.sum()),
        atol=1e-4,
    )
    model.weights[:] = np.random.default_rng(0).normal(0, 0.5, model.weights.shape)
    assert np.exp(
        Scorer(model).log_probabilities(token_ids, offsets)
    ).sum() == pytest.approx(1, abs=1e-4)


def test_scores_edge_case_rows_and_oov_tokens(spark):
    train_rows = (
        [(n, generate_prose(n)) for n in range(50)]
        + make_edge_case_rows()
        + [(60, "twice twice")]
    )
    rows = [*train_rows, (70, "twice"), (71, "never-seen")]
    model = train_language_model(
        documents(spark, train_rows), vocabulary=6, contexts=4, common_tokens=30
    )
    result = score_texts(documents(spark, rows), model).collect()
    assert len(model.counts.common) <= 32
    assert_same_rows(
        [row[:4] for row in result], compute_expected_scores(rows, train_rows)
    )
    assert all(-math.inf < row.score < 0 for row in result)

    counts = Counter(token for row in train_rows for token in tokenize(row[1]))
    vocabulary = {None, *model.counts.common[:6].to_pylist()}
    rare_mass = 1 + sum(
        count + 1 for token, count in counts.items() if token not in vocabulary
    )
    rare_class_prob = np.exp(
        Scorer(model.network)
        .log_probabilities(np.array([RARE, END]), np.array([0, 2]))
        .sum()
    )
    probabilities = {row.doc_id: 10**row.score for row in result}
    assert (
        probabilities[70] / rare_class_prob,
        probabilities[71] / rare_class_prob,
    ) == pytest.approx((3 / rare_mass, 1 / rare_mass), rel=1e-4)


def test_handles_empty_corpus(spark):
    model = train_language_model(documents(spark, []))
    assert score_texts(documents(spark, []), model).isEmpty()
    assert collect_rows(score_texts(documents(spark, [(1, "a b")]), model)) == [
        (1, 3, 0, 0, pytest.approx(-0.90309))
    ]
