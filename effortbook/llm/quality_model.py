"""A weakly supervised quality classifier that needs no manual labels.

Heuristic labellers vote on every document, and their accuracies are estimated from their agreement. The
resulting soft labels train a logistic regression on hashed word and word shape features, which
generalizes to texts on which the labellers abstain or disagree.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from effortbook.functions.sql import exprs
from effortbook.llm.arrays import (
    logistic,
    offsets_to_row_indices,
    concat_ranges,
    row_sums,
)
from effortbook.llm.frames import with_computed_columns
from effortbook.llm.labellers import (
    LABELLERS,
    Labeller,
    LabelModel,
    WordTraits,
    fit_label_model,
)

_FEATURE_BITS = 18
_STEPS = 1_500
_BATCH_SIZE = 32
_LEARNING_RATE = 4.0


def _extract_features(words: WordTraits) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return word and word shape features in CSR form: hash buckets, square-root relative frequencies and offsets."""
    shapes = words.echoes.astype(np.int64)
    for char_class in (words.first, words.second, words.last_but_one, words.last):
        shapes = shapes << 3 | char_class
    text_idx = offsets_to_row_indices(words.offsets) << _FEATURE_BITS
    word_buckets = (words.hashes >> np.uint64(64 - _FEATURE_BITS)).astype(np.int64)
    packed_keys, counts = np.unique(
        np.concatenate([text_idx | word_buckets, text_idx | shapes]), return_counts=True
    )
    text_idx = packed_keys >> _FEATURE_BITS
    buckets = packed_keys & (1 << _FEATURE_BITS) - 1
    offsets = np.searchsorted(text_idx, np.arange(len(words.offsets)))
    return buckets, np.sqrt(counts / words.counts[text_idx], dtype=np.float32), offsets


def _build_vote_matrix(words: WordTraits, labellers: Sequence[Labeller]) -> np.ndarray:
    return np.column_stack([labeller.vote(words) for labeller in labellers])


@dataclass(frozen=True)
class QualityModel:
    """A label model of estimated labeller accuracies, and the classifier trained on its soft labels."""

    labels: LabelModel
    weights: np.ndarray
    bias: float

    def score(self, texts: pa.Array) -> np.ndarray:
        """Return the probability that each text is high quality, or 0 if it has no words."""
        words = WordTraits.of(texts)
        buckets, values, offsets = _extract_features(words)
        return logistic(
            row_sums(self.weights[buckets] * values, offsets) + self.bias
        ) * (words.counts > 0)


def _count_vote_patterns(docs: DataFrame, labellers: Sequence[Labeller]) -> pa.Table:
    """Count `documents` and `words` per combination of `votes`. Collects at most 3 ** len(labellers) rows."""

    def compute_votes(texts: pa.Array) -> list:
        words = WordTraits.of(texts)
        return [
            [row.tobytes() for row in _build_vote_matrix(words, labellers)],
            words.counts,
        ]

    patterns = with_computed_columns(
        docs.select("text"), compute_votes, "votes binary, words long"
    ).groupBy("votes")
    return (
        patterns.agg(*exprs("count(*) AS documents", "sum(words) AS words"))
        .toArrow()
        .sort_by("votes")
    )


def _build_training_examples(
    sample: DataFrame, labellers: Sequence[Labeller], label_model: LabelModel
) -> DataFrame:
    def featurize_and_label(texts: pa.Array) -> list:
        words = WordTraits.of(texts)
        *features, offsets = _extract_features(words)
        feature_columns = [
            pa.ListArray.from_arrays(offsets, values) for values in features
        ]
        return [
            *feature_columns,
            label_model.posterior(_build_vote_matrix(words, labellers)),
        ]

    return with_computed_columns(
        sample,
        featurize_and_label,
        "buckets array<int>, values array<float>, label double",
    ).drop("text")


def _train_logistic_regression(
    examples: pa.Table, bias: float, seed: int
) -> np.ndarray:
    """Fit logistic regression weights to soft labels using mini-batch stochastic gradient descent."""
    buckets, values = (
        examples[name].combine_chunks() for name in ("buckets", "values")
    )
    offsets = buckets.offsets.to_numpy()
    labels = examples["label"].to_numpy()
    buckets = buckets.values.to_numpy()
    values = values.values.to_numpy()
    weights = np.zeros(1 << _FEATURE_BITS)
    rng = np.random.default_rng(seed)
    for step in range(_STEPS if len(labels) else 0):
        batch = rng.integers(len(labels), size=_BATCH_SIZE)
        lengths = offsets[batch + 1] - offsets[batch]
        entry_idx = concat_ranges(offsets[batch], lengths)
        example_idx = np.repeat(np.arange(_BATCH_SIZE), lengths)
        log_odds = (
            np.bincount(
                example_idx,
                weights[buckets[entry_idx]] * values[entry_idx],
                _BATCH_SIZE,
            )
            + bias
        )
        errors = (
            (labels[batch] - logistic(log_odds))
            * _LEARNING_RATE
            * (1 - step / _STEPS)
            / _BATCH_SIZE
        )
        np.add.at(weights, buckets[entry_idx], errors[example_idx] * values[entry_idx])
    return weights.astype(np.float32)


def fit_quality_model(
    docs: DataFrame,
    labellers: Sequence[Labeller] = LABELLERS,
    training_documents: int = 20_000,
    training_words: int = 5_000_000,
    seed: int = 0,
) -> QualityModel:
    """Fit the label model on all `docs` and train the classifier on a sample.

    Sampling uses a hash of `doc_id` and `text`. The sample has at most `training_documents` documents
    and, in expectation, at most `training_words` words. Hashed features are collected rather than raw text.
    If `docs` is empty, the model assigns a probability of 0.5 to every text that contains words.
    """
    patterns = _count_vote_patterns(docs, labellers)
    votes = np.frombuffer(b"".join(patterns["votes"].to_pylist()), np.int8).reshape(
        -1, len(labellers)
    )
    doc_counts = patterns["documents"].to_numpy()
    word_counts = patterns["words"].to_numpy()
    label_model = fit_label_model(votes, doc_counts)

    fraction = min(
        training_documents / max(doc_counts.sum(), 1),
        training_words / max(word_counts.sum(), 1),
    )
    hashed_docs = docs.selectExpr(
        "text", f"pmod(xxhash64({seed}, doc_id, text), {2**53}) / {2**53} AS draw"
    )
    examples = _build_training_examples(
        hashed_docs.where(col("draw") < float(fraction)), labellers, label_model
    )
    sample = (
        examples.where("size(buckets) > 0")
        .orderBy("draw")
        .limit(training_documents)
        .toArrow()
    )
    bias = float(np.log(label_model.good_share / (1 - label_model.good_share)))
    return QualityModel(
        label_model, _train_logistic_regression(sample, bias, seed), bias
    )


def score_quality(
    docs: DataFrame, model: QualityModel, threshold: float = 0.5
) -> DataFrame:
    """Add `quality_score`, the probability that the full `text` is high quality, and `kept` (score >= `threshold`).

    Null texts and texts without words score 0. No rows are dropped, identical texts get identical scores,
    and existing columns with the same names are overwritten.
    """
    scored = with_computed_columns(
        docs, lambda texts: [model.score(texts)], "quality_score double"
    )
    return scored.withColumn("kept", col("quality_score") >= threshold)
