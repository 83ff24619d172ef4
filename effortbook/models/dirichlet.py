"""Latent Dirichlet allocation using online variational Bayes (Hoffman, Blei and Bach, 2010).

Fits the same model as Spark ML's `LDA(subsamplingRate=1.0, learningOffset=1.0)`, which processes one document
at a time. Here each task processes blocks of documents, and Spark aggregates the sufficient statistics by term.

A corpus has one row per document, with its distinct term indices in `axes` (non-empty) and their `counts`.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, expr
from pyspark.sql.types import ArrayType, StructField, StructType

from effortbook.models.draws import derive_seeds, sample_gamma
from effortbook.schemas import DOUBLE

# Convergence threshold on the mean absolute change in a document's expected word count per topic.
_TOLERANCE = 1e-3

# Decay exponent of the learning rate.
_DECAY = 0.51

# The fixed seed Spark ML uses to score documents, regardless of the training seed.
_SCORING_SEED = 1_421_925_485

# Each task buffers about this many terms at a time and processes them in blocks that fit in the CPU cache.
_WORDS_AT_A_TIME = 1 << 20
_BLOCK_NUMBERS = 1 << 17

_Batches = Iterator[pa.RecordBatch]


class TopicModel(NamedTuple):
    """Dirichlet parameters: the topic-term matrix `words` (one column per term) and the document-topic `prior`."""

    words: np.ndarray
    prior: np.ndarray


def _evaluate_polynomial(x: np.ndarray, *coefficients: float) -> np.ndarray:
    """Evaluate a polynomial like `np.polyval`, without allocating an array for every term."""
    value = coefficients[0] * x
    for coefficient in coefficients[1:-1]:
        value += coefficient
        value *= x
    value += coefficients[-1]
    return value


def _digamma_parts(x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Compute `exp(digamma(x + 6))` by series expansion and `digamma(x) - digamma(x + 6)` as a single fraction."""
    shifted = x + 5.5
    factor = _evaluate_polynomial(
        1 / np.square(shifted),
        -5509121 / 1393459200,
        10313 / 2903040,
        -37 / 5760,
        1 / 24,
        1.0,
    )
    factor *= shifted
    quadratic = x * (x + 5.0)
    correction = _evaluate_polynomial(quadratic, -6.0, -40.0, -48.0)
    correction *= x + 2.5
    correction /= quadratic * (quadratic + 4.0) * (quadratic + 6.0)
    return factor, correction


def _exp_digamma(x: np.ndarray) -> np.ndarray:
    factor, correction = _digamma_parts(x)
    factor *= np.exp(correction, out=correction)
    return factor


def _digamma(x: np.ndarray) -> np.ndarray:
    factor, correction = _digamma_parts(x)
    return np.log(factor) + correction


def _trigamma(x: np.ndarray) -> np.ndarray:
    shifted = x + 50
    return (
        sum((x + i) ** -2 for i in range(50))
        + 1 / shifted
        + shifted**-2 / 2
        + shifted**-3 / 6
        - shifted**-5 / 30
    )


def _dirichlet_expectation(alpha: np.ndarray, axis: int) -> np.ndarray:
    """Compute E[log(theta)] for theta ~ Dirichlet(`alpha`) along `axis`."""
    return _digamma(alpha) - _digamma(alpha.sum(axis, keepdims=True))


class _BagOfWordsBatch:
    """Flattened term indices and counts for a batch of documents."""

    def __init__(self, documents: pa.RecordBatch):
        self.axes = documents["axes"].flatten().to_numpy()
        self.counts = documents["counts"].flatten().to_numpy()
        self.lengths = documents["axes"].value_lengths().to_numpy()
        self.starts = np.cumsum(self.lengths) - self.lengths
        self.by_length = np.argsort(self.lengths, kind="stable")

    def blocks(
        self, rows: np.ndarray, topics: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Split `rows`, sorted by ascending length, into blocks of (row indices, term indices, counts).

        The matrices have one column per document, and the counts are zero-padded.
        """
        capacity = max(_BLOCK_NUMBERS // topics, 1)
        while len(rows):
            lengths = self.lengths[rows[:capacity]]
            # Each document's working arrays use as much memory as eight terms.
            size = max(
                np.searchsorted(
                    (lengths + 8) * np.arange(1, len(lengths) + 1), capacity
                ),
                1,
            )
            block = rows[:size]
            rows = rows[size:]
            positions = np.arange(lengths[size - 1])[:, None]
            flat_indices = self.starts[block] + positions
            counts = self.counts.take(flat_indices, mode="clip") * (
                positions < lengths[:size]
            )
            yield block, self.axes.take(flat_indices, mode="clip"), counts


def _infer_document_topics(
    docs: _BagOfWordsBatch,
    exp_elog_beta: np.ndarray,
    prior: np.ndarray,
    initial_gamma: np.ndarray,
) -> np.ndarray:
    """Infer the Dirichlet topic parameters, one column per document, iterating from `initial_gamma` to convergence.

    Iteration counts can vary by 100x, so the slower half of each block is regrouped into new blocks.
    """
    topics, pending_rows = len(prior), docs.by_length
    gamma = np.tile(initial_gamma[:, None], len(pending_rows))
    while len(pending_rows):
        unconverged_rows = []
        for rows, term_ids, counts in docs.blocks(pending_rows, topics):
            term_weights = exp_elog_beta.take(term_ids, 1)
            block_gamma = gamma.take(rows, 1)
            active = np.ones(len(rows), bool)
            updated_gamma = block_gamma.copy()
            while 2 * np.count_nonzero(active) > len(rows):
                next_gamma = _exp_digamma(block_gamma)
                next_gamma *= np.einsum(
                    "twd,wd->td",
                    term_weights,
                    counts / np.einsum("twd,td->wd", term_weights, next_gamma),
                )
                next_gamma += prior[:, None]
                delta = np.abs(block_gamma - next_gamma).sum(axis=0)
                block_gamma = next_gamma
                np.copyto(updated_gamma, block_gamma, where=active)
                active &= delta > topics * _TOLERANCE
            gamma[:, rows] = updated_gamma
            unconverged_rows.append(rows[active])
        pending_rows = np.concatenate(unconverged_rows)
    return gamma


def _joined(batches: _Batches) -> _Batches:
    """Concatenate record batches into batches of about `_WORDS_AT_A_TIME` terms."""
    buffer, num_terms = [], 0
    for batch in batches:
        buffer.append(batch)
        num_terms += len(batch["axes"].flatten())
        if num_terms >= _WORDS_AT_A_TIME:
            yield pa.concat_batches(buffer)
            buffer, num_terms = [], 0
    if num_terms:
        yield pa.concat_batches(buffer)


def _to_list_array(matrix: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(
        np.arange(0, matrix.size + 1, matrix.shape[1], np.int32), matrix.ravel()
    )


def _compute_sufficient_stats(
    drawn: DataFrame, model: TopicModel, seed: int
) -> tuple[np.ndarray, np.ndarray, float]:
    """Return the expected topic-term counts, summed log topic proportions and document count of the `drawn` sample."""
    (topics, vocab_size), prior = model.words.shape, model.prior
    beta_broadcast = drawn.sparkSession.sparkContext.broadcast(
        np.exp(_dirichlet_expectation(model.words, 1))
    )

    def aggregate_partition(batches: _Batches) -> _Batches:
        exp_elog_beta = beta_broadcast.value
        initial_gamma = sample_gamma(seed + TaskContext.get().partitionId(), topics)
        totals = np.zeros((topics, vocab_size + 2))
        for batch in _joined(batches):
            _, unique_rows, sample_counts = np.unique(
                batch["document"].to_numpy(), return_index=True, return_counts=True
            )
            docs = _BagOfWordsBatch(batch.take(unique_rows))
            gamma = _infer_document_topics(docs, exp_elog_beta, prior, initial_gamma)
            for rows, term_ids, counts in docs.blocks(docs.by_length, topics):
                doc_weights = _exp_digamma(gamma.take(rows, 1))
                ratios = (
                    counts
                    * sample_counts[rows]
                    / np.einsum(
                        "twd,td->wd", exp_elog_beta.take(term_ids, 1), doc_weights
                    )
                )
                for topic_totals, weights in zip(totals, doc_weights):
                    np.add.at(
                        topic_totals, term_ids.ravel(), (ratios * weights).ravel()
                    )
            totals[:, vocab_size] += _dirichlet_expectation(gamma, 0) @ sample_counts
            totals[:, vocab_size + 1] += sample_counts.sum()
        totals[:, :vocab_size] *= exp_elog_beta
        nonzero_columns = np.flatnonzero(totals.any(axis=0))
        yield pa.record_batch(
            {
                "axis": nonzero_columns,
                "totals": _to_list_array(totals.T[nonzero_columns]),
            }
        )

    sums = array(*(expr(f"sum(totals[{topic}])") for topic in range(topics))).alias(
        "totals"
    )
    stats = (
        drawn.mapInArrow(aggregate_partition, "axis long, totals array<double>")
        .groupBy("axis")
        .agg(sums)
        .toArrow()
    )
    beta_broadcast.destroy()
    totals = np.zeros((vocab_size + 2, topics))
    totals[stats["axis"].to_numpy()] = (
        stats["totals"].combine_chunks().flatten().to_numpy().reshape(-1, topics)
    )
    return totals[:vocab_size].T, totals[vocab_size], totals[vocab_size + 1, 0]


def _update_prior(
    prior: np.ndarray, mean_log_proportions: np.ndarray, weight: float
) -> np.ndarray:
    """Take a damped Newton step towards the maximum-likelihood prior, provided all parameters stay positive."""
    gradient = mean_log_proportions - _dirichlet_expectation(prior, 0)
    hessian_diag = -_trigamma(prior)
    correction = (gradient / hessian_diag).sum() / (
        1 / _trigamma(prior.sum()) + (1 / hessian_diag).sum()
    )
    updated_prior = prior - weight * (gradient - correction) / hessian_diag
    return updated_prior if (updated_prior > 0).all() else prior


def fit_topics(
    corpus: DataFrame, axes: int, topics: int, passes: int, seed: int
) -> TopicModel:
    """Fit an LDA model to a materialized corpus. Each pass draws a corpus-sized sample with replacement."""
    if topics < 2:
        raise ValueError("Ask for at least two topics.")
    seeds = derive_seeds(seed, 1 + 2 * passes)
    topic_terms = sample_gamma(seeds.pop(0), topics * axes).reshape(topics, axes)
    model = TopicModel(topic_terms, np.full(topics, 1 / topics))
    num_updates = 0
    indexed_corpus = corpus.selectExpr(
        "monotonically_increasing_id() AS document", "axes", "counts"
    )
    for _ in range(passes):
        sample = indexed_corpus.sample(
            withReplacement=True, fraction=1.0, seed=seeds.pop(0)
        )
        counts, log_proportions, num_docs = _compute_sufficient_stats(
            sample, model, seeds[0]
        )
        if num_docs:
            seeds, num_updates = seeds[1:], num_updates + 1
            learning_rate = (1 + num_updates) ** -_DECAY
            topic_terms = (1 - learning_rate) * model.words + learning_rate * (
                counts + 1 / topics
            )
            model = TopicModel(
                topic_terms,
                _update_prior(model.prior, log_proportions / num_docs, learning_rate),
            )
    return model


def topic_weights(corpus: DataFrame, model: TopicModel) -> DataFrame:
    """Replace each document's `axes` and `counts` with its topic `weights`, which sum to 1."""
    passthrough_schema = corpus.drop("axes", "counts").schema
    prior = model.prior
    beta_broadcast = corpus.sparkSession.sparkContext.broadcast(
        np.exp(_dirichlet_expectation(model.words, 1))
    )

    def score_partition(batches: _Batches) -> _Batches:
        for batch in _joined(batches):
            gamma = _infer_document_topics(
                _BagOfWordsBatch(batch),
                beta_broadcast.value,
                prior,
                sample_gamma(_SCORING_SEED, len(prior)),
            )
            yield batch.select(passthrough_schema.names).append_column(
                "weights", _to_list_array((gamma / gamma.sum(axis=0)).T)
            )

    return corpus.mapInArrow(
        score_partition,
        StructType([*passthrough_schema, StructField("weights", ArrayType(DOUBLE))]),
    )
