"""Score texts with a language model trained on the corpus itself.

Tokens are ASCII-lowercased words plus one end token per text. Every token seen more than once gets its own
id in a log-bilinear model. All others are predicted as one class, whose probability is divided by add-one
smoothed counts, with a single pseudo-count for all unseen tokens, so token probabilities sum to 1.
As contexts, these rare tokens are hashed into buckets, whose number grows with the number of rare tokens.

Every task holds the network in memory, so its size must be bounded. If there are more eligible tokens than
ids, the model uses Goodman's class-based factorization: the network also predicts the bucket of a word without
an id, and the word gets its share of the bucket's probability. The counts for all words are kept in a table.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, monotonically_increasing_id

from effortbook.functions.sql import exprs
from effortbook.llm.arrays import (
    iter_chunk_slices,
    lengths_to_offsets,
    extract_substrings,
    row_sums,
)
from effortbook.llm.frames import BATCH_BYTES, TEXT, map_batches, with_computed_columns
from effortbook.llm.log_bilinear import RARE, LogBilinear, Scorer, Trainer
from effortbook.llm.words import Words
from effortbook.operators.joins import lookup_exploded
from effortbook.workspace import write_through

# Sentinel tokens for the END and RARE ids. Neither can occur as a word.
_END_TOKEN, _RARE_TOKEN = "", " "

_CHUNK_BYTES = 1 << 21
_ROWS_PER_BATCH = 1 << 15

# Number of out-of-vocabulary words that share a context embedding, so it is seen often enough to be trained.
_WORDS_PER_BUCKET = 16

# Limits on network ids, buckets and token counts held in task memory. Other counts are looked up with a join.
_MAX_IDS = 1 << 15
_MAX_BUCKETS = 1 << 14
_MAX_COMMON = 1 << 18

# Each network replica trains on about this many tokens, to amortize the cost of shuffling its weights.
_TOKENS_PER_REPLICA = 1 << 22

# Each round trains on the documents between two consecutive fractions. The short early rounds give all tasks
# a shared starting point, which weight averaging needs to produce a good model.
_ROUND_BOUNDS = (0, 1 / 16, 1 / 4, 1)


@dataclass(frozen=True)
class TokenCounts:
    """A `table` of `token` and `count`, total and distinct counts, and an in-memory ranking of the top tokens."""

    table: DataFrame
    total: int
    distinct: int
    common: pa.Array
    common_counts: np.ndarray

    @property
    def smoothed_total(self) -> int:
        """The total count after add-one smoothing, including one pseudo-count for unseen tokens."""
        return self.total + self.distinct + 1


@dataclass(frozen=True)
class LanguageModel:
    """Token `counts`, the `network`, the vocabulary size (`own_ids`) and smoothed counts per target id (`masses`)."""

    counts: TokenCounts
    network: LogBilinear
    own_ids: int
    masses: np.ndarray


def _tokenize(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    words = Words.of(pc.ascii_lower(texts))
    text_ends = np.append(0, words.ends)[words.offsets[1:]]
    starts, ends = (
        np.insert(positions, words.offsets[1:], text_ends)
        for positions in (words.starts, words.ends)
    )
    return extract_substrings(words.data, starts, ends), words.offsets + np.arange(
        len(words.offsets)
    )


def _lookup_token_ranks(tokens: pa.Array, common: pa.Array) -> np.ndarray:
    return pc.index_in(tokens, common).fill_null(RARE).to_numpy()


def _hash_to_buckets(words: pa.Array, num_buckets: int) -> np.ndarray:
    return (Words.of(words).hashes() % num_buckets).astype(np.int64)


def _tokens_to_ids(
    tokens: pa.Array, ranks: np.ndarray, network: LogBilinear, vocab_size: int
) -> np.ndarray:
    """Map each token to its vocabulary id, falling back to its hash bucket. Bucket ids start at `vocab_size`."""
    ids = np.where(ranks < vocab_size, ranks, RARE)
    num_buckets = network.contexts - vocab_size
    if num_buckets > 0:
        is_rare = ids == RARE
        ids[is_rare] = vocab_size + _hash_to_buckets(
            tokens.filter(is_rare), num_buckets
        )
    return ids


def _count_tokens(texts: DataFrame, common_tokens: int) -> TokenCounts:
    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in iter_chunk_slices(batch["text"], BATCH_BYTES):
                tokens, counts = pc.value_counts(
                    _tokenize(batch["text"][chunk])[0]
                ).flatten()
                yield pa.record_batch(
                    {"token": tokens.cast(pa.string()), "count": counts}
                )

    partial_counts = map_batches(texts, count_partition, "token string, count long")
    table = write_through(
        partial_counts.groupBy("token").agg(F.sum("count").alias("count"))
    )

    # Safe to collect: distinct counts sum to at most the total, so there are at most sqrt(2 * total) of them.
    histogram = (
        table.groupBy("count")
        .agg(count("*").alias("tokens"))
        .toArrow()
        .sort_by([("count", "descending")])
    )
    freqs = histogram["count"].to_numpy()
    num_tokens = histogram["tokens"].to_numpy()
    cutoff = freqs[np.cumsum(num_tokens) > common_tokens].max(initial=1)
    frequent = table.where(
        (col("count") > int(cutoff)) | (col("token") == _END_TOKEN)
    ).toArrow()
    words = frequent.filter(pc.field("token") != _END_TOKEN).sort_by(
        [("count", "descending"), ("token", "ascending")]
    )
    end_count = sum(
        frequent.filter(pc.field("token") == _END_TOKEN)["count"].to_pylist()
    )
    common = pa.array(
        [_END_TOKEN, _RARE_TOKEN, *words["token"].to_pylist()], pa.large_string()
    )
    return TokenCounts(
        table,
        int(freqs @ num_tokens),
        int(num_tokens.sum()),
        common,
        np.append([end_count, 0], words["count"]),
    )


def _bucket_masses(
    counts: TokenCounts, vocab_size: int, num_buckets: int
) -> np.ndarray:
    """Return each bucket's smoothed count of out-of-vocabulary words, plus one pseudo-count for unseen words."""
    words = counts.table.where(col("token") != _END_TOKEN)
    bucketed = with_computed_columns(
        words,
        lambda tokens: [_hash_to_buckets(tokens, num_buckets)],
        "bucket long",
        source="token",
    )
    sums = bucketed.groupBy("bucket").agg(expr("sum(count + 1) AS mass")).toArrow()
    masses = np.ones(num_buckets, np.int64)
    in_vocab = slice(RARE + 1, vocab_size)
    masses[sums["bucket"].to_numpy()] += sums["mass"].to_numpy()
    np.subtract.at(
        masses,
        _hash_to_buckets(counts.common[in_vocab], num_buckets),
        counts.common_counts[in_vocab] + 1,
    )
    return masses


def _train_round(
    texts: DataFrame, network: LogBilinear, vocabulary: pa.Array, seed: list[int]
) -> LogBilinear:
    """Train one replica per partition, then average each weight row across replicas, weighted by usage count."""
    width = network.weights.shape[1]

    def train_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trainer = Trainer(network, [*seed, TaskContext.get().partitionId()])
        for batch in batches:
            for chunk in iter_chunk_slices(batch["text"], _CHUNK_BYTES):
                tokens, offsets = _tokenize(batch["text"][chunk])
                trainer.learn(
                    _tokens_to_ids(
                        tokens,
                        _lookup_token_ranks(tokens, vocabulary),
                        network,
                        len(vocabulary),
                    ),
                    offsets,
                )
        visited = np.flatnonzero(trainer.visits)
        for rows in np.split(
            visited, range(_ROWS_PER_BATCH, len(visited), _ROWS_PER_BATCH)
        ):
            updated = pa.ListArray.from_arrays(
                width * np.arange(len(rows) + 1), trainer.model.weights[rows].ravel()
            )
            yield pa.record_batch(
                {"row": rows, "visits": trainer.visits[rows], "weights": updated}
            )

    replicas = map_batches(
        texts, train_partition, "row long, visits double, weights array<float>"
    )
    means = ", ".join(
        f"CAST(sum(weights[{index}] * visits) / sum(visits) AS FLOAT)"
        for index in range(width)
    )
    averaged = replicas.groupBy("row").agg(expr(f"array({means}) AS weights")).toArrow()
    weights = network.weights.copy()
    for batch in averaged.to_batches():
        weights[batch["row"].to_numpy()] = (
            batch["weights"].flatten().to_numpy().reshape(-1, width)
        )
    return replace(network, weights=weights)


def train_language_model(
    docs: DataFrame,
    vocabulary: int | None = None,
    contexts: int | None = None,
    dimensions: int = 24,
    common_tokens: int | None = None,
    seed: int = 0,
) -> LanguageModel:
    """Count the tokens in `docs` and train the network for one epoch over all documents.

    Words seen only once never get an id, which lets the model estimate the rate of unseen words. All others
    get one up to the id limit, beyond which words are predicted through their buckets. A null text yields
    only an end token, and duplicate rows are each counted.

    For a smaller model, `vocabulary` and `contexts` limit the targets and contexts to that many top tokens, and
    `common_tokens` limits the counts held in memory. The remaining counts stay in a table in the shared folder.
    """
    texts = docs.selectExpr(f"{TEXT} AS text")
    counts = _count_tokens(
        texts,
        max(_MAX_COMMON, vocabulary or 0) if common_tokens is None else common_tokens,
    )
    masses = counts.common_counts[: vocabulary or _MAX_IDS] + 1
    vocab_size = len(masses)
    num_buckets = min(
        1 + max(counts.distinct - vocab_size, 0) // _WORDS_PER_BUCKET, _MAX_BUCKETS
    )
    if vocabulary is None and contexts is None and vocab_size < len(counts.common):
        # The last bucket's id falls just outside the output vocabulary, so that bucket is predicted as RARE.
        bucket_masses = _bucket_masses(counts, vocab_size, num_buckets)
        masses[RARE] = bucket_masses[-1]
        masses = np.append(masses, bucket_masses[:-1])
    else:
        masses[RARE] = max(counts.smoothed_total - np.delete(masses, RARE).sum(), 1)
    contexts = (
        vocab_size + num_buckets if contexts is None else min(contexts, vocab_size)
    )
    network = LogBilinear.untrained(masses, contexts, dimensions, seed)
    split_key = expr(f"pmod(xxhash64({seed}, doc_id, text), 65536) / 65536")
    parallelism = docs.sparkSession.sparkContext.defaultParallelism
    for i, (low, high) in enumerate(pairwise(_ROUND_BOUNDS)):
        split = docs.where((split_key >= low) & (split_key < high)).selectExpr(
            f"{TEXT} AS text"
        )
        num_replicas = max(
            math.ceil((high - low) * counts.total / _TOKENS_PER_REPLICA), parallelism
        )
        network = _train_round(
            split.coalesce(num_replicas),
            network,
            counts.common.take(np.arange(vocab_size)),
            [seed, i],
        )
    return LanguageModel(counts, network, vocab_size, masses)


def _score_common_tokens(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Score documents, treating tokens outside the common list as unseen and returning them in `uncommon`."""
    scorer = Scorer(model.network)
    common = model.counts.common
    counts = model.counts.common_counts
    log_counts = np.log10(counts + 1)
    log_total = math.log10(model.counts.smoothed_total)
    vocab_size = model.own_ids
    log_masses = np.log10(model.masses)

    def score_chunk(texts: pa.Array) -> list:
        tokens, offsets = _tokenize(texts)
        ranks = _lookup_token_ranks(tokens, common)
        ids = _tokens_to_ids(tokens, ranks, scorer.model, vocab_size)
        in_class_log_probs = log_counts[ranks] - log_masses[scorer.model.targets(ids)]
        scores = (
            scorer.log_probabilities(ids, offsets) / math.log(10) + in_class_log_probs
        )
        sums = [
            row_sums(values, offsets)
            for values in (counts[ranks] > 0, log_counts[ranks] - log_total, scores)
        ]
        uncommon = pa.ListArray.from_arrays(
            lengths_to_offsets(row_sums(ranks == RARE, offsets)),
            tokens.filter(ranks == RARE),
        )
        return [np.diff(offsets), *sums, uncommon]

    schema = "n_tokens long, n_known long, base_score double, score double, uncommon array<string>"
    return with_computed_columns(
        docs.select("doc_id", "text"), score_chunk, schema, chunk_size=_CHUNK_BYTES
    ).drop("text")


def score_texts(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return each row's `doc_id`, `n_tokens`, `n_known` (tokens seen in training) and two log10 probabilities.

    `score` is the model's score for the whole text, and `base_score` is an add-one smoothed unigram baseline.
    A null text or one without words yields only an end token. Rows are scored independently, even with null or
    duplicate ids, and other columns are ignored. If the model was trained on an empty corpus, every
    `base_score` is 0 and each token has probability 0.5.
    """
    partial = write_through(
        _score_common_tokens(docs, model).withColumn(
            "row", monotonically_increasing_id()
        )
    )
    matched = lookup_exploded(
        partial.selectExpr("row", "explode(uncommon) AS token"),
        model.counts.table,
        ["token"],
    )
    corrections = matched.groupBy("row").agg(
        *exprs("count(*) AS seen", "sum(log10(count + 1)) AS gain")
    )
    return partial.join(corrections, "row", "left").selectExpr(
        "doc_id",
        "n_tokens",
        "n_known + coalesce(seen, 0) AS n_known",
        "base_score + coalesce(gain, 0) AS base_score",
        "score + coalesce(gain, 0) AS score",
    )
