"""Group exact and near-duplicate documents by the Jaccard similarity of their word shingles.

Identical shingle sets are deduplicated before the join. The join shuffles only signatures and ids, and
text is re-read only for documents with a candidate match. Shingles are shuffled only for large clusters
of similar documents that the signatures cannot distinguish.
"""

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, monotonically_increasing_id

from effortbook.llm.arrays import iter_chunk_slices
from effortbook.llm.chosen_paths import (
    ChosenPathJoin,
    as_fraction,
    compute_minhash_signatures,
)
from effortbook.llm.frames import (
    CHUNK_BYTES,
    DOCUMENT_KEY,
    TEXT,
    filter_by_keys,
    map_batches,
    temp_column_name,
    with_computed_columns,
)
from effortbook.llm.set_overlaps import cluster_similar_sets
from effortbook.llm.words import Words, shingle_sets
from effortbook.operators.joins import lookup
from effortbook.workspace import write_through

_LINKS_PER_BATCH = 10_000


@dataclass(frozen=True)
class SimilarityConfig:
    """Documents are linked if their sets of `width`-word shingles have a Jaccard similarity of `threshold` or more.

    A pair exactly at the threshold is found with probability at least `recall`, and more similar pairs with
    much higher probability. `node_size` controls how much a task compares at once, and `seed` seeds the trees.
    """

    threshold: float = 0.75
    width: int = 5
    recall: float = 0.999
    node_size: int = 2_048
    seed: int = 0

    def __post_init__(self):
        if not (
            0 < self.threshold <= 1
            and 0 < self.recall < 1
            and self.width >= 1
            and self.node_size >= 4
        ):
            raise ValueError(
                f"Need 0 < threshold <= 1, 0 < recall < 1, width >= 1 and node_size >= 4, not {self}."
            )


def _compute_shingles(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    words = Words.of(pc.ascii_lower(texts))
    return shingle_sets(words.hashes(), words.offsets, width)


def _compute_sketches(docs: DataFrame, width: int) -> DataFrame:
    """Return each document's `key` with the `size`, `fingerprint` and MinHash `signature` of its shingle set."""

    def sketch_texts(texts: pa.Array) -> list:
        shingles, offsets = _compute_shingles(texts, width)
        fingerprints = [
            hashlib.blake2b(row, digest_size=16).digest()
            for row in np.split(shingles, offsets[1:-1])
        ]
        return [
            np.diff(offsets),
            fingerprints,
            compute_minhash_signatures(shingles, offsets),
        ]

    keyed = docs.selectExpr(f"{DOCUMENT_KEY} AS key", "text")
    return with_computed_columns(
        keyed, sketch_texts, "size long, fingerprint binary, signature binary"
    ).drop("text")


def _with_shingles(rows: DataFrame, width: int) -> DataFrame:
    """Replace the `text` column with `elements`, an array of its shingle hashes."""

    def build_shingle_arrays(texts: pa.Array) -> list:
        shingles, offsets = _compute_shingles(texts, width)
        return [pa.ListArray.from_arrays(offsets, shingles.view(np.int64))]

    return with_computed_columns(
        rows, build_shingle_arrays, "elements array<long>"
    ).drop("text")


def _confirmed_links(
    batched_texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Compare full shingle sets within each `batch` and link each `set_id` to the first in its connected component."""
    width = similarity.width
    threshold = as_fraction(similarity.threshold)

    def iter_shingle_sets(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[tuple[int, int, np.ndarray]]:
        for rows in batches:
            for chunk in iter_chunk_slices(rows["text"], CHUNK_BYTES):
                shingles, offsets = _compute_shingles(rows["text"][chunk], width)
                ids = (rows[name][chunk].to_pylist() for name in ("batch", "set_id"))
                yield from zip(*ids, np.split(shingles, offsets[1:-1]))

    def find_links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        links = []
        for _, members in groupby(iter_shingle_sets(batches), itemgetter(0)):
            _, ids, sets = zip(*members)
            roots = cluster_similar_sets(sets, threshold)
            links += [
                {"one": set_id, "other": ids[root]}
                for set_id, root in zip(ids, roots)
                if set_id != ids[root]
            ]
            if len(links) >= _LINKS_PER_BATCH:
                yield pa.RecordBatch.from_pylist(links)
                links = []
        if links:
            yield pa.RecordBatch.from_pylist(links)

    return map_batches(
        batched_texts.repartition("batch").sortWithinPartitions("batch"),
        find_links,
        "one long, other long",
    )


def _assign_duplicate_groups(
    docs: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return each document's `key`, its shingle set `size` and the minimum key in its group as `first`."""
    sketches = write_through(_compute_sketches(docs, similarity.width))
    distinct = (
        sketches.where("size > 0")
        .groupBy("fingerprint", "size", "signature")
        .agg(F.min("key").alias("key"))
    )
    sets = write_through(distinct.withColumn("set_id", monotonically_increasing_id()))

    def with_texts(rows: DataFrame) -> DataFrame:
        candidates = write_through(
            lookup(rows, sets.select("set_id", "key"), ["set_id"])
        )
        texts = filter_by_keys(docs, DOCUMENT_KEY, candidates, "left_semi")
        deduplicated = texts.selectExpr(
            f"{DOCUMENT_KEY} AS key", f"{TEXT} AS text"
        ).dropDuplicates(["key"])
        return candidates.join(deduplicated.hint("merge"), "key").drop("key")

    similarity_join = ChosenPathJoin(
        lambda batches: _confirmed_links(with_texts(batches), similarity),
        lambda rows: _with_shingles(with_texts(rows), similarity.width),
        similarity.threshold,
        similarity.recall,
        similarity.node_size,
        similarity.seed,
    )
    linked = lookup(
        sets.select("set_id", "key"), similarity_join.components(sets), ["set_id"]
    )
    min_keys = lookup(
        linked,
        linked.groupBy("component").agg(F.min("key").alias("first")),
        ["component"],
    )
    by_set = lookup(sets, min_keys.select("set_id", "first"), ["set_id"], "left")
    groups = by_set.selectExpr("fingerprint", "coalesce(first, key) AS first")
    return lookup(sketches, groups, ["fingerprint"], "left").selectExpr(
        "key", "size", "coalesce(first, key) AS first"
    )


def near_duplicate_groups(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return each row's `doc_id`, `n_shingles`, `component_id` (the minimum id in its group) and `kept` flag.

    Groups are connected components, and every link is verified on the full shingle sets. ASCII letters
    are lowercased. A text with fewer words than the shingle width forms a single shingle. A text that is
    null or has no words has no shingles and forms a singleton group.

    Duplicate rows get identical results. Rows with the same id but different texts are distinct
    documents. Null ids sort last, so `component_id` is null only if the group has no other id. Columns
    other than `doc_id` and `text` are ignored.
    """
    return _assign_duplicate_groups(
        docs.select("doc_id", "text"), similarity
    ).selectExpr(
        "key.doc_id",
        "size AS n_shingles",
        "first.doc_id AS component_id",
        "key = first AS kept",
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep exactly one row, with all its columns, per group of `near_duplicate_groups`, even if it is duplicated."""
    flagged = _assign_duplicate_groups(
        docs.select("doc_id", "text"), similarity
    ).selectExpr("key", "key = first AS kept")
    duplicate_keys = write_through(
        flagged.groupBy("key", "kept").count().where("NOT kept OR count > 1")
    )
    key_col = temp_column_name()
    exact_duplicates = filter_by_keys(
        docs, DOCUMENT_KEY, duplicate_keys.where("kept"), "left_semi"
    )
    deduplicated = (
        exact_duplicates.withColumn(key_col, expr(DOCUMENT_KEY))
        .dropDuplicates([key_col])
        .drop(key_col)
    )
    return filter_by_keys(docs, DOCUMENT_KEY, duplicate_keys, "left_anti").union(
        deduplicated
    )
