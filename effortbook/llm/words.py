"""Word tokenization on ASCII whitespace, for Spark SQL expressions and Arrow columns."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from effortbook.functions.sql import literal
from effortbook.llm.arrays import (
    texts_to_buffers,
    mix64,
    lengths_to_offsets,
    offsets_to_row_indices,
    extract_substrings,
    concat_ranges,
)

WORD_PATTERN = literal(r"[^\x20\x09-\x0D]+")

_BLOCK_BYTES = 8
_BLOCK_MASKS = np.array(
    [(1 << 8 * length) - 1 for length in range(_BLOCK_BYTES + 1)], np.uint64
)


def extract_words(text: str) -> str:
    """Return a SQL expression that splits `text` into an array of words. Null input yields an empty array."""
    return f"regexp_extract_all(coalesce({text}, ''), {WORD_PATTERN}, 0)"


@dataclass(frozen=True)
class Words:
    """The words in a batch of texts, stored as byte ranges in a shared buffer with per-text offsets."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Words":
        """Split `texts` into words. The input must not contain nulls."""
        data, byte_offsets = texts_to_buffers(texts)
        in_word = (data != 0x20) & ((data < 0x09) | (data > 0x0D))
        continues_word = np.zeros(len(data) + 1, bool)
        continues_word[1:-1] = in_word[1:] & in_word[:-1]
        continues_word[byte_offsets] = False
        starts = np.flatnonzero(in_word & ~continues_word[:-1])
        return cls(
            data,
            starts,
            np.flatnonzero(in_word & ~continues_word[1:]) + 1,
            np.searchsorted(starts, byte_offsets),
        )

    def texts(self) -> pa.Array:
        """Return the words as a flat Arrow array."""
        return extract_substrings(self.data, self.starts, self.ends)

    def hashes(self) -> np.ndarray:
        """Compute a 64-bit hash of each word, reading eight bytes at a time."""
        padded = np.append(self.data, np.zeros(_BLOCK_BYTES, np.uint8))
        blocks = np.ndarray(len(self.data), "<u8", padded, strides=(1,))
        lengths = self.ends - self.starts
        hashes = _hash_blocks(blocks[self.starts], lengths)
        long_words = np.flatnonzero(lengths > _BLOCK_BYTES)
        extra_blocks = (lengths[long_words] - 1) // _BLOCK_BYTES
        indices = np.repeat(long_words, extra_blocks)
        byte_offsets = _BLOCK_BYTES * concat_ranges(1, extra_blocks)
        np.add.at(
            hashes,
            indices,
            _hash_blocks(
                blocks[self.starts[indices] + byte_offsets],
                lengths[indices] - byte_offsets,
            ),
        )
        return hashes


def _hash_blocks(blocks: np.ndarray, bytes_left: np.ndarray) -> np.ndarray:
    return mix64(
        mix64(blocks & _BLOCK_MASKS.take(bytes_left, mode="clip"))
        + bytes_left.astype(np.uint64)
    )


def shingle_sets(
    hashes: np.ndarray, offsets: np.ndarray, shingle_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted, deduplicated shingle hashes of each text, along with the per-text offsets.

    A text with fewer than `shingle_size` words yields one shingle of all its words, or none if it has no words.
    """
    lengths = np.diff(offsets)
    padded = np.zeros(len(hashes) + shingle_size * (len(lengths) + 1), np.uint64)
    padded[np.arange(len(hashes)) + shingle_size * offsets_to_row_indices(offsets)] = (
        hashes
    )
    window_hashes = np.zeros(len(padded) - shingle_size, np.uint64)
    for shift, multiplier in enumerate(mix64(np.arange(shingle_size)) | np.uint64(1)):
        window_hashes += padded[shift : shift - shingle_size] * multiplier

    counts = np.maximum(lengths - shingle_size + 1, np.minimum(lengths, 1))
    shingles = mix64(
        window_hashes[
            concat_ranges(offsets[:-1] + shingle_size * np.arange(len(lengths)), counts)
        ]
    )
    shingle_offsets = lengths_to_offsets(counts)
    for start, end in zip(shingle_offsets[:-1].tolist(), shingle_offsets[1:].tolist()):
        shingles[start:end].sort()
    is_first = np.ones(len(shingles) + 1, bool)
    is_first[1:-1] = shingles[1:] != shingles[:-1]
    is_first[shingle_offsets] = True
    return shingles[is_first[:-1]], shingle_offsets - np.searchsorted(
        np.flatnonzero(~is_first), shingle_offsets
    )
