"""SentencePiece BPE encoding and decoding on flat arrays.

The symbols for a batch of words are stored in one array. In each round, every word merges its leftmost
best-ranked pair, and words with no mergeable pair are excluded from later rounds.
"""

import codecs
import heapq

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame

from effortbook.llm.arrays import (
    texts_to_buffers,
    lengths_to_offsets,
    extract_substrings,
    concat_ranges,
    row_sums,
)
from effortbook.llm.frames import BATCH_BYTES, with_computed_columns
from effortbook.llm.piece_model import PieceModel, flatten_characters

# Each merge in a word takes one round, so words with more characters than this use a heap instead.
_LONGEST_IN_ROUNDS = 256

_ID_BATCH_SIZE = 1 << 20


class Encoder:
    """Encodes text as piece ids using a model's BPE merge tables."""

    def __init__(self, model: PieceModel):
        pieces = model.pieces
        if not model.is_bpe or any(
            character not in pieces for piece in pieces for character in piece
        ):
            raise ValueError(
                "Encoding needs a BPE model that has every character of its pieces as a piece."
            )
        self.model = model
        self.no_piece = len(model.scores)
        char_ids = {
            ord(piece): piece_id
            for piece, piece_id in pieces.items()
            if len(piece) == 1
        }
        pairs = {
            pieces[piece[:split]] * self.no_piece + pieces[piece[split:]]: piece_id
            for piece, piece_id in pieces.items()
            for split in range(1, len(piece))
            if piece[:split] in pieces and piece[split:] in pieces
        }
        # `get_indexer` returns -1 for a missing key, which selects the fallback value at the end of each array.
        self.singles = pd.Index(list(char_ids))
        self.single_ids = np.array([*char_ids.values(), model.unknown_id])
        self.pairs, self.pair_ids = pd.Index(list(pairs)), np.array(
            [*pairs.values(), self.no_piece]
        )
        self.ranks = np.append(
            np.unique(-model.scores, return_inverse=True)[1], self.no_piece
        )
        self.merges = pairs

    def _joined(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return self.pair_ids[self.pairs.get_indexer(left * self.no_piece + right)]

    def _merge_in_rounds(
        self, merged: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> None:
        """Merge the words at `starts` in place. A piece's first character gets its id, and the rest get `no_piece`."""
        positions = concat_ranges(starts, lengths)
        symbols = merged[positions]
        merged[positions] = self.no_piece
        pair_ids = self._joined(symbols, np.roll(symbols, -1))
        pair_ids[lengths_to_offsets(lengths)[1:] - 1] = self.no_piece
        while len(lengths):
            offsets = lengths_to_offsets(lengths)
            priorities = self.ranks[pair_ids] << 32 | np.arange(len(symbols))
            best = np.minimum.reduceat(priorities, offsets[:-1]) & 0xFFFFFFFF
            can_merge = pair_ids[best] != self.no_piece
            keep_mask = np.repeat(can_merge, lengths)
            merged[positions[~keep_mask]] = symbols[~keep_mask]

            best = best[can_merge]
            symbols[best], pair_ids[best], keep_mask[best + 1] = (
                pair_ids[best],
                self.no_piece,
                False,
            )
            inner = best[best + 2 < offsets[1:][can_merge]]
            pair_ids[inner] = self._joined(symbols[inner], symbols[inner + 2])
            inner = best[best > offsets[:-1][can_merge]]
            pair_ids[inner - 1] = self._joined(symbols[inner - 1], symbols[inner])

            idx = np.flatnonzero(keep_mask)
            symbols = symbols[idx]
            pair_ids = pair_ids[idx]
            positions = positions[idx]
            lengths = lengths[can_merge] - 1

    def _merge_from_heap(self, symbols: list[int]) -> list[int]:
        """Apply the same merges as `_merge_in_rounds` to one long word in O(n log n) time."""
        end = len(symbols)
        prev_pos = list(range(-1, end))
        next_pos = list(range(1, end + 1))
        heap = []

        def lookup_merge(pos: int) -> int | None:
            if pos < 0 or next_pos[pos] == end:
                return None
            return self.merges.get(
                symbols[pos] * self.no_piece + symbols[next_pos[pos]]
            )

        def push_candidate(pos: int) -> None:
            if (piece := lookup_merge(pos)) is not None:
                heapq.heappush(heap, (int(self.ranks[piece]), pos, piece))

        for pos in range(end):
            push_candidate(pos)
        while heap:
            _, pos, piece = heapq.heappop(heap)
            if lookup_merge(pos) == piece:
                symbols[pos], symbols[next_pos[pos]] = piece, self.no_piece
                next_pos[pos] = next_pos[next_pos[pos]]
                prev_pos[next_pos[pos]] = pos
                push_candidate(prev_pos[pos])
                push_candidate(pos)
        return symbols

    def _encode_words(self, words: pa.Array) -> pa.Array:
        text, widths, offsets = flatten_characters(words)
        code_points = np.frombuffer(text.encode("utf-32-le"), "<u4").astype(np.int64)
        merged = self.single_ids[self.singles.get_indexer(code_points)]
        starts, lengths = offsets[:-1], np.diff(offsets)
        is_short = lengths <= _LONGEST_IN_ROUNDS
        self._merge_in_rounds(merged, starts[is_short], lengths[is_short])
        for start, end in zip(starts[~is_short], offsets[1:][~is_short]):
            merged[start:end] = self._merge_from_heap(merged[start:end].tolist())

        # Each byte emits at most one id: the piece it starts, or its byte-fallback id if its character is unknown.
        ids = np.repeat(merged, widths)
        is_unknown = ids == self.model.unknown_id
        data, byte_offsets = texts_to_buffers(words)
        emits = (ids != self.no_piece) & (data >> 6 != 0b10)
        if self.model.byte_ids is None:
            emits &= ~(is_unknown & np.roll(is_unknown, 1))
            emits[byte_offsets[:-1]] = True
        else:
            ids[is_unknown] = self.model.byte_ids[data[is_unknown]]
            emits |= is_unknown
        return pa.ListArray.from_arrays(
            lengths_to_offsets(row_sums(emits, byte_offsets)),
            ids[emits].astype(np.int32),
        )

    def encode(
        self, texts: pa.Array, add_begin: bool = False, add_end: bool = False
    ) -> pa.Array:
        """Encode each text as a list of piece ids."""
        words, word_offsets = self.model.map_words(texts, self._encode_words)
        ids = words.values.to_numpy()
        offsets = words.offsets.to_numpy()[word_offsets]
        if add_begin:
            ids = np.insert(ids, offsets[:-1], self.model.begin_id)
            offsets = offsets + np.arange(len(offsets))
        if add_end:
            ids = np.insert(ids, offsets[1:], self.model.end_id)
            offsets = offsets + np.arange(len(offsets))
        return pa.ListArray.from_arrays(offsets, ids)


class Decoder:
    """Decodes piece ids to text using a model's surface forms."""

    def __init__(self, model: PieceModel):
        self.surfaces = pa.array(model.surfaces, pa.large_binary())
        self.is_control = np.array([not surface for surface in model.surfaces])
        self.is_continuation = np.array(
            [b"\x80" <= surface < b"\xc0" for surface in model.surfaces]
        )
        self.skipped_at_start = self.is_control.copy()
        self.skipped_at_start[model.pieces[" "]] = model.trims_spaces
        self.loses_space = np.zeros(len(model.surfaces), bool)
        space_prefixed_ids = [
            piece_id
            for piece, piece_id in model.pieces.items()
            if piece.startswith(" ")
        ]
        self.loses_space[space_prefixed_ids] = model.adds_space or model.trims_spaces

    def decode(self, id_lists: pa.Array) -> pa.Array:
        """Decode each list of piece ids to text."""
        ids = id_lists.flatten().to_numpy()
        offsets = lengths_to_offsets(id_lists.value_lengths().to_numpy())
        data, byte_offsets = texts_to_buffers(self.surfaces.take(ids))
        content_idx = np.append(np.flatnonzero(~self.skipped_at_start[ids]), len(ids))
        first = np.minimum(
            content_idx[np.searchsorted(content_idx, offsets[:-1])], offsets[1:]
        )
        starts = byte_offsets[first]
        ends = byte_offsets[offsets[1:]]
        non_empty = first < offsets[1:]
        starts[non_empty] += self.loses_space[ids[first[non_empty]]]
        texts = extract_substrings(data, starts, ends)

        # Only byte pieces not produced by an encoder can form invalid UTF-8 or a character split by a control id.
        control_idx = np.flatnonzero(self.is_control[ids[:-1]])
        splits = byte_offsets[control_idx[self.is_continuation[ids[control_idx + 1]]]]
        if len(splits) or not _is_valid_utf8(texts):
            parts = (
                np.split(data[a:b], splits[(splits > a) & (splits < b)] - a)
                for a, b in zip(starts, ends)
            )
            return pa.array(
                ["".join(map(_repair_utf8, segments)) for segments in parts],
                pa.large_string(),
            )
        return texts


def _is_valid_utf8(texts: pa.Array) -> bool:
    try:
        texts.validate(full=True)
    except pa.ArrowInvalid:
        return False
    return True


def _repair_utf8(data: np.ndarray) -> str:
    """Decode UTF-8, replacing each invalid byte with its own U+FFFD."""
    return codecs.decode(data, errors="surrogateescape").translate(
        dict.fromkeys(range(0xDC80, 0xDD00), 0xFFFD)
    )


def encode_pieces(
    docs: DataFrame,
    model: PieceModel,
    add_begin: bool = False,
    add_end: bool = True,
    round_trip: bool = False,
) -> DataFrame:
    """Encode the full `text` into an `ids` column, matching the sentencepiece library with sampling disabled.

    With `round_trip`, also add the `decoded` column that `decode_pieces` would produce, in the same pass.
    When two pairs have equal scores, the left one merges first. A null or empty text yields only the requested
    BOS and EOS ids. All rows are preserved, and existing columns with the same names are overwritten.
    """
    if add_begin and model.begin_id < 0 or add_end and model.end_id < 0:
        raise ValueError("The model lacks the begin or end id that is asked for.")
    encoder, decoder = Encoder(model), Decoder(model)

    def encode_batch(texts: pa.Array) -> list[pa.Array]:
        ids = encoder.encode(texts, add_begin, add_end)
        return [ids, decoder.decode(ids)] if round_trip else [ids]

    schema = "ids array<int>, decoded string" if round_trip else "ids array<int>"
    return with_computed_columns(
        docs, encode_batch, schema, chunk_size=BATCH_BYTES // 2
    )


def decode_pieces(df: DataFrame, model: PieceModel) -> DataFrame:
    """Decode `ids` into a `decoded` column, matching the sentencepiece library.

    A null or empty list decodes to an empty string, and null or out-of-range ids are treated as the
    unknown piece. All rows are preserved, and an existing `decoded` column is overwritten.
    """
    decoder = Decoder(model)
    valid_id_expr = (
        f"IF(id BETWEEN 0 AND {len(model.surfaces) - 1}, id, {model.unknown_id})"
    )
    ids_expr = f"coalesce(transform(ids, id -> {valid_id_expr}), array())"
    return with_computed_columns(
        df,
        lambda batch: [decoder.decode(batch)],
        "decoded string",
        ids_expr,
        _ID_BATCH_SIZE,
    )
