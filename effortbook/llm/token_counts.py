"""Token counting for unigram tokenizers, without materializing the tokens.

An Aho-Corasick automaton finds every piece that occurs in a word. The Viterbi forward pass then tracks
only the best score and its token count at each character, so no backtracking is needed.
"""

from itertools import chain, pairwise

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from effortbook.llm.arrays import (
    offsets_to_row_indices,
    concat_ranges,
    row_sums,
    run_starts,
)
from effortbook.llm.frames import BATCH_BYTES, with_computed_columns
from effortbook.llm.piece_model import PieceModel, flatten_characters

# An out-of-vocabulary character scores this much below the lowest-scoring piece.
_UNKNOWN_PENALTY = 10.0

# One vectorized step costs as much as processing this many matches in a scalar loop.
_MATCHES_PER_STEP = 64


class UnigramCounter:
    """Token counter backed by precomputed lookup tables for one model."""

    def __init__(self, model: PieceModel):
        self.model = model
        self.matcher = ahocorasick.Automaton()
        self.lengths = np.ones(len(model.scores), np.int64)
        for piece, piece_id in model.pieces.items():
            self.matcher.add_word(piece, piece_id)
            self.lengths[piece_id] = len(piece)
        self.matcher.make_automaton()
        self.scores = model.scores.copy()
        self.scores[model.unknown_id] = (
            model.scores[list(model.pieces.values())].min() - _UNKNOWN_PENALTY
        )

    def _matches(
        self, text: str, positions: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the end index and piece ID of each match within a word, sorted by end position in the word.

        Matches ending at the same character are adjacent, longest first, and the last is a single character.
        """
        ends, piece_ids = (
            np.fromiter(chain.from_iterable(self.matcher.iter(text)), np.int64)
            .reshape(-1, 2)
            .T
        )
        lengths = self.lengths[piece_ids]
        within_word = np.flatnonzero(lengths <= positions[ends])
        unknown_indices = np.delete(np.arange(len(text)), ends[lengths == 1])
        ends = np.append(ends[within_word], unknown_indices)
        piece_ids = np.append(
            piece_ids[within_word], np.full(len(unknown_indices), self.model.unknown_id)
        )
        order = np.argsort(ends, kind="stable")
        order = order[np.argsort(positions[ends[order]], kind="stable")]
        return ends[order], piece_ids[order]

    def _count_words(self, words: pa.Array) -> pa.Array:
        """Count the tokens in each word, vectorizing across words one character position at a time.

        Falls back to a scalar loop once only a few long words remain, as in scripts written without spaces.
        """
        text, widths, offsets = flatten_characters(words)
        positions = concat_ranges(1, np.diff(offsets))
        positions = positions.astype(np.min_scalar_type(positions.max(initial=0)))
        ends, piece_ids = self._matches(text, positions)

        # Each word has one lattice node before its first character and one after every character.
        targets = ends + offsets_to_row_indices(offsets)[ends] + 1
        sources = targets - self.lengths[piece_ids]
        scores = self.scores[piece_ids]
        best_scores = np.full(len(text) + len(words), -np.inf)
        best_scores[offsets[:-1] + np.arange(len(words))] = 0
        counts = np.zeros(len(best_scores), np.int64)
        after_unknown = np.zeros(len(best_scores), bool)
        step_offsets = np.append(run_starts(positions[ends]), len(ends))
        num_vectorized_steps = (
            np.flatnonzero(np.diff(step_offsets) >= _MATCHES_PER_STEP).max(initial=-1)
            + 1
        )
        for start, end in pairwise(step_offsets[: num_vectorized_steps + 1]):
            step_targets = targets[start:end]
            path_scores = best_scores[sources[start:end]] + scores[start:end]
            np.maximum.at(best_scores, step_targets, path_scores)
            tied_edges = start + np.flatnonzero(
                path_scores == best_scores[step_targets]
            )
            best_edges = tied_edges[run_starts(targets[tied_edges])]
            after_unknown[targets[best_edges]] = is_unknown = (
                piece_ids[best_edges] == self.model.unknown_id
            )
            unknown_count = (
                ~after_unknown[sources[best_edges]]
                if self.model.byte_ids is None
                else widths[ends[best_edges]]
            )
            counts[targets[best_edges]] = counts[sources[best_edges]] + np.where(
                is_unknown, unknown_count, 1
            )

        tail = slice(step_offsets[num_vectorized_steps], None)
        has_byte_fallback = self.model.byte_ids is not None
        matches = (
            sources[tail],
            targets[tail],
            scores[tail],
            piece_ids[tail] == self.model.unknown_id,
            widths[ends[tail]],
        )
        score_view, count_view, unknown_view = map(
            memoryview, (best_scores, counts, after_unknown)
        )
        for source, target, score, is_unknown, width in zip(*map(memoryview, matches)):
            if score_view[source] + score > score_view[target]:
                unknown_count = width if has_byte_fallback else not unknown_view[source]
                score_view[target], unknown_view[target] = (
                    score_view[source] + score,
                    is_unknown,
                )
                count_view[target] = count_view[source] + (
                    unknown_count if is_unknown else 1
                )
        return pa.array(counts[offsets[1:] + np.arange(len(words))])

    def count(self, texts: pa.Array) -> np.ndarray:
        """Return the number of tokens in each text."""
        counts, offsets = self.model.map_words(texts, self._count_words)
        return row_sums(counts.to_numpy(), offsets)


def count_tokens(docs: DataFrame, model: PieceModel) -> DataFrame:
    """Add `n_tokens`, the token count of the highest-scoring segmentation of `text` under `model`.

    Follows unigram tokenization rules, breaking ties in favor of the path with the longer last piece.
    An out-of-vocabulary character counts as one token per byte if the model has byte fallback; otherwise
    a run of them counts as one token. BOS and EOS tokens are excluded. A BPE model is also treated as a
    unigram vocabulary; use `encode_pieces` to get the tokens produced by its merges.

    Null or empty text yields 0. No rows are dropped or truncated, and an existing `n_tokens` column is replaced.
    """
    counter = UnigramCounter(model)
    return with_computed_columns(
        docs,
        lambda texts: [counter.count(texts)],
        "n_tokens long",
        chunk_size=BATCH_BYTES,
    )
