"""Load SentencePiece models and pre-tokenize text into words that can be encoded independently."""

from collections.abc import Callable
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor
from sentencepiece.sentencepiece_model_pb2 import ModelProto, TrainerSpec

from effortbook.llm.arrays import (
    iter_chunk_slices,
    texts_from_buffers,
    texts_to_buffers,
    lengths_to_offsets,
)

# SentencePiece's whitespace marker. This module replaces it with a literal space.
_SPACE_MARK = "▁"

# Chunk size, in bytes, for tokenizing distinct words.
_WORD_CHUNK_BYTES = 1 << 17

_Piece = ModelProto.SentencePiece


@dataclass(frozen=True)
class PieceModel:
    """The vocabulary and settings needed to encode text with a SentencePiece model.

    `pieces` maps each normal piece to its id. `scores` and `surfaces` (decoded bytes) are indexed by id.
    Out-of-vocabulary characters are encoded with `byte_ids`, or as `unknown_id` if byte fallback is disabled.
    """

    pieces: dict[str, int]
    scores: np.ndarray
    surfaces: list[bytes]
    byte_ids: np.ndarray | None
    unknown_id: int
    begin_id: int
    end_id: int
    is_bpe: bool
    adds_space: bool
    trims_spaces: bool
    normaliser: SentencePieceProcessor | None

    def _normalised(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        if self.normaliser is not None:
            texts = pa.array(
                map(self.normaliser.normalize, texts.to_pylist()), pa.large_string()
            )
        data, offsets = texts_to_buffers(pc.replace_substring(texts, _SPACE_MARK, " "))
        if self.normaliser is not None or not self.adds_space:
            return data, offsets
        is_non_empty = np.diff(offsets) > 0
        return np.insert(
            data, offsets[:-1][is_non_empty], ord(" ")
        ), offsets + lengths_to_offsets(is_non_empty)

    def map_words(
        self, texts: pa.Array, tokenize: Callable[[pa.Array], pa.Array]
    ) -> tuple[pa.Array, np.ndarray]:
        """Apply `tokenize` to each word of the normalized `texts`, returning the results and per-text offsets.

        Words include their leading spaces. Pieces never cross word boundaries, so each distinct
        word needs to be tokenized only once.
        """
        data, text_offsets = self._normalised(texts)
        is_space = data == ord(" ")
        is_word_start = np.zeros(len(data) + 1, bool)
        is_word_start[1:-1] = is_space[1:] & ~is_space[:-1]
        is_word_start[text_offsets] = True
        word_offsets = np.flatnonzero(is_word_start)
        words = pc.dictionary_encode(texts_from_buffers(data, word_offsets))
        chunks = list(iter_chunk_slices(words.dictionary, _WORD_CHUNK_BYTES)) or [
            slice(0)
        ]
        results = pa.concat_arrays(
            [tokenize(words.dictionary[chunk]) for chunk in chunks]
        )
        return results.take(words.indices), np.searchsorted(word_offsets, text_offsets)


def flatten_characters(words: pa.Array) -> tuple[str, np.ndarray, np.ndarray]:
    """Return the concatenated `words`, each character's UTF-8 byte length, and per-word character offsets."""
    data, offsets = texts_to_buffers(words)
    char_starts = np.flatnonzero(data >> 6 != 0b10)
    return (
        data.tobytes().decode(),
        np.diff(char_starts, append=len(data)),
        np.searchsorted(char_starts, offsets),
    )


def _decode_surface(piece: _Piece, trainer_spec: TrainerSpec) -> bytes:
    if piece.type == _Piece.BYTE:
        return bytes([int(piece.piece.strip("<>"), 16)])
    special_surfaces = {_Piece.CONTROL: "", _Piece.UNKNOWN: trainer_spec.unk_surface}
    return special_surfaces.get(
        piece.type, piece.piece.replace(_SPACE_MARK, " ")
    ).encode()


def load_piece_model(path: str) -> PieceModel:
    """Load a local `.model` file on the driver. The model is shipped to executors with their tasks.

    Raises `ValueError` for a model with user-defined or unused pieces, or with pieces that span words.
    """
    model_bytes = Path(path).read_bytes()
    proto = ModelProto.FromString(model_bytes)
    processor = SentencePieceProcessor(model_proto=model_bytes)
    trainer_spec = proto.trainer_spec
    normalizer_spec = proto.normalizer_spec
    surfaces = [_decode_surface(piece, trainer_spec) for piece in proto.pieces]
    pieces = {
        surfaces[i].decode(): i
        for i, piece in enumerate(proto.pieces)
        if piece.type == _Piece.NORMAL
    }
    if any(
        piece.type in (_Piece.USER_DEFINED, _Piece.UNUSED) for piece in proto.pieces
    ):
        raise ValueError(
            f"{path} has user-defined or unused pieces, which are not supported."
        )
    if " " not in pieces or any(" " in piece.lstrip(" ") for piece in pieces):
        raise ValueError(
            f"{path} does not start a new piece at the space before each word."
        )

    byte_ids = np.array(
        [processor.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)], np.int32
    )
    return PieceModel(
        pieces=pieces,
        scores=np.array([piece.score for piece in proto.pieces]),
        surfaces=surfaces,
        byte_ids=byte_ids if trainer_spec.byte_fallback else None,
        unknown_id=processor.unk_id(),
        begin_id=processor.bos_id(),
        end_id=processor.eos_id(),
        is_bpe=trainer_spec.model_type == TrainerSpec.BPE,
        adds_space=normalizer_spec.add_dummy_prefix,
        trims_spaces=normalizer_spec.remove_extra_whitespaces,
        normaliser=(
            processor
            if normalizer_spec.precompiled_charsmap
            or normalizer_spec.remove_extra_whitespaces
            else None
        ),
    )
