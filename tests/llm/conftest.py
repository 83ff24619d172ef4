"""Fixtures for the sample tokenizer model and its variants."""

import os
from pathlib import Path

import pytest
from sentencepiece.sentencepiece_model_pb2 import ModelProto


@pytest.fixture(scope="session")
def model_path():
    """Return the path to a SentencePiece BPE model with byte fallback."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


@pytest.fixture
def model_variant(model_path, tmp_path):
    """Return a factory that writes a model with the same vocabulary but different settings and returns its path."""

    def write_variant(unigram=False, byte_fallback=True, **normalizer_options):
        proto = ModelProto.FromString(Path(model_path).read_bytes())
        proto.trainer_spec.byte_fallback = byte_fallback
        for name, value in normalizer_options.items():
            setattr(proto.normalizer_spec, name, value)
        if unigram:
            proto.trainer_spec.model_type = proto.trainer_spec.UNIGRAM
        for piece_id, piece in enumerate(proto.pieces):
            # Using only a few integer scores makes ties common and keeps sums exact in SentencePiece's float32.
            if unigram and piece.type == piece.NORMAL:
                piece.score = -1 - piece_id % 4
            if piece.type == piece.BYTE and not byte_fallback:
                piece.type = piece.CONTROL
        (tmp_path / "variant.model").write_bytes(proto.SerializeToString())
        return str(tmp_path / "variant.model")

    return write_variant
