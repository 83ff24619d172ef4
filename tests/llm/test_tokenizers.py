"""Test that token counts, token IDs and decoded text match the reference tokenizer libraries."""

import hashlib
import random

import pyarrow as pa
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer
from tokenizers.models import Unigram

from effortbook.llm.piece_coding import Decoder, Encoder, decode_pieces, encode_pieces
from effortbook.llm.piece_model import load_piece_model
from effortbook.llm.queries import piece_round_trip, token_counts
from effortbook.llm.token_counts import UnigramCounter, count_tokens
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    make_edge_case_rows,
    read_sample_rows,
    write_documents,
)
from tests.support import assert_same_rows, collect_rows

TOKENIZER_VARIANTS = [
    {},
    {"byte_fallback": False},
    {"add_dummy_prefix": False},
    {"remove_extra_whitespaces": True},
]
FRAGMENTS = [
    *"a aa th e ing The 7 . .. -- == é ▁ 😀 ꙮ 日本 <s> </s> <0x41>".split(),
    " ",
    " ",
    " " * 7,
    "\n",
    "\x00",
]


def generate_random_texts():
    rng = random.Random(0)
    texts = ["".join(rng.choices(FRAGMENTS, k=rng.randrange(25))) for _ in range(1_500)]
    return (
        texts
        + EDGE_CASE_TEXTS[1:]
        + [
            "".join(rng.choices("aehnrst", k=length))
            for length in (255, 256, 257, 2_000)
        ]
    )


@pytest.mark.parametrize("variant", TOKENIZER_VARIANTS)
def test_counts_follow_sentencepiece_tie_breaking(model_variant, variant):
    path = model_variant(unigram=True, **variant)
    texts = generate_random_texts()
    counts = UnigramCounter(load_piece_model(path)).count(pa.array(texts))
    assert list(counts) == [
        len(ids) for ids in SentencePieceProcessor(model_file=path).encode(texts)
    ]


@pytest.mark.parametrize("variant", TOKENIZER_VARIANTS[:2])
def test_single_and_batched_counts_match(model_variant, variant):
    counter = UnigramCounter(load_piece_model(model_variant(unigram=True, **variant)))
    texts = generate_random_texts()
    assert [counter.count(pa.array([text]))[0] for text in texts] == list(
        counter.count(pa.array(texts))
    )


@pytest.mark.parametrize("variant", TOKENIZER_VARIANTS)
def test_encoding_and_decoding(model_variant, variant):
    path = model_variant(**variant)
    texts = generate_random_texts()
    rng = random.Random(1)
    model = load_piece_model(path)
    reference = SentencePieceProcessor(model_file=path)
    ids = Encoder(model).encode(pa.array(texts), add_begin=True, add_end=True)
    assert ids.to_pylist() == reference.encode(texts, add_bos=True, add_eos=True)
    assert Decoder(model).decode(ids).to_pylist() == reference.decode(ids.to_pylist())

    # Sequences no encoder would produce: control tokens at arbitrary positions and invalid UTF-8 bytes.
    id_sequences = [
        rng.choices([0, 1, 2, 35, 132, 153, 172, 198, 229, 259, 264, 28705], k=n % 7)
        for n in range(2_000)
    ]
    assert Decoder(model).decode(pa.array(id_sequences)).to_pylist() == [
        reference.decode(sequence) for sequence in id_sequences
    ]


def test_corpus_token_counts_match_reference(spark, sample_data, tmp_path, model_path):
    reference = SentencePieceProcessor(model_file=model_path)
    rows = read_sample_rows(sample_data) + make_edge_case_rows()
    vocabulary = [
        (reference.id_to_piece(n), reference.get_score(n))
        for n in range(len(reference))
    ]
    unigram = Tokenizer(Unigram(vocabulary, unk_id=0, byte_fallback=True))
    expected = [
        (row[0], len(unigram.encode(reference.normalize(row[1] or "")).ids))
        for row in rows
    ]
    assert_same_rows(
        collect_rows(token_counts(spark, write_documents(tmp_path, rows))), expected
    )


def test_corpus_digests_match_reference(spark, sample_data, tmp_path, model_path):
    reference = SentencePieceProcessor(model_file=model_path)
    rows = read_sample_rows(sample_data) + make_edge_case_rows()

    def compute_expected_row(doc_id, text, *_):
        ids = reference.encode(text or "", add_eos=True)
        digests = (
            hashlib.sha256(value.encode()).hexdigest()
            for value in (" ".join(map(str, ids)), reference.decode(ids))
        )
        return (doc_id, len(ids), *digests)

    result_df = piece_round_trip(spark, write_documents(tmp_path, rows))
    assert_same_rows(
        collect_rows(result_df), [compute_expected_row(*row) for row in rows]
    )


@pytest.mark.parametrize(
    "rows", [make_edge_case_rows(), [(1, None)], []], ids=["odd", "only_null", "none"]
)
def test_edge_case_rows_round_trip(spark, model_path, rows):
    model = load_piece_model(model_path)
    result_df = decode_pieces(
        encode_pieces(count_tokens(documents(spark, rows), model), model), model
    )
    expected = [
        (row[0], (row[1] or "").replace("▁", " "), bool(row[1]), 2, "extra")
        for row in rows
    ]
    assert_same_rows(
        collect_rows(
            result_df, "doc_id", "decoded", "n_tokens > 0", "element_at(ids, -1)", "key"
        ),
        expected,
    )


def test_decodes_null_and_unknown_ids(spark, model_path):
    ids_df = spark.sql(
        "SELECT explode(array(NULL, array(), array(264, NULL, 99999, -1))) AS ids"
    )
    assert collect_rows(
        decode_pieces(ids_df, load_piece_model(model_path)), "decoded"
    ) == [("",), ("",), ("a" + " ⁇ " * 3,)]


def test_encoder_requires_bpe_model(model_variant):
    with pytest.raises(ValueError, match="BPE"):
        Encoder(load_piece_model(model_variant(unigram=True)))
