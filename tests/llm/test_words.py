"""Test that vectorised word splitting and shingling match a pure Python reference."""

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from effortbook.llm.arrays import iter_chunk_slices
from effortbook.llm.chi_square import chi_square_quantile
from effortbook.llm.frames import with_computed_columns
from effortbook.llm.words import Words, shingle_sets
from tests.llm.corpus import words
from tests.support import get_physical_plan, collect_rows

TEXTS = st.lists(
    st.lists(st.sampled_from(["a", "b", "é", "\x00", "12345678", " ", " ", "\n"])).map(
        "".join
    )
)


@settings(database=None, deadline=None)
@given(TEXTS, st.integers(1, 5))
def test_words_hashes_and_shingles(texts, width):
    actual = Words.of(pa.array(["left out", *texts])[1:])
    expected = [word for text in texts for word in words(text)]
    assert actual.texts().to_pylist() == expected
    assert (
        len(set(zip(expected, actual.hashes())))
        == len(set(expected))
        == len(set(actual.hashes()))
    )

    tokenized = [words(text) for text in texts]
    expected_sets = [
        {
            tuple(tokens[i : i + width])
            for i in range(max(len(tokens) - width + 1, bool(tokens)))
        }
        for tokens in tokenized
    ]
    shingles, offsets = shingle_sets(actual.hashes(), actual.offsets, width)
    assert list(offsets[1:] - offsets[:-1]) == [
        len(shingle_set) for shingle_set in expected_sets
    ]
    assert len(set(shingles)) == len(set().union(*expected_sets))


def test_chunks_preserve_row_boundaries():
    texts = pa.array(["ab", "", "c" * 50, "d", "ef"])
    assert [texts[chunk].to_pylist() for chunk in iter_chunk_slices(texts, 4)] == [
        ["ab", "", "c" * 50],
        ["d", "ef"],
    ]


def test_computed_column_udf_runs_once_and_receives_valid_utf8(spark):
    docs_df = spark.range(1).selectExpr(
        "explode(array(CAST(X'61FF62' AS string), NULL)) AS text"
    )
    computed_df = with_computed_columns(
        docs_df, lambda texts: [texts.to_pylist()], "seen string"
    ).where("seen != 'other'")
    assert collect_rows(computed_df, "seen") == [("a\ufffdb",), ("",)]
    assert get_physical_plan(computed_df).count("ArrowEvalPython") == 1


@pytest.mark.parametrize(
    ("chance", "freedom", "tabled"),
    [(0.95, 1, 3.841), (0.5, 6, 5.348), (0.99, 16, 32.0)],
)
def test_chi_square_quantiles(chance, freedom, tabled):
    assert chi_square_quantile(chance, freedom) == pytest.approx(tabled, abs=0.001)
