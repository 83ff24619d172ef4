"""Test that compiled automata match the same strings as Python's `re` module. All credentials here are fake."""

import hashlib
import random
import re
from itertools import product

import numpy as np
import pyarrow as pa
import pytest

from effortbook.llm.automata import compile_patterns
from tests.llm.corpus import documents

FRAGMENTS = [
    *"password passwd SECRET toKen api_key ApiKey toKen=token AKIA ABCDEFGH 01234567 deadbeef é 😀 K".split(),
    *"""= : " ' . / _ - @ :// ghp_ xoxb- eyJ .eyJ AIza sk_live_ glpat- Bearer to\u212aen""".split(),
    *(
        " ",
        " ",
        "\n",
        "0" * 16,
        "-----BEGIN PRIVATE KEY-----",
        "-----END PRIVATE KEY-----",
    ),
]


@pytest.mark.parametrize(
    "pattern",
    ["(a|b)*abb", "a{2,3}(bc?)+", "(?i:A)[^a]{2,}", "(a*b?)+c", "(|a)(b|ca)*"],
)
@pytest.mark.parametrize("backwards", [False, True])
def test_automaton_agrees_with_re_fullmatch(pattern, backwards):
    automaton = compile_patterns([pattern], backwards)
    for text in (
        "".join(letters)
        for length in range(6)
        for letters in product("abc", repeat=length)
    ):
        data = np.frombuffer(text[:: -1 if backwards else 1].encode(), np.uint8)
        assert (len(text) in automaton.match_ends(data, 0)) == bool(
            re.fullmatch(pattern, text)
        )


def test_automata_are_minimal():
    assert len(compile_patterns(["abb"], anywhere=True).moves) == 4
    assert (
        len(compile_patterns(["(a|aa|aaa)+"]).moves)
        == len(compile_patterns(["a+"]).moves)
        == 3
    )


def test_rejects_backreferences():
    with pytest.raises(ValueError, match="GROUPREF"):
        compile_patterns([r"(a)\1"])
