"""Helpers for building small test corpora. All text is synthetic."""

import random
import re

import pyarrow as pa
import pyarrow.parquet as pq

DOCUMENT_SCHEMA = pa.schema(
    [
        ("doc_id", pa.int64()),
        ("text", pa.string()),
        ("lang", pa.string()),
        ("source", pa.string()),
    ]
    + [("n_chars", pa.int64())]
)

# Names that collide with the operators' output or intermediate columns.
CONFLICTING_COLUMNS = [
    "kept",
    "key",
    "Size",
    "row",
    "score",
    "ids",
    "n_tokens",
    "secrets",
    "shard",
    "x",
    "a.b",
]

_SYLLABLES = (
    "an er th in on re at en nd ti es or te ed is it al ar st to nt ng se ha".split()
)


def words(text):
    """Split text on ASCII whitespace, treating None as empty."""
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lowercase_ascii(text):
    """Lowercase ASCII letters only, treating None as empty."""
    return (text or "").encode().lower().decode()


def generate_prose(seed, num_words=120):
    """Generate sentences of synthetic words mixed with stop words."""
    rng, tokens = random.Random(seed), []
    for position in range(num_words):
        is_stop_word = rng.random() < 0.3
        word = (
            rng.choice("the of and to a in is".split())
            if is_stop_word
            else "".join(rng.choices(_SYLLABLES, k=3))
        )
        tokens.append(
            {0: word.capitalize(), 9: word + ".", 4: word + ","}.get(
                position % 10, word
            )
        )
    return " ".join(tokens)


def replace_random_words(text, seed, num_edits):
    """Replace `num_edits` randomly chosen words with random tokens."""
    rng, tokens = random.Random(seed), text.split()
    for position in rng.sample(range(len(tokens)), num_edits):
        tokens[position] = f"edit{rng.randrange(10**9)}"
    return " ".join(tokens)


def generate_low_quality_text(seed):
    """Generate prose with one of four quality defects, selected by `seed`."""
    clean_words = generate_prose(seed).split()
    return [
        " ".join(word.upper() + "!!" for word in clean_words),
        " ".join(word + "$$$" for word in clean_words),
        " | ".join(word for word in clean_words if len(word) > 4),
        " ".join(word for word in clean_words[:12] for _ in range(7)),
    ][seed % 4]


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r ",
    "One",
    "ÄÖ two\u00a0words\u2003here \x1c 😀ꙮ\x00\ufffd",
    "  spaces   around ▁and▁ inside \n",
    "o" * 3_000 + " " * 1_000 + "日本語のテキスト" * 100,
    generate_prose(0, 30_000),
]


def make_edge_case_rows(first_id=9_000):
    """Build rows covering edge-case texts, a null in each column, a duplicate row and a duplicate ID."""
    rows = [(first_id + n, text) for n, text in enumerate(EDGE_CASE_TEXTS)]
    rows += [(first_id + 50, generate_prose("twice"))] * 2 + [
        (first_id + 51, generate_prose("a")),
        (first_id + 51, generate_prose("b")),
    ]
    return rows + [
        (None, generate_prose("c")),
        (first_id + 52, generate_prose("d"), None, None),
    ]


def make_documents_table(rows):
    """Build an Arrow table from `(doc_id, text[, lang[, source]])` tuples, defaulting to "en" and "web"."""
    full_rows = [
        (*row, *("en", "web")[len(row) - 2 :], row[1] and len(row[1]) or None)
        for row in rows
    ]
    return pa.Table.from_pylist(
        [dict(zip(DOCUMENT_SCHEMA.names, row)) for row in full_rows], DOCUMENT_SCHEMA
    )


def documents(spark, rows):
    """Build a documents DataFrame with up to three partitions and extra columns to test for name collisions."""
    docs_df = spark.createDataFrame(make_documents_table(rows)).coalesce(3)
    return docs_df.selectExpr(
        "*", *(f"'extra' AS `{name}`" for name in CONFLICTING_COLUMNS)
    )


def write_documents(data_dir, rows):
    """Write the rows to `documents.parquet` in `data_dir` and return the directory path."""
    pq.write_table(make_documents_table(rows), f"{data_dir}/documents.parquet")
    return str(data_dir)


def read_sample_rows(data_dir):
    """Read the sample documents as `(doc_id, text, lang, source)` tuples."""
    table = pq.read_table(
        f"{data_dir}/documents.parquet", columns=DOCUMENT_SCHEMA.names[:4]
    )
    return [tuple(row.values()) for row in table.to_pylist()]
