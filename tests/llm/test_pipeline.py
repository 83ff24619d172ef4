"""Test that each stage's output propagates through the pipeline. The credential used here is fake."""

from collections import Counter

from sentencepiece import SentencePieceProcessor

import corpus_pipeline
from effortbook.workspace import write_through
from tests.llm.corpus import (
    documents,
    replace_random_words,
    generate_low_quality_text,
    make_edge_case_rows,
    generate_prose,
    write_documents,
)
from tests.support import assert_same_rows, collect_rows


def test_each_stage_produces_expected_output(spark, model_path):
    clean_rows = [
        (n, generate_prose(n, 100 + n), "en", "big" if n % 10 else "small")
        for n in range(100)
    ]
    text_with_secret = generate_prose(200) + " password=correct-horse"
    dirty_rows = [
        (200, text_with_secret, "en", "small"),
        (201, clean_rows[1][1]),
        (202, replace_random_words(clean_rows[2][1], 0, 1)),
        (203, generate_low_quality_text(0)),
    ]
    docs_df = documents(spark, clean_rows + dirty_rows + make_edge_case_rows())
    columns, stage_outputs = docs_df.columns, []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs_df = write_through(stage(spark, docs_df, "unused"))
        assert docs_df.columns == columns
        stage_outputs.append(collect_rows(docs_df, "doc_id", "text", "n_chars"))
    filtered, deduplicated, redacted, mixed = (
        Counter(row[0] for row in rows) for rows in stage_outputs
    )

    expected_counts = Counter(
        [*range(100), 200, 9_007, 9_050, 9_051, 9_051, 9_052, None]
    )
    assert filtered == expected_counts + Counter([201, 202, 9_050])
    assert deduplicated == redacted == expected_counts
    redacted_text = generate_prose(200) + " password=[REDACTED]"
    assert set(stage_outputs[2]) - set(stage_outputs[1]) == {
        (200, redacted_text, len(redacted_text))
    }
    assert mixed[0] == mixed[200] == 3 and set(stage_outputs[3]) <= set(
        stage_outputs[2]
    )

    reference = SentencePieceProcessor(model_file=model_path)
    encoded = collect_rows(
        corpus_pipeline.STAGES[-1][1](spark, docs_df, "unused"),
        "doc_id",
        "ids",
        "n_tokens = size(ids)",
    )
    assert_same_rows(
        encoded,
        [
            (doc_id, reference.encode(text, add_eos=True), True)
            for doc_id, text, _ in stage_outputs[3]
        ],
    )


def test_empty_input(spark, tmp_path):
    result_df = corpus_pipeline.run_pipeline(spark, write_documents(tmp_path, []))
    assert result_df.isEmpty() and result_df.columns == [
        "doc_id",
        "lang",
        "source",
        "n_chars",
        "ids",
        "n_tokens",
    ]
