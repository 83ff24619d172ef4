"""Turn raw documents into token IDs for training: filter, deduplicate, redact, mix and encode.

Each stage takes the Spark session, the previous stage's output, and the input table directory. All
stages except the last preserve the document schema. The first stage drops null or empty text, and the
second keeps one copy of each duplicate row. Nulls in other columns are treated as ordinary values,
extra columns are passed through, and empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, size

from effortbook.llm.frames import temp_column_name
from effortbook.llm.mixing import mix_documents, plan_mix
from effortbook.llm.near_duplicates import drop_near_duplicates
from effortbook.llm.piece_coding import encode_pieces
from effortbook.llm.quality_rules import drop_low_quality
from effortbook.llm.queries import MIX_CONFIG, read_corpus_table, load_tokenizer
from effortbook.llm.secret_scan import redact_secrets
from effortbook.workspace import write_through


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the fixed quality rules or are outliers for their language and source."""
    return drop_low_quality(docs)


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the lowest ID in each cluster of exact and near duplicates."""
    return drop_near_duplicates(docs)


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets with a placeholder and recompute `n_chars` where the text changed."""
    original_text_col = temp_column_name()
    redacted = redact_secrets(docs.withColumn(original_text_col, col("text")))
    return redacted.withColumn(
        "n_chars", expr(f"IF(text <=> {original_text_col}, n_chars, length(text))")
    ).drop(original_text_col)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample each source to its target weight. Each output partition is a shuffled shard."""
    return mix_documents(docs, plan_mix(docs, MIX_CONFIG))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace `text` with its EOS-terminated SentencePiece `ids` and the token count `n_tokens`."""
    return (
        encode_pieces(docs, load_tokenizer())
        .withColumn("n_tokens", size("ids").cast("long"))
        .drop("text")
    )


STAGES = [
    ("quality_rules", filter_quality),
    ("near_duplicates", deduplicate),
    ("secret_scan", redact),
    ("source_mix", mix),
    ("sentencepiece", encode),
]


def run_pipeline(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents` in `sf_dir`, writing each result to shared storage and reading it back."""
    docs = read_corpus_table(spark, sf_dir)
    for _, stage in STAGES:
        docs = write_through(stage(spark, docs, sf_dir))
    return docs
