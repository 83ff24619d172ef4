"""Entry points that run each corpus operator with production settings, given a session and a table directory."""

import os

from pyspark.sql import DataFrame, SparkSession

from effortbook.functions.sql import is_one_of
from effortbook.llm.language_model import score_texts, train_language_model
from effortbook.llm.mixing import MixConfig, mix_report, plan_mix
from effortbook.llm.near_duplicates import near_duplicate_groups
from effortbook.llm.neighbours import build_index, nearest_neighbours
from effortbook.llm.piece_coding import encode_pieces
from effortbook.llm.piece_model import PieceModel, load_piece_model
from effortbook.llm.quality_model import fit_quality_model, score_quality
from effortbook.llm.quality_rules import evaluate_quality
from effortbook.llm.token_counts import count_tokens
from effortbook.llm.url_filter import UrlRule, evaluate_urls, label_pages
from effortbook.sources.tables import table_path

MIX_CONFIG = MixConfig(weights=(1, 2, 3), budget=1.0, max_epochs=3)

URL_RULES = (
    UrlRule("allow", "com", "/"),
    UrlRule("block", "example.com", "/en/"),
    UrlRule("allow", "www.example.com", "/en/"),
    UrlRule("block", "net", "/es/"),
    UrlRule("block", "net", "/fr/"),
)

# Hold out one in seven documents from language model training for evaluation.
_HOLDOUT_CONDITION = "crc32(CAST(doc_id AS string)) % 7 <=> 2"


def read_corpus_table(
    spark: SparkSession, source: str, name: str = "documents"
) -> DataFrame:
    """Read the `documents`, `pages` or `embeddings` table from the `source` directory."""
    return spark.read.parquet(table_path(spark, source, name))


def load_tokenizer(path: str | None = None) -> PieceModel:
    """The model at `path`, or else `piece_bpe_32k.model` in the folder that `TOKENIZER_DIR` names."""
    return load_piece_model(
        path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    )


def quality_scores(spark: SparkSession, source: str) -> DataFrame:
    """Score each document's quality with a classifier trained on heuristic labels from the same corpus."""
    docs = read_corpus_table(spark, source)
    return score_quality(docs, fit_quality_model(docs)).select(
        "doc_id", "quality_score", "kept"
    )


def near_duplicates(spark: SparkSession, source: str) -> DataFrame:
    """Group exact and near-duplicate documents, flagging the one to keep in each group."""
    return near_duplicate_groups(read_corpus_table(spark, source))


def token_counts(
    spark: SparkSession, source: str, model_path: str | None = None
) -> DataFrame:
    """Count tokens per document using unigram tokenization with the model's pieces and scores."""
    return count_tokens(
        read_corpus_table(spark, source), load_tokenizer(model_path)
    ).select("doc_id", "n_tokens")


def language_model_scores(spark: SparkSession, source: str) -> DataFrame:
    """Return each document's log10 probability under neural and unigram models fitted on the training split."""
    docs = read_corpus_table(spark, source)
    model = train_language_model(docs.where(f"NOT ({_HOLDOUT_CONDITION})"))
    return score_texts(docs, model).selectExpr(
        "doc_id",
        f"{_HOLDOUT_CONDITION} AS held_out",
        "n_tokens",
        "n_known",
        f"{model.counts.total}L AS train_tokens",
        "base_score",
        "score",
    )


def source_mix(spark: SparkSession, source: str) -> DataFrame:
    """Report the number of words each document contributes to the data mix, along with its source's target."""
    return mix_report(plan_mix(read_corpus_table(spark, source), MIX_CONFIG))


def embedding_neighbours(
    spark: SparkSession, source: str, query_step: int = 20, count: int = 20
) -> DataFrame:
    """Find the top `count` neighbours by inner product for each embedding whose id is a multiple of `query_step`."""
    vectors = read_corpus_table(spark, source, "embeddings")
    return nearest_neighbours(
        build_index(vectors), vectors.where(f"vec_id % {query_step} = 0"), count
    )


def piece_round_trip(
    spark: SparkSession, source: str, model_path: str | None = None
) -> DataFrame:
    """Return each document's SentencePiece token count and SHA-256 digests of its token ids and decoded text."""
    return encode_pieces(
        read_corpus_table(spark, source), load_tokenizer(model_path), round_trip=True
    ).selectExpr(
        "doc_id",
        "CAST(size(ids) AS long) AS n_tokens",
        "sha2(array_join(CAST(ids AS array<string>), ' '), 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )


def quality_verdicts(spark: SparkSession, source: str) -> DataFrame:
    """Return each document's text statistics and whether it passes the fixed rules and per-group outlier check."""
    stat_columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    return evaluate_quality(read_corpus_table(spark, source)).select(
        "doc_id", *stat_columns, "base_failed", "kept", "distance"
    )


def url_verdicts(spark: SparkSession, source: str) -> DataFrame:
    """Allow or block each page using the URL rules, falling back to host reputation if no rule matches."""
    return evaluate_urls(
        label_pages(read_corpus_table(spark, source, "pages")), URL_RULES
    )
