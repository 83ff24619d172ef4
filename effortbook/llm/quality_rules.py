"""Filter documents using fixed quality rules and per-group outlier detection, entirely in Spark SQL.

Text statistics vary by language and source, so each group gets its own robust mean and covariance over
six features. Each estimate uses only the most concentrated subset of its group, so outliers cannot inflate it.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from effortbook.llm.chi_square import chi_square_quantile
from effortbook.llm.frames import filter_by_keys
from effortbook.llm.robust_fit import fit_robust_covariance, squared_distance
from effortbook.llm.text_statistics import text_statistics
from effortbook.operators.joins import (
    build_key_set,
    get_latest_records,
    lookup,
    semi_join,
)
from effortbook.workspace import write_through

_KEY = "struct(doc_id, struct(lang, source) AS peers, xxhash64(text) AS text_hash)"

# Grouping levels in fallback order: language and source, language only, whole corpus.
_SCOPES = """array(
    named_struct('breadth', 0, 'lang', peers.lang, 'source', peers.source),
    named_struct('breadth', 1, 'lang', peers.lang, 'source', NULL),
    named_struct('breadth', 2, 'lang', NULL, 'source', NULL))"""

# Maps each feature to its minimum standard deviation. The arcsine square root transform stabilizes the
# variance of a proportion. Repetition features get higher minimums because good texts sometimes repeat too.
_OUTLIER_FEATURES = {
    "ln(word_chars / n_words)": 0.1,
    "asin(sqrt(n_symbols / word_chars))": 0.04,
    "asin(sqrt(n_capitals / word_chars))": 0.06,
    "asin(sqrt(n_stutters / n_words))": 0.08,
    "asin(sqrt(n_dup_lines / n_words))": 0.08,
    "asin(sqrt(n_repeat_words / n_words))": 0.2,
}


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for the fixed quality rules and for outlier detection.

    A text fails the fixed rules with fewer than `min_words` words, or over `max_repeat_percent` in repeated
    passages. Other texts are tested for outliers at the `significance` level, using an estimate fitted on the
    `support` fraction of their group. A language and source group with fewer than `min_peers` distinct
    documents falls back to its language, then to the whole corpus.
    """

    min_words: int = 20
    max_repeat_percent: int = 30
    significance: float = 0.0001
    support: float = 0.6
    min_peers: int = 50

    def __post_init__(self):
        if not (
            0.5 <= self.support < 1
            and 0 < self.significance < 1
            and self.min_words >= 1
        ):
            raise ValueError(
                f"Need 0.5 <= support < 1, 0 < significance < 1 and min_words >= 1, not {self}."
            )


def _find_narrowest_scopes(distinct_features: DataFrame, min_peers: int) -> DataFrame:
    """Map each `peers` group to its narrowest `scope` with at least `min_peers` documents, if one exists."""
    scopes = (
        distinct_features.groupBy("peers")
        .count()
        .selectExpr("*", f"explode({_SCOPES}) AS scope")
    )
    eligible_scopes = (
        scopes.groupBy("scope")
        .agg(F.sum("count").alias("size"))
        .where(f"size >= {min_peers}")
    )
    return get_latest_records(
        lookup(scopes, eligible_scopes, ["scope"]).select("peers", "scope"),
        ["peers"],
        ["-scope.breadth"],
    )


def _apply_quality_rules(docs: DataFrame, rules: QualityRules) -> DataFrame:
    fail_condition = f"n_words < {rules.min_words} OR 100 * n_repeat_words > {rules.max_repeat_percent} * n_words"
    stats = write_through(
        docs.selectExpr(f"{_KEY} AS key", f"inline(array({text_statistics('text')}))")
    )
    features = stats.selectExpr(
        "*", "key.peers", f"{fail_condition} AS base_failed"
    ).selectExpr(
        "*", f"IF(base_failed, NULL, array({', '.join(_OUTLIER_FEATURES)})) AS x"
    )

    # Deduplicate so that a heavily duplicated document cannot dominate the estimate.
    distinct_features = write_through(
        features.where("NOT base_failed").select("peers", "x").distinct()
    )
    scopes = write_through(_find_narrowest_scopes(distinct_features, rules.min_peers))
    points = semi_join(
        distinct_features.selectExpr(f"explode({_SCOPES}) AS scope", "x"),
        build_key_set(scopes, ["scope"]),
    )
    estimates = fit_robust_covariance(
        points, list(_OUTLIER_FEATURES.values()), rules.support, rules.min_peers
    )
    group_estimates = lookup(scopes, estimates, ["scope"])

    max_distance = (
        chi_square_quantile(1 - rules.significance, len(_OUTLIER_FEATURES)) ** 0.5
    )
    return (
        lookup(features, write_through(group_estimates), ["peers"], "left")
        .selectExpr(
            *stats.columns,
            "base_failed",
            f"sqrt({squared_distance(len(_OUTLIER_FEATURES))}) AS distance",
        )
        .selectExpr(
            "*",
            f"NOT base_failed AND coalesce(distance <= {max_distance}D, true) AS kept",
        )
    )


def evaluate_quality(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return each row's `doc_id`, `text_statistics`, `base_failed`, Mahalanobis `distance` and `kept` flag.

    A null text has no words and fails. A null `lang` or `source` is a regular grouping value. The distance is
    null if the text fails the fixed rules, or if the corpus is too small for an estimate, in which case only the
    fixed rules apply. Duplicate rows and null ids are evaluated normally, and other columns are ignored.
    """
    return _apply_quality_rules(
        docs.select("doc_id", "lang", "source", "text"), rules
    ).selectExpr("key.doc_id", "* EXCEPT (key)")


def drop_low_quality(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return the rows that pass `evaluate_quality`, preserving all input columns."""
    evaluated = _apply_quality_rules(
        docs.select("doc_id", "lang", "source", "text"), rules
    )
    return filter_by_keys(
        docs,
        _KEY,
        write_through(evaluated.where("NOT kept").select("key")),
        "left_anti",
    )
