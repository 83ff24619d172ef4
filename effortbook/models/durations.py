"""Regression models that predict a project's time spent and time saved.

Both targets span orders of magnitude, so both models are ridge regressions on the log-transformed target.
The tracker's own time statistic is the strongest predictor when available. Labels matter far more when it is
missing, so those projects get a second set of label features. With no training data, a model falls back to
that statistic, or to one work day if it is missing.
"""

import logging
from collections.abc import Sequence

from pyspark.ml import PipelineModel
from pyspark.ml.feature import HashingTF, SQLTransformer, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from effortbook.conventions import WORK_DAY
from effortbook.functions.commands import get_commands_by_name
from effortbook.functions.sql import exact_sum
from effortbook.models.features import words
from effortbook.operators.commands import extract_unfiltered_commands
from effortbook.schemas import ISSUE_KEY
from effortbook.workspace import materialize

# Number of feature hashing buckets for labels and words.
_NUM_HASH_BUCKETS = 2**16

# The maximum Spark accepts, so the solver stops on convergence rather than at an iteration limit.
_MAX_SOLVER_ITERATIONS = 2**31 - 1

# Regularization strength as an equivalent number of projects. Shrinks the coefficients of rare labels and words.
_PRIOR_PROJECTS = 10

_log = logging.getLogger(__name__)


def _fit(
    examples: DataFrame, target_col: str, time_fields: Sequence[str], labels_expr: str
) -> PipelineModel:
    """Fit `target_col` on the title, labels and `time_fields` of `time_stats`, listed strongest predictor first."""
    numeric_features = {}
    for field in time_fields:
        numeric_features[f"has_{field}"] = f"IF(time_stats.{field} > 0, 1D, 0D)"
        numeric_features[f"log_{field}"] = (
            f"IF(time_stats.{field} > 0, ln(time_stats.{field} / {WORK_DAY}), 0D)"
        )
    non_null_labels = f"array_compact(coalesce({labels_expr}, array()))"
    fallback_labels = f"IF(time_stats.{time_fields[0]} > 0, array(), transform({non_null_labels}, label -> 'no figure, ' || label))"
    terms = f"array_distinct(concat({non_null_labels}, {fallback_labels}, coalesce({words('title')}, array())))"
    columns = ", ".join(
        f"{expr} AS {name}"
        for name, expr in {**numeric_features, "terms": terms}.items()
    )
    preprocessor = SQLTransformer(statement=f"SELECT *, {columns} FROM __THIS__")

    training = materialize(
        preprocessor.transform(examples).selectExpr(
            *numeric_features, "terms", f"ln({target_col}) AS label"
        )
    )
    num_examples = training.count()
    if not num_examples:
        _log.warning(
            "There are no projects to learn from, so the model answers with %s.",
            time_fields[0],
        )
        fallback_sql = f"SELECT *, ln({WORK_DAY}) + log_{time_fields[0]} AS prediction FROM __THIS__"
        return PipelineModel([preprocessor, SQLTransformer(statement=fallback_sql)])
    feature_stages = [
        HashingTF(
            inputCol="terms", outputCol="term_counts", numFeatures=_NUM_HASH_BUCKETS
        ),
        VectorAssembler(
            inputCols=[*numeric_features, "term_counts"], outputCol="features"
        ),
    ]
    # VectorAssembler stores a name for every bucket in the column metadata. If left in the lineage, those names
    # would be sent to and deserialized by every task in every solver iteration.
    encoded = (
        PipelineModel(feature_stages).transform(training).select("features", "label")
    )
    vectors = materialize(encoded.withMetadata("features", {}))
    reg_param = _PRIOR_PROJECTS / num_examples
    ridge = LinearRegression(
        solver="l-bfgs",
        maxIter=_MAX_SOLVER_ITERATIONS,
        regParam=reg_param,
        standardization=False,
    )
    return PipelineModel([preprocessor, *feature_stages, ridge.fit(vectors)])


def predict_seconds(
    model: PipelineModel, issues: DataFrame, output_col: str
) -> DataFrame:
    """Add the prediction as `output_col`, in whole seconds. The value is finite and at least 1.

    Predictions are rounded to three significant digits, since further digits depend on solver task completion order.
    """
    seconds = "greatest(rint(CAST(format_string('%.2e', least(exp(prediction), 1e18)) AS DOUBLE)), 1)"
    return model.transform(issues).selectExpr(
        *issues.columns, f"{seconds} AS {output_col}"
    )


def fit_effort(issues: DataFrame) -> PipelineModel:
    """Fit the time-spent model on closed issues. Status labels are excluded to avoid target leakage."""
    closed_issues = issues.where("state = 'closed' AND time_stats.total_time_spent > 0")
    labels_expr = "filter(labels, label -> NOT startswith(label, 'Status::'))"
    return _fit(
        closed_issues, "time_stats.total_time_spent", ["time_estimate"], labels_expr
    )


def with_reported_savings(issues: DataFrame, notes: DataFrame) -> DataFrame:
    """Add `reported_s`, the sum of each issue's valid time-saved reports, or null if it has none."""
    reports = extract_unfiltered_commands(
        issues, notes, get_commands_by_name("timesaved")
    )
    savings_by_issue = reports.groupBy(*ISSUE_KEY).agg(
        F.expr(f"{exact_sum('number_value')} AS reported_s")
    )
    return issues.join(savings_by_issue, ISSUE_KEY, "left")


def fit_savings(issues: DataFrame) -> PipelineModel:
    """Fit the time-saved model on issues with positive `reported_s`, as added by `with_reported_savings`."""
    return _fit(
        issues.where("reported_s > 0"),
        "reported_s",
        ["total_time_spent", "time_estimate"],
        "labels",
    )
