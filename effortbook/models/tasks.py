"""Naive Bayes classifier that suggests task labels from a project's title and description."""

import logging

from pyspark.ml import PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, IndexToString, SQLTransformer, StringIndexer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_max

from effortbook.functions.labels import label_values
from effortbook.models.features import validate_model_size, words
from effortbook.workspace import materialize

# Number of feature hashing buckets for words. The model stores one parameter per task and bucket.
_NUM_HASH_BUCKETS = 2**13

# Keep smoothing low, since a task with few examples leaves most buckets empty.
_SMOOTHING = 0.05

TASKS = f"array_except({label_values('labels', 'task')}, array(''))"

_log = logging.getLogger(__name__)


def fit_tasks(issues: DataFrame) -> PipelineModel:
    """Fit the classifier on issues with task labels. Raises `ValueError` if the model would exceed the size limit."""
    text = "concat_ws(' ', title, description)"
    tokenizer = SQLTransformer(
        statement=f"SELECT *, array_distinct({words(text)}) AS terms FROM __THIS__"
    )
    labelled = (
        tokenizer.transform(issues)
        .selectExpr("terms", f"{TASKS} AS tasks")
        .where("size(tasks) > 0")
    )
    examples = materialize(
        labelled.selectExpr(
            "terms", "1 / size(tasks) AS weight", "explode(tasks) AS task"
        )
    )
    num_tasks = examples.select("task").distinct().count()
    if not num_tasks:
        _log.warning(
            "There are no projects with tasks to learn from, so the model suggests none."
        )
        return PipelineModel([])
    validate_model_size(num_tasks * _NUM_HASH_BUCKETS, f"{num_tasks:,} tasks")
    hashing_tf = HashingTF(
        inputCol="terms", outputCol="features", numFeatures=_NUM_HASH_BUCKETS
    )
    indexer = StringIndexer(inputCol="task", outputCol="label").fit(examples)
    classifier = NaiveBayes(weightCol="weight", smoothing=_SMOOTHING).fit(
        hashing_tf.transform(indexer.transform(examples))
    )
    label_decoder = IndexToString(
        inputCol="prediction", outputCol="suggested_task", labels=indexer.labels
    )
    return PipelineModel([tokenizer, hashing_tf, classifier, label_decoder])


def suggest_tasks(model: PipelineModel, issues: DataFrame) -> DataFrame:
    """Add the most likely task as `suggested_task` and its probability as `confidence` (null and 0 if untrained)."""
    if not model.stages:
        return issues.selectExpr(
            "*", "CAST(NULL AS STRING) AS suggested_task", "0D AS confidence"
        )
    confidence = F.round(array_max(vector_to_array("probability")), 6)
    return model.transform(issues).select(
        *issues.columns, "suggested_task", confidence.alias("confidence")
    )
