"""SparkSession setup with the recommended configuration. Job results do not depend on these settings."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

RECOMMENDED_SETTINGS = {
    # Let adaptive query execution handle skewed join keys.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Use a shuffled hash join to avoid sorting notes when every issues partition is below this size.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    # Prevent checkpoint files from accumulating in long-running jobs.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # A refresh generates more classes than the default cache size of 100, and streams reuse theirs in every batch.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # The jobs run unattended, so the Spark UI is not needed.
    "spark.ui.enabled": "false",
}


def start_session(
    app_name: str = "effortbook", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get the active session or create one on the master set by `spark-submit`. `settings` override the defaults."""
    return (
        SparkSession.builder.appName(app_name)
        .config(map={**RECOMMENDED_SETTINGS, **(settings or {})})
        .getOrCreate()
    )
