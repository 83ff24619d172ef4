"""Customer analytics and graph queries over projects and people."""

from pyspark.sql import DataFrame, SparkSession

from effortbook.analytics import customers, networks
from effortbook.sources.tables import read_tracker_data


def customer_directory(spark: SparkSession, source: str) -> DataFrame:
    """Return the mailing list of contacts and supervisors, with their associated projects."""
    return customers.customer_directory(*read_tracker_data(spark, source))


def customer_retention(spark: SparkSession, source: str) -> DataFrame:
    """Return yearly customer retention, with cohorts defined by starting year."""
    return customers.customer_retention(*read_tracker_data(spark, source))


def approx_customer_reach(spark: SparkSession, source: str) -> DataFrame:
    """Return the approximate distinct count of customers served per top-level unit and year."""
    return customers.approx_customer_reach(*read_tracker_data(spark, source))


def customer_groups(spark: SparkSession, source: str) -> DataFrame:
    """Group customers that are connected through shared projects."""
    return customers.customer_groups(*read_tracker_data(spark, source))


def duplicate_chain_totals(spark: SparkSession, source: str) -> DataFrame:
    """Resolve chains of duplicate issues to their canonical project and sum their time."""
    return networks.duplicate_chain_totals(*read_tracker_data(spark, source))


def key_people_rank(spark: SparkSession, source: str) -> DataFrame:
    """Score staff by their centrality in the graph of people and projects."""
    return networks.key_people_rank(*read_tracker_data(spark, source))
