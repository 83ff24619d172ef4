"""Shared support for streaming jobs: checkpointing, batch IDs and idempotent table commits."""

from abc import ABC, abstractmethod
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from effortbook.operators.joins import anti_join
from effortbook.sources.batch_table import (
    INITIAL_LOAD,
    BatchTable,
    build_pruning_predicate,
)
from effortbook.workspace import materialize


def append_new_notes(
    table: BatchTable, notes_df: DataFrame, batch_id: int
) -> DataFrame:
    """Deduplicate `notes_df`, then append and return the notes that are not already in the table.

    Duplicates can arrive arbitrarily late, so the table itself is the deduplication state, read with a pruning predicate.
    """
    distinct_df = materialize(notes_df.distinct())
    existing_df = table.read(
        batch_id,
        build_pruning_predicate(
            distinct_df, list(dict.fromkeys([*table.sorted_by, "note_id"]))
        ),
    )
    return table.commit(anti_join(distinct_df, existing_df.select("note_id")), batch_id)


class StreamingJob(ABC):
    """Base class for jobs that store their checkpoint and tables in `base_dir` and resume from there on restart.

    Spark replays the last micro-batch after a restart. `apply` must therefore read its tables as they were
    `before` that batch, and a table that has already committed the batch skips the write.
    """

    def __init__(self, spark: SparkSession, base_dir: str) -> None:
        self.spark = spark
        self.folder = base_dir

    def table(
        self,
        name: str,
        schema: StructType,
        key_columns: Sequence[str] = (),
        order: Sequence[str] = (),
    ) -> BatchTable:
        """Return a table in the job's directory, sorted by `order` if given and otherwise by its key columns."""
        return BatchTable(
            self.spark, f"{self.folder}/{name}", schema, key_columns, sorted_by=order
        )

    @abstractmethod
    def prepare(self, source_df: DataFrame) -> DataFrame:
        """Apply the streaming transformations that run before `foreachBatch`."""

    @abstractmethod
    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Update the tables with one micro-batch of prepared rows."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the stored result as of the last completed batch."""

    def start(
        self, source_df: DataFrame, **trigger_options: str | bool
    ) -> StreamingQuery:
        """Start the job, optionally with a trigger such as `processingTime="5 minutes"`."""
        writer = (
            self.prepare(source_df)
            .writeStream.outputMode("update")
            .option("checkpointLocation", f"{self.folder}/checkpoint")
            .foreachBatch(
                lambda batch_df, epoch_id: self.apply(
                    batch_df, INITIAL_LOAD + 1 + epoch_id
                )
            )
        )
        return (
            writer.trigger(**trigger_options) if trigger_options else writer
        ).start()

    def catch_up(self, source_df: DataFrame) -> DataFrame:
        """Process all available input, then stop and return the result."""
        self.start(source_df, availableNow=True).awaitTermination()
        return self.result()
