"""Base class and shared helpers for streaming jobs.

Owners backdate entries by months, so no job uses a watermark. Instead, each job merges batches into
its tables independently of arrival order. Writes are idempotent: the batch ID is used as the table
version, and each version is written only once. Combined with the query checkpoint, this lets a job
stop at any point and restart without losing or duplicating input. Each batch reads only the table
partitions that its own rows belong to.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from tallyworth.conventions import STANDARD, Conventions
from tallyworth.sinks.keyed_table import KeyedTable
from tallyworth.sources.tables import StreamingTables


class StreamJob(ABC):
    """Base class for streaming jobs. Each needs its own `output_dir` for tables and checkpoints."""

    def __init__(
        self, spark: SparkSession, output_dir: str, conventions: Conventions = STANDARD
    ) -> None:
        self.spark = spark
        self.output_dir = str(output_dir)
        self.conventions = conventions

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the job's main output table as of the last completed batch."""

    @abstractmethod
    def _writers(self, inputs: StreamingTables) -> dict[str, DataStreamWriter]:
        """Return the job's stream writers, keyed by checkpoint name."""

    def start(
        self, inputs: StreamingTables, interval: str | None = None
    ) -> list[StreamingQuery]:
        """Start the queries with trigger `interval` (e.g. "1 minute"), or `availableNow` if unset."""
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        return [
            writer.trigger(**trigger).start(
                checkpointLocation=f"{self.output_dir}/checkpoints/{name}"
            )
            for name, writer in self._writers(inputs).items()
        ]

    def catch_up(self, inputs: StreamingTables) -> DataFrame:
        """Process all new input since the last run, then stop and return the result."""
        queries = self.start(inputs)
        try:
            for query in queries:
                query.awaitTermination()
        finally:
            for query in queries:
                query.stop()
        return self.result()

    def _table(
        self,
        name: str,
        schema: StructType | str,
        keys: Sequence[str],
        **partition_options,
    ) -> KeyedTable:
        return KeyedTable(
            self.spark, f"{self.output_dir}/{name}", schema, keys, **partition_options
        )


def upsert_changes(aggregate: DataFrame, table: KeyedTable) -> DataStreamWriter:
    """Return a writer that upserts the updated rows of a streaming aggregation into `table`."""

    def upsert(batch_df: DataFrame, batch_id: int) -> None:
        if table.has_version(batch_id):
            # A replayed batch must still be fully consumed so that Spark commits its state.
            batch_df.write.format("noop").mode("append").save()
        else:
            table.replace(batch_df, version=batch_id)

    return aggregate.writeStream.outputMode("update").foreachBatch(upsert)
