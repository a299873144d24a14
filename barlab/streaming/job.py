"""Base class for streaming jobs, handling storage location, checkpointing and table maintenance."""

from abc import ABC, abstractmethod
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from barlab.session import ROCKSDB_STATE_SETTINGS, by_default
from barlab.sources.table import Table

# Read cost grows with every commit to a partition since its last compaction.
COMMITS_PER_COMPACTION = 64


class StreamJob(ABC):
    """A streaming job that stores its tables and checkpoint under ``location``.

    A job created with the same location resumes from the checkpoint. The in-flight batch is
    then replayed, so ``apply`` must be idempotent.
    """

    output_mode = "append"

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self.location = location
        self._tables: list[Table] = []

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        """Define the transformations that run in the streaming query, including any stateful ones."""
        return stream_df

    @abstractmethod
    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Update the tables with one micro-batch of the prepared stream."""

    def start(self, stream_df: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start with trigger interval ``every``, e.g. "1 minute"; by default, process available data and stop."""
        writer = self.prepare(stream_df).writeStream.outputMode(self.output_mode)
        writer = (
            writer.trigger(processingTime=every)
            if every
            else writer.trigger(availableNow=True)
        )
        writer = writer.option("checkpointLocation", f"{self.location}/checkpoint")
        with by_default(stream_df.sparkSession, ROCKSDB_STATE_SETTINGS):
            return writer.foreachBatch(self._take).start()

    def run(self, stream_df: DataFrame, every: str | None = None) -> None:
        """Start the job and block until it terminates."""
        self.start(stream_df, every).awaitTermination()

    def maintain(self, table: Table) -> Table:
        """Create ``table`` if it does not exist and register it for periodic compaction."""
        self._tables.append(table.create())
        return table

    def own_table(
        self,
        name: str,
        schema: str,
        key: tuple[str, ...],
        partitions: Mapping[str, str] | None = None,
    ) -> Table:
        """Create or open a table under the job's location and register it for compaction."""
        location = f"{self.location}/{name}"
        return self.maintain(Table(self.spark, location, schema, key, partitions or {}))

    def _take(self, batch_df: DataFrame, batch_id: int) -> None:
        self.apply(batch_df, batch_id)
        for table in self._tables:
            table.compact(COMMITS_PER_COMPACTION)
