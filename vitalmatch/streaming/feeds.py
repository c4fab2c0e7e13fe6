"""Read landing directories as streams and start queries that resume from checkpoints."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from vitalmatch.operators.cleaning import standardize_deaths
from vitalmatch.sources.layouts import DEATH_2020_SCHEMA, PATIENT_EXTRACT_SCHEMA
from vitalmatch.sources.scratch import materialize, scratch_scope


@dataclass(frozen=True)
class StreamConfig:
    """Checkpoint and trigger settings for a streaming query.

    Attributes:
        progress: Checkpoint location in shared storage. Restarting a query with the same
            location resumes it.
        interval: Trigger interval, such as ``"10 minutes"``. If unset, the query processes all
            available data and then stops, which suits scheduled jobs.
        files_per_batch: Maximum number of files to read from a landing directory per micro-batch.
    """

    progress: str
    interval: str | None = None
    files_per_batch: int | None = None

    def read(self, spark: SparkSession, path: str, schema: StructType) -> DataFrame:
        """Read the Parquet files in a landing directory as a stream."""
        reader = spark.readStream.schema(schema)
        if self.files_per_batch:
            reader = reader.option("maxFilesPerTrigger", self.files_per_batch)
        return reader.parquet(path)

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        """Return a stream writer with the configured trigger and checkpoint location."""
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        return stream.writeStream.trigger(**trigger).option(
            "checkpointLocation", self.progress
        )

    def for_each_batch(
        self, stream: DataFrame, handler: Callable[[DataFrame, str], None]
    ) -> StreamingQuery:
        """Start a query that calls ``handler`` with each micro-batch and a replay-stable tag.

        Each batch is materialized first. This lets the handler reread it while streaming state is
        updated only once, and moves it to the caller's session, where AQE is enabled.
        """
        spark = stream.sparkSession

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            with scratch_scope():
                handler(
                    materialize(batch_df, spark), f"batch {batch_id} of {self.progress}"
                )

        return (
            self.writer(stream).outputMode("update").foreachBatch(process_batch).start()
        )


def read_death_stream(
    spark: SparkSession, path: str, config: StreamConfig
) -> DataFrame:
    """Read death files with the current schema as a stream of cleaned records."""
    return standardize_deaths(config.read(spark, path, DEATH_2020_SCHEMA))


def read_extract_stream(
    spark: SparkSession, path: str, config: StreamConfig
) -> DataFrame:
    """Read patient extracts as a stream of raw records."""
    return config.read(spark, path, PATIENT_EXTRACT_SCHEMA)


def deduplicate_stream(stream: DataFrame) -> DataFrame:
    """Deduplicate a stream, keeping row hashes rather than full rows in the state store.

    There is no watermark, because a death record may be resent years later or have no valid date.
    """
    row_hash = F.unhex(F.sha2(F.to_json(F.struct("*")), 256))
    return (
        stream.withColumn("_digest", row_hash)
        .dropDuplicates(["_digest"])
        .drop("_digest")
    )
