"""Streaming jobs that ingest and aggregate death deliveries."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from vitalmatch.columns import DECEDENT_KEY
from vitalmatch.functions.dates import read_date
from vitalmatch.sources.tables import Table
from vitalmatch.streaming.feeds import (
    StreamConfig,
    read_death_stream,
    deduplicate_stream,
)


def ingest_deaths(
    spark: SparkSession, deliveries_path: str, output_path: str, config: StreamConfig
) -> StreamingQuery:
    """Append cleaned, deduplicated death records to a Parquet directory exactly once."""
    deaths = deduplicate_stream(read_death_stream(spark, deliveries_path, config))
    return config.writer(deaths).format("parquet").start(output_path)


def count_monthly_deaths(
    spark: SparkSession, deliveries_path: str, counts: Table, config: StreamConfig
) -> StreamingQuery:
    """Maintain counts by month of death of all decedents and of those with a final record."""
    deaths = read_death_stream(spark, deliveries_path, config)
    # Final records emit both statuses, provisional records only "known". Each is counted once.
    is_final = F.col("state_final") == "Y"
    statuses = F.when(is_final, F.lit(["known", "final"])).otherwise(F.lit(["known"]))
    decedent_statuses = deaths.select(
        F.trunc(read_date("death_date"), "month").alias("death_month"),
        *DECEDENT_KEY,
        F.explode(statuses).alias("fact"),
    )
    monthly_counts = (
        deduplicate_stream(decedent_statuses.dropna(subset="death_month"))
        .groupBy("death_month")
        .agg(
            F.count_if(F.col("fact") == "known").alias("n_decedents"),
            F.count_if(F.col("fact") == "final").alias("n_final"),
        )
    )

    def upsert_counts(batch_df: DataFrame, tag: str) -> None:
        counts.merge(batch_df.select("death_month"), batch_df, tag)

    return config.for_each_batch(monthly_counts, upsert_counts)
