"""Reports on the delivered death files and on differences between records of the same decedent."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vitalmatch.columns import UNDERLYING_CAUSE, DECEDENT_KEY
from vitalmatch.functions.dates import read_date
from vitalmatch.functions.text import null_if_empty
from vitalmatch.operators.cleaning import standardize_deaths
from vitalmatch.operators.joins import join_summary, union_all, with_keys
from vitalmatch.operators.summaries import fill_missing_keys
from vitalmatch.sources.scratch import materialize

# Columns that the state may still amend when a provisional record becomes final.
AMENDABLE_COLUMNS = (
    "death_date",
    "sex",
    "mname",
    "house_number",
    "street",
    "zipcode",
    UNDERLYING_CAUSE,
)
# Filename prefix of a provisional file; the capture groups are its year and month.
_PROVISIONAL_FILE_PATTERN = r"\A(?:PROV|prov)_([0-9]{4})([0-9]{2})"


def describe_files(raw_by_layout: Mapping[str, DataFrame]) -> DataFrame:
    """Profile each file: row, distinct row and decedent counts, cross-file overlap and date range."""
    deaths = union_all(
        standardize_deaths(raw_df, layout).withColumn("source_table", F.lit(layout))
        for layout, raw_df in raw_by_layout.items()
    )
    file_key = ["source_table", "filename"]
    deduplicated = (
        deaths.groupBy(deaths.columns)
        .count()
        .withColumn("died", read_date("death_date"))
    )
    file_decedents = materialize(
        deduplicated.groupBy(*file_key, *DECEDENT_KEY).agg(
            F.sum("count").alias("n_rows"),
            F.count("*").alias("n_clean"),
            F.min("died").alias("first_death"),
            F.max("died").alias("last_death"),
        )
    )
    overlap = (
        file_decedents.groupBy(*DECEDENT_KEY)
        .agg(F.count("*").alias("n_files"))
        .filter("n_files > 1")
    )
    return (
        join_summary(file_decedents, overlap, DECEDENT_KEY, "left")
        .groupBy(file_key)
        .agg(
            F.sum("n_rows").alias("n_rows"),
            F.sum("n_clean").alias("n_clean"),
            F.count("*").alias("n_decedents"),
            F.count("n_files").alias("n_elsewhere"),
            F.min("first_death").alias("first_death"),
            F.max("last_death").alias("last_death"),
        )
    )


def find_duplicate_decedents(registry: DataFrame) -> DataFrame:
    """Return decedents with multiple distinct registry rows and summarize how those rows differ."""
    detail_columns = "filename", "state_final", "death_date", UNDERLYING_CAUSE
    records = materialize(registry.select(*DECEDENT_KEY, *detail_columns))
    duplicate_keys = (
        records.groupBy(*DECEDENT_KEY).count().filter("count > 1").select(*DECEDENT_KEY)
    )
    return (
        with_keys(records, duplicate_keys)
        .groupBy(*DECEDENT_KEY)
        .agg(
            F.count("*").alias("n_records"),
            F.count_distinct("filename").alias("n_files"),
            F.count_if(F.col("state_final") == "Y").alias("n_final"),
            F.count_distinct("death_date").alias("n_death_dates"),
            F.count_distinct(null_if_empty(UNDERLYING_CAUSE)).alias("n_causes"),
            F.count_if(null_if_empty(UNDERLYING_CAUSE).isNull()).alias(
                "n_without_cause"
            ),
        )
    )


def count_amendments(deaths: DataFrame) -> DataFrame:
    """Count, per field, the decedents whose value was kept, filled in or changed on finalization."""
    is_final = (F.col("state_final") == "Y").alias("is_final")
    unpivoted = deaths.unpivot(
        [*DECEDENT_KEY, is_final], list(AMENDABLE_COLUMNS), "field_name", "value"
    )
    # Compare the provisional and final sets value by value to avoid collecting a decedent's records.
    value_flags = unpivoted.groupBy(
        *DECEDENT_KEY, "field_name", null_if_empty("value").alias("value")
    ).agg(
        F.bool_or(~F.col("is_final")).alias("early"),
        F.bool_or("is_final").alias("late"),
    )
    in_provisional = F.col("early")
    in_final = F.col("late")
    has_value = F.col("value").isNotNull()
    outcome = (
        F.when(~F.bool_or(has_value & (in_provisional != in_final)), "same")
        .when(~F.bool_or(has_value & in_provisional), "filled")
        .otherwise("changed")
    )
    outcomes = value_flags.groupBy(*DECEDENT_KEY, "field_name").agg(
        outcome.alias("outcome"),
        (F.bool_or(in_provisional) & F.bool_or(in_final)).alias("has_both"),
    )
    count_exprs = (
        F.count_if(F.col("outcome") == label).alias(f"n_{label}")
        for label in ("same", "filled", "changed")
    )
    by_field = outcomes.filter("has_both").groupBy("field_name")
    field_counts = by_field.agg(F.count("*").alias("n_decedents"), *count_exprs)
    return fill_missing_keys(field_counts, {"field_name": AMENDABLE_COLUMNS}).fillna(0)


def reporting_delays(deaths: DataFrame) -> DataFrame:
    """Count decedents by month of death and months elapsed until their first provisional report.

    Months before the earliest file are excluded because their first reports may be unavailable.
    """
    year, month = (
        F.regexp_extract("filename", _PROVISIONAL_FILE_PATTERN, group)
        for group in (1, 2)
    )
    reports = deaths.select(
        *DECEDENT_KEY,
        F.trunc(read_date("death_date"), "month").alias("death_month"),
        read_date(F.concat_ws("-", year, month)).alias("file_month"),
    ).dropna(subset=["death_month", "file_month"])
    first_reports = materialize(
        reports.groupBy(*DECEDENT_KEY)
        .agg(
            F.min("death_month").alias("death_month"),
            F.min("file_month").alias("file_month"),
        )
        .groupBy("death_month", "file_month")
        .agg(F.count("*").alias("n_decedents"))
    )
    month_window = Window.partitionBy("death_month")
    running_total = F.sum("n_decedents").over(month_window.orderBy("file_month"))
    return first_reports.filter(
        F.col("death_month") >= first_reports.select(F.min("file_month")).scalar()
    ).select(
        "death_month",
        F.months_between("file_month", "death_month").cast("int").alias("delay_months"),
        "n_decedents",
        running_total.alias("n_known"),
        (running_total / F.sum("n_decedents").over(month_window)).alias("known_share"),
    )
