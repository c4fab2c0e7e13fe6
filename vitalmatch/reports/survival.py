"""Kaplan-Meier (1958) estimates of survival after a patient's last contact."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vitalmatch.functions.dates import read_date

# Start and end dates of the follow-up period, inclusive.
STUDY_PERIOD = ("2010-01-01", "2024-06-30")


def survival_curves(
    patients: DataFrame, vital_status: DataFrame, period: tuple[str, str] = STUDY_PERIOD
) -> DataFrame:
    """Estimate survival on each day with a death, by death date source and encounter type.

    A case is a patient's latest contact of one encounter type, if it falls within the period. Each
    case is evaluated against both the EHR death date (``ehr``) and the ``vital_status`` death date
    (``linked``), and is excluded for a source whose date precedes the contact. Cases alive at the
    end of the period are right-censored.
    """
    start_date, end_date = (F.lit(day).cast("date") for day in period)
    cases = (
        patients.groupBy("mrn", "enc_type")
        .agg(F.max(read_date("max_contact_dt")).alias("start"))
        .filter(F.col("start").between(start_date, end_date))
    )
    deaths = vital_status.select("mrn", "ehr_death_date", "death_date").toDF(
        "mrn", "ehr", "linked"
    )
    follow_up = (
        cases.join(deaths, "mrn")
        .unpivot(["enc_type", "start"], ["ehr", "linked"], "death_source", "died")
        .filter("died IS NULL OR died >= start")
    )
    follow_up_days = F.datediff(F.least("died", end_date), "start").alias("days_after")
    daily_counts = follow_up.groupBy("death_source", "enc_type", follow_up_days).agg(
        F.count_if(F.col("died") <= end_date).alias("n_deaths"),
        F.count("*").alias("n_leaving"),
    )
    # Each window partition has at most one row per day of the period, regardless of patient count.
    curve_window = Window.partitionBy("death_source", "enc_type")
    risk_table = daily_counts.withColumn(
        "n_at_risk", F.sum("n_leaving").over(curve_window.orderBy(F.desc("days_after")))
    )
    conditional_survival = 1 - F.col("n_deaths") / F.col("n_at_risk")
    survival = F.product(conditional_survival).over(curve_window.orderBy("days_after"))
    return (
        risk_table.filter("n_deaths > 0")
        .drop("n_leaving")
        .withColumn("survival", survival)
    )
