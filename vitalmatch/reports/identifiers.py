"""Reports on the selectivity of identifying fields and on values that would skew blocking."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitalmatch.functions.identifiers import (
    PATIENT_SSN_PLACEHOLDERS,
    ssn_tail,
    remove_dashes,
)
from vitalmatch.functions.text import null_if_empty
from vitalmatch.operators.block_join import count_blocks
from vitalmatch.operators.joins import with_keys
from vitalmatch.operators.searches import SHARED_SSN_BIRTH_DATES
from vitalmatch.operators.summaries import aggregate_summary_rows
from vitalmatch.sources.scratch import materialize

# Columns that should be consistent across all rows with the same MRN.
IDENTITY_COLUMNS = ("id", "ehr_lname", "ehr_fname", "ehr_sex", "ehr_dob", "ehr_ssn")

# Maps each identifying field to its (patient column, death column).
KEY_FIELDS = {
    "ssn": ("ehr_ssn", "ssn"),
    "lname": ("ehr_lname", "lname"),
    "fname": ("ehr_fname", "fname"),
    "dob": ("ehr_dob", "dob"),
    "zip": ("ehr_zip", "zipcode"),
    "house": ("ehr_house_number", "house_number"),
}


def shared_ssns(patients: DataFrame) -> DataFrame:
    """Return SSNs shared by multiple people, with distinct birth date and patient counts."""
    by_ssn = patients.dropna(subset="ehr_ssn").groupBy("ehr_ssn")
    return by_ssn.agg(
        F.count_distinct("ehr_dob").alias("n_birth_dates"),
        F.count_distinct("mrn").alias("n_patients"),
    ).filter(F.col("n_birth_dates") >= SHARED_SSN_BIRTH_DATES)


def with_death_row_counts(ssns: DataFrame, deaths: DataFrame) -> DataFrame:
    """Add the number of distinct death rows for each SSN in a small set of patient SSNs."""
    ssns = materialize(ssns)
    matching_deaths = with_keys(
        deaths.withColumnRenamed("ssn", "ehr_ssn"), ssns.select("ehr_ssn")
    )
    death_counts = (
        matching_deaths.distinct()
        .groupBy("ehr_ssn")
        .agg(F.count("*").alias("n_death_rows"))
    )
    return ssns.join(death_counts, "ehr_ssn", "left").fillna({"n_death_rows": 0})


def identity_conflicts(patients: DataFrame) -> DataFrame:
    """Return one row per MRN and identity field with more than one distinct non-empty value."""
    identities = patients.select("mrn", *IDENTITY_COLUMNS).distinct()
    # Most patients have a single identity, so filter them out before unpivoting.
    duplicate_mrns = identities.groupBy("mrn").count().filter("count > 1").select("mrn")
    string_columns = (F.col(name).cast("string") for name in IDENTITY_COLUMNS)
    return (
        with_keys(identities, duplicate_mrns)
        .select("mrn", *string_columns)
        .unpivot("mrn", list(IDENTITY_COLUMNS), "field_name", "value")
        .filter(null_if_empty("value").isNotNull())
        .distinct()
        .groupBy("mrn", "field_name")
        .agg(
            F.count("*").alias("n_values"),
            F.min("value").alias("least_value"),
            F.max("value").alias("greatest_value"),
        )
        .filter("n_values > 1")
    )


def last4_block_sizes(patients: DataFrame, registry: DataFrame) -> DataFrame:
    """Count rows and pairs for each (sex, last four SSN digits) block present on both sides."""
    block_key = ["sex", "ssn_tail"]

    def select_block_keys(
        df: DataFrame, sex: str, ssn: str, last_name: str
    ) -> DataFrame:
        return (
            df.dropna(subset=[sex, ssn, last_name])
            .select(sex, ssn_tail(ssn))
            .toDF(*block_key)
        )

    block_sizes = count_blocks(
        select_block_keys(patients, "ehr_sex", "ehr_ssn", "ehr_lname"),
        select_block_keys(registry, "sex", "ssn", "lname"),
        block_key,
    )
    pair_counts = materialize(
        block_sizes.withColumn("n_pairs", F.col("n_left") * F.col("n_right"))
        .filter("n_pairs > 0")
        .withColumnsRenamed({"n_left": "n_patient_rows", "n_right": "n_death_rows"})
    )
    total_pairs = pair_counts.select(F.sum(F.col("n_pairs").cast("double"))).scalar()
    return pair_counts.withColumn("pair_share", F.col("n_pairs") / total_pairs)


def estimate_distinct_values(patients: DataFrame, registry: DataFrame) -> DataFrame:
    """Return the non-null count and approximate distinct count per side and identifying field.

    The standard error of the estimate is 0.8%.
    """

    def build_summary_row(side: str, name: str, column: Column) -> dict[str, Column]:
        # Hash the values because the HLL sketch does not support dates and ignores empty strings.
        sketch = F.hll_sketch_agg(
            F.when(column.isNotNull(), F.xxhash64(column)), lgConfigK=14
        )
        return {
            "side": F.lit(side),
            "field_name": F.lit(name),
            "n_filled": F.count(column),
            "approx_values": F.hll_sketch_estimate(sketch),
        }

    def profile(df: DataFrame, side: str, side_index: int) -> DataFrame:
        fields = KEY_FIELDS.items()
        return aggregate_summary_rows(
            df,
            (
                build_summary_row(side, name, F.col(cols[side_index]))
                for name, cols in fields
            ),
        )

    return profile(patients, "patient", 0).unionByName(profile(registry, "death", 1))


def estimate_frequent_ssns(
    raw_patients: DataFrame, min_support: float = 0.0015
) -> DataFrame:
    """Return SSNs with an estimated relative frequency of at least ``min_support``.

    Runs in a single pass without a shuffle, using a frequent-items sketch with 10,000 counters.
    The error in each count is below 0.03% of all rows.
    """
    ssns = raw_patients.select(remove_dashes("ssn").alias("ssn_value")).dropna()
    # Coalesce to one sketch per core, regardless of file count, to keep the final merge small.
    sketch = ssns.coalesce(ssns.sparkSession.sparkContext.defaultParallelism).select(
        F.expr("approx_top_k(ssn_value, 10000, 10000)").alias("top"),
        F.count("*").alias("n_rows"),
    )
    estimates = sketch.select(
        "n_rows", F.inline("top").alias("ssn_value", "approx_rows")
    )
    is_placeholder = (
        F.col("ssn_value").isin(*PATIENT_SSN_PLACEHOLDERS).alias("is_placeholder")
    )
    frequent_ssns = estimates.filter(
        F.col("approx_rows") >= min_support * F.col("n_rows")
    )
    return frequent_ssns.select("ssn_value", "approx_rows", is_placeholder)
