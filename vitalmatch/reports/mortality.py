"""Mortality reports that enrich the EHR with linked deaths and compare the two sources."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vitalmatch.columns import UNDERLYING_CAUSE, DECEDENT_KEY, CAUSE_MENTION_COLUMNS
from vitalmatch.functions.dates import read_date
from vitalmatch.functions.text import cause_code
from vitalmatch.operators.joins import join_summary

VITAL_STATUS_COLUMNS = (
    "mrn",
    "ehr_death_date",
    "n_matches",
    "state_death_date",
    "death_date",
    "known_from",
)


def _linked_deaths(matches: DataFrame) -> DataFrame:
    """Return each matched patient's match count, shared match score and earliest death date."""
    return matches.groupBy("mrn").agg(
        F.count("*").alias("n_matches"),
        F.max("wms").alias("wms"),
        F.min(read_date("death_date")).alias("state_death_date"),
    )


def _summarize_patients(patients: DataFrame, matches: DataFrame) -> DataFrame:
    """Return one row per patient with sex, birth date and death details from both sources."""
    is_female, is_male = (F.bool_or(F.col("ehr_sex") == sex) for sex in "FM")
    sex = F.when(is_female == is_male, "").when(is_female, "F").otherwise("M")
    ehr_summary = patients.groupBy("mrn").agg(
        sex.alias("ehr_sex"),
        F.min("ehr_dob").alias("ehr_dob"),
        F.min(read_date("ehr_death_date")).alias("ehr_death_date"),
    )
    in_ehr = F.col("ehr_death_date").isNotNull()
    in_state = F.col("n_matches") > 0
    death_source = (
        F.when(in_ehr & in_state, "both")
        .when(in_ehr, "ehr")
        .when(in_state, "state")
        .otherwise("none")
    )
    joined = ehr_summary.join(_linked_deaths(matches), "mrn", "left").fillna(
        {"n_matches": 0}
    )
    return joined.withColumns(
        {
            "death_date": F.coalesce("ehr_death_date", "state_death_date"),
            "known_from": death_source,
        }
    )


def vital_status(patients: DataFrame, matches: DataFrame) -> DataFrame:
    """Return each patient's death date and its source. The EHR date takes precedence."""
    return _summarize_patients(patients, matches).select(*VITAL_STATUS_COLUMNS)


def date_agreement(patients: DataFrame, matches: DataFrame) -> DataFrame:
    """Summarize agreement between linked and EHR death dates for each score."""
    gap_days = F.abs(F.datediff("ehr_death_date", "state_death_date")).alias("gap")
    gaps = _summarize_patients(patients, matches).select("wms", gap_days).dropna()
    # The exact median stores one counter per distinct gap value, not one per patient.
    return gaps.groupBy("wms").agg(
        F.count("*").alias("n_patients"),
        F.count_if(F.col("gap") == 0).alias("n_same_day"),
        F.count_if(F.col("gap") <= 30).alias("n_within_30_days"),
        F.median("gap").alias("median_gap"),
    )


def capture_by_year(patients: DataFrame, matches: DataFrame) -> DataFrame:
    """Return, per death year, the capture rate of EHR deaths and the share found only by linkage."""
    deceased = _summarize_patients(patients, matches).dropna(subset="death_date")
    n_both, n_ehr_only, n_state_only = (
        F.count_if(F.col("known_from") == s) for s in ("both", "ehr", "state")
    )
    return deceased.groupBy(F.year("death_date").alias("death_year")).agg(
        n_both.alias("n_both"),
        n_ehr_only.alias("n_ehr_only"),
        n_state_only.alias("n_state_only"),
        F.try_divide(n_both, n_both + n_ehr_only).alias("capture_rate"),
        (n_state_only / F.count("*")).alias("added_share"),
    )


def capture_by_group(patients: DataFrame, matches: DataFrame) -> DataFrame:
    """Return the share of EHR deaths captured by linkage, by sex and birth decade."""
    birth_year = F.year("ehr_dob")
    birth_decade = (birth_year - birth_year % 10).alias("birth_decade")
    n_ehr_deaths = F.count("ehr_death_date")
    n_captured = F.count_if(F.col("known_from") == "both")
    return (
        _summarize_patients(patients, matches)
        .groupBy("ehr_sex", birth_decade)
        .agg(
            F.count("*").alias("n_patients"),
            F.count_if(F.col("n_matches") > 0).alias("n_matched"),
            n_ehr_deaths.alias("n_known_dead"),
            n_captured.alias("n_known_matched"),
            F.try_divide(n_captured, n_ehr_deaths).alias("capture_rate"),
        )
    )


def contacts_after_death(patients: DataFrame, matches: DataFrame) -> DataFrame:
    """Return each matched patient and encounter type with a contact after the linked death date."""
    last_contacts = patients.groupBy("mrn", "enc_type").agg(
        F.max(read_date("max_contact_dt")).alias("last_contact")
    )
    days_after = F.datediff("last_contact", "state_death_date").alias("days_after")
    return (
        join_summary(last_contacts, _linked_deaths(matches), ["mrn"])
        .select(
            "mrn", "enc_type", "state_death_date", "last_contact", days_after, "wms"
        )
        .filter("days_after > 0")
    )


def causes_per_patient(matches: DataFrame) -> DataFrame:
    """Return one row per patient and cause code, with an underlying flag and first mention position."""
    exploded = matches.select(
        "mrn",
        F.posexplode(F.array(UNDERLYING_CAUSE, *CAUSE_MENTION_COLUMNS)).alias(
            "place", "code"
        ),
    )
    codes = exploded.dropna().withColumn("code", cause_code("code")).dropna()
    return codes.groupBy("mrn", "code").agg(
        (F.min("place") == 0).alias("is_underlying"),
        F.min(F.nullifzero("place")).alias("first_position"),
    )


def top_causes(matches: DataFrame, top_n: int = 10) -> DataFrame:
    """Return each year's ``top_n`` three-character underlying cause groups by patient count."""
    causes = matches.select(
        "mrn",
        F.year(read_date("death_date")).alias("death_year"),
        F.substring(cause_code(UNDERLYING_CAUSE), 1, 3).alias("cause_group"),
    ).dropna()
    counts = causes.groupBy("death_year", "cause_group").agg(
        F.count_distinct("mrn").alias("n_patients")
    )
    rank_window = Window.partitionBy("death_year").orderBy(
        F.desc("n_patients"), "cause_group"
    )
    rank = F.row_number().over(rank_window).alias("cause_rank")
    ranked = counts.select("death_year", rank, "cause_group", "n_patients")
    return ranked.filter(F.col("cause_rank") <= top_n)


def estimate_age_quartiles(deaths: DataFrame, matches: DataFrame) -> DataFrame:
    """Estimate yearly quartiles of age at death, in days, for linked and unlinked decedents."""
    combined = deaths.select(
        *DECEDENT_KEY, read_date("death_date").alias("died")
    ).unionByName(matches.select(*DECEDENT_KEY, "mrn"), allowMissingColumns=True)
    decedents = combined.groupBy(*DECEDENT_KEY).agg(
        F.min("died").alias("died"), (F.count("mrn") > 0).alias("is_linked")
    )
    ages = decedents.withColumn("age", F.datediff("died", read_date("dob"))).filter(
        "age >= 0"
    )
    quartiles = F.percentile_approx("age", [0.25, 0.5, 0.75], accuracy=2_000)
    return ages.groupBy(F.year("died").alias("death_year"), "is_linked").agg(
        F.count("*").alias("n_decedents"),
        *(
            quartiles[index].alias(f"p{percent}_days")
            for index, percent in enumerate((25, 50, 75))
        ),
    )
