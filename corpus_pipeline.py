"""Five-stage pipeline that turns raw documents into a training mixture.

Each stage takes the Spark session, the previous stage's output and the corpus table directory.
All but the last return exactly the columns of ``documents``, so extra columns are dropped.
Every stage accepts empty input and processes texts of any length without truncation.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitalmatch.llm.decontamination import find_contamination
from vitalmatch.llm.jaccard_join import JaccardJoin
from vitalmatch.llm.mixing import sample_mixture
from vitalmatch.llm.personal_data import PersonalDataFinder
from vitalmatch.llm.quality import co_train
from vitalmatch.llm.queries import plan_balanced_mixture, read_table
from vitalmatch.sources.scratch import materialize_and_clean_up

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the co-trained classifier, including null and blank texts.

    A score of exactly 0.5 passes. Null metadata is treated as a regular value, and duplicate rows
    are kept or dropped together.
    """
    scored = co_train(docs, read_table(spark, sf_dir, "labels")).score(docs)
    return scored.filter("keep").select(*DOCUMENT_COLUMNS)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row per cluster of exact or near duplicates, choosing the lowest ID (nulls last).

    Null and blank texts never match other rows and are retained.
    """
    return JaccardJoin().deduplicate(docs.select(*DOCUMENT_COLUMNS))


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with at least 5% benchmark overlap. Null and blank texts are retained."""
    flagged = find_contamination(docs, read_table(spark, sf_dir, "benchmark"))
    return flagged.filter("NOT contaminated").select(*DOCUMENT_COLUMNS)


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Redact PII and recompute ``n_chars`` for modified texts, preserving all rows and nulls."""
    redacted = PersonalDataFinder().redact(docs)
    n_chars = F.when(F.size("redacted") > 0, F.length("text")).otherwise(
        F.col("n_chars")
    )
    return redacted.withColumn("n_chars", n_chars).select(*DOCUMENT_COLUMNS)


def mix_domains(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample a balanced mixture: one row per ``copy``, with its ``domain`` and sampling ``rate``.

    Null and blank texts have no tokens and are excluded. Duplicate rows are sampled identically.
    """
    plan_df = plan_balanced_mixture(docs, read_table(spark, sf_dir, "labels"))
    return sample_mixture(plan_df).select(
        *DOCUMENT_COLUMNS, "domain", "n_tokens", "rate", "copy"
    )


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("personal_data", redact_personal_data),
    ("mixing", mix_domains),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run ``STAGES`` on ``documents``, writing each result as Parquet to the shared directory."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize_and_clean_up(spark, partial(stage, spark, docs, sf_dir))
    return docs
