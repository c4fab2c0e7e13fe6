"""Jobs that run each corpus operator with its production settings on one input directory.

The directory contains ``documents`` (doc_id, text, lang, source, n_chars), ``labels`` (doc_id,
quality) for the reviewed documents, ``benchmark`` (item_id, text), ``pages`` (page_id, url) and
``embeddings`` (vec_id, embedding), each stored as ``<table>.parquet``.
"""

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vitalmatch.llm.decontamination import find_contamination
from vitalmatch.llm.jaccard_join import JaccardJoin
from vitalmatch.llm.language_id import fit_language_identifier
from vitalmatch.llm.language_model import fit_language_model
from vitalmatch.llm.mixing import fit_domain_classifier, plan_mixture
from vitalmatch.llm.personal_data import DISCOVERED_KIND, SEED_KINDS, PersonalDataFinder
from vitalmatch.llm.quality import co_train
from vitalmatch.llm.repeats import remove_repeats
from vitalmatch.llm.top_k import top_inner_products
from vitalmatch.llm.url_filter import ALLOW, BLOCK, Rule, apply_url_rules
from vitalmatch.sources.readers import Sources, source_path

URL_RULES = (
    Rule(BLOCK, "net", "/"),
    Rule(ALLOW, "example.net", "/en/"),
    Rule(BLOCK, "example.com", "/de/"),
    Rule(ALLOW, "org", "/fr/"),
)


def read_table(spark: SparkSession, sources: Sources, table: str) -> DataFrame:
    """Read a corpus table from Parquet."""
    return spark.read.parquet(source_path(sources, table))


def plan_balanced_mixture(
    docs: DataFrame, labels: DataFrame, max_examples: int = 1_000_000
) -> DataFrame:
    """Plan a mixture with equal tokens per language, using a classifier fit on labeled documents.

    If more than ``max_examples`` documents are labeled, about that many are sampled for training.
    This keeps the id set small enough to broadcast, so selecting them does not shuffle any text.
    """
    ids = labels.select("doc_id").distinct()
    sampled_ids = ids.filter(
        F.pmod(F.xxhash64("doc_id"), max(ids.count(), 1)) < max_examples
    )
    train_docs = docs.join(F.broadcast(sampled_ids), "doc_id", "left_semi")
    return plan_mixture(docs, fit_domain_classifier(train_docs, domain_col="lang"))


def near_duplicate_classes(spark: SparkSession, sources: Sources) -> DataFrame:
    """Return each document's near-duplicate cluster and its number of direct matches."""
    clusters = JaccardJoin().classify(read_table(spark, sources, "documents"))
    return clusters.select("doc_id", "n_shingles", "component_id", "n_links")


def quality_scores(spark: SparkSession, sources: Sources) -> DataFrame:
    """Return each document's probability of being high quality and whether to keep it."""
    docs = read_table(spark, sources, "documents")
    scored = co_train(docs, read_table(spark, sources, "labels")).score(docs)
    return scored.select(
        "doc_id", "keep", "quality_score", "content_score", "metadata_score"
    )


def mixture_rates(spark: SparkSession, sources: Sources) -> DataFrame:
    """Return each document's domain posteriors, sampling rate and copies in the balanced mix."""
    docs, labels = (
        read_table(spark, sources, table) for table in ("documents", "labels")
    )
    posteriors = F.to_json("posteriors").alias("posteriors")
    return plan_balanced_mixture(docs, labels).select(
        "doc_id", "source", "domain", posteriors, "n_tokens", "rate", "n_copies"
    )


def nearest_vectors(spark: SparkSession, sources: Sources) -> DataFrame:
    """Return the top 5 inner products for every 50th vector, quantized in steps of 1/256."""

    def quantize(component: Column) -> Column:
        return F.when(
            F.abs(component) < math.inf, F.floor(256 * component.cast("double"))
        )

    embeddings = read_table(spark, sources, "embeddings")
    vectors = embeddings.withColumn("embedding", F.transform("embedding", quantize))
    return top_inner_products(vectors.filter("vec_id % 50 = 0"), vectors, k=5).select(
        F.col("query_id").cast("long"),
        "rank",
        F.col("candidate_id").cast("long").alias("vec_id"),
        "score",
    )


def texts_without_repeats(spark: SparkSession, sources: Sources) -> DataFrame:
    """Return each document without duplicate lines and passages, along with the removed spans."""
    deduplicated = remove_repeats(read_table(spark, sources, "documents"))
    return deduplicated.select("doc_id", "text", "n_removed_chars", "removed")


def personal_data_spans(spark: SparkSession, sources: Sources) -> DataFrame:
    """Return each document's PII counts by kind, a digest of its seed spans, and all spans."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("personal_data", lambda span: span["kind"].isin(*kinds))

    def serialize_spans(spans: Column) -> Column:
        fields = ("kind", "start", "end")
        entries = F.transform(
            spans, lambda span: F.concat_ws(":", *map(span.getField, fields))
        )
        return F.array_join(entries, ",")

    def count_spans(kind: str) -> Column:
        return F.size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")

    annotated_docs = PersonalDataFinder().find(read_table(spark, sources, "documents"))
    return annotated_docs.select(
        "doc_id",
        *map(count_spans, SEED_KINDS),
        F.sha2(serialize_spans(filter_by_kind(*SEED_KINDS)), 256).alias("base_sha256"),
        serialize_spans(F.col("personal_data")).alias("spans"),
        count_spans(DISCOVERED_KIND),
    )


def predicted_languages(spark: SparkSession, sources: Sources) -> DataFrame:
    """Predict each document's language, holding out a quarter of the documents from training."""
    docs = read_table(spark, sources, "documents").withColumn(
        "held_out", _is_held_out(4)
    )
    predictions = fit_language_identifier(docs.filter("NOT held_out")).predict(docs)
    return predictions.select("doc_id", "held_out", "lang_pred", "score", "ambiguous")


def url_verdicts(spark: SparkSession, sources: Sources) -> DataFrame:
    """Return each page's allow/block verdict under ``URL_RULES`` and the rule that matched."""
    verdicts = apply_url_rules(read_table(spark, sources, "pages"), URL_RULES)
    return verdicts.select("page_id", "host", "path", "rule", "verdict")


def benchmark_contamination(spark: SparkSession, sources: Sources) -> DataFrame:
    """Measure each document's overlap with the benchmark and summarize the matching items."""
    docs, benchmark = (
        read_table(spark, sources, table) for table in ("documents", "benchmark")
    )
    return find_contamination(docs, benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def language_model_scores(spark: SparkSession, sources: Sources) -> DataFrame:
    """Compute each document's log10 probability, holding out a seventh of them from training."""
    docs = read_table(spark, sources, "documents").withColumn(
        "held_out", _is_held_out(7)
    )
    model = fit_language_model(docs.filter("NOT held_out"))
    return model.score(docs).select(
        "doc_id",
        "held_out",
        "n_tokens",
        "n_known",
        F.lit(model.n_training_tokens).cast("long").alias("train_tokens"),
        F.col("unigram_score").alias("base_score"),
        "score",
        "perplexity",
    )


def _is_held_out(n_folds: int) -> Column:
    return (F.crc32(F.col("doc_id").cast("string")) % n_folds).eqNullSafe(2)
