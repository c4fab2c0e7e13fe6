"""Cluster patients who are connected through shared candidate decedents."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitalmatch.columns import DECEDENT_KEY
from vitalmatch.operators.joins import join_summary
from vitalmatch.sources.scratch import materialize


def patient_clusters(candidates: DataFrame) -> DataFrame:
    """Return each candidate patient's cluster ID (minimum ``mrn``) and its patient and decedent counts."""
    links = candidates.select("mrn", *DECEDENT_KEY)
    anchors = materialize(
        links.groupBy(*DECEDENT_KEY).agg(F.min("mrn").alias("anchor"))
    )
    # Linking each patient to the decedent's minimum MRN connects them without generating all pairs.
    edges = join_summary(links, anchors, DECEDENT_KEY).select("mrn", "anchor")
    roots = connected_components(edges).withColumnRenamed("node", "mrn")

    decedent_counts = (
        links.select("mrn", F.lit(0).alias("n_decedents"))
        .union(anchors.select("anchor", F.lit(1)))
        .groupBy("mrn")
        .agg(F.sum("n_decedents").alias("n_decedents"))
    )
    members = join_summary(decedent_counts, roots, ["mrn"], "left").withColumn(
        "cluster_id", F.coalesce("root", "mrn")
    )
    sizes = members.groupBy("cluster_id").agg(
        F.count("*").alias("n_patients"), F.sum("n_decedents").alias("n_decedents")
    )
    return join_summary(members.select("mrn", "cluster_id"), sizes, ["cluster_id"])


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` of a two-column edge list to ``root``, the minimum node in its component.

    The roots themselves are omitted. Large-star and small-star steps (Kiveris et al., 2014)
    alternate until every component is a star. Each step roughly halves the length of a path, and
    a node's neighbours are only aggregated, never collected into a list.
    """
    src, dst = edges.columns
    oriented = edges.select(F.greatest(src, dst), F.least(src, dst)).toDF("high", "low")
    edges = materialize(oriented.filter("high != low").distinct())
    while not _is_star_forest(edges):
        edges = materialize(_small_star(materialize(_large_star(edges))))
    return edges.toDF("node", "root")


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("high").agg(F.min("low").alias("least"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Reconnect each node's larger neighbours to its smallest neighbour."""
    min_neighbours = _min_neighbours(edges).withColumnRenamed("high", "low")
    joined = join_summary(edges, min_neighbours, ["low"], "left")
    return joined.select("high", F.coalesce("least", "low").alias("low"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    high = F.when(F.col("low") == F.col("least"), F.col("high")).otherwise(F.col("low"))
    joined = join_summary(edges, _min_neighbours(edges), ["high"])
    return joined.select(high, "least").toDF("high", "low").distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has exactly one edge."""
    endpoints = edges.select(
        F.posexplode(F.array("low", "high")).alias("is_high", "node")
    )
    degrees = endpoints.groupBy("node").agg(
        F.count("*").alias("n"), F.max("is_high").alias("is_high")
    )
    return degrees.filter("is_high = 1 AND n > 1").isEmpty()
