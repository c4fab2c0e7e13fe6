"""Greedy one-to-one assignment of patients to decedents, highest scores first."""

import math

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitalmatch.columns import DECEDENT_KEY
from vitalmatch.operators.clusters import patient_clusters
from vitalmatch.operators.joins import join_summary, union_all, with_keys, anti_join
from vitalmatch.sources.scratch import materialize

_LINK_COLUMNS = ("mrn", *DECEDENT_KEY, "wms")
_ROUNDS_PER_CHECKPOINT = 16


def assign_one_to_one(
    candidates: DataFrame, max_component_links: int = 50_000
) -> DataFrame:
    """Select links greedily, skipping any whose patient or decedent is already assigned.

    Links are ordered by descending score, then by patient and decedent. Each round assigns all
    mutual best links, which resolves nearly everything. The remaining links are grouped into
    connected components. Components of up to ``max_component_links`` links are resolved in
    parallel, while larger ones go through further rounds until they shrink or split.
    """
    remaining = materialize(
        candidates.groupBy("mrn", *DECEDENT_KEY).agg(F.max("wms").alias("wms"))
    )
    assigned, n_at_last_clustering = [], math.inf
    while True:
        assigned.append(mutual_best := materialize(_mutual_best_links(remaining)))
        unassigned_patient_links = anti_join(remaining, mutual_best.select("mrn"))
        remaining = materialize(
            anti_join(unassigned_patient_links, mutual_best.select(*DECEDENT_KEY))
        )
        if not (n_remaining := remaining.count()):
            return union_all(assigned)
        if n_remaining <= n_at_last_clustering / 2:
            remaining = _with_component_ids(remaining.select(*_LINK_COLUMNS))
            n_at_last_clustering = n_remaining
        component_sizes = remaining.groupBy("tangle").count()
        if not component_sizes.where(F.col("count") <= max_component_links).isEmpty():
            large_components = materialize(
                component_sizes.where(F.col("count") > max_component_links).select(
                    "tangle"
                )
            )
            assigned.append(
                assign_within_components(anti_join(remaining, large_components))
            )
            if large_components.isEmpty():
                return union_all(assigned)
            remaining = with_keys(remaining, large_components)
        if len(assigned) > _ROUNDS_PER_CHECKPOINT:
            assigned = [materialize(union_all(assigned))]


def assign_within_components(links: DataFrame) -> DataFrame:
    """Assign links greedily per connected component (``tangle``), each of which must fit in one row."""

    @F.pandas_udf("array<boolean>")
    def flag_selected_links(patients: pd.Series, decedents: pd.Series) -> pd.Series:
        masks = []
        for component in zip(patients, decedents):
            assigned, is_selected = set(), []
            for endpoints in zip(*component):
                is_selected.append(assigned.isdisjoint(enumerate(endpoints)))
                if is_selected[-1]:
                    assigned.update(enumerate(endpoints))
            masks.append(is_selected)
        return pd.Series(masks)

    sorted_links = F.sort_array(
        F.collect_list(F.struct(*_link_sort_order(), "wms"))
    ).alias("links")
    decedent_keys = F.transform(
        "links", lambda link: F.to_json(F.array(*map(link.getField, DECEDENT_KEY)))
    )
    components = links.groupBy("tangle").agg(sorted_links)
    flagged = components.withColumn(
        "is_free", flag_selected_links("links.mrn", decedent_keys)
    )
    selected_links = F.filter("links", lambda _, index: F.get("is_free", index))
    return flagged.select(F.inline(selected_links)).select(*_LINK_COLUMNS)


def _with_component_ids(links: DataFrame) -> DataFrame:
    components = patient_clusters(links).select(
        "mrn", F.col("cluster_id").alias("tangle")
    )
    return materialize(join_summary(links, components, ["mrn"]))


def _link_sort_order() -> list[Column | str]:
    return [-F.col("wms"), "mrn", *DECEDENT_KEY]


def _mutual_best_links(links: DataFrame) -> DataFrame:
    best_link = F.min(F.struct(*_link_sort_order(), "wms")).alias("link")
    endpoint_keys = ["mrn"], DECEDENT_KEY
    best_per_endpoint = union_all(
        links.groupBy(*key).agg(best_link).select("link") for key in endpoint_keys
    )
    mutual_best = best_per_endpoint.groupBy("link").count().where("count = 2")
    return mutual_best.select([f"link.{name}" for name in _LINK_COLUMNS])
