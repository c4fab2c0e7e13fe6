"""Test match resolution: best score, cause-of-death rule, one-to-one assignment and clustering."""

import random

import pytest
from pyspark.sql import functions as F

from tests.compare import to_multiset, run_query
from vitalmatch.columns import UNDERLYING_CAUSE
from vitalmatch.operators.assignment import assign_one_to_one, assign_within_components
from vitalmatch.operators.clusters import connected_components
from vitalmatch.operators.resolution import resolve_matches
from vitalmatch.plans.linkage import one_to_one_matches
from vitalmatch.plans.sql import load_sql
from vitalmatch.sources.literals import create_literal_df

LINK_SCHEMA = "mrn string, ssn string, lname string, fname string, dob string, wms int"

# Each case is (causes of death in one patient's tied pairs, causes retained by the cause rule).
CAUSE_RULE_CASES = [
    (["I219"], ["I219"]),
    ([""], [""]),
    ([None], []),
    (["I219", ""], ["I219"]),
    (["I219", None], ["I219"]),
    (["", None], [""]),
    (["C34", "E11"], ["C34", "E11"]),
    (["C34", "E11", None], ["C34", "E11", None]),
    (["I2", "C34"], []),
]


def test_cause_rule_applies_only_to_top_scoring_pairs(spark):
    rows = [
        (case, 60, cause)
        for case, (tied_causes, _) in enumerate(CAUSE_RULE_CASES)
        for cause in tied_causes
    ]
    rows += [(case, 59, "J449") for case in range(len(CAUSE_RULE_CASES))]
    pairs_df = create_literal_df(
        spark, rows, f"chart int, wms int, {UNDERLYING_CAUSE} string"
    )
    expected = [
        (case, 60, cause)
        for case, (_, expected_causes) in enumerate(CAUSE_RULE_CASES)
        for cause in expected_causes
    ]
    matches_df = resolve_matches(pairs_df, patient="chart")
    assert (
        to_multiset(matches_df)
        == to_multiset(expected)
        == to_multiset(resolve_matches(matches_df, patient="chart"))
    )


def test_hot_patient_key_triggers_skew_join(spark, settings, capsys):
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "50k",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "50k",
            "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        }
    )
    pairs_df = spark.range(60_000, numPartitions=8).select(
        F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id")).alias("mrn"),
        F.lit(50).alias("wms"),
        F.md5(F.col("id").cast("string")).alias(UNDERLYING_CAUSE),
    )
    matches_df = resolve_matches(pairs_df)
    assert len(matches_df.collect()) == 60_000
    matches_df.explain()
    assert "skew=true" in capsys.readouterr().out


def greedy_assignment(links):
    def sort_key(link):
        return -link[-1], [(value is not None, value) for value in link[:-1]]

    assigned_keys, assignments = set(), []
    for link in sorted(links, key=sort_key):
        if link[0] not in assigned_keys and link[1:-1] not in assigned_keys:
            assigned_keys |= {link[0], link[1:-1]}
            assignments.append(link)
    return assignments


def test_one_to_one_matches_sequential_greedy_assignment(spark, awkward):
    links = run_query(awkward, load_sql("candidate_pairs")).select(
        "mrn, ssn, lname, fname, dob, wms"
    )
    assert to_multiset(one_to_one_matches(spark, awkward)) == to_multiset(
        greedy_assignment(links.fetchall())
    )


@pytest.mark.parametrize("tangle_links", [150, 10_000])
def test_one_to_one_resolves_long_chains_and_dense_ties(spark, tangle_links):
    chain_links = [
        (f"c{n // 2:03}", f"{(n + 1) // 2:03}", None, "", None, 40) for n in range(200)
    ]
    tied_links = [
        (f"t{a}", None, "X", b or None, "", 50)
        for a in range(12)
        for b in ["", *"abcdefÉ漢"]
    ]
    links_df = create_literal_df(spark, chain_links + tied_links, LINK_SCHEMA)
    assert to_multiset(assign_one_to_one(links_df, tangle_links)) == to_multiset(
        greedy_assignment(chain_links + tied_links)
    )


def test_component_assignment_is_distributed_across_partitions(spark, settings):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    chain_links = [
        (
            f"{component}-{n // 2}",
            f"{component}-{(n + 1) // 2}",
            None,
            "",
            None,
            40,
            component,
        )
        for component in range(100)
        for n in range(9)
    ]
    assignments_df = assign_within_components(
        create_literal_df(spark, chain_links, f"{LINK_SCHEMA}, tangle int")
    )
    rows = assignments_df.withColumn("task", F.spark_partition_id()).collect()
    assert to_multiset(row[:-1] for row in rows) == to_multiset(
        greedy_assignment([link[:-1] for link in chain_links])
    )
    assert max(to_multiset(row[-1:] for row in rows).values()) < len(rows) / 4


def test_connected_components_handles_long_chains(spark):
    shuffled_nodes = random.Random(2).sample(range(100, 140), 40)
    edges = [(n, n + 1) for n in range(30)] + list(
        zip(shuffled_nodes, shuffled_nodes[1:])
    )
    edges += [(299, n) for n in range(200, 300)] + [(400, 400)]
    roots_df = connected_components(
        create_literal_df(spark, edges + edges, "a int, b int")
    )
    nodes = [*range(1, 31), *range(101, 140), *range(201, 300)]
    assert sorted(roots_df.collect()) == [(node, node // 100 * 100) for node in nodes]
