"""Test that pairing splits large blocks and returns the same rows regardless of the split.

All personal details and identifiers are synthetic test data.
"""

import itertools
import random
import re
from collections import Counter

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests import made_up
from tests.compare import to_multiset, edit_distance, run_query, run_named_query
from vitalmatch.columns import DEATH_SIDE_COLUMNS, PATIENT_SIDE_COLUMNS
from vitalmatch.functions import matrices, scoring
from vitalmatch.functions.identifiers import PATIENT_SSN_PLACEHOLDERS
from vitalmatch.functions.scoring import FIELDS, SSN, build_scorecard
from vitalmatch.operators import census, pairing, searches
from vitalmatch.operators.block_join import (
    BlockLimits,
    JoinSide,
    block_join,
    join_on_match_keys,
)
from vitalmatch.operators.clues import SsnEvidence, clues_for, sufficient_agreements
from vitalmatch.operators.pairing import (
    comparable_deaths,
    comparable_patients,
    find_candidates,
    prefilter_patients,
    with_scores,
)
from vitalmatch.operators.rules import any_linkage_rule
from vitalmatch.operators.standing import StandingSide
from vitalmatch.plans.pairs import link_ssn_exact
from vitalmatch.plans.run import LinkageRun
from vitalmatch.plans.sql import load_sql
from vitalmatch.reports.stages import scores_by_rule
from vitalmatch.sources.scratch import materialize

TILED_LIMITS = BlockLimits(tile=2)
SKEWED_LIMITS = BlockLimits(partners=2, tile=2)
DENSE_LIMITS = BlockLimits(rows=20, tile=10, dense=2)


def uses_arrow_prefilter(df, capsys):
    df.explain()
    return "FlatMapGroupsInArrow" in capsys.readouterr().out


def run_candidate_search(spark, source_dir, patients, deaths, limits=BlockLimits()):
    run = LinkageRun(
        spark, made_up.write_tables(source_dir, patient=patients, death_2020=deaths)
    )
    return find_candidates(run.patients, run.deaths, limits=limits)


@pytest.mark.parametrize(
    ("limits", "cut"),
    [
        (TILED_LIMITS, 30),
        (SKEWED_LIMITS, 30),
        (SKEWED_LIMITS, 29),
        (SKEWED_LIMITS, 10),
        (SKEWED_LIMITS, 47),
    ],
)
def test_block_limits_do_not_change_candidates(awkward, awkward_run, limits, cut):
    expected = (
        run_query(awkward, load_sql("blocked_pairs")).filter(f"wms >= {cut}").fetchall()
    )
    candidates_df = find_candidates(
        awkward_run.patients, awkward_run.deaths, cut, limits
    )
    assert to_multiset(candidates_df) == to_multiset(row[:-1] for row in expected)


def test_tiled_searches_match_reference_sql(awkward, awkward_run):
    patients_df = awkward_run.patients
    deaths_df = awkward_run.deaths
    links_df = searches.strong_links_without_ssn(
        patients_df, deaths_df, limits=SKEWED_LIMITS
    )
    assert to_multiset(links_df) == to_multiset(
        run_named_query(awkward, "strong_links_without_ssn")
    )
    duplicates_df = searches.find_duplicate_registrations(
        patients_df, limits=BlockLimits(partners=0, tile=1)
    )
    assert to_multiset(duplicates_df) == to_multiset(
        run_named_query(awkward, "duplicate_patients")
    )


@pytest.mark.parametrize(
    "limits", [BlockLimits(), SKEWED_LIMITS], ids=["compared", "counted"]
)
def test_agreement_pattern_counts_match_reference_sql(awkward, awkward_run, limits):
    patterns_df = census.agreement_patterns(
        awkward_run.patients, awkward_run.deaths, limits
    )
    assert dict(patterns_df.collect()) == dict(
        run_named_query(awkward, "agreement_patterns")
    )


@pytest.mark.parametrize("ssn", SsnEvidence)
def test_sufficient_agreements_cover_all_score_combinations(ssn):
    fields = [field for field in FIELDS if field != SSN]
    possible_scores = [{0, field.otherwise, *field.points} for field in fields]
    for scores in itertools.product(*possible_scores):
        agreeing_fields = {
            field for field, score in zip(fields, scores) if score == field.full_points
        }
        sufficient_sets = sufficient_agreements(sum(scores) + ssn.value, ssn)
        assert any(
            agreeing_fields.issuperset(field_set) for field_set in sufficient_sets
        )


def test_fuzzy_ssn_match_finds_pairs_without_exact_field_agreement(spark, tmp_path):
    # Synthetic SSN pairs at edit distance 1: a substitution in each leading digit, then deletions.
    ssn_pairs = [
        (f"900112{n}45", f"{'90011'[:n]}7{'90011'[n + 1 :]}2{n}45") for n in range(5)
    ]
    ssn_pairs += [("2345", "345"), ("123450000000000", "23450000000000")]
    fuzzy_fields = dict(gname="TESALY", lname="QUORVANT", dob_dy="04")
    null_fields = dict(mname=None, stnum_d=None, zip9_d=None)
    candidates_df = run_candidate_search(
        spark,
        tmp_path,
        [made_up.make_patient(ssn=ssn) for ssn, _ in ssn_pairs],
        [
            made_up.make_death(ssn=ssn, **fuzzy_fields, **null_fields)
            for _, ssn in ssn_pairs
        ],
        BlockLimits(partners=0),
    )
    assert to_multiset(candidates_df.select("ehr_ssn", "ssn", "wms")) == to_multiset(
        (*pair, 33) for pair in ssn_pairs
    )


def test_linkage_rules_accept_expected_patient_variants(spark, tmp_path):
    patients = [
        made_up.make_patient(mrn="identical"),
        made_up.make_patient(mrn="identical", enc_type="EMERGENCY"),
        made_up.make_patient(mrn="other sex", sex=2),
        made_up.make_patient(
            mrn="other sex and first name", sex=2, first_name="Umberthwaite"
        ),
        made_up.make_patient(
            mrn="stand-in", sex=2, first_name="Umberthwaite", last_name="Initial X"
        ),
        made_up.make_patient(mrn="married name", last_name="Drakenstoffelby"),
        made_up.make_patient(mrn="no last name", last_name=None),
        made_up.make_patient(mrn="no ssn", ssn=None),
    ]
    candidates_df = run_candidate_search(
        spark,
        tmp_path,
        patients,
        [made_up.make_death(), made_up.make_death(filename="FINAL_B")],
    )
    assert sorted(candidates_df.select("mrn", "wms").collect()) == [
        ("identical", 80),
        ("married name", 65),
        ("other sex and first name", 65),
    ]


def test_removes_placeholder_ssns_and_applies_custom_exclusions(spark, tmp_path):
    ssns = [
        *PATIENT_SSN_PLACEHOLDERS,
        "999-99-9999",
        "999-00-9999",
        "2345",
        "900-11-2345",
    ]
    sources = made_up.write_tables(
        tmp_path, patient=[made_up.make_patient(ssn=ssn) for ssn in ssns]
    )

    def collect_ssns(run):
        return sorted(
            ssn for (ssn,) in run.patients.select("ehr_ssn").dropna().collect()
        )

    assert to_multiset(LinkageRun(spark, sources).patients) == to_multiset(
        run_named_query(sources, "clean_patient")
    )
    assert collect_ssns(LinkageRun(spark, sources)) == [
        "2345",
        "900112345",
        "999009999",
    ]
    strict_run = LinkageRun(
        spark, sources, ignore_ssns=["99900-9999"], min_ssn_length=9
    )
    assert collect_ssns(strict_run) == ["900112345"]


@pytest.mark.parametrize("n_right", [20, 600], ids=["one side", "both sides"])
def test_skewed_block_is_distributed_across_partitions(spark, settings, n_right):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    left_df = spark.range(900).toDF("a")
    right_df = spark.range(n_right).toDF("b")
    pairs_df = block_join(
        JoinSide(left_df, [F.col("a") >= 0]),
        JoinSide(right_df, [F.col("b") >= 0]),
        limits=BlockLimits(tile=10),
    )
    partition_sizes = [
        n for _, n in pairs_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == pairs_df.distinct().count() == 900 * n_right
    assert max(partition_sizes) < sum(partition_sizes) / 3


def test_match_keys_prune_most_non_matches_in_large_block(spark, tmp_path):
    rng = random.Random(3)

    def random_name():
        return "".join(rng.choices("ABCDEFGHIJKLMNOPQRSTUVWXYZ", k=7))

    def random_digits():
        return str(rng.randrange(10_000, 100_000))

    patients = [
        made_up.make_patient(
            **dict(
                last_name=random_name(),
                first_name=random_name(),
                middle_name=random_name(),
                birth_date=None,
            ),
            **dict(
                add_line_1=random_digits(),
                zip=random_digits(),
                ssn=f"{random_digits()}2345",
            ),
        )
        for _ in range(300)
    ]
    deaths = [
        made_up.make_death(mname=random_name(), ssn=f"{random_digits()}2345")
        for _ in range(300)
    ]
    run = LinkageRun(
        spark, made_up.write_tables(tmp_path, patient=patients, death_2020=deaths)
    )
    rule = any_linkage_rule()
    patient_block_keys, death_block_keys = zip(*rule.block)
    pairs_df = block_join(
        JoinSide(run.patients.drop("ssn"), patient_block_keys, comparable_patients),
        JoinSide(run.deaths, death_block_keys, comparable_deaths),
        clues_for(30, rule.ssn),
        BlockLimits(partners=10),
    )
    pair_counts = Counter(pairs_df.select("ehr_lname", "ssn", "mname").collect())
    assert set(pair_counts.values()) == {1}
    assert len(pair_counts) < 0.015 * len(patients) * len(deaths)


def test_single_side_predicates_are_pushed_below_shuffle(spark, tiny, capsys):
    link_ssn_exact(spark, tiny).explain()
    exchange_subplans = capsys.readouterr().out.split("Exchange")[1:]
    assert any(
        re.search("Filter .*StartsWith", subplan) for subplan in exchange_subplans
    )


@pytest.mark.parametrize("seed", [1, 2])
def test_match_keys_preserve_all_candidates_with_custom_scorecard(
    awkward, awkward_run, seed
):
    rng = random.Random(seed)
    levels = (-5, 0, 3, 5, 7, 9, 10, 15, 25)
    points = {(f.name, n): n + rng.randint(-2, 2) for f in FIELDS for n in levels}
    expected = []
    for *pair_values, _, _ in run_named_query(awkward, "blocked_pairs"):
        scores = [points[field.name, n] for field, n in zip(FIELDS, pair_values[-7:])]
        expected += [(*pair_values[:-7], *scores, sum(scores))] * (sum(scores) >= 38)
    sides = awkward_run.patients, awkward_run.deaths
    assert (
        to_multiset(find_candidates(*sides, 38, fields=build_scorecard(points)))
        == to_multiset(expected)
        != {}
    )


def test_best_score_lower_bounds_prune_most_pairs_in_large_block(spark, tiny):
    run = LinkageRun(spark, tiny)
    rule = any_linkage_rule()
    patients_df = run.patients.withColumn(
        "ehr_ssn", F.overlay("ehr_ssn", F.lit("2345"), 6)
    )
    deaths_df = run.deaths.withColumn("ssn", F.overlay("ssn", F.lit("2345"), 6))
    pairs_by_patient = census.weighted_pairs(
        patients_df, deaths_df, rule, ["mrn"]
    ).groupBy("mrn")
    expected = pairs_by_patient.agg(F.max(scoring.wms()), F.count("*")).collect()
    assert to_multiset(
        census.best_blocked_scores(patients_df, deaths_df)
    ) == to_multiset(row[:2] for row in expected)
    remaining_df = census.pairs_above_lower_bound(
        patients_df, deaths_df, census.score_lower_bounds(patients_df, deaths_df)
    )
    assert remaining_df.count() < 0.1 * sum(row[2] for row in expected)


def test_prefilter_drops_most_patients_sharing_blocks_with_batch(spark, tiny):
    run = LinkageRun(spark, tiny)
    patients_df = run.patients.withColumn(
        "ehr_ssn", F.overlay("ehr_ssn", F.lit("2345"), 6)
    )
    batch_df = run.deaths.limit(5).withColumn("ssn", F.lit("900112345"))
    assert (
        0
        < prefilter_patients(patients_df, batch_df).count()
        < 0.25 * patients_df.count()
    )


@pytest.mark.parametrize(
    ("kind", "limits"), [("patients", BlockLimits(rows=20)), ("deaths", SKEWED_LIMITS)]
)
def test_static_side_pairing_matches_full_run(
    spark, awkward, awkward_run, kind, limits, tmp_path
):
    sides = {"patients": awkward_run.patients, "deaths": awkward_run.deaths}
    static_side = StandingSide.open(
        spark, str(tmp_path), kind, "v1", lambda: sides.pop(kind), limits
    )
    candidates_df = with_scores(static_side.pair_up(*sides.values()))
    assert to_multiset(candidates_df) == to_multiset(
        run_named_query(awkward, "candidate_pairs")
    )


def test_static_side_is_not_cleaned_or_shuffled_per_batch(
    spark, awkward_run, tmp_path, capsys
):
    StandingSide.open(
        spark, str(tmp_path), "patients", "v1", lambda: awkward_run.patients
    )
    reopened_side = StandingSide.open(
        spark, str(tmp_path), "patients", "v1", pytest.fail
    )
    reopened_side.pair_up(awkward_run.deaths).explain()
    plan = capsys.readouterr().out
    plan_above_scan, scan = re.search(r"(?s)(.*?)(FileScan[^\n]*)", plan).groups()
    assert "Bucketed: true" in scan and "Exchange" not in plan_above_scan
    assert "last_name" not in plan
    assert not spark.catalog.listTables(pattern="vitalmatch_buckets*")


def test_match_keys_are_not_recomputed_in_join_condition(
    awkward_run, monkeypatch, capsys
):
    monkeypatch.setattr(pairing, "materialize", lambda df: df)
    prefilter_patients(awkward_run.patients, awkward_run.deaths).explain()
    (join_node,) = re.findall("BroadcastHashJoin .*", capsys.readouterr().out)
    assert "hash(" not in join_node


def test_edit_distance_matrix_matches_reference_implementation():
    rng = random.Random(9)
    lengths = [0, 0, 1, 2, 5, 5, 8, 15, 16, 17, 40, 63, 64, 65, 90]
    left, right = (
        ["".join(rng.choices("ABØ\0𝔸", k=n)) for n in lengths] for _ in range(2)
    )
    distances = matrices.edit_distances(pa.array(left[::-1]), pa.array(right))
    assert distances.tolist() == [
        [edit_distance(a, b) for b in right] for a in left[::-1]
    ]
    assert matrices.edit_distances(pa.array(["", None]), pa.array([""])).tolist() == [
        [0],
        [0],
    ]


@pytest.mark.parametrize(
    ("limits", "cut"), [(DENSE_LIMITS, 30), (BlockLimits(dense=0), 10)]
)
def test_dense_block_candidates_match_reference_sql(
    awkward, awkward_run, limits, cut, capsys
):
    expected = (
        run_query(awkward, load_sql("blocked_pairs")).filter(f"wms >= {cut}").fetchall()
    )
    candidates_df = find_candidates(
        awkward_run.patients, awkward_run.deaths, cut, limits
    )
    assert uses_arrow_prefilter(candidates_df, capsys)
    assert to_multiset(candidates_df) == to_multiset(row[:-1] for row in expected)


def test_best_score_lower_bounds_prune_most_pairs_in_dense_blocks(awkward, awkward_run):
    sides = (awkward_run.patients, awkward_run.deaths)
    limits = BlockLimits(dense=0)
    pairs = run_query(awkward, load_sql("blocked_pairs"))
    expected = pairs.aggregate("mrn, max(wms)").fetchall()
    assert to_multiset(census.best_blocked_scores(*sides, DENSE_LIMITS)) == to_multiset(
        expected
    )
    remaining_df = census.pairs_above_lower_bound(
        *sides, census.score_lower_bounds(*sides, limits), limits
    )
    assert remaining_df.count() < len(pairs.fetchall()) / 2


@pytest.mark.parametrize(
    "limits", [DENSE_LIMITS, BlockLimits(dense=0)], ids=["tiled", "whole"]
)
def test_score_distribution_includes_all_dense_block_pairs(
    awkward, awkward_run, limits, capsys
):
    distribution_df = scores_by_rule(awkward_run.patients, awkward_run.deaths, limits)
    assert uses_arrow_prefilter(distribution_df, capsys)
    assert to_multiset(distribution_df) == to_multiset(
        run_named_query(awkward, "wms_distribution")
    )


def test_pair_counting_prunes_columns_for_deduplicated_inputs(
    awkward, awkward_run, capsys
):
    expected = to_multiset(
        run_query(awkward, load_sql("blocked_pairs"))
        .aggregate("mrn, count(*)")
        .fetchall()
    )
    sides = awkward_run.patients.select(
        *PATIENT_SIDE_COLUMNS
    ), awkward_run.deaths.select(*DEATH_SIDE_COLUMNS)
    assert to_multiset(census.count_pairs_per_patient(*sides)) == expected
    distinct_sides = (materialize(df.distinct()) for df in sides)
    counts_df = census.count_pairs_per_patient(*distinct_sides, are_distinct=True)
    counts_df.explain("formatted")
    assert "street" not in capsys.readouterr().out
    assert to_multiset(counts_df) == expected


def test_rows_are_replicated_only_for_shared_match_keys(spark):
    left_df = spark.range(990, 1_010).toDF("a")
    right_df = spark.range(1_000).toDF("b")
    match_keys = tuple(
        [F.hash(name, F.lit(slot)) for slot in range(3)] for name in "ab"
    )
    pairs_df = join_on_match_keys(left_df, right_df, match_keys)
    assert sorted(pairs_df.collect()) == [(n, n) for n in range(990, 1_000)]
    assert spark.read.parquet(*pairs_df.inputFiles()).count() == 2 * 10 * 3


def test_death_prefilter_keeps_all_candidates_with_one_lookup_per_block(
    awkward, awkward_run, monkeypatch, capsys
):
    monkeypatch.setattr(pairing, "materialize", lambda df: df)
    filtered_df = pairing.prefilter_deaths(awkward_run.deaths, awkward_run.patients)
    filtered_df.explain()
    assert (
        "array_contains"
        in re.search("BroadcastHashJoin .*", capsys.readouterr().out)[0]
    )
    candidate_deaths = (
        run_query(awkward, load_sql("candidate_pairs"))
        .select(", ".join(DEATH_SIDE_COLUMNS))
        .fetchall()
    )
    assert (
        set(filtered_df.select(*DEATH_SIDE_COLUMNS).collect())
        >= set(candidate_deaths)
        != set()
    )


def test_patient_prefilter_returns_each_matching_patient_once(
    spark, tmp_path, monkeypatch, capsys
):
    monkeypatch.setattr(pairing, "materialize", lambda df: df)
    patients = [
        made_up.make_patient(mrn="near"),
        made_up.make_patient(mrn="far", sex=2, ssn="977662345"),
    ]
    deaths = [made_up.make_death(stnum_d=str(n)) for n in range(20)]
    run = LinkageRun(
        spark, made_up.write_tables(tmp_path, patient=patients, death_2020=deaths)
    )
    filtered_df = prefilter_patients(run.patients, run.deaths)
    filtered_df.explain()
    assert "collect_set" in capsys.readouterr().out
    assert [row.mrn for row in filtered_df.collect()] == ["near"]


def test_records_sharing_default_ssn_are_paired_in_tiles(spark, tmp_path, capsys):
    patients = [made_up.make_patient(mrn=str(n)) for n in range(400)]
    deaths = [made_up.make_death(acme_uc=f"C{n}") for n in range(60)]
    candidates_df = run_candidate_search(spark, tmp_path, patients, deaths)
    assert uses_arrow_prefilter(candidates_df, capsys)
    pairs = candidates_df.select("mrn", "underlying_cause_of_death").collect()
    assert len(pairs) == len(set(pairs)) == 400 * 60


def test_dense_blocks_use_custom_scorecard(awkward, awkward_run, capsys):
    rng = random.Random(7)
    levels = (-5, 0, 3, 5, 7, 9, 10, 15, 25)
    points = {(f.name, n): rng.randint(-4, 4) for f in FIELDS for n in levels}
    expected = []
    for *pair_values, _, _ in run_named_query(awkward, "blocked_pairs"):
        scores = [points[field.name, n] for field, n in zip(FIELDS, pair_values[-7:])]
        expected += [(*pair_values[:-7], *scores, sum(scores))] * (sum(scores) >= 3)
    sides = awkward_run.patients, awkward_run.deaths
    candidates_df = find_candidates(
        *sides, 3, BlockLimits(dense=0), build_scorecard(points)
    )
    assert uses_arrow_prefilter(candidates_df, capsys)
    assert to_multiset(candidates_df) == to_multiset(expected) != {}


def test_each_side_of_a_dense_block_is_shuffled_once(awkward_run, capsys):
    limits = BlockLimits(tile=2, dense=0)
    find_candidates(awkward_run.patients, awkward_run.deaths, limits=limits).explain()
    _, arrow_input_plan = capsys.readouterr().out.split("FlatMapGroupsInArrow")
    assert arrow_input_plan.count("Exchange hashpartitioning") == 2


def test_packed_strings_round_trip_through_arrow_prefilter(spark, tmp_path, capsys):
    # Synthetic corrupt strings containing the delimiter and escape characters used for packing.
    edge_cases = [None, "", "\x1b", "\x1f", "\x1bs", "\x1be", "\x1b\x1f\x1b", "é\0"]
    patients = [made_up.make_patient(mrn=text) for text in edge_cases * 2]
    deaths = [
        made_up.make_death(acme_uc=text, stname_r=text) for text in edge_cases * 2
    ]
    candidates_df = run_candidate_search(
        spark, tmp_path, patients, deaths, BlockLimits(dense=0)
    )
    candidates_df.explain()
    _, arrow_input_plan = capsys.readouterr().out.split("FlatMapGroupsInArrow")
    assert "concat_ws" in arrow_input_plan and "Aggregate" not in arrow_input_plan
    expected = [
        (mrn, death_text, death_text) for mrn in edge_cases for death_text in edge_cases
    ]
    assert to_multiset(
        candidates_df.select("mrn", "underlying_cause_of_death", "street")
    ) == to_multiset(expected)


def test_small_blocks_use_dense_path_when_dense_blocks_dominate(
    spark, tmp_path, capsys
):
    patients = [made_up.make_patient(mrn=str(n)) for n in range(500)]
    deaths = [made_up.make_death(acme_uc=f"C{n % 2}") for n in range(60)]
    patients.append(made_up.make_patient(mrn="apart", ssn="900-11-7777"))
    deaths.append(made_up.make_death(ssn="900117777"))
    candidates_df = run_candidate_search(spark, tmp_path, patients, deaths)
    candidates_df.explain()
    assert "SortMergeJoin" not in capsys.readouterr().out
    expected = {str(n): 2 for n in range(500)} | {"apart": 1}
    assert dict(candidates_df.groupBy("mrn").count().collect()) == expected


def test_match_key_lookup_is_skipped_for_dense_batch(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(
        pairing, "materialize", lambda df: pytest.fail("patients were copied")
    )
    deaths = [
        made_up.make_death(ssn=f"9{n:02}11234{last_digit}")
        for n in range(50)
        for last_digit in range(3, 6)
    ]
    sources = made_up.write_tables(
        tmp_path, patient=[made_up.make_patient()], death_2020=deaths
    )
    run = LinkageRun(spark, sources)
    candidates_df = find_candidates(
        prefilter_patients(run.patients, run.deaths), run.deaths
    )
    assert (
        to_multiset(candidates_df)
        == to_multiset(run_named_query(sources, "candidate_pairs"))
        != {}
    )
