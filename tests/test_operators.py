"""Check the generic DataFrame operators against brute-force results."""

import math
import random
from datetime import timedelta
from fractions import Fraction
from itertools import groupby, pairwise

import pytest
from pyspark.sql.functions import col, count, desc, floor

from pitchwork.operators import numbering
from pitchwork.operators.columns import columns_to_map, map_to_columns
from pitchwork.operators.components import connected_components
from pitchwork.operators.joins import lookup, totals_before, without
from pitchwork.operators.periods import build_validity_intervals
from pitchwork.operators.picking import first_per_key, last_per_key
from tests.support import assert_same_rows, at, make_df, to_tuples


def test_deduplication_keeps_whole_rows_and_groups_null_keys(spark):
    rows = [(None, 2, "x"), (None, 1, None), ("a", 1, "y")]
    df = make_df(spark, "k string, n int, v string", rows)
    assert_same_rows(first_per_key(df, ["k"], ["n"]), [(None, 1, None), ("a", 1, "y")])
    assert_same_rows(
        last_per_key(df, ["k"], ["n"], seen=count("*")),
        [(None, 2, "x", 2), ("a", 1, "y", 1)],
    )


def test_null_join_keys_never_match(spark):
    fact_df = make_df(spark, "k string", [("a",), ("a",), ("",), (None,)])
    dimension_df = make_df(spark, "k string, v int", [("a", 1), (None, 2)])
    joined_df = lookup(fact_df, dimension_df, ["k"])
    assert_same_rows(joined_df, [("a", 1), ("a", 1), ("", None), (None, None)])
    assert_same_rows(without(fact_df, dimension_df, ["k"]), [("",), (None,)])


def test_totals_count_strictly_earlier_days_only(spark):
    rng = random.Random(1)
    keys, days = ["a", "b", None], [*range(6), None]
    events = [tuple(map(rng.choice, (keys, days, [1, 5, None]))) for _ in range(60)]
    probes = [(key, day) for key in [*keys, "unseen"] for day in days] * 2

    def expected_total(key, day):
        if key is None or day is None:
            return None
        return (
            sum(v for k, d, v in events if k == key and d is not None and d < day and v)
            or None
        )

    totals_df = totals_before(
        make_df(spark, "k string, day int", probes),
        make_df(spark, "k string, day int, v int", events),
        ["k"],
        "day",
        {"total": col("v")},
    )
    assert_same_rows(totals_df, [(*probe, expected_total(*probe)) for probe in probes])


def test_row_numbers_are_consecutive_across_range_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    numbered_df = numbering.number_rows(
        session.range(1000).repartition(5), [desc("id")], "n"
    )
    assert_same_rows(numbered_df, [(value, 1000 - value) for value in range(1000)])
    assert numbering.number_rows(session.range(0), ["id"], "n").isEmpty()


def test_row_numbering_applies_tiebreakers(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    df = session.range(1000).repartition(5).withColumn("tens", floor(col("id") / 10))
    numbered_df = numbering.number_rows(df, ["tens"], "n", ties=[desc("id")])
    expected = [
        (value, value // 10, value // 10 * 10 + 10 - value % 10)
        for value in range(1000)
    ]
    assert_same_rows(numbered_df, expected)


def test_ties_share_a_rank_and_leave_a_gap(spark):
    rng = random.Random(8)
    rows = [(rng.choice("ab"), rng.randrange(4), rng.randrange(3)) for _ in range(50)]
    expected = [
        (
            key,
            *score,
            1
            + sum(
                other_key == key and other_score > score
                for other_key, *other_score in rows
            ),
        )
        for key, *score in rows
    ]
    scores_df = make_df(spark, "k string, points int, goals int", rows)
    assert_same_rows(
        numbering.rank_within(scores_df, ["k"], ["points", "goals"], "rank"), expected
    )


@pytest.mark.parametrize("size", [0, 1, 5, 6, 20_001])
def test_sample_has_exact_size_and_is_independent_of_partitioning(
    spark, monkeypatch, size
):
    def collect_sample(df):
        return set(
            to_tuples(
                df.where(numbering.exact_sample_condition(df, "id", Fraction(1, 5), 42))
            )
        )

    sample = collect_sample(spark.range(size))
    assert len(sample) == math.ceil(size / 5)
    monkeypatch.setattr(numbering, "_SORTABLE_ROWS", 1)
    assert collect_sample(spark.range(size).repartition(3)) == sample


def test_connected_components_handles_long_chains_and_hubs(spark):
    chain = random.Random(2).sample(range(100, 400), 300)
    hub_edges = [(2000, leaf) for leaf in range(1000, 1500)]
    edges_df = make_df(
        spark, "a bigint, b bigint", [*pairwise(chain), *hub_edges, *hub_edges, (7, 7)]
    )
    expected = [(node, 100) for node in range(101, 400)]
    expected += [(node, 1000) for node in [*range(1001, 1500), 2000]]
    assert_same_rows(connected_components(edges_df), expected)


def test_validity_intervals_are_merged_across_days(spark):
    rng, rows, expected = random.Random(4), [], []
    for key in range(30):
        hours = sorted(rng.sample(range(150), rng.choice([1, 6, 60])))
        times = [at("2025-01-01") + timedelta(hours=hour) for hour in hours]
        observations = [(time, rng.choice([1, 1, 1, 2, None])) for time in times]
        starts = [
            next(run)
            for _, run in groupby(observations, key=lambda observation: observation[1])
        ]
        rows += [(key, *observation) for observation in observations]
        expected += [
            (key, a[0], b[0], a[1]) for a, b in pairwise([*starts, (None, None)])
        ]
    df = make_df(spark, "k int, seen_at timestamp, price int", rows)
    assert_same_rows(build_validity_intervals(df, "k", "seen_at", ["price"]), expected)


def test_columns_to_map_inverts_map_to_columns(spark):
    stats_by_id = {
        1: {"Att": "1", "att": "2", "`a.b`": "3"},
        2: {"Att": "4", "ID": "5", "Cmp%": "6"},
        3: {},
    }
    map_df = make_df(spark, "id int, stats map<string,string>", stats_by_id.items())
    wide_df = map_to_columns(map_df, "stats")
    assert wide_df.columns == ["id", "Att", "Cmp_pct", "ID_2", "a_b", "att_2"]
    assert dict(columns_to_map(wide_df, "stats").collect()) == stats_by_id
    no_stats_df = map_to_columns(map_df.where("id = 3"), "stats")
    assert no_stats_df.columns == ["id"]
    assert dict(columns_to_map(no_stats_df, "stats").collect()) == {3: {}}
