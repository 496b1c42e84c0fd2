"""Tests for operators under data skew, where one hot key holds a third of the rows."""

import re

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, md5, spark_partition_id, when

from pitchwork.jobs import (
    audits,
    clubs,
    collection,
    fantasy,
    linking,
    matches,
    pages,
    seasons,
)
from pitchwork.operators.joins import lookup, salted_lookup, totals_before, without
from pitchwork.operators.picking import first_per_key, last_per_key, top_per_key
from tests.support import assert_same_rows, job_name


@pytest.fixture(scope="module")
def rows(spark):
    """Return a skewed DataFrame in a session with thresholds lowered to mimic cluster scale."""
    session = spark.newSession()
    for name, value in {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.shuffle.partitions": "40",
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "8k",
    }.items():
        session.conf.set(name, value)
    key = when(col("id") % 3 == 0, "hot").otherwise((col("id") % 1000).cast("string"))
    return session.range(60_000, numPartitions=8).select(
        key.alias("k"),
        (col("id") % 3).alias("day"),
        md5(col("id").cast("string")).alias("v"),
    )


def get_final_plan(df, capsys):
    df.toArrow()
    df.explain()
    return capsys.readouterr().out.partition("== Initial Plan ==")[0]


@pytest.mark.parametrize(
    "join",
    [
        lambda df: lookup(df, df.groupBy("k").count(), ["k"]),
        lambda df: without(df, df, ["k"]),
        lambda df: totals_before(df, df, ["k"], "day", {"n": lit(1)}),
    ],
    ids=["lookup", "without", "totals_before"],
)
def test_skewed_join_partition_is_split(rows, capsys, join):
    assert "SortMergeJoin(skew=true)" in get_final_plan(join(rows), capsys)


def test_salting_splits_a_hot_key_without_adaptive_execution(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    key = when(col("id") % 3 == 0, -1).when(col("id") % 7 > 0, col("id") % 20_000)
    fact_df = session.range(60_000).withColumn("k", key)
    dim_df = session.range(-1, 500).toDF("k")
    dim_df = dim_df.withColumn("name", F.hex("k"))
    joined_df = salted_lookup(fact_df, dim_df, ["k"])
    assert_same_rows(joined_df, lookup(fact_df, dim_df, ["k"]))
    sizes = [
        size for _, size in joined_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert len(sizes) == 8 and max(sizes) < 1.5 * min(sizes)


@pytest.mark.parametrize(
    "pick",
    [
        lambda df: first_per_key(df, ["k"], ["v"]),
        lambda df: last_per_key(df, ["k"], [-col("day"), "v"]),
        lambda df: first_per_key(df, ["k"], ["v"], n=count("*")),
        lambda df: top_per_key(df, ["k"], ["v"], 20, "rank"),
    ],
    ids=["first", "last", "counted", "top"],
)
def test_per_key_selection_prunes_rows_before_shuffle(rows, capsys, pick):
    map_side_plan = get_final_plan(pick(rows), capsys).partition("Exchange")[2]
    assert re.search("WindowGroupLimit.*Partial|partial_min_by", map_side_plan)


@pytest.mark.parametrize(
    "job",
    [
        audits.fixtures_logs_reconcile,
        audits.season_totals_reconcile,
        audits.team_name_coverage,
        clubs.team_form_before_fixture,
        clubs.team_season_h2h,
        collection.match_log_work_list,
        fantasy.best_value_players,
        fantasy.next_fixture_outlook,
        linking.directory_stats_link,
        matches.player_opponent_history,
        pages.player_heatmap_centres,
        seasons.xg_overperformers,
    ],
    ids=job_name,
)
def test_plan_has_no_single_partition_cross_join_broadcast_or_python_udf(
    rows, samples, capsys, job
):
    job(rows.sparkSession, str(samples / "sf0.001")).explain()
    plan = capsys.readouterr().out
    assert not re.search(
        "SinglePartition|CartesianProduct|Broadcast|BatchEvalPython", plan
    )


def test_scans_prune_columns_and_push_down_filters(spark, samples, capsys):
    matches.approx_collection_coverage(spark, str(samples / "sf0.001")).explain(
        "formatted"
    )
    assert "acc_passes" not in capsys.readouterr().out
    collection.match_work_list(spark, str(samples / "sf0.001")).explain("formatted")
    pushed_filters = "".join(re.findall("PushedFilters: .*", capsys.readouterr().out))
    assert (
        "EqualTo(season,2024-2025)" in pushed_filters
        and "EqualTo(folder,matches)" in pushed_filters
    )
