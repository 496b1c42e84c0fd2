"""Tests that the shared steps stay exact and balanced under skew, with a third of the rows on one key."""

from collections import Counter, defaultdict
from itertools import accumulate, combinations

from pyspark.sql.functions import col, floor, lit, spark_partition_id, when

from pitchwork.llm.links import assign_tiles
from pitchwork.llm.steps import bloom_semi_join, running_totals, staging
from tests.support import assert_same_rows, records


def make_skewed_df(session, num_rows):
    key = when(col("id") % 3 > 0, floor(col("id") / 5)).otherwise(-1)
    return session.range(num_rows, numPartitions=4).withColumn("block", key)


def test_skewed_block_splits_into_small_tiles_covering_each_pair_once(spark):
    skewed_df = make_skewed_df(spark, 900)
    tiles = defaultdict(list)
    for row in records(assign_tiles(skewed_df, ["block"], lit(1), limit=30)):
        tiles[tuple(row.tile.values())].append((row.id, row.part))
    pair_counts = Counter(
        (left[0], right[0])
        for (_, low, high), members in tiles.items()
        for left, right in combinations(sorted(members), 2)
        if (left[1] != right[1]) == (low != high)
    )
    expected_pairs = [
        (a.id, b.id)
        for a, b in combinations(records(skewed_df), 2)
        if a.block == b.block
    ]
    assert (
        pair_counts == Counter(expected_pairs)
        and max(map(len, tiles.values())) < 3 * 30
    )


def test_running_totals_spread_hot_key_across_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    totals_df = running_totals(
        make_skewed_df(session, 3_000), ["id"], {"sum": col("id")}, ["block"]
    )
    hot_key_rows = records(
        totals_df.withColumn("task", spark_partition_id()).where("block = -1")
    )
    assert sorted(row.sum for row in hot_key_rows) == list(
        accumulate(range(0, 3_000, 3))
    )
    assert len({row.task for row in hot_key_rows}) > 1


def test_bloom_semi_join_keeps_all_matching_rows(spark):
    skewed_df = make_skewed_df(spark, 50_000)
    matching_df = skewed_df.where("id % 7 = 0")
    assert_same_rows(
        bloom_semi_join(skewed_df, matching_df.union(matching_df), ["id", "block"]),
        matching_df,
    )


def test_staging_restores_session_config(spark):
    original_value = spark.conf.get(
        "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    )
    with staging() as stage:
        assert stage(make_skewed_df(spark, 30).groupBy("block").count()).count() == 7
    assert (
        spark.conf.get("spark.sql.classic.shuffleDependency.fileCleanup.enabled")
        == original_value
    )
