"""Jobs that process player season statistics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pitchwork.jobs import stages
from pitchwork.plans import leaderboards, player_seasons
from pitchwork.settings import LEADERBOARD_SIZE
from pitchwork.sources.raw import RawTables
from pitchwork.sources.warehouse import Warehouse


def player_season_master(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Merge the six scraped stat tables into one typed row per player, club and season.

    A player appears in up to six tables of `season_stats` and the source provides no id, so rows
    are grouped by season, name, nation, position, club and age. `stat_id` identifies each group.
    The result is written to `player_season_master`, partitioned by season.
    """
    stat_rows = RawTables(spark, data_dir).read("season_stats")
    return stages.store_player_master(stat_rows, Warehouse(spark, out_dir))


def player_features(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Compute per-90 rates, actual vs. expected performance and position for each player season.

    Rates make regular starters and substitutes comparable. The player master is built first, and
    one feature row per master row is written to `player_features`.
    """
    warehouse = Warehouse(spark, out_dir)
    stages.store_player_master(
        RawTables(spark, data_dir).read("season_stats"), warehouse
    )
    return stages.store_player_features(warehouse)


def player_h2h_features(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Compute player season features enriched with the club's head-to-head record.

    The three master tables are built first. Each player master row is then joined to its club's
    `team_season_h2h` record on the exact club name, defaulting to zeros if there is no match. The
    result is written to `player_h2h_features`.
    """
    warehouse = Warehouse(spark, out_dir)
    stages.store_h2h_inputs(RawTables(spark, data_dir), warehouse)
    return stages.store_h2h_features(warehouse)


def xg_overperformers(
    spark: SparkSession, data_dir: str, count: int = LEADERBOARD_SIZE
) -> DataFrame:
    """Return the top `count` xG overperformers and underperformers per season and position.

    Large gaps between goals and expected goals (xG) tend to regress to the mean, so these players'
    points are the most likely to change.
    """
    return leaderboards.rank_by_xg_difference(_features(spark, data_dir), count)


def approx_rate_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quantiles of the per-90 rates for each position.

    Returns one row per season, position and rate, with the 10th, 50th, 90th and 99th percentiles
    over players with more than 90 minutes.
    """
    return leaderboards.estimate_rate_quantiles(_features(spark, data_dir))


def _features(spark: SparkSession, data_dir: str) -> DataFrame:
    stat_rows = RawTables(spark, data_dir).read("season_stats")
    return player_seasons.features(player_seasons.consolidate(stat_rows))
