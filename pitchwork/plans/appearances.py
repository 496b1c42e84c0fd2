"""Per-match player statistics, built from records that may be duplicated or corrected over time."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    date_format,
    date_sub,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    trunc,
    try_divide,
    weekday,
    when,
    xxhash64,
)

from pitchwork.functions.football import MATCH_MINUTES, zero_if_null
from pitchwork.functions.parsing import finite_or_null, parse_pass_counts
from pitchwork.operators.columns import union_all
from pitchwork.operators.joins import lookup
from pitchwork.operators.picking import last_per_key

APPEARANCE_KEY = ("player_id", "match_date")
WEEKLY_STATS = ("minutes", "goals", "shots", "xg")
NO_FORMATION = "N/A"

_CONTINUOUS_STATS = ("rating", "xg", "xa")
_CLUB_SEASON_KEY = ("season", "team")

# HyperLogLog sketches with 2^15 registers have a standard error of 0.6%.
_SKETCH_BITS = 15


def current(deliveries: DataFrame, *columns: str) -> DataFrame:
    """Return the latest record for each appearance, replacing NaN and infinities with null.

    Pass the required `columns` to prune the others from the scan and the shuffle.
    """
    selected_cols = dict.fromkeys(
        [*APPEARANCE_KEY, *(columns or deliveries.columns), "landed_at"]
    )
    latest_df = last_per_key(
        deliveries.select(*selected_cols), APPEARANCE_KEY, ["landed_at"]
    )
    return latest_df.withColumns(
        {
            name: finite_or_null(col(name))
            for name in _CONTINUOUS_STATS
            if name in selected_cols
        }
    )


def opponent_history(deliveries: DataFrame) -> DataFrame:
    """Return each appearance with the player's prior statistics against the same opponent.

    A player has at most one appearance per day, which bounds the window size.
    """
    appearances = current(
        deliveries, "opponent", "minutes", "goals", "assists", "rating"
    )
    preceding_window = (
        Window.partitionBy("player_id", "opponent")
        .orderBy("match_date")
        .rowsBetween(Window.unboundedPreceding, -1)
    )

    def if_opponent_known(name: str) -> Column:
        return when(col("opponent").isNotNull(), col(name))

    return appearances.select(
        *APPEARANCE_KEY,
        "opponent",
        count("opponent").over(preceding_window).alias("earlier_matches"),
        *(
            zero_if_null(F.sum(if_opponent_known(name)).over(preceding_window)).alias(
                f"earlier_{name}"
            )
            for name in ("minutes", "goals", "assists")
        ),
        avg(if_opponent_known("rating")).over(preceding_window).alias("mean_rating"),
    )


def season_rates(deliveries: DataFrame) -> DataFrame:
    """Aggregate totals and rates per player, club and season."""
    sum_cols = ("minutes", "goals", "assists", "xg", "xa")
    completed, attempted = parse_pass_counts(col("acc_passes"))
    appearances = current(
        deliveries, *_CLUB_SEASON_KEY, *sum_cols, "rating", "acc_passes"
    ).where(col("team").isNotNull())
    minutes = F.sum("minutes")
    return appearances.groupBy(*_CLUB_SEASON_KEY, "player_id").agg(
        count("*").alias("matches"),
        *(zero_if_null(F.sum(name)).alias(name) for name in sum_cols),
        *(
            zero_if_null(
                when(minutes > 0, MATCH_MINUTES * F.sum(name) / minutes)
            ).alias(f"{name}_p90")
            for name in ("xg", "xa")
        ),
        avg("rating").alias("mean_rating"),
        try_divide(F.sum(completed), F.sum(attempted)).alias("pass_completion"),
    )


def with_club_share(rates_df: DataFrame) -> DataFrame:
    """Add each player's share of their club's expected goals to the output of `season_rates`."""
    club_totals = rates_df.groupBy(*_CLUB_SEASON_KEY).agg(F.sum("xg").alias("team_xg"))
    return (
        lookup(rates_df, club_totals, _CLUB_SEASON_KEY)
        .withColumn("team_xg_share", try_divide("xg", "team_xg"))
        .drop("team_xg")
    )


def formation_matchups(deliveries: DataFrame) -> DataFrame:
    """Compute goals, shots and expected goals per match for each pair of opposing formations."""
    formation_cols = ["team_formation", "opponent_formation"]
    stat_cols = ("goals", "shots", "xg")
    match_totals = (
        current(deliveries, "team", "opponent", *formation_cols, *stat_cols, "rating")
        .dropna(subset=["team", "opponent"])
        .fillna(NO_FORMATION, formation_cols)
        .groupBy(*formation_cols, "team", "opponent", "match_date")
        .agg(
            count("*").alias("appearances"),
            count("rating").alias("rated"),
            *(F.sum(name).alias(name) for name in (*stat_cols, "rating")),
        )
    )
    return match_totals.groupBy(*formation_cols).agg(
        F.sum("appearances").alias("appearances"),
        count("*").alias("team_matches"),
        *(
            (zero_if_null(F.sum(name)) / count("*")).alias(f"{name}_per_match")
            for name in stat_cols
        ),
        try_divide(F.sum("rating"), F.sum("rated")).alias("mean_rating"),
    )


def lineups(deliveries: DataFrame) -> DataFrame:
    """Count the `players` with statistics for each club in each match."""
    grain = ["season", "match_date", "team", "opponent"]
    return current(deliveries, *grain).groupBy(*grain).agg(count("*").alias("players"))


def week_start() -> Column:
    """Return the Monday on or before an appearance's match date."""
    return date_sub("match_date", weekday("match_date"))


def weekly_totals(played: DataFrame) -> DataFrame:
    """Aggregate the deduplicated appearances from `current` into weekly totals per club."""
    return (
        played.where(col("team").isNotNull())
        .groupBy("team", week_start().alias("week_start"))
        .agg(
            count("*").alias("appearances"),
            *(zero_if_null(F.sum(name)).alias(name) for name in WEEKLY_STATS),
        )
    )


def estimate_coverage(deliveries: DataFrame) -> DataFrame:
    """Estimate distinct player and club counts by month, by season and overall.

    HyperLogLog sketches are built once per month and season, then merged for each level.
    """
    # Sketches ignore empty strings, so count clubs by their hash.
    club_hash = when(col("team").isNotNull(), xxhash64("team"))
    sketches = deliveries.groupBy(
        trunc("match_date", "month").alias("month"), "season"
    ).agg(
        count("*").alias("row_count"),
        hll_sketch_agg("player_id", _SKETCH_BITS).alias("players"),
        hll_sketch_agg(club_hash, _SKETCH_BITS).alias("teams"),
    )
    totals = [zero_if_null(F.sum("row_count")).alias("row_count")] + [
        hll_sketch_estimate(hll_union_agg(name, True)).alias(name)
        for name in ("players", "teams")
    ]
    rollups = {
        "month": sketches.groupBy(date_format("month", "yyyy-MM").alias("period")).agg(
            *totals
        ),
        "season": sketches.groupBy(col("season").alias("period")).agg(*totals),
        "all": sketches.agg(lit("all").alias("period"), *totals),
    }
    return union_all(
        df.select(lit(level).alias("level"), "*") for level, df in rollups.items()
    )
