"""Opponent-adjusted club strength ratings.

Both methods iterate a join and an aggregation. Meetings are pre-aggregated per club pair, ratings
stay distributed, and lineage is truncated between iterations by writing to shared scratch storage.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    exp,
    explode,
    lit,
    max_by,
    pmod,
    sequence,
    struct,
    trunc,
    try_divide,
    when,
    xxhash64,
)

from pitchwork.functions.football import RESULTS
from pitchwork.operators.joins import lookup, salted_lookup
from pitchwork.plans.fixtures import OTHER_SIDE
from pitchwork.plans.meetings import expand_to_both_sides
from pitchwork.sources.scratch import cached, materialize, create_scratch_folder

FIT_ITERATIONS = 20

# Elo parameters: the initial rating, the maximum monthly change, and the rating difference at
# which a club's expected score is ten times its opponent's.
ELO_INITIAL_RATING = 1500.0
ELO_K_FACTOR = 32
ELO_SCALE = 400

_CHECKPOINT_INTERVAL = 2
_PARTITION_COLUMNS = ["opponent", "part"]
_ELO_SCHEMA = "team string, month_start date, meetings bigint, rating_before double, rating_after double"


def fit_attack_and_defence(
    meetings: DataFrame,
    iterations: int = FIT_ITERATIONS,
    pairs_per_bucket: int = 10_000,
) -> DataFrame:
    """Fit club ratings, modelling goals as mean goals * attack * opponent defence.

    Attack and defence are fitted alternately, with defence initialized to 1. A prior of one
    average meeting per club keeps ratings positive and shrinks those with little data towards 1.

    Pairs are partitioned by opponent once, so each iteration shuffles only ratings and partial
    sums. Opponents with more than `pairs_per_bucket` pairs are salted across buckets to limit skew.
    """
    has_valid_score = (col("goals_for") >= 0) & (col("goals_against") >= 0)
    pairs = materialize(
        expand_to_both_sides(meetings.where(has_valid_score))
        .groupBy("team", "opponent")
        .agg(
            count("*").alias("meetings"),
            F.sum("goals_for").alias("scored"),
            F.sum("goals_against").alias("conceded"),
        )
    )
    totals = pairs.groupBy("team").agg(
        *(F.sum(name).alias(name) for name in ("meetings", "scored", "conceded"))
    )
    # Pairs are symmetric, so counting by team also gives each club's count as the opponent.
    num_buckets = ceil(count("*") / pairs_per_bucket).alias("parts")
    clubs = pairs.groupBy("team").agg(num_buckets)
    salted_pairs = (
        salted_lookup(pairs, clubs.withColumnRenamed("team", "opponent"), ["opponent"])
        .select(*pairs.columns, pmod(xxhash64("team"), col("parts")).alias("part"))
        .repartition(*_PARTITION_COLUMNS)
        .sortWithinPartitions(*_PARTITION_COLUMNS)
    )

    def fit_ratings(goals_col: str, opponent_ratings: DataFrame) -> DataFrame:
        salt = explode(sequence(lit(0), col("parts") - 1)).alias("part")
        weighted_meetings = F.sum(col("meetings") * col("rating"))
        return (
            salted_pairs.join(
                opponent_ratings.select(col("team").alias("opponent"), salt, "rating"),
                _PARTITION_COLUMNS,
            )
            .groupBy("team")
            .agg(
                num_buckets,
                (
                    (mean_goals + F.sum(goals_col))
                    / (mean_goals * (1 + weighted_meetings))
                ).alias("rating"),
            )
        )

    with cached(salted_pairs):
        mean_goals = _compute_mean_goals(salted_pairs)
        if not mean_goals:
            return totals.withColumns({"attack": lit(1.0), "defence": lit(1.0)}).limit(
                0
            )
        attack = defence = clubs.withColumn("rating", lit(1.0))
        for iteration in range(iterations):
            if iteration and iteration % _CHECKPOINT_INTERVAL == 0:
                defence = materialize(defence)
            attack = fit_ratings("scored", defence)
            defence = fit_ratings("conceded", attack)
        for name, ratings in {"attack": attack, "defence": defence}.items():
            totals = totals.join(
                ratings.select("team", col("rating").alias(name)), "team"
            )
        return materialize(totals)


def with_goal_forecasts(fixtures: DataFrame, club_ratings: DataFrame) -> DataFrame:
    """Add each side's expected goals and clean-sheet probability from `fit_attack_and_defence`.

    Goals are assumed to follow a Poisson distribution. Unrated clubs are treated as average.
    """
    mean_goals = lit(_compute_mean_goals(club_ratings)).cast("double")
    rating_lookup = club_ratings.select("team", struct("attack", "defence"))
    rated_fixtures = fixtures
    for side in OTHER_SIDE:
        rated_fixtures = lookup(
            rated_fixtures, rating_lookup.toDF(side, f"{side}_rating"), [side]
        )

    def predict_goals(side: str) -> Column:
        attack = coalesce(f"{side}_rating.attack", lit(1))
        return (
            mean_goals * attack * coalesce(f"{OTHER_SIDE[side]}_rating.defence", lit(1))
        )

    return rated_fixtures.select(
        *fixtures.columns,
        *(predict_goals(side).alias(f"{side}_expected_goals") for side in OTHER_SIDE),
        *(
            exp(-predict_goals(OTHER_SIDE[side])).alias(f"{side}_clean_sheet")
            for side in OTHER_SIDE
        ),
    )


def compute_monthly_elo(meetings: DataFrame) -> DataFrame:
    """Compute each club's Elo rating before and after every month in which it played.

    All meetings in a month use the start-of-month ratings, so their order does not matter. The
    update uses the mean residual (actual minus expected score), regardless of how often the club
    played. Each month's updated ratings are appended to a single history table.
    """
    result = col("result")
    score = when(result == "W", 1.0).when(result == "D", 0.5).otherwise(0.0)
    pairs = materialize(
        expand_to_both_sides(meetings.where(result.isin(*RESULTS)))
        .groupBy(trunc("match_date", "month").alias("month_start"), "team", "opponent")
        .agg(count("*").alias("meetings"), F.sum(score).alias("score"))
        .hint("rebalance", "month_start"),
        partition_by=["month_start"],
    )
    expected_score = 1 / (1 + F.pow(10.0, (col("other") - col("own")) / ELO_SCALE))
    mean_residual = F.sum(col("score") - col("meetings") * expected_score) / F.sum(
        "meetings"
    )

    def update_ratings(month_pairs: DataFrame, history: DataFrame) -> DataFrame:
        """Return a new rating for each club in `month_pairs`, based on its latest `history` row."""
        ratings = history.groupBy("team").agg(max_by("rating_after", "month_start"))
        team_ratings = ratings.toDF("team", "own")
        opponent_ratings = ratings.toDF("opponent", "other")
        return (
            lookup(
                lookup(month_pairs, team_ratings, ["team"]),
                opponent_ratings,
                ["opponent"],
            )
            .fillna(ELO_INITIAL_RATING, ["own", "other"])
            .groupBy("team", "month_start")
            .agg(
                F.sum("meetings").alias("meetings"),
                F.max("own").alias("rating_before"),
                (F.max("own") + ELO_K_FACTOR * mean_residual).alias("rating_after"),
            )
        )

    spark = meetings.sparkSession
    folder = create_scratch_folder(spark, "ratings")
    reader = spark.read.schema(_ELO_SCHEMA)
    folder.make()
    folder.discard_at_exit()
    for month in sorted(
        month for (month,) in pairs.select("month_start").distinct().collect()
    ):
        new_ratings = update_ratings(
            pairs.where(col("month_start") == month), reader.parquet(folder.path)
        )
        new_ratings.write.mode("append").parquet(folder.path)
    return reader.parquet(folder.path)


def _compute_mean_goals(totals: DataFrame) -> float | None:
    return totals.agg(try_divide(F.sum("scored"), F.sum("meetings"))).first()[0]
