"""Point-in-time head-to-head features. Each row uses only data from before its match date."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_or,
    col,
    desc,
    last,
    lit,
    struct,
    try_divide,
    when,
)

from pitchwork.functions.football import (
    DRAW_POINTS,
    RESULTS,
    WIN_POINTS,
    club_pair,
    zero_if_null,
)
from pitchwork.operators.joins import lookup, totals_before
from pitchwork.operators.picking import top_per_key
from pitchwork.plans.fixtures import OTHER_SIDE, join_next_fixture, unpivot_sides
from pitchwork.plans.meetings import (
    PAIR,
    expand_to_both_sides,
    goals_by,
    with_pair_key,
    won_by,
)

FORM_MATCHES = 5

_CLUB_RECORD_TEMPLATES = {
    "win_share": "{own}_win_share",
    "avg_goals": "{own}_avg_goals",
}


def with_history(fixtures: DataFrame, meetings: DataFrame) -> DataFrame:
    """Add `matches_played` and each side's win share and mean goals over prior meetings.

    All five columns are 0 for clubs that have never met. Mean goals are null if the clubs have
    met but no goal counts were recorded.
    """
    measures = {"met": lit(1)}
    for club in PAIR:
        measures[f"{club}_wins"] = won_by(club).cast("int")
        measures[f"{club}_goals"] = goals_by(club)
        measures[f"{club}_scores"] = goals_by(club).isNotNull().cast("int")
    totals = totals_before(
        fixtures.withColumns(club_pair("home", "away")),
        with_pair_key(meetings),
        PAIR,
        "match_date",
        measures,
    )

    meeting_count, record_columns = col("met"), []
    for side in OTHER_SIDE:
        wins, goals, score_count = (
            when(col(side) == col("team_a"), col(f"team_a_{measure}")).otherwise(
                col(f"team_b_{measure}")
            )
            for measure in ("wins", "goals", "scores")
        )
        record_columns += [
            zero_if_null(wins / meeting_count).alias(f"{side}_win_share"),
            when(meeting_count > 0, try_divide(goals, score_count))
            .otherwise(0)
            .alias(f"{side}_avg_goals"),
        ]
    return totals.select(
        *fixtures.columns,
        zero_if_null(meeting_count).alias("matches_played"),
        *record_columns,
    )


def build_fixture_history(fixtures: DataFrame, meetings: DataFrame) -> DataFrame:
    """Return each fixture with the two clubs' head-to-head record."""
    return with_history(
        fixtures.select("row_id", "season", "match_date", "home", "away"), meetings
    )


def aggregate_club_seasons(history: DataFrame) -> DataFrame:
    """Average each club's head-to-head record per season, separately for home and away fixtures.

    Only club seasons with both home and away fixtures are returned.
    """
    is_home = col("side") == "home"
    means = [
        avg(when(col("side") == side, col(measure))).alias(f"{side}_{measure}")
        for side in OTHER_SIDE
        for measure in _CLUB_RECORD_TEMPLATES
    ]
    return (
        unpivot_sides(history, **_CLUB_RECORD_TEMPLATES)
        .groupBy("season", "squad")
        .agg(*means, (bool_or(is_home) & bool_or(~is_home)).alias("on_both_sides"))
        .where("on_both_sides")
        .drop("on_both_sides")
    )


def aggregate_club_seasons_to_date(history: DataFrame) -> DataFrame:
    """Compute the `aggregate_club_seasons` means prior to each fixture, for both sides."""
    fixture_sides = unpivot_sides(
        history.where(col("match_date").isNotNull()), **_CLUB_RECORD_TEMPLATES
    )
    id_columns = ("row_id", "side", "season", "squad", "match_date")
    totals = totals_before(
        fixture_sides.select(*id_columns),
        fixture_sides,
        ["season", "side", "squad"],
        "match_date",
        {
            "fixtures": lit(1),
            "shares": col("win_share"),
            "goals": col("avg_goals"),
            "with_goals": col("avg_goals").isNotNull().cast("int"),
        },
    )
    return totals.select(
        *id_columns,
        zero_if_null("fixtures").alias("earlier_fixtures"),
        zero_if_null(try_divide("shares", "fixtures")).alias("mean_win_share"),
        zero_if_null(try_divide("goals", "with_goals")).alias("mean_avg_goals"),
    )


def compute_recent_form(
    fixtures: DataFrame, meetings: DataFrame, window_size: int = FORM_MATCHES
) -> DataFrame:
    """Sum each fixture side's points and goals over its last `window_size` meetings with a result.

    Each club and date contributes at most `window_size` meetings and one lookup row, so window
    partitions stay small even for a club that appears in every league.
    """
    club_date_key = ["squad", "match_date"]
    result = col("result")
    completed_meetings = expand_to_both_sides(
        meetings.where(result.isin(*RESULTS))
    ).select(
        col("team").alias("squad"),
        "match_date",
        "opponent",
        lit(1).alias("matches"),
        when(result == "W", WIN_POINTS)
        .when(result == "D", DRAW_POINTS)
        .alias("points"),
        "goals_for",
        "goals_against",
    )
    rolling_window = (
        Window.partitionBy("squad")
        .orderBy("match_date", desc("preference"))
        .rowsBetween(1 - window_size, Window.currentRow)
    )
    measure_types = {
        "matches": "int",
        "points": "int",
        "goals_for": "double",
        "goals_against": "double",
    }
    form = struct(
        *(F.sum(name).over(rolling_window).alias(name) for name in measure_types)
    )
    end_of_day_form = (
        top_per_key(
            completed_meetings, club_date_key, ["opponent"], window_size, "preference"
        )
        .withColumn("form", form)
        .where(col("preference") == 1)
        .select(*club_date_key, "form", lit(False).alias("asks"))
    )

    fixture_sides = unpivot_sides(fixtures).select("row_id", "side", *club_date_key)
    lookup_rows = fixture_sides.select(
        *club_date_key, lit(True).alias("asks")
    ).distinct()
    as_of_window = (
        Window.partitionBy("squad")
        .orderBy("match_date", desc("asks"))
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    pre_match_form = (
        end_of_day_form.unionByName(lookup_rows, allowMissingColumns=True)
        .withColumn("form", last("form", ignorenulls=True).over(as_of_window))
        .where("asks")
    )
    return lookup(fixture_sides, pre_match_form, club_date_key).select(
        "row_id",
        "side",
        "squad",
        *(
            zero_if_null(col("form")[name]).cast(dtype).alias(name)
            for name, dtype in measure_types.items()
        ),
    )


def find_next_opponents(
    directory: DataFrame, upcoming_fixtures: DataFrame, meetings: DataFrame
) -> DataFrame:
    """Return each player's next fixture, with their club's record against that opponent."""
    fixture_columns = [
        "row_id",
        "match_date",
        "side",
        "opponent",
        "matches_played",
        *_CLUB_RECORD_TEMPLATES,
    ]
    return join_next_fixture(
        directory, with_history(upcoming_fixtures, meetings), **_CLUB_RECORD_TEMPLATES
    ).select("player_id", "full_name", "team_name", *fixture_columns)
