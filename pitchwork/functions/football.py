"""Column expressions for football rules and fantasy scoring."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    col,
    create_map,
    greatest,
    least,
    lit,
    translate,
    try_divide,
    try_element_at,
    when,
)

from pitchwork.functions.parsing import finite_or_null

# Fantasy points for goals (by position) and other match events.
GOAL_POINTS = {"FWD": 4, "MID": 5, "DEF": 6, "GK": 6, "GKP": 6}
ASSIST_POINTS = 3
YELLOW_CARD_POINTS = -1
RED_CARD_POINTS = -3
FULL_APPEARANCE_MINUTES = 60

# League points by match result.
WIN_POINTS = 3
DRAW_POINTS = 1

MATCH_MINUTES = 90
RESULTS = ("W", "D", "L")


def zero_if_null(value: Column | str) -> Column:
    """Replace null with 0."""
    return coalesce(value, lit(0))


def position_group(pos: Column) -> Column:
    """Return the most attacking position in a string such as 'MF,FW', defaulting to 'GK'."""
    return (
        when(pos.contains("FW"), "FWD")
        .when(pos.contains("MF"), "MID")
        .when(pos.contains("DF"), "DEF")
        .otherwise("GK")
    )


def per_ninety(stat: Column, nineties: Column) -> Column:
    """Return `stat` per 90 minutes played, or 0 if the result is null or not finite."""
    return zero_if_null(finite_or_null(try_divide(stat, nineties)))


def fantasy_points(
    *,
    position: Column,
    minutes: Column,
    goals: Column,
    assists: Column,
    yellow: Column,
    red: Column,
) -> Column:
    """Compute points for appearances, goals, assists and cards; null if any stat is null.

    Goals score 0 points for positions not listed in `GOAL_POINTS`.
    """
    goal_points = create_map(
        *(lit(item) for pair in GOAL_POINTS.items() for item in pair)
    )
    return (
        (minutes > 0).cast("int")
        + (minutes >= FULL_APPEARANCE_MINUTES).cast("int")
        + goals * zero_if_null(try_element_at(goal_points, position))
        + assists * ASSIST_POINTS
        + yellow * YELLOW_CARD_POINTS
        + red * RED_CARD_POINTS
    )


def club_pair(left_col: str, right_col: str) -> dict[str, Column]:
    """Sort two club names by code point into `team_a` and `team_b`; both null if either is null."""
    both_present = col(left_col).isNotNull() & col(right_col).isNotNull()
    return {
        "team_a": when(both_present, least(left_col, right_col)),
        "team_b": when(both_present, greatest(left_col, right_col)),
    }


def invert_result(result: Column) -> Column:
    """Swap 'W' and 'L' to get the result from the opponent's perspective."""
    return translate(result, "WL", "LW")
