"""Fixture schedules and the league standings derived from them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, count_if, inline, lit, struct

from pitchwork.functions.football import DRAW_POINTS, WIN_POINTS
from pitchwork.functions.parsing import (
    is_number,
    parse_score,
    to_date,
    to_number,
    utc_day,
)
from pitchwork.operators.joins import lookup
from pitchwork.operators.numbering import rank_within
from pitchwork.operators.picking import first_per_key, last_per_key

SCHEDULE_KEY = ("league_id", "season")
PAIRING_KEY = (*SCHEDULE_KEY, "home", "away")
OBSERVATION_KEY = (*PAIRING_KEY, "scraped_at")
OUTCOME_COLUMNS = ("home_goals", "away_goals", "home_xg", "away_xg")
FIXTURE_COLUMNS = (*SCHEDULE_KEY, "wk", "match_date", "home", "away", *OUTCOME_COLUMNS)
OTHER_SIDE = {"home": "away", "away": "home"}


def parse_fixtures(raw_df: DataFrame) -> DataFrame:
    """Drop header and spacer rows, and parse the week, date, goals and expected goals.

    The raw strings are kept in `date_text` and `score` so that parse failures can be counted.
    """
    home_goals, away_goals = parse_score(col("score"))
    return raw_df.where(is_number(col("wk"))).withColumns(
        {
            "date_text": col("match_date"),
            "wk": to_number(col("wk")).try_cast("int"),
            "match_date": to_date(col("match_date")),
            "home_goals": home_goals,
            "away_goals": away_goals,
            "home_xg": to_number(col("home_xg")),
            "away_xg": to_number(col("away_xg")),
        }
    )


def current(raw_df: DataFrame) -> DataFrame:
    """Return the parsed fixtures from the latest scrape of each league and season."""
    latest_scrapes = raw_df.groupBy(*SCHEDULE_KEY).agg(
        F.max("scraped_at").alias("scraped_at")
    )
    return parse_fixtures(
        lookup(raw_df, latest_scrapes, [*SCHEDULE_KEY, "scraped_at"], "left_semi")
    )


def filter_upcoming(fixtures: DataFrame) -> DataFrame:
    """Return fixtures that have no score and are scheduled on or after their scrape date."""
    return fixtures.where(
        col("home_goals").isNull()
        & col("away_goals").isNull()
        & (col("match_date") >= utc_day(col("scraped_at")))
    ).select("row_id", "league_id", "match_date", "home", "away")


def unpivot_sides(fixtures: DataFrame, **columns: str) -> DataFrame:
    """Unpivot to one row per fixture and non-null club, with its `side` and its name as `squad`.

    `columns` maps additional output columns to source column templates, where '{own}' and
    '{other}' are the club's side and the opposing side, e.g. `goals_for="{own}_goals"`.
    """
    side_structs = [
        struct(
            lit(side).alias("side"),
            *(
                col(template.format(own=side, other=other_side)).alias(name)
                for name, template in {"squad": "{own}", **columns}.items()
            ),
        )
        for side, other_side in OTHER_SIDE.items()
    ]
    return fixtures.select("*", inline(array(*side_structs))).where(
        col("squad").isNotNull()
    )


def join_next_fixture(
    players_df: DataFrame, upcoming_df: DataFrame, **columns: str
) -> DataFrame:
    """Inner-join each player to their club's next fixture. See `unpivot_sides` for `columns`."""
    club_key = ["league_id", "team_name"]
    club_fixtures = unpivot_sides(
        upcoming_df, opponent="{other}", **columns
    ).withColumnRenamed("squad", "team_name")
    next_fixtures = first_per_key(
        club_fixtures, club_key, ["match_date", "row_id", col("side") == "away"]
    )
    return lookup(players_df, next_fixtures, club_key, "inner")


def extract_observations(raw_df: DataFrame) -> DataFrame:
    """Return parsed fixture observations from all scrapes, dropping rows missing either club."""
    return (
        parse_fixtures(raw_df)
        .dropna(subset=["home", "away"])
        .select(
            *PAIRING_KEY, "row_id", "scraped_at", "wk", "match_date", *OUTCOME_COLUMNS
        )
    )


def add_scrape_count_rows(observations: DataFrame, new_keys_df: DataFrame) -> DataFrame:
    """Union `observations` with a `scrape_count` of 0 and `new_keys_df` with a count of 1.

    The count rows have a null `row_id`, so they are never selected as a pairing's latest row.
    """
    return observations.withColumn("scrape_count", lit(0)).unionByName(
        new_keys_df.withColumn("scrape_count", lit(1)), allowMissingColumns=True
    )


def latest_sighting(counted: DataFrame) -> DataFrame:
    """Return the latest observation of each pairing, with its total scrape count."""
    order = ["scraped_at", "row_id"]
    return last_per_key(counted, PAIRING_KEY, order, scrape_count=F.sum("scrape_count"))


def aggregate_season_records(fixtures: DataFrame) -> DataFrame:
    """Aggregate results, points, goals and expected goals per club, league and season."""
    completed_fixtures = first_per_key(
        fixtures.select("row_id", *PAIRING_KEY, "match_date", *OUTCOME_COLUMNS).dropna(
            subset=["home", "away", "home_goals", "away_goals"]
        ),
        [*PAIRING_KEY, "match_date"],
        ["row_id"],
    )
    stat_templates = {
        "goals_for": "{own}_goals",
        "goals_against": "{other}_goals",
        "xg_for": "{own}_xg",
        "xg_against": "{other}_xg",
    }
    wins = count_if(_goal_difference() > 0)
    draws = count_if(_goal_difference() == 0)
    return (
        unpivot_sides(completed_fixtures, **stat_templates)
        .groupBy(*SCHEDULE_KEY, col("squad").alias("team"))
        .agg(
            count("*").alias("played"),
            wins.alias("wins"),
            draws.alias("draws"),
            count_if(_goal_difference() < 0).alias("losses"),
            (wins * WIN_POINTS + draws * DRAW_POINTS).alias("points"),
            *(F.sum(name).alias(name) for name in stat_templates),
        )
    )


def rank_standings(records: DataFrame) -> DataFrame:
    """Add `table_rank` to the output of `aggregate_season_records`.

    Clubs are ranked by points, then goal difference, then goals scored.
    """
    club_key = [*SCHEDULE_KEY, "team"]
    ranked_df = rank_within(
        records.withColumn("difference", _goal_difference()),
        SCHEDULE_KEY,
        ["points", "difference", "goals_for"],
        "table_rank",
    )
    return ranked_df.select(
        *club_key, col("table_rank").cast("int"), *records.drop(*club_key).columns
    )


def _goal_difference() -> Column:
    return col("goals_for") - col("goals_against")
