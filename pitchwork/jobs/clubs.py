"""Jobs for fixtures, head-to-head meetings and club ratings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pitchwork.jobs import stages
from pitchwork.plans import fixtures, head_to_head, meetings, ratings
from pitchwork.session import run_concurrently
from pitchwork.sources.raw import RawTables
from pitchwork.sources.scratch import materialize
from pitchwork.sources.warehouse import Warehouse


def fixtures_master(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write a typed fixture table from the latest scrape of each schedule.

    Header and spacer rows in `fixture_rows` are dropped; unplayed fixtures are kept with null
    goals. The `fixtures_master` table metadata records the number of unparseable dates and scores.
    """
    fixture_rows = RawTables(spark, data_dir).read("fixture_rows")
    master_df = stages.store_fixture_master(fixture_rows, Warehouse(spark, out_dir))
    return master_df.select("row_id", *fixtures.FIXTURE_COLUMNS)


def h2h_master(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Deduplicate meetings across both clubs' match logs and write them to `h2h_master`.

    Meetings in `match_logs` are keyed by date and unordered club pair, and the first record is
    kept. Files with an invalid name or unparseable dates are reported in
    `reports/match_log_files`.
    """
    log_lines = RawTables(spark, data_dir).read("match_logs")
    return stages.store_meeting_master(log_lines, Warehouse(spark, out_dir))


def fixture_h2h_history(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return the point-in-time head-to-head record for each fixture.

    Writes the fixture and meeting masters first. Meetings from all competitions are included,
    but those on or after the match date are excluded to prevent data leakage.
    """
    raw = RawTables(spark, data_dir)
    warehouse = Warehouse(spark, out_dir)
    run_concurrently(
        spark,
        lambda: stages.store_fixture_master(raw.read("fixture_rows"), warehouse),
        lambda: stages.store_meeting_master(raw.read("match_logs"), warehouse),
    )
    return stages.load_fixture_history(warehouse)


def team_season_h2h(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average each club's home and away head-to-head records by season.

    Returns one row per season and club with both home and away fixtures. These four averages of
    `fixture_h2h_history` are the features of the head-to-head model.
    """
    history = head_to_head.build_fixture_history(
        _fixtures(spark, data_dir), _load_meetings(spark, data_dir)
    )
    return head_to_head.aggregate_club_seasons(history)


def team_h2h_point_in_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each club's season-to-date averages as of each fixture, avoiding data leakage.

    Returns one row per dated fixture and side, aggregated over the club's earlier fixtures on that
    side in the same season.
    """
    history = head_to_head.build_fixture_history(
        _fixtures(spark, data_dir), _load_meetings(spark, data_dir)
    )
    return head_to_head.aggregate_club_seasons_to_date(materialize(history))


def team_form_before_fixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate both clubs' last five results before each fixture.

    Form is available even for clubs that have never met. Returns one row per fixture and side, with
    points and goals from the match logs of all competitions.
    """
    return head_to_head.compute_recent_form(
        _fixtures(spark, data_dir), _load_meetings(spark, data_dir)
    )


def league_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the standings for each league and season, with actual and expected goals.

    Duplicate fixtures are counted once. Clubs tied on points, goal difference and goals
    share a rank.
    """
    return fixtures.rank_standings(
        materialize(fixtures.aggregate_season_records(_fixtures(spark, data_dir)))
    )


def team_attack_defence_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit opponent-adjusted attack and defence ratings from goals scored and conceded.

    Returns one row per club in the match logs. A rating of 1 is average; higher is better for
    attack and lower is better for defence.
    """
    return ratings.fit_attack_and_defence(_load_meetings(spark, data_dir))


def fixture_goal_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast goals and clean sheets for upcoming fixtures, even if the clubs have never met.

    Returns one row per upcoming fixture, based on `team_attack_defence_ratings`.
    """
    club_ratings = materialize(team_attack_defence_ratings(spark, data_dir))
    return ratings.with_goal_forecasts(
        fixtures.filter_upcoming(_fixtures(spark, data_dir)), club_ratings
    )


def team_elo_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly Elo ratings for each club.

    Returns one row per club and month in which it played. `rating_before` depends only on earlier
    months, so it can be used as a proxy for that month's fixture difficulty.
    """
    return ratings.compute_monthly_elo(_load_meetings(spark, data_dir))


def _fixtures(spark: SparkSession, data_dir: str) -> DataFrame:
    return fixtures.current(RawTables(spark, data_dir).read("fixture_rows"))


def _load_meetings(spark: SparkSession, data_dir: str) -> DataFrame:
    return meetings.history(RawTables(spark, data_dir).read("match_logs"))
