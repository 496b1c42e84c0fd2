"""Jobs that build work lists and resolve URLs for the scrapers. They do not fetch any pages."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import col, row_number

from pitchwork.operators.joins import without
from pitchwork.plans import fixtures, game, search_links, work_lists
from pitchwork.plans.match_pages import MATCH_KEY
from pitchwork.settings import (
    FACTS_SITE,
    LAST_FINISHED_SEASON,
    LOG_SEASONS,
    PLAYER_BATCH_SIZE,
    SCORES_SITE,
    STATS_SITE,
)
from pitchwork.sources.raw import RawTables
from pitchwork.sources.scratch import materialize
from pitchwork.sources.warehouse import Warehouse


def match_log_work_list(
    spark: SparkSession,
    data_dir: str,
    seasons: Sequence[str] = LOG_SEASONS,
    most_recent_season: str = LAST_FINISHED_SEASON,
    site_address: str = STATS_SITE,
) -> DataFrame:
    """List the clubs and seasons whose match log has not been saved yet.

    Each row has the URL to fetch and the target file name. File names already in `saved_files`
    are excluded.
    """
    raw = RawTables(spark, data_dir)
    return work_lists.match_logs(
        raw.read("squads"),
        raw.read("saved_files"),
        seasons,
        most_recent_season,
        site_address,
    )


def match_work_list(
    spark: SparkSession,
    data_dir: str,
    season: str = LAST_FINISHED_SEASON,
    site_address: str = SCORES_SITE,
) -> DataFrame:
    """List a season's played matches whose player stats have not been saved yet.

    Each row has the match's search URL and the target file name.
    """
    raw = RawTables(spark, data_dir)
    schedule = fixtures.current(raw.read("fixture_rows").where(col("season") == season))
    return work_lists.matches(schedule, raw.read("saved_files"), site_address)


def player_work_list(
    spark: SparkSession,
    data_dir: str,
    scores_site: str = SCORES_SITE,
    facts_site: str = FACTS_SITE,
) -> DataFrame:
    """List the players whose stats have not been saved yet, with their search URLs."""
    raw = RawTables(spark, data_dir)
    pending_df = work_lists.players(
        _load_player_directory(raw), raw.read("saved_files")
    )
    return work_lists.with_player_search_urls(pending_df, scores_site, facts_site)


def player_work_batch(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    batch_size: int = PLAYER_BATCH_SIZE,
    site_address: str = SCORES_SITE,
) -> DataFrame:
    """Return the next batch of players with a known URL, resuming from the last run in `out_dir`.

    Each batch is atomically marked as collected. Players without a link stay pending. Parsed search
    results are persisted in `player_search_links` so that later batches do not reparse the pages.
    """
    raw = RawTables(spark, data_dir)
    warehouse = Warehouse(spark, out_dir)
    collected_table = warehouse.table("collected_players")
    links_table = warehouse.table("player_search_links")
    pending_df = work_lists.players(
        _load_player_directory(raw), raw.read("saved_files")
    )
    if collected_table.exists():
        pending_df = without(pending_df, collected_table.read(), ["player_id"])

    pages = raw.read("search_pages")
    names = pending_df.select("full_name")
    latest_pages = materialize(
        search_links.get_latest_pages(pages, search_links.SCORES, names)
    )
    unparsed_pages = (
        without(latest_pages, links_table.read(), ["page_id"])
        if links_table.exists()
        else latest_pages
    )
    links_table.append(search_links.find_links_by_full_name(pages, unparsed_pages))
    links = links_table.read().join(latest_pages, "page_id", "left_semi")
    search_results = search_links.join_search_results(
        pending_df, col("full_name"), links
    )
    matched_df = search_links.with_url(search_links.found(search_results), site_address)
    batch = matched_df.orderBy("player_id").limit(batch_size)
    position = row_number().over(Window.orderBy("player_id"))
    return collected_table.append(
        batch.select(
            "player_id",
            position.alias("batch_position"),
            "full_name",
            "file_name",
            "url",
        )
    )


def player_link_by_full_name(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    site_address: str = SCORES_SITE,
) -> DataFrame:
    """Find each player's page on the scores site by full name.

    Uses the first player link matching the name (case-insensitive) in the latest saved search.
    Players without a search page or a link are reported in `reports/players_by_full_name`.
    """
    raw = RawTables(spark, data_dir)
    players = _load_player_directory(raw).select("player_id", "full_name")
    search_results = search_links.players_by_full_name(
        players, raw.read("search_pages")
    )
    matched_df = _report_unmatched(
        search_results, Warehouse(spark, out_dir), "players_by_full_name"
    )
    return search_links.with_url(matched_df, site_address).select(
        *players.columns, "page_id", "url"
    )


def player_link_by_surname(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    site_address: str = SCORES_SITE,
) -> DataFrame:
    """Find each player's page by surname, which also handles abbreviated first names.

    A surname alone is ambiguous, so only the Players section of the results is searched. Unmatched
    players are reported with a reason in `reports/players_by_surname`.
    """
    raw = RawTables(spark, data_dir)
    players = _load_player_directory(raw).select(
        "player_id", "full_name", "second_name"
    )
    search_results = search_links.players_by_surname(players, raw.read("search_pages"))
    matched_df = _report_unmatched(
        search_results, Warehouse(spark, out_dir), "players_by_surname"
    )
    return search_links.with_url(matched_df, site_address).select(
        "player_id", "second_name", "page_id", "url"
    )


def player_link_first_hit(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return the first search result on the facts site for each player.

    The link text is included to help spot false matches. Players without a result are reported in
    `reports/players_by_first_hit`.
    """
    raw = RawTables(spark, data_dir)
    players = _load_player_directory(raw).select("player_id", "full_name")
    search_results = search_links.players_by_first_hit(
        players, raw.read("search_pages")
    )
    return _report_unmatched(
        search_results, Warehouse(spark, out_dir), "players_by_first_hit"
    )


def match_link_by_teams(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    season: str = LAST_FINISHED_SEASON,
    site_address: str = SCORES_SITE,
) -> DataFrame:
    """Incrementally resolve URLs for the match work list, keeping results from earlier runs.

    A link must name both clubs. Resolved matches are appended to `match_links`; the rest are
    reported in `reports/matches_by_teams` and retried on the next run.
    """
    raw = RawTables(spark, data_dir)
    warehouse = Warehouse(spark, out_dir)
    links_table = warehouse.table("match_links")
    work_list = materialize(
        match_work_list(spark, data_dir, season, site_address).select(*MATCH_KEY)
    )
    pending_df = (
        without(work_list, links_table.read(), MATCH_KEY)
        if links_table.exists()
        else work_list
    )
    search_results = search_links.matches_by_teams(pending_df, raw.read("search_pages"))
    matched_df = _report_unmatched(search_results, warehouse, "matches_by_teams")
    links_table.append(
        search_links.with_url(matched_df, site_address).select(
            *MATCH_KEY, "page_id", "url"
        )
    )
    return links_table.read().join(work_list, list(MATCH_KEY), "left_semi")


def match_link_by_date(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Find each fixture's page by date, which disambiguates meetings between the same clubs.

    Fixtures with a search page but no matching link are reported in `reports/matches_by_date`.
    """
    raw = RawTables(spark, data_dir)
    matches = materialize(
        work_lists.get_distinct_matches(fixtures.current(raw.read("fixture_rows")))
    )
    search_results = search_links.matches_by_date(matches, raw.read("search_pages"))
    searched_matches = search_results.where(col("page_id").isNotNull()).drop(
        "link_text"
    )
    return _report_unmatched(
        searched_matches, Warehouse(spark, out_dir), "matches_by_date"
    )


def _load_player_directory(raw: RawTables) -> DataFrame:
    return materialize(
        game.build_player_directory(game.parse_snapshots(raw.read("api_snapshots")))
    )


def _report_unmatched(
    search_results: DataFrame, warehouse: Warehouse, report_name: str
) -> DataFrame:
    """Report rows without a link, including the reason, and return the matched rows."""
    search_results = materialize(search_results)
    warehouse.report(report_name, search_results.drop("href", "link_text"))
    return search_links.found(search_results)
