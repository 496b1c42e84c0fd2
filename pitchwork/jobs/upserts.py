"""Jobs that upsert new data into stored tables.

Each job is idempotent for a given `out_dir`, and an interrupted run leaves the last complete
version of the table readable.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from pitchwork.jobs import stages
from pitchwork.operators.merging import (
    register_new_records,
    split_batches_by_time,
    upsert,
)
from pitchwork.operators.numbering import number_rows
from pitchwork.operators.picking import first_per_key
from pitchwork.plans import fixtures, game, meetings, player_seasons, season_folders
from pitchwork.plans.player_seasons import UPSERT_STATS, SEASON_KEY
from pitchwork.settings import CURRENT_SEASON
from pitchwork.sources import api_replies, csv_files
from pitchwork.sources.raw import RawTables
from pitchwork.sources.scratch import cached, materialize
from pitchwork.sources.warehouse import Warehouse


def fixtures_upsert(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, loads: int = 2
) -> DataFrame:
    """Upsert all scrapes in `loads` batches, keeping the latest record for each pairing.

    Results and rescheduled dates overwrite older entries in `fixtures_current`, but late-arriving
    or truncated scrapes never remove data. Previously merged rows are skipped.
    """
    raw = RawTables(spark, data_dir)
    warehouse = Warehouse(spark, out_dir)
    target = warehouse.table("fixtures_current")
    observation_ledger = warehouse.table("fixtures_ledger")
    row_ledger = warehouse.table("fixture_rows_ledger")
    for batch in split_batches_by_time(raw.read("fixture_rows"), "scraped_at", loads):
        new_rows = batch.join(
            register_new_records(batch.select("row_id"), row_ledger, target),
            "row_id",
            "left_semi",
        )
        observations = fixtures.extract_observations(new_rows)
        new_keys = register_new_records(
            observations.select(*fixtures.OBSERVATION_KEY), observation_ledger, target
        )
        updates = fixtures.add_scrape_count_rows(observations, new_keys)
        upsert(target, updates, fixtures.PAIRING_KEY, fixtures.latest_sighting)
    return target.read()


def gameweek_history_upsert(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, loads: int = 2
) -> DataFrame:
    """Upsert all history fetches in `loads` batches to pick up late-arriving bonus points.

    The `gameweeks_current` table has one row per player and fixture. Previously merged fetches are
    not parsed again.
    """
    raw = RawTables(spark, data_dir)
    warehouse = Warehouse(spark, out_dir)
    target = warehouse.table("gameweeks_current")
    ledger = warehouse.table("gameweeks_ledger")
    merge_key = ["player_id", "fixture"]
    for batch in split_batches_by_time(raw.read("api_histories"), "fetched_at", loads):
        new_fetches = batch.join(
            register_new_records(batch.select("fetch_id"), ledger, target),
            "fetch_id",
            "left_semi",
        )
        with cached(
            game.parse_histories(new_fetches, ["fixture", *game.REVISABLE_FIELDS])
        ) as histories:
            warehouse.report(
                "history_fetches", api_replies.filter_invalid(histories), target.version
            )
            upsert(target, game.sightings(histories), merge_key, game.latest_sighting)
    return target.read().select(
        "player_id",
        "fixture",
        "fetch_id",
        *game.REVISABLE_FIELDS,
        "fetch_count",
        "points_revised",
    )


def h2h_merge_new_files(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert new meetings and results from landed log files into the meeting master.

    Returns all meetings, each marked 'inserted', 'updated' or 'kept'. The master is built first if
    it does not exist in `out_dir`. Only new or changed meetings are written.
    """
    raw = RawTables(spark, data_dir)
    warehouse = Warehouse(spark, out_dir)
    master = warehouse.table(stages.MEETING_MASTER)
    if not master.exists():
        stages.store_meeting_master(raw.read("match_logs"), warehouse)
    path = col("path")
    files = raw.read("landed_files").where(
        meetings.is_log_file(path) & csv_files.is_csv(path)
    )
    with cached(csv_files.parse(files)) as parsed:
        warehouse.report("landed_log_files", parsed.select("path", "problem"))
        incoming = meetings.history(meetings.extract_log_lines(parsed))
        changes = materialize(meetings.changes(master.read(), incoming))

    merged = meetings.apply_changes(master.read(), changes)
    master.put_changes(changes.drop("action"), meetings.MEETING_KEY)
    return merged


def season_master_upsert(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    season: str = CURRENT_SEASON,
) -> DataFrame:
    """Upsert landed files into one season partition of the player master.

    Other partitions are not rewritten. Incoming values overwrite stored ones unless they are null.
    Returns all rows, each marked 'inserted', 'updated' or 'kept'. The master is built first if it
    does not exist in `out_dir`. New players are assigned ids above the current maximum.
    """
    raw = RawTables(spark, data_dir)
    warehouse = Warehouse(spark, out_dir)
    master = warehouse.table(stages.PLAYER_MASTER)
    if not master.exists():
        stages.store_player_master(raw.read("season_stats"), warehouse)
    incoming = season_folders.typed_figures(
        stages.consolidate_season_folders(raw, warehouse, [season])
    )
    merged = materialize(
        player_seasons.upsert_master(
            master.read([season]), first_per_key(incoming, SEASON_KEY, ["league"])
        )
    )

    existing = master.read()
    is_new = col("stat_id").isNull()
    max_id = existing.agg(F.max("stat_id")).first()[0] or 0
    new_rows = number_rows(merged.where(is_new), SEASON_KEY, "stat_id")
    season_rows = merged.where(~is_new).union(
        new_rows.withColumn("stat_id", col("stat_id") + max_id)
    )
    master.replace_partitions(season_rows.drop("action"), "season", [season])

    other_seasons = existing.where(col("season") != season).withColumn(
        "action", lit("kept")
    )
    columns = [*SEASON_KEY, *UPSERT_STATS, "action"]
    return merged.select(*columns).union(other_seasons.select(*columns))
