"""Jobs that ingest landed CSV files.

`data_dir` contains either the `landed_files` table or the `raw` and `legacy` directories.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, explode, explode_outer

from pitchwork.jobs import page_stages, stages
from pitchwork.operators.columns import columns_to_map, map_to_columns
from pitchwork.plans import meetings, season_folders
from pitchwork.plans.player_seasons import PLAYER_KEY
from pitchwork.settings import STAT_SEASONS
from pitchwork.sources import csv_files, real_files
from pitchwork.sources.raw import RawTables
from pitchwork.sources.scratch import cached, materialize
from pitchwork.sources.warehouse import StoredTable, Warehouse


def csv_folder_scan(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load all CSV files into one long-format table, regardless of their schemas.

    The `csv_cells` table has one row per non-empty cell. Malformed files are rejected entirely
    and reported in `reports/csv_files`.
    """
    warehouse = Warehouse(spark, out_dir)
    files = (
        RawTables(spark, data_dir)
        .read("landed_files")
        .where(csv_files.is_csv(col("path")))
    )
    with cached(csv_files.parse(files)) as parsed_files:
        warehouse.report("csv_files", parsed_files.select("path", "problem"))
        return warehouse.table("csv_cells").replace(csv_files.cells(parsed_files))


def season_folders_consolidate(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    seasons: Sequence[str] = STAT_SEASONS,
) -> DataFrame:
    """Merge each season folder's files into a wide player master and return it in long format.

    The `folder_master` table has one column per stat; the result has one row per value. Unreadable
    files, files missing a key column and missing folders are reported in `reports/season_files`.
    """
    warehouse = Warehouse(spark, out_dir)
    players = stages.consolidate_season_folders(
        RawTables(spark, data_dir), warehouse, seasons
    )
    master_df = _store_wide(players, warehouse.table("folder_master"))
    return master_df.select("*", explode_outer("stats").alias("stat", "value")).drop(
        "stats"
    )


def legacy_folders_consolidate(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Merge the legacy folders into a wide master on player name, the files' only shared key.

    The top header level is dropped and URL slugs are stripped from names. Writes `legacy_master`
    and reports skipped files in `reports/legacy_files`.
    """
    raw = RawTables(spark, data_dir)
    warehouse = Warehouse(spark, out_dir)
    with cached(season_folders.legacy_files(raw.read("landed_files"))) as parsed_files:
        files = materialize(season_folders.with_player_column(parsed_files))
    warehouse.report("legacy_files", files.select("path", "problem"))
    players = materialize(season_folders.consolidate_legacy(files))
    master_df = _store_wide(players, warehouse.table("legacy_master"))
    return master_df.select("*", explode("stats").alias("stat", "value")).drop("stats")


def log_folders_consolidate(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build the meeting master from match log folders, falling back to saved pages.

    A page is used only if no file has the same log name, and either source alone is sufficient.
    `data_dir` may also contain the log files directly or in an `h2h` folder. Returns one row per
    meeting, with the `file_name` and `source` of its first record. Writes `h2h_master` and reports
    invalid inputs in `reports/log_files` and `reports/page_match_logs`.
    """
    raw, files = RawTables(spark, data_dir), None
    if raw.has("landed_files"):
        files = raw.read("landed_files").where(meetings.is_log_file(col("path")))
    elif any(name == "h2h" or name.endswith(".csv") for name in raw.folder.names()):
        files = real_files.read_all_files(raw.folder, "{h2h,*.csv}")
    pages = raw.read("table_pages", optional=files is not None)
    return page_stages.store_meeting_master(pages, Warehouse(spark, out_dir), files)


def _store_wide(players: DataFrame, table: StoredTable) -> DataFrame:
    key_columns = [name for name in PLAYER_KEY if name in players.columns]
    return columns_to_map(
        table.replace(
            map_to_columns(players, "stats"), ["season"], omit_if_empty=key_columns
        ),
        "stats",
    )
