"""Batch and streaming readers for the raw tables landed by scrapers and API clients."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from pitchwork.errors import MissingInputError
from pitchwork.sources import real_files
from pitchwork.sources.folders import Location
from pitchwork.sources.real_files import Reader

# Top-level landing folders for the current and legacy layouts.
CURRENT, LEGACY = "raw", "legacy"

SCHEMAS = {
    "api_histories": "fetch_id bigint, player_id bigint, fetched_at timestamp, status int, "
    "body string",
    "api_snapshots": "fetch_id bigint, league_id bigint, fetched_at timestamp, status int, "
    "body string",
    "fixture_rows": "row_id bigint, league_id bigint, season string, scraped_at timestamp, "
    "wk string, match_date string, home string, home_xg string, score string, away_xg string, "
    "away string",
    "landed_files": "path string, modified_at timestamp, content string",
    "match_logs": "path string, line_no int, match_date string, competition string, "
    "opponent string, result string, goals_for string, goals_against string, landed_at timestamp",
    "match_pages": "page_id bigint, home string, away string, match_date date, "
    "fetched_at timestamp, html string",
    "player_matches": "player_id bigint, player_name string, season string, match_date date, "
    "team string, opponent string, team_formation string, opponent_formation string, "
    "minutes int, rating double, goals int, assists int, xg double, xa double, shots int, "
    "acc_passes string, key_passes int, tackles int, clearances int, interceptions int, "
    "landed_at timestamp",
    "saved_files": "file_name string, folder string, written_at timestamp",
    "search_pages": "page_id bigint, site string, search_text string, fetched_at timestamp, "
    "html string",
    "season_stats": "row_id bigint, league_id bigint, season string, kind string, rk string, "
    "player string, nation string, pos string, squad string, age string, starts string, "
    "minutes string, nineties string, gls string, ast string, crdy string, crdr string, "
    "xg string, npxg string, xag string, sh string, cmp string, att string, sca string, "
    "gca string, tkl string, touches string",
    "squads": "entry_id bigint, league_id bigint, team string, squad_id string, slug string",
    "table_pages": "page_id bigint, league_id bigint, page_type string, season string, "
    "team string, fetched_at timestamp, html string",
}

# Repartition keys for the tables that store one document per row. Parsing a document costs far
# more than shuffling it, and they compress so well that split size is a poor estimate of the work,
# so the rows are repartitioned evenly after the scan's filters are applied.
_DOCUMENT_KEYS = {
    "api_histories": "fetch_id",
    "api_snapshots": "fetch_id",
    "landed_files": "path",
    "match_pages": "page_id",
    "search_pages": "page_id",
    "table_pages": "page_id",
}

_LANDED_FILES_TABLE = "landed_files"
_LANDING_FOLDERS_GLOB = f"{{{CURRENT},{LEGACY}}}"


def create_empty_table(spark: SparkSession, name: str) -> DataFrame:
    """Return an empty DataFrame with the raw table's schema."""
    return spark.range(0).select().to(StructType.fromDDL(SCHEMAS[name]))


class RawTables:
    """A folder that holds each raw table as a Parquet file or folder called `<name>.parquet`.

    Instead of a `landed_files` table, it may hold the original files in the `raw` and `legacy`
    landing folders.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = Location(spark, folder)

    def has(self, name: str) -> bool:
        """Return whether the table is available to read."""
        return self._table(name).exists() or (
            name == _LANDED_FILES_TABLE and self.has_real_files()
        )

    def has_real_files(self) -> bool:
        """Return whether `landed_files` is backed by landing folders instead of a Parquet table."""
        has_folders = not {CURRENT, LEGACY}.isdisjoint(self.folder.names())
        return has_folders and not self._table(_LANDED_FILES_TABLE).exists()

    def read(self, name: str, *, optional: bool = False) -> DataFrame:
        """Read the table with its declared schema. A missing `optional` table reads as empty."""
        if optional and not self.has(name):
            return create_empty_table(self.spark, name)
        if name == _LANDED_FILES_TABLE and self.has_real_files():
            return real_files.read_all_files(self.folder, _LANDING_FOLDERS_GLOB)
        return self._load(self.spark.read, name)

    def stream(self, name: str, files_per_batch: int | None = None) -> DataFrame:
        """Read the table as a stream of its existing and newly arriving files.

        A stream over the landing folders skips empty and hidden files; see `overlooked_files`.
        """
        # By default, Spark ignores files that are more than a week older than the newest one.
        reader = self.spark.readStream.option("maxFileAge", "36500d")
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        if name == _LANDED_FILES_TABLE and self.has_real_files():
            return real_files.read_visible_files(
                reader, self.folder, _LANDING_FOLDERS_GLOB
            )
        return self._load(reader, name)

    def overlooked_files(self) -> DataFrame:
        """Return the empty and hidden files in the landing folders as `landed_files` rows."""
        return real_files.overlooked_files(self.folder, _LANDING_FOLDERS_GLOB)

    def _table(self, name: str) -> Location:
        return self.folder / f"{name}.parquet"

    def _load(self, reader: Reader, name: str) -> DataFrame:
        source = self._table(name)
        if not source.exists():
            raise MissingInputError(
                f"the raw table {name} is missing: no {source.path}"
            )
        if isinstance(reader, DataStreamReader) and not source.is_folder():
            # A streaming source only accepts a single file as a glob, so use an exact-match glob.
            source = self.folder / f"{name}[.]parquet"
        df = reader.schema(SCHEMAS[name]).parquet(source.path)
        if name not in _DOCUMENT_KEYS:
            return df
        shuffle_partitions = int(
            self.spark.conf.get("spark.sql.shuffle.partitions", None) or 0
        )
        num_partitions = max(
            shuffle_partitions, self.spark.sparkContext.defaultParallelism
        )
        return df.repartition(num_partitions, _DOCUMENT_KEYS[name])
