"""Versioned Parquet tables shared between jobs.

Spark's `overwrite` mode deletes a table before writing the new one, so a failure loses both. Here
every write goes to a new folder and is then committed by a small manifest that lists the table's
folders. Readers use the latest manifest, so they never see a partial write.
Each table supports only one writer at a time.
"""

from __future__ import annotations

import json
import logging
from collections.abc import Collection, Mapping, Sequence
from dataclasses import asdict, dataclass, replace
from typing import Any
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, Observation, SparkSession, Window
from pyspark.sql.functions import col, concat_ws, count, desc, lit, rank, when
from pyspark.sql.types import StringType, StructType

from pitchwork.errors import MissingInputError, WriteError
from pitchwork.operators.joins import without
from pitchwork.sources.folders import Location, UniqueFolder
from pitchwork.sources.scratch import create_scratch_folder

log = logging.getLogger(__name__)

SortOrder = Sequence[Column | str]

BATCH_NO = "batch_no"

# Spark infers a partition column from this prefix, so it uses a name that no table column has.
_LOAD_PREFIX = "load-id=v"
_CHANGE_NO, _REMOVED = "change-no", "is-removed"
_DEFAULT_PARTITION = "__HIVE_DEFAULT_PARTITION__"


@dataclass(frozen=True)
class _Manifest:
    schema: dict[str, Any]
    partition_by: list[str]
    folders: list[str]
    notes: dict[str, Any]
    key: Sequence[str] = ()
    changes: Sequence[str] = ()
    compactions: int = 0

    def loads(self) -> set[str]:
        """Return the top-level load folders that this manifest references."""
        return {folder.partition("/")[0] for folder in (*self.folders, *self.changes)}


class StoredTable:
    """A versioned table. Writes are atomic and, except for `put_changes`, return the rows written.

    `version` is the number of committed writes. Partition columns must not be null. With
    `order_by`, each partition's rows are sorted across its files in file name order.
    """

    def __init__(self, name: str, location: Location):
        self.name = name
        self.location = location
        self.version = 0
        self._manifests = location / "_manifests"
        self._manifest: _Manifest | None = None
        self._own_loads: dict[str, UniqueFolder] = {}
        if files := [
            file for file in self._manifests.names() if file.endswith(".json")
        ]:
            self.version = int(files[-1].removesuffix(".json"))
            self._manifest = _Manifest(
                **json.loads((self._manifests / files[-1]).read_text())
            )

    def exists(self) -> bool:
        """Return whether any write has been committed."""
        return self.version > 0

    @property
    def revision(self) -> int:
        """The number of committed writes, excluding compactions."""
        return self.version - (self._manifest.compactions if self._manifest else 0)

    @property
    def notes(self) -> dict[str, Any]:
        """The metrics and settings recorded with the last write."""
        return self._current().notes

    def read(self, partitions: Collection[Any] | None = None) -> DataFrame:
        """Read the table, optionally pruned to the given values of its first partition column."""
        manifest = self._current()
        folders = (
            manifest.folders
            if partitions is None
            else _filter_partition_folders(manifest.folders, partitions)
        )
        rows = self._scan(manifest, folders)
        return self._with_changes(rows, manifest) if manifest.changes else rows

    def written_columns(self, partition: Any) -> list[str]:
        """Return the columns physically stored in a partition's files, or [] if it has no files."""
        paths = [
            self._path(folder)
            for folder in _filter_partition_folders(
                self._current().folders, [partition]
            )
        ]
        return self.location.spark.read.parquet(*paths).columns if paths else []

    def leftovers(self) -> list[str]:
        """List orphaned paths of replaced or uncommitted writes, for manual cleanup between runs."""
        active_loads = self._loads()
        loads = (
            name for name in self.location.names() if name.startswith(_LOAD_PREFIX)
        )
        return [self._path(name) for name in loads if name not in active_loads]

    def replace(
        self,
        rows: DataFrame,
        partition_by: Sequence[str] = (),
        *,
        order_by: SortOrder = (),
        counts: Mapping[str, Column] | None = None,
        only_counted: Sequence[str] = (),
        notes: Mapping[str, Any] | None = None,
        omit_if_empty: Sequence[str] = (),
        allow_empty: bool = False,
    ) -> DataFrame:
        """Overwrite the table with `rows`.

        Args:
            counts: Aggregate metrics to observe during the write. Logged and stored with `notes`.
            only_counted: Columns that are only needed by `counts` and are dropped before writing.
            omit_if_empty: Columns to omit from the files if they are entirely null. They are read
                back as null.
            allow_empty: If false, empty input is not committed, so a failed scrape cannot wipe
                the stored table. The rest of this run still sees the table as empty.
        """
        if omit_if_empty:
            counts = {
                **(counts or {}),
                "empty_columns": _list_empty_columns(omit_if_empty),
            }
        load = self._write(rows, partition_by, order_by, counts, only_counted)
        load.notes.update(notes or {})
        if load.folders or allow_empty:
            return self._publish(self._without_empty_columns(load, order_by), kept=[])
        log.warning("%s: no usable rows, nothing written %s", self.name, load.notes)
        self._manifest = load
        return self.read()

    def replace_partitions(
        self,
        rows: DataFrame,
        partition_col: str,
        values: Collection[Any],
        order_by: SortOrder = (),
    ) -> DataFrame:
        """Overwrite the partitions matching `values` with `rows`, leaving the others unchanged."""
        if self.exists() and (partition_by := self._current().partition_by) != [
            partition_col
        ]:
            raise WriteError(
                f"{self.name} is partitioned by {partition_by}, not by {partition_col}"
            )
        replaced = set(_filter_partition_folders(self._folders(), values))
        retained_folders = [
            folder for folder in self._folders() if folder not in replaced
        ]
        return self._publish(
            self._write(rows, [partition_col], order_by), retained_folders
        )

    def append(
        self,
        rows: DataFrame,
        partition_by: Sequence[str] = (),
        order_by: SortOrder = (),
    ) -> DataFrame:
        """Append `rows` to the table."""
        return self._publish(
            self._write(rows, partition_by, order_by), kept=self._folders()
        )

    def put_batch(self, rows: DataFrame, batch_no: int) -> DataFrame:
        """Write `rows` to partition `batch_no` idempotently: a retried batch overwrites it."""
        batch = rows.withColumn(BATCH_NO, lit(batch_no).cast("bigint"))
        return self.replace_partitions(batch, BATCH_NO, [batch_no]).drop(BATCH_NO)

    def put_changes(
        self, rows: DataFrame, key: Sequence[str], removed: DataFrame | None = None
    ) -> None:
        """Upsert `rows` by `key` without rewriting existing files (merge-on-read).

        Existing rows for the keys in `removed` are deleted even if `rows` has no replacement.
        Readers resolve each key to its latest write until the table is overwritten, for example
        by `compact`. The table must be unpartitioned, and keys must not be null.
        """
        if not self.exists():
            self.replace(rows.sortWithinPartitions(*key), allow_empty=True)
            return
        manifest = self._current()
        if manifest.partition_by:
            raise WriteError(f"{self.name} is partitioned by {manifest.partition_by}")
        change_rows = rows.withColumn(_REMOVED, lit(False))
        if removed is not None:
            tombstones = removed.select(*key, lit(True).alias(_REMOVED))
            change_rows = change_rows.unionByName(tombstones, allowMissingColumns=True)
        versioned = change_rows.withColumn(_CHANGE_NO, lit(self.version))
        load = self._write(versioned.sortWithinPartitions(*key), (), ())
        change_folders = [*manifest.changes, *load.folders]
        self._publish(
            replace(manifest, notes=load.notes, key=key, changes=change_folders),
            kept=[],
        )

    def compact(self) -> DataFrame:
        """Rewrite the table with all `put_changes` writes merged in, so reads are a plain scan."""
        manifest = self._current()
        if not manifest.changes:
            return self.read()
        return self._publish(
            self._write(self.read(), (), manifest.key), kept=[], compacts=True
        )

    def _with_changes(self, rows: DataFrame, manifest: _Manifest) -> DataFrame:
        schema = (
            StructType([*rows.schema])
            .add(_REMOVED, "boolean")
            .add(_CHANGE_NO, "integer")
        )
        changes = rows.sparkSession.read.schema(schema).parquet(
            *map(self._path, manifest.changes)
        )
        is_stale = (
            rank().over(Window.partitionBy(*manifest.key).orderBy(desc(_CHANGE_NO))) > 1
        )
        latest = changes.withColumn(_REMOVED, col(_REMOVED) | is_stale).where(
            ~col(_REMOVED)
        )
        return without(rows, changes, manifest.key).union(latest.select(*rows.columns))

    def _loads(self) -> set[str]:
        return self._manifest.loads() if self._manifest else set()

    def _current(self) -> _Manifest:
        if self._manifest is None:
            raise MissingInputError(
                f"the table {self.name} is missing from {self.location.path}; "
                "run the job that writes it first"
            )
        return self._manifest

    def _folders(self) -> list[str]:
        if self._manifest and self._manifest.changes:
            raise WriteError(
                f"{self.name} has changes by key; compact it before adding to it"
            )
        return self._manifest.folders if self._manifest else []

    def _path(self, folder: str) -> str:
        return f"{self.location.path}/{folder}"

    def _scan(self, manifest: _Manifest, folders: Sequence[str]) -> DataFrame:
        spark = self.location.spark
        schema = StructType.fromJson(manifest.schema)
        if not folders:
            return spark.range(0).select().to(schema.toNullable())
        reader = spark.read.schema(schema).option("basePath", self.location.path)
        rows = reader.parquet(*map(self._path, folders)).select(*schema.names)
        # Spark writes empty strings to the same partition as nulls and reads them back as null.
        cols_to_fill = [
            name
            for name in manifest.partition_by
            if schema[name].dataType == StringType()
            and any(f"{name}={_DEFAULT_PARTITION}" in folder for folder in folders)
        ]
        return rows.fillna("", cols_to_fill) if cols_to_fill else rows

    def _write(
        self,
        rows: DataFrame,
        partition_by: Sequence[str],
        order_by: SortOrder,
        counts: Mapping[str, Column] | None = None,
        only_counted: Sequence[str] = (),
    ) -> _Manifest:
        """Write `rows` to a new, uncommitted load folder and return a manifest describing it."""
        folder = UniqueFolder(self.location, _LOAD_PREFIX)
        counts = {"rows_written": count("*"), **(counts or {})}
        observation = Observation()
        if order_by:
            rows = rows.repartitionByRange(*partition_by, *order_by)
        observed = rows.observe(
            observation, *(metric.alias(name) for name, metric in counts.items())
        )
        output = observed.drop(*only_counted)
        if order_by:
            output = output.sortWithinPartitions(*partition_by, *order_by)
        try:
            output.write.partitionBy(*partition_by).parquet(folder.path)
        except Exception as error:
            log.error("%s: the write failed and the table is unchanged", self.name)
            folder.discard()
            raise WriteError(
                f"could not write {self.name} to {self.location.path}"
            ) from error

        load = _Manifest(
            output.schema.jsonValue(), list(partition_by), [], observation.get
        )
        if load.notes["rows_written"] == 0:
            folder.discard()
            return load
        self._own_loads[folder.name] = folder
        partitions = [f"{folder.name}/{name}" for name in folder.names() if "=" in name]
        return replace(load, folders=partitions or [folder.name])

    def _without_empty_columns(self, load: _Manifest, order_by: SortOrder) -> _Manifest:
        """Rewrite a load without its all-null columns, which are too rare to justify a pre-scan."""
        empty_columns = load.notes.get("empty_columns")
        if not empty_columns:
            return load
        pruned = self._scan(load, load.folders).drop(*empty_columns.split(","))
        return replace(
            load, folders=self._write(pruned, load.partition_by, order_by).folders
        )

    def _publish(
        self, load: _Manifest, kept: Sequence[str], compacts: bool = False
    ) -> DataFrame:
        compactions = self.version - self.revision + compacts
        manifest = replace(
            load, folders=[*kept, *load.folders], compactions=compactions
        )
        try:
            manifest_file = self._manifests / f"{self.version + 1:012d}.json"
            manifest_file.create_text(json.dumps(asdict(manifest)))
        except Exception as error:
            raise WriteError(
                f"could not publish {self.name} in {self.location.path}"
            ) from error
        log.info("%s: %s", self.name, load.notes)

        # Delete this writer's unreferenced loads, or a stream would accumulate one copy per batch.
        # The previous version is retained for in-flight readers.
        for name in self._own_loads.keys() - manifest.loads() - self._loads():
            self._own_loads.pop(name).discard()
        self.version, self._manifest = self.version + 1, manifest
        return self._scan(load, load.folders)


class Warehouse:
    """The output folder of a run. Defaults to a new scratch folder on shared storage."""

    def __init__(self, spark: SparkSession, folder: str | None = None):
        self.spark = spark
        self.folder = (
            Location(spark, folder) if folder else create_scratch_folder(spark, "run")
        )
        self._tables: dict[str, StoredTable] = {}

    def table(self, name: str) -> StoredTable:
        """Return the table in the subfolder `name`, whether or not it has been written yet."""
        if name not in self._tables:
            self._tables.setdefault(name, StoredTable(name, self.folder / name))
        return self._tables[name]

    def report(
        self, name: str, rows: DataFrame, batch_no: int | None = None, **counts: Column
    ) -> None:
        """Write the rows with a non-null `problem` to `reports/<name>` and warn if there are any.

        With a `batch_no`, the rows from earlier batches are retained.
        """
        table = self.table(f"reports/{name}")
        problems = rows.where(col("problem").isNotNull())
        if batch_no is None:
            table.replace(problems, counts=counts, allow_empty=True)
        else:
            table.put_batch(problems, batch_no)
        if table.notes["rows_written"]:
            log.warning("%s: %s, listed in %s", name, table.notes, table.location.path)

    def export_csv(self, name: str, rows: DataFrame) -> str:
        """Write `rows` as CSV to the folder `exports/<name>` and return its path.

        Every part file has a header, and reading them in name order preserves the row order. The
        folder is published atomically, and the previous export is archived in `exports/_earlier`.
        """
        exports = self.folder / "exports"
        target = exports / name
        staging = UniqueFolder(exports, f"_{name}-")
        try:
            rows.write.csv(
                staging.path,
                header=True,
                escape='"',
                ignoreLeadingWhiteSpace=False,
                ignoreTrailingWhiteSpace=False,
            )
            if target.exists():
                target.move_to(UniqueFolder(exports / "_earlier", f"{name}-"))
            staging.move_to(target)
        except Exception as error:
            staging.discard()
            raise WriteError(f"could not export {name} to {target.path}") from error
        return target.path


def _filter_partition_folders(
    folders: Sequence[str], values: Collection[Any]
) -> list[str]:
    """Return the folders whose partition value is in `values`."""
    partition_values = {str(value) or _DEFAULT_PARTITION for value in values}
    return [
        folder
        for folder in folders
        if unquote(folder.rpartition("=")[2]) in partition_values
    ]


def _list_empty_columns(columns: Sequence[str]) -> Column:
    """Build an aggregate that returns the comma-separated names of the all-null `columns`."""
    return concat_ws(",", *(when(count(name) == 0, name) for name in columns))
