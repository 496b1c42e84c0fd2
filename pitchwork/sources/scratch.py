"""Materialization and caching of intermediate results, tolerant of executor loss."""

from __future__ import annotations

import tempfile
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from pitchwork.errors import PitchworkError
from pitchwork.session import is_local
from pitchwork.sources.folders import Location, UniqueFolder

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"


def create_scratch_folder(spark: SparkSession, purpose: str) -> UniqueFolder:
    """A new folder inside the shared one that the cluster names in `spark.checkpoint.dir`.

    Only a local session may leave the setting out; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if not is_local(spark):
            raise PitchworkError(
                f"set {SHARED_FOLDER_SETTING} to a folder all executors share"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="pitchwork-"))
        checkpoint_dir = sc.getCheckpointDir()
    return UniqueFolder(Location(spark, checkpoint_dir), f"pitchwork-{purpose}-")


def materialize(rows: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
    """Write `rows` to a scratch folder as Parquet and read them back to truncate the lineage.

    The files are deleted when the application exits. Unlike a checkpoint, they give Spark accurate
    size statistics and support column and partition pruning.
    """
    folder = create_scratch_folder(rows.sparkSession, "step")
    materialized = _materialize_to_parquet(rows, folder, partition_by)
    folder.discard_at_exit()
    return materialized


@contextmanager
def staged(rows: DataFrame) -> Iterator[DataFrame]:
    """Like `materialize`, but delete the files when the `with` block exits."""
    folder = create_scratch_folder(rows.sparkSession, "step")
    try:
        yield _materialize_to_parquet(rows, folder)
    finally:
        folder.discard()


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist `rows` for the duration of a `with` block. Lost partitions are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def _materialize_to_parquet(
    rows: DataFrame, folder: UniqueFolder, partition_by: Sequence[str] = ()
) -> DataFrame:
    rows.write.partitionBy(*partition_by).parquet(folder.path)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder.path)
