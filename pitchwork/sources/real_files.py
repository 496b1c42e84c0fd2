"""Readers that load landed files as (path, modified_at, content) rows.

Spark's file sources skip empty files, which failed scrapes leave behind, and names that start
with '_' or '.'. A separate file listing picks those up so that no file is silently dropped.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame, DataFrameReader
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    make_valid_utf8,
    substr,
    substring_index,
    timestamp_millis,
)
from pyspark.sql.streaming import DataStreamReader

from pitchwork.sources.folders import Location
from pitchwork.sources.scratch import create_scratch_folder

Reader = DataFrameReader | DataStreamReader

_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)
_LISTING_SCHEMA = pa.schema(
    {"copy": pa.string(), "path": pa.string(), "modified": pa.int64()}
)


def read_all_files(folder: Location, pattern: str) -> DataFrame:
    """Recursively read every file under the glob `pattern`, with paths relative to `folder`."""
    visible_files = read_visible_files(folder.spark.read, folder, pattern)
    return visible_files.union(overlooked_files(folder, pattern))


def read_visible_files(reader: Reader, folder: Location, pattern: str) -> DataFrame:
    """Read the non-empty, non-hidden files that Spark discovers, as a batch or a stream."""
    root = folder.qualified().rstrip("/")
    return _read_binary_files(reader, folder / pattern).select(
        substr("path", lit(len(root) + 2)).alias("path"),
        col("modificationTime").alias("modified_at"),
        _text(col("content")),
    )


def overlooked_files(folder: Location, pattern: str) -> DataFrame:
    """Read the empty and hidden files that Spark skips, using renamed copies of the hidden ones."""
    staging = create_scratch_folder(folder.spark, "hidden")
    listing = []
    for path, size, modified_ms in folder.files(pattern):
        if size == 0 or any(map(_is_hidden, path.split("/"))):
            listing.append(
                {"copy": str(len(listing)), "path": path, "modified": modified_ms}
            )
            if size:
                (folder / path).copy_to(staging / listing[-1]["copy"])
    files = folder.spark.createDataFrame(pa.Table.from_pylist(listing, _LISTING_SCHEMA))
    content = lit(b"")
    if staging.exists():
        staging.discard_at_exit()
        copy_name = substring_index("path", "/", -1).alias("copy")
        files = files.join(
            _read_binary_files(folder.spark.read, staging).select(copy_name, "content"),
            "copy",
            "left",
        )
        content = coalesce("content", content)
    return files.select(
        "path", timestamp_millis("modified").alias("modified_at"), _text(content)
    )


def _is_hidden(name: str) -> bool:
    """Return whether Spark excludes this file or folder name from its listings."""
    is_private = name.startswith("_") and "=" not in name
    return is_private or name.startswith(".") or name.endswith("._COPYING_")


def _read_binary_files(reader: Reader, location: Location) -> DataFrame:
    binary_reader = reader.format("binaryFile").schema(_BINARY_FILE_SCHEMA)
    return binary_reader.option("recursiveFileLookup", True).load(location.path)


def _text(content: Column) -> Column:
    return make_valid_utf8(content.cast("string")).alias("content")
