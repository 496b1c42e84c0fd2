"""Column-level DataFrame operators."""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    explode,
    inline,
    lit,
    map_filter,
    map_from_arrays,
    struct,
    try_element_at,
)

_SOURCE_NAME = "source_name"


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union `dfs` by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def with_computed(rows: DataFrame, /, **columns: Column) -> DataFrame:
    """Add or replace expensive `columns`, evaluating each once per row.

    With `withColumns`, Spark would inline an expression such as a parser into every downstream
    filter on its result.
    """
    passthrough_cols = [name for name in rows.columns if name not in columns]
    computed = struct(*(column.alias(name) for name, column in columns.items()))
    return rows.select(*passthrough_cols, inline(array(computed)))


def column_differences(
    expected: Sequence[str], actual: Sequence[str]
) -> tuple[list[str], list[str]]:
    """Return sorted lists of the missing and unexpected column names in `actual`."""
    return sorted(set(expected) - set(actual)), sorted(set(actual) - set(expected))


def map_to_columns(
    rows: DataFrame, map_column: str, keys: Iterable[str] | None = None
) -> DataFrame:
    """Expand a map into one column per key. The inverse of `columns_to_map`.

    Column names are made SQL-safe and case-insensitively unique. Pass `keys` in the desired order
    to skip the scan that discovers them.
    """
    if keys is None:
        key_rows = rows.select(explode(F.map_keys(map_column))).distinct().collect()
        keys = sorted(key for (key,) in key_rows)
    keys = list(keys)
    columns = [
        try_element_at(map_column, lit(key)).alias(name, metadata={_SOURCE_NAME: key})
        for key, name in zip(keys, _safe_names(keys, taken=rows.columns))
    ]
    return rows.select("*", *columns).drop(map_column)


def columns_to_map(
    wide_df: DataFrame, map_column: str, value_type: str = "string"
) -> DataFrame:
    """Collapse the columns created by `map_to_columns` back into a map, omitting null values."""
    keys_by_column = {
        field.name: field.metadata[_SOURCE_NAME]
        for field in wide_df.schema
        if _SOURCE_NAME in field.metadata
    }
    map_keys = array(*map(lit, keys_by_column.values())).cast("array<string>")
    entries = map_from_arrays(
        map_keys, array(*keys_by_column).cast(f"array<{value_type}>")
    )
    non_null_entries = map_filter(entries, lambda _, value: value.isNotNull())
    return wide_df.withColumn(map_column, non_null_entries).drop(*keys_by_column)


def _safe_names(keys: Iterable[str], taken: Iterable[str]) -> Iterator[str]:
    used_names = {name.lower() for name in taken}
    for key in keys:
        base = (
            re.sub(r"\W+", "_", key.replace("%", "_pct"), flags=re.ASCII).strip("_")
            or "column"
        )
        name, suffix = base, 1
        while name.lower() in used_names:
            suffix += 1
            name = f"{base}_{suffix}"
        used_names.add(name.lower())
        yield name
