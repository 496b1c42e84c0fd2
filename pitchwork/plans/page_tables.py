"""Shared transformations for parsing HTML tables from saved pages."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    array_size,
    col,
    get,
    greatest,
    length,
    lit,
    posexplode,
    size,
    transform,
    try_element_at,
    when,
)

from pitchwork.functions import markup
from pitchwork.functions.arrays import bind, get_cell_by_name
from pitchwork.functions.markup_patterns import tag
from pitchwork.operators.columns import with_computed
from pitchwork.operators.picking import last_per_key

NO_HTML = "no html"
NO_TABLE = "table not found"


def read_table(raw_tables: DataFrame) -> DataFrame:
    """Replace the HTML in the `table` column with its parsed content.

    `rows` holds the output of `markup.table_rows`, `names` the last header row's text by position,
    and `head` the text of all header rows, limited to the named columns. All three are null if
    there is no table.
    """
    parsed = with_computed(raw_tables, rows=markup.table_rows(col("table"))).drop(
        "table"
    )
    header_rows = F.filter("rows", lambda row: row["in_header"])
    tables_with_names = with_computed(
        parsed, names=bind(try_element_at(header_rows, lit(-1)), markup.by_position)
    )
    return tables_with_names.withColumn(
        "head", transform(header_rows, _align_cells_to_columns)
    )


def read_first_table(
    pages: DataFrame, selector: str, is_valid_header: Callable[[Column], Column]
) -> DataFrame:
    """Parse the first table matching `selector` on each page, recording any error in `problem`.

    `is_valid_header` is a predicate on the table's column names.
    """
    raw_tables = pages.withColumns(
        {
            "fetch_failed": col("html").isNull(),
            "table": get(markup.tables(col("html"), selector), 0),
        }
    )
    problem = (
        when(col("fetch_failed"), NO_HTML)
        .when(col("rows").isNull(), NO_TABLE)
        .when(~is_valid_header(col("names")).eqNullSafe(True), "columns missing")
    )
    tables = read_table(raw_tables.drop("html"))
    return tables.withColumn("problem", problem).drop("fetch_failed", "head")


def get_latest_valid_tables(tables: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the most recently fetched table with no `problem` for each key."""
    valid_tables = tables.where(col("problem").isNull()).drop("problem")
    return last_per_key(valid_tables, keys, ["fetched_at", "page_id"])


def explode_body_rows(
    tables: DataFrame, predicate: Callable[[Column], Column] | None = None
) -> DataFrame:
    """Explode the rows outside thead whose `cells` satisfy `predicate`, with a 1-based `row_no`."""
    body_rows = transform(
        F.filter("rows", lambda row: ~row["in_header"]), _align_cells_to_columns
    )
    filtered_rows = F.filter(body_rows, predicate) if predicate else body_rows
    return (
        tables.select("*", posexplode(filtered_rows).alias("row_no", "cells"))
        .withColumn("row_no", col("row_no") + 1)
        .drop("rows", "head")
    )


def cells_by_header(headers: Mapping[str, str]) -> list[Column]:
    """Build columns that select cells by header from the output of `explode_body_rows`.

    `headers` maps each output column name to its table header.
    """
    return [
        get_cell_by_name(col("names"), col("cells"), header).alias(name)
        for name, header in headers.items()
    ]


def explode_rows_by_header(tables: DataFrame, headers: Mapping[str, str]) -> DataFrame:
    """Combine `explode_body_rows` and `cells_by_header`, optimized for many `headers`.

    Each header's index is looked up once per table instead of once per row.
    """
    header_indices = transform(
        lit(list(headers.values())),
        lambda header: array_position("names", header).cast("int") - 1,
    )
    rows = explode_body_rows(with_computed(tables, places=header_indices))
    projected = with_computed(
        rows, cells=transform("places", lambda index: get("cells", index))
    )
    columns = {name: get("cells", index) for index, name in enumerate(headers)}
    return projected.withColumns(columns).drop("places", "cells")


def comments(pages: DataFrame) -> DataFrame:
    """Return one row per HTML comment, with its table count and the id of its first table."""
    page_comments = pages.select(
        "page_id", posexplode(markup.comments(col("html"))).alias("index", "comment")
    )
    table_tags = markup.start_tags(col("comment"), tag("table"))
    return page_comments.select(
        "page_id",
        (col("index") + 1).alias("comment_no"),
        length("comment").cast("bigint").alias("comment_length"),
        size(table_tags).alias("table_count"),
        markup.attribute(get(table_tags, 0), "id").alias("first_table_id"),
    )


def _align_cells_to_columns(row: Column) -> Column:
    """Return a row's cells by position. Any part of a span past the named columns is never read."""
    return markup.by_position(row, greatest(array_size("names"), lit(1)))
