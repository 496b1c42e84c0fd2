"""Helpers that extend Spark's built-in array functions."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_position,
    get,
    lit,
    map_from_arrays,
    size,
    struct,
    transform,
    try_element_at,
    when,
)


def bind(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` only once however often `func` references it.

    Spark does not eliminate common subexpressions inside lambdas or conditional branches.
    """
    return get(transform(array(value), lambda bound: func(bound)), 0)


def first_where(values: Column, predicate: Callable[[Column], Column]) -> Column:
    """Return the first element matching `predicate`, or null."""
    return get(F.filter(values, predicate), 0)


def last_where(values: Column, predicate: Callable[[Column], Column]) -> Column:
    """Return the last element matching `predicate`, or null."""
    return try_element_at(F.filter(values, predicate), lit(-1))


def get_cell_by_name(names: Column, cells: Column, name: Column | str) -> Column:
    """Return the cell in the first column named `name`; null if absent or the row is too short."""
    return get(cells, array_position(names, name).cast("int") - 1)


def nullify_duplicate_names(names: Column) -> Column:
    """Replace duplicate column names with null, keeping the first occurrence."""
    return bind(
        names,
        lambda bound: transform(
            bound,
            lambda name, index: when(array_position(bound, name) == index + 1, name),
        ),
    )


def named_cells(names: Column, cells: Column) -> Column:
    """Convert a row to an array of (col_no, name, value), skipping null names and values."""
    entries = transform(
        cells,
        lambda cell, index: struct(
            (index + 1).alias("col_no"),
            get(names, index).alias("name"),
            cell.alias("value"),
        ),
    )
    return F.filter(
        entries, lambda entry: entry["name"].isNotNull() & entry["value"].isNotNull()
    )


def cell_map(entries: Column) -> Column:
    """Convert `named_cells` entries to a name-to-value map, keeping the first value per name."""

    def to_map(cells: Column, names: Column) -> Column:
        values = when(size(names) == size(cells), cells["value"]).otherwise(
            transform(
                names,
                lambda name: get_cell_by_name(cells["name"], cells["value"], name),
            )
        )
        return map_from_arrays(names, values)

    return bind(
        entries,
        lambda cells: bind(
            array_distinct(cells["name"]), lambda names: to_map(cells, names)
        ),
    )
