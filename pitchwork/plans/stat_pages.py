"""Extract player stat tables from saved season pages, where they are often in HTML comments."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_contains,
    array_position,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    explode,
    flatten,
    get,
    inline,
    lag,
    lit,
    map_from_arrays,
    map_keys,
    posexplode,
    sequence,
    sort_array,
    struct,
    substring_index,
    transform,
    when,
    zip_with,
)

from pitchwork.functions import markup
from pitchwork.functions.arrays import (
    bind,
    nullify_duplicate_names,
    cell_map,
    get_cell_by_name,
    named_cells,
)
from pitchwork.functions.headers import (
    STAT_HEADERS,
    KEY_HEADERS,
    RANK_HEADER,
    flatten_headers,
    player_header,
    make_names_unique,
)
from pitchwork.functions.markup_patterns import with_attribute
from pitchwork.functions.parsing import is_number, to_number
from pitchwork.functions.text import looks_like_header
from pitchwork.operators.columns import with_computed
from pitchwork.operators.numbering import number_rows
from pitchwork.plans.page_tables import (
    NO_HTML,
    NO_TABLE,
    explode_body_rows,
    cells_by_header,
    explode_rows_by_header,
    get_latest_valid_tables,
    read_table,
)
from pitchwork.plans.player_seasons import STATS_BY_KIND
from pitchwork.sources.scratch import cached

TABLE_IDS = tuple(f"stats_{kind}" for kind in STATS_BY_KIND)
STANDARD_TABLE = "stats_standard"
ATTACKING_TABLE_IDS = (
    STANDARD_TABLE,
    "stats_shooting",
    "stats_gca",
    "stats_possession",
)

_CONTAINER_PREFIX = "div_"
_ROW_KEY = ("page_id", "season", "table_id", "row_no")


def extract_tables(pages: DataFrame, table_ids: Sequence[str] = TABLE_IDS) -> DataFrame:
    """Extract one table per stats page and table id, falling back to the first commented copy."""
    html = col("html")
    selector = with_attribute("id", *table_ids, name="table")
    fragments = concat(array(html), markup.comments(html))
    candidates = flatten(
        transform(fragments, lambda fragment: markup.tables(fragment, selector))
    )
    located = _locate_tables(pages, table_ids, candidates, lambda table_id: table_id)
    return _read_tables(located.withColumnRenamed("element", "table"))


def extract_tables_from_containers(
    pages: DataFrame, table_ids: Sequence[str] = TABLE_IDS, trust_comment: bool = False
) -> DataFrame:
    """Extract tables like `extract_tables`, searching only each table's container div.

    The div's first comment is searched before the div itself. With `trust_comment`, there is no
    fallback to the div when it contains a comment.
    """
    container_ids = [_CONTAINER_PREFIX + table_id for table_id in table_ids]
    containers = markup.elements(
        col("html"), with_attribute("id", *container_ids, name="div")
    )
    located = _locate_tables(
        pages,
        table_ids,
        containers,
        lambda table_id: concat(lit(_CONTAINER_PREFIX), table_id),
    )

    def find_table(fragment: Column) -> Column:
        return markup.first_with_id(markup.tables(fragment), col("table_id"))

    div = col("element")
    comment = get(markup.comments(div), 0)
    if trust_comment:
        table = find_table(coalesce(comment, div))
    else:
        table = coalesce(find_table(comment), find_table(div))
    located = _flag_problem(located, div.isNull(), "div not found").withColumn(
        "table", table
    )
    return _read_tables(located.drop("element"))


def explode_all_cells(tables: DataFrame) -> DataFrame:
    """Explode tables into one row per cell position, including header and footer rows."""
    table_keys = ("page_id", "season", "table_id")
    index, spans = col("index"), col("spans")
    offset = coalesce(
        aggregate(F.slice(spans, 1, index), lit(0), lambda acc, span: acc + span), index
    )
    positions = sequence(offset + 1, offset + coalesce(get(spans, index), lit(1)))
    cells = posexplode("row.cells").alias("index", "value")
    return (
        tables.select(*table_keys, posexplode("rows").alias("row_index", "row"))
        .select(*table_keys, "row_index", "row.in_header", "row.spans", cells)
        .select(
            *table_keys,
            (col("row_index") + 1).alias("row_no"),
            explode(positions).alias("col_no"),
            "in_header",
            "value",
        )
    )


def extract_ranked_rows(tables: DataFrame) -> DataFrame:
    """Return rows with a numeric rank, with their other populated cells in `filled` and `stats`.

    In the `stats` map, duplicate column names are suffixed with '.1', '.2' and so on.
    """
    names = col("names")
    non_rank_names = transform(names, lambda name: when(name != RANK_HEADER, name))
    named_tables = with_computed(
        tables, wanted=non_rank_names, unique=make_names_unique(names)
    )
    rows = explode_body_rows(
        named_tables,
        lambda cells: is_number(get_cell_by_name(names, cells, RANK_HEADER)),
    )
    keys = transform("filled", lambda cell: get("unique", cell["col_no"] - 1))
    return with_computed(rows, filled=named_cells(col("wanted"), col("cells"))).select(
        *_ROW_KEY, "filled", map_from_arrays(keys, "filled.value").alias("stats")
    )


def explode_ranked_cells(rows: DataFrame) -> DataFrame:
    """Explode `extract_ranked_rows` output into one row per populated cell."""
    return rows.select(*_ROW_KEY, inline("filled")).withColumnRenamed(
        "name", "column_name"
    )


def find_populated_columns(rows: DataFrame) -> DataFrame:
    """Return (season, table_id, names): all `stats` keys in source column order.

    `rows` is the output of `extract_ranked_rows`.
    """
    columns = arrays_zip(
        map_keys("stats").alias("name"), col("filled.col_no").alias("at")
    )
    return (
        rows.select("season", "table_id", inline(columns))
        .groupBy("season", "table_id", "name")
        .agg(F.min("at").alias("at"))
        .groupBy("season", "table_id")
        .agg(sort_array(collect_list(struct("at", "name")))["name"].alias("names"))
    )


def to_stat_rows(tables: DataFrame) -> DataFrame:
    """Convert the latest valid copy of each league's season tables to the `season_stats` schema."""
    headers = {"rk": RANK_HEADER, **KEY_HEADERS, **STAT_HEADERS}
    rows = explode_rows_by_header(
        get_latest_valid_tables(tables, ["league_id", "season", "table_id"]), headers
    ).select(
        "league_id", "season", _table_no(), "row_no", _kind().alias("kind"), *headers
    )
    # Cache because `number_rows` scans its input twice, first to sample range partition bounds.
    with cached(rows):
        numbered = number_rows(
            rows, ["league_id", "season", "table_no", "row_no"], "row_id"
        )
    return numbered.drop("table_no", "row_no")


def with_flattened_headers(tables: DataFrame) -> DataFrame:
    """Flatten the two header levels into column names and locate the player column."""
    flattened = with_computed(tables, joined=flatten_headers(col("head")))
    player_col = player_header(col("joined"), preferred=["Player_Player"])
    named_tables = with_computed(
        flattened,
        player_index=array_position("joined", player_col).cast("int") - 1,
        names=zip_with(
            "names",
            "joined",
            lambda leaf_name, flat_name: when(leaf_name.isNotNull(), flat_name),
        ),
    )
    return _flag_problem(
        named_tables, col("player_index").isNull(), "no player column"
    ).drop("joined")


def extract_player_cells(tables: DataFrame) -> DataFrame:
    """Extract the populated cells of player rows from `with_flattened_headers` output."""
    index = col("player_index")
    return _explode_populated_cells(
        explode_body_rows(
            tables, lambda cells: index.isNull() | ~get(cells, index).contains("Player")
        )
    )


def merge_player_tables(tables: DataFrame) -> DataFrame:
    """Merge the numeric stats from all of a page's tables into a `figures` map per standard row.

    Each standard row is matched to the first row with the same player key in every other table on
    the same page. Column names already used by an earlier table are suffixed with the table kind.
    """
    preceding_tables_window = (
        Window.partitionBy("page_id")
        .orderBy("table_no")
        .rowsBetween(Window.unboundedPreceding, -1)
    )

    def resolve_stat_name(name: Column) -> Column:
        suffixed_name = concat_ws("_", name, _kind())
        unique_name = when(array_contains("taken", name), suffixed_name).otherwise(name)
        return when(~name.isin(RANK_HEADER, *KEY_HEADERS.values()), unique_name)

    named_tables = with_computed(
        tables.select(
            "page_id", "season", "table_id", "names", "rows", _table_no()
        ).withColumn(
            "taken", flatten(collect_list("names").over(preceding_tables_window))
        ),
        figure_names=transform(
            nullify_duplicate_names(col("names")), resolve_stat_name
        ),
    )
    stat_values = zip_with(
        "figure_names",
        "cells",
        lambda name, cell: when(name.isNotNull(), to_number(cell)),
    )
    rows = explode_body_rows(
        named_tables, lambda cells: ~looks_like_header(get(cells, 0))
    ).select(
        *("page_id", "season", "table_no", "row_no"),
        *cells_by_header(KEY_HEADERS),
        named_cells(col("figure_names"), stat_values).alias("entries"),
    )

    is_standard = col("table_no") == TABLE_IDS.index(STANDARD_TABLE) + 1
    player_window = Window.partitionBy("page_id", *KEY_HEADERS).orderBy(
        "table_no", "row_no"
    )
    is_first_in_table = ~lag("table_no").over(player_window).eqNullSafe(col("table_no"))
    other_table_entries = collect_list(when(~is_standard, col("entries"))).over(
        player_window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    return (
        rows.withColumn("counts", is_standard | is_first_in_table)
        .where("counts")
        .withColumn("entries", concat("entries", flatten(other_table_entries)))
        .where(is_standard)
        .select(
            *("page_id", "season", "row_no", *KEY_HEADERS),
            cell_map(col("entries")).alias("figures"),
        )
    )


def _locate_tables(
    pages: DataFrame,
    table_ids: Sequence[str],
    candidates: Column,
    to_element_id: Callable[[Column], Column],
) -> DataFrame:
    """Return one row per stats page and table id, with its first matching candidate element."""

    def match_elements(elements: Column) -> Column:
        return transform(
            lit(list(table_ids)),
            lambda table_id: struct(
                table_id.alias("table_id"),
                markup.first_with_id(elements, to_element_id(table_id)).alias(
                    "element"
                ),
            ),
        )

    return pages.where(col("page_type") == "stats").select(
        "page_id",
        "league_id",
        "season",
        "fetched_at",
        when(col("html").isNull(), NO_HTML).alias("problem"),
        inline(bind(candidates, match_elements)),
    )


def _kind() -> Column:
    return substring_index("table_id", "_", -1)


def _table_no() -> Column:
    return array_position(lit(list(TABLE_IDS)), col("table_id")).alias("table_no")


def _read_tables(located: DataFrame) -> DataFrame:
    return _flag_problem(read_table(located), col("rows").isNull(), NO_TABLE)


def _flag_problem(tables: DataFrame, condition: Column, problem: str) -> DataFrame:
    return tables.withColumn("problem", coalesce("problem", when(condition, problem)))


def _explode_populated_cells(rows: DataFrame) -> DataFrame:
    return explode_ranked_cells(
        rows.withColumn("filled", named_cells(col("names"), col("cells")))
    )
