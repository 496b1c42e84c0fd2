"""Extract formations, player stats and heatmaps from saved match pages."""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    col,
    count,
    count_if,
    get,
    inline,
    lit,
    size,
    struct,
    transform,
    try_divide,
    when,
)

from pitchwork.functions import markup
from pitchwork.functions.markup_patterns import tag, with_attribute, with_class
from pitchwork.functions.parsing import to_number
from pitchwork.operators.columns import with_computed
from pitchwork.operators.picking import last_per_key
from pitchwork.plans.appearances import NO_FORMATION

MATCH_KEY = ("match_date", "home", "away")
FORMATION_COLUMNS = ("home_formation", "away_formation")
STAT_TABS = ("Attacking", "Defending", "Passing")


def extract_formations(pages: DataFrame) -> DataFrame:
    """Extract the first two formations on each page as the home and away formations."""
    formations = col("found")
    parsed_pages = with_computed(
        pages.where(col("html").isNotNull()),
        found=transform(
            markup.elements(col("html"), with_class("formation-text", name="div")),
            markup.text,
        ),
    )
    return parsed_pages.select(
        "page_id",
        *MATCH_KEY,
        *(
            when(size(formations) > index, get(formations, index))
            .otherwise(NO_FORMATION)
            .alias(f"{side}_formation")
            for index, side in enumerate(("home", "away"))
        ),
    )


def extract_player_stats(pages: DataFrame) -> DataFrame:
    """Return one row per match and player, with both formations and each stat tab's value."""
    return _players(pages, _formation_columns(), tabs=_extract_tab_stats).select(
        *_stat_columns()
    )


def compute_heatmap_centres(pages: DataFrame) -> DataFrame:
    """Compute the centroid of each player's heatmap, weighting points by radius."""
    players = _players(pages, {}, heat=_extract_heatmap_points)
    return players.select("page_id", "player_no", "player_name", *_heatmap_columns())


def extract_player_stats_and_centres(pages: DataFrame) -> DataFrame:
    """Combine `extract_player_stats` and `compute_heatmap_centres` in one pass over the pages."""
    players = _players(
        pages,
        _formation_columns(),
        tabs=_extract_tab_stats,
        heat=_extract_heatmap_points,
    )
    return players.select(*_stat_columns(), *_heatmap_columns())


def summarize_scrape_progress(
    search_results: DataFrame, players: DataFrame
) -> DataFrame:
    """Report the scrape status of each match.

    `search_results` holds the `page_id` and `href` from each match's search, if any.
    """
    player_counts = players.groupBy(*MATCH_KEY, "page_id", *FORMATION_COLUMNS).agg(
        count("*").alias("players"), count_if(col("spots") > 0).alias("heatmaps")
    )
    status = (
        when(~col("searched"), "not_searched")
        .when(col("href").isNull(), "no_link")
        .when(col("players").isNull(), "no_players")
        .otherwise("collected")
    )
    return (
        search_results.select(
            *MATCH_KEY, "href", col("page_id").isNotNull().alias("searched")
        )
        .join(player_counts, list(MATCH_KEY), "left")
        .select(
            *MATCH_KEY,
            status.alias("status"),
            "href",
            *player_counts.drop(*MATCH_KEY).columns,
        )
        .fillna(0, ["players", "heatmaps"])
    )


def _formation_columns() -> dict[str, Column]:
    html = col("html")
    return {
        name: _extract_text_by_class(html, name.replace("_", "-"))
        for name in FORMATION_COLUMNS
    }


def _extract_tab_stats(block: Column) -> Column:
    selectors = (with_attribute("data-tab", name) for name in STAT_TABS)
    tabs = array(*(markup.first_element(block, selector) for selector in selectors))
    return transform(
        tabs, lambda tab: _extract_text_by_class(markup.inside(tab), "xg-value")
    )


def _stat_columns() -> list[Column | str]:
    xg_columns = (
        get("tabs", index).alias(f"{tab.lower()}_xg")
        for index, tab in enumerate(STAT_TABS)
    )
    return [
        "page_id",
        "player_no",
        *MATCH_KEY,
        "player_name",
        *FORMATION_COLUMNS,
        *xg_columns,
    ]


def _extract_heatmap_points(block: Column) -> Column:
    def parse_point(circle: Column) -> Column:
        return struct(
            *(
                to_number(markup.attribute(circle, name)).alias(name)
                for name in ("cx", "cy", "r")
            )
        )

    return F.filter(
        transform(markup.start_tags(block, tag("circle")), parse_point),
        lambda point: point["cx"].isNotNull()
        & point["cy"].isNotNull()
        & (point["r"] > 0),
    )


def _heatmap_columns() -> list[Column]:
    def compute_centre(axis: str) -> Column:
        weighted_sum = aggregate(
            "heat", lit(0.0), lambda acc, point: acc + point[f"c{axis}"] * point["r"]
        )
        total_weight = aggregate("heat", lit(0.0), lambda acc, point: acc + point["r"])
        return try_divide(weighted_sum, total_weight).alias(f"centre_{axis}")

    return [size("heat").alias("spots"), compute_centre("x"), compute_centre("y")]


def _players(
    pages: DataFrame,
    page_columns: Mapping[str, Column],
    **extractors: Callable[[Column], Column],
) -> DataFrame:
    """Return one row per player block from each match's latest page that contains players.

    Each of `extractors` adds a column computed from the block. Pages are parsed before
    deduplication so that only the extracted values are shuffled, not the HTML.
    """
    blocks = transform(
        markup.elements(col("html"), with_class("player-row")), markup.inside
    )
    players = transform(
        blocks,
        lambda block, index: struct(
            (index + 1).alias("player_no"),
            _extract_text_by_class(block, "player-name").alias("player_name"),
            *(extractor(block).alias(name) for name, extractor in extractors.items()),
        ),
    )
    parsed_pages = with_computed(pages, players=players, **page_columns).drop("html")
    latest_pages = last_per_key(
        parsed_pages.where(size("players") > 0), MATCH_KEY, ["fetched_at", "page_id"]
    )
    return latest_pages.select("page_id", *MATCH_KEY, *page_columns, inline("players"))


def _extract_text_by_class(html: Column, class_name: str) -> Column:
    return markup.text(markup.first_element(html, with_class(class_name)))
