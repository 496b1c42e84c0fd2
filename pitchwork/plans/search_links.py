"""Resolve player and match links from saved search results.

Each resolver preserves all input rows and adds `page_id`, `href`, `link_text` and a `problem`
that is null when a link was found. Searches are deduplicated across the players or fixtures that
share them, and only the latest page for each requested search is parsed.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    concat_ws,
    forall,
    get,
    lit,
    posexplode,
    regexp_extract,
    when,
)

from pitchwork.functions import markup
from pitchwork.functions.arrays import first_where
from pitchwork.functions.markup_patterns import with_class
from pitchwork.functions.naming import dated_search_text
from pitchwork.functions.text import contains_ignore_case
from pitchwork.operators.columns import with_computed
from pitchwork.operators.joins import lookup
from pitchwork.operators.picking import last_per_key

SCORES, FACTS = "scores", "facts"
NO_PAGE = "no search page"
NO_LINK = "no matching link"

_DATE_SUFFIX_PATTERN = r" (\d{4}-\d\d-\d\d)\z"


def extract_links(search_pages: DataFrame) -> DataFrame:
    """Extract all hyperlinks from each page, numbered in document order."""
    exploded_links = posexplode(markup.links(col("html"))).alias("index", "link")
    return search_pages.select("page_id", exploded_links).select(
        "page_id", (col("index") + 1).alias("link_no"), "link.*"
    )


def players_by_full_name(players: DataFrame, search_pages: DataFrame) -> DataFrame:
    """Find the first player link on the scores site whose text contains the player's full name."""
    page_ids = get_latest_pages(search_pages, SCORES, players.select("full_name"))
    return join_search_results(
        players, col("full_name"), find_links_by_full_name(search_pages, page_ids)
    )


def find_links_by_full_name(search_pages: DataFrame, page_ids: DataFrame) -> DataFrame:
    """Return (page_id, search_text, link) with each given page's first matching player link."""
    link = first_where(
        _find_links_to("/player/", col("html")), _contains_all_terms("search_text")
    )
    return _extract_from_pages(search_pages, page_ids, link=link)


def players_by_surname(players: DataFrame, search_pages: DataFrame) -> DataFrame:
    """Find the first link in the scores site's Players section whose text contains the surname."""
    links = _find_links_to(
        "/player/", markup.find_section_by_heading(col("html"), "Players")
    )
    page_ids = get_latest_pages(search_pages, SCORES, players.select("full_name"))
    pages = _extract_from_pages(search_pages, page_ids, links=links)
    results = _join_links_by_terms(players, col("full_name"), pages, ["second_name"])
    problem = (
        when(coalesce("second_name", lit("")) == "", "no surname")
        .when(col("page_id").isNotNull() & ~col("searchable"), "no Players section")
        .otherwise(col("problem"))
    )
    return results.withColumn("problem", problem).drop("searchable")


def players_by_first_hit(players: DataFrame, search_pages: DataFrame) -> DataFrame:
    """Find the first player link on the facts site, regardless of its text."""
    link = get(_find_links_to("/players/", col("html")), 0)
    page_ids = get_latest_pages(search_pages, FACTS, players.select("full_name"))
    return join_search_results(
        players,
        col("full_name"),
        _extract_from_pages(search_pages, page_ids, link=link),
    )


def matches_by_teams(matches: DataFrame, search_pages: DataFrame) -> DataFrame:
    """Find the first football link on the scores site whose text contains both club names."""
    search_text = concat_ws(" ", "home", "away")
    page_ids = get_latest_pages(search_pages, SCORES, matches.select(search_text))
    pages = _extract_from_pages(
        search_pages, page_ids, links=_find_links_to("/football/", col("html"))
    )
    return _join_links_by_terms(matches, search_text, pages, ["home", "away"]).drop(
        "searchable"
    )


def matches_by_date(matches: DataFrame, search_pages: DataFrame) -> DataFrame:
    """Find the link, if any, in the first search result that contains the match date."""
    match_date = regexp_extract("search_text", _DATE_SUFFIX_PATTERN, 1)
    result = first_where(
        markup.elements(col("html"), with_class("search-result")),
        lambda candidate: markup.text(candidate).contains(match_date),
    )
    link = get(markup.links(markup.inside(result)), 0)
    search_text = dated_search_text(col("match_date"), col("home"), col("away"))
    page_ids = get_latest_pages(search_pages, SCORES, matches.select(search_text))
    return join_search_results(
        matches, search_text, _extract_from_pages(search_pages, page_ids, link=link)
    )


def get_latest_pages(
    search_pages: DataFrame, site: str, searches: DataFrame
) -> DataFrame:
    """Return the site's latest fetched `page_id` for each text in the single-column `searches`."""
    fetched_pages = search_pages.where((col("site") == site) & col("html").isNotNull())
    latest_pages = last_per_key(
        fetched_pages.drop("html"), ["search_text"], ["fetched_at", "page_id"]
    )
    distinct_searches = searches.toDF("search_text").distinct()
    return latest_pages.join(distinct_searches, "search_text", "left_semi").select(
        "page_id"
    )


def join_search_results(
    df: DataFrame,
    search_text: Column,
    results: DataFrame,
    term_cols: Sequence[str] = (),
) -> DataFrame:
    """Left join the `link` from `results` onto `df` by search text and `term_cols`."""
    problem = when(col("page_id").isNull(), NO_PAGE).when(col("link").isNull(), NO_LINK)
    return (
        lookup(
            df.withColumn("search_text", search_text),
            results,
            ["search_text", *term_cols],
        )
        .select("*", "link.*", problem.alias("problem"))
        .drop("search_text", "link")
    )


def with_url(results: DataFrame, base_url: str) -> DataFrame:
    """Add the link's absolute URL."""
    return results.withColumn("url", concat(lit(base_url), "href"))


def found(results: DataFrame) -> DataFrame:
    """Return the rows for which a link was found."""
    return results.where(col("problem").isNull()).drop("problem")


def _find_links_to(path: str, html: Column) -> Column:
    return F.filter(markup.links(html), lambda link: link["href"].contains(path))


def _contains_all_terms(*term_cols: str) -> Callable[[Column], Column]:
    return lambda link: forall(
        array(*term_cols), lambda term: contains_ignore_case(link["link_text"], term)
    )


def _extract_from_pages(
    search_pages: DataFrame, page_ids: DataFrame, **exprs: Column
) -> DataFrame:
    """Evaluate `exprs` on the pages listed in `page_ids`."""
    pages = search_pages.select("page_id", "search_text", "html")
    return with_computed(pages.join(page_ids, "page_id", "left_semi"), **exprs).drop(
        "html"
    )


def _join_links_by_terms(
    df: DataFrame, search_text: Column, pages: DataFrame, term_cols: Sequence[str]
) -> DataFrame:
    """Join each row to its page's first link whose text contains all of its `term_cols` values."""
    distinct_searches = df.select(
        search_text.alias("search_text"), *term_cols
    ).distinct()
    results = lookup(distinct_searches, pages, ["search_text"], "inner").select(
        *distinct_searches.columns,
        "page_id",
        col("links").isNotNull().alias("searchable"),
        first_where(col("links"), _contains_all_terms(*term_cols)).alias("link"),
    )
    return join_search_results(df, search_text, results, term_cols)
