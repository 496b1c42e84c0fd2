"""Request outcome metrics for the collectors. Supports both batch and streaming input."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    explode,
    floor,
    lit,
    timestamp_micros,
    unix_micros,
    window,
)
from pyspark.sql.types import StructType

from pitchwork.functions.naming import dated_search_text
from pitchwork.plans.search_links import SCORES
from pitchwork.sources import api_replies

MAX_WAIT_SECONDS = 600

_MICROS_PER_SECOND = 1_000_000
_LONGEST_WAIT_MICROS = MAX_WAIT_SECONDS * _MICROS_PER_SECOND


def count_hourly_outcomes(fetches: DataFrame) -> DataFrame:
    """Count fetches by outcome for each `source` and UTC hour."""
    return (
        api_replies.parse(fetches, StructType())
        .groupBy("source", window("fetched_at", "1 hour")["start"].alias("hour_start"))
        .agg(
            count("*").alias("fetches"),
            *(
                count_if(col("outcome") == name).alias(name)
                for name in api_replies.OUTCOMES
            ),
        )
    )


def build_search_events(search_pages: DataFrame, match_pages: DataFrame) -> DataFrame:
    """Union match searches and fetched match pages, adding the time bucket `slot` as a join key.

    A bucket spans the maximum wait, so each page is emitted in its own bucket and the previous one.
    """

    def get_time_bucket(lag: int) -> Column:
        bucket_index = floor(unix_micros("fetched_at") / _LONGEST_WAIT_MICROS) - lag
        return timestamp_micros(bucket_index * _LONGEST_WAIT_MICROS)

    is_match_search = (col("site") == SCORES) & col("search_text").contains(" vs ")
    searches = search_pages.where(is_match_search).select(
        lit(True).alias("is_search"),
        "page_id",
        "search_text",
        "fetched_at",
        get_time_bucket(0).alias("slot"),
    )
    pages = match_pages.where(col("html").isNotNull()).select(
        lit(False),
        "page_id",
        dated_search_text(col("match_date"), col("home"), col("away")),
        "fetched_at",
        explode(array(get_time_bucket(0), get_time_bucket(1))),
    )
    return searches.union(pages)


def search_answers(events: DataFrame) -> DataFrame:
    """Left-join searches from `build_search_events` to matching pages within the maximum wait."""
    join_keys = ["search_text", "slot"]
    searches = events.where("is_search").select(
        *join_keys,
        col("page_id").alias("search_page_id"),
        col("fetched_at").alias("searched_at"),
    )
    pages = events.where(~col("is_search")).select(
        *(col(name).alias(f"page_{name}") for name in join_keys),
        col("page_id").alias("match_page_id"),
        "fetched_at",
    )
    wait_micros = unix_micros("fetched_at") - unix_micros("searched_at")
    key_conditions = [col(name) == col(f"page_{name}") for name in join_keys]
    return searches.join(
        pages, [*key_conditions, wait_micros.between(0, _LONGEST_WAIT_MICROS)], "left"
    ).select(
        *("search_page_id", "match_page_id", "search_text", "searched_at"),
        floor(wait_micros / _MICROS_PER_SECOND).alias("wait_seconds"),
        "slot",
    )
