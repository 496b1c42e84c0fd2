"""Build player, price and gameweek tables from fantasy game API responses.

The functions take fetches parsed by `api_replies.parse` and use the valid ones.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    avg,
    coalesce,
    col,
    concat_ws,
    count,
    count_if,
    desc,
    inline,
    lit,
    map_filter,
    posexplode,
    row_number,
    size,
    struct,
    transform,
    try_element_at,
    when,
)
from pyspark.sql.types import ArrayType, StructType

from pitchwork.functions.arrays import last_where
from pitchwork.functions.football import MATCH_MINUTES, fantasy_points, zero_if_null
from pitchwork.functions.parsing import to_decimal, to_instant
from pitchwork.operators.joins import lookup
from pitchwork.operators.periods import build_validity_intervals
from pitchwork.operators.picking import first_per_key, last_per_key, top_per_key
from pitchwork.sources import api_replies

UNKNOWN = "Unknown"
FORM_GAMEWEEKS = 5
FETCH_ORDER = ("fetched_at", "fetch_id")

# History entry fields and their data types in the gameweek table.
ENTRY_FIELDS = {
    "fixture": "bigint",
    "round": "bigint",
    "kickoff_time": "timestamp",
    "opponent_team": "bigint",
    "was_home": "boolean",
    "minutes": "bigint",
    "goals_scored": "bigint",
    "assists": "bigint",
    "yellow_cards": "bigint",
    "red_cards": "bigint",
    "bonus": "bigint",
    "total_points": "bigint",
    "expected_goals": "double",
    "tackles": "bigint",
}
TOTALLED_FIELDS = ("minutes", "goals_scored", "assists", "total_points")
REVISABLE_FIELDS = ("round", "kickoff_time", "minutes", "bonus", "total_points")
SCORED_FIELDS = (
    "minutes",
    "goals_scored",
    "assists",
    "yellow_cards",
    "red_cards",
    "total_points",
)
FORM_FIELDS = ("kickoff_time", "total_points", "minutes", "expected_goals")
FORM_COLUMNS = (
    "form_matches",
    "form_points",
    "form_minutes",
    "form_xg",
    "points_before",
)

_FORM_MEAN_SOURCES = {
    "form_points": "total_points",
    "form_minutes": "minutes",
    "form_xg": "expected_goals",
}
_STRING_FIELD_PARSERS = {"kickoff_time": to_instant, "expected_goals": to_decimal}
_PRICE_DIVISOR = 10
_SNAPSHOT_SCHEMA = """
    elements array<struct<
        id: bigint, first_name: string, second_name: string,
        team_code: bigint, element_type: bigint, now_cost: bigint>>,
    teams array<struct<code: bigint, name: string>>,
    element_types array<struct<id: bigint, singular_name_short: string>>
"""


def parse_snapshots(fetches: DataFrame) -> DataFrame:
    """Parse the responses that list a league's players, clubs and positions."""
    return api_replies.parse(fetches, StructType.fromDDL(_SNAPSHOT_SCHEMA))


def parse_histories(fetches: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Parse player gameweek history responses, keeping only `fields` from each entry."""
    field_ddls = (
        f"{name} {'string' if name in _STRING_FIELD_PARSERS else ENTRY_FIELDS[name]}"
        for name in fields
    )
    entry_schema = StructType.fromDDL(", ".join(field_ddls))
    return api_replies.parse(
        fetches, StructType().add("history", ArrayType(entry_schema))
    )


def parse_full_histories(fetches: DataFrame) -> DataFrame:
    """Like `parse_histories`, but parse each entry as a map that includes unknown fields."""
    return api_replies.parse(
        fetches, StructType.fromDDL("history array<map<string, string>>")
    )


def build_player_directory(snapshots: DataFrame) -> DataFrame:
    """Return the players in each league's latest snapshot, with club, position and price."""
    latest_snapshots = last_per_key(
        api_replies.valid(snapshots), ["league_id"], FETCH_ORDER
    )
    players = _explode_players(latest_snapshots).drop(*FETCH_ORDER)
    return first_per_key(players, ["player_id"], ["league_id", "entry_no"]).select(
        "player_id",
        "league_id",
        "first_name",
        "second_name",
        concat_ws(" ", "first_name", "second_name").alias("full_name"),
        "team_name",
        "position",
        col("price").alias("current_price"),
    )


def build_price_periods(snapshots: DataFrame) -> DataFrame:
    """Build validity intervals for each player's club and price across all snapshots."""
    tracked_columns = ["team_name", "price"]
    players = _explode_players(api_replies.valid(snapshots)).select(
        "player_id", *FETCH_ORDER, "entry_no", *tracked_columns
    )
    observations = last_per_key(
        players, ["player_id", "fetched_at"], ["fetch_id", -col("entry_no")]
    )
    return build_validity_intervals(
        observations, "player_id", "fetched_at", tracked_columns
    )


def select_preferred_histories(histories: DataFrame) -> DataFrame:
    """Return each player's latest valid fetch, or their latest fetch if all failed."""
    is_valid = col("outcome") == api_replies.VALID
    return last_per_key(histories, ["player_id"], [is_valid, *FETCH_ORDER])


def extract_gameweeks(histories: DataFrame) -> DataFrame:
    """Return the entries of each player's preferred history, with a 1-based `entry_no`."""
    return _parse_entries(select_preferred_histories(histories)).drop(*FETCH_ORDER)


def extract_full_gameweeks(preferred_histories: DataFrame) -> DataFrame:
    """Return the entries of full histories chosen by `select_preferred_histories`.

    Undeclared fields are collected in the `other_fields` map.
    """
    entry = col("entry")
    return _explode_entries(preferred_histories).select(
        "player_id",
        "entry_no",
        *(
            _parse_field(name, try_element_at(entry, lit(name)))
            for name in ENTRY_FIELDS
        ),
        map_filter(entry, lambda name, _: ~name.isin(*ENTRY_FIELDS)).alias(
            "other_fields"
        ),
    )


def players_without_history(preferred_histories: DataFrame) -> DataFrame:
    """Return the players from `select_preferred_histories` that have no valid fetch."""
    return api_replies.filter_invalid(preferred_histories).select(
        "player_id", lit("no valid fetch").alias("problem")
    )


def sightings(histories: DataFrame) -> DataFrame:
    """Return the last entry per player, fixture and fetch, with the min and max points."""
    entries = _parse_entries(histories).where(col("fixture").isNotNull())
    return last_per_key(
        entries,
        ["player_id", "fixture", "fetch_id"],
        ["entry_no"],
        fetch_count=lit(1),
        fewest_points=F.min("total_points"),
        most_points=F.max("total_points"),
    ).drop("entry_no")


def latest_sighting(seen: DataFrame) -> DataFrame:
    """Return the latest observation per player and fixture, flagging any points revision.

    The result can be incrementally merged with new `sightings` rows using this same function.
    """
    return last_per_key(
        seen,
        ["player_id", "fixture"],
        FETCH_ORDER,
        fetch_count=F.sum("fetch_count"),
        fewest_points=F.min("fewest_points"),
        most_points=F.max("most_points"),
    ).withColumn("points_revised", ~col("fewest_points").eqNullSafe(col("most_points")))


def with_totals(histories: DataFrame) -> DataFrame:
    """Replace each fetch's `reply` with a struct of its entry count and field totals."""
    entries = coalesce("reply.history", array())

    def sum_field(name: str) -> Column:
        zero = lit(0).cast("bigint")
        return aggregate(
            entries[name], zero, lambda acc, value: acc + zero_if_null(value)
        )

    totals = struct(
        size(entries).cast("bigint").alias("entries"),
        *(sum_field(name).alias(name) for name in TOTALLED_FIELDS),
    )
    return histories.withColumn("reply", totals)


def newest_per_player(fetches: DataFrame) -> DataFrame:
    """Return the most recently fetched row for each player."""
    return last_per_key(fetches, ["player_id"], FETCH_ORDER)


def with_form(
    player_gameweeks: DataFrame, window_size: int = FORM_GAMEWEEKS
) -> DataFrame:
    """Add rolling means over the previous `window_size` gameweeks and cumulative prior points.

    All of a player's rows come from one response, which bounds the window partition size.
    """
    player_window = Window.partitionBy("player_id").orderBy("kickoff_time", "entry_no")
    rolling_window = player_window.rowsBetween(-window_size, -1)
    cumulative_window = player_window.rowsBetween(Window.unboundedPreceding, -1)
    return player_gameweeks.dropna(subset=["kickoff_time", "total_points"]).withColumns(
        {
            "form_matches": count("*").over(rolling_window).cast("int"),
            **{
                name: avg(field).over(rolling_window)
                for name, field in _FORM_MEAN_SOURCES.items()
            },
            "points_before": zero_if_null(
                F.sum("total_points").over(cumulative_window)
            ),
        }
    )


def compute_current_form(
    player_gameweeks: DataFrame, window_size: int = FORM_GAMEWEEKS
) -> DataFrame:
    """Return one row per player with the `with_form` features for their next gameweek."""
    recency_window = Window.partitionBy("player_id").orderBy(
        desc("kickoff_time"), desc("entry_no")
    )
    is_recent = col("recent")
    return (
        player_gameweeks.dropna(subset=["kickoff_time", "total_points"])
        .withColumn("recent", row_number().over(recency_window) <= window_size)
        .groupBy("player_id")
        .agg(
            count_if(is_recent).cast("int").alias("form_matches"),
            *(
                avg(when(is_recent, col(field))).alias(name)
                for name, field in _FORM_MEAN_SOURCES.items()
            ),
            F.sum("total_points").alias("points_before"),
        )
    )


def proxy_points(player_gameweeks: DataFrame, players: DataFrame) -> DataFrame:
    """Compute each gameweek's rule-based points and the residual (awarded minus computed)."""
    position = coalesce("position", lit(UNKNOWN))
    points = fantasy_points(
        position=position,
        minutes=zero_if_null("minutes"),
        goals=zero_if_null("goals_scored"),
        assists=zero_if_null("assists"),
        yellow=zero_if_null("yellow_cards"),
        red=zero_if_null("red_cards"),
    )
    return lookup(
        player_gameweeks, players.select("player_id", "position"), ["player_id"]
    ).select(
        "player_id",
        "entry_no",
        position.alias("position"),
        "total_points",
        points.alias("proxy_points"),
        (col("total_points") - points).alias("unexplained_points"),
    )


def rank_best_value_players(
    player_gameweeks: DataFrame, players: DataFrame, top_n: int
) -> DataFrame:
    """Return each league's `top_n` players by awarded points per unit of price."""
    totals = (
        last_per_key(player_gameweeks, ["player_id", "fixture"], ["entry_no"])
        .where(col("fixture").isNotNull())
        .groupBy("player_id")
        .agg(
            *(
                zero_if_null(F.sum(name)).alias(name)
                for name in ("total_points", "minutes")
            )
        )
        .where(col("minutes") > MATCH_MINUTES)
    )
    return rank_by_points_per_price(players, totals, "total_points", top_n)


def rank_by_points_per_price(
    players: DataFrame, scores: DataFrame, points_column: str, top_n: int
) -> DataFrame:
    """Return each league's `top_n` players by `points_column` in `scores` per unit of price."""
    priced_players = (
        players.where(col("current_price") > 0)
        .join(scores, "player_id")
        .withColumn("points_per_price", col(points_column) / col("current_price"))
    )
    order = [F.round("points_per_price", 6).desc(), "player_id"]
    return top_per_key(
        priced_players, ["league_id"], order, top_n, "value_rank"
    ).select(
        *(
            "league_id",
            "value_rank",
            "player_id",
            "full_name",
            "position",
            "current_price",
        ),
        *scores.drop("player_id").columns,
        "points_per_price",
    )


def _explode_players(snapshots: DataFrame) -> DataFrame:
    """Explode snapshots into one row per player.

    Club and position codes are only valid within a response, so they are resolved per response.
    """

    def lookup_name(
        array_field: str, code_field: str, name_field: str, code: Column
    ) -> Column:
        entry = last_where(
            col("reply")[array_field], lambda candidate: candidate[code_field] == code
        )
        return coalesce(entry[name_field], lit(UNKNOWN))

    def build_player_struct(element: Column, index: Column) -> Column:
        position = lookup_name(
            "element_types", "id", "singular_name_short", element["element_type"]
        )
        return struct(
            element["id"].alias("player_id"),
            (index + 1).alias("entry_no"),
            element["first_name"].alias("first_name"),
            element["second_name"].alias("second_name"),
            lookup_name("teams", "code", "name", element["team_code"]).alias(
                "team_name"
            ),
            position.alias("position"),
            (element["now_cost"] / _PRICE_DIVISOR).alias("price"),
        )

    players = inline(transform("reply.elements", build_player_struct))
    return snapshots.select("league_id", *FETCH_ORDER, players).dropna(
        subset=["player_id"]
    )


def _explode_entries(histories: DataFrame) -> DataFrame:
    entries = posexplode("reply.history").alias("entry_no", "entry")
    return histories.select("player_id", *FETCH_ORDER, entries).withColumn(
        "entry_no", col("entry_no") + 1
    )


def _parse_entries(histories: DataFrame) -> DataFrame:
    entries = _explode_entries(histories)
    field_names = entries.schema["entry"].dataType.names
    fields = (_parse_field(name, col("entry")[name]) for name in field_names)
    return entries.select("*", *fields).drop("entry")


def _parse_field(name: str, value: Column) -> Column:
    parser = _STRING_FIELD_PARSERS.get(name)
    return (parser(value) if parser else value.try_cast(ENTRY_FIELDS[name])).alias(name)
