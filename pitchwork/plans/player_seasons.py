"""One row per player, club and season, and the features derived from it."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, lit, min_by, struct, when

from pitchwork.functions.football import (
    MATCH_MINUTES,
    zero_if_null,
    per_ninety,
    position_group,
)
from pitchwork.functions.parsing import finite_or_null, is_number, to_number
from pitchwork.operators.joins import lookup

PLAYER_KEY = ("player", "nation", "pos", "squad", "age")
SEASON_KEY = ("season", *PLAYER_KEY)

# The authoritative table kind for each stat. Some stats also appear in other kinds.
STATS_BY_KIND = {
    "standard": (
        "starts",
        "minutes",
        "nineties",
        "gls",
        "ast",
        "crdy",
        "crdr",
        "xg",
        "npxg",
        "xag",
    ),
    "shooting": ("sh",),
    "passing": ("cmp", "att"),
    "gca": ("sca", "gca"),
    "defense": ("tkl",),
    "possession": ("touches",),
}
STAT_COLUMNS = tuple(stat for stats in STATS_BY_KIND.values() for stat in stats)
PER_90_STATS = ("xg", "xag", "sca", "touches")
CLUB_RECORD_COLUMNS = (
    "home_win_share",
    "home_avg_goals",
    "away_win_share",
    "away_avg_goals",
)
UPSERT_STATS = ("minutes", "gls", "ast", "xg", "xag")

_ZERO_IF_MISSING = (
    "minutes",
    "gls",
    "ast",
    "xg",
    "npxg",
    "xag",
    "sca",
    "gca",
    "touches",
)
_ID_COLUMNS = ("stat_id", "season", "player", "squad")


def is_player_row() -> Column:
    """Return whether a scraped row is a player row. Header and total rows have no numeric rank."""
    return is_number(col("rk"))


def has_enough_minutes() -> Column:
    """Return whether minutes played exceed one match; rates from smaller samples are too noisy."""
    return col("minutes") > MATCH_MINUTES


def consolidate(stat_rows: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Build the master table, taking each stat from its authoritative kind's first row per key.

    Equivalent to a null-safe full outer join of the six kinds, but a single aggregation shuffles
    once instead of five times and combines duplicate keys map-side. `extra_aggs` are evaluated
    per key and appended as columns.
    """
    stat_aggs = [
        min_by(to_number(col(name)), when(col("kind") == kind, col("row_id"))).alias(
            name
        )
        for kind, names in STATS_BY_KIND.items()
        for name in names
    ]
    master = (
        stat_rows.where(is_player_row())
        .groupBy(*SEASON_KEY)
        .agg(F.min("row_id").alias("stat_id"), *stat_aggs, *extra_aggs)
    )
    return master.select("stat_id", *master.drop("stat_id").columns)


def select_standard_rows(stat_rows: DataFrame) -> DataFrame:
    """Project the standard table's player rows onto the master schema without merging them."""
    standard_stats = STATS_BY_KIND["standard"]
    stat_cols = [
        (
            to_number(col(name)) if name in standard_stats else lit(None).cast("double")
        ).alias(name)
        for name in STAT_COLUMNS
    ]
    return stat_rows.where((col("kind") == "standard") & is_player_row()).select(
        col("row_id").alias("stat_id"), *SEASON_KEY, *stat_cols
    )


def features(master: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Derive per-90 rates, actual-minus-expected metrics and the position group.

    Null stats other than starts and cards default to 0, so the derived columns are always finite.
    `minutes` is null for a player who has not played. `passthrough_cols` are included unchanged.
    """
    nineties = col("minutes") / MATCH_MINUTES
    return master.fillna(0, list(_ZERO_IF_MISSING)).select(
        *_ID_COLUMNS,
        position_group(col("pos")).alias("position"),
        "starts",
        when(col("minutes") != 0, col("minutes")).alias("minutes"),
        nineties.alias("nineties"),
        *("gls", "ast", "crdy", "crdr", "xg", "npxg", "xag", "sca", "gca", "touches"),
        *(
            per_ninety(col(name), nineties).alias(f"{name}_p90")
            for name in PER_90_STATS
        ),
        zero_if_null(finite_or_null(col("gls") - col("xg"))).alias("gls_minus_xg"),
        zero_if_null(finite_or_null(col("ast") - col("xag"))).alias("ast_minus_xag"),
        *passthrough_cols,
    )


def build_h2h_features(master: DataFrame, club_seasons: DataFrame) -> DataFrame:
    """Build player features joined with the club's head-to-head record, which defaults to 0.

    Unlike in `features`, null stats stay null.
    """
    nineties = col("minutes") / MATCH_MINUTES
    rates = [
        when(nineties > 0, col(name) / nineties).otherwise(0).alias(f"{name}_p90")
        for name in ("xg", "xag")
    ]
    return lookup(master, club_seasons, ["season", "squad"]).select(
        *_ID_COLUMNS,
        position_group(col("pos")).alias("position"),
        "starts",
        "minutes",
        nineties.alias("nineties"),
        *("gls", "ast", "crdy", "crdr"),
        *rates,
        (col("gls") - col("xg")).alias("gls_minus_xg"),
        (col("ast") - col("xag")).alias("ast_minus_xag"),
        *(zero_if_null(name).alias(name) for name in CLUB_RECORD_COLUMNS),
    )


def get_latest_season(df: DataFrame) -> str | None:
    """Return the latest season in `df`. Used as a literal, it lets later scans prune the others."""
    return df.agg(F.max("season")).first()[0]


def upsert_master(target: DataFrame, updates: DataFrame) -> DataFrame:
    """Upsert the non-null stats from `updates` into `target`, recording each row's `action`.

    Both inputs must have one row per key. Inserted rows have no `stat_id` yet.
    """
    incoming = updates.select(
        struct(*SEASON_KEY).alias("key"), struct(*UPSERT_STATS).alias("new")
    )
    existing = target.select(struct(*SEASON_KEY).alias("key"), "stat_id", *STAT_COLUMNS)
    merged = {name: coalesce(col("new")[name], col(name)) for name in UPSERT_STATS}
    action = (
        when(col("stat_id").isNull(), "inserted")
        .when(array(*merged.values()) == array(*UPSERT_STATS), "kept")
        .otherwise("updated")
    )
    return existing.join(incoming, "key", "full").select(
        "stat_id",
        "key.*",
        *(merged.get(name, col(name)).alias(name) for name in STAT_COLUMNS),
        action.alias("action"),
    )
