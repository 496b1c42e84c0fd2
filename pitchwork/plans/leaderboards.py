"""Rankings and percentiles for comparing players within a season and position."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, get, percentile_approx, when

from pitchwork.operators.picking import top_per_key
from pitchwork.plans.player_seasons import PER_90_STATS, has_enough_minutes

PERCENTILES = {"p10": 0.1, "p50": 0.5, "p90": 0.9, "p99": 0.99}

# A quantile's rank error is at most the group size divided by this value.
_QUANTILE_ACCURACY = 2000


def rank_by_xg_difference(features: DataFrame, top_n: int) -> DataFrame:
    """Return the `top_n` xG overperformers and underperformers per season and position."""
    margin = F.round("gls_minus_xg", 6)
    eligible_players = features.where(has_enough_minutes() & (margin != 0)).withColumns(
        {"margin": margin, "direction": when(margin > 0, "over").otherwise("under")}
    )
    group_keys = ["season", "position", "direction"]
    leaders = top_per_key(
        eligible_players,
        group_keys,
        [F.abs("margin").desc(), "stat_id"],
        top_n,
        "margin_rank",
    )
    return leaders.select(
        *group_keys, "margin_rank", "stat_id", "player", "squad", "gls", "xg", "margin"
    )


def estimate_rate_quantiles(features: DataFrame) -> DataFrame:
    """Compute approximate percentiles of each per-90 rate from sketches merged across tasks."""
    rate_columns = [f"{name}_p90" for name in PER_90_STATS]
    quantiles = percentile_approx(
        "value", list(PERCENTILES.values()), _QUANTILE_ACCURACY
    )
    return (
        features.where(has_enough_minutes())
        .unpivot(["season", "position"], rate_columns, "metric", "value")
        .groupBy("season", "position", "metric")
        .agg(count("*").alias("players"), quantiles.alias("marks"))
        .withColumns(
            {name: get("marks", index) for index, name in enumerate(PERCENTILES)}
        )
        .drop("marks")
    )
