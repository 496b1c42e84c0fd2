"""Entity resolution for players and clubs whose names and ids differ across sources."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_join,
    array_sort,
    coalesce,
    col,
    collect_list,
    count,
    lit,
    regexp_replace,
    size,
    struct,
    when,
)

from pitchwork.functions.football import zero_if_null
from pitchwork.functions.text import normalize_name, normalize_whitespace
from pitchwork.operators.columns import union_all, with_computed
from pitchwork.operators.components import connected_components
from pitchwork.operators.joins import lookup, salted_lookup
from pitchwork.operators.picking import first_per_key
from pitchwork.sources.scratch import materialize

# Sources may add a legal-form suffix or a country-code prefix to a club's name.
_CLUB_SUFFIX_PATTERN = r" (?:fc|afc|cf|f c)\z"
_COUNTRY_CODE_PATTERN = r"(?U)\A\s*[a-z]{2,3}\s+(?=\S)"


def link_to_season_rows(directory: DataFrame, season_rows: DataFrame) -> DataFrame:
    """Match each directory player to a season row by club and normalized name.

    If several rows match, select the one with the most minutes. `candidates` counts the matches.
    """
    join_keys = ["name", "team_name"]
    named_rows = (
        with_computed(season_rows, name=normalize_name(col("player")))
        .select("name", col("squad").alias("team_name"), "minutes", "stat_id")
        .where(col("name") != "")
    )
    order = [col("minutes").isNull(), -col("minutes"), "stat_id"]
    best_candidates = first_per_key(named_rows, join_keys, order, candidates=count("*"))
    return lookup(
        directory.withColumn("name", normalize_name(col("full_name"))),
        best_candidates,
        join_keys,
    ).select(
        "player_id",
        "full_name",
        "team_name",
        zero_if_null("candidates").alias("candidates"),
        "stat_id",
    )


def resolve_player_identities(appearances: DataFrame) -> DataFrame:
    """Map each player id to the lowest id and the number of ids belonging to the same person.

    Ids that share a club and normalized name are linked transitively. Each id gets an edge only
    to the lowest id for its club and name, rather than to every other id.
    """
    join_keys = ["team", "name"]
    aliases = materialize(
        appearances.select("player_id", "team", "player_name")
        .distinct()
        .select("player_id", "team", normalize_name(col("player_name")).alias("name"))
    )
    non_empty_aliases = aliases.where(col("name") != "")
    min_ids = non_empty_aliases.groupBy(*join_keys).agg(
        F.min("player_id").alias("lowest")
    )
    edges = salted_lookup(non_empty_aliases, min_ids, join_keys, "inner").select(
        "player_id", "lowest"
    )
    components = connected_components(edges).toDF("player_id", "person_id")
    duplicate_counts = components.groupBy("person_id").count()
    resolved_ids = lookup(
        aliases.select("player_id").distinct(), components, ["player_id"]
    ).withColumn("person_id", coalesce("person_id", "player_id"))
    return salted_lookup(
        resolved_ids, duplicate_counts, ["person_id"], sizes=duplicate_counts
    ).select("player_id", "person_id", (zero_if_null("count") + 1).alias("group_size"))


def build_club_aliases(
    curated_names: DataFrame, names_by_source: Mapping[str, DataFrame]
) -> DataFrame:
    """Map each club spelling to a canonical name, as (alias, team, rule, sources, mentions).

    `curated_names` and each DataFrame in `names_by_source` have a single string column. Spellings
    that differ only in case, accents, punctuation, spacing or a trailing 'FC' resolve to the same
    club. Its canonical name is the curated one, or else the spelling used by the most sources.

    Real names can start with what looks like a country code ('de Graaf'), so the prefix is
    stripped only if the name occurs in a single source and the remainder matches a higher-ranked
    club. Curated names always map to themselves. There is no fuzzy matching, because a false
    match would assign one club's history to another.
    """
    alias = col("alias")
    spellings = materialize(
        union_all(
            names.toDF("alias").withColumn("source", lit(source))
            for source, names in {"squads": curated_names, **names_by_source}.items()
        )
        .dropna()
        .groupBy("alias", "source")
        .count()
        .groupBy("alias")
        .agg(
            array_sort(collect_list("source")).alias("sources"),
            F.sum("count").alias("mentions"),
        )
        .withColumns(
            {
                "listed": array_contains("sources", "squads"),
                "key": _normalize_club_name(alias),
                "bare_key": _normalize_club_name(
                    regexp_replace(alias, _COUNTRY_CODE_PATTERN, "")
                ),
            }
        )
    )
    is_uncurated = ~col("listed")
    source_count = size("sources")
    sort_key = struct(
        (is_uncurated & (source_count == 1)).alias("doubtful"),
        is_uncurated,
        -source_count,
        -col("mentions"),
        alias.alias("team"),
    )
    clubs = (
        spellings.where(col("key") != "")
        .groupBy("key")
        .agg(F.min(sort_key).alias("club"))
    )
    matched = lookup(spellings, clubs, ["key"])
    matched = lookup(matched, clubs.toDF("bare_key", "bare"), ["bare_key"])

    keep_original = col("listed") | col("club").isNull()
    has_country_code = col("club.doubtful") & (col("bare") < col("club"))
    team = (
        when(keep_original, alias)
        .when(has_country_code, col("bare.team"))
        .otherwise(col("club.team"))
    )
    rule = (
        when(team == alias, "same")
        .when(has_country_code, "country_code")
        .otherwise("spelling")
    )
    return matched.select(
        "alias",
        team.alias("team"),
        rule.alias("rule"),
        array_join("sources", ",").alias("sources"),
        "mentions",
    )


def with_canonical_club_names(
    df: DataFrame, aliases: DataFrame, *columns: str
) -> DataFrame:
    """Replace club names in `columns` with the canonical names from `build_club_aliases`."""
    replacements = aliases.where(col("alias") != col("team")).select("alias", "team")
    original = canonicalized = materialize(df)
    for name in columns:
        key_counts = original.groupBy(name).count()
        canonicalized = (
            salted_lookup(
                canonicalized,
                replacements.toDF(name, "chosen"),
                [name],
                sizes=key_counts,
            )
            .withColumn(name, coalesce("chosen", name))
            .drop("chosen")
        )
    return canonicalized


def _normalize_club_name(name: Column) -> Column:
    normalized = normalize_whitespace(
        regexp_replace(normalize_name(name), r"[^\p{L}\p{N}]+", " ")
    )
    return regexp_replace(normalized, _CLUB_SUFFIX_PATTERN, "")
