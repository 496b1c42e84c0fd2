"""Point-in-time matching of captured URLs against a blocklist and allowlist.

Uses only built-in Spark functions. A pattern is a domain, optionally followed by a path; it also
matches subdomains and everything below that path. Matching ignores scheme, credentials, port,
query, fragment, case, percent-encoding and empty path segments.

Timestamps are bucketed by day to limit skew: a window over a pattern's full history has at most
one row per day, and a capture is joined only to the candidate entries for its fetch day.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    array_remove,
    coalesce,
    col,
    concat_ws,
    explode,
    floor,
    lead,
    least,
    lit,
    lower,
    max_by,
    regexp_extract,
    replace,
    sequence,
    size,
    split,
    struct,
    try_url_decode,
    unix_micros,
)

from pitchwork.llm.steps import join_results
from pitchwork.operators.joins import salted_lookup
from pitchwork.sources.scratch import materialize

BLOCK, ALLOW, REMOVE = "block", "allow", "remove"

# In ascending priority, to break ties between entries with the same pattern and timestamp.
_ACTIONS = [REMOVE, ALLOW, BLOCK]

_URL = (
    r"^\s*+(?:[a-z][a-z0-9+.-]*+://|//)?+(?:[^/\\?#]*@)?"
    r"(\[[^\]/]*+\]|[^/\\?#:\s]*+)(?::\d*+)?([^?#\s]*+)"
)
_MICROSECONDS_PER_DAY = 86_400_000_000
_PATTERN_DAY_KEY = ["pattern", "day"]


def validity_intervals(entries: DataFrame) -> DataFrame:
    """Return (pattern, action, category, valid_from, valid_to) for each block or allow entry.

    `entries` has `pattern`, `action`, `category`, `listed_at` and `expires_at`. An entry is valid
    from `listed_at` until it expires or is superseded by the pattern's next entry, which may be a
    `remove`. `valid_to` is exclusive, and null means open-ended. Timestamp ties are broken by
    action (block, then allow, then remove) and then by latest expiry. Entries without a domain,
    a timestamp or a known action are ignored.
    """
    labels, segments = _split_url(col("pattern"))
    listed_at = col("listed_at").cast("timestamp")
    expires_at = col("expires_at").cast("timestamp")
    action = lower("action")
    priority = array_position(lit(_ACTIONS), action)
    entry = struct(
        priority,
        expires_at.isNull(),
        expires_at.alias("expires"),
        action.alias("action"),
        "category",
    )
    changes = (
        entries.where((size(labels) > 0) & listed_at.isNotNull() & (priority > 0))
        .groupBy(
            _build_pattern(labels, segments).alias("pattern"),
            listed_at.alias("valid_from"),
        )
        .agg(F.max(entry).alias("entry"))
        .withColumn("day", _epoch_day(col("valid_from")))
    )
    day_window = Window.partitionBy("pattern").orderBy("day")
    next_change_by_day = changes.groupBy(*_PATTERN_DAY_KEY).agg(
        lead(F.min("valid_from")).over(day_window).alias("on_a_later_day")
    )
    next_same_day = lead("valid_from").over(
        Window.partitionBy(*_PATTERN_DAY_KEY).orderBy("valid_from")
    )
    return (
        changes.join(next_change_by_day, _PATTERN_DAY_KEY)
        .withColumn("valid_to", least(next_same_day, "on_a_later_day", "entry.expires"))
        .select("pattern", "entry.action", "entry.category", "valid_from", "valid_to")
        .where(
            (col("action") != REMOVE) & _before_end(col("valid_from"), col("valid_to"))
        )
    )


def flag_blocked_captures(
    captures: DataFrame,
    entries: DataFrame,
    *,
    url_column: str = "url",
    time_column: str = "fetched_at",
) -> DataFrame:
    """Add `list_entry`, the best match from `validity_intervals`, and a `blocked` flag.

    Among the entries valid at fetch time, the longest domain takes precedence, then the longest
    path. A capture with no match, no parseable URL or no timestamp gets a null entry and is not
    blocked. All input rows are preserved, including duplicates; existing columns with those two
    names are replaced.
    """
    intervals = materialize(validity_intervals(entries))
    join_keys = {"url": col(url_column), "time": col(time_column).cast("timestamp")}
    candidates = _candidate_patterns(
        captures.select(*(join_keys[name].alias(name) for name in join_keys)), intervals
    )
    key_counts = materialize(candidates.groupBy(*_PATTERN_DAY_KEY).count())
    time, entry = col("time"), col("entry")
    best_matches = (
        salted_lookup(
            candidates,
            _entries_by_day(intervals, key_counts),
            _PATTERN_DAY_KEY,
            "inner",
            sizes=key_counts,
        )
        .where((entry["valid_from"] <= time) & _before_end(time, entry["valid_to"]))
        .groupBy(*join_keys)
        .agg(max_by(entry, struct("labels", "segments")).alias("list_entry"))
    )
    joined = join_results(captures, best_matches, join_keys)
    return joined.withColumn("blocked", col("list_entry")["action"].eqNullSafe(BLOCK))


def _candidate_patterns(captures: DataFrame, intervals: DataFrame) -> DataFrame:
    """Return (url, time, day, pattern, labels, segments) for each pattern a capture could match.

    Patterns with more labels or segments than any listed pattern cannot match and are skipped.
    """
    max_depths = intervals.select(
        *(F.max(size(part)) for part in _split_url(col("pattern")))
    ).first()
    max_labels, max_segments = (lit(depth or 0) for depth in max_depths)
    host, path = _split_url(col("url"))
    labels = col("labels")
    segments = col("segments")
    pattern = _build_pattern(
        F.slice("host", -labels, labels), F.slice("path", 1, segments)
    )
    return (
        captures.where(col("time").isNotNull())
        .withColumns({"host": host, "path": path})
        .withColumn("labels", _explode_range(least(size("host"), max_labels)))
        .where(labels > 0)
        .withColumn("segments", _explode_range(least(size("path"), max_segments)))
        .withColumns({"day": _epoch_day(col("time")), "pattern": pattern})
        .drop("host", "path")
    )


def _entries_by_day(intervals: DataFrame, lookup_keys: DataFrame) -> DataFrame:
    """Return (pattern, day, entry) for intervals starting each day, plus the latest earlier one."""
    new_entries = intervals.select(
        "pattern",
        _epoch_day(col("valid_from")).alias("day"),
        struct("*").alias("entry"),
    )
    day_window = Window.partitionBy("pattern").orderBy("day")
    preceding_days = day_window.rowsBetween(Window.unboundedPreceding, -1)
    forward_filled = (
        new_entries.unionByName(
            lookup_keys.select(*_PATTERN_DAY_KEY), allowMissingColumns=True
        )
        .groupBy(*_PATTERN_DAY_KEY)
        .agg(max_by("entry", "entry.valid_from").alias("entry"))
        .withColumn("entry", F.last("entry", ignorenulls=True).over(preceding_days))
        .where(col("entry").isNotNull())
    )
    return forward_filled.unionByName(new_entries)


def _split_url(url: Column) -> tuple[Column, Column]:
    """Split a URL into lowercase host labels and path segments."""

    def extract_parts(group: int, separator: str) -> Column:
        raw = regexp_extract(lower(coalesce(url, lit(""))), _URL, group)
        decoded = try_url_decode(replace(raw, lit("+"), lit("%2b")))
        return array_remove(split(lower(coalesce(decoded, raw)), separator), "")

    return extract_parts(1, r"\."), extract_parts(2, r"[/\\]")


def _build_pattern(labels: Column, segments: Column) -> Column:
    return concat_ws("/", concat_ws(".", labels), segments)


def _explode_range(last: Column) -> Column:
    return explode(sequence(lit(0), last))


def _epoch_day(time: Column) -> Column:
    """Return days since the Unix epoch in UTC, regardless of the session time zone."""
    return floor(unix_micros(time) / _MICROSECONDS_PER_DAY)


def _before_end(time: Column, end: Column) -> Column:
    return end.isNull() | (time < end)
