"""Detect and redact credentials using only built-in Spark functions.

A credential consists of parts: an identifier, a secret and an endpoint. High-confidence parts are
always reported. Others, such as a user name or a random-looking token, are reported only if a
complementary part occurs nearby in the same scope: a secret needs an identifier or an endpoint,
and vice versa. A scope ends at a blank line or a line that starts with `[`.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    decode,
    encode,
    explode,
    flatten,
    floor,
    get,
    greatest,
    length,
    lit,
    make_valid_utf8,
    posexplode,
    regexp_count,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    zip_with,
)

from pitchwork.llm.steps import (
    join_results,
    unique_column_name,
    select_keyed_texts,
    text_key,
)
from pitchwork.sources.scratch import materialize

IDENTIFIER = "identifier"
SECRET = "secret"
ENDPOINT = "endpoint"
REDACTED = "[REDACTED]"


@dataclass(frozen=True)
class CredentialRule:
    """A regex rule that detects one kind of credential part.

    Attributes:
        pattern: Detection regex. Matches are leftmost, non-overlapping and never span a line break.
        clues: Prefilter substrings. A text containing none of them cannot match and is skipped.
        certain: Regex that marks a match as high-confidence, so it needs no complementary part.
        plausible: Regex that a match must satisfy to count as a candidate.
    """

    name: str
    role: str
    pattern: str
    clues: tuple[str, ...] = ("",)
    certain: str | None = None
    plausible: str = ""


_ASSIGNMENT_PATTERN = r"""["']?\x20*[:=]\x20*["']?"""
_ASSIGNMENT_OPERATORS = (":", "=")

# Rule order breaks ties when sorting parts with the same start offset.
CREDENTIAL_RULES = (
    CredentialRule(
        "assign",
        SECRET,
        rf"(?i)(password|passwd|secret|token|api_?key){_ASSIGNMENT_PATTERN}([A-Za-z0-9+/_.=-]+)",
        _ASSIGNMENT_OPERATORS,
        certain=r"""^[^:=]*+[:=]\x20*+["']?+.{6}""",
    ),
    CredentialRule("access", IDENTIFIER, r"AKIA[A-Z0-9]{16,}", ("AKIA",), certain=""),
    CredentialRule("hex", SECRET, r"[0-9a-f]{24,}", certain=""),
    CredentialRule(
        "login",
        IDENTIFIER,
        rf"(?i)(?<![a-z])(?:user(?:_?name)?|login|(?:client|account|app|key)_?id){_ASSIGNMENT_PATTERN}"
        r"[\w.@-]{3,}",
        _ASSIGNMENT_OPERATORS,
    ),
    CredentialRule(
        "phrase",
        SECRET,
        rf"""(?i)(?<![a-z])(?:pwd|pass(?:phrase)?|key|auth){_ASSIGNMENT_PATTERN}[^\s"',;&]{{4,}}""",
        _ASSIGNMENT_OPERATORS,
    ),
    CredentialRule(
        "random",
        SECRET,
        r"""(?<![^\s"'(,:])[A-Za-z0-9+_-][A-Za-z0-9+/_-]{31,}={0,2}""",
        plausible=r"^(?=.*[a-z])(?=.*[A-Z]).*[0-9]",
    ),
    CredentialRule("userinfo", SECRET, r"(?<=://)[^\s:/@]++:[^\s/@]++(?=@)", ("://",)),
    CredentialRule(
        "url",
        ENDPOINT,
        r"(?<![a-z])[a-z][a-z0-9+]{1,15}://(?:[^\s/@]++@)?[\w-]++[\w.-]*+(?::\d++)?",
        ("://",),
    ),
    CredentialRule(
        "host",
        ENDPOINT,
        rf"(?i)(?<![a-z])(?:host(?:name)?|server){_ASSIGNMENT_PATTERN}[\w.-]{{3,}}",
        _ASSIGNMENT_OPERATORS,
    ),
)

_SCOPE_BREAK = r"\n[\x20\t\r]*+(?=[\n\[])"
_DOCUMENT_KEY = ["id", "version"]


def scan_credentials(
    documents: DataFrame,
    *,
    reach: int = 200,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Add a `credentials` array with (kind, role, start, end, certain, linked) per detected part.

    Offsets are in code points, zero-based and end-exclusive. Parts are sorted by start offset, then
    by `CREDENTIAL_RULES` order. `linked` is true if a complementary part is within `reach`
    characters in the same scope. Null or empty text yields an empty array. Input rows are preserved
    regardless of their ids, except that an existing `credentials` column is overwritten.
    """
    part = struct("kind", "role", "start", "end", "certain", "linked").alias("part")
    sorted_parts = sort_array(collect_list(struct("start", "kind_no", part)))
    detections = (
        _find_credential_parts(
            select_keyed_texts(documents, id_column, text_column), reach
        )
        .groupBy(*_DOCUMENT_KEY)
        .agg(sorted_parts["part"].alias("credentials"))
    )
    scanned = join_results(documents, detections, text_key(id_column, text_column))
    return scanned.withColumn("credentials", coalesce("credentials", array()))


def redact_credentials(
    documents: DataFrame,
    *,
    replacement: str = REDACTED,
    reach: int = 200,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Replace every part that `scan_credentials` reports with `replacement`.

    Overlapping or adjacent parts are merged into one span. All rows and columns are preserved, and
    texts without credentials, including nulls, are unchanged.
    """
    document_window = Window.partitionBy(*_DOCUMENT_KEY).orderBy("start", "kind_no")
    previous_max_end = F.max("end").over(
        document_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    starts_new_span = col("covered").isNull() | (col("start") > col("covered"))
    gap = struct(coalesce("covered", lit(0)).alias("first"), col("start").alias("end"))
    trailing_gap = struct(
        F.max("end").alias("first"), lit(None).cast("bigint").alias("end")
    )
    gaps_column = unique_column_name()
    document_gaps = (
        _find_credential_parts(
            select_keyed_texts(documents, id_column, text_column), reach
        )
        .withColumn("covered", previous_max_end)
        .groupBy(*_DOCUMENT_KEY)
        .agg(
            array_append(
                sort_array(collect_list(when(starts_new_span, gap))), trailing_gap
            ).alias(gaps_column)
        )
    )
    redacted = array_join(
        _extract_spans(make_valid_utf8(text_column), col(gaps_column)), replacement
    )
    text = when(col(gaps_column).isNull(), col(text_column)).otherwise(redacted)
    scanned = join_results(documents, document_gaps, text_key(id_column, text_column))
    return scanned.withColumn(text_column, text).drop(gaps_column)


def _find_credential_parts(texts: DataFrame, reach: int) -> DataFrame:
    """Return the candidates that are `certain` or `linked`.

    The range join is implemented as an equi-join on bins of `reach` characters (at least 32).
    Matches of one rule never overlap, so each bin stays small however many the document has.
    """
    candidates = materialize(_find_candidates(texts))
    is_secret = col("role") == SECRET

    def explode_bins(margin: int) -> Column:
        lower = greatest(col("start") - margin, lit(0))
        upper = col("end") + margin
        return explode(
            sequence(*(floor(offset / max(reach, 32)) for offset in (lower, upper)))
        )

    binned_candidates = candidates.select(
        *_DOCUMENT_KEY,
        "scope",
        "start",
        "end",
        is_secret.alias("secret"),
        explode_bins(0).alias("stretch"),
    )
    other = col("other")
    join_conditions = [
        *(
            col(name).eqNullSafe(other[name])
            for name in (*_DOCUMENT_KEY, "scope", "stretch")
        ),
        is_secret != other["secret"],
        other["start"] <= col("end") + reach,
        other["end"] >= col("start") - reach,
    ]
    return (
        candidates.withColumn("stretch", explode_bins(reach))
        .join(
            binned_candidates.select(struct("*").alias("other")),
            join_conditions,
            "left",
        )
        .groupBy(*candidates.columns)
        .agg((count(other) > 0).alias("linked"))
        .where(col("certain") | col("linked"))
    )


def _find_candidates(texts: DataFrame) -> DataFrame:
    """Return (id, version, kind_no, kind, role, certain, start, end, scope) per plausible match.

    Spark's regex functions do not return the offsets of all matches, so offsets and scopes are
    computed as cumulative sums over the matches and the gaps before them.
    """
    text = col("text")

    def extract_matches(rule: CredentialRule) -> Column:
        passes_prefilter = reduce(
            or_, (text.contains(substring) for substring in rule.clues)
        )
        return when(passes_prefilter, regexp_extract_all(text, lit(rule.pattern), 0))

    def build_match_metadata(rule_index: int, rule: CredentialRule) -> Column:
        def build_match_struct(match: Column, gap: Column) -> Column:
            is_certain = (
                lit(False) if rule.certain is None else match.rlike(rule.certain)
            )
            return struct(
                lit(rule_index).alias("kind_no"),
                is_certain.alias("certain"),
                match.rlike(rule.plausible).alias("plausible"),
                length(match).alias("length"),
                length(gap).alias("gap"),
                regexp_count(gap, lit(_SCOPE_BREAK)).alias("breaks"),
            )

        match_structs = zip_with(
            rule.name, split(text, rule.pattern), build_match_struct
        )
        return when(size(rule.name) > 0, match_structs).otherwise(array())

    cumulative_window = Window.partitionBy(*_DOCUMENT_KEY, "kind_no").orderBy("pos")
    end = F.sum(col("gap") + col("length")).over(cumulative_window)
    return (
        texts.withColumn("text", make_valid_utf8(text))
        .withColumns({rule.name: extract_matches(rule) for rule in CREDENTIAL_RULES})
        .select(
            *_DOCUMENT_KEY,
            posexplode(
                concat(
                    *map(
                        build_match_metadata,
                        range(len(CREDENTIAL_RULES)),
                        CREDENTIAL_RULES,
                    )
                )
            ),
        )
        .select(*_DOCUMENT_KEY, "pos", "col.*")
        .distinct()
        .withColumns({"end": end, "scope": F.sum("breaks").over(cumulative_window)})
        .where("plausible")
        .select(
            *_DOCUMENT_KEY,
            "kind_no",
            get(lit([rule.name for rule in CREDENTIAL_RULES]), "kind_no").alias("kind"),
            get(lit([rule.role for rule in CREDENTIAL_RULES]), "kind_no").alias("role"),
            "certain",
            (col("end") - col("length")).alias("start"),
            "end",
            "scope",
        )
    )


def _extract_spans(text: Column, spans: Column) -> Column:
    """Extract each span of `text` from `first` to `end`; a null `end` means the end of the text.

    A substring on a string column scans from the start, which is quadratic for many spans. The text
    is encoded as UTF-32 once and bound to a lambda variable, so each span is a plain byte slice.
    """

    def slice_spans(utf32_bytes: Column) -> Column:
        def decode_span(span: Column) -> Column:
            start_byte = 4 * span["first"]
            end_byte = coalesce(4 * span["end"], length(utf32_bytes))
            span_bytes = F.substring(
                utf32_bytes,
                (start_byte + 1).cast("int"),
                (end_byte - start_byte).cast("int"),
            )
            # The decoder strips one leading byte-order mark, so prepend one to keep the span intact.
            return decode(
                concat(lit("\ufeff".encode("utf-32-be")), span_bytes), "UTF-32"
            )

        return transform(spans, decode_span)

    return flatten(transform(array(encode(text, "UTF-32")), slice_spans))
