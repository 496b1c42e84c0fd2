"""Parsing of saved fantasy game API responses: an HTTP status and a possibly truncated JSON body."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    concat,
    format_string,
    from_json,
    get,
    lit,
    md5,
    struct,
    when,
)
from pyspark.sql.types import ArrayType, StringType, StructField, StructType

from pitchwork.functions.arrays import bind
from pitchwork.operators.columns import with_computed

VALID, MALFORMED, THROTTLED, FAILED = OUTCOMES = (
    "valid",
    "malformed",
    "throttled",
    "failed",
)

_HTTP_OK = 200
_HTTP_TOO_MANY_REQUESTS = 429
_SENTINEL = "_seal"
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "unread",
}


def parse(fetches: DataFrame, schema: StructType) -> DataFrame:
    """Replace each fetch's `body` with its `outcome` and, for valid fetches, the parsed `reply`.

    A fetch is valid if its status is 200 and its body is a single well-formed JSON object. A field
    whose type does not match `schema` becomes null and does not invalidate the fetch.
    """
    status = col("status")
    body = col("body")
    parsed_body = col("read")
    parsed = with_computed(
        fetches, read=when(status == _HTTP_OK, _parse_json_body(body, schema))
    )
    # Reparse the few corrupt records with an empty schema to tell type errors from syntax errors.
    checked = with_computed(
        parsed,
        syntax=when(
            parsed_body["unread"].isNotNull(), _parse_json_body(body, StructType())
        ),
    )
    is_well_formed = parsed_body["is_one_object"] | col("syntax.is_one_object")
    outcome = (
        when(status == _HTTP_OK, when(is_well_formed, VALID).otherwise(MALFORMED))
        .when(status == _HTTP_TOO_MANY_REQUESTS, THROTTLED)
        .otherwise(FAILED)
    )
    reply = when(is_well_formed, parsed_body["reply"])
    return checked.withColumns({"outcome": outcome, "reply": reply}).drop(
        "body", "read", "syntax"
    )


def valid(parsed: DataFrame) -> DataFrame:
    """Return the valid fetches, without the `outcome` and `status` columns."""
    return parsed.where(col("outcome") == VALID).drop("outcome", "status")


def filter_invalid(parsed: DataFrame) -> DataFrame:
    """Return the invalid fetches, with `outcome` renamed to `problem`."""
    invalid = parsed.where(col("outcome") != VALID)
    return invalid.drop("reply").withColumnRenamed("outcome", "problem")


def _parse_json_body(body: Column, schema: StructType) -> Column:
    """Parse a JSON body into a struct of (reply, unread, is_one_object).

    `from_json` ignores text after the first value, so the body is parsed in an array between two
    sentinels. They hold the body's own hash, which it cannot contain and therefore cannot forge.
    """
    values_type = ArrayType(
        StructType([*schema.fields, StructField(_SENTINEL, StringType())])
    )
    envelope_schema = StructType().add("values", values_type).add("unread", "string")

    def parse_with_sentinels(digest: Column) -> Column:
        def unwrap(envelope: Column) -> Column:
            first, payload, last = (
                get(envelope["values"], index) for index in range(3)
            )
            is_intact = (first[_SENTINEL] == digest) & (last[_SENTINEL] == digest)
            return struct(
                struct(*(payload[name].alias(name) for name in schema.names)).alias(
                    "reply"
                ),
                envelope["unread"].alias("unread"),
                (envelope["unread"].isNull() & is_intact & payload.isNotNull()).alias(
                    "is_one_object"
                ),
            )

        sentinel = format_string(f'{{"{_SENTINEL}":"%s"}}', digest)
        parts = (
            lit('{"values":['),
            sentinel,
            lit(","),
            body,
            lit(","),
            sentinel,
            lit("]}"),
        )
        return bind(
            from_json(concat(*parts), envelope_schema, _STRICT_JSON_OPTIONS), unwrap
        )

    return bind(md5(body), parse_with_sentinels)
