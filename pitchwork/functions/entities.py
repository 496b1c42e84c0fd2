"""Decode HTML entities such as '&eacute;' and '&#233;'."""

from __future__ import annotations

import json
import sys
from functools import cache
from html.entities import html5

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    conv,
    from_json,
    lit,
    lpad,
    regexp_extract_all,
    substring,
    transform,
    translate,
    try_element_at,
    unhex,
    when,
)

from pitchwork.functions.arrays import bind
from pitchwork.functions.text import regexp_extract_or_null

_ENTITY = r"&(?:#[0-9]++;?|#[xX][0-9a-fA-F]++;?|[a-zA-Z][a-zA-Z0-9]*+(?:;|(?!=)))"

# Per the HTML standard, numeric entities in this range map to Windows-1252 characters.
_WINDOWS_CODES = bytes(range(0x80, 0xA0))


def decode_entities(encoded: Column) -> Column:
    """Decode named and numeric HTML entities, leaving unknown named entities unchanged."""

    def decode(source: Column) -> Column:
        fragments = regexp_extract_all(source, lit(f"{_ENTITY}|&|[^&]+"), 0)
        decoded = array_join(transform(fragments, _decode_fragment), "")
        return when(source.contains("&"), decoded).otherwise(source)

    return bind(encoded, decode)


def _decode_fragment(piece: Column) -> Column:
    hex_digits = regexp_extract_or_null(piece, r"\A&#[xX]0*([0-9a-fA-F]{1,6});?\z")
    code_point = coalesce(
        conv(hex_digits, 16, 10), regexp_extract_or_null(piece, "#([0-9]+)")
    )
    return (
        when(
            piece.startswith("&#"), bind(code_point.try_cast("int"), _decode_code_point)
        )
        .when(piece.startswith("&"), coalesce(_decode_named_entity(piece), piece))
        .otherwise(piece)
    )


def _decode_code_point(point: Column) -> Column:
    """Return the character for a code point, or the replacement character if it is invalid."""
    is_valid = point.between(1, sys.maxunicode) & ~point.between(0xD800, 0xDFFF)
    character = translate(
        F.decode(unhex(lpad(F.hex(point), 8, "0")), "UTF-32"),
        _WINDOWS_CODES.decode("latin-1"),
        _WINDOWS_CODES.decode("cp1252", "replace"),
    )
    return when(is_valid, character).otherwise("\N{REPLACEMENT CHARACTER}")


def _decode_named_entity(entity: Column) -> Column:
    """Decode a named entity, returning null if it is unknown."""
    by_initial = from_json(
        lit(_entities_by_initial()), "map<string,map<string,string>>"
    )
    return try_element_at(try_element_at(by_initial, substring(entity, 2, 1)), entity)


@cache
def _entities_by_initial() -> str:
    """Return named entities as JSON, grouped by first letter since Spark map lookups are O(n)."""
    groups: dict[str, dict[str, str]] = {}
    for name, characters in html5.items():
        groups.setdefault(name[0], {})[f"&{name}"] = characters
    return json.dumps(groups)
