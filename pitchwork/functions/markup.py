"""Parse saved HTML with Spark's built-in string functions, so page data never leaves the JVM.

An element is represented by its markup, from its start tag up to its end tag, so searches can be
chained. Searches skip over comments, scripts and complete tags, so markup embedded in them never
matches. Selectors are defined in `markup_patterns`.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    array_join,
    array_position,
    array_repeat,
    arrays_zip,
    coalesce,
    concat,
    exists,
    flatten,
    format_string,
    get,
    greatest,
    isnull,
    least,
    lit,
    lower,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    reverse,
    sequence,
    size,
    sort_array,
    struct,
    substring,
    transform,
    when,
    zip_with,
)

from pitchwork.functions import markup_patterns as patterns
from pitchwork.functions.arrays import bind, first_where
from pitchwork.functions.entities import decode_entities
from pitchwork.functions.markup_patterns import TAG, tag, up_to, with_attribute
from pitchwork.functions.text import (
    regexp_extract_or_null,
    null_if_empty,
    normalize_whitespace,
)


def elements(markup: Column, selector: str) -> Column:
    """Return all elements matching `selector` at any nesting depth, in document order.

    An element with no end tag ends where the next match starts.
    """

    def extract_elements(segments: Column) -> Column:
        # Fast path: each element usually closes before the next starts, so skip tag matching.
        shallow = transform(
            segments,
            lambda seg: regexp_extract_or_null(seg, patterns.shallow_element()),
        )
        fast_path = bind(
            shallow, lambda matches: when(~exists(matches, isnull), matches)
        )
        return coalesce(fast_path, _match_elements(segments, selector))

    return bind(_split_segments(markup, selector), extract_elements)


def first_element(markup: Column, selector: str) -> Column:
    """Return the first element matching `selector`, or null."""
    return bind(
        regexp_extract_or_null(markup, rf"(?s)\A{up_to(selector)}(.+)"),
        lambda rest: coalesce(_leading_element(rest), rest),
    )


def first_with_id(candidates: Column, element_id: Column) -> Column:
    """Return the first element in `candidates` whose id equals `element_id`, or null."""
    return first_where(
        candidates, lambda element: attribute(element, "id") == element_id
    )


def start_tags(markup: Column, selector: str) -> Column:
    """Return the start tags matching `selector`. These are sufficient for `attribute` lookups."""
    return regexp_extract_all(markup, lit(rf"\G{up_to(selector)}({TAG})"), 1)


def inside(element: Column) -> Column:
    """Return the inner HTML of `element`, so searches do not match the element itself."""
    return regexp_extract(element, rf"(?s)\A{TAG}(.*)", 1)


def find_section_by_heading(markup: Column, heading: str) -> Column:
    """Return the closest div enclosing the first leaf div whose text is `heading`, or null."""

    def find_section(pieces: Column) -> Column:
        def is_heading(piece: Column, index: Column) -> Column:
            is_leaf = _is_end_tag(get(pieces, index + 1)) & piece.rlike(
                patterns.CHILDLESS
            )
            return when(is_leaf, text(piece) == heading)

        def get_parent(position: Column) -> Column:
            preceding = reverse(F.slice(pieces, 1, position - 1))
            start_flags = transform(preceding, lambda piece: ~_is_end_tag(piece))
            tail = F.slice(
                pieces, position - 1 - _first_unpaired(start_flags), size(pieces)
            )
            return when(position > 0, bind(tail, _join_until_end_tag))

        return bind(
            array_position(transform(pieces, is_heading), True).cast("int"), get_parent
        )

    return bind(_split_segments(markup, patterns.paired_tag("div")), find_section)


def comments(markup: Column) -> Column:
    """Return the contents of all HTML comments, in document order."""
    pattern = rf"\G{up_to('<!--')}<!--({patterns.COMMENT_TEXT})-->"
    return regexp_extract_all(markup, lit(pattern), 1)


def links(markup: Column) -> Column:
    """Return all hyperlinks as an array of (href, link_text), in document order."""
    anchors = _split_segments(markup, with_attribute("href", name="a"), tag("/?a"))
    return transform(
        anchors,
        lambda anchor: struct(
            decode_entities(attribute(anchor, "href")).alias("href"),
            text(anchor).alias("link_text"),
        ),
    )


def tables(markup: Column, selector: str = tag("table")) -> Column:
    """Return tables matching `selector`, in document order. A nested table truncates its parent."""
    return _split_segments(markup, selector, tag("/?table"))


def table_rows(table: Column) -> Column:
    """Parse a table into an array of (in_header, cells, spans) with each cell's text and colspan.

    `spans` is null for rows with no colspan. See `by_position`.
    """

    def parse_rows(section: Column) -> Column:
        in_header = substring(section, 1, len("<thead")).rlike("(?i)<thead")
        return transform(
            _split_segments(section, tag("tr"), tag("/?tr")),
            lambda row: struct(in_header.alias("in_header"), *_cells_and_spans(row)),
        )

    return flatten(
        transform(_split_segments(table, tag("table|/?thead|tbody|tfoot")), parse_rows)
    )


def by_position(row: Column, width: Column | None = None) -> Column:
    """Expand colspans in a `table_rows` row, repeating each cell's text once per spanned column.

    Callers that only need the first `width` columns can pass it to cap the expansion.
    """

    def append_cell(acc: Column, cell: Column) -> Column:
        remaining = lit(width) - size(acc)
        return concat(acc, array_repeat(cell["text"], least(cell["span"], remaining)))

    cells = arrays_zip(row["cells"].alias("text"), row["spans"].alias("span"))
    expanded = aggregate(cells, array().cast("array<string>"), append_cell)
    return when(row["spans"].isNull(), row["cells"]).otherwise(expanded)


def attribute(element: Column, name: str) -> Column:
    """Return an attribute's raw value from the element's start tag, or null if it is absent."""
    return regexp_extract_or_null(
        element, rf"\A{with_attribute(name)}{patterns.ATTRIBUTE_VALUE}"
    )


def text(element: Column) -> Column:
    """Extract visible text, decoding entities and normalizing whitespace; null if empty."""
    return null_if_empty(
        normalize_whitespace(
            decode_entities(regexp_replace(element, patterns.NOT_TEXT, ""))
        )
    )


def _split_segments(markup: Column, start: str, stop: str | None = None) -> Column:
    """Extract segments from each `start` tag up to the next `stop` tag (default: next `start`)."""
    return regexp_extract_all(markup, lit(patterns.stretch(start, stop or start)), 1)


def _cells_and_spans(row: Column) -> tuple[Column, Column]:
    cells = regexp_extract_all(row, lit(patterns.next_cell()), 1)
    texts = transform(
        cells,
        lambda cell: when(cell.startswith("<"), text(cell)).when(cell != "", cell),
    )
    spans = transform(
        cells, lambda cell: greatest(attribute(cell, "colspan").try_cast("int"), lit(1))
    )
    return texts.alias("cells"), when(row.rlike("(?i)colspan"), spans).alias("spans")


def _match_elements(segments: Column, selector: str) -> Column:
    """Return the element starting at each segment, matching tags in one pass per tag name."""

    def with_index(index: Column, element: Column) -> Column:
        resolved = coalesce(element, get(segments, index))
        return struct(index.alias("place"), resolved.alias("element"))

    def match_empty(index: Column) -> Column:
        return with_index(
            index,
            regexp_extract_or_null(get(segments, index), patterns.empty_element()),
        )

    def match_all(names: Column) -> Column:
        def match_by_name(name: Column) -> Column:
            pieces = _split_at_tags(array_join(segments, ""), name)
            closed = bind(pieces, lambda bound: _closed_elements(bound, selector))
            return zip_with(
                _indexes_where(names, lambda x: x == name), closed, with_index
            )

        paired = flatten(transform(array_distinct(array_compact(names)), match_by_name))
        empty = transform(_indexes_where(names, isnull), match_empty)
        return sort_array(concat(paired, empty))["element"]

    return bind(transform(segments, lambda seg: lower(_start_tag_name(seg))), match_all)


def _closed_elements(pieces: Column, selector: str) -> Column:
    """Return the element for each matching start tag in `_split_at_tags` output; null if unclosed.

    A tag's depth is derived from its index and its rank among the start or end tags. After sorting
    by depth, each start tag is immediately followed by its end tag, if it has one.
    """

    def index_tags(
        predicate: Callable[[Column], Column], depth_fn: Callable[..., Column]
    ) -> Column:
        return transform(
            _indexes_where(pieces, predicate),
            lambda index, rank: struct(
                depth_fn(index, rank).alias("depth"), index.alias("at")
            ),
        )

    def get_ranges(sorted_tags: Column) -> Column:
        def get_range(start: Column, index: Column) -> Column:
            next_tag = get(sorted_tags, index + 1)
            last = when(next_tag["depth"] == start["depth"], next_tag["at"] - 1)
            return struct(start["at"].alias("first"), last.alias("last"))

        return transform(sorted_tags, get_range)

    def concat_range(bounds: Column) -> Column:
        indexes = sequence(bounds["first"], bounds["last"])
        return array_join(transform(indexes, lambda index: get(pieces, index)), "")

    starts = index_tags(
        lambda piece: ~_is_end_tag(piece), lambda index, rank: 2 * rank - index
    )
    ends = index_tags(_is_end_tag, lambda index, rank: index - 2 * rank - 1)
    matched_ranges = F.filter(
        bind(sort_array(concat(starts, ends)), get_ranges),
        lambda bounds: get(pieces, bounds["first"]).rlike(rf"\A{selector}"),
    )
    return transform(sort_array(matched_ranges), concat_range)


def _start_tag_name(markup: Column) -> Column:
    """Return the name of the leading start tag if it requires an end tag, otherwise null."""
    return regexp_extract_or_null(markup, patterns.opened_name())


def _split_at_tags(markup: Column, name: Column) -> Column:
    """Split `markup` into segments that each begin with a start or end tag named `name`."""
    tag_pattern = patterns.paired_tag("%1$s")
    pattern = format_string(patterns.stretch(tag_pattern, tag_pattern), name)
    return regexp_extract_all(markup, pattern, 1)


def _indexes_where(values: Column, predicate: Callable[[Column], Column]) -> Column:
    return array_compact(transform(values, lambda value, i: when(predicate(value), i)))


def _leading_element(markup: Column) -> Column:
    """Return the element at the start of `markup`, or null if it is unclosed.

    A static pattern handles the common case. The fallback builds a pattern for the specific tag
    name and matches start and end tags by counting.
    """
    name = _start_tag_name(markup)
    return coalesce(
        regexp_extract_or_null(markup, patterns.shallow_element()),
        regexp_extract_or_null(markup, patterns.empty_element()),
        when(name.isNotNull(), bind(_split_at_tags(markup, name), _join_until_end_tag)),
    )


def _join_until_end_tag(pieces: Column) -> Column:
    """Concatenate `pieces` (split on one tag name) up to the first piece's matching end tag."""
    end_flags = transform(F.slice(pieces, 2, size(pieces)), _is_end_tag)
    return array_join(F.slice(pieces, 1, _first_unpaired(end_flags) + 1), "")


def _is_end_tag(piece: Column) -> Column:
    return piece.startswith("</")


def _first_unpaired(flags: Column) -> Column:
    """Return the index of the first true flag not balanced by a preceding false flag."""
    indexes = _indexes_where(flags, lambda flag: flag)
    return get(F.filter(indexes, lambda index, rank: index == 2 * rank), 0)
