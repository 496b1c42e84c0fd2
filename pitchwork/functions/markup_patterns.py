"""Java regular expressions used by `markup` to parse HTML.

A *selector* is a pattern that matches at the '<' of each start tag it selects, regardless of tag
case or attribute quoting. All repeated groups use possessive quantifiers, which avoids
backtracking and stack growth on long pages.
"""

from __future__ import annotations

import re

_ANY_NAME = r"[a-zA-Z][^\s/>]*+"
_ATTRIBUTE = r"""[^\s/>=]++(?:\s*+=\s*+(?:"[^"]*+"|'[^']*+'|[^\s>]*+))?+"""
_TAG_REST = r"""(?:[^>=]+|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+>"""

# Matches any start or end tag. A '>' inside a quoted value does not end the tag.
TAG = rf"<[/!?]?[a-zA-Z]{_TAG_REST}"

# Matches the optional '=value' after an attribute name and captures the value.
ATTRIBUTE_VALUE = r"""(?:\s*+=\s*+["']?+((?<=")[^"]*+|(?<=')[^']*+|[^\s>]*+))?"""

COMMENT_TEXT = r"(?:[^-]+|-(?!->))*+"
_COMMENT = rf"<!--{COMMENT_TEXT}(?:-->|\z)"
_SCRIPT = "|".join(
    rf"<(?i:{name})(?=[\s/>])(?:[^<]+|<(?!/(?i:{name})[\s/>]))*+"
    for name in ("script", "style")
)

# Matches non-visible content. The most common case is tried first: a tag that has no attribute
# values and cannot open a script or style block.
NOT_TEXT = rf"<(?:/|(?![sS]))[a-zA-Z][^>=]*>|{_COMMENT}|{_SCRIPT}|{TAG}"

# Matches a start tag with no other tags after it.
CHILDLESS = rf"\A(?!</){TAG}(?:[^<]+|{_COMMENT}|(?!{TAG})<)*+\z"

# Matches words separated by single spaces, with no markup or entities.
_CLEAN_TEXT = r"(?U:[^\s<&]+(?: [^\s<&]+)*+)?+"

# Void elements (no end tag), as defined by the HTML standard.
_VOID_NAMES = "area|base|br|col|embed|hr|img|input|link|meta|source|track|wbr"


def tag(name: str = _ANY_NAME) -> str:
    """Build a selector for elements whose tag name matches the regex `name`."""
    return rf"<(?i:{name})(?=[\s/>])"


def with_attribute(attribute: str, *values: str, name: str = _ANY_NAME) -> str:
    """Build a selector for elements with `attribute`, optionally restricted to `values`."""
    attr_pattern = rf"(?i:{attribute})(?=[\s/>=])"
    selector = rf"{tag(name)}(?:[\s/]++|(?!{attr_pattern}){_ATTRIBUTE})*+{attr_pattern}"
    if not values:
        return selector
    value = "(?:" + "|".join(map(re.escape, values)) + ")"
    return rf"""{selector}\s*+=\s*+(?:"{value}"|'{value}'|{value}[\s>])"""


def with_class(css_class: str, name: str = _ANY_NAME) -> str:
    """Build a selector for elements whose class list contains the exact token `css_class`."""
    css_class = re.escape(css_class)
    quoted = "|".join(
        rf"{quote}(?:[^{quote}]*\s)?{css_class}[\s{quote}]" for quote in "\"'"
    )
    return (
        rf"{with_attribute('class', name=name)}\s*+=\s*+(?:{quoted}|{css_class}[\s>])"
    )


def paired_tag(name: str) -> str:
    """Build a regex for a complete start or end tag named `name`, excluding self-closing tags."""
    return rf"{tag(f'/?{name}')}(?!/>){_TAG_REST}(?<![\s\"']/>)"


def opening_tag(name: str) -> str:
    """Build a regex for a complete start tag named `name` that requires an end tag."""
    return rf"(?!</|{tag(_VOID_NAMES)}){paired_tag(name)}"


def opened_name() -> str:
    """Build a regex capturing the name of a leading start tag that requires an end tag."""
    return rf"\A(?={opening_tag(_ANY_NAME)})<([\w:-]++)[\s/>]"


def empty_element() -> str:
    """Build a regex capturing a leading void or self-closing element."""
    return rf"\A(?!{opening_tag(_ANY_NAME)})({TAG})"


def up_to(stop: str) -> str:
    """Build a regex consuming markup up to the next `stop` outside tags, comments and scripts."""
    return rf"(?:[^<]+|(?!{stop})(?:{NOT_TEXT}|<))*+"


def stretch(start: str, stop: str) -> str:
    """Build a regex capturing from the next `start` tag up to `stop`, after the previous match."""
    return rf"\G{up_to(start)}({TAG}{up_to(stop)})"


def shallow_element() -> str:
    """Build a regex capturing a leading element with at most one level of same-name nesting."""
    name_backref = r"\k<name>"
    opening = opening_tag(name_backref)
    closing = rf"(?=</){paired_tag(name_backref)}"
    between = up_to(paired_tag(name_backref))
    content = rf"{between}(?:{opening}{between}{closing}{between})*+"
    return rf"\A((?=<(?<name>[\w:-]++)){opening}{content}){closing}"


def next_cell() -> str:
    """Build a regex capturing the next table cell after the previous match.

    Most cells span one column and contain only clean text, which is captured directly and needs no
    further processing. For all other cells, the capture begins with the cell's start tag.
    """
    cell, end = tag("t[dh]"), tag("/?t[dh]")
    no_colspan = rf"<t[dh]>|(?={cell})(?!{with_attribute('colspan')}){TAG}"
    text_prefix = rf"\s*+(?>{no_colspan})(?={_CLEAN_TEXT}</[tT][dhDH]>)"
    element_prefix = rf"{up_to(cell)}(?={TAG})"
    return rf"\G(?>{text_prefix}|{element_prefix})((?={cell}){TAG}{up_to(end)}|{_CLEAN_TEXT})"
