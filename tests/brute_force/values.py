"""Helpers for parsing cell values and selecting rows."""

import math
import re
from datetime import date


def number(text):
    cleaned = (text or "").strip().replace(",", "")
    try:
        value = float(cleaned)
    except ValueError:
        return None
    return (
        value
        if math.isfinite(value) and set(cleaned) <= set("0123456789+-.eE")
        else None
    )


def day(text):
    text = (text or "").strip()
    iso = re.fullmatch(r"(\d{4})-(\d\d)-(\d\d)", text)
    day_first = re.fullmatch(r"(\d\d?)/(\d\d?)/(\d{4})", text)
    if not iso and not day_first:
        return None
    try:
        return date(*map(int, iso.groups() if iso else reversed(day_first.groups())))
    except ValueError:
        return None


def first(items):
    return next(iter(items), None)


def get_cell(columns, cells, column_name):
    return first(
        value for column, value in zip(columns, cells) if column == column_name
    )


def get_latest_pages(pages, key):
    """Return the most recently fetched page for each key."""
    sorted_pages = sorted(pages, key=lambda page: (page.fetched_at, page.page_id))
    return {key(page): page for page in sorted_pages}
