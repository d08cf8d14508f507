"""Expressions for extracting artist names from pasted text and normalizing them."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from lyricmill.functions.strings import contains_any, trim_white_space

# Punctuation ignored when comparing artist names.
IGNORED_PUNCTUATION = "\".'-"

# Case-sensitive phrases that mark a line of a ranking page as boilerplate.
PAGE_BOILERPLATE = ("The ", "added", "listed on")

# Character lengths used to distinguish names from prose, ranks and page fragments.
MAX_NAME_LENGTH = 39
MIN_PAGE_NAME_LENGTH = 4
RANK_PREFIX_WIDTH = len("01 - ")


def is_name_candidate(
    line: Column, clutter: Sequence[str] = PAGE_BOILERPLATE
) -> Column:
    """Check whether a web page line looks like a name: short, with no digits or boilerplate."""
    return (
        F.length(line).between(MIN_PAGE_NAME_LENGTH, MAX_NAME_LENGTH)
        & ~line.rlike(r"\p{Nd}")
        & ~contains_any(line, clutter)
    )


def is_short_line(line: Column, max_length: int = MAX_NAME_LENGTH) -> Column:
    """Check whether a line is non-empty and at most `max_length` characters long."""
    return F.length(line).between(1, max_length)


def follows_rank_line(position: Column) -> Column:
    """Check whether a 0-based position holds a name in a list of alternating ranks and names."""
    return position % 2 != 0


def strip_rank_prefix(item: Column, width: int = RANK_PREFIX_WIDTH) -> Column:
    """Strip a fixed-width rank prefix such as "01 - ". Shorter items become the empty string."""
    return F.substr(item, F.lit(width + 1))


def split_name_list(text: Column) -> Column:
    """Split on commas and line breaks and drop empty items. Items are not trimmed."""
    return F.array_remove(F.split(text, r"[,\r\n]"), "")


def normalize_name(name: Column) -> Column:
    """Convert a name to its roster form: lowercase, without ignored punctuation, not trimmed."""
    return F.translate(F.lower(name), IGNORED_PUNCTUATION, "")


def artist_key(name: Column) -> Column:
    """Return the normalized, trimmed name used as the join key for rosters, catalog and searches."""
    return trim_white_space(normalize_name(name))
