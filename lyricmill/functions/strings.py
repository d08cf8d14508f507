"""General-purpose string expressions. Lengths are always counted in code points."""

from __future__ import annotations

import operator
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

# Regex classes for Unicode whitespace and its complement. Java's \s covers ASCII only.
SPACE = r"\p{IsWhite_Space}"
NON_SPACE = r"\P{IsWhite_Space}"

# Characters with the Unicode White_Space property.
WHITE_SPACE = (
    "\t\n\x0b\x0c\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009"
    "\u200a\u2028\u2029\u202f\u205f\u3000"
)

TEXT_SUFFIX = ".txt"


def trim_white_space(text: Column) -> Column:
    """Trim Unicode whitespace, including no-break spaces, from both ends."""
    return F.btrim(text, F.lit(WHITE_SPACE))


def contains_any(text: Column, terms: Iterable[str]) -> Column:
    """Check whether the text contains any of the terms as a literal substring."""
    return reduce(operator.or_, (text.contains(term) for term in terms), F.lit(False))


def is_ascii(text: Column) -> Column:
    """Check whether the text is all ASCII, i.e. every character is one byte in UTF-8."""
    return F.length(text) == F.octet_length(text)


def strip_digits(text: Column) -> Column:
    """Remove the digits 0 to 9, preserving surrounding spaces."""
    return F.regexp_replace(text, "[0-9]+", "")


def file_name(path: Column) -> Column:
    """Return the part of a path after the last slash."""
    return F.substring_index(path, "/", -1)


def folder_name(path: Column) -> Column:
    """Return the name of a file's parent directory."""
    return F.substring_index(F.substring_index(path, "/", -2), "/", 1)


def text_file_stem(path: Column) -> Column:
    """Return the file name without its ".txt" suffix, e.g. "trap" for "lists/trap.txt"."""
    return F.regexp_replace(file_name(path), r"\.txt\z", "")
