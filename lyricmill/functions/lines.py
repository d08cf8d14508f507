"""Expressions for splitting lyrics into lines, filtering out markup and counting sections."""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from lyricmill.functions.arrays import let
from lyricmill.functions.strings import NON_SPACE, SPACE

# Keywords that mark a short line as a section heading.
SECTION_WORDS = (
    "verse",
    "chorus",
    "hook",
    "couplet",
    "pont",
    "intro",
    "outro",
    "refrain",
    "bridge",
    "interlude",
    "instrumental",
    "guitar solo",
)

# The file, group and record separators: line breaks that the regex class \R does not cover.
_SEPARATOR_CONTROLS = "\x1c\x1d\x1e"

MIN_SECTION_LINES = 3


@dataclass(frozen=True)
class LineRules:
    """Rules that determine which lines of a song count as lyrics.

    Attributes:
        section_words: lowercase keywords that mark a heading.
        heading_words: the maximum number of words in a heading.
        whole_words: match whole words only, so that "verse" does not match "universe".
        paired_brackets: require both brackets to mark an annotation, not just the closing one.
        drop_empty: also drop the empty lines between stanzas.
    """

    section_words: tuple[str, ...] = SECTION_WORDS
    heading_words: int = 5
    whole_words: bool = False
    paired_brackets: bool = False
    drop_empty: bool = False


DEFAULT_RULES = LineRules()


def split_lines(text: Column) -> Column:
    """Split on Unicode line breaks, ignoring a trailing one. Null and "" yield no lines."""
    text = F.coalesce(text, F.lit(""))
    for separator in _SEPARATOR_CONTROLS:
        # Use a vertical tab, since a line feed could form CRLF with a preceding carriage return.
        text = F.replace(text, F.lit(separator), F.lit("\x0b"))

    def drop_trailing_empty(parts: Column) -> Column:
        ends_with_break = F.element_at(parts, -1) == ""
        return F.slice(parts, 1, F.size(parts) - ends_with_break.cast("int"))

    return let(F.split(text, r"\R"), drop_trailing_empty)


def valid_lines(lines: Column, rules: LineRules = DEFAULT_RULES) -> Column:
    """Keep only the lyric lines, preserving their order."""
    return F.filter(lines, lambda line: is_lyric_line(line, rules))


def is_lyric_line(line: Column, rules: LineRules = DEFAULT_RULES) -> Column:
    """Return false for section headings, bracketed annotations and whitespace-only lines."""
    is_blank = line.rlike(rf"\A{SPACE}{'*' if rules.drop_empty else '+'}\z")
    is_annotation = _is_bracketed(line, "[]", rules) | _is_bracketed(line, "()", rules)
    return ~(is_blank | is_annotation | _is_heading(line, rules))


def count_sections(lines: Column, rules: LineRules = DEFAULT_RULES) -> Column:
    """Count the verses and choruses in a song's unfiltered lines.

    A section is an empty line, an optional bracketed heading and three non-empty lines. Each
    line is encoded as one character (empty, heading or text), and a regex counts the sections
    in the resulting string.
    """

    def classify_line(line: Column) -> Column:
        return (
            F.when(line == "", "e")
            .when(_is_bracketed(line, "[]", rules), "h")
            .otherwise("t")
        )

    line_types = F.array_join(F.transform(lines, classify_line), "")
    return F.regexp_count(line_types, F.lit(f"eh?+[ht]{{{MIN_SECTION_LINES}}}"))


def _is_bracketed(line: Column, brackets: str, rules: LineRules) -> Column:
    opening, closing = brackets
    has_closing = line.contains(closing)
    return (
        has_closing & line.contains(opening) if rules.paired_brackets else has_closing
    )


def _is_heading(line: Column, rules: LineRules) -> Column:
    if not rules.section_words:
        return F.lit(False)
    keyword_regex = "|".join(re.escape(word) for word in rules.section_words)
    if rules.whole_words:
        keyword_regex = rf"(?<!\p{{L}})(?:{keyword_regex})(?!\p{{L}})"
    # Check the word count first: it is much cheaper than keyword search and rules out most lines.
    too_long_regex = (
        rf"\A{SPACE}*+(?:{NON_SPACE}++{SPACE}++){{{rules.heading_words}}}{NON_SPACE}"
    )
    return ~line.rlike(too_long_regex) & F.lower(line).rlike(keyword_regex)
