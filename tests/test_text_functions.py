"""Tests for column functions on known examples and on generated text against Python references."""

from __future__ import annotations

import csv
import re
import unicodedata
from decimal import Decimal

import pytest
from hypothesis import HealthCheck, Phase, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from lyricmill.functions import (
    choices,
    csv_fields,
    lines,
    names,
    strings,
    terms,
    titles,
    tokens,
)
from tests.dense_models import count_terms
from tests.support import apply_column_function

# One Spark job checks a whole batch of texts, so a few large examples give enough coverage.
few_large_batches = settings(
    max_examples=3,
    deadline=None,
    database=None,
    derandomize=True,
    phases=[Phase.generate],
    suppress_health_check=list(HealthCheck),
)

SONG = [
    "[Intro]",
    "first line here",
    "",
    "[Chorus]",
    "hold on (yeah)",
    "open ( only",
    "across the universe",
    "   ",
    "we cross the bridge at dawn",
    "",
    "Verse 2",
    "1) last line",
]


def text_batches(*fragments: str):
    """Return a strategy for batches of 4000 short texts concatenated from random fragments."""

    def generate_batch(rng) -> list[str]:
        return [
            "".join(rng.choices(fragments, k=rng.randrange(12))) for _ in range(4000)
        ]

    return st.randoms(use_true_random=True).map(generate_batch)


def reference_tokenize(text: str) -> list[str]:
    result = []
    delimiter_pattern = r"""[\s;@#$%&?!*()\[\]{}<>"`«»“”„‘’]|--|\.\.+|[,:](?![0-9])"""
    for raw_token in re.split(delimiter_pattern, text.lower()):
        stem = re.sub(
            r"(n't|'s|'m|'d|'ll|'re|'ve|')\Z", "", raw_token.removesuffix(".")
        )
        if stem in tokens.FUSED_WORDS:
            result += [stem[:3], stem[3:]]
        elif stem and all(unicodedata.category(char)[0] in "LN" for char in stem):
            result.append(stem)
    return result


def reference_section_count(text: str) -> int:
    song_lines = text.splitlines()
    starts = [index + 1 for index, line in enumerate(song_lines[:-1]) if not line]
    stanzas = [song_lines[start + ("]" in song_lines[start]) :][:3] for start in starts]
    return sum(len(stanza) == 3 and all(stanza) for stanza in stanzas)


def test_tokenize_known_example(spark):
    text = "I can't stop, gonna rock-n-roll 24 nights"
    assert apply_column_function(spark, tokens.tokenize, [text]) == [
        "i ca stop gon na 24 nights".split()
    ]


@few_large_batches
@given(
    text_batches(
        *" .-,:'’(7nÉ_𝐀\u0301\xa0", "can", "not", "Gonna", "n't", "'s", "'ll", " ", "ab"
    )
)
def test_tokenize_matches_reference(spark, texts):
    assert apply_column_function(spark, tokens.tokenize, texts) == [
        reference_tokenize(text) for text in texts
    ]


@few_large_batches
@given(
    text_batches(
        *"\n\r\x0b\x0c\x1c\x1d\x1e\x1f\x85\u2028\u2029 ]", *["a\n", "\n", "[b]\n"] * 4
    )
)
def test_lines_and_sections(spark, texts):
    def get_lines_and_section_count(text):
        return F.struct(
            lines.split_lines(text), lines.count_sections(lines.split_lines(text))
        )

    actual = [
        tuple(row.values())
        for row in apply_column_function(spark, get_lines_and_section_count, texts)
    ]
    assert actual == [
        (text.splitlines(), reference_section_count(text)) for text in texts
    ]


@pytest.mark.parametrize(
    "rules, kept",
    [
        (lines.LineRules(), [1, 2, 5, 8, 9]),
        (lines.LineRules(drop_empty=True), [1, 5, 8]),
        (lines.LineRules(whole_words=True), [1, 2, 5, 6, 8, 9]),
        (lines.LineRules(paired_brackets=True), [1, 2, 5, 8, 9, 11]),
        (lines.LineRules(section_words=()), [1, 2, 5, 6, 8, 9, 10]),
        (lines.LineRules(heading_words=6), [1, 2, 5, 9]),
    ],
)
def test_line_rules(spark, rules, kept):
    actual = apply_column_function(
        spark, lambda song: lines.valid_lines(song, rules), [SONG], "array<string>"
    )
    assert actual == [[SONG[index] for index in kept]]


@pytest.mark.parametrize("max_words", [1, 2, 3])
@few_large_batches
@given(text_batches("la ", "LA ", "oh ", "x ", "4", "_", "-", "é", "𝐀", "e\u0301", " "))
def test_term_counts(spark, max_words, texts):
    counts = apply_column_function(
        spark, lambda text: terms.term_counts(text, max_words), texts
    )
    pairs = [[tuple(entry.values()) for entry in entries] for entries in counts]
    assert pairs == [sorted(count_terms(text, max_words).items()) for text in texts]


def test_term_counts_does_not_truncate_long_text(spark):
    text = " ".join(f"w{number % 50_000}" for number in range(200_000))
    (counts,) = apply_column_function(spark, terms.term_counts, [text])
    assert sum(entry["occurrences"] for entry in counts) == 2 * 200_000 - 1


@pytest.mark.parametrize(
    "function, cases",
    [
        (
            names.is_name_candidate,
            {
                "Nova": True,
                "Zed": False,
                "The Owls": False,
                "the owls": True,
                "padded cell": False,
            },
        ),
        (names.is_short_line, {"": False, "a": True, "𝐀" * 39: True, "a" * 40: False}),
        (
            names.strip_rank_prefix,
            {"01 - Nova": "Nova", "01. Nova": "ova", "abcde": "", "a": ""},
        ),
        (names.split_name_list, {"a, b,,\r\nc": ["a", " b", "c"], "": [], None: None}),
        (names.normalize_name, {"K.A.Y-Z": "kayz", ' "Él\'s"': " éls", "...": ""}),
        (names.artist_key, {"\xa0- Mr. Fox\t": "mr fox", "\u3000": "", None: None}),
        (strings.text_file_stem, {"a.txt/trap.txt": "trap", "x.txt.txt": "x.txt"}),
        (strings.folder_name, {"file:/songs/punk rock/a.txt": "punk rock"}),
        (strings.strip_digits, {"b4 24 nights": "b  nights"}),
        (strings.is_ascii, {"cafe": True, "café": False, "": True}),
        (
            titles.quoted_title,
            {
                '"Low Tide" by "N":\n"x"': "Low Tide",
                'no\n"x"': None,
                '""a"': None,
                '"a\n"': None,
            },
        ),
    ],
    ids=lambda value: getattr(value, "__name__", ""),
)
def test_known_examples(spark, function, cases):
    assert apply_column_function(spark, function, cases) == list(cases.values())


@few_large_batches
@given(text_batches(*'",,a \\é', '""', '"a,b"'))
def test_csv_records_are_parsed_strictly(spark, texts):
    field_pattern = '"(?:[^"]|"")*"|[^,"]*'

    def reference_parse(text: str) -> list | None:
        if not re.fullmatch(",".join([f"(?:{field_pattern})"] * 3), text):
            return None
        return [value or None for value in next(csv.reader([text]))]

    def parse(line):
        return F.transform(csv_fields.split_record(line, 3), csv_fields.unquote)

    assert apply_column_function(spark, parse, texts) == [
        reference_parse(text) for text in texts
    ]


@few_large_batches
@given(text_batches(*"0012.-+", "e1", "E-2", "0" * 20, "214748364", "7", "8"))
def test_parse_int_accepts_only_exact_int32_values(spark, texts):
    def reference_parse_int(text: str) -> int | None:
        if not re.fullmatch(r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?", text):
            return None
        number = Decimal(text)
        return (
            int(number)
            if -(2**31) <= number < 2**31 and number == int(number)
            else None
        )

    texts = [text for text in texts if not re.search(r"[eE].\d{5}", text)]
    assert apply_column_function(spark, csv_fields.parse_int, texts) == [
        reference_parse_int(text) for text in texts
    ]


def test_majority_breaks_ties_by_smallest_value(spark):
    votes = [[3, 3, 1], [6, 2, 3], [None, None, 5], [None], []]
    assert apply_column_function(spark, choices.majority, votes, "array<int>") == [
        3,
        2,
        5,
        None,
        None,
    ]


def test_nearly_equal_scores_are_tied(spark):
    scores = [[-1.0, -1.0 + 1e-12], [-1.0, -1.0 + 1e-6], [None, -5.0], [None], []]
    assert apply_column_function(
        spark, choices.best_place, scores, "array<double>"
    ) == [0, 1, 1, -1, -1]
