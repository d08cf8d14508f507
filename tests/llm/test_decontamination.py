"""Test spaced-seed matching against brute-force alignment of every document and benchmark item."""

from __future__ import annotations

import itertools
import random
import re

import pytest

from lyricmill.llm.decontamination import (
    SpacedSeeds,
    contamination_report,
    find_overlaps,
)
from tests.llm.corpora import EDGE_CASE_ROWS, generate_text, table, get_texts_by_id
from tests.support import assert_rows_equal, get_physical_plan, collect_sorted_tuples

ITEMS_SCHEMA = "item_id bigint, text string"


def find_overlap_offsets(document: list[str], item: list[str]) -> list[int]:
    offsets = []
    for offset in range(-len(item), len(document)) if len(item) >= 7 else ():
        aligned = dict(enumerate(document, -offset))
        matches = [aligned.get(pos) == word for pos, word in enumerate(item)]
        if max(sum(matches[start : start + 13]) for start in range(len(item))) >= min(
            len(item), 11
        ):
            offsets.append(offset)
    return offsets


def test_overlap_tolerates_two_substitutions_but_not_three(spark):
    item = [f"word{index}" for index in range(13)]
    substitutions = [
        *itertools.combinations(range(13), 2),
        *itertools.combinations(range(13), 3),
    ]
    documents = [
        (
            doc_id,
            "Ah "
            + ",".join(
                "X" if n in changed_positions else w.upper() for n, w in enumerate(item)
            ),
        )
        for doc_id, changed_positions in enumerate(substitutions)
    ]
    overlaps_df = find_overlaps(
        table(spark, documents), table(spark, [(1, " ".join(item))], ITEMS_SCHEMA)
    )
    expected = []
    for doc_id, changed_positions in enumerate(substitutions[:78]):
        matched_positions = [
            pos + 1 for pos in range(13) if pos not in changed_positions
        ]
        expected.append((doc_id, 1, 1, matched_positions[0], matched_positions[-1], 11))
    assert_rows_equal(overlaps_df, expected)


@pytest.mark.usefixtures("no_broadcasts")
def test_finds_all_alignments_in_repetitive_texts_without_broadcast(spark):
    rng = random.Random(2)
    documents, items = (
        [rng.choices("ab", k=rng.randrange(length_limit)) for _ in range(40)]
        for length_limit in (40, 22)
    )
    expected = [
        (doc_id, item_id, offset)
        for (doc_id, document), (item_id, item) in itertools.product(
            enumerate(documents), enumerate(items)
        )
        for offset in find_overlap_offsets(document, item)
    ]
    overlaps_df = find_overlaps(
        table(spark, list(enumerate(map(" ".join, documents)))),
        table(spark, list(enumerate(map(" ".join, items))), ITEMS_SCHEMA),
    )
    assert len(expected) > 50
    assert_rows_equal(overlaps_df.select("doc_id", "item_id", "shift"), expected)


def test_report_handles_edge_cases_without_python_udfs(spark):
    longest_doc_suffix = " ".join(generate_text(30_000, 3).split()[-20:])
    items = [
        (1, longest_doc_suffix),
        (1, longest_doc_suffix),
        (None, generate_text(15, 1)),
        (2, None),
        (3, "one"),
    ]
    report_df = contamination_report(
        table(spark, EDGE_CASE_ROWS), table(spark, items, ITEMS_SCHEMA)
    )
    overlap_lengths = {2**40: 20, 8: 15, 10: 15}
    expected = [
        (n, n in overlap_lengths, int(n in overlap_lengths), overlap_lengths.get(n, 0))
        for n in get_texts_by_id(EDGE_CASE_ROWS)
    ]
    assert sorted(collect_sorted_tuples(report_df)) == expected
    assert not re.search("Python|Pandas|Arrow", get_physical_plan(report_df))


@pytest.mark.parametrize("masks", [("#######",), ("-##",), ()])
def test_rejects_masks_that_could_miss_an_overlap(masks):
    with pytest.raises(ValueError, match="mask"):
        SpacedSeeds(masks)
