"""Tests that long pasted lists and rosters are split into ordered chunks of bounded size."""

from __future__ import annotations

from lyricmill.operators.pasted_lists import LINES_PER_CHUNK
from lyricmill.operators.rosters import NAMES_PER_PART
from lyricmill.plans import rosters
from tests.support import Warehouse, assert_rows_equal

NAMES = [f"n{i:06}" for i in range(NAMES_PER_PART + 2)]
LONG_TABLES = {
    "roster_files": [(1, "rosters/rock.txt", ",".join(reversed(NAMES)))],
    "pasted_lines": [
        (1, "rock", "plain", LINES_PER_CHUNK - 1, "a"),
        (1, "rock", "plain", 0, "b"),
        (1, "rock", "prose", LINES_PER_CHUNK, ""),
        (1, "rock", "plain", 2 * LINES_PER_CHUNK, ""),
        (1, "rock", "numbered", 10 * LINES_PER_CHUNK, "001. d,002. c"),
    ],
}


def test_long_pasted_list_is_summarized_in_chunks(spark, tmp_path):
    chunks_df = rosters.pasted_list_summary(
        spark, Warehouse.create(tmp_path, **LONG_TABLES).path
    )
    expected = [(0, 2, 2, "b,a"), (1, 1, 0, ""), (2, 1, 1, ""), (10, 1, 2, "d,c")]
    assert_rows_equal(chunks_df, [(1, "rock", *chunk) for chunk in expected])


def test_long_roster_is_exported_in_parts(spark, tmp_path):
    parts_df = rosters.export_rosters(
        spark, Warehouse.create(tmp_path, **LONG_TABLES).path
    )
    expected = enumerate([NAMES[:NAMES_PER_PART], NAMES[NAMES_PER_PART:]])
    assert_rows_equal(
        parts_df, [("rock", i, len(part), ",".join(part)) for i, part in expected]
    )
