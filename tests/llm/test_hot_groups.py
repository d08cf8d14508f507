"""Test the operators on a skewed corpus (half the texts are identical) without broadcast joins."""

from __future__ import annotations

import pytest

from lyricmill.llm.decontamination import contamination_report
from lyricmill.llm.exact_dedup import DigestIndex
from lyricmill.llm.simhash import cluster_fingerprints
from lyricmill.llm.suffix_index import SuffixIndex
from lyricmill.sources.outputs import Output
from tests.llm.corpora import generate_text, table
from tests.support import assert_rows_equal, create_dataframe

pytestmark = pytest.mark.usefixtures("no_broadcasts")

COPIES = range(1, 120, 2)
OTHERS = range(0, 120, 2)
DUPLICATE_TEXT = generate_text(80, 1)
ROWS = [(n, DUPLICATE_TEXT) for n in COPIES] + [
    (n, generate_text(80, 100 + n)) for n in OTHERS
]


def test_exact_duplicates_form_one_group(spark, tmp_path):
    decisions_df = DigestIndex(Output(spark, str(tmp_path))).add(table(spark, ROWS))
    expected = [(n, 1, len(COPIES)) for n in COPIES] + [(n, n, 1) for n in OTHERS]
    assert_rows_equal(decisions_df.select("doc_id", "keep_id", "group_size"), expected)


def test_duplicate_fingerprints_cluster_with_near_duplicate(spark):
    rows = [(n, 0b111) for n in COPIES] + [(0, 0), (2, -1)]
    clusters_df = cluster_fingerprints(
        create_dataframe(spark, rows, "doc_id bigint, fingerprint bigint")
    )
    assert_rows_equal(
        clusters_df, [(n, 0b111, 0) for n in COPIES] + [(0, 0, 0), (2, -1, 2)]
    )


def test_flags_every_duplicate_of_contaminated_document(spark):
    item = " ".join(DUPLICATE_TEXT.split()[10:17])
    benchmark_df = create_dataframe(spark, [(1, item)], "item_id bigint, text string")
    report_df = contamination_report(table(spark, ROWS), benchmark_df)
    assert_rows_equal(
        report_df.select("doc_id", "contaminated"), [(n, n in COPIES) for n, _ in ROWS]
    )


def test_each_duplicate_of_long_text_yields_one_repeated_span(spark, tmp_path):
    index = SuffixIndex(Output(spark, str(tmp_path)))
    documents_df = table(spark, ROWS)
    index.add(documents_df, "all")
    assert_rows_equal(
        index.repeated_spans(documents_df),
        [(n, 0, len(DUPLICATE_TEXT.encode())) for n in COPIES],
    )
