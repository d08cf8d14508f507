"""Test the digest index against in-memory deduplication of normalised texts."""

from __future__ import annotations

import hashlib
import re

from lyricmill.llm.exact_dedup import DigestIndex
from lyricmill.sources.outputs import Output
from tests.llm.corpora import EDGE_CASE_ROWS, table, get_texts_by_id
from tests.support import (
    assert_rows_equal,
    create_dataframe,
    get_physical_plan,
    stopping_at,
)


def test_deduplicates_edge_cases_and_large_duplicate_groups(spark, tmp_path):
    rows = EDGE_CASE_ROWS + [
        (100 + n, "same\n" * (1 + n % 2) + " text") for n in range(40)
    ]
    texts = {
        doc_id: re.sub(r"[ \t-\r]+", " ", text)
        for doc_id, text in get_texts_by_id(rows).items()
    }
    expected = []
    for doc_id, text in texts.items():
        matching_ids = [other_id for other_id in texts if texts[other_id] == text]
        digest = hashlib.sha256(text.encode()).digest()
        expected.append(
            (
                doc_id,
                matching_ids[0],
                len(matching_ids),
                doc_id == matching_ids[0],
                digest,
            )
        )
    index = DigestIndex(Output(spark, str(tmp_path / "it's an index")))
    assert_rows_equal(index.add(table(spark, rows), batches=2), expected)


def test_index_stays_consistent_after_interruption_rerun_and_compaction(
    spark, tmp_path
):
    def add_documents(rows):
        index = DigestIndex(Output(spark, str(tmp_path / "index")), buckets=3)
        return index.add(table(spark, rows)).select("doc_id", "keep_id")

    assert_rows_equal(add_documents([(5, "a"), (6, "b")]), [(5, 5), (6, 6)])
    with stopping_at("index"):
        add_documents([(0, "c")])
    next_batch = [(1, "a"), (2, "c"), (3, "c")]
    expected = [(1, 5), (2, 2), (3, 2)]
    assert_rows_equal(add_documents(next_batch), expected)
    store = DigestIndex(Output(spark, str(tmp_path / "index"))).store
    store.compact(buckets=4)
    assert (len(store.runs()), store.buckets) == (1, 4)
    assert_rows_equal(add_documents(next_batch), expected)
    assert store.read().count() == 3


def test_sort_merge_anti_join_shuffles_only_new_data(spark, tmp_path):
    store = DigestIndex(Output(spark, str(tmp_path))).store
    for digest in (b"a", b"b"):
        store.append(
            create_dataframe(spark, [(digest, 1)], "digest binary, keep_id bigint")
        )
    unseen_df = store.unseen(
        create_dataframe(spark, [(b"a",), (b"b",), (b"c",)], "digest binary")
    )
    plan = get_physical_plan(unseen_df)
    assert (
        len(re.findall("SortMergeJoin.*LeftAnti", plan)) == 2
        and plan.count("Exchange") == 1
    )
    assert_rows_equal(unseen_df, [(b"c",)])
