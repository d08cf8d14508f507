"""Test the jobs on sample and empty tables, and the pipeline stages on edge-case rows."""

from __future__ import annotations

import zlib
from concurrent.futures import ThreadPoolExecutor

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from lyricmill import cli
from lyricmill.llm import queries, queries_sql
from lyricmill.llm.__main__ import JOBS, run_and_report
from lyricmill.scratch import materialize
from tests.llm.corpora import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_ROWS,
    generate_text,
    table,
    get_texts_by_id,
)
from tests.support import (
    create_arrow_table,
    assert_rows_equal,
    read_parquet_output,
    collect_sorted_tuples,
)

SCHEMAS = {
    "documents": DOCUMENTS_SCHEMA,
    "labels": "doc_id bigint, toxic int",
    "benchmark": "item_id bigint, text string",
    "pages": "page_id bigint, url string, html string",
    "conversations": "conv_id bigint, turn bigint, role string, text string",
}


def write_tables(data_dir, **tables) -> str:
    for name, schema in SCHEMAS.items():
        pq.write_table(
            create_arrow_table(tables.get(name, []), schema),
            data_dir / f"{name}.parquet",
        )
    return str(data_dir)


@pytest.fixture(scope="module")
def corpus(sample) -> dict[str, pa.Table]:
    return {name: pq.read_table(sample.folder / f"{name}.parquet") for name in SCHEMAS}


@pytest.mark.parametrize(
    "job, sql",
    [
        (queries.archive_pages, queries_sql.ARCHIVED_PAGES),
        (queries.exact_duplicates, queries_sql.EXACT_DUPLICATES),
    ],
    ids=["archive", "exact duplicates"],
)
def test_job_matches_reference_sql(spark, sample, corpus, job, sql):
    sample.assert_matches(job(spark, sample.path), sql, **corpus)


def test_language_model_beats_unigram_baseline_on_held_out_texts(spark, sample, corpus):
    doc_ids = corpus["documents"]["doc_id"].to_pylist()
    folds = pa.table(
        {
            "doc_id": doc_ids,
            "held_out": [zlib.crc32(b"%d" % n) % 5 == 1 for n in doc_ids],
        }
    )
    scores_df = materialize(queries.language_model_scores(spark, sample.path), "scores")
    sample.assert_matches(
        scores_df.drop("score"), queries_sql.UNIGRAM_SCORES, folds=folds, **corpus
    )
    unigram_score, score = (
        scores_df.filter("held_out").groupBy().sum("base_score", "score").first()
    )
    assert unigram_score < score < 0


def test_toxicity_classifier_generalises_to_held_out_documents(spark, sample, corpus):
    scores = queries.toxicity_scores(spark, sample.path).toArrow()
    assert scores.num_rows == corpus["documents"].num_rows
    held_out_rows = [
        row
        for row in corpus["labels"].join(scores, "doc_id").to_pylist()
        if row["held_out"]
    ]
    error_count = sum(row["predicted"] != row["toxic"] for row in held_out_rows)
    assert error_count <= sum(row["toxic"] for row in held_out_rows) / 2


def test_empty_tables_give_empty_results(spark, tmp_path):
    data_dir = write_tables(tmp_path)
    jobs = JOBS.values()
    with ThreadPoolExecutor(4) as pool:
        results = pool.map(
            lambda job: job(spark, data_dir).collect(), [corpus_pipeline.run, *jobs]
        )
        assert list(results) == [[]] * 11


def test_cli_writes_report_and_token_files(spark, tmp_path):
    data_dir = write_tables(tmp_path, documents=[(7, None)])
    argv = ["export_token_ids", "--input", data_dir, "--output", data_dir]
    cli.main(argv, JOBS, run_and_report)
    report = read_parquet_output(spark, tmp_path / "export_token_ids")
    assert_rows_equal(report, [(7, 0, 1, zlib.crc32(b"\1\0\0\0"))])
    assert len(list(tmp_path.glob("token_files/*/*.arrows"))) == 1


def test_each_stage_drops_only_targeted_rows_and_preserves_edge_cases(spark, tmp_path):
    # The insult is synthetic test data.
    labelled_rows = [
        (n, generate_text(40, n) + " you numbskull" * (n % 4 == 0))
        for n in range(100, 200)
    ]
    labels = [(n, int(n % 4 == 0)) for n, _ in labelled_rows]
    benchmark = [(1, generate_text(20, 6))]
    data_dir = write_tables(
        tmp_path, documents=labelled_rows, labels=labels, benchmark=benchmark
    )
    injected_rows = [
        (20, generate_text(50, 4) + " you numbskull"),
        (21, generate_text(900, 5)),
        (22, generate_text(901, 5)),
        (23, f"{generate_text(50, 7)} {generate_text(20, 6)}"),
    ]
    dropped_ids_by_stage = {
        "toxicity": {20},
        "exact_dedup": {2, 6, 10},
        "near_dedup": {3, 22},
        "decontamination": {23},
    }

    documents_df, expected = table(
        spark, EDGE_CASE_ROWS + injected_rows
    ), get_texts_by_id(EDGE_CASE_ROWS + injected_rows)
    *filter_stages, (_, pack) = corpus_pipeline.STAGES
    for name, stage in filter_stages:
        filtered_df = materialize(stage(spark, documents_df, data_dir), name)
        expected = {
            doc_id: text
            for doc_id, text in expected.items()
            if doc_id not in dropped_ids_by_stage[name]
        }
        rows = collect_sorted_tuples(filtered_df.select("doc_id", "text"))
        assert (
            filtered_df.dtypes == documents_df.dtypes
            and len(rows) == len(expected)
            and get_texts_by_id(rows) == expected
        )
        documents_df = filtered_df
    assert {
        row.doc_id for row in pack(spark, documents_df, data_dir).collect()
    } == expected.keys()
