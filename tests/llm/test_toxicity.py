"""Tests for the toxicity classifier. All insults are synthetic test data."""

from __future__ import annotations

import math
import random
from unittest.mock import Mock

import numpy as np
import pyarrow as pa
import pytest

from lyricmill.llm import toxicity
from lyricmill.llm.toxicity import ToxicityModel, ToxicityTrainer
from lyricmill.sources.outputs import Output
from tests.llm.corpora import EDGE_CASE_ROWS, generate_text, table, get_texts_by_id
from tests.support import collect_sorted_tuples

LABELS_SCHEMA = "doc_id bigint, toxic int"

# Synthetic text: random Greek letters, so nearly all n-grams are distinct, followed by an insult.
LONG_TOXIC_TEXT = (
    "".join(random.Random(0).choices("αβγδεζηθικλμνξοπρστυφχψω", k=5000))
    + " you numbskull"
)


def test_detects_insults_at_any_position_without_flagging_edge_cases(spark, tmp_path):
    examples = [
        (n, generate_text(40, n) + " you Numbskull" * (n % 4 == 0)) for n in range(200)
    ]
    labels = [(n, int(n % 4 == 0)) for n in range(200)] + [
        (0, 0),
        (1, None),
        (2, 7),
        (None, 1),
    ]
    trainer = ToxicityTrainer(max_fit_values=2000)
    output = Output(spark, str(tmp_path))
    trainer.fit(table(spark, examples), table(spark, labels, LABELS_SCHEMA)).save(
        output
    )

    rows = EDGE_CASE_ROWS + [
        (50, "NUMBSKULL!"),
        (51, generate_text(60_000, 4) + " you numbskull"),
    ]
    scores = dict(
        collect_sorted_tuples(ToxicityModel.load(output).score(table(spark, rows)))
    )
    assert scores.keys() == get_texts_by_id(rows).keys() and all(
        0 < s < 1 for s in scores.values()
    )
    assert {doc_id for doc_id, score in scores.items() if score >= 0.5} == {50, 51}
    assert scores[1] == scores[2] and scores[8] == scores[10]


def fit_with_long_texts(
    spark, long_texts: list[str], **trainer_kwargs
) -> ToxicityModel:
    """Fit a model on short texts, a few containing a rare insult, plus toxic `long_texts`."""
    examples = [
        (generate_text(40, n) + " du Hohlkopf" * (n < 12), int(n < 12))
        for n in range(300)
    ]
    examples += [(text, 1) for text in long_texts]
    documents = table(spark, [(n, text) for n, (text, _) in enumerate(examples)])
    labels = table(
        spark, [(n, toxic) for n, (_, toxic) in enumerate(examples)], LABELS_SCHEMA
    )
    return ToxicityTrainer(**trainer_kwargs).fit(documents, labels)


def test_duplicate_texts_do_not_change_model(spark):
    baseline = fit_with_long_texts(spark, [LONG_TOXIC_TEXT])
    with_duplicates = fit_with_long_texts(spark, [LONG_TOXIC_TEXT] * 100)
    assert len(with_duplicates.hashes) == len(baseline.hashes)
    assert (with_duplicates.hashes, with_duplicates.ratios) == (
        baseline.hashes,
        baseline.ratios,
    )
    assert [*with_duplicates.weights, with_duplicates.bias] == pytest.approx(
        [*baseline.weights, baseline.bias], abs=1e-6
    )


def test_distributed_fit_matches_single_process_fit(spark):
    single_process = fit_with_long_texts(spark, [])
    distributed = fit_with_long_texts(spark, [], max_fit_values=100)
    assert distributed.weights == pytest.approx(single_process.weights, abs=1e-6)
    assert distributed.bias == pytest.approx(single_process.bias, abs=1e-6)


XFAIL_NEAR_DUPLICATES = pytest.mark.xfail(
    strict=True,
    reason="each near copy is evidence, which weakens rare insults: 17 of 20 are found",
)


@pytest.mark.parametrize(
    "ending",
    ["", pytest.param(" {}", marks=XFAIL_NEAR_DUPLICATES)],
    ids=["copies", "near_copies"],
)
def test_detects_rare_insult_despite_heavily_duplicated_long_text(spark, ending):
    model = fit_with_long_texts(
        spark, [LONG_TOXIC_TEXT + ending.format(n) for n in range(100)]
    )
    held_out = [
        (n, generate_text(40, 1000 + n) + " du Hohlkopf" * (n < 20)) for n in range(60)
    ]
    scores = collect_sorted_tuples(model.score(table(spark, held_out)))
    assert {doc_id for doc_id, score in scores if score >= 0.5} == set(range(20))


def test_keeps_all_ngrams_meeting_evidence_threshold(spark):
    model = fit_with_long_texts(spark, [f"{LONG_TOXIC_TEXT} {n}" for n in range(100)])
    _, hashes = toxicity._distinct_ngrams(
        pa.array([LONG_TOXIC_TEXT, "du Hohlkopf"]), [8]
    )
    assert len(model.hashes) > 2**14 and set(hashes.tolist()) <= set(model.hashes)


def test_duplicates_with_conflicting_labels_count_once_per_label(spark):
    documents = table(spark, [(n, "same") for n in range(10)])
    labels = table(spark, [(n, int(n < 2)) for n in range(10)], LABELS_SCHEMA)
    model = ToxicityTrainer().fit(documents, labels)
    assert model.bias == pytest.approx(0, abs=0.1)


def test_features_are_scaled_by_log_count_ratio(spark, monkeypatch):
    monkeypatch.setattr(toxicity, "_BLOCK_BYTES", 4)
    monkeypatch.setattr(toxicity, "_LARGEST_COUNT", 1)
    texts = ["xx", "xxx", "xxxx", "y", "x"] + ["y" * size for size in range(2, 7)]
    trainer = ToxicityTrainer(ngram_sizes=(1,), min_evidence=0.1, smoothing=1.0)
    labels = table(spark, [(n, int(n < 4)) for n in range(10)], LABELS_SCHEMA)
    model = trainer.fit(table(spark, list(enumerate(texts))), labels)
    expected = [
        math.log((1 / 4 + 0.1) / (5 / 6 + 0.1)),
        math.log((3 / 4 + 0.1) / (1 / 6 + 0.1)),
    ]
    assert sorted(model.ratios) == pytest.approx(expected)


@pytest.mark.parametrize(
    "marks, is_toxic", [([], False), ([(1, 0)], False), ([(1, 1)], True)]
)
def test_score_is_constant_with_fewer_than_two_classes(spark, marks, is_toxic):
    documents = table(spark, [(1, "a"), (2, None)])
    model = ToxicityTrainer().fit(documents, table(spark, marks, LABELS_SCHEMA))
    (score,) = {score for _, score in collect_sorted_tuples(model.score(documents))}
    assert (score >= 0.5) == is_toxic


def test_ngrams_span_chunk_boundaries_but_not_text_boundaries(monkeypatch):
    monkeypatch.setattr(toxicity, "_BLOCK_BYTES", 4)
    texts = ["Ab😀", "", "the thé the", "x"]
    row_indices, _ = toxicity._distinct_ngrams(pa.array(texts), [2, 5])
    for row, text in enumerate(f" {text.lower()} " for text in texts):
        ngrams = {
            text[offset : offset + size]
            for size in (2, 5)
            for offset in range(len(text) - size + 1)
        }
        assert list(row_indices).count(row) == len(ngrams)


@pytest.mark.parametrize("count", [1, 256, 257])
def test_only_in_vocabulary_ngrams_are_sorted_and_indexed(monkeypatch, count):
    texts = pa.array([generate_text(8, n) for n in range(count)])
    pairs = [
        (row, ngram_hash)
        for row in range(count)
        for ngram_hash in toxicity._distinct_ngrams(texts[row : row + 1], [8])[
            1
        ].tolist()
    ]
    # Only about a tenth of the n-grams are in the vocabulary; the rest have an adjacent hash in it.
    hashes = sorted(
        {ngram_hash ^ bool(ngram_hash % 10) for _, ngram_hash in pairs} | {0, 2**24 - 1}
    )
    index_by_hash = {ngram_hash: index for index, ngram_hash in enumerate(hashes)}
    expected = [
        (row, index_by_hash[ngram_hash])
        for row, ngram_hash in pairs
        if ngram_hash in index_by_hash
    ]

    begins_run_spy = Mock(wraps=toxicity.begins_run)
    monkeypatch.setattr(toxicity, "begins_run", begins_run_spy)
    batches = [pa.record_batch({"text": texts})]
    ((_, row_indices, features),) = toxicity._extract_features(
        batches, [8], np.array(hashes)
    )
    assert list(zip(row_indices, features)) == expected
    assert len(begins_run_spy.call_args.args[0]) <= 2 * len(expected)


@pytest.mark.parametrize("count", [1, 256, 257, 900])
def test_feature_blocks_have_unique_features_and_yield_exact_gradient(
    monkeypatch, count
):
    monkeypatch.setattr(toxicity, "_BLOCK_BYTES", 500)
    monkeypatch.setattr(toxicity, "_BLOCK_VALUES", 9000)
    monkeypatch.setattr(toxicity, "_STRETCH_VALUES", 50)
    texts = pa.array([generate_text(8, n) if n % 5 else "" for n in range(count)])
    hashes = np.unique(
        toxicity._distinct_ngrams(pa.array([generate_text(500, 1)]), [3])[1]
    )[::2]
    ratios, coefficients = np.random.default_rng(0).normal(size=(2, len(hashes) + 1))
    labels = np.arange(count) % 2
    indicators = np.zeros((count, len(hashes)))
    for row in range(count):
        indicators[row] = np.isin(
            hashes, toxicity._distinct_ngrams(texts[row : row + 1], [3])[1]
        )
    scaled = (
        indicators
        / np.sqrt(indicators @ ratios[:-1] ** 2 + toxicity._NORM_FLOOR)[:, None]
    )
    margins = scaled @ coefficients[:-1] + coefficients[-1]
    errors = 1 / (1 + np.exp(-margins)) - labels
    loss = np.sum(np.log1p(np.exp(margins)) - labels * margins)

    batches = [pa.record_batch({"text": texts, "toxic": labels})]
    block_batches = toxicity._build_feature_blocks(
        batches, ratios, ngram_sizes=[3], hashes=hashes.astype(int)
    )
    blocks = pa.Table.from_batches(block_batches)
    for gaps in blocks["gaps"].to_pylist():
        assert (toxicity.unpack(gaps, np.int32)[1:] > 0).all()
    expected = [*(errors @ scaled), errors.sum(), loss]
    assert toxicity._slope_and_loss(blocks, coefficients) == pytest.approx(expected)


def test_large_corpus_fit_converges_to_same_minimum_in_fewer_passes(spark, monkeypatch):
    results = []
    for size_threshold in (math.inf, 0):
        gradient_spy = Mock(wraps=toxicity._slope_and_loss)
        with monkeypatch.context() as patch:
            patch.setattr(toxicity, "_MANY_VALUES", size_threshold)
            patch.setattr(toxicity, "_slope_and_loss", gradient_spy)
            model = fit_with_long_texts(
                spark,
                [generate_text(150, 500 + n) + " you numbskull" for n in range(60)],
            )
        blocks, initial_params = gradient_spy.call_args_list[0].args
        fitted_params = np.append(model.weights, model.bias)
        loss = toxicity._slope_and_loss(
            blocks, fitted_params * np.append(model.ratios, 1)
        )[-1]
        penalty = (
            ToxicityTrainer.penalty * np.sum((fitted_params - initial_params) ** 2) / 2
        )
        results.append((gradient_spy.call_count, loss + penalty))
    (baseline_passes, baseline_objective), (
        large_corpus_passes,
        large_corpus_objective,
    ) = results
    assert large_corpus_objective == pytest.approx(baseline_objective, rel=1e-3)
    assert large_corpus_passes < 0.7 * baseline_passes
