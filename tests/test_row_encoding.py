"""Tests for the sparse unit vectors used to train the linear model."""

from __future__ import annotations

import pyarrow as pa
import pytest

from lyricmill.models import huber, row_encoding
from lyricmill.models.vocabulary import TermSettings, TrainingTexts, with_term_counts
from lyricmill.plans import terms
from lyricmill.scratch import ScratchSpace
from tests.support import get_physical_plan, collect_sorted_tuples

TEXTS = [
    "",
    "la la la la rain",
    "Rain on the ROOF, la la",
    "? a !",
    "émbra ゆらめ ゆらめ la zz_9 𝐚𝐛",
    "roof",
    "la on the roof on the roof on the road",
    "la",
    "la rain on",
]


@pytest.mark.parametrize(
    "max_words, is_counted", [(1, False), (2, False), (3, False), (2, True)]
)
def test_indexed_and_unindexed_entries_match_term_weights(
    spark, monkeypatch, max_words, is_counted
):
    monkeypatch.setattr(row_encoding, "_PIECE_ENTRIES", 5)
    df = spark.createDataFrame(enumerate(TEXTS), "row_id bigint, cleaned_lyrics string")
    df = df.repartition(1).sortWithinPartitions("row_id")
    settings = TermSettings(max_words)
    training = TrainingTexts(
        with_term_counts(df, settings) if is_counted else df, settings=settings
    )
    indexed_terms = ["on the", "rain", "roof", "unseen"]
    encoded = row_encoding.encode_rows(
        training, pa.array(indexed_terms), "row_id"
    ).collect()
    assert [row.row_id for row in encoded] == list(range(len(TEXTS)))
    weights = []
    for row_id, indices, values, unindexed_entries, unindexed_squared_norm in encoded:
        assert indices == sorted(indices) and not {
            term for term, _ in unindexed_entries
        } & set(indexed_terms)
        assert unindexed_squared_norm == pytest.approx(
            sum(value**2 for _, value in unindexed_entries)
        )
        weights += [
            (row_id, indexed_terms[index], value)
            for index, value in zip(indices, values)
        ]
        weights += [(row_id, *entry) for entry in unindexed_entries]
    assert training.common_terms == ["la"]
    assert sorted(weights) == sorted(collect_sorted_tuples(training.term_weights()))


def test_encoding_plan_has_no_higher_order_functions(spark, awkward):
    estimator = huber.ModifiedHuber()
    training = terms.read_training_set(spark, awkward.path)
    problems = estimator.problems(training.class_sizes, estimator.alpha)
    vocabulary = training.count_terms(estimator.statistics)
    with ScratchSpace(spark, "training") as scratch:
        trainer = huber._Trainer(estimator, problems, training, vocabulary, scratch)
        assert "lambdafunction" not in get_physical_plan(trainer._encode(training))
