"""Classifier tests against known examples and dense reference implementations."""

from __future__ import annotations

from functools import partial
from unittest.mock import create_autospec

import numpy as np
import pyarrow as pa
import pytest

from lyricmill.models import classifier, huber
from lyricmill.models.bayes import Bernoulli, Multinomial
from lyricmill.models.classifier import Classifiers
from lyricmill.models.huber import ModifiedHuber
from lyricmill.models.huber_loss import Problem, SparseRows, optimal_dual, loss_at_dual
from lyricmill.models.inspection import list_weights
from lyricmill.models.joined_weights import JoinedWeights
from lyricmill.models.quasi_newton import LbfgsOptimizer
from lyricmill.models.vocabulary import TermSettings, TrainingSet
from lyricmill.operators import joins
from lyricmill.operators.preparation import select_test_rows
from lyricmill.operators.vector_sums import sum_over_batches
from lyricmill.plans import classifiers, classifiers_sql, lyrics_sql, terms, terms_sql
from lyricmill.sources.outputs import Output
from lyricmill.sources.tables import read_table
from tests.awkward import make_feature_row
from tests.dense_models import fit_dense_models, huber_loss, get_training_records
from tests.support import (
    Warehouse,
    assert_rows_equal,
    create_dataframe,
    get_physical_plan,
    collect_sorted_tuples,
)

EXAMPLES_SCHEMA = "row_id bigint, group_no int, cleaned_lyrics string"
TEXTS_SCHEMA = "row_id bigint, cleaned_lyrics string"
FOUR_SONGS = [
    (1, 1, "blue night blue"),
    (2, 1, "blue night rain"),
    (3, 2, "loud night"),
    (4, 2, "loud guitar x"),
]


def assert_near_minimum(weights_df, dense, alpha=0.0001):
    weights = {
        (label, term): weight
        for label, term, weight in collect_sorted_tuples(weights_df)
    }
    assert len(weights) == len(dense.classes) * (len(dense.terms) + 1)
    for label in dense.classes:
        coefs = np.array([weights[label, term] for term in dense.terms])
        objective = dense.objective(label, coefs, weights[label, "<bias>"], alpha)
        minimum = dense.objective(label, *dense.minimiser(label, alpha), alpha)
        assert minimum - 1e-9 <= objective <= 1.05 * minimum + 0.0001


def test_vocabulary_keeps_term_in_exactly_half_of_texts(spark):
    training_set = TrainingSet(create_dataframe(spark, FOUR_SONGS, EXAMPLES_SCHEMA))
    doc_counts = dict(collect_sorted_tuples(training_set.count_terms().members))
    assert training_set.common_terms == ["night"]
    assert len(doc_counts) == 9 and doc_counts["blue"] == 2


def test_finds_common_ngrams(spark):
    rows = [(1, 1, "oh my love"), (2, 1, "oh my love oh"), (3, 2, "my own love oh no")]
    training_set = TrainingSet(
        create_dataframe(spark, rows, EXAMPLES_SCHEMA),
        settings=TermSettings(max_words=3),
    )
    expected = ["love", "love oh", "my", "my love", "oh", "oh my", "oh my love"]
    assert sorted(training_set.common_terms) == expected


def test_saved_naive_bayes_models_match_known_scores(spark, tmp_path):
    training_set = TrainingSet(create_dataframe(spark, FOUR_SONGS, EXAMPLES_SCHEMA))
    output = Output(spark, str(tmp_path))
    Classifiers.fit(training_set, {"bag": Multinomial(), "set": Bernoulli()}).save(
        output
    )
    models = Classifiers.load(output)
    texts_df = create_dataframe(
        spark, [(1, "blue guitar"), (2, "loud night"), (3, "zzz")], TEXTS_SCHEMA
    )

    scores = [
        multinomial + bernoulli
        for _, multinomial, bernoulli in collect_sorted_tuples(models.score(texts_df))
    ]
    expected = [
        [-4.2240, -4.5989, -10.6842, -10.6842],
        [-6.9460, -1.7567, -19.2048, -2.1636],
        [0.0, 0.0, -10.6842, -6.4239],
    ]
    np.testing.assert_allclose(scores, expected, atol=1e-4)
    assert_rows_equal(models.vote(texts_df), [(1, 1, 1, 1), (2, 2, 2, 2), (3, 1, 2, 1)])


@pytest.mark.parametrize(
    "rows, expected",
    [
        pytest.param(
            [(1, 6, "la la"), (2, 3, "la la"), (3, 6, "")], 3, id="empty vocabulary"
        ),
        pytest.param([(1, 6, "blue rain"), (2, 6, "loud guitar")], 6, id="one class"),
        pytest.param([], None, id="no examples"),
    ],
)
def test_degenerate_training_sets(spark, rows, expected):
    models = Classifiers.fit(
        TrainingSet(create_dataframe(spark, rows, EXAMPLES_SCHEMA)),
        classifiers.ensemble(),
    )
    votes_df = models.vote(
        create_dataframe(spark, [(1, "la la blue"), (2, "")], TEXTS_SCHEMA)
    )
    assert_rows_equal(
        votes_df.select("multinomial", "bernoulli", "vote"), [(expected,) * 3] * 2
    )


@pytest.mark.parametrize(
    "job, sql",
    [
        (classifiers.genre_error_breakdown, classifiers_sql.GENRE_ERRORS),
        (classifiers.multinomial_nb_predict, classifiers_sql.MULTINOMIAL_PREDICTIONS),
        (terms.term_presence, terms_sql.TERM_PRESENCE),
    ],
    ids=["both models", "scores", "presence"],
)
def test_vocabulary_too_large_to_broadcast_gives_same_results(
    spark, awkward, monkeypatch, job, sql
):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 2500)
    result_df = job(spark, awkward.path)
    assert "SortMergeJoin" in get_physical_plan(result_df)
    awkward.assert_matches(result_df, sql)


@pytest.mark.parametrize(
    "extra, changed",
    [
        ([], {}),
        ([(1, "la blue", 1)], {1: ("blue|blue|la blue|la blue", 4, 2, 0)}),
        ([(1, "rain new", 0)], {1: ("blue|la blue|rain", 3, 1, 2)}),
        ([(None, "blue", 0)], {None: ("blue|la rain|rain", 3, 1, 0)}),
    ],
    ids=["unique", "copied", "trained and held out", "null twice"],
)
def test_term_presence_handles_edge_case_texts_and_duplicate_ids(
    spark, tmp_path, extra, changed
):
    songs = [
        (1, "la blue", 1),
        (None, "la rain", 1),
        (2, "LA", 1),
        (3, "", 1),
        (4, None, 1),
    ]
    songs += [(5, "la loud", None), *extra]
    rows = [
        make_feature_row(0, "rock", 2, text, is_training=is_training)
        | {"row_id": row_id}
        for row_id, text, is_training in songs
    ]
    expected = {
        1: ("blue|la blue", 2, 1, 0),
        None: ("la rain|rain", 2, 1, 0),
        2: ("", 0, 1, 0),
        3: ("", 0, 0, 0),
        4: ("", 0, 0, 0),
        5: ("", 0, 1, 2),
    }
    presence_df = terms.term_presence(
        spark, Warehouse.create(tmp_path, song_features=rows).path
    )
    assert_rows_equal(
        presence_df, [(row_id, *rest) for row_id, rest in (expected | changed).items()]
    )


def test_huber_loss_in_zero_quadratic_and_linear_regions():
    margins = np.array([2.0, 1.0, 0.0, -1.0, -2.0, 0.3, -7.5])
    np.testing.assert_allclose(
        loss_at_dual(margins, optimal_dual(margins)), huber_loss(margins)
    )
    assert list(huber_loss(margins[:5])) == [0, 0, 1, 4, 8]


def test_gradient_matches_finite_differences():
    batch = {
        "class_no": [0, 1, 1, 0],
        "fold": [0, 0, 0, 1],
        "slots": [[0, 1], [], [1, 2], [2]],
        "values": [[0.6, 0.7], [], [0.8, 0.6], [1.0]],
        "stiffness": [0.15, 1.0, 0.0, 0.0],
    }
    rows = SparseRows(pa.record_batch(batch))
    problem = Problem(
        class_no=0, class_size=1, class_weight=1.5, examples=3, alpha=0.1, held_out=1
    )
    point = np.array([-1.0, 0.4, 3.0, 0.1])
    loss_deltas = [
        problem.loss_and_gradient(rows, point + step)[0]
        - problem.loss_and_gradient(rows, point - step)[0]
        for step in np.eye(4) * 1e-6
    ]
    gradient = problem.loss_and_gradient(rows, point)[1:]
    np.testing.assert_allclose(gradient, np.array(loss_deltas) / 2e-6, rtol=1e-6)


def test_lbfgs_minimizes_ill_conditioned_quadratic():
    curvature = np.array([1.0, 30.0, 900.0])
    optimum = np.array([3.0, -2.0, 0.5])
    optimizer = LbfgsOptimizer(np.zeros(3), np.copy)
    for _ in range(40):
        offset = optimizer.trial - optimum
        optimizer.observe(curvature @ offset**2 / 2, curvature * offset)
    np.testing.assert_allclose(optimizer.point, optimum, atol=1e-6)


@pytest.mark.parametrize("tables", ["sample", "awkward"])
def test_linear_model_objective_is_near_minimum(spark, request, tables):
    warehouse = request.getfixturevalue(tables)
    dense = fit_dense_models(get_training_records(warehouse.records("song_features")))
    assert_near_minimum(classifiers.huber_linear_fit(spark, warehouse.path), dense)


def test_broadcast_budget_does_not_change_linear_model(spark, sample, monkeypatch):
    training_set = terms.read_training_set(spark, sample.path)
    test_df = select_test_rows(read_table(spark, sample.path, "song_features"))
    dense = fit_dense_models(get_training_records(sample.records("song_features")))
    join_spy = create_autospec(JoinedWeights.record, side_effect=JoinedWeights.record)
    monkeypatch.setattr(JoinedWeights, "record", join_spy)

    predictions = []
    for budget, expect_join in ((2**20, False), (16_000, True)):
        model = Classifiers.fit(
            training_set, {"linear": ModifiedHuber(broadcast_weights=budget)}
        )
        assert join_spy.called == expect_join
        assert_near_minimum(list_weights(model, "linear"), dense)
        predictions.append(
            np.array(
                collect_sorted_tuples(
                    model.predict(test_df).select("row_id", "linear.*")
                )
            )
        )
    np.testing.assert_allclose(*predictions, rtol=0, atol=1e-6)


def test_training_is_reproducible_after_cache_loss_and_repartitioning(
    spark, awkward, monkeypatch
):
    records = get_training_records(awkward.records("song_features"))

    def fit_weights(examples_df) -> list[tuple]:
        model = Classifiers.fit(
            TrainingSet(examples_df), {"linear": ModifiedHuber(alpha=0.01)}
        )
        return collect_sorted_tuples(list_weights(model, "linear"))

    def sum_without_cache(*args):
        spark.catalog.clearCache()
        return sum_over_batches(*args)

    baseline = fit_weights(create_dataframe(spark, records, EXAMPLES_SCHEMA))
    monkeypatch.setattr(huber, "sum_over_batches", sum_without_cache)
    actual = fit_weights(
        create_dataframe(spark, reversed(records), EXAMPLES_SCHEMA).repartition(
            5, "row_id"
        )
    )
    assert [row[2] for row in actual] == pytest.approx(
        [row[2] for row in baseline], abs=1e-9
    )


def test_unconverged_model_is_not_published(spark, awkward, tmp_path, monkeypatch):
    monkeypatch.setattr(
        classifiers, "ModifiedHuber", partial(ModifiedHuber, max_passes=3)
    )
    with pytest.raises(huber.ConvergenceError):
        classifiers.huber_linear_fit(spark, awkward.path, str(tmp_path))
    assert not (tmp_path / "linear_model").exists()


def test_supports_high_cardinality_labels(spark, tmp_path):
    train_rows = [
        make_feature_row(n, f"g{n:04}", n, f"la own{n} pair{n // 2}")
        for n in range(1001)
    ]
    test_rows = [make_feature_row(2000, "g0007", 7, "la own7 pair3", is_training=0)]
    warehouse = Warehouse.create(tmp_path, song_features=train_rows + test_rows)
    predictions_df = classifiers.predict_subgenre(spark, warehouse.path)
    assert_rows_equal(predictions_df, [(2000, "g0007", "g0007", "g0006")])
    warehouse.assert_matches(
        terms.fit_vocabulary(spark, warehouse.path), terms_sql.VOCABULARY
    )
    warehouse.assert_matches(
        terms.term_weights(spark, warehouse.path), terms_sql.TERM_WEIGHTS
    )
    warehouse.assert_matches(
        terms.term_presence(spark, warehouse.path), terms_sql.TERM_PRESENCE
    )
    assert_rows_equal(
        terms.approx_common_terms(spark, warehouse.path), [("la", 1.0, 1001)]
    )


def test_scores_do_not_depend_on_class_aggregation_strategy(spark, monkeypatch):
    training_set = TrainingSet(create_dataframe(spark, FOUR_SONGS, EXAMPLES_SCHEMA))
    models = Classifiers.fit(training_set, classifiers.ensemble())
    texts_df = create_dataframe(
        spark, [(1, "blue guitar blue"), (2, "loud night"), (3, "")], TEXTS_SCHEMA
    )
    wide_scores = [row[1:] for row in collect_sorted_tuples(models.score(texts_df))]
    monkeypatch.setattr(classifier, "CLASSES_SIDE_BY_SIDE", 0)
    np.testing.assert_allclose(
        [row[1:] for row in collect_sorted_tuples(models.score(texts_df))], wide_scores
    )


def test_linear_predictions_agree_with_reference_model(spark, sample):
    records = sample.records("song_features")
    test_rows = [
        r for r in records if r["is_training"] == 0 and r["cleaned_lyrics"] is not None
    ]
    expected = fit_dense_models(get_training_records(records)).linear(
        [r["cleaned_lyrics"] for r in test_rows]
    )
    result_df = classifiers.huber_linear_predict(spark, sample.path)
    predicted = dict(collect_sorted_tuples(result_df.select("row_id", "predicted")))
    assert len(predicted) == len(test_rows)
    assert (
        np.mean(
            [predicted[r["row_id"]] == label for r, label in zip(test_rows, expected)]
        )
        >= 0.9
    )


def test_saved_ensemble_labels_corpus(spark, awkward, tmp_path):
    result_df = classifiers.ensemble_label_corpus(spark, awkward.path, str(tmp_path))
    rows = result_df.toArrow().sort_by("doc_id").to_pylist()
    usable_songs = awkward.query(
        classifiers_sql.usable_texts_sql(lyrics_sql.SONGS)
    ).sort_by("row_id")
    texts = usable_songs["cleaned_lyrics"].to_pylist()
    dense = fit_dense_models(get_training_records(awkward.records("song_features")))

    assert [row["doc_id"] for row in rows] == usable_songs["row_id"].to_pylist()
    for model_name in classifiers.ensemble():
        assert [row[model_name] for row in rows] == getattr(dense, model_name)(texts)
    for row in rows:
        votes = sorted(row[model_name] for model_name in classifiers.ensemble())
        assert row["vote"] == max(votes, key=votes.count)
        assert row["agrees"] == (row["group_no"] and row["vote"] == row["group_no"])
    loaded_models = Classifiers.load(Output(spark, str(tmp_path)) / "ensemble_model")
    assert list(loaded_models.scorers) == list(classifiers.ensemble())
