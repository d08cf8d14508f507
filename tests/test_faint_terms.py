"""Linear model training tests on a corpus large enough that most terms are weak (faint)."""

from __future__ import annotations

import random
from unittest.mock import create_autospec

import numpy as np
import pytest

from lyricmill.models import faint_weights, huber, tuning
from lyricmill.models.classifier import Classifiers
from lyricmill.models.huber import ModifiedHuber
from lyricmill.models.inspection import list_weights
from lyricmill.models.joined_weights import JoinedWeights
from lyricmill.plans import classifiers, ensembles, experiments, terms
from lyricmill.scratch import ScratchSpace
from lyricmill.sources.buckets import BucketLayout, bucket_label
from lyricmill.sources.outputs import Output
from lyricmill.sources.tables import read_table
from tests.awkward import GROUPS, make_feature_row
from tests.dense_models import cross_validate, fit_dense_models, get_training_records
from tests.support import Warehouse, get_physical_plan, collect_sorted_tuples
from tests.test_models import assert_near_minimum

# With this regularization, a few hundred texts behave like tens of thousands do with the default.
ALPHA = 0.01
# Too small to hold the weights of all terms that occur in at least two texts.
SMALL_BUDGET = 900


@pytest.fixture(scope="module")
def songs(tmp_path_factory) -> Warehouse:
    """Generate synthetic songs with a few frequent and many rare words, correlated with genre."""
    rng = random.Random(7)
    rows = []
    digits_to_letters = str.maketrans("0123456789", "abcdefghij")
    for row_id in range(400):
        genre, group = [("blues", 1), ("rock", 2), ("rap", 3)][row_id % 7 % 3]
        word_ids = [rng.randrange(40) + 4 * group for _ in range(6)]
        word_ids += [rng.randrange(400) + 100 * group for _ in range(6)]
        text = " ".join(f"la{word_id:03}" for word_id in word_ids).translate(
            digits_to_letters
        )
        rows.append(
            make_feature_row(
                row_id, genre, group, text, is_training=int(row_id % 4 > 0)
            )
        )
    warehouse_dir = tmp_path_factory.mktemp("songs")
    return Warehouse.create(warehouse_dir, song_features=rows, genre_groups=GROUPS)


@pytest.fixture(scope="module")
def dense(songs):
    return fit_dense_models(get_training_records(songs.records("song_features")))


def spy_on(monkeypatch, target, name: str):
    """Patch a function with a spy that records calls and delegates to the original."""
    spy = create_autospec(getattr(target, name), side_effect=getattr(target, name))
    monkeypatch.setattr(target, name, spy)
    return spy


def fit(spark, songs, **options) -> Classifiers:
    training_set = terms.read_training_set(spark, songs.path)
    return Classifiers.fit(training_set, {"linear": ModifiedHuber(ALPHA, **options)})


def test_cross_validation_shares_passes_across_folds_and_alphas(
    spark, songs, monkeypatch
):
    train_spy = spy_on(monkeypatch, huber._Trainer, "train")
    estimator = ModifiedHuber(broadcast_weights=10 * SMALL_BUDGET)
    alphas = [ALPHA, 0.1]
    cv_training_set = classifiers._read_cv_training_set(spark, songs.path)
    accuracy_df = tuning.cross_validate_linear(cv_training_set, estimator, alphas)
    assert train_spy.call_count == 1
    means = [
        mean
        for _, mean in collect_sorted_tuples(
            accuracy_df.groupBy("candidate").avg("accuracy")
        )
    ]
    expected = [
        cross_validate(songs.records("song_features"), "linear", alpha)
        for alpha in alphas
    ]
    assert means == pytest.approx(expected, abs=0.05)


def test_broadcast_budget_does_not_change_weak_term_weights(spark, songs, monkeypatch):
    join_spy = spy_on(monkeypatch, JoinedWeights, "record")
    models = fit(spark, songs), fit(spark, songs, broadcast_weights=135)
    assert join_spy.called
    weights = [
        [row[2] for row in collect_sorted_tuples(list_weights(model, "linear"))]
        for model in models
    ]
    np.testing.assert_allclose(*weights, rtol=0, atol=1e-6)


def test_additional_rounds_converge_to_tight_tolerance(
    spark, songs, dense, monkeypatch
):
    round_spy = spy_on(monkeypatch, huber._Trainer, "_round")
    weight_rows = collect_sorted_tuples(
        list_weights(fit(spark, songs, tolerance=0.0), "linear")
    )
    weights = {(label, term): weight for label, term, weight in weight_rows}
    assert round_spy.call_count > 1
    for label in dense.classes:
        coefs = np.array([weights[label, term] for term in dense.terms])
        minimum = dense.objective(label, *dense.minimiser(label, ALPHA), ALPHA)
        assert (
            dense.objective(label, coefs, weights[label, "<bias>"], ALPHA)
            <= minimum + 5e-5
        )


def test_training_restarts_if_too_many_terms_are_marked_weak(
    spark, songs, dense, monkeypatch
):
    monkeypatch.setattr(huber, "_MOST_ROUNDS", 1)
    monkeypatch.setattr(huber, "_FAINT_LIMIT_CUT", 1e9)
    train_spy = spy_on(monkeypatch, huber._Trainer, "train")
    model = fit(spark, songs, faint_share=100, tolerance=0.001)
    assert train_spy.call_count == 2
    assert_near_minimum(list_weights(model, "linear"), dense, ALPHA)


def test_rounds_do_not_shuffle_training_rows(spark, songs, dense, monkeypatch):
    monkeypatch.setattr(huber, "_ENTRIES_PER_BLOCK", 1000)
    materialize_spy = spy_on(monkeypatch, ScratchSpace, "materialize")
    update_spy = spy_on(monkeypatch, faint_weights.WeakTermWeights, "move")
    store_spy = spy_on(monkeypatch, BucketLayout, "store")
    assert_near_minimum(
        list_weights(fit(spark, songs, tolerance=0.0), "linear"), dense, ALPHA
    )
    plans = [
        get_physical_plan(call.args[1])
        for call in materialize_spy.call_args_list + store_spy.call_args_list
    ]
    sum_plans = [plan for plan in plans if "sum_block" in plan]
    update_plans = [plan for plan in plans if "add_shifts" in plan]
    assert len(sum_plans) == len(update_plans) == update_spy.call_count > 1
    assert not any("Exchange hashpartitioning(block" in plan for plan in sum_plans)
    # Only the per-term weight updates are shuffled by block.
    assert all(
        plan.count("Exchange hashpartitioning(block") == 1 for plan in update_plans
    )


def test_each_block_is_stored_in_its_own_bucket(spark):
    df = spark.range(7000).withColumn("block", bucket_label(spark, 7, "id"))
    with ScratchSpace(spark, "blocks") as scratch:
        bucketed_df = faint_weights.store_blocks(df.repartition(7, "block"), 7, scratch)
        sizes = collect_sorted_tuples(
            bucketed_df.groupBy("block")
            .count()
            .selectExpr("spark_partition_id()", "count")
        )
    assert [partition_id for partition_id, _ in sizes] == list(range(7))
    assert all(850 < size < 1150 for _, size in sizes)


def track_max_vector_length(monkeypatch) -> list[int]:
    """Return a one-element list tracking the maximum vector length collected during training."""
    max_length = [0]
    original_sum = huber.sum_over_batches

    def sum_and_track_length(*args) -> np.ndarray:
        total = original_sum(*args)
        max_length[0] = max(max_length[0], len(total))
        return total

    monkeypatch.setattr(huber, "sum_over_batches", sum_and_track_length)
    return max_length


def test_training_with_duplicate_ids_does_not_collect_rare_terms(
    spark, songs, monkeypatch
):
    max_length = track_max_vector_length(monkeypatch)
    features_df = read_table(spark, songs.path, "song_features")
    row_id_expr = "row_number() OVER (PARTITION BY genre ORDER BY row_id) AS row_id"
    features_df = features_df.selectExpr(row_id_expr, *features_df.columns[1:])
    votes_df = experiments.train_and_predict_ensemble(
        features_df, {"linear": ModifiedHuber(ALPHA)}
    )
    assert (votes_df.count(), votes_df.dropna().count()) == (400, 100)
    assert 0 < max_length[0] < SMALL_BUDGET


def test_predictions_match_reference_without_per_pass_join(
    spark, songs, dense, monkeypatch
):
    join_spy = spy_on(monkeypatch, JoinedWeights, "record")
    model = fit(spark, songs, broadcast_weights=SMALL_BUDGET)
    assert not join_spy.called
    test_df = classifiers._read_test_rows(spark, songs.path)
    expected = dense.linear([text for _, text in collect_sorted_tuples(test_df)], ALPHA)
    predicted = [label for _, label, _ in collect_sorted_tuples(model.vote(test_df))]
    assert np.mean(np.equal(predicted, expected)) >= 0.9


def test_all_terms_are_trained_without_per_pass_join(spark, songs, dense, monkeypatch):
    join_spy = spy_on(monkeypatch, JoinedWeights, "record")
    weights_df = list_weights(
        fit(spark, songs, broadcast_weights=SMALL_BUDGET), "linear"
    )
    assert not join_spy.called
    assert_near_minimum(weights_df, dense, ALPHA)
    assert {
        term for _, term, weight in collect_sorted_tuples(weights_df) if weight
    } == {*dense.terms, "<bias>"}


def test_ensemble_is_trained_without_per_pass_join(spark, songs, dense, monkeypatch):
    join_spy = spy_on(monkeypatch, JoinedWeights, "record")
    linear = {"linear": ModifiedHuber(ALPHA, broadcast_weights=SMALL_BUDGET)}
    training_set = terms.read_training_set(spark, songs.path)
    models = Classifiers.fit(training_set, classifiers.ensemble() | linear)
    assert not join_spy.called
    test_df = classifiers._read_test_rows(spark, songs.path)
    votes = models.vote(test_df).toArrow()
    texts = [text for _, text in collect_sorted_tuples(test_df)]
    for name in ("multinomial", "bernoulli"):
        predicted = [
            label for _, label in collect_sorted_tuples(votes.select(["row_id", name]))
        ]
        assert predicted == getattr(dense, name)(texts)


def test_saved_ensemble_includes_weights_never_collected_to_driver(
    spark, songs, tmp_path, monkeypatch
):
    max_length = track_max_vector_length(monkeypatch)
    ensembles.store_ensemble(spark, songs.path, str(tmp_path), alphas={"linear": ALPHA})
    weights_df = Classifiers.load(
        Output(spark, str(tmp_path)) / "ensemble"
    ).weights.rows
    assert weights_df.filter("linear IS NULL").isEmpty()
    assert 0 < max_length[0] < SMALL_BUDGET < weights_df.count()


def test_training_does_not_collect_rare_term_sums(spark, songs, monkeypatch):
    max_length = track_max_vector_length(monkeypatch)
    votes_df = experiments.train_and_evaluate(
        spark, songs.path, alphas={"linear": ALPHA}
    )
    test_rows = votes_df.filter("is_training = 0").collect()
    assert np.mean([row.linear == row.group_no for row in test_rows]) > 0.5
    assert 0 < max_length[0] < SMALL_BUDGET


def test_saved_model_contains_only_scoring_columns(spark, songs, dense, tmp_path):
    weights_df = classifiers.huber_linear_fit(spark, songs.path, str(tmp_path), ALPHA)
    assert_near_minimum(weights_df, dense, ALPHA)
    loaded_model = Classifiers.load(Output(spark, str(tmp_path)) / "linear_model")
    assert loaded_model.weights.rows.columns == ["term", "doc_count", "linear"]
    assert (
        loaded_model.vote(classifiers._read_test_rows(spark, songs.path))
        .dropna()
        .count()
        == 100
    )
