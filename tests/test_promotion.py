"""Tests for model retraining and promotion to serving."""

import pytest

from doorstep.models.classifiers import Logistic
from doorstep.models.promotion import ServingModel
from doorstep.models.training import predict
from doorstep.operators.features import model_frame
from doorstep.plans import loading, training
from doorstep.plans.sampling import STRATIFIED_SPLIT_SQL
from tests.helpers import assert_same_rows, make_model_frame, pairwise_auc, run_sql


def test_only_strictly_better_version_is_promoted(spark, tmp_path):
    def make_orders(late_n_items):
        rows = [
            {
                "order_id": str(n),
                "n_items": n % 2,
                "on_time": int(n % 2 != late_n_items),
            }
            for n in range(6)
        ]
        return make_model_frame(spark, rows)

    correct_df = make_orders(late_n_items=1)
    inverted_df = make_orders(late_n_items=0)
    serving = ServingModel(spark, str(tmp_path))
    assert serving.serving_version() is None
    assert_same_rows(
        serving.propose(1, Logistic(), inverted_df, correct_df),
        [(1, 6, 3, 6, 3, 0.0, 0.0, True)],
    )
    improved_df, tied_df = (
        serving.propose(version, Logistic(), correct_df, correct_df)
        for version in (2, 3)
    )
    assert_same_rows(
        improved_df.select("version", "is_serving"), [(1, False), (2, True)]
    )
    assert_same_rows(tied_df.select("version", "is_serving"), [(2, True), (3, False)])

    assert (
        predict(serving.load(), correct_df, "on_time")
        .where("prediction <> on_time")
        .isEmpty()
    )
    assert (
        predict(serving.load(1), correct_df, "on_time")
        .where("prediction = on_time")
        .isEmpty()
    )
    assert serving.serving_version(as_of=1) == 1


def test_interrupted_retraining_keeps_version_one_serving_and_can_be_retried(
    spark, small_dir, tmp_path, interrupt
):
    serving = ServingModel(spark, str(tmp_path))
    interrupt("comparison/version=2")
    with pytest.raises(InterruptedError):
        training.retrain_and_promote(spark, small_dir, str(tmp_path))
    assert serving.serving_version() == 1

    champion, challenger = sorted(
        training.retrain_and_promote(spark, small_dir, str(tmp_path)).collect()
    )

    def count_total_and_late(orders_sql, membership_op):
        query = f"SELECT count(*), sum(1 - on_time) FROM ({orders_sql}) WHERE order_id {membership_op} ({test_ids_sql})"
        return run_sql(small_dir, query)[1][0]

    test_ids_sql = f"SELECT order_id FROM ({STRATIFIED_SPLIT_SQL}) WHERE split = 'test'"
    assert champion[1:3] == count_total_and_late(STRATIFIED_SPLIT_SQL, "NOT IN")
    assert challenger[1:3] == count_total_and_late(
        loading.REFRESHED_FEATURES_SQL, "NOT IN"
    )
    assert (
        champion[3:5]
        == challenger[3:5]
        == count_total_and_late(loading.REFRESHED_FEATURES_SQL, "IN")
    )
    refreshed_df = model_frame(loading.refresh_order_features(spark, small_dir))
    holdout_df = refreshed_df.where(
        refreshed_df.order_id.isin(
            [row[0] for row in run_sql(small_dir, test_ids_sql)[1]]
        )
    )
    for row in (champion, challenger):
        scored_pdf = predict(
            serving.load(row.version), holdout_df, "on_time"
        ).toPandas()
        assert row.roc_auc == pytest.approx(
            pairwise_auc(scored_pdf.on_time, scored_pdf.score)
        )
    assert (
        challenger.is_serving
        == (not champion.is_serving)
        == (challenger.roc_auc > champion.roc_auc)
    )
    assert serving.serving_version() == (2 if challenger.is_serving else 1)
