"""Tests for the logistic regression jobs against an exact reference solution."""

import pandas as pd
import pytest
from pyspark.ml import PipelineModel

from doorstep.models.classifiers import Logistic
from doorstep.models.inspection import logistic_coefficients
from doorstep.models.training import predict, training_set
from doorstep.operators.features import select_model_inputs, open_order_features
from doorstep.plans import training
from doorstep.plans.features import CUSTOMER_HISTORY_AS_OF_SQL
from doorstep.plans.preprocessing import SPLIT_FRAME_SQL
from doorstep.plans.sampling import STRATIFIED_FOLDS_SQL
from doorstep.schemas import DELIVERED_AT, PURCHASED_AT
from doorstep.sources.parquet import read_feature_tables
from tests.exact_logistic import ExactLogistic
from tests.helpers import make_model_frame, pairwise_auc, run_sql

FRAME_SQL = f"""
SELECT frame.*, fold, prior_n_orders, prior_avg_ticket, {PURCHASED_AT} AS bought, {DELIVERED_AT} AS delivered
FROM ({SPLIT_FRAME_SQL}) frame
LEFT JOIN ({STRATIFIED_FOLDS_SQL}) USING (order_id)
JOIN ({CUSTOMER_HISTORY_AS_OF_SQL}) USING (order_id)
JOIN shop_orders USING (order_id)
"""


def read_frame(data_dir):
    columns, rows = run_sql(data_dir, FRAME_SQL)
    return (
        pd.DataFrame(rows, columns=[name for name, _ in columns])
        .set_index("order_id")
        .sort_index()
    )


def as_of_purchase(pdf):
    return pdf.assign(
        customer_n_orders=pdf.prior_n_orders, customer_avg_ticket=pdf.prior_avg_ticket
    )


def to_pandas_by_order_id(df):
    return df.toPandas().set_index("order_id").sort_index()


def assert_scores_close(scored_pdf, expected_scores):
    assert scored_pdf.index.equals(expected_scores.sort_index().index)
    assert (scored_pdf.score - expected_scores).abs().mean(skipna=False) < 0.001
    assert (scored_pdf.prediction == (scored_pdf.score > 0.5)).all()


def assert_reaches_optimum(coefficients_df, reference):
    rows = sorted(
        coefficients_df.collect(), key=lambda row: row.position % len(reference.names)
    )
    assert [row.feature for row in rows] == reference.names
    assert [row.position for row in rows] == [*range(len(rows) - 1), -1]
    actual = pd.Series([row.coefficient for row in rows]).to_numpy()
    assert reference.objective(actual) == pytest.approx(
        reference.objective(reference.coefficients), rel=1e-4
    )


def test_coefficients_minimise_objective_with_penalised_intercept(spark, small_dir):
    reference = ExactLogistic(read_frame(small_dir).query("split == 'train'"))
    assert_reaches_optimum(training.logistic_coefficients(spark, small_dir), reference)


@pytest.mark.parametrize("labels", [[1], [0, 0], [1, 1, 0]])
def test_fit_reaches_optimum_on_tiny_datasets_with_constant_features(spark, labels):
    orders = [
        {"order_id": str(n), "n_items": n * n, "on_time": label}
        for n, label in enumerate(labels)
    ]
    df = make_model_frame(spark, orders)
    assert_reaches_optimum(
        logistic_coefficients(training_set(df)), ExactLogistic(df.toPandas())
    )


def test_holdout_scores_match_reference_and_metrics_are_written(
    spark, medium_dir, tmp_path
):
    pdf = read_frame(medium_dir)
    train_pdf = pdf.query("split == 'train'")
    test_pdf = pdf.query("split == 'test'")

    scored_pdf = to_pandas_by_order_id(
        training.train_evaluate_logistic(spark, medium_dir, str(tmp_path))
    )

    assert_scores_close(scored_pdf, ExactLogistic(train_pdf).scores(test_pdf))
    assert (scored_pdf.on_time == test_pdf.on_time).all()
    (summary,) = pd.read_csv(tmp_path / "metrics_summary.csv").itertuples()
    assert summary.roc_auc == pytest.approx(
        pairwise_auc(scored_pdf.on_time, scored_pdf.score)
    )
    assert summary.roc_auc > 0.75
    assert pd.read_csv(tmp_path / "confusion_matrices.csv").n.sum() == len(test_pdf)


def test_out_of_fold_scores_use_models_trained_on_other_folds(spark, odd_dir):
    train_pdf = read_frame(odd_dir).query("split == 'train'")
    expected_scores = pd.concat(
        ExactLogistic(train_pdf[train_pdf.fold != fold]).scores(val_pdf)
        for fold, val_pdf in train_pdf.groupby("fold")
    )

    scored_pdf = to_pandas_by_order_id(training.out_of_fold_scores(spark, odd_dir))

    assert_scores_close(scored_pdf, expected_scores)
    assert (scored_pdf.fold == train_pdf.fold).all()


def test_penalty_search_matches_reference(spark, small_dir):
    train_pdf = read_frame(small_dir).query("split == 'train'")

    rows = sorted(training.logistic_penalty_search(spark, small_dir).collect())

    assert [(row.log10_c, row.n_valid) for row in rows] == [
        (exponent, len(train_pdf)) for exponent in (-2, -1, 0, 1)
    ]
    for row in rows:
        c = 10**row.log10_c
        f1 = pd.Series(
            ExactLogistic(train_pdf[train_pdf.fold != fold], c).f1(val_pdf)
            for fold, val_pdf in train_pdf.groupby("fold")
        )
        assert (row.f1_mean, row.f1_std) == pytest.approx(
            (f1.mean(), f1.std(ddof=0)), abs=0.005
        )
    assert [row for row in rows if row.is_best] == [
        max(rows, key=lambda row: row.f1_mean)
    ]


def test_backtest_trains_only_on_data_available_at_quarter_start(spark, odd_dir):
    pdf = as_of_purchase(read_frame(odd_dir)).dropna(subset="bought")
    expected = {}
    for quarter, test_pdf in pdf.groupby(pdf.bought.dt.to_period("Q")):
        train_pdf = pdf[
            (pdf.bought < quarter.start_time) & (pdf.delivered < quarter.start_time)
        ]
        if train_pdf.on_time.nunique() == 2:
            reference = ExactLogistic(train_pdf)
            metrics = (
                reference.f1(test_pdf),
                pairwise_auc(test_pdf.on_time, reference.scores(test_pdf)),
            )
            expected[quarter.start_time.date()] = (
                len(train_pdf),
                len(test_pdf),
                (test_pdf.on_time == 0).sum(),
                *metrics,
            )

    actual = {
        row.quarter_start: row[1:]
        for row in training.quarterly_backtest(spark, odd_dir).collect()
    }

    assert len(expected) >= 2
    assert actual == {
        quarter: pytest.approx(metrics, abs=0.005)
        for quarter, metrics in expected.items()
    }


def test_leakage_audit_evaluates_both_history_variants_on_same_test_set(spark, odd_dir):
    pdf = read_frame(odd_dir)
    expected = {}
    for history, variant_pdf in {
        "all_orders": pdf,
        "as_of_purchase": as_of_purchase(pdf),
    }.items():
        reference = ExactLogistic(variant_pdf.query("split == 'train'"))
        test_pdf = variant_pdf.query("split == 'test'")
        expected[history] = pytest.approx(
            (
                reference.f1(test_pdf),
                pairwise_auc(test_pdf.on_time, reference.scores(test_pdf)),
            ),
            abs=0.005,
        )

    audit_rows = training.history_leakage_audit(spark, odd_dir).collect()

    assert {row.history: (row.f1, row.roc_auc) for row in audit_rows} == expected


def test_backtest_returns_no_rows_for_empty_input(spark, empty_dir):
    assert training.quarterly_backtest(spark, empty_dir).isEmpty()


def test_open_orders_are_scored_by_saved_model(spark, odd_dir, tmp_path):
    reference = ExactLogistic(read_frame(odd_dir).query("split == 'train'"))
    inputs_df = select_model_inputs(
        open_order_features(read_feature_tables(spark, odd_dir))
    )

    scored_pdf = to_pandas_by_order_id(
        training.score_open_orders(spark, odd_dir, str(tmp_path))
    )

    assert_scores_close(scored_pdf, reference.scores(to_pandas_by_order_id(inputs_df)))
    assert (
        len(scored_pdf)
        == run_sql(
            odd_dir, f"SELECT count(*) - count({DELIVERED_AT}) FROM shop_orders"
        )[1][0][0]
    )
    assert len(pd.read_parquet(tmp_path / "scores")) == len(scored_pdf)


def test_saved_model_has_only_mllib_stages_and_preserves_predictions(spark, tmp_path):
    df = make_model_frame(
        spark,
        [
            {"order_id": str(n), "n_items": n / 7, "on_time": int(n > 2)}
            for n in range(9)
        ],
    )
    model = Logistic().fit(training_set(df))
    model.save(str(tmp_path / "model"))

    loaded_model = PipelineModel.load(str(tmp_path / "model"))

    assert all(
        type(stage).__module__.startswith("pyspark.ml") for stage in loaded_model.stages
    )
    assert predict(loaded_model, df).collect() == predict(model, df).collect()
