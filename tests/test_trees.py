"""Tests for random forests and gradient-boosted trees. Most use fewer trees than the default to run faster."""

import math

import numpy as np
import pytest
from pyspark import SparkContext

from doorstep.models import inspection
from doorstep.models.classifiers import Boosting, Forest, Logistic, standard_classifiers
from doorstep.models.frames import build_split_frame
from doorstep.models.registry import ModelRegistry
from doorstep.models.training import predict, training_set
from doorstep.operators.sampling import get_test_orders, get_train_orders
from doorstep.plans import training
from doorstep.schemas import FEATURES
from doorstep.sources.parquet import read_feature_tables
from doorstep.workspace import materialize
from tests.helpers import assert_same_rows, make_model_frame, pairwise_auc

ZIP_COL = "customer_zip_code_prefix"


@pytest.fixture(scope="module")
def frame(spark, medium_dir):
    return materialize(build_split_frame(read_feature_tables(spark, medium_dir)))


@pytest.fixture(scope="module")
def train(frame):
    return training_set(get_train_orders(frame))


@pytest.fixture(scope="module")
def late_zips(spark):
    """Return a training set where all orders in two zip prefixes are late and the rest are on time."""
    rows = [
        {
            "order_id": str(n),
            ZIP_COL: str(n % 7),
            "n_items": n % 2,
            "on_time": int(n % 7 not in (2, 5)),
        }
        for n in range(140)
    ]
    return training_set(make_model_frame(spark, rows))


@pytest.fixture(scope="module")
def many_orders(spark):
    """Return a training set larger than MLlib's default sample for finding split thresholds.

    Twelve of the late orders each have a unique zip prefix.
    """
    rows = [
        {
            "order_id": str(n),
            ZIP_COL: str(n % 101),
            "n_items": n % 10,
            "on_time": int(n % 10 > 0),
        }
        for n in range(25_000)
    ]
    rows += [
        {"order_id": f"r{n}", ZIP_COL: f"rare{n}", "n_items": 5, "on_time": 0}
        for n in range(12)
    ]
    return training_set(materialize(make_model_frame(spark, rows)))


def test_standard_classifiers_use_expected_hyperparameters():
    assert standard_classifiers(7) == {
        "logistic": Logistic(c=1, max_iterations=1000),
        "forest": Forest(trees=200, depth=30, balanced=True, seed=7),
        "boosting": Boosting(trees=200, learning_rate=0.1, depth=3, seed=7),
    }


def test_balanced_forest_meets_test_auc_and_predicts_late_more_often_than_unweighted(
    frame, train
):
    balanced_pdf, unweighted_pdf = (
        predict(
            Forest(trees=60, balanced=balanced).fit(train),
            get_test_orders(frame),
            "on_time",
        ).toPandas()
        for balanced in (True, False)
    )
    assert balanced_pdf.score.between(0, 1).all()
    assert pairwise_auc(balanced_pdf.on_time, balanced_pdf.score) > 0.75
    assert 0.5 < balanced_pdf.prediction.mean() < unweighted_pdf.prediction.mean()


def test_boosting_loss_curve_ends_at_final_model_log_loss(frame, train):
    classifier = Boosting(trees=15)
    scored_pdf = predict(classifier.fit(train), frame, "split", "on_time").toPandas()
    log_losses = (
        (-np.log(abs(1 - scored_pdf.on_time - scored_pdf.score)))
        .groupby(scored_pdf.split)
        .mean()
    )
    test_pdf = scored_pdf.query("split == 'test'")

    curve = sorted(
        inspection.boosting_loss_curve(
            train, get_test_orders(frame), classifier
        ).collect()
    )

    assert pairwise_auc(test_pdf.on_time, test_pdf.score) > 0.75
    assert test_pdf.score.mean() == pytest.approx(test_pdf.on_time.mean(), abs=0.05)
    assert [row[:3] for row in curve] == [
        (iteration, train.size, len(test_pdf)) for iteration in range(1, 16)
    ]
    assert (curve[-1].train_loss, curve[-1].test_loss) == pytest.approx(
        (log_losses["train"], log_losses["test"])
    )
    assert curve[0].train_loss > curve[7].train_loss > curve[-1].train_loss
    assert [row for row in curve if row.is_best] == [
        min(curve, key=lambda row: row.test_loss)
    ]


@pytest.mark.parametrize("classifier", [Forest(trees=30), Boosting(trees=3)])
def test_reloaded_tree_models_split_on_any_category_and_score_unseen_values(
    spark, late_zips, tmp_path, classifier
):
    registry = ModelRegistry(spark, str(tmp_path))
    registry.save(classifier.fit(late_zips))
    model = registry.load()

    assert (
        predict(model, late_zips.rows, "on_time")
        .where("prediction <> on_time")
        .isEmpty()
    )
    unseen_df = make_model_frame(
        spark,
        [
            {"order_id": "blank"},
            {"order_id": "new", ZIP_COL: "99", "payment_type": "shells"},
        ],
    )
    assert all(0 <= row.score <= 1 for row in predict(model, unseen_df).collect())


def test_boosting_splits_on_every_rare_zip_in_large_training_set(many_orders):
    rare_zip_df = many_orders.rows.where(f"{ZIP_COL} LIKE 'rare%'")
    scored_rows = predict(
        Boosting(trees=1, depth=13).fit(many_orders), rare_zip_df
    ).collect()
    assert [row.prediction for row in scored_rows] == [0] * 12


def test_forest_is_deterministic_across_parallelism_partitioning_and_row_order(
    many_orders, monkeypatch
):
    scores = []
    for parallelism, train_df in (
        (1, many_orders.rows),
        (16, many_orders.rows.orderBy(ZIP_COL).repartition(5)),
    ):
        monkeypatch.setattr(SparkContext, "defaultParallelism", parallelism)
        scores.append(
            predict(
                Forest(trees=5, depth=4).fit(training_set(train_df)), many_orders.rows
            ).collect()
        )
    assert_same_rows(*scores)


def test_forest_with_max_rows_trains_on_stratified_sample_and_scores_all_orders(
    frame, train
):
    sample = train.sample(500, seed=1)
    assert dict(sample.rows.groupBy("on_time").count().collect()) == sample.class_sizes
    assert sample.size in (499, 500)
    assert sample.class_sizes[0] / sample.size == pytest.approx(
        train.class_sizes[0] / train.size, abs=0.003
    )
    assert not sample.rows.exceptAll(train.sample(500, seed=2).rows).isEmpty()

    model = Forest(trees=30, depth=8, seed=1, max_rows=500).fit(train)
    scored_pdf = predict(model, frame, "on_time").toPandas()
    assert model.stages[-1].summary.predictions.count() == sample.size
    assert len(scored_pdf) == frame.count()
    assert pairwise_auc(scored_pdf.on_time, scored_pdf.score) > 0.7


def test_fitted_ensemble_creates_tree_wrappers_lazily(late_zips):
    forest = Forest(trees=3).fit(late_zips).stages[-1]
    assert "trees" not in vars(forest)
    assert len(forest.trees) == 3


def test_forest_job_scores_all_test_orders_and_writes_report(
    spark, medium_dir, frame, tmp_path
):
    scored_pdf = training.train_evaluate_forest(
        spark, medium_dir, str(tmp_path)
    ).toPandas()
    assert sorted(scored_pdf.order_id) == sorted(
        row.order_id for row in get_test_orders(frame).collect()
    )
    assert pairwise_auc(scored_pdf.on_time, scored_pdf.score) > 0.8
    assert set(scored_pdf.prediction) == {0, 1}
    assert (tmp_path / "classification_reports/model=forest/report.txt").exists()


def test_depth_curve_leaf_count_and_late_recall_increase_with_depth(
    spark, medium_dir, train, tmp_path
):
    curve_pdf = (
        training.forest_depth_curve(spark, medium_dir, str(tmp_path))
        .toPandas()
        .sort_values("growth")
    )
    assert len(curve_pdf) == 12
    assert (curve_pdf.roc_auc > 0.7).all()
    for _, group_pdf in curve_pdf.query("split == 'train'").groupby("weighting"):
        assert list(group_pdf.growth) == ["depth_10", "depth_20", "full"]
        assert list(group_pdf.deepest) == [10, 20, 30]
        assert set(zip(group_pdf.n_orders, group_pdf.n_late)) == {
            (train.size, train.class_sizes[0])
        }
        assert (group_pdf[["n_leaves", "late_recall"]].diff().dropna() >= [1, 0]).all(
            axis=None
        )
        assert group_pdf.roc_auc.iloc[2] > group_pdf.roc_auc.iloc[0]
        assert group_pdf.late_recall.iloc[2] > max(group_pdf.late_recall.iloc[0], 0.4)


def test_learning_curve_shows_forest_overfits_training_set(spark, small_dir):
    curve_pdf = training.forest_learning_curve(spark, small_dir).toPandas()
    assert list(curve_pdf.step) == [1, 2, 3, 4, 5]
    # The majority-class baseline (always on time) has an F1 of about 0.95 on both training and validation data.
    assert (curve_pdf.train_f1 > 0.99).all()
    assert curve_pdf.valid_f1.between(0.9, 0.98).all()


@pytest.mark.parametrize("label", [0, 1])
def test_classifiers_trained_on_single_class_predict_that_class(spark, label):
    train = training_set(
        make_model_frame(spark, [{"order_id": "only", "n_items": 1, "on_time": label}])
    )
    for classifier in (Forest(balanced=False), Boosting(trees=2), Logistic()):
        assert predict(classifier.fit(train), train.rows).first().prediction == label


def test_feature_importance_sums_one_hot_columns_by_source_feature(late_zips):
    rows = sorted(
        inspection.forest_feature_importance(late_zips, Forest(trees=30)).collect(),
        key=lambda row: row.rank,
    )

    assert sorted(row.feature for row in rows) == sorted(FEATURES)
    assert [row.rank for row in rows] == list(range(1, 20))
    assert math.fsum(row.importance for row in rows) == pytest.approx(1)
    assert (rows[0].feature, rows[0].n_inputs) == (ZIP_COL, 7)
    assert rows[0].importance > 0.8
