"""Tests for imputation, scaling and encoding on a small DataFrame with hand-computed expected values."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from doorstep.models.encoding import Encoding
from doorstep.models.training import labelled_vectors, build_training_sets
from doorstep.operators.preprocessing import (
    impute_features,
    numeric_fit_stats,
    one_hot_vocabulary,
)
from doorstep.operators.sampling import get_train_orders
from tests.helpers import assert_same_rows, make_model_frame

ZIP_COL = "customer_zip_code_prefix"
COLUMNS = (
    "order_id",
    "split",
    "on_time",
    "total_payment",
    "n_items",
    "avg_weight_g",
    "payment_type",
    ZIP_COL,
)
ROWS = [
    ("a", "train", 1, 1.0, 0.1, None, "b", "9999"),
    ("b", "train", 1, 2.0, 0.1, None, "a", "10000"),
    ("c", "train", 1, 3.0, 0.1, None, "b", "10000"),
    ("d", "train", 0, 4.0, None, None, None, "10000"),
    ("e", "train", 0, None, None, None, "missing", "10000"),
    ("f", "test", 1, 1000.0, 2.1, 5.0, "z", None),
    ("g", "test", 0, None, None, None, "a", "9999"),
]


@pytest.fixture(scope="module")
def frame(spark):
    return make_model_frame(spark, [dict(zip(COLUMNS, row)) for row in ROWS])


@pytest.fixture(scope="module")
def encoding(frame):
    return Encoding.fit(get_train_orders(frame))


def vectors(frame, stages):
    return {
        row.order_id: row.features.toArray()
        for row in labelled_vectors(frame, stages, "order_id").collect()
    }


def test_fit_stats_for_partially_null_constant_and_all_null_features(frame):
    stats = {
        row.feature: row[2:]
        for row in numeric_fit_stats(get_train_orders(frame)).collect()
    }
    assert stats["total_payment"] == pytest.approx((1, 2.5, 2.5, 1.0))
    assert stats["n_items"] == (2, 0.1, 0.1, 1.0)
    assert stats["avg_weight_g"] == (5, None, None, None)


def test_scale_is_numerically_stable_with_large_mean(spark):
    df = make_model_frame(
        spark, [{"total_payment": 1e9 + value} for value in (1, 2, 3, 4)]
    )
    assert numeric_fit_stats(df, ["total_payment"]).first().scale == pytest.approx(
        math.sqrt(1.25)
    )


def test_imputes_test_set_with_training_statistics(frame):
    imputed_df = impute_features(
        frame, numeric_fit_stats(get_train_orders(frame))
    ).filter("split = 'test'")
    assert_same_rows(
        imputed_df.select(*COLUMNS[3:]),
        [(1000.0, 2.1, None, "z", "missing"), (2.5, 0.1, None, "a", "9999")],
    )


def test_input_names_list_usable_numeric_features_before_one_hot_features(
    frame, encoding
):
    indicators = [
        "payment_type=a",
        "payment_type=b",
        "payment_type=missing",
        f"{ZIP_COL}=10000",
        f"{ZIP_COL}=9999",
    ]
    assert encoding.input_names() == ["total_payment", "n_items", *indicators]

    slots = {
        f"{row.feature}={row.category}": row.slot
        for row in one_hot_vocabulary(frame).collect()
    }
    unseen_categories = {"payment_type=z": None, f"{ZIP_COL}=missing": None}
    assert (
        slots
        == {name: slot for slot, name in enumerate(indicators)} | unseen_categories
    )


def test_linear_vector_matches_encoded_entries_plus_intercept(frame, encoding):
    actual = vectors(frame, encoding.linear_stages())
    assert actual["f"] == pytest.approx([997.5, 2, 0, 0, 0, 0, 0, 1])

    expected = {order_id: np.eye(8)[-1] for order_id in actual}
    for entry in encoding.entries(frame).collect():
        expected[entry.order_id][entry.position] = entry.value
    assert all(
        actual[order_id] == pytest.approx(expected[order_id]) for order_id in actual
    )


def test_tree_vector_matches_linear_vector_without_intercept(frame, encoding):
    linear_vectors = vectors(frame, encoding.linear_stages())
    tree_vectors = vectors(frame, encoding.tree_stages())
    assert all(
        np.array_equal(tree_vectors[order_id], vector[:-1])
        for order_id, vector in linear_vectors.items()
    )


def test_each_training_set_is_fitted_only_on_its_own_rows(frame, encoding):
    train_set, late_set = build_training_sets(
        frame, [F.col("split") == "train", F.col("on_time") == 0]
    )

    assert train_set.class_sizes == {0: 2, 1: 3}
    assert (train_set.encoding.scalings, train_set.encoding.indicators) == (
        encoding.scalings,
        encoding.indicators,
    )
    assert dict(
        train_set.rows.select("on_time", train_set.balanced_weight()).collect()
    ) == pytest.approx({0: 5 / 4, 1: 5 / 6})
    assert late_set.class_sizes == {0: 3}
    assert late_set.encoding.scalings == {"total_payment": (4.0, 4.0, 1.0)}
    assert late_set.encoding.indicators["payment_type"] == (
        "payment_type=a",
        "payment_type=missing",
    )


def test_empty_training_set_raises(frame):
    with pytest.raises(ValueError, match="no orders to train on"):
        build_training_sets(frame, [F.lit(False)])
