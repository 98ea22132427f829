"""Tests for splits, folds, subsets and weights. Sizes are exact, and assignments depend only on the seed and IDs."""

import hashlib
from collections import Counter

import pytest

from doorstep.operators import sampling
from doorstep.workspace import create_small_df
from tests.helpers import assert_same_rows


def make_labelled_df(spark, n_late, n_on_time):
    rows = [(f"order {i}", int(i >= n_late)) for i in range(n_late + n_on_time)]
    return create_small_df(spark, rows, "order_id string, on_time int")


@pytest.mark.parametrize(
    ("late", "on_time", "test_share", "held_out"),
    [
        (10, 90, 0.2, (2, 18)),
        (5, 30, 0.2, (1, 6)),
        (0, 100, 0.07, (0, 7)),
        (3, 8, 0.2, (1, 2)),
        (2, 2, 0.2, (0, 1)),
        (1, 40, 0.9, (1, 36)),
        (3, 6, 1 / 3, (1, 2)),
        (0, 7, 0.2, (0, 2)),
        (1, 0, 0.2, (1, 0)),
    ],
)
def test_stratified_split_holds_out_exact_count_per_class_by_highest_hash(
    spark, late, on_time, test_share, held_out
):
    rows = sampling.stratified_split(
        make_labelled_df(spark, late, on_time), test_share, seed=5
    ).collect()

    rows.sort(
        key=lambda row: hashlib.md5(f"5:split:{row.order_id}".encode()).hexdigest()
    )
    for label, (class_size, n_test) in enumerate(zip((late, on_time), held_out)):
        assert [row.split for row in rows if row.on_time == label] == ["train"] * (
            class_size - n_test
        ) + ["test"] * n_test


@pytest.mark.parametrize(
    "draw",
    [sampling.stratified_split, sampling.stratified_folds, sampling.training_subsets],
)
def test_assignments_depend_on_seed_not_partitioning_or_row_order(
    spark, configure, draw
):
    orders_df = make_labelled_df(spark, 300, 1700)
    baseline_rows = draw(orders_df).collect()

    assert set(draw(orders_df, seed=1).collect()) != set(baseline_rows)
    configure({"spark.sql.shuffle.partitions": 20})
    assert_same_rows(
        draw(orders_df.orderBy(orders_df.order_id.desc()).repartition(7)), baseline_rows
    )


def test_fold_sizes_differ_by_at_most_one_overall_and_per_class(spark):
    rows = sampling.stratified_folds(make_labelled_df(spark, 13, 94), folds=4).collect()
    for classes in ({0}, {1}, {0, 1}):
        sizes = Counter(row.fold for row in rows if row.on_time in classes)
        assert set(sizes) == {0, 1, 2, 3}
        assert max(sizes.values()) - min(sizes.values()) <= 1


def test_training_subset_sizes_are_identical_across_folds(spark):
    rows = sampling.training_subsets(make_labelled_df(spark, 13, 90)).collect()
    for fold in range(5):
        sizes = [
            sum(row.fold == fold and row.first_step <= step for row in rows)
            for step in range(1, 6)
        ]
        assert sizes == [8, 26, 45, 63, 82]


def test_training_subsets_are_never_empty(spark):
    rows = sampling.training_subsets(make_labelled_df(spark, 1, 2)).collect()
    assert Counter((row.first_step, row.train_size) for row in rows) == {
        (1, 1): 5,
        (5, 2): 5,
    }


@pytest.mark.parametrize(
    ("late", "on_time", "weights"), [(1, 3, {0: 2, 1: 2 / 3}), (0, 3, {1: 1})]
)
def test_balanced_weights(spark, late, on_time, weights):
    weighted_df = sampling.add_balanced_weights(make_labelled_df(spark, late, on_time))
    assert dict(weighted_df.select("on_time", "weight").collect()) == pytest.approx(
        weights
    )


def test_invalid_sampling_parameters_raise(spark):
    with pytest.raises(ValueError, match="test share"):
        sampling.stratified_split(make_labelled_df(spark, 1, 1), test_share=1)
    with pytest.raises(ValueError, match="two folds"):
        sampling.stratified_folds(make_labelled_df(spark, 1, 1), folds=1)
