"""Model frames with train/test split, cross-validation fold and learning curve subset assignments.

Assignments are computed on the narrow labels table and joined back afterwards, to avoid ranking
the wide feature rows.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from doorstep.operators import sampling
from doorstep.operators.features import model_frame, order_features
from doorstep.operators.orders import delivery_labels
from doorstep.operators.sampling import SEED, TEST_FRACTION
from doorstep.schemas import LABEL, Tables
from doorstep.workspace import materialize


def split_labels(
    orders: DataFrame, test_fraction: float = TEST_FRACTION, seed: int = SEED
) -> DataFrame:
    """Return the id, label and ``split`` of every delivered order."""
    return sampling.stratified_split(
        delivery_labels(orders).select("order_id", LABEL), test_fraction, seed
    )


def training_labels(
    orders: DataFrame, test_fraction: float = TEST_FRACTION, seed: int = SEED
) -> DataFrame:
    """Return the id and label of every training order, materialized because ranking reads them more than once."""
    return materialize(
        sampling.get_train_orders(split_labels(orders, test_fraction, seed))
    )


def build_split_frame(
    tables: Tables, test_fraction: float = TEST_FRACTION, seed: int = SEED
) -> DataFrame:
    """Build the model frame with each order's train/test ``split``."""
    labels = delivery_labels(tables["shop_orders"])
    return sampling.stratified_split(
        model_frame(order_features(tables)), test_fraction, seed, labels
    )


def build_cv_frame(
    tables: Tables, test_fraction: float = TEST_FRACTION, seed: int = SEED
) -> DataFrame:
    """Build the model frame of training orders with their cross-validation ``fold``."""
    folds = _assign_folds(
        training_labels(tables["shop_orders"], test_fraction, seed), seed
    )
    return model_frame(order_features(tables)).join(folds, "order_id")


def build_learning_curve_frame(
    tables: Tables, test_fraction: float = TEST_FRACTION, seed: int = SEED
) -> DataFrame:
    """Build the model frame of training orders with their ``curve_fold`` and per-fold ``first_steps``."""
    steps = _assign_curve_steps(
        training_labels(tables["shop_orders"], test_fraction, seed), seed
    )
    return model_frame(order_features(tables)).join(steps, "order_id")


def build_experiment_frame(
    tables: Tables, test_fraction: float = TEST_FRACTION, seed: int = SEED
) -> DataFrame:
    """Build the full model frame with split, fold and learning curve assignments. Test orders get only a ``split``."""
    train_labels = training_labels(tables["shop_orders"], test_fraction, seed)
    return (
        model_frame(order_features(tables))
        .join(_assign_folds(train_labels, seed), "order_id", "left")
        .join(_assign_curve_steps(train_labels, seed), "order_id", "left")
        .withColumn("split", F.when(F.col("fold").isNull(), "test").otherwise("train"))
    )


def _assign_folds(labels: DataFrame, seed: int) -> DataFrame:
    return sampling.stratified_folds(labels, seed=seed).drop(LABEL)


def _assign_curve_steps(labels: DataFrame, seed: int) -> DataFrame:
    return (
        sampling.assign_learning_curve_subsets(labels, seed=seed)
        .withColumnRenamed("fold", "curve_fold")
        .drop("sizes")
    )
