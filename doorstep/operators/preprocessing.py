"""Preprocessing statistics fitted on training orders, as DataFrames: medians, means, scales and vocabularies."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from doorstep.functions.values import total
from doorstep.operators.quantiles import (
    interpolated_quantile,
    ranked_values,
    ranked_values_per_set,
)
from doorstep.operators.running import add_running_totals, assign_range_slices
from doorstep.operators.sampling import NUM_FOLDS
from doorstep.schemas import CATEGORICAL_FEATURES, NUMERIC_FEATURES

# Placeholder category for null values.
MISSING_CATEGORY = "missing"


def numeric_values(
    df: DataFrame,
    id_cols: Sequence[str] = (),
    features: Sequence[str] = NUMERIC_FEATURES,
) -> DataFrame:
    """Unpivot numeric features to one row per order and feature, with ``id_cols``, ``position`` and ``value``."""
    values = F.array(*features).cast("array<double>")
    return df.select(*id_cols, F.posexplode(values).alias("position", "value"))


def category_values(
    df: DataFrame,
    id_cols: Sequence[str] = (),
    features: Sequence[str] = CATEGORICAL_FEATURES,
) -> DataFrame:
    """Unpivot categorical features to one row per order and feature, with ``id_cols``, ``position`` and ``category``."""
    categories = F.array(
        *(
            F.coalesce(F.col(name).cast("string"), F.lit(MISSING_CATEGORY))
            for name in features
        )
    )
    return df.select(*id_cols, F.posexplode(categories).alias("position", "category"))


def explode_training_sets(df: DataFrame, conditions: Sequence[Column]) -> DataFrame:
    """Return one row per order and matching condition, with the condition's index as ``training_set``."""
    memberships = F.array(
        *(F.when(condition, index) for index, condition in enumerate(conditions))
    )
    return df.withColumn("training_set", F.explode(memberships)).filter(
        F.col("training_set").isNotNull()
    )


def feature_positions(
    spark: SparkSession, features: Sequence[str] = NUMERIC_FEATURES
) -> DataFrame:
    """Return one row per feature ``position``. Union it with the values to keep every feature in an aggregation."""
    return spark.range(len(features), numPartitions=1).select(
        F.col("id").cast("int").alias("position")
    )


def feature_name(features: Sequence[str] = NUMERIC_FEATURES) -> Column:
    """Look up the feature name for ``position``. Positions are used because they are cheaper to shuffle."""
    return F.lit(list(features))[F.col("position")].alias("feature")


def numeric_fit_stats(
    train: DataFrame, features: Sequence[str] = NUMERIC_FEATURES
) -> DataFrame:
    """Compute each numeric feature's exact ``median``, and its ``mean`` and ``scale`` after median imputation.

    The scale is the population standard deviation, or 1 for a constant feature. All three are null
    for a feature with no non-null values.
    """
    ranked = ranked_values(numeric_values(train, features=features), ["position"])
    stats = _fit_stats(ranked, feature_positions(train.sparkSession, features))
    return stats.select(
        feature_name(features), "position", "n_missing", "median", "mean", "scale"
    )


def fit_stats_per_set(
    df: DataFrame,
    conditions: Sequence[Column],
    features: Sequence[str] = NUMERIC_FEATURES,
) -> DataFrame:
    """Compute :func:`numeric_fit_stats` and ``n_fit`` for multiple, possibly overlapping training sets in one pass.

    ``training_set`` *i* contains the orders that match the *i*-th condition.
    """
    training_rows = df.withColumn("is_member", F.array(*conditions)).filter(
        F.array_contains("is_member", True)
    )
    memberships = [F.col("is_member")[index] for index in range(len(conditions))]
    ranked = ranked_values_per_set(
        numeric_values(training_rows, ["is_member"], features),
        ["position"],
        memberships,
    )
    set_indices = F.explode(F.sequence(F.lit(0), F.lit(len(conditions) - 1)))
    stats = _fit_stats(
        ranked,
        feature_positions(df.sparkSession, features).withColumn(
            "training_set", set_indices
        ),
    )
    return stats.select(
        "training_set",
        feature_name(features),
        "n_fit",
        "n_missing",
        "median",
        "mean",
        "scale",
    )


def fold_fit_stats(df: DataFrame, num_folds: int = NUM_FOLDS) -> DataFrame:
    """Fit the statistics for each ``fold`` on the orders in all other folds."""
    train_conditions = [F.col("fold") != fold for fold in range(num_folds)]
    return fit_stats_per_set(df, train_conditions).withColumnRenamed(
        "training_set", "fold"
    )


def impute_features(df: DataFrame, stats: DataFrame) -> DataFrame:
    """Impute numeric nulls with the medians in ``stats`` and categorical nulls with ``MISSING_CATEGORY``.

    A numeric feature with no training values is unusable by a model, so it is set to null in every row.
    """
    imputed_cols = {
        name: (F.lit(None) if median is None else F.coalesce(name, F.lit(median))).cast(
            "double"
        )
        for name, median in stats.select("feature", "median").collect()
    }
    return df.withColumns(imputed_cols).fillna(MISSING_CATEGORY, CATEGORICAL_FEATURES)


def one_hot_vocabulary(
    df: DataFrame, features: Sequence[str] = CATEGORICAL_FEATURES
) -> DataFrame:
    """Return the one-hot index (``slot``) and the train and test order counts per feature and category.

    Indices are assigned by feature position, then by category in code point order. Categories that
    appear only in the test set get a null index.
    """
    counts = (
        category_values(df, ["split"], features)
        .groupBy("position", "category")
        .agg(
            *(
                F.count_if(F.col("split") == split).alias(f"n_{split}")
                for split in ("train", "test")
            )
        )
    )
    sort_cols = ["position", "category"]
    in_train = F.col("n_train") > 0
    indexed = add_running_totals(
        assign_range_slices(counts, [], sort_cols),
        [],
        sort_cols,
        {"slots": in_train.cast("int")},
    )
    one_hot_index = F.when(in_train, F.col("running_slots") - 1).cast("int")
    return indexed.select(
        feature_name(features),
        "category",
        one_hot_index.alias("slot"),
        "n_train",
        "n_test",
    )


def _fit_stats(ranked: DataFrame, groups: DataFrame) -> DataFrame:
    """Compute statistics for all ``groups``, including those with no rows in ``ranked``.

    Imputation adds identical values, whose effect on the mean and variance has a closed form, so the
    values are read only once.
    """
    with_all_groups = ranked.unionByName(groups, allowMissingColumns=True)
    observed_stats = with_all_groups.groupBy(*groups.columns).agg(
        total("count").alias("n_fit"),
        total(F.when(F.col("value").isNull(), F.col("count"))).alias("n_missing"),
        interpolated_quantile(0.5).alias("median"),
        F.max("group_mean").alias("known_mean"),
        F.sum(F.col("count") * F.pow(F.col("value") - F.col("group_mean"), 2)).alias(
            "known_squares"
        ),
        (F.min("value") == F.max("value")).alias("is_constant"),
    )
    missing_rate = F.try_divide("n_missing", "n_fit")
    delta = F.col("median") - F.col("known_mean")
    variance = (
        F.try_divide("known_squares", "n_fit")
        + missing_rate * (1 - missing_rate) * delta * delta
    )
    return observed_stats.withColumns(
        {
            "mean": F.when(F.col("is_constant"), F.col("median")).otherwise(
                F.col("known_mean") + missing_rate * delta
            ),
            "scale": F.when(F.col("is_constant"), 1.0).otherwise(F.sqrt(variance)),
        }
    )
