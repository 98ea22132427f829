"""Feature table profiling for exploratory analysis before training."""

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from doorstep.operators.preprocessing import feature_name, numeric_values
from doorstep.schemas import LABEL, NUMERIC_FEATURES


def feature_profile_by_label(features: DataFrame) -> DataFrame:
    """Compute value and null counts, range, mean and population standard deviation per numeric feature and class."""
    profile = (
        numeric_values(features, [LABEL])
        .groupBy("position", LABEL)
        .agg(
            F.count("value").alias("n_values"),
            F.count_if(F.col("value").isNull()).alias("n_missing"),
            F.min("value").alias("min_value"),
            F.max("value").alias("max_value"),
            F.avg("value").alias("mean"),
            F.stddev_pop("value").alias("std"),
        )
    )
    return profile.select(feature_name(), "*").drop("position")


def feature_correlations(
    features: DataFrame, columns: Sequence[str] = (*NUMERIC_FEATURES, LABEL)
) -> DataFrame:
    """Compute the Pearson correlation for each pair of ``columns`` over rows where both are non-null.

    The correlation is null if either column is constant. Each task partially aggregates its rows into
    one set of moments per column pair, so only the moments are shuffled.
    """
    names = sorted(columns)
    values = features.select(F.array(*names).cast("array<double>").alias("values"))
    # Add a null row so every pair appears in the result even when the input is empty.
    values = values.union(
        features.sparkSession.range(1, numPartitions=1).select(F.lit(None))
    )
    pairs_sql = ", ".join(
        f"struct({a} AS a, {b} AS b)" for a, b in combinations(range(len(names)), 2)
    )
    value_a = F.col("values")[F.col("a")]
    value_b = F.col("values")[F.col("b")]
    value_pairs = values.select("values", F.expr(f"inline(array({pairs_sql}))")).select(
        "a",
        "b",
        F.when(value_b.isNotNull(), value_a).alias("x"),
        F.when(value_a.isNotNull(), value_b).alias("y"),
    )
    both_vary = (F.min("x") < F.max("x")) & (F.min("y") < F.max("y"))
    coefficient = F.try_divide(
        F.covar_pop("x", "y"), F.stddev_pop("x") * F.stddev_pop("y")
    )
    correlations = value_pairs.groupBy("a", "b").agg(
        F.count("x").alias("n"), F.when(both_vary, coefficient).alias("correlation")
    )
    return correlations.select(
        *(F.lit(names)[F.col(side)].alias(f"feature_{side}") for side in "ab"),
        "n",
        "correlation",
    )
