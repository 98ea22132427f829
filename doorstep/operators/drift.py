"""Monthly feature drift from the training orders, measured by the population stability index (PSI)."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from doorstep.functions.values import total
from doorstep.operators.preprocessing import feature_name, numeric_values
from doorstep.operators.quantiles import ranked_values
from doorstep.operators.sampling import get_train_orders
from doorstep.schemas import CATEGORICAL_FEATURES
from doorstep.workspace import materialize

NUMERIC_BINS = 10
# Values at most this far above a bin edge count as equal to it, to absorb floating-point error in sums and means.
EDGE_TOLERANCE = 1e-6
# Lower bound on a bin's share, which keeps the logarithm finite for empty bins.
MIN_BIN_SHARE = 1e-4


def feature_drift(df: DataFrame) -> DataFrame:
    """Return the order count, null count and ``psi`` per feature and ``purchase_month`` of a materialized split frame.

    Numeric features are binned by the training deciles; each category and null get their own bins. A PSI above
    0.25 is commonly taken as a reason to retrain. To avoid cross-joining months and bins, the PSI of an empty
    month is computed once, then adjusted for the bins present in each month.
    """
    n_baseline = max(get_train_orders(df).count(), 1)
    grouped = _bin_features(df).groupBy("feature", "bin", "purchase_month")
    baseline_share = (
        F.sum("n_train").over(Window.partitionBy("feature", "bin")) / n_baseline
    )
    bin_counts = materialize(
        grouped.agg(
            F.count("*").alias("n"),
            F.count_if(F.col("split") == "train").alias("n_train"),
        )
        .withColumn("baseline_share", baseline_share)
        .withColumn("if_empty", _index(F.lit(0.0), F.col("baseline_share")))
    )
    bins = bin_counts.select("feature", "bin", "if_empty").distinct()
    # Both are small enough to broadcast: one row per feature and one row per month.
    empty_month_psi = bins.groupBy("feature").agg(F.sum("if_empty").alias("all_empty"))
    monthly_counts = df.groupBy(F.col("purchase_month").alias("month")).agg(
        F.count("*").alias("n_orders")
    )
    correction = _index(
        F.col("n") / F.col("n_orders"), F.col("baseline_share")
    ) - F.col("if_empty")
    return (
        bin_counts.join(F.broadcast(empty_month_psi), "feature")
        .join(
            F.broadcast(monthly_counts),
            F.col("purchase_month").eqNullSafe(F.col("month")),
        )
        .groupBy("feature", "purchase_month", "n_orders")
        .agg(
            total(F.when(F.col("bin").isNull(), F.col("n"))).alias("n_missing"),
            F.greatest(F.max("all_empty") + F.sum(correction), F.lit(0.0)).alias("psi"),
        )
    )


def _bin_features(df: DataFrame) -> DataFrame:
    """Return one row per order and feature, with its ``bin`` as a string."""
    keys = ["purchase_month", "split"]
    value = F.col("value")
    deciles = (
        F.min(
            F.when(
                NUMERIC_BINS * F.col("running_values") >= step * F.col("total_values"),
                value,
            )
        )
        for step in range(1, NUMERIC_BINS)
    )
    baseline = ranked_values(numeric_values(get_train_orders(df)), ["position"])
    # The bin edges are small enough to broadcast: one row per numeric feature.
    edges = F.broadcast(
        baseline.groupBy("position").agg(F.array(*deciles).alias("edges"))
    )
    bin_idx = F.zeroifnull(
        F.array_size(F.filter("edges", lambda edge: value - edge > EDGE_TOLERANCE))
    )
    numeric = numeric_values(df, keys).join(edges, "position", "left")
    return numeric.select(
        *keys,
        feature_name(),
        F.when(value.isNotNull(), bin_idx).cast("string").alias("bin")
    ).union(df.unpivot(keys, list(CATEGORICAL_FEATURES), "feature", "bin"))


def _index(month_share: Column, baseline_share: Column) -> Column:
    """Return one bin's contribution to the population stability index."""
    p, q = (
        F.greatest(share, F.lit(MIN_BIN_SHARE))
        for share in (month_share, baseline_share)
    )
    return (p - q) * F.log(p / q)
