"""Exact distributed quantiles for groups of any size.

Spark's ``percentile`` and ``median`` collect a group's distinct values in a single task. This module
instead counts the values, ranks them by range slice, and keeps only those at the target ranks in the
final aggregation.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from doorstep.operators.running import add_running_totals, assign_range_slices


def ranked_values(df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Return one row per group and distinct ``value``, including null, with its ``count``.

    ``running_values`` is the group's cumulative count of non-null values, ``total_values`` is their
    total count, and ``group_mean`` is their mean.

    Materialize ``df`` first if the values are floating-point sums or means. They are used as shuffle
    keys, and a task retried after executor loss could recompute them with different rounding.
    """
    counts = assign_range_slices(
        df.groupBy(*group_cols, "value").count(), group_cols, ["value"]
    )
    measures = {
        "values": F.when(F.col("value").isNotNull(), F.col("count")).otherwise(0),
        "sum": F.col("value") * F.col("count"),
    }
    return add_running_totals(counts, group_cols, ["value"], measures).withColumn(
        "group_mean", F.try_divide("total_sum", "total_values")
    )


def ranked_values_per_set(
    df: DataFrame, group_cols: Sequence[str], memberships: Sequence[Column]
) -> DataFrame:
    """Compute :func:`ranked_values` for multiple, possibly overlapping row sets, indexed by ``training_set``.

    Each value is shuffled with one count column per set, so it is sorted once however many sets contain it.
    """
    value = F.col("value")
    set_indices = range(len(memberships))
    counts = df.groupBy(*group_cols, "value").agg(
        *(F.count_if(memberships[i]).alias(f"count_{i}") for i in set_indices)
    )
    measures = {
        f"values_{i}": F.when(value.isNotNull(), F.col(f"count_{i}")).otherwise(0)
        for i in set_indices
    }
    measures |= {
        f"sum_{i}": F.when(F.col(f"count_{i}") > 0, value * F.col(f"count_{i}"))
        for i in set_indices
    }
    set_structs = (
        f"struct({i} AS training_set, count_{i} AS count, running_values_{i} AS running_values, "
        f"total_values_{i} AS total_values, try_divide(total_sum_{i}, total_values_{i}) AS group_mean)"
        for i in set_indices
    )
    ranked = add_running_totals(
        assign_range_slices(counts, group_cols, ["value"]),
        group_cols,
        ["value"],
        measures,
    )
    return ranked.selectExpr(
        *group_cols, "value", f"inline(array({', '.join(set_structs)}))"
    ).filter(F.col("count") > 0)


def interpolated_quantile(probability: float) -> Column:
    """Return a linearly interpolated quantile aggregate over :func:`ranked_values`; null if there are no values."""
    position = (F.col("total_values") - 1) * probability
    lower, upper = (
        F.min(F.when(F.col("running_values") > rank, F.col("value")))
        for rank in (F.floor(position), F.ceil(position))
    )
    return lower + (upper - lower) * F.max(position - F.floor(position))
