"""The order change feed. Each update contains an order's full state and may arrive late or be duplicated."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def get_latest_updates(updates: DataFrame, **extra_aggs: Column) -> DataFrame:
    """Return each order's latest update by ``changed_at``, breaking ties by the greatest ``update_id``.

    ``extra_aggs`` adds named aggregates over the order's updates. Unlike a window, an aggregation
    combines a frequently updated order's rows before the shuffle, and also works on a stream.
    """
    state_cols = [
        name
        for name in updates.columns
        if name not in ("order_id", "changed_at", "update_id")
    ]
    latest_updates = updates.groupBy("order_id").agg(
        F.max(F.struct("changed_at", "update_id", *state_cols)).alias("winner"),
        *(aggregate.alias(name) for name, aggregate in extra_aggs.items()),
    )
    return latest_updates.select("order_id", "winner.*", *extra_aggs)
