"""Running totals that scale to large, skewed groups.

A window processes each group in a single task, and the groups here (a class, a model, a customer)
can hold much of the table. So each group is first split into ordered *slices*. Windows run within
the slices, and a summary with one row per slice propagates totals and values across slices.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from doorstep.workspace import materialize

SLICE_COL = "_slice"
_SEGMENT_COL = "_piece"


def assign_range_slices(
    df: DataFrame, group_cols: Sequence[str], order_cols: Sequence[str]
) -> DataFrame:
    """Range-partition ``df`` by ``group_cols`` and ``order_cols`` into roughly equal slices, regardless of skew.

    Spark samples the data to choose the range bounds, so the result is materialized to ensure that
    downstream readers and retried tasks see the same slices.
    """
    return materialize(
        df.repartitionByRange(*group_cols, *order_cols).withColumn(
            SLICE_COL, F.spark_partition_id()
        )
    )


def add_running_totals(
    sliced_df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[str],
    measures: Mapping[str, Column],
    lead_cols: Sequence[str] = (),
) -> DataFrame:
    """Add ``running_<name>`` (including the current row) and ``total_<name>`` for each measure.

    Both are computed per ``group_cols`` group, with null treated as a regular key. ``SLICE_COL`` must
    split the rows into consecutive ascending ranges of ``group_cols`` and ``order_cols``. For each
    column in ``lead_cols``, ``next_<column>`` holds its value in the group's next row, or null in the
    last row.
    """
    segment_key = F.struct(SLICE_COL, *group_cols)
    # Safe to broadcast: only a slice's first and last groups can span slices, so there are at most two rows per slice.
    offsets = F.broadcast(
        _compute_slice_offsets(sliced_df, group_cols, order_cols, measures, lead_cols)
    )
    segment_window = Window.partitionBy(*group_cols, SLICE_COL).orderBy(*order_cols)
    running_window = segment_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    total_window = segment_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )

    new_cols = {}
    for name, measure in measures.items():
        new_cols[f"running_{name}"] = F.zeroifnull(f"_before_{name}") + F.zeroifnull(
            F.sum(measure).over(running_window)
        )
        new_cols[f"total_{name}"] = F.coalesce(
            f"_total_{name}", F.sum(measure).over(total_window)
        )
    for column in lead_cols:
        is_segment_end = F.lead(F.lit(False), default=True).over(segment_window)
        new_cols[f"next_{column}"] = F.when(
            is_segment_end, F.col(f"_after_{column}")
        ).otherwise(F.lead(column).over(segment_window))
    return (
        sliced_df.join(offsets, segment_key == F.col(_SEGMENT_COL), "left")
        .withColumns(new_cols)
        .drop(SLICE_COL, *offsets.columns)
    )


def _compute_slice_offsets(
    sliced_df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[str],
    measures: Mapping[str, Column],
    lead_cols: Sequence[str],
) -> DataFrame:
    """Return the preceding sums, group totals and lead values for each segment of a group that spans slices."""
    segments = sliced_df.groupBy(SLICE_COL, *group_cols).agg(
        *(F.sum(measure).alias(f"_sum_{name}") for name, measure in measures.items()),
        *(
            F.min_by(column, F.struct(*order_cols)).alias(f"_first_{column}")
            for column in lead_cols
        ),
    )
    group_window = Window.partitionBy(*group_cols).orderBy(SLICE_COL)
    preceding_window = group_window.rowsBetween(Window.unboundedPreceding, -1)
    total_window = group_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    offsets = segments.select(
        F.struct(SLICE_COL, *group_cols).alias(_SEGMENT_COL),
        F.count("*").over(total_window).alias("_pieces"),
        *(
            F.sum(f"_sum_{name}").over(preceding_window).alias(f"_before_{name}")
            for name in measures
        ),
        *(
            F.sum(f"_sum_{name}").over(total_window).alias(f"_total_{name}")
            for name in measures
        ),
        *(
            F.lead(f"_first_{column}").over(group_window).alias(f"_after_{column}")
            for column in lead_cols
        ),
    )
    return offsets.filter(F.col("_pieces") > 1)
