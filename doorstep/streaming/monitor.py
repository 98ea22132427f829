"""Incrementally maintain monthly model quality metrics from score and outcome streams."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from doorstep.functions import metrics
from doorstep.functions.delivery import on_time_label
from doorstep.functions.times import month_start
from doorstep.operators.evaluation import logged_predictions
from doorstep.schemas import DELIVERED_AT, LABEL
from doorstep.sources.stored import KeyedTable, VersionedTable, scratch_table
from doorstep.streaming.live import LiveTable, start

# Outcomes are ordered by (changed_at, update_id). Both are null for initial outcomes, which sort first.
_OUTCOME_TYPE = f"struct<changed_at: timestamp_ntz, update_id: bigint, delivery_month: date, {LABEL}: int>"
_PREDICTION_COUNTS_TYPE = "map<struct<model: string, prediction: int>, bigint>"
_ORDER_STATE_SCHEMA = (
    f"order_id string, outcome {_OUTCOME_TYPE}, tallies {_PREDICTION_COUNTS_TYPE}"
)
_QUALITY_SCHEMA = "model string, delivery_month date, tp bigint, fp bigint, fn bigint, tn bigint, f1 double"


def maintain_model_quality(
    scores: DataFrame,
    updates: DataFrame,
    orders: DataFrame,
    folder: str,
    interval: str | None = None,
) -> LiveTable:
    """Maintain confusion counts and F1 per model and delivery month, with initial state from ``orders``.

    A score may arrive before or after its outcome, and a correction may change or remove an outcome
    that was already counted, which a stream-stream join could not retract. Instead, each order has
    one state row holding its outcome and a count per model and prediction, however often it is scored.
    Each micro-batch reads the affected rows once, subtracts their previous contribution and adds
    their new one.
    """
    spark = orders.sparkSession
    state_table = KeyedTable(spark, f"{folder}/ledger", "order_id", _ORDER_STATE_SCHEMA)
    quality_table = VersionedTable(spark, f"{folder}/table", _QUALITY_SCHEMA)
    if state_table.version() < 0:
        outcome = _build_outcome_struct(F.lit(None), F.lit(None)).alias("outcome")
        state_table.replace(
            orders.select(
                "order_id",
                outcome,
                F.create_map().cast(_PREDICTION_COUNTS_TYPE).alias("tallies"),
            )
        )

    def process_batch(batch: DataFrame, version: int) -> None:
        with (
            scratch_table(spark, _aggregate_events_by_order(batch)) as order_events,
            scratch_table(
                spark,
                _compute_state_changes(state_table.read(version - 1), order_events),
            ) as changes,
        ):
            state_table.merge(changes.select("order_id", "after.*"), version)
            counts = (
                quality_table.read(version - 1)
                .drop("f1")
                .union(_compute_confusion_deltas(changes.select("before.*"), sign=-1))
                .union(_compute_confusion_deltas(changes.select("after.*"), sign=1))
                .groupBy("model", "delivery_month")
                .agg(*(F.sum(cell).alias(cell) for cell in metrics.CONFUSION_CELLS))
            )
            quality_table.replace(
                counts.filter(metrics.n_scored() > 0).withColumn("f1", metrics.f1()),
                version,
            )

    predictions = logged_predictions(scores).select(
        "order_id", F.struct("model", "prediction").alias("guess")
    )
    outcomes = updates.select(
        "order_id",
        _build_outcome_struct(F.col("changed_at"), F.col("update_id")).alias("outcome"),
    )
    return LiveTable(
        quality_table,
        start(
            predictions.unionByName(outcomes, allowMissingColumns=True),
            folder,
            process_batch,
            interval,
        ),
    )


def _build_outcome_struct(changed_at: Column, update_id: Column) -> Column:
    return F.struct(
        changed_at, update_id, month_start(F.col(DELIVERED_AT)), on_time_label()
    ).cast(_OUTCOME_TYPE)


def _aggregate_events_by_order(events: DataFrame) -> DataFrame:
    """Return each order's latest outcome and prediction counts in a batch, using map-side aggregation."""
    prediction_counts = events.groupBy("order_id", "guess").agg(
        F.count("*").alias("n"), F.max("outcome").alias("outcome")
    )
    count_entry = F.when(F.col("guess").isNotNull(), F.struct("guess", "n"))
    return prediction_counts.groupBy("order_id").agg(
        F.max("outcome").alias("outcome"),
        F.map_from_entries(F.collect_list(count_entry)).alias("tallies"),
    )


def _compute_state_changes(
    order_state: DataFrame, order_events: DataFrame
) -> DataFrame:
    # Filter the state with a semi join first so that only the affected orders are shuffled.
    affected_state = order_state.join(
        order_events.select("order_id"), "order_id", "left_semi"
    )
    merged_counts = F.map_zip_with(
        "before.tallies",
        "tallies",
        lambda _, old, new: F.zeroifnull(old) + F.zeroifnull(new),
    )
    after = F.struct(
        F.greatest("before.outcome", "outcome").alias("outcome"),
        F.coalesce(merged_counts, "tallies").alias("tallies"),
    )
    before = affected_state.select(
        "order_id", F.struct("outcome", "tallies").alias("before")
    )
    return order_events.join(before, "order_id", "left").select(
        "order_id", "before", after.alias("after")
    )


def _compute_confusion_deltas(order_state: DataFrame, sign: int) -> DataFrame:
    prediction_counts = order_state.select(
        "outcome.*", F.explode("tallies").alias("guess", "n")
    ).select("*", "guess.*")
    cells = (
        F.when(metrics.in_confusion_cell(cell), sign * F.col("n")).otherwise(0)
        for cell in metrics.CONFUSION_CELLS
    )
    return prediction_counts.filter(F.col(LABEL).isNotNull()).select(
        "model", "delivery_month", *cells
    )
