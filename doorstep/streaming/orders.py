"""Streaming jobs that maintain delivery labels, overdue orders and punctuality metrics."""

from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from doorstep.functions.delivery import is_delivered, on_time_label
from doorstep.functions.times import whole_days_between
from doorstep.operators.changes import get_latest_updates
from doorstep.operators.orders import with_label
from doorstep.operators.punctuality import rolling_on_time
from doorstep.schemas import (
    DELIVERED_AT,
    ESTIMATED_DELIVERY,
    LABEL,
    PURCHASED_AT,
    to_ddl,
)
from doorstep.sources.ingest import ORDER_LAYOUT, IngestTable
from doorstep.sources.stored import (
    BatchTable,
    KeyedTable,
    VersionedTable,
    scratch_table,
)
from doorstep.streaming.live import (
    LiveTable,
    start_upsert_stream,
    start_staging_stream,
    start,
)

_OPEN_ORDER_COLUMNS = ("order_id", "customer_id", "order_status", ESTIMATED_DELIVERY)
_DAILY_SCHEMA = (
    "purchase_date date, n_records bigint, n_delivered bigint, n_on_time bigint"
)


def maintain_delivery_labels(
    updates: DataFrame, folder: str, interval: str | None = None
) -> LiveTable:
    """Maintain each order's latest label and distinct update count from the change feed.

    Streaming deduplication runs after the shuffle, so all duplicates of an update would land in one task.
    A staging stream first deduplicates each micro-batch, where Spark can use map-side aggregation.
    """
    projected = updates.select(
        "update_id",
        "changed_at",
        "order_id",
        "order_status",
        ESTIMATED_DELIVERY,
        DELIVERED_AT,
    )
    staging_table = BatchTable(
        updates.sparkSession, f"{folder}/updates", to_ddl(dict(projected.dtypes))
    )
    staged_updates, staging_query = start_staging_stream(
        projected,
        staging_table,
        f"{folder}/combining",
        lambda batch, version: staging_table.append(batch.distinct(), version),
        interval,
    )
    latest_updates = get_latest_updates(
        staged_updates.dropDuplicates(["update_id"]), n_updates=F.count("*")
    )
    labels = with_label(latest_updates).select(
        "order_id",
        F.col("update_id").alias("last_update_id"),
        "n_updates",
        "order_status",
        "delivery_delay_days",
        LABEL,
    )
    return replace(
        start_upsert_stream(labels, "order_id", folder, interval),
        upstream=staging_query,
    )


def maintain_rolling_on_time(
    orders: DataFrame, folder: str, interval: str | None = None
) -> LiveTable:
    """Maintain on-time metrics over seven-day sliding windows of delivery time from an order stream."""
    return start_upsert_stream(
        rolling_on_time(orders), "window_start", folder, interval
    )


def maintain_overdue_orders(
    updates: DataFrame, orders: DataFrame, folder: str, interval: str | None = None
) -> LiveTable:
    """Maintain a table of overdue open orders, initialized from ``orders`` and updated from the change feed.

    The current time is the maximum event time seen. As it advances, orders can become overdue without
    receiving an update, so each batch recomputes the result from the small subset awaiting delivery.
    """
    spark = orders.sparkSession
    initial_orders = orders.select(*_OPEN_ORDER_COLUMNS, DELIVERED_AT)
    pending_table = KeyedTable(
        spark, f"{folder}/awaited", "order_id", initial_orders.schema
    )
    event_time_table = VersionedTable(
        spark, f"{folder}/clock", updates.select("changed_at").schema
    )
    overdue_table = VersionedTable(
        spark,
        f"{folder}/table",
        _filter_overdue_orders(initial_orders, F.col(ESTIMATED_DELIVERY)).schema,
    )
    if pending_table.version() < 0:
        pending_table.replace(initial_orders.filter(_is_awaiting_delivery()))

    def process_batch(batch: DataFrame, version: int) -> None:
        with scratch_table(spark, batch) as latest_updates:
            pending_table.merge(
                latest_updates.select(*initial_orders.columns),
                version,
                deleted=~_is_awaiting_delivery(),
            )
            event_times = event_time_table.read(version - 1).union(
                latest_updates.select("changed_at")
            )
            event_time_table.replace(
                event_times.agg(F.max("changed_at").alias("changed_at")), version
            )
        overdue_table.replace(
            _filter_overdue_orders(
                pending_table.read(version), event_time_table.read(version).scalar()
            ),
            version,
        )

    return LiveTable(
        overdue_table,
        start(get_latest_updates(updates), folder, process_batch, interval),
    )


def maintain_daily_punctuality(
    files: DataFrame, folder: str, interval: str | None = None
) -> LiveTable:
    """Ingest a stream of order CSV files, deduplicated by content, and count their records by purchase date.

    Typed and quarantined records are stored in an :class:`IngestTable` at ``<folder>/ingest``.
    """
    spark = files.sparkSession
    ingest_table = IngestTable(spark, f"{folder}/ingest", ORDER_LAYOUT)
    daily_table = VersionedTable(spark, f"{folder}/table", _DAILY_SCHEMA)

    def process_batch(batch: DataFrame, version: int) -> None:
        ingest_table.load_distinct(batch, version)
        by_day = ingest_table.records(version).groupBy(F.col(PURCHASED_AT).cast("date"))
        batch_counts = by_day.agg(
            F.count("*"), F.count(DELIVERED_AT), F.count_if(on_time_label() == 1)
        )
        counts = daily_table.read(version - 1).union(batch_counts)
        daily_table.replace(
            counts.groupBy("purchase_date").sum().toDF(*counts.columns), version
        )

    return LiveTable(
        daily_table,
        start(ORDER_LAYOUT.own_files(files), folder, process_batch, interval),
    )


def _is_awaiting_delivery() -> Column:
    """Return whether an order is undelivered, is not canceled and has an estimated delivery date."""
    return (
        ~is_delivered()
        & ~F.col("order_status").eqNullSafe("canceled")
        & F.col(ESTIMATED_DELIVERY).isNotNull()
    )


def _filter_overdue_orders(pending_orders: DataFrame, now: Column) -> DataFrame:
    with_overdue_days = pending_orders.select(
        *_OPEN_ORDER_COLUMNS,
        whole_days_between(F.col(ESTIMATED_DELIVERY), now).alias("overdue_days"),
    )
    return with_overdue_days.filter(F.col("overdue_days") >= 1)
