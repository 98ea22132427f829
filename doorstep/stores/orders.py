"""The stored orders table, maintained by upserts from the change feed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from doorstep.operators.changes import get_latest_updates
from doorstep.operators.joins import semi_join
from doorstep.schemas import EXPORT_SCHEMAS, to_ddl
from doorstep.sources.stored import KeyedTable

_ORDER_SCHEMA = EXPORT_SCHEMAS["shop_orders"]
_STORE_SCHEMA = f"{to_ddl(_ORDER_SCHEMA)}, last_changed_at timestamp_ntz, last_update_id bigint, change string"


class OrderStore:
    """Stores each order's latest state, last applied update and change type (``kept``, ``updated`` or ``inserted``)."""

    def __init__(self, spark: SparkSession, path: str):
        self.table = KeyedTable(spark, path, "order_id", _STORE_SCHEMA)

    def initialize(self, orders: DataFrame) -> None:
        """Write the initial orders export as version 0, unless the table already exists."""
        if self.table.version() < 0:
            self.table.replace(
                orders.select(
                    *_ORDER_SCHEMA,
                    F.lit(None).cast("timestamp_ntz").alias("last_changed_at"),
                    F.lit(None).cast("bigint").alias("last_update_id"),
                    F.lit("kept").alias("change"),
                )
            )

    def merge(self, updates: DataFrame, version: int | None = None) -> None:
        """Upsert only the ``updates`` newer than the stored state, so arrival order and batching do not matter."""
        latest_updates = get_latest_updates(updates)
        # Filter the table first so that only the updated orders are shuffled.
        existing = semi_join(self.read(), latest_updates, "order_id").select(
            "order_id",
            F.struct("last_changed_at", "last_update_id").alias("applied"),
            "change",
        )
        incoming = F.struct(
            F.col("changed_at").alias("last_changed_at"),
            F.col("update_id").alias("last_update_id"),
        )
        is_newer = F.col("applied").isNull() | (incoming > F.col("applied"))
        newer = latest_updates.join(existing, "order_id", "left").filter(is_newer)
        change_type = F.when(
            F.col("change").isin("kept", "updated"), "updated"
        ).otherwise("inserted")
        upserts = newer.withColumn("applied", incoming).select(
            *_ORDER_SCHEMA, "applied.*", change_type.alias("change")
        )
        self.table.merge(upserts, version)

    def read(self, version: int | None = None) -> DataFrame:
        """Read the orders as of ``version``, which defaults to the latest."""
        return self.table.read(version)
