"""Feature tables, built in full from a CSV export or refreshed incrementally from order changes."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from doorstep.operators.customers import HISTORY_FEATURES, customer_history
from doorstep.operators.features import (
    model_frame,
    filter_tables_by_orders,
    order_features,
)
from doorstep.operators.joins import join_dimension, semi_join
from doorstep.operators.orders import open_orders
from doorstep.schemas import FEATURE_TABLES, LABEL, Tables
from doorstep.sources.csv_catalog import load_catalog
from doorstep.sources.stored import KeyedTable, VersionedTable, scratch_table
from doorstep.stores.orders import OrderStore
from doorstep.workspace import materialize


def csv_to_model_frame(
    spark: SparkSession,
    data_dir: str,
    out_dir: str,
    fallback_dir: str | None = None,
    file_names: Mapping[str, str] | None = None,
) -> DataFrame:
    """Build the training table from a CSV export, write it to ``<out_dir>/model_frame`` and read it back."""
    tables = load_catalog(
        spark, data_dir, fallback_dir, FEATURE_TABLES, file_names
    ).tables
    output_table = VersionedTable(spark, f"{out_dir}/model_frame")
    output_table.replace(model_frame(order_features(tables)))
    return output_table.read()


class FeatureStore:
    """Incrementally maintained order features. Only orders change; the other ``tables`` are treated as static.

    The feature table's version matches the orders version it was computed from. If a refresh is
    interrupted after merging the orders, the next refresh therefore completes it.
    """

    def __init__(self, spark: SparkSession, path: str, tables: Tables):
        self.orders = OrderStore(spark, f"{path}/orders")
        self.features = KeyedTable(spark, f"{path}/features", "order_id")
        self._tables = tables

    def initialize(self) -> None:
        """Write the initial orders and feature tables if they do not exist yet."""
        self.orders.initialize(self._tables["shop_orders"])
        if self.features.version() < 0:
            current_tables = {**self._tables, "shop_orders": self.orders.read()}
            self.features.replace(
                order_features(current_tables), self.orders.table.version()
            )

    def refresh(self, updates: DataFrame) -> None:
        """Merge ``updates`` into the orders, then upsert or delete the affected feature rows."""
        self.orders.merge(updates)
        changed_ids = self.orders.table.keys_merged_after(self.features.version())
        with scratch_table(
            updates.sparkSession, semi_join(self.orders.read(), changed_ids, "order_id")
        ) as changed:
            ids_to_delete = open_orders(changed).select("order_id")
            feature_changes = self._affected_rows(changed).unionByName(
                ids_to_delete, allowMissingColumns=True
            )
            self.features.merge(
                feature_changes,
                self.orders.table.version(),
                deleted=F.col(LABEL).isNull(),
            )

    def read(self) -> DataFrame:
        """Read the current features, one row per delivered order."""
        return self.features.read()

    def _affected_rows(self, changed: DataFrame) -> DataFrame:
        """Recompute features for the changed orders and the other orders of their current and previous customers.

        Only customer history is recomputed for the unchanged orders, so their items and payments are not read.
        """
        existing = self.read()
        customers = changed.select("customer_id").union(
            semi_join(existing, changed, "order_id").select("customer_id")
        )
        related_orders = semi_join(existing, customers, "customer_id").join(
            changed, "order_id", "left_anti"
        )
        recomputed = order_features(filter_tables_by_orders(self._tables, changed))
        affected = materialize(
            recomputed.unionByName(related_orders).drop(*HISTORY_FEATURES)
        )
        return join_dimension(
            affected, customer_history(affected), "customer_id"
        ).select(*existing.columns)
