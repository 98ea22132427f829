"""Validation and ingestion jobs for the exported tables, the branch shops' files and the change feed.

Jobs that persist data write to ``out_dir``, which defaults to a new directory in the shared
workspace. Rerunning a job with the same ``out_dir`` resumes from the state stored there.
"""

from pyspark.sql import DataFrame, SparkSession

from doorstep.operators import audit
from doorstep.plans.features import ORDER_FEATURES_SQL
from doorstep.schemas import EXPORT_SCHEMAS
from doorstep.sources import export_files
from doorstep.sources.ingest import (
    ORDER_LAYOUT,
    REVIEW_LAYOUT,
    IngestTable,
    summarize_quarantine,
)
from doorstep.sources.parquet import read_feature_tables, read_table, read_tables
from doorstep.stores.features import FeatureStore
from doorstep.stores.orders import OrderStore
from doorstep.workspace import make_unique_path


def join_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report null, unmatched and hot join keys for each of the nine foreign keys in the exported tables."""
    return audit.audit_join_keys(read_tables(spark, data_dir, *EXPORT_SCHEMAS))


JOIN_KEY_AUDIT_SQL = "UNION ALL".join(f"""
    SELECT '{child}' AS child_table, '{parent}' AS parent_table, count(*) AS n_rows, count(*) - count(k) AS n_null_key,
           count(k) FILTER (orphan) AS n_unmatched, count(DISTINCT k) FILTER (orphan) AS n_unmatched_keys,
           coalesce(max(copies), 0) AS max_rows_per_key,
           (SELECT count(DISTINCT {parent_key}) FROM {parent} p ANTI JOIN {child} c ON c.{child_key} = p.{parent_key})
               AS n_childless_keys
    FROM (
        SELECT {child_key} AS k, count({child_key}) OVER (PARTITION BY {child_key}) AS copies,
               NOT EXISTS (FROM {parent} p WHERE p.{parent_key} = c.{child_key}) AS orphan
        FROM {child} c
    )
    """ for child, child_key, parent, parent_key in audit.FOREIGN_KEYS)


def validate_export_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each received CSV file for missing required columns, malformed records and duplicate content."""
    return export_files.validate_export_files(
        read_table(spark, data_dir, "export_files")
    )


def infer_export_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the type of each column in the received CSV files from all of its values."""
    return export_files.infer_export_types(read_table(spark, data_dir, "export_files"))


def ingest_order_files(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load the order CSV files into a typed table, quarantining invalid data, and return its records."""
    ingest_table = IngestTable(
        spark, out_dir or make_unique_path(spark, "order-files"), ORDER_LAYOUT
    )
    ingest_table.load(read_table(spark, data_dir, "export_files"))
    return ingest_table.records()


def ingest_review_files(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load the review CSV files with their comments intact, quarantining invalid data, and return the records."""
    ingest_table = IngestTable(
        spark, out_dir or make_unique_path(spark, "review-files"), REVIEW_LAYOUT
    )
    ingest_table.load(read_table(spark, data_dir, "export_files"))
    return ingest_table.records()


def quarantine_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count quarantined order and review files and records by reason, for follow-up with the branch shops."""
    files = read_table(spark, data_dir, "export_files")
    return summarize_quarantine(files, ORDER_LAYOUT).union(
        summarize_quarantine(files, REVIEW_LAYOUT)
    )


def upsert_orders(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Merge the change feed into the stored orders, and return every order's latest state."""
    store = OrderStore(spark, out_dir or make_unique_path(spark, "orders"))
    store.initialize(read_table(spark, data_dir, "shop_orders"))
    store.merge(read_table(spark, data_dir, "order_updates"))
    return store.read().drop("last_changed_at")


LATEST_UPDATES_SQL = """
SELECT * FROM order_updates
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY changed_at DESC, update_id DESC) = 1
"""

MERGED_ORDERS_SQL = f"""
SELECT *, NULL::BIGINT AS last_update_id, 'kept' AS change FROM shop_orders ANTI JOIN order_updates USING (order_id)
UNION ALL
SELECT * EXCLUDE (update_id, changed_at), update_id,
       CASE WHEN order_id IN (SELECT order_id FROM shop_orders) THEN 'updated' ELSE 'inserted' END
FROM ({LATEST_UPDATES_SQL})
"""


def refresh_order_features(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Incrementally refresh the stored feature table from the change feed, recomputing only the affected rows."""
    store = FeatureStore(
        spark,
        out_dir or make_unique_path(spark, "features"),
        read_feature_tables(spark, data_dir),
    )
    store.initialize()
    store.refresh(read_table(spark, data_dir, "order_updates"))
    return store.read()


REFRESHED_FEATURES_SQL = f"""
WITH merged AS ({MERGED_ORDERS_SQL})
SELECT * FROM (WITH shop_orders AS (SELECT * FROM merged) {ORDER_FEATURES_SQL})
"""
