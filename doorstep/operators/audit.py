"""Data quality checks on the input tables, to be reviewed before any downstream processing."""

from collections.abc import Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from doorstep.functions.values import total
from doorstep.schemas import Tables


class ForeignKey(NamedTuple):
    """A child table's column that references a parent table's column."""

    child: str
    child_key: str
    parent: str
    parent_key: str


FOREIGN_KEYS = (
    ForeignKey("shop_orders", "customer_id", "shop_customers", "customer_id"),
    ForeignKey("order_items", "order_id", "shop_orders", "order_id"),
    ForeignKey("order_payments", "order_id", "shop_orders", "order_id"),
    ForeignKey("order_reviews", "order_id", "shop_orders", "order_id"),
    ForeignKey("order_items", "product_id", "products", "product_id"),
    ForeignKey("order_items", "seller_id", "sellers", "seller_id"),
    ForeignKey(
        "products",
        "product_category_name",
        "category_translation",
        "product_category_name",
    ),
    ForeignKey(
        "shop_customers",
        "customer_zip_code_prefix",
        "geolocation",
        "geolocation_zip_code_prefix",
    ),
    ForeignKey(
        "sellers",
        "seller_zip_code_prefix",
        "geolocation",
        "geolocation_zip_code_prefix",
    ),
)


def audit_join_keys(
    tables: Tables, foreign_keys: Sequence[ForeignKey] = FOREIGN_KEYS
) -> DataFrame:
    """Report null and unmatched child keys, key skew and unreferenced parent keys for each foreign key."""
    return reduce(
        DataFrame.union, (_audit_foreign_key(tables, fk) for fk in foreign_keys)
    )


def profile_columns(df: DataFrame) -> DataFrame:
    """Return row, null and distinct counts for each column, plus the total character count for string columns."""
    column_stats = (
        F.struct(
            F.lit(name).alias("column_name"),
            F.count("*").alias("n_rows"),
            F.count_if(F.col(name).isNull()).alias("n_null"),
            F.count_distinct(name).alias("n_distinct"),
            (total(F.length(name)) if dtype == "string" else F.lit(None))
            .cast("bigint")
            .alias("n_chars"),
        )
        for name, dtype in df.dtypes
    )
    return df.agg(F.array(*column_stats).alias("columns")).select(F.inline("columns"))


def _audit_foreign_key(tables: Tables, fk: ForeignKey) -> DataFrame:
    """Count child and parent keys in one aggregation. With no join, duplicate and skewed keys add no extra cost."""
    child_keys = tables[fk.child].select(
        F.col(fk.child_key).alias("key"), F.lit(True).alias("is_child")
    )
    parent_keys = tables[fk.parent].select(fk.parent_key, F.lit(False))
    key_counts = (
        child_keys.union(parent_keys)
        .groupBy("key")
        .agg(
            F.count_if("is_child").alias("n"), F.bool_and("is_child").alias("is_orphan")
        )
    )
    n_child_rows = F.col("n")
    has_key = F.col("key").isNotNull()
    is_unmatched = has_key & F.col("is_orphan")
    return key_counts.agg(
        F.lit(fk.child).alias("child_table"),
        F.lit(fk.parent).alias("parent_table"),
        total(n_child_rows).alias("n_rows"),
        total(F.when(~has_key, n_child_rows)).alias("n_null_key"),
        total(F.when(is_unmatched, n_child_rows)).alias("n_unmatched"),
        F.count_if(is_unmatched).alias("n_unmatched_keys"),
        F.zeroifnull(F.max(F.when(has_key, n_child_rows))).alias("max_rows_per_key"),
        F.count_if(has_key & (n_child_rows == 0)).alias("n_childless_keys"),
    )
