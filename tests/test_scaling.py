"""Tests for physical plan properties that matter only on large, skewed data."""

import re

import pytest
from pyspark.sql import functions as F

from doorstep.operators import features, preprocessing, punctuality, running, sketches
from doorstep.operators.evaluation import scored_orders
from doorstep.operators.geography import geocode_parties
from doorstep.operators.joins import join_dimension, semi_join
from doorstep.plans import features as feature_jobs
from doorstep.plans import sampling as sampling_jobs
from doorstep.schemas import SCHEMAS
from doorstep.sources.stored import scratch_table
from doorstep.workspace import materialize

NUM_ROWS = 9000
# Simulate large data: disable auto-broadcast joins and treat partitions of a few kilobytes as skewed.
LARGE_SCALE_SETTINGS = {
    "spark.sql.shuffle.partitions": 16,
    "spark.sql.autoBroadcastJoinThreshold": -1,
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": 1000,
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": 1000,
}


def get_final_plan(df):
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def get_skew_join_keys(df):
    """Return the join key of each join whose skewed partitions were split by AQE."""
    return re.findall(r"Join\(skew=true\) \[coalesce\((\w+)#", get_final_plan(df))


def make_skewed_shop(spark, skewed_table, skewed_column):
    """Build tables that join one-to-one by row number, except for a hot key in a third of one column."""

    def make_column(table, column, dtype):
        row_id = F.col("id")
        if (table, column) == (skewed_table, skewed_column):
            row_id = F.when(row_id % 3 > 0, row_id).otherwise(0)
        if dtype == "timestamp_ntz":
            return F.timestamp_seconds(row_id).cast(dtype)
        return {"string": F.md5(row_id.cast("string")), "double": F.sin(row_id)}.get(
            dtype, row_id.cast(dtype)
        )

    ids_df = spark.range(NUM_ROWS, numPartitions=4)
    return {
        table: ids_df.select(
            *(
                make_column(table, column, dtype).alias(column)
                for column, dtype in schema.items()
            )
        )
        for table, schema in SCHEMAS.items()
    }


def test_dimension_join_handles_skew_between_aggregations_on_join_key(spark, configure):
    configure(LARGE_SCALE_SETTINGS)
    orders_df = make_skewed_shop(spark, "shop_orders", "customer_id")["shop_orders"]
    counts_df = orders_df.groupBy("customer_id").count()

    def aggregate_by_customer(joined_df):
        return joined_df.groupBy("customer_id").agg(F.max("order_id"), F.max("count"))

    assert "skew=true" not in get_final_plan(
        aggregate_by_customer(orders_df.join(counts_df, "customer_id", "left"))
    )
    assert get_skew_join_keys(
        aggregate_by_customer(join_dimension(orders_df, counts_df, "customer_id"))
    ) == ["customer_id"]


@pytest.mark.parametrize(
    ("table", "key", "joins"),
    [
        ("shop_orders", "customer_id", 2),
        ("order_items", "order_id", 1),
        ("order_items", "product_id", 1),
        ("order_items", "seller_id", 1),
        ("shop_customers", "customer_zip_code_prefix", 1),
        ("sellers", "seller_zip_code_prefix", 1),
    ],
)
def test_order_features_handle_skew_in_every_join_on_hot_key(
    spark, configure, table, key, joins
):
    configure(LARGE_SCALE_SETTINGS)
    assert (
        get_skew_join_keys(features.order_features(make_skewed_shop(spark, table, key)))
        == [key] * joins
    )


@pytest.mark.parametrize(
    "report",
    [
        lambda tables: punctuality.state_route_report(
            tables["shop_orders"], tables["order_items"], geocode_parties(tables)
        ),
        lambda tables: sketches.approx_seller_reach(
            tables["shop_orders"], tables["order_items"], tables["shop_customers"]
        ),
        lambda tables: punctuality.on_time_by_distance_band(
            tables["shop_orders"], tables["order_items"], geocode_parties(tables)
        ),
    ],
)
def test_reports_use_skew_join_for_hot_customer_id(spark, configure, report):
    configure(LARGE_SCALE_SETTINGS)
    assert get_skew_join_keys(
        report(make_skewed_shop(spark, "shop_orders", "customer_id"))
    ) == ["customer_id"]


def test_scored_orders_use_skew_join_for_hot_order_id(spark, configure):
    configure(LARGE_SCALE_SETTINGS)
    tables = make_skewed_shop(spark, "score_log", "order_id")
    assert get_skew_join_keys(
        scored_orders(tables["score_log"], tables["shop_orders"])
    ) == ["order_id"]


def test_order_features_run_in_jvm_with_column_pruning_and_filter_pushdown(
    spark, small_dir, configure, monkeypatch
):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.maxMetadataStringLength": 1000,
        }
    )
    materialized_plans = []
    monkeypatch.setattr(
        features,
        "materialize",
        lambda df: materialized_plans.append(get_final_plan(df)) or materialize(df),
    )
    plan = get_final_plan(feature_jobs.order_features(spark, small_dir)) + "".join(
        materialized_plans
    )

    assert not re.search("Python|Cartesian|Broadcast|SinglePartition|Window", plan)
    assert not re.search("_city|_state|price|order_status|installments", plan)
    assert "PushedFilters: [IsNotNull(order_delivered_customer_date)" in plan
    assert (
        plan.count("order_payments.parquet")
        == plan.count("shop_orders.parquet")
        == plan.count("partial_mode")
        == 1
    )


def test_fit_stats_sort_each_value_once_across_overlapping_sets(spark, monkeypatch):
    row_counts = []
    monkeypatch.setattr(
        running,
        "materialize",
        lambda df: row_counts.append(df.count()) or materialize(df),
    )
    set_filters = [F.col("id") >= start for start in range(0, 50, 10)]
    stats_df = preprocessing.fit_stats_per_set(spark.range(101), set_filters, ["id"])
    assert [row.median for row in sorted(stats_df.collect())] == [50, 55, 60, 65, 70]
    assert row_counts == [101]


def test_semi_join_broadcasts_small_key_set_without_shuffle(spark, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": 10_000})
    orders_df = make_skewed_shop(spark, "shop_orders", "customer_id")["shop_orders"]
    with scratch_table(
        spark, orders_df.select("customer_id").limit(3)
    ) as changed_keys_df:
        plan = get_final_plan(semi_join(orders_df, changed_keys_df, "customer_id"))
    assert "BroadcastHashJoin" in plan
    assert "Exchange" not in plan.split("Range")[0]


def test_stratified_split_does_not_shuffle_orders(spark, small_dir):
    plan = get_final_plan(sampling_jobs.stratified_split(spark, small_dir))
    assert "Exchange" not in plan.split("FileScan")[0]
