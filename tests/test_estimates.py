"""Test that the approximate jobs match exact results within their documented error bounds."""

import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from doorstep.operators import sketches
from doorstep.plans import estimates
from doorstep.plans.evaluation import SCORED_ORDERS_SQL
from doorstep.plans.preprocessing import NUMERIC_VALUES_SQL
from tests.helpers import pairwise_auc, read_rows, run_sql

EXACT_REACH_SQL = """
SELECT seller_id, count(*), count(DISTINCT customer_id), count(DISTINCT customer_zip_code_prefix),
       count(DISTINCT product_id)
FROM order_items JOIN shop_orders USING (order_id) LEFT JOIN shop_customers USING (customer_id)
WHERE seller_id IS NOT NULL AND order_delivered_customer_date IS NOT NULL
GROUP BY seller_id
"""


@pytest.fixture(params=["medium_dir", "odd_dir", "empty_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_quantiles_are_within_rank_error_bound(spark, data_dir):
    _, groups = run_sql(
        data_dir,
        f"SELECT feature, list(value) FROM ({NUMERIC_VALUES_SQL}) "
        "WHERE split = 'train' AND value IS NOT NULL GROUP BY feature",
    )
    rows = estimates.approx_feature_quantiles(spark, data_dir).collect()

    assert len(rows) == 85
    for feature, pct, n, value in rows:
        values = np.array(dict(groups).get(feature, []))
        assert n == len(values)
        if n == 0:
            assert value is None
        else:
            assert (values < value - 1e-6).sum() <= (pct / 100 + 1e-4) * n + 1
            assert (values <= value + 1e-6).sum() >= (pct / 100 - 1e-4) * n - 1


def test_monthly_roc_auc_is_within_error_bound(spark, data_dir):
    groups = defaultdict(list)
    _, scored = run_sql(
        data_dir, f"SELECT model, scored_at, on_time, score FROM ({SCORED_ORDERS_SQL})"
    )
    for model, scored_at, *label_and_score in scored:
        for period in (f"{scored_at:%Y-%m}", "all"):
            groups[model, period].append(label_and_score)

    rows = estimates.approx_roc_auc(spark, data_dir).collect()

    assert len(rows) == len(groups)
    for model, period, n_on_time, n_late, estimate in rows:
        labels, scores = zip(*groups[model, period])
        assert (n_on_time, n_late) == (labels.count(1), labels.count(0))
        assert estimate == pytest.approx(pairwise_auc(labels, scores), abs=0.003)
        assert estimate is None or 0 <= estimate <= 1


def test_seller_reach_is_within_ten_percent(spark, data_dir):
    exact_counts = {
        seller: counts for seller, *counts in run_sql(data_dir, EXACT_REACH_SQL)[1]
    }
    rows = estimates.approx_seller_reach(spark, data_dir).collect()

    assert len(rows) == len(exact_counts)
    for seller, n_items, *approx_counts in rows:
        assert n_items == exact_counts[seller][0]
        assert approx_counts == pytest.approx(exact_counts[seller][1:], rel=0.1)


def assert_finds_frequent_zips(rows, counts):
    n = counts.total()
    reported_prefixes = {row.zip_code_prefix for row in rows}
    assert len(reported_prefixes) == len(rows)
    assert {
        prefix for prefix, count in counts.items() if count >= 0.002 * n
    } <= reported_prefixes
    for prefix, estimate, n_total in rows:
        assert n_total == n
        assert counts[prefix] >= 0.001 * n
        assert abs(estimate - counts[prefix]) <= 0.001 * n


def test_frequent_zips(spark, data_dir):
    prefixes = (
        row["geolocation_zip_code_prefix"] for row in read_rows(data_dir, "geolocation")
    )
    counts = Counter(prefix for prefix in prefixes if prefix is not None)
    assert_finds_frequent_zips(
        estimates.approx_frequent_zips(spark, data_dir).collect(), counts
    )


def test_frequent_zips_when_cardinality_exceeds_sketch_capacity(spark):
    prefix = F.when(F.col("id") % 4 == 0, F.floor(F.sqrt(F.col("id") / 16))).otherwise(
        F.col("id") + 1000
    )
    geolocation = spark.range(400_000, numPartitions=5).select(
        prefix.alias("geolocation_zip_code_prefix")
    )
    counts = Counter(geolocation.toArrow().column(0).to_pylist())
    assert_finds_frequent_zips(
        sketches.approx_frequent_zips(geolocation).collect(), counts
    )
