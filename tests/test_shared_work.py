"""Tests that fits on the same data reuse intermediate results and limit concurrency to bound memory use."""

import time
from unittest.mock import Mock

from pyspark.sql import functions as F

from doorstep.concurrency import WeightedSemaphore, run_in_parallel
from doorstep.models import classifiers, validation
from doorstep.operators import features
from doorstep.plans import training
from tests.helpers import make_model_frame


def test_penalty_search_encodes_each_fold_once(spark, monkeypatch):
    monkeypatch.setattr(
        classifiers, "labelled_vectors", Mock(wraps=classifiers.labelled_vectors)
    )
    df = make_model_frame(
        spark,
        [{"order_id": str(n), "n_items": n, "on_time": int(n > 9)} for n in range(30)],
    )
    result_df = validation.penalty_search(
        df.withColumn("fold", F.col("order_id").cast("int") % 5), (-1, 0)
    )
    assert [row.n_valid for row in result_df.collect()] == [30, 30]
    assert classifiers.labelled_vectors.call_count == 5


def test_semaphore_blocks_at_capacity_and_admits_oversized_job(spark):
    semaphore, active_sizes = WeightedSemaphore(), []

    def run_job(size):
        with semaphore.taking(size, limit=10):
            used_capacity = sum(active_sizes)
            active_sizes.append(size)
            time.sleep(0.2)
            active_sizes.remove(size)
        return used_capacity

    assert max(run_in_parallel(spark, run_job, [6, 6, 6, 6, 6, 25])) == 6


def test_leakage_audit_builds_shared_features_once(spark, odd_dir, monkeypatch):
    monkeypatch.setattr(features, "item_rollup", Mock(wraps=features.item_rollup))
    assert training.history_leakage_audit(spark, odd_dir).count() == 2
    assert features.item_rollup.call_count == 1
