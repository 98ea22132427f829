"""Tests that every job with a SQL equivalent matches its reference query in DuckDB."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from doorstep.plans import (
    evaluation,
    features,
    loading,
    preprocessing,
    punctuality,
    sampling,
    streams,
)
from tests.helpers import assert_same_rows, run_sql

SQL_BY_PLAN = {
    features.delivery_labels: features.DELIVERY_LABELS_SQL,
    features.order_time_features: features.ORDER_TIME_FEATURES_SQL,
    features.payment_type_counts: features.PAYMENT_TYPE_COUNTS_SQL,
    features.payment_profile: features.PAYMENT_PROFILE_SQL,
    features.items_with_products: features.ITEMS_WITH_PRODUCTS_SQL,
    features.item_rollup: features.ITEM_ROLLUP_SQL,
    features.zip_centroids: features.ZIP_CENTROIDS_SQL,
    features.geocode_sellers_customers: features.GEOCODE_SELLERS_CUSTOMERS_SQL,
    features.item_distances: features.ITEM_DISTANCES_SQL,
    features.order_distance: features.ORDER_DISTANCE_SQL,
    features.orders_with_payment: features.ORDERS_WITH_PAYMENT_SQL,
    features.customer_history: features.CUSTOMER_HISTORY_SQL,
    features.customer_history_as_of: features.CUSTOMER_HISTORY_AS_OF_SQL,
    features.order_features: features.ORDER_FEATURES_SQL,
    features.model_frame: features.MODEL_FRAME_SQL,
    sampling.stratified_split: sampling.STRATIFIED_SPLIT_SQL,
    sampling.stratified_folds: sampling.STRATIFIED_FOLDS_SQL,
    sampling.training_subsets: sampling.TRAINING_SUBSETS_SQL,
    sampling.balanced_weights: sampling.BALANCED_WEIGHTS_SQL,
    preprocessing.numeric_fit_stats: preprocessing.NUMERIC_FIT_STATS_SQL,
    preprocessing.fold_fit_stats: preprocessing.FOLD_FIT_STATS_SQL,
    preprocessing.impute_features: preprocessing.IMPUTE_FEATURES_SQL,
    preprocessing.one_hot_vocabulary: preprocessing.ONE_HOT_VOCABULARY_SQL,
    preprocessing.feature_vectors: preprocessing.FEATURE_VECTORS_SQL,
    preprocessing.feature_profile_by_label: preprocessing.FEATURE_PROFILE_BY_LABEL_SQL,
    preprocessing.feature_correlations: preprocessing.FEATURE_CORRELATIONS_SQL,
    preprocessing.feature_drift_report: preprocessing.FEATURE_DRIFT_SQL,
    evaluation.confusion_matrix: evaluation.CONFUSION_MATRIX_SQL,
    evaluation.classification_report: evaluation.CLASSIFICATION_REPORT_SQL,
    evaluation.roc_auc: evaluation.ROC_AUC_SQL,
    evaluation.roc_curve: evaluation.ROC_CURVE_SQL,
    evaluation.write_metrics_summary: evaluation.METRICS_SUMMARY_SQL,
    evaluation.write_classification_reports: evaluation.REPORT_LINES_SQL,
    evaluation.fold_f1_summary: evaluation.FOLD_F1_SUMMARY_SQL,
    evaluation.late_threshold_sweep: evaluation.LATE_THRESHOLD_SWEEP_SQL,
    evaluation.metrics_by_state: evaluation.METRICS_BY_STATE_SQL,
    evaluation.score_calibration: evaluation.SCORE_CALIBRATION_SQL,
    evaluation.paired_model_comparison: evaluation.PAIRED_MODEL_COMPARISON_SQL,
    punctuality.on_time_by_payment_type: punctuality.ON_TIME_BY_PAYMENT_TYPE_SQL,
    punctuality.on_time_by_distance_band: punctuality.ON_TIME_BY_DISTANCE_BAND_SQL,
    punctuality.on_time_by_state_month: punctuality.ON_TIME_BY_STATE_MONTH_SQL,
    punctuality.state_route_report: punctuality.STATE_ROUTE_REPORT_SQL,
    punctuality.seller_scorecard: punctuality.SELLER_SCORECARD_SQL,
    punctuality.category_delivery_report: punctuality.CATEGORY_DELIVERY_REPORT_SQL,
    punctuality.review_score_by_delay: punctuality.REVIEW_SCORE_BY_DELAY_SQL,
    punctuality.delivery_stage_times: punctuality.DELIVERY_STAGE_TIMES_SQL,
    punctuality.lead_time_by_state: punctuality.LEAD_TIME_BY_STATE_SQL,
    loading.join_key_audit: loading.JOIN_KEY_AUDIT_SQL,
    loading.upsert_orders: loading.MERGED_ORDERS_SQL,
    loading.refresh_order_features: loading.REFRESHED_FEATURES_SQL,
    streams.stream_delivery_labels: streams.CURRENT_LABELS_SQL,
    streams.stream_overdue_orders: streams.OVERDUE_ORDERS_SQL,
    streams.stream_rolling_on_time: streams.ROLLING_ON_TIME_SQL,
    streams.stream_payment_profile: features.PAYMENT_PROFILE_SQL,
    streams.stream_zip_centroids: streams.ZIP_CENTROIDS_WITH_COUNTS_SQL,
    streams.stream_basket_features: streams.BASKET_FEATURES_SQL,
    streams.stream_model_monitor: streams.MONTHLY_QUALITY_SQL,
}

# Expected row counts for jobs that return a fixed set of rows even on empty input.
FIXED_ROW_COUNTS = {
    preprocessing.numeric_fit_stats: 17,
    preprocessing.fold_fit_stats: 85,
    preprocessing.feature_correlations: 153,
    loading.join_key_audit: 9,
}


@pytest.fixture(scope="module", params=SQL_BY_PLAN, ids=lambda job: job.__name__)
def job(request):
    return request.param


@pytest.fixture(scope="module")
def runs(spark, job, small_dir, odd_dir, empty_dir):
    """Return a future of the job's dtypes and rows per dataset. Runs are concurrent, as small jobs are mostly idle."""

    def run_job(data_dir):
        result_df = job(spark, data_dir)
        return result_df.dtypes, result_df.collect()

    with ThreadPoolExecutor() as pool:
        return {
            data_dir: pool.submit(run_job, data_dir)
            for data_dir in (small_dir, odd_dir, empty_dir)
        }


@pytest.mark.parametrize("shop", ["small_dir", "odd_dir"])
def test_job_matches_reference_sql(request, job, runs, shop):
    data_dir = request.getfixturevalue(shop)
    dtypes, rows = runs[data_dir].result()
    expected_dtypes, expected_rows = run_sql(data_dir, SQL_BY_PLAN[job])
    assert dtypes == expected_dtypes
    assert_same_rows(rows, expected_rows)


def test_job_handles_empty_tables(job, runs, empty_dir):
    _, rows = runs[empty_dir].result()
    assert len(rows) == FIXED_ROW_COUNTS.get(job, 0)
