"""Tests for reports on a six-order dataset with hand-computed expected values."""

import datetime
import math

import pytest

from doorstep.plans import evaluation, loading, preprocessing, punctuality
from doorstep.schemas import ORDER_TIMESTAMP_COLUMNS
from tests.helpers import assert_same_rows, parse_timestamp, write_shop

JANUARY = datetime.date(2024, 1, 1)
FEBRUARY = datetime.date(2024, 2, 1)
# Kilometres per degree of longitude at the equator, where all test locations lie.
KM_PER_DEGREE = 6371 * math.pi / 180


def rows_to_dicts(columns, *rows):
    return [dict(zip(columns.split(), row, strict=True)) for row in rows]


def order(order_id, customer_id, *timestamps):
    """Build an order from its purchase, approval, carrier handover, delivery and estimated delivery times in 2024."""
    parsed_timestamps = {
        column: ts and parse_timestamp(f"2024-{ts}")
        for column, ts in zip(ORDER_TIMESTAMP_COLUMNS, timestamps, strict=True)
    }
    return {"order_id": order_id, "customer_id": customer_id, **parsed_timestamps}


SHOP_TABLES = {
    # Delays in days are -2, 0, 1, 4 and null, so the first two orders are on time. The sixth is still open.
    "shop_orders": [
        order("o1", "ann", "01-01", "01-01 02:00", "01-02 02:00", "01-09", "01-11"),
        order(
            "o2", "ann", "01-31", "01-31 04:00", "02-02 04:00", "02-10 23:00", "02-10"
        ),
        order("o3", "bob", "02-01", "01-31 23:00", "02-01 11:00", "02-06", "02-05"),
        order("o4", "ann", "02-01", None, "02-03", "02-11", "02-07"),
        order("o5", "unlisted", None, None, None, "03-01", None),
        order("o6", None, "03-01", None, None, None, "03-09"),
    ],
    "shop_customers": rows_to_dicts(
        "customer_id customer_zip_code_prefix customer_state",
        ("ann", 1, "N"),
        ("bob", 3, None),
        ("idle", 9, "n"),
    ),
    "sellers": rows_to_dicts(
        "seller_id seller_zip_code_prefix seller_state",
        ("s1", 0, "N"),
        ("s2", 1, "N"),
        ("s3", 0, "N"),
        ("s4", None, None),
    ),
    "geolocation": rows_to_dicts(
        "geolocation_zip_code_prefix geolocation_lat geolocation_lng",
        (0, 0, 0),
        (1, 0, 1),
        (3, 0, 2),
        (3, 0, 4),
    ),
    "products": rows_to_dicts(
        "product_id product_category_name product_weight_g product_length_cm product_height_cm product_width_cm",
        ("p1", "jeux", 100, 1, 2, 3),
        ("p2", "jouets", math.nan, 2, 2, 3),
        ("p3", "divers", 700, None, 1, 1),
    ),
    "category_translation": rows_to_dicts(
        "product_category_name product_category_name_english",
        ("jeux", "toys"),
        ("jouets", "toys"),
        ("divers", None),
    ),
    "order_items": rows_to_dicts(
        "order_id order_item_id product_id seller_id",
        *[("o1", 1, "p1", "s1")] * 2,
        ("o2", 1, "p3", "s2"),
        ("o3", 1, "p2", "s1"),
        ("o3", 2, "gone", "s2"),
        ("o6", 1, "p1", "s3"),
    ),
    "order_payments": rows_to_dicts(
        "order_id payment_sequential payment_type payment_value",
        ("o1", 1, "voucher", 4),
        ("o1", 2, "card", 6),
        ("o2", 1, "Card", 30),
        ("o3", 1, "card", 50),
    ),
    "order_reviews": rows_to_dicts(
        "review_id order_id review_score review_answer_timestamp",
        ("r1", "o1", 1, None),
        ("r2", "o1", 5, parse_timestamp("2024-02-01")),
        ("r3", "o1", None, parse_timestamp("2024-03-01")),
        ("r4", "o3", 4, parse_timestamp("2024-03-01")),
        ("r5", "o3", 1, parse_timestamp("2024-03-01")),
        ("r6", "o6", 3, None),
        *[("r7", "lost", 3, None)] * 2,
    ),
    "score_log": rows_to_dicts(
        "model order_id score scored_at",
        ("a", "o1", 1.0, parse_timestamp("2024-01-01")),
        ("a", "o2", 0.5, parse_timestamp("2024-01-01")),
        ("a", "o3", 0.3, parse_timestamp("2024-01-01")),
        ("a", "o4", 0.5, parse_timestamp("2024-01-01")),
        ("a", "o5", 0.29, parse_timestamp("2024-01-01")),
        ("a", "o6", 0.1, parse_timestamp("2024-01-01")),
        ("b", "o1", 0.9, parse_timestamp("2024-01-01")),
        ("b", "o1", 0.0, parse_timestamp("2024-01-02")),
        ("b", "o2", 0.2, parse_timestamp("2024-01-01")),
        ("b", "o2", 0.7, parse_timestamp("2024-01-01")),
        ("b", "o3", 0.7, parse_timestamp("2024-01-01")),
        ("b", "o4", math.nan, parse_timestamp("2024-01-01")),
    ),
}


@pytest.fixture(scope="module")
def run(spark, tmp_path_factory):
    data_dir = write_shop(tmp_path_factory.mktemp("six-orders"), SHOP_TABLES)
    return lambda job: job(spark, data_dir)


def test_threshold_sweep_is_inclusive_and_breaks_ties_by_lowest_threshold(run):
    sweep_df = run(evaluation.late_threshold_sweep).filter(
        "model = 'a' AND threshold_pct IN (28, 29, 30, 50, 51, 100)"
    )
    assert_same_rows(
        sweep_df.drop("model"),
        [
            (28, 0, 0, 0.0, 0.0, 0.0, False),
            (29, 1, 1, 1.0, 1 / 3, 2 / 4, False),
            (30, 2, 2, 1.0, 2 / 3, 4 / 5, False),
            (50, 4, 3, 3 / 4, 1.0, 6 / 7, True),
            (51, 4, 3, 3 / 4, 1.0, 6 / 7, False),
            (100, 5, 3, 3 / 5, 1.0, 6 / 8, False),
        ],
    )


def test_calibration_assigns_boundary_score_to_upper_bin(run):
    assert_same_rows(
        run(evaluation.score_calibration).filter("model = 'a'").drop("model"),
        [
            (2, 1, 0.29, 0.0, 0.0841),
            (3, 1, 0.3, 0.0, 0.09),
            (5, 2, 0.5, 0.5, 0.25),
            (9, 1, 1.0, 1.0, 0.0),
        ],
    )


def test_paired_comparison_uses_latest_score_and_breaks_ties_by_highest(run):
    assert_same_rows(
        run(evaluation.paired_model_comparison), [("a", "b", 3, 0, 2, 1, 0, 1 / 3)]
    )


def test_null_states_and_unmatched_customers_form_one_group(run):
    assert_same_rows(
        run(evaluation.metrics_by_state),
        [
            ("a", "N", 3, 1, 2 / 3, 2 / 3, 1.0, 0.75),
            ("a", None, 2, 2, 1.0, 0.0, 1.0, None),
            ("b", "N", 4, 0, 0.5, 2 / 3, 0.0, None),
            ("b", None, 1, 1, 0.0, 0.0, 0.0, None),
        ],
    )


def test_payment_type_is_case_sensitive_and_ties_break_by_sort_order(run):
    assert_same_rows(
        run(punctuality.on_time_by_payment_type),
        [("card", 2, 1, 0.5, -0.5), ("Card", 1, 1, 1.0, 0.0), (None, 2, 0, 0.0, 4.0)],
    )


def test_distance_bands_use_mean_item_distance_per_order(run):
    assert_same_rows(
        run(punctuality.on_time_by_distance_band),
        [
            (0, 2, 0, 1.0, 10.0, -1.0),
            (250, 1, 1, 0.0, 4.0, 1.0),
            (None, 2, 2, 0.0, 6.0, 4.0),
        ],
    )


def test_subtotals_are_distinct_from_null_state_and_month_groups(run):
    assert_same_rows(
        run(punctuality.on_time_by_state_month),
        [
            ("state_month", "N", JANUARY, 2, 0, 1.0),
            ("state_month", "N", FEBRUARY, 1, 1, 0.0),
            ("state_month", None, FEBRUARY, 1, 1, 0.0),
            ("state_month", None, None, 1, 1, 0.0),
            ("state", "N", None, 3, 1, 2 / 3),
            ("state", None, None, 2, 2, 0.0),
            ("month", None, JANUARY, 2, 0, 1.0),
            ("month", None, FEBRUARY, 2, 2, 0.0),
            ("month", None, None, 1, 1, 0.0),
            ("all", None, None, 5, 3, 0.4),
        ],
    )


def test_route_report_counts_duplicate_items_but_distinct_orders(run):
    assert_same_rows(
        run(punctuality.state_route_report),
        [
            ("N", "N", 3, 2, 0, 0.0, 2 * KM_PER_DEGREE / 3),
            ("N", None, 2, 1, 1, 1.0, 2.5 * KM_PER_DEGREE),
        ],
    )


def test_scorecard_ranks_ties_equally_and_includes_sellers_without_deliveries(run):
    assert_same_rows(
        run(punctuality.seller_scorecard),
        [
            ("s1", "N", 2, 1, 0.5, -0.5, 1),
            ("s2", "N", 2, 1, 0.5, 0.5, 1),
            ("s3", "N", 0, 0, None, None, 3),
            ("s4", None, 0, 0, None, None, 1),
        ],
    )


def test_categories_group_by_translation_and_fall_back_to_original_name(run):
    assert_same_rows(
        run(punctuality.category_delivery_report),
        [
            ("toys", 3, 2, 1, 0.5, 100.0, 8.0),
            ("divers", 1, 1, 0, 0.0, 700.0, None),
            (None, 1, 1, 1, 1.0, None, None),
        ],
    )


def test_review_report_uses_latest_scored_review_and_breaks_ties_by_lowest_score(run):
    assert_same_rows(
        run(punctuality.review_score_by_delay),
        [
            (-2, 1, 1, 0, 5.0),
            (0, 1, 0, 0, None),
            (1, 1, 1, 1, 1.0),
            (4, 1, 0, 0, None),
            (None, 1, 0, 0, None),
        ],
    )


def test_stage_times_interpolate_percentiles_and_keep_negative_durations(run):
    assert_same_rows(
        run(punctuality.delivery_stage_times),
        [
            (1, "approval", 2, 0, 3.0, 3.0, 3.8),
            (1, "handling", 2, 0, 36.0, 36.0, 45.6),
            (1, "transit", 2, 0, 188.5, 188.5, 206.5),
            (0, "approval", 1, 1, -1.0, -1.0, -1.0),
            (0, "handling", 1, 0, 12.0, 12.0, 12.0),
            (0, "transit", 2, 0, 150.5, 150.5, 183.7),
        ],
    )


def test_recommended_lead_time_covers_nearly_all_deliveries(run):
    assert_same_rows(
        run(punctuality.lead_time_by_state),
        [("N", 3, 2 / 3, 26 / 3, 28 / 3, 10), (None, 1, 0.0, 4.0, 5.0, 5)],
    )


def test_join_key_audit_counts_null_unmatched_hot_and_unreferenced_keys(run):
    assert_same_rows(
        run(loading.join_key_audit),
        [
            ("shop_orders", "shop_customers", 6, 1, 1, 1, 3, 1),
            ("order_items", "shop_orders", 6, 0, 0, 0, 2, 2),
            ("order_payments", "shop_orders", 4, 0, 0, 0, 2, 3),
            ("order_reviews", "shop_orders", 8, 0, 2, 1, 3, 3),
            ("order_items", "products", 6, 0, 1, 1, 3, 0),
            ("order_items", "sellers", 6, 0, 0, 0, 3, 1),
            ("products", "category_translation", 3, 0, 0, 0, 1, 0),
            ("shop_customers", "geolocation", 3, 0, 1, 1, 1, 1),
            ("sellers", "geolocation", 4, 1, 0, 0, 2, 1),
        ],
    )


def test_correlations_use_pairwise_complete_rows_and_are_null_for_constants(run):
    correlations = {
        row[:2]: row[2:] for row in run(preprocessing.feature_correlations).collect()
    }
    assert len(correlations) == 153
    assert correlations["on_time", "total_payment"] == (
        3,
        pytest.approx(-math.sqrt(3) / 2),
    )
    assert correlations["on_time", "purchase_hour"] == (4, None)
    assert correlations["avg_volume_cm3", "avg_weight_g"] == (1, None)


def test_feature_profile_uses_population_stddev_and_returns_null_stats_without_values(
    run,
):
    assert_same_rows(
        run(preprocessing.feature_profile_by_label).filter(
            "feature IN ('total_payment', 'avg_weight_g')"
        ),
        [
            ("total_payment", 1, 2, 0, 10.0, 30.0, 20.0, 10.0),
            ("total_payment", 0, 1, 2, 50.0, 50.0, 50.0, 0.0),
            ("avg_weight_g", 1, 2, 0, 100.0, 700.0, 400.0, 300.0),
            ("avg_weight_g", 0, 0, 3, None, None, None, None),
        ],
    )
