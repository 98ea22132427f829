"""Tests for column expressions against hand-computed expected values."""

import math

import pytest
from pyspark.sql import functions as F

from doorstep.functions.geo import haversine_km
from doorstep.functions.values import format_two_decimals, volume_cm3, zip_category
from doorstep.operators.orders import TIME_FEATURES, with_label, with_time_features
from doorstep.schemas import APPROVED_AT, DELIVERED_AT, ESTIMATED_DELIVERY, PURCHASED_AT
from doorstep.workspace import create_small_df
from tests.helpers import assert_same_rows, parse_timestamp, table


def test_order_is_late_only_when_at_least_one_day_past_estimate(spark):
    deliveries = {
        "2024-01-09 23:59:59.999999": (-1, 1),
        "2024-01-10 00:00:00": (0, 1),
        "2024-01-10 23:59:59.999999": (0, 1),
        "2024-01-11 00:00:00": (1, 0),
    }
    rows = [
        {
            "order_id": delivered_at,
            ESTIMATED_DELIVERY: parse_timestamp("2024-01-10"),
            DELIVERED_AT: parse_timestamp(delivered_at),
        }
        for delivered_at in deliveries
    ]
    rows += [
        {"order_id": "unpromised", DELIVERED_AT: parse_timestamp("2024-01-01")},
        {"order_id": "open", ESTIMATED_DELIVERY: parse_timestamp("2024-01-10")},
    ]

    labels_df = with_label(table(spark, "shop_orders", rows)).select(
        "order_id", "delivery_delay_days", "on_time"
    )

    expected = deliveries | {"unpromised": (None, 0), "open": (None, None)}
    assert_same_rows(
        labels_df, [(order_id, *outcome) for order_id, outcome in expected.items()]
    )


@pytest.mark.parametrize(
    ("bought", "approved", "promised", "expected"),
    [
        ("2024-01-01 15:00", "2024-01-01 16:30", "2024-01-10", (15, 0, 8, 1.5)),
        ("2024-01-07 00:00:01", "2024-01-06 23:30:01", "2024-01-07", (0, 6, -1, -0.5)),
        # DST starts on this date, so the session time zone skips from 02:00 to 03:00.
        ("2024-03-10 02:30", "2024-03-10 04:00", "2024-03-12", (2, 6, 1, 1.5)),
    ],
)
def test_time_features(spark, bought, approved, promised, expected):
    order_df = table(
        spark,
        "shop_orders",
        [
            {
                PURCHASED_AT: parse_timestamp(bought),
                APPROVED_AT: parse_timestamp(approved),
                ESTIMATED_DELIVERY: parse_timestamp(promised),
            }
        ],
    )
    assert_same_rows(with_time_features(order_df).select(*TIME_FEATURES), [expected])


def test_haversine_takes_longitude_first(spark):
    expected_distances = {
        (0.0, 0.0, 0.0, 0.0): 0,
        (0.0, 0.0, 0.0, 1.0): 111.194927,
        (0.0, 60.0, 1.0, 60.0): 55.596934,
        (0.0, 0.0, 180.0, 0.0): 20015.086796,
        (10.0, 8.0, -170.0, -8.0): 20015.086796,
        (0.0, 0.0, None, 0.0): None,
    }
    coordinates_df = create_small_df(
        spark, expected_distances, "a double, b double, c double, d double"
    )
    actual = {
        tuple(row[:4]): row[4]
        for row in coordinates_df.select(
            "*", haversine_km(*map(F.col, "abcd"))
        ).collect()
    }
    assert actual == pytest.approx(expected_distances, abs=1e-6)


def test_volume_propagates_nulls_and_zip_category_is_digit_string(spark):
    base_dimensions = [F.lit(2.0), F.lit(3.0)]
    volume_cols = (
        volume_cm3(*base_dimensions, F.lit(dimension)) for dimension in (4.0, None)
    )
    result_df = spark.range(1).select(*volume_cols, zip_category(F.lit(1037)))
    assert tuple(result_df.first()) == (24.0, None, "1037")


def test_format_two_decimals_matches_python_formatting(spark):
    boundary_values = [numerator / 200 for numerator in range(201)]
    values = [
        *boundary_values,
        *(math.nextafter(value, 0.5) for value in boundary_values),
        *(k / 977 for k in range(977)),
    ]
    formatted_df = create_small_df(spark, zip(values), "share double").select(
        "share", format_two_decimals(F.col("share"))
    )
    assert dict(formatted_df.collect()) == {value: f"{value:.2f}" for value in values}
