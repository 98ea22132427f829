"""Generate a small synthetic shop dataset in which nearly every row is an edge case.

It covers nulls and NaN wherever they are allowed, duplicate rows, orphaned and skewed keys, ties, strings
that differ only in case or whitespace, and timestamps on day boundaries and in a daylight-saving gap.
"""

import datetime
import math
import random

from doorstep.schemas import (
    APPROVED_AT,
    DELIVERED_AT,
    ESTIMATED_DELIVERY,
    PURCHASED_AT,
    SHIPPED_AT,
)
from tests.branch_files import make_branch_files
from tests.helpers import parse_timestamp

DAY = datetime.timedelta(days=1)
HOUR = datetime.timedelta(hours=1)
MICROSECOND = datetime.timedelta(microseconds=1)

ZIPS = (1001, 1001, 1001, 9999, 10000, 20500, 31000, 77777, None)
STATES = ("VK", "VK", "vk", "QI", "", None)
CUSTOMERS = [f"c{i}" for i in range(25)]
SELLERS = [f"s{i}" for i in range(10)]
PRODUCTS = [f"p{i}" for i in range(12)]
ORDERS = [f"o{i}" for i in range(160)]
NEW_ORDERS = [f"n{i}" for i in range(10)]
PAYMENT_TYPES = (
    "card",
    "card",
    "card ",
    "Card",
    "voucher",
    "débit",
    "missing",
    "",
    "～",
    "😀",
    None,
)
CATEGORIES = ("toys", "TOYS", "games", "tools", "pets", None)


def make_edge_case_shop(seed: int = 7) -> dict[str, list[dict]]:
    rng = random.Random(seed)
    return {
        "shop_orders": [_make_order(rng, order_id) for order_id in ORDERS],
        "order_updates": _make_updates(rng),
        **_make_location_tables(rng),
        **_make_catalogue_tables(rng),
        **_make_order_detail_tables(rng),
        "score_log": _make_scores(rng),
        "export_files": make_branch_files(),
    }


def _key(
    rng: random.Random, keys: list[str], *unmatched_keys: str | None
) -> str | None:
    """Sample a skewed key: the first key a third of the time, otherwise any of ``keys`` or ``unmatched_keys``."""
    return keys[0] if rng.random() < 1 / 3 else rng.choice([*keys, *unmatched_keys])


def _maybe_missing(rng: random.Random, value, *missing_values):
    return rng.choice([None, *missing_values]) if rng.random() < 0.15 else value


def _shuffle_with_duplicates(rng: random.Random, rows: list[dict]) -> list[dict]:
    return rng.sample(rows, len(rows)) + rng.choices(rows, k=len(rows) // 8)


def _make_order(rng: random.Random, order_id: str) -> dict:
    mondays = [
        parse_timestamp("2024-01-01") + rng.randrange(40) * 7 * DAY for _ in range(5)
    ]
    purchased_at = rng.choice([parse_timestamp("2024-03-10 02:30:00"), *mondays])
    estimated_delivery = (
        purchased_at.replace(hour=0, minute=0) + rng.choice([-7, 0, 7, 14, 21]) * DAY
    )
    delay = rng.choice(
        [
            -9 * DAY,
            -3 * DAY,
            -DAY,
            -MICROSECOND,
            0 * DAY,
            0 * DAY,
            DAY - MICROSECOND,
            DAY,
            7 * DAY,
        ]
    )
    return {
        "order_id": order_id,
        "customer_id": _key(rng, CUSTOMERS, "unlisted", "", None, None),
        "order_status": rng.choice(
            ["delivered", "shipped", "canceled", "Canceled", None]
        ),
        PURCHASED_AT: _maybe_missing(rng, purchased_at),
        APPROVED_AT: _maybe_missing(
            rng, purchased_at + rng.choice([-1, 0, 1.5, 30, rng.random()]) * HOUR
        ),
        SHIPPED_AT: _maybe_missing(rng, purchased_at + rng.randrange(60) * HOUR),
        DELIVERED_AT: _maybe_missing(
            rng, _maybe_missing(rng, estimated_delivery + delay)
        ),
        ESTIMATED_DELIVERY: _maybe_missing(rng, estimated_delivery),
    }


def _make_updates(rng: random.Random) -> list[dict]:
    rows = [
        {
            "update_id": update_id,
            "changed_at": parse_timestamp("2024-08-01") + rng.randrange(6) * 7 * DAY,
            **_make_order(rng, _key(rng, ORDERS[:30], *NEW_ORDERS)),
        }
        for update_id in range(110)
    ]
    return _shuffle_with_duplicates(rng, rows)


def _make_location_tables(rng: random.Random) -> dict[str, list[dict]]:
    def make_entity(role: str, entity_id: str) -> dict:
        prefix = rng.choice(ZIPS)
        state = rng.choice(STATES)
        return {
            f"{role}_id": entity_id,
            f"{role}_zip_code_prefix": prefix,
            f"{role}_state": state,
        }

    def make_geolocation(prefix: int | None) -> dict:
        return {
            "geolocation_zip_code_prefix": prefix,
            "geolocation_lat": (
                math.nan
                if prefix == 31000
                else _maybe_missing(rng, rng.uniform(-30, 0), math.nan)
            ),
            "geolocation_lng": _maybe_missing(
                rng, rng.uniform(-60, -35), math.nan, 0.0
            ),
        }

    return {
        "shop_customers": [make_entity("customer", customer) for customer in CUSTOMERS],
        "sellers": [
            make_entity("seller", seller) for seller in (*SELLERS, "idle", "also idle")
        ],
        "geolocation": _shuffle_with_duplicates(
            rng, [make_geolocation(prefix) for prefix in ZIPS * 4 if prefix != 77777]
        ),
    }


def _make_catalogue_tables(rng: random.Random) -> dict[str, list[dict]]:
    measurement_cols = (
        "product_weight_g",
        "product_length_cm",
        "product_height_cm",
        "product_width_cm",
    )
    translations = {"toys": "play", "games": "play", "tools": None, "unsold": "pets"}
    return {
        "products": [
            {
                "product_id": product,
                "product_category_name": category,
                **{
                    column: _maybe_missing(rng, float(rng.randrange(30)), math.nan)
                    for column in measurement_cols
                },
            }
            for product, category in zip(PRODUCTS, CATEGORIES * 2)
        ],
        "category_translation": [
            {
                "product_category_name": name,
                "product_category_name_english": english_name,
            }
            for name, english_name in translations.items()
        ],
    }


def _make_order_detail_tables(rng: random.Random) -> dict[str, list[dict]]:
    def make_rows(count: int, row_factory) -> list[dict]:
        return _shuffle_with_duplicates(
            rng,
            [
                {"order_id": _key(rng, ORDERS, *NEW_ORDERS), **row_factory()}
                for _ in range(count)
            ],
        )

    def make_item() -> dict:
        return {
            "order_item_id": rng.randint(1, 3),
            "product_id": _key(rng, PRODUCTS, "unlisted", "", None),
            "seller_id": _key(rng, SELLERS, "unlisted", None),
        }

    def make_payment() -> dict:
        return {
            "payment_sequential": 1,
            "payment_type": rng.choice(PAYMENT_TYPES),
            "payment_value": _maybe_missing(
                rng, rng.randrange(-500, 20000) / 100, math.nan, 0.0
            ),
        }

    def make_review() -> dict:
        return {
            "review_id": f"r{rng.randrange(100)}",
            "review_score": _maybe_missing(rng, rng.randint(1, 5)),
            "review_comment_message": rng.choice(
                [None, "", "NA", " a, \\", 'say "hi"\r\nbye\n', "\t😀"]
            ),
            "review_answer_timestamp": _maybe_missing(
                rng, parse_timestamp("2024-12-01") + rng.randrange(2) * DAY
            ),
        }

    return {
        "order_items": make_rows(450, make_item),
        "order_payments": make_rows(450, make_payment),
        "order_reviews": make_rows(300, make_review),
    }


def _make_scores(rng: random.Random) -> list[dict]:
    score_samplers = {
        "fine": rng.random,
        "Fine ": lambda: rng.choice(
            [
                0.0,
                -0.0,
                0.07,
                0.1,
                0.29,
                0.3,
                math.nextafter(0.3, 0),
                0.5,
                0.57,
                0.9,
                1.0,
            ]
        ),
        'a/b=c, "é"': lambda: rng.choice([0.7, math.nextafter(0.7, 1), 0.8]),
        "007": lambda: 0.25,
    }
    rows = [
        {
            "order_id": _key(rng, ORDERS, *NEW_ORDERS),
            "model": model,
            "score": _maybe_missing(rng, sample_score(), math.nan),
            "scored_at": parse_timestamp("2024-01-31") + rng.randrange(3) * DAY,
        }
        for model, sample_score in score_samplers.items()
        for _ in range(150)
    ]
    singleton_model_rows = [
        rows[0] | {"order_id": ORDERS[i], "model": f"lone {i}", "score": 0.9}
        for i in range(4)
    ]
    return _shuffle_with_duplicates(rng, rows) + singleton_model_rows
