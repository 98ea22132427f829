"""Reports on delivery performance and its effect on review scores."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from doorstep.functions.delivery import time_to_estimated_days
from doorstep.functions.times import hours_between, month_start
from doorstep.functions.values import total
from doorstep.operators.geography import Locations, item_distances, order_distance
from doorstep.operators.items import items_with_products
from doorstep.operators.joins import join_dimension
from doorstep.operators.orders import delivered_orders, delivery_labels, with_label
from doorstep.operators.payments import payment_profile
from doorstep.operators.quantiles import interpolated_quantile, ranked_values
from doorstep.schemas import (
    APPROVED_AT,
    DELIVERED_AT,
    ESTIMATED_DELIVERY,
    LABEL,
    PURCHASED_AT,
    SHIPPED_AT,
)
from doorstep.workspace import materialize

DISTANCE_BAND_KM = 250
SERVICE_LEVEL = 0.95
# Maps each delivery stage to its start and end timestamp columns.
STAGES = {
    "approval": (PURCHASED_AT, APPROVED_AT),
    "handling": (APPROVED_AT, SHIPPED_AT),
    "transit": (SHIPPED_AT, DELIVERED_AT),
}

_DELAY = "delivery_delay_days"


def on_time_by_payment_type(orders: DataFrame, payments: DataFrame) -> DataFrame:
    """Compute on-time metrics by each order's most frequent payment type; orders without one form a null group."""
    with_payments = delivery_labels(orders).join(
        payment_profile(payments), "order_id", "left"
    )
    return with_payments.groupBy("payment_type").agg(
        F.count("*").alias("n_orders"),
        F.sum(LABEL).alias("n_on_time"),
        F.avg(LABEL).alias("on_time_rate"),
        F.avg(_DELAY).alias("avg_delay_days"),
    )


def on_time_by_distance_band(
    orders: DataFrame,
    items: DataFrame,
    locations: Locations,
    band_km: int = DISTANCE_BAND_KM,
) -> DataFrame:
    """Compute on-time metrics and promised lead time by distance band; unknown distances form a null band."""
    labels = delivery_labels(orders)
    with_distances = labels.join(
        order_distance(item_distances(items, labels, locations)), "order_id", "left"
    )
    band = (F.floor(F.col("avg_seller_customer_km") / band_km) * band_km).cast("int")
    return with_distances.groupBy(band.alias("band_km")).agg(
        *_punctuality_aggregates(),
        F.avg(time_to_estimated_days()).alias("avg_promised_days"),
        F.avg(_DELAY).alias("avg_delay_days"),
    )


def on_time_by_state_month(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Compute on-time metrics by customer state and purchase month, with subtotals.

    The ``level`` column distinguishes subtotal rows from groups with a null key.
    """
    with_state = join_dimension(
        delivery_labels(orders),
        customers.select("customer_id", "customer_state"),
        "customer_id",
    )
    monthly_stats = with_state.groupBy(
        "customer_state", month_start(F.col(PURCHASED_AT)).alias("purchase_month")
    ).agg(*_punctuality_aggregates())
    level = F.lit(["state_month", "state", "month", "all"])[F.grouping_id().cast("int")]
    cube = monthly_stats.cube("customer_state", "purchase_month").agg(
        level.alias("level"),
        F.sum("n_orders").alias("n_orders"),
        F.sum("n_late").alias("n_late"),
    )
    rate = (F.col("n_orders") - F.col("n_late")) / F.col("n_orders")
    return cube.select(
        "level",
        "customer_state",
        "purchase_month",
        "n_orders",
        "n_late",
        rate.alias("on_time_rate"),
    )


def rolling_on_time(orders: DataFrame, window_days: int = 7) -> DataFrame:
    """Compute on-time metrics over sliding delivery-time windows starting every midnight. Supports streaming."""
    windows = (
        delivery_labels(orders)
        .groupBy(F.window(DELIVERED_AT, f"{window_days} days", "1 day"))
        .agg(*_punctuality_aggregates())
    )
    return windows.select(
        F.col("window.start").cast("date").alias("window_start"), "*"
    ).drop("window")


def state_route_report(
    orders: DataFrame, items: DataFrame, locations: Locations
) -> DataFrame:
    """Report order volume, late rate and mean distance by seller state and customer state."""
    routes = item_distances(items, delivery_labels(orders), locations).filter(
        F.col(LABEL).isNotNull()
    )
    return _aggregate_item_lateness(
        routes, ["seller_state", "customer_state"], {"avg_km": "dist_km"}
    )


def category_delivery_report(
    orders: DataFrame, items: DataFrame, products: DataFrame, translations: DataFrame
) -> DataFrame:
    """Report late rate, mean weight and mean volume by product category, using English names where available."""
    category_col = "product_category_name"
    translated_products = join_dimension(
        products, translations, category_col
    ).withColumn(
        category_col, F.coalesce("product_category_name_english", category_col)
    )
    delivered_items = join_dimension(
        items_with_products(items, translated_products),
        delivery_labels(orders),
        "order_id",
        "inner",
    )
    return _aggregate_item_lateness(
        delivered_items.withColumnRenamed(category_col, "category"),
        ["category"],
        {"avg_weight_g": "product_weight_g", "avg_volume_cm3": "volume_cm3"},
    )


def seller_scorecard(
    orders: DataFrame, items: DataFrame, sellers: DataFrame
) -> DataFrame:
    """Compute delivery metrics for every seller and rank sellers within each state by late order count."""
    seller_orders = items.select("seller_id", "order_id").distinct()
    delivered = join_dimension(
        seller_orders, delivery_labels(orders), "order_id", "inner"
    )
    delay_counts = delivered.groupBy("seller_id", _DELAY).agg(
        *_punctuality_aggregates()
    )
    # Pre-aggregating limits the median's input to one row per whole day of delay, regardless of order volume.
    seller_stats = delay_counts.groupBy("seller_id").agg(
        F.sum("n_orders").alias("n_orders"),
        F.sum("n_late").alias("n_late"),
        (F.sum("n_late") / F.sum("n_orders")).alias("late_rate"),
        F.percentile(_DELAY, 0.5, F.col("n_orders")).alias("median_delay_days"),
    )
    scorecards = sellers.select("seller_id", "seller_state").join(
        seller_stats, "seller_id", "left"
    )
    return _with_state_rank(materialize(scorecards.fillna(0, ["n_orders", "n_late"])))


def review_score_by_delay(orders: DataFrame, reviews: DataFrame) -> DataFrame:
    """Aggregate review scores by days of delay, using each order's latest scored review (lowest score on ties)."""
    latest_review = F.max(
        F.struct("review_answer_timestamp", (-F.col("review_score")).alias("negated"))
    )
    scored_reviews = reviews.filter(F.col("review_score").isNotNull())
    scores = scored_reviews.groupBy("order_id").agg(
        (-latest_review["negated"]).alias("score")
    )
    return (
        delivery_labels(orders)
        .join(scores, "order_id", "left")
        .groupBy(_DELAY)
        .agg(
            F.count("*").alias("n_orders"),
            F.count("score").alias("n_reviewed"),
            F.count_if(F.col("score") == 1).alias("n_one_star"),
            F.avg("score").alias("avg_score"),
        )
    )


def delivery_stage_times(orders: DataFrame) -> DataFrame:
    """Summarize stage durations in hours for late and on-time orders, with exact median and 90th percentile."""
    durations = (
        F.struct(
            F.lit(stage).alias("stage"),
            hours_between(F.col(start), F.col(end)).alias("value"),
        )
        for stage, (start, end) in STAGES.items()
    )
    stage_hours = with_label(delivered_orders(orders)).select(
        LABEL, F.inline(F.array(*durations))
    )
    return (
        ranked_values(stage_hours, [LABEL, "stage"])
        .groupBy(LABEL, "stage")
        .agg(
            F.max("total_values").alias("n"),
            total(F.when(F.col("value") < 0, F.col("count"))).alias("n_negative"),
            F.max("group_mean").alias("mean_hours"),
            interpolated_quantile(0.5).alias("median_hours"),
            interpolated_quantile(0.9).alias("p90_hours"),
        )
    )


def lead_time_by_state(
    orders: DataFrame, customers: DataFrame, service_level: float = SERVICE_LEVEL
) -> DataFrame:
    """Compute the promised, actual and recommended lead times in days per customer state.

    ``advised_days`` is the shortest lead time, counted from the purchase date, that at least
    ``service_level`` of the orders would have met. Orders without a purchase timestamp are excluded.
    """
    valid_orders = delivery_labels(orders).filter(F.col(PURCHASED_AT).isNotNull())
    with_state = join_dimension(
        valid_orders, customers.select("customer_id", "customer_state"), "customer_id"
    )
    promised_days = F.datediff(ESTIMATED_DELIVERY, PURCHASED_AT)
    # Pre-aggregate to one row per state and whole day of lead time to keep the window partitions small.
    lead_time_counts = with_state.groupBy(
        "customer_state", F.datediff(DELIVERED_AT, PURCHASED_AT).alias("days")
    ).agg(
        *_punctuality_aggregates(),
        F.sum(promised_days).alias("promised"),
        F.count(promised_days).alias("n_promised"),
    )
    state_window = Window.partitionBy("customer_state")
    cumulative_share = F.sum("n_orders").over(state_window.orderBy("days")) / F.sum(
        "n_orders"
    ).over(state_window)
    return (
        lead_time_counts.withColumn("kept_share", cumulative_share)
        .groupBy("customer_state")
        .agg(
            F.sum("n_orders").alias("n_orders"),
            (1 - F.sum("n_late") / F.sum("n_orders")).alias("on_time_rate"),
            F.try_divide(F.sum("promised"), F.sum("n_promised")).alias(
                "avg_promised_days"
            ),
            (F.sum(F.col("days") * F.col("n_orders")) / F.sum("n_orders")).alias(
                "avg_taken_days"
            ),
            F.min(F.when(F.col("kept_share") >= service_level, F.col("days"))).alias(
                "advised_days"
            ),
        )
    )


def _punctuality_aggregates() -> list[Column]:
    """Return the order count, late count and on-time rate aggregates. Assumes one row per labelled order."""
    return [
        F.count("*").alias("n_orders"),
        F.count_if(F.col(LABEL) == 0).alias("n_late"),
        F.avg(LABEL).alias("on_time_rate"),
    ]


def _aggregate_item_lateness(
    items: DataFrame, group_cols: Sequence[str], mean_cols: Mapping[str, str]
) -> DataFrame:
    """Compute item, distinct order and late order counts, late rate and item-level means per group.

    ``mean_cols`` maps each output name to the column to average. Pre-aggregating the labelled items to
    one row per group and order turns both distinct counts into plain counts.
    """
    per_order = items.groupBy(*group_cols, "order_id", LABEL).agg(
        F.count("*").alias("n_items"),
        *(F.sum(column).alias(f"sum_{column}") for column in mean_cols.values()),
        *(F.count(column).alias(f"n_{column}") for column in mean_cols.values()),
    )
    return per_order.groupBy(*group_cols).agg(
        F.sum("n_items").alias("n_items"),
        F.count("*").alias("n_orders"),
        F.count_if(F.col(LABEL) == 0).alias("n_late"),
        F.avg(1 - F.col(LABEL)).alias("late_rate"),
        *(
            F.try_divide(F.sum(f"sum_{column}"), F.sum(f"n_{column}")).alias(name)
            for name, column in mean_cols.items()
        ),
    )


def _with_state_rank(scorecards: DataFrame) -> DataFrame:
    """Add ``state_rank``, each seller's rank within their state by descending late order count.

    Sellers are skewed toward one state, so the window runs over distinct late counts instead of sellers.
    """
    join_key = F.struct("seller_state", "n_late").alias("standing")
    rank_window = Window.partitionBy("seller_state").orderBy(F.desc("n_late"))
    rank = 1 + F.sum("count").over(rank_window) - F.col("count")
    ranks = (
        scorecards.groupBy("seller_state", "n_late")
        .count()
        .select(join_key, rank.alias("state_rank"))
    )
    return join_dimension(scorecards.select("*", join_key), ranks, "standing").drop(
        "standing"
    )
