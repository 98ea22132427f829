"""Feature preprocessing jobs: fitting on the training set, imputation, encoding, profiling and drift."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from doorstep.functions.times import month_start
from doorstep.models.encoding import Encoding
from doorstep.models.frames import build_cv_frame, build_split_frame
from doorstep.operators import drift, preprocessing, profiling, sampling
from doorstep.operators.features import select_model_inputs, order_categories
from doorstep.operators.orders import delivery_labels
from doorstep.plans.features import MODEL_FRAME_SQL, order_features
from doorstep.plans.sampling import STRATIFIED_FOLDS_SQL, STRATIFIED_SPLIT_SQL
from doorstep.schemas import FEATURES, NUMERIC_FEATURES, PURCHASED_AT
from doorstep.sources.parquet import read_feature_tables, read_table, read_tables
from doorstep.workspace import materialize

SPLIT_FRAME_SQL = f"""
SELECT * FROM ({MODEL_FRAME_SQL}) JOIN (SELECT order_id, split FROM ({STRATIFIED_SPLIT_SQL})) USING (order_id)
"""

NUMERIC_VALUES_SQL = f"""
SELECT order_id, on_time, split, unnest({list(NUMERIC_FEATURES)}) AS feature,
       unnest(range({len(NUMERIC_FEATURES)}))::INT AS position,
       unnest([{", ".join(f"{name}::DOUBLE" for name in NUMERIC_FEATURES)}]) AS value
FROM ({SPLIT_FRAME_SQL})
"""


def numeric_fit_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each numeric feature's exact training median, and its mean and scale after median imputation."""
    train_df = sampling.get_train_orders(
        build_split_frame(read_feature_tables(spark, data_dir))
    )
    return preprocessing.numeric_fit_stats(
        materialize(train_df.select(*NUMERIC_FEATURES))
    )


NUMERIC_FIT_STATS_SQL = f"""
SELECT feature, position, count(*) - count(value) AS n_missing, any_value(middle) AS median, avg(filled) AS mean,
       CASE WHEN min(filled) = max(filled) THEN 1 ELSE stddev_pop(filled) END AS scale
FROM (
    SELECT *, median(value) OVER (PARTITION BY feature) AS middle, coalesce(value, middle) AS filled
    FROM ({NUMERIC_VALUES_SQL})
    WHERE split = 'train'
)
GROUP BY feature, position
"""


def fold_fit_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute imputation and scaling statistics for each cross-validation fold, fitted on the other folds."""
    cv_df = build_cv_frame(read_feature_tables(spark, data_dir))
    return preprocessing.fold_fit_stats(
        materialize(cv_df.select("fold", *NUMERIC_FEATURES))
    )


FOLD_FIT_STATS_SQL = f"""
SELECT left_out::INT AS fold, feature, count(*) AS n_fit, count(*) - count(value) AS n_missing,
       any_value(middle) AS median, avg(filled) AS mean,
       CASE WHEN min(filled) = max(filled) THEN 1 ELSE stddev_pop(filled) END AS scale
FROM (
    SELECT *, median(value) OVER (PARTITION BY left_out, feature) AS middle, coalesce(value, middle) AS filled
    FROM ({NUMERIC_VALUES_SQL})
    JOIN (SELECT order_id, fold FROM ({STRATIFIED_FOLDS_SQL})) USING (order_id)
    JOIN range(5) folds(left_out) ON left_out <> fold
)
GROUP BY left_out, feature
"""


def impute_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute null features of delivered orders with the training median or the category ``missing``."""
    split_df = materialize(build_split_frame(read_feature_tables(spark, data_dir)))
    stats = preprocessing.numeric_fit_stats(sampling.get_train_orders(split_df))
    return preprocessing.impute_features(split_df, stats).select(
        "order_id", "split", *FEATURES
    )


_IMPUTED_COLUMNS_SQL = ", ".join(
    (
        f"CASE WHEN count({name}) FILTER (split = 'train') OVER () > 0 "
        f"THEN coalesce({name}, median({name}::DOUBLE) FILTER (split = 'train') OVER ()) END AS {name}"
        if name in NUMERIC_FEATURES
        else f"coalesce({name}, 'missing') AS {name}"
    )
    for name in FEATURES
)

IMPUTE_FEATURES_SQL = (
    f"SELECT order_id, split, {_IMPUTED_COLUMNS_SQL} FROM ({SPLIT_FRAME_SQL})"
)


def one_hot_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the one-hot index of each payment type and customer zip prefix, null for test-only categories."""
    tables = read_tables(
        spark, data_dir, "shop_orders", "order_payments", "shop_customers"
    )
    split_df = sampling.stratified_split(
        order_categories(tables), labels=delivery_labels(tables["shop_orders"])
    )
    return preprocessing.one_hot_vocabulary(split_df)


CATEGORY_VALUES_SQL = f"""
SELECT order_id, split, unnest(['payment_type', 'customer_zip_code_prefix']) AS feature,
       coalesce(unnest([payment_type, customer_zip_code_prefix]), 'missing') AS category
FROM ({SPLIT_FRAME_SQL})
"""

ONE_HOT_VOCABULARY_SQL = f"""
SELECT feature, category,
       CASE WHEN n_train > 0
            THEN row_number() OVER (PARTITION BY n_train > 0 ORDER BY feature <> 'payment_type', category) - 1
       END::INT AS slot,
       n_train, n_test
FROM (
    SELECT feature, category, count(*) FILTER (split = 'train') AS n_train, count(*) FILTER (split = 'test') AS n_test
    FROM ({CATEGORY_VALUES_SQL})
    GROUP BY feature, category
)
"""


def feature_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the encoding on the training set and encode all delivered orders, one row per vector entry."""
    split_df = materialize(build_split_frame(read_feature_tables(spark, data_dir)))
    return Encoding.fit(sampling.get_train_orders(split_df)).entries(split_df, "split")


FEATURE_VECTORS_SQL = f"""
WITH kept AS (
    SELECT feature, median, mean, scale, row_number() OVER (ORDER BY position) - 1 AS place
    FROM ({NUMERIC_FIT_STATS_SQL})
    WHERE median IS NOT NULL
)
SELECT order_id, split, place::INT AS position, feature, (coalesce(value, median) - mean) / scale AS value
FROM ({NUMERIC_VALUES_SQL}) JOIN kept USING (feature)
UNION ALL
SELECT order_id, split, ((SELECT count(*) FROM kept) + slot)::INT, feature || '=' || category, 1
FROM ({CATEGORY_VALUES_SQL}) JOIN ({ONE_HOT_VOCABULARY_SQL}) USING (feature, category)
WHERE slot IS NOT NULL
"""


def feature_profile_by_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each numeric feature's null count, range, mean and standard deviation for late and on-time orders."""
    return profiling.feature_profile_by_label(order_features(spark, data_dir))


FEATURE_PROFILE_BY_LABEL_SQL = f"""
SELECT feature, on_time, count(value) AS n_values, count(*) - count(value) AS n_missing,
       min(value) AS min_value, max(value) AS max_value, avg(value) AS mean, stddev_pop(value) AS std
FROM ({NUMERIC_VALUES_SQL})
GROUP BY feature, on_time
"""


def feature_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations among the numeric features and the label."""
    return profiling.feature_correlations(order_features(spark, data_dir))


FEATURE_CORRELATIONS_SQL = f"""
WITH numbers AS ({NUMERIC_VALUES_SQL}),
cells AS (
    SELECT order_id, feature, value FROM numbers
    UNION ALL
    SELECT order_id, 'on_time', on_time FROM numbers WHERE position = 0
)
SELECT a.feature AS feature_a, b.feature AS feature_b, count(a.value + b.value) AS n,
       nullif(corr(a.value, b.value), 'NaN') AS correlation
FROM cells a JOIN cells b ON a.order_id = b.order_id AND a.feature < b.feature
GROUP BY a.feature, b.feature
"""


def feature_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each feature's drift (PSI) from the training set by purchase month, to show when to retrain."""
    labels = delivery_labels(read_table(spark, data_dir, "shop_orders"))
    split_df = sampling.stratified_split(order_features(spark, data_dir), labels=labels)
    with_month_df = split_df.withColumn(
        "purchase_month", month_start(F.col(PURCHASED_AT))
    )
    return drift.feature_drift(
        materialize(select_model_inputs(with_month_df, "split", "purchase_month"))
    )


FEATURE_DRIFT_SQL = f"""
WITH numbers AS MATERIALIZED ({NUMERIC_VALUES_SQL}),
frame AS MATERIALIZED ({SPLIT_FRAME_SQL}),
sorted AS (
    SELECT feature, list(value ORDER BY value) AS known FROM numbers
    WHERE split = 'train' AND value IS NOT NULL GROUP BY feature
),
binned AS MATERIALIZED (
    SELECT feature, split, bin, date_trunc('month', order_purchase_timestamp)::DATE AS purchase_month
    FROM (
        SELECT order_id, feature, split, CASE WHEN value IS NOT NULL THEN len(list_filter(
            range(1, 10), lambda k: value - known[(k * len(known) + 9) // 10] > 0.000001
        )) END::VARCHAR AS bin
        FROM numbers LEFT JOIN sorted USING (feature)
        UNION ALL SELECT order_id, 'payment_type', split, payment_type FROM frame
        UNION ALL SELECT order_id, 'customer_zip_code_prefix', split, customer_zip_code_prefix FROM frame
    ) JOIN shop_orders USING (order_id)
),
months AS (
    SELECT feature, purchase_month, count(*) AS n_orders, count(*) - count(bin) AS n_missing FROM binned GROUP BY ALL
),
bins AS (
    SELECT feature, bin, count(*) FILTER (split = 'train') / (SELECT count(*) FROM frame WHERE split = 'train') AS share
    FROM binned GROUP BY feature, bin
),
cells AS (SELECT feature, purchase_month, bin, count(*) AS n FROM binned GROUP BY ALL)
SELECT feature, purchase_month, n_orders, n_missing, sum((p - q) * ln(p / q)) AS psi
FROM (
    SELECT m.*, greatest(coalesce(n, 0) / n_orders, 0.0001) AS p, greatest(share, 0.0001) AS q
    FROM months m JOIN bins b USING (feature) LEFT JOIN cells c ON c.feature = m.feature
        AND c.bin IS NOT DISTINCT FROM b.bin AND c.purchase_month IS NOT DISTINCT FROM m.purchase_month
)
GROUP BY ALL
"""
