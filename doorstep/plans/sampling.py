"""Train/test splits, cross-validation folds and class weights for delivered orders."""

from pyspark.sql import DataFrame, SparkSession

from doorstep.models.frames import split_labels, training_labels
from doorstep.operators import sampling
from doorstep.plans.features import DELIVERY_LABELS_SQL
from doorstep.sources.parquet import read_table


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split delivered orders 80/20 into training and test sets, stratified by label."""
    return split_labels(read_table(spark, data_dir, "shop_orders"))


STRATIFIED_SPLIT_SQL = f"""
WITH labelled AS ({DELIVERY_LABELS_SQL}),
classes AS (
    SELECT on_time, count(*) AS size, sum(count(*)) OVER () AS n FROM labelled GROUP BY on_time
),
shares AS (
    SELECT on_time, n - (n + 4) // 5 AS n_train, size * n_train // n AS whole, size * n_train % n AS rest FROM classes
),
quotas AS (
    SELECT on_time,
           whole + (row_number() OVER (ORDER BY rest DESC, on_time) <= n_train - sum(whole) OVER ())::INT AS places
    FROM shares
)
SELECT order_id, on_time,
       CASE WHEN row_number() OVER (PARTITION BY on_time ORDER BY md5('42:split:' || order_id), order_id) <= places
            THEN 'train' ELSE 'test' END AS split
FROM labelled JOIN quotas USING (on_time)
"""

TRAINING_ORDERS_SQL = (
    f"SELECT order_id, on_time FROM ({STRATIFIED_SPLIT_SQL}) WHERE split = 'train'"
)


def stratified_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign training orders to five shuffled folds, stratified by label."""
    return sampling.stratified_folds(
        training_labels(read_table(spark, data_dir, "shop_orders"))
    )


STRATIFIED_FOLDS_SQL = f"""
SELECT order_id, on_time,
       ((row_number() OVER (ORDER BY on_time, md5('42:folds:' || order_id), order_id) - 1) % 5)::INT AS fold
FROM ({TRAINING_ORDERS_SQL})
"""


def training_subsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build nested training subsets for the learning curve: five increasing sizes for each of five folds."""
    return sampling.training_subsets(
        training_labels(read_table(spark, data_dir, "shop_orders"))
    )


TRAINING_SUBSETS_SQL = f"""
WITH dealt AS (
    SELECT order_id, (row_number() OVER (ORDER BY on_time, md5('42:curve:' || order_id), order_id) - 1) % 5 AS own_fold
    FROM ({TRAINING_ORDERS_SQL})
),
pools AS (
    SELECT fold, order_id,
           row_number() OVER (PARTITION BY fold ORDER BY md5('42:subsets:' || order_id), order_id) AS place
    FROM dealt JOIN range(5) folds(fold) ON fold <> own_fold
),
steps AS (
    SELECT step, greatest(1, (SELECT count(*) FROM pools WHERE fold = 0) * per_mille // 1000) AS size
    FROM (VALUES (1, 100), (2, 325), (3, 550), (4, 775), (5, 1000)) shares(step, per_mille)
)
SELECT fold::INT AS fold, order_id, min(step) AS first_step, min(size) AS train_size
FROM pools JOIN steps ON place <= size
GROUP BY fold, order_id
"""


def balanced_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weight training orders so that the minority late class has the same total weight as the on-time class."""
    return sampling.add_balanced_weights(
        sampling.get_train_orders(stratified_split(spark, data_dir))
    )


BALANCED_WEIGHTS_SQL = f"""
SELECT order_id, on_time,
       count(*) OVER () / (count(DISTINCT on_time) OVER () * count(*) OVER (PARTITION BY on_time)) AS weight
FROM ({TRAINING_ORDERS_SQL})
"""
