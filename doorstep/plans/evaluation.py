"""Jobs that evaluate the models in the score log against orders that have since been delivered."""

from pyspark.sql import DataFrame, SparkSession

from doorstep.models import publishing
from doorstep.operators import evaluation, roc
from doorstep.plans.features import DELIVERY_LABELS_SQL
from doorstep.plans.sampling import STRATIFIED_FOLDS_SQL, stratified_folds
from doorstep.sources.parquet import read_table
from doorstep.sources.reports import ReportFolder
from doorstep.workspace import make_unique_path


def read_scored_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the logged scores of delivered orders, with their predictions and labels."""
    score_log = read_table(spark, data_dir, "score_log")
    orders = read_table(spark, data_dir, "shop_orders")
    return evaluation.scored_orders(score_log, orders)


SCORED_ORDERS_SQL = f"""
SELECT model, order_id, customer_id, scored_at, score, (score > 0.5)::INT AS prediction, on_time
FROM score_log JOIN ({DELIVERY_LABELS_SQL}) USING (order_id)
WHERE NOT isnan(score)
"""

# Aggregate expressions over scored rows. AUC requires each row's mid_rank by score within its group.
_F1_SQL = (
    "coalesce(2 * sum(on_time * prediction) / nullif(sum(on_time + prediction), 0), 0)"
)
_AUC_SQL = "(sum(mid_rank * on_time) - sum(on_time) * (sum(on_time) + 1) / 2) / nullif(sum(on_time) * sum(1 - on_time), 0)"

RANKED_SCORES_SQL = f"""
SELECT *, (rank() OVER rising + count(*) OVER rising) / 2 AS mid_rank
FROM ({SCORED_ORDERS_SQL})
WINDOW rising AS (PARTITION BY model ORDER BY score)
"""


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each model's predictions by true and predicted class."""
    return evaluation.confusion_matrix(read_scored_orders(spark, data_dir))


CONFUSION_MATRIX_SQL = f"""
SELECT model, cell // 2 AS label, cell % 2 AS prediction, count(*) FILTER (2 * on_time + s.prediction = cell) AS n
FROM (SELECT *, unnest([0, 1, 2, 3]) AS cell FROM ({SCORED_ORDERS_SQL})) s
GROUP BY model, cell
"""


def classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's per-class precision, recall, F1 and support, plus accuracy and averages."""
    return evaluation.classification_report(read_scored_orders(spark, data_dir))


CLASSIFICATION_REPORT_SQL = f"""
WITH classes AS (
    SELECT model, class::VARCHAR AS row_name,
           count(*) FILTER (on_time = class AND prediction = class) AS found,
           count(*) FILTER (prediction = class) AS named,
           count(*) FILTER (on_time = class) AS support,
           coalesce(found / nullif(named, 0), 0) AS p,
           coalesce(found / nullif(support, 0), 0) AS r,
           2 * found / (named + support) AS f
    FROM (SELECT *, unnest([0, 1]) AS class FROM ({SCORED_ORDERS_SQL}))
    GROUP BY model, class
    HAVING named + support > 0
)
SELECT model, row_name, p AS "precision", r AS recall, f AS f1, support FROM classes
UNION ALL
SELECT model, 'accuracy', sum(found) / sum(support) AS share, share, share, sum(support)::BIGINT
FROM classes GROUP BY model
UNION ALL
SELECT model, 'macro avg', avg(p), avg(r), avg(f), sum(support)::BIGINT FROM classes GROUP BY model
UNION ALL
SELECT model, 'weighted avg', sum(p * support) / sum(support), sum(r * support) / sum(support),
       sum(f * support) / sum(support), sum(support)::BIGINT
FROM classes GROUP BY model
"""


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact ROC AUC of each model."""
    return roc.roc_auc(read_scored_orders(spark, data_dir))


ROC_AUC_SQL = f"""
SELECT model, sum(on_time)::BIGINT AS n_on_time, sum(1 - on_time)::BIGINT AS n_late,
       count(DISTINCT score) AS n_scores, {_AUC_SQL} AS roc_auc
FROM ({RANKED_SCORES_SQL})
GROUP BY model
"""


def roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's ROC curve, dropping redundant intermediate points."""
    return roc.roc_curve(read_scored_orders(spark, data_dir))


ROC_CURVE_SQL = f"""
WITH points AS (
    SELECT model, score AS threshold,
           (sum(sum(1 - on_time)) OVER falling)::BIGINT AS fp, (sum(sum(on_time)) OVER falling)::BIGINT AS tp
    FROM ({SCORED_ORDERS_SQL})
    GROUP BY model, score
    WINDOW falling AS (PARTITION BY model ORDER BY score DESC)
),
corners AS (
    SELECT * FROM points
    WINDOW falling AS (PARTITION BY model ORDER BY threshold DESC)
    QUALIFY (lag(fp) OVER falling + lead(fp) OVER falling = 2 * fp
             AND lag(tp) OVER falling + lead(tp) OVER falling = 2 * tp) IS NOT TRUE
)
SELECT *, fp / nullif(max(fp) OVER whole, 0) AS fpr, tp / nullif(max(tp) OVER whole, 0) AS tpr
FROM (SELECT * FROM corners UNION ALL SELECT DISTINCT model, NULL, 0, 0 FROM points)
WINDOW whole AS (PARTITION BY model)
"""


def write_metrics_summary(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the models' accuracy, precision, recall, F1 and ROC AUC to a single CSV file, and read it back."""
    report_folder = ReportFolder(spark, out_dir or make_unique_path(spark, "reports"))
    publishing.write_metrics_summary(read_scored_orders(spark, data_dir), report_folder)
    return publishing.read_metrics_summary(report_folder)


METRICS_SUMMARY_SQL = f"""
SELECT model, avg((on_time = prediction)::INT) AS accuracy,
       coalesce(avg(on_time) FILTER (prediction = 1), 0) AS "precision",
       coalesce(avg(prediction) FILTER (on_time = 1), 0) AS recall, {_F1_SQL} AS f1, {_AUC_SQL} AS roc_auc
FROM ({RANKED_SCORES_SQL})
GROUP BY model
"""


def write_classification_reports(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write one plain-text classification report per model, and read the lines back."""
    report_folder = ReportFolder(spark, out_dir or make_unique_path(spark, "reports"))
    publishing.write_classification_reports(
        read_scored_orders(spark, data_dir), report_folder
    )
    return publishing.read_classification_reports(report_folder)


REPORT_LINES_SQL = f"""
WITH report AS ({CLASSIFICATION_REPORT_SQL})
SELECT DISTINCT model, 1 AS line_no, 'precision recall f1-score support' AS line FROM report
UNION ALL
SELECT model, (1 + row_number() OVER (PARTITION BY model ORDER BY row_name))::INT,
       CASE WHEN row_name = 'accuracy' THEN printf('accuracy %.2f %d', f1, support)
            ELSE printf('%s %.2f %.2f %.2f %d', row_name, "precision", recall, f1, support) END
FROM report
"""


def fold_f1_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the mean and spread of each model's F1 across the five folds of the training set."""
    return evaluation.fold_f1_summary(
        read_scored_orders(spark, data_dir), stratified_folds(spark, data_dir)
    )


FOLD_F1_SUMMARY_SQL = f"""
SELECT model, count(*)::INT AS n_folds, avg(f1) AS f1_mean, stddev_pop(f1) AS f1_std,
       min(f1) AS f1_min, max(f1) AS f1_max
FROM (
    SELECT model, {_F1_SQL} AS f1
    FROM ({SCORED_ORDERS_SQL}) JOIN (SELECT order_id, fold FROM ({STRATIFIED_FOLDS_SQL})) USING (order_id)
    GROUP BY model, fold
)
GROUP BY model
"""


def late_threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute late-order precision, recall and F1 at each score threshold, and flag each model's best threshold."""
    return evaluation.late_threshold_sweep(read_scored_orders(spark, data_dir))


LATE_THRESHOLD_SWEEP_SQL = f"""
SELECT *, row_number() OVER (PARTITION BY model ORDER BY late_f1 DESC, threshold_pct) = 1 AS is_best
FROM (
    SELECT model, threshold_pct,
           count(*) FILTER (score <= threshold_pct / 100) AS n_flagged,
           count(*) FILTER (score <= threshold_pct / 100 AND on_time = 0) AS n_caught,
           coalesce(n_caught / nullif(n_flagged, 0), 0) AS late_precision,
           coalesce(n_caught / nullif(sum(1 - on_time), 0), 0) AS late_recall,
           coalesce(2 * n_caught / nullif(n_flagged + sum(1 - on_time), 0), 0) AS late_f1
    FROM (SELECT *, unnest(range(101))::INT AS threshold_pct FROM ({SCORED_ORDERS_SQL}))
    GROUP BY model, threshold_pct
)
"""


def metrics_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's accuracy, F1, late-order recall and ROC AUC per customer state."""
    return roc.metrics_by_state(
        read_scored_orders(spark, data_dir),
        read_table(spark, data_dir, "shop_customers"),
    )


METRICS_BY_STATE_SQL = f"""
SELECT model, customer_state, count(*) AS n, sum(1 - on_time)::BIGINT AS n_late,
       avg((on_time = prediction)::INT) AS accuracy, {_F1_SQL} AS f1,
       coalesce(avg(1 - prediction) FILTER (on_time = 0), 0) AS late_recall, {_AUC_SQL} AS roc_auc
FROM (
    SELECT *, (rank() OVER rising + count(*) OVER rising) / 2 AS mid_rank
    FROM ({SCORED_ORDERS_SQL}) LEFT JOIN shop_customers USING (customer_id)
    WINDOW rising AS (PARTITION BY model, customer_state ORDER BY score)
)
GROUP BY model, customer_state
"""


def score_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each model's predicted probabilities with the observed on-time rate in ten score bins."""
    return evaluation.score_calibration(read_scored_orders(spark, data_dir))


SCORE_CALIBRATION_SQL = f"""
SELECT model, len([edge FOR edge IN range(1, 10) IF edge / 10 <= score])::INT AS band, count(*) AS n,
       avg(score) AS mean_score, avg(on_time) AS on_time_rate, avg((score - on_time) ** 2) AS brier
FROM ({SCORED_ORDERS_SQL})
GROUP BY model, band
"""


def paired_model_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each pair of models on the orders that both scored."""
    return evaluation.paired_model_comparison(read_scored_orders(spark, data_dir))


PAIRED_MODEL_COMPARISON_SQL = f"""
WITH latest AS (
    SELECT model, order_id, on_time = prediction AS ok
    FROM ({SCORED_ORDERS_SQL})
    QUALIFY row_number() OVER (PARTITION BY model, order_id ORDER BY scored_at DESC, score DESC) = 1
)
SELECT a.model AS model_a, b.model AS model_b, count(*) AS n_orders,
       count(*) FILTER (a.ok AND b.ok) AS both_right, count(*) FILTER (a.ok AND NOT b.ok) AS only_a_right,
       count(*) FILTER (NOT a.ok AND b.ok) AS only_b_right, count(*) FILTER (NOT a.ok AND NOT b.ok) AS both_wrong,
       avg(a.ok::INT - b.ok::INT) AS accuracy_gap
FROM latest a JOIN latest b ON a.order_id = b.order_id AND a.model < b.model
GROUP BY a.model, b.model
"""
