"""Model evaluation metrics and reports.

A *scored* DataFrame has the columns ``model``, ``on_time``, ``score`` and ``prediction``. It can come
from the score log or from a model trained in this project.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from doorstep.functions import metrics
from doorstep.functions.values import (
    clamp,
    nan_as_null,
    ratio_or_zero,
    total,
    format_two_decimals,
)
from doorstep.operators.joins import join_dimension
from doorstep.operators.orders import delivery_labels
from doorstep.schemas import LABEL

REPORT_ROWS = ("0", "1", "accuracy", "macro avg", "weighted avg")
_REPORT_METRICS = {
    "precision": metrics.precision,
    "recall": metrics.recall,
    "f1": metrics.f1,
}
_REPORT_LINE = "%12s  %9s %9s %9s %9s"


def logged_predictions(score_log: DataFrame) -> DataFrame:
    """Drop log rows with a null or NaN score and derive ``prediction`` from the score."""
    scores = score_log.filter(nan_as_null("score").isNotNull())
    return scores.withColumn("prediction", metrics.predicted_class(F.col("score")))


def scored_orders(score_log: DataFrame, orders: DataFrame) -> DataFrame:
    """Join logged predictions to the label and customer ID of delivered orders, without deduplicating."""
    labels = delivery_labels(orders).select("order_id", "customer_id", LABEL)
    return join_dimension(logged_predictions(score_log), labels, "order_id", "inner")


def confusion_counts(
    scored: DataFrame, group_cols: Sequence[str] = ("model",)
) -> DataFrame:
    """Compute the ``tp``, ``fp``, ``fn`` and ``tn`` counts for each group."""
    return scored.groupBy(*group_cols).agg(*metrics.confusion_cell_counts())


def confusion_matrix(scored: DataFrame) -> DataFrame:
    """Return four rows per model with the count ``n`` for each ``label`` and ``prediction``, including zeros."""
    cells = (
        F.struct(
            F.lit(label).alias("label"),
            F.lit(prediction).alias("prediction"),
            F.col(cell).alias("n"),
        )
        for cell, (label, prediction) in metrics.CONFUSION_CELLS.items()
    )
    return confusion_counts(scored).select("model", F.inline(F.array(*cells)))


def classification_report(scored: DataFrame) -> DataFrame:
    """Compute precision, recall, F1 and support per model and observed class.

    Each model also gets rows for accuracy, the macro average and the weighted average.
    """

    def build_row(
        name: str, metric_expr: Callable, support: Column, is_included: Column
    ) -> Column:
        metric_cols = (
            metric_expr(metric).alias(column)
            for column, metric in _REPORT_METRICS.items()
        )
        return F.struct(
            F.lit(name).alias("row_name"),
            *metric_cols,
            support.alias("support"),
            is_included.alias("shown"),
        )

    n = metrics.n_scored()
    n_late = metrics.support(0)
    n_on_time = metrics.support(1)
    has_late = metrics.class_occurs(0)
    has_on_time = metrics.class_occurs(1)
    always = F.lit(True)
    n_classes = has_late.cast("int") + has_on_time.cast("int")
    rows = F.array(
        build_row("0", lambda metric: metric(0), n_late, has_late),
        build_row("1", lambda metric: metric(1), n_on_time, has_on_time),
        build_row("accuracy", lambda _: metrics.accuracy(), n, always),
        build_row(
            "macro avg", lambda metric: (metric(0) + metric(1)) / n_classes, n, always
        ),
        build_row(
            "weighted avg",
            lambda metric: (metric(0) * n_late + metric(1) * n_on_time) / n,
            n,
            always,
        ),
    )
    return (
        confusion_counts(scored)
        .select("model", F.inline(rows))
        .filter("shown")
        .drop("shown")
    )


def format_reports(report: DataFrame) -> DataFrame:
    """Format a :func:`classification_report` as one fixed-width ``text`` table per model."""
    is_accuracy = F.col("row_name") == "accuracy"
    precision_recall = (
        F.when(is_accuracy, "").otherwise(format_two_decimals(F.col(name)))
        for name in ("precision", "recall")
    )
    line = F.format_string(
        _REPORT_LINE,
        "row_name",
        *precision_recall,
        format_two_decimals(F.col("f1")),
        "support",
    )
    indexed_line = F.struct(
        F.array_position(F.lit(list(REPORT_ROWS)), F.col("row_name")).alias("place"),
        F.concat(F.when(is_accuracy, "\n").otherwise(""), line).alias("line"),
    )
    header = F.lit(
        _REPORT_LINE % ("", "precision", "recall", "f1-score", "support") + "\n"
    )
    # collect_list is safe here because each model has at most five lines.
    lines = F.sort_array(F.collect_list(indexed_line))["line"]
    return report.groupBy("model").agg(F.concat_ws("\n", header, lines).alias("text"))


def fold_f1_summary(scored: DataFrame, folds: DataFrame) -> DataFrame:
    """Summarize each model's F1 across ``folds``. Orders without a fold assignment are excluded."""
    scored_with_folds = join_dimension(
        scored, folds.select("order_id", "fold"), "order_id", "inner"
    )
    return f1_summary(
        confusion_counts(scored_with_folds, ["model", "fold"]).withColumn(
            "f1", metrics.f1()
        )
    )


def f1_summary(fold_scores: DataFrame) -> DataFrame:
    """Compute the fold count and the mean, population standard deviation, min and max of ``f1`` per model."""
    return fold_scores.groupBy("model").agg(
        F.count("*").cast("int").alias("n_folds"),
        F.avg("f1").alias("f1_mean"),
        F.stddev_pop("f1").alias("f1_std"),
        F.min("f1").alias("f1_min"),
        F.max("f1").alias("f1_max"),
    )


def late_threshold_sweep(scored: DataFrame) -> DataFrame:
    """Compute late-class precision, recall and F1 per model and threshold from 0 to 100 percent.

    Scores at or below the threshold are flagged as late. Rows are pre-aggregated by the lowest
    threshold that flags them, so the sweep runs on at most 102 bins per model. ``is_best`` marks the
    highest F1, with ties broken by the lowest threshold.
    """
    nearest_pct = F.rint(F.col("score") * 100)
    min_threshold = clamp(
        nearest_pct + (F.col("score") > nearest_pct / 100).cast("int"), 0, 101
    )
    histogram = scored.groupBy("model", min_threshold.alias("first_flagged")).agg(
        F.count("*").alias("n"), F.count_if(F.col(LABEL) == 0).alias("n_late")
    )
    is_flagged = F.col("first_flagged") <= F.col("threshold_pct")
    sweep = (
        histogram.withColumn(
            "threshold_pct", F.explode(F.sequence(F.lit(0), F.lit(100)))
        )
        .groupBy("model", "threshold_pct")
        .agg(
            total(F.when(is_flagged, F.col("n"))).alias("n_flagged"),
            total(F.when(is_flagged, F.col("n_late"))).alias("n_caught"),
            F.sum("n_late").alias("n_late"),
        )
    )
    n_flagged = F.col("n_flagged")
    n_true_positives = F.col("n_caught")
    n_late = F.col("n_late")
    metric_cols = {
        "late_precision": ratio_or_zero(n_true_positives, n_flagged),
        "late_recall": ratio_or_zero(n_true_positives, n_late),
        "late_f1": ratio_or_zero(2 * n_true_positives, n_flagged + n_late),
    }
    rank_window = Window.partitionBy("model").orderBy(
        F.desc("late_f1"), "threshold_pct"
    )
    return (
        sweep.withColumns(metric_cols)
        .withColumn("is_best", F.row_number().over(rank_window) == 1)
        .drop("n_late")
    )


def score_calibration(scored: DataFrame) -> DataFrame:
    """Compute the mean score, on-time rate and Brier score per model in ten equal-width score bins."""
    nearest_edge = F.rint(F.col("score") * 10)
    score_bin = clamp(
        nearest_edge - (F.col("score") < nearest_edge / 10).cast("int"), 0, 9
    ).cast("int")
    return scored.groupBy("model", score_bin.alias("band")).agg(
        F.count("*").alias("n"),
        F.avg("score").alias("mean_score"),
        F.avg(LABEL).alias("on_time_rate"),
        F.avg(F.pow(F.col("score") - F.col(LABEL), 2)).alias("brier"),
    )


def paired_model_comparison(scored: DataFrame) -> DataFrame:
    """Compare the accuracy of each pair of models on the orders both scored, using their latest scores.

    Each order is reduced to an array of correctness flags, one per model, and identical arrays are
    counted together. Model pairs are then generated per distinct array rather than per order.
    """
    is_correct = (F.col("prediction") == F.col(LABEL)).alias("is_right")
    latest_results = scored.groupBy("order_id", "model").agg(
        F.max(F.struct("scored_at", "score", is_correct))["is_right"].alias("is_right")
    )
    model_results = F.sort_array(F.collect_list(F.struct("model", "is_right"))).alias(
        "verdicts"
    )
    pattern_counts = (
        latest_results.groupBy("order_id")
        .agg(model_results)
        .groupBy("verdicts")
        .count()
    )
    pairs = (
        pattern_counts.withColumn("a", F.explode("verdicts"))
        .withColumn("b", F.explode("verdicts"))
        .filter(F.col("a.model") < F.col("b.model"))
    )
    a, b = F.col("a.is_right"), F.col("b.is_right")
    outcomes = {
        "both_right": a & b,
        "only_a_right": a & ~b,
        "only_b_right": ~a & b,
        "both_wrong": ~a & ~b,
    }
    return (
        pairs.groupBy(
            F.col("a.model").alias("model_a"), F.col("b.model").alias("model_b")
        )
        .agg(
            F.sum("count").alias("n_orders"),
            *(
                total(F.when(condition, F.col("count"))).alias(name)
                for name, condition in outcomes.items()
            ),
        )
        .withColumn(
            "accuracy_gap",
            (F.col("only_a_right") - F.col("only_b_right")) / F.col("n_orders"),
        )
    )
