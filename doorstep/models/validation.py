"""Classifier evaluation on held-out orders: cross-validation, learning curves and backtesting."""

import datetime
from collections.abc import Mapping, Sequence
from dataclasses import replace
from functools import reduce

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from doorstep.concurrency import run_in_parallel
from doorstep.functions import metrics
from doorstep.models.classifiers import FULL_DEPTH, Classifier, Forest, Logistic
from doorstep.models.training import predict, training_set, build_training_sets
from doorstep.models.trials import (
    MEASUREMENT,
    FittedTrial,
    Trial,
    curve_trials,
    cv_trials,
    holdout_trials,
    run_trials,
)
from doorstep.operators.evaluation import f1_summary
from doorstep.operators.features import (
    model_frame,
    select_model_inputs,
    order_features,
    point_in_time_features,
)
from doorstep.operators.orders import delivery_labels
from doorstep.operators.roc import model_comparison, roc_summary
from doorstep.operators.sampling import stratified_split, get_train_orders
from doorstep.schemas import DELIVERED_AT, LABEL, PURCHASED_AT, Tables
from doorstep.workspace import materialize, create_small_df

PENALTY_EXPONENTS = (-2, -1, 0, 1)
DEPTH_LIMITS = (10, 20, FULL_DEPTH)


def holdout_scores(
    split_df: DataFrame, classifiers: Mapping[str, Classifier]
) -> DataFrame:
    """Fit each classifier on the training split and return the scored test orders, materialized."""
    return _holdout_scores(materialize(split_df), classifiers)


def cross_validate(
    cv_df: DataFrame, classifiers: Mapping[str, Classifier]
) -> DataFrame:
    """Cross-validate each classifier, holding out each ``fold`` in turn; see :func:`cross_validation_table`."""
    return cross_validation_table(_measure(cv_df, cv_trials(classifiers)))


def cross_validation_table(measurements: DataFrame) -> DataFrame:
    """Return sizes, confusion counts and F1 per model and fold, with each model's F1 mean and population std dev."""
    fold_metrics = measurements.filter(F.col("stage") == "cv").select(
        "model",
        "fold",
        "n_train",
        metrics.n_scored().alias("n_valid"),
        metrics.support(1).alias("n_valid_on_time"),
        "tp",
        "fp",
        "fn",
        metrics.f1().alias("f1"),
    )
    return fold_metrics.join(
        f1_summary(fold_metrics).select("model", "f1_mean", "f1_std"), "model"
    )


def learning_curve(curve_df: DataFrame, classifier: Classifier) -> DataFrame:
    """Fit the classifier on every subset of a learning curve frame; see :func:`learning_curve_table`."""
    return learning_curve_table(
        _measure(curve_df, curve_trials("candidate", classifier))
    )


def learning_curve_table(measurements: DataFrame) -> DataFrame:
    """Return each step's subset size, with its training and validation F1 averaged over the folds."""
    return (
        measurements.filter(F.col("stage") == "curve")
        .groupBy("step")
        .agg(
            F.max("n_train").alias("train_size"),
            F.avg("train_f1").alias("train_f1"),
            F.avg(metrics.f1()).alias("valid_f1"),
        )
    )


def depth_curve(
    split_df: DataFrame, depths: Sequence[int] = DEPTH_LIMITS, forest: Forest = Forest()
) -> DataFrame:
    """Return the forest's size and train/test metrics at each maximum depth, with and without class weights.

    ``growth`` is ``full`` for ``FULL_DEPTH`` and ``depth_<n>`` otherwise.
    """
    split_df = materialize(split_df)
    spark = split_df.sparkSession
    train = training_set(get_train_orders(split_df))

    def score_model(balanced: bool, depth: int, model: PipelineModel) -> DataFrame:
        forest_model = model.stages[-1]
        model_cols = {
            "weighting": F.lit("balanced" if balanced else "none"),
            "growth": F.lit("full" if depth == FULL_DEPTH else f"depth_{depth}"),
            "deepest": F.lit(forest_model.deepest),
            "n_leaves": F.lit((forest_model.totalNumNodes + forest.trees) // 2).cast(
                "bigint"
            ),
        }
        return materialize(predict(model, split_df, "split", LABEL)).withColumns(
            model_cols
        )

    def score_depths(balanced: bool) -> DataFrame:
        fits = zip(depths, replace(forest, balanced=balanced).fit_depths(train, depths))
        return reduce(
            DataFrame.union,
            run_in_parallel(spark, lambda fit: score_model(balanced, *fit), fits),
        )

    keys = ["weighting", "growth", "split", "deepest", "n_leaves"]
    return roc_summary(
        reduce(DataFrame.union, run_in_parallel(spark, score_depths, (True, False))),
        keys,
    ).select(
        *keys,
        metrics.n_scored().alias("n_orders"),
        metrics.support(0).alias("n_late"),
        metrics.f1().alias("f1"),
        metrics.recall(0).alias("late_recall"),
        "roc_auc",
    )


def out_of_fold_scores(cv_df: DataFrame, classifier: Classifier) -> DataFrame:
    """Score every order with the model trained without its ``fold``."""
    scores = run_trials(
        materialize(cv_df), cv_trials({"candidate": classifier}), FittedTrial.scores
    )
    return reduce(DataFrame.union, scores).drop("model")


def penalty_search(
    cv_df: DataFrame, exponents: Sequence[int] = PENALTY_EXPONENTS
) -> DataFrame:
    """Cross-validate logistic regression with C at the given powers of ten. Ties go to the smallest C."""
    fold_metrics = cross_validate(
        cv_df, {str(exponent): Logistic(c=10.0**exponent) for exponent in exponents}
    )
    candidates = fold_metrics.groupBy(F.col("model").cast("int").alias("log10_c")).agg(
        F.sum("n_valid").alias("n_valid"),
        F.max("f1_mean").alias("f1_mean"),
        F.max("f1_std").alias("f1_std"),
    )
    return candidates.withColumn(
        "is_best",
        F.row_number().over(Window.orderBy(F.desc("f1_mean"), "log10_c")) == 1,
    )


def quarterly_backtest(features: DataFrame, classifier: Classifier) -> DataFrame:
    """Backtest each quarter's purchases with a model trained on orders purchased and delivered before it began.

    Testing starts with the first quarter that has both classes in its training data.
    """
    df = materialize(
        select_model_inputs(
            features.filter(F.col(PURCHASED_AT).isNotNull()),
            LABEL,
            PURCHASED_AT,
            DELIVERED_AT,
        )
        .withColumn(
            "quarter_start", F.trunc(F.col(PURCHASED_AT).cast("date"), "quarter")
        )
        .withColumn("known_on", F.greatest(PURCHASED_AT, DELIVERED_AT).cast("date"))
        .drop(PURCHASED_AT, DELIVERED_AT)
    )
    quarters = _testable_quarters(df)
    train_sets = dict(
        zip(
            quarters,
            build_training_sets(
                df, [F.col("known_on") < quarter for quarter in quarters]
            ),
        )
    )

    def score_quarter(quarter: datetime.date) -> DataFrame:
        train = train_sets[quarter]
        test_df = df.filter(F.col("quarter_start") == quarter)
        return predict(
            classifier.fit(train), test_df, "quarter_start", F.lit(train.size), LABEL
        )

    spark = df.sparkSession
    empty_df = create_small_df(
        spark,
        [],
        f"order_id string, quarter_start date, n_train bigint, {LABEL} int, score double, prediction int",
    )
    scored = reduce(
        DataFrame.union, run_in_parallel(spark, score_quarter, quarters), empty_df
    )
    return roc_summary(scored, ["quarter_start", "n_train"]).select(
        "quarter_start",
        "n_train",
        metrics.n_scored().alias("n_test"),
        metrics.support(0).alias("n_test_late"),
        metrics.f1().alias("f1"),
        "roc_auc",
    )


def measure_history_leakage(tables: Tables, classifier: Classifier) -> DataFrame:
    """Compare test metrics for the ``all_orders`` and ``as_of_purchase`` variants of customer ``history``.

    Both use the same split, so the difference is what the standard features gain from temporal leakage.
    All other features are shared and built once.
    """
    labels = delivery_labels(tables["shop_orders"])
    split_df = materialize(
        stratified_split(model_frame(order_features(tables)), labels=labels)
    )
    jobs = (
        lambda: _holdout_scores(split_df, {"all_orders": classifier}),
        lambda: holdout_scores(
            point_in_time_features(tables, split_df), {"as_of_purchase": classifier}
        ),
    )
    scored = reduce(
        DataFrame.union, run_in_parallel(labels.sparkSession, lambda job: job(), jobs)
    )
    return model_comparison(scored).withColumnRenamed("model", "history")


def _holdout_scores(
    materialized_df: DataFrame, classifiers: Mapping[str, Classifier]
) -> DataFrame:
    scores = run_trials(
        materialized_df, holdout_trials(classifiers), FittedTrial.scores
    )
    return materialize(reduce(DataFrame.union, scores).drop("fold"))


def _testable_quarters(df: DataFrame) -> list[datetime.date]:
    """Return the purchase quarters that began after an order of each class had been delivered, latest first."""
    first_known_dates = (
        F.min(F.when(F.col(LABEL) == label, F.col("known_on"))) for label in (0, 1)
    )
    quarters, *dates = df.agg(
        F.collect_set("quarter_start"), *first_known_dates
    ).first()
    return (
        []
        if None in dates
        else sorted(
            (quarter for quarter in quarters if quarter > max(dates)), reverse=True
        )
    )


def _measure(df: DataFrame, trials: Sequence[Trial]) -> DataFrame:
    return create_small_df(
        df.sparkSession,
        run_trials(materialize(df), trials, FittedTrial.measure),
        MEASUREMENT,
    )
