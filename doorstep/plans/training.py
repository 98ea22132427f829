"""Training, validation and scoring jobs for the classifiers.

Jobs that write output use ``out_dir``, which defaults to a new directory in the shared workspace.
"""

from collections.abc import Sequence

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession

from doorstep.models import inspection, validation
from doorstep.models.classifiers import (
    FULL_DEPTH,
    Boosting,
    Classifier,
    Forest,
    Logistic,
    standard_classifiers,
)
from doorstep.models.experiment import Experiment
from doorstep.models.frames import (
    build_learning_curve_frame,
    build_cv_frame,
    build_split_frame,
)
from doorstep.models.promotion import ServingModel
from doorstep.models.publishing import write_evaluation
from doorstep.models.registry import ModelRegistry
from doorstep.models.training import TrainingSet, predict, training_set
from doorstep.operators.features import (
    model_frame,
    select_model_inputs,
    open_order_features,
    point_in_time_features,
)
from doorstep.operators.sampling import (
    get_test_orders,
    stratified_split,
    get_train_orders,
)
from doorstep.schemas import Tables
from doorstep.sources.parquet import read_feature_tables, read_table
from doorstep.sources.reports import ReportFolder
from doorstep.sources.stored import VersionedTable
from doorstep.stores.features import FeatureStore
from doorstep.workspace import materialize, make_unique_path

FIRST_ATTEMPT_MAX_FITS = 30


def train_evaluate_logistic(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Train the balanced logistic regression, publish its evaluation and return the scored test orders."""
    return _train_evaluate(spark, data_dir, out_dir, "logistic", Logistic())


def train_evaluate_forest(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    forest_depth: int = FULL_DEPTH,
) -> DataFrame:
    """Train the balanced random forest, publish its evaluation and return the scored test orders."""
    return _train_evaluate(
        spark, data_dir, out_dir, "forest", Forest(depth=forest_depth)
    )


def train_evaluate_boosting(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Train the boosted trees, publish their evaluation and return the scored test orders."""
    return _train_evaluate(spark, data_dir, out_dir, "boosting", Boosting())


def cross_validate_models(
    spark: SparkSession, data_dir: str, forest_depth: int = FULL_DEPTH
) -> DataFrame:
    """Compute five-fold cross-validated F1 for the three classifiers on the training set."""
    cv_df = build_cv_frame(read_feature_tables(spark, data_dir))
    return validation.cross_validate(
        cv_df, standard_classifiers(forest_depth=forest_depth)
    )


def forest_learning_curve(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    forest_depth: int = FULL_DEPTH,
) -> DataFrame:
    """Publish and return the unweighted forest's training and validation F1 at five training set sizes."""
    df = build_learning_curve_frame(read_feature_tables(spark, data_dir))
    forest = Forest(depth=forest_depth, balanced=False)
    return _publish_and_read_back(
        "learning_curve", validation.learning_curve(df, forest), out_dir
    )


def forest_depth_curve(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    depths: Sequence[int] = validation.DEPTH_LIMITS,
) -> DataFrame:
    """Publish and return training and test metrics by maximum depth for the balanced and unweighted forests."""
    split_df = build_split_frame(read_feature_tables(spark, data_dir))
    return _publish_and_read_back(
        "depth_curve", validation.depth_curve(split_df, depths), out_dir
    )


def resume_experiment(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Run the experiment's 43 fits across two attempts, and list each fit with the attempt that ran it.

    The second attempt simulates a restart by resuming solely from the state saved in ``out_dir``.
    """
    out_dir = out_dir or make_unique_path(spark, "experiment")
    for max_fits in (FIRST_ATTEMPT_MAX_FITS, None):
        experiment = Experiment.resume(
            spark, out_dir, read_feature_tables(spark, data_dir)
        )
        experiment.fit(max_fits)
    return experiment.progress()


def out_of_fold_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each training order with a logistic model fitted on the other folds."""
    return validation.out_of_fold_scores(
        build_cv_frame(read_feature_tables(spark, data_dir)), Logistic()
    )


def logistic_penalty_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the logistic model's cross-validated F1 at four regularization strengths and identify the best."""
    return validation.penalty_search(
        build_cv_frame(read_feature_tables(spark, data_dir))
    )


def quarterly_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the logistic model on each quarter, training only on earlier data."""
    return validation.quarterly_backtest(
        point_in_time_features(read_feature_tables(spark, data_dir)), Logistic()
    )


def history_leakage_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how leakage from post-purchase customer history affects the logistic model's test metrics."""
    return validation.measure_history_leakage(
        read_feature_tables(spark, data_dir), Logistic()
    )


def logistic_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the balanced logistic regression's coefficients, which show what drives late delivery."""
    return inspection.logistic_coefficients(
        _build_training_set(read_feature_tables(spark, data_dir))
    )


def forest_feature_importance(
    spark: SparkSession, data_dir: str, forest_depth: int = FULL_DEPTH
) -> DataFrame:
    """Rank the nineteen features by importance in the balanced random forest."""
    train_set = _build_training_set(read_feature_tables(spark, data_dir))
    return inspection.forest_feature_importance(train_set, Forest(depth=forest_depth))


def boosting_loss_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute training and test loss after each of the 200 boosting iterations, to show where it stops improving."""
    split_df = materialize(build_split_frame(read_feature_tables(spark, data_dir)))
    return inspection.boosting_loss_curve(
        training_set(get_train_orders(split_df)), get_test_orders(split_df)
    )


def score_open_orders(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Train, save and reload the logistic model, then write and return its scores for undelivered orders."""
    out_dir = out_dir or make_unique_path(spark, "open-orders")
    tables = read_feature_tables(spark, data_dir)
    registry = ModelRegistry(spark, f"{out_dir}/model")
    scores_table = VersionedTable(spark, f"{out_dir}/scores")
    registry.save(fit_scoring_model(tables))
    inputs = select_model_inputs(open_order_features(tables))
    scores_table.replace(
        predict(registry.load(), inputs, "avg_seller_customer_km", "customer_n_orders")
    )
    return scores_table.read()


def retrain_and_promote(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Serve logistic model version 1, train version 2 after applying the change feed, and serve the better one.

    Both are evaluated on the original test orders, with refreshed features and labels. Version 2
    is trained on all other orders, including newly delivered ones. Returns the saved comparison.
    """
    out_dir = out_dir or make_unique_path(spark, "promotion")
    store = FeatureStore(
        spark, f"{out_dir}/features", read_feature_tables(spark, data_dir)
    )
    store.initialize()
    original_df = materialize(
        stratified_split(model_frame(store.features.read(version=0)))
    )
    serving_model = ServingModel(spark, out_dir)
    serving_model.propose(
        1, Logistic(), get_train_orders(original_df), get_test_orders(original_df)
    )

    store.refresh(read_table(spark, data_dir, "order_updates"))
    splits = original_df.select("order_id", "split")
    refreshed_df = materialize(
        model_frame(store.read())
        .join(splits, "order_id", "left")
        .fillna("train", ["split"])
    )
    return serving_model.propose(
        2, Logistic(), get_train_orders(refreshed_df), get_test_orders(refreshed_df)
    )


def fit_scoring_model(tables: Tables) -> PipelineModel:
    """Fit the logistic regression on the training set, for use in scoring open orders."""
    return Logistic().fit(_build_training_set(tables))


def _publish_and_read_back(
    report_name: str, df: DataFrame, out_dir: str | None
) -> DataFrame:
    folder = ReportFolder(
        df.sparkSession, out_dir or make_unique_path(df.sparkSession, "reports")
    )
    folder.write_csv(report_name, df)
    return folder.read_csv(report_name, df.schema)


def _build_training_set(tables: Tables) -> TrainingSet:
    return training_set(materialize(get_train_orders(build_split_frame(tables))))


def _train_evaluate(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None,
    name: str,
    classifier: Classifier,
) -> DataFrame:
    scored_df = validation.holdout_scores(
        build_split_frame(read_feature_tables(spark, data_dir)), {name: classifier}
    )
    write_evaluation(
        scored_df, ReportFolder(spark, out_dir or make_unique_path(spark, "reports"))
    )
    return scored_df.drop("model")
