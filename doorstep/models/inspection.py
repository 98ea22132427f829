"""Model inspection: coefficients, feature importances and loss curves as DataFrames."""

from itertools import islice

from pyspark.sql import DataFrame

from doorstep.models.classifiers import Boosting, Forest, Logistic
from doorstep.models.training import TrainingSet, labelled_vectors
from doorstep.schemas import FEATURES
from doorstep.workspace import create_small_df


def logistic_coefficients(
    train: TrainingSet, classifier: Logistic = Logistic()
) -> DataFrame:
    """Return each input's coefficient, with the intercept at position -1. Negative values indicate late delivery."""
    *weights, intercept = (
        classifier.fit(train).stages[-1].coefficients.toArray().tolist()
    )
    coefficient_rows = zip(
        train.encoding.input_names(), range(len(weights)), weights, strict=True
    )
    rows = [("intercept", -1, intercept), *coefficient_rows]
    return create_small_df(
        train.rows.sparkSession,
        rows,
        "feature string, position int, coefficient double",
    )


def forest_feature_importance(
    train: TrainingSet, classifier: Forest = Forest()
) -> DataFrame:
    """Return each feature's impurity-based importance, summed over its one-hot indicators, and its rank.

    ``n_inputs`` is the number of model inputs derived from the feature. This measure is biased towards
    high-cardinality features, so interpret the zip prefix's importance with that count in mind.
    """
    input_importances = iter(
        classifier.fit(train).stages[-1].featureImportances.toArray().tolist()
    )
    n_inputs = train.encoding.input_counts()
    importance = {
        name: sum(islice(input_importances, count)) for name, count in n_inputs.items()
    }
    ranked = sorted(FEATURES, key=lambda name: (-importance.get(name, 0.0), name))
    rows = [
        (name, importance.get(name, 0.0), rank, n_inputs.get(name, 0))
        for rank, name in enumerate(ranked, start=1)
    ]
    return create_small_df(
        train.rows.sparkSession,
        rows,
        "feature string, importance double, rank int, n_inputs int",
    )


def boosting_loss_curve(
    train: TrainingSet, test_df: DataFrame, classifier: Boosting = Boosting()
) -> DataFrame:
    """Return the mean training and test log loss after each boosting iteration of a single fit.

    ``is_best`` marks the earliest iteration with the lowest test loss.
    """
    *stages, gbt_model = classifier.fit(train).stages

    def compute_losses(df: DataFrame) -> list[float]:
        # MLlib reports the deviance, which is twice the log loss.
        return [
            deviance / 2
            for deviance in gbt_model.evaluateEachIteration(
                labelled_vectors(df, stages)
            )
        ]

    train_losses = compute_losses(train.rows)
    test_losses = compute_losses(test_df)
    n_test = test_df.count()
    best_index = test_losses.index(min(test_losses))
    rows = [
        (index + 1, train.size, n_test, train_loss, test_loss, index == best_index)
        for index, (train_loss, test_loss) in enumerate(zip(train_losses, test_losses))
    ]
    schema = "round int, n_train bigint, n_test bigint, train_loss double, test_loss double, is_best boolean"
    return create_small_df(test_df.sparkSession, rows, schema)
