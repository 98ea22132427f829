"""The three on-time classifiers. Each fit returns the preprocessing stages and classifier as one ``PipelineModel``."""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from threading import BoundedSemaphore
from typing import Protocol

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import ElementwiseProduct
from pyspark.ml.linalg import Vectors
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from doorstep.concurrency import WeightedSemaphore, run_in_parallel
from doorstep.models.encoding import FEATURES_COL
from doorstep.models.ensembles import BoostingEstimator, ForestEstimator
from doorstep.models.sparse_boosting import fit_sparse_boosting
from doorstep.models.sparse_forest import fit_sparse_forests
from doorstep.models.training import FastScoringModel, TrainingSet, labelled_vectors
from doorstep.operators.sampling import SEED
from doorstep.schemas import LABEL
from doorstep.workspace import materialize

# Maximum tree depth supported by MLlib.
FULL_DEPTH = 30
# Number of bins per feature for the tree models.
TREE_BINS = 512
# MLlib finds split thresholds on a sample of maxBins^2 orders, so a zip prefix missing from it could never be split on.
# Up to this many orders, MLlib skips the sampling.
MAX_TREE_ROWS = TREE_BINS**2
# MLlib stores four bytes per order and feature, including one-hot zeros: 16 GB at 15,000 zip prefixes. When orders
# times features exceeds this, trees are trained from sparse histograms instead, with the same features and parameters.
MAX_DENSE_VALUES = 2**24
_TREE_ROWS_PER_TASK = 3_500
PARALLEL_TREE_FITS = 6
_SMALL_TRAINING_SET_SIZE = 100
# A logistic fit caches about 250 bytes per order and reads them on every iteration. New fits block while running
# fits have this many orders cached per core; otherwise they would evict each other's cached data to disk.
_CACHED_ORDERS_PER_CORE = 2_000_000

_logistic_fit_semaphore = WeightedSemaphore()
_tree_fit_semaphore = BoundedSemaphore(PARALLEL_TREE_FITS)


class Classifier(Protocol):
    """A classifier configuration that can be fitted to produce a model."""

    def fit(self, train: TrainingSet) -> PipelineModel:
        """Fit on the training set and return a pipeline whose last stage is the classifier."""


@dataclass(frozen=True)
class Logistic:
    """Class-balanced logistic regression.

    Minimises an L2 penalty (half the sum of squared coefficients, including the intercept) plus ``c`` times
    the weighted sum of log losses. Each iteration is one pass over the orders, and training stops once the
    per-order objective converges to within ``tolerance``.
    """

    c: float = 1.0
    max_iterations: int = 1000
    tolerance: float = 1e-5

    def fit(self, train: TrainingSet) -> PipelineModel:
        """Fit on the training set. The last coefficient is the intercept."""
        stages = train.encoding.linear_stages()
        vectors_df = train.stored(_logistic_vectors)
        # MLlib divides the loss by the total weight, which equals the number of orders under balanced class weights.
        estimator = LogisticRegression(
            labelCol=LABEL,
            weightCol="weight",
            regParam=1 / (self.c * train.size),
            standardization=False,
            fitIntercept=False,
            family="binomial",
            maxIter=self.max_iterations,
            tol=self.tolerance,
        )
        n_cores = vectors_df.sparkSession.sparkContext.defaultParallelism
        with _logistic_fit_semaphore.taking(
            train.size, limit=n_cores * _CACHED_ORDERS_PER_CORE
        ):
            return PipelineModel([*stages, estimator.fit(vectors_df)])


@dataclass(frozen=True)
class Forest:
    """A random forest with bootstrap sampling, Gini impurity and sqrt(n_features) candidate features per split.

    The trees are trained on at most ``max_rows`` orders; preprocessing is fitted on the full training set.
    """

    trees: int = 200
    depth: int = FULL_DEPTH
    balanced: bool = True
    seed: int = SEED
    max_rows: int = MAX_TREE_ROWS

    def fit(self, train: TrainingSet) -> PipelineModel:
        """Fit on the training set."""
        return self.fit_depths(train, [self.depth])[0]

    def fit_depths(
        self, train: TrainingSet, depths: Sequence[int]
    ) -> list[PipelineModel]:
        """Fit one model for each maximum depth in ``depths``."""
        sample = train.sample(self.max_rows, self.seed)
        if _is_wide(sample):
            with _tree_fit_semaphore:
                return fit_sparse_forests(
                    self._estimator(max(depths)), sample, self.balanced, depths
                )
        estimators = [self._estimator(depth) for depth in depths]
        return run_in_parallel(
            train.rows.sparkSession,
            lambda estimator: _fit_dense(estimator, sample, self.balanced),
            estimators,
        )

    def _estimator(self, depth: int) -> ForestEstimator:
        return ForestEstimator(
            numTrees=self.trees,
            maxDepth=depth,
            impurity="gini",
            bootstrap=True,
            cacheNodeIds=True,
            featureSubsetStrategy="sqrt",
            seed=self.seed,
            labelCol=LABEL,
            maxBins=_max_bins(self.max_rows),
        )


@dataclass(frozen=True)
class Boosting:
    """Gradient-boosted trees with log loss and no class weights.

    The trees are trained on at most ``max_rows`` orders; preprocessing is fitted on the full training set.
    """

    trees: int = 200
    learning_rate: float = 0.1
    depth: int = 3
    seed: int = SEED
    max_rows: int = MAX_TREE_ROWS

    def fit(self, train: TrainingSet) -> PipelineModel:
        """Fit on the training set."""
        estimator = BoostingEstimator(
            maxIter=self.trees,
            stepSize=self.learning_rate,
            maxDepth=self.depth,
            lossType="logistic",
            seed=self.seed,
        )
        estimator.setParams(labelCol=LABEL, maxBins=_max_bins(self.max_rows))
        sample = train.sample(self.max_rows, self.seed)
        if _is_wide(sample):
            return PipelineModel(
                [*train.encoding.tree_stages(), fit_sparse_boosting(estimator, sample)]
            )
        return _fit_dense(estimator, sample, balanced=False)


def standard_classifiers(
    seed: int = SEED, forest_depth: int = FULL_DEPTH
) -> dict[str, Classifier]:
    """Return the classifiers to compare, keyed by name. The slowest is listed first so that it starts first."""
    return {
        "boosting": Boosting(seed=seed),
        "forest": Forest(depth=forest_depth, seed=seed),
        "logistic": Logistic(),
    }


def _max_bins(max_rows: int) -> int:
    return max(TREE_BINS, math.ceil(math.sqrt(max_rows)))


def _is_wide(sample: TrainingSet) -> bool:
    return sample.size * len(sample.encoding.input_names()) > MAX_DENSE_VALUES


def _fit_dense(
    estimator: ForestEstimator | BoostingEstimator, sample: TrainingSet, balanced: bool
) -> PipelineModel:
    stages = sample.encoding.tree_stages()
    vectors_df = labelled_vectors(sample.spread(_TREE_ROWS_PER_TASK), stages)
    if balanced:
        estimator.setWeightCol("weight")
        vectors_df = vectors_df.withColumn("weight", sample.balanced_weight())
    vectors_df = materialize(vectors_df)
    with _tree_fit_semaphore:
        return PipelineModel([*stages, estimator.fit(vectors_df)])


def _logistic_vectors(train: TrainingSet) -> DataFrame:
    """Build the weighted training vectors for logistic regression. They do not depend on the regularisation strength."""
    train_df = train.spread(rows_per_task=250_000)
    weight = train.balanced_weight().alias("weight")
    return _negate_half_of_rows(
        labelled_vectors(train_df, train.encoding.linear_stages(), "order_id", weight),
        train,
    )


def _negate_half_of_rows(vectors_df: DataFrame, train: TrainingSet) -> DataFrame:
    """Negate the feature vector and flip the label of half the rows, which leaves each row's loss unchanged.

    MLlib neither penalises its own intercept nor fits a coefficient for a constant feature. After negation,
    no feature is constant. In a small training set the hash might put all rows in the same half, so each
    row is instead included in both forms at half weight.
    """
    if train.size <= _SMALL_TRAINING_SET_SIZE:
        flagged_df = vectors_df.withColumns(
            {"mirrored": F.explode(F.lit([False, True])), "weight": F.col("weight") / 2}
        )
    else:
        flagged_df = vectors_df.withColumn("mirrored", F.xxhash64("order_id") < 0)
    negation_vector = Vectors.dense([-1.0] * (len(train.encoding.input_names()) + 1))
    return (
        ElementwiseProduct(
            scalingVec=negation_vector, inputCol=FEATURES_COL, outputCol="negated"
        )
        .transform(flagged_df)
        .select(
            F.when(F.col("mirrored"), F.col("negated"))
            .otherwise(F.col(FEATURES_COL))
            .alias(FEATURES_COL),
            F.when(F.col("mirrored"), 1 - F.col(LABEL))
            .otherwise(F.col(LABEL))
            .alias(LABEL),
            "weight",
        )
    )
