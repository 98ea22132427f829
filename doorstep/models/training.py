"""Training set construction and scoring with fitted models."""

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field
from threading import Lock

from pyspark.ml import PipelineModel, Transformer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from doorstep.concurrency import run_in_parallel
from doorstep.functions.metrics import predicted_class
from doorstep.models.encoding import FEATURES_COL, Encoding
from doorstep.operators.preprocessing import fit_stats_per_set, explode_training_sets
from doorstep.operators.sampling import stratified_sample
from doorstep.schemas import CATEGORICAL_FEATURES, LABEL
from doorstep.workspace import materialize

# Declaring both classes saves MLlib a pass over the data and lets it fit a training set with only one class.
_LABEL_METADATA = {"ml_attr": {"type": "nominal", "num_vals": 2}}


@dataclass(frozen=True)
class TrainingSet:
    """Training ``rows``, with preprocessing and class counts computed from those rows only."""

    rows: DataFrame
    class_sizes: Mapping[int, int]
    encoding: Encoding
    _stored: dict = field(default_factory=dict, init=False, repr=False, compare=False)
    _storing: Lock = field(default_factory=Lock, init=False, repr=False, compare=False)

    @property
    def size(self) -> int:
        """The number of orders."""
        return sum(self.class_sizes.values())

    def balanced_weight(self) -> Column:
        """Return sample weights that give every class the same total weight and sum to the number of orders."""
        class_total = self.size / len(self.class_sizes)
        return F.coalesce(
            *(
                F.when(F.col(LABEL) == label, class_total / n)
                for label, n in self.class_sizes.items()
            )
        )

    def sample(self, max_rows: int, seed: int) -> "TrainingSet":
        """Draw a stratified sample of at most ``max_rows`` orders by seeded hash, reusing the fitted preprocessing.

        Every class keeps at least one order, however rare it is.
        """
        if self.size <= max_rows:
            return self
        row_budget = max_rows - len(self.class_sizes)
        n_remaining = self.size - len(self.class_sizes)
        sizes = {
            label: 1 + row_budget * (n - 1) // n_remaining
            for label, n in self.class_sizes.items()
        }
        return TrainingSet(
            stratified_sample(self.rows, self.class_sizes, sizes, seed),
            sizes,
            self.encoding,
        )

    def stored(self, transform: Callable[["TrainingSet"], DataFrame]) -> DataFrame:
        """Return ``transform(self)``, materialized once and cached for reuse across fits."""
        with self._storing:
            if transform not in self._stored:
                self._stored[transform] = materialize(transform(self))
            return self._stored[transform]

    def spread(self, rows_per_task: int) -> DataFrame:
        """Repartition into sorted partitions of about ``rows_per_task`` rows.

        The partition count and row order depend only on the data. MLlib draws bootstrap samples per
        partition, so this keeps them reproducible on any cluster and when a lost partition is recomputed.
        """
        return self.rows.repartition(
            math.ceil(self.size / rows_per_task), "order_id"
        ).sortWithinPartitions("order_id")


class FastScoringModel(PipelineModel):
    """A fitted tree pipeline that computes its ``score`` with a cheaper expression over the compact inputs.

    Scoring does not need the standard MLlib stages, so they are built lazily. It is saved as a standard pipeline.
    """

    def __init__(
        self,
        encoding: Encoding,
        model_factory: Callable[[], Transformer],
        score: Column,
    ):
        super().__init__([])
        self.encoding = encoding
        self._stock_model = model_factory
        self.score = score

    @property
    def stages(self) -> list[Transformer]:
        """The standard MLlib stages, ending with the classifier."""
        if not self._stages:
            self._stages = [*self.encoding.tree_stages(), self._stock_model()]
        return self._stages

    @stages.setter
    def stages(self, stages: list[Transformer]) -> None:
        self._stages = stages


def training_set(rows: DataFrame) -> TrainingSet:
    """Build one training set from all rows of a materialized model frame."""
    return build_training_sets(rows, [F.lit(True)])[0]


def build_training_sets(
    df: DataFrame, conditions: Sequence[Column]
) -> list[TrainingSet]:
    """Build one training set per filter condition, scanning the materialized model frame twice in total."""
    if not conditions:
        return []
    # The aggregate has only one row per combination of training set, class, payment type and zip prefix.
    group_cols = ("training_set", LABEL, *CATEGORICAL_FEATURES)
    group_counts = materialize(
        explode_training_sets(df, conditions).groupBy(*group_cols).count()
    )
    class_counts = (
        group_counts.groupBy("training_set", LABEL).agg(F.sum("count")).collect()
    )
    stats = fit_stats_per_set(df, conditions).collect()

    def build_set(set_index: int) -> TrainingSet:
        class_sizes = {
            label: size
            for row_set_index, label, size in class_counts
            if row_set_index == set_index
        }
        if not class_sizes:
            raise ValueError("There are no orders to train on")
        set_stats = (row for row in stats if row.training_set == set_index)
        encoding = Encoding.of(
            set_stats, group_counts.filter(F.col("training_set") == set_index)
        )
        return TrainingSet(df.filter(conditions[set_index]), class_sizes, encoding)

    return run_in_parallel(df.sparkSession, build_set, range(len(conditions)))


def labelled_vectors(
    rows: DataFrame, stages: Sequence[Transformer], *kept: Column | str
) -> DataFrame:
    """Return each row's feature vector and label, passing through the ``kept`` columns.

    The metadata for the vector's thousands of slots is dropped, or it would be sent with every task of every pass.
    """
    vector = F.col(FEATURES_COL).alias(FEATURES_COL, metadata={"ml_attr": {}})
    label = F.col(LABEL).alias(LABEL, metadata=_LABEL_METADATA)
    return PipelineModel(list(stages)).transform(rows).select(vector, label, *kept)


def predict(model: PipelineModel, df: DataFrame, *kept: Column | str) -> DataFrame:
    """Return each order's ``score`` (the probability of on-time delivery) and the resulting ``prediction``."""
    if isinstance(model, FastScoringModel):
        transformed = model.encoding.with_compact(df)
        score = model.score
    else:
        transformed = model.transform(df)
        score = vector_to_array("probability")[1]
    scores = transformed.select("order_id", *kept, score.alias("score"))
    return scores.withColumn("prediction", predicted_class(F.col("score")))
