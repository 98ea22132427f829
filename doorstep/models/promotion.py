"""Champion/challenger promotion of saved model versions."""

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from doorstep.functions import metrics
from doorstep.models.classifiers import Classifier
from doorstep.models.training import predict, training_set
from doorstep.operators.roc import roc_summary
from doorstep.schemas import LABEL
from doorstep.sources.stored import NumberedFolders, VersionedTable
from doorstep.workspace import create_small_df

_COMPARISON_SCHEMA = (
    "model_version int, n_train bigint, n_train_late bigint, n_test bigint, n_test_late bigint, "
    "f1 double, roc_auc double, is_serving boolean"
)


class ServingModel:
    """The numbered versions of a model at ``path``, each with its champion/challenger comparison.

    The latest comparison identifies the serving version and is written last during retraining. An interrupted run
    therefore leaves the previous version serving, and rerunning the same version only completes the missing steps.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._spark, self._path = spark, path
        self._versions = NumberedFolders(spark, f"{path}/models", "version")
        self._comparisons = VersionedTable(
            spark, f"{path}/comparison", _COMPARISON_SCHEMA
        )

    def serving_version(self, as_of: int | None = None) -> int | None:
        """Return the current serving version, or the one serving just after version ``as_of`` was evaluated."""
        row = self._comparisons.read(as_of).filter("is_serving").first()
        return row and row.model_version

    def load(self, version: int | None = None) -> PipelineModel:
        """Load a version's preprocessing and classifier pipeline. Defaults to the serving version."""
        version = self.serving_version() if version is None else version
        if version not in self._versions.numbers():
            raise FileNotFoundError(f"There is no such version in {self._path}")
        return PipelineModel.load(f"{self._versions.path(version)}/pipeline")

    def propose(
        self,
        version: int,
        classifier: Classifier,
        train_df: DataFrame,
        test_df: DataFrame,
    ) -> DataFrame:
        """Fit ``version`` on the materialized ``train_df``, save it and return its comparison with the serving version.

        Both models are loaded from storage and evaluated on ``test_df``, which must be held out from both. The new
        version is promoted if its ROC AUC is strictly greater, or if no version is serving yet.
        """
        if version not in self._versions.numbers():
            self._store(version, classifier, train_df)
        if self._comparisons.version() < version:
            champion = self.serving_version()
            candidates = [version] if champion is None else [champion, version]
            rows = [self._measure(candidate, test_df) for candidate in candidates]
            best_version = (
                version if (rows[-1][-1] or 0) > (rows[0][-1] or 0) else candidates[0]
            )
            comparison_rows = [(*row, row[0] == best_version) for row in rows]
            self._comparisons.replace(
                create_small_df(self._spark, comparison_rows, _COMPARISON_SCHEMA),
                version,
            )
        return self._comparisons.read(version).withColumnRenamed(
            "model_version", "version"
        )

    def _store(self, version: int, classifier: Classifier, train_df: DataFrame) -> None:
        train = training_set(train_df)
        counts = create_small_df(
            self._spark,
            [(train.size, train.class_sizes.get(0, 0))],
            "n bigint, n_late bigint",
        )

        def write_artifacts(path: str) -> None:
            classifier.fit(train).save(f"{path}/pipeline")
            counts.write.parquet(f"{path}/training")

        self._versions.publish(version, write_artifacts)

    def _measure(self, version: int, test_df: DataFrame) -> tuple:
        train_counts = self._spark.read.parquet(
            f"{self._versions.path(version)}/training"
        ).first()
        scored = predict(
            self.load(version), test_df, F.lit(version).alias("model"), LABEL
        )
        summary = (
            roc_summary(scored)
            .select(metrics.n_scored(), metrics.support(0), metrics.f1(), "roc_auc")
            .first()
        )
        return version, *train_counts, *(summary or (0, 0, 0.0, None))
