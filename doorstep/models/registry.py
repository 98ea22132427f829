"""Model registry that saves and loads preprocessing and classifier as a single pipeline."""

from pyspark.ml import PipelineModel
from pyspark.sql import SparkSession

from doorstep.sources.stored import NumberedFolders


class ModelRegistry:
    """Saved versions of one model. They contain only standard MLlib stages, so any Spark application can load them."""

    def __init__(self, spark: SparkSession, path: str):
        self._versions = NumberedFolders(spark, path, "version")
        self._path = path

    def is_empty(self) -> bool:
        """Return True if no model has been fully saved."""
        return not self._versions.numbers()

    def save(self, model: PipelineModel) -> None:
        """Save ``model`` as the latest version."""
        self._versions.publish(self._versions.next_number(), model.save)

    def load(self) -> PipelineModel:
        """Load the latest version."""
        if self.is_empty():
            raise FileNotFoundError(f"No model has been saved in {self._path}")
        return PipelineModel.load(self._versions.path(self._versions.numbers()[-1]))
