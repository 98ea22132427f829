"""File operations that Spark's readers and writers lack, for any Hadoop-compatible file system."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


class SharedPath:
    """A path on shared cluster storage, accessed through the Hadoop FileSystem API."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self._text = str(path).rstrip("/")
        self._hadoop = spark._jvm.org.apache.hadoop.fs
        self._path = self._hadoop.Path(self._text)
        self._fs = self._path.getFileSystem(spark._jsc.hadoopConfiguration())
        self._is_own = False

    def __str__(self) -> str:
        return self._text

    def __truediv__(self, name: str) -> "SharedPath":
        return SharedPath(self.spark, f"{self._text}/{name}")

    def exists(self) -> bool:
        """Return whether a file or directory exists at this path."""
        return self._fs.exists(self._path)

    def is_folder(self) -> bool:
        """Return whether this path is an existing directory."""
        return self.exists() and self._fs.getFileStatus(self._path).isDirectory()

    def children(self) -> list[str]:
        """Return the entry names in this directory, or an empty list if it does not exist."""
        return (
            [status.getPath().getName() for status in self._fs.listStatus(self._path)]
            if self.exists()
            else []
        )

    def rename(self, target: "SharedPath", overwrite: bool = False) -> None:
        """Move this path to ``target`` in a single rename. Fails if the target exists, unless ``overwrite`` is set."""
        rename_enum = getattr(self._hadoop, "Options$Rename")
        options = self.spark.sparkContext._gateway.new_array(rename_enum, 1)
        options[0] = rename_enum.OVERWRITE if overwrite else rename_enum.NONE
        file_context = self._hadoop.FileContext.getFileContext(
            self._fs.getUri(), self._fs.getConf()
        )
        self._fs.mkdirs(target._path.getParent())
        file_context.rename(self._path, target._path, options)
        target._is_own = self._is_own

    @contextmanager
    def staging_folder(self) -> Iterator["SharedPath"]:
        """Yield a unique hidden staging path in this directory, and delete anything left there on exit."""
        staging = self / f"_staging-{uuid.uuid4().hex}"
        staging._is_own = True
        try:
            yield staging
        finally:
            staging.discard()

    def discard(self) -> None:
        """Recursively delete a directory owned by this instance. Raises ``PermissionError`` for any other path."""
        if not self._is_own:
            raise PermissionError(f"{self} was not made by this run")
        self._fs.delete(self._path, True)
