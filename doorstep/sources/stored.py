"""Parquet tables with crash-safe append, merge and overwrite operations.

Every write goes to a hidden staging directory and is committed by renaming it to a numbered one such
as ``changes=7``. Readers never see partial writes, and committing an existing number is a no-op, which
makes micro-batch replays idempotent. Each table requires a single writer at a time and storage that
supports atomic directory renames.

Committed directories are immutable. A long-running job deletes the ones it wrote once they are
``history`` versions out of date; directories from earlier runs are never deleted.
"""

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from doorstep.sources.files import SharedPath
from doorstep.sources.parquet import NO_FILE_AGE_LIMIT_OPTIONS
from doorstep.workspace import get_shared_folder

RETAINED_VERSIONS = 32
MAX_CHANGE_SETS = 32


@contextmanager
def scratch_table(spark: SparkSession, rows: DataFrame) -> Iterator[DataFrame]:
    """Materialize ``rows`` as temporary Parquet in the shared directory for the duration of a ``with`` block.

    Unlike a checkpoint, Parquet gives the planner accurate size statistics. A small set of changed keys
    is therefore broadcast, which avoids shuffling the large table that it filters.
    """
    with SharedPath(spark, get_shared_folder(spark)).staging_folder() as staging:
        rows.write.parquet(f"{staging}/rows")
        yield spark.read.schema(rows.schema).parquet(f"{staging}/rows")


class NumberedFolders:
    """Manages the ``<kind>=<number>`` partition directories under a root path."""

    def __init__(self, spark: SparkSession, path: str, kind: str):
        self._root = SharedPath(spark, path)
        self._kind = kind
        self._own: dict[int, SharedPath] = {}

    def numbers(self, through: int | None = None) -> list[int]:
        """Return the committed numbers in ascending order, optionally up to and including ``through``."""
        name_parts = (name.partition("=") for name in self._root.children())
        committed = sorted(
            int(number) for kind, _, number in name_parts if kind == self._kind
        )
        return [number for number in committed if through is None or number <= through]

    def next_number(self) -> int:
        """Return the highest committed number plus one, or 0 if there are no commits."""
        return max(self.numbers(), default=-1) + 1

    def path(self, number: int) -> str:
        """Return the directory path for ``number``, whether or not it exists yet."""
        return f"{self._root}/{self._kind}={number}"

    def publish(self, number: int, write_fn: Callable[[str], None]) -> None:
        """Call ``write_fn`` with a staging path and commit its output, unless ``number`` is already committed.

        The write always runs, because a stateful stream saves its state only for batches that are consumed.
        """
        with self._root.staging_folder() as staging:
            write_fn(str(staging))
            target = SharedPath(self._root.spark, self.path(number))
            if not target.exists():
                staging.rename(target)
                self._own[number] = target

    def discard_own(self, min_retained: int) -> None:
        """Delete the directories committed by this instance that are numbered below ``min_retained``."""
        for number in [number for number in self._own if number < min_retained]:
            self._own.pop(number).discard()

    def read(self, numbers: list[int], schema: StructType | None = None) -> DataFrame:
        """Read the given directories as Parquet, with their number in the ``<kind>`` partition column."""
        spark = self._root.spark
        if not numbers:
            if schema is None:
                raise FileNotFoundError(f"Nothing has been written to {self._root}")
            return spark.range(0).select(
                *(
                    F.lit(None).cast(field.dataType).alias(field.name)
                    for field in schema
                )
            )
        reader = spark.read if schema is None else spark.read.schema(schema)
        return reader.option("basePath", str(self._root)).parquet(
            *map(self.path, numbers)
        )


class BatchTable:
    """An append-only table partitioned by batch ID, readable by any Parquet reader."""

    def __init__(self, spark: SparkSession, path: str, schema: str):
        self._spark, self._path = spark, path
        self._batches = NumberedFolders(spark, path, "batch")
        self._schema = StructType.fromDDL(f"{schema}, batch bigint")

    def append(
        self,
        rows: DataFrame,
        batch_id: int | None = None,
        partition_by: str | None = None,
    ) -> None:
        """Append ``rows`` under ``batch_id``, which defaults to the next ID."""
        target_id = self._batches.next_number() if batch_id is None else batch_id
        self._batches.publish(
            target_id, lambda path: rows.write.parquet(path, partitionBy=partition_by)
        )

    def read(self, through: int | None = None) -> DataFrame:
        """Read all batches, or only those up to and including ``through``."""
        if not SharedPath(self._spark, self._path).exists():
            return self._batches.read([], self._schema).drop("batch")
        rows = self._spark.read.schema(self._schema).parquet(self._path)
        return (
            rows if through is None else rows.filter(F.col("batch") <= through)
        ).drop("batch")

    def read_batch(self, batch_id: int) -> DataFrame:
        """Read a single batch."""
        return self._batches.read([batch_id], self._schema).drop("batch")

    def stream(self) -> DataFrame:
        """Read existing and future batches as a stream."""
        data_schema = StructType(self._schema.fields[:-1])
        return (
            self._spark.readStream.schema(data_schema)
            .options(**NO_FILE_AGE_LIMIT_OPTIONS)
            .parquet(f"{self._path}/batch=*")
        )


class VersionedTable:
    """A table stored as full snapshots. Readers see the previous version until a new one is committed."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str | None = None,
        history: int = RETAINED_VERSIONS,
    ):
        self._snapshots = NumberedFolders(spark, path, "version")
        self._schema = _as_struct(schema)
        self._history = history

    def version(self) -> int:
        """Return the latest version, or -1 if nothing has been written."""
        return self._snapshots.next_number() - 1

    def replace(self, rows: DataFrame, version: int | None = None) -> None:
        """Overwrite the table with ``rows`` at ``version``, which defaults to the next version."""
        target_version = self.version() + 1 if version is None else version
        self._snapshots.publish(target_version, rows.write.parquet)
        if target_version > self._history:
            self._discard_before(
                max(self._snapshots.numbers(target_version - self._history), default=0)
            )

    def read(self, version: int | None = None) -> DataFrame:
        """Read the table as of ``version``, which defaults to the latest.

        Before the first write, returns an empty DataFrame if the schema is known.
        """
        return self._snapshots.read(
            self._snapshots.numbers(version)[-1:], self._schema
        ).drop("version")

    def _discard_before(self, min_retained: int) -> None:
        self._snapshots.discard_own(min_retained)


class KeyedTable(VersionedTable):
    """A merge-on-read table with a unique, non-null ``key`` that supports upserts and deletes.

    A merge writes only the changed rows, and reads apply them to the latest snapshot. After
    ``max_change_sets`` merges, the table is compacted into a new snapshot to keep reads cheap.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        key: str,
        schema: StructType | str | None = None,
        history: int = RETAINED_VERSIONS,
        max_change_sets: int = MAX_CHANGE_SETS,
    ):
        super().__init__(spark, path, schema, history)
        self._changes = NumberedFolders(spark, path, "changes")
        self._key = key
        self._max_change_sets = max_change_sets

    def version(self) -> int:
        """Return the version of the latest change set or snapshot, or -1 if nothing has been written."""
        return max(super().version(), self._changes.next_number() - 1)

    def merge(
        self, rows: DataFrame, version: int | None = None, deleted: Column | None = None
    ) -> None:
        """Upsert ``rows``, deleting those that match the ``deleted`` condition. Keys in ``rows`` must be unique."""
        target_version = self.version() + 1 if version is None else version
        is_deleted = F.lit(False) if deleted is None else deleted.eqNullSafe(True)
        self._changes.publish(
            target_version, rows.withColumn("_deleted", is_deleted).write.parquet
        )
        if len(self._change_sets_in(target_version)) >= self._max_change_sets:
            self.replace(self.read(target_version), target_version)

    def read(self, version: int | None = None) -> DataFrame:
        """Read the table as of ``version``, which defaults to the latest.

        Before the first write, returns an empty DataFrame if the schema is known.
        """
        change_sets = self._change_sets_in(version)
        if not change_sets:
            return super().read(version)
        changes = self._read_changes(change_sets)
        latest = changes
        if len(change_sets) > 1:
            recency_window = Window.partitionBy(self._key).orderBy(F.desc("changes"))
            latest = changes.withColumn(
                "_age", F.row_number().over(recency_window)
            ).filter(F.col("_age") == 1)
        upserts = latest.filter(~F.col("_deleted")).drop("_age", "_deleted", "changes")
        if not self._snapshots.numbers(version):
            return upserts
        base = super().read(version)
        return (
            base.join(changes.select(self._key), self._key, "left_anti")
            .unionByName(upserts)
            .select(*base.columns)
        )

    def keys_merged_after(self, version: int) -> DataFrame:
        """Return the distinct keys upserted or deleted after ``version``.

        Raises ``LookupError`` unless every later version is a retained change set, as keys could be missed.
        """
        later_versions = [
            number for number in self._changes.numbers() if number > version
        ]
        if len(later_versions) != self.version() - version:
            raise LookupError(
                f"Not all changes since version {version} are known any more; rebuild from the table"
            )
        return self._read_changes(later_versions).select(self._key).distinct()

    def _discard_before(self, min_retained: int) -> None:
        super()._discard_before(min_retained)
        self._changes.discard_own(min_retained)

    def _change_sets_in(self, version: int | None) -> list[int]:
        """Return the change set versions up to ``version`` that are not yet included in a snapshot."""
        snapshot_version = max(self._snapshots.numbers(version), default=-1)
        return [
            number
            for number in self._changes.numbers(version)
            if number > snapshot_version
        ]

    def _read_changes(self, versions: list[int]) -> DataFrame:
        schema = (
            None
            if self._schema is None
            else StructType(list(self._schema)).add("_deleted", "boolean")
        )
        return self._changes.read(versions, schema)


def _as_struct(schema: StructType | str | None) -> StructType | None:
    return StructType.fromDDL(schema) if isinstance(schema, str) else schema
