"""Readers for the Parquet input tables at ``<data_dir>/<table>.parquet``, each a file or a directory."""

from pyspark.sql import DataFrame, SparkSession

from doorstep.schemas import FEATURE_TABLES, SCHEMAS, Tables, to_ddl

MICRO_BATCH_BYTES_PER_CORE = 256 * 2**20
# By default a file stream silently skips files over a week older than the newest, which would drop backfills.
NO_FILE_AGE_LIMIT_OPTIONS = {"maxFileAge": "1000000d"}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema, avoiding schema inference from the file footers."""
    return spark.read.schema(to_ddl(SCHEMAS[name])).parquet(
        f"{data_dir}/{name}.parquet"
    )


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> Tables:
    """Read the given tables into a dict keyed by table name."""
    return {name: read_table(spark, data_dir, name) for name in names}


def read_feature_tables(spark: SparkSession, data_dir: str) -> Tables:
    """Read the seven source tables for the order features."""
    return read_tables(spark, data_dir, *FEATURE_TABLES)


def stream_table(
    spark: SparkSession, data_dir: str, name: str, batch_bytes: int | None = None
) -> DataFrame:
    """Read a table's existing and newly arriving files as a stream.

    A backlog is processed in micro-batches of ``batch_bytes``, which by default scales with cluster size.
    """
    batch_bytes = (
        batch_bytes
        or MICRO_BATCH_BYTES_PER_CORE * spark.sparkContext.defaultParallelism
    )
    # A file stream rejects a single-file path, but accepts a glob that matches only that file.
    path_glob = f"{data_dir}/{{{name}.parquet}}"
    reader = spark.readStream.schema(to_ddl(SCHEMAS[name])).options(
        **NO_FILE_AGE_LIMIT_OPTIONS, maxBytesPerTrigger=batch_bytes
    )
    return reader.parquet(path_glob)
