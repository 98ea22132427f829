"""Ingestion of a folder of branch shop CSV files into typed tables."""

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from doorstep.concurrency import run_in_parallel
from doorstep.operators.audit import profile_columns
from doorstep.sources.files import SharedPath
from doorstep.sources.ingest import (
    CUSTOMER_LAYOUT,
    ORDER_LAYOUT,
    PAYMENT_LAYOUT,
    REVIEW_LAYOUT,
    IngestTable,
    FileLayout,
)
from doorstep.workspace import materialize, create_small_df

BRANCH_LAYOUTS = (ORDER_LAYOUT, CUSTOMER_LAYOUT, PAYMENT_LAYOUT, REVIEW_LAYOUT)


def import_branch_folder(
    spark: SparkSession,
    folder: str,
    out_dir: str,
    prefix: str = "",
    suffix: str = ".csv",
) -> DataFrame:
    """Load each table's ``<prefix><table>...<suffix>`` files into an :class:`IngestTable` at ``<out_dir>/<table>``.

    Each file is parsed using its own header, and identical files are deduplicated within and across runs.
    Invalid records and rejected files are quarantined under their file name. Returns the row, null and
    distinct counts for each stored table and column, plus character counts for string columns.
    """
    if not SharedPath(spark, folder).is_folder():
        raise FileNotFoundError(f"The branch folder {folder} does not exist")
    files = _read_whole_files(spark, folder)
    file_name = F.col("file_name")

    def load_and_profile(layout: FileLayout) -> DataFrame:
        table = layout.source_table
        ingest_table = IngestTable(spark, f"{out_dir}/{table}", layout)
        matched = files.filter(
            file_name.startswith(prefix + table) & file_name.endswith(suffix)
        )
        ingest_table.load_distinct(
            matched.withColumns(
                {"file_id": F.xxhash64(file_name), "source_table": F.lit(table)}
            )
        )
        return profile_columns(ingest_table.records().drop("file_id")).select(
            F.lit(table).alias("table_name"), "*"
        )

    return reduce(
        DataFrame.union, run_in_parallel(spark, load_and_profile, BRANCH_LAYOUTS)
    )


def _read_whole_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read each file's name and ``content``, adding back zero-byte files, which Spark lists but does not scan."""
    binary_df = spark.read.format("binaryFile").load(folder)
    content_df = binary_df.select(
        _extract_file_name("_metadata.file_name"), F.col("content").cast("string")
    )
    listing_df = create_small_df(
        spark, zip(binary_df.inputFiles()), "url string"
    ).select(_extract_file_name("url"))
    empty_files_df = materialize(
        listing_df.join(content_df.select("file_name"), "file_name", "left_anti")
    )
    return content_df.union(empty_files_df.withColumn("content", F.lit("")))


def _extract_file_name(url_col: str) -> Column:
    """Extract and URL-decode the last path segment, preserving ``+`` because it is a literal in paths."""
    return F.url_decode(
        F.replace(F.substring_index(url_col, "/", -1), F.lit("+"), F.lit("%2B"))
    ).alias("file_name")
