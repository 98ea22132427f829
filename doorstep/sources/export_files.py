"""Validation and type inference for branch shop CSV files, stored one per row in a ``content`` column.

Each file has its own header and may contain multiline records, so ``from_csv`` cannot be used.
Files are parsed in the task that reads them; their content is never shuffled.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from doorstep.functions.csv_text import (
    inferred_type,
    missing_as_null,
    split_fields,
    split_records,
    unquote,
)
from doorstep.operators.joins import join_dimension
from doorstep.schemas import REQUIRED_COLUMNS
from doorstep.workspace import materialize

# The tables that branch shops export. Files for any other table have no required columns.
BRANCH_TABLES = ("shop_orders", "shop_customers", "order_payments", "order_reviews")


def content_digest() -> Column:
    """Return the SHA-256 hash of ``content``, used to detect exact duplicate files."""
    return F.sha2("content", 256)


def with_header(files: DataFrame) -> DataFrame:
    """Add ``lines`` (the header followed by the records) and ``header`` (the column names, or null if absent)."""
    first_line = F.get("lines", 0)
    return files.withColumn("lines", split_records(F.col("content"))).withColumn(
        "header", F.transform(split_fields(first_line), unquote)
    )


def missing_required_columns(source_table: str) -> Column:
    """Return the table's required columns that are missing from ``header``, in ascending order."""
    return F.array_except(F.lit(sorted(REQUIRED_COLUMNS[source_table])), "header")


def validate_export_files(files: DataFrame) -> DataFrame:
    """Report each file's status, its counts of records with too few or too many fields, and the file it duplicates."""
    source = F.col("source_table")
    missing_cols = F.coalesce(
        *(
            F.when(source == table, missing_required_columns(table))
            for table in BRANCH_TABLES
        )
    )
    profiles = with_header(files).select(
        "file_id",
        "source_table",
        F.when(
            F.col("header").isNotNull(),
            F.struct(source, content_digest().alias("digest")),
        ).alias("identity"),
        F.nullif(F.array_join(missing_cols, ","), F.lit("")).alias("missing_columns"),
        F.transform("lines", lambda line: F.size(split_fields(line))).alias("widths"),
    )
    header_width = F.get("widths", 0)
    status = F.when(F.col("identity").isNull(), "empty").when(
        F.col("missing_columns").isNotNull(), "missing_columns"
    )
    # The summary is used twice, so materialize it to scan the file content only once.
    summary = materialize(
        profiles.select(
            "file_id",
            "source_table",
            status.otherwise("ok").alias("status"),
            "missing_columns",
            _count_where("widths", lambda _, index: index > 0).alias("n_records"),
            _count_where("widths", lambda width: width < header_width).alias("n_short"),
            _count_where("widths", lambda width: width > header_width).alias("n_long"),
            "identity",
        )
    )
    originals = summary.groupBy("identity").agg(F.min("file_id").alias("resent_of"))
    with_originals = join_dimension(summary, originals, "identity").drop("identity")
    return with_originals.withColumn("resent_of", F.nullif("resent_of", "file_id"))


def infer_export_types(files: DataFrame) -> DataFrame:
    """Infer the narrowest type that fits all values across files, per source table and column.

    Records with more fields than their header are excluded. Missing values are compatible with any type.
    """
    lines = with_header(files).select(
        "source_table", "header", F.posexplode_outer("lines").alias("line_no", "line")
    )
    # Use posexplode_outer so Spark does not split the text a second time just to filter out empty arrays.
    cells = lines.withColumn("fields", split_fields(F.col("line"))).select(
        "source_table",
        "line_no",
        "fields",
        F.posexplode_outer(
            F.when(F.size("fields") <= F.size("header"), F.col("header"))
        ).alias("place", "column_name"),
    )
    is_record = F.col("line_no") > 0
    unquoted = cells.filter(F.col("place").isNotNull()).withColumn(
        "text", unquote(F.get("fields", "place"))
    )
    value = F.col("value")
    return (
        unquoted.withColumn("value", F.when(is_record, missing_as_null(F.col("text"))))
        .groupBy("source_table", "column_name")
        .agg(
            inferred_type(value).alias("inferred_type"),
            F.count_if(~is_record).alias("n_files"),
            F.count(value).alias("n_values"),
            F.count_if(is_record & value.isNull()).alias("n_missing"),
        )
    )


def _count_where(array_col: str, predicate: Callable[..., Column]) -> Column:
    return F.zeroifnull(F.array_size(F.filter(array_col, predicate))).cast("bigint")
