"""Parallel reader for CSV files of any size, including records that span multiple lines.

Spark's CSV reader either splits a file at every line break or reads the whole file in one task. This reader splits
on line feeds. A line with an odd number of quotes is a *multiline boundary*: it opens or closes a quoted field. A
running count of boundaries across input splits then determines which lines belong to the same record.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from doorstep.functions.csv_text import split_fields, split_records, unquote
from doorstep.operators.running import SLICE_COL, add_running_totals
from doorstep.workspace import materialize


@dataclass(frozen=True)
class CsvRecords:
    """Raw CSV records and per-file metadata.

    ``rows`` has the columns ``file`` and ``record``, and includes header records.
    ``files`` has one row per non-blank file, with its ``header`` record, column ``names`` and ``n_records``.
    """

    rows: DataFrame
    files: list[Row]


def read_records(spark: SparkSession, path: str) -> CsvRecords:
    """Read CSV records from a file or directory. Records are shuffled only if any of them spans multiple lines."""
    lines = spark.read.text(path, lineSep="\n").select(
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_block_start").alias(SLICE_COL),
        F.monotonically_increasing_id().alias("place"),
        F.col("value").alias("line"),
    )
    file_summaries = _collect_file_summaries(lines)
    for summary in file_summaries:
        if summary.n_hinges % 2:
            raise ValueError(f"{summary.file} has a quote that is never closed")
    if any(summary.n_hinges for summary in file_summaries):
        lines = materialize(_merge_multiline_records(lines))
        file_summaries = _collect_file_summaries(lines)
    return CsvRecords(_lines_to_records(lines).select("file", "record"), file_summaries)


def _is_multiline_boundary() -> Column:
    quote_count = F.octet_length("line") - F.octet_length(F.replace("line", F.lit('"')))
    # A quote inside an unquoted field, as in 5" nail, does not open a quoted field.
    return (quote_count % 2 == 1) & F.col("line").rlike(r'(\A|,)"|"(,|\r?\z)')


def _lines_to_records(lines: DataFrame) -> DataFrame:
    """Drop blank lines and add ``record``, the line without its trailing CR. Any other CR is preserved as data."""
    line = F.col("line")
    record = F.when(line.endswith("\r"), F.left(line, F.length(line) - 1)).otherwise(
        line
    )
    return lines.filter(~line.isin("", "\r")).withColumn("record", record)


def _collect_file_summaries(lines: DataFrame) -> list[Row]:
    """Collect one summary row per file to the driver, which is no more entries than Spark's file listing holds."""
    summaries = (
        _lines_to_records(lines)
        .groupBy("file")
        .agg(
            F.min_by("record", F.struct(SLICE_COL, "place")).alias("header"),
            (F.count("*") - 1).alias("n_records"),
            F.count_if(_is_multiline_boundary()).alias("n_hinges"),
            # Including collect_set makes Spark use hash aggregation instead of sorting the lines.
            F.size(F.collect_set(SLICE_COL)).alias("n_splits"),
        )
    )
    return sorted(
        summaries.withColumn(
            "names", F.transform(split_fields(F.col("header")), unquote)
        ).collect()
    )


def _merge_multiline_records(lines: DataFrame) -> DataFrame:
    """Merge the lines from each opening boundary through its closing boundary into one row with the same columns."""
    boundary_flag = _is_multiline_boundary().cast("int")
    increments = {"lines": F.lit(1), "hinges": boundary_flag}
    with_totals = add_running_totals(
        lines.withColumn("split", F.col(SLICE_COL)), ["file"], ["place"], increments
    )
    n_prior = F.col("running_hinges") - boundary_flag
    key = F.when(
        (n_prior % 2 == 1) | (boundary_flag == 1), -F.floor(n_prior / 2)
    ).otherwise(F.col("running_lines"))
    merged = F.array_join(
        F.sort_array(F.collect_list(F.struct("running_lines", "line")))["line"], "\n"
    )
    # Without this check, two stray quotes at the ends of unquoted fields would merge the records between them.
    is_one_record = (F.count("*") == 1) | (F.size(split_records(merged)) == 1)
    validated = F.when(is_one_record, merged).otherwise(
        F.raise_error(F.concat(F.lit("Broken quoting in "), "file"))
    )
    return (
        with_totals.groupBy("file", key.alias("record"))
        .agg(
            F.min("split").alias(SLICE_COL),
            F.min("running_lines").alias("place"),
            validated.alias("line"),
        )
        .drop("record")
    )
