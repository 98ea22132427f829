"""Ingest branch shop CSV files into typed tables, quarantining invalid files and records."""

import math
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from doorstep.functions.csv_text import (
    missing_as_null,
    parse_as,
    parse_digits,
    parse_time,
    split_fields,
    unquote,
)
from doorstep.schemas import (
    EXPORT_SCHEMAS,
    ORDER_TIMESTAMP_COLUMNS,
    REQUIRED_COLUMNS,
    Schema,
    to_ddl,
)
from doorstep.sources.export_files import (
    content_digest,
    missing_required_columns,
    with_header,
)
from doorstep.sources.stored import BatchTable, scratch_table

# Target number of file IDs per broadcast chunk.
FILES_PER_INSTALMENT = 2_000_000

_PARSERS = {
    "string": lambda text: text,
    "int": parse_digits,
    "bigint": partial(parse_as, kind="bigint"),
    "double": partial(parse_as, kind="double"),
    "timestamp_ntz": parse_time,
}


@dataclass(frozen=True)
class FileLayout:
    """The ``columns`` to load from one source table's files. The first column must be non-null."""

    source_table: str
    columns: tuple[str, ...]

    @property
    def schema(self) -> Schema:
        """Mapping of column name to data type."""
        return {name: EXPORT_SCHEMAS[self.source_table][name] for name in self.columns}

    def own_files(self, files: DataFrame) -> DataFrame:
        """Filter ``files`` to this layout's source table."""
        return files.filter(F.col("source_table") == self.source_table)


ORDER_LAYOUT = FileLayout(
    "shop_orders", ("order_id", "customer_id", *ORDER_TIMESTAMP_COLUMNS)
)
CUSTOMER_LAYOUT = FileLayout("shop_customers", REQUIRED_COLUMNS["shop_customers"])
PAYMENT_LAYOUT = FileLayout("order_payments", REQUIRED_COLUMNS["order_payments"])
REVIEW_LAYOUT = FileLayout(
    "order_reviews",
    (
        "review_id",
        "order_id",
        "review_score",
        "review_comment_title",
        "review_comment_message",
        "review_creation_date",
    ),
)


class IngestTable:
    """Typed records, quarantined rows and the manifest of loaded files for one layout, stored at ``path``.

    All three share one table partitioned by ``outcome``. A load therefore parses its files once and
    commits atomically, so the manifest is always consistent with the records.
    """

    def __init__(self, spark: SparkSession, path: str, layout: FileLayout):
        schema = f"file_id bigint, line_no int, {to_ddl(layout.schema)}, digest string, reason string, text string"
        self._table = BatchTable(
            spark, path, f"{schema}, file_name string, outcome string"
        )
        self._layout = layout

    def load(self, files: DataFrame, batch_id: int | None = None) -> None:
        """Load the ``files`` for the layout's source table, skipping file IDs that are already loaded."""
        file_ids = self._layout.own_files(files).select("file_id")
        self._append(
            files, file_ids.join(self.loaded_files(), "file_id", "left_anti"), batch_id
        )

    def load_distinct(self, files: DataFrame, batch_id: int | None = None) -> None:
        """Like :meth:`load`, but deduplicate files by content digest, both within and across loads."""
        source_files = self._layout.own_files(files)
        distinct_files = source_files.groupBy(_digest().alias("digest")).agg(
            F.min("file_id").alias("file_id")
        )
        new_files = distinct_files.join(
            self.loaded_files().select("digest"), "digest", "left_anti"
        )
        self._append(files, new_files.select("file_id"), batch_id)

    def records(self, batch_id: int | None = None) -> DataFrame:
        """Return the valid records with their ``file_id``, optionally for a single batch."""
        rows = (
            self._table.read() if batch_id is None else self._table.read_batch(batch_id)
        )
        return rows.filter(F.col("outcome") == "good_record").select(
            "file_id", *self._layout.columns
        )

    def quarantine(self) -> DataFrame:
        """Return the rejected records and files with their ``reason``, raw ``text`` and ``file_name``, if any."""
        rejected = self._table.read().filter(
            F.col("outcome").isin("bad_record", "refused_file")
        )
        return rejected.select(
            "file_id", "line_no", "outcome", "reason", "text", "file_name"
        )

    def loaded_files(self) -> DataFrame:
        """Return the ``file_id`` and content ``digest`` of every processed file, whether accepted or rejected."""
        return (
            self._table.read()
            .filter(F.col("outcome").endswith("_file"))
            .select("file_id", "digest")
        )

    def _append(
        self, files: DataFrame, file_ids: DataFrame, batch_id: int | None
    ) -> None:
        """Load the files in ``file_ids``, broadcasting the IDs in chunks to avoid shuffling file content.

        An explicit ``batch_id`` requires a single commit, so if the IDs exceed one chunk the broadcast
        hint is omitted and Spark chooses the join strategy.
        """
        with scratch_table(files.sparkSession, file_ids) as staged_ids:
            n_chunks = math.ceil(staged_ids.count() / FILES_PER_INSTALMENT) or 1
            chunk_id = F.pmod(F.xxhash64("file_id"), F.lit(n_chunks))
            chunks = [
                F.broadcast(staged_ids.filter(chunk_id == index))
                for index in range(n_chunks)
            ]
            for chunk in chunks if batch_id is None or n_chunks == 1 else [staged_ids]:
                rows = parse_files(
                    files.join(chunk, "file_id", "left_semi"), self._layout
                )
                self._table.append(rows, batch_id, partition_by="outcome")


def parse_files(files: DataFrame, layout: FileLayout) -> DataFrame:
    """Parse and validate the layout's files, tagging each output row with an ``outcome``.

    Returns one row per file, at ``line_no`` 0, plus one row per record of each accepted file.
    A file is rejected if it lacks a header or a required column. A record is rejected if it has more
    fields than the header, a null first column or a value that cannot be parsed.
    """
    lines = _explode_lines(layout.own_files(files), layout).withColumn(
        "fields", split_fields(F.col("line"))
    )
    is_record = F.col("line_no") > 0
    raw = {
        name: F.get("fields", F.col("places")[index] - 1)
        for index, name in enumerate(layout.columns)
    }
    cleaned = lines.withColumns(
        {name: F.when(is_record, unquote(field)) for name, field in raw.items()}
    ).withColumns({name: missing_as_null(F.col(name)) for name in layout.columns})
    typed_values = {
        name: _PARSERS[dtype](F.col(name)) for name, dtype in layout.schema.items()
    }
    parsed = cleaned.withColumn(
        "typed", F.struct(*(value.alias(name) for name, value in typed_values.items()))
    )
    validated = parsed.withColumn(
        "reason",
        F.when(is_record, _first_record_error(layout)).otherwise(F.col("refusal")),
    )

    is_rejected = F.col("reason").isNotNull()
    outcome = (
        F.when(is_record & is_rejected, "bad_record")
        .when(is_record, "good_record")
        .when(is_rejected, "refused_file")
        .otherwise("accepted_file")
    )
    return validated.select(
        "file_id",
        "line_no",
        "typed.*",
        F.when(~is_record, F.col("digest")).alias("digest"),
        "reason",
        F.when(is_rejected, F.col("line")).alias("text"),
        F.when(is_rejected, F.col("file_name")).alias("file_name"),
        outcome.alias("outcome"),
    )


def summarize_quarantine(files: DataFrame, layout: FileLayout) -> DataFrame:
    """Dry-run a load of ``files`` and count the rejections and affected files per reason."""
    counts = (
        parse_files(files, layout)
        .groupBy("file_id", "outcome", "reason")
        .agg(F.count("reason").alias("n"))
    )
    summary = (
        counts.filter("n > 0")
        .groupBy("outcome", "reason")
        .agg(
            F.sum("n").alias("n_rejected"),
            F.count("*").alias("n_files"),
            F.min("file_id").alias("first_file_id"),
        )
    )
    return summary.select(F.lit(layout.source_table).alias("source_table"), "*")


def _explode_lines(files: DataFrame, layout: FileLayout) -> DataFrame:
    """Explode accepted files into header and record rows, with the layout's column positions in ``places``.

    A rejected file produces a single row holding its entire content.
    """
    missing_cols = missing_required_columns(layout.source_table)
    rejection_reason = F.when(F.col("header").isNull(), "no header").when(
        F.size(missing_cols) > 0,
        F.concat(F.lit("missing columns: "), F.array_join(missing_cols, ",")),
    )
    validated = with_header(files).withColumns(
        {
            "file_name": (
                F.col("file_name")
                if "file_name" in files.columns
                else F.lit(None).cast("string")
            ),
            "digest": _digest(),
            "refusal": rejection_reason,
            "width": F.size("header"),
            "places": F.array(
                *(
                    F.array_position("header", name).cast("int")
                    for name in layout.columns
                )
            ),
        }
    )
    lines = F.when(F.col("refusal").isNull(), F.col("lines")).otherwise(
        F.array("content")
    )
    exploded_lines = F.posexplode(lines).alias("line_no", "line")
    return validated.select(
        "file_id", "file_name", "digest", "refusal", "width", "places", exploded_lines
    )


def _first_record_error(layout: FileLayout) -> Column:
    """Return a record's first validation error, or null if it is valid."""
    key = layout.columns[0]
    error = F.when(F.size("fields") > F.col("width"), "too many fields").when(
        F.col(key).isNull(), f"missing {key}"
    )
    for name in layout.columns:
        error = error.when(
            F.col(name).isNotNull() & F.col("typed")[name].isNull(), f"malformed {name}"
        )
    return error


def _digest() -> Column:
    """Return a null-safe content digest, so files with null content are also deduplicated."""
    return F.coalesce(content_digest(), F.lit(""))
