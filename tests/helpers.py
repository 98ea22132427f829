"""Helpers for building small test tables and comparing actual and expected results."""

import datetime
import math
from collections.abc import Iterable, Mapping, Sequence
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.csv
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from doorstep.schemas import CATEGORICAL_FEATURES, NUMERIC_FEATURES, SCHEMAS, to_ddl
from doorstep.workspace import create_small_df

ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "timestamp_ntz": pa.timestamp("us"),
}
SPARK_TYPES = {
    "VARCHAR": "string",
    "INTEGER": "int",
    "BIGINT": "bigint",
    "DOUBLE": "double",
    "BOOLEAN": "boolean",
    "DATE": "date",
    "TIMESTAMP": "timestamp_ntz",
}


def parse_timestamp(text: str) -> datetime.datetime:
    return datetime.datetime.fromisoformat(text)


def make_arrow_table(name: str, rows: Iterable[Mapping]) -> pa.Table:
    """Build the named shop table in Arrow from partial rows. Omitted columns are null."""
    schema = pa.schema(
        {column: ARROW_TYPES[dtype] for column, dtype in SCHEMAS[name].items()}
    )
    return pa.Table.from_pylist(list(rows), schema)


def table(spark: SparkSession, name: str, rows: Iterable[Mapping] = ()) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(name, rows), to_ddl(SCHEMAS[name]))


def make_model_frame(spark: SparkSession, rows: Iterable[Mapping]) -> DataFrame:
    """Build a model input DataFrame with a ``split`` column from partial rows. Omitted columns are null."""
    schema = {
        **dict.fromkeys(("order_id", "split", *CATEGORICAL_FEATURES), "string"),
        **dict.fromkeys(NUMERIC_FEATURES, "double"),
        "on_time": "int",
    }
    return create_small_df(
        spark, [[row.get(name) for name in schema] for row in rows], to_ddl(schema)
    )


def make_scored_df(
    spark: SparkSession, **models: Iterable[tuple[int, float]]
) -> DataFrame:
    """Build a predictions DataFrame from each model's ``(label, score)`` pairs."""
    rows = [
        (model, label, score, int(score > 0.5))
        for model, pairs in models.items()
        for label, score in pairs
    ]
    return create_small_df(
        spark, rows, "model string, on_time int, score double, prediction int"
    )


def pairwise_auc(labels: Sequence[int], scores: Sequence[float]) -> float | None:
    """Compute ROC AUC by comparing every on-time score with every late score."""
    on_time, late = (np.array(scores)[np.array(labels) == label] for label in (1, 0))
    signs = np.sign(np.subtract.outer(on_time, late))
    return float(signs.mean() + 1) / 2 if signs.size else None


def write_shop(folder: Path, rows_by_table: Mapping[str, Iterable[Mapping]]) -> str:
    """Write all twelve tables as Parquet. Tables missing from ``rows_by_table`` are written empty."""
    for name in SCHEMAS:
        pq.write_table(
            make_arrow_table(name, rows_by_table.get(name, ())),
            folder / f"{name}.parquet",
        )
    return str(folder)


def export_csv(data_dir: str, folder: Path, names: Iterable[str]) -> str:
    """Export each table as a single CSV file using PyArrow, independently of this library's writer."""
    folder.mkdir()
    for name in names:
        pyarrow.csv.write_csv(
            pq.read_table(f"{data_dir}/{name}.parquet"), folder / f"{name}.csv"
        )
    return str(folder)


def read_rows(data_dir: str, name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def run_sql(data_dir: str, statement: str) -> tuple[list[tuple[str, str]], list[tuple]]:
    """Run a DuckDB query on the shop's tables and return its columns (with Spark types) and rows."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.execute(
                f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{data_dir}/{name}.parquet')"
            )
        result = connection.execute(statement)
        columns = [
            (name, SPARK_TYPES.get(str(dtype), str(dtype)))
            for name, dtype, *_ in result.description
        ]
        return columns, result.fetchall()


def assert_matches_sql(result: DataFrame, data_dir: str, statement: str) -> None:
    columns, rows = run_sql(data_dir, statement)
    assert result.dtypes == columns
    assert_same_rows(result, rows)


def assert_same_rows(
    actual: DataFrame | Iterable[Sequence], expected: DataFrame | Iterable[Sequence]
) -> None:
    """Assert that rows match in any order, including duplicates. Floats use a tolerance, and NaN never matches."""
    actual_rows = _sorted_rows(actual)
    expected_rows = _sorted_rows(expected)
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}"
    for got, want in zip(actual_rows, expected_rows):
        assert len(got) == len(want) and all(
            map(_values_match, got, want)
        ), f"{got} != {want}"


def _sorted_rows(rows: DataFrame | Iterable[Sequence]) -> list[tuple]:
    def sort_key(row: tuple) -> list:
        return [
            (value is not None, round(value, 6) if isinstance(value, float) else value)
            for value in row
        ]

    return sorted(
        map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows),
        key=sort_key,
    )


def _values_match(got, want) -> bool:
    if isinstance(got, float) and want is not None:
        return math.isclose(got, want, rel_tol=1e-9, abs_tol=1e-8)
    return got == want
