"""Preprocessing fitted on training orders, built from standard MLlib stages that can be saved with a classifier.

The model inputs are the median-imputed, standardised numeric features, followed by one one-hot
indicator per training category. A category unseen in training is encoded as all zeros.
"""

from collections.abc import Iterable, Mapping
from dataclasses import dataclass
from itertools import chain
from typing import NamedTuple

from pyspark.ml import PipelineModel, Transformer
from pyspark.ml.feature import (
    OneHotEncoder,
    SQLTransformer,
    StringIndexer,
    StringIndexerModel,
    VectorAssembler,
)
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from doorstep.operators.preprocessing import MISSING_CATEGORY, numeric_fit_stats
from doorstep.schemas import CATEGORICAL_FEATURES, NUMERIC_FEATURES

FEATURES_COL = "features"


class ScalingStats(NamedTuple):
    """Imputation and scaling statistics for one numeric feature."""

    median: float
    mean: float
    scale: float

    def sql(self, column: str) -> str:
        """Return the SQL expression that imputes and standardises the column."""
        return (
            f"(coalesce({column}, {self.median!r}D) - {self.mean!r}D) / {self.scale!r}D"
        )


@dataclass(frozen=True)
class Encoding:
    """Fitted preprocessing for the numeric and categorical features.

    ``scalings`` covers the numeric features with non-null training values. ``indicators`` maps each
    categorical feature to its training categories in code point order, formatted as ``feature=category``.
    """

    spark: SparkSession
    scalings: Mapping[str, ScalingStats]
    indicators: Mapping[str, tuple[str, ...]]
    indexer: StringIndexerModel

    @classmethod
    def fit(cls, train_df: DataFrame) -> "Encoding":
        """Fit the encoding on the training orders of a model frame."""
        return cls.of(
            numeric_fit_stats(train_df).collect(),
            train_df.select(*CATEGORICAL_FEATURES).distinct(),
        )

    @classmethod
    def of(cls, stats: Iterable[Row], categories_df: DataFrame) -> "Encoding":
        """Build an encoding from numeric fit statistics and a small DataFrame of training categories."""
        fitted = {
            row.feature: ScalingStats(row.median, row.mean, row.scale)
            for row in stats
            if row.median is not None
        }
        indexer = StringIndexer(
            inputCols=[f"{name}_indicator" for name in CATEGORICAL_FEATURES],
            outputCols=[f"{name}_index" for name in CATEGORICAL_FEATURES],
            stringOrderType="alphabetAsc",
            handleInvalid="keep",
        ).fit(categories_df.selectExpr(*map(_indicator_sql, CATEGORICAL_FEATURES)))
        scalings = {name: fitted[name] for name in NUMERIC_FEATURES if name in fitted}
        indicators = dict(zip(CATEGORICAL_FEATURES, map(tuple, indexer.labelsArray)))
        return cls(categories_df.sparkSession, scalings, indicators, indexer)

    def input_names(self) -> list[str]:
        """Return the model input names in vector order."""
        return [*self.scalings, *chain.from_iterable(self.indicators.values())]

    def input_counts(self) -> dict[str, int]:
        """Return the number of model inputs per feature, in vector order."""
        return dict.fromkeys(self.scalings, 1) | {
            name: len(names) for name, names in self.indicators.items()
        }

    def entries(self, df: DataFrame, *passthrough: str) -> DataFrame:
        """Return each order's inputs as ``position``, ``feature`` and ``value`` rows, omitting zero indicators."""
        entries = [
            f"struct({position}, '{name}', {name}_scaled)"
            for position, name in enumerate(self.scalings)
        ]
        offset = len(self.scalings)
        for name, names in self.indicators.items():
            position = f"IF({name}_index < {len(names)}, {offset} + {name}_index, NULL)"
            entries.append(f"struct({position}, {name}_indicator, 1)")
            offset += len(names)
        structs = ", ".join(
            f"CAST({entry} AS struct<position int, feature string, value double>)"
            for entry in entries
        )
        indexed = PipelineModel(self._index_stages()).transform(df)
        return indexed.selectExpr(
            "order_id", *passthrough, f"inline(array({structs}))"
        ).filter("position IS NOT NULL")

    def compact_columns(self) -> list[str]:
        """Return the feature column names of :meth:`compact`. The vector-building stages also add these columns."""
        return [
            *(f"{name}_scaled" for name in self.scalings),
            *(f"{name}_index" for name in self.indicators),
        ]

    def compact(self, df: DataFrame, *passthrough: str) -> DataFrame:
        """Return each order's inputs as one column per feature: the scaled value or the category index.

        Category metadata is stripped from the columns. Spark sends the schema to Python with every batch, and once
        it exceeds a megabyte, as it would at about 30,000 zip prefixes, batches shrink to a single row.
        """
        stripped_cols = (
            F.col(name).alias(name, metadata={"ml_attr": {}})
            for name in self.compact_columns()
        )
        return self.with_compact(df).select(*stripped_cols, *passthrough)

    def with_compact(self, df: DataFrame) -> DataFrame:
        """Add the feature columns of :meth:`compact` to ``df``."""
        return PipelineModel(self._index_stages()).transform(df)

    def linear_stages(self) -> list[Transformer]:
        """Return stages that assemble a sparse feature vector with a trailing constant 1 for the intercept."""
        return self._vector_stages({"constant": "1.0D"})

    def tree_stages(self) -> list[Transformer]:
        """Return stages that assemble a sparse feature vector with no intercept term."""
        return self._vector_stages({})

    def _vector_stages(self, extra_cols: Mapping[str, str]) -> list[Transformer]:
        sizes = {f"{name}_index": len(names) for name, names in self.indicators.items()}
        columns = [
            *(f"{name}_scaled" for name in self.scalings),
            *(f"{index}_hot" for index in sizes),
            *extra_cols,
        ]
        return [
            *self._index_stages(
                *(f"{expr} AS {name}" for name, expr in extra_cols.items())
            ),
            self._one_hot(sizes),
            VectorAssembler(inputCols=columns, outputCol=FEATURES_COL),
        ]

    def _index_stages(self, *extras: str) -> list[Transformer]:
        """Return new stage instances that impute and scale numeric features, and impute and index categorical ones."""
        scaled = (
            f"{scaling.sql(name)} AS {name}_scaled"
            for name, scaling in self.scalings.items()
        )
        return [
            _add_columns_transformer(
                *scaled, *map(_indicator_sql, self.indicators), *extras
            ),
            self.indexer.copy(),
        ]

    def _one_hot(self, sizes: Mapping[str, int]) -> Transformer:
        """Build a one-hot encoder from known cardinalities. The extra index for unseen values maps to all zeros."""
        nominal_cols = (
            F.lit(0.0).alias(
                name, metadata={"ml_attr": {"type": "nominal", "num_vals": size + 1}}
            )
            for name, size in sizes.items()
        )
        encoder = OneHotEncoder(
            inputCols=list(sizes),
            outputCols=[f"{name}_hot" for name in sizes],
            dropLast=True,
        )
        return encoder.fit(self.spark.range(0).select(*nominal_cols))


def _indicator_sql(name: str) -> str:
    """Return SQL for the ``feature=category`` indicator name. The prefix prevents empty names, which MLlib rejects."""
    return (
        f"concat('{name}=', coalesce({name}, '{MISSING_CATEGORY}')) AS {name}_indicator"
    )


def _add_columns_transformer(*expressions: str) -> SQLTransformer:
    return SQLTransformer(statement=f"SELECT *, {', '.join(expressions)} FROM __THIS__")
