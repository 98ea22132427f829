"""Many-to-one joins that tolerate skewed join keys."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def join_dimension(
    df: DataFrame, dimension: DataFrame, join_key: str, how: str = "left"
) -> DataFrame:
    """Join ``df`` to a ``dimension`` table that is unique on ``join_key``. Null keys never match.

    No broadcast hint is used because every dimension grows with the business. Spark broadcasts it if
    its runtime size allows, and otherwise splits skewed partitions across tasks. This skew-join
    optimization applies only if neither of the join's shuffles is shared with an upstream or
    downstream aggregation on the same key. Null-safe equality partitions differently from such an
    aggregation, which keeps the join eligible anywhere in the plan. Consecutive lookups on the same
    key would still share a shuffle, so join the two dimensions to each other first.
    """
    lookup = dimension.filter(F.col(join_key).isNotNull()).withColumnRenamed(
        join_key, "_key"
    )
    return df.join(lookup, F.col(join_key).eqNullSafe(F.col("_key")), how).drop("_key")


def semi_join(left: DataFrame, right: DataFrame, join_key: str) -> DataFrame:
    """Return the rows of ``left`` whose ``join_key`` exists in ``right``."""
    return join_dimension(
        left, right.select(join_key).distinct(), join_key, "left_semi"
    )
