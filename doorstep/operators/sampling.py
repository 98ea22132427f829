"""Deterministic, exact-size splits, folds and subsets that are independent of input partitioning.

Orders are shuffled by the MD5 digest of ``<seed>:<purpose>:<order id>``. Digests are uniform, so their
prefixes split each class into even, ordered slices, which avoids ranking a whole class in one task.
"""

import math
from collections.abc import Mapping, Sequence
from fractions import Fraction
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from doorstep.operators.running import SLICE_COL, add_running_totals
from doorstep.schemas import LABEL
from doorstep.workspace import materialize

SEED = 42
TEST_FRACTION = 0.2
NUM_FOLDS = 5
# Training set size at each learning curve step, as a fraction of a fold's training pool.
LEARNING_CURVE_FRACTIONS = (0.1, 0.325, 0.55, 0.775, 1.0)

_SHUFFLE_SORT_KEYS = ("_digest", "order_id")
_MAX_SLICE_DIGITS = 4


def stratified_split(
    orders: DataFrame,
    test_share: float = TEST_FRACTION,
    seed: int = SEED,
    labels: DataFrame | None = None,
) -> DataFrame:
    """Add a ``split`` column: ``test`` for ``test_share`` of the orders (rounded up), otherwise ``train``.

    Training quotas are allocated to classes by the largest remainder method and filled in digest
    order. Each order is assigned by comparing it with its class's cutoff (the last training order),
    which avoids a Spark shuffle of ``orders``. If ``orders`` is expensive to compute, pass the ids
    and labels of the same orders as ``labels`` to compute the cutoffs from those instead.
    """
    if not 0 < test_share < 1:
        raise ValueError(f"The test share must lie between 0 and 1, not {test_share}")
    cutoffs = _find_train_cutoff_orders(
        orders if labels is None else labels, test_share, seed
    )
    is_train = F.struct(_digest(seed, "split").alias("_digest"), "order_id") <= F.col(
        "_cut"
    )
    # Safe to broadcast: one cutoff per class.
    return orders.join(F.broadcast(cutoffs), LABEL, "left").select(
        *orders.columns, F.when(is_train, "train").otherwise("test").alias("split")
    )


def get_train_orders(split_df: DataFrame) -> DataFrame:
    """Return the training set, without the ``split`` column."""
    return split_df.filter(F.col("split") == "train").drop("split")


def get_test_orders(split_df: DataFrame) -> DataFrame:
    """Return the test set, without the ``split`` column."""
    return split_df.filter(F.col("split") == "test").drop("split")


def stratified_folds(
    orders: DataFrame, folds: int = NUM_FOLDS, seed: int = SEED, purpose: str = "folds"
) -> DataFrame:
    """Add a ``fold`` column, assigned round-robin over the orders sorted by class and digest.

    Fold sizes differ by at most one, overall and within each class. A different ``purpose`` gives an
    independent assignment from the same seed.
    """
    if folds < 2:
        raise ValueError(f"There must be at least two folds, not {folds}")
    sliced_by_class = _add_shuffle_keys(orders, seed, purpose).withColumn(
        SLICE_COL, F.concat_ws(":", LABEL, SLICE_COL)
    )
    ranked = add_running_totals(
        sliced_by_class, [], _SHUFFLE_SORT_KEYS, {"orders": F.lit(1)}
    )
    return ranked.select(
        *orders.columns,
        ((F.col("running_orders") - 1) % folds).cast("int").alias("fold"),
    )


def assign_learning_curve_subsets(
    orders: DataFrame,
    shares: Sequence[float] = LEARNING_CURVE_FRACTIONS,
    folds: int = NUM_FOLDS,
    seed: int = SEED,
) -> DataFrame:
    """Assign each order to a learning curve ``fold`` and to the training subsets of the other folds.

    A fold's training pool is all orders outside it, shuffled without stratification, and its subsets
    are prefixes of that pool. Their ``sizes`` are the ascending ``shares`` of fold 0's pool.
    ``first_steps`` holds, per fold, the first step that includes the order, or null. All pools are
    ranked in a single pass.
    """
    fold_assignments = materialize(
        stratified_folds(orders.select("order_id", LABEL), folds, seed, "curve").drop(
            LABEL
        )
    )
    pool_indicators = {
        f"pool_{fold}": (F.col("fold") != fold).cast("int") for fold in range(folds)
    }
    ranked = add_running_totals(
        _add_shuffle_keys(fold_assignments, seed, "subsets"),
        [],
        _SHUFFLE_SORT_KEYS,
        pool_indicators,
    )
    sizes = (
        F.greatest(
            _floor_fraction_of(F.col("total_pool_0"), _to_fraction(share)), F.lit(1)
        )
        for share in shares
    )

    def build_first_step_expr(fold: int) -> Column:
        when_clauses = " ".join(
            f"WHEN running_pool_{fold} <= sizes[{i}] THEN {i + 1}"
            for i in range(len(shares))
        )
        return F.expr(f"CASE WHEN fold = {fold} THEN NULL {when_clauses} END")

    first_steps = F.array(*map(build_first_step_expr, range(folds))).alias(
        "first_steps"
    )
    return ranked.withColumn("sizes", F.array(*sizes)).select(
        "order_id", "fold", first_steps, "sizes"
    )


def training_subsets(
    orders: DataFrame,
    shares: Sequence[float] = LEARNING_CURVE_FRACTIONS,
    folds: int = NUM_FOLDS,
    seed: int = SEED,
) -> DataFrame:
    """Explode the nested subsets of :func:`assign_learning_curve_subsets` into one row per fold and member order."""
    memberships = assign_learning_curve_subsets(orders, shares, folds, seed).select(
        "order_id",
        "sizes",
        F.posexplode_outer("first_steps").alias("fold", "first_step"),
    )
    train_size = F.element_at("sizes", F.col("first_step")).alias("train_size")
    return memberships.filter(F.col("first_step").isNotNull()).select(
        "fold", "order_id", "first_step", train_size
    )


def stratified_sample(
    orders: DataFrame,
    class_sizes: Mapping[int, int],
    sample_sizes: Mapping[int, int],
    seed: int = SEED,
) -> DataFrame:
    """Return the first ``sample_sizes[label]`` orders of each class in digest order.

    Digests are uniform, so a map-side filter reduces each class to just over its sample size before sorting.
    """
    digest = _digest(seed, "sample")
    normalized_digest = (
        F.conv(F.substring(digest, 1, 13), 16, 10).cast("bigint") / 16**13
    )

    def sample_class(label: int) -> DataFrame:
        prefilter_fraction = (
            sample_sizes[label] + 8 * math.sqrt(sample_sizes[label]) + 40
        ) / class_sizes[label]
        candidates = orders.filter(
            (F.col(LABEL) == label) & (normalized_digest < prefilter_fraction)
        )
        # A digest column is computed once per order, whereas a sort expression is evaluated twice per comparison.
        return (
            candidates.withColumn("_digest", digest)
            .orderBy("_digest")
            .limit(sample_sizes[label])
            .drop("_digest")
        )

    return reduce(DataFrame.union, map(sample_class, sample_sizes))


def add_balanced_weights(orders: DataFrame) -> DataFrame:
    """Add a ``weight`` column that gives every class the same total weight and sums to the row count."""
    global_window = Window.partitionBy()
    weight = F.sum("count").over(global_window) / (
        F.count("*").over(global_window) * F.col("count")
    )
    class_weights = orders.groupBy(LABEL).count().select(LABEL, weight.alias("weight"))
    # Safe to broadcast: one weight per class.
    return orders.join(F.broadcast(class_weights), LABEL, "left").select(
        *orders.columns, "weight"
    )


def _digest(seed: int, purpose: str) -> Column:
    return F.md5(F.concat_ws(":", F.lit(f"{seed}:{purpose}"), "order_id"))


def _add_shuffle_keys(orders: DataFrame, seed: int, purpose: str) -> DataFrame:
    """Add the digest and slice columns, using at least 16 slices per shuffle partition, capped at 65,536 in total."""
    num_partitions = int(orders.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    prefix_length = min(1 + math.ceil(math.log(num_partitions, 16)), _MAX_SLICE_DIGITS)
    return orders.withColumn("_digest", _digest(seed, purpose)).withColumn(
        SLICE_COL, F.substring("_digest", 1, prefix_length)
    )


def _find_train_cutoff_orders(
    labels: DataFrame, test_share: float, seed: int
) -> DataFrame:
    """Return the digest and id of the last training order for each class with a nonzero training quota."""
    keyed_labels = _add_shuffle_keys(labels.select("order_id", LABEL), seed, "split")
    cutoff_slices = _find_train_cutoff_slices(
        keyed_labels.groupBy(LABEL, SLICE_COL).count(), test_share
    )
    # Safe to broadcast: one cutoff slice per class. Only rows in those slices are ranked.
    return (
        keyed_labels.join(F.broadcast(cutoff_slices), [LABEL, SLICE_COL])
        .withColumn(
            "rank",
            F.row_number().over(
                Window.partitionBy(LABEL, SLICE_COL).orderBy(*_SHUFFLE_SORT_KEYS)
            ),
        )
        .filter("rank = place")
        .select(LABEL, F.struct(*_SHUFFLE_SORT_KEYS).alias("_cut"))
    )


def _find_train_cutoff_slices(slice_counts: DataFrame, test_share: float) -> DataFrame:
    """Return the slice containing each class's training cutoff, and the cutoff's rank (``place``) within it.

    Training quotas are allocated by the largest remainder method, with ties going to the lower label.
    The windows process only one row per class and slice.
    """
    global_window = Window.partitionBy()
    class_window = Window.partitionBy(LABEL)
    slice_stats = slice_counts.withColumn(
        "n", F.sum("count").over(global_window)
    ).withColumns(
        {
            "n_train": _floor_fraction_of(F.col("n"), 1 - _to_fraction(test_share)),
            "size": F.sum("count").over(class_window),
            "before": F.sum("count").over(class_window.orderBy(SLICE_COL))
            - F.col("count"),
        }
    )
    # Cast to decimal because the product of two counts can overflow a long.
    quota_numerator = F.col("size").cast("decimal(19, 0)") * F.col("n_train")
    base_quota = F.call_function("div", quota_numerator, F.col("n"))
    num_unallocated = F.col("n_train") - F.sum(
        F.when(F.col("before") == 0, base_quota)
    ).over(global_window)
    gets_extra_row = (
        F.dense_rank().over(
            global_window.orderBy(F.desc(quota_numerator % F.col("n")), LABEL)
        )
        <= num_unallocated
    )
    cutoff_ranks = slice_stats.withColumn(
        "place", base_quota + gets_extra_row.cast("int") - F.col("before")
    )
    return cutoff_ranks.filter("place BETWEEN 1 AND count").select(
        LABEL, SLICE_COL, "place"
    )


def _to_fraction(value: float) -> Fraction:
    """Convert a float to a simple fraction to avoid floating-point error, such as ``0.29 * 100 < 29``."""
    return Fraction(value).limit_denominator(1_000_000)


def _floor_fraction_of(count: Column, fraction: Fraction) -> Column:
    return F.call_function(
        "div", count * fraction.numerator, F.lit(fraction.denominator)
    )
