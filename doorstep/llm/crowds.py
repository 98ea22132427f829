"""Exact set-similarity join for buckets that are too large for all-pairs comparison.

Prefix filtering orders all shingles in these buckets from rarest to most frequent. The overlap of two sets is then
limited to their rarest common shingle and those after it, so only a set's first few shingles, its *prefix*, can
produce a match. Documents that only share a passage, or are heavily edited copies, have no compatible prefixes.

Comparing nodes against pivots clusters most of them into groups. A prefix shingle with only a few nodes outside its
largest group then yields a few candidate pairs per node. For the other shingles, no pairs are generated: their nodes
are partitioned into blocks of bounded size, and each task compares two blocks with one matrix product and returns
only the groups to merge.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from doorstep.operators.joins import join_dimension

_PIVOTS_PER_NODE = 2
# Target nodes per block. A block has fewer nodes if it reaches the shingle limit first.
_BLOCK_NODES, _BLOCK_SHINGLES = 1000, 2**19
_COLUMN_BATCH_SIZE = 2048
# A node can be either side of a pair, only the larger side, or inside the largest group. Two nodes of the
# second kind cannot match, and two of the third are already connected.
_EITHER_SIDE, _LARGER_ONLY, _INSIDE = _KINDS = range(3)


def build_prefix_index(shingle_sets: DataFrame, threshold_pct: int) -> DataFrame:
    """Return one row per ``node`` and prefix ``shingle``: one that could be the rarest it shares with a matching node.

    ``reach`` is the size of the largest set the node could match through that shingle. ``centrality`` is proportional
    to the cosine similarity between the node's set and all sets combined, so an original outranks its edited copies.
    """
    postings = shingle_sets.select(
        "node",
        F.size("shingles").cast("bigint").alias("size"),
        F.explode("shingles").alias("shingle"),
    )
    shared_shingles = (
        postings.groupBy("shingle")
        .agg(F.count("*").alias("holders"))
        .filter(F.col("holders") > 1)
    )
    frequency_window = Window.partitionBy("node").orderBy(F.desc("holders"), "shingle")
    node_window = frequency_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return (
        join_dimension(postings, shared_shingles, "shingle", "inner")
        .withColumn("overlap", F.row_number().over(frequency_window).cast("bigint"))
        .withColumn("centrality", F.sum("holders").over(node_window) / F.sqrt("size"))
        .filter(100 * F.col("overlap") >= threshold_pct * F.col("size"))
        .withColumn(
            "reach",
            F.floor((100 + threshold_pct) * F.col("overlap") / threshold_pct)
            - F.col("size"),
        )
        .select("shingle", "node", "size", "reach", "centrality")
    )


def pivot_pairs(prefix_index: DataFrame) -> DataFrame:
    """Pair each node with its top-ranked pivots, the most central nodes that share one of its prefix shingles."""
    posting = F.struct("centrality", "node", "size", "reach")
    pivots = prefix_index.groupBy("shingle").agg(F.max(posting).alias("pivot"))
    centrality_window = Window.partitionBy("node").orderBy(
        F.desc("centrality"), "other"
    )
    return (
        join_dimension(prefix_index, pivots, "shingle", "inner")
        .filter(
            (F.col("node") != F.col("pivot.node"))
            & _passes_size_filter(posting, F.col("pivot"))
        )
        .select("node", F.col("pivot.node").alias("other"), "pivot.centrality")
        .distinct()
        .withColumn("choice", F.row_number().over(centrality_window))
        .filter(F.col("choice") <= _PIVOTS_PER_NODE)
        .select("node", "other")
    )


def find_cross_group_prefixes(prefix_index: DataFrame) -> DataFrame:
    """Return the prefix rows that could still link two groups. Requires a ``group`` column, equal for connected nodes.

    Adds the shingle's ``largest`` group, whether the node is ``inside`` it, and the number of nodes outside it.
    """
    group_stats = prefix_index.groupBy("shingle", "group").agg(
        F.count("*").alias("count"), F.max("reach").alias("reach")
    )
    largest_groups = group_stats.groupBy("shingle").agg(
        F.max(F.struct("count", "group"))["group"].alias("largest")
    )
    in_largest_group = F.col("group") == F.col("largest")
    outside_stats = (
        join_dimension(group_stats, largest_groups, "shingle", "inner")
        .filter(~in_largest_group)
        .groupBy("shingle", "largest")
        .agg(F.sum("count").alias("n_outside"), F.max("reach").alias("outside_reach"))
    )
    postings = join_dimension(
        prefix_index, outside_stats, "shingle", "inner"
    ).withColumn("inside", in_largest_group)
    return postings.filter(
        ~in_largest_group | (F.col("size") <= F.col("outside_reach"))
    ).drop("outside_reach", "centrality")


def generate_cross_group_pairs(cross_group_prefixes: DataFrame) -> DataFrame:
    """Generate all candidate pairs from different groups that share a prefix shingle and pass the size filter."""
    postings = cross_group_prefixes.select(
        "shingle", "inside", F.struct("size", "node", "reach", "group")
    )
    smaller = F.col("smaller")
    larger = F.col("larger")
    # This join key avoids generating any pairs within a shingle's largest group.
    inside_join_keys = F.when(F.col("inside"), F.lit([False])).otherwise(
        F.lit([False, True])
    )
    larger_postings = postings.toDF("shingle", "inside", "larger").withColumn(
        "inside", F.explode(inside_join_keys)
    )
    return (
        postings.toDF("shingle", "inside", "smaller")
        .filter(smaller.reach >= smaller.size)
        .join(larger_postings, ["shingle", "inside"])
        .filter(
            (smaller.group != larger.group)
            & (smaller < larger)
            & _passes_size_filter(smaller, larger)
        )
        .select(smaller.node.alias("node"), larger.node.alias("other"))
    )


def find_links_by_block(
    cross_group_prefixes: DataFrame, shingle_sets: DataFrame, threshold_pct: int
) -> DataFrame:
    """Find edges (``node``, ``other``) between groups by comparing blocks of nodes.

    Gives the same connectivity as verifying every pair from ``generate_cross_group_pairs``.
    """
    kind = (
        F.when(F.col("inside"), _INSIDE)
        .when(F.col("reach") < F.col("size"), _LARGER_ONLY)
        .otherwise(_EITHER_SIDE)
    )
    # Prefix shingles with the same largest group occur in mostly the same nodes, so process them together.
    members = cross_group_prefixes.groupBy("largest", "node", "group", "size").agg(
        F.min(kind).alias("kind")
    )
    block_fraction = F.greatest(
        F.col("size") / _BLOCK_SHINGLES, F.lit(1 / _BLOCK_NODES)
    ).cast("decimal(18, 9)")
    blocks_per_kind = (
        F.ceil(
            F.sum(F.when(F.col("kind") == kind_id, block_fraction).otherwise(0))
        ).cast("int")
        for kind_id in _KINDS
    )
    block_counts = members.groupBy("largest").agg(
        F.array(*blocks_per_kind).alias("n_blocks")
    )

    block_id = F.array("kind", F.pmod(F.hash("node"), F.col("n_blocks")[F.col("kind")]))
    return (
        join_dimension(
            join_dimension(members, block_counts, "largest", "inner"),
            shingle_sets.toDF("node", "node_set"),
            "node",
            "inner",
        )
        .select("*", F.posexplode("n_blocks").alias("other_kind", "n_others"))
        .filter(
            (F.col("n_others") > 0)
            & ((F.col("kind") == _EITHER_SIDE) | (F.col("kind") != F.col("other_kind")))
        )
        .withColumn(
            "other_block", F.explode(F.sequence(F.lit(0), F.col("n_others") - 1))
        )
        .select(
            "largest",
            F.sort_array(F.array(block_id, F.array("other_kind", "other_block"))),
            "group",
            "node_set",
        )
        .toDF("largest", "blocks", "group", "shingles")
        .groupBy("largest", "blocks")
        .applyInArrow(
            lambda block_pair: _merge_connected_groups(block_pair, threshold_pct),
            "node bigint, other bigint",
        )
    )


def _merge_connected_groups(members: pa.Table, threshold_pct: int) -> pa.Table:
    """Compare two blocks by exact Jaccard similarity and link each group to the lowest group id it is connected to."""
    shingle_sets = members["shingles"].combine_chunks()
    groups = members["group"].to_numpy()
    sizes = shingle_sets.value_lengths().to_numpy().astype(np.int64)
    _, shingle_ids, doc_freqs = np.unique(
        shingle_sets.flatten().to_numpy(), return_inverse=True, return_counts=True
    )
    is_shared = doc_freqs[shingle_ids] > 1
    rows = np.repeat(np.arange(len(sizes)), sizes)[is_shared]
    columns = np.cumsum(doc_freqs > 1)[shingle_ids[is_shared]] - 1

    n_columns = np.count_nonzero(doc_freqs > 1)
    overlap_matrix = np.zeros((len(sizes), len(sizes)), np.int32)
    for start in range(0, n_columns, _COLUMN_BATCH_SIZE):
        incidence = np.zeros(
            (len(sizes), min(_COLUMN_BATCH_SIZE, n_columns - start)), np.float32
        )
        in_batch = (columns >= start) & (columns < start + _COLUMN_BATCH_SIZE)
        incidence[rows[in_batch], columns[in_batch] - start] = 1
        overlap_matrix += (incidence @ incidence.T).astype(np.int32)
    np.fill_diagonal(overlap_matrix, sizes)

    roots = groups.copy()
    for size, overlaps in zip(sizes, overlap_matrix):
        matched_roots = roots[
            np.int64(100 + threshold_pct) * overlaps >= threshold_pct * (size + sizes)
        ]
        if matched_roots.min() < matched_roots.max():
            roots[np.isin(roots, matched_roots)] = matched_roots.min()
    edges = np.unique(np.column_stack([groups, roots])[groups != roots], axis=0)
    return pa.table({"node": edges[:, 0], "other": edges[:, 1]})


def _passes_size_filter(left: Column, right: Column) -> Column:
    return (left.size <= right.reach) & (right.size <= left.reach)
