"""Near-duplicate document detection using MinHash LSH with tensored banding.

Standard banding computes new hashes for every hash table. Here each document gets a few half keys,
and each pair of them forms a bucket key: 16 half keys of 3 hashes give 120 tables from 48 hashes
instead of 720. Documents that share a bucket are candidates, and are verified on their full shingle sets.

1. Collapse documents with identical shingle sets into one node, so exact duplicates add no further cost.
2. Drop half keys that occur in only one node before pairing. This eliminates most nodes.
3. Compare each candidate with one or two pivots, which resolves a group of near-duplicates at a cost
   linear in its size.
4. Compare the candidates that are not yet known to be connected. Large buckets use the exact
   algorithm in ``crowds``, which never enumerates all pairs. No bucket is skipped.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from doorstep.llm import crowds, minhash
from doorstep.llm.components import connected_components
from doorstep.operators.joins import join_dimension
from doorstep.workspace import materialize

MISS_RATE = 1e-5
MAX_SMALL_BUCKET_SIZE = 8


def near_duplicate_groups(
    docs: DataFrame,
    percent: int = 80,
    shingle_size: int = 5,
    miss_rate: float = MISS_RATE,
    max_small_bucket_size: int = MAX_SMALL_BUCKET_SIZE,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each row of ``docs`` (``doc_id``, ``text``).

    Two documents are linked if the Jaccard similarity of their ``shingle_size``-word shingle sets is at
    least ``percent`` / 100. ``component_id`` is the smallest ``doc_id`` in the connected component, and
    that document is the one ``kept``. A pair exactly at the threshold is missed with probability at most
    ``miss_rate``, and a more similar pair far less often. ``max_small_bucket_size`` only selects which
    algorithm verifies a bucket.

    A text that is null or has no words is never linked. Neither is a row with a null ``doc_id``, which is
    kept and has a null ``component_id``. Rows with a duplicate ``doc_id`` each get their own result row.
    Texts are not truncated, other columns are ignored, and empty input gives an empty result.
    """
    return _compute_duplicate_groups(
        docs, percent, shingle_size, miss_rate, max_small_bucket_size
    ).drop("text_hash")


def drop_near_duplicates(
    docs: DataFrame, percent: int = 80, shingle_size: int = 5
) -> DataFrame:
    """Return the rows of ``docs`` that ``near_duplicate_groups`` keeps, with all their columns.

    Rows with the same id and text are deduplicated, with a map-side combine before the shuffle.
    """
    key_cols = ["doc_id", "text_hash"]
    duplicates = _compute_duplicate_groups(
        docs, percent, shingle_size, MISS_RATE, MAX_SMALL_BUCKET_SIZE
    ).filter(~F.col("kept"))
    keyed_docs = docs.select(
        "doc_id", F.xxhash64("text").alias("text_hash"), F.struct("*").alias("row")
    )
    return (
        keyed_docs.dropDuplicates(key_cols)
        .join(duplicates.select(key_cols).distinct(), key_cols, "left_anti")
        .select("row.*")
    )


def _compute_duplicate_groups(
    docs: DataFrame,
    percent: int,
    shingle_size: int,
    miss_rate: float,
    max_small_bucket_size: int,
) -> DataFrame:
    if not 0 < percent <= 100 or not 0 < miss_rate < 1:
        raise ValueError("percent must be from 1 to 100, and miss_rate between 0 and 1")
    texts = docs.select("doc_id", "text")
    sketch = minhash.sketch(
        "text", shingle_size, minhash.min_half_keys(percent / 100, miss_rate)
    )
    sketched = texts.select(
        "doc_id", F.xxhash64("text").alias("text_hash"), sketch.alias("sketch")
    )
    is_linkable = F.col("doc_id").isNotNull() & (F.col("n_shingles") > 0)
    sketches = materialize(
        sketched.select("doc_id", "text_hash", "sketch.*").withColumn(
            "digest", F.when(is_linkable, F.col("digest"))
        )
    )
    nodes = materialize(
        sketches.filter(F.col("digest").isNotNull())
        .groupBy("digest", "n_shingles", "halves")
        .agg(
            F.min("doc_id").alias("doc_id"),
            F.min_by("text_hash", "doc_id").alias("text_hash"),
        )
        .withColumn("node", F.monotonically_increasing_id())
    )

    buckets = materialize(_shared_buckets(nodes))
    candidates = (
        buckets.groupBy("node")
        .agg((F.max("size") > max_small_bucket_size).alias("crowded"))
        .join(nodes, "node")
    )
    shingle_sets = materialize(_shingle_sets(candidates, texts, shingle_size))
    components = connected_components(
        _find_duplicate_links(buckets, shingle_sets, percent, max_small_bucket_size)
    )

    linked_nodes = materialize(
        nodes.join(components, "node").select("digest", "doc_id", "component")
    )
    min_doc_ids = linked_nodes.groupBy("component").agg(
        F.min("doc_id").alias("smallest")
    )
    linked_ids = join_dimension(linked_nodes, min_doc_ids, "component").select(
        "digest", "smallest"
    )
    component_ids = nodes.join(linked_ids, "digest", "left").select(
        "digest", F.coalesce("smallest", "doc_id").alias("name")
    )
    grouped = join_dimension(sketches, component_ids, "digest").withColumn(
        "component_id", F.coalesce("name", "doc_id")
    )
    is_kept = F.equal_null("doc_id", "component_id").alias("kept")
    return grouped.select("doc_id", "n_shingles", "component_id", is_kept, "text_hash")


def _shared_buckets(nodes: DataFrame) -> DataFrame:
    """Return one row per node and bucket, with the bucket ``size``, for buckets with more than one node."""
    half_keys = nodes.select("node", "n_shingles", F.explode("halves").alias("half"))
    shared_half_keys = half_keys.groupBy("half").count().filter(F.col("count") > 1)
    half_keys_by_node = materialize(
        join_dimension(half_keys, shared_half_keys, "half", "inner")
        .groupBy("node", "n_shingles")
        .agg(F.sort_array(F.collect_list("half")).alias("halves"))
    )
    bucket_keys = (
        half_keys_by_node.select("*", F.posexplode("halves").alias("place", "first"))
        .withColumn(
            "second", F.explode(F.slice("halves", F.col("place") + 2, F.size("halves")))
        )
        .select("node", "n_shingles", F.xxhash64("first", "second").alias("bucket"))
    )
    bucket_sizes = (
        bucket_keys.groupBy("bucket")
        .agg(F.count("*").alias("size"))
        .filter(F.col("size") > 1)
    )
    return join_dimension(bucket_keys, bucket_sizes, "bucket", "inner")


def _shingle_sets(
    candidates: DataFrame, texts: DataFrame, shingle_size: int
) -> DataFrame:
    """Recompute the candidates' shingle sets. This is cheaper than storing all sets, which are larger than the texts."""
    return (
        join_dimension(
            texts,
            candidates.select("doc_id", "text_hash", "node", "crowded"),
            "doc_id",
            "inner",
        )
        .filter(F.xxhash64("text") == F.col("text_hash"))
        .select("node", "crowded", "text")
        .distinct()
        .select(
            "node", "crowded", minhash.shingles("text", shingle_size).alias("shingles")
        )
    )


def _find_duplicate_links(
    buckets: DataFrame, candidates: DataFrame, percent: int, max_small_bucket_size: int
) -> DataFrame:
    """Return edges that give the same connected components as comparing all candidate pairs."""
    shingle_sets = candidates.select("node", "shingles")
    bucket_pairs = materialize(
        _small_bucket_pairs(
            buckets.filter(F.col("size") <= max_small_bucket_size), percent
        )
    )
    prefix_index = materialize(
        crowds.build_prefix_index(candidates.filter("crowded"), percent)
    )

    pivot_pairs = (
        bucket_pairs.groupBy("node")
        .agg(F.min("other").alias("other"))
        .union(crowds.pivot_pairs(prefix_index))
    )
    checked_pivots = materialize(
        _verify_pairs(
            _canonicalise_pairs(pivot_pairs).distinct(), shingle_sets, percent
        )
    )
    groups = connected_components(checked_pivots.filter("linked"))

    def with_group(df: DataFrame, node_col: str, group_col: str) -> DataFrame:
        return join_dimension(
            df, groups.toDF(node_col, group_col), node_col
        ).withColumn(group_col, F.coalesce(group_col, node_col))

    cross_group_pairs = with_group(
        with_group(bucket_pairs, "node", "group"), "other", "its_group"
    ).filter("group != its_group")
    cross_group_prefixes = materialize(
        crowds.find_cross_group_prefixes(with_group(prefix_index, "node", "group"))
    )
    use_pairwise = F.col("n_outside") <= max_small_bucket_size
    remaining = cross_group_pairs.select("node", "other").union(
        crowds.generate_cross_group_pairs(cross_group_prefixes.filter(use_pairwise))
    )
    checked_remaining = _verify_pairs(
        _canonicalise_pairs(remaining)
        .distinct()
        .join(checked_pivots, ["node", "other"], "left_anti"),
        shingle_sets,
        percent,
    )
    block_links = crowds.find_links_by_block(
        cross_group_prefixes.filter(~use_pairwise), shingle_sets, percent
    )
    return (
        checked_remaining.filter("linked")
        .drop("linked")
        .union(block_links)
        .union(groups)
    )


def _small_bucket_pairs(members: DataFrame, percent: int) -> DataFrame:
    """Return pairs of nodes that share a small bucket and pass the set size filter, higher node id first."""
    a, b = F.col("a"), F.col("b")
    return (
        members.groupBy("bucket")
        .agg(F.collect_list(F.struct("node", "n_shingles")).alias("members"))
        .select("members", F.explode("members").alias("a"))
        .select("a", F.explode("members").alias("b"))
        .filter(a.node > b.node)
        .filter(
            100 * F.least(a.n_shingles, b.n_shingles)
            >= percent * F.greatest(a.n_shingles, b.n_shingles)
        )
        .select(a.node.alias("node"), b.node.alias("other"))
        .distinct()
    )


def _canonicalise_pairs(pairs: DataFrame) -> DataFrame:
    return pairs.select(
        F.greatest("node", "other").alias("node"),
        F.least("node", "other").alias("other"),
    )


def _verify_pairs(pairs: DataFrame, shingle_sets: DataFrame, percent: int) -> DataFrame:
    """Flag each pair as ``linked`` if its exact Jaccard similarity meets the threshold, using integer arithmetic."""
    # Rename the sets the same way on both sides so the two joins reuse one shuffle.
    for side in ("node", "other"):
        pairs = join_dimension(
            pairs, shingle_sets.toDF(side, f"{side}_set"), side, "inner"
        )
    intersection_size = F.size(F.array_intersect("node_set", "other_set")).cast(
        "bigint"
    )
    total_size = F.size("node_set").cast("bigint") + F.size("other_set")
    return pairs.select(
        "node",
        "other",
        ((100 + percent) * intersection_size >= percent * total_size).alias("linked"),
    )
