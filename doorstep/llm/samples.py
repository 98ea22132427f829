"""Deterministic, size-limited sampling of labelled rows for classifier training."""

import math
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from doorstep.llm.expressions import uniform
from doorstep.workspace import materialize


def sample_by_hash(df: DataFrame, max_rows: int, key: str = "doc_id") -> DataFrame:
    """Return up to ``max_rows`` distinct rows with the lowest ``key`` hashes, in hash order, regardless of partitioning."""
    rank = uniform(key)
    return (
        _prefilter_by_rank(df, rank, max_rows)
        .distinct()
        .orderBy(rank, *df.columns)
        .limit(max_rows)
    )


def join_texts(sampled_labels: DataFrame, docs: DataFrame) -> DataFrame:
    """Join document text to a bounded sample of labels, broadcasting the labels to avoid shuffling the corpus."""
    return docs.select("doc_id", "text").join(F.broadcast(sampled_labels), "doc_id")


def sample_within_budget(df: DataFrame, max_rows: int, max_bytes: int) -> DataFrame:
    """Take rows in hash order, up to ``max_rows`` rows and ``max_bytes`` bytes of ``text``.

    Rows are deduplicated and texts larger than a tenth of ``max_bytes`` are skipped, so that neither duplicates
    nor outliers exhaust the budget early. The sample is materialized, so using it does not rescan ``df``.
    """
    text_bytes = F.coalesce(F.octet_length("text"), F.lit(0))
    rank = uniform(*df.columns)
    df = materialize(
        _prefilter_by_rank(df, rank, max_rows)
        .filter(text_bytes <= max_bytes // 10)
        .distinct()
    )
    top_rows = (
        df.select(rank.alias("rank"), text_bytes.alias("size"))
        .orderBy("rank")
        .limit(max_rows + 1)
        .collect()
    )
    for index, total_bytes in enumerate(accumulate(row.size for row in top_rows)):
        if index == max_rows or total_bytes > max_bytes:
            return df.filter(rank < top_rows[index].rank)
    return df


def _prefilter_by_rank(df: DataFrame, rank: Column, max_rows: int) -> DataFrame:
    """Keep the ``max_rows`` lowest-ranked rows plus a margin. A plain limit would fetch that many per partition."""
    return df.filter(
        rank < (max_rows + 6 * math.sqrt(max_rows) + 20) / max(df.count(), 1)
    )
