"""Quality rules: count-based heuristics and a hashed n-gram likelihood ratio between trusted text and the raw corpus.

Uses only built-in Spark functions, and only the n-gram counts are shuffled.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from doorstep.llm.expressions import (
    constant,
    fields,
    let,
    ngram_hashes,
    null_to_empty,
    extract_matches,
    count_duplicate_lines,
    share,
    split_words,
)

# A token is a run of alphanumerics or a run of other non-space characters, so punctuation is split from adjacent words.
_TOKEN = r"[\p{L}\p{M}\p{N}]+|[^\s\p{L}\p{M}\p{N}]+"
_SYMBOL = "[#*$%&|<>]"
_UNITS_PER_NAT = 10_000


@dataclass(frozen=True)
class QualityThresholds:
    """Thresholds a document must meet to pass the quality filter.

    ``min_log_ratio`` is in nats per n-gram. Text resembling the trusted text scores slightly above 0; the
    default rejects text whose n-grams are on average 20% less likely in the trusted text than in the corpus.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    min_log_ratio: float = math.log(0.8)


def fit_log_ratios(
    raw_df: DataFrame, trusted_df: DataFrame, n_buckets: int = 2**13, prior: float = 2.0
) -> list[int]:
    """Compute the log ratio of trusted to raw relative frequency for each bucket of hashed unigrams and bigrams.

    Both inputs need a ``text`` column and are counted in full. The trusted frequencies are smoothed towards the
    raw ones with ``prior`` pseudo-counts per bucket, so every ratio is 0 when there is no trusted text. Ratios
    are fixed-point integers in units of 1/10,000 nat, so their sum does not depend on summation order.
    """
    texts_df = raw_df.select("text", F.lit(False).alias("trusted")).union(
        trusted_df.select("text", F.lit(True))
    )
    counts_df = (
        texts_df.select("trusted", F.explode(_ngrams("text")).alias("ngram"))
        .groupBy(F.pmod("ngram", F.lit(n_buckets)))
        .agg(F.count_if(~F.col("trusted")), F.count_if("trusted"))
    )
    raw_counts = [1] * n_buckets
    trusted_counts = [0] * n_buckets
    for bucket, n_raw, n_trusted in counts_df.collect():
        raw_counts[bucket] += n_raw
        trusted_counts[bucket] += n_trusted
    raw_total = sum(raw_counts)
    trusted_total = sum(trusted_counts)
    pseudo_count = prior * n_buckets
    return [
        round(
            _UNITS_PER_NAT
            * math.log(
                (n_trusted * raw_total / n_raw + pseudo_count)
                / (trusted_total + pseudo_count)
            )
        )
        for n_raw, n_trusted in zip(raw_counts, trusted_counts)
    ]


def evaluate_quality_rules(
    docs: DataFrame,
    log_ratios: list[int],
    thresholds: QualityThresholds = QualityThresholds(),
) -> DataFrame:
    """Return quality metrics and pass/fail flags for each row of ``docs`` (``doc_id``, ``text``).

    ``word_chars`` counts the code points in words and ``n_symbols`` counts occurrences of ``#*$%&|<>``.
    ``n_dup_lines`` counts lines that contain a word and duplicate an earlier line, and ``n_repeat_words`` counts
    words covered by a repeated trigram. ``base_failed`` flags documents that are too short or too repetitive.
    ``log_ratio`` is the mean over the text's n-grams, and ``kept`` also requires it to meet its threshold.
    Thresholds are inclusive.

    Texts are not truncated. A null or empty text gets 0 for every metric and fails. Rows are evaluated
    independently, so ids may be duplicated or null, other columns are ignored, and empty input gives empty output.
    """
    return docs.select(
        "doc_id", fields(_assess_text(F.col("text"), log_ratios, thresholds))
    )


def drop_low_quality(
    docs: DataFrame,
    log_ratios: list[int],
    thresholds: QualityThresholds = QualityThresholds(),
) -> DataFrame:
    """Filter ``docs`` to the rows that pass ``evaluate_quality_rules``, preserving all columns."""
    return docs.filter(_assess_text(F.col("text"), log_ratios, thresholds)["kept"])


def _assess_text(
    text: Column, log_ratios: list[int], thresholds: QualityThresholds
) -> Column:
    def compute_metrics(words: Column) -> Column:
        counts = {
            "n_words": F.size(words),
            "word_chars": F.length(F.concat_ws("", words)),
            "n_symbols": F.regexp_count(null_to_empty(text), F.lit(_SYMBOL)),
            "n_dup_lines": count_duplicate_lines(text),
            "n_repeat_words": _count_repeated_words(words),
        }
        log_ratio = _mean_log_ratio(text, log_ratios).alias("log_ratio")
        return F.struct(
            *(value.cast("bigint").alias(name) for name, value in counts.items()),
            log_ratio,
        )

    def add_quality_flags(metrics: Column) -> Column:
        is_repetitive = (
            100 * metrics.n_repeat_words
            > thresholds.max_repeat_percent * metrics.n_words
        )
        base_failed = (metrics.n_words < thresholds.min_words) | is_repetitive
        passed = ~base_failed & (metrics.log_ratio >= thresholds.min_log_ratio)
        return metrics.withField("base_failed", base_failed).withField("kept", passed)

    return let(let(split_words(text), compute_metrics), add_quality_flags)


def _ngrams(text: Column | str) -> Column:
    return ngram_hashes(extract_matches(text, _TOKEN))


def _mean_log_ratio(text: Column, log_ratios: list[int]) -> Column:
    lookup = constant(log_ratios, "array<bigint>")
    n_buckets = F.lit(len(log_ratios))

    def compute_mean(ngrams: Column) -> Column:
        total = F.aggregate(
            ngrams,
            F.lit(0).cast("bigint"),
            lambda acc, ngram: acc + lookup[F.pmod(ngram, n_buckets)],
        )
        return share(total, F.size(ngrams)) / _UNITS_PER_NAT

    return let(_ngrams(text), compute_mean)


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by a repeated trigram, sorting to find duplicates in O(n log n) rather than O(n^2).

    Integers sort much faster than structs, so each trigram is first sorted as a 32-bit hash packed with its
    start index. Only the few candidates with a duplicate hash are then compared exactly.
    """

    def pack_trigram(last_word: Column, start: Column) -> Column:
        return F.shiftleft(
            F.hash(words[start], words[start + 1], last_word).cast("bigint"), 32
        ).bitwiseOR(start)

    def unpack_trigram(packed: Column) -> Column:
        start = packed.bitwiseAND(2**32 - 1).cast("int")
        return F.struct(
            F.array_join(F.slice(words, start + 1, 3), " ").alias("run"),
            start.alias("start"),
        )

    candidates = _filter_duplicates_by_key(
        F.transform(F.slice(words, 3, F.size(words)), pack_trigram),
        lambda packed: F.shiftright(packed, 32),
    )
    duplicates = _filter_duplicates_by_key(
        F.transform(candidates, unpack_trigram), lambda trigram: trigram.run
    )
    positions = F.transform(
        duplicates, lambda trigram: F.sequence(trigram.start, trigram.start + 2)
    )
    return F.size(F.array_distinct(F.flatten(positions)))


def _filter_duplicates_by_key(items: Column, key: Callable[[Column], Column]) -> Column:
    """Return the ``items`` whose ``key`` occurs more than once. ``key`` must be the items' leading sort key."""

    def filter_sorted(sorted_items: Column) -> Column:
        def has_duplicate(item: Column, index: Column) -> Column:
            return key(item).isin(
                key(F.get(sorted_items, index - 1)), key(F.get(sorted_items, index + 1))
            )

        return F.filter(sorted_items, has_duplicate)

    return let(F.sort_array(items), filter_sorted)
