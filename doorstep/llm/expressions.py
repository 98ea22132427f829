"""Column expressions for processing full texts, using only built-in Spark functions."""

import json
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

_WORD_CHARACTER = r"[^\x20\x09-\x0D]"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once.

    A named column is not enough: the optimiser may inline its definition into a higher-order function,
    which would, for example, tokenise a text again for every word.
    """
    return F.transform(F.array(value), lambda x: body(x))[0]


def fields(struct_col: Column) -> Column:
    """Expand a struct into columns, evaluating it once regardless of downstream projections and filters."""
    return F.inline(F.array(struct_col))


def constant(value: list, schema: str) -> Column:
    """Embed a model's fixed-size lookup table as a single literal, which Spark parses during query planning."""
    return F.from_json(F.lit(json.dumps(value, separators=(",", ":"))), schema)


def null_to_empty(text: Column | str) -> Column:
    """Replace null with an empty string."""
    return F.coalesce(text, F.lit(""))


def extract_matches(text: Column | str, pattern: str) -> Column:
    """Return all matches of ``pattern`` in order, or an empty array for null text."""
    return F.regexp_extract_all(null_to_empty(text), F.lit(pattern), 0)


def split_words(text: Column | str) -> Column:
    """Split text into words on ASCII whitespace. Splitting on one character is twice as fast as regex extraction."""
    return F.array_remove(
        F.split(F.regexp_replace(null_to_empty(text), r"[\x09-\x0D]", " "), " "), ""
    )


def map_adjacent_pairs(
    items: Column, func: Callable[[Column, Column], Column]
) -> Column:
    """Apply ``func`` to each pair of adjacent array elements."""
    return F.transform(
        F.slice(items, 2, F.size(items)),
        lambda item, prev_idx: func(items[prev_idx], item),
    )


def ngram_hashes(tokens: Column) -> Column:
    """Return a 32-bit hash of each unigram and bigram."""
    return let(
        F.transform(tokens, lambda token: F.hash(token)),
        lambda hashes: F.concat(hashes, map_adjacent_pairs(hashes, F.hash)),
    )


def count_duplicate_lines(text: Column | str) -> Column:
    """Count the non-blank lines that duplicate an earlier line."""
    non_blank_lines = F.filter(
        F.split(null_to_empty(text), "\n"), lambda line: line.rlike(_WORD_CHARACTER)
    )
    return let(
        non_blank_lines, lambda lines: F.size(lines) - F.size(F.array_distinct(lines))
    )


def share(part: Column, total: Column) -> Column:
    """Return ``part`` as a fraction of the count ``total``, treating 0 / 0 as 0."""
    return part / F.greatest(total, F.lit(1))


def sigmoid(log_odds: Column) -> Column:
    """Convert log odds to a probability."""
    return 1 / (1 + F.exp(-log_odds))


def uniform(*keys: Column | str) -> Column:
    """Hash the keys to a deterministic pseudorandom number in [0, 1), so task retries produce the same value."""
    return F.shiftrightunsigned(F.xxhash64(*keys), 11) / float(2**53)
