"""Shingle sets and MinHash half keys, which tensored LSH banding pairs into bucket keys."""

import hashlib
from itertools import count, pairwise

import numpy as np
from pyspark.sql import Column

from doorstep.llm.buffers import (
    GOLDEN,
    offsets,
    make_text_udf,
    find_true_runs,
    mix64,
    span_hashes,
)

HASHES_PER_HALF = 3


def min_half_keys(similarity: float, miss_rate: float) -> int:
    """Return the fewest half keys for which sets with this ``similarity`` share two with probability >= 1 - ``miss_rate``."""
    p_match = similarity**HASHES_PER_HALF
    return next(
        n
        for n in count(2)
        if (1 - p_match) ** n + n * p_match * (1 - p_match) ** (n - 1) <= miss_rate
    )


def shingles(text: Column | str, shingle_size: int) -> Column:
    """Return the 64-bit hashes of a text's distinct ``shingle_size``-word shingles, after ASCII lowercasing.

    A shorter text becomes a single shingle. A text that is null or has no words gives no shingles.
    """
    return make_text_udf(
        lambda texts: [
            hashes.view(np.int64) for hashes in _shingle_sets(texts, shingle_size)
        ],
        "array<bigint>",
    )(text)


def sketch(text: Column | str, shingle_size: int, n_half_keys: int) -> Column:
    """Return the size of a text's shingle set, a 128-bit ``digest`` of the set, and its half keys."""
    schema = "struct<n_shingles: bigint, digest: binary, halves: array<bigint>>"
    return make_text_udf(
        lambda texts: _compute_sketches(
            _shingle_sets(texts, shingle_size), n_half_keys
        ),
        schema,
    )(text)


def _shingle_sets(texts: list[bytes], shingle_size: int) -> list[np.ndarray]:
    data = np.frombuffer(b" ".join(texts).lower(), np.uint8)
    starts, ends = find_true_runs((data != 0x20) & ((data < 0x09) | (data > 0x0D)))
    word_hashes = span_hashes(data, starts, ends)
    shingle_hashes = _hash_shingles(word_hashes, shingle_size)
    shingle_sets = []
    for start, stop in pairwise(np.searchsorted(starts, offsets(texts))):
        if stop - start < shingle_size:
            shingle_sets.append(
                _hash_shingles(word_hashes[start:stop], max(stop - start, 1))
            )
        else:
            sorted_hashes = np.sort(shingle_hashes[start : stop - shingle_size + 1])
            shingle_sets.append(
                sorted_hashes[np.append(True, sorted_hashes[1:] != sorted_hashes[:-1])]
            )
    return shingle_sets


def _hash_shingles(word_hashes: np.ndarray, shingle_size: int) -> np.ndarray:
    hashes = np.zeros(max(len(word_hashes) - shingle_size + 1, 0), np.uint64)
    for offset in range(shingle_size):
        hashes = hashes * GOLDEN + word_hashes[offset : offset + len(hashes)]
    return mix64(hashes)


def _compute_sketches(shingle_sets: list[np.ndarray], n_half_keys: int) -> list[tuple]:
    sizes = np.array([len(hashes) for hashes in shingle_sets])
    values = np.concatenate(shingle_sets).astype(np.uint32)
    starts = (np.cumsum(sizes) - sizes)[sizes > 0]
    # The values are already hashes, so an odd multiplier is enough to permute them.
    multipliers = (
        mix64(
            GOLDEN * np.arange(1, 1 + n_half_keys * HASHES_PER_HALF, dtype=np.uint64)
        ).astype(np.uint32)
        | 1
    )
    half_keys = np.zeros((len(shingle_sets), n_half_keys), np.uint64)
    for key_index, key_multipliers in enumerate(
        multipliers.reshape(n_half_keys, HASHES_PER_HALF)
    ):
        key = np.full(len(starts), key_index, np.uint64)
        for multiplier in key_multipliers:
            key = mix64(key * GOLDEN + np.minimum.reduceat(values * multiplier, starts))
        half_keys[sizes > 0, key_index] = key
    digests = [
        hashlib.blake2b(hashes, digest_size=16).digest() for hashes in shingle_sets
    ]
    return list(zip(sizes, digests, half_keys.view(np.int64)))
