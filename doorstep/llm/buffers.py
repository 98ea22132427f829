"""Helpers for processing texts as NumPy arrays, in small chunks, inside a Spark task."""

from collections.abc import Callable, Iterator, Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

CHUNK_BYTES = 2**18
_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN, _FIRST, _SECOND = map(
    np.uint64, (0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB)
)


def set_default_arrow_batch_size() -> None:
    """Limit Arrow batches to 8 MB, unless the session already configures a size.

    The JVM and Python both buffer several batches, so Spark's 64 MB default causes memory pressure on small executors.
    """
    conf = SparkSession.active().conf
    if conf.get(_BATCH_SETTING, None) is None:
        conf.set(_BATCH_SETTING, 8 * 2**20)


def iter_text_chunks(texts: pa.Array) -> Iterator[list[bytes]]:
    """Yield UTF-8 texts in chunks of about ``CHUNK_BYTES``, never splitting a text. Nulls become empty bytes."""
    ends = np.cumsum(pc.binary_length(texts).fill_null(0).to_numpy() + 1)
    split_indices = np.flatnonzero(np.diff(ends // CHUNK_BYTES)) + 1
    for start, stop in pairwise([0, *split_indices, len(texts)] if len(texts) else []):
        yield texts[start:stop].cast(pa.large_binary()).fill_null(b"").to_pylist()


def make_text_udf(
    kernel: Callable[[list[bytes]], Sequence], schema: str
) -> Callable[[Column | str], Column]:
    """Build an Arrow UDF from a ``kernel`` that returns one value of type ``schema`` for each text in a chunk."""
    set_default_arrow_batch_size()
    spark_type = DataType.fromDDL(schema)
    arrow_type = to_arrow_type(spark_type)

    def apply_kernel(texts: pa.Array) -> pa.Array:
        chunk_results = [
            pa.array(kernel(chunk), arrow_type) for chunk in iter_text_chunks(texts)
        ]
        return pa.chunked_array(chunk_results, arrow_type).combine_chunks()

    return F.arrow_udf(apply_kernel, spark_type)


def offsets(texts: Sequence[bytes | str]) -> np.ndarray:
    """Return each text's start offset plus the final end offset, assuming one separator after each text."""
    return np.cumsum([0, *(len(text) + 1 for text in texts)])


def find_true_runs(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and exclusive end indices of each run of true values."""
    boundaries = np.flatnonzero(np.diff(mask, prepend=False, append=False))
    return boundaries[::2], boundaries[1::2]


def concat_ranges(lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(n)`` for each ``n`` in ``lengths``."""
    return np.arange(lengths.sum()) - np.repeat(np.cumsum(lengths) - lengths, lengths)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijective mixing function on 64-bit values."""
    values = (values ^ (values >> np.uint64(30))) * _FIRST
    values = (values ^ (values >> np.uint64(27))) * _SECOND
    return values ^ (values >> np.uint64(31))


def uint64_windows(data: np.ndarray) -> np.ndarray:
    """Return the eight-byte window at each byte offset of ``data`` as a little-endian uint64."""
    return np.ndarray(data.nbytes, "<u8", data.tobytes() + bytes(8), strides=(1,))


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash of each span of ``data``. Spans must be non-empty."""
    byte_lengths = (ends - starts) * data.itemsize
    n_blocks = (byte_lengths + 7) >> 3
    block_indices = concat_ranges(n_blocks)
    blocks = uint64_windows(data)[
        np.repeat(starts * data.itemsize, n_blocks) + 8 * block_indices
    ]
    block_ends = np.cumsum(n_blocks)
    blocks[block_ends - 1] <<= (8 * (-byte_lengths & 7)).astype(np.uint64)
    block_hashes = mix64(mix64(blocks) + GOLDEN * block_indices.astype(np.uint64))
    return np.add.reduceat(block_hashes, block_ends - n_blocks) + byte_lengths.astype(
        np.uint64
    )


class NormalisedTexts(NamedTuple):
    """Texts normalised to lowercase words. Each word is followed by one separator, code point 0."""

    letters: np.ndarray
    bounds: np.ndarray
    """The start offset of each text in ``letters``, plus the final end offset."""
    origins: np.ndarray
    """For each element of ``letters``, its index in ``points``."""
    points: np.ndarray
    """The code points of the original texts, each text followed by a newline."""
    offsets: np.ndarray
    """The start offset of each text in ``points``."""


def normalise_texts(
    texts: Sequence[bytes], is_word_char: Callable[[str], bool] = str.isalnum
) -> NormalisedTexts:
    """Lowercase UTF-8 texts and strip punctuation and spacing. Words are runs of characters that pass ``is_word_char``."""
    decoded = [text.decode(errors="replace") for text in texts]
    code_points = np.frombuffer(
        "\n".join([*decoded, ""]).encode("utf-32-le"), np.uint32
    )
    counts = np.bincount(code_points)
    distinct_points = np.flatnonzero(counts)
    lookup = np.zeros(len(counts), np.uint32)
    lookup[distinct_points] = [
        ord(char.lower()[0]) if is_word_char(char) else 0
        for char in map(chr, distinct_points)
    ]
    normalised = lookup[code_points]
    keep_mask = normalised != 0
    keep_mask[1:] |= normalised[:-1] != 0
    source_indices = np.flatnonzero(keep_mask)
    starts = offsets(decoded)
    return NormalisedTexts(
        normalised[source_indices],
        np.searchsorted(source_indices, starts),
        source_indices,
        code_points,
        starts,
    )
