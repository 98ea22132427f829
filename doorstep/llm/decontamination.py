"""Detect exact and fuzzy benchmark matches in documents using q-gram filtering and banded alignment.

Matching ignores case, punctuation and whitespace. If an m-character substring of an item occurs with k edits,
then m + 1 - q(k + 1) of its q-grams are preserved (the q-gram lemma), all on k + 1 adjacent diagonals. Shared
q-grams are therefore counted in a sliding window over the full item, in overlapping diagonal bands. Where the
count reaches this bound, the item is aligned from every possible start. The filter has no false negatives.

The benchmark index is distributed to the executors, so documents are scanned once and never shuffled.
"""

import math
import pickle
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from doorstep.llm.buffers import (
    GOLDEN,
    NormalisedTexts,
    iter_text_chunks,
    concat_ranges,
    uint64_windows,
    make_text_udf,
    set_default_arrow_batch_size,
    normalise_texts,
)
from doorstep.workspace import make_unique_path

_MATCHES = "array<struct<item_id: bigint, passage: int, edits: int, start: bigint, end: bigint>>"
_GRAM_LENGTHS = (8, 6, 4, 3, 2)
_MIN_SHARED_GRAMS = 4
# Shorter q-grams are too frequent for index lookups, but are better at rejecting false positives within a band.
_RECOUNT_LENGTH = 5
# A substring shorter than two passages overlaps at most three.
_WINDOW_PASSAGES = 3
# Batch sizes within a task, in q-gram hits and in band cells.
_HITS_AT_ONCE, _CELLS_AT_ONCE = 2**19, 2**20
_BLOCKS_PER_TASK = 8
_PADDING_CODE = 0xFFFFFFFF


@dataclass(frozen=True)
class MatchConfig:
    """Thresholds and indexing options for benchmark matching.

    An item matches if any substring of at least ``passage_chars`` characters, at any offset, occurs with up to
    ``edit_percent`` insertions, deletions and substitutions per hundred characters. A shorter item must match
    in full within that edit rate. Items under ``min_chars`` are ignored because they would match by chance.

    The benchmark is indexed in blocks of ``block_bytes``, which does not affect the result. An index uses about
    40 times the size of its text in every worker. A single block is broadcast. Multiple blocks are indexed by
    tasks and written to the shared directory, which must then be readable by PyArrow on the executors.
    """

    edit_percent: int = 10
    passage_chars: int = 80
    min_chars: int = 20
    block_bytes: int = 2 * 2**20

    def __post_init__(self) -> None:
        if (
            not 0 <= self.edit_percent < 50
            or not 0 < self.min_chars <= self.passage_chars
        ):
            raise ValueError(
                "edit_percent must be under 50, and min_chars from 1 to passage_chars"
            )


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Return ``doc_id``, ``contaminated`` and ``matches`` for each row of ``docs`` (``doc_id``, ``text``).

    Matching substrings of a ``benchmark`` item (``item_id``, ``text``) overlap, so one match is reported for each
    ``passage`` in which any start; passages are ``passage_chars`` long and numbered from 0. Matches are ranked by
    fewest ``edits``, then greatest length, then earliest position in the text. A match of two or more passages may
    be reported as its matching parts. Spans are zero-based code point offsets with an exclusive end.

    Texts are not truncated. Null or empty texts and items never match, and an empty benchmark flags no
    documents. Benchmark items are deduplicated. Documents are processed independently, so ids may be duplicated
    or null, other columns are ignored, and empty input gives an empty result.
    """
    matches_df = docs.select(
        "doc_id", _find_benchmark_matches(benchmark, config).alias("matches")
    )
    matches = F.sort_array(F.array_distinct("matches")).alias("matches")
    return matches_df.select(
        "doc_id", (F.size("matches") > 0).alias("contaminated"), matches
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Drop the rows of ``docs`` that ``find_contamination`` would flag, preserving all columns."""
    return docs.where(F.size(_find_benchmark_matches(benchmark, config)) == 0)


def _find_benchmark_matches(benchmark: DataFrame, config: MatchConfig) -> Column:
    """Build an expression that matches the ``text`` column against the entire benchmark."""
    items_df = benchmark.select("item_id", F.col("text").cast("binary")).where(
        F.length("text") >= config.min_chars
    )
    n_blocks = (
        items_df.agg(F.sum(F.length("text"))).first()[0] or 0
    ) / config.block_bytes
    if n_blocks > 1:
        partitioned_df = items_df.distinct().repartition(
            math.ceil(n_blocks / _BLOCKS_PER_TASK), "item_id", "text"
        )
        return _search_stored_indexes(_write_indexes(partitioned_df, config))
    indexes = _build_indexes(
        {(item_id, bytes(text)) for item_id, text in items_df.collect()}, config
    )
    broadcast_indexes = benchmark.sparkSession.sparkContext.broadcast(indexes)
    return make_text_udf(
        lambda texts: _matches(texts, broadcast_indexes.value), _MATCHES
    )("text")


def _write_indexes(items_df: DataFrame, config: MatchConfig) -> list[str]:
    """Index each partition in blocks, write one Parquet file per block, and return the file paths."""

    def build_index_batch(block: set[tuple[int, bytes]]) -> pa.RecordBatch:
        return pa.record_batch(
            {"indexes": [pickle.dumps(_build_indexes(block, config))]}
        )

    def index_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, size = set(), 0
        for item in (item for batch in batches for item in batch.to_pylist()):
            if block and size + len(item["text"]) > config.block_bytes:
                yield build_index_batch(block)
                block, size = set(), 0
            block.add((item["item_id"], item["text"]))
            size += len(item["text"])
        if block:
            yield build_index_batch(block)

    set_default_arrow_batch_size()
    path = make_unique_path(items_df.sparkSession, "indexes")
    blocks_df = items_df.mapInArrow(index_partition, "indexes binary")
    blocks_df.write.option("maxRecordsPerFile", 1).parquet(path)
    return (
        items_df.sparkSession.read.schema(blocks_df.schema).parquet(path).inputFiles()
    )


def _search_stored_indexes(paths: list[str]) -> Column:
    """Match each batch of texts against one stored block at a time, so no worker holds all blocks in memory."""
    arrow_type = to_arrow_type(DataType.fromDDL(_MATCHES))

    def search_file(texts: pa.Array, path: str) -> Iterator[tuple[int, list[tuple]]]:
        for indexes in [
            pickle.loads(block.as_buffer()) for block in pq.read_table(path)["indexes"]
        ]:
            yield from enumerate(
                matches
                for chunk in iter_text_chunks(texts)
                for matches in _matches(chunk, indexes)
            )

    def search_all_files(texts: pa.Array) -> pa.Array:
        results = [[] for _ in range(len(texts))]
        for path in paths:
            for text_idx, matches in search_file(texts, path):
                results[text_idx] += matches
        return pa.array(results, arrow_type)

    return F.arrow_udf(search_all_files, _MATCHES)("text")


def _matches(texts: list[bytes], indexes: list[dict]) -> list[list[tuple]]:
    normalised = normalise_texts(texts)
    results = [[] for _ in texts]
    for index_fields in indexes:
        for text_idx, *match in _QGramIndex(**index_fields).search(normalised):
            results[text_idx].append(tuple(match))
    return results


class _BenchmarkItem(NamedTuple):
    item_id: int | None
    letters: np.ndarray
    shortest: int
    budget: int
    needed: tuple[int, int]


def _build_indexes(items: set[tuple[int, bytes]], config: MatchConfig) -> list[dict]:
    """Build one index per q-gram length."""
    normalised = normalise_texts([text for _, text in items])
    cached_qgram_bound = cache(_qgram_bound)
    items_by_q: dict[int, list[_BenchmarkItem]] = {}
    for (item_id, _), (start, stop) in zip(items, pairwise(normalised.bounds)):
        letters = normalised.letters[start:stop][:-1]
        if len(letters) < config.min_chars:
            continue
        # Any longer substring within the edit rate is detected through a half that is also within the rate.
        shortest = min(len(letters), config.passage_chars)
        longest = min(len(letters), 2 * config.passage_chars - 1)
        q, min_shared = cached_qgram_bound(shortest, longest, config.edit_percent)
        max_edits = longest * config.edit_percent // 100
        items_by_q.setdefault(q, []).append(
            _BenchmarkItem(item_id, letters, shortest, max_edits, min_shared)
        )
    return [_build_index_arrays(group, q, config) for q, group in items_by_q.items()]


def _qgram_bound(
    shortest: int, longest: int, edit_percent: int
) -> tuple[int, tuple[int, int]]:
    """Return the largest q that guarantees enough shared q-grams, with the lookup and recount thresholds."""

    def min_shared(q: int) -> int:
        return min(
            length + 1 - q * (length * edit_percent // 100 + 1)
            for length in range(shortest, longest + 1)
        )

    q = next((q for q in _GRAM_LENGTHS if min_shared(q) >= _MIN_SHARED_GRAMS), 1)
    return q, (min_shared(q), min_shared(min(q, _RECOUNT_LENGTH)))


def _encode_qgrams(letters: np.ndarray, q: int) -> np.ndarray:
    """Pack each q-gram into an integer, one byte per letter. Collisions only add false positives to the filter."""
    letter_bytes = (letters + 37 * (letters >> 8)).astype(np.uint8)
    return uint64_windows(letter_bytes)[: max(len(letters) - q + 1, 0)] << np.uint64(
        64 - 8 * q
    )


def _build_index_arrays(
    items: list[_BenchmarkItem], q: int, config: MatchConfig
) -> dict:
    """Build the ``_QGramIndex`` fields as plain data, so workers can load the broadcast without this library."""
    letters = np.concatenate([item.letters for item in items])
    step = config.passage_chars
    lengths, shortest = np.array(
        [(len(item.letters), item.shortest) for item in items]
    ).T
    starts = np.cumsum(lengths) - lengths
    n_passages = (lengths - shortest) // step + 1
    passage_items = np.repeat(np.arange(len(items)), n_passages)
    passage_numbers = concat_ranges(n_passages)
    gram_items = np.repeat(np.arange(len(items)), lengths - q + 1)
    offsets = concat_ranges(lengths - q + 1)
    gram_passages = (np.cumsum(n_passages) - n_passages)[gram_items] + np.minimum(
        offsets // step, n_passages[gram_items] - 1
    )
    grams = _encode_qgrams(letters, q)[starts[gram_items] + offsets]
    bits = (4 * len(grams)).bit_length()
    slots = _hash_slots(grams, bits)
    order = np.argsort(slots)
    slot_sizes = np.bincount(slots, minlength=2**bits)
    return {
        "q": q,
        "passage_chars": step,
        "edit_percent": config.edit_percent,
        "item_ids": [items[item_idx].item_id for item_idx in passage_items],
        "numbers": passage_numbers,
        "letters": letters,
        "starts": starts[passage_items] + step * passage_numbers,
        "lengths": np.minimum(
            lengths[passage_items] - step * passage_numbers, _WINDOW_PASSAGES * step
        ),
        "shortest": shortest[passage_items],
        "budgets": np.array([item.budget for item in items])[passage_items],
        "needed": np.array([item.needed for item in items])[passage_items],
        "longest_item": int(lengths.max()),
        "stride": 1 + max(item.budget for item in items),
        "grams": grams[order],
        "owners": gram_passages[order].astype(np.int32),
        "places": offsets[order].astype(np.int32),
        "bits": bits,
        "slot_starts": np.append(0, np.cumsum(slot_sizes)).astype(np.int32),
        "occupied": slot_sizes > 0,
    }


def _hash_slots(grams: np.ndarray, bits: int) -> np.ndarray:
    return ((grams ^ (grams >> np.uint64(32))) * GOLDEN >> np.uint64(64 - bits)).view(
        np.int64
    )


def _banded_edit_distances(mismatches: np.ndarray) -> np.ndarray:
    """Return the minimum edit distance for each band and prefix length, starting from any diagonal."""
    n_bands, width, n_offsets = mismatches.shape
    gap_costs = np.arange(width, dtype=np.int32)
    costs = np.zeros((n_bands, width), np.int32)
    distances = np.zeros((n_bands, n_offsets + 1), np.int32)
    for offset in range(n_offsets):
        next_costs = costs + mismatches[:, :, offset]
        next_costs[:, :-1] = np.minimum(next_costs[:, :-1], costs[:, 1:] + 1)
        costs = np.minimum.accumulate(next_costs - gap_costs, axis=1) + gap_costs
        distances[:, offset + 1] = costs.min(axis=1)
    return distances


@dataclass(frozen=True)
class _QGramIndex:
    """Benchmark passages and a hash index that maps each q-gram to its passage and its offset in the item.

    ``starts`` and ``lengths`` describe each passage's window, which extends into the following passages.
    """

    q: int
    passage_chars: int
    edit_percent: int
    item_ids: list[int | None]
    numbers: np.ndarray
    letters: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    shortest: np.ndarray
    budgets: np.ndarray
    needed: np.ndarray
    longest_item: int
    stride: int
    grams: np.ndarray
    owners: np.ndarray
    places: np.ndarray
    bits: int
    slot_starts: np.ndarray
    occupied: np.ndarray

    def search(self, normalised: NormalisedTexts) -> Iterator[tuple]:
        """Yield the text index and best match for each text and each passage in which a match starts."""
        bands, best = self._bands(normalised), {}
        batch_size = max(
            1, _CELLS_AT_ONCE // (4 * self.stride * int(self.lengths.max()))
        )
        for first in range(0, bands.shape[1], batch_size):
            for text_idx, passage, *alignment in self._align(
                normalised, *bands[:, first : first + batch_size]
            ):
                best[text_idx, passage] = min(
                    alignment, best.get((text_idx, passage), alignment)
                )
        for (text_idx, passage), (edits, _, end, start) in best.items():
            span = np.clip(
                [start, end - 1],
                normalised.bounds[text_idx],
                normalised.bounds[text_idx + 1] - 2,
            )
            first, last = normalised.origins[span] - normalised.offsets[text_idx]
            yield text_idx, self.item_ids[passage], self.numbers[
                passage
            ], edits, first, last + 1

    def _hits(self, letters: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield bounded batches of positions in ``letters`` and the index entries with the same q-gram."""
        grams = _encode_qgrams(letters, self.q)
        slots = _hash_slots(grams, self.bits)
        candidates = np.flatnonzero(self.occupied[slots])
        slot_starts = self.slot_starts[slots[candidates]]
        slot_sizes = self.slot_starts[slots[candidates] + 1] - slot_starts
        splits = np.flatnonzero(np.diff(np.cumsum(slot_sizes) // _HITS_AT_ONCE)) + 1
        for positions, starts, sizes in zip(
            *(np.split(arr, splits) for arr in (candidates, slot_starts, slot_sizes))
        ):
            positions = np.repeat(positions, sizes)
            entries = np.repeat(starts, sizes) + concat_ranges(sizes)
            is_hit = grams[positions] == self.grams[entries]
            yield positions[is_hit], entries[is_hit]

    def _bands(self, normalised: NormalisedTexts) -> np.ndarray:
        """Return the text index, passage and lowest diagonal of each band that meets the q-gram bound in its window.

        Hits are counted in bins of ``stride`` diagonals. A band spans two bins, so adjacent bands overlap by one.
        """
        longest = self.longest_item
        bins_per_text = (np.diff(normalised.bounds) + longest) // self.stride + 2
        first_bins = np.cumsum(bins_per_text) - bins_per_text
        n_bins = bins_per_text.sum()
        keys, counts = np.zeros(0, np.int64), np.zeros(0)
        for positions, entries in self._hits(normalised.letters):
            text_ids = np.searchsorted(normalised.bounds, positions, "right") - 1
            bins = (
                first_bins[text_ids]
                + (
                    positions
                    - normalised.bounds[text_ids]
                    - self.places[entries]
                    + longest
                )
                // self.stride
            )
            new_keys, new_counts = np.unique(
                self.owners[entries] * n_bins + bins, return_counts=True
            )
            keys, inverse = np.unique(np.append(keys, new_keys), return_inverse=True)
            counts = np.bincount(inverse, np.append(counts, new_counts))
        n_windows = np.minimum(self.numbers[keys // n_bins] + 1, _WINDOW_PASSAGES)
        keys, inverse = np.unique(
            np.repeat(keys, n_windows) - n_bins * concat_ranges(n_windows),
            return_inverse=True,
        )
        counts = np.bincount(inverse, np.repeat(counts, n_windows))
        counts[:-1] += np.where(np.diff(keys) == 1, counts[1:], 0)
        passages, bins = np.divmod(
            keys[counts >= self.needed[keys // n_bins, 0]], n_bins
        )
        text_ids = np.searchsorted(first_bins, bins, "right") - 1
        diagonals = (
            (bins - first_bins[text_ids]) * self.stride
            - longest
            + normalised.bounds[text_ids]
        )
        return np.array(
            [
                text_ids,
                passages,
                diagonals + self.passage_chars * self.numbers[passages],
            ]
        )

    def _align(
        self,
        normalised: NormalisedTexts,
        text_ids: np.ndarray,
        passages: np.ndarray,
        diagonals: np.ndarray,
    ) -> Iterator:
        """Yield the text index, passage, edits, negated length, end and start of each band's best match, if any.

        Each band is padded on both sides by the edit budget.
        """
        margin = self.stride - 1
        n_offsets = int(self.lengths[passages].max()) + 1
        band_starts = diagonals - margin
        width = 2 * self.stride + 2 * margin
        offsets = np.arange(n_offsets)
        positions = band_starts[:, None] + np.arange(n_offsets + width - 1)
        in_bounds = (positions >= normalised.bounds[text_ids, None]) & (
            positions < normalised.bounds[text_ids + 1, None] - 1
        )
        text_letters = np.where(
            in_bounds, normalised.letters.take(positions, mode="clip"), _PADDING_CODE
        )
        item_letters = self.letters.take(
            self.starts[passages, None] + offsets, mode="clip"
        )
        is_equal = (
            sliding_window_view(text_letters, n_offsets, axis=1)
            == item_letters[:, None]
        )
        is_equal &= offsets < self.lengths[passages, None, None]

        shared_grams = is_equal
        for _ in range(1, min(self.q, _RECOUNT_LENGTH)):
            shared_grams = shared_grams[:, :, :-1] & shared_grams[:, :, 1:]
        candidates = np.flatnonzero(
            shared_grams.any(axis=1).sum(axis=1) >= self.needed[passages, 1]
        )
        if self.q < _RECOUNT_LENGTH and candidates.size:
            candidates = candidates[
                self._affordable(is_equal[candidates], passages[candidates])
            ]
        for i, edits, length, end, start in (
            self._stretches(is_equal[candidates], passages[candidates])
            if candidates.size
            else ()
        ):
            band = candidates[i]
            yield text_ids[band], passages[band], edits, -length, band_starts[
                band
            ] + end, band_starts[band] + start

    def _affordable(self, is_equal: np.ndarray, passages: np.ndarray) -> np.ndarray:
        """Flag bands whose edit distance lower bound allows a match. Used when q-grams are too short to be selective.

        Every match reaches the end of the passage in which it starts, so both sides are aligned from that pivot.
        """
        ends = self.lengths[passages, None, None]
        pivot = min(self.passage_chars, is_equal.shape[2])
        offsets = np.arange(is_equal.shape[2] + 1)
        mismatches = ~is_equal & (offsets[:-1] < ends)
        left = _banded_edit_distances(mismatches[:, ::-1, pivot - 1 :: -1])
        right = _banded_edit_distances(mismatches[:, :, pivot:])
        edits = left[:, :0:-1, None] + right[:, None]
        lengths = np.minimum(offsets[pivot:], ends) - offsets[:pivot, None]
        long_enough = lengths >= self.shortest[passages, None, None]
        return (long_enough & (100 * edits <= self.edit_percent * lengths)).any(
            axis=(1, 2)
        )

    def _stretches(self, is_equal: np.ndarray, passages: np.ndarray) -> Iterator[tuple]:
        """Yield (band, edits, length, end, start) matches from a letter equality mask by band, diagonal and offset.

        All start positions in all bands advance together, one edit per iteration. Each cell stores the furthest
        reachable cell, encoded as its offset times the band width plus its diagonal counted from the highest.
        """
        n_bands, width, n_offsets = is_equal.shape
        offsets = np.arange(n_offsets, dtype=np.int32)
        active = np.arange(n_bands)
        cell_ids = width * offsets + np.arange(width, dtype=np.int32)[::-1, None]
        next_mismatch = np.minimum.accumulate(
            np.where(is_equal, n_offsets, offsets)[:, :, ::-1], axis=2
        )[:, :, ::-1]
        frontier = np.broadcast_to(cell_ids, is_equal.shape)
        edits = 0
        while active.size:
            cells = np.take_along_axis(frontier, next_mismatch[active], axis=2)
            lengths = (
                cells[:, :, : self.passage_chars] // width
                - offsets[: self.passage_chars]
            )
            longest = lengths.max(axis=(1, 2))
            matched = (longest >= self.shortest[passages[active]]) & (
                100 * edits <= self.edit_percent * longest
            )
            for i in np.flatnonzero(matched):
                diagonal, offset = np.nonzero(lengths[i] == longest[i])
                end_offset, reversed_diagonal = np.divmod(
                    cells[i, diagonal, offset], width
                )
                span = min(
                    zip(end_offset + width - 1 - reversed_diagonal, offset + diagonal)
                )
                yield active[i], edits, longest[i], *span
            still_active = ~matched & (edits < self.budgets[passages[active]])
            cells = cells[still_active]
            active = active[still_active]
            edits = edits + 1
            # Apply one substitution, deletion or insertion, unless the window has ended.
            frontier = cells.copy()
            frontier[:, :, :-1] = cells[:, :, 1:]
            frontier[:, 1:, :-1] = np.maximum(frontier[:, 1:, :-1], cells[:, :-1, 1:])
            frontier[:, :-1] = np.maximum(frontier[:, :-1], cells[:, 1:])
            frontier = np.where(
                offsets < self.lengths[passages[active], None, None], frontier, cell_ids
            )
