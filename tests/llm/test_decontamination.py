"""Test benchmark matching against brute-force edit distance on synthetic, deliberately corrupted texts."""

import random
import re
from dataclasses import replace

import numpy as np
import pytest

from doorstep.llm import jobs
from doorstep.llm.decontamination import (
    MatchConfig,
    drop_contaminated,
    find_contamination,
)
from doorstep.llm.tables import SCHEMAS
from doorstep.workspace import create_small_df
from tests.helpers import assert_same_rows, read_rows
from tests.llm.corpus import (
    collect_by_id,
    documents,
    make_edge_case_rows,
    physical_plan,
    generate_text,
    with_conflicting_columns,
)

BENCHMARK_ITEMS = [
    generate_text(900 + index, n_words)
    for index, n_words in enumerate([5, 7, 10, 14, 20, 30, 45, 70])
]


def make_benchmark_df(spark, items):
    return create_small_df(spark, enumerate(items), SCHEMAS["benchmark"])


def letters(text):
    return np.array(
        [ord(char) for char in " ".join(re.findall(r"[^\W_]+", text.lower()))]
    )


def find_matching_spans(item, text, config):
    """Yield each matching item span's start, length and minimum edit distance to any substring of ``text``."""
    min_length = min(config.passage_chars, len(item))
    offsets = np.arange(len(text) + 1, dtype=np.int16)
    starts = np.arange(len(item) - min_length + 1)
    distances = np.zeros((len(starts), len(offsets)), np.int16)
    length = 0
    while starts.size:
        costs = distances + 1
        costs[:, 1:] = np.minimum(
            costs[:, 1:], distances[:, :-1] + (text != item[starts + length, None])
        )
        distances = np.minimum.accumulate(costs - offsets, axis=1) + offsets
        length = length + 1
        edits = distances.min(axis=1).astype(int)
        for index in np.flatnonzero(
            (length >= min_length) & (100 * edits <= config.edit_percent * length)
        ):
            yield starts[index], length, edits[index]
        active = (starts + length < len(item)) & (
            100 * edits <= config.edit_percent * (len(item) - starts)
        )
        starts = starts[active]
        distances = distances[active]


def brute_force_matches(text, items, config):
    """Return the IDs of items with any matching span, and the expected match records."""
    matched_ids = set()
    min_edits = {}
    passage_chars = config.passage_chars
    for item_id, item in enumerate(map(letters, items)):
        if len(item) >= config.min_chars:
            for start, length, edits in find_matching_spans(
                item, letters(text), config
            ):
                matched_ids.add(item_id)
                if length < 2 * passage_chars:
                    min_edits[item_id, start // passage_chars] = min(
                        edits, min_edits.get((item_id, start // passage_chars), edits)
                    )
    return matched_ids, sorted((*key, edits) for key, edits in min_edits.items())


def make_corrupted_texts(edit_rate):
    """Embed items at varying positions, with mixed, insert-only or delete-only edits at about ``edit_rate``."""
    rng, texts = random.Random(2), []
    for index in range(96):
        item = list(BENCHMARK_ITEMS[index % len(BENCHMARK_ITEMS)])
        for _ in range(round(len(item) * edit_rate * rng.uniform(0.5, 1.5))):
            pos = rng.randrange(len(item))
            replacements = [["z"], ["z", item[pos]], []]
            item[pos : pos + 1] = replacements[index % 3 or rng.randrange(3)]
        prefix, suffix = (
            generate_text(seed, rng.choice([0, 40])) for seed in (index, 500 + index)
        )
        texts.append(" ".join([prefix, "".join(item), suffix]))
    return texts


@pytest.mark.parametrize("percent", [0, 10, 25])
def test_matches_agree_with_brute_force_alignment(spark, percent):
    texts = make_corrupted_texts(max(percent, 1) / 100)
    config = MatchConfig(edit_percent=percent)
    results = collect_by_id(
        find_contamination(
            documents(spark, texts), make_benchmark_df(spark, BENCHMARK_ITEMS), config
        )
    )
    assert {row.contaminated for row in results.values()} == {True, False}
    for doc_id, text in enumerate(texts):
        expected_ids, expected_matches = brute_force_matches(
            text, BENCHMARK_ITEMS, config
        )
        assert [match[:3] for match in results[doc_id].matches] == expected_matches
        assert {match.item_id for match in results[doc_id].matches} == expected_ids


def test_finds_excerpt_at_every_offset(spark):
    item = "".join(random.Random(3).choices("abcdefghijklmnop", k=400))
    excerpts = [
        item[start : start + length]
        for length in (71, 80, 130)
        for start in range(len(item) - length + 1)
    ]
    texts = [
        f"{'z' * (doc_id % 37)} {excerpt} zzz"
        for doc_id, excerpt in enumerate(excerpts)
    ]
    results = collect_by_id(
        find_contamination(documents(spark, texts), make_benchmark_df(spark, [item]))
    )
    for doc_id, excerpt in enumerate(excerpts):
        spans = [
            (match.edits, texts[doc_id][match.start : match.end])
            for match in results[doc_id].matches
        ]
        assert (0, excerpt) in spans if len(excerpt) >= 80 else spans == []


def test_edit_budget_scales_with_excerpt_length_at_every_offset(spark):
    item = "".join(random.Random(4).choices("abcdefghijklmnop", k=400))
    for n_edits, expected in ((10, True), (11, False)):
        # Every 80-character window of the 100-character excerpt contains all of its edits.
        edit_positions = range(24, 24 + 5 * n_edits, 5)
        texts = [
            "".join(
                "z" if pos in edit_positions else item[start + pos]
                for pos in range(100)
            )
            for start in range(301)
        ]
        results = find_contamination(
            documents(spark, texts), make_benchmark_df(spark, [item])
        ).collect()
        assert {row.contaminated for row in results} == {expected}


def test_results_are_independent_of_benchmark_block_size(spark):
    docs = with_conflicting_columns(documents(spark, make_corrupted_texts(0.1)))
    benchmark = make_benchmark_df(spark, BENCHMARK_ITEMS)
    small_block_config = replace(MatchConfig(), block_bytes=500)
    expected = find_contamination(docs, benchmark).collect()
    assert_same_rows(find_contamination(docs, benchmark, small_block_config), expected)
    clean_docs = drop_contaminated(docs, benchmark, small_block_config)
    assert clean_docs.columns == docs.columns
    assert set(collect_by_id(clean_docs)) == {
        row.doc_id for row in expected if not row.contaminated
    }


def test_scans_documents_once_with_multiple_blocks(spark):
    docs = documents(spark, BENCHMARK_ITEMS)
    n_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            n_read.add(len(batch))
            yield batch

    results = find_contamination(
        docs.mapInArrow(count_rows, docs.schema),
        make_benchmark_df(spark, BENCHMARK_ITEMS),
        MatchConfig(block_bytes=100),
    )
    assert all(
        doc_id in {match.item_id for match in row.matches}
        for doc_id, row in collect_by_id(results).items()
    )
    assert n_read.value == len(BENCHMARK_ITEMS)


def test_span_covers_first_best_match_ignoring_case_and_punctuation(spark):
    item = "Où est la gare, s'il vous plaît?"
    variant = "OÙ  EST | LA\nGARE — S’IL VOUS PLAÎT"
    text = f"😀 ou est la gare s'il vous plaît. {variant}!! {item}"
    (match,) = (
        find_contamination(documents(spark, [text]), make_benchmark_df(spark, [item]))
        .first()
        .matches
    )
    assert (match.edits, text[match.start : match.end]) == (0, variant)


def test_respects_document_boundaries_and_handles_repetitive_text(spark):
    item = BENCHMARK_ITEMS[4]
    docs = (
        documents(spark, [item[:50], item[50:], "la " * 30_000])
        .orderBy("doc_id")
        .coalesce(1)
    )
    results = sorted(
        find_contamination(docs, make_benchmark_df(spark, [item, "la " * 40])).collect()
    )
    assert [[match[:3] for match in row.matches] for row in results] == [
        [],
        [],
        [(1, 0, 0)],
    ]


def test_handles_edge_case_documents_and_items(spark, odd_docs):
    end_of_long_text = make_edge_case_rows()[5][1][-100:]
    items = [
        (1, None),
        (2, ""),
        (3, "12 34"),
        (None, end_of_long_text),
        (None, end_of_long_text),
    ]
    benchmark = with_conflicting_columns(
        create_small_df(spark, items, SCHEMAS["benchmark"])
    )

    results = find_contamination(odd_docs, benchmark).collect()

    assert len(results) == len(make_edge_case_rows())
    assert [(row.doc_id, match[:3]) for row in results for match in row.matches] == [
        (5, (None, 0, 0))
    ]
    assert_same_rows(
        drop_contaminated(odd_docs, benchmark), odd_docs.filter("NOT doc_id <=> 5")
    )
    assert drop_contaminated(odd_docs, benchmark.limit(0)).count() == len(
        make_edge_case_rows()
    )


def test_job_finds_benchmark_items_without_shuffle(spark, medium_dir):
    items = read_rows(medium_dir, "benchmark")
    result = jobs.benchmark_contamination(spark, medium_dir)
    rows_by_id = collect_by_id(result)
    for doc in read_rows(medium_dir, "documents"):
        expected_ids = [
            item["item_id"]
            for item in items
            if item["text"].upper() in doc["text"].upper()
        ]
        assert rows_by_id[doc["doc_id"]].item_ids == expected_ids
    assert "Exchange" not in physical_plan(result)
    assert physical_plan(result).count("over_chunks(") == 1
