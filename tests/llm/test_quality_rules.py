"""Test the quality rules against brute-force counts. The low-quality texts are synthetic."""

import math
import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from doorstep.llm import jobs
from doorstep.llm.expressions import ngram_hashes
from doorstep.llm.quality_rules import (
    fit_log_ratios,
    evaluate_quality_rules,
    drop_low_quality,
)
from doorstep.workspace import create_small_df
from tests.helpers import assert_same_rows, read_rows
from tests.llm.corpus import (
    collect_by_id,
    documents,
    make_edge_case_rows,
    physical_plan,
    generate_text,
    run_sql,
    split_words,
)

NEUTRAL = [0]


def brute_force_quality_metrics(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    n_repeated = len(
        {
            start + i
            for start, trigram in enumerate(trigrams)
            if counts[trigram] > 1
            for i in range(3)
        }
    )
    n_symbols = len(re.findall("[#*$%&|<>]", text or ""))
    failed = len(words) < 50 or 2 * n_repeated > len(words)
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeated,
        0.0,
        failed,
        not failed,
    )


def test_metrics_and_thresholds_match_brute_force(spark):
    rng = random.Random(3)
    parts = [
        "a",
        "b",
        "ab",
        "A",
        "é😀",
        "#<",
        " ",
        " ",
        " ",
        "\n",
        "\r\n",
        "\x0b",
        "\u00a0",
    ]
    texts = ["".join(rng.choices(parts, k=rng.randint(0, 400))) for _ in range(300)]
    words = [f"w{i}" for i in range(75)]
    boundary_cases = (
        words[:49],
        words[:50],
        words + words[:25],
        words[:74] + words[:25],
    )
    texts += [
        *map(" ".join, boundary_cases),
        "a",
        "a a",
        "a a a",
        "a a a a",
        "ab c d x a bc d",
    ]
    expected = [
        (doc_id, *brute_force_quality_metrics(text))
        for doc_id, text in enumerate(texts)
    ]
    assert_same_rows(evaluate_quality_rules(documents(spark, texts), NEUTRAL), expected)
    assert [row[-1] for row in expected[300:304]] == [False, True, True, False]


def test_edge_case_rows_are_fully_counted_and_filtered_without_shuffle_or_udf(odd_docs):
    assert_same_rows(
        evaluate_quality_rules(odd_docs, NEUTRAL),
        [
            (row[0], *brute_force_quality_metrics(row[1]))
            for row in make_edge_case_rows()
        ],
    )
    filtered_docs = drop_low_quality(odd_docs, NEUTRAL)
    assert_same_rows(filtered_docs, odd_docs.filter("length(text) > 100"))
    assert not re.search("Python|Arrow|Exchange", physical_plan(filtered_docs))


def test_score_is_mean_log_ratio_of_smoothed_multinomials(spark):
    texts = ["a b a", "a c ##", "b b c a"]
    tokens = create_small_df(
        spark, [(text.split(),) for text in texts], "tokens array<string>"
    )
    buckets = [
        [ngram % 16 for ngram in row[0]]
        for row in tokens.select(ngram_hashes(F.col("tokens"))).collect()
    ]
    raw_counts = Counter(sum(buckets, []))
    trusted_counts = Counter(buckets[0])

    def log_ratio(bucket):
        raw_prob = (raw_counts[bucket] + 1) / (raw_counts.total() + 16)
        return math.log(
            (trusted_counts[bucket] + 8 * raw_prob)
            / (trusted_counts.total() + 8)
            / raw_prob
        )

    docs = documents(spark, texts)
    scored = sorted(
        evaluate_quality_rules(
            docs, fit_log_ratios(docs, docs.filter("doc_id = 0"), 16, prior=0.5)
        ).collect()
    )

    assert list(map(len, buckets)) == [5, 5, 7]
    expected = [
        sum(map(log_ratio, doc_buckets)) / len(doc_buckets) for doc_buckets in buckets
    ]
    assert [row.log_ratio for row in scored] == pytest.approx(expected, abs=1e-4)


def test_log_ratio_rejects_noise_missed_by_base_rules_and_keeps_unlabelled_prose(spark):
    texts = [generate_text(seed, 400) for seed in range(400)]
    texts += [
        generate_text(500 + i).replace(" ", noise)
        for i, noise in enumerate([" | ", "### ", "!! "] * 10)
    ]
    docs = documents(spark, texts)
    verdicts = evaluate_quality_rules(
        docs, fit_log_ratios(docs, docs.filter("doc_id < 300"), n_buckets=2**12)
    ).collect()
    assert not any(row.base_failed for row in verdicts)
    assert {row.doc_id for row in verdicts if row.kept} == set(range(400))


def test_log_ratios_are_zero_without_trusted_documents(odd_docs, no_docs):
    assert set(fit_log_ratios(odd_docs, no_docs)) == {0}


@pytest.mark.parametrize("sample", ["small_dir", "medium_dir"])
def test_job_matches_reference_sql_and_labels(spark, request, sample):
    data_dir = request.getfixturevalue(sample)
    verdicts = collect_by_id(jobs.quality_verdicts(spark, data_dir))
    assert_same_rows(
        [row[:7] for row in verdicts.values()],
        run_sql(data_dir, jobs.QUALITY_COUNTS_SQL),
    )
    labelled_verdicts = [
        (verdicts[label["doc_id"]], label["quality"])
        for label in read_rows(data_dir, "labels")
    ]
    matches = [
        row.kept == quality for row, quality in labelled_verdicts if not row.base_failed
    ]
    assert sum(matches) > 0.98 * len(matches)
