"""Test the classifier on synthetic held-out texts, and site pooling against a reference implementation."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from doorstep.llm import jobs
from doorstep.llm.quality_classifier import (
    fit_quality_model,
    pool_by_site,
    score_quality,
)
from doorstep.workspace import create_small_df
from tests.helpers import read_rows
from tests.llm.corpus import (
    collect_by_id,
    documents,
    make_edge_case_rows,
    generate_text,
)

EVIDENCE_SCHEMA = "doc_id bigint, host string, path string, log_odds double"


def estimate_variance_ratio(pdf, site_cols, parent_cols):
    """Estimate the ratio of within-site to between-site variance using ANOVA for unequal group sizes."""
    site = pdf.groupby(site_cols).own
    parent = pdf.groupby(parent_cols).own
    within_var = ((pdf.own - site.transform("mean")) ** 2).sum() / (
        len(pdf) - site.ngroups
    )
    between_ss = ((site.transform("mean") - parent.transform("mean")) ** 2).sum()
    size_factor = len(pdf) - (site.transform("size") / parent.transform("size")).sum()
    return max(
        within_var
        / ((between_ss - (site.ngroups - parent.ngroups) * within_var) / size_factor),
        1,
    )


def test_pooling_matches_reference_implementation(spark):
    rng = np.random.default_rng(4)
    hosts = rng.geometric(0.3, 600)
    paths = rng.integers(0, 3, 600)
    log_odds = (
        np.sin(3 * hosts) + 0.7 * np.cos(hosts + 2 * paths) + rng.normal(0, 1.5, 600)
    )
    rows = zip(range(600), map(str, hosts), map(str, paths), log_odds.tolist())
    pdf = pd.DataFrame(
        {"all": 0, "host": hosts, "path": paths, "own": 1 / (1 + np.exp(-log_odds))}
    )

    posterior = pdf.own.mean()
    for site_cols, parent_cols in ((["host"], ["all"]), (["host", "path"], ["host"])):
        weight = estimate_variance_ratio(pdf, site_cols, parent_cols)
        site = pdf.groupby(site_cols).own
        posterior = (site.transform("sum") - pdf.own + weight * posterior) / (
            site.transform("size") - 1 + weight
        )
    odds = np.exp(log_odds - 0.2) * posterior / (1 - posterior)

    pooled = (
        pool_by_site(create_small_df(spark, rows, EVIDENCE_SCHEMA), 0.2)
        .toPandas()
        .sort_values("doc_id")
    )
    assert list(pooled.path_score) == pytest.approx(list(posterior))
    assert list(pooled.score) == pytest.approx(list(odds / (1 + odds)), abs=1e-5)


def test_large_sites_shift_borderline_scores_and_sparse_sites_shrink_to_corpus_mean(
    spark,
):
    rows = [(None, "good", "/", 3.0 if n % 10 else -3.0) for n in range(300)]
    rows += [(None, None, None, -3.0 if n % 10 else 3.0) for n in range(100)]
    rows += [
        (None, "tiny", "/", -3.0),
        (1, "good", "/", 0.0),
        (2, None, None, 0.0),
        (3, "tiny", "/", 0.0),
    ]
    rows += [(4, "alone", "/", 0.0), (5, None, "/new", 0.0), (6, None, None, 9.0)]
    pooled = collect_by_id(
        pool_by_site(create_small_df(spark, rows, EVIDENCE_SCHEMA), 0.0)
    )
    assert [pooled[doc_id].kept for doc_id in (1, 2, 4, 5, 6)] == [
        True,
        False,
        True,
        False,
        True,
    ]
    assert pooled[2].score < pooled[3].score < pooled[4].score < pooled[1].score
    assert pooled[4].host_score == pytest.approx(
        np.mean([1 / (1 + np.exp(-row[3])) for row in rows])
    )


def test_classifier_rejects_unseen_low_quality_text(spark):
    corruptions = (
        lambda text: text.replace(" ", " | "),
        str.upper,
        lambda text: text[:5].strip() + " again" * 90,
    )
    texts = [
        corruptions[n % 3](generate_text(n)) if n % 4 == 0 else generate_text(n, 20 + n)
        for n in range(300)
    ]
    labels = create_small_df(
        spark, [(n, int(n % 4 > 0)) for n in range(200)], "doc_id bigint, quality int"
    )
    docs = documents(spark, texts)
    scores = score_quality(
        docs, fit_quality_model(docs, labels, max_rows=150), F.lit("one"), F.lit("/")
    )
    assert {row.doc_id for row in scores.collect() if not row.kept} == set(
        range(0, 300, 4)
    )


def test_edge_case_rows_are_scored_with_or_without_labels(spark, odd_docs, no_labels):
    labels = create_small_df(
        spark,
        [(0, 0), (1, 0), (5, 1), (7, 1), (3, None), (None, 1)],
        "doc_id bigint, quality int",
    )
    site_cols = F.col("source"), F.col("lang")
    rows = score_quality(
        odd_docs, fit_quality_model(odd_docs, labels), *site_cols
    ).collect()
    assert len(rows) == len(make_edge_case_rows())
    assert all(0 <= row.score <= 1 for row in rows)
    assert {row.doc_id for row in rows if row.kept} & {0, 1, 5, 7} == {5, 7}
    untrained_scores = score_quality(
        odd_docs, fit_quality_model(odd_docs, no_labels), *site_cols
    ).collect()
    assert {(row.score, row.kept) for row in untrained_scores} == {(0.5, True)}


def test_job_predictions_match_labels(spark, medium_dir):
    scores = collect_by_id(jobs.quality_scores(spark, medium_dir))
    assert len(scores) == len(read_rows(medium_dir, "documents"))
    labels = read_rows(medium_dir, "labels")
    assert (
        np.mean([scores[label["doc_id"]].kept == label["quality"] for label in labels])
        > 0.98
    )
