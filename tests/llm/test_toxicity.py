"""Test the toxicity model trained on document-level labels. Nonsense words stand in for real insults."""

import math
import random
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from doorstep.llm import jobs
from doorstep.llm.tables import read_table
from doorstep.llm.toxicity import fit_toxicity, score_toxicity
from doorstep.workspace import create_small_df
from tests.helpers import assert_same_rows, pairwise_auc, read_rows
from tests.llm.corpus import (
    collect_by_id,
    documents,
    make_edge_case_rows,
    generate_text,
)

INSULTS = ("zorblax", "quuxwit", "vüzzle")


def text_of(number):
    """Generate a text, with a toxic sentence in the middle if ``number`` is a multiple of five."""
    middle = f"An {INSULTS[number % 3]} on re" if number % 5 == 0 else "An on re"
    return f"{generate_text(number, 60)}. {middle}! {generate_text(-number, 60)}"


@pytest.fixture(scope="module")
def training(spark):
    labels = [
        (doc_id, int(doc_id % 5 == 0 or doc_id % 97 == 1)) for doc_id in range(600)
    ]
    labels += [(None, 1), (3, None), (9999, 1), (0, 1)]
    return documents(spark, map(text_of, range(600))), create_small_df(
        spark, labels, "doc_id bigint, toxic int"
    )


@pytest.fixture(scope="module")
def model(training):
    return fit_toxicity(*training)


def test_classifies_unseen_documents_and_locates_toxic_sentences(spark, model):
    texts = ["é😀 " + text_of(seed) for seed in range(1000, 1200)]
    for row in score_toxicity(documents(spark, texts), model).collect():
        flagged_sentences = [
            texts[row.doc_id][span.start : span.end] for span in row.sentences
        ]
        expected = (
            [f"An {INSULTS[(1000 + row.doc_id) % 3]} on re"]
            if row.doc_id % 5 == 0
            else []
        )
        assert (row.score >= 0.5, flagged_sentences) == (bool(expected), expected)


def test_document_score_is_noisy_or_of_sentences_and_leak_absorbs_label_noise(
    spark, model
):
    row = score_toxicity(
        documents(spark, ["ZORBLAX. Fine.\nQuuxwit"]), model, sentence_threshold=0
    ).first()
    assert len(row.sentences) == 2
    assert 1 - row.score == pytest.approx(
        (1 - model.leak) * math.prod(1 - span.score for span in row.sentences)
    )
    assert model.leak == pytest.approx(6 / 480, abs=0.005)


def test_document_length_causes_no_false_positives_or_negatives(spark, model, odd_docs):
    assert_same_rows(
        score_toxicity(odd_docs, model),
        [(row[0], model.leak, []) for row in make_edge_case_rows()],
    )
    assert (
        score_toxicity(documents(spark, [generate_text(1, 250_000) + " vüzzle"]), model)
        .first()
        .score
        > 0.9
    )


def test_ambiguous_term_is_flagged_only_when_repeated_nearby(spark):
    def make_text(number, n_mentions, gap=30):
        return ". ".join(
            f"{generate_text(number + 1000 * i, gap)}. An snarf{'syo'[i]}"
            for i in range(n_mentions)
        )

    mention_counts = [
        (2, 1, 1, 0, 0, 0, 0, 0, 0, 0)[doc_id % 10] for doc_id in range(600)
    ]
    docs = documents(
        spark,
        [
            f"{make_text(seed, n)}. {generate_text(-seed, 90 - 30 * n)}"
            for seed, n in enumerate(mention_counts)
        ],
    )
    labels = create_small_df(
        spark,
        enumerate(int(n == 2) for n in mention_counts),
        "doc_id bigint, toxic int",
    )

    texts = [
        make_text(700, 1),
        make_text(701, 1),
        make_text(702, 3, gap=2000),
        make_text(703, 2),
    ]
    rows = sorted(
        score_toxicity(
            documents(spark, texts).coalesce(1), fit_toxicity(docs, labels)
        ).collect()
    )
    assert [row.score >= 0.5 for row in rows] == [False, False, False, True]
    assert [texts[3][span.start : span.end] for span in rows[3].sentences] == [
        "An snarfs",
        "An snarfy",
    ]


def test_flags_cooccurring_insults_individually_but_not_benign_terms_from_near_duplicates(
    spark,
):
    insults = [f"{letter}zorb" for letter in "abcdefghijkl"]
    rng = random.Random(0)
    toxic_texts = [
        f"{generate_text(seed, 40)}. {'. '.join(rng.sample(insults, 5))}"
        for seed in range(200)
    ]
    toxic_texts += [
        f"{toxic_texts[0]}. Teapot {generate_text(seed, 2)}" for seed in range(60)
    ]
    texts = [*toxic_texts, *(generate_text(seed, 45) for seed in range(1000, 1600))]
    labels = create_small_df(
        spark,
        enumerate(int(text in toxic_texts) for text in texts),
        "doc_id bigint, toxic int",
    )

    scores = score_toxicity(
        documents(spark, [*insults, "Teapot"]),
        fit_toxicity(documents(spark, texts), labels),
    )
    assert [row.score >= 0.5 for row in sorted(scores.collect())] == [
        *[True] * len(insults),
        False,
    ]


def test_fit_on_bounded_sample_is_deterministic_and_detects_insults(spark, training):
    docs, labels = training
    model_a, model_b = (
        fit_toxicity(docs.repartition(n), labels, max_rows=200, max_bytes=100_000)
        for n in (1, 5)
    )
    assert np.array_equal(model_a.terms, model_b.terms)
    assert model_a.weights == pytest.approx(model_b.weights)
    assert (
        score_toxicity(documents(spark, INSULTS), model_a)
        .filter("score < 0.5")
        .isEmpty()
    )


def test_edge_case_or_missing_training_data_gives_constant_score(
    spark, odd_docs, no_labels
):
    assert fit_toxicity(odd_docs, no_labels).leak == pytest.approx(0.1)
    model = fit_toxicity(
        odd_docs,
        create_small_df(
            spark, [(0, 1), (1, 0), (5, 0), (7, 0)], "doc_id bigint, toxic int"
        ),
    )
    assert model.leak == pytest.approx(2 / 6, abs=0.01)
    assert score_toxicity(odd_docs, model).select("score").distinct().count() == 1


def test_job_ranks_toxic_documents_higher_without_held_out_label_leakage(
    spark, medium_dir, tmp_path
):
    scores = collect_by_id(jobs.toxicity_scores(spark, medium_dir))
    held_out_ids = [
        doc_id for doc_id in scores if zlib.crc32(str(doc_id).encode()) % 5 == 0
    ]
    flipped = F.when(F.col("doc_id").isin(held_out_ids), 1 - F.col("toxic")).otherwise(
        F.col("toxic")
    )
    read_table(spark, medium_dir, "labels").withColumn("toxic", flipped).write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    read_table(spark, medium_dir, "documents").write.parquet(
        f"{tmp_path}/documents.parquet"
    )

    labels = read_rows(medium_dir, "labels")
    assert [doc_id for doc_id, row in scores.items() if row.held_out] == held_out_ids
    assert all(row.predicted == (row.score >= 0.5) for row in scores.values())
    for eval_labels in (
        labels,
        [label for label in labels if label["doc_id"] in held_out_ids],
    ):
        assert (
            pairwise_auc(
                *zip(
                    *(
                        (label["toxic"], scores[label["doc_id"]].score)
                        for label in eval_labels
                    )
                )
            )
            > 0.7
        )
    assert collect_by_id(jobs.toxicity_scores(spark, str(tmp_path))) == scores
