"""Test language identification on synthetic languages against brute-force hypervector binding and bundling."""

import hashlib
import re
import zlib

import numpy as np
import pytest

from doorstep.llm import jobs
from doorstep.llm.language import fit_prototypes, identify_language
from doorstep.workspace import create_small_df
from tests.helpers import read_rows
from tests.llm.corpus import (
    SYLLABLES,
    collect_by_id,
    documents,
    make_edge_case_rows,
    generate_text,
)


def brute_force_text_vector(text, dimensions):
    def encode_char(char):
        digest = hashlib.shake_128(b"%d" % ord(char)).digest(dimensions // 8)
        return 1 - 2 * np.unpackbits(np.frombuffer(digest, np.uint8)).astype(int)

    normalized = "\0".join(["", *re.findall(r"[^\W\d_]+", text.lower()), ""])
    trigrams = zip(normalized, normalized[1:], normalized[2:])
    return sum(
        encode_char(a) * np.roll(encode_char(b), 8) * np.roll(encode_char(c), 16)
        for a, b, c in trigrams
    )


def make_labelled_df(spark, rows):
    return create_small_df(spark, rows, "text string, lang string").repartition(3)


def test_score_is_cosine_similarity_of_bundled_trigram_vectors(spark):
    train_texts = [generate_text(1), "Ça va, très-bien 42 fois", "语言识别"]
    text = f"{generate_text(2, 30)} TRÈS 语言 a"
    prototypes = fit_prototypes(
        make_labelled_df(spark, [(text, "one") for text in train_texts]), dimensions=256
    )
    prototype = sum(brute_force_text_vector(text, 256) for text in train_texts)
    text_vector = brute_force_text_vector(text, 256)
    cosine = (
        prototype
        @ text_vector
        / np.linalg.norm(prototype)
        / np.linalg.norm(text_vector)
    )
    assert identify_language(documents(spark, [text]), prototypes).first()[1:] == (
        "one",
        pytest.approx(cosine),
    )


def test_identifies_language_of_short_unseen_texts(spark):
    prototypes = fit_prototypes(
        make_labelled_df(
            spark,
            [
                (generate_text(seed, 200, lang), lang)
                for seed in range(5)
                for lang in SYLLABLES
            ],
        )
    )
    expected = list(SYLLABLES) * 50
    docs = documents(
        spark,
        (generate_text(100 + index, 6, lang) for index, lang in enumerate(expected)),
    )
    assert [
        row.lang_pred for row in sorted(identify_language(docs, prototypes).collect())
    ] == expected


def test_breaks_language_ties_alphabetically(spark):
    prototypes = fit_prototypes(
        make_labelled_df(
            spark, [("same text", "b"), ("same text", "a"), ("123", "digits")]
        )
    )
    assert prototypes.languages == ["a", "b"]
    assert identify_language(documents(spark, ["same text"]), prototypes).first()[
        1:
    ] == ("a", pytest.approx(1))


def test_texts_without_letters_are_undetermined(odd_docs, no_docs):
    rows = identify_language(odd_docs, fit_prototypes(odd_docs)).collect()
    assert len(rows) == len(make_edge_case_rows())
    assert {row.doc_id for row in rows if row[1:] == ("und", 0)} == {0, 1, 2, 3}
    assert {row.lang_pred for row in rows if row.doc_id in (None, 5, 7)} == {"north"}
    assert {
        row[1:]
        for row in identify_language(odd_docs, fit_prototypes(no_docs)).collect()
    } == {("und", 0)}


def test_raises_when_max_languages_exceeded(spark):
    with pytest.raises(ValueError, match="more than 1 languages"):
        fit_prototypes(
            make_labelled_df(spark, [("a", "a"), ("b", "b")]), max_languages=1
        )


def test_job_is_accurate_on_held_out_split(spark, medium_dir):
    predictions = collect_by_id(jobs.language_predictions(spark, medium_dir))
    docs = read_rows(medium_dir, "documents")
    held_out = [doc for doc in docs if zlib.crc32(str(doc["doc_id"]).encode()) % 4 == 2]
    assert {doc_id for doc_id, row in predictions.items() if row.held_out} == {
        doc["doc_id"] for doc in held_out
    }
    assert (
        np.mean(
            [predictions[doc["doc_id"]].lang_pred == doc["lang"] for doc in held_out]
        )
        > 0.99
    )
    assert all(0 <= row.score <= 1 for row in predictions.values())
