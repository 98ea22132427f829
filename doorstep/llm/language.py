"""Language identification using hyperdimensional computing.

Each letter maps to a high-dimensional random vector of +1 and -1. A trigram is encoded by rotating its
letter vectors by position and multiplying them (binding). A text is the sum of its trigram vectors (bundling),
and a language is the sum of its texts. Signs are stored as bits, so multiplication is an XOR.
"""

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from doorstep.llm.buffers import (
    iter_text_chunks,
    make_text_udf,
    set_default_arrow_batch_size,
    normalise_texts,
)

UNDETERMINED = "und"
_NGRAM_BATCH_SIZE = 64


@dataclass(frozen=True)
class LanguagePrototypes:
    """Languages in alphabetical order, each with a unit-length prototype row in ``vectors``."""

    languages: list[str]
    vectors: np.ndarray


def fit_prototypes(
    labelled_df: DataFrame, dimensions: int = 2048, max_languages: int = 2000
) -> LanguagePrototypes:
    """Aggregate all rows of ``labelled_df`` (``text``, ``lang``) into one prototype vector per language.

    Rows with a null ``lang`` or no letters are ignored. Sums are integers, so the result does not depend
    on partitioning. Raises ``ValueError`` if there are more than ``max_languages`` distinct labels.
    """
    if dimensions % 8 or dimensions < 64:
        raise ValueError("dimensions must be a multiple of 8, and 64 at least")

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for language in pc.unique(batch["lang"]).to_pylist():
                texts = batch["text"].filter(pc.equal(batch["lang"], language))
                encoders = (
                    _TrigramEncoder(chunk, dimensions)
                    for chunk in iter_text_chunks(texts)
                )
                total = sum(
                    encoder.bundle(np.concatenate(encoder.trigrams))
                    for encoder in encoders
                )
                if total.any():
                    yield pa.record_batch(
                        {"lang": [language], "vector": [total.astype(np.int64)]}
                    )

    set_default_arrow_batch_size()
    sums_df = (
        labelled_df.select(F.col("lang").cast("string"), "text")
        .filter(F.col("lang").isNotNull())
        .mapInArrow(compute_partial_sums, "lang string, vector array<bigint>")
        .select("lang", F.posexplode("vector").alias("place", "value"))
        .groupBy("lang", "place")
        .agg(F.sum("value").alias("value"))
        .groupBy("lang")
        .agg(
            F.sort_array(F.collect_list(F.struct("place", "value")))["value"].alias(
                "vector"
            )
        )
    )
    rows = sums_df.orderBy("lang").limit(max_languages + 1).collect()
    if len(rows) > max_languages:
        raise ValueError(f"The labels name more than {max_languages} languages")
    vectors = np.array([row.vector for row in rows], np.float64).reshape(
        len(rows), dimensions
    )
    return LanguagePrototypes(
        [row.lang for row in rows],
        vectors / np.linalg.norm(vectors, axis=1, keepdims=True),
    )


def identify_language(docs: DataFrame, prototypes: LanguagePrototypes) -> DataFrame:
    """Return ``doc_id``, ``lang_pred`` and ``score`` for each row of ``docs``, using only its full ``text``.

    The prediction is the prototype with the highest cosine similarity, with ties broken alphabetically. The
    score is that similarity, clipped at 0. Null texts and texts with no letters get ``und`` with score 0, as
    do all texts if there are no prototypes. Rows are processed independently, so ids may be duplicated or
    null, other columns are ignored, and empty input gives an empty result.
    """

    def predict_batch(texts: list[bytes]) -> list[tuple[str, float]]:
        encoder = _TrigramEncoder(texts, prototypes.vectors.shape[1])
        predictions = []
        for trigrams in encoder.trigrams:
            if trigrams.size and prototypes.languages:
                profile = encoder.bundle(trigrams)
                cosines = (prototypes.vectors * profile).sum(axis=1) / np.linalg.norm(
                    profile
                )
                predictions.append(
                    (
                        prototypes.languages[cosines.argmax()],
                        min(max(cosines.max(), 0.0), 1.0),
                    )
                )
            else:
                predictions.append((UNDETERMINED, 0.0))
        return predictions

    predict_udf = make_text_udf(
        predict_batch, "struct<lang_pred: string, score: double>"
    )
    return docs.select("doc_id", predict_udf("text").alias("guess")).select(
        "doc_id", "guess.*"
    )


class _TrigramEncoder:
    """Extracts letter trigrams, including word-boundary spaces, from a chunk of texts and encodes them as vectors."""

    def __init__(self, texts: list[bytes], dimensions: int) -> None:
        normalised = normalise_texts(texts, str.isalpha)
        letters = np.append(0, normalised.letters)
        present = np.bincount(letters) > 0
        ranks = (np.cumsum(present) - 1)[letters]
        keys = ranks[:-2] << 42 | ranks[1:-1] << 21 | ranks[2:]
        self.trigrams = [
            keys[start : max(start, stop - 1)]
            for start, stop in pairwise(normalised.bounds)
        ]
        # Derive each letter's vector from its code point, so tasks do not need a shared vocabulary.
        digests = b"".join(
            hashlib.shake_128(b"%d" % code).digest(dimensions // 8)
            for code in np.flatnonzero(present)
        )
        vectors = np.frombuffer(digests, np.uint8).reshape(-1, dimensions // 8)
        self._rotated = [np.roll(vectors, shift, axis=1) for shift in range(3)]

    def bundle(self, trigrams: np.ndarray) -> np.ndarray:
        """Sum the trigram vectors. Each distinct trigram is encoded once and weighted by its count."""
        keys, counts = np.unique(trigrams, return_counts=True)
        first, second, third = self._rotated
        # Single precision is twice as fast, and exact as long as the sums stay below 2**24.
        weights = counts.astype(np.float32 if len(trigrams) < 2**24 else np.float64)
        first_ids = keys >> 42
        second_ids = keys >> 21 & 0x1FFFFF
        third_ids = keys & 0x1FFFFF
        negative_counts = np.zeros(8 * first.shape[1], weights.dtype)
        for start in range(0, len(keys), _NGRAM_BATCH_SIZE):
            batch = slice(start, start + _NGRAM_BATCH_SIZE)
            packed_vectors = (
                first[first_ids[batch]]
                ^ second[second_ids[batch]]
                ^ third[third_ids[batch]]
            )
            negative_counts += weights[batch] @ np.unpackbits(
                packed_vectors, axis=1
            ).astype(weights.dtype)
        return len(trigrams) - 2 * negative_counts.astype(np.float64)
