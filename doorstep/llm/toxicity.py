"""Toxicity scoring with multiple-instance learning: sentence scores are trained from document-level labels only.

A sentence's score is a logistic function of its terms: its words and their five-letter stems. A stem that
recurs nearby is an additional term, since a word can be harmless in isolation but abusive when repeated.
Sentence scores are combined by a noisy-OR, with a small ``leak`` probability for toxicity that the terms
do not explain. A single insult therefore counts equally in long and short texts, and can be located.
"""

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from doorstep.llm.buffers import (
    GOLDEN,
    make_text_udf,
    find_true_runs,
    mix64,
    span_hashes,
    normalise_texts,
)
from doorstep.llm.samples import sample_by_hash, join_texts, sample_within_budget
from doorstep.workspace import materialize

# Sentence terminators: newline, plus Latin and full-width sentence-ending punctuation.
_SENTENCE_ENDS = [ord(char) for char in "\n.!?。！？"]
_STEM_LETTERS = 5
_RECURRENCE_WINDOW_WORDS = 200
_SENTENCE_BIAS = -10.0
# Critical values of the likelihood-ratio test (G-test) at p = 1e-3 and p = 1e-6.
_SOME_EVIDENCE, _CLEAR_EVIDENCE = 10.83, 23.93
# L1 penalties for terms at those levels, in nats per unit of weight. One document adds at most 1 to the gradient.
_SOME_PENALTY, _CLEAR_PENALTY = 1.5, 0.05
# Minimum ratio of a term's toxic to clean document rate. Common words also differ significantly, but by less.
_MIN_LIFT = 3
# At this many distinct toxic documents per clean one, a term counts as toxic even if it never occurred on its own.
_STRONG_EVIDENCE_ODDS = 20
_STEPS, _STEP_SIZE = 400, 0.2


@dataclass(frozen=True)
class SentenceModel:
    """Ascending term hashes, their positive weights, and the probability that a document with none of them is toxic."""

    terms: np.ndarray
    weights: np.ndarray
    leak: float


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_rows: int = 20_000,
    max_bytes: int = 64 * 2**20,
    max_terms: int = 5_000,
) -> SentenceModel:
    """Fit a sentence model on ``docs`` (``doc_id``, ``text``) and ``labels`` (``doc_id``, ``toxic`` as 0 or 1).

    Training uses a hash-based sample of at most ``max_rows`` labelled documents (up to half per class) and
    ``max_bytes`` of text; class weights restore the true class proportions. Spark selects the ``max_terms`` terms
    most over-represented in toxic documents, and only their occurrences are collected to the driver. A weakly
    significant term keeps a nonzero weight only if it explains documents that no other term does. A term found in
    many distinct toxic documents and almost no clean ones keeps its weight regardless of co-occurring terms.

    Null labels and labels with no matching document are ignored. If either class is missing, the model has no
    terms and every text scores the smoothed toxic rate, which is 0.1 when there are no labels.
    """
    valid_labels_df = labels.select("doc_id", "toxic").filter(
        F.col("doc_id").isNotNull() & F.col("toxic").isin(0, 1)
    )
    clean_df, toxic_df = (
        sample_by_hash(valid_labels_df.filter(F.col("toxic") == label), max_rows // 2)
        for label in (0, 1)
    )
    candidates_df = materialize(join_texts(clean_df.union(toxic_df), docs).distinct())
    sample_df = sample_within_budget(candidates_df, max_rows, max_bytes)
    (total_clean, total_toxic), (n_clean, n_toxic) = _count_by_class(
        valid_labels_df
    ), _count_by_class(sample_df)
    if not n_clean or not n_toxic:
        return SentenceModel(
            np.zeros(0, np.int64),
            np.zeros(0),
            (n_toxic + 0.1) / (n_clean + n_toxic + 1),
        )

    top_terms = (
        _select_discriminative_terms(sample_df, n_clean, n_toxic)
        .limit(max_terms)
        .collect()
    )
    terms, clean_counts, toxic_counts, is_highly_significant = (
        np.array(sorted(top_terms), np.int64).reshape(-1, 4).T
    )
    occurrences_udf = make_text_udf(
        lambda texts: _Sentences(texts).occurrences(terms), "array<bigint>"
    )
    train_table = (
        sample_df.select("doc_id", "toxic", occurrences_udf("text").alias("terms"))
        .toArrow()
        .sort_by("doc_id")
    )

    clean_weight = (total_clean / n_clean) / (total_toxic / n_toxic)
    excess_counts = np.maximum(toxic_counts - clean_counts * n_toxic / n_clean, 1)
    initial_weights = (
        np.log(excess_counts / (clean_weight * clean_counts + 1)) - _SENTENCE_BIAS
    )
    bags = _SentenceBags(
        train_table["terms"].to_numpy(), train_table["toxic"].to_numpy(), clean_weight
    )
    weights, leak = _fit_weights_adam(
        bags,
        initial_weights,
        np.where(is_highly_significant, _CLEAR_PENALTY, _SOME_PENALTY),
    )

    odds = bags.different_offenders(weights > 0) / (clean_weight * clean_counts + 1)
    has_high_odds = odds >= _STRONG_EVIDENCE_ODDS
    weights[has_high_odds] = np.maximum(
        weights[has_high_odds], np.log(odds[has_high_odds]) - _SENTENCE_BIAS
    )
    return SentenceModel(terms[weights > 0], weights[weights > 0], leak)


def score_toxicity(
    docs: DataFrame, model: SentenceModel, sentence_threshold: float = 0.5
) -> DataFrame:
    """Return ``doc_id``, ``score`` and the toxic ``sentences`` for each row of ``docs``, using only its full ``text``.

    ``sentences`` lists the ``start``, ``end`` and ``score`` of each sentence scoring at least ``sentence_threshold``.
    Spans run from the first to the last word, in zero-based code points, end-exclusive. A sentence with no weighted
    term scores 0, so length alone never raises a score, and a null or empty text scores the model's leak. Rows are
    scored independently, so ids may be duplicated or null, other columns are ignored, and empty input gives
    empty output.
    """

    def score_batch(texts: list[bytes]) -> list[tuple]:
        sentences = _Sentences(texts)
        sentence_ids, term_ids = sentences.holding(model.terms)
        sentence_ids, group_ids = np.unique(sentence_ids, return_inverse=True)
        hazards = _softplus(
            _SENTENCE_BIAS + np.bincount(group_ids, model.weights[term_ids])
        )
        clean_probs = (1 - model.leak) * np.exp(
            -np.bincount(sentences.texts[sentence_ids], hazards, len(texts))
        )
        toxic_spans = [[] for _ in texts]
        for idx, score in zip(sentence_ids, -np.expm1(-hazards)):
            if score >= sentence_threshold:
                toxic_spans[sentences.texts[idx]].append(
                    (sentences.starts[idx], sentences.ends[idx], score)
                )
        return list(zip(1 - clean_probs, toxic_spans))

    schema = "struct<score: double, sentences: array<struct<start: bigint, end: bigint, score: double>>>"
    return docs.select(
        "doc_id", make_text_udf(score_batch, schema)("text").alias("found")
    ).select("doc_id", "found.*")


def _count_by_class(df: DataFrame) -> tuple[int, int]:
    return tuple(
        df.agg(*(F.count_if(F.col("toxic") == label) for label in (0, 1))).first()
    )


def _select_discriminative_terms(
    sample_df: DataFrame, n_clean: int, n_toxic: int
) -> DataFrame:
    """Return terms significantly over-represented in toxic documents, strongest first, with per-class document counts."""
    distinct_terms_udf = make_text_udf(
        lambda texts: _Sentences(texts).vocabularies(), "array<bigint>"
    )
    counts_df = (
        sample_df.select("toxic", F.explode(distinct_terms_udf("text")).alias("term"))
        .groupBy("term")
        .agg(
            F.count_if(F.col("toxic") == 0).alias("clean"),
            F.count_if(F.col("toxic") == 1).alias("toxic"),
        )
    )
    clean_count = F.col("clean")
    toxic_count = F.col("toxic")
    pooled_rate = (clean_count + toxic_count) / (n_clean + n_toxic)

    def g_test_component(observed: Column, expected: Column) -> Column:
        return F.when(
            observed > 0, 2 * observed * F.log(observed / expected)
        ).otherwise(0.0)

    g_statistic = sum(
        g_test_component(count, n_docs * pooled_rate)
        + g_test_component(n_docs - count, n_docs * (1 - pooled_rate))
        for count, n_docs in ((clean_count, n_clean), (toxic_count, n_toxic))
    )
    significant_df = counts_df.filter(
        (toxic_count / n_toxic >= _MIN_LIFT * clean_count / n_clean)
        & (g_statistic >= _SOME_EVIDENCE)
    )
    return significant_df.withColumn(
        "is_clear", g_statistic >= _CLEAR_EVIDENCE
    ).orderBy(g_statistic.desc(), "term")


class _Sentences:
    """A segmented batch of texts: each sentence's text index and span, and each word's sentence and three terms."""

    def __init__(self, texts: list[bytes]) -> None:
        normalised = normalise_texts(texts)
        starts, ends = find_true_runs(normalised.letters != 0)
        stems = ~span_hashes(
            normalised.letters, starts, np.minimum(ends, starts + _STEM_LETTERS)
        )
        text_ids = np.searchsorted(normalised.bounds, starts, "right") - 1
        recurrence_terms = stems + _recurs_nearby(stems, text_ids)
        self._terms = np.column_stack(
            [span_hashes(normalised.letters, starts, ends), stems, recurrence_terms]
        ).view(np.int64)
        self._text_bounds = np.searchsorted(starts, normalised.bounds)

        terminator_offsets = np.flatnonzero(
            np.isin(normalised.points, _SENTENCE_ENDS, kind="sort")
        )
        terminators_before = np.searchsorted(
            terminator_offsets, normalised.origins[starts]
        )
        is_first_word = np.diff(terminators_before, prepend=-1) != 0
        is_last_word = np.diff(terminators_before, append=-1) != 0
        self._sentence_of_word = np.cumsum(is_first_word) - 1
        self.texts = text_ids[is_first_word]
        self.starts = (
            normalised.origins[starts[is_first_word]] - normalised.offsets[self.texts]
        )
        self.ends = (
            normalised.origins[ends[is_last_word]] - normalised.offsets[self.texts]
        )

    def vocabularies(self) -> list[np.ndarray]:
        """Return the distinct terms of each text."""
        return [
            np.unique(self._terms[start:stop])
            for start, stop in pairwise(self._text_bounds)
        ]

    def holding(self, terms: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the distinct (sentence index, term index) pairs for occurrences of the sorted ``terms``, in order."""
        # Prefilter on the low hash bits to reject most words, which is far cheaper than a binary search for each.
        prefilter = np.zeros(2**18, bool)
        prefilter[terms & (2**18 - 1)] = True
        word_ids, term_types = np.nonzero(prefilter[self._terms & (2**18 - 1)])
        term_ids = np.minimum(
            np.searchsorted(terms, self._terms[word_ids, term_types]), len(terms) - 1
        )
        is_match = terms[term_ids] == self._terms[word_ids, term_types]
        return np.divmod(
            np.unique(
                self._sentence_of_word[word_ids[is_match]] * 2**32 + term_ids[is_match]
            ),
            2**32,
        )

    def occurrences(self, terms: np.ndarray) -> list[np.ndarray]:
        """Return the pairs from ``holding`` grouped by text, each packed into one integer."""
        sentence_ids, term_ids = self.holding(terms)
        split_points = np.searchsorted(
            self.texts[sentence_ids], np.arange(1, len(self._text_bounds) - 1)
        )
        return np.split(sentence_ids * 2**32 + term_ids, split_points)


def _recurs_nearby(stems: np.ndarray, text_ids: np.ndarray) -> np.ndarray:
    """Flag words whose stem recurs in the same text within ``_RECURRENCE_WINDOW_WORDS`` words in either direction."""
    order = np.argsort(stems, kind="stable")
    earlier, later = order[:-1], order[1:]
    in_window = (
        (stems[earlier] == stems[later])
        & (text_ids[earlier] == text_ids[later])
        & (later - earlier <= _RECURRENCE_WINDOW_WORDS)
    )
    recurs = np.zeros(len(stems), bool)
    recurs[earlier[in_window]] = recurs[later[in_window]] = True
    return recurs


class _SentenceBags:
    """Labelled documents as bags of sentences, and sentences as sets of terms."""

    def __init__(
        self, occurrences: np.ndarray, labels: np.ndarray, clean_weight: float
    ) -> None:
        doc_ids = np.repeat(
            np.arange(len(occurrences)),
            [len(doc_occurrences) for doc_occurrences in occurrences],
        )
        sentence_ids, self._terms = np.divmod(np.concatenate(occurrences), 2**32)
        is_new_sentence = (np.diff(doc_ids, prepend=-1) != 0) | (
            np.diff(sentence_ids, prepend=-1) != 0
        )
        self._sentences = np.cumsum(is_new_sentence) - 1
        self._docs = doc_ids[is_new_sentence]
        self._toxic = labels == 1
        self._clean_weight = clean_weight

    def gradient(self, parameters: np.ndarray) -> np.ndarray:
        """Return the log-likelihood gradient with respect to the term weights, followed by the leak logit."""
        weights = parameters[:-1]
        leak_logit = parameters[-1]
        hazards = _softplus(
            _SENTENCE_BIAS + np.bincount(self._sentences, weights[self._terms])
        )
        doc_hazards = _softplus(leak_logit) + np.bincount(
            self._docs, hazards, len(self._toxic)
        )
        doc_grad = np.where(
            self._toxic,
            np.exp(-doc_hazards) / -np.expm1(-doc_hazards),
            -self._clean_weight,
        )
        sentence_grad = doc_grad[self._docs] * -np.expm1(-hazards)
        weight_grad = np.bincount(
            self._terms, sentence_grad[self._sentences], len(weights)
        )
        # Smooth with one empty pseudo-document per class to keep the leak away from 0 and 1.
        leak_prob = 1 / (1 + np.exp(-leak_logit))
        return np.append(weight_grad, doc_grad.sum() * leak_prob + 1 - 2 * leak_prob)

    def different_offenders(self, has_weight: np.ndarray) -> np.ndarray:
        """Count the toxic documents containing each term, deduplicating documents by their set of weighted terms."""
        doc_ids, term_ids = np.divmod(
            np.unique(self._docs[self._sentences] * 2**32 + self._terms), 2**32
        )
        fingerprints = np.zeros(len(self._toxic), np.uint64)
        np.add.at(
            fingerprints,
            doc_ids,
            mix64(term_ids.astype(np.uint64) + GOLDEN) * has_weight[term_ids],
        )
        group_ids = np.unique(fingerprints, return_inverse=True)[1][doc_ids]
        return np.bincount(
            np.unique((term_ids * 2**32 + group_ids)[self._toxic[doc_ids]]) // 2**32,
            minlength=len(has_weight),
        )


def _fit_weights_adam(
    bags: _SentenceBags, initial_weights: np.ndarray, penalties: np.ndarray
) -> tuple[np.ndarray, float]:
    """Fit non-negative term weights and the leak probability using Adam with linear learning rate decay."""
    parameters = np.append(np.maximum(initial_weights, 0), -3.0)
    first_moment = second_moment = np.zeros(len(parameters))
    for step in range(1, _STEPS + 1):
        gradient = bags.gradient(parameters)
        gradient[:-1] -= penalties
        first_moment = 0.9 * first_moment + 0.1 * gradient
        second_moment = 0.95 * second_moment + 0.05 * gradient**2
        direction = (
            first_moment
            / (1 - 0.9**step)
            / (np.sqrt(second_moment / (1 - 0.95**step)) + 1e-8)
        )
        parameters += _STEP_SIZE * (1 - step / _STEPS) * direction
        parameters[:-1] = np.maximum(parameters[:-1], 0)
    return parameters[:-1], float(1 / (1 + np.exp(-parameters[-1])))


def _softplus(log_odds: np.ndarray) -> np.ndarray:
    """Convert log odds to ``-log(1 - p)``, which is additive over the inputs of a noisy-OR."""
    return np.logaddexp(0, log_odds)
