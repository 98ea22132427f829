"""Naive Bayes domain classifier for text, trained and applied with built-in Spark functions."""

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from doorstep.llm.expressions import constant, let, split_words
from doorstep.llm.samples import sample_within_budget

UNLABELLED = "unlabelled"


@dataclass(frozen=True)
class DomainModel:
    """Domains in alphabetical order, each with its log prior and a log-likelihood ratio per word hash bucket."""

    domains: list[str]
    log_priors: list[float]
    log_ratios: list[list[float]]


def fit_domain_model(
    labelled_df: DataFrame,
    max_rows: int = 20_000,
    max_bytes: int = 32 * 2**20,
    n_buckets: int = 2**13,
    max_domains: int = 64,
) -> DomainModel:
    """Fit on a hash-based sample of ``labelled_df`` (``text``, ``domain``), capped at ``max_rows`` and ``max_bytes``.

    Rows with a null domain are ignored. If no rows remain, the model has the single domain ``unlabelled``.
    Raises ``ValueError`` if the sample has more than ``max_domains`` distinct labels.
    """
    valid_df = labelled_df.select("text", F.col("domain").cast("string")).dropna(
        subset=["domain"]
    )
    sample_df = sample_within_budget(valid_df, max_rows, max_bytes)
    doc_counts = dict(sample_df.groupBy("domain").count().collect()) or {UNLABELLED: 1}
    if len(doc_counts) > max_domains:
        raise ValueError(f"The labels name more than {max_domains} domains")
    word_counts = {domain: [0] * n_buckets for domain in sorted(doc_counts)}
    words_df = sample_df.select("domain", F.explode(split_words("text")).alias("word"))
    for domain, bucket, count in (
        words_df.groupBy("domain", _hash_bucket(F.col("word"), n_buckets))
        .count()
        .collect()
    ):
        word_counts[domain][bucket] = count

    bucket_totals = [sum(column) for column in zip(*word_counts.values())]

    def compute_log_ratios(counts: list[int]) -> list[float]:
        """Smooth with one pseudocount per bucket, split by domain size so that unseen words favour no domain."""
        share = (sum(counts) + 1) / (sum(bucket_totals) + len(word_counts))
        return [
            round(math.log((count / share + 1) / (total + 1)), 3)
            for count, total in zip(counts, bucket_totals)
        ]

    log_priors = [
        math.log(doc_counts[domain] / sum(doc_counts.values()))
        for domain in word_counts
    ]
    return DomainModel(
        list(word_counts),
        log_priors,
        [compute_log_ratios(counts) for counts in word_counts.values()],
    )


def classify(text: Column | str, model: DomainModel) -> Column:
    """Return a struct of the full text's word count (``n_tokens``) and its ``posterior`` over the model's domains.

    Words are far from independent, so the log-likelihood is divided by the square root of the word count. This
    gives mixed-domain texts a mixed posterior. Null texts and texts with no words get the priors.
    """

    def classify_buckets(buckets: Column) -> Column:
        def score_domain(log_ratios: list[float]) -> Column:
            lookup = constant(log_ratios, "array<double>")
            total = F.aggregate(
                buckets, F.lit(0.0), lambda acc, bucket: acc + lookup[bucket]
            )
            return total / F.sqrt(F.greatest(F.size(buckets), F.lit(1)))

        scores = F.array(
            *(
                prior + score_domain(ratios)
                for prior, ratios in zip(model.log_priors, model.log_ratios)
            )
        )
        return F.struct(
            F.size(buckets).cast("bigint").alias("n_tokens"),
            let(scores, _softmax).alias("posterior"),
        )

    return let(
        F.transform(
            split_words(text), lambda word: _hash_bucket(word, len(model.log_ratios[0]))
        ),
        classify_buckets,
    )


def _hash_bucket(word: Column, n_buckets: int) -> Column:
    return F.pmod(F.hash(word), F.lit(n_buckets))


def _softmax(scores: Column) -> Column:
    def to_probability(score: Column) -> Column:
        return 1 / F.aggregate(
            scores, F.lit(0.0), lambda acc, other: acc + F.exp(other - score)
        )

    return F.transform(scores, to_probability)
