"""Document quality scoring with hierarchical empirical Bayes, combining a text classifier with site-level priors.

A logistic regression on text statistics gives each document a probability of being good. These are pooled
by host and by path within the host. A host's mean is shrunk towards the corpus mean and a path's towards its
host's, with prior strengths estimated from the between-site variance. The path's leave-one-out posterior
then replaces the classifier's prior.
"""

import math
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from doorstep.llm.expressions import (
    let,
    map_adjacent_pairs,
    null_to_empty,
    count_duplicate_lines,
    share,
    sigmoid,
    split_words,
)
from doorstep.llm.samples import sample_by_hash, join_texts
from doorstep.operators.joins import join_dimension
from doorstep.workspace import materialize

# Prior strength is a document pseudo-count from 1 to this maximum, which applies when sites do not differ.
_MAX_PRIOR_STRENGTH = 1e6
_MIN_PROBABILITY = 1e-6
_PENALTY = 1e-4


@dataclass(frozen=True)
class QualityModel:
    """A fitted classifier: one weight per ``text_statistics`` feature (or none), and the prior log odds of a good label."""

    weights: list[float]
    intercept: float
    prior_log_odds: float


def text_statistics(text: Column | str) -> Column:
    """Return an array of language-agnostic features that separate prose from noise. A null text is treated as empty."""
    text = null_to_empty(text)

    def compute_features(words: Column) -> Column:
        n_words = F.size(words)
        counts = (
            F.regexp_count(text, F.lit(r"""[^\p{L}\p{M}\p{N}\s.,:;?'"()-]+""")),
            F.regexp_count(text, F.lit(r"\p{Lu}{2,}")),
            F.regexp_count(text, F.lit("[0-9]+")),
            F.size(
                F.array_remove(
                    map_adjacent_pairs(
                        words, lambda word, next_word: word == next_word
                    ),
                    False,
                )
            ),
            n_words - F.size(F.array_distinct(words)),
            count_duplicate_lines(text),
        )
        length_features = (F.log1p(n_words), F.log1p(share(F.length(text), n_words)))
        return F.array(
            *length_features, *(F.sqrt(share(count, n_words)) for count in counts)
        )

    return let(split_words(text), compute_features)


def fit_quality_model(
    docs: DataFrame, labels: DataFrame, max_rows: int = 20_000
) -> QualityModel:
    """Fit on a hash-based sample of at most ``max_rows`` of ``labels`` (``doc_id``, ``quality`` as 0 or 1).

    Null labels and labels without a matching document are ignored. If either class is missing, the model is
    intercept-only: every document gets the smoothed fraction of good labels, or 0.5 if there are no labels.
    """
    valid_labels = labels.select("doc_id", "quality").filter(
        F.col("doc_id").isNotNull() & F.col("quality").isin(0, 1)
    )
    features = join_texts(sample_by_hash(valid_labels, max_rows), docs).withColumn(
        "text", text_statistics("text")
    )
    sample = materialize(
        sample_by_hash(
            materialize(features.toDF("doc_id", "statistics", "label").distinct()),
            max_rows,
        )
    )
    n_good, n_bad = sample.agg(
        *(F.count_if(F.col("label") == label) for label in (1, 0))
    ).first()
    prior = math.log((n_good + 0.5) / (n_bad + 0.5))
    if not n_good or not n_bad:
        return QualityModel([], prior, prior)
    vectors = sample.withColumn("features", array_to_vector(F.col("statistics")))
    fitted = LogisticRegression(regParam=_PENALTY).fit(vectors)
    return QualityModel(fitted.coefficients.toArray().tolist(), fitted.intercept, prior)


def score_quality(
    docs: DataFrame, model: QualityModel, host: Column, path: Column
) -> DataFrame:
    """Score the full text of each row of ``docs`` (``doc_id``, ``text``), then apply ``pool_by_site``.

    ``host`` and ``path`` are expressions over ``docs``; for a URL, use its host and first path segment.
    A null text is scored as an empty one, and other columns are ignored.
    """

    def compute_log_odds(features: Column) -> Column:
        return sum(
            (weight * features[index] for index, weight in enumerate(model.weights)),
            F.lit(model.intercept),
        )

    predictions = docs.select(
        "doc_id",
        host.alias("host"),
        path.alias("path"),
        let(text_statistics("text"), compute_log_odds),
    )
    return pool_by_site(
        predictions.toDF("doc_id", "host", "path", "log_odds"), model.prior_log_odds
    )


def pool_by_site(predictions: DataFrame, prior_log_odds: float) -> DataFrame:
    """Adjust any classifier's ``log_odds`` by replacing ``prior_log_odds`` with a prior from the row's ``host`` and ``path``.

    Returns ``doc_id``, ``host`` and ``path``; the classifier's ``text_score``; ``host_score`` and ``path_score``, the
    site's leave-one-out posterior fractions of good documents; the combined ``score``; and ``kept`` (``score`` >= 0.5).
    A null host or path is treated as its own site. Duplicate rows are each counted and scored, ids may be null, and
    empty input gives an empty result.
    """
    doc_scores = materialize(
        predictions.select(
            "doc_id",
            "host",
            "path",
            "log_odds",
            sigmoid(F.col("log_odds")).alias("own"),
        )
    )
    text_score = F.col("own")
    moments = (
        F.count("*").alias("n"),
        F.sum(text_score).alias("sum"),
        F.sum(text_score * text_score).alias("squares"),
    )
    path_stats = materialize(doc_scores.groupBy("host", "path").agg(*moments))
    host_stats = materialize(
        path_stats.groupBy("host").agg(
            *(F.sum(name).alias(name) for name in ("n", "sum", "squares")),
            F.count("*").alias("n_paths"),
            F.sum(F.col("sum") ** 2 / F.col("n")).alias("path_squares"),
            F.sum(F.col("n") ** 2).alias("n_squares"),
        )
    )
    mean, host_strength, path_strength = _estimate_priors(host_stats)

    # Wrap the join keys in structs to make the joins null-safe.
    host_key = F.struct("host").alias("host_key")
    path_key = F.struct("host", "path").alias("path_key")
    host_totals = host_stats.select(host_key, "n", "sum").toDF(
        "host_key", "host_n", "host_sum"
    )
    site_stats = join_dimension(
        path_stats.select(host_key, path_key, "n", "sum"), host_totals, "host_key"
    )
    host_score = (F.col("host_sum") - text_score + host_strength * mean) / (
        F.col("host_n") - 1 + host_strength
    )
    path_score = (F.col("sum") - text_score + path_strength * host_score) / (
        F.col("n") - 1 + path_strength
    )
    site_log_odds = F.log(
        (path_score + _MIN_PROBABILITY) / (1 - path_score + _MIN_PROBABILITY)
    )
    score = sigmoid(F.col("log_odds") - prior_log_odds + site_log_odds)
    return join_dimension(
        doc_scores.select("*", path_key), site_stats, "path_key"
    ).select(
        *("doc_id", "host", "path"),
        text_score.alias("text_score"),
        host_score.alias("host_score"),
        path_score.alias("path_score"),
        score.alias("score"),
        (score >= 0.5).alias("kept"),
    )


def _estimate_priors(host_stats: DataFrame) -> tuple[float, float, float]:
    """Return the corpus mean and the host and path prior strengths, as document pseudo-counts.

    Each strength is the within-site variance divided by the variance of the true site means, estimated by ANOVA.
    """
    n, total = F.col("n"), F.col("sum")
    sums = host_stats.agg(
        *(
            F.sum(name).alias(name)
            for name in ("n", "sum", "squares", "n_paths", "path_squares")
        ),
        F.count("*").alias("n_hosts"),
        F.sum(total**2 / n).alias("host_squares"),
        F.sum(n**2).alias("host_sizes"),
        F.sum(F.col("n_squares") / n).alias("path_sizes"),
    ).first()
    if not sums.n_hosts:
        return 0.5, _MAX_PRIOR_STRENGTH, _MAX_PRIOR_STRENGTH

    def estimate_strength(
        n_sites: int,
        n_parents: int,
        site_squares: float,
        parent_squares: float,
        size_correction: float,
    ) -> float:
        within_variance = (sums.squares - site_squares) / max(sums.n - n_sites, 1)
        excess_squares = (
            site_squares - parent_squares - (n_sites - n_parents) * within_variance
        )
        if n_sites in (n_parents, sums.n) or excess_squares <= 0:
            return _MAX_PRIOR_STRENGTH
        return min(
            max(within_variance * (sums.n - size_correction) / excess_squares, 1.0),
            _MAX_PRIOR_STRENGTH,
        )

    return (
        sums.sum / sums.n,
        estimate_strength(
            sums.n_hosts,
            1,
            sums.host_squares,
            sums.sum**2 / sums.n,
            sums.host_sizes / sums.n,
        ),
        estimate_strength(
            sums.n_paths,
            sums.n_hosts,
            sums.path_squares,
            sums.host_squares,
            sums.path_sizes,
        ),
    )
