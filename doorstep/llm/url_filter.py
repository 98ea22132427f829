"""URL filtering: allow or block pages by rule, falling back to gradient-boosted trees when no rule matches."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from doorstep.llm.expressions import let, null_to_empty, share
from doorstep.llm.samples import sample_by_hash
from doorstep.llm.urls import (
    ALLOW,
    BLOCK,
    UrlRule,
    longest_matching_rule,
    extract_host,
    extract_path,
    extract_query,
)
from doorstep.workspace import materialize

# Lengths, in DNS labels, of the host suffixes to target-encode: top-level domain, domain and subdomain.
_SUFFIX_LABELS = (1, 2, 3)
_FOLDS = 5
_SUFFIX_PRIOR = 2.0


@dataclass(frozen=True)
class UrlModel:
    """The GBT model (None unless both classes were present), counts per hashed suffix, and the overall block rate."""

    trees: GBTClassificationModel | None
    suffixes: DataFrame
    base_rate: float


def labels_from_lists(
    pages: DataFrame, rules: Sequence[UrlRule], blocked_keywords: Sequence[str]
) -> DataFrame:
    """Derive labels (``url``, ``blocked``) from rule and keyword lists, for use when no reviewed URLs are available.

    A matching rule takes precedence. Other URLs are blocked if the host has one of ``blocked_keywords`` as a whole word.
    """
    host = extract_host("url")
    blocked_by_rule = (
        longest_matching_rule(host, extract_path("url"), rules).verdict == BLOCK
    )
    has_keyword = F.arrays_overlap(
        F.split(host, "[^a-z]+"), F.lit(list(blocked_keywords)).cast("array<string>")
    )
    return pages.select(
        "url", F.coalesce(blocked_by_rule, has_keyword).alias("blocked")
    )


def fit_url_model(
    labelled_df: DataFrame,
    max_rows: int = 50_000,
    trees: int = 30,
    depth: int = 4,
    seed: int = 42,
) -> UrlModel:
    """Fit on a hash-based sample of at most ``max_rows`` distinct rows of ``labelled_df`` (``url``, ``blocked``).

    Suffix statistics for training URLs are computed out-of-fold to prevent target leakage. Rows containing
    nulls are ignored. With a single class the model always predicts it, and with no rows it allows every URL.
    """
    valid_df = labelled_df.select("url", F.col("blocked").cast("int")).dropna()
    sample_df = materialize(
        sample_by_hash(valid_df, max_rows, "url").withColumn(
            "fold", F.pmod(F.hash("url"), F.lit(_FOLDS))
        )
    )
    base_rate = sample_df.agg(F.avg("blocked")).first()[0] or 0.0
    fold_counts_df = (
        sample_df.select(
            "fold",
            "blocked",
            F.explode(F.array(*map(_host_suffix_hash, _SUFFIX_LABELS))).alias("suffix"),
        )
        .groupBy("suffix", "fold")
        .agg(F.count("*").alias("n_urls"), F.sum("blocked").alias("n_blocked"))
    )
    count_cols = ("n_urls", "n_blocked")
    suffix_counts_df = materialize(
        fold_counts_df.groupBy("suffix").agg(
            *(F.sum(name).alias(name) for name in count_cols)
        )
    )
    if base_rate in (0.0, 1.0):
        return UrlModel(None, suffix_counts_df, base_rate)

    suffix_window = Window.partitionBy("suffix")
    out_of_fold_df = fold_counts_df.withColumns(
        {name: F.sum(name).over(suffix_window) - F.col(name) for name in count_cols}
    )
    train_df = materialize(
        _with_features(sample_df, out_of_fold_df, base_rate).select(
            "features", "blocked"
        )
    )
    estimator = GBTClassifier(
        labelCol="blocked", maxIter=trees, maxDepth=depth, stepSize=0.2, seed=seed
    )
    return UrlModel(estimator.fit(train_df), suffix_counts_df, base_rate)


def classify_urls(
    pages: DataFrame,
    model: UrlModel,
    rules: Sequence[UrlRule] = (),
    threshold: float = 0.5,
) -> DataFrame:
    """Return ``page_id``, ``host``, ``path``, ``rule``, ``verdict`` and ``block_score`` for each row of ``pages``.

    The longest matching rule sets the verdict, with ties broken by list order. If none matches, URLs scoring at least
    ``threshold`` are blocked. A null URL is scored as an empty string, and a URL without ``://`` has an empty host and
    path. URLs are not truncated. Rows are classified independently, so ids may be duplicated or null, other columns
    are ignored, and empty input gives empty output.
    """
    urls_df = pages.select("page_id", "url")
    if model.trees is None:
        scored_df = urls_df.withColumn("block_score", F.lit(model.base_rate))
    else:
        predictions_df = model.trees.transform(
            _with_features(urls_df, model.suffixes, model.base_rate)
        )
        scored_df = predictions_df.withColumn(
            "block_score", vector_to_array(F.col("probability"))[1]
        )
    parsed_df = scored_df.select(
        "page_id",
        extract_host("url").alias("host"),
        extract_path("url").alias("path"),
        "block_score",
    )
    rule_match = longest_matching_rule(F.col("host"), F.col("path"), rules)
    model_verdict = F.when(F.col("block_score") >= threshold, BLOCK).otherwise(ALLOW)
    classified_df = parsed_df.withColumns(
        {
            "rule": rule_match.rule,
            "verdict": F.coalesce(rule_match.verdict, model_verdict),
        }
    )
    return classified_df.select(
        "page_id", "host", "path", "rule", "verdict", "block_score"
    )


def lexical_features(url: Column | str) -> dict[str, Column]:
    """Return the lexical features of a URL as column expressions, keyed by feature name."""
    url, host, path, query = (
        null_to_empty(url),
        extract_host(url),
        extract_path(url),
        extract_query(url),
    )

    def count_matches(text: Column, pattern: str) -> Column:
        return F.regexp_count(text, F.lit(pattern))

    return {
        "length": F.length(url),
        "host_length": F.length(host),
        "path_length": F.length(path),
        "query_length": F.length(query),
        "host_depth": count_matches(host, r"[^.]+"),
        "path_depth": count_matches(path, "[^/]+"),
        "digit_ratio": share(count_matches(url, "[0-9]"), F.length(url)),
        "host_digit_ratio": share(count_matches(host, "[0-9]"), F.length(host)),
        "host_hyphens": count_matches(host, "-"),
        "entropy": _entropy(url),
        "host_entropy": _entropy(host),
        "n_parameters": count_matches(query, "[^&;]+"),
        "n_escapes": count_matches(url, "%[0-9A-Fa-f]{2}|@"),
        "extension_length": F.length(F.regexp_extract(path, r"\.([^./]*)\z", 1)),
    }


def _entropy(text: Column) -> Column:
    """Return the Shannon entropy of ``text`` in bits per character."""

    def compute_entropy(value: Column) -> Column:
        def entropy_term(character: Column) -> Column:
            probability = share(
                F.length(value) - F.length(F.replace(value, character)), F.length(value)
            )
            return let(probability, lambda p: F.coalesce(-p * F.log2(p), F.lit(0.0)))

        characters = F.array_distinct(F.split(value, ""))
        return F.aggregate(
            characters, F.lit(0.0), lambda acc, character: acc + entropy_term(character)
        )

    return let(text, compute_entropy)


def _host_suffix_hash(n_labels: int) -> Column:
    return F.xxhash64(
        F.lit(n_labels), F.substring_index(extract_host("url"), ".", -n_labels)
    )


def _with_features(
    urls_df: DataFrame, suffix_counts_df: DataFrame, base_rate: float
) -> DataFrame:
    """Add the ``features`` vector. Broadcasts ``suffix_counts_df``, which has at most three small rows per training URL."""
    join_keys = [
        name for name in ("suffix", "fold") if name in suffix_counts_df.columns
    ]
    features = list(lexical_features("url").values())
    smoothed_rate = (F.col("n_blocked") + _SUFFIX_PRIOR * base_rate) / (
        F.col("n_urls") + _SUFFIX_PRIOR
    )
    for n_labels in _SUFFIX_LABELS:
        urls_df = (
            urls_df.withColumn("suffix", _host_suffix_hash(n_labels))
            .join(F.broadcast(suffix_counts_df), join_keys, "left")
            .select(
                *urls_df.columns,
                F.coalesce(smoothed_rate, F.lit(base_rate)).alias(
                    f"blocked_share_{n_labels}"
                ),
            )
        )
        features.append(F.col(f"blocked_share_{n_labels}"))
    return urls_df.withColumn(
        "features",
        array_to_vector(F.array(*(feature.cast("double") for feature in features))),
    )
