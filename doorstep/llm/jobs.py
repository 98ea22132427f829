"""Jobs that run the corpus operators on a directory of tables, with DuckDB reference queries for testing."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from doorstep.llm.decontamination import find_contamination
from doorstep.llm.domains import DomainModel, fit_domain_model
from doorstep.llm.language import fit_prototypes, identify_language
from doorstep.llm.licences import fit_licence_model, scan_licences
from doorstep.llm.mixing import mixing_rates
from doorstep.llm.near_duplicates import near_duplicate_groups
from doorstep.llm.quality_classifier import fit_quality_model, score_quality
from doorstep.llm.quality_rules import fit_log_ratios, evaluate_quality_rules
from doorstep.llm.samples import sample_by_hash, join_texts
from doorstep.llm.secrets import BASE_RULES, find_secrets
from doorstep.llm.tables import read_table
from doorstep.llm.toxicity import fit_toxicity, score_toxicity
from doorstep.llm.url_filter import fit_url_model, classify_urls, labels_from_lists
from doorstep.llm.urls import ALLOW, BLOCK, UrlRule

URL_RULES = (
    UrlRule(BLOCK, "net", "/"),
    UrlRule(ALLOW, "example.net", "/en/"),
    UrlRule(BLOCK, "example.com", "/de/"),
    UrlRule(ALLOW, "org", "/fr/"),
)
# Hostname keywords that indicate advertising, adult, gambling, pharmacy or spam sites.
WATCH_WORDS = (
    "ads",
    "adult",
    "bet",
    "bets",
    "casino",
    "pills",
    "poker",
    "porn",
    "spam",
    "viagra",
    "warez",
    "xxx",
)


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page by ``URL_RULES``, falling back to a tree model trained on them and ``WATCH_WORDS``."""
    pages = read_table(spark, data_dir, "pages")
    return classify_urls(
        pages,
        fit_url_model(labels_from_lists(pages, URL_RULES, WATCH_WORDS)),
        URL_RULES,
    )


NEAR_DUPLICATE_GROUPS_SQL = r"""
WITH RECURSIVE split AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+'
    ) AS words FROM documents
), held AS (
    SELECT DISTINCT doc_id, unnest(
        list_transform(range(1, greatest(len(words) - 4, 1) + 1), lambda i: array_to_string(words[i:i + 4], ' '))
    ) AS shingle FROM split WHERE len(words) > 0
), sizes AS (
    SELECT doc_id, count(shingle) AS n FROM documents LEFT JOIN held USING (doc_id) GROUP BY doc_id
), common AS (
    SELECT a.doc_id AS a, b.doc_id AS b, count(*) AS n FROM held a JOIN held b USING (shingle) GROUP BY ALL
), links AS (
    SELECT a, b FROM common JOIN sizes x ON x.doc_id = a JOIN sizes y ON y.doc_id = b
    WHERE 100 * common.n >= 85 * (x.n + y.n - common.n)
), reach AS (
    SELECT doc_id, doc_id AS reached FROM documents UNION SELECT doc_id, b FROM reach JOIN links ON a = reached
)
SELECT doc_id, n AS n_shingles, min(reached) AS component_id, doc_id = min(reached) AS kept
FROM reach JOIN sizes USING (doc_id) GROUP BY doc_id, n
"""


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents at 85% Jaccard similarity of five-word shingles, and flag which to keep."""
    return near_duplicate_groups(read_table(spark, data_dir, "documents"), percent=85)


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secret count per base rule, a digest of those spans, and all spans as ``kind:start:end``."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span.kind.isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    base_kinds = [rule.kind for rule in BASE_RULES]
    return find_secrets(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        *(
            F.size(filter_by_kind(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        F.sha2(format_spans(filter_by_kind(*base_kinds)), 256).alias("base_sha256"),
        format_spans(F.col("secrets")).alias("spans"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity and list its toxic sentences. Training excludes the 20% ``held_out`` labels."""
    docs = read_table(spark, data_dir, "documents")
    held_out = _fold_id(5) == 0
    model = fit_toxicity(docs, read_table(spark, data_dir, "labels").filter(~held_out))
    predicted = (F.col("score") >= 0.5).cast("int").alias("predicted")
    return score_toxicity(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", predicted, "sentences"
    )


def licence_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's licence family, or ``unknown``, with the supporting paragraphs."""
    docs = read_table(spark, data_dir, "documents")
    return scan_licences(docs, fit_licence_model(docs))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's probability of high quality. With no URL, source and language serve as host and path."""
    docs = read_table(spark, data_dir, "documents")
    model = fit_quality_model(docs, read_table(spark, data_dir, "labels"))
    return score_quality(docs, model, host=F.col("source"), path=F.col("lang"))


QUALITY_COUNTS_SQL = r"""
WITH split AS (
    SELECT doc_id, coalesce(text, '') AS whole, regexp_extract_all(whole, '[^\x20\x09-\x0D]+') AS words,
        list_filter(string_split(whole, chr(10)), lambda line: regexp_matches(line, '[^\x20\x09-\x0D]')) AS lines
    FROM documents
), runs AS (
    SELECT doc_id, unnest(range(1, len(words) - 1)) AS start,
        unnest(list_transform(range(1, len(words) - 1), lambda i: array_to_string(words[i:i + 2], ' '))) AS run
    FROM split
), repeated AS (
    SELECT doc_id, start FROM runs QUALIFY count(*) OVER (PARTITION BY doc_id, run) > 1
), covered AS (
    SELECT doc_id, count(DISTINCT start + step) AS n FROM repeated, range(3) steps(step) GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, length(regexp_replace(whole, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
    len(regexp_extract_all(whole, '[#*$%&|<>]')) AS n_symbols, len(lines) - len(list_distinct(lines)) AS n_dup_lines,
    coalesce(n, 0) AS n_repeat_words, n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed
FROM split LEFT JOIN covered USING (doc_id)
"""


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word, symbol and repetition counts, similarity to trusted text, and ``kept`` flag."""
    docs = read_table(spark, data_dir, "documents")
    count_cols = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    results_df = evaluate_quality_rules(
        docs, fit_trusted_log_ratios(docs, read_table(spark, data_dir, "labels"))
    )
    return results_df.select("doc_id", *count_cols, "base_failed", "kept", "log_ratio")


def mixture_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-document sampling rates that rebalance sources and languages while preserving corpus size."""
    docs = read_table(spark, data_dir, "documents")
    return mixing_rates(docs, fit_language_domain_model(docs))


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language from its text. Training excludes the 25% ``held_out`` split."""
    docs = read_table(spark, data_dir, "documents")
    held_out = _fold_id(4) == 2
    predictions_df = identify_language(docs, fit_prototypes(docs.filter(~held_out)))
    return predictions_df.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain benchmark text, and report the matching item ids and spans."""
    matches_df = find_contamination(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )
    return matches_df.select(
        "doc_id",
        "contaminated",
        F.array_distinct("matches.item_id").alias("item_ids"),
        "matches",
    )


def fit_trusted_log_ratios(
    docs: DataFrame, labels: DataFrame, max_trusted: int = 50_000
) -> list[int]:
    """Fit log ratios comparing all ``docs`` with a hash-based sample of up to ``max_trusted`` labelled high quality."""
    trusted_ids_df = labels.filter(F.col("quality") == 1).select("doc_id")
    return fit_log_ratios(
        docs, join_texts(sample_by_hash(trusted_ids_df, max_trusted), docs)
    )


def fit_language_domain_model(docs: DataFrame) -> DomainModel:
    """Fit a domain classifier using the language labels of ``docs`` as domains."""
    return fit_domain_model(docs.select("text", F.col("lang").alias("domain")))


def _fold_id(n_folds: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % n_folds
