"""Licence notice detection: a paragraph classifier with a calibrated unknown class, verified against templates.

The classifier is a multinomial logistic regression on binary features for the templates' unigrams and
bigrams. It is fitted with MLlib and its weights are embedded as a literal, so scanning is a single
projection of built-in Spark functions, with no join or shuffle.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizerModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from doorstep.llm.expressions import (
    constant,
    fields,
    let,
    map_adjacent_pairs,
    ngram_hashes,
    null_to_empty,
    extract_matches,
    sigmoid,
    uniform,
)
from doorstep.llm.licence_templates import HARD_NEGATIVES, TEMPLATES
from doorstep.llm.samples import sample_by_hash
from doorstep.workspace import materialize

UNKNOWN = "unknown"
_NUM_HASH_FEATURES = 2**14
_VARIANTS, _WORD_DROPOUT = 40, 0.15
_CALIBRATION_SHARE = 0.25
# Similarity for a paragraph shorter than the template is normalised by its own bigram count, floored at this value.
_MIN_EXCERPT_PAIRS = 10


@dataclass(frozen=True)
class LicenceModel:
    """A fitted licence classifier. Each family's log odds are relative to the unknown class."""

    families: list[str]
    vocabulary: list[int]
    """Hashes of the templates' unigrams and bigrams."""
    weights: list[list[float]]
    """One weight per family for each hashed feature index."""
    intercepts: list[float]
    templates: list[list[list[int]]]
    """Bigram hashes of each template, grouped by family."""
    calibration: tuple[float, float] = (1.0, 0.0)
    """Platt scaling slope and offset for the log odds of any family versus the unknown class."""


def fit_licence_model(
    docs: DataFrame,
    templates: Mapping[str, Sequence[str]] = TEMPLATES,
    max_rows: int = 4000,
    reg_param: float = 1e-4,
) -> LicenceModel:
    """Fit the families on ``templates`` with word dropout, and the unknown class on the ``text`` of ``docs``.

    One paragraph is taken from each of at most ``max_rows`` hash-sampled documents, excluding paragraphs that
    match a template. A quarter of all examples is held out to calibrate the unknown class by Platt scaling.
    If ``docs`` is empty, the unknown class is fitted on the built-in hard negatives only.
    """
    spark = docs.sparkSession
    families = sorted(templates)
    notices = _create_examples_df(
        spark,
        [
            (1 + index, text)
            for index, name in enumerate(families)
            for text in templates[name]
        ],
    )
    hashed = notices.select(
        "label", ngram_hashes(F.col("tokens")), _bigram_hashes(F.col("tokens"))
    ).collect()
    vocabulary = sorted({ngram for _, ngrams, _ in hashed for ngram in ngrams})
    bigrams_by_family = [
        [bigrams for label, _, bigrams in hashed if label == 1 + index]
        for index in range(len(families))
    ]

    all_templates = constant(
        [bigrams for family in bigrams_by_family for bigrams in family],
        "array<array<int>>",
    )
    negatives = _sample_negative_paragraphs(docs, max_rows).filter(
        _max_template_similarity(F.col("tokens"), all_templates) < 0.5
    )
    examples = _augment_with_word_dropout(
        notices.union(
            _create_examples_df(spark, [(0, text) for text in HARD_NEGATIVES])
        )
    ).unionByName(negatives)
    examples = materialize(
        examples.withColumn(
            "slots", _feature_indices(F.col("tokens"), vocabulary)
        ).coalesce(1)
    )
    is_held_out = F.col("draw") < _CALIBRATION_SHARE

    weights, intercepts = _fit_weights(
        examples.filter(~is_held_out), vocabulary, reg_param
    )
    model = LicenceModel(families, vocabulary, weights, intercepts, bigrams_by_family)
    margin = array_to_vector(
        F.array(let(_log_odds(F.col("slots"), model), _log_sum_exp))
    )
    margins = (
        examples.filter(is_held_out)
        .select(F.sign("label"), margin)
        .toDF("label", "features")
    )
    platt = LogisticRegression(regParam=reg_param).fit(margins)
    return replace(model, calibration=(float(platt.coefficients[0]), platt.intercept))


def scan_licences(
    docs: DataFrame,
    model: LicenceModel,
    min_similarity: float = 0.6,
    paragraph_break: str = "\n",
) -> DataFrame:
    """Return ``doc_id``, ``licence``, ``licences`` and ``findings`` for each row of ``docs`` (``doc_id``, ``text``).

    Every paragraph is classified, and becomes a finding if the unknown class has a probability below 0.5.
    A finding has the zero-based ``paragraph`` index, the most likely ``family``, its ``probability``, and the
    ``similarity`` to that family's closest template (the fraction of the template's bigrams in the paragraph).
    It is ``confirmed`` if the similarity is at least ``min_similarity``. ``licences`` lists the confirmed families
    alphabetically, and ``licence`` is the most probable one (the earliest on a tie), or ``unknown`` if there is none.

    Texts are not truncated; a null or empty text has no findings. Rows are processed independently, so ids may
    be duplicated or null. Other columns are ignored, and empty input gives an empty result.
    """

    def detect_licence(paragraph: Column, index: Column) -> Column:
        return let(
            _tokenise(paragraph),
            lambda tokens: _classify_paragraph(tokens, index, model),
        )

    def summarise_findings(findings: Column) -> Column:
        flagged = F.transform(
            findings,
            lambda finding: finding.withField(
                "confirmed", finding.similarity >= min_similarity
            ),
        )
        confirmed = F.filter(flagged, lambda finding: finding.confirmed)
        ranked = F.transform(
            confirmed,
            lambda finding: F.struct(-finding.probability, finding.alias("found")),
        )
        return F.struct(
            F.coalesce(F.array_min(ranked).found.family, F.lit(UNKNOWN)).alias(
                "licence"
            ),
            F.array_sort(F.array_distinct(confirmed.family)).alias("licences"),
            flagged.alias("findings"),
        )

    findings = F.array_compact(
        F.transform(F.split(null_to_empty("text"), paragraph_break), detect_licence)
    )
    return docs.select("doc_id", fields(let(findings, summarise_findings)))


def _classify_paragraph(
    tokens: Column, paragraph_index: Column, model: LicenceModel
) -> Column:
    """Return the finding for a paragraph, or null if it is classified as unknown."""
    slope, offset = model.calibration

    def build_finding(log_odds: Column) -> Column:
        best_index = (F.array_position(log_odds, F.array_max(log_odds)) - 1).cast("int")
        licence_probability = sigmoid(slope * _log_sum_exp(log_odds) + offset)
        finding = F.struct(
            paragraph_index.alias("paragraph"),
            F.lit(model.families)[best_index].alias("family"),
            (
                licence_probability
                * F.exp(log_odds[best_index] - _log_sum_exp(log_odds))
            ).alias("probability"),
            _max_template_similarity(
                tokens,
                constant(model.templates, "array<array<array<int>>>")[best_index],
            ).alias("similarity"),
        )
        return F.when(licence_probability > 0.5, finding)

    return let(
        _log_odds(_feature_indices(tokens, model.vocabulary), model), build_finding
    )


def _tokenise(text: Column) -> Column:
    return extract_matches(
        F.replace(F.lower(text), F.lit("licenc"), F.lit("licens")), r"[\p{L}\p{N}]+"
    )


def _bigram_hashes(tokens: Column) -> Column:
    return F.array_distinct(
        let(tokens, lambda words: map_adjacent_pairs(words, F.hash))
    )


def _feature_indices(tokens: Column, vocabulary: list[int]) -> Column:
    known_ngrams = F.filter(ngram_hashes(tokens), lambda ngram: ngram.isin(vocabulary))
    return F.array_distinct(
        F.transform(
            known_ngrams, lambda ngram: F.pmod(ngram, F.lit(_NUM_HASH_FEATURES))
        )
    )


def _log_odds(feature_indices: Column, model: LicenceModel) -> Column:
    weights = constant(model.weights, "array<array<double>>")
    intercepts = constant(model.intercepts, "array<double>")
    return F.aggregate(
        feature_indices,
        intercepts,
        lambda acc, index: F.zip_with(acc, weights[index], lambda a, b: a + b),
    )


def _log_sum_exp(log_odds: Column) -> Column:
    def shifted_log_sum_exp(max_value: Column) -> Column:
        return max_value + F.log(
            F.aggregate(
                log_odds, F.lit(0.0), lambda acc, value: acc + F.exp(value - max_value)
            )
        )

    return let(F.array_max(log_odds), shifted_log_sum_exp)


def _max_template_similarity(tokens: Column, templates: Column) -> Column:
    def max_overlap(bigrams: Column) -> Column:
        def overlap(template: Column) -> Column:
            denominator = F.least(
                F.size(template), F.greatest(F.size(bigrams), F.lit(_MIN_EXCERPT_PAIRS))
            )
            return F.size(F.array_intersect(bigrams, template)) / F.greatest(
                denominator, F.lit(1)
            )

        return F.array_max(F.transform(templates, overlap))

    return let(_bigram_hashes(tokens), max_overlap)


def _create_examples_df(
    spark: SparkSession, labelled_texts: list[tuple[int, str]]
) -> DataFrame:
    records = [{"label": label, "text": text} for label, text in labelled_texts]
    rows = F.inline(constant(records, "array<struct<label: int, text: string>>"))
    return (
        spark.range(1, numPartitions=1)
        .select(rows)
        .select("label", _tokenise(F.col("text")).alias("tokens"))
    )


def _augment_with_word_dropout(examples: DataFrame) -> DataFrame:
    """Generate variants of each example with words randomly dropped. Very short notices are left intact."""

    def keep_token(_: Column, position: Column) -> Column:
        return (F.size("tokens") < 5) | (
            uniform("tokens", "variant", position) >= _WORD_DROPOUT
        )

    return examples.withColumn(
        "variant", F.explode(F.sequence(F.lit(1), F.lit(_VARIANTS)))
    ).select(
        "label",
        F.filter("tokens", keep_token).alias("tokens"),
        uniform("variant", "tokens").alias("draw"),
    )


def _sample_negative_paragraphs(docs: DataFrame, max_rows: int) -> DataFrame:
    text_hash = F.xxhash64("text")
    paragraph = let(
        F.split(null_to_empty("text"), "\n"),
        lambda paragraphs: paragraphs[
            F.pmod(text_hash, F.size(paragraphs)).cast("int")
        ],
    )
    sampled = sample_by_hash(
        docs.select(text_hash, paragraph).toDF("lot", "text"), max_rows, "lot"
    )
    return sampled.select(
        F.lit(0), _tokenise(F.col("text")), uniform("text", "lot")
    ).toDF("label", "tokens", "draw")


def _fit_weights(
    examples: DataFrame, vocabulary: list[int], reg_param: float
) -> tuple[list[list[float]], list[float]]:
    feature_indices = sorted({ngram % _NUM_HASH_FEATURES for ngram in vocabulary})
    vectorizer = CountVectorizerModel.from_vocabulary(
        [str(index) for index in feature_indices], "slots", "features", binary=True
    )
    vectors = vectorizer.transform(
        examples.select("label", F.col("slots").cast("array<string>"))
    )
    fitted = LogisticRegression(
        family="multinomial", regParam=reg_param, standardization=False, maxIter=60
    ).fit(vectors)
    coefficients = fitted.coefficientMatrix.toArray().T
    intercepts = fitted.interceptVector.toArray()
    weights = [[] for _ in range(_NUM_HASH_FEATURES)]
    for index, row in zip(feature_indices, coefficients):
        weights[index] = (row[1:] - row[0]).round(4).tolist()
    return weights, (intercepts[1:] - intercepts[0]).tolist()
