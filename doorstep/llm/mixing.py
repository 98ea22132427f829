"""Resample a corpus to target mixture weights using soft domain assignments.

A classifier gives each document a posterior over the domains, so repeating it adds tokens to several domains
as well as to its source. Per-document sampling rates are fitted by projected-gradient least squares until the
expected token counts of every domain and source meet their targets. Each step is one aggregation over all
documents and uses only built-in Spark functions.

Source targets and gradients are stored in a table with one row per source. Each document has only one source,
so the source terms can be eliminated from a step's equations and the driver solves for the domains only.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from doorstep.llm.domains import DomainModel, classify
from doorstep.llm.expressions import constant, fields, null_to_empty, uniform
from doorstep.workspace import materialize, make_unique_path, create_small_df

TOLERANCE, MAX_STEPS = 1e-5, 100
_STEPS_PER_CHECKPOINT = 10
# Up to this many sources, gradients are inlined as literals instead of joined. The rates are the same either way.
_MAX_INLINED_SOURCES = 1000


@dataclass(frozen=True)
class MixtureTargets:
    """Target weights and size of the mixture.

    ``domains`` and ``sources`` map names to relative weights; omitted names get 0. If either is None, its
    weights are the corpus proportions raised to the power ``flattening``, which upweights the small ones.
    The weight of a name with no tokens is redistributed to the others. ``tokens`` is the mixture size and
    defaults to the corpus size. ``max_rate`` caps the expected number of copies of a document.
    """

    domains: Mapping[str, float] | None = None
    sources: Mapping[str, float] | None = None
    tokens: int | None = None
    flattening: float = 0.7
    max_rate: float = 4.0
    max_sources: int = 1000

    def __post_init__(self) -> None:
        if (
            min(
                [
                    self.tokens or 0,
                    self.max_rate,
                    *(self.domains or {}).values(),
                    *(self.sources or {}).values(),
                ]
            )
            < 0
        ):
            raise ValueError("Weights, tokens and max_rate must not be negative")


def mixing_rates(
    docs: DataFrame,
    model: DomainModel,
    targets: MixtureTargets = MixtureTargets(),
    seed: int = 42,
    tolerance: float = TOLERANCE,
    max_steps: int = MAX_STEPS,
) -> DataFrame:
    """Return the sampling ``rate`` and sampled ``copies`` for each row of ``docs`` (``doc_id``, ``text``, ``source``).

    Also returns ``doc_id``, ``source``, ``n_tokens``, the ``posterior`` in the model's domain order, and the most
    likely ``domain`` (the first on a tie). Rates start uniform and are adjusted as little as possible. Fitting stops
    after ``max_steps``, or when either the residuals or the changes between steps (per domain, and summed over
    sources) are within ``tolerance`` times the mixture size. Infeasible targets are approached as far as the bounds allow.

    Texts are not truncated. A text that is null or has no words gets rate 0. A null source is treated as an empty
    string. Duplicate rows are each counted and get the same rate and copy count. Ids may be null, other columns
    are ignored, and empty input gives an empty result.
    """
    posteriors = materialize(_compute_domain_posteriors(docs, model, F.col("doc_id")))
    sampled = _sample_copy_counts(
        _fit_rates(posteriors, model, targets, tolerance, max_steps)(posteriors), seed
    )
    top_domain = F.element_at(
        F.lit(model.domains),
        F.array_position("posterior", F.array_max("posterior")).cast("int"),
    )
    return sampled.select(
        "doc_id",
        "source",
        "n_tokens",
        "posterior",
        top_domain.alias("domain"),
        "rate",
        "copies",
    )


def sample_mixture(
    docs: DataFrame,
    model: DomainModel,
    targets: MixtureTargets = MixtureTargets(),
    seed: int = 42,
) -> DataFrame:
    """Repeat each row of ``docs`` by its ``mixing_rates`` copy count, numbering the copies from 1 in ``copy``.

    All columns are preserved, except that an existing ``copy`` is overwritten. Texts are classified once for fitting
    and once for sampling. With few sources they are never shuffled; with many they are joined once, on the source.
    """
    with_rate = _fit_rates(
        materialize(_compute_domain_posteriors(docs, model)),
        model,
        targets,
        TOLERANCE,
        MAX_STEPS,
    )
    sampled = _sample_copy_counts(
        with_rate(_compute_domain_posteriors(docs, model, F.struct("*").alias("row"))),
        seed,
    )
    repeated = sampled.select("row", F.posexplode(F.array_repeat(F.lit(0), "copies")))
    return repeated.select(
        F.col("row").withField("copy", F.col("pos") + 1).alias("row")
    ).select("row.*")


def _compute_domain_posteriors(
    docs: DataFrame, model: DomainModel, *passthrough_cols: Column
) -> DataFrame:
    return docs.select(
        *passthrough_cols,
        "source",
        _row_key().alias("row_key"),
        fields(classify("text", model))
    )


def _sample_copy_counts(rates: DataFrame, seed: int) -> DataFrame:
    return rates.withColumn(
        "copies", F.floor(F.col("rate") + uniform(F.lit(seed), "row_key")).cast("int")
    )


def _fit_rates(
    posteriors: DataFrame,
    model: DomainModel,
    targets: MixtureTargets,
    tolerance: float,
    max_steps: int,
) -> Callable[[DataFrame], DataFrame]:
    """Fit rates on all ``posteriors`` and return a function that adds ``rate`` to a DataFrame of their posteriors."""
    source_name = null_to_empty("source")
    n_domains = len(model.domains)
    docs = posteriors.filter(F.col("n_tokens") > 0).select(
        source_name.alias("name"), "n_tokens", "posterior"
    )
    sources = materialize(_aggregate_source_stats(docs, n_domains, targets))
    n_sources, total_tokens, total_weight = sources.agg(
        F.count("*"), F.sum("n_tokens"), F.sum("weight")
    ).first()
    if not n_sources:
        return lambda df: df.withColumn("rate", F.lit(0.0))

    mixture_size = total_tokens if targets.tokens is None else targets.tokens
    inline = n_sources <= _MAX_INLINED_SOURCES
    sources = sources.withColumn(
        "wanted", F.col("weight") / (total_weight or 1.0) * mixture_size
    )
    gram = _gram_matrix(docs, n_domains)
    # Each posterior sums to 1, so the Gram matrix's row sums are the token counts per domain.
    domain_targets = mixture_size * _target_shares(
        model.domains, gram.sum(axis=1), targets.domains, targets.flattening
    )
    initial_rate = F.lit(float(min(mixture_size / total_tokens, targets.max_rate)))
    docs = docs.withColumn("rate", initial_rate)
    domain_gradients, sources = _run_gradient_descent(
        docs,
        sources,
        gram,
        domain_targets,
        targets.max_rate,
        tolerance * mixture_size,
        max_steps,
        inline,
    )

    def with_rate(df: DataFrame) -> DataFrame:
        rates = _apply_rate_updates(
            df.withColumns({"name": source_name, "rate": initial_rate}),
            sources,
            domain_gradients,
            targets.max_rate,
            inline,
        )
        return rates.withColumn(
            "rate", F.when(F.col("n_tokens") > 0, F.col("rate")).otherwise(0.0)
        )

    return with_rate


def _row_key() -> Column:
    return F.xxhash64("doc_id", null_to_empty("text"), null_to_empty("source"))


def _aggregate_source_stats(
    docs: DataFrame, n_domains: int, targets: MixtureTargets
) -> DataFrame:
    """Return each source's ``name``, ``n_tokens``, token-weighted mean ``posterior`` and mixture ``weight``."""
    total_tokens = F.sum("n_tokens")
    mean_posterior = F.array(
        *(total / total_tokens for total in _domain_sums(F.col("n_tokens"), n_domains))
    )
    sources = docs.groupBy("name").agg(
        total_tokens.alias("n_tokens"), mean_posterior.alias("posterior")
    )
    if targets.sources is None:
        return sources.withColumn(
            "weight", F.pow("n_tokens", float(targets.flattening))
        )
    weight_rows = [(name, float(weight)) for name, weight in targets.sources.items()]
    weights = create_small_df(
        docs.sparkSession, weight_rows, "name string, weight double"
    )
    return sources.join(weights, "name", "left").fillna({"weight": 0.0})


def _target_shares(
    names: Sequence,
    token_counts: np.ndarray,
    weights: Mapping[str, float] | None,
    flattening: float,
) -> np.ndarray:
    target_weights = (
        token_counts**flattening
        if weights is None
        else np.array([weights.get(name, 0.0) for name in names])
    )
    target_weights = np.where(token_counts >= 0.5, target_weights, 0.0)
    return target_weights / (target_weights.sum() or 1.0)


def _gram_matrix(df: DataFrame, n_domains: int) -> np.ndarray:
    """Return the token-weighted Gram matrix of the domain posteriors."""
    gram = np.zeros((n_domains, n_domains))
    exploded = df.select(
        "n_tokens", "posterior", F.posexplode("posterior").alias("domain", "share")
    )
    sums = _domain_sums(F.col("n_tokens") * F.col("share"), n_domains)
    for domain, *products in exploded.groupBy("domain").agg(*sums).collect():
        gram[domain] = products
    return gram


def _domain_sums(weight: Column, n_domains: int) -> list[Column]:
    return [F.sum(weight * F.col("posterior")[domain]) for domain in range(n_domains)]


def _run_gradient_descent(
    docs: DataFrame,
    sources: DataFrame,
    gram: np.ndarray,
    domain_targets: np.ndarray,
    max_rate: float,
    abs_tolerance: float,
    max_steps: int,
    inline: bool,
) -> tuple[list[list[float]], DataFrame]:
    """Run projected gradient descent on ``rate`` to minimise the squared residuals.

    Returns the domain gradients for each step, and ``sources`` with their per-step gradients in ``pulls``.

    Residuals are preconditioned by the inverse Gram matrix of all memberships. This makes 1 the right step size
    regardless of domain overlap or size, and a single step is exact when no rate hits a bound.
    """
    n_domains = len(domain_targets)
    preconditioner, conflict = _eliminate_sources(
        gram, _gram_matrix(sources, n_domains)
    )
    sources = sources.withColumns(
        {"pulls": F.array().cast("array<double>"), "before": F.lit(float("inf"))}
    )
    expected = F.array(
        *_domain_sums(F.col("n_tokens") * F.col("rate"), n_domains)
    ).alias("expected")
    expected_by_domain = [F.col("expected")[domain] for domain in range(n_domains)]
    source_total = sum(expected_by_domain)
    residual = source_total - F.col("wanted")
    delta = source_total - F.col("before")
    # Sum the source residuals because, with many sources, each one alone is below the tolerance.
    agg_exprs = [
        F.sum(F.abs(residual)),
        F.sum(F.abs(delta)),
        *map(F.sum, expected_by_domain),
        *_domain_sums(residual, n_domains),
    ]
    prev_totals = np.full(n_domains, np.inf)
    domain_gradients = []
    checkpoint_step = 0
    for step in range(max_steps):
        rates = _apply_rate_updates(
            docs, sources, domain_gradients[checkpoint_step:], max_rate, inline
        )
        if step - checkpoint_step == _STEPS_PER_CHECKPOINT:
            docs = rates = materialize(rates)
            checkpoint_step = step
        sources = _stored(
            sources.join(rates.groupBy("name").agg(expected), "name"), inline
        )
        residual_sum, delta_sum, *domain_stats = sources.agg(*agg_exprs).first()
        totals, explained = np.split(np.array(domain_stats), 2)
        if (
            min(
                max(residual_sum, np.abs(totals - domain_targets).max()),
                max(delta_sum, np.abs(totals - prev_totals).max()),
            )
            <= abs_tolerance
        ):
            break
        prev_totals = totals
        unexplained = totals - domain_targets - explained
        domain_gradients.append((preconditioner @ unexplained).tolist())
        offset = _posterior_weighted_sum(
            constant(
                ((conflict - preconditioner) @ unexplained).tolist(), "array<double>"
            ),
            n_domains,
        )
        source_gradients = F.array_append(
            "pulls", residual / F.col("n_tokens") + offset
        )
        sources = sources.withColumns(
            {"pulls": source_gradients, "before": source_total}
        ).drop("expected")
    return domain_gradients, sources


def _stored(sources: DataFrame, single_partition: bool) -> DataFrame:
    """Round-trip ``sources`` through Parquet. A checkpoint would keep the size estimate, which each step's joins square."""
    path = make_unique_path(sources.sparkSession, "sources")
    (sources.repartition(1) if single_partition else sources).write.parquet(path)
    return sources.sparkSession.read.schema(sources.schema).parquet(path)


def _eliminate_sources(
    gram: np.ndarray, source_gram: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return two matrices to apply to the domain residuals that the source residuals do not explain.

    The first, the inverse of the Schur complement, gives the domain gradients. Domain and source targets can conflict
    when a source's documents do not differ in their domains. The second matrix gives the part of that conflict that
    least squares assigns to the sources.
    """
    scales = np.maximum(gram.diagonal(), 1)
    eigenvalues, eigenvectors = np.linalg.eigh(
        (gram - source_gram) / np.sqrt(np.outer(scales, scales))
    )
    eigenvectors = eigenvectors / np.sqrt(scales)[:, None]
    is_nonzero = eigenvalues > 1e-9
    combined_gram = np.diag(scales) + source_gram
    free_basis = eigenvectors[:, is_nonzero]
    null_basis = eigenvectors[:, ~is_nonzero]
    conflict = null_basis @ np.linalg.solve(
        null_basis.T @ combined_gram @ null_basis, null_basis.T
    )
    return (free_basis / eigenvalues[is_nonzero]) @ free_basis.T @ (
        np.eye(len(gram)) - combined_gram @ conflict
    ), conflict


def _posterior_weighted_sum(values: Column, n_domains: int) -> Column:
    return sum(
        values[domain] * F.col("posterior")[domain] for domain in range(n_domains)
    )


def _apply_rate_updates(
    docs: DataFrame,
    sources: DataFrame,
    domain_gradients: list[list[float]],
    max_rate: float,
    inline: bool,
) -> DataFrame:
    """Apply the latest steps, one per entry of ``domain_gradients``, clipping ``rate`` to its bounds after each."""
    if not domain_gradients:
        return docs
    latest_gradients = sources.select(
        "name",
        F.slice("pulls", -len(domain_gradients), len(domain_gradients)).alias("pulls"),
    )
    if inline:
        names, source_gradients = map(list, zip(*latest_gradients.collect()))
        position = F.array_position(
            constant(names, "array<string>"), F.col("name")
        ).cast("int")
        with_gradients = docs.withColumn(
            "pulls",
            F.get(constant(source_gradients, "array<array<double>>"), position - 1),
        )
    else:
        with_gradients = docs.join(latest_gradients, "name", "left")

    def apply_step(rate: Column, step: Column) -> Column:
        gradient = step["pulls"] + _posterior_weighted_sum(
            step["domains"], len(domain_gradients[0])
        )
        return F.least(F.greatest(rate - gradient, F.lit(0.0)), F.lit(float(max_rate)))

    steps = F.arrays_zip(
        constant(domain_gradients, "array<array<double>>").alias("domains"), "pulls"
    )
    return with_gradients.withColumn(
        "rate", F.aggregate(steps, F.col("rate"), apply_step)
    ).drop("pulls")
