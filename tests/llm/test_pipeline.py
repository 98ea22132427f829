"""Test the pipeline stages in sequence and every job on empty tables. The texts and the credential are synthetic."""

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from doorstep.concurrency import run_in_parallel
from doorstep.llm import jobs
from doorstep.llm.samples import sample_by_hash, sample_within_budget
from doorstep.llm.tables import SCHEMAS
from doorstep.workspace import create_small_df
from tests.helpers import assert_same_rows
from tests.llm.corpus import documents, generate_text, with_conflicting_columns

BENCHMARK_ITEM = generate_text(77, 30)
INJECTED_TEXTS = {
    1001: generate_text(1001, 300).replace(" ", " | "),
    1002: "one two three " * 40,
    1003: generate_text(100, 300),
    1004: generate_text(101, 300) + " and a little more",
    1005: f"{generate_text(1005, 150)} {BENCHMARK_ITEM.replace(' ', ', ', 2)} {generate_text(1006, 150)}",
    1006: f"{generate_text(1007, 300)} password=madeup123",
}
JOBS = (
    jobs.url_verdicts,
    jobs.near_duplicates,
    jobs.secret_spans,
    jobs.toxicity_scores,
    jobs.licence_findings,
    jobs.quality_scores,
    jobs.quality_verdicts,
    jobs.mixture_rates,
    jobs.language_predictions,
    jobs.benchmark_contamination,
    corpus_pipeline.run,
)


def test_each_stage_removes_only_expected_documents(spark, odd_docs, tmp_path):
    texts = {
        doc_id: generate_text(doc_id, 300) for doc_id in range(100, 600)
    } | INJECTED_TEXTS
    rows = [
        (doc_id, text, "north", "b" if doc_id % 5 else "a", len(text))
        for doc_id, text in texts.items()
    ]
    docs = with_conflicting_columns(
        create_small_df(spark, rows, SCHEMAS["documents"])
    ).union(odd_docs)
    labels = [(doc_id, 1, 0) for doc_id in (5, *range(100, 500))]
    create_small_df(spark, labels, SCHEMAS["labels"]).write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    create_small_df(spark, [(1, BENCHMARK_ITEM)], SCHEMAS["benchmark"]).write.parquet(
        f"{tmp_path}/benchmark.parquet"
    )

    removed_ids = {}
    for name, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == odd_docs.dtypes
        stage(spark, docs, str(tmp_path)).write.parquet(f"{tmp_path}/{name}")
        input_docs, docs = docs, spark.read.parquet(f"{tmp_path}/{name}")
        removed_ids[name] = [
            row.doc_id
            for row in input_docs.select("doc_id")
            .exceptAll(docs.select("doc_id"))
            .collect()
        ]

    assert sorted(removed_ids["quality_rules"]) == [0, 1, 2, 3, 4, 1001, 1002]
    assert sorted(removed_ids["near_duplicates"]) == [7, 7, 1003, 1004]
    assert removed_ids["decontamination"] == [1005]
    assert removed_ids["secrets"] == []
    assert (
        input_docs.filter("doc_id = 1006").first().text
        == f"{generate_text(1007, 300)} [REDACTED]"
    )
    source_shares = [
        df.agg(F.count_if(F.col("source") == "a") / F.count("*")).first()[0]
        for df in (input_docs, docs)
    ]
    assert source_shares[1] > 1.3 * source_shares[0]


def test_pipeline_output_excludes_rejected_documents(spark, small_dir):
    mixture = corpus_pipeline.run(spark, small_dir)
    assert mixture.columns == ["doc_id", "text", "lang", "source", "n_chars", "copy"]
    first_copies = mixture.filter("copy = 1")
    assert first_copies.select("text").distinct().count() == first_copies.count() > 100
    assert mixture.join(
        jobs.benchmark_contamination(spark, small_dir).filter("contaminated"), "doc_id"
    ).isEmpty()


def test_all_jobs_handle_empty_tables(spark, empty_corpus_dir):
    assert run_in_parallel(
        spark, lambda job: job(spark, empty_corpus_dir).collect(), JOBS
    ) == [[]] * len(JOBS)


@pytest.mark.parametrize(
    ("max_rows", "max_bytes", "expected"),
    [(30, 10_000, 30), (500, 400, 40), (500, 10_000, 100)],
)
def test_sampling_respects_limits_and_is_independent_of_partitioning(
    spark, max_rows, max_bytes, expected
):
    docs = documents(spark, ["ten bytes."] * 100)
    sample = sample_within_budget(docs, max_rows, max_bytes)
    assert sample.count() == expected
    assert_same_rows(
        sample_within_budget(docs.repartition(7), max_rows, max_bytes), sample
    )
    assert (
        sample_by_hash(docs, 5).collect()
        == sample_by_hash(docs.repartition(7), 5).collect()
    )
