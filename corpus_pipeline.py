"""Five-stage pipeline that turns raw documents into a training mixture. This module belongs to ``doorstep.llm``.

Each stage takes a session, the previous stage's output, and the input table directory. All stages require
``doc_id`` and ``text``, and the last also requires ``lang`` and ``source``; other columns pass through. Texts are
never truncated, ids may be null, and empty input produces empty output. Duplicate rows are treated identically,
except in the second stage, which keeps only one of them.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from doorstep.llm.decontamination import drop_contaminated
from doorstep.llm.jobs import fit_language_domain_model, fit_trusted_log_ratios
from doorstep.llm.mixing import sample_mixture
from doorstep.llm.near_duplicates import drop_near_duplicates
from doorstep.llm.quality_rules import drop_low_quality
from doorstep.llm.secrets import redact_secrets
from doorstep.llm.tables import read_table
from doorstep.session import build_session
from doorstep.workspace import make_unique_path


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are too short, repetitive or unlike the trusted set, including all null or empty texts."""
    return drop_low_quality(
        docs, fit_trusted_log_ratios(docs, read_table(spark, sf_dir, "labels"))
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate at 80 percent similarity, keeping the smallest id per cluster. Texts without words are always kept."""
    return drop_near_duplicates(docs, percent=80)


def remove_benchmark_text(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark passage. Null and empty texts are kept."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def remove_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace every secret with a placeholder. No rows are dropped, and null texts stay null."""
    return redact_secrets(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample and upsample documents to rebalance sources and languages, numbering the copies in ``copy``.

    Texts without words are dropped. A null source counts as its own source, and a null language is inferred like any other.
    """
    return sample_mixture(docs, fit_language_domain_model(docs))


STAGES = [
    ("quality_rules", filter_by_quality),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_benchmark_text),
    ("secrets", remove_secrets),
    ("mixing", mix_sources),
]


def run(spark: SparkSession, sf_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir`` and return the training mixture.

    Each stage writes Parquet to ``out_dir/<stage name>``. ``out_dir`` defaults to a new directory in the shared workspace.
    """
    docs = read_table(spark, sf_dir, "documents")
    output_root = out_dir or make_unique_path(spark, "corpus")
    for stage_name, stage in STAGES:
        stage_df = stage(spark, docs, sf_dir)
        stage_df.write.parquet(f"{output_root}/{stage_name}")
        docs = spark.read.schema(stage_df.schema).parquet(f"{output_root}/{stage_name}")
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Turn raw documents into a training mixture."
    )
    parser.add_argument(
        "data_dir",
        help="the folder with the Parquet tables documents, labels and benchmark",
    )
    parser.add_argument("out_dir", help="a new folder for each stage's result")
    args = parser.parse_args()
    print(
        f"The mixture has {run(build_session(), args.data_dir, args.out_dir).count()} rows"
    )
