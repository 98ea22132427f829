"""Synthetic texts and tables for testing the corpus operators."""

import random
import re
from collections.abc import Iterable

import duckdb
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from doorstep.llm.tables import SCHEMAS
from doorstep.workspace import create_small_df

# Syllables for two synthetic languages.
SYLLABLES = {
    "north": "th an er on re in ed nd ha at en es of or nt ea ti st".split(),
    "south": "ci ón que ll ña do ra mi bo ga ja ez ue ar co ta lu pu".split(),
}
# Column names that the operators use themselves, for testing name collisions.
CONFLICTING_COLUMNS = (
    "score rate copies copy kept node other digest text_hash matches features probability label host path slot row "
    "row_key own sketch guess found findings n_words log_ratio secrets tokens suffix toxic quality domain"
).split()


def generate_text(seed: int, n_words: int = 120, language: str = "north") -> str:
    """Generate sentences of synthetic words with occasional line breaks."""
    rng = random.Random(seed)
    words = (
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 3)))
        for _ in range(n_words)
    )
    return "".join(
        word + rng.choices([" ", ", ", ". ", ".\n"], [40, 3, 4, 1])[0] for word in words
    ).rstrip()


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Build a documents DataFrame with sequential IDs starting at 0."""
    return create_small_df(
        spark, enumerate(texts), "doc_id bigint, text string"
    ).repartition(3)


def make_edge_case_rows() -> list[tuple]:
    """Return rows covering nulls in each column, empty to very long texts, and three copies of one row."""
    rows = [
        (0, None, "north", "a"),
        (1, "", None, "a"),
        (2, " \t\r\n\x0b\x0c", "north", None),
        (3, "12 34 !?", "south", ""),
        (4, "😀 İstanbul ẞ a\u00a0b \x00 \u2028 end\r", "south", "b"),
        (5, generate_text(5, 250_000), "north", "b"),
        (None, generate_text(6), "north", "a"),
        (-8, generate_text(8, language="south"), "south", "b"),
        *[(7, generate_text(7), "north", "a")] * 3,
    ]
    return [(*row, None if row[0] == 3 else len(row[1] or "")) for row in rows]


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {name: F.lit("mine") for name in CONFLICTING_COLUMNS if name not in df.columns}
    )


def collect_by_id(df: DataFrame) -> dict:
    return {row[0]: row for row in df.collect()}


def run_sql(data_dir: str, statement: str) -> list[tuple]:
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.execute(
                f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{data_dir}/{name}.parquet')"
            )
        return connection.execute(statement).fetchall()


def physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
