import pytest
from pyspark.sql import DataFrame

from doorstep.llm.tables import SCHEMAS
from doorstep.workspace import create_small_df
from tests.llm.corpus import make_edge_case_rows, with_conflicting_columns


@pytest.fixture(scope="session")
def odd_docs(spark, tmp_path_factory) -> DataFrame:
    path = str(tmp_path_factory.mktemp("corpus") / "odd")
    with_conflicting_columns(
        create_small_df(spark, make_edge_case_rows(), SCHEMAS["documents"])
    ).repartition(2).write.parquet(path)
    return spark.read.parquet(path)


@pytest.fixture(scope="session")
def no_docs(spark) -> DataFrame:
    return create_small_df(spark, [], SCHEMAS["documents"])


@pytest.fixture(scope="session")
def no_labels(spark) -> DataFrame:
    return create_small_df(spark, [], SCHEMAS["labels"])


@pytest.fixture(scope="session")
def empty_corpus_dir(spark, tmp_path_factory) -> str:
    folder = tmp_path_factory.mktemp("empty-corpus")
    for name, schema in SCHEMAS.items():
        create_small_df(spark, [], schema).write.parquet(f"{folder}/{name}.parquet")
    return str(folder)
