"""Tests for the shared checkpoint directory, parallel job execution and the CLI."""

from unittest.mock import Mock

import pytest

from doorstep import cli
from doorstep.concurrency import run_in_parallel
from doorstep.plans.loading import MERGED_ORDERS_SQL
from doorstep.plans.punctuality import ON_TIME_BY_PAYMENT_TYPE_SQL
from doorstep.sources.stored import VersionedTable
from doorstep.workspace import make_unique_path, get_shared_folder
from tests.helpers import assert_matches_sql


def make_session(master, checkpoint_dir):
    session = Mock()
    session.conf.get.return_value = checkpoint_dir
    session.sparkContext.master = master
    session.sparkContext.getCheckpointDir.return_value = None
    return session


def test_working_paths_are_unique_and_under_configured_checkpoint_dir():
    session = make_session("yarn", "hdfs://cluster/shared/")
    paths = {make_unique_path(session, "job") for _ in range(2)}
    assert len(paths) == 2
    assert all(path.startswith("hdfs://cluster/shared/job-") for path in paths)
    session.sparkContext.setCheckpointDir.assert_called_with("hdfs://cluster/shared/")


@pytest.mark.parametrize(
    "master", ["yarn", "spark://host:7077", "local-cluster[2,1,1024]"]
)
def test_cluster_session_requires_checkpoint_dir(master):
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(make_session(master, None))


def test_local_session_gets_default_checkpoint_dir():
    session = make_session("local[4]", None)
    checkpoint_dir = get_shared_folder(session)
    session.sparkContext.setCheckpointDir.assert_called_once_with(checkpoint_dir)


def test_parallel_jobs_preserve_result_order_and_inherit_local_properties(spark):
    sc = spark.sparkContext
    sc.setLocalProperty("team", "logistics")
    try:
        results = run_in_parallel(
            spark, lambda n: (n, sc.getLocalProperty("team")), range(20)
        )
    finally:
        sc.setLocalProperty("team", None)
    assert results == [(n, "logistics") for n in range(20)]


def test_parallel_job_exception_propagates_to_caller(spark):
    with pytest.raises(ZeroDivisionError):
        run_in_parallel(spark, lambda n: 1 / n, [2, 0, 1])


@pytest.mark.parametrize(
    ("job", "statement"),
    [
        ("punctuality.on_time_by_payment_type", ON_TIME_BY_PAYMENT_TYPE_SQL),
        ("loading.upsert_orders", MERGED_ORDERS_SQL),
    ],
    ids=["report", "stored table"],
)
def test_job_command_writes_and_prints_result(
    spark, small_dir, tmp_path, capsys, job, statement
):
    cli.main(["job", job, small_dir, str(tmp_path)], spark)

    result_df = VersionedTable(spark, str(tmp_path / "result")).read()
    assert_matches_sql(result_df, small_dir, statement)
    assert result_df.columns[0] in capsys.readouterr().out


def test_job_command_forwards_forest_depth(spark, small_dir, tmp_path):
    cli.main(
        [
            "job",
            "training.forest_feature_importance",
            small_dir,
            str(tmp_path),
            "--forest-depth",
            "0",
        ],
        spark,
    )
    assert {
        row.importance
        for row in VersionedTable(spark, str(tmp_path / "result")).read().collect()
    } == {0}


def test_unknown_job_error_includes_job_name(capsys):
    with pytest.raises(SystemExit):
        cli.main(["job", "features.nothing", "in", "out"])
    assert "no job features.nothing" in capsys.readouterr().err
