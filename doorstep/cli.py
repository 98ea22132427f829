"""The command line: run the whole experiment from CSV files, import branch files, or run one job on Parquet tables."""

import argparse
import importlib
import inspect
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from doorstep.models.classifiers import FULL_DEPTH, standard_classifiers
from doorstep.models.experiment import run_experiment
from doorstep.operators.sampling import SEED, TEST_FRACTION
from doorstep.session import build_session
from doorstep.sources.branch_folder import import_branch_folder
from doorstep.sources.csv_catalog import names_between
from doorstep.sources.stored import VersionedTable


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run a command and print the first rows of its result. Builds a session if ``spark`` is not given."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("doorstep").setLevel(logging.INFO)
    args.command(spark or build_session(args.master, dict(args.conf)), args).show(
        truncate=False
    )


def _run_experiment_command(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    return run_experiment(
        spark,
        args.data_dir,
        args.out_dir,
        args.test_share,
        args.seed,
        fallback_dir=args.fallback_dir,
        file_names=names_between(args.prefix, args.suffix) | dict(args.file),
        classifiers=standard_classifiers(args.seed, args.forest_depth),
        resume=args.resume,
    )


def _run_import_command(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    return import_branch_folder(
        spark, args.folder, args.out_dir, args.prefix, args.suffix
    )


def _run_job_command(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    supported_options = inspect.signature(args.job).parameters.keys() & {
        "out_dir",
        "forest_depth",
    }
    result_df = args.job(
        spark,
        args.data_dir,
        **{name: getattr(args, name) for name in supported_options},
    )
    result_table = VersionedTable(spark, f"{args.out_dir}/result")
    result_table.replace(result_df)
    return result_table.read()


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="doorstep", description=__doc__)
    parser.add_argument(
        "--master", help="where Spark runs; leave it out under spark-submit"
    )
    parser.add_argument(
        "--conf",
        type=_parse_key_value,
        action="append",
        default=[],
        metavar="KEY=VALUE",
        help="a Spark setting",
    )
    subparsers = parser.add_subparsers(required=True)

    experiment_parser = subparsers.add_parser(
        "experiment", help="train and compare the classifiers on a CSV export"
    )
    experiment_parser.set_defaults(command=_run_experiment_command)
    experiment_parser.add_argument(
        "data_dir", help="the folder with the nine CSV files"
    )
    experiment_parser.add_argument(
        "out_dir", help="the folder for reports and finished fits"
    )
    experiment_parser.add_argument("--test-share", type=float, default=TEST_FRACTION)
    experiment_parser.add_argument("--seed", type=int, default=SEED)
    experiment_parser.add_argument(
        "--fallback-dir", help="where to look for files that the data folder lacks"
    )
    experiment_parser.add_argument(
        "--file",
        type=_parse_key_value,
        action="append",
        default=[],
        metavar="TABLE=NAME",
        help="a file not called TABLE.csv",
    )
    experiment_parser.add_argument(
        "--resume",
        action="store_true",
        help="finish the latest run instead of starting one",
    )

    job_parser = subparsers.add_parser(
        "job", help="run one job and store its result in OUT_DIR/result"
    )
    job_parser.set_defaults(command=_run_job_command)
    job_parser.add_argument(
        "job",
        type=_find_job,
        help="a module and function in doorstep.plans: features.order_features",
    )
    job_parser.add_argument("data_dir", help="the folder with the Parquet tables")
    job_parser.add_argument(
        "out_dir", help="the folder for the result and whatever else the job stores"
    )

    import_parser = subparsers.add_parser(
        "import", help="load a folder of the branch shops' CSV files into typed tables"
    )
    import_parser.set_defaults(command=_run_import_command)
    import_parser.add_argument("folder", help="the folder with the files")
    import_parser.add_argument(
        "out_dir", help="the folder for the tables and their quarantine"
    )

    for subparser in (experiment_parser, import_parser):
        subparser.add_argument(
            "--prefix",
            default="",
            help="what the file names have before the table's name",
        )
        subparser.add_argument(
            "--suffix", default=".csv", help="what the file names end in"
        )
    for subparser in (experiment_parser, job_parser):
        subparser.add_argument(
            "--forest-depth",
            type=int,
            default=FULL_DEPTH,
            help="how deep a random forest may grow",
        )
    return parser


def _parse_key_value(text: str) -> tuple[str, str]:
    key, value = text.split("=", 1)
    return key, value


def _find_job(name: str) -> Callable[..., DataFrame]:
    module_name, _, function_name = name.partition(".")
    try:
        return getattr(
            importlib.import_module(f"doorstep.plans.{module_name}"), function_name
        )
    except (ModuleNotFoundError, AttributeError) as error:
        raise argparse.ArgumentTypeError(f"there is no job {name}") from error
