"""Command-line interface: ``python -m tallyrank --help``."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Callable, Sequence
from types import ModuleType

from pyspark.sql import DataFrame

from tallyrank.plans import (
    bibliography,
    evaluation,
    influence,
    link_feed,
    neighbors,
    selection,
    stored_models,
    studies,
    trees,
    updates,
    vote_data,
)
from tallyrank.plans.saved_models import classify_with_saved_model
from tallyrank.session import build_session
from tallyrank.sources.tables import NEW_VOTES
from tallyrank.sources.versioned import VersionedFolder
from tallyrank.streaming import citations, votes

_JOB_MODULES = (
    bibliography,
    link_feed,
    influence,
    updates,
    vote_data,
    neighbors,
    trees,
    stored_models,
    evaluation,
    studies,
    selection,
    citations,
    votes,
)

_FILE_COMMANDS = {
    "citation-network": bibliography.analyze_dump,
    "import-votes": vote_data.import_votes,
    "classifier-study": studies.run_study,
}


def table_jobs(
    modules: Sequence[ModuleType] = _JOB_MODULES,
) -> dict[str, Callable[..., DataFrame]]:
    """Return the jobs that run on a directory of tables, keyed by name."""
    return {
        name: func
        for module in modules
        for name, func in vars(module).items()
        if inspect.isfunction(func)
        and not name.startswith("_")
        and func.__module__ == module.__name__
        and list(inspect.signature(func).parameters)[:2] == ["spark", "data_dir"]
    }


def _docstring_summary(func: Callable[..., DataFrame]) -> str:
    return inspect.getdoc(func).splitlines()[0].replace("`", "")


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="tallyrank", description="Citation and roll-call analytics on Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    for name, func in _FILE_COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=_docstring_summary(func), description=_docstring_summary(func)
        )
        subparser.add_argument("input_path", help="a text file, or a folder of them")
        subparser.add_argument("out_dir", help="the folder for the results")
    classify_parser = subparsers.add_parser(
        "classify", help=_docstring_summary(classify_with_saved_model)
    )
    classify_parser.add_argument(
        "model_path", help="the model folder that a fitting or tuning job wrote"
    )
    classify_parser.add_argument(
        "sheets_path",
        help="vote sheets in Parquet, with the columns of the new_votes table",
    )
    classify_parser.add_argument("out_dir", help="a new folder for the predictions")
    run_parser = subparsers.add_parser(
        "run", help="Run one job on a folder of tables and store its result."
    )
    run_parser.add_argument(
        "job",
        choices=table_jobs(),
        metavar="job",
        help="a name that the list command shows",
    )
    run_parser.add_argument("data_dir", help="the folder of the input tables")
    run_parser.add_argument(
        "out_dir", help="the folder for the result and for whatever else the job writes"
    )
    subparsers.add_parser("list", help="Show the jobs that run on tables.")
    return parser


def run_table_job(job: Callable[..., DataFrame], data_dir: str, out_dir: str) -> str:
    """Run a job, commit its output as the next version under ``result``, and return that version's path."""
    spark = build_session()
    job_kwargs = (
        {"out_dir": out_dir} if "out_dir" in inspect.signature(job).parameters else {}
    )
    results = VersionedFolder(spark, f"{out_dir}/result")
    return results.commit(
        results.next_version(), job(spark, data_dir, **job_kwargs).write.parquet
    )


def main(argv: Sequence[str] | None = None) -> None:
    """Run a CLI command. If arguments are missing, exit with a usage message before starting Spark."""
    args = _parser().parse_args(argv)
    match args.command:
        case "list":
            for name, job in table_jobs().items():
                print(f"{name:<32}{_docstring_summary(job)}")
        case "run":
            print(run_table_job(table_jobs()[args.job], args.data_dir, args.out_dir))
        case "classify":
            spark = build_session()
            votes_df = spark.read.schema(NEW_VOTES.schema).parquet(args.sheets_path)
            classify_with_saved_model(spark, args.model_path, votes_df).write.parquet(
                args.out_dir
            )
        case command:
            _FILE_COMMANDS[command](
                build_session(), args.input_path, args.out_dir
            ).show(truncate=60)
