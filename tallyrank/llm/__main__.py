"""Command-line interface for the corpus operators: ``python -m tallyrank.llm --help``."""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from tallyrank.cli import run_table_job, table_jobs
from tallyrank.llm import jobs
from tallyrank.llm.fixity import Manifest, audit_replicas
from tallyrank.scratch import write_table
from tallyrank.session import build_session


def main(argv: Sequence[str] | None = None) -> int:
    """Run a subcommand and return its exit code, which is 1 if an audit finds a fault."""
    corpus_jobs = table_jobs([jobs])
    parser = argparse.ArgumentParser(
        prog="tallyrank.llm", description="Corpus preparation on Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    run_parser = subparsers.add_parser(
        "run", help="Run one job on a folder of tables and store its result."
    )
    run_parser.add_argument("job", choices=corpus_jobs)
    run_parser.add_argument("data_dir", help="the folder of the input tables")
    run_parser.add_argument(
        "out_dir", help="the folder for the result and for whatever else the job writes"
    )
    audit_parser = subparsers.add_parser(
        "audit", help="Compare replicas of WARC archives and locate their damage."
    )
    audit_parser.add_argument(
        "replicas",
        nargs="+",
        help="the folders of the replicas, the most trusted first",
    )
    audit_parser.add_argument(
        "out_dir", help="a new folder for the manifests and the faults"
    )
    args = parser.parse_args(argv)

    if args.command == "run":
        print(run_table_job(corpus_jobs[args.job], args.data_dir, args.out_dir))
        return 0
    spark, out_dir = build_session(), args.out_dir
    manifests = {
        replica_dir: Manifest.build(
            spark, replica_dir, f"{out_dir}/manifest-{replica_no}"
        )
        for replica_no, replica_dir in enumerate(args.replicas)
    }
    faults_df = write_table(audit_replicas(manifests), f"{out_dir}/faults")
    faults_df.show(truncate=60)
    return 0 if faults_df.isEmpty() else 1


if __name__ == "__main__":
    raise SystemExit(main())
