"""Run one of the warehouse jobs: ``python -m dimledger run JOB DATA_DIR [--out DIR]``."""

from __future__ import annotations

import argparse
import inspect
import logging
import sys
from collections.abc import Sequence
from datetime import datetime

from dimledger.jobs import get_all_jobs
from dimledger.session import build_session
from dimledger.sources.table import VersionedTable


def main(argv: Sequence[str] | None = None) -> None:
    jobs = get_all_jobs()
    parser = argparse.ArgumentParser(
        prog="dimledger", description="Slowly changing dimensions."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="list the jobs")
    run_parser = subparsers.add_parser(
        "run", help="run a job and show the first rows of its result"
    )
    run_parser.add_argument("job", choices=jobs, metavar="JOB")
    run_parser.add_argument(
        "data_dir", metavar="DATA_DIR", help="the folder of the input tables"
    )
    run_parser.add_argument(
        "--out", metavar="DIR", help="the table in which to keep the result"
    )
    run_parser.add_argument(
        "--at", type=datetime.fromisoformat, help="the moment, for jobs that take one"
    )
    args = parser.parse_args(argv)

    if args.command == "list":
        summaries = {
            name: inspect.getdoc(job).splitlines()[0] for name, job in jobs.items()
        }
        sys.stdout.write(
            "".join(f"{name}: {summary}\n" for name, summary in summaries.items())
        )
        return

    job = jobs[args.job]
    job_params = inspect.signature(job).parameters
    if args.at and "at" not in job_params:
        parser.error(f"{args.job} does not take --at")
    cli_options = {"out_dir": args.out, "at": args.at}
    job_kwargs = {
        name: value
        for name, value in cli_options.items()
        if value and name in job_params
    }

    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("dimledger").setLevel(logging.INFO)
    spark = build_session(f"dimledger {args.job}")
    result_df = job(spark, args.data_dir, **job_kwargs)
    if args.out and "out_dir" not in job_params:
        result_df = VersionedTable(spark, args.out).replace(result_df)
    result_df.show()


if __name__ == "__main__":
    main()
