"""Command-line interface to refresh the published tables, run a job, list jobs, or locate a stored table."""

import argparse
import inspect
import json
import logging
import sys
from collections.abc import Sequence
from datetime import date
from typing import get_args

from caderneta import rules
from caderneta.catalog import Job, get_all_jobs
from caderneta.errors import (
    ConcurrentWriteError,
    FeedError,
    IncompleteErasureError,
    MissingTableError,
)
from caderneta.plans.reports.refresh import REFRESH_JOBS, refresh_reports
from caderneta.session import build_session
from caderneta.sources.feeds import read_table
from caderneta.sources.landing import Layout
from caderneta.sources.stored import StoredTable, write_dataset

# Maps a job parameter's type annotation to its `add_argument` options.
_ARGPARSE_KWARGS_BY_TYPE = {
    bool: {"action": "store_true"},
    int: {"type": int},
    int | None: {"type": int},
    float: {"type": float},
    str: {},
    str | None: {},
    date: {"type": date.fromisoformat, "metavar": "YYYY-MM-DD"},
    Sequence[str]: {"nargs": "+"},
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run a command, exiting with a one-line message on data errors."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    try:
        options.command(options)
    except (
        FeedError,
        MissingTableError,
        ConcurrentWriteError,
        IncompleteErasureError,
    ) as error:
        sys.exit(f"caderneta: {error}")


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="caderneta", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="COMMAND")
    commands.add_parser("list", help="list the jobs and what each is for").set_defaults(
        command=_list_command
    )

    refresh = commands.add_parser(
        "refresh", help="publish the eight tables from a landing folder"
    )
    refresh.set_defaults(command=_refresh_command)
    refresh.add_argument("--landing", required=True, help="folder of landed responses")
    refresh.add_argument("--out", required=True, help="folder of the published tables")
    branch_group = refresh.add_mutually_exclusive_group(required=True)
    branch_group.add_argument(
        "--branch",
        action="append",
        type=_parse_branch,
        metavar="CODE=LABEL",
        help="may be repeated",
    )
    branch_group.add_argument(
        "--branches-in", metavar="FOLDER", help="folder that holds branches.parquet"
    )
    refresh.add_argument(
        "--jobs", nargs="+", choices=list(REFRESH_JOBS), default=list(REFRESH_JOBS)
    )
    refresh.add_argument(
        "--run-id", help="repeat the id of a stopped refresh to finish it"
    )
    refresh.add_argument(
        "--since", **_ARGPARSE_KWARGS_BY_TYPE[date], help="ignore runs before this date"
    )
    refresh.add_argument(
        "--default-account",
        default=rules.DEFAULT_ACCOUNT,
        help="for payments that name none",
    )
    refresh.add_argument(
        "--payment-dates",
        nargs=2,
        **_ARGPARSE_KWARGS_BY_TYPE[date],
        help="first and last day of the payments",
    )
    refresh.add_argument(
        "--sort-payments",
        action="store_true",
        help="export payments in descending order of code",
    )
    refresh.add_argument(
        "--in-order", action="store_true", help="run the jobs one after another"
    )
    refresh.add_argument("--layout", choices=get_args(Layout), default="bundles")
    refresh.add_argument(
        "--strict",
        action="store_true",
        help="fail on bad input instead of setting it aside",
    )

    jobs = commands.add_parser(
        "run", help="run one job over raw tables"
    ).add_subparsers(required=True, metavar="JOB")
    for name, job in get_all_jobs().items():
        run = jobs.add_parser(name, description=inspect.getdoc(job))
        run.set_defaults(command=_run_command, job=job, job_name=name)
        run.add_argument("--data", required=True, help="folder of the raw tables")
        run.add_argument(
            "--out",
            help="folder for the job's tables and its result; without it, a few rows are shown",
        )
        for parameter in _get_job_parameters(job):
            flag = "--" + parameter.name.replace("_", "-")
            default = parameter.default
            run.add_argument(
                flag,
                default=default,
                help="default: %(default)s",
                **_ARGPARSE_KWARGS_BY_TYPE[parameter.annotation],
            )

    locate = commands.add_parser(
        "locate", help="say where a stored table's current files are"
    )
    locate.set_defaults(command=_locate_command)
    locate.add_argument("table")
    locate.add_argument("--out", required=True, help="folder of the stored tables")
    return parser


def _parse_branch(text: str) -> tuple[int, str]:
    code, label = text.split("=", 1)
    return int(code), label


def _get_job_parameters(job: Job) -> list[inspect.Parameter]:
    parameters = inspect.signature(job).parameters.values()
    return [
        parameter
        for parameter in parameters
        if parameter.name not in ("spark", "data_dir", "out_dir")
    ]


def _list_command(_options: argparse.Namespace) -> None:
    for name, job in get_all_jobs().items():
        print(f"{name:32} {inspect.getdoc(job).splitlines()[0]}")


def _refresh_command(options: argparse.Namespace) -> None:
    spark = build_session()
    branches = (
        dict(options.branch)
        if options.branch
        else read_table(spark, options.branches_in, "branches")
    )
    option_names = "jobs run_id strict layout since in_order default_account payment_dates sort_payments".split()
    refresh_kwargs = {name: getattr(options, name) for name in option_names}
    executed_jobs = refresh_reports(
        spark, options.landing, options.out, branches, **refresh_kwargs
    )
    print(f"Ran: {', '.join(executed_jobs) or 'nothing, as all jobs had finished'}")


def _run_command(options: argparse.Namespace) -> None:
    job_kwargs = {
        parameter.name: getattr(options, parameter.name)
        for parameter in _get_job_parameters(options.job)
    }
    if "out_dir" in inspect.signature(options.job).parameters:
        job_kwargs["out_dir"] = options.out
    result_df = options.job(build_session(), options.data, **job_kwargs)
    if options.out:
        print(
            f"Stored: {write_dataset(result_df, options.out, f'results/{options.job_name}').name}"
        )
    else:
        result_df.show()


def _locate_command(options: argparse.Namespace) -> None:
    table = StoredTable(build_session(), options.out, options.table)
    metadata = {
        "columns": table.schema.names,
        "version": table.current.version,
        "parquet": [table.path(folder) for folder in table.current.parts.values()],
        "csv": table.current.export and table.path(table.current.export),
        "unused": table.unused_folders(),
    }
    print(json.dumps(metadata, indent=2, ensure_ascii=False))
