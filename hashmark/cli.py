"""Command-line interface for listing and running jobs."""

from __future__ import annotations

import argparse
import inspect
import json
import logging
from collections.abc import Sequence
from itertools import groupby

from hashmark.plans import Job, all_jobs
from hashmark.session import build_session


def main(argv: Sequence[str] | None = None) -> None:
    """Run the CLI with ``argv``, which defaults to the process arguments."""
    run_command("hashmark", "College football analytics.", all_jobs(), argv)


def run_command(
    program: str, description: str, jobs: dict[str, Job], argv: Sequence[str] | None
) -> None:
    """Parse the arguments, then list the given jobs or run the selected one."""
    parser = _build_parser(program, description)
    args = parser.parse_args(argv)
    if args.command == "list":
        print(_format_job_list(jobs))
        return
    if args.job not in jobs:
        parser.error(f"there is no job named {args.job}; see '{program} list'")
    job = jobs[args.job]
    parameters = dict(args.parameters)
    try:
        inspect.signature(job).bind(None, args.data_dir, **parameters)
    except TypeError as error:
        parser.error(f"{args.job} {error}")

    logging.basicConfig(format="%(message)s")
    logging.getLogger("hashmark").setLevel(logging.INFO)
    result = job(build_session(args.master), args.data_dir, **parameters)
    if args.save:
        result.write.parquet(args.save)
    else:
        result.show(args.rows)


def _build_parser(program: str, description: str) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog=program, description=description)
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="list the jobs and their parameters")
    run_parser = subparsers.add_parser("run", help="run a job")
    run_parser.add_argument("job")
    run_parser.add_argument("data_dir", help="the folder that holds the input tables")
    run_parser.add_argument(
        "parameters",
        nargs="*",
        type=_parameter,
        metavar="name=value",
        help="a parameter of the job; the value is read as JSON if it is JSON, and else as text",
    )
    run_parser.add_argument(
        "--save", metavar="FOLDER", help="write the result to a new Parquet folder"
    )
    run_parser.add_argument(
        "--rows", type=int, default=20, help="how many rows to show otherwise"
    )
    run_parser.add_argument(
        "--master", help="the Spark master, unless spark-submit sets it"
    )
    return parser


def _parameter(text: str) -> tuple[str, object]:
    name, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"expected name=value, not {text}")
    try:
        return name, json.loads(value)
    except json.JSONDecodeError:
        return name, value


def _format_job_list(jobs: dict[str, Job]) -> str:
    lines = []
    for module_name, module_jobs in groupby(
        jobs.values(), lambda job: job.__module__.rpartition(".")[2]
    ):
        lines.append(f"\n{module_name}")
        for job in module_jobs:
            _, _, *parameters = inspect.signature(job).parameters.values()
            formatted_params = ", ".join(
                str(p.replace(annotation=p.empty)) for p in parameters
            )
            lines.append(
                f"  {job.__name__}({formatted_params})\n      {inspect.getdoc(job).splitlines()[0]}"
            )
    return "\n".join(lines).lstrip()
