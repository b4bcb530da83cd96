"""The command line: list the jobs, or run one over a data folder."""

import argparse
import inspect
import sys
from collections.abc import Callable, Mapping, Sequence
from datetime import date
from typing import get_args

from balancete.jobs import JOBS
from balancete.session import build_session
from balancete.sinks.outputs import Outputs


def _job_description(job: Callable) -> str:
    return inspect.getdoc(job).splitlines()[0]


def _job_parameters(job: Callable) -> list[inspect.Parameter]:
    """Return the job-specific parameters, excluding the session and the input and output directories."""
    _session, _data_dir, *parameters = inspect.signature(job).parameters.values()
    return [parameter for parameter in parameters if parameter.name != "output_dir"]


def _build_parser(
    jobs: Mapping[str, Callable], program: str
) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog=program, description=__doc__)
    commands = parser.add_subparsers(dest="command", required=True)
    commands.add_parser("list", help="list the jobs")
    run_parser = commands.add_parser(
        "run", help="run a job and show the start of its result"
    )
    job_parsers = run_parser.add_subparsers(dest="job", required=True, metavar="job")
    for name, job in jobs.items():
        job_parser = job_parsers.add_parser(name, description=_job_description(job))
        job_parser.add_argument(
            "data_dir", help="the folder that holds the input tables"
        )
        job_parser.add_argument(
            "--output",
            help="the folder for the job's files and for its result, the table 'result'",
        )
        job_parser.add_argument(
            "--show",
            type=int,
            default=20,
            metavar="ROWS",
            help="how many rows to print",
        )
        job_parser.add_argument(
            "--master", help="the Spark master, unless spark-submit names one"
        )
        for option in _job_parameters(job):
            arg_type, *_ = get_args(option.annotation) or [option.annotation]
            flag = f"--{option.name.replace('_', '-')}"
            job_parser.add_argument(
                flag,
                type=date.fromisoformat if arg_type is date else arg_type,
                default=option.default,
            )
    return parser


def main(
    argv: Sequence[str] | None = None,
    jobs: Mapping[str, Callable] = JOBS,
    program: str = "balancete",
) -> None:
    """Parse ``argv`` (the process arguments by default), then list ``jobs`` or run the selected one."""
    arguments = _build_parser(jobs, program).parse_args(argv)
    if arguments.command == "list":
        sys.stdout.write(
            "".join(f"{name:32}{_job_description(job)}\n" for name, job in jobs.items())
        )
        return

    spark = build_session(arguments.master)
    job = jobs[arguments.job]
    outputs = Outputs(spark, arguments.output)
    options = {
        option.name: getattr(arguments, option.name) for option in _job_parameters(job)
    }
    if "output_dir" in inspect.signature(job).parameters:
        options["output_dir"] = outputs.folder.uri
    outputs.write_table("result", job(spark, arguments.data_dir, **options)).show(
        arguments.show, truncate=60
    )
    print(f"Outputs are in {outputs.folder.uri}")
