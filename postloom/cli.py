"""Run any job from the command line."""

import argparse
import inspect
import json
import logging
from collections.abc import Mapping, Sequence

from postloom.catalog import Job, get_all_jobs
from postloom.session import build_session


def _add_job_subcommand(subparsers, name: str, job: Job) -> None:
    """Add a subcommand with an option per keyword-only job parameter. Non-string options are parsed as JSON."""
    description = inspect.getdoc(job)
    parser = subparsers.add_parser(
        name, help=description.splitlines()[0], description=description
    )
    parser.add_argument(
        "data_dir", help="folder with the input tables, each as <table>.parquet"
    )
    parser.add_argument(
        "--save", metavar="PATH", help="write the result to this new Parquet folder"
    )
    parser.add_argument(
        "--show",
        metavar="ROWS",
        type=int,
        default=20,
        help="rows to print when not saving",
    )
    for parameter in inspect.signature(job).parameters.values():
        if parameter.kind is parameter.KEYWORD_ONLY:
            is_text = parameter.annotation in (str, str | None)
            required = parameter.default is parameter.empty
            parser.add_argument(
                f"--{parameter.name.replace('_', '-')}",
                type=str if is_text else json.loads,
                metavar="TEXT" if is_text else "JSON",
                required=required,
                default=argparse.SUPPRESS,
                help=(
                    None
                    if required or parameter.default is None
                    else f"default: {json.dumps(parameter.default)}"
                ),
            )
    parser.set_defaults(job=job)


def main(
    argv: Sequence[str] | None = None, jobs: Mapping[str, Job] | None = None
) -> None:
    parser = argparse.ArgumentParser(
        prog="postloom", description="Run one job on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for name, job in (jobs or get_all_jobs()).items():
        _add_job_subcommand(subparsers, name, job)
    options = vars(parser.parse_args(argv))
    job = options.pop("job")
    output_path = options.pop("save")
    num_rows = options.pop("show")

    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("postloom").setLevel(logging.INFO)
    result = job(build_session(f"postloom {job.__name__}"), **options)
    if output_path:
        result.write.parquet(output_path)
    else:
        result.show(num_rows, truncate=60)
