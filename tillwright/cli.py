"""Command-line interface: ``python -m tillwright JOB DATA_DIR [options]``."""

import argparse
import inspect
import logging
import sys
import typing
from collections.abc import Callable, Sequence
from datetime import date

from tillwright.errors import JobError
from tillwright.jobs import JOBS
from tillwright.session import build_session
from tillwright.sources.scratch import temporary_steps


def _add_job_options(parser: argparse.ArgumentParser, job: Callable) -> None:
    """Expose each of the job's optional parameters as a CLI option of the same name."""
    for parameter in inspect.signature(job, eval_str=True).parameters.values():
        if parameter.default is inspect.Parameter.empty:
            continue
        flag = "--" + parameter.name.replace("_", "-")
        param_type, *_ = typing.get_args(parameter.annotation) or [parameter.annotation]
        if param_type is bool:
            parser.add_argument(flag, action="store_true")
        else:
            converter = date.fromisoformat if param_type is date else param_type
            parser.add_argument(
                flag,
                type=converter,
                default=parameter.default,
                help="default: %(default)s",
            )


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="tillwright", description="Run one job on a folder of Parquet tables."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in sorted(JOBS.items()):
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        subparser.add_argument("data_dir", help="the folder that holds <table>.parquet")
        subparser.add_argument(
            "--master", help="where Spark runs, if spark-submit does not say"
        )
        subparser.add_argument(
            "--save",
            metavar="PATH",
            help="write the result to this new folder instead of showing it",
        )
        _add_job_options(subparser, job)
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run the job specified on the command line and return the exit code."""
    options = vars(build_parser().parse_args(argv))
    job_name, master, save_path = (
        options.pop(key) for key in ("job", "master", "save")
    )
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    logging.getLogger("tillwright").setLevel(logging.INFO)
    try:
        with temporary_steps():
            result_df = JOBS[job_name](build_session(master), **options)
            if save_path:
                result_df.write.parquet(save_path)
            else:
                result_df.show(truncate=False)
    except JobError as error:
        print(f"{job_name}: {error}", file=sys.stderr)
        return 1
    return 0
