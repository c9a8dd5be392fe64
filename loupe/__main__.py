"""Run a job from the command line: ``python -m loupe <job> <data_dir> [options]``."""

import argparse
import inspect
from collections.abc import Callable, Mapping, Sequence
from typing import get_args

from loupe.catalog import JOBS
from loupe.errors import LoupeError
from loupe.runtime import build_session
from loupe.sources.sinks import write_table


def build_parser(jobs: Mapping[str, Callable] = JOBS) -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job, deriving its options from the job's keyword parameters."""
    parser = argparse.ArgumentParser(
        prog="loupe",
        description="Data quality, statistics and modelling jobs on Spark.",
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="job")
    for name, job in jobs.items():
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name,
            help=description.splitlines()[0].replace("%", "%%"),
            description=description,
        )
        subparser.add_argument("data_dir", help="the folder of Parquet tables")
        subparser.add_argument(
            "--result",
            help="write the result as a Parquet table here, instead of showing its top",
        )
        for parameter in list(inspect.signature(job).parameters.values())[2:]:
            arg_type, *_ = get_args(parameter.annotation) or [parameter.annotation]
            arg_kwargs = (
                {"action": "store_true"}
                if arg_type is bool
                else {"type": arg_type, "help": "default: %(default)s"}
            )
            subparser.add_argument(
                "--" + parameter.name.replace("_", "-"),
                default=parameter.default,
                **arg_kwargs,
            )
    return parser


def main(
    argv: Sequence[str] | None = None, jobs: Mapping[str, Callable] = JOBS
) -> None:
    """Parse the command-line arguments and run the selected job."""
    options = vars(build_parser(jobs).parse_args(argv))
    job_name = options.pop("job")
    output_path = options.pop("result")
    try:
        result_df = jobs[job_name](build_session(job_name), **options)
    except LoupeError as exc:
        raise SystemExit(f"{job_name}: {exc}") from exc
    if output_path:
        write_table(result_df, output_path)
    else:
        result_df.show(truncate=40)


if __name__ == "__main__":
    main()
