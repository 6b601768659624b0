"""Command-line interface: run a job on a directory of tables, and write or show its result."""

import argparse
import inspect
import logging
from collections.abc import Callable, Mapping, Sequence
from datetime import date

from railtide.catalogue import discover_jobs
from railtide.session import build_session
from railtide.sources.workspace import temporary_results

# Maps the type annotation of a job's keyword-only parameter to its argparse settings.
_ARGPARSE_KWARGS_BY_TYPE = {
    bool: {"action": "store_true"},
    int: {"type": int},
    int | None: {"type": int},
    date: {"type": date.fromisoformat},
    date | None: {"type": date.fromisoformat},
    str | None: {},
    Sequence[int]: {"type": int, "nargs": "+"},
    Sequence[str]: {"nargs": "+"},
}


def build_parser(
    catalogue: Mapping[str, Callable] | None = None,
) -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job, defaulting to the railway jobs."""
    parser = argparse.ArgumentParser(prog="railtide", description=__doc__)
    subparsers = parser.add_subparsers(title="jobs", metavar="JOB", required=True)
    for name, job in (catalogue or discover_jobs()).items():
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        subparser.set_defaults(job=job)
        subparser.add_argument(
            "data_dir", help="the folder that holds the input tables"
        )
        subparser.add_argument(
            "--output", help="a new Parquet folder; without it, a few rows are shown"
        )
        for parameter in inspect.signature(job).parameters.values():
            if parameter.kind is parameter.KEYWORD_ONLY:
                option = f"--{parameter.name.replace('_', '-')}"
                subparser.add_argument(
                    option,
                    default=parameter.default,
                    **_ARGPARSE_KWARGS_BY_TYPE[parameter.annotation],
                )
    return parser


def main(
    argv: Sequence[str] | None = None, catalogue: Mapping[str, Callable] | None = None
) -> None:
    options = vars(build_parser(catalogue).parse_args(argv))
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("railtide").setLevel(logging.INFO)
    job = options.pop("job")
    output_path = options.pop("output")
    spark = build_session(f"railtide {job.__name__}")
    with temporary_results(spark):
        result_df = job(spark, **options)
        if output_path:
            result_df.write.parquet(output_path)
        else:
            result_df.show()


if __name__ == "__main__":
    main()
