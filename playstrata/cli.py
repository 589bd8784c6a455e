"""Command-line interface: ``python -m playstrata JOB [options]``.

Each job is exposed as a subcommand, with its keyword arguments as options.
"""

import argparse
import dataclasses
import inspect
import logging
import sys
import typing
from collections.abc import Callable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame

from playstrata.plans import (
    audiences,
    estimates,
    experiments,
    features,
    franchise_reports,
    logs,
    model_steps,
    monitoring,
    persona_reports,
    scoring,
    titles,
    training,
)
from playstrata.session import build_session
from playstrata.sources.tables import DEFAULT_FILE_NAMES, Inputs
from playstrata.streaming import centroids, feed, requests, retraining

JOB_MODULES = (
    logs,
    features,
    training,
    model_steps,
    scoring,
    persona_reports,
    franchise_reports,
    audiences,
    titles,
    experiments,
    monitoring,
    estimates,
    requests,
    feed,
    centroids,
    retraining,
)

Job = Callable[..., DataFrame]


def get_jobs() -> dict[str, Job]:
    """Return all jobs, keyed by name."""
    return {
        name: member
        for module in JOB_MODULES
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }


def build_parser() -> argparse.ArgumentParser:
    common_parser = argparse.ArgumentParser(add_help=False)
    input_group = common_parser.add_argument_group(
        "inputs (a job opens only those it needs)"
    )
    input_group.add_argument(
        "--data", dest="folder", help="folder with tables under the standard names"
    )
    for name, file_name in DEFAULT_FILE_NAMES.items():
        input_group.add_argument(
            _to_cli_flag(name), metavar="PATH", help=f"default: FOLDER/{file_name}"
        )
    input_group.add_argument(
        "--model-name", default=Inputs.model_name, help="registry row or version"
    )
    input_group.add_argument(
        "--players", metavar="PATH", help="labelled players written by score_log"
    )
    run_group = common_parser.add_argument_group("run")
    run_group.add_argument(
        "--master", help="Spark master; leave it out under spark-submit"
    )
    run_group.add_argument(
        "--save", metavar="PATH", help="write the returned table as new Parquet"
    )
    run_group.add_argument(
        "--show", type=int, default=50, metavar="N", help="rows to print otherwise"
    )

    parser = argparse.ArgumentParser(
        prog="playstrata", description="Player segmentation on Spark."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in get_jobs().items():
        description = inspect.getdoc(job).replace("``", "")
        job_parser = subparsers.add_parser(
            name,
            parents=[common_parser],
            help=description.splitlines()[0],
            description=description,
        )
        for option in _get_job_options(job):
            if dataclasses.is_dataclass(option.default):
                for field in dataclasses.fields(option.default):
                    _add_option(job_parser, field.name, field.type, field.default)
            else:
                _add_option(job_parser, option.name, option.annotation, option.default)
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one job. Print an error and return 1 if an input is missing or invalid."""
    args = vars(build_parser().parse_args(argv))
    job = get_jobs()[args["job"]]
    logging.basicConfig(format="playstrata: %(message)s")
    logging.getLogger("playstrata").setLevel(logging.INFO)
    try:
        options = {
            option.name: (
                _build_settings(type(option.default), args)
                if dataclasses.is_dataclass(option.default)
                else args[option.name]
            )
            for option in _get_job_options(job)
        }
        result = job(
            build_session(args["master"]), _build_settings(Inputs, args), **options
        )
        if args["save"]:
            result.write.parquet(args["save"])
        else:
            result.show(args["show"], truncate=80)
    except (FileNotFoundError, ValueError, AnalysisException) as error:
        print(f"playstrata: {error}", file=sys.stderr)
        return 1
    return 0


def _get_job_options(job: Job) -> list[inspect.Parameter]:
    """Return a job's parameters, excluding the leading session and inputs."""
    return list(inspect.signature(job).parameters.values())[2:]


def _add_option(
    parser: argparse.ArgumentParser, name: str, annotation: type, default: object
) -> None:
    parser.add_argument(
        _to_cli_flag(name),
        type=(typing.get_args(annotation) or [annotation])[0],
        nargs="+" if typing.get_origin(annotation) is Sequence else None,
        default=default,
        help=None if default in (None, ()) else "default: %(default)s",
    )


def _build_settings(settings_cls: type, args: dict):
    return settings_cls(
        **{field.name: args[field.name] for field in dataclasses.fields(settings_cls)}
    )


def _to_cli_flag(name: str) -> str:
    return "--" + name.replace("_", "-")
