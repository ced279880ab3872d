"""Run a job from the command line. Each keyword argument of a job is one of its options."""

import argparse
import dataclasses
import inspect
import logging
from collections.abc import Mapping, Sequence
from datetime import datetime
from typing import Any

from pagelake.jobs import JOBS, Job
from pagelake.session import STREAMING_SETTINGS, build_session
from pagelake.workspace import drop_intermediates

_CONVERTERS = {str: str, int: int, float: float, datetime: datetime.fromisoformat}
_CONVERTERS |= {
    arg_type | None: converter for arg_type, converter in _CONVERTERS.items()
}


def main(argv: Sequence[str] | None = None, jobs: Mapping[str, Job] = JOBS) -> None:
    """Run the job selected on the command line, then show or save its result."""
    args = build_parser(jobs).parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("pagelake").setLevel(logging.INFO)

    job = jobs[args.job]
    kwargs = build_job_kwargs(job, vars(args))
    spark = build_session(
        f"pagelake {args.job}", {**STREAMING_SETTINGS, **dict(args.conf)}
    )
    try:
        result = job(spark, **kwargs)
        if args.save:
            result.write.parquet(args.save)
        else:
            result.show(args.show, truncate=60)
    finally:
        drop_intermediates(spark)


def build_parser(jobs: Mapping[str, Job] = JOBS) -> argparse.ArgumentParser:
    """Build an argument parser with one subcommand per job."""
    parser = argparse.ArgumentParser(prog="pagelake", description=__doc__)
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in jobs.items():
        description = inspect.getdoc(job)
        summary = description.partition("\n")[0]
        subparser = subparsers.add_parser(name, help=summary, description=description)
        _add_common_options(subparser)
        for parameter in _get_job_parameters(job):
            _add_parameter(subparser, parameter)
    return parser


def build_job_kwargs(job: Job, options: dict[str, Any]) -> dict[str, Any]:
    """Build job kwargs from parsed options, applying field overrides to settings dataclasses."""
    kwargs = {}
    for parameter in _get_job_parameters(job):
        if dataclasses.is_dataclass(parameter.default):
            names = {
                field.name for field in dataclasses.fields(parameter.default)
            } & options.keys()
            overrides = {name: options[name] for name in names}
            kwargs[parameter.name] = dataclasses.replace(parameter.default, **overrides)
        elif parameter.name in options:
            kwargs[parameter.name] = options[parameter.name]
    return kwargs


def _get_job_parameters(job: Job) -> list[inspect.Parameter]:
    return [
        param
        for name, param in inspect.signature(job).parameters.items()
        if name != "spark"
    ]


def _add_common_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--save", metavar="PATH", help="write the result to a new Parquet folder"
    )
    parser.add_argument(
        "--show", metavar="ROWS", type=int, default=20, help="default: 20"
    )
    parser.add_argument(
        "--conf",
        metavar="KEY=VALUE",
        type=_parse_spark_conf,
        action="append",
        default=[],
        help="a Spark setting; may be repeated",
    )


def _add_parameter(
    parser: argparse.ArgumentParser, parameter: inspect.Parameter
) -> None:
    default = parameter.default
    if default is parameter.empty:
        parser.add_argument(parameter.name)
    elif dataclasses.is_dataclass(default):
        group = parser.add_argument_group(parameter.name, inspect.getdoc(default))
        for field in dataclasses.fields(default):
            _add_option(group, field.name, field.type, getattr(default, field.name))
    else:
        _add_option(parser, parameter.name, parameter.annotation, default)


def _add_option(parser: Any, name: str, arg_type: Any, default: Any) -> None:
    """Add a CLI option. Types with no string converter, such as a transport, are Python-only."""
    flag = "--" + name.replace("_", "-")
    if arg_type is bool:
        parser.add_argument(
            flag, action=argparse.BooleanOptionalAction, default=default
        )
    elif arg_type in _CONVERTERS:
        help_text = None if default is None else "default: %(default)s"
        parser.add_argument(
            flag, type=_CONVERTERS[arg_type], default=default, help=help_text
        )


def _parse_spark_conf(text: str) -> tuple[str, str]:
    key, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"expected KEY=VALUE, not {text!r}")
    return key, value
