"""CLI: ``dockpulse JOB DATA_DIR``, with options generated for job parameters of supported types."""

import argparse
import inspect
import logging
from collections.abc import Sequence
from dataclasses import fields, is_dataclass, replace
from datetime import date, datetime
from functools import partial
from types import UnionType
from typing import Any

from dockpulse.catalog import Job, discover_jobs
from dockpulse.session import build_session

_TYPE_PARSERS = {
    str: str,
    int: int,
    float: float,
    date: date.fromisoformat,
    datetime: datetime.fromisoformat,
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run a job and either write its result to Parquet or show the first rows."""
    options = vars(build_parser().parse_args(argv))
    job = options.pop("job")
    result_dir = options.pop("result")
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("dockpulse").setLevel(logging.INFO)
    result = job(build_session(), **options)
    if result_dir:
        result.write.parquet(result_dir)
    else:
        result.show(truncate=40)


def build_parser() -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job, using the job's docstring as help text."""
    parser = argparse.ArgumentParser(
        "dockpulse", description="Bike-share analytics on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for name, job in discover_jobs().items():
        doc = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=doc.splitlines()[0], description=doc
        )
        subparser.set_defaults(job=job)
        subparser.add_argument("data_dir", help="the input folder")
        subparser.add_argument(
            "--result", help="a new folder to store the result in, as Parquet"
        )
        _add_options(subparser, job)
    return parser


def _add_options(parser: argparse.ArgumentParser, job: Job) -> None:
    for parameter in list(inspect.signature(job).parameters.values())[2:]:
        param_type = _unwrap_optional(parameter.annotation)
        flag = "--" + parameter.name.replace("_", "-")
        kwargs = {"default": parameter.default, "help": "default: %(default)s"}
        if param_type is bool:
            parser.add_argument(flag, action=argparse.BooleanOptionalAction, **kwargs)
        elif param_type in _TYPE_PARSERS:
            parser.add_argument(flag, type=_TYPE_PARSERS[param_type], **kwargs)
        elif param_type == Sequence[int]:
            parser.add_argument(flag, type=int, nargs="+", **kwargs)
        elif is_dataclass(parameter.default):
            parse_overrides = partial(_apply_overrides, parameter.default)
            parser.add_argument(
                flag, type=parse_overrides, metavar="NAME=VALUE,...", **kwargs
            )


def _apply_overrides[Settings](settings: Settings, changes: str) -> Settings:
    parsers = {
        field.name: _TYPE_PARSERS.get(_unwrap_optional(field.type))
        for field in fields(settings)
    }
    overrides = dict(change.split("=", 1) for change in changes.split(","))
    if unsupported := [name for name in overrides if not parsers.get(name)]:
        raise argparse.ArgumentTypeError(f"cannot set {', '.join(unsupported)}")
    return replace(
        settings, **{name: parsers[name](text) for name, text in overrides.items()}
    )


def _unwrap_optional(annotation: Any) -> Any:
    return annotation.__args__[0] if isinstance(annotation, UnionType) else annotation
