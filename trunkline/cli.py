"""Run any job by name: ``python -m trunkline JOB DATA_DIR [options]``.

A job's keyword-only arguments become its command-line options. Timestamps, periods and the output directory
are required, so a scheduled run never processes a default date or writes to an unexpected location.
"""

import argparse
import inspect
import json
import pkgutil
from collections.abc import Callable, Sequence
from datetime import date, datetime
from importlib import import_module
from pathlib import Path
from types import ModuleType, NoneType
from typing import get_args, get_origin

from pyspark.sql import DataFrame

from trunkline import plans, streaming
from trunkline.operators.calls.requests import ExportRequest
from trunkline.plans.landing import Remotes
from trunkline.session import build_session
from trunkline.sources.database import Database
from trunkline.sources.remote import PageSource

# The (parser, metavar) pair for each argument type that is not a plain number or string.
_ARG_PARSERS = {
    date: (date.fromisoformat, "YYYY-MM-DD"),
    datetime: (datetime.fromisoformat, "YYYY-MM-DDTHH:MM:SS"),
    ExportRequest: (lambda text: ExportRequest(**json.loads(text)), "JSON"),
    Database: (
        lambda path: Database(**json.loads(Path(path).read_text())),
        "SETTINGS.json",
    ),
    PageSource: (pkgutil.resolve_name, "MODULE:NAME"),
    Remotes: (pkgutil.resolve_name, "MODULE:NAME"),
}


def discover_jobs(
    modules: Sequence[ModuleType] = (),
) -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions whose first parameter is ``spark``, keyed by name.

    Searches the telecom job modules unless ``modules`` is given.
    """
    modules = modules or [
        import_module(f"{package.__name__}.{module_info.name}")
        for package in (plans, streaming)
        for module_info in pkgutil.iter_modules(package.__path__)
        if not module_info.name.endswith("_sql")
    ]
    return {
        name: job
        for module in modules
        for name, job in inspect.getmembers(module, inspect.isfunction)
        if job.__module__ == module.__name__ and not name.startswith("_")
        if next(iter(inspect.signature(job).parameters), None) == "spark"
    }


def _add_option(parser: argparse.ArgumentParser, parameter: inspect.Parameter) -> None:
    flag, arg_type = f"--{parameter.name.replace('_', '-')}", parameter.annotation
    if arg_type is bool:
        parser.add_argument(flag, action="store_true")
        return
    always_required = (
        arg_type in (date, datetime, ExportRequest) or parameter.name == "output"
    )
    required = always_required or parameter.default is parameter.empty
    is_sequence = get_origin(arg_type) is Sequence
    arg_type = next(
        (inner_type for inner_type in get_args(arg_type) if inner_type is not NoneType),
        arg_type,
    )
    converter, metavar = _ARG_PARSERS.get(arg_type, (arg_type, None))
    parser.add_argument(
        flag,
        type=converter,
        metavar=metavar,
        nargs="+" if is_sequence else None,
        required=required,
        default=parameter.default,
        help=None if required else "default: %(default)s",
    )


def build_parser(modules: Sequence[ModuleType] = ()) -> argparse.ArgumentParser:
    """Build an argument parser with one subcommand per job."""
    parser = argparse.ArgumentParser(prog="trunkline", description=__doc__)
    subparsers = parser.add_subparsers(metavar="JOB", required=True)
    for name, job in discover_jobs(modules).items():
        description = inspect.getdoc(job)
        summary = description.splitlines()[0].replace("%", "%%")
        subparser = subparsers.add_parser(name, help=summary, description=description)
        subparser.set_defaults(job=job)
        for parameter in inspect.signature(job).parameters.values():
            if parameter.kind is parameter.KEYWORD_ONLY:
                _add_option(subparser, parameter)
            elif parameter.name == "data_dir":
                subparser.add_argument("data_dir", help="the folder of input tables")
        subparser.add_argument(
            "--save", metavar="FOLDER", help="write the result to a new Parquet folder"
        )
    return parser


def main(argv: Sequence[str] | None = None, modules: Sequence[ModuleType] = ()) -> None:
    """Run one job, then save its result as Parquet or show the first rows."""
    options = vars(build_parser(modules).parse_args(argv))
    job = options.pop("job")
    save_path = options.pop("save")
    result_df = job(build_session(), **options)
    if save_path:
        result_df.write.parquet(save_path)
    else:
        result_df.show()
