"""Command-line interface: ``python -m buyodds JOB --input FOLDER --output FOLDER``."""

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Sequence
from types import ModuleType

from pyspark.sql import DataFrame

from buyodds.plans import (
    boosting,
    evaluation,
    events,
    ingest,
    networks,
    order_columns,
    order_risk,
    order_scoring,
    order_statistics,
    propensity,
    sampling,
    selection,
    streams,
    user_scoring,
    user_tables,
)
from buyodds.session import build_session
from buyodds.sources.outputs import OutputFolder

_MODULES = (
    propensity,
    user_scoring,
    user_tables,
    events,
    ingest,
    order_columns,
    order_statistics,
    selection,
    sampling,
    order_risk,
    order_scoring,
    boosting,
    networks,
    evaluation,
    streams,
)


def discover_jobs(
    modules: Sequence[ModuleType] = _MODULES,
) -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions in ``modules`` with signature ``(spark, data_dir, ...) -> DataFrame``, by name."""
    jobs = {}
    for module in modules:
        for name, member in vars(module).items():
            if (
                inspect.isfunction(member)
                and member.__module__ == module.__name__
                and not name.startswith("_")
            ):
                signature = inspect.signature(member)
                if (
                    list(signature.parameters)[:2] == ["spark", "data_dir"]
                    and signature.return_annotation is DataFrame
                ):
                    jobs[name] = member
    return jobs


def _build_parser(modules: Sequence[ModuleType]) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="buyodds", description="Run one job and write its table to OUTPUT/result."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in discover_jobs(modules).items():
        description = inspect.getdoc(job).replace("``", "")
        summary = description.splitlines()[0].replace("%", "%%")
        subparser = subparsers.add_parser(name, help=summary, description=description)
        subparser.add_argument(
            "--input", required=True, help="folder that holds the input tables"
        )
        subparser.add_argument("--output", required=True, help="folder for the results")
        subparser.add_argument(
            "--local", type=int, metavar="CORES", help="run on this machine alone"
        )
        for param in inspect.signature(job).parameters.values():
            flag = "--" + param.name.replace("_", "-")
            if param.default is False:
                subparser.add_argument(flag, action="store_true")
            elif isinstance(param.default, dict | tuple) or param.annotation in (
                int | None,
                float | None,
            ):
                example = json.dumps(param.default)
                subparser.add_argument(
                    flag,
                    type=json.loads,
                    default=param.default,
                    help=f"JSON; default: {example}",
                )
            elif isinstance(param.default, int | float | str):
                arg_type = type(param.default)
                default = param.default
                subparser.add_argument(
                    flag, type=arg_type, default=default, help=f"default: {default}"
                )
    return parser


def main(
    argv: Sequence[str] | None = None, modules: Sequence[ModuleType] = _MODULES
) -> None:
    """Parse the command-line arguments, run the selected job and write its result."""
    options = vars(_build_parser(modules).parse_args(argv))
    job = discover_jobs(modules)[options.pop("job")]
    data_dir = options.pop("input")
    output_dir = options.pop("output")
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("buyodds").setLevel(logging.INFO)
    spark = build_session(options.pop("local"))
    if "output_dir" in inspect.signature(job).parameters:
        options["output_dir"] = output_dir
    output_folder = OutputFolder(spark, output_dir)
    result_df = output_folder.write_table("result", job(spark, data_dir, **options))
    print(f"Wrote {result_df.count()} rows to {output_folder.path('result')}")
