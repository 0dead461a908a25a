"""Command-line interface: ``python -m sensorframe JOB DATA_DIR``."""

import argparse
import ast
import inspect
import logging
from collections.abc import Callable, Sequence
from dataclasses import fields

from pyspark.sql import DataFrame

from sensorframe.plans import (
    audits,
    events,
    experiments,
    features,
    ingest,
    live,
    model_steps,
    samples,
    scores,
    steps,
    study,
    training,
)
from sensorframe.schemas import SampleDesign
from sensorframe.session import start_session

_JOB_MODULES = (
    study,
    ingest,
    features,
    events,
    samples,
    training,
    experiments,
    scores,
    audits,
    live,
    steps,
    model_steps,
)


def discover_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return jobs by name: the public functions in ``plans`` whose first parameters are ``spark`` and ``data_dir``."""
    return {
        name: member
        for module in _JOB_MODULES
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and not name.startswith("_")
        and list(inspect.signature(member).parameters)[:2] == ["spark", "data_dir"]
    }


def main(argv: Sequence[str] | None = None) -> None:
    """Run a job and either show the first rows of its result or write the full result as Parquet."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    job = discover_jobs()[args.job]
    options = dict(args.option)
    if args.out:
        options["out_dir"] = args.out
    valid_options = list(inspect.signature(job).parameters)[2:]
    if "design" in valid_options:
        valid_options[-1:] = [field.name for field in fields(SampleDesign)]
    if unknown := sorted(set(options) - set(valid_options)):
        parser.error(
            f"{args.job} takes no {', '.join(unknown)}; it takes: {', '.join(valid_options) or 'nothing'}"
        )

    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("sensorframe").setLevel(logging.INFO)
    result = job(start_session(args.master, dict(args.conf)), args.data_dir, **options)
    if args.result:
        result.write.parquet(args.result)
    else:
        result.show()


def _build_parser() -> argparse.ArgumentParser:
    job_help = "\n".join(
        f"  {name}\n      {inspect.getdoc(job).splitlines()[0]}"
        for name, job in discover_jobs().items()
    )
    parser = argparse.ArgumentParser(
        prog="sensorframe",
        epilog=f"jobs:\n{job_help}",
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    repeatable = {"action": "append", "default": [], "metavar": "NAME=VALUE"}
    parser.add_argument(
        "job", choices=discover_jobs(), metavar="JOB", help="one of the jobs below"
    )
    parser.add_argument(
        "data_dir", metavar="DATA_DIR", help="the folder of the study's raw tables"
    )
    parser.add_argument(
        "--out", help="the folder for the job's stored tables and reports"
    )
    parser.add_argument("--result", help="a new folder for the whole result as Parquet")
    parser.add_argument(
        "--option",
        type=_parse_key_literal,
        help="an argument of the job, such as epochs=30",
        **repeatable,
    )
    parser.add_argument(
        "--conf", type=_parse_key_value, help="a Spark setting", **repeatable
    )
    parser.add_argument(
        "--master", help="the Spark master, unless spark-submit sets it"
    )
    return parser


def _parse_key_value(text: str) -> tuple[str, str]:
    name, value = text.split("=", 1)
    return name, value


def _parse_key_literal(text: str) -> tuple[str, object]:
    name, value = _parse_key_value(text)
    try:
        return name, ast.literal_eval(value)
    except (SyntaxError, ValueError):
        return name, value
