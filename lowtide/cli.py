"""Command-line interface: ``python -m lowtide JOB SOURCE [--workspace FOLDER] [--set NAME=VALUE]``."""

from __future__ import annotations

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Sequence
from dataclasses import fields, is_dataclass, replace
from datetime import date
from fractions import Fraction
from types import ModuleType
from typing import Any

from pyspark.sql import DataFrame

from lowtide.plans.balances import jobs as balances
from lowtide.plans.deployment import jobs as deployment
from lowtide.plans.evaluation import jobs as evaluation
from lowtide.plans.extracts import jobs as extracts
from lowtide.plans.features import jobs as features
from lowtide.plans.modelling import jobs as modelling
from lowtide.plans.scoring import jobs as scoring
from lowtide.plans.warehouse import jobs as warehouse
from lowtide.plans.workflow import jobs as workflow
from lowtide.session import build_session
from lowtide.sources.workspace import Workspace
from lowtide.streaming import jobs as streaming

Job = Callable[..., DataFrame]

JOB_MODULES = (
    extracts,
    balances,
    features,
    modelling,
    evaluation,
    scoring,
    deployment,
    warehouse,
    workflow,
    streaming,
)


def discover_jobs(areas: Sequence[ModuleType] = JOB_MODULES) -> dict[str, Job]:
    """Find the public functions that take ``spark`` and ``source`` and return a DataFrame."""
    return {
        name: function
        for module in areas
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "source"]
        and inspect.signature(function).return_annotation == "DataFrame"
    }


def parse_job_arguments(job: Job, overrides: Sequence[str]) -> dict[str, Any]:
    """Parse overrides like ``rules.balance_floor=15000`` or ``floors=[1,2]`` into job kwargs."""
    defaults = _get_parameter_defaults(job)
    job_kwargs = {}
    for override in overrides:
        path, _, raw_value = override.partition("=")
        name, *subpath = path.split(".")
        if name not in defaults:
            raise ValueError(f"{job.__name__} has no parameter '{name}'")
        job_kwargs[name] = _apply_override(
            job_kwargs.get(name, defaults[name]), subpath, raw_value
        )
    return job_kwargs


def main(
    argv: Sequence[str] | None = None, areas: Sequence[ModuleType] = JOB_MODULES
) -> None:
    parser = _build_parser(discover_jobs(areas))
    args = parser.parse_args(argv)
    try:
        job_kwargs = parse_job_arguments(args.job, args.assignments)
    except ValueError as exc:
        parser.error(str(exc))

    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    spark = build_session()
    if args.workspace:
        job_kwargs["workspace"] = Workspace(spark, args.workspace)
    result_df = args.job(spark, args.source, **job_kwargs)
    if args.output:
        result_df.write.parquet(args.output)
    else:
        result_df.show(truncate=60)


def _build_parser(jobs: dict[str, Job]) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser("lowtide", description="Run a job on Spark.")
    subparsers = parser.add_subparsers(title="jobs", metavar="JOB", required=True)
    for name, job in jobs.items():
        description = inspect.getdoc(job).replace("``", "")
        defaults = "; ".join(
            f"{key}={value}" for key, value in _get_parameter_defaults(job).items()
        )
        subparser = subparsers.add_parser(
            name,
            help=description.splitlines()[0].replace("%", "%%"),
            description=description,
            epilog=defaults and f"Parameters: {defaults}",
        )
        subparser.set_defaults(job=job, workspace=None, assignments=[])
        subparser.add_argument("source", help="folder of source tables")
        subparser.add_argument(
            "--output", help="new folder for the result, which is else printed"
        )
        if workspace_param := inspect.signature(job).parameters.get("workspace"):
            is_required = workspace_param.default is workspace_param.empty
            subparser.add_argument(
                "--workspace", required=is_required, help="folder to publish in"
            )
        if defaults:
            subparser.add_argument(
                "--set", action="append", dest="assignments", metavar="NAME=VALUE"
            )
    return parser


def _get_parameter_defaults(job: Job) -> dict[str, Any]:
    _, _, *parameters = inspect.signature(job).parameters.values()
    return {
        param.name: param.default for param in parameters if param.name != "workspace"
    }


def _apply_override(value: Any, path: Sequence[str], raw_value: str) -> Any:
    """Parse ``raw_value`` and use it to replace the field at ``path``, or ``value`` if no path."""
    if path:
        name, *subpath = path
        if not (
            is_dataclass(value) and name in {field.name for field in fields(value)}
        ):
            raise ValueError(f"{type(value).__name__} has no setting '{name}'")
        return replace(
            value, **{name: _apply_override(getattr(value, name), subpath, raw_value)}
        )
    if is_dataclass(value):
        raise ValueError(f"name one of the settings in {value}")
    if isinstance(value, date):
        return date.fromisoformat(raw_value)
    if isinstance(value, str | Fraction):
        return type(value)(raw_value)
    try:
        return json.loads(raw_value)
    except json.JSONDecodeError:
        raise ValueError(f"'{raw_value}' is not a JSON value") from None
