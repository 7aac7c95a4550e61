"""Run jobs from the command line: `python -m homeground JOB DATA_DIR OUTPUT_DIR [--also JOB ...]`."""

from __future__ import annotations

import argparse
import dataclasses
import importlib
import inspect
import json
import pkgutil
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from homeground import plans, streaming
from homeground.folders import Folder
from homeground.plans.study import sharing_first_steps
from homeground.session import build_session
from homeground.sinks.output import Output

Job = Callable[..., DataFrame]

ALSO_OPTION_HELP = "further jobs to run on the same inputs; tables that they have in common are computed once"


def discover_jobs() -> dict[str, Job]:
    """Return the jobs listed in `JOBS` by each module in `plans` and `streaming`, keyed by name."""
    modules = (
        importlib.import_module(module.name)
        for package in (plans, streaming)
        for module in pkgutil.iter_modules(package.__path__, f"{package.__name__}.")
    )
    return {
        job.__name__: job for module in modules for job in getattr(module, "JOBS", ())
    }


def _build_parser(jobs: dict[str, Job]) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="homeground", description="Run analytics jobs on Spark."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in sorted(jobs.items()):
        subparser = subparsers.add_parser(
            name,
            help=inspect.getdoc(job).splitlines()[0],
            description=inspect.getdoc(job),
        )
        subparser.add_argument("data_dir", help="folder of the inputs")
        subparser.add_argument(
            "output_dir",
            help="folder for the job's datasets and, under results/, its result",
        )
        subparser.add_argument(
            "--also",
            nargs="+",
            default=[],
            choices=jobs,
            metavar="JOB",
            help=ALSO_OPTION_HELP,
        )
        for parameter in inspect.signature(job).parameters.values():
            _add_option(
                subparser, f"--{parameter.name.replace('_', '-')}", parameter.default
            )
    return parser


def _add_option(parser: argparse.ArgumentParser, option: str, default: object) -> None:
    """Expose a job parameter as a flag if it defaults to False, or as JSON field overrides if it is a dataclass."""

    def settings(overrides_json: str) -> object:
        return dataclasses.replace(default, **json.loads(overrides_json))

    if default is False:
        parser.add_argument(option, action="store_true")
    elif dataclasses.is_dataclass(default):
        defaults_json = json.dumps(dataclasses.asdict(default))
        parser.add_argument(
            option,
            type=settings,
            default=default,
            metavar="JSON",
            help=f"changes to {defaults_json}",
        )


def run_job(
    spark: SparkSession, job: Job, data_dir: str, output_dir: str, **options: object
) -> Folder:
    """Run a job and publish its result as Parquet under `results/`."""
    output_kwargs = (
        {"output_dir": output_dir}
        if "output_dir" in inspect.signature(job).parameters
        else {}
    )
    result_df = job(spark, data_dir, **output_kwargs, **options)
    return Output.at(spark, output_dir).publish(f"results/{job.__name__}", result_df)


def main(argv: Sequence[str] | None = None, jobs: dict[str, Job] | None = None) -> None:
    jobs = jobs or discover_jobs()
    options = vars(_build_parser(jobs).parse_args(argv))
    job_name, extra_job_names, data_dir, output_dir = (
        options.pop(key) for key in ("job", "also", "data_dir", "output_dir")
    )
    spark = build_session()
    with sharing_first_steps():
        print(run_job(spark, jobs[job_name], data_dir, output_dir, **options).path)
        for name in extra_job_names:
            print(run_job(spark, jobs[name], data_dir, output_dir).path)
