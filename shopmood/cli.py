"""Run any job from the command line: ``python -m shopmood <job> <data_dir>``."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame

import shopmood
from shopmood.plans.cleaning import jobs as cleaning
from shopmood.plans.exploration import jobs as exploration
from shopmood.plans.features import jobs as features
from shopmood.plans.intake import jobs as intake
from shopmood.plans.live import jobs as live
from shopmood.plans.master import jobs as master
from shopmood.plans.modelling import datasets
from shopmood.plans.modelling import jobs as modelling
from shopmood.plans.satisfaction import jobs as satisfaction
from shopmood.session import build_session
from shopmood.sources.storage import store

_JOB_MODULES = (
    master,
    intake,
    cleaning,
    features,
    satisfaction,
    exploration,
    datasets,
    modelling,
    live,
)

JOBS: dict[str, Callable[..., DataFrame]] = {
    name: job
    for module in _JOB_MODULES
    for name, job in vars(module).items()
    if inspect.isfunction(job)
    and job.__module__ == module.__name__
    and not name.startswith("_")
}

# Job parameters annotated with one of these types are exposed as CLI options.
_OPTION_TYPES = {
    int: {"type": int},
    int | None: {"type": int},
    float: {"type": float},
    date: {"type": date.fromisoformat},
    date | None: {"type": date.fromisoformat},
    Sequence[int]: {"type": int, "nargs": "+"},
    Sequence[str]: {"nargs": "+"},
}


def main(argv: Sequence[str] | None = None) -> None:
    options = vars(_build_parser().parse_args(argv))
    job_name = options.pop("job")
    output_dir = options.pop("output")
    if options.pop("quick", False):
        options |= modelling.QUICK[job_name]
    if "output_dir" in inspect.signature(JOBS[job_name]).parameters:
        options["output_dir"] = output_dir

    logging.basicConfig(format="%(asctime)s - %(levelname)s - %(message)s")
    logging.getLogger("shopmood").setLevel(logging.INFO)
    result = JOBS[job_name](build_session(), **options)
    if result is None:
        print("Nothing has arrived yet.")
        return
    if output_dir:
        result = store(result, f"{output_dir}/results/{job_name}.parquet")
    result.show(truncate=40)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="shopmood", description=shopmood.__doc__)
    subparsers = parser.add_subparsers(
        title="jobs", dest="job", metavar="job", required=True
    )
    for job_name, job in JOBS.items():
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            job_name, help=description.splitlines()[0], description=description
        )
        subparser.add_argument(
            "data_dir", help="folder of source tables, or with a stored master table"
        )
        subparser.add_argument(
            "--output", help="folder for the job's outputs and its result"
        )
        if job_name in modelling.QUICK:
            subparser.add_argument(
                "--quick",
                action="store_true",
                help="train small models; full ones can take hours",
            )
        for parameter in inspect.signature(job).parameters.values():
            if parameter.annotation in _OPTION_TYPES:
                subparser.add_argument(
                    f"--{parameter.name.replace('_', '-')}",
                    default=parameter.default,
                    help="default: %(default)s",
                    **_OPTION_TYPES[parameter.annotation],
                )
    return parser
