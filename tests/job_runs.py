"""Run jobs concurrently. On small tables query planning dominates a job's runtime, leaving most cores idle."""

from collections import defaultdict
from collections.abc import Iterable
from concurrent.futures import Future, ThreadPoolExecutor
from threading import Lock
from typing import NamedTuple

import pyarrow as pa
import pytest
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrameWriter, SparkSession

from shopmood.cli import JOBS
from shopmood.features.customers import stored_features
from shopmood.plans import inputs
from tests.support import get_physical_plan

_JOB_NAME = "tests.jobName"
_built, _building = {}, {}


class Run(NamedTuple):
    """A job's output rows and the physical plans of its result and every table it wrote, including intermediates."""

    rows: pa.Table
    plans: list[str]


def shared_features(tables, columns):
    """Return features cached by input files and columns, so jobs with the same inputs share one build."""
    cache_key = (
        *(file for table in tables.values() for file in table.inputFiles()),
        *columns,
    )
    with _building.setdefault(cache_key, Lock()):
        if cache_key not in _built:
            _built[cache_key] = stored_features(tables, columns)
    return _built[cache_key]


def run_jobs(
    spark: SparkSession, names: Iterable[str], folder: str
) -> dict[str, Future[Run]]:
    """Run jobs to completion. A failed job raises only when its future's result is requested."""
    plans = defaultdict(list)
    original_parquet = DataFrameWriter.parquet

    def record_plan_and_write(writer, *args, **kwargs):
        plans[spark.sparkContext.getLocalProperty(_JOB_NAME)].append(
            get_physical_plan(writer._df)
        )
        original_parquet(writer, *args, **kwargs)

    def run_job(name):
        spark.sparkContext.setLocalProperty(_JOB_NAME, name)
        result = JOBS[name](spark, folder)
        return Run(result.toArrow(), [*plans[name], get_physical_plan(result)])

    with pytest.MonkeyPatch.context() as patch, ThreadPoolExecutor(4) as pool:
        patch.setattr(DataFrameWriter, "parquet", record_plan_and_write)
        patch.setattr(inputs, "stored_features", shared_features)
        return {
            name: pool.submit(inheritable_thread_target(spark)(run_job), name)
            for name in names
        }


def get_selected_jobs(request: pytest.FixtureRequest) -> list[str]:
    """Return the ``name`` parameter of each selected test in the module that uses the requesting fixture."""
    tests = (test for test in request.session.items if test.module is request.module)
    return [
        test.callspec.params["name"]
        for test in tests
        if request.fixturename in test.fixturenames
    ]
