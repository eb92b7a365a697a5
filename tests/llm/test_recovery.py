"""Tests that results are unchanged when a task fails after computing its output and is retried."""

from collections.abc import Iterator

import pyarrow as pa
import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from shopmood.llm import queries
from tests.support import collect_sorted_tuples


@pytest.mark.parametrize(
    "query",
    [
        queries.token_files,
        queries.packing,
        queries.jaccard_join,
        queries.embedding_dedup,
        queries.personal_data_spans,
    ],
)
def test_results_are_unchanged_when_every_python_task_is_retried(
    spark, sample_dir, tmp_path, monkeypatch, query
):
    expected = collect_sorted_tuples(query(spark, sample_dir))
    dataframe_cls = type(spark.range(0))
    original_map_in_arrow = dataframe_cls.mapInArrow

    def flaky_map_in_arrow(df, func, schema):
        def fail_first_attempt(batches):
            yield from func(batches)
            if not TaskContext.get().attemptNumber():
                (tmp_path / "lost").touch()
                raise OSError("This failure is made up for the test")

        return original_map_in_arrow(df, fail_first_attempt, schema)

    monkeypatch.setattr(dataframe_cls, "mapInArrow", flaky_map_in_arrow)
    assert collect_sorted_tuples(query(spark, sample_dir)) == expected
    assert (tmp_path / "lost").exists()


@pytest.mark.parametrize("query", [queries.fill_in_middle, queries.sampled_pieces])
def test_retried_task_samples_the_same_split_points_and_pieces(
    spark, sample_dir, tmp_path, monkeypatch, query
):
    expected = collect_sorted_tuples(query(spark, sample_dir))
    original_arrow_udf = arrow_udf

    def inject_failure(func):
        def fail_first_attempt(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for result in func(batches):
                if not TaskContext.get().attemptNumber():
                    (tmp_path / "lost").touch()
                    raise OSError("This failure is made up for the test")
                yield result

        return fail_first_attempt

    monkeypatch.setattr(
        F,
        "arrow_udf",
        lambda return_type: lambda func: original_arrow_udf(return_type)(
            inject_failure(func)
        ),
    )
    assert collect_sorted_tuples(query(spark, sample_dir)) == expected
    assert (tmp_path / "lost").exists()
