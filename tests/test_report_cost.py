"""Test that reports over every value in a table keep the per-value cost low."""

from shopmood.operators.distributions import box_stats
from tests.support import get_shuffles, collect_sorted_tuples


def test_box_stats_shuffles_by_column_index_and_preserves_column_names(spark):
    df = spark.range(9).selectExpr(
        "if(id = 8, 100, id) AS `spend.total`", "'a' AS note", "double(NULL) AS absent"
    )
    stats_df = box_stats(df)
    assert any(
        "hashpartitioning(place" in shuffle for shuffle in get_shuffles(stats_df)
    )
    assert collect_sorted_tuples(
        stats_df.select("column_name", "median", "outliers")
    ) == [("absent", None, 0), ("spend.total", 4.0, 1)]
