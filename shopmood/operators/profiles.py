"""Column profiling: size, data type and completeness."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, posexplode

from shopmood.functions.text import quoted
from shopmood.operators.cleaning import nan_to_null
from shopmood.operators.columns import column_kind, text_columns


def profile_columns(df: DataFrame) -> DataFrame:
    """Profile each column in one pass, returning its ``kind``, ``null_count`` and, for text, ``total_chars``.

    Every row also includes the table's ``row_count`` and ``column_count``. NaN counts as null.
    """
    text_cols = text_columns(df)
    null_count_exprs = [f"count_if({quoted(name)} IS NULL)" for name in df.columns]
    char_count_exprs = [
        (
            f"coalesce(sum(length({quoted(name)})), 0)"
            if name in text_cols
            else "bigint(NULL)"
        )
        for name in df.columns
    ]
    totals_df = nan_to_null(df).selectExpr(
        "count(*) AS row_count",
        f"array({', '.join(null_count_exprs)}) AS nulls",
        f"array({', '.join(char_count_exprs)}) AS chars",
    )
    column_kinds = lit([column_kind(field.dataType) for field in df.schema])
    return totals_df.select(
        "*", column_kinds.alias("kinds"), posexplode(lit(df.columns))
    ).selectExpr(
        "col AS column_name",
        "kinds[pos] AS kind",
        "row_count",
        "size(kinds) AS column_count",
        "nulls[pos] AS null_count",
        "chars[pos] AS total_chars",
    )
