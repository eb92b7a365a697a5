"""Row hashes for detecting duplicates without retaining every column."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import expr

from shopmood.functions.text import quoted

DIGEST = "digest"


def row_digest(columns: Sequence[str]) -> Column:
    """Return a 128-bit hash of the given columns. The probability of any collision in a trillion rows is 1e-15."""
    # xxhash64 skips nulls, so include a null indicator for each column.
    hash_args = ", ".join(
        f"{column}, isnull({column})" for column in map(quoted, columns)
    )
    return expr(
        f"struct(xxhash64(1, {hash_args}) AS high, xxhash64(2, {hash_args}) AS low) AS {DIGEST}"
    )
