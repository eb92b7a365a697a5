"""Reference DuckDB SQL for each job's output, used as documentation and for independent validation.

Each statement is stored in ``<name>.sql`` next to its job. It can declare dependencies on other statements with lines
such as ``-- uses: order_fact, clean_products`` and then select from them like tables.
"""

import re
from collections.abc import Sequence
from pathlib import Path

SQL_DIR = Path(__file__).parent

# Macros that statements can apply to a column, e.g. ``strip(order_id)``.
_STRIP_TEMPLATE = r"regexp_replace({}, '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g')"
_TIMESTAMP_PATTERN = r"'^\d\d\d\d-\d\d-\d\d( ([01]\d|2[0-3]):[0-5]\d:[0-5]\d)?$'"
_MACROS = {
    "strip": _STRIP_TEMPLATE,
    "clean_text": f"coalesce({_STRIP_TEMPLATE}, 'unknown')",
    "read_time": f"try_cast(regexp_extract(regexp_replace({_STRIP_TEMPLATE}, '^0000', ''), {_TIMESTAMP_PATTERN}) AS TIMESTAMP)",
    # Parquet statistics exclude NaN, so DuckDB optimises isnan() away. Casting through VARCHAR avoids this.
    "nan_to_null": "nullif(replace({}::VARCHAR, '-nan', 'nan'), 'nan')::DOUBLE",
}


def build_statement(name: str, folders: Sequence[Path] = (SQL_DIR,)) -> str:
    """Build an executable statement over the source tables, with its dependencies as common table expressions."""
    sql_files = {
        path.stem: path for folder in folders for path in folder.rglob("*.sql")
    }
    sql_by_name: dict[str, str] = {}

    def load_with_dependencies(statement_name: str) -> None:
        sql = sql_files[statement_name].read_text(encoding="utf-8")
        for line in re.findall(r"^-- uses: (.+)$", sql, re.MULTILINE):
            for dependency in line.split(", "):
                load_with_dependencies(dependency)
        sql_by_name.setdefault(statement_name, sql)

    load_with_dependencies(name)
    ctes = ",\n".join(
        f"{cte_name} AS (\n{sql})" for cte_name, sql in sql_by_name.items()
    )
    return f"WITH {expand_macros(ctes)}\nSELECT * FROM {name}"


def expand_macros(sql: str) -> str:
    """Replace each macro call with its SQL expression."""
    for macro, template in _MACROS.items():
        for column in set(re.findall(rf"\b{macro}\(([\w.]+)\)", sql)):
            sql = sql.replace(f"{macro}({column})", template.format(column))
    return sql
