"""Allow or block URLs by hashed host-suffix and path-prefix expressions, using only DataFrame functions.

Each URL is expanded into the few expressions that could match a rule, such as ``org/`` and ``example.org/en/``.
Regardless of the number of rules, matching is an equi-join on a four-byte prefix of each expression's SHA-256, verified
against the full digests. Spark broadcasts the rules if they are small, and otherwise splits skewed keys from hot hosts.
"""

import json
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    call_function,
    coalesce,
    col,
    concat,
    explode,
    from_json,
    least,
    left,
    length,
    lit,
    regexp_extract,
    sha2,
    size,
    split,
    struct,
    substring,
    transform,
    translate,
    unhex,
    when,
)

from shopmood.llm.tables import text_or_empty

ALLOW, BLOCK = "allow", "block"

# Maximum host labels and path length in a join key, which bounds the number of shapes collected to the driver.
# The digest still covers the full rule.
KEY_LABELS, KEY_PATH = 127, 2048

_HOST_PATH_PATTERN = "://([^/?#]*)([^?#]*)"


def classify_urls(
    pages: DataFrame,
    rules: DataFrame,
    id_column: str = "page_id",
    url_column: str = "url",
    default: str = ALLOW,
    prefix_bytes: int = 4,
) -> DataFrame:
    """Assign each page the verdict of the longest rule that matches its URL, or ``default`` if none matches.

    ``rules`` has ``host``, ``path`` and ``verdict``. A rule matches its host and all subdomains, case-insensitively, if
    its path is a prefix of the URL's. Ties on length go to a blocking rule, then to the lexicographically last. Rules
    with no host or verdict are ignored, and a rule with no path matches every path. A null URL, or one without ``://``,
    has an empty host and path and matches no rule. Duplicate rows and rows with a null id are classified normally. URLs
    and rules have no length limit. Other columns are ignored, and empty input returns no rows.

    Returns ``page_id``, ``host``, ``path``, ``rule`` (null if none matches) and ``verdict`` for each input row.
    """
    rules = _hash_rules(rules, prefix_bytes)
    url = text_or_empty(url_column)
    urls = pages.select(
        col(id_column).alias("page_id"),
        _lower_ascii(regexp_extract(url, _HOST_PATH_PATTERN, 1)).alias("host"),
        regexp_extract(url, _HOST_PATH_PATTERN, 2).alias("path"),
    )
    # A struct join key is null-safe, so rows with a null id still match.
    urls = urls.withColumn("page", struct("page_id", "host", "path"))
    expressions = urls.select(
        "page",
        explode(_build_lookup_expressions(_get_rule_shapes(rules))).alias("expression"),
    )
    probes = expressions.select("page", _digest("expression").alias("probe"))
    candidates = probes.join(
        rules, substring("probe", 1, prefix_bytes) == col("prefix")
    )
    precedence = struct(length("rule"), col("verdict") == BLOCK, "rule", "verdict")
    full_expression = _build_lookup_expression(
        *map(col, ("page.host", "page.path", "labels", "path_length"))
    )
    is_match = (col("probe") == col("key")) & (
        _digest(full_expression) == col("digest")
    )
    best_matches = candidates.groupBy("page").agg(
        F.max(when(is_match, precedence)).alias("winner")
    )
    return urls.join(best_matches, "page", "left").select(
        "page_id",
        "host",
        "path",
        "winner.rule",
        coalesce("winner.verdict", lit(default)).alias("verdict"),
    )


def _hash_rules(rules: DataFrame, prefix_bytes: int) -> DataFrame:
    host = _lower_ascii(col("host"))
    path = text_or_empty("path")
    label_count = size(split(host, r"\."))
    path_length = length(path)
    shape = least(label_count, lit(KEY_LABELS)), least(path_length, lit(KEY_PATH))
    key = _digest(_build_lookup_expression(host, path, *shape))
    return rules.filter((col("host") != "") & col("verdict").isNotNull()).select(
        concat(host, path).alias("rule"),
        "verdict",
        label_count.alias("labels"),
        path_length.alias("path_length"),
        _digest(_build_lookup_expression(host, path, label_count, path_length)).alias(
            "digest"
        ),
        array(*shape).alias("shape"),
        key.alias("key"),
        substring(key, 1, prefix_bytes).alias("prefix"),
    )


def _get_rule_shapes(rules: DataFrame) -> Column:
    """Return the distinct (label count, path length) pairs of the rule keys. Only these shapes can match."""
    shapes = sorted(shape for (shape,) in rules.select("shape").distinct().collect())
    return from_json(lit(json.dumps(shapes)), "array<array<int>>")


def _build_lookup_expressions(shapes: Column) -> Column:
    applicable_shapes = F.filter(shapes, lambda shape: shape[1] <= length("path"))
    expressions = transform(
        applicable_shapes,
        lambda shape: _build_lookup_expression(
            col("host"), col("path"), shape[0], shape[1]
        ),
    )
    return array_distinct(expressions)


def _build_lookup_expression(
    host: Column, path: Column, label_count: Column, path_length: Column
) -> Column:
    """Concatenate the host's last ``label_count`` labels with the path's first ``path_length`` characters."""
    suffix = call_function("substring_index", host, lit("."), -label_count)
    # The separator cannot occur in a URL's host or path, so the boundary between them is unambiguous.
    return concat(suffix, lit("#"), left(path, path_length))


def _digest(expression: Column | str) -> Column:
    return unhex(sha2(expression, 256))


def _lower_ascii(text: Column) -> Column:
    return translate(text, ascii_uppercase, ascii_lowercase)
