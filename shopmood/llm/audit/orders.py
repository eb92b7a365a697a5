"""Compute what filters remove in any order, using document counts per failure bitmask."""

import json
import math
from collections.abc import Iterable, Sequence
from itertools import accumulate, permutations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    collect_list,
    count,
    count_if,
    expr,
    from_json,
    inline,
    lit,
    struct,
)

_STEPS_SCHEMA = "array<struct<filter_order: array<string>, step: int, filter: string, own: long, earlier: long>>"


def count_masks(flags: DataFrame, labels: DataFrame) -> DataFrame:
    """Count ``documents`` per ``part`` and ``mask``, and how many of them are ``good`` and ``toxic``.

    A document is good if any row in ``labels`` for its ``doc_id`` has ``quality`` = 1, and toxic if any has
    ``toxic`` = 1. Documents with no label or a null id are neither.
    """
    conditions = {"good": col("quality") == 1, "toxic": col("toxic") == 1}
    grouped_labels = labels.filter(conditions["good"] | conditions["toxic"]).groupBy(
        "doc_id"
    )
    doc_labels = grouped_labels.agg(
        *(bool_or(condition).alias(name) for name, condition in conditions.items())
    )
    groups = (
        flags.select("doc_id", "part", "mask")
        .join(doc_labels, "doc_id", "left")
        .groupBy("part", "mask")
    )
    return groups.agg(
        count("*").alias("documents"),
        *(count_if(name).alias(name) for name in conditions),
    )


def audit_orders(
    counts: DataFrame,
    names: Sequence[str],
    orders: Iterable[Sequence[str]] | None = None,
) -> DataFrame:
    """Compute per-part filter metrics for each of ``orders`` (default: all permutations) without rereading documents.

    ``names`` lists the filters in bit order. ``counts`` comes from `count_masks`; rows with the same part and mask are
    summed, so counts from several tables or parts can be unioned. Every step is reported for every part, even if zero.

    Returns ``part``, ``filter_order``, ``step`` (1-based), ``filter`` and these document counts:

    - ``kept``: remaining after this step. ``removed``: dropped by this step.
    - ``redundant``: failing this filter but already removed. ``unique_fails``: failing only this filter.
    - ``good_lost``, ``toxic_lost``: good documents wrongly removed, and toxic ones correctly removed, by this step.
    - ``shapley``: the filter's ``removed``, summed over all possible orders. Divide by the number of orders to get the
      filter's Shapley value.
    """
    count_columns = ("documents", "good", "toxic")
    mask_totals = counts.groupBy("part", "mask").agg(
        *(F.sum(name).alias(name) for name in count_columns)
    )
    parts = mask_totals.groupBy("part").agg(
        collect_list(struct("mask", *count_columns)).alias("cells")
    )
    steps = from_json(
        lit(
            json.dumps(_steps(names, permutations(names) if orders is None else orders))
        ),
        _STEPS_SCHEMA,
    )
    fails = "(cell.mask & own) != 0"
    passes_earlier = "(cell.mask & earlier) = 0"
    # Each filter that a document fails is the first to remove it in an equal number of permutations.
    shapley_weight = f"{math.factorial(len(names))}L DIV bit_count(cell.mask)"
    return parts.select("*", inline(steps)).select(
        "part",
        "filter_order",
        "step",
        "filter",
        _total(f"{passes_earlier} AND NOT {fails}").alias("kept"),
        _total(f"{passes_earlier} AND {fails}").alias("removed"),
        _total(f"NOT {passes_earlier} AND {fails}").alias("redundant"),
        _total("cell.mask = own").alias("unique_fails"),
        _total(f"{passes_earlier} AND {fails}", "cell.good").alias("good_lost"),
        _total(f"{passes_earlier} AND {fails}", "cell.toxic").alias("toxic_lost"),
        _total(fails, f"cell.documents * ({shapley_weight})").alias("shapley"),
    )


def _steps(names: Sequence[str], orders: Iterable[Sequence[str]]) -> list[dict]:
    """List each order's steps, with bitmasks for the current filter (``own``) and preceding filters (``earlier``)."""
    bits = {name: 1 << index for index, name in enumerate(names)}
    steps = []
    for order in map(list, orders):
        if len(bits.keys() & order) < len(order):
            raise ValueError(
                f"The order {order} repeats a filter or names one that is not among {list(names)}"
            )
        prior_masks = [0, *accumulate(map(bits.get, order))]
        steps += [
            {
                "filter_order": order,
                "step": index + 1,
                "filter": name,
                "own": bits[name],
                "earlier": prior_masks[index],
            }
            for index, name in enumerate(order)
        ]
    return steps


def _total(condition: str, value_expr: str = "cell.documents") -> Column:
    return expr(
        f"aggregate(cells, 0L, (total, cell) -> total + if({condition}, {value_expr}, 0))"
    )
