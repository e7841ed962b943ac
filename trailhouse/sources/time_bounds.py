"""Infer the time range that a query reads from a table, using Spark's optimized logical plan.

Spark pushes time filters down to the scan, but does not know that the day partitions derive from that column.
Callers can use these bounds to add a day filter and enable partition pruning.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from datetime import datetime, timedelta

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame

from trailhouse.functions.times import EPOCH

_UNBOUNDED = (-math.inf, math.inf)

# Inclusive lower and upper bounds for `column <op> literal`, as microsecond offsets from the literal.
_BOUND_OFFSETS_BY_OPERATOR = {
    "EqualTo": (0, 0),
    "GreaterThan": (1, math.inf),
    "GreaterThanOrEqual": (0, math.inf),
    "LessThan": (-math.inf, -1),
    "LessThanOrEqual": (-math.inf, 0),
}


def infer_time_bounds(
    query: DataFrame, table: str, column: str
) -> tuple[datetime | None, datetime | None]:
    """Return the ``[start, end)`` range that covers the time filters on every scan of a catalog table.

    A bound is None unless every scan, including those in subqueries, sets it by comparing ``column`` with a literal.
    """
    plan = query._jdf.queryExecution().optimizedPlan()
    scan_bounds = [
        bounds
        for root in (plan, *_items(plan.subqueriesAll()))
        for bounds in _iter_scan_bounds(root, None, table, column)
    ]
    lower_bounds, upper_bounds = zip(*(scan_bounds or [_UNBOUNDED]))
    return _micros_to_datetime(min(lower_bounds)), _micros_to_datetime(
        max(upper_bounds) + 1
    )


def _iter_scan_bounds(
    node: JavaObject, parent_predicate: JavaObject | None, table: str, column: str
) -> Iterator[tuple[float, float]]:
    """Yield the bounds of each scan under a plan node. Cached relations may come from any scan, so are unbounded."""
    node_type = node.getClass().getSimpleName()
    if node_type == "InMemoryRelation":
        yield _UNBOUNDED
    elif (
        node_type == "LogicalRelation"
        and (catalog_table := node.catalogTable()).isDefined()
    ):
        if catalog_table.get().identifier().table() == table:
            yield (
                _UNBOUNDED
                if parent_predicate is None
                else _get_predicate_bounds(parent_predicate, column)
            )
    for child in _items(node.children()):
        yield from _iter_scan_bounds(
            child, node.condition() if node_type == "Filter" else None, table, column
        )


def _get_predicate_bounds(predicate: JavaObject, column: str) -> tuple[float, float]:
    """Return the inclusive bounds that a predicate places on ``column``, in epoch microseconds."""
    op = predicate.nodeName()
    if op in ("And", "Or"):
        lower_bounds, upper_bounds = zip(
            *(
                _get_predicate_bounds(child, column)
                for child in _items(predicate.children())
            )
        )
        return (
            (max(lower_bounds), min(upper_bounds))
            if op == "And"
            else (min(lower_bounds), max(upper_bounds))
        )
    if op in _BOUND_OFFSETS_BY_OPERATOR:
        (lower_offset, upper_offset), (attr, literal) = _BOUND_OFFSETS_BY_OPERATOR[
            op
        ], _items(predicate.children())
        if attr.nodeName() == "Literal":
            lower_offset, upper_offset, attr, literal = (
                -upper_offset,
                -lower_offset,
                literal,
                attr,
            )
        if (
            attr.nodeName() == "AttributeReference"
            and attr.name() == column
            and literal.nodeName() == "Literal"
        ):
            return literal.value() + lower_offset, literal.value() + upper_offset
    return _UNBOUNDED


def _micros_to_datetime(microseconds: float) -> datetime | None:
    """Convert epoch microseconds to a datetime, or None if outside Python's range or within a day of its limits."""
    in_range = (
        datetime.min.toordinal() + 1
        < EPOCH.toordinal() + microseconds / 86_400e6
        < datetime.max.toordinal()
    )
    return EPOCH + timedelta(microseconds=microseconds) if in_range else None


def _items(sequence: JavaObject) -> list[JavaObject]:
    return [sequence.apply(index) for index in range(sequence.size())]
