"""Helpers for combining boolean conditions and labelling rows by the first matching rule."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine the conditions with OR, or return false if there are none."""
    return reduce(or_, list(conditions) or [F.lit(False)])


def any_null(*columns: str) -> Column:
    """Return true if any of the columns is null."""
    return any_of(map(F.isnull, columns))


def first_matching_label(
    rules: Mapping[str, Column], otherwise: str | None = None
) -> Column:
    """Return the label of the first matching rule, or `otherwise` if none matches."""
    (label, condition), *remaining_rules = rules.items()
    case_expr = F.when(condition, label)
    for label, condition in remaining_rules:
        case_expr = case_expr.when(condition, label)
    return case_expr if otherwise is None else case_expr.otherwise(otherwise)
