"""Helpers for building expressions over multiple columns."""

import operator
from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F


def as_column(value: Column | str) -> Column:
    return F.col(value) if isinstance(value, str) else value


def all_of(conditions: Iterable[Column]) -> Column:
    return reduce(operator.and_, conditions)


def any_of(conditions: Iterable[Column]) -> Column:
    return reduce(operator.or_, conditions)


def sum_of(terms: Iterable[Column]) -> Column:
    return reduce(operator.add, terms)


def all_not_null(names: Iterable[str]) -> Column:
    return F.expr(" AND ".join(f"{name} IS NOT NULL" for name in names))


def translate(key: Column, mapping: Mapping[object, object]) -> Column:
    """Look up ``key`` in a small mapping of literals, returning null if there is no match."""
    return F.coalesce(
        *[F.when(key == candidate, value) for candidate, value in mapping.items()]
    )


def optimization_barrier(value: Column) -> Column:
    """Wrap ``value`` in a generator so the optimizer cannot inline it into downstream filters and projections."""
    return F.explode(F.array(value))
