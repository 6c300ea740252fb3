"""Multi-column predicates."""

import operator
from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine the conditions with OR; return false if there are none."""
    return reduce(operator.or_, conditions, F.lit(False))


def all_not_null(*column_names: str) -> Column:
    """Return whether all the given columns are non-null.

    Unlike ``dropna``, these predicates are pushed down to the Parquet scan and let the optimizer
    convert outer joins to inner joins.
    """
    return F.expr(" AND ".join(f"`{name}` IS NOT NULL" for name in column_names))


def first_matching_condition(conditions: Mapping[str, Column]) -> Column:
    """Return the name of the first true condition, or null if none is true."""
    return F.coalesce(
        *(F.when(condition, name) for name, condition in conditions.items())
    )
