"""Record validation expressions that never raise on malformed data."""

from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql.functions import array, explode, when


def first_failed_check(**failure_conditions: Column) -> Column:
    """Return the name of the first failure condition that is true, or null if none is."""
    (name, condition), *remaining = failure_conditions.items()
    reason = when(condition, name)
    for name, condition in remaining:
        reason = reason.when(condition, name)
    return reason


def any_null(*columns: Column) -> Column:
    return reduce(or_, (column.isNull() for column in columns))


def evaluate_once(expression: Column) -> Column:
    """Wrap an expression in a generator so that Spark evaluates it only once per row.

    Spark inlines a projected expression into every filter that references it, which would parse a
    record once per validation rule. Generators are not inlined. Alias the result and use at most
    one per ``select``.
    """
    return explode(array(expression))
