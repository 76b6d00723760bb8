"""Optimizer barriers that prevent repeated evaluation of expensive expressions."""

from pyspark.sql import Column
from pyspark.sql.functions import array, explode


def with_pushdown_barrier(expr: Column) -> Column:
    """Wrap an expression so that downstream filters reuse its result instead of recomputing it.

    Predicate pushdown inlines a column's definition into each filter, but Spark cannot push a
    filter below the generator that produces its input.
    """
    return explode(array(expr))
