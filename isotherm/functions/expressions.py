"""Expression helpers that reduce query planning and execution cost."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F


def with_pushdown_barrier(column: Column) -> Column:
    """Wrap ``column`` to block predicate pushdown, for a ``select`` or ``withColumn`` that is filtered downstream.

    The optimizer pushes filters below a plain projection and duplicates the expression in each one. It cannot
    push them below a generator.
    """
    return F.explode(F.array(column))


def double_array(values: Iterable[float]) -> Column:
    """Build an exact ``array<double>`` literal, sent to the JVM in one call and constant-folded before execution."""
    return F.split(F.lit(",".join(repr(float(value)) for value in values)), ",").cast(
        "array<double>"
    )
