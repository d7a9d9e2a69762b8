"""Small building blocks for array columns that stay inside the JVM."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, however often the result refers to it."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def total(numbers: Column) -> Column:
    return F.aggregate(numbers, F.lit(0).cast("long"), lambda a, x: a + x)


def sums_before(numbers: Column) -> Column:
    """For each element the sum of those before it. Sums of runs of about the square root of the
    size come first, so a long array doesn't take time with its size squared."""
    def by_run(v: Column) -> Column:
        run = F.ceil(F.sqrt(F.size(v))).cast("int")
        first = F.sequence(F.lit(0), F.floor((F.size(v) - 1) / run).cast("int"))
        return let(F.transform(first, lambda r: total(F.slice(v, r * run + 1, run))), lambda runs:
                   let(F.transform(first, lambda r: total(F.slice(runs, F.lit(1), r))), lambda before:
                       F.transform(v, lambda x, i: F.get(before, F.floor(i / run).cast("int"))
                                   + total(F.slice(v, i - i % run + 1, i % run)))))
    return let(numbers, lambda v: F.when(F.size(v) > 0, by_run(v)).otherwise(F.array().cast("array<bigint>")))
