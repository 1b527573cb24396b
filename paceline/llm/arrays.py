"""Array expressions shared by the operators that use built-in functions only."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with the value computed once.

    A lambda that names an outer expression evaluates it again for every element;
    bound as a lambda variable it is evaluated once per row.
    """
    return F.get(F.transform(F.array(value), body), F.lit(0))


def running(values: Column, start: Column, step: Callable[[Column, Column], Column], block: int = 256) -> Column:
    """Running results of an associative ``step`` over an array (sums, maxima).

    Appending to an array copies it, so one pass over n values would copy n*n/2
    of them. Blocks keep that small: results inside each block start from the
    result of the blocks before it.
    """
    def within(part: Column, first: Column) -> Column:
        grown = F.aggregate(part, F.array(first),
                            lambda done, value: F.concat(done, F.array(step(F.element_at(done, -1), value))))
        return F.slice(grown, F.lit(2), F.size(part))

    def over(values: Column) -> Column:
        blocks = F.sequence(F.lit(0), F.floor((F.size(values) - 1) / block).cast("int"))
        part = lambda b: F.slice(values, b * block + 1, F.lit(block))
        totals = F.transform(blocks, lambda b: F.aggregate(part(b), start, step))
        return let(F.concat(F.array(start), within(totals, start)), lambda befores: F.flatten(
            F.transform(blocks, lambda b: within(part(b), F.get(befores, b)))))

    return let(values, lambda v: F.when(F.size(v) > 0, over(v)).otherwise(F.slice(F.array(start), 1, 0)))
