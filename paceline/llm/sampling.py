"""Bounded training samples that do not depend on how the rows are stored."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def remainder(identifier: Column, divisor: int) -> Column:
    """CRC-32 of the identifier written as text, modulo divisor; -1 for a null identifier."""
    return F.coalesce(F.crc32(identifier.cast("string")) % divisor, F.lit(-1))


def sample_by(rows: DataFrame, group: str, keys: list[str], size: int) -> DataFrame:
    """About ``size`` rows of each group (all of them if it has fewer).

    A first pass counts the groups, which must be few. A row is taken if the hash
    of its keys falls below its group's share, so no rows are sorted or moved.
    """
    counts = {r[0]: r[1] for r in rows.where(F.col(group).isNotNull()).groupBy(group).count().collect()}
    place = F.pmod(F.xxhash64(*keys), F.lit(1 << 30)) / float(1 << 30)
    taken = F.lit(False)
    for value, count in counts.items():
        taken = taken | ((place < size / count) & (F.col(group) == value))  # the cheap test first
    return rows.where(taken)
