"""Overlapping activities of the same athlete (double recordings, duplicate uploads).

A self-join on athlete alone would compare every pair of an athlete's
activities, which is quadratic for a busy account. Instead every activity is
placed in each fixed time bucket its span touches, and the self-join is an
equi-join on (athlete, bucket) plus the overlap test. A pair is reported only
in the bucket holding the start of its overlap, which both activities touch,
so each pair appears exactly once without a distinct. Only activities close
in time are ever compared.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MICROS = 1_000_000


def overlapping_activities(current: DataFrame, bucket_seconds: int = 3600) -> DataFrame:
    """Pairs of distinct ids of one athlete whose [start, start + elapsed) spans overlap.

    Columns: athlete_id, id_a (smaller id), id_b, overlap_seconds. Spans that
    only touch end to start do not overlap; empty spans overlap nothing.
    """
    width = bucket_seconds * MICROS
    spans = current.select(
        "athlete_id", "id", F.unix_micros("start_date").alias("s"),
        (F.unix_micros("start_date") + F.col("elapsed_time") * F.lit(MICROS)).alias("e"),
    ).where(F.col("e") > F.col("s"))
    placed = spans.withColumn("bucket", F.explode(F.sequence(
        F.floor(F.col("s") / F.lit(width)), F.floor((F.col("e") - 1) / F.lit(width)))))
    a = placed.alias("a")
    b = placed.alias("b")
    joined = a.join(b, (F.col("a.athlete_id") == F.col("b.athlete_id"))
                    & (F.col("a.bucket") == F.col("b.bucket"))
                    & (F.col("a.id") < F.col("b.id")))
    start = F.greatest(F.col("a.s"), F.col("b.s"))
    end = F.least(F.col("a.e"), F.col("b.e"))
    return (joined.where((start < end) & (F.floor(start / F.lit(width)) == F.col("a.bucket")))
            .select(F.col("a.athlete_id").alias("athlete_id"), F.col("a.id").alias("id_a"),
                    F.col("b.id").alias("id_b"),
                    F.floor((end - start) / F.lit(MICROS)).cast("bigint").alias("overlap_seconds")))
