"""Row numbers in ordered groups that stay balanced when one group is huge.

A window partitioned by a key sends each key's rows to one task, so a key
holding a large share of the data (one very active account, one busy worker)
becomes one oversized task. ``number_rows`` range-partitions the rows by
(group keys, order keys) first: a huge group falls into consecutive slices, each
slice is numbered by an ordinary window, and every slice adds the number of the
group's rows in the slices before it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paceline.session import work_root

SLICE = "__slice"


def number_rows(df: DataFrame, group_cols: list[str], order: list[Column], out_col: str = "n",
                slices: int | None = None) -> DataFrame:
    """Add ``out_col``: the 1-based position of each row in its group, in ``order``.

    Rows equal in every order key take consecutive positions in an unspecified
    order. ``slices`` defaults to the session's shuffle partitions.
    """
    spark = df.sparkSession
    n = slices or int(spark.conf.get("spark.sql.shuffle.partitions"))
    # The slices are checkpointed (shared folder): the numbering and the counts
    # below must see the same ones, also after an executor is lost.
    work_root(spark)
    sliced = (df.repartitionByRange(n, *[F.col(c) for c in group_cols], *order)
              .withColumn(SLICE, F.spark_partition_id()).checkpoint())
    within = Window.partitionBy(SLICE, *group_cols).orderBy(*order)
    before = Window.partitionBy(*group_cols).orderBy(SLICE).rowsBetween(Window.unboundedPreceding, -1)
    offsets = (sliced.groupBy(SLICE, *group_cols).agg(F.count(F.lit(1)).alias("__rows"))
               .select(SLICE, *group_cols, F.sum("__rows").over(before).alias("__before"))
               .where(F.col("__before").isNotNull()))
    # Only the first group of a slice can continue an earlier one, so there are
    # fewer offsets than slices and they are safe to broadcast.
    return (sliced.withColumn(out_col, F.row_number().over(within))
            .join(F.broadcast(offsets), [SLICE, *group_cols], "left")
            .withColumn(out_col, (F.col(out_col) + F.coalesce("__before", F.lit(0))).cast("bigint"))
            .drop(SLICE, "__before"))
