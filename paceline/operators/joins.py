"""Joins against a side that is usually small.

A broadcast join avoids shuffling the large side, but a broadcast side must
have a proven size. ``join_small`` leaves that decision to Spark's planner,
which broadcasts a side only when its estimated size is under
``spark.sql.autoBroadcastJoinThreshold``. The sides joined here are keys
of listings or athletes, produced by aggregations and filters. Without column
statistics Spark sizes these by the files they come from. Compressed files are
smaller than their rows in memory, so sessions of this library scale the estimate up
(``spark.sql.sources.fileCompressionFactor``). Beyond the threshold the join is a shuffle join, which adaptive
execution re-plans at runtime from actual sizes (converting it to a broadcast
when the side proves small, or splitting skewed partitions when a key is hot).
No extra job is run to count the small side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame


def join_small(big: DataFrame, small: DataFrame, on: list[str], how: str = "inner") -> DataFrame:
    """Join ``big`` with ``small``; broadcast only when Spark's size bound allows it."""
    return big.join(small, on, how)
