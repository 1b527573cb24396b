"""Pace within runs, from the splits of each run (one per kilometre).

Only splits with a number, a distance and a moving time count.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paceline.functions.units import METERS_PER_MILE, meters_to_miles
from paceline.operators.analytics import ROAD_AND_TRAIL


def _counted(split: Column) -> Column:
    return split["split"].isNotNull() & (split["distance"] > 0) & (split["moving_time"] > 0)


def _runs_with_splits(activity_splits: DataFrame, current: DataFrame) -> DataFrame:
    runs = current.where(F.col("sport_type").isin(*ROAD_AND_TRAIL)).select("id", "athlete_id")
    splits = activity_splits.select(F.col("activity_id").alias("id"), F.filter("splits", _counted).alias("splits"))
    return runs.join(splits, "id")


def _pace(seconds: Column, meters: Column) -> Column:
    """Minutes per mile."""
    return (seconds / F.lit(60.0)) / (meters / F.lit(METERS_PER_MILE))


def _ordered() -> Column:
    """The splits in order of their number, equal ones as listed."""
    return F.array_sort(F.transform("splits", lambda s, i: F.struct(
        s["split"].alias("split"), i.alias("i"), s["distance"].alias("distance"), s["moving_time"].alias("moving_time"))))


def _length() -> Column:
    return F.aggregate("ordered", F.lit(0.0), lambda acc, s: acc + s["distance"])


def pace_by_kilometre(activity_splits: DataFrame, current: DataFrame) -> DataFrame:
    """Per athlete and split number: runs, pace over all of them, mean heart rate.

    Where a run first has a split number is noted within its own rows, so tasks hold
    a group per athlete and number, not one per run and number.
    """
    fields = ("split", "distance", "moving_time", "average_heartrate")
    narrow = activity_splits.where("activity_id IS NOT NULL").select("activity_id", F.transform(
        F.filter("splits", _counted), lambda s: F.struct(*[s[name].alias(name) for name in fields])).alias("splits"))
    # A run usually has one row of splits; numbers that another row has already don't count again.
    others = Window.partitionBy("activity_id").rowsBetween(Window.unboundedPreceding, -1)
    known = narrow.withColumn("known", F.flatten(F.collect_set("splits.split").over(others)))
    first = lambda s, i: (F.array_position("splits.split", s["split"]) == i + 1) & ~F.array_contains("known", s["split"])
    marked = known.select("activity_id", F.transform("splits", lambda s, i: F.struct(
        *[s[name].alias(name) for name in fields], first(s, i).alias("first"))).alias("splits"))
    rows = _runs_with_splits(marked, current).select("athlete_id", F.inline("splits"))
    return rows.groupBy("athlete_id", "split").agg(
        F.count_if("first").alias("n_runs"), _pace(F.sum("moving_time"), F.sum("distance")).alias("pace"),
        F.avg("average_heartrate").alias("avg_heartrate"))


def negative_splits(activity_splits: DataFrame, current: DataFrame) -> DataFrame:
    """Pace of each run's first and second half by distance, for runs of two splits or more.

    The split that holds the halfway point is divided in proportion. All work
    is done within the row of the run.
    """

    def add(acc: Column, s: Column) -> Column:
        share = F.greatest(F.lit(0.0), F.least(F.lit(1.0), (F.col("half") - acc["done"]) / s["distance"]))
        return F.struct((acc["done"] + s["distance"]).alias("done"),
                        (acc["first"] + share * s["moving_time"]).alias("first"),
                        (acc["second"] + (F.lit(1.0) - share) * s["moving_time"]).alias("second"))

    zero = F.struct(*[F.lit(0.0).alias(n) for n in ("done", "first", "second")])
    halves = (_runs_with_splits(activity_splits, current).where(F.size("splits") >= 2)
              .withColumn("ordered", _ordered()).withColumn("half", _length() / 2)
              .withColumn("seconds", F.aggregate("ordered", zero, add)))
    return halves.select("id", "athlete_id", _pace(F.col("seconds.first"), F.col("half")).alias("first_pace"),
                         _pace(F.col("seconds.second"), F.col("half")).alias("second_pace")).withColumn(
        "negative", F.col("second_pace") < F.col("first_pace") * F.lit(1 - 1e-9))


def pace_fade(activity_splits: DataFrame, current: DataFrame, band_miles: int = 5) -> DataFrame:
    """Mean pace of the first and last quarter of runs, by length of run.

    A run needs two splits or more; those that a quarter's border crosses are divided in proportion.
    """
    def add(acc: Column, s: Column) -> Column:
        share = lambda start, end: F.greatest(F.lit(0.0), F.least(end, acc["done"] + s["distance"]) - F.greatest(start, acc["done"])) / s["distance"]
        return F.struct((acc["done"] + s["distance"]).alias("done"),
                        (acc["first"] + share(F.lit(0.0), F.col("length") / 4) * s["moving_time"]).alias("first"),
                        (acc["last"] + share(F.col("length") * 3 / 4, F.col("length")) * s["moving_time"]).alias("last"))

    zero = F.struct(*[F.lit(0.0).alias(n) for n in ("done", "first", "last")])
    runs = (_runs_with_splits(activity_splits, current).where(F.size("splits") >= 2)
            .withColumn("ordered", _ordered()).withColumn("length", _length())
            .withColumn("seconds", F.aggregate("ordered", zero, add)))
    paces = runs.select(
        (F.floor(meters_to_miles("length") / band_miles) * band_miles).cast("bigint").alias("length_from"),
        *[_pace(F.col(f"seconds.{part}"), F.col("length") / 4).alias(f"{part}_pace") for part in ("first", "last")])
    return paces.groupBy("length_from").agg(
        F.count(F.lit(1)).alias("n_runs"), F.avg("first_pace").alias("first_pace"), F.avg("last_pace").alias("last_pace"),
        F.avg(F.col("last_pace") / F.col("first_pace") - 1).alias("fade"))


EFFORT_METERS = (5000.0, 10000.0, 21097.5, 42195.0)
SHORT_BY = 0.001  # metres that a run may lack of a distance


def fastest_stretch(distances: np.ndarray, seconds: np.ndarray, meters: float) -> float | None:
    """Least time of an unbroken stretch of ``meters``, given each split's distance and time.

    Pace is even within a split, so the fastest stretch begins or ends where a split does.
    """
    upto, clock = np.append(0.0, np.cumsum(distances)), np.append(0.0, np.cumsum(seconds))
    if upto[-1] < meters - SHORT_BY:
        return None
    spare = max(0.0, upto[-1] - meters)
    begins = np.concatenate([upto[upto <= spare], upto[upto >= meters] - meters, [spare]])
    return float((np.interp(begins + meters, upto, clock) - np.interp(begins, upto, clock)).min())


def best_efforts(activity_splits: DataFrame, current: DataFrame, meters: tuple[float, ...] = EFFORT_METERS) -> DataFrame:
    """Each athlete's fastest time over each distance inside any current run, with the run's id (the smallest on ties)."""
    @F.arrow_udf("array<double>")
    def times(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for distances, seconds in batches:
            yield pa.array([[fastest_stretch(np.array(d, float), np.array(s, float), m) for m in meters]
                            for d, s in zip(distances.to_pylist(), seconds.to_pylist())], pa.list_(pa.float64()))

    runs = _runs_with_splits(activity_splits, current).withColumn("ordered", _ordered()).select(
        "id", "athlete_id", F.posexplode(times(F.col("ordered.distance"), F.col("ordered.moving_time"))).alias("place", "seconds"))
    # Times that differ by rounding errors are ties.
    rank = F.struct(F.round("seconds", 6), "id")
    return runs.where("seconds IS NOT NULL").groupBy("athlete_id", "place").agg(
        F.min_by(F.struct("seconds", "id"), rank).alias("best")).select(
        "athlete_id", F.get(F.array(*map(F.lit, meters)), F.col("place")).alias("meters"), "best.seconds", "best.id")
