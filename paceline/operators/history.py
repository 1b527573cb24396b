"""How activities change from one complete listing of their athlete to the next.

An activity occurs at most once per extract run after its copies are merged, so
the windows below, one group per activity, are bounded by the number of runs.
"""

from __future__ import annotations

from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from paceline.operators.joins import join_small
from paceline.operators.listings import LISTING_KEYS, complete_listing_keys, complete_listing_rows

TRACKED = ("name", "type", "sport_type", "distance", "moving_time", "elapsed_time", "gear_id")


def _per_activity() -> WindowSpec:
    return Window.partitionBy("athlete_id", "id").orderBy("extract_id")


def listed_values(rows: DataFrame, columns: tuple[str, ...]) -> DataFrame:
    """One row per listing and id; where copies differ, each column's smallest value."""
    return rows.groupBy(*LISTING_KEYS, "id").agg(*[F.min(c).alias(c) for c in columns])


def with_neighbours(listings: DataFrame) -> DataFrame:
    """Listings with the extract_id of the athlete's previous and next one."""
    runs = Window.partitionBy("athlete_id").orderBy("extract_id")
    return listings.select(*LISTING_KEYS, F.lag("extract_id").over(runs).alias("previous_extract_id"),
                           F.lead("extract_id").over(runs).alias("next_extract_id"))


def _with_previous(values: DataFrame, listings: DataFrame, columns: tuple[str, ...]) -> DataFrame:
    """Add ``before``: the values in the athlete's previous listing, null if it lacks the id."""
    last = F.lag(F.struct("extract_id", *columns)).over(_per_activity())
    return (join_small(values, with_neighbours(listings), LISTING_KEYS).withColumn("before", last)
            .withColumn("before", F.when(F.col("before.extract_id") == F.col("previous_extract_id"), F.col("before"))))


def _changed(column: str) -> Column:
    return ~F.col(column).eqNullSafe(F.col(f"before.{column}"))


def listing_drift(activities: DataFrame, fetch_log: DataFrame,
                  fields: tuple[str, ...] = ("sport_type", "distance")) -> DataFrame:
    """Per extract and field: activities compared with the listing before, and those changed."""
    values = listed_values(complete_listing_rows(activities, fetch_log), fields)
    compared = _with_previous(values, complete_listing_keys(fetch_log), fields).where("before IS NOT NULL")
    counts = compared.groupBy("extract_id").agg(
        F.count(F.lit(1)).alias("n_compared"),
        F.array(*[F.struct(F.lit(f).alias("field"), F.count_if(_changed(f)).alias("n_changed"),
                           F.count_if(_changed(f) & F.col(f).isNull()).alias("n_to_null")) for f in fields])
        .alias("fields"))
    return counts.select("extract_id", "n_compared", F.inline("fields")).select(
        "extract_id", "field", "n_compared", "n_changed", "n_to_null")


def record_listings(activities: DataFrame, fetch_log: DataFrame, table: str) -> None:
    """Add the complete listings that the history table at ``table`` does not hold yet.

    A listing counts as held once it stands in ``listings``, which is written
    last; a run that failed before that is repeated without harm.
    """
    spark = activities.sparkSession
    new = complete_listing_keys(fetch_log)
    try:
        new = new.join(spark.read.parquet(f"{table}/listings"), LISTING_KEYS, "left_anti")
    except AnalysisException as exc:
        if exc.getCondition() != "PATH_NOT_FOUND":
            raise
    if new.isEmpty():
        return
    rows = join_small(activities, new, LISTING_KEYS, "left_semi")
    listed_values(rows, TRACKED).write.mode("append").parquet(f"{table}/values")
    new.write.mode("append").parquet(f"{table}/listings")


def read_history(spark: SparkSession, table: str) -> DataFrame:
    """Every version of each activity, with the extracts between which it held.

    A version lasts while successive listings of the athlete hold the id with equal
    tracked values. ``valid_to`` is the first listing after it, null if none.
    """
    listings = spark.read.parquet(f"{table}/listings")
    # A repeated run may have written the values of a listing twice.
    values = listed_values(spark.read.parquet(f"{table}/values"), TRACKED)
    starts = F.col("before").isNull() | reduce(Column.__or__, [_changed(c) for c in TRACKED])
    numbered = _with_previous(values, listings, TRACKED).withColumn("starts", starts).withColumn(
        "version", F.count_if("starts").over(_per_activity()))
    return numbered.groupBy("athlete_id", "id", "version").agg(
        F.min("extract_id").alias("valid_from"),
        F.max_by("next_extract_id", "extract_id").alias("valid_to"),
        *[F.min(c).alias(c) for c in TRACKED]).drop("version")
