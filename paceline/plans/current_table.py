"""A persistent current-activities table maintained by applying complete listings.

Each complete listing replaces its athlete's set of activities: new ids are
inserted, changed ids updated, ids the listing lacks deleted. Incomplete
listings, and listings no newer than the one an athlete has, change nothing.

Storage: an apply writes one version folder ``v=<n>`` with ``rows`` (only the
listings it applied) and ``athletes`` (for every athlete, the extract and the version
its rows come from, so an empty listing is remembered too), then appends a
commit record to ``_commits``. Readers take the newest committed version and join
the rows with ``athletes``, which hides replaced listings; a failed apply is never
visible, and no committed file is rewritten. ``compact`` gathers the visible
rows in one version, so that readers need the earlier folders no more.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paceline.operators.joins import join_small
from paceline.operators.listings import LISTING_KEYS, latest_complete_keys, one_row_per_id

COMMITS = "_commits"
COMMIT_SCHEMA = "version BIGINT, committed_at TIMESTAMP"


def latest_version(spark: SparkSession, table: str) -> int | None:
    """The newest committed version number, or None for a new table."""
    try:
        return spark.read.schema(COMMIT_SCHEMA).json(f"{table}/{COMMITS}").agg(F.max("version")).first()[0]
    except AnalysisException as exc:
        if exc.getCondition() == "PATH_NOT_FOUND":
            return None
        raise


def _athletes(spark: SparkSession, table: str, version: int) -> DataFrame:
    return spark.read.parquet(f"{table}/v={version}/athletes")


def read_current(spark: SparkSession, table: str, version: int | None = None) -> DataFrame | None:
    """Rows of the newest (or the given) committed version; None for a new table."""
    version = latest_version(spark, table) if version is None else version
    if version is None:
        return None
    athletes = _athletes(spark, table, version)
    live = [r.version for r in athletes.select("version").distinct().collect()]  # at most one per apply
    rows = spark.read.parquet(*[f"{table}/v={v}/rows" for v in sorted(live) or [version]])
    return join_small(rows, athletes.select(*LISTING_KEYS), LISTING_KEYS, "left_semi")


def _commit(rows: DataFrame, athletes: DataFrame, table: str, version: int) -> int:
    spark = rows.sparkSession
    rows.write.mode("overwrite").parquet(f"{table}/v={version}/rows")
    athletes.write.mode("overwrite").parquet(f"{table}/v={version}/athletes")
    (spark.range(version, version + 1).select(F.col("id").alias("version"), F.current_timestamp().alias("committed_at"))
     .write.mode("append").json(f"{table}/{COMMITS}"))
    return version


def apply_listings(activities: DataFrame, fetch_log: DataFrame, table: str) -> int | None:
    """Apply the complete listings found in ``activities``; return the table's version.

    For each athlete only its newest complete listing matters, and only if it is
    newer than the one the table holds. When there is none, nothing is written.
    """
    spark = activities.sparkSession
    newest = latest_complete_keys(fetch_log)
    previous = latest_version(spark, table)
    version = (previous or 0) + 1
    if previous is None:
        applied = newest
        athletes = applied.withColumn("version", F.lit(version))
    else:
        held = _athletes(spark, table, previous)
        applied = (newest.join(held.select("athlete_id", F.col("extract_id").alias("held")), "athlete_id", "left")
                   .where("held IS NULL OR extract_id > held").select(*LISTING_KEYS))
        if applied.isEmpty():
            return previous
        athletes = held.join(applied, "athlete_id", "left_anti").unionByName(
            applied.withColumn("version", F.lit(version)))
    rows = one_row_per_id(join_small(activities, applied, LISTING_KEYS, "left_semi"))
    return _commit(rows, athletes, table, version)


def compact(spark: SparkSession, table: str) -> int | None:
    """Write the visible rows as one new version and return it; None for a new table."""
    previous = latest_version(spark, table)
    if previous is None:
        return None
    version = previous + 1
    athletes = _athletes(spark, table, previous).withColumn("version", F.lit(version))
    return _commit(read_current(spark, table, previous), athletes, table, version)
