"""A zone whose datasets change as a whole: part folders and commits that readers follow.

A snapshot is what one extract run holds of one athlete. The zone's state is a table
with one row per dataset and snapshot it shows, naming the part folder that holds the
rows. ``publish`` writes new snapshots to part folders of their own, then the new state,
and last a commit record of one row, which also tells how many snapshots and which fields
the run wrote. Readers start from the newest commit, so they see
the zone as it was before or after a run, never in between; a run that fails leaves
nothing visible. Published files are never changed: a snapshot that is replaced or taken out
is no longer named by the state. One writer at a time may publish to a zone.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from paceline.operators.joins import join_small
from paceline.schemas import struct_type
from paceline.sources import zones

SNAPSHOT_KEYS = ["athlete_id", "extract_id"]
STATE_DDL = "dataset STRING, athlete_id BIGINT, extract_id BIGINT, stamp STRING, part STRING"
COMMIT_DDL = "version BIGINT, state STRING, written MAP<STRING, STRUCT<snapshots: BIGINT, fields: ARRAY<STRING>>>"
COMMITS = "_commits"

# So many snapshots, grouped by athlete, take some tens of MB as a broadcast; more are joined by a shuffle.
MOST_BROADCAST = 3_000_000


def latest_commit(spark: SparkSession, zone: str) -> Row | None:
    """Version and state of the newest commit, or None for a new zone."""
    try:
        commits = spark.read.schema(COMMIT_DDL).json(f"{zone}/{COMMITS}")
    except AnalysisException as exc:
        if exc.getCondition() == "PATH_NOT_FOUND":
            return None
        raise
    return commits.orderBy(F.desc("version")).first()


def visible_snapshots(spark: SparkSession, zone: str) -> DataFrame:
    """The zone's state: dataset, athlete_id, extract_id, stamp and part of every visible snapshot."""
    commit = latest_commit(spark, zone)
    if commit is None:
        return spark.createDataFrame([], STATE_DDL)
    return spark.read.schema(STATE_DDL).parquet(f"{zone}/_state/{commit.state}")


def read_visible(spark: SparkSession, zone: str, dataset: str, schema: str | T.StructType, all_fields: bool = False) -> DataFrame:
    """Rows of a dataset's visible snapshots, from one commit.

    With ``all_fields`` the columns of ``schema`` are followed by every other field that the records
    hold. If there are any, finding their types costs one more pass.
    """
    declared = struct_type(schema) if isinstance(schema, str) else schema
    shown = visible_snapshots(spark, zone).where(F.col("dataset") == dataset)
    counts = shown.groupBy("part").count().collect()  # at most one per publishing run
    if not counts:
        return spark.createDataFrame([], declared)
    commits = spark.read.schema(COMMIT_DDL).json(f"{zone}/{COMMITS}").where(F.col("state").isin([r.part for r in counts]))
    written = {r.state: r.written for r in commits.select("state", F.col("written")[dataset].alias("written")).collect() if r.written}
    files = [f"{zone}/{dataset}/part={r.part}" for r in counts]
    reader = spark.read.options(**zones.JSON_OPTIONS).option("basePath", f"{zone}/{dataset}")
    fields, names = list(declared.fields), {*declared.names, "part"}
    if all_fields and any(r.part not in written or not names.issuperset(written[r.part].fields) for r in counts):
        fields += [f for f in reader.json(files).schema.fields if f.name not in names]
    rows = reader.schema(T.StructType([*fields, T.StructField("part", T.StringType())])).json(files)
    # Where all that a run wrote is still visible, no row has to be looked up.
    mixed = [r.part for r in counts if r.part not in written or written[r.part].snapshots != r["count"]]
    if not mixed:
        return rows.drop("part")
    seen = join_small(rows.where(F.col("part").isin(mixed)), shown.select(*SNAPSHOT_KEYS, "part"), [*SNAPSHOT_KEYS, "part"], "left_semi")
    return rows.where(~F.col("part").isin(mixed)).unionByName(seen).drop("part")


def rows_of(rows: DataFrame, wanted: DataFrame, count: int) -> DataFrame:
    """The rows that belong to ``wanted`` snapshots, of which there are ``count``.

    Landed rows are wide, so they stay where they are as long as the snapshots' keys fit a broadcast.
    """
    if count > MOST_BROADCAST:
        return join_small(rows, wanted, SNAPSHOT_KEYS, "left_semi")
    by_athlete = wanted.groupBy(F.col("athlete_id").alias("_athlete")).agg(F.collect_set("extract_id").alias("_extracts"))
    same = (F.col("athlete_id") == F.col("_athlete")) & F.array_contains("_extracts", F.col("extract_id"))
    return rows.join(F.broadcast(by_athlete), same, "left_semi")


def publish(named: DataFrame, landed: dict[str, tuple[DataFrame, Callable[[DataFrame], DataFrame]]], zone: str) -> int | None:
    """Bring the named snapshots of a zone up to date; return its version.

    ``named`` has dataset, athlete_id, extract_id and stamp, once each. A snapshot whose stamp the
    zone already has stays as it is, any other is written anew, and a null stamp takes it out.
    Snapshots not named stay. ``landed`` gives, per dataset, the landed rows and their conversion,
    which only sees rows of snapshots to write. Without news nothing at all is written.
    """
    spark = named.sparkSession
    commit = latest_commit(spark, zone)
    held = visible_snapshots(spark, zone)
    part = f"run-{uuid.uuid4().hex}"
    keys = ["dataset", *SNAPSHOT_KEYS]
    both = held.join(named.select(*keys, F.col("stamp").alias("new_stamp"), F.lit(True).alias("named")), keys, "full_outer")
    stays = F.col("named").isNull() | F.coalesce(F.col("stamp") == F.col("new_stamp"), F.lit(False))
    state = both.where("named IS NULL OR new_stamp IS NOT NULL").select(
        *keys, F.coalesce("new_stamp", "stamp").alias("stamp"), F.when(stays, F.col("part")).otherwise(part).alias("part")).persist()
    try:
        found = {(r.dataset, r.new): r["count"] for r in
                 state.groupBy("dataset", (F.col("part") == part).alias("new")).count().collect()}
        if not any(new for _, new in found) and sum(found.values()) == held.count():
            return commit and commit.version
        written = {}
        for dataset, (rows, convert) in landed.items():
            if (dataset, True) in found:
                wanted = state.where((F.col("dataset") == dataset) & (F.col("part") == part)).select(*SNAPSHOT_KEYS)
                news = convert(rows_of(rows, wanted, found[dataset, True]))
                zones.write_json(news, f"{zone}/{dataset}/part={part}", compress=True)
                written[dataset] = (found[dataset, True], news.columns)
        state.write.parquet(f"{zone}/_state/{part}")
    finally:
        state.unpersist()
    version = (commit.version if commit else 0) + 1
    spark.createDataFrame([(version, part, written)], COMMIT_DDL).coalesce(1).write.mode("append").json(f"{zone}/{COMMITS}")
    return version
