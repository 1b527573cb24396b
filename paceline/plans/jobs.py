"""End-to-end jobs between zones.

* ``land_raw_zone``     raw activities -> a snapshot per extract in a raw zone (JSON Lines, nulls kept)
* ``raw_to_processed``  complete listings and usable totals, converted -> a processed zone
* ``refresh_processed_zone``  the same for each athlete's newest ready snapshot only
* ``processed_to_report``  processed current listings -> the long-run report as JSON
* ``export_report_parquet``  the report as Parquet, replacing the previous version

Every job is a short chain of scans, narrow transforms and at most a couple of
aggregations. A processed zone (``sources.snapshots``) changes from one version to
the next as a whole, and a run converts only what is new.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from paceline.operators.activities import convert_activities
from paceline.operators.audit import snapshot_load_check
from paceline.operators.joins import join_small
from paceline.operators.listings import LISTING_KEYS, complete_listings
from paceline.operators.reports import long_run_summary
from paceline.operators.totals import classify_totals_docs, convert_stats, parse_totals_docs
from paceline.schemas import (
    ACTIVITIES_DDL, PROCESSED_ACTIVITIES_DDL, REPORT_DDL, TOTALS_RECORD_DDL, struct_type,
)
from paceline.sources import snapshots, zones


class MissingInputError(FileNotFoundError):
    """A required input dataset of a job could not be read."""


def require_inputs(loaders: dict) -> dict[str, DataFrame]:
    """Load every required input; raise naming each one that is missing."""
    loaded, missing = {}, []
    for name, load in loaders.items():
        df, err = zones.try_read(load, name)
        if df is None:
            missing.append(err)
        else:
            loaded[name] = df
    if missing:
        raise MissingInputError("missing input: " + "; ".join(missing))
    return loaded


def land_raw_zone(activities: DataFrame, zone: str) -> DataFrame:
    """Land activities as JSON Lines, one snapshot per extract_id.

    Null fields are written explicitly and timestamps keep microseconds. An extract
    that lands again replaces its old snapshot as a whole; other extracts stay.
    Returns the zone's rows read back with the declared schema.
    """
    path = f"{zone.rstrip('/')}/activities"
    zones.write_snapshots(activities, path, key="extract_id", keep_nulls=True)
    schema = struct_type(ACTIVITIES_DDL)
    return zones.read_snapshots(activities.sparkSession, path, schema).select(*schema.fieldNames())


def load_listings(spark: SparkSession, path: str, out: str, columns: tuple[str, ...]) -> DataFrame:
    """Load activity arrays of which some elements may be malformed; return a row per element.

    The files lie in ``extract_id=<n>`` folders under ``path``. An element that is no object, or has a
    value that its column can't hold, is ``corrupt``: its text is kept as ``record``, its other
    columns are null, and no other row changes. Good and corrupt rows are written apart
    (``out/elements/corrupt=...``), and their numbers per extract to ``out/status``.
    """
    kinds = {f.name: f for f in struct_type(ACTIVITIES_DDL)}
    declared = T.StructType([kinds[c] for c in columns])
    corrupt = F.col("record").isNotNull()
    value = lambda name: F.when(~corrupt, F.col(name)).alias(name)
    rows = zones.read_json_array(spark, path, declared, corrupt_column="record").select(
        F.regexp_extract("_file", r"extract_id=(\d+)", 1).cast("bigint").alias("extract_id"), corrupt.alias("corrupt"),
        *[value(c) for c in columns if c != "extract_id"], "record")
    rows.write.partitionBy("corrupt").parquet(f"{out}/elements")
    loaded = spark.read.schema(rows.schema).parquet(f"{out}/elements").select(*rows.columns)
    loaded.groupBy("extract_id").agg(F.count_if(~F.col("corrupt")).alias("rows"), F.count_if("corrupt").alias("corrupt_rows")).withColumn(
        "status", F.when(F.col("corrupt_rows") == 0, "ok").otherwise("partial")).write.parquet(f"{out}/status")
    return loaded


def _named_documents(totals_docs: DataFrame) -> DataFrame:
    """Snapshots with a totals document; the stamp is null where none can be used."""
    usable = F.when(F.col("reason").isNull(), F.struct("fetched_at", F.xxhash64("body")))
    return classify_totals_docs(totals_docs).groupBy(*LISTING_KEYS).agg(
        F.to_json(F.max(usable)).alias("stamp")).select(F.lit("stats").alias("dataset"), *LISTING_KEYS, "stamp")


def _landed(activities: DataFrame, totals_docs: DataFrame) -> dict:
    return {"activities": (activities, convert_activities),
            "stats": (totals_docs, lambda docs: convert_stats(parse_totals_docs(docs)))}


def raw_to_processed(activities: DataFrame, fetch_log: DataFrame, totals_docs: DataFrame, zone: str) -> int | None:
    """Bring a processed zone up to date with landed listings and totals; return its version.

    The zone shows ``activities``, the converted rows of complete listings (weight training
    dropped, unknown columns passed through, repeats kept), and ``stats``, the converted records of
    usable totals documents. Only listings and documents that are new or landed again are
    converted; a listing that the log now shows as incomplete is taken out. What the inputs
    don't mention stays, and so does a listing whose rows are not among them.
    """
    requested = fetch_log.where("endpoint = 'activities'").groupBy(*LISTING_KEYS).agg(
        F.count(F.lit(1)).alias("requests"), F.max("requested_at").alias("last_request_at"))
    stamp = F.when(F.col("complete"), F.to_json(F.struct("landed_rows", "requests", "last_request_at")))
    listings = (complete_listings(activities, fetch_log).join(requested, LISTING_KEYS, "left")
                .where("NOT complete OR landed_rows > 0 OR logged_items = 0")
                .select(F.lit("activities").alias("dataset"), *LISTING_KEYS, stamp.alias("stamp")))
    return snapshots.publish(listings.unionByName(_named_documents(totals_docs)), _landed(activities, totals_docs), zone.rstrip("/"))


def refresh_processed_zone(activities: DataFrame, fetch_log: DataFrame, totals_docs: DataFrame, zone: str) -> int | None:
    """Let a zone show each athlete's newest snapshot that is ready; return its version.

    A snapshot is ready with a complete listing and a usable totals document. It replaces all that
    the zone shows of its athlete, even if its listing is empty. One that is not ready, or no
    newer than what the zone has, changes nothing.
    """
    zone = zone.rstrip("/")
    held = snapshots.visible_snapshots(activities.sparkSession, zone)
    ready = snapshot_load_check(totals_docs, activities, fetch_log).where("ready")
    newest = ready.groupBy("athlete_id").agg(F.max("extract_id").alias("extract_id"))
    had = held.groupBy("athlete_id").agg(F.max("extract_id").alias("had"))
    # One row per athlete at most; kept, as it says both what comes and what goes.
    news = newest.join(had, "athlete_id", "left").where("had IS NULL OR extract_id > had").select(*LISTING_KEYS).persist()
    datasets = F.explode(F.array(F.lit("activities"), F.lit("stats"))).alias("dataset")
    shown = news.select(datasets, *LISTING_KEYS, F.lit("newest").alias("stamp"))
    hidden = held.join(news.select("athlete_id"), "athlete_id", "left_semi").select(
        "dataset", *LISTING_KEYS, F.lit(None).cast("string").alias("stamp"))
    try:
        return snapshots.publish(shown.unionByName(hidden), _landed(activities, totals_docs), zone)
    finally:
        news.unpersist()


def read_processed_activities(spark: SparkSession, zone: str) -> DataFrame:
    """Processed activities with the declared schema."""
    return snapshots.read_visible(spark, zone.rstrip("/"), "activities", PROCESSED_ACTIVITIES_DDL)


def read_all_processed_fields(spark: SparkSession, zone: str) -> DataFrame:
    """Processed activities with every field their records hold.

    Known fields have their declared types; the types of others are found in
    the files. Only a zone with other fields needs that pass over them.
    """
    declared = struct_type(PROCESSED_ACTIVITIES_DDL).fields
    names = {f.name for f in declared}
    declared += [f for f in struct_type(ACTIVITIES_DDL).fields if f.name not in names]
    return snapshots.read_visible(spark, zone.rstrip("/"), "activities", T.StructType(declared), all_fields=True)


def read_processed_stats(spark: SparkSession, zone: str) -> DataFrame:
    """Processed totals records (times as text) with the declared schema."""
    ddl = TOTALS_RECORD_DDL.replace("moving_time BIGINT", "moving_time STRING").replace(
        "elapsed_time BIGINT", "elapsed_time STRING")
    return snapshots.read_visible(spark, zone.rstrip("/"), "stats", ddl)


def current_processed(spark: SparkSession, zone: str) -> DataFrame:
    """Processed rows of each athlete's latest complete listing, repeats kept."""
    latest = (snapshots.visible_snapshots(spark, zone.rstrip("/")).where("dataset = 'activities'")
              .groupBy("athlete_id").agg(F.max("extract_id").alias("extract_id")))
    return join_small(read_processed_activities(spark, zone), latest, LISTING_KEYS, "left_semi")


def read_report(spark: SparkSession, path: str, by_ddl: str = "") -> DataFrame:
    """A written report, read back with its declared schema."""
    ddl = f"{by_ddl}, {REPORT_DDL}" if by_ddl else REPORT_DDL
    return zones.read_json(spark, path, ddl)


def processed_to_report(spark: SparkSession, zone: str, report_dir: str,
                        by: tuple[str, ...] = ()) -> DataFrame:
    """The long-run report over current processed listings, written as JSON.

    Reads the processed zone with its declared schema, reports over each
    athlete's latest complete listing, writes the report (null means kept)
    into ``report_dir`` replacing what was there, and returns it as read back.
    """
    report = long_run_summary(current_processed(spark, zone), by=by)
    # The global report is one row: write it as one file. A grouped report
    # keeps its partitioning so that many groups are written in parallel.
    out = report if by else report.coalesce(1)
    zones.write_json(out, report_dir, partition_by=None, keep_nulls=True)
    by_ddl = ", ".join(f"{c} BIGINT" for c in by)
    return read_report(spark, report_dir, by_ddl).select(*report.columns)


def report_on_path(spark: SparkSession, path: str, report_dir: str) -> DataFrame:
    """The long-run report over the processed activities at any JSON ``path``.

    The path may be a file or a folder, of one array or one record per line. The
    report is written as JSON to ``report_dir`` and returned as read back.
    """
    rows = zones.read_json(spark, path, PROCESSED_ACTIVITIES_DDL, zones.has_multiline_documents(spark, path))
    zones.write_json(long_run_summary(rows).coalesce(1), report_dir, partition_by=None)
    return read_report(spark, report_dir)


def export_report_parquet(report: DataFrame, path: str) -> DataFrame:
    """Write the report as Parquet, replacing the previous version; read it back."""
    report.coalesce(1).write.mode("overwrite").parquet(path)
    return report.sparkSession.read.parquet(path)
