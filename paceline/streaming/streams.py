"""Structured Streaming versions of the landing and reporting jobs.

Sources are file streams over landing folders, read with a declared schema
and a file-name filter (files that do not match, such as notes or partial
uploads with another suffix, are ignored). Every query keeps its progress in
a checkpoint folder; restarting it with the same checkpoint processes only
files it has not seen, so a restart adds no rows and changes no count.

* ``start_raw_to_processed``  stateless conversion, file sink (exactly once).
* ``start_comment_counts``    distinct comments per activity: state per (activity, comment).
* ``start_fetch_errors``      failures per extract and endpoint: aggregate state.
* ``start_first_appearances`` each activity id once, from the first extract that lands it;
  also maintains per-batch daily run increments (``daily_run_distance``).
* ``start_incremental_summary``  the long-run report per extract as its listings arrive.

Stateful streams without a watermark keep their state for as long as the
query runs (all comment ids, all groups). For large deployments configure the
RocksDB state store provider
(``spark.sql.streaming.stateStore.providerClass``) so state lives on local
disk rather than the executor heap.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from paceline.functions.units import miles, utc_date
from paceline.operators.activities import REQUIRED_CONVERSIONS, convert_activities, processed_columns
from paceline.operators.analytics import ALL_RUNS
from paceline.operators.listings import LISTING_KEYS
from paceline.operators.reports import REPORT_COLUMNS, SUMS_DDL, long_run_sums, report_of_sums
from paceline.schemas import REPORT_DDL, struct_type
from paceline.sources.zones import JSON_OPTIONS


def file_stream(spark: SparkSession, folder: str, ddl: str, fmt: str = "json",
                glob: str | None = "*.{json,json.gz}", max_files: int | None = None) -> DataFrame:
    """A streaming DataFrame over files landing in ``folder``, matching ``glob`` (all files without one)."""
    reader = spark.readStream.schema(struct_type(ddl)).format(fmt)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    if fmt == "json":
        reader = reader.options(**JSON_OPTIONS)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", str(max_files))
    return reader.load(folder)


def _trigger(writer, available_now: bool, interval: str):
    return writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)


def start_raw_to_processed(stream: DataFrame, out_dir: str, checkpoint: str,
                           available_now: bool = True, interval: str = "1 minute") -> StreamingQuery:
    """Convert landed raw activities as they arrive, keeping the extract number.

    Stateless: weight training dropped, units converted, repeats kept. The
    Parquet file sink commits each batch through its metadata log, so readers
    of ``out_dir`` see every batch exactly once.
    """
    converted = processed_columns(convert_activities(stream))
    writer = (converted.writeStream.format("parquet").outputMode("append")
              .option("checkpointLocation", checkpoint).option("path", out_dir))
    return _trigger(writer, available_now, interval).start()


def _overwrite_batch(path: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(path)
    return write


def start_comment_counts(stream: DataFrame, out_dir: str, checkpoint: str,
                         available_now: bool = True, interval: str = "1 minute") -> StreamingQuery:
    """Running count of distinct comments per activity, with first and last comment time.

    The streaming state holds one row per (activity, comment id) with the
    least and greatest ``created_at`` seen over its landings, so a comment
    landed many times counts once and the state of a heavily commented
    activity is spread over many state rows, not held in one value. Each batch
    writes the pairs it changed to ``out_dir/pairs/batch_id=<n>`` (replaced on
    retry); ``read_comment_counts`` keeps the newest state of every pair and
    aggregates per activity.
    """
    pairs = stream.groupBy("activity_id", "id").agg(
        F.min("created_at").alias("first_at"), F.max("created_at").alias("last_at"))

    def write(batch: DataFrame, batch_id: int) -> None:
        (batch.withColumn("batch_id", F.lit(batch_id)).write.mode("overwrite")
         .partitionBy("batch_id").option("partitionOverwriteMode", "dynamic")
         .parquet(f"{out_dir}/pairs"))

    writer = (pairs.writeStream.outputMode("update").option("checkpointLocation", checkpoint)
              .foreachBatch(write))
    return _trigger(writer, available_now, interval).start()


def read_comment_counts(spark: SparkSession, out_dir: str) -> DataFrame:
    """Distinct comments and first/last comment time per activity, from emitted pair states."""
    pairs = spark.read.parquet(f"{out_dir}/pairs")
    latest = pairs.groupBy("activity_id", "id").agg(
        F.max_by(F.struct("first_at", "last_at"), "batch_id").alias("p"))
    return latest.groupBy("activity_id").agg(
        F.count(F.lit(1)).alias("n_comments"),
        F.min("p.first_at").alias("first_comment_at"),
        F.max("p.last_at").alias("last_comment_at"))


def start_fetch_errors(stream: DataFrame, out_dir: str, checkpoint: str,
                       available_now: bool = True, interval: str = "1 minute") -> StreamingQuery:
    """Requests, failures and failure rate per extract and endpoint, as the log streams in."""
    counts = stream.groupBy("extract_id", "endpoint").agg(
        F.count(F.lit(1)).alias("n_requests"),
        F.count_if(F.col("status") != 200).alias("n_failed"))
    rated = counts.withColumn("failure_rate", F.col("n_failed") / F.col("n_requests"))
    writer = (rated.writeStream.outputMode("complete").option("checkpointLocation", checkpoint)
              .foreachBatch(_overwrite_batch(out_dir)))
    return _trigger(writer, available_now, interval).start()


FIRST_COLUMNS = ["start_date", "athlete_id", "sport_type", "name", "distance"]


def start_first_appearances(stream: DataFrame, out_dir: str, checkpoint: str,
                            available_now: bool = True, interval: str = "1 minute") -> StreamingQuery:
    """Emit each activity id once, with a row of the first extract that lands it.

    The state store holds every id seen, with the time of the batch that saw it
    first; a batch emits only the ids first seen at its own time. That time is part
    of the checkpoint, so a retried batch emits the same ids again and replaces
    what it had written. Of the rows a batch has for an id, the one with the
    smallest extract_id counts. Each batch writes ``first/batch_id=<n>`` and its runs per
    athlete and UTC day, ``daily/batch_id=<n>``.
    """
    spark = stream.sparkSession
    first = F.min(F.struct("extract_id", *FIRST_COLUMNS)).alias("first")
    seen = (stream.withColumn("batch_at", F.current_timestamp()).groupBy("id")
            .agg(first, F.min("batch_at").alias("seen_at")))
    new = seen.where(F.col("seen_at") == F.current_timestamp()).select("id", "first.*")

    def write(rows: DataFrame, batch_id: int, path: str) -> None:
        (rows.withColumn("batch_id", F.lit(batch_id)).write.mode("overwrite")
         .partitionBy("batch_id").option("partitionOverwriteMode", "dynamic").parquet(path))

    def process(batch: DataFrame, batch_id: int) -> None:
        write(batch, batch_id, f"{out_dir}/first")
        emitted = _first_appearances(spark, out_dir).where(F.col("batch_id") == batch_id)
        daily = (emitted.where(F.col("sport_type").isin(*ALL_RUNS))
                 .groupBy("athlete_id", utc_date("start_date").alias("day"))
                 .agg(F.count(F.lit(1)).alias("n_runs"), F.sum(miles("distance")).alias("miles")))
        write(daily, batch_id, f"{out_dir}/daily")

    writer = new.writeStream.outputMode("update").option("checkpointLocation", checkpoint).foreachBatch(process)
    return _trigger(writer, available_now, interval).start()


def _first_appearances(spark: SparkSession, out_dir: str) -> DataFrame:
    # Declared, as a batch that brings no new id writes no file.
    declared = ("id BIGINT, extract_id BIGINT, start_date TIMESTAMP, athlete_id BIGINT, sport_type STRING, "
                "name STRING, distance DOUBLE, batch_id BIGINT")
    return spark.read.schema(declared).parquet(f"{out_dir}/first")


def read_first_appearances(spark: SparkSession, out_dir: str) -> DataFrame:
    """Every emitted first appearance."""
    return _first_appearances(spark, out_dir).select(
        "id", "athlete_id", F.col("extract_id").alias("first_extract_id"),
        "start_date", "sport_type", "name")


def read_daily_run_distance(spark: SparkSession, out_dir: str) -> DataFrame:
    """Runs and miles per athlete and UTC day, summed over all emitted batches."""
    declared = "athlete_id BIGINT, day DATE, n_runs BIGINT, miles DOUBLE"  # a stream without runs writes no file
    return (spark.read.schema(declared).parquet(f"{out_dir}/daily").groupBy("athlete_id", "day")
            .agg(F.sum("n_runs").cast("bigint").alias("n_runs"), F.sum("miles").alias("miles")))


LISTING_PARTS_DDL = "athlete_id BIGINT, pages_ok BIGINT, n_failed BIGINT, has_empty_page BOOLEAN"
SUMMARY_COLUMNS = ("athlete_id", "extract_id", "type", "sport_type", "average_cadence", "average_heartrate", "average_watts",
                   *REQUIRED_CONVERSIONS)


def start_incremental_summary(activities: DataFrame, fetch_log: DataFrame, state_dir: str, report_dir: str, checkpoint: str,
                              available_now: bool = True, interval: str = "1 minute") -> StreamingQuery:
    """The long-run report once per extract, kept up to date as activities and requests land.

    A batch converts only its own rows. It adds their exact sums per listing, and what its requests
    say of each listing, to ``state_dir``; a retried batch replaces what it had added. The
    reports of the extracts it touched are then made of these sums, of complete listings alone. A
    request that failed later thus takes its listing out again. Reports lie in
    ``report_dir/extract_id=<n>``; see ``read_incremental_summary``.
    """
    spark = activities.sparkSession
    both = activities.select(*SUMMARY_COLUMNS, F.lit(False).alias("logged")).unionByName(
        fetch_log.select(*LISTING_KEYS, "endpoint", "status", "item_count", F.lit(True).alias("logged")), allowMissingColumns=True)

    def add(rows: DataFrame, name: str, batch_id: int, ddl: str) -> DataFrame:
        (rows.withColumn("batch_id", F.lit(batch_id)).write.mode("overwrite").partitionBy("extract_id", "batch_id")
         .option("partitionOverwriteMode", "dynamic").parquet(f"{state_dir}/{name}"))
        return spark.read.schema(f"{ddl}, extract_id BIGINT, batch_id BIGINT").parquet(f"{state_dir}/{name}")

    def process(batch: DataFrame, batch_id: int) -> None:
        touched = [r.extract_id for r in batch.select("extract_id").distinct().collect()]  # extract runs
        sums = add(long_run_sums(convert_activities(batch.where("NOT logged")), tuple(LISTING_KEYS)),
                   "sums", batch_id, f"athlete_id BIGINT, {SUMS_DDL}")
        ok = F.col("status") == 200
        parts = add(batch.where("logged AND endpoint = 'activities'").groupBy(*LISTING_KEYS).agg(
            F.count_if(ok).alias("pages_ok"), F.count_if(~ok).alias("n_failed"),
            F.max(ok & (F.col("item_count") == 0)).alias("has_empty_page")), "listings", batch_id, LISTING_PARTS_DDL)
        complete = (parts.where(F.col("extract_id").isin(touched)).groupBy(*LISTING_KEYS)
                    .agg(F.sum("pages_ok").alias("pages_ok"), F.sum("n_failed").alias("n_failed"), F.max("has_empty_page").alias("ended"))
                    .where("pages_ok > 0 AND n_failed = 0 AND ended").select(*LISTING_KEYS))
        report = report_of_sums(complete.join(sums.where(F.col("extract_id").isin(touched)), LISTING_KEYS, "left"), ("extract_id",))
        extracts = spark.createDataFrame([(e,) for e in touched], "extract_id BIGINT")
        (extracts.join(report, "extract_id", "left").write.mode("overwrite").option("ignoreNullFields", "false")
         .partitionBy("extract_id").option("partitionOverwriteMode", "dynamic").json(report_dir))

    writer = both.writeStream.option("checkpointLocation", checkpoint).foreachBatch(process)
    return _trigger(writer, available_now, interval).start()


def read_incremental_summary(spark: SparkSession, report_dir: str) -> DataFrame:
    """The reports of all extracts that have a complete listing."""
    reports = spark.read.schema(struct_type(f"{REPORT_DDL}, extract_id BIGINT")).json(report_dir)
    return reports.where("number_of_long_runs IS NOT NULL").select("extract_id", *[n for n, _ in REPORT_COLUMNS])
