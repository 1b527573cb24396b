"""Named queries over a table folder.

Each function takes a SparkSession and the folder holding the landed tables
(``activities``, ``athletes``, ``comments``, ``totals_docs``, ``fetch_log``
as Parquet) and returns a lazy DataFrame with the query's columns. Jobs that
must write (zones, reports, stream checkpoints) write under the session's
shared work folder (see ``paceline.session.job_dir``), in a folder derived
from the job and the input folder, so that a rerun replaces its own output.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paceline.operators import activities as act
from paceline.operators import analytics as ana
from paceline.operators import athletes as ath
from paceline.operators import comments as com
from paceline.operators import graph, history, splits
from paceline.operators import listings as lst
from paceline.operators import overlaps as ovl
from paceline.operators import reports as rep
from paceline.plans import current_table, jobs
from paceline.schemas import ACTIVITIES_DDL, TABLE_DDL, struct_type
from paceline.session import job_dir, run_dir
from paceline.sources import zones
from paceline.sources.tables import read_table, table_path
from paceline.streaming import streams

LOG = logging.getLogger(__name__)


def _t(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return read_table(spark, data_dir, name)


def _current(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """Current activities with their ids and the named columns.

    Only these are read, and the times that usually decide between copies of an id.
    """
    wanted = dict.fromkeys(("athlete_id", "extract_id", "id", *lst.COPY_ORDER[:3], *columns))
    rows = _t(spark, data_dir, "activities").select(*wanted)
    return lst.current_activities(rows, _t(spark, data_dir, "fetch_log"))


def _converted_current_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = lst.current_listing_rows(_t(spark, data_dir, "activities"), _t(spark, data_dir, "fetch_log"))
    return act.convert_activities(rows)


# --- activities: selection and conversion -------------------------------------------------

def exclude_activity_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed activities without weight training (null type kept)."""
    return act.exclude_activity_type(_t(spark, data_dir, "activities")).select(
        "id", "athlete_id", "extract_id", "type", "sport_type")


def convert_activities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every landed activity except weight training, in imperial units."""
    return act.processed_columns(act.convert_activities(_t(spark, data_dir, "activities")))


def filter_long_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Converted long runs over the whole activities table."""
    conv = act.convert_activities(_t(spark, data_dir, "activities"))
    return rep.filter_long_runs(conv).select(
        "id", "athlete_id", "extract_id", "sport_type", "distance", "elapsed_time")


def filter_long_or_trail_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Converted trail runs and long road runs over the whole activities table."""
    conv = act.convert_activities(_t(spark, data_dir, "activities"))
    return rep.filter_long_or_trail_runs(conv).select(
        "id", "athlete_id", "extract_id", "sport_type", "distance", "elapsed_time")


def preview_activities(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first 20 converted activities by id, extract_id and name."""
    conv = act.convert_activities(_t(spark, data_dir, "activities"))
    order = [F.col("id").asc_nulls_first(), F.col("extract_id").asc_nulls_first(),
             F.col("name").asc_nulls_first()]
    return act.preview(conv, 20, order).select("id", "extract_id", "name", "sport_type", "distance")


def count_non_null_sport_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per athlete: landed rows and rows with a sport type."""
    return rep.count_rows_with(_t(spark, data_dir, "activities"))


def quarantine_suspect_activities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed rows breaking plausibility rules, one row per rule; written apart."""
    flagged = act.flag_suspect_activities(_t(spark, data_dir, "activities"))
    out = run_dir(spark, "quarantine_suspect_activities")
    flagged.write.mode("overwrite").partitionBy("reason").parquet(f"{out}/quarantine")
    act.clean_activities(_t(spark, data_dir, "activities")).write.mode("overwrite").parquet(
        f"{out}/clean")
    # Declared, as there may be no suspect row and so no file.
    return spark.read.schema("id BIGINT, athlete_id BIGINT, extract_id BIGINT, reason STRING").parquet(f"{out}/quarantine")


def dedupe_listing_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Activities a listing returned more than once, and whether the copies agree."""
    return act.listing_repeats(_t(spark, data_dir, "activities"))


# --- listings ----------------------------------------------------------------------------

def complete_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per athlete and extract: paging outcome, landed rows and completeness."""
    return lst.complete_listings(_t(spark, data_dir, "activities"), _t(spark, data_dir, "fetch_log"))


def listing_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every row's 1-based position in its listing, newest first."""
    return lst.listing_positions(_t(spark, data_dir, "activities"))


def first_n_activities(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first 100 rows of every listing."""
    return lst.first_n_activities(_t(spark, data_dir, "activities"), 100)


def activity_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inserts, updates and deletes between consecutive complete listings."""
    return lst.activity_changes(_t(spark, data_dir, "activities"), _t(spark, data_dir, "fetch_log"))


def deleted_activities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Activities absent from the athlete's current listing but seen before."""
    return lst.deleted_activities(_t(spark, data_dir, "activities"), _t(spark, data_dir, "fetch_log"))


def late_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Activities first listed after an earlier complete listing missed them."""
    return lst.late_uploads(_t(spark, data_dir, "activities"), _t(spark, data_dir, "fetch_log"))


def listing_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per extract and field: activities edited since the athlete's previous complete listing."""
    return history.listing_drift(_t(spark, data_dir, "activities"), _t(spark, data_dir, "fetch_log"))


def activity_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every version of each activity, from a stored history of complete listings."""
    table = run_dir(spark, "activity_history")
    history.record_listings(_t(spark, data_dir, "activities"), _t(spark, data_dir, "fetch_log"), table)
    return history.read_history(spark, table).select(
        "athlete_id", "id", "valid_from", "valid_to", *history.TRACKED)


# --- reports -----------------------------------------------------------------------------

def long_run_summary_by_athlete(spark: SparkSession, data_dir: str) -> DataFrame:
    """The long-run report per athlete over its current listing."""
    return rep.long_run_summary(_converted_current_rows(spark, data_dir), by=("athlete_id",))


def long_or_trail_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trail runs plus long road runs over current listings, whole-number means."""
    return rep.long_or_trail_summary(_converted_current_rows(spark, data_dir))


def long_run_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The long-run report over current listings, computed directly (no zones)."""
    return rep.long_run_summary(_converted_current_rows(spark, data_dir))


def rounded_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per sport type, rounded means of converted metrics over current listings."""
    return rep.rounded_averages(_converted_current_rows(spark, data_dir)).select(
        "sport_type", "n_rows", *[f"avg_{c}" for c in rep.AVERAGED_COLUMNS])


def _processed_zone(spark: SparkSession, data_dir: str) -> str:
    """Run the landing job into a zone of its own, so that no earlier run's rows are read with it."""
    loaded = jobs.require_inputs({
        "activities": lambda: _t(spark, data_dir, "activities"),
        "totals_docs": lambda: _t(spark, data_dir, "totals_docs"),
        "fetch_log": lambda: _t(spark, data_dir, "fetch_log"),
    })
    zone = run_dir(spark, "processed")
    jobs.raw_to_processed(loaded["activities"], loaded["fetch_log"], loaded["totals_docs"], zone)
    return zone


def raw_to_processed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the landing job into the processed zone; return processed activities."""
    zone = _processed_zone(spark, data_dir)
    return jobs.read_processed_activities(spark, zone).select(*act.PROCESSED_ACTIVITY_COLUMNS)


def _by_extract(table: DataFrame, path: str) -> DataFrame:
    """The table's rows of all extracts, from a copy with a folder per extract."""
    landed = table.where("extract_id IS NOT NULL").hint("rebalance", "extract_id")
    landed.sortWithinPartitions("extract_id").write.partitionBy("extract_id").parquet(path)
    return table.sparkSession.read.schema(table.schema).parquet(path).select(*table.columns)


def refresh_processed_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the extracts one after another to one processed zone; return its activities."""
    run = run_dir(spark, "refreshed_zone")
    # Laid out by extract, so that each run reads what its extract landed, not the whole tables.
    tables = [_by_extract(_t(spark, data_dir, name), f"{run}/landed/{name}") for name in ("activities", "fetch_log", "totals_docs")]
    zone = f"{run}/zone"
    extracts = zones.union_frames([t.select("extract_id") for t in tables]).distinct()
    for (extract,) in sorted(extracts.collect()):  # one per extract run
        jobs.refresh_processed_zone(*[t.where(F.col("extract_id") == extract) for t in tables], zone)
    return jobs.read_processed_activities(spark, zone).select(*act.PROCESSED_ACTIVITY_COLUMNS)


def processed_with_all_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the landing job and read back every field of the processed activities."""
    rows = jobs.read_all_processed_fields(spark, _processed_zone(spark, data_dir))
    names = [f.name for f in struct_type(ACTIVITIES_DDL)]
    names.insert(names.index("average_cadence") + 1, "steps_per_minute")
    return rows.select(*names, *[c for c in rows.columns if c not in names])


def processed_to_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land processed rows, then report on current listings; return the written report."""
    return jobs.processed_to_report(spark, _processed_zone(spark, data_dir), job_dir(spark, "report_json", data_dir))


def report_on_json_path(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export each extract's converted activities to a JSON path and report on every path."""
    out = run_dir(spark, "report_on_json_path")
    rows = _t(spark, data_dir, "activities")
    zones.write_json(act.convert_activities(rows), f"{out}/rows", compress=True)
    exported = {r.extract_id for r in zones.read_json(spark, f"{out}/rows", "extract_id BIGINT").distinct().collect()}
    reports = []
    for (extract,) in rows.select("extract_id").distinct().collect():  # one per extract run
        path = f"{out}/rows/extract_id={extract}"
        if extract not in exported:  # nothing but weight training: an empty folder
            path = f"{out}/none/{extract}"
            spark.createDataFrame([], "id BIGINT").write.json(path)
        report = jobs.report_on_path(spark, path, f"{out}/reports/{extract}")
        reports.append(report.select(F.lit(extract).cast("bigint").alias("extract_id"), "*"))
    return zones.union_frames(reports)


def export_report_parquet(spark: SparkSession, data_dir: str) -> DataFrame:
    """The long-run report written as Parquet (replacing the last one) and read back."""
    report = long_run_report(spark, data_dir)
    return jobs.export_report_parquet(report, job_dir(spark, "report_parquet", data_dir))


def land_raw_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land activities per extract as JSON Lines and read them back unchanged."""
    zone = run_dir(spark, "raw_zone")
    return jobs.land_raw_zone(_t(spark, data_dir, "activities"), zone)


# --- totals ------------------------------------------------------------------------------


# --- current activities and analytics -------------------------------------------------------

def merge_current_activities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert complete listings into the persistent current table; return its rows."""
    table = run_dir(spark, "current_activities")
    current_table.apply_listings(_t(spark, data_dir, "activities"), _t(spark, data_dir, "fetch_log"), table)
    return current_table.read_current(spark, table).select(
        "id", "athlete_id", "extract_id", "name", "type", "sport_type", "start_date", "distance",
        "moving_time", "elapsed_time", "kudos_count", "comment_count", "gear_id")


def weekly_distance_by_athlete(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly volume per athlete and sport type from current activities."""
    return ana.weekly_distance(_current(spark, data_dir, "sport_type", "start_date_local", "distance", "moving_time", "total_elevation_gain"))


def monthly_totals_by_sport_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly totals per sport type across athletes."""
    return ana.monthly_totals(_current(spark, data_dir, "sport_type", "start_date_local", "distance", "moving_time"))


def rolling_28_day_run_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every current run, the athlete's run miles over the preceding 28 days."""
    return ana.rolling_run_distance(_current(spark, data_dir, "sport_type", "start_date", "distance"), 28)


def personal_bests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Longest run and fastest 5 km+ pace per athlete."""
    return ana.personal_bests(_current(spark, data_dir, "sport_type", "distance", "moving_time"))


def run_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Longest streak of consecutive local run days per athlete."""
    return ana.run_streaks(_current(spark, data_dir, "sport_type", "start_date_local"))


def heart_rate_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current runs per athlete and heart-rate band."""
    return ana.heart_rate_bands(_current(spark, data_dir, "sport_type", "moving_time", "average_heartrate"))


def pace_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs per half-minute pace bucket."""
    return ana.pace_histogram(_current(spark, data_dir, "sport_type", "distance", "moving_time"))


def elevation_top10(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten athletes who climbed most."""
    return ana.elevation_top(_current(spark, data_dir, "total_elevation_gain"), 10)


def multisport_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Back-to-back activities grouped into sessions with a 30-minute gap."""
    return ana.multisport_sessions(_current(spark, data_dir, "sport_type", "start_date", "elapsed_time"), 30)


def training_load_ewma(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily load, fitness and fatigue per athlete."""
    return ana.training_load(_current(spark, data_dir, "start_date_local", "moving_time"))


def weekly_load_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each week's training load against the athlete's last four weeks."""
    return ana.weekly_load_ratio(_current(spark, data_dir, "start_date_local", "moving_time"))


def pace_by_kilometre(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pace and heart rate per athlete and kilometre of their current runs."""
    return splits.pace_by_kilometre(_t(spark, data_dir, "activity_splits"), _current(spark, data_dir, "sport_type"))


def negative_splits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether the second half of each current run was faster than the first."""
    return splits.negative_splits(_t(spark, data_dir, "activity_splits"), _current(spark, data_dir, "sport_type"))


def pace_fade_by_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much slower the last quarter of a run is than the first, by length of run."""
    return splits.pace_fade(_t(spark, data_dir, "activity_splits"), _current(spark, data_dir, "sport_type"))


def best_efforts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each athlete's fastest 5 km, 10 km, half marathon and marathon inside any current run."""
    return splits.best_efforts(_t(spark, data_dir, "activity_splits"), _current(spark, data_dir, "sport_type"))


def approx_pace_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median and 90th-percentile pace per athlete."""
    return ana.approx_pace_quantiles(_current(spark, data_dir, "sport_type", "distance", "moving_time"))


def approx_weekly_active_athletes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct active athletes per week."""
    return ana.approx_weekly_active_athletes(_current(spark, data_dir, "start_date_local"))


def overlapping_activities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of an athlete's current activities whose time spans overlap."""
    return ovl.overlapping_activities(_current(spark, data_dir, "start_date", "elapsed_time"))


# --- athletes, clubs, gear ----------------------------------------------------------------

def athlete_profile_flat(spark: SparkSession, data_dir: str) -> DataFrame:
    """One flat row per athlete profile."""
    return ath.profile_flat(_t(spark, data_dir, "athletes"))


def athlete_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile fields beside current activity counts and distance."""
    return ath.athlete_summary(_t(spark, data_dir, "athletes"),
        _current(spark, data_dir, "sport_type", "start_date", "distance"))


def gear_mileage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distance per shoe and bike beside the profile's own figure."""
    return ath.gear_mileage(_t(spark, data_dir, "athletes"),
        _current(spark, data_dir, "gear_id", "distance"))


def gear_retirement_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shoes with more than 400 miles, listed and profile miles together."""
    return ath.worn_shoes(_t(spark, data_dir, "athletes"), _current(spark, data_dir, "gear_id", "distance"))


def club_activity_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Members and their current activities per club."""
    return ath.club_activity_summary(_t(spark, data_dir, "athletes"),
        _current(spark, data_dir, "sport_type", "distance"))


def club_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Connected groups of athletes through shared clubs."""
    return graph.club_components(_t(spark, data_dir, "athletes"))


# --- comments ----------------------------------------------------------------------------

def top_commenters(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 100 authors with most distinct comments."""
    return com.top_commenters(_t(spark, data_dir, "comments"), 100)


def comment_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Athletes mentioned in comments."""
    return com.comment_mentions(_t(spark, data_dir, "comments"))


def fetch_comments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed comments on the first 100 activities of their listing."""
    first = lst.first_n_activities(_t(spark, data_dir, "activities"), 100)
    return com.comments_of_first_activities(_t(spark, data_dir, "comments"), first)


def comment_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Comments each listing reports against those landed, and those that the limit of 100 activities left out."""
    activities = _t(spark, data_dir, "activities")
    return com.comment_coverage(activities, _t(spark, data_dir, "comments"), lst.first_n_activities(activities, 100))


# --- extract runs ------------------------------------------------------------------------


def _load(spark: SparkSession, data_dir: str, name: str) -> DataFrame | None:
    """A table, or None with a warning that names it if it cannot be read."""
    df, error = zones.try_read(lambda: _t(spark, data_dir, name), name)
    if error:
        LOG.warning("dataset failed to load: %s", error)
    return df


# --- streams -----------------------------------------------------------------------------

def _table_stream(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    # As a pattern that fits only the table's own name, the path may be a file or a folder of part files.
    return streams.file_stream(spark, f"{table_path(data_dir, name)[:-1]}[t]", TABLE_DDL[name], fmt="parquet", glob=None)


def _run(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def stream_raw_to_processed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land activities as raw JSON snapshots, then convert them with a file stream."""
    run = run_dir(spark, "stream_raw_to_processed")
    jobs.land_raw_zone(_t(spark, data_dir, "activities"), f"{run}/raw")
    stream = streams.file_stream(spark, f"{run}/raw/activities", ACTIVITIES_DDL)
    _run(streams.start_raw_to_processed(stream, f"{run}/processed", f"{run}/checkpoint"))
    return spark.read.parquet(f"{run}/processed").select(*act.PROCESSED_ACTIVITY_COLUMNS)


def stream_comment_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct comments per activity from the comment landings as a stream."""
    run = run_dir(spark, "stream_comment_counts")
    _run(streams.start_comment_counts(_table_stream(spark, data_dir, "comments"),
                                      f"{run}/out", f"{run}/checkpoint"))
    return streams.read_comment_counts(spark, f"{run}/out")


def stream_fetch_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Failures per extract and endpoint from the request log as a stream."""
    run = run_dir(spark, "stream_fetch_errors")
    _run(streams.start_fetch_errors(_table_stream(spark, data_dir, "fetch_log"),
                                    f"{run}/out", f"{run}/checkpoint"))
    return spark.read.parquet(f"{run}/out")


def _first_appearances(spark: SparkSession, data_dir: str) -> str:
    run = run_dir(spark, "stream_first_appearances")
    _run(streams.start_first_appearances(_table_stream(spark, data_dir, "activities"),
                                         f"{run}/out", f"{run}/checkpoint"))
    return f"{run}/out"


def stream_dedupe_activities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each activity once, from the first extract that landed it."""
    return streams.read_first_appearances(spark, _first_appearances(spark, data_dir))


def stream_daily_run_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run miles per athlete and UTC day, each activity counted once."""
    return streams.read_daily_run_distance(spark, _first_appearances(spark, data_dir))


def incremental_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """The long-run report per extract, computed as listings arrive."""
    run = run_dir(spark, "incremental_summary")
    _run(streams.start_incremental_summary(
        _table_stream(spark, data_dir, "activities"), _table_stream(spark, data_dir, "fetch_log"),
        f"{run}/state", f"{run}/reports", f"{run}/checkpoint"))
    return streams.read_incremental_summary(spark, f"{run}/reports")


# --- models ------------------------------------------------------------------------------
