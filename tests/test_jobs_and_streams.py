"""Jobs that write: restarts, idempotence, snapshots, missing and bad inputs."""

from __future__ import annotations

import glob
import json
import os
import re
import tempfile

import pytest
from pyspark.sql import functions as F

from paceline.operators import activities as act
from paceline.operators.listings import current_activities
from paceline.plans import current_table, jobs, queries
from paceline.schemas import ACTIVITIES_DDL, FETCH_LOG_DDL, TABLE_DDL, struct_type
from paceline.sources import snapshots, zones
from paceline.sources.tables import read_table
from paceline.streaming import streams


def _fresh() -> str:
    return tempfile.mkdtemp(prefix="paceline-test-")


def test_land_raw_zone_round_trip_and_manifests(spark, sf001):
    acts = read_table(spark, sf001, "activities")
    zone = _fresh()
    back = jobs.land_raw_zone(acts, zone)
    assert sorted(map(tuple, back.collect()), key=repr) == sorted(map(tuple, acts.collect()), key=repr)
    manifests = zones.read_manifests(spark, f"{zone}/activities").collect()
    counts = dict(acts.groupBy("extract_id").count().collect())
    assert {m.extract_id: m.rows for m in manifests} == counts
    # A snapshot folder without a manifest is not read.
    extra = acts.where("extract_id = 1").withColumn("extract_id", F.lit(99).cast("bigint"))
    zones.write_json(extra, f"{zone}/activities/load=run-unfinished")
    assert zones.read_snapshots(spark, f"{zone}/activities", ACTIVITIES_DDL).where(
        "extract_id = 99").count() == 0


def test_snapshots_that_land_again_replace_the_old_ones_as_a_whole(spark, sf001, monkeypatch):
    acts = read_table(spark, sf001, "activities").select(*struct_type(ACTIVITIES_DDL).fieldNames())
    zone = _fresh()
    held = jobs.land_raw_zone(acts, zone)
    before = sorted(map(str, held.collect()))
    edited = acts.where("extract_id = 8 AND id % 2 = 0").withColumn("name", F.lit("edited"))
    read = zones.read_json

    def broken(*args, **options):
        raise OSError("made-up failure between the data and its manifest")

    monkeypatch.setattr(zones, "read_json", broken)
    with pytest.raises(OSError):
        jobs.land_raw_zone(edited, zone)
    monkeypatch.setattr(zones, "read_json", read)
    again = lambda: sorted(map(str, zones.read_snapshots(spark, f"{zone}/activities", ACTIVITIES_DDL).select(*acts.columns).collect()))
    assert again() == before
    now = jobs.land_raw_zone(edited, zone)
    want = sorted(map(str, acts.where("extract_id <> 8").unionByName(edited).collect()))
    assert "edited" in str(want)
    assert sorted(map(str, now.collect())) == again() == want
    assert sorted(map(str, held.collect())) == before  # who read the earlier rows goes on seeing them


def test_missing_input_is_named(spark, sf001):
    missing = os.path.join(_fresh(), "nothing.parquet")
    with pytest.raises(jobs.MissingInputError, match="totals_docs"):
        jobs.require_inputs({
            "activities": lambda: read_table(spark, sf001, "activities"),
            "totals_docs": lambda: spark.read.parquet(missing),
        })


def test_scan_zone_isolates_bad_datasets(spark):
    folder = _fresh()
    with open(os.path.join(folder, "stats.json"), "w") as fh:
        json.dump({"all_run_totals": {"count": 1, "distance": 5.0}}, fh, indent=2)
    with open(os.path.join(folder, "activities.json"), "w") as fh:
        json.dump([{"id": 1, "distance": 10.0}, {"id": 2, "distance": 12.5}], fh)
    loaded = zones.scan_zone(spark, folder, "activities.json, stats.json, comments.json")
    assert loaded["comments"] is None
    assert loaded["activities"].count() == 2
    assert loaded["stats"].count() == 1


def test_raw_to_processed_replaces_only_its_extracts(spark, sf001):
    acts = read_table(spark, sf001, "activities")
    log = read_table(spark, sf001, "fetch_log")
    docs = read_table(spark, sf001, "totals_docs")
    zone = _fresh()
    jobs.raw_to_processed(acts, log, docs, zone)
    before = jobs.read_processed_activities(spark, zone).groupBy("extract_id").count().collect()
    jobs.raw_to_processed(acts.where("extract_id = 1"), log, docs.where("extract_id = 1"), zone)
    after = jobs.read_processed_activities(spark, zone).groupBy("extract_id").count().collect()
    assert sorted(before) == sorted(after)


def _files(folder: str) -> set[str]:
    return {os.path.join(where, name) for where, _, names in os.walk(folder) for name in names}


def test_processed_zone_takes_out_listings_that_failed_later(spark, sf001):
    acts, log, docs = (read_table(spark, sf001, name) for name in ("activities", "fetch_log", "totals_docs"))
    zone = _fresh()
    first = jobs.raw_to_processed(acts, log, docs, zone)
    held = jobs.read_processed_activities(spark, zone)
    had = {r.extract_id: r["count"] for r in held.groupBy("extract_id").count().collect()}
    written = _files(zone)
    assert jobs.raw_to_processed(acts, log, docs, zone) == first and _files(zone) == written  # no news
    extract = max(had)
    failed = log.withColumn("status", F.when(F.col("extract_id") == extract, 500).otherwise(F.col("status")))
    assert jobs.raw_to_processed(acts, failed, docs, zone) == first + 1
    now = {r.extract_id: r["count"] for r in jobs.read_processed_activities(spark, zone).groupBy("extract_id").count().collect()}
    assert now == {e: n for e, n in had.items() if e != extract}
    assert written <= _files(zone)
    # Who read the earlier version goes on seeing it.
    assert {r.extract_id: r["count"] for r in held.groupBy("extract_id").count().collect()} == had


def test_zone_is_unchanged_until_a_run_commits(spark, sf001, monkeypatch):
    acts, log, docs = (read_table(spark, sf001, name) for name in ("activities", "fetch_log", "totals_docs"))
    zone = _fresh()
    early = [t.where("extract_id <= 5") for t in (acts, log, docs)]
    jobs.raw_to_processed(*early, zone)
    before = sorted(map(str, jobs.read_processed_activities(spark, zone).collect()))
    write = zones.write_json

    def broken(df, path, **options):
        write(df, path, **options)
        raise OSError("made-up failure after the first dataset was written")

    monkeypatch.setattr(zones, "write_json", broken)
    with pytest.raises(OSError):
        jobs.raw_to_processed(acts, log, docs, zone)
    monkeypatch.undo()
    assert sorted(map(str, jobs.read_processed_activities(spark, zone).collect())) == before
    jobs.raw_to_processed(acts, log, docs, zone)
    assert jobs.read_processed_activities(spark, zone).count() > len(before)


def test_current_table_upserts_are_idempotent_and_incremental(spark, sf001):
    acts = read_table(spark, sf001, "activities")
    log = read_table(spark, sf001, "fetch_log")
    table = _fresh()
    extracts = sorted(r[0] for r in acts.select("extract_id").distinct().collect())
    for e in extracts:
        current_table.apply_listings(acts.where(F.col("extract_id") == e),
                                     log.where(F.col("extract_id") == e), table)
    one_by_one = sorted((r.athlete_id, r.id, r.extract_id)
                        for r in current_table.read_current(spark, table).collect())
    current_table.apply_listings(acts, log, table)
    current_table.apply_listings(acts, log, table)
    again = sorted((r.athlete_id, r.id, r.extract_id)
                   for r in current_table.read_current(spark, table).collect())
    direct = sorted((r.athlete_id, r.id, r.extract_id)
                    for r in current_activities(acts, log).collect())
    assert one_by_one == again == direct


def _run(q):
    q.awaitTermination()
    assert q.exception() is None


def test_stream_restart_adds_nothing(spark, sf001):
    acts = read_table(spark, sf001, "activities")
    zone = _fresh()
    jobs.land_raw_zone(acts, zone)
    out, ck = _fresh(), _fresh()
    source = streams.file_stream(spark, f"{zone}/activities", ACTIVITIES_DDL)
    _run(streams.start_raw_to_processed(source, out, ck))
    first = spark.read.parquet(out).count()
    # Files that are not JSON are ignored; a restart with the same checkpoint adds nothing.
    with open(os.path.join(glob.glob(f"{zone}/activities/load=*/extract_id=1")[0], "notes.txt"), "w") as fh:
        fh.write("not data\n")
    _run(streams.start_raw_to_processed(
        streams.file_stream(spark, f"{zone}/activities", ACTIVITIES_DDL), out, ck))
    assert spark.read.parquet(out).count() == first
    assert first == acts.where("type IS NULL OR type <> 'WeightTraining'").count()


def test_incremental_summary_second_extract_leaves_first(spark, sf001):
    tables = {name: read_table(spark, sf001, name) for name in ("activities", "fetch_log")}
    land, state, reports, ck = _fresh(), _fresh(), _fresh(), _fresh()

    def run():
        sources = [streams.file_stream(spark, f"{land}/{name}", TABLE_DDL[name], fmt="parquet", glob="*.parquet") for name in tables]
        _run(streams.start_incremental_summary(*sources, state, reports, ck))
        return {r.extract_id: tuple(r) for r in streams.read_incremental_summary(spark, reports).collect()}

    for name, table in tables.items():
        table.where("extract_id <= 5").write.parquet(f"{land}/{name}/batch=1")
    early = run()
    assert early and max(early) <= 5
    again = run()
    assert again == early
    # The rows of one extract land in two batches.
    for number, part in enumerate(("extract_id > 5 AND athlete_id % 2 = 0", "extract_id > 5 AND athlete_id % 2 = 1")):
        for name, table in tables.items():
            table.where(part).write.parquet(f"{land}/{name}/batch={number + 2}")
        later = run()
        assert {k: v for k, v in later.items() if k <= 5} == early
    assert max(later) > 5
    assert later == {r.extract_id: tuple(r) for r in queries.incremental_summary(spark, sf001).collect()}
    # A failure that lands late leaves an extract without any complete listing, and so without a report.
    last = max(later)
    tables["fetch_log"].where(F.col("extract_id") == last).withColumn("status", F.lit(500)).write.parquet(f"{land}/fetch_log/batch=4")
    assert run() == {k: v for k, v in later.items() if k != last}


def test_fetch_error_stream_restart_keeps_counts(spark, sf001):
    out, ck = _fresh(), _fresh()

    def run():
        source = streams.file_stream(spark, sf001, FETCH_LOG_DDL, fmt="parquet", glob="fetch_log.parquet")
        _run(streams.start_fetch_errors(source, out, ck))
        return sorted(map(tuple, spark.read.parquet(out).collect()))

    assert run() == run()


def test_json_array_object_and_union(spark):
    folder = _fresh()
    # Made-up documents: an indented array with an unknown field, and a totals object.
    with open(os.path.join(folder, "acts.json"), "w") as fh:
        json.dump([{"id": 2 ** 40, "name": "Morning Run 🏃 ", "distance": 1.5},
                   {"id": 2, "name": None, "extra": [1]}], fh, indent=2)
    with open(os.path.join(folder, "stats.json"), "w") as fh:
        json.dump({"all_run_totals": {"count": 3, "distance": 12.0}, "biggest_ride_distance": None}, fh)
    rows = zones.read_json_array(spark, f"{folder}/acts.json", "id BIGINT, name STRING, distance DOUBLE")
    assert sorted(map(tuple, rows.collect()), key=repr) == sorted(
        [(2 ** 40, "Morning Run 🏃 ", 1.5), (2, None, None)], key=repr)
    stats = zones.read_json_object(spark, f"{folder}/stats.json").first()
    assert stats.all_run_totals["count"] == 3
    both = zones.union_frames([rows.select("id"), rows.select("id", "name")])
    assert both.count() == 4 and both.columns == ["id", "name"]


def test_comment_counts_restart_and_second_landing(spark, sf001):
    comments = read_table(spark, sf001, "comments")
    land = _fresh()
    comments.where("extract_id <= 5").write.parquet(f"{land}/batch=1")
    out, ck = _fresh(), _fresh()
    ddl = TABLE_DDL["comments"]

    def run():
        source = streams.file_stream(spark, land, ddl, fmt="parquet", glob="*.parquet")
        _run(streams.start_comment_counts(source, out, ck))
        return sorted(map(tuple, streams.read_comment_counts(spark, out).collect()))

    first = run()
    assert run() == first
    comments.where("extract_id > 5").write.parquet(f"{land}/batch=2")
    final = run()
    want = sorted(map(tuple, comments.groupBy("activity_id").agg(
        F.countDistinct("id"), F.min("created_at"), F.max("created_at")).collect()))
    assert final == want


def test_streams_read_tables_of_part_files(spark, sf001):
    land = _fresh()
    for name in ("activities", "comments", "fetch_log"):
        read_table(spark, sf001, name).repartition(3).write.parquet(f"{land}/{name}.parquet")
    for query in (queries.stream_fetch_errors, queries.stream_comment_counts, queries.stream_dedupe_activities,
                  queries.incremental_summary):
        whole, parts = (sorted(map(str, query(spark, folder).collect())) for folder in (sf001, land))
        assert len(parts) == len(whole) > 0
    assert sorted(queries.stream_fetch_errors(spark, land).collect()) == sorted(queries.stream_fetch_errors(spark, sf001).collect())


def test_stream_without_runs_and_clean_activities(spark, sf001):
    land = _fresh()
    clean = act.clean_activities(read_table(spark, sf001, "activities")).where("sport_type not like '%Run%'")
    clean.write.parquet(f"{land}/activities.parquet")
    read_table(spark, sf001, "fetch_log").write.parquet(f"{land}/fetch_log.parquet")
    assert queries.stream_daily_run_distance(spark, land).count() == 0
    assert queries.quarantine_suspect_activities(spark, land).count() == 0


def test_current_table_writes_nothing_twice_and_compacts(spark, sf001):
    acts, log = (read_table(spark, sf001, name) for name in ("activities", "fetch_log"))
    table = _fresh()
    first = current_table.apply_listings(acts.where("extract_id <= 5"), log.where("extract_id <= 5"), table)
    assert current_table.apply_listings(acts.where("extract_id <= 5"), log.where("extract_id <= 5"), table) == first
    assert sorted(os.listdir(table)) == ["_commits", "v=1"]
    second = current_table.apply_listings(acts, log, table)
    # The second version holds the newer listings alone.
    assert spark.read.parquet(f"{table}/v={second}/rows").where("extract_id <= 5").isEmpty()
    before = sorted(map(str, current_table.read_current(spark, table).collect()))
    third = current_table.compact(spark, table)
    after = current_table.read_current(spark, table)
    assert sorted(map(str, after.collect())) == before
    assert all(f"v={third}/" in path for path in after.inputFiles() if "/rows/" in path)


def test_long_listing_is_written_by_several_tasks(spark, sf001):
    one = read_table(spark, sf001, "activities").withColumns(
        {"athlete_id": F.lit(7).cast("bigint"), "extract_id": F.lit(1).cast("bigint")})
    land, path = f"{_fresh()}/landed", _fresh()
    one.repartition(8).write.parquet(land)
    size = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    spark.conf.set(size, "20k")
    try:
        zones.write_json(spark.read.parquet(land), path)
    finally:
        spark.conf.unset(size)
    files = [f for f in os.listdir(f"{path}/extract_id=1") if f.endswith(".json")]
    assert len(files) > 1
    assert spark.read.json(path).count() == one.count()


def test_first_appearances_survive_restart_and_second_landing(spark, sf001):
    acts = read_table(spark, sf001, "activities")
    land, out, ck = _fresh(), _fresh(), _fresh()

    def run():
        source = streams.file_stream(spark, land, ACTIVITIES_DDL, fmt="parquet", glob="*.parquet")
        _run(streams.start_first_appearances(source, out, ck))
        return (sorted(map(str, streams.read_first_appearances(spark, out).collect())),
                {(r.athlete_id, r.day): (r.n_runs, round(r.miles or 0, 6))
                 for r in streams.read_daily_run_distance(spark, out).collect()})

    acts.where("extract_id <= 5").write.parquet(f"{land}/batch=1")
    early = run()
    assert run() == early
    acts.where("extract_id > 5").write.parquet(f"{land}/batch=2")
    ids, days = run()
    assert set(early[0]) < set(ids) and len(ids) == acts.select("id").distinct().count()
    want = {(r.athlete_id, r.day): (r.n_runs, round(r.miles or 0, 6))
            for r in queries.stream_daily_run_distance(spark, sf001).collect()}
    assert days == want


def test_all_processed_fields_come_back(spark, sf001):
    acts = read_table(spark, sf001, "activities")
    got = queries.processed_with_all_fields(spark, sf001)
    passed = ["id", "extract_id", "extracted_at", "name", "start_date", "start_date_local", "kudos_count", "gear_id", "manual"]
    kept = queries.raw_to_processed(spark, sf001).select("id", "extract_id").distinct()
    want = acts.where("type IS NULL OR type <> 'WeightTraining'").join(kept, ["id", "extract_id"], "left_semi")
    assert sorted(map(str, got.select(*passed).collect())) == sorted(map(str, want.select(*passed).collect()))
    # A field that no schema names, and one that is always null.
    zone = _fresh()
    extra = acts.withColumns({"mood": F.lit("calm"), "weather": F.lit(None).cast("string")})
    jobs.raw_to_processed(extra, read_table(spark, sf001, "fetch_log"), read_table(spark, sf001, "totals_docs"), zone)
    row = jobs.read_all_processed_fields(spark, zone).select("mood", "weather").distinct().collect()
    assert [tuple(r) for r in row] == [("calm", None)]
    # The same from a zone whose commits don't tell what was written.
    rows = jobs.read_all_processed_fields(spark, zone)
    for path in glob.glob(f"{zone}/_commits/part-*"):
        with open(path) as file:
            commit = json.load(file)
        del commit["written"]
        bare = _fresh()
        os.symlink(f"{zone}/activities", f"{bare}/activities")
        os.symlink(f"{zone}/_state", f"{bare}/_state")
        os.mkdir(f"{bare}/_commits")
        with open(f"{bare}/_commits/part-0.json", "w") as file:
            json.dump(commit, file)
        again = jobs.read_all_processed_fields(spark, bare)
        assert again.columns == rows.columns and sorted(map(str, again.collect())) == sorted(map(str, rows.collect()))


def test_processed_records_are_read_once(spark, sf001):
    zone = _fresh()
    jobs.raw_to_processed(*[read_table(spark, sf001, name) for name in ("activities", "fetch_log", "totals_docs")], zone)
    ran = []
    for read in (jobs.read_processed_activities, jobs.read_all_processed_fields):
        group = f"reading-{len(ran)}"
        spark.sparkContext.setJobGroup(group, "readers of a processed zone")
        try:
            rows = read(spark, zone)
        finally:
            spark.sparkContext.setJobGroup("tests", "other tests")
        ran.append(len(spark.sparkContext.statusTracker().getJobIdsForGroup(group)))
        assert "Join" not in rows._jdf.queryExecution().executedPlan().toString()
    assert ran[0] == ran[1]  # no pass over the records to find their fields


def test_report_is_the_same_for_every_json_layout(spark):
    # Made-up processed activities: one long run, one short run, one ride.
    rows = [{"id": 1, "sport_type": "Run", "distance": 12.5, "elapsed_time": 130.0, "average_watts": None},
            {"id": 2, "sport_type": "Run", "distance": 2.0, "elapsed_time": 20.0},
            {"elapsed_time": 300.0, "distance": 60.0, "sport_type": "Ride", "id": 3}]
    lines = "\n".join(map(json.dumps, rows))
    layouts = [lines, json.dumps(rows), json.dumps(rows, indent=2), "[" + ",\n".join(map(json.dumps, rows)) + "]"]
    reports = []
    for text in layouts:
        folder = _fresh()
        with open(os.path.join(folder, "rows.json"), "w") as fh:
            fh.write(text)
        reports += [jobs.report_on_path(spark, path, _fresh()).collect() for path in (folder, f"{folder}/rows.json")]
    assert reports[0][0].number_of_long_runs == 1 and reports[0][0].avg_distance == 12.5
    assert all(r == reports[0] for r in reports)
    assert jobs.report_on_path(spark, _fresh(), _fresh()).first().number_of_long_runs == 0


def test_history_table_takes_each_listing_once(spark, sf001):
    from paceline.operators import history

    acts, log = (read_table(spark, sf001, name) for name in ("activities", "fetch_log"))
    table = _fresh()
    for part in ("extract_id > 4", "extract_id <= 4", "true", "true"):  # late listings too
        history.record_listings(acts.where(part), log.where(part), table)
    got = history.read_history(spark, table)
    assert sorted(map(str, got.select(sorted(got.columns)).collect())) == sorted(
        map(str, queries.activity_history(spark, sf001).select(sorted(got.columns)).collect()))
    current = {(r.athlete_id, r.id) for r in current_activities(acts, log).collect()}
    assert {(r.athlete_id, r.id) for r in got.where("valid_to IS NULL").collect()} == current


def _bytes_per_row(folder: str, rows: int) -> float:
    """Size of all JSON files under ``folder`` by row."""
    return sum(map(os.path.getsize, glob.glob(f"{folder}/**/*.json*", recursive=True))) / rows


def test_processed_zone_takes_little_space(spark, sf01):
    zone = _fresh()
    jobs.raw_to_processed(*[read_table(spark, sf01, name) for name in ("activities", "fetch_log", "totals_docs")], zone)
    assert _bytes_per_row(f"{zone}/activities", jobs.read_processed_activities(spark, zone).count()) < 250  # plain text: over 600


def test_raw_zone_takes_little_space(spark, sf01):
    zone = _fresh()
    rows = jobs.land_raw_zone(read_table(spark, sf01, "activities"), zone).count()
    assert _bytes_per_row(f"{zone}/activities/load=*", rows) < 250  # plain text: over 600


def _written_per_activity(spark, query, folder: str, monkeypatch) -> float:
    """Size of all files that a query writes on its way, by landed activity."""
    run = _fresh()
    monkeypatch.setattr(queries, "run_dir", lambda _, job: f"{run}/{job}")
    assert not query(spark, folder).isEmpty()
    return sum(map(os.path.getsize, _files(run))) / read_table(spark, folder, "activities").count()


def test_report_on_a_processed_zone_writes_little(spark, sf01, monkeypatch):
    assert _written_per_activity(spark, queries.processed_to_report, sf01, monkeypatch) < 250  # zone in plain text: over 600


def test_streamed_conversion_writes_little(spark, sf01, monkeypatch):
    assert _written_per_activity(spark, queries.stream_raw_to_processed, sf01, monkeypatch) < 250  # landing in plain text: over 600


def test_partition_folders_are_written_without_a_shuffle(spark):
    rows = spark.range(0, 3000, 1, 3).select("id", (F.col("id") % 4).alias("extract_id"), F.lit(5).alias("athlete_id"))
    path = f"{_fresh()}/rows"
    spark.sparkContext.setJobGroup("write-folders", "rows to partition folders")
    try:
        zones.write_json(rows, path, compress=True)
    finally:
        spark.sparkContext.setJobGroup("tests", "other tests")
    tracker = spark.sparkContext.statusTracker()
    stages = [len(tracker.getJobInfo(job).stageIds) for job in tracker.getJobIdsForGroup("write-folders")]
    assert stages == [1]
    assert len(glob.glob(f"{path}/extract_id=*/*.json.gz")) == 3 * 4
    back = zones.read_json(spark, path, "id BIGINT, athlete_id INT, extract_id BIGINT").select(*rows.columns)
    assert sorted(back.collect()) == sorted(rows.collect())


def test_landed_rows_stay_in_place_when_a_zone_is_updated(spark, sf001, monkeypatch):
    joins = []
    write = zones.write_json

    def seen(df, path, **options):
        joins.append(re.search(r"\w+Join", df._jdf.queryExecution().sparkPlan().toString()).group())  # the last to run
        write(df, path, **options)

    monkeypatch.setattr(zones, "write_json", seen)
    threshold = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(threshold)
    spark.conf.set(threshold, "-1")  # as if the zone's state were a large table
    try:
        tables = [read_table(spark, sf001, name) for name in ("activities", "fetch_log", "totals_docs")]
        kept = [_fresh(), _fresh()]
        jobs.raw_to_processed(*tables, kept[0])
        assert joins == ["BroadcastHashJoin"] * 2
        monkeypatch.setattr(snapshots, "MOST_BROADCAST", 0)
        jobs.raw_to_processed(*tables, kept[1])
        assert joins[2:] == ["SortMergeJoin"] * 2
    finally:
        spark.conf.set(threshold, before)
    broadcast, shuffled = [sorted(map(str, jobs.read_processed_activities(spark, zone).collect())) for zone in kept]
    assert broadcast and broadcast == shuffled


def test_each_refresh_reads_its_own_extract(spark, sf001, monkeypatch):
    plans = []

    def refresh(activities, fetch_log, totals_docs, zone):
        plans.extend(t._jdf.queryExecution().toString() for t in (activities, fetch_log, totals_docs))
        if len(plans) == 3:  # one run is enough for a zone to read
            refreshed(activities, fetch_log, totals_docs, zone)

    refreshed = jobs.refresh_processed_zone
    monkeypatch.setattr(jobs, "refresh_processed_zone", refresh)
    queries.refresh_processed_zone(spark, sf001)
    assert plans and all("PartitionFilters: [isnotnull(extract_id" in plan for plan in plans)
