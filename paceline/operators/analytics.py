"""Training analytics over current activities (raw units).

Every function takes the current activities table (one row per id, see
``listings.current_activities``) and returns an aggregate or a per-run result.

Scale notes. Per-athlete sequences are the hazard here: one account may hold
a large share of all rows, and a window partitioned by athlete sends all of
it to one task. Where the sequence can be reduced first, it is: streaks and
training load work on one row per athlete and day (bounded by the calendar,
not by the number of activities), and the 28-day rolling distance works on
athlete-days, combining a same-day window, a window over daily totals and a
probe into the first day.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from paceline.functions.units import FEET_PER_METER, METERS_PER_MILE, miles, pace_min_per_mile
from paceline.session import work_root

ROAD_AND_TRAIL = ("Run", "TrailRun")
ALL_RUNS = ("Run", "TrailRun", "VirtualRun")
MICROS_PER_SECOND = 1_000_000
MICROS_PER_DAY = 86_400 * MICROS_PER_SECOND


def runs(current: DataFrame, sport_types: tuple[str, ...] = ALL_RUNS) -> DataFrame:
    """Activities whose sport_type is exactly one of ``sport_types``."""
    return current.where(F.col("sport_type").isin(*sport_types))


def timed_runs(current: DataFrame, sport_types: tuple[str, ...] = ROAD_AND_TRAIL) -> DataFrame:
    """Runs with a positive distance and moving time, with their pace in min/mile."""
    return (runs(current, sport_types)
            .where((F.col("distance") > 0) & (F.col("moving_time") > 0))
            .withColumn("pace", pace_min_per_mile("moving_time", "distance")))


def local_date() -> Column:
    """Calendar date of the activity's local wall time."""
    return F.to_date("start_date_local")


def week_start(day: Column) -> Column:
    """Monday of the calendar week of ``day``."""
    return F.date_trunc("week", day).cast("date")


def weekly_distance(current: DataFrame) -> DataFrame:
    """Per athlete, Monday-based week and sport type: count, miles, hours, feet."""
    return (current.withColumn("week_start", week_start(local_date()))
            .groupBy("athlete_id", "week_start", "sport_type").agg(
                F.count(F.lit(1)).alias("n_activities"),
                F.coalesce(F.sum(miles("distance")), F.lit(0.0)).alias("miles"),
                F.sum(F.col("moving_time") / F.lit(3600.0)).alias("moving_hours"),
                F.sum(F.col("total_elevation_gain") * F.lit(FEET_PER_METER)).alias("elevation_feet")))


def monthly_totals(current: DataFrame) -> DataFrame:
    """Per calendar month and sport type: activities, athletes, miles, hours."""
    return (current.withColumn("month", F.trunc(local_date(), "month"))
            .groupBy("month", "sport_type").agg(
                F.count(F.lit(1)).alias("n_activities"),
                F.countDistinct("athlete_id").alias("n_athletes"),
                F.sum(miles("distance")).alias("miles"),
                F.sum(F.col("moving_time") / F.lit(3600.0)).alias("hours")))


def rolling_run_distance(current: DataFrame, days: int = 28) -> DataFrame:
    """For every run, the athlete's run miles over the ``days`` days ending with it.

    The window (start - days, start] is exact to the microsecond; runs at the
    same instant are included; null distances are skipped (null when every
    distance in the window is null).

    No group is larger than one athlete's runs of one UTC day. The window of
    a run on day d is split into three parts: runs of day d up to the run
    (a range window within the athlete-day), the full days d - days + 1 ..
    d - 1 (a window over one row per athlete and day, bounded by the
    calendar), and the runs of day d - days after the window's start (a probe
    row at that instant, merged into that athlete-day, sums the rows after
    it). Only sums over rows are added, never differences of running totals.
    """
    day = MICROS_PER_DAY
    base = (runs(current)
            .select("athlete_id", "id", "start_date", miles("distance").alias("miles"),
                    F.unix_micros("start_date").alias("t"))
            .withColumn("d", F.floor(F.col("t") / F.lit(day))))
    # Part 1: the run's own day, up to and including its instant.
    upto = Window.partitionBy("athlete_id", "d").orderBy("t").rangeBetween(Window.unboundedPreceding, 0)
    same_day = base.withColumns({"s1": F.sum("miles").over(upto), "c1": F.count("miles").over(upto)})
    # Part 2: the full days between, from one row per athlete and day.
    daily = base.groupBy("athlete_id", "d").agg(F.sum("miles").alias("ds"), F.count("miles").alias("dc"))
    between = Window.partitionBy("athlete_id").orderBy("d").rangeBetween(-(days - 1), -1)
    full_days = daily.select("athlete_id", "d", F.sum("ds").over(between).alias("s2"),
                             F.sum("dc").over(between).alias("c2"))
    # Part 3: the runs of the first day that start after the window's start.
    probes = base.select("athlete_id", F.col("id").alias("probe_id"),
                         (F.col("t") - F.lit(days * day)).alias("t"),
                         (F.col("d") - F.lit(days)).alias("d"))
    events = (base.select("athlete_id", "d", "t", "miles", F.lit(0).alias("kind"),
                          F.lit(None).cast("bigint").alias("probe_id"))
              .unionByName(probes.select("athlete_id", "d", "t", F.lit(None).cast("double").alias("miles"),
                                         F.lit(1).alias("kind"), "probe_id")))
    after = Window.partitionBy("athlete_id", "d").orderBy("t", "kind").rowsBetween(
        1, Window.unboundedFollowing)
    first_day = (events.withColumns({"s3": F.sum("miles").over(after), "c3": F.count("miles").over(after)})
                 .where(F.col("kind") == 1)
                 .select("athlete_id", F.col("probe_id").alias("id"), "s3", "c3"))
    joined = (same_day.join(full_days, ["athlete_id", "d"], "left")
              .join(first_day, ["athlete_id", "id"], "left"))
    total_c = F.col("c1") + F.coalesce("c2", F.lit(0)) + F.coalesce("c3", F.lit(0))
    total_s = (F.coalesce("s1", F.lit(0.0)) + F.coalesce("s2", F.lit(0.0))
               + F.coalesce("s3", F.lit(0.0)))
    return joined.select("athlete_id", "id", "start_date",
                         F.when(total_c > 0, total_s).alias("miles_28d"))


def personal_bests(current: DataFrame, fast_min_meters: float = 5000.0) -> DataFrame:
    """Per athlete: longest run, and fastest pace among runs of at least 5 km.

    Ties go to the smaller id (the struct orders by value, then by negated id
    or id). One aggregate per athlete with map-side partial results.
    """
    t = timed_runs(current)
    longest = F.max(F.struct(F.col("distance"), (-F.col("id")).alias("neg_id")))
    fastest = F.min(F.when(F.col("distance") >= fast_min_meters, F.struct(F.col("pace"), F.col("id"))))
    return t.groupBy("athlete_id").agg(longest.alias("l"), fastest.alias("f")).select(
        "athlete_id", (-F.col("l.neg_id")).alias("longest_id"),
        (F.col("l.distance") / F.lit(METERS_PER_MILE)).alias("longest_miles"),
        F.col("f.id").alias("fastest_id"), F.col("f.pace").alias("best_pace"))


def run_streaks(current: DataFrame) -> DataFrame:
    """Per athlete: the longest run of consecutive local run days (latest on ties).

    Gaps and islands over distinct (athlete, day): consecutive days share
    ``day - row_number``. The window sees one row per athlete and day.
    """
    days = runs(current).select("athlete_id", local_date().alias("day")).distinct()
    w = Window.partitionBy("athlete_id").orderBy("day")
    islands = days.withColumn("island", F.date_sub(F.col("day"), F.row_number().over(w).cast("int")))
    streaks = islands.groupBy("athlete_id", "island").agg(
        F.count(F.lit(1)).alias("streak_days"), F.min("day").alias("streak_start"),
        F.max("day").alias("streak_end"))
    best = streaks.groupBy("athlete_id").agg(
        F.max(F.struct("streak_days", "streak_end", "streak_start")).alias("b"))
    return best.select("athlete_id", F.col("b.streak_days").cast("bigint").alias("streak_days"),
                       F.col("b.streak_start").alias("streak_start"),
                       F.col("b.streak_end").alias("streak_end"))


def heart_rate_band(h: Column) -> Column:
    """Average heart-rate band label."""
    return (F.when(h.isNull(), F.lit("none"))
            .when(h < 120, F.lit("lt120"))
            .when(h < 140, F.lit("120_139"))
            .when(h < 160, F.lit("140_159"))
            .when(h < 180, F.lit("160_179"))
            .otherwise(F.lit("ge180")))


def heart_rate_bands(current: DataFrame) -> DataFrame:
    """Per athlete and heart-rate band: runs and their mean moving minutes."""
    return (runs(current).withColumn("band", heart_rate_band(F.col("average_heartrate")))
            .groupBy("athlete_id", "band").agg(
                F.count(F.lit(1)).alias("n_runs"),
                F.avg(F.col("moving_time") / F.lit(60.0)).alias("avg_minutes")))


def pace_histogram(current: DataFrame, width: float = 0.5) -> DataFrame:
    """Runs and athletes per pace bucket of ``width`` minutes per mile."""
    t = timed_runs(current).withColumn(
        "bucket", F.floor(F.col("pace") / F.lit(width)).cast("double") * F.lit(width))
    return t.groupBy("bucket").agg(F.count(F.lit(1)).alias("n_runs"),
                                   F.countDistinct("athlete_id").alias("n_athletes"))


def elevation_top(current: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` athletes with the most climbing in feet, ranked 1..n.

    A per-athlete sum, then a top-k that keeps ``n`` rows per task before the
    final merge; the ranking window sees at most ``n`` rows.
    """
    climb = current.groupBy("athlete_id").agg(
        F.sum(F.col("total_elevation_gain") * F.lit(FEET_PER_METER)).alias("climb_feet"))
    order = [F.col("climb_feet").desc_nulls_last(), F.col("athlete_id").asc()]
    top = climb.orderBy(*order).limit(n)
    return top.select(F.row_number().over(Window.orderBy(*order)).alias("rank"),
                      "athlete_id", "climb_feet")


def multisport_sessions(current: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """Back-to-back activities of an athlete grouped into sessions.

    Ordered by start then id, an activity joins the session when it starts at
    most ``gap_minutes`` after the latest end so far; otherwise it opens a new
    session. Sessions of at least two activities are returned with their
    sorted distinct sport types.

    No per-athlete window: rows are range-partitioned by (athlete, start, id),
    so a very active athlete spans several partitions, and one ordered pandas
    pass per partition finds, within the partition, each activity's previous
    latest end, the activities that open a session and the session start of
    every row. An athlete continuing from earlier partitions is then fixed
    with two carries: the latest end before the partition, and the last true
    session start before it. An opener found locally is a true opener exactly
    when it also starts more than the gap after the carried end, and starts
    increase along the order, so the carries come from a running maximum over
    a few summary rows per partition. Sessions are then an aggregation.
    """
    gap = gap_minutes * 60 * MICROS_PER_SECOND
    acts = current.select(
        "athlete_id", "id", "sport_type",
        F.unix_micros("start_date").alias("s"),
        (F.unix_micros("start_date") + F.col("elapsed_time") * F.lit(MICROS_PER_SECOND)).alias("e"))
    spark = current.sparkSession
    n = int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = (acts.repartitionByRange(n, "athlete_id", "s", "id")
              .sortWithinPartitions("athlete_id", "s", "id")
              .withColumn("pid", F.spark_partition_id()))
    schema = T.StructType(list(ranged.schema.fields) + [
        T.StructField(name, T.LongType()) for name in ("prev_end", "opener_s", "local_session")])

    def local_sessions(batches):
        import numpy as np_
        import pandas as pd_

        carry = None  # (athlete, latest end so far, session start so far) across batches
        for pdf in batches:
            if pdf.empty:
                continue
            ath = pdf["athlete_id"].to_numpy()
            s_ = pdf["s"].to_numpy(dtype="float64")
            frame = pd_.DataFrame({
                "seg": np_.cumsum(np_.r_[True, ath[1:] != ath[:-1]]),
                "e": pdf["e"].to_numpy(dtype="float64")})
            grouped = frame.groupby("seg")
            running = grouped["e"].cummax().to_numpy()
            prev = frame.assign(r=running).groupby("seg")["r"].shift(1).to_numpy()
            first_seg = frame["seg"].to_numpy() == 1
            continuing = carry is not None and ath[0] == carry[0]
            if continuing:
                prev[first_seg] = np_.fmax(prev[first_seg], carry[1])
                running[first_seg] = np_.fmax(running[first_seg], carry[1])
            opener = np_.where(np_.isnan(prev) | (s_ > prev + gap), s_, np_.nan)
            sess = frame.assign(o=opener).groupby("seg")["o"].ffill().to_numpy()
            if continuing:
                sess[first_seg] = np_.where(np_.isnan(sess[first_seg]), carry[2], sess[first_seg])
            cur_a, cur_max, cur_sess = ath[-1], running[-1], sess[-1]
            carry = (cur_a, cur_max, cur_sess)
            out = pdf.copy()
            for name, arr in (("prev_end", prev), ("opener_s", opener), ("local_session", sess)):
                out[name] = pd_.array(np_.where(np_.isnan(arr), None, arr).tolist(), dtype="Int64")
            yield out

    work_root(spark)
    local = ranged.mapInPandas(local_sessions, schema).checkpoint(eager=True)
    per_part = local.groupBy("pid", "athlete_id").agg(
        F.max("e").alias("part_end"), F.max("opener_s").alias("part_opener"))
    ends = per_part.groupBy("pid").agg(F.min("athlete_id").alias("a0"), F.max("athlete_id").alias("a1"))
    boundary = (per_part.join(F.broadcast(ends), "pid")
                .where((F.col("athlete_id") == F.col("a0")) | (F.col("athlete_id") == F.col("a1"))))
    before = Window.partitionBy("athlete_id").orderBy("pid").rowsBetween(Window.unboundedPreceding, -1)
    with_in = boundary.withColumn("end_in", F.max("part_end").over(before))
    true_opener = F.when(F.col("end_in").isNull() | (F.col("part_opener") > F.col("end_in") + F.lit(gap)),
                         F.col("part_opener"))
    carries = (with_in.withColumn("eff", true_opener)
               .withColumn("session_in", F.max("eff").over(before))
               .where(F.col("end_in").isNotNull())
               .select("pid", "athlete_id", "end_in", "session_in"))
    # At most one continuing athlete per partition: bounded by the partition count.
    fixed = local.join(F.broadcast(carries), ["pid", "athlete_id"], "left").withColumn(
        "session",
        F.when(F.col("end_in").isNull(), F.col("local_session"))
        .when(F.col("local_session") > F.col("end_in") + F.lit(gap), F.col("local_session"))
        .otherwise(F.col("session_in")))
    return (fixed.groupBy("athlete_id", "session").agg(
        F.min("s").alias("s0"), F.max("e").alias("e1"), F.count(F.lit(1)).alias("n_activities"),
        F.array_sort(F.collect_set("sport_type")).alias("sport_types"))
        .where(F.col("n_activities") >= 2)
        .select("athlete_id", F.timestamp_micros("s0").alias("session_start"),
                F.timestamp_micros("e1").alias("session_end"),
                "n_activities", "sport_types"))


def daily_load(current: DataFrame) -> DataFrame:
    """Per athlete and local day with activities: summed moving minutes."""
    return current.groupBy("athlete_id", local_date().alias("day")).agg(
        F.sum(F.col("moving_time") / F.lit(60.0)).alias("load"))


TRAINING_LOAD_SCHEMA = "athlete_id bigint, day date, load double, fitness double, fatigue double, form double"


def training_load(current: DataFrame, fitness_days: int = 42, fatigue_days: int = 7) -> DataFrame:
    """Daily load, fitness (42-day) and fatigue (7-day) exponential means per athlete.

    For every day d from the athlete's first to last active day:
    F_d = F_(d-1) + (L_d - F_(d-1)) / 42 and T_d likewise with 7, from 0.

    Spark reduces the activities to one row per athlete and active day,
    partitions those by athlete and sorts them by day. One ordered pandas pass
    per partition then fills the calendar gaps with zero-load days and runs
    the recurrence for all its athletes at once (grouped exponential means),
    carrying each athlete's last day and state across Arrow batch boundaries.
    Only the sparse daily rows are shuffled; a group is bounded by the
    calendar, not by the number of activities.
    """
    ordered = (daily_load(current).repartition("athlete_id")
               .sortWithinPartitions("athlete_id", "day"))
    fit_alpha, fat_alpha = 1.0 / fitness_days, 1.0 / fatigue_days

    def recurrences(batches):
        import numpy as np_
        import pandas as pd_

        carry = None  # (athlete_id, last day number, fitness, fatigue) before this batch
        for pdf in batches:
            if pdf.empty:
                continue
            ath = pdf["athlete_id"].to_numpy(dtype="int64")
            day = (pd_.to_datetime(pdf["day"]).to_numpy().astype("datetime64[D]")
                   .astype("int64"))
            load = pdf["load"].to_numpy(dtype="float64")
            starts = np_.flatnonzero(np_.r_[True, ath[1:] != ath[:-1]])
            ends = np_.r_[starts[1:], len(ath)] - 1
            seg_ath = ath[starts]
            first_day = day[starts].copy()
            seed_fit = np_.zeros(len(starts))
            seed_fat = np_.zeros(len(starts))
            if carry is not None and seg_ath[0] == carry[0]:
                first_day[0] = carry[1] + 1
                seed_fit[0], seed_fat[0] = carry[2], carry[3]
            lengths = day[ends] - first_day + 1
            total = int(lengths.sum())
            seg_index = np_.repeat(np_.arange(len(starts)), lengths)
            seg_offset = np_.r_[0, np_.cumsum(lengths)[:-1]]
            dense_day = first_day[seg_index] + (np_.arange(total) - seg_offset[seg_index])
            dense_load = np_.zeros(total)
            row_seg = np_.repeat(np_.arange(len(starts)), ends - starts + 1)
            dense_load[seg_offset[row_seg] + (day - first_day[row_seg])] = load
            # A seed row per athlete carries its state in; an exponential mean
            # with alpha and no adjustment then follows the recurrence.
            key = np_.concatenate([seg_ath, seg_ath[seg_index]])
            order = np_.concatenate([np_.zeros(len(starts)), np_.arange(1, total + 1)])
            frame = pd_.DataFrame({
                "k": key, "o": order,
                "fit": np_.concatenate([seed_fit, dense_load]),
                "fat": np_.concatenate([seed_fat, dense_load])})
            frame = frame.sort_values(["k", "o"], kind="stable")
            grouped = frame.groupby("k", sort=False)
            fit = grouped["fit"].ewm(alpha=fit_alpha, adjust=False).mean().reset_index(level=0, drop=True)
            fat = grouped["fat"].ewm(alpha=fat_alpha, adjust=False).mean().reset_index(level=0, drop=True)
            frame["fitness"], frame["fatigue"] = fit, fat
            body = frame[frame["o"] > 0].sort_values("o")
            fitness = body["fitness"].to_numpy()
            fatigue = body["fatigue"].to_numpy()
            carry = (int(seg_ath[-1]), int(dense_day[-1]), float(fitness[-1]), float(fatigue[-1]))
            yield pd_.DataFrame({
                "athlete_id": seg_ath[seg_index], "day": dense_day.astype("datetime64[D]"),
                "load": dense_load, "fitness": fitness, "fatigue": fatigue,
                "form": fitness - fatigue})

    return ordered.mapInPandas(recurrences, TRAINING_LOAD_SCHEMA)


def approx_pace_quantiles(current: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per athlete: run count and approximate median and 90th-percentile pace.

    ``percentile_approx`` keeps a bounded sketch per group and task (relative
    rank error about 1 / accuracy) and returns values that occur in the data.
    """
    t = timed_runs(current)
    return t.groupBy("athlete_id").agg(
        F.count(F.lit(1)).alias("n_runs"),
        F.percentile_approx("pace", [0.5, 0.9], accuracy).alias("q")).select(
        "athlete_id", "n_runs", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"))


def approx_weekly_active_athletes(current: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per Monday-based week: approximate distinct active athletes (HyperLogLog++)."""
    return (current.withColumn("week_start", week_start(local_date()))
            .groupBy("week_start").agg(
                F.approx_count_distinct("athlete_id", rsd).alias("active_athletes")))


def weekly_load_ratio(current: DataFrame) -> DataFrame:
    """Each week's load against the mean of the four weeks ending with it.

    Weeks without activities count, from the athlete's first week to the last.
    A ratio needs four weeks; a spike, above 1.5, is decided on whole seconds.
    """
    weeks = current.groupBy("athlete_id", week_start(local_date()).alias("week_start")).agg(
        F.sum("moving_time").alias("seconds"))
    calendar = weeks.groupBy("athlete_id").agg(F.explode(F.sequence(
        F.min("week_start"), F.max("week_start"), F.expr("INTERVAL 7 DAYS"))).alias("week_start"))
    # One row per athlete and week: the groups are bounded by the calendar.
    by_athlete = Window.partitionBy("athlete_id").orderBy("week_start")
    seconds = F.coalesce("seconds", F.lit(0))
    rows = calendar.join(weeks, ["athlete_id", "week_start"], "left").select(
        "athlete_id", "week_start", seconds.alias("acute"),
        F.sum(seconds).over(by_athlete.rowsBetween(-3, 0)).alias("month"),
        F.row_number().over(by_athlete).alias("week"))
    known = (F.col("week") > 3) & (F.col("month") > 0)
    return rows.select(
        "athlete_id", "week_start", (F.col("acute") / 60.0).alias("acute_load"),
        (F.col("month") / 240.0).alias("chronic_load"),
        F.when(known, F.col("acute") * 4 / F.col("month")).alias("ratio"),
        (known & (F.col("acute") * 8 > F.col("month") * 3)).alias("spike"))
