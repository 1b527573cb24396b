"""Numbering by slices, sessions and rolling sums equal plain versions, also for a hot group."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from paceline.operators.ordered import number_rows


@pytest.fixture()
def skewed(spark):
    rng = random.Random(5)
    rows = []
    # One group holds most rows; keys, orders and values are made up for the test.
    for g, n in [(1, 6000), (2, 3), (3, 1), (4, 250)]:
        for i in range(n):
            v = rng.choice([None, rng.randrange(-10**12, 10**12)])
            rows.append((g, rng.randrange(0, 500), i, v))
    return spark.createDataFrame(rows, "g bigint, t bigint, i bigint, v bigint")


def _small_batches(spark):
    old = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "97")
    return old


def test_numbers_match_row_number(skewed):
    order = [F.col("t").asc(), F.col("i").asc()]
    got = number_rows(skewed, ["g"], order, slices=13)
    want = skewed.withColumn("n", F.row_number().over(Window.partitionBy("g").orderBy(*order)))
    assert sorted(map(tuple, got.select("g", "i", "n").collect())) == \
        sorted(map(tuple, want.select("g", "i", "n").collect()))


def test_sessions_match_a_sequential_scan_under_skew(spark):
    import datetime as dt

    from paceline.operators.analytics import multisport_sessions

    rng = random.Random(11)
    rows, t = [], 1_600_000_000
    # Made-up activities: one athlete with many, others with few; gaps around 30 minutes.
    for athlete, n in [(1, 3000), (2, 40), (3, 5)]:
        t = 1_600_000_000
        for i in range(n):
            t += rng.choice([60, 600, 1700, 1800, 1801, 3600, 86400])
            rows.append((i + athlete * 100000, athlete, dt.datetime.fromtimestamp(t, dt.timezone.utc).replace(tzinfo=None),
                         rng.choice([0, 60, 1200, 2400, 90000]), rng.choice(["Run", "Ride", None])))
    df = spark.createDataFrame(rows, "id bigint, athlete_id bigint, start_date timestamp, "
                                     "elapsed_time bigint, sport_type string")
    old = spark.conf.get("spark.sql.shuffle.partitions")
    old_batch = _small_batches(spark)
    spark.conf.set("spark.sql.shuffle.partitions", "9")
    try:
        got = sorted((r.athlete_id, r.session_start, r.n_activities)
                     for r in multisport_sessions(df).collect())
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", old)
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", old_batch)
    want = []
    by = {}
    for r in sorted(rows, key=lambda x: (x[1], x[2], x[0])):
        by.setdefault(r[1], []).append(r)
    for athlete, acts in by.items():
        cur_max, start, count = None, None, 0
        for _, _, sdt, el, _ in acts:
            s = sdt.timestamp()
            if cur_max is None or s > cur_max + 1800:
                if count >= 2:
                    want.append((athlete, dt.datetime.fromtimestamp(start, dt.timezone.utc).replace(tzinfo=None), count))
                start, count = s, 0
            count += 1
            cur_max = s + el if cur_max is None else max(cur_max, s + el)
        if count >= 2:
            want.append((athlete, dt.datetime.fromtimestamp(start, dt.timezone.utc).replace(tzinfo=None), count))
    assert got == sorted(want)


def test_rolling_distance_boundaries_brute_force(spark):
    import datetime as dt

    from paceline.operators.analytics import rolling_run_distance

    base = dt.datetime(2024, 1, 1, 23, 30)
    day = dt.timedelta(days=1)
    # Made-up runs: exact 28-day boundary, same instants, nulls, late-evening starts.
    specs = [(0, 1000.0), (0, 2000.0), (28, 500.0), (28, None), (27.99, 300.0), (1.5, None),
             (56, 100.0), (83.999, 50.0), (84, 25.0), (10.25, 1609.34)]
    rows = [(i, 1, base + s * day, dist, "Run") for i, (s, dist) in enumerate(specs)]
    rows += [(100 + i, 2, base + i * 0.37 * day, float(i), "TrailRun") for i in range(200)]
    df = spark.createDataFrame(rows, "id bigint, athlete_id bigint, start_date timestamp, "
                                     "distance double, sport_type string")
    got = {r.id: r.miles_28d for r in rolling_run_distance(df).collect()}
    for i, a, t, dist, _ in rows:
        window = [d2 for _, a2, t2, d2, _ in rows
                  if a2 == a and t - 28 * day < t2 <= t and d2 is not None]
        want = sum(x / 1609.34 for x in window) if window else None
        if want is None:
            assert got[i] is None, i
        else:
            assert abs(got[i] - want) <= 1e-9 * max(1.0, abs(want)), (i, got[i], want)
