"""The long-run report on hand-written activities with known answers."""

from __future__ import annotations

from paceline.operators.activities import convert_activities, exclude_activity_type
from paceline.operators.reports import long_or_trail_summary, long_run_summary
from paceline.schemas import ACTIVITIES_DDL

# Invented activities in raw units; None is an absent value.
ROWS = [
    # id, type, sport_type, distance, elapsed, gain, speed, cadence, heartrate, watts
    (1, "Run", "Run", 20000.0, 7200, 100.0, 3.0, 85.0, 150.0, 250.0),
    (2, "Run", "TrailRun", 40000.0, 14400, 1250.0, 2.5, 80.25, None, None),
    (3, "Run", "Run", 16101.4, 7200, 100.0, 3.0, None, None, None),
    (4, "Run", "Run", 16101.5, 3601, 100.0, 3.0, None, 160.0, None),
    (5, "Run", "Run", 20000.0, 3600, 100.0, 3.0, None, None, None),
    (6, "Run", "TrailRun", 5000.0, 1800, 100.0, 2.5, None, None, None),
    (7, "WeightTraining", "WeightTraining", None, None, None, None, None, None, None),
    (8, None, None, 20000.0, 7200, 100.0, 3.0, None, None, None),
    (9, "Ride", "Ride", 40000.0, 7200, 100.0, 3.0, 80.75, None, None),
]


def _frame(spark):
    data = []
    for i, typ, sport, dist, el, gain, spd, cad, hr, watts in ROWS:
        row = dict(id=i, athlete_id=1, extract_id=1, type=typ, sport_type=sport, distance=dist,
                   moving_time=el, elapsed_time=el, total_elevation_gain=gain, average_speed=spd,
                   max_speed=spd, average_cadence=cad, average_heartrate=hr, average_watts=watts)
        data.append(row)
    schema = ACTIVITIES_DDL
    cols = [f.split(" ")[0] for f in schema.split(", ")]
    return spark.createDataFrame([tuple(r.get(c) for c in cols) for r in data], schema)


def test_long_run_report(spark):
    row = long_run_summary(convert_activities(_frame(spark))).first()
    assert tuple(row) == (15.76, 140.01, 1585.77, 3, 165.0, 6.33, 155.0, 250.0)


def test_long_or_trail_report(spark):
    row = long_or_trail_summary(convert_activities(_frame(spark))).first()
    assert tuple(row) == (13.0, 113.0, 1271.0, 4, 165.0, 6.0, 155.0, 250.0)


def test_exclusion_keeps_null_type(spark):
    ids = sorted(r.id for r in exclude_activity_type(_frame(spark)).collect())
    assert ids == [1, 2, 3, 4, 5, 6, 8, 9]


def test_empty_selection_gives_one_row(spark):
    empty = convert_activities(_frame(spark)).where("id < 0")
    row = long_run_summary(empty).first()
    assert row.number_of_long_runs == 0 and row.avg_distance is None


def test_report_does_not_depend_on_partitioning(spark):
    conv = convert_activities(_frame(spark))
    a = long_run_summary(conv.repartition(1)).first()
    b = long_run_summary(conv.repartition(7)).first()
    assert a == b
