"""Splits whose rows or numbers repeat; all runs are made up."""

from __future__ import annotations

import re

from paceline.operators.splits import pace_by_kilometre


def test_runs_count_once_however_their_splits_are_stored(spark):
    split = lambda number, seconds: (number, 1609.34, seconds, 140.0)
    splits = spark.createDataFrame(
        [(1, [split(1, 300), split(2, 360)]), (1, [split(1, 300), split(3, 300)]), (2, [split(1, 600), split(1, 600)]),
         (None, [split(1, 60)]), (3, None), (4, [split(1, 60)])],
        "activity_id BIGINT, splits ARRAY<STRUCT<split: BIGINT, distance: DOUBLE, moving_time: BIGINT, average_heartrate: DOUBLE>>")
    current = spark.createDataFrame([(1, 7, "Run"), (2, 7, "TrailRun"), (3, 7, "Run"), (4, 7, "Ride"), (1, 8, "Run")],
                                    "id BIGINT, athlete_id BIGINT, sport_type STRING")
    result = pace_by_kilometre(splits, current)
    assert {(r.athlete_id, r.split): (r.n_runs, round(r.pace, 6)) for r in result.collect()} == {
        (7, 1): (2, 7.5), (7, 2): (1, 6.0), (7, 3): (1, 5.0), (8, 1): (1, 5.0), (8, 2): (1, 6.0), (8, 3): (1, 5.0)}
    # No task holds a group for every split of every run.
    plan = result._jdf.queryExecution().executedPlan().toString()
    assert not re.search(r"keys=\[[^\]]*,[^\]]*,", plan)
