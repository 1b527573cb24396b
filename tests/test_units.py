"""Unit conversions equal Python's own rounding and duration text."""

from __future__ import annotations

import datetime as dt
import math

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from paceline.functions.units import (
    cadence_to_steps, meters_to_feet, meters_to_miles, mps_to_mph, round_exact, seconds_to_hms,
    seconds_to_minutes, with_rounded_columns,
)


def _one(spark, values, expr):
    df = spark.createDataFrame([(None if v is None else float(v),) for v in values], "x double")
    return [r[0] for r in df.select(expr(F.col("x"))).collect()]


def test_round_exact_matches_python_on_ties_and_grids(spark):
    # Values built to land on or next to decimal ties, plus plain grids.
    values = [k / 1000 for k in range(-3000, 3001)] + [k * 0.005 for k in range(4000)]
    values += [1250 * 3.28084, 3750 * 3.28084, 6250 * 3.28084, -3.2 * 3.28084, 0.125, 2.675]
    for places in (0, 1, 2):
        got = _one(spark, values, lambda c, p=places: round_exact(c, p))
        want = [round(v, places) for v in values]
        assert got == want, places


@settings(max_examples=60, deadline=None)
@given(st.lists(st.floats(min_value=-1e9, max_value=1e9, allow_nan=False), min_size=1, max_size=40))
def test_round_exact_property(spark, values):
    for places in (1, 2):
        got = _one(spark, values, lambda c, p=places: round_exact(c, p))
        assert got == [round(v, places) for v in values]


def test_staged_rounding_equals_single_expression(spark):
    values = [k * 0.0049 for k in range(-500, 5000)] + [None, float("inf")]
    df = spark.createDataFrame([(v,) for v in values], "x double")
    staged = with_rounded_columns(df, {"a": (F.col("x") / 1609.34, 2), "b": (F.col("x") * 3.28084, 1)})
    direct = df.select(round_exact(F.col("x") / 1609.34, 2).alias("a"),
                       round_exact(F.col("x") * 3.28084, 1).alias("b"))
    assert sorted(map(tuple, staged.select("a", "b").collect()), key=str) == \
        sorted(map(tuple, direct.collect()), key=str)


def test_scalar_examples(spark):
    assert _one(spark, [0, 16101.4, 16101.5, 1609340, 16093400], meters_to_miles) == \
        [0.0, 10.0, 10.01, 1000.0, 10000.0]
    assert _one(spark, [-3.2, 1250, 3750, 6250], meters_to_feet) == [-10.5, 4101.1, 12303.1, 20505.2]
    assert _one(spark, [3600, 3601], seconds_to_minutes) == [60.0, 60.02]
    assert _one(spark, [2.5, 3], mps_to_mph) == [5.6, 6.7]
    assert _one(spark, [80.25, 80.75], cadence_to_steps) == [160.0, 162.0]
    assert _one(spark, [None], meters_to_miles) == [None]
    nan = _one(spark, [float("nan")], meters_to_miles)[0]
    assert math.isnan(nan)


def test_seconds_to_hms_matches_timedelta(spark):
    values = [0, 1, 59, 3600, 86399, 86400, 86401, 172800, 3000000, -1, -86400, -86401, -3000000]
    values += list(range(-200000, 200000, 997))
    df = spark.createDataFrame([(v,) for v in values], "s bigint")
    got = [r[0] for r in df.select(seconds_to_hms("s")).collect()]
    assert got == [str(dt.timedelta(seconds=v)) for v in values]
    assert spark.createDataFrame([(None,)], "s bigint").select(seconds_to_hms("s")).first()[0] is None
