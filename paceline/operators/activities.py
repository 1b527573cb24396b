"""Row-level operators on landed activities: selection, conversion, checks.

All of them are narrow transformations (filter and project), so they run in
the scan's stage with no shuffle, for batch and streaming DataFrames alike.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paceline.functions.units import CONVERSIONS, with_rounded_columns
from paceline.schemas import PROCESSED_ACTIVITY_COLUMNS

EXCLUDED_TYPE = "WeightTraining"

# Fields the transform always converts, and the conversion of each.
REQUIRED_CONVERSIONS = {
    "distance": "meters_to_miles",
    "total_elevation_gain": "meters_to_feet",
    "moving_time": "seconds_to_minutes",
    "elapsed_time": "seconds_to_minutes",
    "average_speed": "mps_to_mph",
    "max_speed": "mps_to_mph",
}

# Optional fields converted where present.
OPTIONAL_CONVERSIONS = {
    "elev_high": "meters_to_feet",
    "elev_low": "meters_to_feet",
}


def exclude_activity_type(activities: DataFrame, excluded: str = EXCLUDED_TYPE) -> DataFrame:
    """Drop rows whose ``type`` is exactly ``excluded``; a null type is kept.

    The match is case-sensitive and null-safe: ``type <> 'WeightTraining'``
    alone would also drop rows with a null type.
    """
    return activities.where(~F.col("type").eqNullSafe(F.lit(excluded)))


def _with_optional(df: DataFrame, name: str, dtype: str = "double") -> DataFrame:
    if name in df.columns:
        return df
    return df.withColumn(name, F.lit(None).cast(dtype))


def convert_activities(activities: DataFrame, strict: bool = False,
                       excluded: str = EXCLUDED_TYPE) -> DataFrame:
    """Drop weight training and convert units in place, adding ``steps_per_minute``.

    ``distance`` to miles (2 decimals), elevations to feet (1 decimal), times to
    minutes (2 decimals), speeds to mph (1 decimal), and ``steps_per_minute``
    as twice ``average_cadence`` (0 decimals), each with Python's rounding.
    Columns not named here pass through unchanged; an optional column missing
    from the input is added as null. With ``strict`` a null required field
    raises an error, as the original transform does.
    """
    df = exclude_activity_type(activities, excluded)
    for name in list(OPTIONAL_CONVERSIONS) + ["average_cadence"]:
        df = _with_optional(df, name)
    if strict:
        checks = [F.when(F.col(n).isNull(), F.raise_error(
            F.concat(F.lit(f"activity without {n}: id "), F.col("id").cast("string"))))
            for n in REQUIRED_CONVERSIONS]
        df = df.where(F.coalesce(*checks, F.lit(True)))
    targets = [(n, kind, n) for n, kind in REQUIRED_CONVERSIONS.items()]
    targets += [(n, kind, n) for n, kind in OPTIONAL_CONVERSIONS.items()]
    targets.append(("steps_per_minute", "cadence_to_steps", "average_cadence"))
    return with_conversions(df, targets)


def with_conversions(df: DataFrame, targets: list[tuple[str, str, str]]) -> DataFrame:
    """Add or replace columns ``(name, conversion, source)`` with converted values.

    Uses ``units.with_rounded_columns``, which evaluates the exact rounding in
    a few small projections so the generated code stays fast.
    """
    specs = {}
    for name, kind, source in targets:
        scale_fn, places = CONVERSIONS[kind]
        specs[name] = (scale_fn(source), places)
    return with_rounded_columns(df, specs)


def processed_columns(converted: DataFrame) -> DataFrame:
    """Project converted activities to the processed columns, in order."""
    return converted.select(*PROCESSED_ACTIVITY_COLUMNS)


def suspect_rules() -> list[tuple[str, Column]]:
    """Plausibility rules for landed activities: name and the condition breaking it.

    A rule whose operands are null is not broken (the condition is null).
    """
    return [
        ("speed_spike", F.col("max_speed") > 50),
        ("moving_over_elapsed", F.col("moving_time") > F.col("elapsed_time")),
        ("over_a_day", F.col("elapsed_time") >= 86400),
        ("missing_distance", F.col("distance").isNull()),
        ("missing_type", F.col("type").isNull()),
        ("missing_sport_type", F.col("sport_type").isNull()),
    ]


def suspect_reasons(activities: DataFrame) -> DataFrame:
    """Add ``reasons``: the names of the plausibility rules each row breaks."""
    flags = [F.when(cond, F.lit(name)) for name, cond in suspect_rules()]
    return activities.withColumn("reasons", F.filter(F.array(*flags), lambda r: r.isNotNull()))


def flag_suspect_activities(activities: DataFrame) -> DataFrame:
    """One row per activity row and broken rule: the row's columns plus ``reason``.

    Repeated rows give repeated output rows. Rows breaking no rule give none.
    """
    flagged = suspect_reasons(activities)
    return (flagged.where(F.size("reasons") > 0)
            .select("*", F.explode("reasons").alias("reason")).drop("reasons"))


def clean_activities(activities: DataFrame) -> DataFrame:
    """Rows that break no plausibility rule, unchanged."""
    return suspect_reasons(activities).where(F.size("reasons") == 0).drop("reasons")


def preview(df: DataFrame, n: int = 20, order: list[Column] | None = None) -> DataFrame:
    """A repeatable preview: the first ``n`` rows in a total order.

    Plans as a top-k (TakeOrderedAndProject): each task keeps its own first
    ``n`` rows and only those reach the final merge.
    """
    order = order or [F.col("id").asc_nulls_first()]
    return df.orderBy(*order).limit(n)


def listing_repeats(activities: DataFrame) -> DataFrame:
    """Activities a listing returned more than once.

    One row per (athlete_id, extract_id, id) occurring in several rows, with
    ``copies`` and ``identical`` (all copies equal in every column, nulls equal).

    Only the key columns of every row are shuffled, with a map-side partial
    count; full rows are shuffled only for the repeated keys, found by a semi
    join that adaptive execution turns into a broadcast when the repeated keys
    prove small. Copies are identical when their group holds one distinct row,
    compared exactly rather than by hash.
    """
    keys = ["athlete_id", "extract_id", "id"]
    repeated = (activities.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"))
                .where(F.col("n") > 1).select(*keys))
    rows = activities.join(repeated, keys, "left_semi")
    per_row = rows.groupBy(*activities.columns).agg(F.count(F.lit(1)).alias("n"))
    return (per_row.groupBy(*keys)
            .agg(F.sum("n").alias("copies"), F.count(F.lit(1)).alias("distinct_rows"))
            .where(F.col("copies") > 1)
            .select(*keys, F.col("copies").cast("bigint"),
                    (F.col("distinct_rows") == 1).alias("identical")))
