"""Long-run selection and the long-run report.

The report reads processed (converted) activities: distances in miles,
times in minutes, speeds in mph. A long run is a road or trail run of more
than 60 minutes elapsed and more than 10 miles, judged strictly on the
converted, rounded values. The exploratory variant keeps every trail run.

Means are computed exactly: each value is summed as a decimal and the mean
is rounded half up with integer arithmetic, so the result does not depend on
row order or partitioning. The aggregation is one pass with map-side partial
aggregates; a grouped report shuffles one partial row per group and task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

RUN_TYPES = ("Run", "TrailRun")
SUMMED = "decimal(20,6)"
LONG_RUN_MIN_MINUTES = 60.0
LONG_RUN_MIN_MILES = 10.0

# Report columns in output order: (output name, source column). The count
# column is produced by count_non_null on sport_type.
REPORT_COLUMNS = [
    ("avg_distance", "distance"),
    ("avg_elapsed_time", "elapsed_time"),
    ("avg_total_elevation_gain", "total_elevation_gain"),
    ("number_of_long_runs", None),
    ("avg_cadence_spm", "steps_per_minute"),
    ("avg_speed_mph", "average_speed"),
    ("avg_heartrate_bpm", "average_heartrate"),
    ("avg_watts_ftp", "average_watts"),
]


def is_long_run(minutes: float = LONG_RUN_MIN_MINUTES, miles: float = LONG_RUN_MIN_MILES,
                sport_types: tuple[str, ...] = RUN_TYPES) -> Column:
    """Road or trail run strictly over both thresholds, on converted values."""
    return (F.col("sport_type").isin(*sport_types)
            & (F.col("elapsed_time") > F.lit(minutes)) & (F.col("distance") > F.lit(miles)))


def is_long_or_trail_run(minutes: float = LONG_RUN_MIN_MINUTES,
                         miles: float = LONG_RUN_MIN_MILES) -> Column:
    """Every trail run, whatever its length, plus road runs over both thresholds."""
    return ((F.col("sport_type") == "TrailRun")
            | ((F.col("sport_type") == "Run") & (F.col("elapsed_time") > F.lit(minutes))
               & (F.col("distance") > F.lit(miles))))


def filter_long_runs(converted: DataFrame, **kwargs) -> DataFrame:
    """Converted rows that are long runs; repeats stay repeated."""
    return converted.where(is_long_run(**kwargs))


def filter_long_or_trail_runs(converted: DataFrame, **kwargs) -> DataFrame:
    """Converted rows that are trail runs or long road runs."""
    return converted.where(is_long_or_trail_run(**kwargs))


def rounded_mean(c: str, places: int = 2) -> Column:
    """Null-skipping mean of ``c`` rounded half up to ``places``, as a double.

    Values are summed exactly as decimals with 6 places; the rounded mean is
    floor((2 * sum * 10^p + n) / (2 * n)) / 10^p evaluated on integers, so no
    intermediate rounding can move a result across a half. Null when no value.
    """
    return mean_of_sum(F.sum(F.col(c).cast(SUMMED)), F.count(c), places)


def mean_of_sum(total: Column, count: Column, places: int) -> Column:
    """The rounded mean of ``count`` values, given their exact sum."""
    if not 0 <= places <= 6:
        raise ValueError("places must be within 0..6")
    micros = (total * F.lit(1000000)).cast("decimal(38,0)")
    n = count.cast("decimal(38,0)")
    unit = F.lit(10 ** (6 - places)).cast("decimal(38,0)")
    num = micros * F.lit(2) + n * unit
    den = n * F.lit(2) * unit
    # A group without values has no mean; dividing by its zero count would fail.
    quotient = F.try_divide(num - F.try_mod(num, den), den).cast("double")
    return F.when(n > 0, quotient / F.lit(float(10 ** places)))


def count_non_null(c: str = "sport_type") -> Column:
    """Number of rows where ``c`` is not null."""
    return F.count(c)


def report_aggregates(places: int = 2) -> list[Column]:
    """The eight report aggregates in output order."""
    out = []
    for name, source in REPORT_COLUMNS:
        if source is None:
            out.append(count_non_null("sport_type").cast("bigint").alias(name))
        else:
            out.append(rounded_mean(source, places).alias(name))
    return out


def summarize(selected: DataFrame, by: tuple[str, ...] = (), places: int = 2) -> DataFrame:
    """The report over already selected rows, in one row or one row per group.

    Without grouping keys the result is exactly one row, with count 0 and
    null means when nothing was selected.
    """
    return selected.groupBy(*by).agg(*report_aggregates(places))


def long_run_summary(converted: DataFrame, by: tuple[str, ...] = (), places: int = 2) -> DataFrame:
    """Long runs, then seven rounded means and a count."""
    return summarize(filter_long_runs(converted), by, places)


SUMS_DDL = "number_of_long_runs BIGINT, " + ", ".join(
    f"sum_{source} DECIMAL(30,6), n_{source} BIGINT" for _, source in REPORT_COLUMNS if source)


def long_run_sums(converted: DataFrame, by: tuple[str, ...]) -> DataFrame:
    """Exact sums and counts of each group's long runs, which can be added up to a report later."""
    sources = [source for _, source in REPORT_COLUMNS if source]
    return filter_long_runs(converted).groupBy(*by).agg(
        F.count("sport_type").alias("number_of_long_runs"),
        *[total for c in sources for total in (F.sum(F.col(c).cast(SUMMED)).cast("decimal(30,6)").alias(f"sum_{c}"), F.count(c).alias(f"n_{c}"))])


def report_of_sums(sums: DataFrame, by: tuple[str, ...], places: int = 2) -> DataFrame:
    """The long-run report per group, from the sums of its parts."""
    return sums.groupBy(*by).agg(*[
        F.coalesce(F.sum(name), F.lit(0)).cast("bigint").alias(name) if source is None
        else mean_of_sum(F.sum(f"sum_{source}"), F.coalesce(F.sum(f"n_{source}"), F.lit(0)), places).alias(name)
        for name, source in REPORT_COLUMNS])


def long_or_trail_summary(converted: DataFrame, by: tuple[str, ...] = (),
                          places: int = 0) -> DataFrame:
    """Trail runs and long road runs, means rounded to whole numbers."""
    return summarize(filter_long_or_trail_runs(converted), by, places)


# Converted columns averaged per group by ``rounded_averages``.
AVERAGED_COLUMNS = [
    "distance", "moving_time", "elapsed_time", "total_elevation_gain", "average_speed",
    "max_speed", "steps_per_minute", "average_heartrate", "average_watts",
]


def rounded_averages(converted: DataFrame, by: tuple[str, ...] = ("sport_type",),
                     columns: list[str] | None = None, places: int = 2) -> DataFrame:
    """Per group: row count and the rounded null-skipping mean of each column."""
    cols = columns or AVERAGED_COLUMNS
    return converted.groupBy(*by).agg(
        F.count(F.lit(1)).alias("n_rows"),
        *[rounded_mean(c, places).alias(f"avg_{c}") for c in cols])


def count_rows_with(df: DataFrame, by: tuple[str, ...] = ("athlete_id",),
                    column: str = "sport_type") -> DataFrame:
    """Per group: all rows and rows with a non-null ``column``."""
    return df.groupBy(*by).agg(F.count(F.lit(1)).alias("n_rows"),
                               count_non_null(column).alias(f"n_with_{column}"))
