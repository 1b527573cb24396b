"""Unit conversions as native Column expressions.

The activity service reports metres, seconds and metres per second; processed
data is in miles, feet, minutes and miles per hour. Each conversion is one
double division or multiplication by its constant, followed by Python-style
rounding of the exact binary value (see ``round_exact``), so results equal
those of the original Python transform bit for bit.

Everything here is built from Spark's own expressions and so stays inside
whole-stage code generation; no Python runs per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Conversion constants used by the processed zone. The divisor for miles is
# 1609.34 (not 1609.344) and must stay a division, not a reciprocal product.
METERS_PER_MILE = 1609.34
FEET_PER_METER = 3.28084
MPH_PER_MPS = 2.23694
SECONDS_PER_MINUTE = 60.0
SECONDS_PER_DAY = 86400

# Veltkamp splitter for doubles: 2^27 + 1.
_SPLITTER = 134217729.0
# Beyond 2^52 every double is an integer, so there is nothing left to round.
_INTEGRAL_LIMIT = 4503599627370496.0


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _product_error(a: Column, b: float) -> tuple[Column, Column]:
    """Return (p, e) with p = fl(a * b) and a * b = p + e exactly (Dekker 1971).

    ``b`` is a power of ten up to 10^15, which fits in 26 bits only up to 10^7;
    for those the splitting of ``b`` is exact and its low part is zero, so the
    error has two terms instead of four.
    """
    p = a * F.lit(b)
    c = a * F.lit(_SPLITTER)
    a_hi = c - (c - a)
    a_lo = a - a_hi
    cb = b * _SPLITTER
    b_hi = cb - (cb - b)
    b_lo = b - b_hi
    err = (a_hi * F.lit(b_hi) - p) + a_lo * F.lit(b_hi)
    if b_lo != 0.0:
        err = err + a_hi * F.lit(b_lo) + a_lo * F.lit(b_lo)
    return p, err


def round_exact(c: Column | str, places: int) -> Column:
    """Round a double to ``places`` decimals the way Python's ``round`` does.

    Python rounds the exact binary value of the double, ties to even, whereas
    Spark's ``round``/``bround`` round its shortest printed form. With
    ``y = fl(x * 10^n)`` the two agree except when ``y`` lands exactly on a
    half; then the sign of the product's rounding error ``x * 10^n - y``
    (computed exactly with an error-free product) tells which side ``x``
    really lies on, and a zero error is a true tie, broken to even by ``rint``.
    The rounded integer is divided by ``10^n``, which gives the double nearest
    the decimal result, as Python does. Null and NaN pass through; infinities
    stay. Pass a column reference (not a long expression) for ``c``: the value
    is referenced several times.
    """
    if places < 0 or places > 15:
        raise ValueError("places must be within 0..15")
    x = _col(c).cast("double")
    scale = float(10 ** places)
    y, err = _product_error(x, scale)
    nearest = F.rint(y)
    off_tie = F.when((F.abs(y - nearest) == F.lit(0.5)) & (err != 0), y + F.signum(err) * F.lit(0.5))
    rounded = F.coalesce(off_tie, nearest) / F.lit(scale)
    return F.when(F.abs(y) >= F.lit(_INTEGRAL_LIMIT), x).otherwise(rounded)


def with_rounded_columns(df, specs: dict[str, tuple[Column, int]]):
    """Add columns ``name = round_exact(value, places)`` for many values at once.

    Same result as ``round_exact`` per column, evaluated in four projections:
    the scaled values; each value's product with 10^n and its high split part;
    the product's exact error and nearest integer; then the rounding. Every intermediate is computed once and each
    generated method stays small, which keeps the code JIT-compiled; a single
    large expression per column can be several times slower. Spark does not
    merge the projections back because each one's outputs are referenced
    several times by the next.
    """
    names = list(specs)
    for n in names:
        if not 0 <= specs[n][1] <= 7:
            raise ValueError("places must be within 0..7 here")
    tmp = {n: {k: f"__{k}_{n}" for k in ("v", "y", "h", "e", "r")} for n in names}
    stage1 = {tmp[n]["v"]: specs[n][0].cast("double") for n in names}
    stage2, stage3, final = {}, {}, {}
    for n in names:
        t = tmp[n]
        scale = F.lit(float(10 ** specs[n][1]))
        v = F.col(t["v"])
        stage2[t["y"]] = v * scale
        stage2[t["h"]] = (v * F.lit(_SPLITTER)) - ((v * F.lit(_SPLITTER)) - v)
        y, hi = F.col(t["y"]), F.col(t["h"])
        stage3[t["e"]] = (hi * scale - y) + (v - hi) * scale
        stage3[t["r"]] = F.rint(y)
        err, nearest = F.col(t["e"]), F.col(t["r"])
        final[n] = (F.when(F.abs(y) >= F.lit(_INTEGRAL_LIMIT), v)
                    .when((F.abs(y - nearest) == F.lit(0.5)) & (err != 0),
                          (y + F.signum(err) * F.lit(0.5)) / scale)
                    .otherwise(nearest / scale))
    dropped = [c for n in names for c in tmp[n].values()]
    out = df.withColumns(stage1).withColumns(stage2).withColumns(stage3).withColumns(final)
    return out.drop(*dropped)


def scaled(c: Column | str, factor: float, divide: bool = False) -> Column:
    """``c`` as a double, divided or multiplied by ``factor`` (one operation)."""
    x = _col(c).cast("double")
    return x / F.lit(factor) if divide else x * F.lit(factor)


# Unit conversions: name -> (scaling of the raw value, decimals kept).
CONVERSIONS = {
    "meters_to_miles": (lambda c: scaled(c, METERS_PER_MILE, divide=True), 2),
    "meters_to_feet": (lambda c: scaled(c, FEET_PER_METER), 1),
    "seconds_to_minutes": (lambda c: scaled(c, SECONDS_PER_MINUTE, divide=True), 2),
    "mps_to_mph": (lambda c: scaled(c, MPH_PER_MPS), 1),
    "cadence_to_steps": (lambda c: scaled(c, 2.0), 0),
}


def convert(kind: str, c: Column | str) -> Column:
    """Apply the named conversion (scaling, then Python-style rounding)."""
    scale_fn, places = CONVERSIONS[kind]
    return round_exact(scale_fn(c), places)


def meters_to_miles(c: Column | str) -> Column:
    """Metres to miles, 2 decimals."""
    return convert("meters_to_miles", c)


def meters_to_feet(c: Column | str) -> Column:
    """Metres to feet, 1 decimal."""
    return convert("meters_to_feet", c)


def seconds_to_minutes(c: Column | str) -> Column:
    """Seconds to decimal minutes, 2 decimals."""
    return convert("seconds_to_minutes", c)


def mps_to_mph(c: Column | str) -> Column:
    """Metres per second to miles per hour, 1 decimal."""
    return convert("mps_to_mph", c)


def cadence_to_steps(c: Column | str) -> Column:
    """Per-leg cadence to steps per minute: doubled, 0 decimals."""
    return convert("cadence_to_steps", c)


def seconds_to_hms(c: Column | str) -> Column:
    """Whole seconds as duration text like Python's ``str(timedelta)``.

    ``H:MM:SS`` with an unpadded hour below a day, else ``D days, H:MM:SS``
    (``1 day, `` for one day). Days are floored, so -1 second gives
    ``-1 day, 23:59:59``. Null stays null.
    """
    s = _col(c).cast("bigint")
    rem = F.pmod(s, F.lit(SECONDS_PER_DAY))
    days = (s - rem).cast("bigint") / F.lit(SECONDS_PER_DAY)
    days = days.cast("bigint")
    clock = F.format_string(
        "%d:%02d:%02d",
        (rem / 3600).cast("bigint"),
        ((rem % 3600) / 60).cast("bigint"),
        rem % 60,
    )
    prefix = (
        F.when(days == 0, F.lit(""))
        .when(F.abs(days) == 1, F.concat(days.cast("string"), F.lit(" day, ")))
        .otherwise(F.concat(days.cast("string"), F.lit(" days, ")))
    )
    return F.when(s.isNull(), F.lit(None).cast("string")).otherwise(F.concat(prefix, clock))


def utc_date(c: Column | str) -> Column:
    """The UTC calendar date of an instant, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(_col(c)) / F.lit(86_400_000_000)).cast("int"))


def miles(c: Column | str) -> Column:
    """Unrounded metres to miles, for sums and reports that do not round."""
    return _col(c).cast("double") / F.lit(METERS_PER_MILE)


def pace_min_per_mile(moving_time: Column | str, distance: Column | str) -> Column:
    """Minutes per mile from seconds and metres, unrounded."""
    return (_col(moving_time).cast("double") / F.lit(SECONDS_PER_MINUTE)) / (
        _col(distance).cast("double") / F.lit(METERS_PER_MILE))
