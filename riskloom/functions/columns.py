"""Column expressions: parsing, flags, distances, rounding and tiers.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A time of day written exactly HH:MM:SS, hour 00-23, minute and second 00-59.
TIME_PATTERN = r"^([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]\z"
# A calendar date written YYYY-MM-DD (whether the day exists is checked separately).
DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
# A finite decimal number with an optional exponent, sign allowed, after trimming.
NUMBER_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
# Accepted spellings of the USB flag, compared trimmed and lower-cased.
USB_TRUE = ("true", "1", "yes")
USB_FALSE = ("false", "0", "no")

# Tier limits: Low below 40, Medium from 40 to 70 inclusive, High above 70.
LOW_LIMIT = 40.0
HIGH_LIMIT = 70.0


def c(name_or_col) -> Column:
    return F.col(name_or_col) if isinstance(name_or_col, str) else name_or_col


def blank_to_null(col) -> Column:
    """NULL, empty text and the literal text None all mean 'no value'."""
    x = c(col)
    return F.when(x.isNull() | (x == "") | (x == "None"), F.lit(None).cast("string")).otherwise(x)


def valid_time(col) -> Column:
    return F.coalesce(c(col).rlike(TIME_PATTERN), F.lit(False))


def time_hour(col) -> Column:
    """Hour of an HH:MM:SS text; NULL for text that is not a time."""
    return F.substring(c(col), 1, 2).try_cast("int")


def at_time(date_col, time_col) -> Column:
    """TIMESTAMP_NTZ of a date plus a validated HH:MM:SS time."""
    x = c(time_col)
    return c(date_col).cast("timestamp_ntz") + F.make_dt_interval(
        F.lit(0), F.substring(x, 1, 2).try_cast("int"), F.substring(x, 4, 2).try_cast("int"),
        F.substring(x, 7, 2).try_cast("int").cast("decimal(18,6)"))


def weekend_flag(date_col) -> Column:
    """1 on Saturday and Sunday (weekday 5 and 6 with Monday 0), else 0."""
    return (F.weekday(c(date_col)) >= 5).cast("int")


def circular_hour_distance(a, b) -> Column:
    """Distance between two hours on a 24-hour clock: min(d, 24 - d)."""
    d = F.abs(c(a) - c(b))
    return F.least(d, F.lit(24.0) - d)


def safe_ratio(num, den) -> Column:
    """num / den, 0.0 when den is 0 or NULL."""
    return F.coalesce(F.try_divide(c(num).cast("double"), c(den).cast("double")), F.lit(0.0))


def round_half_away(col, digits: int) -> Column:
    """Round half away from zero (Spark's HALF_UP on the decimal value)."""
    return F.round(c(col), digits)


def risk_tier(score) -> Column:
    """Low below 40, Medium 40-70 inclusive, High above 70 or when unknown."""
    s = c(score)
    return (F.when(s.isNull() | F.isnan(s), "High")
            .when(s < LOW_LIMIT, "Low")
            .when(s <= HIGH_LIMIT, "Medium")
            .otherwise("High"))


def calibrated_risk(raw, lo: float, hi: float, clamp_low: bool = True) -> Column:
    """100 (raw - lo) / (hi - lo), capped at 100 and, when serving, floored at 0.

    Equal limits count as one apart. NULL stays NULL: `least`/`greatest` skip NULLs, so they are guarded.
    """
    r = c(raw)
    scaled = F.lit(100.0) * (r - F.lit(lo)) / F.lit(hi - lo or 1.0)
    capped = F.least(scaled, F.lit(100.0))
    if clamp_low:
        capped = F.greatest(capped, F.lit(0.0))
    return F.when(r.isNull(), F.lit(None).cast("double")).otherwise(capped)


def null_non_finite(col) -> Column:
    """NaN and infinities become NULL in output."""
    x = c(col)
    return F.when(F.isnan(x) | (F.abs(x) == F.lit(float("inf"))), F.lit(None).cast("double")).otherwise(x)


def shorten(col, limit: int, keep: int) -> Column:
    """Text longer than `limit` becomes its first `keep` characters plus '..'."""
    x = c(col)
    return F.when(F.length(x) > limit, F.concat(F.substring(x, 1, keep), F.lit(".."))).otherwise(x)
