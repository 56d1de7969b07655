"""Column expressions used across jobs.

Everything here is a composition of built-in Spark SQL functions, so it stays
inside whole-stage code generation.  Time helpers work on the instant itself
(microseconds since the epoch) and therefore give UTC days and hours whatever
the session time zone is.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000
MICROS_PER_HOUR = 3_600_000_000

# Drift bands: green below the warning level, yellow below the high level, red above.
DRIFT_WARN = 0.1
DRIFT_HIGH = 0.2

# Labels of the churn prediction shown on the dashboard.
STATUS_AT_RISK = "1 (At Risk)"
STATUS_RETAINED = "0 (Retained)"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def normalize_email(c: Column | str) -> Column:
    """Trim spaces (U+0020 only; a tab stays) and lower-case."""
    return F.lower(F.trim(_col(c)))


def normalize_name(c: Column | str) -> Column:
    """Trim spaces, then upper-case the first letter of each space-separated word."""
    return F.initcap(F.trim(_col(c)))


def normalize_country(c: Column | str) -> Column:
    """Trim spaces and upper-case."""
    return F.upper(F.trim(_col(c)))


def clean_event_type(c: Column | str) -> Column:
    """Event types are compared trimmed and lower-cased."""
    return F.lower(F.trim(_col(c)))


def clean_code(c: Column | str) -> Column:
    """Currency codes are compared trimmed and upper-cased."""
    return F.upper(F.trim(_col(c)))


def _floor_div(m: Column, unit: int) -> Column:
    return (m - F.pmod(m, F.lit(unit))) / F.lit(unit)


def utc_date(ts: Column | str) -> Column:
    """Calendar day of an instant in UTC, independent of the session zone."""
    m = F.unix_micros(_col(ts))
    return F.date_from_unix_date(_floor_div(m, MICROS_PER_DAY).cast("int"))


def utc_hour(ts: Column | str) -> Column:
    """An instant truncated to its UTC hour."""
    m = F.unix_micros(_col(ts))
    return F.timestamp_micros(m - F.pmod(m, F.lit(MICROS_PER_HOUR)))


def epoch_seconds(ts: Column | str) -> Column:
    """Whole seconds since the epoch; the fraction is dropped."""
    return F.unix_seconds(_col(ts))


def stand_in_score(recency_days: Column | str, customer_id: Column | str) -> Column:
    """Fixed, model-free churn score used to test score consumers.

    ``(least(recency_days, 300) + (customer_id * 37) mod 701) / 1000``; it has
    ties and does not depend on any fitted model.
    """
    r = F.least(_col(recency_days), F.lit(300))
    return ((r + (_col(customer_id) * 37) % 701) / F.lit(1000)).cast("double")


def band(psi: Column | str) -> Column:
    """Traffic-light band of a drift score; NULL stays NULL."""
    p = _col(psi)
    return (
        F.when(p.isNull(), F.lit(None).cast("string"))
        .when(p < DRIFT_WARN, "green")
        .when(p < DRIFT_HIGH, "yellow")
        .otherwise("red")
    )


def churn_status(prediction: Column | str) -> Column:
    """Dashboard label of a 0/1 prediction; anything else gives NULL."""
    p = _col(prediction)
    return (
        F.when(p == 1, STATUS_AT_RISK)
        .when(p == 0, STATUS_RETAINED)
        .otherwise(F.lit(None).cast("string"))
    )
