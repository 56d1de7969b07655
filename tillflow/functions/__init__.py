"""Column expressions shared by the jobs; all are built-in Spark functions."""

from tillflow.functions.columns import (
    band,
    churn_status,
    clean_code,
    clean_event_type,
    epoch_seconds,
    normalize_country,
    normalize_email,
    normalize_name,
    stand_in_score,
    utc_date,
    utc_hour,
)

__all__ = [
    "band",
    "churn_status",
    "clean_code",
    "clean_event_type",
    "epoch_seconds",
    "normalize_country",
    "normalize_email",
    "normalize_name",
    "stand_in_score",
    "utc_date",
    "utc_hour",
]
