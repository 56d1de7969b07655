"""Daily demand forecast per category: least-squares trend plus weekday effect.

Daily line counts are built and gap-filled with Spark; the fit itself runs
per category in ``applyInPandas`` over that category's calendar days, a group
bounded by the number of days, not by data volume.
"""

from __future__ import annotations

import datetime as dt
import sys
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Ship this module's code with the task so executors need no installed copy.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

FORECAST_ORIGIN = dt.date(2024, 1, 1)
FIT_END = dt.date(2025, 12, 31)
HORIZON = 28


def _design(days: pd.Series) -> np.ndarray:
    """Intercept, trend and six weekday terms (Monday = 0) of each day."""
    days = pd.to_datetime(days)
    trend = (days - pd.Timestamp(FORECAST_ORIGIN)).dt.days.to_numpy(dtype=float)
    weekday = days.dt.dayofweek.to_numpy()
    return np.column_stack([np.ones_like(trend), trend] + [(weekday == k).astype(float) for k in range(1, 7)])


def _predict(days: pd.Series, lines: pd.Series, future: pd.Series) -> np.ndarray:
    """Least-squares forecast of ``future``; NaN when the fit is not unique."""
    x = _design(days)
    if len(x) == 0 or np.linalg.matrix_rank(x) < x.shape[1]:
        return np.full(len(future), np.nan)
    beta, *_ = np.linalg.lstsq(x, lines.to_numpy(dtype=float), rcond=None)
    return _design(future) @ beta


def _fit_forecast(pdf: pd.DataFrame) -> pd.DataFrame:
    """The ``HORIZON`` days after ``FIT_END`` of one category."""
    future = pd.Series(pd.date_range(pd.Timestamp(FIT_END) + pd.Timedelta(days=1), periods=HORIZON, freq="D"))
    values = _predict(pdf["day"], pdf["y"], future)
    return pd.DataFrame({"category": pdf["category"].iloc[0], "forecast_date": future.dt.date, "forecast": values})


def _fit_errors(pdf: pd.DataFrame) -> pd.DataFrame:
    """Errors of one category's forecast from one origin, and of last week's values."""
    pdf = pdf.sort_values("day")
    day, origin = pd.to_datetime(pdf["day"]), pd.Timestamp(pdf["origin"].iloc[0])
    past, future = pdf[day < origin], pdf[day >= origin]
    y = future["y"].to_numpy(dtype=float)
    forecast = _predict(past["day"], past["y"], future["day"])
    week = np.zeros(7)  # a category younger than a week had no lines before
    recent = past["y"].to_numpy(dtype=float)[-7:]
    week[7 - len(recent):] = recent
    naive = np.resize(week, len(y))
    return pd.DataFrame(
        {
            "origin": [pdf["origin"].iloc[0]],
            "category": [pdf["category"].iloc[0]],
            "actual_lines": [int(y.sum())],
            "forecast_lines": [forecast.sum()],
            "mae": [np.abs(forecast - y).mean()],
            "naive_mae": [np.abs(naive - y).mean()],
        }
    )


def daily_lines(valid: DataFrame, products: DataFrame) -> DataFrame:
    """Lines per category and day, from the category's first day with a line to
    ``FIT_END``, 0 on days without."""
    cats = products.select("product_id", "category").where(F.col("category").isNotNull())
    daily = (
        valid.where(F.col("event_date") <= F.lit(FIT_END))
        .join(cats, "product_id")
        .groupBy("category", F.col("event_date").alias("day"))
        .agg(F.count(F.lit(1)).alias("y"))
    )
    spans = daily.groupBy("category").agg(F.min("day").alias("_first"))
    calendar = spans.select("category", F.explode(F.sequence("_first", F.lit(FIT_END))).alias("day"))
    return calendar.join(daily, ["category", "day"], "left").withColumn(
        "y", F.coalesce(F.col("y"), F.lit(0)).cast("double")
    )


def _nan_to_null(df: DataFrame, *names: str) -> DataFrame:
    return df.withColumns({n: F.when(~F.isnan(n), F.col(n)) for n in names})


def demand_forecast_of(valid: DataFrame, products: DataFrame) -> DataFrame:
    """Per category: gap-filled daily line counts (Spark), then one small
    least-squares fit per category over its calendar days (bounded by the
    number of days, not by data volume)."""
    schema = "category string, forecast_date date, forecast double"
    return _nan_to_null(daily_lines(valid, products).groupBy("category").applyInPandas(_fit_forecast, schema), "forecast")


def forecast_errors(valid: DataFrame, products: DataFrame, origins: Sequence[dt.date]) -> DataFrame:
    """Error over ``HORIZON`` days of the forecast made at each origin from the
    days before it, next to repeating the last week.

    Categories without an earlier line are left out; a fit that is not unique
    gives NULL.  The horizon of each origin must end by ``FIT_END``.
    """
    starts = F.explode(F.array(*[F.lit(o) for o in origins])).alias("origin")
    days = daily_lines(valid, products).select("*", starts).where(F.col("day") < F.date_add("origin", HORIZON))
    first = days.groupBy("category", "origin").agg(F.min("day").alias("_first")).where("_first < origin")
    schema = "origin date, category string, actual_lines long, forecast_lines double, mae double, naive_mae double"
    errors = (
        days.join(first.drop("_first"), ["category", "origin"], "left_semi")
        .groupBy("origin", "category")
        .applyInPandas(_fit_errors, schema)
    )
    return _nan_to_null(errors, "forecast_lines", "mae")
