"""Drift monitoring jobs: PSI of churn features and of order and payment
amounts, the drift history table, bands, the monitoring panel and alerts."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillflow.operators import drift as D
from tillflow.operators import drift_sketches as S
from tillflow.operators.churn import FEATURES
from tillflow.plans.churn import append_drift
from tillflow.plans.medallion import valid_order_lines
from tillflow.sources.lake import Lake, lake_for
from tillflow.sources.raw import RawSource

UTC = dt.timezone.utc
DRIFT_JOB = "churn_drift"
MONITOR_RUN_TS = dt.datetime(2026, 1, 1, tzinfo=UTC)
ALERT_AT = dt.datetime(2025, 12, 15, tzinfo=UTC)


def feature_values(raw: RawSource) -> DataFrame:
    """Long (feature, side, value) rows of customer RFM features: lines of
    2024 as of 2025-01-01 are the baseline, lines of 2025 as of 2026-01-01
    the current side.  Both years come from one grouped pass."""
    valid = valid_order_lines(raw).where(F.year("event_date").isin(2024, 2025))
    yearly = valid.groupBy("customer_id", F.year("event_date").alias("_yr")).agg(
        F.datediff(F.make_date(F.col("_yr") + 1, F.lit(1), F.lit(1)), F.max("event_date"))
        .cast("double")
        .alias("recency_days"),
        F.count(F.lit(1)).cast("double").alias("frequency"),
        F.sum("total").cast("double").alias("monetary"),
    )
    side = F.when(F.col("_yr") == 2024, F.lit("baseline")).otherwise(F.lit("current"))
    return yearly.select(side.alias("side"), *FEATURES).unpivot(["side"], list(FEATURES), "feature", "value")


def feature_psi(spark: SparkSession, data_dir: str) -> DataFrame:
    out = D.psi(feature_values(RawSource(spark, data_dir)), ["feature"], "baseline", ["current"])
    return out.select("feature", "psi")


def feature_psi_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    values = feature_values(RawSource(spark, data_dir))
    out = D.psi(values, ["feature"], "baseline", ["current"], exact=False)
    return out.select("feature", "edges", "psi")


def drift_monitoring_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feature PSI with bands and alerts, appended to the drift history."""
    lake = lake_for(spark, data_dir, "monitoring")
    psi_rows = feature_psi(spark, data_dir)
    append_drift(lake, psi_rows, DRIFT_JOB, MONITOR_RUN_TS)
    history = read_history(lake).where(
        (F.col("job") == DRIFT_JOB) & (F.col("run_ts") == F.lit(MONITOR_RUN_TS).cast("timestamp"))
    )
    return D.drift_status(history.select("feature", "psi")).select("feature", "psi", "band", "alert")


def read_history(lake: Lake) -> DataFrame:
    return lake.read("monitoring", "drift_history").select("run_ts", "job", "feature", "psi")


def daily_amounts(raw: RawSource) -> DataFrame:
    """Long (job, feature, day, value): order line total and quantity of valid
    lines and amount of captured payments."""
    lines = valid_order_lines(raw).select(
        F.col("event_date").alias("day"),
        F.col("total").cast("double").alias("amount"),
        F.col("quantity").cast("double").alias("quantity"),
    )
    orders = lines.unpivot(["day"], ["amount", "quantity"], "feature", "value").withColumn("job", F.lit("purchases"))
    pays = raw.payments.where(F.col("status") == "captured").select(
        F.to_date("paid_at_local").alias("day"),
        F.lit("amount").alias("feature"),
        F.col("amount").cast("double").alias("value"),
        F.lit("payments").alias("job"),
    )
    return orders.unionByName(pays)


def amount_values(raw: RawSource) -> DataFrame:
    """Amounts of 2024 as ``side`` baseline and of 2025 by month."""
    side = F.when(F.year("day") == 2024, F.lit("baseline")).when(F.year("day") == 2025, F.date_format("day", "yyyy-MM"))
    return daily_amounts(raw).withColumn("side", side).where(F.col("side").isNotNull()).drop("day")


MONTHS_2025 = [f"2025-{m:02d}" for m in range(1, 13)]


def monthly_drift(raw: RawSource) -> DataFrame:
    """PSI of each 2025 month against 2024, per job and feature (36 rows).

    ``run_ts`` is the first instant (UTC) of the month after the one scored.
    """
    out = D.psi(amount_values(raw), ["job", "feature"], "baseline", MONTHS_2025)
    next_month = F.add_months(F.to_date(F.concat(F.col("side"), F.lit("-01"))), 1)
    return out.select(
        F.timestamp_seconds(F.unix_date(next_month).cast("long") * 86400).alias("run_ts"),
        "job",
        "feature",
        "psi",
        F.date_format(next_month, "yyyyMMdd'T'000000").alias("run_tag"),
    )


def drift_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly runs appended to the drift history table, then read back."""
    lake = lake_for(spark, data_dir, "drift_history")
    rows = monthly_drift(RawSource(spark, data_dir))
    lake.write_batch(rows, "monitoring", "drift_history", ["job", "run_tag"])
    return read_history(lake)


def max_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    return D.max_drift(drift_history(spark, data_dir))


def drift_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    return D.drift_bands(drift_history(spark, data_dir))


def drift_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    return D.drift_alerts(drift_history(spark, data_dir), ALERT_AT)


def sketch_amounts(lake: Lake, raw: RawSource, first: dt.date, end: dt.date) -> int:
    """Store the sketches of the months from ``first`` to before ``end``, replacing those
    that are there; returns how many.  Only rows of these days are read."""
    days = daily_amounts(raw).where((F.col("day") >= F.lit(first)) & (F.col("day") < F.lit(end)))
    monthly = S.value_sketches(days.withColumn("month", F.date_format("day", "yyyy-MM")), ["month", "job", "feature"])
    return lake.write_batch(monthly, "monitoring", "amount_sketches", ["month"])


def score_months(lake: Lake, baseline: tuple[str, str], months: tuple[str, str]) -> DataFrame:
    """Drift of each stored month in the range ``months`` against all of the range
    ``baseline`` (first and last month, as yyyy-MM), from stored sketches alone."""
    stored = lake.read("monitoring", "amount_sketches").withColumn("month", F.date_format("month", "yyyy-MM"))
    history, recent = (stored.where(F.col("month").between(*span)) for span in (baseline, months))
    return S.sketched_psi(history.drop("month"), recent, ["job", "feature"])


def drift_from_sketches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drift of each month of 2025 against 2024 from monthly quantile sketches.

    The sketches of 2024 are stored first, then those of 2025, as a monthly job would
    add them.  Scores differ from those of ``drift_history`` by the sketches' error."""
    lake = lake_for(spark, data_dir, "drift_sketches")
    raw = RawSource(spark, data_dir)
    for year in (2024, 2025):
        sketch_amounts(lake, raw, dt.date(year, 1, 1), dt.date(year + 1, 1, 1))
    return score_months(lake, ("2024-01", "2024-12"), ("2025-01", "2025-12"))
