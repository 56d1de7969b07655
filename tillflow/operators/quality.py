"""Conforming, currency and time-zone normalization, and data-quality checks."""

from __future__ import annotations

import zoneinfo
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillflow.functions import clean_code

UNKNOWN_CURRENCY = "unknown_currency"
MISSING_ZONE = "missing_time_zone"
UNKNOWN_ZONE = "unknown_time_zone"
BAD_CURRENCY = "bad_currency"
BAD_QUANTITY = "bad_quantity"


# ------------------------------------------------------------------ currency
def daily_rates(rates: DataFrame) -> DataFrame:
    """One row per currency and calendar day from its first fixing to its
    last, carrying each fixing forward to the day before the next one.

    The rates table is small and fixed in size (currencies x fixing days), so
    the daily grid stays small enough to broadcast next to any fact table.
    Repeated fixing rows are identical and collapse.
    """
    fixings = rates.select(
        clean_code("currency").alias("code"), "rate_date", "usd_per_unit"
    ).dropDuplicates(["code", "rate_date"])
    spans = fixings.withColumn("_next", F.lead("rate_date").over(Window.partitionBy("code").orderBy("rate_date")))
    last_day = F.coalesce(F.date_sub(F.col("_next"), 1), F.col("rate_date"))
    return spans.select(
        "code",
        F.explode(F.sequence(F.col("rate_date"), last_day)).alias("rate_day"),
        "usd_per_unit",
    )


def with_usd_rate(df: DataFrame, rates: DataFrame, code: str, day: str) -> DataFrame:
    """Add ``usd_per_unit``: the rate of ``code`` on the latest fixing at or
    before ``day`` (NULL when none).

    An as-of lookup as two broadcast equi-joins: days after a currency's last
    fixing look up that last fixing; days before its first find nothing.
    """
    grid = daily_rates(rates)
    last = grid.groupBy("code").agg(F.max("rate_day").alias("_fx_last")).withColumnRenamed("code", "_fx_code")
    keyed = (
        df.join(F.broadcast(last), F.col(code) == F.col("_fx_code"), "left")
        .withColumn("_fx_lookup", F.least(F.col(day), F.col("_fx_last")))
        .drop("_fx_code", "_fx_last")
    )
    g = grid.select(F.col("code").alias("_fx_code"), F.col("rate_day").alias("_fx_day"), "usd_per_unit")
    cond = (F.col(code) == F.col("_fx_code")) & (F.col("_fx_lookup") == F.col("_fx_day"))
    return keyed.join(F.broadcast(g), cond, "left").drop("_fx_code", "_fx_lookup", "_fx_day")


def normalize_currency(lines: DataFrame, rates: DataFrame) -> DataFrame:
    """Order lines converted to US dollars with the rate of their date."""
    coded = lines.withColumn("code", clean_code("currency"))
    rated = with_usd_rate(coded, rates, "code", "event_date")
    known = F.col("usd_per_unit").isNotNull()
    return rated.select(
        "line_id",
        "order_id",
        "event_date",
        F.col("code").alias("currency"),
        "total",
        "usd_per_unit",
        (F.col("total") * F.col("usd_per_unit")).alias("total_usd"),
        F.when(known, F.lit(None).cast("string")).otherwise(F.lit(UNKNOWN_CURRENCY)).alias("reason"),
        *[c for c in lines.columns if c not in ("line_id", "order_id", "event_date", "currency", "total")],
    )


def off_list_price() -> Column:
    """Whether a line's unit price in US dollars is ten or more times off ``list_price``;
    false where it cannot be judged.  Returns count by their absolute amount."""
    quantity, price = (F.when(F.col(c) > 0, F.col(c)) for c in ("quantity", "list_price"))
    ratio = F.abs("total_usd") / quantity / price
    return F.coalesce((ratio >= 10) | (ratio <= 0.1), F.lit(False))


# ----------------------------------------------------------------- time zones
def zone_names(spark: SparkSession) -> DataFrame:
    """Region names of the standard time-zone database (a few hundred rows)."""
    names = sorted(zoneinfo.available_timezones())
    return spark.createDataFrame([(n,) for n in names], "_zone string")


def normalize_timezone(payments: DataFrame, local: str = "paid_at_local", zone: str = "time_zone") -> DataFrame:
    """Turn naive local wall times into UTC instants using each row's zone.

    A repeated wall time (clocks set back) takes the earlier instant; a
    skipped one (clocks set forward) moves later by the gap.  Zones are
    checked against the time-zone database first, so an unknown name gives a
    reason instead of failing the job.
    """
    spark = payments.sparkSession
    zones = F.broadcast(zone_names(spark))
    known = payments.join(zones, payments[zone] == zones["_zone"], "left")
    ts = F.col(local)
    frac = F.pmod(F.unix_micros(ts.cast("timestamp")), F.lit(1_000_000))
    seconds = (F.second(ts).cast("decimal(8,6)") + (frac / F.lit(1_000_000)).cast("decimal(8,6)")).cast(
        "decimal(8,6)"
    )
    valid_zone = F.col("_zone").isNotNull()
    utc = F.try_make_timestamp(
        F.year(ts), F.month(ts), F.dayofmonth(ts), F.hour(ts), F.minute(ts), seconds,
        F.when(valid_zone, F.col(zone)),
    )
    reason = (
        F.when(F.col(zone).isNull(), MISSING_ZONE)
        .when(~valid_zone, UNKNOWN_ZONE)
        .otherwise(F.lit(None).cast("string"))
    )
    return known.select(
        *[F.col(c) for c in payments.columns],
        F.when(valid_zone, utc).alias("paid_at_utc"),
        reason.alias("reason"),
    )


# ------------------------------------------------------------------ conform
def conform_lines(lines: DataFrame) -> DataFrame:
    """Typed order lines with a failure reason (NULL when the line passes).

    ``total`` becomes decimal(18,2) rounded half up and ``currency`` is
    trimmed and upper-cased.  A line fails with ``bad_currency`` when the
    code is not three letters A-Z, else with ``bad_quantity`` when the
    quantity is NULL or below 1.  Conforming twice changes nothing.
    """
    code = clean_code("currency")
    total = F.col("total").try_cast("decimal(18,2)")
    bad_currency = code.isNull() | ~code.rlike("^[A-Z]{3}$")
    bad_quantity = F.col("quantity").isNull() | (F.col("quantity") < 1)
    reason = (
        F.when(bad_currency, BAD_CURRENCY)
        .when(bad_quantity, BAD_QUANTITY)
        .otherwise(F.lit(None).cast("string"))
    )
    return lines.select(
        "line_id",
        "order_id",
        "line_no",
        "customer_id",
        "product_id",
        "event_date",
        "quantity",
        total.alias("total"),
        code.alias("currency"),
        reason.alias("reason"),
    )


# ---------------------------------------------------------------- dq checks
def repeated_keys(tables: dict[str, tuple[DataFrame, str]]) -> DataFrame:
    """Key values on more than one row, per table (NULL counts as one value)."""
    out = None
    for name, (df, key) in tables.items():
        part = (
            df.groupBy(F.col(key).cast("long").alias("key_value"))
            .agg(F.count(F.lit(1)).alias("rows"))
            .where(F.col("rows") > 1)
            .select(F.lit(name).alias("table_name"), "key_value", "rows")
        )
        out = part if out is None else out.unionByName(part)
    return out


@dataclass(frozen=True)
class Rule:
    rule: str
    table: str
    column: str | None = None
    low: float | None = None  # range rules: values below ``low`` fail
    parent: tuple[str, str] | None = None  # foreign keys: (table, column)


def _verdict(rule: Rule, checked, failed) -> F.Column:
    return F.struct(
        F.lit(rule.rule).alias("rule"),
        F.lit(rule.table).alias("table_name"),
        F.lit(rule.column).cast("string").alias("column_name"),
        F.coalesce(checked, F.lit(0)).cast("long").alias("checked"),
        F.coalesce(failed, F.lit(0)).cast("long").alias("failed"),
    )


def _row_failures(rule: Rule) -> F.Column | None:
    """Failed rows of a rule that looks at one row at a time; None for others."""
    if rule.rule == "not_null":
        return F.count_if(F.col(rule.column).isNull())
    if rule.rule == "range":
        return F.count_if(F.col(rule.column) < F.lit(rule.low))
    if rule.rule == "non_empty":
        return F.when(F.count(F.lit(1)) == 0, 1).otherwise(0)
    return None


def dq_report(tables: dict[str, DataFrame], rules: Sequence[Rule]) -> DataFrame:
    """Rows checked, rows failed and a verdict per rule.

    not_null counts NULLs; unique counts rows whose non-NULL value is on
    another row too; range counts non-NULL values below the floor;
    foreign_key counts non-NULL values missing from the parent column;
    non_empty fails (1) on an empty table.  Rules on single rows share one
    read of their table.  Every count is a distributed aggregate; only the
    scorecard rows are produced.
    """
    n = F.count(F.lit(1))
    parts = []
    by_table: dict[str, list[F.Column]] = {}
    for r in rules:
        df = tables[r.table]
        failed = _row_failures(r)
        if failed is not None:
            by_table.setdefault(r.table, []).append(_verdict(r, n, failed))
        elif r.rule == "unique":
            per_key = df.groupBy(F.col(r.column).alias("_key")).agg(n.alias("_k"))
            dup = F.col("_key").isNotNull() & (F.col("_k") > 1)
            parts.append(per_key.agg(F.array(_verdict(r, F.sum("_k"), F.sum(F.when(dup, F.col("_k"))))).alias("_v")))
        elif r.rule == "foreign_key":
            ptable, pcol = r.parent
            parent = (
                tables[ptable]
                .select(F.col(pcol).alias("_parent_key"), F.lit(True).alias("_found"))
                .where(F.col("_parent_key").isNotNull())
                .dropDuplicates(["_parent_key"])
            )
            linked = df.join(parent, F.col(r.column) == F.col("_parent_key"), "left")
            missing = F.col(r.column).isNotNull() & F.col("_found").isNull()
            parts.append(linked.agg(F.array(_verdict(r, n, F.count_if(missing))).alias("_v")))
        else:
            raise ValueError(f"unknown rule {r.rule}")
    parts += [tables[name].agg(F.array(*verdicts).alias("_v")) for name, verdicts in by_table.items()]
    out = reduce(DataFrame.unionByName, parts)
    return out.select(F.inline("_v")).withColumn("passed", F.col("failed") == 0)


# The declared checks on the raw sources.
DEFAULT_RULES = (
    Rule("not_null", "purchases", "customer_id"),
    Rule("not_null", "purchases", "total"),
    Rule("not_null", "customers", "email"),
    Rule("not_null", "clickstream", "user_id"),
    Rule("unique", "customers", "customer_id"),
    Rule("unique", "products", "product_id"),
    Rule("unique", "purchases", "line_id"),
    Rule("unique", "payments", "payment_id"),
    Rule("unique", "clickstream", "event_id"),
    Rule("range", "purchases", "total", low=0),
    Rule("range", "purchases", "quantity", low=1),
    Rule("range", "payments", "amount", low=0),
    Rule("foreign_key", "purchases", "customer_id", parent=("customers", "customer_id")),
    Rule("foreign_key", "purchases", "product_id", parent=("products", "product_id")),
    Rule("foreign_key", "payments", "order_id", parent=("purchases", "order_id")),
    Rule("non_empty", "customers"),
    Rule("non_empty", "products"),
    Rule("non_empty", "purchases"),
    Rule("non_empty", "clickstream"),
    Rule("non_empty", "payments"),
)


# ------------------------------------------------------------- source volumes
def volume_alerts(daily: DataFrame) -> DataFrame:
    """Days on which a source delivered under half or over twice its usual rows.

    ``daily`` has ``source``, ``day`` and ``rows``; days without rows between a source's
    first and last count as 0.  ``expected`` is the median of the same weekday in the four
    weeks before, so rows start with a source's 29th day.
    """
    span = daily.groupBy("source").agg(F.explode(F.sequence(F.min("day"), F.max("day"))).alias("day"))
    full = span.join(daily, ["source", "day"], "left").withColumn("rows", F.coalesce("rows", F.lit(0)))
    by_day = Window.partitionBy("source").orderBy("day")
    weeks = F.sort_array(F.array(*[F.lag("rows", 7 * k).over(by_day) for k in range(1, 5)]))
    return (
        full.withColumns({"_weeks": weeks, "_no": F.row_number().over(by_day)})
        .where("_no > 28")
        .withColumn("expected", (F.col("_weeks")[1] + F.col("_weeks")[2]) / 2)
        .withColumn("alert", (F.col("rows") < F.col("expected") / 2) | (F.col("rows") > F.col("expected") * 2))
        .select("source", "day", "rows", "expected", "alert")
    )
