"""Cleaning and data-quality jobs over the raw exports."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillflow.functions import utc_date
from tillflow.operators import quality as Q
from tillflow.operators.cleaning import dim_customer, dim_product
from tillflow.operators.sessions import click_sessions
from tillflow.plans.medallion import LOAD_TS, publish_by_reason, valid_order_lines
from tillflow.sources.lake import lake_for
from tillflow.sources.raw import RawSource

# Key column checked for repeats in each raw source.
SOURCE_KEYS = {
    "customers": "customer_id",
    "customer_updates": "customer_id",
    "products": "product_id",
    "purchases": "line_id",
    "payments": "payment_id",
    "clickstream": "event_id",
}


def repeated_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = RawSource(spark, data_dir)
    return Q.repeated_keys({name: (raw.table(name), key) for name, key in SOURCE_KEYS.items()})


def dq_report(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = RawSource(spark, data_dir)
    tables = {n: raw.table(n) for n in ("customers", "products", "purchases", "clickstream", "payments")}
    return Q.dq_report(tables, Q.DEFAULT_RULES)


FAILED_SHARE_LIMIT = 0.05


def quality_gate(report: DataFrame, limit: float = FAILED_SHARE_LIMIT) -> DataFrame:
    """Per source table, whether every rule fails on at most ``limit`` of its rows.

    A rule that had no rows to check counts with its failures, so an empty
    source fails its rule against emptiness in full."""
    share = F.when(F.col("checked") == 0, F.col("failed").cast("double")).otherwise(
        F.try_divide(F.col("failed").cast("double"), F.col("checked"))
    )
    return (
        report.withColumn("_share", share)
        .groupBy("table_name")
        .agg(
            F.count(F.lit(1)).alias("rules"),
            F.count_if(F.col("_share") > limit).alias("rules_over_limit"),
            F.max("_share").alias("worst_share"),
        )
        .withColumn("published", F.col("rules_over_limit") == 0)
    )


def dq_gated_publish(spark: SparkSession, data_dir: str, limit: float = FAILED_SHARE_LIMIT) -> DataFrame:
    """Publish the silver tables of the sources that pass the gate.

    The tables of other sources stay as earlier runs left them.  Every rule's
    result is written to ``silver.dq_report`` first."""
    lake = lake_for(spark, data_dir, "dq_gate")
    lake.publish(dq_report(spark, data_dir), "silver", "dq_report")
    verdicts = quality_gate(lake.read("silver", "dq_report"), limit)
    raw = RawSource(spark, data_dir)
    tables = {
        "customers": ("dim_customer", lambda: dim_customer(raw.customers, LOAD_TS)),
        "products": ("dim_product", lambda: dim_product(raw.products)),
        "purchases": ("fact_orders", lambda: valid_order_lines(raw)),
        "payments": ("payments", lambda: raw.payments.dropDuplicates(["payment_id"])),
        "clickstream": ("fact_clickstream_sessions", lambda: click_sessions(raw.clickstream)),
    }
    for row in verdicts.where("published").select("table_name").collect():  # one row per source
        name, rows = tables[row.table_name]
        lake.publish(rows(), "silver", name)
    return verdicts


def conform_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conformed lines (passing and failing) after writing the passing lines
    and the quarantine of failing ones from a single pass."""
    lake = lake_for(spark, data_dir, "conform_types")
    conformed = Q.conform_lines(RawSource(spark, data_dir).purchases)
    tables = {
        "order_lines_typed": (None,),
        "order_lines_rejected": (Q.BAD_CURRENCY, Q.BAD_QUANTITY),
    }
    publish_by_reason(lake, conformed, "silver", "order_lines_conform", tables)
    good = lake.read("silver", "order_lines_typed").withColumn("reason", F.lit(None).cast("string"))
    bad = lake.read("silver", "order_lines_rejected")
    return good.unionByName(bad).select(*conformed.columns)


NORMALIZED_LINE_COLUMNS = (
    "line_id",
    "order_id",
    "event_date",
    "currency",
    "total",
    "usd_per_unit",
    "total_usd",
    "reason",
)


def normalize_currency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines in US dollars, and lines without a rate, after writing the former to
    a silver table and the latter to a quarantine table."""
    lake = lake_for(spark, data_dir, "normalize_currency")
    raw = RawSource(spark, data_dir)
    lines = Q.normalize_currency(raw.purchases, raw.fx_rates).select(*NORMALIZED_LINE_COLUMNS)
    tables = {"order_lines_usd": (None,), "order_lines_without_rate": (Q.UNKNOWN_CURRENCY,)}
    publish_by_reason(lake, lines, "silver", "order_lines_converted", tables)
    good = lake.read("silver", "order_lines_usd").withColumn("reason", F.lit(None).cast("string"))
    return good.unionByName(lake.read("silver", "order_lines_without_rate")).select(*NORMALIZED_LINE_COLUMNS)


def price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order lines whose unit price is ten or more times off the catalog price,
    after writing them to a quarantine table.

    Returns count by their absolute amount.  Lines without a total, exchange
    rate, known product or positive quantity and list price cannot be judged.
    """
    lake = lake_for(spark, data_dir, "price_outliers")
    raw = RawSource(spark, data_dir)
    lines = Q.normalize_currency(raw.purchases.dropDuplicates(["line_id"]), raw.fx_rates)
    catalog = dim_product(raw.products).select("product_id", "list_price").where("list_price > 0")
    judged = (
        lines.where("quantity > 0 and total_usd is not null")
        .join(catalog, "product_id")
        .withColumn("unit_price_usd", F.abs("total_usd") / F.col("quantity"))
        .withColumn("ratio", F.col("unit_price_usd") / F.col("list_price"))
        .where("ratio >= 10 or ratio <= 0.1")
    )
    lake.publish(
        judged.select("line_id", "order_id", "product_id", "unit_price_usd", "list_price", "ratio"),
        "silver",
        "price_quarantine",
    )
    return lake.read("silver", "price_quarantine")


def normalize_timezone(spark: SparkSession, data_dir: str) -> DataFrame:
    out = Q.normalize_timezone(RawSource(spark, data_dir).payments)
    return out.select("payment_id", "paid_at_local", "time_zone", "paid_at_utc", "reason")


def daily_sales_usd(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily sales per category in US dollars, with unconverted lines counted."""
    raw = RawSource(spark, data_dir)
    usd = Q.normalize_currency(valid_order_lines(raw), raw.fx_rates)
    cats = dim_product(raw.products).select("product_id", "category")
    return (
        usd.join(cats, "product_id")
        .groupBy("event_date", "category")
        .agg(
            F.sum("total_usd").alias("revenue_usd"),
            F.count(F.lit(1)).alias("orders"),
            F.countDistinct("customer_id").alias("buyers"),
            F.count_if(F.col("reason") == Q.UNKNOWN_CURRENCY).alias("unconverted_lines"),
        )
    )


def source_volume_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows delivered per day by orders, payments and clicks against the usual number for
    the weekday, to find missing or doubled loads."""
    raw = RawSource(spark, data_dir)
    days = {
        "purchases": F.col("event_date"),
        "payments": utc_date("received_at"),
        "clickstream": utc_date("received_ts"),
    }
    counts = [
        raw.table(name).groupBy(day.alias("day")).agg(F.count(F.lit(1)).alias("rows")).withColumn("source", F.lit(name))
        for name, day in days.items()
    ]
    return Q.volume_alerts(reduce(DataFrame.unionByName, counts))
