"""Order lines: the valid/quarantine split and the sales marts."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ORPHAN_CUSTOMER = "orphan_customer_id"


def known_keys(dim: DataFrame, key: str) -> DataFrame:
    """Distinct non-NULL keys of a dimension, so a key with several versions
    never multiplies the facts it is joined to."""
    return dim.select(key).where(F.col(key).isNotNull()).distinct()


def split_orders(lines: DataFrame, dim: DataFrame, key: str = "customer_id") -> DataFrame:
    """Tag each line ``valid`` or ``quarantined`` in a single pass.

    One left join against the distinct dimension keys replaces a semi join plus
    an anti join, so the fact table is scanned and shuffled once.  Lines with a
    NULL or unknown key get ``reason = 'orphan_customer_id'``; nothing is
    deduplicated.  A hot key (one account placing a large share of the orders)
    is split across tasks by adaptive execution's skew-join handling, and a
    small dimension side is broadcast by the planner at run time.
    """
    keys = known_keys(dim, key).withColumn("_known", F.lit(True))
    joined = lines.join(keys, on=key, how="left")
    known = F.col("_known").isNotNull()
    return joined.select(
        *[F.col(c) for c in lines.columns],
        F.when(known, "valid").otherwise("quarantined").alias("status"),
        F.when(known, F.lit(None).cast("string")).otherwise(ORPHAN_CUSTOMER).alias("reason"),
    )


def valid_lines(split: DataFrame) -> DataFrame:
    return split.where(F.col("status") == "valid").drop("status", "reason")


def daily_sales(valid: DataFrame, products: DataFrame) -> DataFrame:
    """Revenue, line count and exact distinct buyers per day and category.

    Lines whose product is not in the dimension drop out (inner join).  A NULL
    category is its own group; NULL totals count as lines but not revenue.
    """
    cats = products.select("product_id", "category")
    return (
        valid.join(cats, "product_id")
        .groupBy("event_date", "category")
        .agg(
            F.sum("total").alias("revenue"),
            F.count(F.lit(1)).alias("orders"),
            F.countDistinct("customer_id").alias("buyers"),
        )
    )


def customer_totals(valid: DataFrame) -> DataFrame:
    """Latest order date, lines and summed totals per customer.

    The aggregate is computed map-side first, so an account with a third of
    all lines still sends one partial row per task.
    """
    return valid.groupBy("customer_id").agg(
        F.max("event_date").alias("last_date"),
        F.count(F.lit(1)).alias("lines"),
        F.sum("total").alias("total"),
    )


def add_totals(totals: DataFrame, as_of: dt.date | str) -> DataFrame:
    """Recency (days from the latest order to ``as_of``), frequency (lines) and
    monetary value (sum of totals) per customer, from one or more
    :func:`customer_totals` together."""
    return totals.groupBy("customer_id").agg(
        F.datediff(F.lit(as_of).cast("date"), F.max("last_date")).alias("recency_days"),
        F.sum("lines").alias("frequency"),
        F.sum("total").alias("monetary"),
    )


def rfm(valid: DataFrame, as_of: dt.date | str) -> DataFrame:
    """Recency, frequency and monetary value per customer."""
    return valid.groupBy("customer_id").agg(
        F.datediff(F.lit(as_of).cast("date"), F.max("event_date")).alias("recency_days"),
        F.count(F.lit(1)).alias("frequency"),
        F.sum("total").alias("monetary"),
    )


def named_customers(rfm_rows: DataFrame, dim: DataFrame) -> DataFrame:
    """The customer 360 mart: RFM with the current name and country."""
    current = dim.where(F.col("is_current")).select("customer_id", "name", "country")
    return rfm_rows.join(current, "customer_id", "left").select(
        "customer_id",
        F.col("recency_days").cast("int").alias("recency_days"),
        "frequency",
        "monetary",
        "name",
        "country",
    )


def customer_360(valid: DataFrame, dim: DataFrame, as_of: dt.date | str) -> DataFrame:
    """RFM per ordering customer with the current name and country."""
    return named_customers(rfm(valid, as_of), dim)
