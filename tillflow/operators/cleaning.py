"""Cleaning and deduplication of raw dimension exports."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillflow.functions import normalize_country, normalize_email, normalize_name

CUSTOMER_DIM_COLUMNS = (
    "customer_id",
    "name",
    "email",
    "country",
    "signup_date",
    "export_ts",
    "is_current",
    "valid_from",
    "valid_to",
)


def latest_per_key(df: DataFrame, key: str | Sequence[str], order: Sequence[Column]) -> DataFrame:
    """Keep the first row per key under a total ``order``.

    Written as ``row_number() == 1`` so Spark plans a window group limit: each
    map task keeps only its best row per key before the shuffle, which bounds
    what a hot key sends over the network.  NULL keys form one group.
    """
    keys = [key] if isinstance(key, str) else list(key)
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_rank", F.row_number().over(w)).where("_rank = 1").drop("_rank")


def normalize_customers(df: DataFrame) -> DataFrame:
    """Trim, then lower-case email, title-case name and upper-case country."""
    return df.withColumns(
        {
            "email": normalize_email("email"),
            "name": normalize_name("name"),
            "country": normalize_country("country"),
        }
    )


def scd2_open(df: DataFrame, at: dt.datetime) -> DataFrame:
    """Open every row as the current version valid from ``at``."""
    return df.withColumns(
        {
            "is_current": F.lit(True),
            "valid_from": F.lit(at).cast("timestamp"),
            "valid_to": F.lit(None).cast("timestamp"),
        }
    )


def latest_export(customers: DataFrame) -> DataFrame:
    """One normalized row per customer_id, other columns included.

    The latest ``export_ts`` wins; ties go to the smallest normalized email,
    name and country (NULLs last), then signup date, so the result never
    depends on file or partition order.
    """
    order = [
        F.col("export_ts").desc_nulls_last(),
        F.col("email").asc_nulls_last(),
        F.col("name").asc_nulls_last(),
        F.col("country").asc_nulls_last(),
        F.col("signup_date").asc_nulls_last(),
    ]
    return latest_per_key(normalize_customers(customers), "customer_id", order)


def dim_customer(customers: DataFrame, load_ts: dt.datetime) -> DataFrame:
    """The customer dimension: one open, normalized version per customer_id
    (see :func:`latest_export`)."""
    return scd2_open(latest_export(customers), load_ts).select(*CUSTOMER_DIM_COLUMNS)


def of_keys(df: DataFrame, keys: DataFrame, key: str, among: bool = True) -> DataFrame:
    """Rows of ``df`` whose ``key`` is (or, with ``among`` false, is not) in ``keys``.
    NULL counts as a key."""
    wanted = keys.select(F.col(key).alias("_key")).distinct()
    return df.join(wanted, F.col(key).eqNullSafe(F.col("_key")), "left_semi" if among else "left_anti")


def dim_product(products: DataFrame) -> DataFrame:
    """The product dimension: the latest exported version of each product.

    Ties on ``export_ts`` go to the smallest list price, then category (NULL
    last), then name.  Values pass through unchanged.
    """
    order = [
        F.col("export_ts").desc_nulls_last(),
        F.col("list_price").asc_nulls_last(),
        F.col("category").asc_nulls_last(),
        F.col("product_name").asc_nulls_last(),
    ]
    return latest_per_key(products, "product_id", order).select(*products.columns)


def first_copy(df: DataFrame, key: str | Sequence[str], order: Sequence[Column]) -> DataFrame:
    """One row per key when copies of a key are identical apart from ``order`` columns."""
    return latest_per_key(df, key, order)
