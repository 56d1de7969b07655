"""Serving tables and reports for the churn dashboard and the marts.

Report functions take DataFrames; the query functions wire them to the raw
exports.  Top-k reports sort with a total order and a limit, which Spark runs
as a per-task top-k followed by one small merge, never a global sort.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillflow.functions import churn_status, stand_in_score
from tillflow.operators.cleaning import dim_customer
from tillflow.operators.drift import exact_quantiles
from tillflow.operators.history import scd2_apply
from tillflow.plans.churn import ChurnJob
from tillflow.plans.medallion import LOAD_TS, daily_sales_frame
from tillflow.sources.lake import lake_for
from tillflow.sources.raw import RawSource
from tillflow.sources.shared_files import ensure_columns, read_files

HISTOGRAM_BINS = 20
DAY_STEP = 30
VALUE_STEP = 1000
TOP_K = 10
PREDICT_AT = 0.5


def top_k(df: DataFrame, order: Sequence[Column], k: int, cols: Sequence[str]) -> DataFrame:
    """First ``k`` rows under a total order, numbered from 1.

    The limit runs as a per-task top-k; numbering then sees only ``k`` rows.
    """
    head = df.orderBy(*order).limit(k)
    return head.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), *cols)


# ------------------------------------------------------------ dashboard feed
def odd_id_scores(c360: DataFrame) -> DataFrame:
    """Stand-in scores for customers with an odd id only (even ids unscored)."""
    return c360.where(F.col("customer_id") % 2 == 1).select(
        "customer_id", stand_in_score("recency_days", "customer_id").alias("churn_probability")
    )


def dashboard_feed(c360: DataFrame, scores: DataFrame) -> DataFrame:
    """Customer RFM with a churn probability, a 0/1 prediction and a status.

    NULLs are filled (recency 0, frequency 1 and at least 1, monetary 0,
    probability 0); the prediction is 1 from probability 0.5 up.  An empty
    input fails instead of producing placeholder rows.
    """
    if c360.isEmpty():
        raise ValueError("the customer 360 mart is empty; the dashboard feed needs it")
    joined = c360.select("customer_id", "recency_days", "frequency", "monetary").join(
        scores, "customer_id", "left"
    )
    prob = F.coalesce(F.col("churn_probability").cast("double"), F.lit(0.0))
    pred = F.when(prob >= PREDICT_AT, 1).otherwise(0)
    return joined.select(
        "customer_id",
        F.coalesce(F.col("recency_days"), F.lit(0)).cast("int").alias("recency_days"),
        F.greatest(F.coalesce(F.col("frequency"), F.lit(1)), F.lit(1)).cast("long").alias("frequency"),
        F.coalesce(F.col("monetary"), F.lit(0.0)).cast("double").alias("monetary"),
        prob.alias("churn_probability"),
        pred.cast("int").alias("churn_prediction"),
        churn_status(pred).alias("churn_status"),
    )


FILE_COLUMNS = {
    "recency_days": ("int", 0),
    "frequency": ("long", 1),
    "monetary": ("double", 0.0),
    "churn_probability": ("double", 0.0),
    "churn_prediction": ("int", 0),
}


def dashboard_rows(spark: SparkSession, pattern: str) -> DataFrame:
    """The dashboard's customer rows from the files that ``pattern`` names, whichever
    of the score columns they have."""
    rows = ensure_columns(read_files(spark, pattern), FILE_COLUMNS)
    return rows.withColumn("frequency", F.greatest("frequency", F.lit(1))).select("customer_id", *FILE_COLUMNS)


def churn_kpis_of(feed: DataFrame) -> DataFrame:
    at_risk = F.col("churn_prediction") == 1
    return feed.agg(
        F.count(F.lit(1)).alias("customers"),
        F.count_if(at_risk).alias("at_risk"),
        F.sum(F.when(at_risk, F.col("monetary"))).alias("_rev"),
    ).select(
        "customers",
        "at_risk",
        F.coalesce(F.try_divide(F.col("at_risk") * 100.0, F.col("customers")), F.lit(0.0)).alias("churn_rate_pct"),
        F.coalesce(F.col("_rev"), F.lit(0.0)).alias("revenue_at_risk"),
    )


def score_histogram_of(feed: DataFrame, bins: int = HISTOGRAM_BINS) -> DataFrame:
    p = F.col("churn_probability")
    b = F.least(F.floor(p * bins) + 1, F.lit(bins)).cast("int")
    return (
        feed.groupBy(b.alias("bin"), "churn_status")
        .agg(F.count(F.lit(1)).alias("customers"))
        .select(
            "bin",
            ((F.col("bin") - 1) / F.lit(float(bins))).alias("bin_low"),
            (F.col("bin") / F.lit(float(bins))).alias("bin_high"),
            "churn_status",
            "customers",
        )
    )


def value_recency_grid_of(feed: DataFrame, day_step: int = DAY_STEP, value_step: int = VALUE_STEP) -> DataFrame:
    return feed.groupBy(
        F.floor(F.col("recency_days") / day_step).cast("int").alias("recency_cell"),
        F.floor(F.col("monetary") / value_step).cast("long").alias("value_cell"),
        "churn_status",
    ).agg(F.count(F.lit(1)).alias("customers"), F.sum("frequency").alias("frequency_sum"))


def revenue_at_risk_by_country_of(feed: DataFrame, c360: DataFrame) -> DataFrame:
    at_risk = F.col("churn_prediction") == 1
    return (
        feed.join(c360.select("customer_id", "country"), "customer_id")
        .groupBy("country")
        .agg(
            F.count(F.lit(1)).alias("customers"),
            F.count_if(at_risk).alias("at_risk"),
            F.coalesce(F.sum(F.when(at_risk, F.col("monetary"))), F.lit(0.0)).alias("revenue_at_risk"),
        )
        .withColumn("churn_rate_pct", F.col("at_risk") * 100.0 / F.col("customers"))
    )


def _feed(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    c360 = ChurnJob(spark, data_dir).c360
    return dashboard_feed(c360, odd_id_scores(c360)), c360


def churn_dashboard_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    lake = lake_for(spark, data_dir, "churn")
    feed, _ = _feed(spark, data_dir)
    lake.publish(feed, "gold", "churn_dashboard")
    return lake.read("gold", "churn_dashboard")


def churn_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    return churn_kpis_of(_feed(spark, data_dir)[0])


def score_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    return score_histogram_of(_feed(spark, data_dir)[0])


def value_recency_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    return value_recency_grid_of(_feed(spark, data_dir)[0])


def revenue_at_risk_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    feed, c360 = _feed(spark, data_dir)
    return revenue_at_risk_by_country_of(feed, c360)


# ------------------------------------------------------------------ top lists
def top_sales_of(daily: DataFrame, k: int = TOP_K) -> DataFrame:
    order = [
        F.col("revenue").desc_nulls_last(),
        F.col("event_date").asc(),
        F.col("category").asc_nulls_first(),
    ]
    return top_k(daily, order, k, ["event_date", "category", "revenue", "orders", "buyers"])


def top_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    return top_sales_of(daily_sales_frame(RawSource(spark, data_dir)))


def top_churn_risk_of(c360: DataFrame, scores: DataFrame, k: int = TOP_K) -> DataFrame:
    joined = c360.join(scores, "customer_id", "left")
    order = [F.col("churn_probability").desc_nulls_last(), F.col("customer_id").asc()]
    head = joined.orderBy(*order).limit(k)
    return head.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
        "customer_id",
        "recency_days",
        "frequency",
        "monetary",
        F.round("churn_probability", 4).alias("churn_risk"),
    )


def top_churn_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    c360 = ChurnJob(spark, data_dir).c360
    return top_churn_risk_of(c360, odd_id_scores(c360))


def history_listing_of(versions: DataFrame, k: int = TOP_K) -> DataFrame:
    """Versions of keys with more than one version, newest first per key."""
    multi = versions.groupBy("customer_id").agg(F.count(F.lit(1)).alias("_n")).where("_n > 1")
    keep = versions.join(multi.select("customer_id"), "customer_id", "left_semi")
    order = [F.col("customer_id").asc(), F.col("valid_from").desc()]
    return top_k(keep, order, k, ["customer_id", "name", "email", "is_current", "valid_from", "valid_to"])


def history_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = RawSource(spark, data_dir)
    return history_listing_of(scd2_apply(dim_customer(raw.customers, LOAD_TS), raw.customer_updates))


def data_preview(spark: SparkSession, data_dir: str, k: int = TOP_K) -> DataFrame:
    """Any ``k`` rows of the customer dimension (a limit, no sort)."""
    dim = dim_customer(RawSource(spark, data_dir).customers, LOAD_TS)
    return dim.select("customer_id", "name", "email", "is_current", "valid_from").limit(k)


# ------------------------------------------------------------------- segments
QUINTILES = (2, 4, 6, 8)  # tenths: the 20th, 40th, 60th and 80th percentiles


def rfm_segments_of(c360: DataFrame) -> DataFrame:
    """R, F and M scores 1-5 by exact quintiles, and a named segment."""
    measures = ("recency_days", "frequency", "monetary")
    long = c360.select(*[F.col(m).cast("double").alias(m) for m in measures]).unpivot(
        [], list(measures), "measure", "value"
    )
    edges = exact_quantiles(long, ["measure"], tenths=QUINTILES)

    def below(m: str) -> Column:
        arr = F.array(*[F.lit(float(e)) for e in edges.get((m,), [])]).cast("array<double>")
        v = F.col(m).cast("double")
        return F.when(v.isNull(), F.lit(None)).otherwise(F.size(F.filter(arr, lambda e: e < v)))

    r = (F.lit(5) - below("recency_days")).cast("int")
    f = (F.lit(1) + below("frequency")).cast("int")
    m = (F.lit(1) + below("monetary")).cast("int")
    scored = c360.select("customer_id", r.alias("r_score"), f.alias("f_score"), m.alias("m_score"))
    R, Fq = F.col("r_score"), F.col("f_score")
    segment = (
        F.when((R >= 4) & (Fq >= 4), "champions")
        .when(Fq >= 4, "loyal")
        .when((R >= 4) & (Fq <= 2), "new")
        .when((R <= 2) & (Fq >= 3), "at_risk")
        .when(R <= 2, "hibernating")
        .otherwise("others")
    )
    return scored.withColumn("segment", segment)


def rfm_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    return rfm_segments_of(ChurnJob(spark, data_dir).c360)

