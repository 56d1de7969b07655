"""Marketing, sales, fraud and traffic analytics over the cleaned data."""

from __future__ import annotations

import datetime as dt

from pyspark import StorageLevel
from pyspark.ml import Pipeline
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillflow.functions import clean_code, clean_event_type, utc_date
from tillflow.operators.cleaning import dim_customer, dim_product
from tillflow.operators.forecast import demand_forecast_of, forecast_errors
from tillflow.operators.drift import exact_quantiles
from tillflow.operators.history import apply_changes_to_touched, change_audit, change_rows, scd2_apply
from tillflow.operators.quality import normalize_currency, with_usd_rate
from tillflow.operators.ranking import ranking_metrics
from tillflow.operators.running import prior_totals
from tillflow.operators.sessions import click_sessions, session_summary as summarize_sessions
from tillflow.plans.churn import ROWS_PER_TRAINING_TASK, new_run_id
from tillflow.plans.medallion import LOAD_TS, valid_order_lines
from tillflow.sources.lake import Lake, lake_for
from tillflow.sources.raw import RawSource

FUNNEL_STEPS = ("product_view", "add_to_cart", "checkout", "purchase")


# --------------------------------------------------------------------- funnel
def steps_reached(
    events: DataFrame, steps=FUNNEL_STEPS, user: str = "user_id", ts: str = "event_ts", bucket_seconds: int = 3600
) -> DataFrame:
    """How many steps each user reached in time order (``reached``, 0 to all).

    One busy account may hold a tenth of all events, so a user's events are first
    cut into hours.  What an hour does depends on the step reached before it, and is
    summarised for every such step at once; a user's few summaries then follow one
    another.  Events are read and shuffled once.
    """
    last = len(steps)
    number = F.coalesce(*[F.when(F.col("_type") == step, n) for n, step in enumerate(steps, start=1)])
    typed = events.select(
        user, F.col(ts).alias("_ts"), F.floor(F.unix_seconds(ts) / bucket_seconds).alias("_bucket"),
        clean_event_type("event_type").alias("_type"),
    ).withColumn("_step", number).where("_step IS NOT NULL").distinct()
    # From each step reached before the hour, the step reached after it.  Events of one instant go in step order.
    after = F.aggregate(
        F.sort_array(F.collect_list(F.struct("_ts", "_step"))), F.array(*[F.lit(n) for n in range(last)]),
        lambda reached, event: F.transform(reached, lambda n: F.when(event["_step"] == n + 1, n + 1).otherwise(n)),
    )
    hours = typed.groupBy(user, "_bucket").agg(after.alias("_after"))
    reached = F.aggregate(
        F.sort_array(F.collect_list(F.struct("_bucket", "_after"))), F.lit(0),
        lambda n, hour: F.when(n < last, F.get(hour["_after"], n)).otherwise(n),
    )
    return hours.groupBy(user).agg(reached.alias("reached"))


def funnel(events: DataFrame, steps=FUNNEL_STEPS, user: str = "user_id", ts: str = "event_ts") -> DataFrame:
    """Users reaching each step in time order, with conversion rates.

    A user reaches step 1 at its earliest event of that type and step n at
    its earliest event of type n at or after reaching step n-1.
    """
    users = steps_reached(events, steps, user, ts)
    counts = users.agg(*[F.count_if(F.col("reached") >= n).alias(f"_n{n}") for n in range(1, len(steps) + 1)])

    def row(n: int, step: str) -> F.Column:
        reached = F.col(f"_n{n}")
        previous = F.try_divide(reached.cast("double"), F.col(f"_n{n - 1}")) if n > 1 else F.lit(None).cast("double")
        return F.struct(
            F.lit(n).alias("step_no"),
            F.lit(step).alias("step"),
            reached.alias("users"),
            previous.alias("conversion_from_previous"),
            F.try_divide(reached.cast("double"), F.col("_n1")).alias("conversion_from_start"),
        )

    return counts.select(F.inline(F.array(*[row(n, step) for n, step in enumerate(steps, start=1)])))


def human_logged_in(clicks: DataFrame) -> DataFrame:
    return clicks.where(F.col("user_id").isNotNull() & (F.col("is_bot") == F.lit(False)))


def purchase_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    return funnel(human_logged_in(RawSource(spark, data_dir).clickstream))


# --------------------------------------------------------------------- cohorts
def ordering_years(lines: DataFrame) -> DataFrame:
    """One row per customer and year of their order lines: the first day with a line,
    and the months with lines as bits 1 to 12 of ``months`` (bit 0: no date)."""
    month_bit = F.expr("shiftleft(1, coalesce(month(event_date), 0))")
    return lines.groupBy("customer_id", F.year("event_date").alias("year")).agg(
        F.min("event_date").alias("first_date"), F.bit_or(month_bit).alias("months")
    )


def cohort_retention_of(years: DataFrame) -> DataFrame:
    """Active customers and share of cohort by first-order month and months since,
    from :func:`ordering_years` of the valid lines."""
    first_date = F.min("first_date").over(Window.partitionBy("customer_id"))
    counts = (
        years.withColumn("cohort_month", F.trunc(first_date, "month"))
        .where(F.col("cohort_month").isNotNull())
        .groupBy("cohort_month", "year")
        .agg(*[F.count_if(F.getbit("months", F.lit(m)) == 1).alias(f"_m{m}") for m in range(13)])
    )

    def row(m: int) -> F.Column:
        month = F.make_date("year", F.lit(m), F.lit(1)) if m else F.lit(None).cast("date")
        since = F.months_between(month, "cohort_month").cast("int")
        return F.struct(since.alias("months_since"), F.col(f"_m{m}").alias("active_customers"))

    active = counts.select("cohort_month", F.inline(F.array(*[row(m) for m in range(13)]))).where("active_customers > 0")
    # All customers of a cohort are active in its first month.
    started = F.when(F.col("months_since") == 0, F.col("active_customers"))
    return active.withColumn("cohort_size", F.max(started).over(Window.partitionBy("cohort_month"))).withColumn(
        "retention", F.col("active_customers") / F.col("cohort_size")
    )


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines are summed up by customer and year before the split, which looks only at
    the customer, so that no task has to sort whole order lines."""
    raw = RawSource(spark, data_dir)
    return cohort_retention_of(valid_order_lines(raw, ordering_years(raw.purchases)))


# ----------------------------------------------------------------------- fraud
def unique_payments(payments: DataFrame) -> DataFrame:
    """One row per payment_id (repeated rows are identical copies)."""
    return payments.dropDuplicates(["payment_id"])


def payments_usd(payments: DataFrame, rates: DataFrame) -> DataFrame:
    dated = payments.withColumns({"_code": clean_code("currency"), "_day": F.to_date("paid_at_local")})
    return with_usd_rate(dated, rates, "_code", "_day").withColumn(
        "amount_usd", F.col("amount") * F.col("usd_per_unit")
    )


def fraud_summary_of(payments: DataFrame, rates: DataFrame) -> DataFrame:
    usd = payments_usd(unique_payments(payments), rates)
    flagged = F.col("is_fraud") == F.lit(True)
    return (
        usd.groupBy(F.trunc(F.col("_day"), "month").alias("month"), "method")
        .agg(
            F.count(F.lit(1)).alias("payments"),
            F.count_if(flagged).alias("flagged"),
            F.coalesce(F.sum(F.when(flagged, F.col("amount_usd"))), F.lit(0.0)).alias("flagged_amount_usd"),
        )
        .withColumn("fraud_rate", F.col("flagged") / F.col("payments"))
    )


def fraud_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = RawSource(spark, data_dir)
    return fraud_summary_of(raw.payments, raw.fx_rates)


FRAUD_SPLIT = dt.datetime(2025, 7, 1)
FRAUD_NUMERIC = (
    "amount_usd",
    "local_hour",
    "prior_count",
    "prior_avg_usd",
    "amount_vs_prior",
    "hours_since_prior",
)
FRAUD_CATEGORICAL = ("method", "_code", "time_zone")


def fraud_features(payments: DataFrame, rates: DataFrame) -> DataFrame:
    """Features from the payment itself and the same customer's earlier
    payments only (no labels or statuses of other rows, nothing later)."""
    usd = payments_usd(unique_payments(payments), rates).withColumn(
        "_usd", F.coalesce(F.col("amount_usd"), F.col("amount"))
    )
    hist = prior_totals(usd, "customer_id", "paid_at_local", ["_usd"])
    prior_avg = F.try_divide(F.col("prior__usd"), F.col("prior_count"))
    gap_hours = F.expr("timestampdiff(MICROSECOND, prior_ts, paid_at_local)") / F.lit(3.6e9)
    return hist.select(
        "payment_id",
        "paid_at_local",
        F.col("is_fraud").cast("int").alias("label"),
        "is_fraud",
        F.coalesce(F.col("_usd"), F.lit(0.0)).alias("amount_usd"),
        F.hour("paid_at_local").cast("double").alias("local_hour"),
        F.col("prior_count").cast("double").alias("prior_count"),
        F.coalesce(prior_avg, F.lit(0.0)).alias("prior_avg_usd"),
        F.coalesce(F.try_divide(F.col("_usd"), prior_avg), F.lit(-1.0)).alias("amount_vs_prior"),
        F.coalesce(gap_hours, F.lit(-1.0)).alias("hours_since_prior"),
        F.coalesce(F.col("method"), F.lit("?")).alias("method"),
        F.coalesce(F.col("_code"), F.lit("?")).alias("_code"),
        F.coalesce(F.col("time_zone"), F.lit("?")).alias("time_zone"),
    )


def fraud_pipeline(rounds: int = 40, depth: int = 3) -> Pipeline:
    """Shallow boosted trees: fraud is rare (about 1 in 90 payments), and
    shallow trees generalize better from few positives than deep ones."""
    indexers = [
        StringIndexer(inputCol=c, outputCol=f"{c}_ix", handleInvalid="keep") for c in FRAUD_CATEGORICAL
    ]
    assembler = VectorAssembler(
        inputCols=[*FRAUD_NUMERIC, *[f"{c}_ix" for c in FRAUD_CATEGORICAL]], outputCol="features"
    )
    gbt = GBTClassifier(labelCol="label", featuresCol="features", maxDepth=depth, maxIter=rounds, stepSize=0.1, seed=7, maxBins=64)
    return Pipeline(stages=[*indexers, assembler, gbt])


def fraud_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit on payments before the split date, score every later payment,
    save the model and record test ROC AUC and average precision."""
    raw = RawSource(spark, data_dir)
    lake = lake_for(spark, data_dir, "fraud")
    lake.publish(fraud_features(raw.payments, raw.fx_rates), "gold", "payment_features")
    feats = lake.read("gold", "payment_features")
    split = F.lit(FRAUD_SPLIT.isoformat(sep=" ")).cast("timestamp_ntz")
    train = feats.where(F.col("paid_at_local") < split)
    test = feats.where(F.col("paid_at_local") >= split)
    n = train.count()
    model = fraud_pipeline().fit(train.repartition(max(1, -(-n // ROWS_PER_TRAINING_TASK))))
    rel = f"models/fraud/m-{lake._token()}"
    model.write().save(f"{lake.root}/{rel}")
    lake.point("models", "fraud", rel)
    scored = model.transform(test).select(
        "payment_id", "is_fraud", "label", vector_to_array("probability")[1].alias("fraud_score")
    )
    lake.publish(scored.drop("label"), "gold", "payment_fraud_scores")
    out = lake.read("gold", "payment_fraud_scores")
    metrics = ranking_metrics(out.withColumn("label", F.col("is_fraud").cast("int")), "fraud_score", "label")
    m = metrics.collect()[0]
    run_id = new_run_id("fraud")
    log = spark.createDataFrame(
        [(run_id, "roc_auc", m["roc_auc"]), (run_id, "average_precision", m["average_precision"])],
        "run_id string, metric string, value double",
    ).withColumn("model_path", F.lit(f"{lake.root}/{rel}"))
    lake.write_batch(log, "monitoring", "fraud_runs", ["run_id"])
    return out


def calibration(scored: DataFrame, score: str = "fraud_score", label: str = "is_fraud") -> DataFrame:
    """Mean score next to the observed rate per score decile; equal scores share
    a decile.  No scores, no rows."""
    edges = exact_quantiles(scored.select(F.lit(score).alias("measure"), score), ["measure"], score).get((score,), [])
    below = [(F.col(score) > F.lit(edge)).cast("int") for edge in edges]
    return (
        scored.where(F.col(score).isNotNull())
        .groupBy(sum(below, F.lit(1)).alias("decile"))
        .agg(
            F.count(F.lit(1)).alias("payments"),
            F.avg(score).alias("mean_score"),
            F.count_if(F.col(label)).alias("frauds"),
        )
        .withColumn("fraud_rate", F.col("frauds") / F.col("payments"))
        .withColumn("gap", F.col("fraud_rate") - F.col("mean_score"))
    )


def fraud_model_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far the fraud scores of later payments can be read as probabilities."""
    return calibration(fraud_model(spark, data_dir))


# -------------------------------------------------------------------- forecast
BACKTEST_ORIGINS = tuple(dt.date(2025, month, 1) for month in range(7, 13))


def demand_forecast_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Errors the demand forecast would have made in the second half of 2025."""
    raw = RawSource(spark, data_dir)
    return forecast_errors(valid_order_lines(raw), dim_product(raw.products), BACKTEST_ORIGINS)


def demand_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = RawSource(spark, data_dir)
    return demand_forecast_of(valid_order_lines(raw), dim_product(raw.products))


# -------------------------------------------------------------------- sessions
def session_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return summarize_sessions(click_sessions(RawSource(spark, data_dir).clickstream))


def session_conversion_daily_of(summary: DataFrame) -> DataFrame:
    return (
        summary.groupBy(utc_date("session_start").alias("session_date"))
        .agg(
            F.count(F.lit(1)).alias("sessions"),
            F.count_if("has_cart").alias("cart_sessions"),
            F.count_if("has_purchase").alias("purchase_sessions"),
        )
        .withColumn("conversion_rate", F.col("purchase_sessions") / F.col("sessions"))
    )


def session_conversion_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    return session_conversion_daily_of(session_summary(spark, data_dir))


# --------------------------------------------------------------------- traffic
def product_funnel_of(clicks: DataFrame, valid: DataFrame) -> DataFrame:
    et = clean_event_type("event_type")
    events = (
        clicks.where((F.col("is_bot") == F.lit(False)) & F.col("product_id").isNotNull())
        .dropDuplicates(["event_id"])
        .groupBy("product_id")
        .agg(
            F.count_if(et == "product_view").alias("views"),
            F.count_if(et == "add_to_cart").alias("carts"),
            F.count_if(et == "purchase").alias("purchase_events"),
        )
    )
    ordered = valid.groupBy("product_id").agg(F.count(F.lit(1)).alias("ordered_lines"))
    both = events.join(ordered, "product_id", "full")
    zero = F.lit(0).cast("long")
    return both.select(
        "product_id",
        F.coalesce("views", zero).alias("views"),
        F.coalesce("carts", zero).alias("carts"),
        F.coalesce("purchase_events", zero).alias("purchase_events"),
        F.coalesce("ordered_lines", zero).alias("ordered_lines"),
        F.try_divide(F.coalesce("carts", zero).cast("double"), F.coalesce("views", zero)).alias("cart_rate"),
    )


def product_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = RawSource(spark, data_dir)
    return product_funnel_of(raw.clickstream, valid_order_lines(raw))


def bot_traffic_daily_of(clicks: DataFrame) -> DataFrame:
    return (
        clicks.groupBy(utc_date("event_ts").alias("event_date"))
        .agg(
            F.count(F.lit(1)).alias("events"),
            F.count_if(F.col("is_bot") == F.lit(True)).alias("bot_events"),
            F.count_if(F.col("is_bot").isNull()).alias("unknown_events"),
            F.count_if(F.col("user_id").isNull()).alias("anonymous_events"),
        )
        .withColumn("bot_share", F.col("bot_events") / F.col("events"))
    )


def bot_traffic_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    return bot_traffic_daily_of(RawSource(spark, data_dir).clickstream)


def arrival_lag_seconds() -> F.Column:
    return (F.unix_micros("received_ts") - F.unix_micros("event_ts")) / F.lit(1e6)


def late_arrival_daily_of(clicks: DataFrame) -> DataFrame:
    lag = arrival_lag_seconds()
    return (
        clicks.dropDuplicates(["event_id", "received_ts"])
        .withColumn("_lag", lag)
        .groupBy(utc_date("event_ts").alias("event_date"))
        .agg(
            F.count(F.lit(1)).alias("events"),
            F.count_if(F.col("_lag") > 300).alias("late_5m"),
            F.count_if(F.col("_lag") > 3600).alias("late_1h"),
            F.count_if(F.col("_lag") > 86400).alias("late_1d"),
            F.max("_lag").alias("max_lag_seconds"),
        )
    )


def late_arrival_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    return late_arrival_daily_of(RawSource(spark, data_dir).clickstream)


# ------------------------------------------------------------- reconciliation
def order_payment_reconciliation_of(lines: DataFrame, payments: DataFrame) -> DataFrame:
    per_order = (
        lines.dropDuplicates(["line_id"])
        .groupBy("order_id")
        .agg(F.count(F.lit(1)).alias("lines"), F.sum("total").alias("order_total"))
    )
    captured = F.col("status") == "captured"
    paid = (
        unique_payments(payments)
        .groupBy("order_id")
        .agg(
            F.count(F.lit(1)).alias("attempts"),
            F.count_if(captured).alias("captured"),
            F.sum(F.when(captured, F.col("amount"))).alias("captured_amount"),
        )
    )
    both = per_order.join(paid, "order_id", "full")
    zero = F.lit(0).cast("long")
    n_lines = F.coalesce("lines", zero)
    n_captured = F.coalesce("captured", zero)
    state = (
        F.when(n_lines == 0, "no_lines")
        .when(n_captured == 0, "unpaid")
        .when(n_captured > 1, "multiple_captures")
        .otherwise("paid")
    )
    return both.select(
        "order_id",
        n_lines.alias("lines"),
        "order_total",
        F.coalesce("attempts", zero).alias("attempts"),
        n_captured.alias("captured"),
        "captured_amount",
        state.alias("state"),
    )


def order_payment_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = RawSource(spark, data_dir)
    return order_payment_reconciliation_of(raw.purchases, raw.payments)


def refund_rate_monthly_of(valid: DataFrame, products: DataFrame) -> DataFrame:
    refund = F.col("total") < 0
    return (
        valid.join(products.select("product_id", "category"), "product_id")
        .groupBy(F.trunc("event_date", "month").alias("month"), "category")
        .agg(
            F.count(F.lit(1)).alias("lines"),
            F.count_if(refund).alias("refund_lines"),
            F.coalesce(F.sum(F.when(refund, F.col("total"))), F.lit(0.0)).alias("refund_amount"),
        )
        .withColumn("refund_rate", F.col("refund_lines") / F.col("lines"))
    )


def refund_rate_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = RawSource(spark, data_dir)
    return refund_rate_monthly_of(valid_order_lines(raw), dim_product(raw.products))


# --------------------------------------------------------------------- history
def customer_change_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = RawSource(spark, data_dir)
    kinds = change_audit(dim_customer(raw.customers, LOAD_TS), raw.customer_updates)
    return kinds.groupBy(utc_date("_ts").alias("change_date"), "kind").agg(F.count(F.lit(1)).alias("changes"))


def replay_history(lake: Lake, dim: DataFrame, updates: DataFrame) -> DataFrame:
    """Apply the change feed one UTC day at a time, publishing the dimension
    after each day; each day reads the previous day's published table, so
    lineage never grows with the number of days.  The feed is normalized
    and reduced once and kept for the loop (it is small next to the facts),
    and each day re-sequences only the keys that changed that day."""
    lake.publish(dim, "silver", "dim_customer")
    changes = change_rows(updates).withColumn("_day", utc_date("changed_at")).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        days = [r["_day"] for r in changes.select("_day").distinct().orderBy("_day").collect()]
        for day in days:
            current = lake.read("silver", "dim_customer")
            todays = changes.where(F.col("_day") == F.lit(day)).drop("_day")
            lake.publish(apply_changes_to_touched(current, todays), "silver", "dim_customer", batch=str(day))
    finally:
        changes.unpersist()
    return lake.read("silver", "dim_customer")


def scd2_replay_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = RawSource(spark, data_dir)
    lake = lake_for(spark, data_dir, "scd2_replay_daily")
    return replay_history(lake, dim_customer(raw.customers, LOAD_TS), raw.customer_updates)


# ---------------------------------------------------------------- approximate
def approx_daily_buyers_of(valid: DataFrame, log_entries: int = 14) -> DataFrame:
    """Lines and estimated distinct buyers per day, in one pass.

    A theta sketch of 2^14 entries counts exactly while they suffice, and has a
    standard error of about 0.8 % beyond.
    """
    return valid.groupBy("event_date").agg(
        F.count(F.lit(1)).alias("lines"),
        F.theta_sketch_estimate(F.theta_sketch_agg("customer_id", log_entries)).alias("buyers_approx"),
    )


def approx_daily_buyers(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx_daily_buyers_of(valid_order_lines(RawSource(spark, data_dir)))


def approx_lateness_quantiles_of(clicks: DataFrame, accuracy: int = 10_000) -> DataFrame:
    lagged = clicks.dropDuplicates(["event_id", "received_ts"]).withColumn("_lag", arrival_lag_seconds())
    return (
        lagged.groupBy(clean_event_type("event_type").alias("event_type"))
        .agg(
            F.count(F.lit(1)).alias("events"),
            F.percentile_approx("_lag", [0.5, 0.9, 0.99], accuracy).alias("_q"),
        )
        .select(
            "event_type",
            "events",
            F.col("_q")[0].alias("p50"),
            F.col("_q")[1].alias("p90"),
            F.col("_q")[2].alias("p99"),
        )
    )


def approx_lateness_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx_lateness_quantiles_of(RawSource(spark, data_dir).clickstream)


def top_viewed_products(clicks: DataFrame, k: int = 20) -> DataFrame:
    """Most viewed products by human visitors.

    Counting is a partial aggregate per task (memory bounded by the products
    a task sees, spilling if needed) and the top ``k`` is taken per task
    before a single small merge, so no step holds the whole clickstream.
    The counts are exact, which is within any allowed error.
    """
    views = (
        clicks.where((F.col("is_bot") == F.lit(False)) & (clean_event_type("event_type") == "product_view"))
        .dropDuplicates(["event_id"])
        .groupBy("product_id")
        .agg(F.count(F.lit(1)).alias("views_approx"))
    )
    return views.orderBy(F.col("views_approx").desc(), F.col("product_id").asc_nulls_last()).limit(k)


def approx_top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    return top_viewed_products(RawSource(spark, data_dir).clickstream)


# ------------------------------------------------------------ payment retries
def retry_recovery_of(payments: DataFrame) -> DataFrame:
    """Orders whose payment was declined, and how many a later capture saved.

    Per order (payments deduplicated by id): its first declined attempt (by
    local payment time, then payment id) fixes the month and method; the
    order is recovered when a captured attempt follows that decline.  Per
    (month, method): declined orders, recovered orders, recovery rate and
    mean minutes from the first decline to the first capture after it.
    Keyed by order, so one busy account spreads over many keys.
    """
    pays = unique_payments(payments)
    declined = F.col("status") == "declined"
    first = pays.groupBy("order_id").agg(
        F.min(F.when(declined, F.struct("paid_at_local", "payment_id", "method"))).alias("_d")
    ).where(F.col("_d").isNotNull()).select(
        "order_id", F.col("_d.paid_at_local").alias("_declined_at"), F.col("_d.method").alias("method")
    )
    captures = pays.where(F.col("status") == "captured").select("order_id", F.col("paid_at_local").alias("_cap"))
    recovered = (
        captures.join(first.select("order_id", "_declined_at"), "order_id")
        .where(F.col("_cap") > F.col("_declined_at"))
        .groupBy("order_id")
        .agg(F.min("_cap").alias("_recovered_at"))
    )
    minutes = F.expr("timestampdiff(MICROSECOND, _declined_at, _recovered_at)") / F.lit(6e7)
    return (
        first.join(recovered, "order_id", "left")
        .groupBy(F.trunc(F.to_date("_declined_at"), "month").alias("month"), "method")
        .agg(
            F.count(F.lit(1)).alias("declined_orders"),
            F.count("_recovered_at").alias("recovered_orders"),
            F.avg(minutes).alias("avg_minutes_to_recovery"),
        )
        .withColumn("recovery_rate", F.col("recovered_orders") / F.col("declined_orders"))
        .select("month", "method", "declined_orders", "recovered_orders", "recovery_rate", "avg_minutes_to_recovery")
    )


def payment_retry_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    return retry_recovery_of(RawSource(spark, data_dir).payments)


# ------------------------------------------------------------ traffic sources
UTM_SOURCE = r"[?&]utm_source=([^&#]*)"


def source_conversion_of(sessions: DataFrame) -> DataFrame:
    """Sessions and purchasing sessions per traffic source.

    A session's source is the ``utm_source`` parameter of its landing page
    (its first event's URL); no parameter is ``(direct)`` and a missing URL
    is ``(unknown)``.  One grouped pass over the session rows.
    """
    first = F.min(F.struct("event_ts", "event_id", "received_ts", "page_url")).alias("_first")
    per_session = sessions.groupBy("user_id", "session_no").agg(
        first,
        F.max((clean_event_type("event_type") == "purchase").cast("int")).alias("_bought"),
    )
    url = F.col("_first.page_url")
    found = F.regexp_extract(url, UTM_SOURCE, 1)
    source = F.when(url.isNull(), "(unknown)").when(found == "", "(direct)").otherwise(found)
    return (
        per_session.groupBy(source.alias("source"))
        .agg(F.count(F.lit(1)).alias("sessions"), F.sum("_bought").cast("long").alias("purchase_sessions"))
        .withColumn("conversion_rate", F.col("purchase_sessions") / F.col("sessions"))
    )


def traffic_source_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    return source_conversion_of(click_sessions(RawSource(spark, data_dir).clickstream))


def basket_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products bought together: baskets with both, with each, and the lift over
    chance, for every pair of products that share a valid order.

    An order's distinct products meet only each other, so the join grows with the
    number of orders.
    """
    baskets = valid_order_lines(RawSource(spark, data_dir)).select("order_id", "product_id").distinct()
    sizes = baskets.groupBy("product_id").agg(F.count(F.lit(1)).alias("orders"))
    total = baskets.select("order_id").distinct().agg(F.count(F.lit(1)).alias("n"))
    pairs = (
        baskets.withColumnRenamed("product_id", "product_a")
        .join(baskets.withColumnRenamed("product_id", "product_b"), "order_id")
        .where("product_a < product_b")
        .groupBy("product_a", "product_b")
        .agg(F.count(F.lit(1)).alias("orders_both"))
    )
    lift = F.col("orders_both") * F.lit(total.first()["n"]) / (F.col("orders_a") * F.col("orders_b"))
    return (
        pairs.join(sizes.toDF("product_a", "orders_a"), "product_a")
        .join(sizes.toDF("product_b", "orders_b"), "product_b")
        .select("product_a", "product_b", "orders_both", "orders_a", "orders_b", lift.alias("lift"))
    )


def customers_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers per country as they stood at the start of each month from
    February to July 2026, with how many had no email and how many had changed
    since the load."""
    raw = RawSource(spark, data_dir)
    versions = scd2_apply(dim_customer(raw.customers, LOAD_TS), raw.customer_updates)
    starts = [dt.datetime(2026, month, 1, tzinfo=dt.timezone.utc) for month in range(2, 8)]
    moments = F.array(*[F.struct(F.lit(s.date()).alias("as_of"), F.lit(s).alias("moment")) for s in starts])
    return (
        versions.select("*", F.inline(moments))
        .where("valid_from <= moment and (valid_to is null or valid_to > moment)")
        .groupBy("as_of", "country")
        .agg(
            F.count(F.lit(1)).alias("customers"),
            F.count_if(F.col("email").isNull()).alias("without_email"),
            F.count_if(F.col("valid_from") > F.lit(LOAD_TS)).alias("changed"),
        )
    )


# ---------------------------------------------------------------- star schema
SALES_BY_COUNTRY = """
SELECT CASE grouping_id() WHEN 0 THEN 'category' WHEN 1 THEN 'country' ELSE 'month' END AS level,
       month, country, category,
       sum(total_usd) AS revenue_usd, count(DISTINCT order_id) AS orders, count(DISTINCT customer_id) AS buyers
FROM (
    SELECT CAST(trunc(l.event_date, 'month') AS DATE) AS month, c.country, p.category, l.total_usd, l.order_id,
           l.customer_id
    FROM staged_usd_lines l
    JOIN silver_dim_customer c ON l.customer_id = c.customer_id
    JOIN silver_dim_product p ON l.product_id = p.product_id
)
GROUP BY GROUPING SETS ((month, country, category), (month, country), (month))
"""


def sales_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly US-dollar sales per country and category, with subtotals, in SQL
    over the published dimensions and the staged order lines."""
    raw = RawSource(spark, data_dir)
    lake = lake_for(spark, data_dir, "sales_by_country")
    lake.publish(dim_customer(raw.customers, LOAD_TS), "silver", "dim_customer")
    lake.publish(dim_product(raw.products), "silver", "dim_product")
    lake.register_views()
    normalize_currency(valid_order_lines(raw), raw.fx_rates).createOrReplaceTempView("staged_usd_lines")
    return spark.sql(SALES_BY_COUNTRY)
