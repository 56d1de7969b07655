"""Successive batches leave the same tables as one batch with all rows."""

import datetime as dt
import os
import uuid

import pytest
from pyspark.sql import functions as F

from tests.frames import assert_same_rows, spark_rows
from tillflow.plans import daily_run
from tillflow.plans.medallion import AS_OF, LOAD_TS
from tillflow.sources.lake import Lake
from tillflow.sources.raw import RAW_TABLES, RawSource

FIRST = {
    "customers": "signup_date < '2024-03-01'",
    "purchases": "event_date < '2025-03-01'",
    "clickstream": "received_ts < '2025-03-01'",
    "products": "product_id % 5 > 0",
    "customer_updates": "changed_at > '2026-03-01'",
}


def landed(spark, source, scratch, conditions):
    """A raw folder with the rows that ``conditions`` select."""
    folder = os.path.join(scratch, "landing", uuid.uuid4().hex)
    for name in RAW_TABLES:
        rows = spark.read.parquet(f"{source}/{name}.parquet").where(conditions.get(name, "true"))
        rows.write.parquet(f"{folder}/{name}.parquet")
    return RawSource(spark, folder)


def new_lake(spark, scratch):
    return Lake(spark, os.path.join(scratch, "daily-run", uuid.uuid4().hex))


def tables(lake):
    found = {}
    for layer, names in daily_run.TABLES.items():
        for name in names:
            df = lake.read(layer, name)
            dropped = [c for c in df.columns if c.startswith("_") or c in ("load_batch", "event_month", "event_day")]
            df = df.drop(*dropped)
            found[layer, name] = spark_rows(df.select(*sorted(df.columns)))
    return found


@pytest.fixture(scope="module")
def whole(spark, scratch):
    source = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    lake = new_lake(spark, scratch)
    daily_run.run_daily(RawSource(spark, source), lake, "b1", LOAD_TS, AS_OF)
    return tables(lake)


def assert_same_tables(got, want):
    assert got.keys() == want.keys()
    for name in want:
        assert_same_rows(got[name], want[name])


def test_two_batches_and_a_restart_equal_one(spark, sf0001, scratch, whole):
    lake = new_lake(spark, scratch)
    rest = {name: f"not ({condition})" for name, condition in FIRST.items()} | {"payments": "false", "fx_rates": "false"}
    daily_run.run_daily(landed(spark, sf0001, scratch, FIRST), lake, "b1", LOAD_TS, AS_OF)
    waiting = lake.read("silver", "orders_quarantine").count()
    second = landed(spark, sf0001, scratch, rest)
    daily_run.run_daily(second, lake, "b2", LOAD_TS, AS_OF, stop_after="order_split")
    daily_run.run_daily(second, lake, "b2", LOAD_TS, AS_OF)
    got = tables(lake)
    assert waiting > len(got["silver", "orders_quarantine"])  # lines were released
    assert_same_tables(got, whole)
    # The stage before a stop may have written its tables without recording itself.
    run = daily_run.DailyRun(second, lake, "b2", LOAD_TS, AS_OF, rebuild=False)
    for stage in daily_run.STAGES:
        getattr(run, stage)()
    assert_same_tables(tables(lake), whole)


def test_batch_with_other_content_replaces_itself(spark, sf0001, scratch, whole):
    lake = new_lake(spark, scratch)
    half = {name: "false" for name in ("customers", "customer_updates")} | {
        "purchases": "line_id % 2 = 0", "clickstream": "false",
    }
    daily_run.run_daily(landed(spark, sf0001, scratch, half), lake, "b1", LOAD_TS, AS_OF)
    assert lake.read("silver", "fact_orders").count() == 0  # nobody is known yet
    daily_run.run_daily(landed(spark, sf0001, scratch, {}), lake, "b1", LOAD_TS, AS_OF)
    assert_same_tables(tables(lake), whole)


def test_files_loaded_again_months_later_change_no_customer(spark, sf0001, scratch, whole):
    lake = new_lake(spark, scratch)
    raw = RawSource(spark, sf0001)
    daily_run.run_daily(raw, lake, "b1", LOAD_TS, AS_OF)
    september = dt.datetime(2026, 9, 1, tzinfo=dt.timezone.utc)
    daily_run.run_daily(raw, lake, "b2", september, AS_OF, stop_after="dim_customer")
    dim = lake.read("silver", "dim_customer")
    assert_same_rows(spark_rows(dim.select(*sorted(dim.columns))), whole["silver", "dim_customer"])


def test_later_export_with_new_email_opens_a_version(spark, sf0001, scratch):
    lake = new_lake(spark, scratch)
    raw = RawSource(spark, sf0001)
    daily_run.run_daily(raw, lake, "b1", LOAD_TS, AS_OF, stop_after="dim_customer")
    before = lake.read("silver", "dim_customer").where("is_current and customer_id is not null").orderBy("customer_id").first()
    exported = dt.datetime(2027, 1, 2, tzinfo=dt.timezone.utc)
    folder = os.path.join(scratch, "landing", uuid.uuid4().hex)
    for name in RAW_TABLES:
        rows = raw.table(name)
        if name == "customers":  # made up for the test: one changed address
            rows = rows.where(F.col("customer_id") == before.customer_id).limit(1).withColumns(
                {"email": F.lit("new@example.com"), "export_ts": F.lit(exported)}
            )
        else:
            rows = rows.limit(0)
        rows.write.parquet(f"{folder}/{name}.parquet")
    daily_run.run_daily(RawSource(spark, folder), lake, "b2", exported, AS_OF, stop_after="dim_customer")
    after = lake.read("silver", "dim_customer").where(F.col("customer_id") == before.customer_id)
    current = after.where("is_current").first()
    assert (current.email, current.valid_from) == ("new@example.com", exported.replace(tzinfo=None))
    assert after.where(F.col("valid_to") == F.lit(exported)).first().email == before.email
