"""The daily batch: raw exports to bronze, silver and gold tables that cover every
batch so far.

A new batch passes on only what it changes:

- customers and products that it names are derived anew from all their bronze rows;
- its order lines are split together with the quarantined ones, so lines are
  released as soon as their customer is known;
- clicks are numbered again from the batch's earliest event on;
- sales are recomputed for the months of new lines and of lines whose product
  changed category, and customers' totals are kept per batch and added up.

A batch that is delivered again with other content replaces itself in bronze, and
silver and gold are then rebuilt from all bronze rows.
"""

from __future__ import annotations

import datetime as dt
import json
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillflow.operators.cleaning import dim_product, of_keys
from tillflow.operators.history import customer_history, merged_statements, statement_history
from tillflow.operators.orders import add_totals, customer_totals, daily_sales, named_customers, split_orders, valid_lines
from tillflow.operators.sessions import click_sessions
from tillflow.plans.medallion import AS_OF, LOAD_TS, ingest_bronze, layer_inventory, read_bronze
from tillflow.sources.lake import Lake, lake_for
from tillflow.sources.raw import RAW_TABLES, RawSource
from tillflow.sources.together import run_together

TABLES = {
    "bronze": list(RAW_TABLES),
    "silver": ["dim_customer", "dim_product", "fact_orders", "orders_quarantine", "fact_clickstream_sessions"],
    "gold": ["daily_sales", "customer_360"],
}


class RunLog:
    """Finished stages of one batch, kept in the lake so that a restarted run skips
    them.  Entries belong to the raw files they were made from: changed input
    starts anew."""

    def __init__(self, lake: Lake, batch: str, inputs: str):
        self.lake = lake
        self.folder = f"{lake.root}/_runs/{batch}/{inputs}"

    def done(self, stage: str) -> dict | None:
        path = f"{self.folder}/{stage}.json"
        return json.loads(self.lake._read_text(path)) if self.lake._exists(path) else None

    def mark(self, stage: str, result: dict) -> None:
        self.lake._write_text(f"{self.folder}/{stage}.json", json.dumps(result))


class DailyRun:
    """One batch on its way through the lake.  With ``rebuild``, silver and gold are
    derived from all bronze rows instead of being updated."""

    def __init__(self, raw: RawSource, lake: Lake, batch: str, run_ts: dt.datetime, as_of: dt.date, rebuild: bool):
        self.raw, self.lake, self.batch, self.run_ts, self.as_of, self.rebuild = raw, lake, batch, run_ts, as_of, rebuild

    # ------------------------------------------------------------- inputs
    def arrived(self, name: str) -> DataFrame:
        """The batch's own bronze rows, or all of them in a rebuild."""
        return read_bronze(self.lake, name, None if self.rebuild else self.batch)

    def before(self, name: str) -> DataFrame | None:
        """A published silver table as the batches before this one left it."""
        marker = None if self.rebuild else self.lake.current("silver", name, before_batch=self.batch)
        return None if marker is None else self.lake.read_marker("silver", name, marker)

    def facts(self) -> DataFrame:
        return self.lake.read("silver", "fact_orders").drop("load_batch")

    # ------------------------------------------------------------- stages
    def bronze(self) -> None:
        ingest_bronze(self.raw, self.lake, self.batch, self.run_ts)

    def dim_customer(self) -> None:
        """Customers named by the batch get their whole history anew."""
        exports = self.lake.read("bronze", "customers")
        updates = read_bronze(self.lake, "customer_updates")
        before = self.before("dim_customer")
        if before is not None:
            named = self.arrived("customers").select("customer_id").unionByName(self.arrived("customer_updates").select("customer_id"))
            exports, updates = (of_keys(df, named, "customer_id") for df in (exports, updates))
            kept = of_keys(before, named, "customer_id", among=False)
            self.lake.publish(kept.unionByName(customer_history(exports, updates)), "silver", "dim_customer", batch=self.batch)
        else:
            self.lake.publish(customer_history(exports, updates), "silver", "dim_customer", batch=self.batch)

    def dim_product(self) -> None:
        self.lake.publish(dim_product(read_bronze(self.lake, "products")), "silver", "dim_product", batch=self.batch)

    def order_split(self) -> None:
        """New and quarantined lines against the customers known now.  Customers that
        only the change feed names have no account yet."""
        lines, waiting = self.arrived("purchases"), self.before("orders_quarantine")
        if waiting is not None:
            lines = lines.unionByName(waiting.drop("reason"))
        accounts = read_bronze(self.lake, "customers").select("customer_id")
        split = split_orders(lines, accounts)
        facts = valid_lines(split).withColumns({"load_batch": F.lit(self.batch), "event_month": F.trunc("event_date", "month")})
        facts = facts.hint("rebalance", "event_month")
        self.lake.write_batch(facts, "silver", "fact_orders", ["load_batch", "event_month"], whole=self.rebuild)
        quarantine = split.where("status = 'quarantined'").drop("status")
        self.lake.publish(quarantine, "silver", "orders_quarantine", batch=self.batch)

    def click_sessions(self) -> None:
        """Sessions from the day of the batch's earliest event on, continuing the
        numbers that users had before it."""
        clicks = self.lake.read("bronze", "clickstream").drop("_ingest_ts", "_source_file", "_ingest_batch")
        earlier = None
        name = ("silver", "fact_clickstream_sessions")
        if not self.rebuild and self.lake.exists(*name):
            first = self.lake.read("bronze", "clickstream").where(F.col("_ingest_batch") == self.batch).agg(F.min("event_day")).first()[0]
            if first is None:
                return
            clicks = clicks.where(F.col("event_day") >= F.lit(first))
            earlier = (
                self.lake.read(*name).where(F.col("event_day") < F.lit(first)).groupBy("user_id")
                .agg(F.max("event_ts").alias("last_ts"), F.max("session_no").alias("session_no"))
            )
        # Dealt by day before the write, so that a day has few files.
        numbered = click_sessions(clicks, earlier=earlier).hint("rebalance", "event_day")
        self.lake.write_batch(numbered, *name, ["event_day"], whole=self.rebuild)

    def daily_sales(self) -> None:
        products, before = self.lake.read("silver", "dim_product"), self.before("dim_product")
        facts = self.facts()
        if before is not None:
            same = before.select("product_id", F.struct("category").alias("was"))
            moved = products.join(same, "product_id", "left").where(
                F.col("was").isNull() | ~F.col("was.category").eqNullSafe(F.col("category"))
            )
            new = self.lake.read("silver", "fact_orders").where(F.col("load_batch") == self.batch)
            touched = new.select("event_month").unionByName(of_keys(facts, moved, "product_id").select("event_month"))
            months = [r["event_month"] for r in touched.distinct().collect()]  # one row per month
            facts = facts.where(F.col("event_month").isin(months))
        sales = daily_sales(facts, products).withColumn("event_month", F.trunc("event_date", "month"))
        self.lake.write_batch(sales.hint("rebalance", "event_month"), "gold", "daily_sales", ["event_month"], whole=self.rebuild)

    def customer_360(self) -> None:
        new = self.lake.read("silver", "fact_orders").where(F.col("load_batch") == self.batch)
        totals = customer_totals(new).withColumn("load_batch", F.lit(self.batch))
        self.lake.write_batch(totals, "state", "customer_totals", ["load_batch"], whole=self.rebuild)
        rfm = add_totals(self.lake.read("state", "customer_totals"), self.as_of)
        self.lake.publish(named_customers(rfm, self.lake.read("silver", "dim_customer")), "gold", "customer_360", batch=self.batch)


# Stages in one group need nothing of each other and run at the same time.
STAGE_GROUPS = (
    ("bronze",),
    ("dim_customer", "dim_product", "order_split", "click_sessions"),
    ("daily_sales", "customer_360"),
)
STAGES = tuple(stage for group in STAGE_GROUPS for stage in group)


def run_daily(
    raw: RawSource, lake: Lake, batch: str, run_ts: dt.datetime, as_of: dt.date, stop_after: str | None = None
) -> DataFrame:
    """Take a batch through bronze, silver and gold; return every table's row count.

    A table changes only when its stage has written all of it, and the stage then
    records itself in the run log.  Started again with the same batch id and raw
    files, the run skips finished stages, so a stop at any point followed by a restart
    ends with the same tables as an uninterrupted run.  Run one batch at a time on a
    lake; that is left to the job scheduler.  ``stop_after`` leaves out the stages after
    the named one in ``STAGES`` (used to exercise restarts).
    """
    log = RunLog(lake, batch, raw.signature())
    started = log.done("started")
    if started is None:
        started = {"rebuild": lake.has_batch("bronze", RAW_TABLES[0], "_ingest_batch", batch)}
        log.mark("started", started)
    run = DailyRun(raw, lake, batch, run_ts, as_of, started["rebuild"])
    wanted = STAGES if stop_after is None else STAGES[: STAGES.index(stop_after) + 1]

    def finish(stage: str) -> None:
        getattr(run, stage)()
        log.mark(stage, {})

    for group in STAGE_GROUPS:
        left = [stage for stage in group if stage in wanted and log.done(stage) is None]
        run_together(lake.spark, [partial(finish, stage) for stage in left])

    def counted(layer: str, name: str) -> tuple[str, str, int]:
        return layer, name, lake.read(layer, name).count()

    tables = [(layer, name) for layer, names in TABLES.items() for name in names if lake.exists(layer, name)]
    counts = run_together(lake.spark, [partial(counted, *table) for table in tables])
    return lake.spark.createDataFrame(counts, "layer string, table_name string, rows bigint")


def medallion_daily_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """One daily batch from the raw folder; rows of every table it leaves."""
    lake = lake_for(spark, data_dir, "medallion")
    return run_daily(RawSource(spark, data_dir), lake, "b1", LOAD_TS, AS_OF)


def layer_inventory_query(spark: SparkSession, data_dir: str, layer: str = "silver") -> DataFrame:
    """Tables of one layer after a daily run, which has a lake of its own."""
    lake = lake_for(spark, data_dir, "layer_inventory")
    run_daily(RawSource(spark, data_dir), lake, "b1", LOAD_TS, AS_OF)
    return layer_inventory(lake, layer)


def deliver_statements(lake: Lake, delivered: DataFrame) -> None:
    """Merge customer rows that are true as of ``stated_at`` into the stored ones."""
    marker = lake.current("silver", "customer_statements")
    known = None if marker is None else lake.read_marker("silver", "customer_statements", marker)
    lake.publish(merged_statements(known, delivered), "silver", "customer_statements")


def customer_export_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customer versions from master exports and the change feed, each delivery
    merged into one stored table whatever order they arrive in."""
    raw, lake = RawSource(spark, data_dir), lake_for(spark, data_dir, "customer_export_history")
    columns = ["customer_id", "name", "email", "country"]
    deliver_statements(lake, raw.customers.select(*columns, F.col("export_ts").alias("stated_at")))
    deliver_statements(lake, raw.customer_updates.select(*columns, F.col("changed_at").alias("stated_at")))
    return statement_history(lake.read("silver", "customer_statements"))
