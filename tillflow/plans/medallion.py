"""Bronze, silver and gold tables from raw exports, one job per table.

Each step is a function from DataFrames to DataFrames (see
``tillflow.operators``); this module wires them to lake tables.  ``daily_run``
chains them over successive batches.
"""

from __future__ import annotations

import datetime as dt
from functools import partial

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillflow.functions import utc_date
from tillflow.operators.cleaning import dim_customer, dim_product
from tillflow.operators.history import scd2_apply, scd2_close_parity
from tillflow.operators.orders import customer_360, daily_sales, split_orders, valid_lines
from tillflow.operators.sessions import click_sessions
from tillflow.sources.lake import Lake, lake_for
from tillflow.sources.lineage import stamp_lineage
from tillflow.sources.raw import RAW_TABLES, RawSource
from tillflow.sources.together import run_together

UTC = dt.timezone.utc
DEFAULT_BATCH = "batch-0001"
# Fixed clock values used when a job is run over the sample exports.
LOAD_TS = dt.datetime(2026, 1, 5, tzinfo=UTC)
AS_OF = dt.date(2026, 1, 1)
CLOSE_TS = dt.datetime(2026, 6, 1, tzinfo=UTC)

# Bronze tables partitioned by a calendar day as well as by batch.
DAY_PARTITIONED = {"clickstream": "event_ts"}

SPLIT_REASON_TABLES = {"fact_orders": None, "orders_quarantine": "orphan_customer_id"}

ORDER_COLUMNS = (
    "line_id",
    "order_id",
    "line_no",
    "customer_id",
    "product_id",
    "event_date",
    "quantity",
    "total",
    "currency",
)


# ------------------------------------------------------------------ bronze
def bronze_frame(raw: RawSource, name: str, batch: str, ingest_ts: dt.datetime) -> DataFrame:
    """A raw table with lineage columns (and the day partition column).

    Rows of day-partitioned sources are rebalanced by day before the write:
    Spark gives a large day several tasks and several small days one, so files
    have a useful size whatever order the rows arrived in.
    """
    df = stamp_lineage(raw.table(name), batch, ingest_ts)
    if name in DAY_PARTITIONED:
        df = df.withColumn("event_day", utc_date(DAY_PARTITIONED[name]))
        df = df.hint("rebalance", "event_day")
    return df


def ingest_bronze(
    raw: RawSource,
    lake: Lake,
    batch: str = DEFAULT_BATCH,
    ingest_ts: dt.datetime | None = None,
    tables: tuple[str, ...] = RAW_TABLES,
) -> list[tuple[str, int]]:
    """Load each raw table into bronze under ``batch``; return row counts.

    Every row is kept as exported.  Rerunning a batch replaces all of that
    batch and nothing else; another batch id appends.  ``ingest_ts`` is fixed once for
    the whole run.
    """
    ingest_ts = ingest_ts or dt.datetime.now(UTC)

    def load(name: str) -> tuple[str, int]:
        days = ["event_day"] if name in DAY_PARTITIONED else []
        rows = lake.replace_batch(bronze_frame(raw, name, batch, ingest_ts), "bronze", name, "_ingest_batch", batch, days)
        return name, rows

    return run_together(lake.spark, [partial(load, name) for name in tables])


def read_bronze(lake: Lake, name: str, batch: str | None = None) -> DataFrame:
    """Bronze rows (optionally of one batch) without lineage columns."""
    df = lake.read("bronze", name)
    if batch is not None:
        df = df.where(F.col("_ingest_batch") == batch)
    return df.drop("_ingest_ts", "_source_file", "_ingest_batch", "event_day")


def load_history(lake: Lake, tables: tuple[str, ...]) -> DataFrame:
    """Ingest time, rows and distinct source files per bronze table and batch."""
    frames = []
    for name in tables:
        frames.append(
            lake.read("bronze", name)
            .groupBy("_ingest_batch")
            .agg(
                F.max("_ingest_ts").alias("ingest_ts"),
                F.count(F.lit(1)).alias("rows"),
                F.countDistinct("_source_file").alias("source_files"),
            )
            .select(
                F.lit(name).alias("table_name"),
                F.col("_ingest_batch").alias("ingest_batch"),
                "ingest_ts",
                "rows",
                "source_files",
            )
        )
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def partition_stats(lake: Lake, name: str = "clickstream", part: str = "event_day") -> DataFrame:
    """Records, data files and bytes per partition value of a bronze table.

    File sizes come from the file source's hidden ``_metadata`` column, so the
    answer reflects the files actually stored.  An unpartitioned table gives
    one row with a NULL partition value.
    """
    df = lake.read("bronze", name)
    key = F.col(part) if part in df.columns else F.lit(None).cast("date")
    per_file = df.groupBy(
        key.alias(part), F.col("_metadata.file_path").alias("_file"), F.col("_metadata.file_size").alias("_size")
    ).agg(F.count(F.lit(1)).alias("_records"))
    return per_file.groupBy(part).agg(
        F.sum("_records").alias("records"),
        F.count(F.lit(1)).alias("files"),
        F.sum("_size").alias("bytes"),
    )


# ------------------------------------------------------------------ silver
def publish_by_reason(
    lake: Lake,
    tagged: DataFrame,
    layer: str,
    store: str,
    tables: dict[str, tuple[str | None, ...]],
    batch: str | None = None,
) -> dict[str, dict]:
    """Write rows once, partitioned by ``reason``, and publish groups of
    reason partitions as tables.

    ``tables`` maps a table name to the reasons it holds (None for rows
    without a reason).  The write happens once; each table's marker lists
    its non-empty partitions, with the store folder as base path so a
    quarantine table keeps its ``reason`` column.  A table with no rows is
    published as an empty version.
    """
    token = lake._token()
    rel = f"{layer}/{store}/v-{token}"
    obs = Observation(f"{store}_{token[-8:]}")
    reasons = sorted({r for rs in tables.values() for r in rs}, key=lambda r: (r is not None, r or ""))
    name_of = {r: f"r{i}" for i, r in enumerate(reasons)}
    observed = tagged.observe(
        obs,
        *[
            F.count_if(F.col("reason").isNull() if r is None else F.col("reason") == r).alias(name_of[r])
            for r in reasons
        ],
    )
    observed.write.mode("errorifexists").partitionBy("reason").parquet(f"{lake.root}/{rel}")
    counts = obs.get
    markers = {}
    for table, held in tables.items():
        present = [r for r in held if int(counts[name_of[r]]) > 0]
        rows = sum(int(counts[name_of[r]]) for r in held)
        if not present:
            empty = tagged.where(F.lit(False))
            if held == (None,):
                empty = empty.drop("reason")
            markers[table] = lake.publish(empty, layer, table, batch=batch)
            continue
        paths = [f"{rel}/reason={'__HIVE_DEFAULT_PARTITION__' if r is None else r}" for r in present]
        extra = {"paths": paths}
        if held != (None,):
            extra["base"] = rel
        markers[table] = lake.point(layer, table, paths[0], rows=rows, batch=batch, extra=extra)
    return markers


def publish_split(lake: Lake, split: DataFrame, batch: str | None = None) -> dict[str, dict]:
    """Publish valid lines as ``silver.fact_orders`` and orphan lines as
    ``silver.orders_quarantine`` from one write."""
    tables = {t: (r,) for t, r in SPLIT_REASON_TABLES.items()}
    return publish_by_reason(lake, split.drop("status"), "silver", "order_lines", tables, batch)


def read_split(lake: Lake) -> DataFrame:
    """Valid and quarantined lines with ``status`` and ``reason``."""
    valid = lake.read("silver", "fact_orders").select(*ORDER_COLUMNS).withColumns(
        {"status": F.lit("valid"), "reason": F.lit(None).cast("string")}
    )
    bad = lake.read("silver", "orders_quarantine").select(
        *ORDER_COLUMNS, F.lit("quarantined").alias("status"), "reason"
    )
    return valid.unionByName(bad)


# ---------------------------------------------------------------------- gold
def publish_daily_sales(lake: Lake, daily: DataFrame, batch: str | None = None) -> dict:
    """Write the daily sales mart partitioned by month of ``event_date``."""
    return lake.publish(
        daily.withColumn("event_month", F.trunc("event_date", "month")),
        "gold",
        "daily_sales",
        partition_by=["event_month"],
        batch=batch,
    )


def read_daily_sales(lake: Lake) -> DataFrame:
    return lake.read("gold", "daily_sales").select("event_date", "category", "revenue", "orders", "buyers")


def layer_inventory(lake: Lake, layer: str) -> DataFrame:
    """One row per table of a layer with its row count.

    Counts of published tables come from their markers, which were observed while
    the tables were written; others are counted from their files' footers.
    """

    def counted(name: str) -> tuple[str, int]:
        marker = lake.current(layer, name)
        n = marker.get("rows") if marker else None
        return name, int(lake.read(layer, name).count() if n is None else n)

    rows = run_together(lake.spark, [partial(counted, name) for name in lake.tables(layer)])
    schema = T.StructType([T.StructField("table_name", T.StringType()), T.StructField("rows", T.LongType())])
    return lake.spark.createDataFrame(rows, schema)


# ---------------------------------------------------------- query entry points
def source_counts(rows: list[tuple[str, int]], spark: SparkSession) -> DataFrame:
    """The (source, rows) report of a bronze load."""
    schema = T.StructType([T.StructField("source", T.StringType()), T.StructField("rows", T.LongType())])
    return spark.createDataFrame(rows, schema)


def bronze_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load every raw source to bronze with lineage; rows per source."""
    lake = lake_for(spark, data_dir, "bronze_ingest")
    counts = ingest_bronze(RawSource(spark, data_dir), lake, DEFAULT_BATCH)
    return source_counts(counts, spark)


def bronze_load_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load customers, purchases and clickstream twice (b1, b2); audit the loads."""
    lake = lake_for(spark, data_dir, "bronze_load_history")
    raw = RawSource(spark, data_dir)
    tables = ("customers", "purchases", "clickstream")
    ingest_bronze(raw, lake, "b1", dt.datetime(2026, 1, 5, tzinfo=UTC), tables)
    ingest_bronze(raw, lake, "b2", dt.datetime(2026, 1, 6, tzinfo=UTC), tables)
    return load_history(lake, tables)


def silver_dim_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    lake = lake_for(spark, data_dir, "silver_dim_customer")
    raw = RawSource(spark, data_dir)
    lake.publish(dim_customer(raw.customers, LOAD_TS), "silver", "dim_customer")
    return lake.read("silver", "dim_customer")


def silver_dim_product(spark: SparkSession, data_dir: str) -> DataFrame:
    lake = lake_for(spark, data_dir, "silver_dim_product")
    raw = RawSource(spark, data_dir)
    lake.publish(dim_product(raw.products), "silver", "dim_product")
    return lake.read("silver", "dim_product")


def order_split_frame(raw: RawSource, lines: DataFrame | None = None) -> DataFrame:
    """The raw order lines, or ``lines`` made from them, split by customer."""
    return split_orders(raw.purchases if lines is None else lines, dim_customer(raw.customers, LOAD_TS))


def silver_order_split(spark: SparkSession, data_dir: str) -> DataFrame:
    lake = lake_for(spark, data_dir, "silver_order_split")
    publish_split(lake, order_split_frame(RawSource(spark, data_dir)))
    return read_split(lake)


def silver_customer_scd2(spark: SparkSession, data_dir: str) -> DataFrame:
    lake = lake_for(spark, data_dir, "silver_customer_scd2")
    raw = RawSource(spark, data_dir)
    lake.publish(scd2_apply(dim_customer(raw.customers, LOAD_TS), raw.customer_updates), "silver", "dim_customer")
    return lake.read("silver", "dim_customer")


def silver_scd2_close_parity(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = RawSource(spark, data_dir)
    return scd2_close_parity(dim_customer(raw.customers, LOAD_TS), raw.customer_updates, CLOSE_TS)


def silver_click_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    lake = lake_for(spark, data_dir, "silver_click_sessions")
    raw = RawSource(spark, data_dir)
    lake.publish(click_sessions(raw.clickstream), "silver", "fact_clickstream_sessions")
    return lake.read("silver", "fact_clickstream_sessions")


def valid_order_lines(raw: RawSource, lines: DataFrame | None = None) -> DataFrame:
    """Valid order lines computed from the raw exports (see :func:`order_split_frame`)."""
    return valid_lines(order_split_frame(raw, lines))


def daily_sales_frame(raw: RawSource) -> DataFrame:
    return daily_sales(valid_order_lines(raw), dim_product(raw.products))


def customer_360_frame(raw: RawSource, as_of: dt.date = AS_OF) -> DataFrame:
    return customer_360(valid_order_lines(raw), dim_customer(raw.customers, LOAD_TS), as_of)


def gold_daily_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    lake = lake_for(spark, data_dir, "gold_daily_sales")
    publish_daily_sales(lake, daily_sales_frame(RawSource(spark, data_dir)))
    return read_daily_sales(lake)


def gold_customer_360(spark: SparkSession, data_dir: str) -> DataFrame:
    lake = lake_for(spark, data_dir, "gold_customer_360")
    lake.publish(customer_360_frame(RawSource(spark, data_dir)), "gold", "customer_360")
    return lake.read("gold", "customer_360")


def partition_stats_query(spark: SparkSession, data_dir: str) -> DataFrame:
    lake = lake_for(spark, data_dir, "partition_stats")
    ingest_bronze(RawSource(spark, data_dir), lake, DEFAULT_BATCH, LOAD_TS, ("clickstream",))
    return partition_stats(lake)


def reconcile_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw lines against valid plus quarantined lines, in one row."""
    lake = lake_for(spark, data_dir, "reconcile_orders")
    raw = RawSource(spark, data_dir)
    ingest_bronze(raw, lake, DEFAULT_BATCH, LOAD_TS, ("purchases", "customers"))
    lines = read_bronze(lake, "purchases", DEFAULT_BATCH)
    dim = dim_customer(read_bronze(lake, "customers", DEFAULT_BATCH), LOAD_TS)
    markers = publish_split(lake, split_orders(lines, dim))
    raw_total = lines.count()
    good = markers["fact_orders"]["rows"]
    bad = markers["orders_quarantine"]["rows"]
    schema = "bronze_raw_total bigint, silver_good_orders bigint, silver_quarantined bigint, silver_total_reconciled bigint"
    return spark.createDataFrame([(raw_total, good, bad, good + bad)], schema)


# ------------------------------------------------------------------ compaction
COMPACT_TARGET_BYTES = 512 * 1024 * 1024


def file_stats(df: DataFrame, parts: list[str]) -> DataFrame:
    """Files, bytes and rows per partition value, from ``_metadata``."""
    keys = [F.col(p) for p in parts]
    per_file = df.groupBy(*keys, F.col("_metadata.file_path").alias("_f"), F.col("_metadata.file_size").alias("_b")).agg(
        F.count(F.lit(1)).alias("_r")
    )
    return per_file.groupBy(*parts).agg(
        F.count(F.lit(1)).alias("files"), F.sum("_b").alias("bytes"), F.sum("_r").alias("rows")
    )


def compact_table(
    lake: Lake, layer: str, name: str, parts: list[str], target_bytes: int = COMPACT_TARGET_BYTES
) -> dict:
    """Rewrite a published table into about ``target_bytes`` files per
    partition, as a new version, when any partition has more files than it
    needs; otherwise do nothing.

    Each partition gets ceil(bytes / target) files (at least one).  Rows are
    spread over a partition's files by a hash of all columns, which is
    deterministic, so a retried task writes the same rows.  Partitioning is
    kept and rows are unchanged.
    """
    before = lake.read(layer, name)
    stats = file_stats(before, parts).collect()
    rows_before = sum(int(s["rows"]) for s in stats)
    want = {tuple(s[p] for p in parts): max(1, -(-int(s["bytes"]) // target_bytes)) for s in stats}
    needs = any(int(s["files"]) > want[tuple(s[p] for p in parts)] for s in stats)
    if not needs:
        return {"table_name": name, "rewritten_files": 0, "added_files": 0, "rewritten_bytes": 0,
                "rows_before": rows_before, "rows_after": rows_before}
    cols = list(before.columns)
    files = sum(want.values())
    if parts:
        spread = lake.spark.createDataFrame(
            [(*k, v) for k, v in want.items()],
            T.StructType([before.schema[p] for p in parts] + [T.StructField("_n", T.LongType())]),
        )
        slotted = before.join(F.broadcast(spread), parts).withColumn(
            "_slot", F.pmod(F.xxhash64(*cols), F.col("_n"))
        )
        out = slotted.repartition(files, *parts, "_slot").drop("_n", "_slot")
    else:
        out = before.repartition(files)
    lake.publish(out.select(*cols), layer, name, partition_by=parts)
    after = file_stats(lake.read(layer, name), parts).agg(F.sum("files").alias("f"), F.sum("rows").alias("r")).collect()[0]
    return {
        "table_name": name,
        "rewritten_files": sum(int(s["files"]) for s in stats),
        "added_files": int(after["f"]),
        "rewritten_bytes": sum(int(s["bytes"]) for s in stats),
        "rows_before": rows_before,
        "rows_after": int(after["r"]),
    }


COMPACTION_SCHEMA = (
    "table_name string, rewritten_files bigint, added_files bigint, rewritten_bytes bigint, "
    "rows_before bigint, rows_after bigint"
)


def gold_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the gold marts as written by the daily job, then compact them."""
    lake = lake_for(spark, data_dir, "gold_compaction")
    raw = RawSource(spark, data_dir)
    publish_daily_sales(lake, daily_sales_frame(raw))
    lake.publish(customer_360_frame(raw), "gold", "customer_360")
    reports = [
        compact_table(lake, "gold", "daily_sales", ["event_month"]),
        compact_table(lake, "gold", "customer_360", []),
    ]
    cols = ["table_name", "rewritten_files", "added_files", "rewritten_bytes", "rows_before", "rows_after"]
    return spark.createDataFrame([tuple(r[c] for c in cols) for r in reports], COMPACTION_SCHEMA)
