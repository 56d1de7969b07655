"""Structured Streaming jobs over arriving raw files.

Sources are file streams with declared schemas, read in file order.  Every
stateful step has a watermark on event time, so state is dropped once the
lateness delay has passed (the one exception, order-line deduplication, has
no event-time bound in its input and keeps one key per line).

Sinks that hold running results use ``foreachBatch``: each micro-batch's
changed rows are written into their own ``_batch=<id>`` partition with
dynamic partition overwrite.  A micro-batch replayed after a failure
rewrites the same partition, so the table is exactly-once; readers take the
latest row per key (merge on read).  Results therefore include windows and
sessions still open when the input ends, which append mode would hold back.

A stream that starts over years of clicks would hold all of them as state.  The
click jobs therefore first work off the backlog as a batch job, up to an event time
that no on-time event can precede any more, and stream from there (see
:func:`after_backlog`).
"""

from __future__ import annotations

import contextlib
import datetime as dt
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillflow.functions import clean_code, clean_event_type, utc_date, utc_hour
from tillflow.operators.sessions import human_clicks, number_buckets
from tillflow.sources.lake import Lake
from tillflow.sources.schemas import SCHEMAS

LATE_DELAY = "1 hour"
LATE_SECONDS = 3600
SESSION_BUCKET = "30 minutes"
# Session times are whole seconds.  The fractions keep an event exactly one hour
# late, join events exactly 30 minutes apart, and close a session only when the
# latest event is more than 90 minutes after it.
SESSION_DELAY = "3600500 milliseconds"
SESSION_GAP = "1800400 milliseconds"


def read_stream(spark: SparkSession, path: str, table: str, files_per_batch: int | None = None) -> DataFrame:
    """A file stream of one raw table with its declared schema."""
    reader = spark.readStream.schema(SCHEMAS[table])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(path)


def checkpoint_of(lake: Lake, name: str) -> str:
    return f"{lake.root}/_streams/{name}/checkpoint"


BACKLOG_BATCH = -1  # partition that holds what the batch job found


def after_backlog(
    spark: SparkSession, source: str, lake: Lake, name: str, take: Callable[[DataFrame], None]
) -> Column:
    """Condition on the clicks left to the stream ``name``.

    When the stream first starts, ``take`` gets all clicks waiting in ``source`` whose
    event time lies before a half hour that began over an hour before the latest
    event.  Clicks arrive in the order they were received, so no on-time click that
    arrives later belongs there, and every event falls to one side only.  The time
    is stored once ``take`` is done: a start that failed before is repeated, and
    restarts go on from the same time.  The scan skips files and row groups that
    hold only earlier events.
    """
    path = f"{lake.root}/_streams/{name}/starts_at"
    if not lake._exists(path):
        waiting = on_time(spark.read.schema(SCHEMAS["clickstream"]).parquet(source))
        # An event dated after its arrival comes from a fast clock.
        latest = waiting.agg(F.max(F.unix_micros(F.least("event_ts", "received_ts")))).first()[0]
        half_hour = 1_800_000_000
        start = 0 if latest is None else (latest - LATE_SECONDS * 1_000_000) // half_hour * half_hour
        if latest is not None:
            take(waiting.where(F.col("event_ts") < F.timestamp_micros(F.lit(start))))
        lake._write_text(path, str(start))
    return F.col("event_ts") >= F.timestamp_micros(F.lit(int(lake._read_text(path))))


STREAM_PARTITIONS_CONF = "spark.tillflow.stream.partitions"
LOCAL_SESSIONS_CONF = "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition"


@contextlib.contextmanager
def state_partitions(spark: SparkSession):
    """Start a stream with its state spread over a cluster-sized number of
    partitions (``spark.tillflow.stream.partitions``, else twice the default
    parallelism).  The number is fixed in the checkpoint when a stream first
    starts, so it should follow the cluster, not the batch-job shuffle
    setting.  Session windows are merged before the shuffle too, so a very
    active user sends few rows.  The session's own settings are restored
    afterwards."""
    wanted = {
        "spark.sql.shuffle.partitions": spark.conf.get(STREAM_PARTITIONS_CONF, None)
        or str(2 * spark.sparkContext.defaultParallelism),
        LOCAL_SESSIONS_CONF: "true",
    }
    before = {name: spark.conf.get(name) for name in wanted}
    for name, value in wanted.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)


def run_to_end(query: StreamingQuery) -> None:
    """Wait for an available-now query and surface its failure, if any."""
    query.awaitTermination()
    err = query.exception()
    if err is not None:
        raise err


def batch_sink(lake: Lake, layer: str, name: str):
    """``foreachBatch`` writer: one idempotent partition per micro-batch."""
    path = lake.batch_dir(layer, name)

    def write(batch: DataFrame, batch_id: int) -> None:
        (
            batch.withColumn("_batch", F.lit(batch_id).cast("long"))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("_batch")
            .parquet(path)
        )

    return write


def start_batches(
    stream: DataFrame, lake: Lake, layer: str, name: str, mode: str = "update", once: bool = True
) -> StreamingQuery:
    writer = (
        stream.writeStream.outputMode(mode)
        .foreachBatch(batch_sink(lake, layer, name))
        .option("checkpointLocation", checkpoint_of(lake, name))
        .queryName(f"{name}_{abs(hash(lake.root)) % 10_000_000}")
    )
    if once:
        writer = writer.trigger(availableNow=True)
    with state_partitions(stream.sparkSession):
        query = writer.start()
    if once:
        run_to_end(query)
    return query


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_rk", F.row_number().over(w)).where("_rk = 1").drop("_rk")


def read_batches(lake: Lake, layer: str, name: str) -> DataFrame:
    spark = lake.spark
    path = lake.batch_dir(layer, name)
    return spark.read.parquet(path)


# ----------------------------------------------------------------- click ingest
def click_ingest(spark: SparkSession, source: str, lake: Lake, files_per_batch: int | None = None,
                 once: bool = True) -> StreamingQuery:
    """Append arriving clickstream files to bronze with lineage, partitioned
    by UTC event day.  The file sink's commit log plus the checkpoint make the
    table exactly-once across stops and restarts."""
    stream = read_stream(spark, source, "clickstream", files_per_batch).select(
        "*",
        F.current_timestamp().alias("_ingest_ts"),
        F.col("_metadata.file_path").alias("_source_file"),
    ).withColumn("event_day", utc_date("event_ts"))
    writer = (
        stream.writeStream.format("parquet")
        .outputMode("append")
        .partitionBy("event_day")
        .option("checkpointLocation", checkpoint_of(lake, "bronze_clickstream"))
        .option("path", lake.batch_dir("bronze", "clickstream_stream"))
    )
    if once:
        writer = writer.trigger(availableNow=True)
    with state_partitions(spark):
        query = writer.start()
    if once:
        run_to_end(query)
    return query


def read_click_ingest(lake: Lake) -> DataFrame:
    df = lake.spark.read.parquet(lake.batch_dir("bronze", "clickstream_stream"))
    return df.select(*[f.name for f in SCHEMAS["clickstream"].fields], "_ingest_ts", "_source_file")


# ---------------------------------------------------------- dedup of late clicks
def on_time(clicks: DataFrame, delay_seconds: int = LATE_SECONDS) -> DataFrame:
    """Rows received at most ``delay_seconds`` after the event happened."""
    lag = F.unix_micros("received_ts") - F.unix_micros("event_ts")
    return clicks.where(lag <= F.lit(delay_seconds * 1_000_000))


def first_copies(clicks: DataFrame) -> DataFrame:
    """The earliest received copy of every event."""
    cols = [f.name for f in SCHEMAS["clickstream"].fields]
    firsts = clicks.groupBy("event_id", "event_ts").agg(F.min_by(F.struct(*cols), "received_ts").alias("row"))
    return firsts.select("row.*")


def dedup_late(spark: SparkSession, source: str, lake: Lake, files_per_batch: int | None = None,
               once: bool = True) -> StreamingQuery:
    """Earliest received copy per event_id of events not over an hour late.

    An event's earliest copy is its least late one, so dropping late rows
    first and keeping the earliest remaining copy is exact.  State per event
    lives until the watermark (one hour behind the latest event time) passes
    it; no on-time copy can arrive after that.
    """
    sink = batch_sink(lake, "silver", "clickstream_dedup")
    left = after_backlog(
        spark, source, lake, "clickstream_dedup", lambda clicks: sink(first_copies(clicks), BACKLOG_BATCH)
    )
    clicks = on_time(read_stream(spark, source, "clickstream", files_per_batch)).where(left)
    firsts = first_copies(clicks.withWatermark("event_ts", LATE_DELAY))
    return start_batches(firsts, lake, "silver", "clickstream_dedup", once=once)


def read_dedup(lake: Lake) -> DataFrame:
    rows = read_batches(lake, "silver", "clickstream_dedup")
    cols = [f.name for f in SCHEMAS["clickstream"].fields]
    return latest_per_key(rows, ["event_id"], [F.col("received_ts").asc(), F.col("_batch").desc()]).select(*cols)


# ------------------------------------------------------------- hourly traffic
def _hour_rows(df: DataFrame) -> DataFrame:
    return df.select(
        "event_id",
        "event_ts",
        utc_hour("event_ts").alias("window_start"),
        clean_event_type("event_type").alias("event_type"),
        F.coalesce((F.col("is_bot") == F.lit(False)).cast("long"), F.lit(0)).alias("_human"),
        F.least("event_ts", "received_ts").alias("_seen"),
    )


def _event_counts(hours: DataFrame) -> DataFrame:
    return hours.select("window_start", "event_type", F.lit(1).cast("long").alias("events"), F.col("_human").alias("human_events"))


def _summed(counts: DataFrame) -> DataFrame:
    return counts.groupBy("window_start", "event_type").agg(
        F.sum("events").alias("events"), F.sum("human_events").alias("human_events")
    )


def finish_hours(lake: Lake, batch_id: int, latest: dt.datetime) -> None:
    """Append the hours that no on-time event can change after one at ``latest``.

    Each hour is appended once, with its counts, to ``gold.hourly_traffic_finished``."""
    name = "hourly_traffic_finished"
    end = F.lit(latest) - F.expr(f"INTERVAL {LATE_SECONDS + 3600} SECONDS")
    counts = read_batches(lake, "gold", "hourly_traffic").where(F.col("_batch") <= batch_id)
    hours = counts.where(F.col("window_start") <= end)
    if lake.exists("gold", name):
        earlier = read_batches(lake, "gold", name).where(F.col("_batch") < batch_id)
        before = earlier.agg(F.max("window_start")).first()[0]
        if before is not None:
            hours = hours.where(F.col("window_start") > F.lit(before))
    batch_sink(lake, "gold", name)(_summed(hours).where("events > 0"), batch_id)


def read_finished_hours(lake: Lake) -> DataFrame:
    return read_batches(lake, "gold", "hourly_traffic_finished").drop("_batch")


def hourly_sink(lake: Lake):
    """``foreachBatch`` writer keeping hourly counts exact under re-emitted events.

    Each micro-batch holds the current earliest copy of every event it
    touched.  The event rows are stored per batch; the counts stored per
    batch are deltas: the new version of each event minus its previous
    version (looked up only within the batch's own event-time span, since
    copies share the event time).  Summing the deltas gives exact counts,
    and a replayed batch rewrites its own partitions.
    """
    events_path = lake.batch_dir("silver", "hourly_traffic_events")
    counts_path = lake.batch_dir("gold", "hourly_traffic")

    def write(batch: DataFrame, batch_id: int) -> None:
        cur = _hour_rows(batch).persist()
        try:
            span = cur.agg(
                F.min("event_ts").alias("lo"), F.max("event_ts").alias("hi"), F.max("_seen").alias("seen")
            ).first()
            if span["lo"] is None:
                return
            plus = _event_counts(cur)
            deltas = plus
            if lake._exists(events_path):
                old = (
                    batch.sparkSession.read.parquet(events_path)
                    .where((F.col("_batch") < batch_id) & F.col("event_ts").between(span["lo"], span["hi"]))
                    .join(cur.select("event_id"), "event_id", "left_semi")
                )
                old = latest_per_key(old, ["event_id"], [F.col("_batch").desc()])
                minus = old.select(
                    "window_start", "event_type", F.lit(-1).cast("long").alias("events"),
                    (-F.col("_human")).alias("human_events"),
                )
                deltas = plus.unionByName(minus)
            for df, path in ((cur.drop("_seen"), events_path), (_summed(deltas), counts_path)):
                (
                    df.withColumn("_batch", F.lit(batch_id).cast("long"))
                    .write.mode("overwrite")
                    .option("partitionOverwriteMode", "dynamic")
                    .partitionBy("_batch")
                    .parquet(path)
                )
            finish_hours(lake, batch_id, span["seen"])
        finally:
            cur.unpersist()

    return write


def hourly_traffic(spark: SparkSession, source: str, lake: Lake, files_per_batch: int | None = None,
                   once: bool = True) -> StreamingQuery:
    """Hourly counts per event type of deduplicated on-time events.

    Events are deduplicated exactly as in :func:`dedup_late` (earliest
    on-time copy, state bounded by the watermark); copies may disagree on
    their bot flag, so the earliest copy decides.  See :func:`hourly_sink`
    for how the counts stay exact across batches.
    """
    sink = batch_sink(lake, "gold", "hourly_traffic")
    left = after_backlog(
        spark, source, lake, "hourly_traffic",
        lambda clicks: sink(_summed(_event_counts(_hour_rows(first_copies(clicks)))), BACKLOG_BATCH),
    )
    clicks = on_time(read_stream(spark, source, "clickstream", files_per_batch)).where(left)
    firsts = first_copies(clicks.withWatermark("event_ts", LATE_DELAY))
    writer = (
        firsts.writeStream.outputMode("update")
        .foreachBatch(hourly_sink(lake))
        .option("checkpointLocation", checkpoint_of(lake, "hourly_traffic"))
    )
    if once:
        writer = writer.trigger(availableNow=True)
    with state_partitions(spark):
        query = writer.start()
    if once:
        run_to_end(query)
    return query


def read_hourly_traffic(lake: Lake) -> DataFrame:
    return _summed(read_batches(lake, "gold", "hourly_traffic")).where(F.col("events") > 0)


# ------------------------------------------------------------------ sessions
def _session_events(on_time_clicks: DataFrame) -> DataFrame:
    """Events of human users, each event id once, with their whole second.

    A stream remembers ids until the watermark has passed their event time."""
    return (
        human_clicks(on_time_clicks)
        .select("user_id", "event_id", "event_ts", F.date_trunc("second", "event_ts").alias("second"))
        .withWatermark("second", SESSION_DELAY)
        .dropDuplicates(["event_id", "second"])
    )


def _span() -> list[Column]:
    return [
        F.min("event_ts").alias("first_ts"),
        F.max("event_ts").alias("last_ts"),
        F.count(F.lit(1)).alias("events"),
    ]


def _session_parts(events: DataFrame) -> DataFrame:
    return (
        events.groupBy("user_id", F.window("second", SESSION_BUCKET).alias("w"))
        .agg(*_span())
        .select("user_id", F.col("w.start").alias("bucket"), "first_ts", "last_ts", "events")
    )


def sessions(spark: SparkSession, source: str, lake: Lake, files_per_batch: int | None = None,
             once: bool = True) -> StreamingQuery:
    """First time, last time and events per human user and half hour.

    No session ends and another starts within a half hour, so
    :func:`read_sessions` puts sessions together from these rows.  State is one
    small row per user and half hour until the watermark passes it, however
    long a session lasts, and a very active user's half hours are spread over
    tasks.
    """
    sink = batch_sink(lake, "silver", "click_session_parts")
    left = after_backlog(
        spark, source, lake, "click_session_parts",
        lambda clicks: sink(_session_parts(_session_events(clicks)), BACKLOG_BATCH),
    )
    clicks = on_time(read_stream(spark, source, "clickstream", files_per_batch)).where(left)
    return start_batches(_session_parts(_session_events(clicks)), lake, "silver", "click_session_parts", once=once)


def read_sessions(lake: Lake) -> DataFrame:
    """All sessions so far, those still open included."""
    rows = read_batches(lake, "silver", "click_session_parts")
    parts = latest_per_key(rows, ["user_id", "bucket"], [F.col("_batch").desc()])
    return (
        number_buckets(parts)
        .groupBy("user_id", "session_no")
        .agg(
            F.min("first_ts").alias("session_start"),
            F.max("last_ts").alias("session_end"),
            F.sum("events").alias("events"),
        )
        .drop("session_no")
    )


def closed_sessions(spark: SparkSession, source: str, lake: Lake, files_per_batch: int | None = None,
                    once: bool = True) -> StreamingQuery:
    """Append each session once, when no on-time event can change it any more.

    That is when the latest event of any user is more than the gap and the
    lateness delay after the session's end.  State is one row per open session.
    """
    out = (
        _session_events(on_time(read_stream(spark, source, "clickstream", files_per_batch)))
        .groupBy("user_id", F.session_window("second", SESSION_GAP).alias("w"))
        .agg(*_span())
        .select("user_id", F.col("first_ts").alias("session_start"), F.col("last_ts").alias("session_end"), "events")
    )
    return start_batches(out, lake, "silver", "click_sessions_closed", mode="append", once=once)


def read_closed_sessions(lake: Lake) -> DataFrame:
    return read_batches(lake, "silver", "click_sessions_closed").drop("_batch")


# --------------------------------------------------------------- daily sales
def daily_sales_stream(spark: SparkSession, source: str, lake: Lake, files_per_batch: int | None = None,
                       once: bool = True) -> StreamingQuery:
    """Running lines and amount per day and currency, each line counted once.

    Order lines carry only a date and may arrive in any order, so no event
    time bounds the deduplication: its state keeps one key per line (use a
    disk-backed state store at scale).
    """
    lines = read_stream(spark, source, "purchases", files_per_batch)
    out = (
        lines.dropDuplicates(["line_id"])
        .groupBy("event_date", clean_code("currency").alias("currency"))
        .agg(F.count(F.lit(1)).alias("lines"), F.sum("total").alias("amount"))
    )
    return start_batches(out, lake, "gold", "daily_sales_stream", once=once)


def read_daily_sales_stream(lake: Lake) -> DataFrame:
    rows = read_batches(lake, "gold", "daily_sales_stream")
    return latest_per_key(rows, ["event_date", "currency"], [F.col("_batch").desc()]).select(
        "event_date", "currency", "lines", "amount"
    )


# -------------------------------------------------------------- payment upsert
def payment_merge(lake: Lake):
    """``foreachBatch`` writer that merges payments into ``silver.payments`` by id.

    The table is partitioned by the month of payment, on which copies of a payment
    agree, and only the months that arriving rows fall in are rewritten.  They are written
    aside first: a merge that stopped while it replaced the months is finished from
    there, so no stored payment can be lost, and merging rows twice changes nothing.
    """
    spark = lake.spark
    aside = f"{lake.root}/_streams/payments/merging"

    def merged(batch: DataFrame, batch_id: int) -> DataFrame:
        rows = batch.withColumn("paid_month", F.date_format("paid_at_local", "yyyy-MM"))
        months = [r.paid_month for r in rows.select("paid_month").distinct().collect()]
        if lake.exists("silver", "payments"):
            stored = lake.read("silver", "payments").withColumn("paid_month", F.date_format("paid_at_local", "yyyy-MM"))
            rows = rows.unionByName(stored.where(F.col("paid_month").isin(months)))
        return latest_per_key(rows, ["payment_id"], [F.col("received_at").desc()]).withColumn("_batch", F.lit(batch_id))

    def write(batch: DataFrame, batch_id: int) -> None:
        if batch.isEmpty():
            return
        whole = lake._exists(f"{aside}/_SUCCESS")
        if not whole or spark.read.parquet(aside).first()["_batch"] != batch_id:
            merged(batch, batch_id).write.mode("overwrite").parquet(aside)
        lake.write_batch(spark.read.parquet(aside).drop("_batch"), "silver", "payments", ["paid_month"])

    return write


def payment_upsert(spark: SparkSession, source: str, lake: Lake, files_per_batch: int | None = None,
                   once: bool = True) -> StreamingQuery:
    """Merge arriving payment rows into silver payments, however late they come.

    A known payment_id takes the row received last; see :func:`payment_merge`."""
    writer = (
        read_stream(spark, source, "payments", files_per_batch)
        .writeStream.foreachBatch(payment_merge(lake))
        .option("checkpointLocation", checkpoint_of(lake, "payments"))
    )
    if once:
        writer = writer.trigger(availableNow=True)
    query = writer.start()
    if once:
        run_to_end(query)
    return query


def read_payments(lake: Lake) -> DataFrame:
    return lake.read("silver", "payments").select(*[f.name for f in SCHEMAS["payments"].fields])
