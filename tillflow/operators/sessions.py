"""Sessionization of clickstream events.

A session ends where a user's consecutive events (in event-time order) are
more than ``gap`` apart, comparing times cut to whole seconds.

Numbering sessions is sequential per user, and one account (a shared in-store
kiosk) can produce a large share of all events, so a plain window partitioned
by user would put that user's whole history into one task.  Instead events are
cut into event-time buckets as long as the gap.  Two events in one bucket can
never be more than the gap apart, so a session only starts at the first event
of a bucket, and the first and last time of each bucket decide where:

1. an aggregate, combined before its shuffle, gives these times per user and
   bucket, and :func:`number_buckets` numbers the sessions on these few rows;
2. the events are shuffled once, by user and bucket, to find each one's
   predecessor and to join the numbers.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillflow.functions import epoch_seconds

SESSION_GAP_MINUTES = 30


def human_clicks(clicks: DataFrame) -> DataFrame:
    """Events of logged-in users not flagged as bots; a NULL flag is dropped."""
    return clicks.where(F.col("user_id").isNotNull() & (F.col("is_bot") == F.lit(False)))


def _gap_minutes(later, earlier):
    return (epoch_seconds(later) - epoch_seconds(earlier)) / F.lit(60.0)


def number_buckets(
    buckets: DataFrame, user: str = "user_id", bucket: str = "bucket", gap_minutes: int = SESSION_GAP_MINUTES
) -> DataFrame:
    """Number the sessions over buckets no longer than the gap.

    ``buckets`` has one row per user and bucket with the ``first_ts`` and
    ``last_ts`` of its events.  Adds the last time of the user's bucket before
    (``before_ts``), the minutes since (``before_gap``), whether a session
    starts here (``starts``) and its number (``session_no``).  A row with a number
    in ``carried`` stands for all of a user's earlier sessions.
    """
    per_user = Window.partitionBy(user).orderBy(bucket)
    sessions = F.coalesce("carried", "starts") if "carried" in buckets.columns else F.col("starts")
    return (
        buckets.withColumn("before_ts", F.lag("last_ts").over(per_user))
        .withColumn("before_gap", _gap_minutes(F.col("first_ts"), F.col("before_ts")))
        .withColumn("starts", (F.col("before_ts").isNull() | (F.col("before_gap") > gap_minutes)).cast("int"))
        .withColumn(
            "session_no", F.sum(sessions).over(per_user.rowsBetween(Window.unboundedPreceding, Window.currentRow))
        )
    )


def sessionize(
    events: DataFrame,
    user: str = "user_id",
    ts: str = "event_ts",
    order: tuple[str, ...] = ("event_id", "received_ts"),
    gap_minutes: int = SESSION_GAP_MINUTES,
    earlier: DataFrame | None = None,
) -> DataFrame:
    """Add ``prev_ts``, ``gap_min``, ``new_session`` and ``session_no``.

    One output row per input row; rows are not deduplicated.  Events are
    ordered by ``ts`` then the ``order`` columns.  ``gap_min`` is the whole
    second difference to the previous event in minutes; a session starts when
    it is NULL or strictly over ``gap_minutes``.

    ``earlier`` continues the numbering of events that come before all of
    ``events``: one row per user with their ``last_ts`` and ``session_no``.
    """
    base = events.withColumn("_bucket", F.floor(epoch_seconds(F.col(ts)) / F.lit(gap_minutes * 60)))
    times = base.groupBy(user, "_bucket").agg(F.min(ts).alias("first_ts"), F.max(ts).alias("last_ts"))
    if earlier is not None:
        before_all = F.lit(-(1 << 62)).alias("_bucket")
        carried = earlier.select(user, before_all, F.col("last_ts").alias("first_ts"), "last_ts", F.col("session_no").alias("carried"))
        times = times.unionByName(carried, allowMissingColumns=True)
    numbered = number_buckets(times, user, "_bucket", gap_minutes).select(
        user, "_bucket", F.struct("before_ts", "before_gap", "starts", "session_no").alias("_at")
    )
    local = Window.partitionBy(user, "_bucket").orderBy(ts, *order)
    placed = base.withColumn("_prev", F.lag(ts).over(local)).join(numbered, [user, "_bucket"])
    first = F.col("_prev").isNull()
    return placed.select(
        *[F.col(c) for c in events.columns],
        F.when(first, F.col("_at.before_ts")).otherwise(F.col("_prev")).alias("prev_ts"),
        F.when(first, F.col("_at.before_gap")).otherwise(_gap_minutes(F.col(ts), F.col("_prev"))).alias("gap_min"),
        F.when(first, F.col("_at.starts")).otherwise(F.lit(0)).alias("new_session"),
        F.col("_at.session_no").alias("session_no"),
    )


def click_sessions(
    clicks: DataFrame, gap_minutes: int = SESSION_GAP_MINUTES, earlier: DataFrame | None = None
) -> DataFrame:
    """Human clicks numbered into sessions, one row per event (see :func:`sessionize`)."""
    return sessionize(human_clicks(clicks), gap_minutes=gap_minutes, earlier=earlier)


def session_summary(sessions: DataFrame) -> DataFrame:
    """One row per (user, session) with its span, size and cart/purchase flags."""
    et = F.lower(F.trim(F.col("event_type")))
    return sessions.groupBy("user_id", "session_no").agg(
        F.min("event_ts").alias("session_start"),
        F.max("event_ts").alias("session_end"),
        F.count(F.lit(1)).alias("events"),
        F.countDistinct("event_id").alias("distinct_events"),
        F.coalesce(F.max((et == "add_to_cart").cast("int")) == 1, F.lit(False)).alias("has_cart"),
        F.coalesce(F.max((et == "purchase").cast("int")) == 1, F.lit(False)).alias("has_purchase"),
    )
