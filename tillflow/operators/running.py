"""Per-key running aggregates that stay parallel under a hot key.

A running total over one key's rows in time order is sequential, and one key
(a shared kiosk account) can hold a large share of all rows.  Rows are cut
into fixed time buckets per key: totals inside each ``(key, bucket)`` run in
parallel, the small per-bucket summaries give each bucket its offset, and a
join on ``(key, bucket)`` (already the partitioning of the rows) adds it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T


def epoch_micros(df: DataFrame, ts: str) -> F.Column:
    """Microseconds since the epoch; naive local times are read as wall
    clock (no zone applied), so the result never depends on the session."""
    if isinstance(df.schema[ts].dataType, T.TimestampNTZType):
        return F.expr(f"timestampdiff(MICROSECOND, TIMESTAMP_NTZ'1970-01-01 00:00:00', `{ts}`)")
    return F.unix_micros(F.col(ts))


def prior_totals(
    df: DataFrame,
    key: str,
    ts: str,
    sums: Sequence[str],
    bucket_seconds: int = 7 * 86400,
) -> DataFrame:
    """Add, per row, totals over the same key's earlier rows.

    Rows with an equal ``ts`` do not count as earlier than each other.  Adds ``prior_count``, ``prior_<c>`` for each
    column in ``sums`` (NULLs ignored) and ``prior_ts`` (latest earlier time,
    NULL for the first).  ``ts`` may be a timestamp with or without zone.
    Rows with a NULL key have no history.
    """
    unknown = df.where(F.col(key).isNull()).select(
        "*",
        F.lit(0).cast("long").alias("prior_count"),
        *[F.lit(None).cast(df.schema[c].dataType).alias(f"prior_{c}") for c in sums],
        F.lit(None).cast(df.schema[ts].dataType).alias("prior_ts"),
    )
    df = df.where(F.col(key).isNotNull())
    micros = epoch_micros(df, ts)
    bucket = F.floor(micros / F.lit(bucket_seconds * 1_000_000)).cast("long")
    base = df.withColumn("_b", bucket)
    # Rows sharing a time are not earlier than each other: aggregate per time first.
    per_ts = base.groupBy(key, "_b", ts).agg(
        F.count(F.lit(1)).alias("_n"), *[F.sum(c).alias(f"_s_{c}") for c in sums]
    )
    w = Window.partitionBy(key, "_b").orderBy(ts).rowsBetween(Window.unboundedPreceding, -1)
    local = per_ts.select(
        key,
        "_b",
        ts,
        F.coalesce(F.sum("_n").over(w), F.lit(0)).alias("_ln"),
        *[F.sum(f"_s_{c}").over(w).alias(f"_l_{c}") for c in sums],
        F.max(ts).over(w).alias("_lprev"),
    )
    bw = Window.partitionBy(key).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    buckets = (
        per_ts.groupBy(key, "_b")
        .agg(F.sum("_n").alias("_bn"), *[F.sum(f"_s_{c}").alias(f"_bs_{c}") for c in sums], F.max(ts).alias("_bmax"))
        .select(
            key,
            "_b",
            F.coalesce(F.sum("_bn").over(bw), F.lit(0)).alias("_on"),
            *[F.sum(f"_bs_{c}").over(bw).alias(f"_o_{c}") for c in sums],
            F.max("_bmax").over(bw).alias("_oprev"),
        )
    )
    totals = local.join(buckets, [key, "_b"])
    out = totals.select(
        key,
        "_b",
        ts,
        (F.col("_on") + F.col("_ln")).alias("prior_count"),
        *[
            F.when(F.col(f"_o_{c}").isNull(), F.col(f"_l_{c}"))
            .when(F.col(f"_l_{c}").isNull(), F.col(f"_o_{c}"))
            .otherwise(F.col(f"_o_{c}") + F.col(f"_l_{c}"))
            .alias(f"prior_{c}")
            for c in sums
        ],
        F.coalesce(F.col("_lprev"), F.col("_oprev")).alias("prior_ts"),
    )
    known = base.join(out, [key, "_b", ts]).drop("_b")
    return known.unionByName(unknown.select(*known.columns))
