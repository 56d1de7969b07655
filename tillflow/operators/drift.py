"""Population stability index (PSI) and drift alerting.

Values come in long form: key columns (for example job and feature), a
``side`` column naming the baseline or a current period, and ``value``.

Bin edges are the distinct baseline deciles.  The p-th decile is the smallest
value with at least a share p of the non-NULL baseline values at or below it
(the value of rank ceil(p * n)).  A value's bin is the number of edges
strictly below it; NULL has its own bin.  With baseline and current shares b
and c of a bin, each floored at 0.0001, PSI = sum over bins filled on either
side of (c - b) * ln(c / b).  PSI is NULL when either side has no rows.
"""

from __future__ import annotations

import datetime as dt
import math
from collections.abc import Sequence

from pyspark import StorageLevel

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillflow.functions import band

DECILES = tuple(range(1, 10))  # p = i / 10
SHARE_FLOOR = 1e-4
ALERT_LEVEL = 0.2
QUANTILE_RANGES = 32  # at least; more for over 100,000 distinct values a range
RANGE_ROWS = 100_000
MOST_RANGES = 1000
APPROX_ACCURACY = 10_000


def _key_schema(df: DataFrame, keys: Sequence[str]) -> list[T.StructField]:
    return [T.StructField(k, df.schema[k].dataType) for k in keys]


def exact_quantiles(
    df: DataFrame, keys: Sequence[str], value: str = "value", tenths: Sequence[int] = DECILES
) -> dict[tuple, list[float]]:
    """Exact quantiles ``value`` of rank ceil(i/10 * n) per key, distributed.

    Values are reduced to (key, value, count) rows, cut into value ranges per key, whose
    number grows with the values, using approximate quantiles, and counted per range.  From the range totals (a bounded table) the driver
    knows which range holds each wanted rank; a running count inside just
    those ranges, in parallel, finds the exact values.  No task ever sorts a
    whole key.
    """
    keys = list(keys)
    spark = df.sparkSession
    vals = df.where(F.col(value).isNotNull()).select(*keys, F.col(value).cast("double").alias("v"))
    counts = vals.groupBy(*keys, "v").agg(F.count(F.lit(1)).alias("c")).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return _exact_from_counts(spark, df, keys, counts, tenths)
    finally:
        counts.unpersist()


def _exact_from_counts(spark, df, keys, counts, tenths) -> dict[tuple, list[float]]:
    ranges = min(MOST_RANGES, max(QUANTILE_RANGES, counts.count() // RANGE_ROWS))
    qs = [i / ranges for i in range(1, ranges)]
    edge_rows = counts.groupBy(*keys).agg(
        F.percentile_approx("v", qs, APPROX_ACCURACY).alias("edges"), F.sum("c").alias("n")
    ).collect()
    if not edge_rows:
        return {}
    edge_df = spark.createDataFrame(
        [(*[r[k] for k in keys], sorted(set(r["edges"])), int(r["n"])) for r in edge_rows],
        T.StructType(
            _key_schema(df, keys)
            + [T.StructField("edges", T.ArrayType(T.DoubleType())), T.StructField("n", T.LongType())]
        ),
    )
    ranged = counts.join(F.broadcast(edge_df.drop("n")), keys).withColumn(
        "r", F.size(F.filter("edges", lambda e: e < F.col("v")))
    ).drop("edges")
    totals = ranged.groupBy(*keys, "r").agg(F.sum("c").alias("rc")).collect()
    by_key: dict[tuple, list[tuple[int, int]]] = {}
    for t in totals:
        by_key.setdefault(tuple(t[k] for k in keys), []).append((int(t["r"]), int(t["rc"])))
    n_of = {tuple(r[k] for k in keys): int(r["n"]) for r in edge_rows}
    wanted = []  # (key..., r, local rank, tenth)
    for key, ranges in by_key.items():
        ranges.sort()
        n = n_of[key]
        for i in tenths:
            rank = -(-i * n // 10)  # ceil(i * n / 10) in integers
            seen = 0
            for r, rc in ranges:
                if seen + rc >= rank:
                    wanted.append((*key, r, rank - seen, i))
                    break
                seen += rc
    if not wanted:
        return {}
    want_df = spark.createDataFrame(
        wanted,
        T.StructType(
            _key_schema(df, keys)
            + [
                T.StructField("r", T.IntegerType()),
                T.StructField("local_rank", T.LongType()),
                T.StructField("tenth", T.IntegerType()),
            ]
        ),
    )
    need = want_df.select(*keys, "r").distinct()
    w = Window.partitionBy(*keys, "r").orderBy("v").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    cum = (
        ranged.join(F.broadcast(need), [*keys, "r"])
        .withColumn("hi", F.sum("c").over(w))
        .withColumn("lo", F.col("hi") - F.col("c"))
    )
    found = (
        cum.join(F.broadcast(want_df), [*keys, "r"])
        .where((F.col("local_rank") > F.col("lo")) & (F.col("local_rank") <= F.col("hi")))
        .select(*keys, "tenth", "v")
        .collect()
    )
    out: dict[tuple, dict[int, float]] = {}
    for row in found:
        out.setdefault(tuple(row[k] for k in keys), {})[int(row["tenth"])] = float(row["v"])
    return {k: [v[i] for i in sorted(v)] for k, v in out.items()}


def approx_quantiles(
    df: DataFrame, keys: Sequence[str], value: str = "value", tenths: Sequence[int] = DECILES
) -> dict[tuple, list[float]]:
    """Deciles from Spark's approximate percentile sketch (one pass, bounded
    memory); rank error about 1 / ``APPROX_ACCURACY`` of the count."""
    keys = list(keys)
    qs = [i / 10 for i in tenths]
    rows = (
        df.where(F.col(value).isNotNull())
        .groupBy(*keys)
        .agg(F.percentile_approx(F.col(value).cast("double"), qs, APPROX_ACCURACY).alias("q"))
        .collect()
    )
    return {tuple(r[k] for k in keys): [float(x) for x in r["q"]] for r in rows}


def edges_frame(df: DataFrame, keys: Sequence[str], quantiles: dict[tuple, list[float]]) -> DataFrame:
    """Distinct ascending edges per key as a small DataFrame."""
    rows = [(*k, sorted(set(v))) for k, v in quantiles.items()]
    schema = T.StructType(_key_schema(df, keys) + [T.StructField("edges", T.ArrayType(T.DoubleType()))])
    return df.sparkSession.createDataFrame(rows, schema)


def psi(
    values: DataFrame,
    keys: Sequence[str],
    baseline: str,
    currents: Sequence[str],
    exact: bool = True,
) -> DataFrame:
    """PSI per key and current side against the ``baseline`` side.

    ``values`` has ``keys``, ``side`` and ``value``.  One output row per key
    seen in the input and per side in ``currents``: keys, ``side``, ``edges``
    and ``psi``.  The input is persisted for the few passes it needs (edges,
    then one grouped count of bins over all sides at once); the edges (nine
    per key at most) are broadcast, and the result (keys x sides rows) is
    computed before the input is released.
    """
    keys = list(keys)
    spark = values.sparkSession
    values = values.select(*keys, "side", F.col("value").cast("double").alias("value")).persist(
        StorageLevel.MEMORY_AND_DISK
    )
    try:
        base = values.where(F.col("side") == baseline)
        quant = (exact_quantiles if exact else approx_quantiles)(base, keys)
        edges = edges_frame(values, keys, quant)
        counts = (
            values.join(F.broadcast(edges), keys, "left")
            .withColumn("edges", F.coalesce("edges", F.array().cast("array<double>")))
            .withColumn(
                "bin",
                F.when(F.col("value").isNull(), F.lit(-1)).otherwise(
                    F.size(F.filter("edges", lambda e: e < F.col("value")))
                ),
            )
            .groupBy(*keys, "side", "bin")
            .agg(F.count(F.lit(1)).alias("k"))
            .collect()
        )
    finally:
        values.unpersist()
    # Bin counts are bounded (keys x sides x 11 bins); the formula runs here.
    table: dict[tuple, dict[str, dict[int, int]]] = {}
    for r in counts:
        key = tuple(r[k] for k in keys)
        table.setdefault(key, {}).setdefault(r["side"], {})[int(r["bin"])] = int(r["k"])
    rows = []
    for key, sides in table.items():
        base_counts = sides.get(baseline, {})
        b_total = sum(base_counts.values())
        for side in currents:
            cur = sides.get(side, {})
            c_total = sum(cur.values())
            value = None
            if b_total and c_total:
                value = 0.0
                for bin_ in set(base_counts) | set(cur):
                    b = max(base_counts.get(bin_, 0) / b_total, SHARE_FLOOR)
                    c = max(cur.get(bin_, 0) / c_total, SHARE_FLOOR)
                    value += (c - b) * math.log(c / b)
            rows.append((*key, side, sorted(set(quant.get(key, []))), value))
    schema = T.StructType(
        _key_schema(values, keys)
        + [
            T.StructField("side", T.StringType()),
            T.StructField("edges", T.ArrayType(T.DoubleType())),
            T.StructField("psi", T.DoubleType()),
        ]
    )
    return spark.createDataFrame(rows, schema)


def drift_bands(history: DataFrame) -> DataFrame:
    """Each history row with its green, yellow or red band."""
    return history.withColumn("band", band("psi"))


def max_drift(history: DataFrame) -> DataFrame:
    """Largest PSI over jobs per run time and feature, NULLs ignored."""
    return history.groupBy("run_ts", "feature").agg(F.max("psi").alias("max_psi"))


def drift_alerts(history: DataFrame, at: dt.datetime, limit: float = ALERT_LEVEL) -> DataFrame:
    """Alert state per feature from each job's latest score at or before ``at``.

    ``alerting`` when the largest latest score is strictly over ``limit``,
    else ``error`` when some job's latest score is NULL, else ``ok``; a
    feature with no run by then is ``ok`` with a NULL score.
    """
    features = history.select("feature").distinct()
    upto = history.where(F.col("run_ts") <= F.lit(at).cast("timestamp"))
    latest = upto.groupBy("job", "feature").agg(
        F.max_by(F.struct(F.col("psi").alias("psi")), "run_ts").alias("last")
    )
    per_feature = latest.groupBy("feature").agg(
        F.max("last.psi").alias("latest_psi"),
        F.max(F.col("last.psi").isNull().cast("int")).alias("_has_null"),
    )
    state = (
        F.when(F.col("latest_psi") > limit, "alerting")
        .when(F.col("_has_null") == 1, "error")
        .otherwise("ok")
    )
    return features.join(per_feature, "feature", "left").select(
        "feature", "latest_psi", state.alias("state")
    )


def drift_status(psi_rows: DataFrame, limit: float = ALERT_LEVEL) -> DataFrame:
    """Band and alert flag per PSI row; NULL PSI is an evaluation error and alerts."""
    return psi_rows.withColumns(
        {
            "band": band("psi"),
            "alert": F.col("psi").isNull() | (F.col("psi") > limit),
        }
    )
