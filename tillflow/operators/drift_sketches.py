"""Drift scores from stored quantile sketches instead of the values themselves.

A sketch summarises any number of values in under 100 KB, and sketches of parts
merge into that of the whole.  Kept per month, they score a new month against
years of history without reading that history again.

With ``SKETCH_SIZE`` a share of values at or below an edge is off by less than
0.001 in 99 of 100 cases, and so are the ranks of the decile edges.  The score has the
formula of :mod:`tillflow.operators.drift`.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillflow.operators.drift import DECILES, SHARE_FLOOR

SKETCH_SIZE = 4096


def value_sketches(values: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Per key a sketch of the non-NULL ``value``s, the rows and the NULLs among them."""
    return values.groupBy(*keys).agg(
        F.kll_sketch_agg_double(F.col("value").cast("double"), F.lit(SKETCH_SIZE)).alias("sketch"),
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("value").isNull()).alias("nulls"),
    )


def merge_sketches(sketches: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Sketches of parts put together per key."""
    return sketches.groupBy(*keys).agg(
        F.kll_merge_agg_double("sketch", F.lit(SKETCH_SIZE)).alias("sketch"),
        F.sum("rows").alias("rows"),
        F.sum("nulls").alias("nulls"),
    )


def _bin_shares(edges: Sequence[float]) -> Column:
    """Share of all rows in each bin between ``edges``, that of NULLs last."""
    known = F.col("rows") - F.col("nulls")
    if edges:
        upto = F.kll_sketch_get_rank_double("sketch", F.array(*[F.lit(float(e)) for e in edges]))
        upto = F.when(known > 0, upto).otherwise(F.array_repeat(F.lit(1.0), len(edges)))
    else:
        upto = F.array().cast("array<double>")
    above = F.concat(upto, F.array(F.lit(1.0)))
    below = F.concat(F.array(F.lit(0.0)), upto)
    shares = F.zip_with(above, below, lambda a, b: (a - b) * known / F.col("rows"))
    return F.concat(shares, F.array(F.col("nulls") / F.col("rows")))


def sketched_psi(baseline: DataFrame, current: DataFrame, keys: Sequence[str]) -> DataFrame:
    """PSI of every ``current`` sketch against the merged ``baseline`` sketches of its key.

    Returns the columns of ``current`` other than the sketch and its counts, the distinct
    decile ``edges`` and ``psi``, which is NULL for keys without a baseline.  Only the
    edges, nine numbers a key, pass through the driver, so keys should be few, such as
    monitored columns.
    """
    whole = merge_sketches(baseline, keys)
    deciles = F.kll_sketch_get_quantile_double("sketch", F.array(*[F.lit(i / 10) for i in DECILES]))
    found = whole.select(*keys, F.when(F.col("rows") > F.col("nulls"), deciles).alias("edges")).collect()
    shares = F.lit(None).cast("array<double>")
    edges = F.lit(None).cast("array<double>")
    for row in found:
        cuts = sorted(set(row["edges"] or []))
        same = F.lit(True)
        for key in keys:
            same = same & F.col(key).eqNullSafe(F.lit(row[key]))
        shares = F.when(same, _bin_shares(cuts)).otherwise(shares)
        edges = F.when(same, F.array(*[F.lit(c) for c in cuts]).cast("array<double>")).otherwise(edges)

    base = whole.select(*[F.col(k).alias(f"_base_{k}") for k in keys], shares.alias("_expected"))
    same_key = F.lit(True)
    for key in keys:
        same_key = same_key & F.col(key).eqNullSafe(F.col(f"_base_{key}"))

    def term(expected: Column, actual: Column) -> Column:
        b, c = F.greatest(expected, F.lit(SHARE_FLOOR)), F.greatest(actual, F.lit(SHARE_FLOOR))
        return (c - b) * F.log(c / b)

    terms = F.zip_with("_expected", "_actual", term)
    kept = [c for c in current.columns if c not in ("sketch", "rows", "nulls")]
    return (
        current.select(*kept, edges.alias("edges"), shares.alias("_actual"))
        .join(base, same_key, "left")
        .select(*kept, "edges", F.aggregate(terms, F.lit(0.0), lambda total, t: total + t).alias("psi"))
    )
