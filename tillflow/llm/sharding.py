"""Sharding in the order of a Hilbert curve over document metadata.

Metadata columns are quantised to 16 levels each.  Every combination of levels
is a cell, cells are visited along a Hilbert curve, and the ordered documents
are cut into shards of equal row counts.  Neighbours on the curve are close in
every dimension, so each shard covers a narrow range of each column and readers
can skip files on any of them.

Everything is a DataFrame expression.  The curve is computed once per cell, and
places inside a cell come from parallel hash ranges, so one cell may hold most
documents.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillflow.llm.tables import running_total, stored

BITS = 4
LEVELS = 1 << BITS


def hilbert_index(coordinates: Sequence[str], bits: int = BITS) -> F.Column:
    """Place on the Hilbert curve of the integer columns ``coordinates``, each of
    ``bits`` bits, by Skilling's transform (2004).

    A fold over bits and dimensions exchanges or inverts low bits, a second one
    applies the Gray code, and the bits are then interleaved.
    """
    n = len(coordinates)
    steps = ", ".join(
        f"named_struct('q', {1 << bit}, 'i', {i})" for bit in range(bits - 1, 0, -1) for i in range(n)
    )
    unfolded = f"""aggregate(array({steps}), array({", ".join(f"int({c})" for c in coordinates)}), (x, s) ->
        transform(x, (v, k) -> CASE
            WHEN (x[s.i] & s.q) <> 0 THEN IF(k = 0, v ^ (s.q - 1), v)
            WHEN k = 0 OR k = s.i THEN v ^ ((x[0] ^ x[s.i]) & (s.q - 1))
            ELSE v END))"""
    gray = f"""aggregate({unfolded}, array_repeat(0, 0), (done, v) ->
        array_append(done, IF(size(done) = 0, v, v ^ done[size(done) - 1])))"""
    bit_list = ", ".join(str(1 << bit) for bit in range(bits - 1, -1, -1))
    flip = f"aggregate(array({bit_list}), 0, (t, q) -> IF(q > 1 AND (x[{n - 1}] & q) <> 0, t ^ (q - 1), t))"
    interleaved = f"""aggregate(array({bit_list}), 0L, (h, q) ->
        aggregate(x, h, (g, v) -> g * 2 + IF(((v ^ {flip}) & q) <> 0, 1, 0)))"""
    return F.expr(f"transform(array({gray}), x -> {interleaved})[0]")


def level_cuts(df: DataFrame, column: str) -> list:
    """Up to 15 ascending values that cut ``column`` into levels of about equal
    row counts.

    Numbers are compared by a logarithm in steps of a sixteenth, which bounds how
    many distinct values one task orders.  Text columns should be categories.
    """
    total = Window.partitionBy()
    ahead = F.sum("n").over(total.orderBy("value")) - F.col("n") / 2
    cuts = (
        df.select(_measure(df, column).alias("value"))
        .where("value is not null")
        .groupBy("value")
        .agg(F.count(F.lit(1)).alias("n"))
        .withColumn("level", F.floor(LEVELS * ahead / F.sum("n").over(total)))
        .groupBy("level")
        .agg(F.min("value").alias("value"))
    )
    return sorted(r["value"] for r in cuts.where("level > 0").collect())


def _measure(df: DataFrame, column: str) -> F.Column:
    if isinstance(df.schema[column].dataType, T.NumericType):
        return F.floor(16 * F.log2(F.greatest(F.col(column), F.lit(0)) + 1))
    return F.col(column).cast("string")


def hilbert_shards(
    df: DataFrame, dimensions: Sequence[str], shards: int, id_col: str = "doc_id"
) -> DataFrame:
    """``df`` with ``curve`` (the cell's place on the curve), ``shard`` (0 to
    ``shards - 1``) and ``slot`` (place in the shard, from 0).

    Shard row counts differ by one at most.  NULLs share the lowest level of a
    dimension.  Inside a cell, rows are ordered by a hash of ``id_col``, so equal
    input gives equal shards; rows that repeat an id lie next to each other.
    Columns of ``df`` named like a result are replaced.  With fewer rows than
    shards, some shards stay empty.  ``df`` is read several times.
    """
    level = lambda c: sum(
        (F.coalesce((_measure(df, c) >= F.lit(cut)).cast("int"), F.lit(0)) for cut in level_cuts(df, c)), F.lit(0)
    )
    cell = sum((level(c) * LEVELS**k for k, c in enumerate(dimensions)), F.lit(0))
    placed = df.drop("curve", "shard", "slot").select(
        "*", cell.cast("int").alias("_cell"), F.xxhash64(id_col).alias("_turn"), F.lit(1).alias("_one")
    )
    everything = Window.partitionBy()
    coordinates = [f"(_cell div {LEVELS**k}) % {LEVELS}" for k in range(len(dimensions))]
    cells = stored(
        placed.groupBy("_cell")
        .agg(F.count(F.lit(1)).alias("_n"))
        .withColumn("curve", hilbert_index(coordinates))
        .withColumn("_before", F.sum("_n").over(everything.orderBy("curve")) - F.col("_n"))
        .withColumn("_total", F.sum("_n").over(everything))
        .drop("_n")
    )
    rank = F.col("_before") + F.col("_inside")
    return (
        running_total(placed, ["_cell"], ["_turn", id_col], "_one", "_inside")
        .join(cells, "_cell")
        .withColumn("shard", F.expr(f"int((_before + _inside) * {shards} div _total)"))
        # A shard's first row is the smallest rank that the line above sends to it.
        .withColumn("slot", rank - F.expr(f"(shard * _total + {shards - 1}) div {shards}"))
        .drop("_cell", "_turn", "_one", "_inside", "_before", "_total")
    )


def sharded_files(df: DataFrame, dimensions: Sequence[str], shards: int, id_col: str = "doc_id") -> DataFrame:
    """:func:`hilbert_shards`, laid out so that writing gives each task whole
    shards in curve order."""
    found = hilbert_shards(df, dimensions, shards, id_col)
    return found.repartitionByRange(shards, "shard").sortWithinPartitions("shard", "slot")
