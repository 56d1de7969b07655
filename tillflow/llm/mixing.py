"""Mixing sources to target weights with a low-discrepancy schedule.

The mix is a schedule of slots.  Slot i gets the golden-ratio point
``frac((i + 1/2) * phi)``, which falls into one source's share of the unit
interval, so every stretch of the schedule holds the sources in nearly their
target proportions.  Each source's documents are shuffled and cut into blocks
of as many words as its slots take; its first slot takes its first block, and so
on, starting over when the blocks run out.  Small sources have smaller blocks,
so that each source has many slots and comes close to its target.

Everything is a DataFrame expression.  Running totals inside a source are
computed in parallel hash ranges, so one source may hold most documents.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillflow.llm.tables import running_total, stored

WORD = r"[^\x20\x09-\x0D]+"
SLOTS = 1 << 18
# Slots of the smallest source, and the parts of a word that blocks are measured in.
LEAST_SLOTS = 1 << 10
GOLDEN = 0.6180339887498949


def source_targets(
    sizes: DataFrame, weights: Sequence[float] = (5, 2, 1), total_share: float = 1.5, most_passes: float = 2.0
) -> DataFrame:
    """``source``, ``source_no``, ``source_size`` and ``target`` (words to take).

    ``sizes`` has ``source`` and ``size``.  Sources in code-point order, NULL
    last, take the ``weights`` in turn and share ``total_share`` of all words.
    No target exceeds ``most_passes`` times its source; what is cut off is shared
    again by weight.  That is the level L with ``sum(min(cap, L * weight))`` equal
    to the total: sources are capped in the order of ``cap / weight`` until the
    level fits.  One task orders the sources, of which there are few.
    """
    everything = Window.partitionBy()
    by_ratio = everything.orderBy("ratio", "source_no").rowsBetween(Window.unboundedPreceding, -1)
    ahead = lambda c: F.coalesce(F.sum(c).over(by_ratio), F.lit(0.0))
    share = F.element_at(F.array(*map(F.lit, map(float, weights))), (F.col("source_no") % len(weights) + 1).cast("int"))
    return (
        sizes.groupBy("source")
        .agg(F.sum("size").alias("source_size"))
        .withColumn("source_no", F.row_number().over(everything.orderBy(F.asc_nulls_last("source"))) - 1)
        .withColumn("weight", share)
        .withColumn("cap", most_passes * F.col("source_size"))
        .withColumn("ratio", F.col("cap") / F.col("weight"))
        .withColumn("total", total_share * F.sum("source_size").over(everything))
        .withColumn("level", (F.col("total") - ahead("cap")) / (F.sum("weight").over(everything) - ahead("weight")))
        .withColumn("level", F.max(F.when(F.col("ratio") > F.col("level"), F.col("level"))).over(everything))
        .select(
            "source", "source_no", "source_size",
            F.least("cap", F.coalesce(F.col("level") * F.col("weight"), "cap")).alias("target"),
        )
    )


def slot_sources(targets: DataFrame, slots: int) -> DataFrame:
    """``slot`` and ``source_no`` for ``slots`` points of the golden-ratio sequence,
    dealt in proportion to the column ``turns``.

    The unit interval is cut into 1024 cells so that points meet the sources of
    their own cell in an equality join.
    """
    cells = 1024
    order = Window.partitionBy().orderBy("source_no")
    after = F.coalesce(F.sum("turns").over(order.rowsBetween(1, Window.unboundedFollowing)), F.lit(0.0))
    shares = (
        targets.where("turns > 0")
        .withColumn("end", 1 - after / F.sum("turns").over(Window.partitionBy()))
        .withColumn("start", F.lag("end", 1, 0.0).over(order))
        .select("source_no", "start", "end", F.explode(
            F.sequence(F.floor(F.col("start") * cells), F.least(F.floor(F.col("end") * cells), F.lit(cells - 1)))
        ).alias("cell"))
    )
    turn = (F.col("id") + 0.5) * GOLDEN
    points = (
        targets.sparkSession.range(slots)
        .select(F.col("id").alias("slot"), (turn - F.floor(turn)).alias("point"))
        .withColumn("cell", F.floor(F.col("point") * cells))
    )
    return points.join(shares, "cell").where("start <= point and point < end").select("slot", "source_no")


def mix_sources(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
    weights: Sequence[float] = (5, 2, 1), total_share: float = 1.5, most_passes: int = 2,
    slots: int = SLOTS, seed: int = 1,
) -> DataFrame:
    """How many words of each document the mix takes.

    Returns per row: ``id_col``, ``size`` (runs without ASCII white space),
    ``source_size``, ``target`` (see :func:`source_targets`) and ``taken``
    (words taken, repeats counted).  The mix has about ``slots`` slots, and more
    where a source would have fewer than 1024 of its own, so every source misses
    its target by less than a hundredth, besides rounding to whole words.  No document is taken more than ``most_passes`` times; a slot
    beyond that stays empty.  The same input and ``seed`` give the same mix.

    NULL and empty texts have size 0 and nothing is taken.  A NULL source is a
    source of its own.  Repeated rows count as separate documents.  Other columns
    are not read, and an empty table gives an empty result.
    """
    sizes = stored(
        docs.select(
            F.col(id_col).alias("id"),
            F.col(source_col).alias("source"),
            F.coalesce(F.regexp_count(text_col, F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
            F.xxhash64(F.lit(seed), id_col).alias("turn"),
        )
    )
    shares = stored(source_targets(sizes, weights, total_share, most_passes))
    wanted = shares.agg(F.sum("target")).first()[0] or 1.0
    parts = F.col("target") * LEAST_SLOTS
    own_slots = F.greatest(F.lit(LEAST_SLOTS), F.col("target") * slots / wanted)
    targets = stored(
        shares.withColumn("length", F.greatest(F.ceil(parts / own_slots), F.lit(1)))
        .withColumn("turns", parts / F.col("length"))
    )
    turns = targets.agg(F.sum("turns")).first()[0] or 0.0

    length = F.col("length")
    rank = F.row_number().over(Window.partitionBy("source_no").orderBy("slot")) - 1
    blocks = F.ceil(F.col("source_size") * LEAST_SLOTS / length)
    visits = (
        slot_sources(targets, round(turns))
        .withColumn("rank", rank)
        .join(targets.select("source_no", "source_size", "length"), "source_no")
        .where(F.col("rank") < most_passes * blocks)
        .groupBy("source_no", (F.col("rank") % blocks).alias("block"))
        .agg(F.count(F.lit(1)).alias("visits"))
    )

    known = sizes.join(
        targets.withColumnRenamed("source", "of"), F.col("source").eqNullSafe(F.col("of"))
    ).select("id", "size", "turn", "source_no", "source_size", "target", "length")
    placed = running_total(known.where("size > 0"), ["source_no"], ["turn", "id"], "size", "start")
    start, end = F.col("start") * LEAST_SLOTS, (F.col("start") + F.col("size")) * LEAST_SLOTS
    covered = F.least(end, (F.col("block") + 1) * length) - F.greatest(start, F.col("block") * length)
    taken = (
        placed.withColumn("block", F.explode(F.sequence(F.floor(start / length), F.floor((end - 1) / length))))
        .withColumn("covered", covered)
        .join(visits, ["source_no", "block"], "left")
        # Within a source no two documents start at the same word.
        .groupBy("source_no", "start", "id", "size", "source_size", "target")
        .agg(F.sum(F.col("covered") * F.coalesce("visits", F.lit(0))).alias("parts"))
        .withColumn("taken", F.floor(F.col("parts") / LEAST_SLOTS + 0.5))
    )
    columns = [F.col("id").alias(id_col), "size", "source_size", "target"]
    nothing = known.where("size = 0").select(*columns, F.lit(0).cast("long").alias("taken"))
    return taken.select(*columns, "taken").unionByName(nothing)


def mixed_documents(docs: DataFrame, id_col: str = "doc_id", **options) -> DataFrame:
    """The rows of ``docs``, each as often as the mix takes it: ``taken / size``
    rounded to whole documents, so 0 to ``most_passes`` times.  Takes the options
    of :func:`mix_sources`.  Rows that share an id are repeated alike, and documents
    without words are left out."""
    times = (
        mix_sources(docs, id_col, **options)
        .groupBy(F.col(id_col).alias("_id"))
        .agg(F.floor(F.try_divide(F.sum("taken"), F.sum("size")) + 0.5).cast("int").alias("_times"))
        .where("_times > 0")
    )
    return (
        docs.join(times.hint("merge"), docs[id_col].eqNullSafe(times["_id"]))
        .withColumn("_time", F.explode(F.sequence(F.lit(1), F.col("_times"))))
        .select(*[docs[c] for c in docs.columns])
    )
