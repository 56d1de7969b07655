"""Helpers shared by the operators: stored intermediate tables, Arrow batches
and running totals that stay parallel under a hot group."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def shared_folder(spark: SparkSession) -> str:
    """A new folder name on the file system that driver and executors share:
    under ``spark.checkpoint.dir``, or the warehouse where that is unset."""
    base = spark.conf.get("spark.checkpoint.dir", None) or spark.conf.get("spark.sql.warehouse.dir")
    return f"{base.rstrip('/')}/tillflow-{uuid.uuid4().hex}"


def remove_at_exit(spark: SparkSession, folder: str) -> None:
    """Have Hadoop delete a folder made by this session when the session ends."""
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    path.getFileSystem(spark._jsc.hadoopConfiguration()).deleteOnExit(path)


def stored(df: DataFrame) -> DataFrame:
    """Write ``df`` to the shared folder and read it back.

    Later steps then start from files that survive a lost executor, know the
    table's size and read only the columns they need.
    """
    folder = shared_folder(df.sparkSession)
    df.write.parquet(folder)
    remove_at_exit(df.sparkSession, folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def whole_groups(batches: Iterator[pa.RecordBatch], keys: Sequence[str]) -> Iterator[pa.Table]:
    """Regroup sorted batches so that no run of equal ``keys`` (integer columns)
    is cut.  Memory is bounded by a batch plus the largest run."""
    rest: pa.Table | None = None
    for batch in batches:
        table = pa.Table.from_batches([batch])
        table = pa.concat_tables([rest, table]) if rest is not None else table
        if not table.num_rows:
            continue
        starts = run_starts(table, keys)
        cut = int(starts[-1])
        if cut:
            yield table.slice(0, cut)
        rest = table.slice(cut)
    if rest is not None and rest.num_rows:
        yield rest


def run_starts(table: pa.Table, keys: Sequence[str]) -> np.ndarray:
    """Row numbers at which a new run of equal keys begins."""
    new = np.zeros(table.num_rows, bool)
    new[0] = True
    for key in keys:
        values = table[key].to_numpy()
        new[1:] |= values[1:] != values[:-1]
    return np.flatnonzero(new)


def running_total(
    df: DataFrame, group: Sequence[str], order: Sequence[str], value: str, name: str, parts: int = 1024,
    cut: F.Column | None = None,
) -> DataFrame:
    """Add ``name``: the sum of ``value`` over the rows ahead of each row in its
    group, in the order of the columns ``order``, of which the first
    is a 64-bit hash unless ``cut`` is given.

    The order is cut into ``parts`` equal hash ranges per group.  Ranges are
    summed in parallel and joined back with the totals ahead of them, so one
    group may hold most rows.  ``cut`` replaces the hash ranges by integers that
    ascend with ``order``.  ``df`` is read twice and should be stored.
    """
    if cut is None:
        cut = F.shiftrightunsigned(order[0], 64 - (parts - 1).bit_length())
    keyed = df.withColumn("_part", cut)
    ahead = Window.partitionBy(*group).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    parts_ahead = (
        keyed.groupBy(*group, "_part")
        .agg(F.sum(value).alias("_sum"))
        .select(*group, "_part", F.coalesce(F.sum("_sum").over(ahead), F.lit(0)).alias("_ahead"))
    )
    within = Window.partitionBy(*group, "_part").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    return (
        keyed.withColumn("_within", F.coalesce(F.sum(value).over(within), F.lit(0)))
        .join(parts_ahead, [*group, "_part"])
        .withColumn(name, F.col("_ahead") + F.col("_within"))
        .drop("_part", "_within", "_ahead")
    )


def ranked(df: DataFrame, value: str, tie: str, name: str, part_rows: int = 100_000) -> DataFrame:
    """Add ``name``: each row's place by descending ``value`` and ascending ``tie``,
    from 1.  ``df`` is read several times and should be stored; ``value`` has no NULLs.

    Approximate quantiles cut the values into ranges that are ranked in parallel.
    Their number grows with the table up to 10,000; rows of one value share a range.
    """
    parts = min(10_000, max(64, df.count() // part_rows))
    shares = [i / parts for i in range(1, parts)]
    edges = df.agg(F.percentile_approx((-F.col(value)).cast("double"), shares, 100 * parts).alias("e")).first()["e"]
    splits = [float("-inf"), *sorted(set(edges or [0.0])), float("inf")]
    keyed = Bucketizer(splits=splits, inputCol="_value", outputCol="_cut").transform(
        df.withColumn("_value", (-F.col(value)).cast("double"))
    )
    placed = running_total(keyed.withColumn("_row", F.lit(1)), [], ["_value", tie], "_row", name, cut=F.col("_cut").cast("int"))
    return placed.withColumn(name, F.col(name) + 1).drop("_value", "_cut", "_row")


def text_bytes(texts: pa.Array, most: int = 4_000_000) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """The UTF-8 bytes of consecutive whole texts in chunks of about ``most``
    bytes: number of the first text, the bytes, and where each text ends in them.
    NULL is an empty text; a longer text is a chunk of its own."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    at = 0
    while at < len(texts):
        to = max(at + 1, int(np.searchsorted(offsets, offsets[at] + most, "right")) - 1)
        yield at, data[offsets[at] : offsets[to]], offsets[at + 1 : to + 1] - offsets[at]
        at = to


def per_batch(
    function: Callable[..., dict], columns: Sequence[str], schema: str, *args, prepare: Callable | None = None
) -> Callable:
    """Wrap ``function(*column arrays, *args) -> {name: values}`` for
    ``mapInArrow``; the result's columns follow ``schema``.  With ``prepare``,
    each task calls ``prepare(*args)`` once and passes its result instead."""
    from pyspark.sql.pandas.types import to_arrow_schema
    from pyspark.sql.types import _parse_datatype_string

    arrow = to_arrow_schema(_parse_datatype_string(schema))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        state = (prepare(*args),) if prepare else args
        for batch in batches:
            if batch.num_rows:
                result = function(*(batch[c] for c in columns), *state)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(result[f.name], f.type) for f in arrow], schema=arrow
                )

    return run
