"""Nearest neighbours by largest inner product with an inverted multi-index.

Vectors are cut into two halves and each half is quantised by its own codebook
(Babenko and Lempitsky, 2012).  A pair of centroids names a cell.  For a query,
the two lists of centroids are sorted by inner product with its halves, and a
heap walks the pairs from the largest sum down until the visited cells hold
enough vectors.  Those are ranked again by the exact inner product.

Queries and cells travel in blocks.  A block of queries meets only blocks with
cells that one of them visits, and each meeting returns its best few.  Equal
vectors are searched once, so copies cannot fill a cell.
"""

from __future__ import annotations

import heapq
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillflow.llm.tables import per_batch, run_starts, stored, whole_groups

SAMPLE = 20_000
CENTROIDS = 64
QUERY_BLOCK = 512
CELL_BLOCK = 8192
VISITED_SHARE = 0.55


def _clean(ids: pa.Array, vectors: pa.Array) -> dict:
    """Vectors as bytes of 64-bit numbers; unusable ones are NULL."""
    packed = []
    for vector in vectors.to_pylist():
        usable = vector and None not in vector
        values = np.array(vector if usable else [], np.float64)
        packed.append(values.tobytes() if usable and np.isfinite(values).all() and values.any() else None)
    return {"vec_id": ids, "vector": packed}


def _codebook(points: np.ndarray, size: int) -> np.ndarray:
    """Centroids by k-means, started from the first distinct points."""
    centroids = np.unique(points, axis=0)
    centroids = centroids[np.random.default_rng(3).permutation(len(centroids))[:size]]
    for _ in range(12):
        nearest = _nearest(points, centroids)
        counts = np.bincount(nearest, minlength=len(centroids))
        sums = np.zeros_like(centroids)
        np.add.at(sums, nearest, points)
        centroids[counts > 0] = sums[counts > 0] / counts[counts > 0, None]
    return centroids


def _nearest(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return np.argmin((centroids**2).sum(1) - 2 * points @ centroids.T, axis=1)


def _visited(first: np.ndarray, second: np.ndarray, counts: np.ndarray, wanted: int) -> Iterator[int]:
    """Cells in the order of the summed inner products ``first[i] + second[j]``
    until they hold ``wanted`` vectors."""
    a, b = np.argsort(-first, kind="stable").tolist(), np.argsort(-second, kind="stable").tolist()
    one, two, held = first.tolist(), second.tolist(), counts.tolist()
    heap = [(-(one[a[0]] + two[b[0]]), 0, 0)]
    while heap and wanted > 0:
        _, i, j = heapq.heappop(heap)
        cell = a[i] * len(b) + b[j]
        if held[cell]:
            wanted -= held[cell]
            yield cell
        if j + 1 < len(b):
            heapq.heappush(heap, (-(one[a[i]] + two[b[j + 1]]), i, j + 1))
        if j == 0 and i + 1 < len(a):
            heapq.heappush(heap, (-(one[a[i + 1]] + two[b[0]]), i + 1, 0))


def nearest_vectors(
    vectors: DataFrame, queries: DataFrame, k: int = 20, id_col: str = "vec_id", vector_col: str = "embedding",
    visited_share: float = VISITED_SHARE,
) -> DataFrame:
    """The ``k`` nearest vectors found for every query: ``query_id``, ``rank`` (from
    1), ``vec_id`` and ``score``, the inner product in double precision.

    ``vectors`` has unique integer ids; ``queries`` has the ids to search for.  A
    vector is not its own neighbour, and equal scores go to the smaller id.
    Vectors that are NULL, all zero, or hold NULL or non-finite numbers take no
    part, nor do those whose length is not the most common one.  All others are
    indexed.  The codebooks are fitted to at most 20,000 distinct vectors.

    ``visited_share`` of the distinct vectors are compared with a query.  The
    default suits embeddings without clusters, whose neighbours lie in many
    cells; clustered ones need far less.
    """
    spark = vectors.sparkSession
    schema = "vec_id long, vector binary"
    usable = stored(
        vectors.select(F.col(id_col).cast("long").alias("vec_id"), F.col(vector_col).alias("vector"))
        .where("vec_id is not null")
        .mapInArrow(per_batch(_clean, ["vec_id", "vector"], schema), schema)
        .where("vector is not null")
    )
    widths = usable.groupBy(F.octet_length("vector").alias("width")).count().orderBy(F.desc("count"), "width")
    found = widths.first()
    out_schema = "query_id long, rank int, vec_id long, score double"
    if not found:
        return spark.createDataFrame([], out_schema)
    width = found["width"] // 8
    usable = usable.where(F.octet_length("vector") == found["width"])

    # k + 1 ids of a vector are enough for any query, which may be one of them.
    turn = F.row_number().over(Window.partitionBy("vector").orderBy("vec_id"))
    distinct = stored(
        usable.withColumn("turn", turn)
        .where(F.col("turn") <= k + 1)
        .groupBy("vector")
        .agg(F.sort_array(F.collect_list("vec_id")).alias("ids"))
    )
    sample = distinct.orderBy(F.xxhash64("vector")).limit(SAMPLE).select("vector").collect()
    points = np.frombuffer(b"".join(bytes(r["vector"]) for r in sample), np.float64).reshape(-1, width)
    half = width // 2
    books = (_codebook(points[:, :half], CENTROIDS), _codebook(points[:, half:], CENTROIDS))
    n_cells = len(books[0]) * len(books[1])

    def cells(vector: pa.Array, ids: pa.Array) -> dict:
        x = np.frombuffer(b"".join(vector.to_pylist()), np.float64).reshape(-1, width)
        return {
            "vector": vector, "ids": ids,
            "cell": _nearest(x[:, :half], books[0]) * len(books[1]) + _nearest(x[:, half:], books[1]),
        }

    schema = "vector binary, ids array<long>, cell int"
    placed = stored(distinct.mapInArrow(per_batch(cells, ["vector", "ids"], schema), schema))
    counts = np.zeros(n_cells, np.int64)
    for row in placed.groupBy("cell").count().collect():
        counts[row["cell"]] = row["count"]
    total = int(counts.sum())
    wanted = min(total, max(int(total * visited_share), 50 * k))
    # Consecutive cells share blocks; a cell larger than a block gets several.
    first_block = np.cumsum(counts) // CELL_BLOCK
    n_blocks = np.maximum(1, -(-counts // CELL_BLOCK))
    first_block += np.cumsum(n_blocks - 1) - (n_blocks - 1)

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, QUERY_BLOCK):
                part = batch.slice(at, QUERY_BLOCK)
                data = b"".join(part["vector"].to_pylist())
                q = np.frombuffer(data, np.float64).reshape(-1, width)
                visits = np.zeros((len(q), n_cells), bool)
                for row, one, two in zip(visits, q[:, :half] @ books[0].T, q[:, half:] @ books[1].T):
                    row[list(_visited(one, two, counts, wanted))] = True
                asked = np.flatnonzero(visits.any(0))
                blocks = {int(first_block[c]) + i for c in asked for i in range(int(n_blocks[c]))}
                yield pa.RecordBatch.from_pydict({
                    "queries": [part["vec_id"].to_numpy().tobytes()], "asking": [data],
                    "visits": [np.packbits(visits).tobytes()], "blocks": pa.array([sorted(blocks)], pa.list_(pa.int64())),
                })

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, ["block"]):
            starts = run_starts(table, ["block"])
            for start, end in zip(starts.tolist(), [*starts[1:].tolist(), table.num_rows]):
                part = table.slice(start, end - start)
                ids = np.full((len(part), k + 1), -1, np.int64)
                for row, own in zip(ids, part["ids"].to_pylist()):
                    row[: len(own)] = own
                yield pa.RecordBatch.from_pydict({
                    "block": part["block"][:1].to_pylist(), "cells": [part["cell"].to_numpy().astype(np.int32).tobytes()],
                    "held": [b"".join(part["vector"].to_pylist())], "ids": [ids.tobytes()],
                })

    def best(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                queries = np.frombuffer(row["queries"], np.int64)
                visits = np.unpackbits(np.frombuffer(row["visits"], np.uint8), count=len(queries) * n_cells)
                cell, ids = np.frombuffer(row["cells"], np.int32), np.frombuffer(row["ids"], np.int64).reshape(-1, k + 1)
                held = np.frombuffer(row["held"], np.float64).reshape(-1, width)
                scores = np.frombuffer(row["asking"], np.float64).reshape(-1, width) @ held.T
                scores[~visits.reshape(len(queries), n_cells)[:, cell].astype(bool)] = -np.inf
                # Ties at the edge stay in: all scores as large as the (k+1)-th are kept.
                edge = np.partition(scores, -min(k + 1, len(cell)), axis=1)[:, -min(k + 1, len(cell))]
                at, of = np.nonzero((scores >= edge[:, None]) & np.isfinite(scores))
                query, score = np.repeat(queries[at], k + 1), np.repeat(scores[at, of], k + 1)
                vec = ids[of].ravel()
                real = (vec >= 0) & (vec != query)
                query, score, vec = query[real], score[real], vec[real]
                order = np.lexsort((vec, -score, query))
                query, score, vec = query[order], score[order], vec[order]
                start = np.flatnonzero(np.append(True, query[1:] != query[:-1]))[: len(query)]
                top = np.arange(len(query)) - np.repeat(start, np.diff(np.append(start, len(query)))) < k
                yield pa.RecordBatch.from_pydict({"query_id": query[top], "vec_id": vec[top], "score": score[top]})

    starts, several = first_block.tolist(), n_blocks.tolist()

    def blocks(vector: pa.Array, ids: pa.Array, cell: pa.Array) -> dict:
        spread = [zlib.crc32(v) for v in vector.to_pylist()]
        return {
            "block": [starts[c] + h % several[c] for c, h in zip(cell.to_pylist(), spread)],
            "cell": cell, "vector": vector, "ids": ids,
        }

    schema = "block long, cell int, vector binary, ids array<long>"
    index = (
        placed.mapInArrow(per_batch(blocks, ["vector", "ids", "cell"], schema), schema)
        .repartition("block")
        .sortWithinPartitions("block")
        .mapInArrow(pack, "block long, cells binary, held binary, ids binary")
    )
    asked = (
        usable.join(queries.select(F.col(id_col).cast("long").alias("vec_id")).distinct(), "vec_id")
        .mapInArrow(ask, "queries binary, asking binary, visits binary, blocks array<long>")
        .withColumn("block", F.explode("blocks"))
        .drop("blocks")
    )
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return (
        asked.join(index, "block")
        .mapInArrow(best, "query_id long, vec_id long, score double")
        .withColumn("rank", rank)
        .where(F.col("rank") <= k)
        .select("query_id", "rank", "vec_id", "score")
    )
