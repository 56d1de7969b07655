"""Importance resampling towards a target distribution, on bit-sliced counts.

Words and runs of words are hashed to 10,000 buckets.  A bucket's gain is how much
more of the target than of the documents falls into it, as the logarithm of the
ratio.  A document's weight is the sum of the gains of its features.  It is
computed from bit planes: plane i of a document marks the buckets whose count has
bit i set, and plane j of the gains those whose gain has bit j set.  The marks that
two planes share count 2^(i + j) each, so the sum over all pairs of planes is exact.
Adding random noise to the weights and keeping the highest scores draws documents in
proportion to exp(weight), without replacement.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillflow.llm.tables import per_batch, ranked, stored

BUCKETS = 10_000
GAIN_SCALE = 1000
CACHED_FEATURES = 1_000_000

# A-Z become a-z; other ASCII bytes than digits and letters separate words.
_WORDS = bytes(
    b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32 for b in range(256)
)


class _Buckets(dict):
    """Bucket of every feature met so far."""

    def __missing__(self, feature: bytes) -> int:
        if len(self) >= CACHED_FEATURES:
            self.clear()
        bucket = self[feature] = zlib.crc32(feature) % BUCKETS
        return bucket

    def of(self, text: pa.StringScalar, longest: int) -> np.ndarray:
        """Buckets of all runs of 1 to ``longest`` words of a text, repeats included."""
        words = text.as_buffer().to_pybytes().translate(_WORDS).split() if text.is_valid else []
        runs = list(map(self.__getitem__, words))
        for n in range(2, longest + 1):
            runs += [self[b" ".join(words[i : i + n])] for i in range(len(words) - n + 1)]
        return np.array(runs, np.int64)


def bucket_counts(texts: DataFrame, text_col: str = "text", longest: int = 1) -> np.ndarray:
    """How many features of all texts fall into each bucket."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buckets, total = _Buckets(), np.zeros(BUCKETS, np.int64)
        for batch in batches:
            for text in batch["text"]:
                total += np.bincount(buckets.of(text, longest), minlength=BUCKETS)
        held = np.flatnonzero(total)
        yield pa.RecordBatch.from_pydict({"bucket": held, "n": total[held]})

    rows = texts.select(F.col(text_col).alias("text")).mapInArrow(count, "bucket long, n long")
    counts = np.zeros(BUCKETS, np.int64)
    for row in rows.groupBy("bucket").agg(F.sum("n").alias("n")).collect():  # 10,000 rows at most
        counts[row["bucket"]] = row["n"]
    return counts


def bucket_gains(source: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Per bucket the logarithm of its share in the target over its share in the
    source, in thousandths rounded down.  One feature is added to every bucket."""
    more_source, more_target = int(source.sum()) + BUCKETS, int(target.sum()) + BUCKETS
    return np.array([
        math.floor(GAIN_SCALE * math.log((t + 1) * more_source / ((s + 1) * more_target)))
        for s, t in zip(source.tolist(), target.tolist())
    ], np.int64)


def _planes(values: np.ndarray) -> np.ndarray:
    """Bit planes of non-negative numbers, from the lowest bit, in 64-bit words."""
    bits = int(values.max(initial=0)).bit_length()
    planes = np.zeros((bits, -(-len(values) // 64) * 8), np.uint8)
    for bit in range(bits):
        packed = np.packbits(values >> bit & 1 != 0, bitorder="little")
        planes[bit, : len(packed)] = packed
    return planes.view(np.uint64)


class BitSlicedGains:
    """Weights of documents from the bit planes of the gains, by sign."""

    def __init__(self, gains: np.ndarray):
        self.signed = [(1, _planes(np.maximum(gains, 0))), (-1, _planes(np.maximum(-gains, 0)))]

    def weight(self, buckets: np.ndarray) -> int:
        """The summed gain of all features in ``buckets``."""
        total = 0
        for i, plane in enumerate(_planes(np.bincount(buckets, minlength=BUCKETS))):
            for sign, gains in self.signed:
                shared = np.bitwise_count(gains & plane).sum(1, dtype=np.int64)
                total += sign * sum(n << (i + j) for j, n in enumerate(shared.tolist()))
        return total


def importance_weights(
    docs: DataFrame, target: DataFrame, id_col: str = "doc_id", text_col: str = "text", target_col: str = "text",
    longest: int = 1,
) -> DataFrame:
    """``id_col``, ``n_features`` and ``weight`` of every row of ``docs``.

    The counts behind the gains cover all texts of both tables.  A NULL or empty
    text has no features and weighs 0.  Repeated rows count and weigh alike, and
    other columns are not read.
    """
    gains = bucket_gains(bucket_counts(docs, text_col, longest), bucket_counts(target, target_col, longest))
    kind = docs.schema[id_col].dataType.simpleString()
    schema = f"id {kind}, n_features long, weight long"

    def weigh(ids: pa.Array, texts: pa.Array, state: tuple[_Buckets, BitSlicedGains]) -> dict:
        buckets, sliced = state
        found = [buckets.of(text, longest) for text in texts]
        return {"id": ids, "n_features": [len(b) for b in found], "weight": [sliced.weight(b) for b in found]}

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    weigh_batches = per_batch(weigh, ["id", "text"], schema, gains, prepare=lambda g: (_Buckets(), BitSlicedGains(g)))
    return rows.mapInArrow(weigh_batches, schema).withColumnRenamed("id", id_col)


def resample(weights: DataFrame, percent: int, seed: int, id_col: str = "doc_id", least_features: int = 20) -> DataFrame:
    """Draw ``percent`` of the documents that have ``least_features`` or more, in
    proportion to exp(weight / 1000) and without replacement.

    Adds ``score``, the weight plus noise that depends on seed and id alone, and
    ``rank``: 1 for the highest score and so on, ties to the smaller id, NULL where
    a document isn't drawn.  Rows without an id have no score and are never drawn.
    Repeated ids are drawn row by row.  ``weights`` comes from
    :func:`importance_weights`.
    """
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.col(id_col).cast("string")).cast("binary"), 256)
    uniform = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / F.lit(4294967296.0)
    noise = F.floor(-GAIN_SCALE * F.log(-F.log(uniform)))
    scored = stored(weights.withColumn("score", F.col("weight") + noise))
    eligible = F.col("score").isNotNull() & (F.col("n_features") >= least_features)
    pool = scored.where(eligible)
    drawn = pool.count() * percent // 100
    placed = ranked(pool, "score", id_col, "rank")
    rest = scored.where(~eligible).withColumn("rank", F.lit(None).cast("long"))
    return placed.withColumn("rank", F.when(F.col("rank") <= drawn, F.col("rank"))).unionByName(rest)
