"""Importance resampling against the same sums in plain Python."""

import hashlib
import math
import re
import zlib
from collections import Counter

import numpy as np
import pytest

from tillflow.llm import resampling
from tillflow.llm.tables import ranked


def features(text, longest):
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+", lower)
    return [" ".join(words[i : i + n]) for n in range(1, longest + 1) for i in range(len(words) - n + 1)]


def plainly(docs, target, longest, percent, seed, least):
    def bucket(feature):
        return zlib.crc32(feature.encode()) % 10000

    s = Counter(bucket(f) for _, t in docs for f in features(t, longest))
    t = Counter(bucket(f) for text in target for f in features(text, longest))
    total_s, total_t = sum(s.values()), sum(t.values())
    rows = []
    for key, text in docs:
        own = features(text, longest)
        weight = sum(
            math.floor(1000 * math.log((t[b] + 1) * (total_s + 10000) / ((s[b] + 1) * (total_t + 10000))))
            for b in map(bucket, own)
        )
        h = int(hashlib.sha256(f"{seed}:{key}".encode()).hexdigest()[:8], 16)
        rows.append((key, len(own), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))))
    pool = sorted((r for r in rows if r[1] >= least), key=lambda r: (-r[3], r[0]))
    rank = {r[0]: i for i, r in enumerate(pool[: percent * len(pool) // 100], 1)}
    return sorted((*r, rank.get(r[0])) for r in rows)


@pytest.mark.parametrize("longest", [1, 2])
def test_equals_plain_sums(spark, sf0001, longest):
    docs = spark.read.parquet(f"{sf0001}/documents.parquet").select("doc_id", "text")
    odd = [(-1, None), (-2, ""), (-3, "..."), (-4, "É é 日本 Zz 1a_b\x00c"), (-5, "word " * 30000), (-6, "word " * 30000)]
    docs = docs.unionByName(spark.createDataFrame(odd, "doc_id long, text string"))
    target = spark.read.parquet(f"{sf0001}/benchmark.parquet")
    weights = resampling.importance_weights(docs, target, longest=longest)
    got = resampling.resample(weights, percent=30, seed=5).select("doc_id", "n_features", "weight", "score", "rank")
    want = plainly(list(map(tuple, docs.collect())), [r["text"] for r in target.collect()], longest, 30, 5, 20)
    assert sorted(map(tuple, got.collect())) == want


def test_rows_without_id_repeats_and_empty_tables(spark):
    text = "one two three " * 10
    docs = spark.createDataFrame([(1, text, 9), (1, text, 9), (None, text, 9)], "doc_id long, text string, score int")
    target = spark.createDataFrame([("two",), (None,)], "text string")
    weights = resampling.importance_weights(docs, target)
    rows = resampling.resample(weights, percent=100, seed=1).collect()
    assert sorted(r["rank"] or 0 for r in rows) == [0, 1, 2]
    assert len({r["weight"] for r in rows}) == 1
    assert resampling.resample(weights.where("false"), percent=50, seed=1).collect() == []
    assert resampling.importance_weights(docs.where("false"), target.where("false")).collect() == []


def test_bit_planes_equal_a_sum():
    rng = np.random.default_rng(1)
    gains = rng.integers(-30000, 30000, resampling.BUCKETS)
    sliced = resampling.BitSlicedGains(gains)
    for n in (0, 1, 50, 100_000):
        buckets = rng.zipf(1.3, n) % resampling.BUCKETS
        assert sliced.weight(buckets) == gains[buckets].sum()


def test_ranked_is_a_total_order(spark):
    rows = [(int(v), i) for i, v in enumerate(np.random.default_rng(2).integers(-50, 50, 3000))]
    df = spark.createDataFrame(rows, "value long, id long").repartition(5)
    got = {(r["value"], r["id"]): r["place"] for r in ranked(df, "value", "id", "place").collect()}
    assert got == {row: i for i, row in enumerate(sorted(rows, key=lambda r: (-r[0], r[1])), 1)}
