"""Phrases whose words occur together far more than apart, per language.

A phrase of frequency ``a`` that is cut into a first part of frequency ``l`` and a
rest of frequency ``r`` scores ``2 a / (l + r)`` in millionths, at its worst cut.

Phrases grow from word pairs, best first.  A pair bounds every longer phrase that
starts with it: no such phrase scores above ``2 f(pair) / (f(first word) + f(pair))``,
and the same holds for phrases that end with it and its last word.  Each round takes
the pairs whose bound reaches a threshold and counts the phrases that grow from
them in one pass over the texts.  A language is settled when its wanted number of
phrases score at or above the threshold; every phrase up to there, ties included, is
then known with its exact counts.  Otherwise the threshold falls and more pairs grow.

Which words and pairs take part is passed to the tasks as bit maps of bounded size.
Where two share a bit, a task emits a phrase in vain, and exact counts drop it.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillflow.llm.tables import stored

LONGEST = 4
SCALE = 2_000_000
ROOM = 3
MORE_ROOM = 8
MAX_BITS = 1 << 27
CACHED_WORDS = 1_000_000
NO_LANGUAGE = "und"

# A-Z become a-z; sentence punctuation and line ends become full stops.
_PREPARED = bytes(b + 32 if 65 <= b <= 90 else 46 if b in b".,;:!?\n\x0b\x0c\r" else b for b in range(256))


def _words(text: pa.StringScalar) -> list[bytes]:
    """The text's words, with a full stop between pieces."""
    return text.as_buffer().to_pybytes().translate(_PREPARED).replace(b".", b" . ").split() if text.is_valid else []


def _key(lang: str, word: bytes) -> int:
    """A 64-bit number for a word of a language, never 0."""
    return xxhash.xxh3_64_intdigest(word, xxhash.xxh3_64_intdigest(lang)) or 1


def _word_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        counts: dict[str, Counter] = {}
        for lang, text in zip(batch["lang"].to_pylist(), batch["text"]):
            counts.setdefault(lang, Counter()).update(_words(text))
        for lang, own in counts.items():
            own.pop(b".", None)
            yield pa.RecordBatch.from_pydict({
                "key": np.array([_key(lang, w) for w in own], np.uint64).view(np.int64),
                "lang": [lang] * len(own),
                "word": pa.array(own.keys(), pa.binary()).cast(pa.string()),
                "n": np.fromiter(own.values(), np.int64, len(own)),
            })


def _in_map(values: np.ndarray, bitmap: np.ndarray) -> np.ndarray:
    at = values & np.uint64(8 * len(bitmap) - 1)
    return bitmap[at >> np.uint64(3)] >> (at & np.uint64(7)).astype(np.uint8) & 1 != 0


class _Keys:
    """Numbers of the words of texts, 0 for rare words and between pieces."""

    def __init__(self, frequent: np.ndarray):
        self.frequent = frequent
        self.known: dict[str, dict[bytes, int]] = {}

    def of(self, batch: pa.RecordBatch) -> np.ndarray:
        """All texts of a batch in one row, parted by zeros."""
        parts = [np.zeros(LONGEST, np.uint64)]
        for lang, text in zip(batch["lang"].to_pylist(), batch["text"]):
            words = _words(text)
            known = self.known.setdefault(lang, {b".": 0})
            if len(known) > CACHED_WORDS:
                known.clear()
                known[b"."] = 0
            fresh = [w for w in set(words) if w not in known]
            if fresh:
                keys = np.array([_key(lang, w) for w in fresh], np.uint64)
                keys[~_in_map(keys, self.frequent)] = 0
                known.update(zip(fresh, keys.tolist()))
            parts.append(np.fromiter(map(known.__getitem__, words), np.uint64, len(words)))
            parts.append(parts[0])
        return np.concatenate(parts)


def _pair(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """A number for a pair of words, as :func:`_pair_column` computes it."""
    return a ^ (b << np.uint64(1) | b >> np.uint64(63))


def _pair_column(a: str, b: str) -> F.Column:
    turned = F.shiftleft(b, 1).bitwiseOR(F.shiftrightunsigned(b, 63))
    return F.col(a).bitwiseXOR(turned)


def _bitmap(values: DataFrame, value: F.Column, rows: int) -> np.ndarray:
    """Marks of the low bits of ``value`` in a map that has about 16 bits a row, and
    16 MB at most."""
    bits = min(MAX_BITS, max(1 << 15, 1 << (16 * rows).bit_length()))
    at = value.bitwiseAND(F.lit(bits - 1).cast("long")) + 1
    parts = (
        values.select(at.alias("at"))
        .groupBy(F.bitmap_bucket_number("at").alias("part"))
        .agg(F.bitmap_construct_agg(F.bitmap_bit_position("at")).alias("bits"))
    )
    bitmap = np.zeros((bits // 32768, 4096), np.uint8)
    for row in parts.collect():
        bitmap[row["part"] - 1] = np.frombuffer(row["bits"], np.uint8)
    return bitmap.ravel()


def _pairs(batches: Iterator[pa.RecordBatch], frequent: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Neighbouring frequent words, with their number in the batch."""
    keys = _Keys(frequent)
    for batch in batches:
        for at in range(0, batch.num_rows, 2000):
            words = keys.of(batch.slice(at, 2000))
            here = np.flatnonzero((words[:-1] != 0) & (words[1:] != 0))
            if len(here):
                code = _pair(words[here], words[here + 1])
                here = here[np.argsort(code, kind="stable")]
                a, b = words[here], words[here + 1]
                first = np.flatnonzero(np.append(True, (a[1:] != a[:-1]) | (b[1:] != b[:-1])))
                yield pa.RecordBatch.from_pydict({
                    "w1": a[first].view(np.int64), "w2": b[first].view(np.int64), "n": np.diff(np.append(first, len(a))),
                })


def _grown(batches: Iterator[pa.RecordBatch], maps: tuple[np.ndarray, ...]) -> Iterator[pa.RecordBatch]:
    """Runs of three and four words that grow from a chosen pair at either end."""
    frequent, pairs, starts, ends = maps
    keys = _Keys(frequent)
    for batch in batches:
        for at in range(0, batch.num_rows, 2000):
            words = keys.of(batch.slice(at, 2000))
            code = _pair(words[:-1], words[1:])
            held = np.flatnonzero((words[:-1] != 0) & (words[1:] != 0))
            held = held[_in_map(code[held], pairs)]
            pair, start, end = (np.zeros(len(code), bool) for _ in range(3))
            pair[held] = True
            start[held] = _in_map(code[held], starts)
            end[held] = _in_map(code[held], ends)
            three = pair[:-1] & pair[1:]
            for length, whole in ((3, three), (4, three[:-1] & three[1:])):
                here = np.flatnonzero(whole & (start[: len(whole)] | end[length - 2 :]))
                own = [words[here + k].view(np.int64) if k < length else np.zeros(len(here), np.int64) for k in range(LONGEST)]
                yield pa.RecordBatch.from_arrays([pa.array(o) for o in own], ["w1", "w2", "w3", "w4"])


def _floor_ratio(times: str, over: str) -> F.Column:
    """``SCALE * times / over`` rounded down, exact beyond 64 bits."""
    return F.expr(f"cast({SCALE} as decimal(7, 0)) * {times} div ({over})")


def _scored(phrases: DataFrame, counts: DataFrame) -> DataFrame:
    """Score, ``l`` and ``r`` of phrases at their worst cut.  Phrases with a part
    that was not counted are left out; they score below the threshold."""
    size = F.size("words")
    cut = phrases.select("lang", "words", "a", F.explode(F.sequence(F.lit(1), size - 1)).alias("k"))
    left = counts.select(F.col("words").alias("first"), F.col("a").alias("l"))
    right = counts.select(F.col("words").alias("rest"), F.col("a").alias("r"))
    return (
        cut.withColumn("first", F.slice("words", F.lit(1), F.col("k")))
        .withColumn("rest", F.slice("words", F.col("k") + 1, size - F.col("k")))
        .join(left, "first")
        .join(right, "rest")
        .groupBy("lang", "words", "a")
        .agg(F.count(F.lit(1)).alias("cuts"), F.min(F.struct(_floor_ratio("a", "l + r").alias("score"), "k", "l", "r")).alias("worst"))
        .where(F.col("cuts") == size - 1)
        .select("lang", "words", "a", "worst.l", "worst.r", "worst.score")
    )


def _not_contained(scored: DataFrame, counts: DataFrame, percent: int) -> DataFrame:
    """Leave out phrases that mostly occur inside a longer one.

    A phrase two words longer is never more frequent than the one between them, so
    only phrases one word longer are looked at."""
    size = F.size("words")
    parts = F.array(F.slice("words", F.lit(1), size - 1), F.slice("words", F.lit(2), size - 1))
    longer = (
        counts.where(size > 2).select("a", F.explode(parts).alias("words"))
        .groupBy("words").agg(F.max("a").alias("longer"))
    )
    return scored.join(longer, "words", "left").where(F.coalesce(100 * F.col("longer") < percent * F.col("a"), F.lit(True)))


def collocations(
    docs: DataFrame, text_col: str = "text", lang_col: str = "lang", most: int = 2000, least: int = 30, percent: int = 80
) -> DataFrame:
    """The ``most`` best phrases of two to four words per language.

    Returns ``lang``, ``rank`` (from 1), ``phrase``, ``a``, ``l``, ``r``, ``n`` (words of the
    language) and ``score``, by descending score, then descending ``a``, then phrase.

    Words are runs without spaces and tabs, with A-Z in lower case; phrases don't
    cross sentence punctuation or line ends.  A phrase needs ``least`` occurrences,
    overlapping ones included, and is left out when ``percent`` of them or more lie
    inside one longer phrase.  NULL and empty texts have no words; a NULL language
    counts as ``und``.  Repeated rows count each time.  An empty table has no phrases.
    Two words of a language share a number, and then their counts, with a chance of
    one in three thousand among 100 million different words.
    """
    texts = docs.select(F.col(text_col).alias("text"), F.coalesce(lang_col, F.lit(NO_LANGUAGE)).alias("lang"))
    words = stored(
        texts.mapInArrow(_word_counts, "key long, lang string, word string, n long")
        .groupBy("key")
        .agg(F.first("lang").alias("lang"), F.first("word").alias("word"), F.sum("n").alias("a"))
    )
    totals = words.groupBy("lang").agg(F.sum("a").alias("n"))
    common = words.where(F.col("a") >= least)
    frequent = _bitmap(common, F.col("key"), common.count())

    pairs = stored(
        texts.mapInArrow(lambda batches: _pairs(batches, frequent), "w1 long, w2 long, n long")
        .groupBy("w1", "w2").agg(F.sum("n").alias("a")).where(F.col("a") >= least)
        .join(common.select(F.col("key").alias("w1"), "lang", F.col("a").alias("l")), "w1")
        .join(common.select(F.col("key").alias("w2"), F.col("a").alias("r")), "w2")
        .withColumn("score", _floor_ratio("a", "l + r"))
    )
    pair_map = _bitmap(pairs, _pair_column("w1", "w2"), pairs.count())
    short = common.select("lang", F.array("key").alias("words"), "a").unionByName(
        pairs.select("lang", F.array("w1", "w2").alias("words"), "a")
    )
    best = Window.partitionBy("lang").orderBy(F.desc("score"))
    open_pairs, room, settled = pairs, ROOM * most, None
    while True:
        # The score of the pair at place ``room``; 0 where a language has fewer pairs.
        thresholds = stored(
            open_pairs.select("lang", "score", F.row_number().over(best).alias("place")).where(F.col("place") <= room)
            .groupBy("lang").agg(F.when(F.count(F.lit(1)) < room, 0).otherwise(F.min("score")).alias("threshold"))
        )
        frontier = open_pairs.join(F.broadcast(thresholds), "lang")
        starts = frontier.where(_floor_ratio("a", "l + a") >= F.col("threshold"))
        ends = frontier.where(_floor_ratio("a", "r + a") >= F.col("threshold"))
        maps = (
            frequent, pair_map,
            _bitmap(starts, _pair_column("w1", "w2"), starts.count()), _bitmap(ends, _pair_column("w1", "w2"), ends.count()),
        )
        places = ["w1", "w2", "w3", "w4"]
        grown = (
            texts.mapInArrow(lambda batches, maps=maps: _grown(batches, maps), "w1 long, w2 long, w3 long, w4 long")
            .groupBy(*places).agg(F.count(F.lit(1)).alias("a")).where(F.col("a") >= least)
            .join(common.select(F.col("key").alias("w1"), "lang"), "w1")
            .select("lang", F.filter(F.array(*places), lambda w: w != 0).alias("words"), "a")
        )
        counts = stored(short.unionByName(grown))
        known = _scored(counts.where(F.size("words") > 1), counts).join(F.broadcast(thresholds), "lang")
        kept = stored(_not_contained(known.where(F.col("score") >= F.col("threshold")), counts, percent))
        done = (
            thresholds.join(kept.groupBy("lang").agg(F.count(F.lit(1)).alias("found")), "lang", "left")
            .where((F.col("threshold") == 0) | (F.col("found") >= most)).select("lang")
        )
        fresh = kept.join(F.broadcast(done), "lang", "left_semi")
        settled = fresh if settled is None else settled.unionByName(fresh)
        open_pairs = open_pairs.join(F.broadcast(done), "lang", "left_anti")
        if open_pairs.isEmpty():
            break
        room *= MORE_ROOM

    spelled = (
        settled.select("*", F.posexplode("words").alias("at", "key"))
        .join(common.select("key", "word"), "key")
        .groupBy("lang", "words", "a", "l", "r", "score")
        .agg(F.array_join(F.transform(F.sort_array(F.collect_list(F.struct("at", "word"))), lambda w: w["word"]), " ").alias("phrase"))
    )
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    return (
        spelled.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most)
        .join(F.broadcast(totals), "lang")
        .select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")
    )
