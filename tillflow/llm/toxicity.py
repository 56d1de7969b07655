"""Toxicity by compression distance.

Two zstandard dictionaries are trained, one on ordinary and one on toxic text.
The toxic one holds the passages that set toxic texts apart: byte sequences that
recur in many different toxic texts and hardly ever elsewhere.  A text is cut
into windows, by default one word each, and every window is compressed with both
dictionaries.  The gain is by how many bytes the toxic dictionary does better.
A logistic model over a text's largest gains, fitted to the labelled texts, is
the calibrated threshold.

Windows are widened before compression: each byte becomes two pseudo-random ones that
depend on it and the byte before, so that even a short word is worth referring to
the dictionary for and letter frequencies play no part.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillflow.llm.language import sampled_pieces
from tillflow.llm.tables import per_batch, stored, text_bytes

SHORT_WORDS = (4, 5)  # with the spaces around them
GRAMS = (*SHORT_WORDS, 6, 8)
SHARED = 4
LEAST_TEXTS = 4
CONTRAST = 30
ORIGIN_STEPS = (1, 2, 4, 8)
ONE = 1 << 24
TOXIC_BYTES = 16_384
CALIBRATION_ROWS = 20_000
WINDOW_BYTES = 48
CACHED_WINDOWS = 200_000

_WIDE = np.random.default_rng(5).integers(0, 256, (1 << 16, 2), dtype=np.uint8)


def _widened(data: bytes) -> bytes:
    """Two pseudo-random bytes for every byte and the one before it."""
    own = np.frombuffer(data, np.uint8).astype(np.uint16)
    before = np.append(np.uint16(32), own[:-1])[: len(own)]
    return _WIDE[before << np.uint16(8) | own].tobytes()


@dataclass(frozen=True)
class ToxicityModel:
    """Dictionary contents, and the weights that turn gains into a probability."""

    ordinary: bytes
    toxic: bytes
    weights: tuple[float, ...] = ()


def _grams(text: str) -> tuple[np.ndarray, list[np.ndarray]]:
    """The text's bytes in lower case with single spaces, and per gram length the
    number formed by the bytes from each position, 0 where a word ends inside.  The
    two smallest lengths count whole words only."""
    data = np.frombuffer(f" {' '.join(text.lower().split())} ".encode("utf-8", "replace"), np.uint8)
    space = np.cumsum(data == 32)
    codes = []
    for length in GRAMS:
        n = max(0, len(data) - length + 1)
        own = np.zeros(n, np.int64)
        for k in range(length):
            own = own * 256 + data[k : n + k]
        own[space[length - 2 : n + length - 2] > space[:n]] = 0
        if length in SHORT_WORDS:
            own[(data[:n] != 32) | (data[length - 1 : n + length - 1] != 32)] = 0
        codes.append(own)
    return data, codes


def _origins(texts: pa.Array) -> np.ndarray:
    """Per text a number that copies and most near copies share: the smallest
    hash of its passages of 16 bytes.  Shorter texts are a passage each."""
    found = np.zeros(len(texts), np.uint64)
    for row, data, ends in text_bytes(pc.utf8_lower(texts), 1_000_000):
        # Zeros after each text keep passages from reaching into the next one.
        gap = sum(ORIGIN_STEPS) + 1
        starts = np.append(0, ends[:-1])
        shift = gap * np.arange(len(ends))
        code = np.zeros(len(data) + gap * len(ends), np.uint64)
        code[np.arange(len(data)) + np.repeat(shift, ends - starts)] = data
        for step in ORIGIN_STEPS:
            code[:-step] = code[:-step] * np.uint64(0x9E3779B97F4A7C15 + 2 * step) + code[step:]
        code ^= code >> np.uint64(29)
        code *= np.uint64(0xBF58476D1CE4E5B9)
        code ^= code >> np.uint64(32)
        first = starts + shift
        last = np.maximum(first + 1, ends + shift - gap + 1)
        found[row : row + len(ends)] = np.minimum.reduceat(code, np.column_stack([first, last]).ravel())[::2]
    return found.view(np.int64)


def _gram_counts(texts: pa.Array, toxic: pa.Array, weights: pa.Array) -> dict:
    """Per gram: summed weights of the toxic and of the ordinary texts holding it,
    and marks of the toxic ones.

    A text's mark is one of 64 bits, chosen by its smallest hashed gram, which
    copies and near copies share.  A few bits tell a few different texts from the
    variants of one; larger numbers are left to the weights.
    """
    grams, shares, labels, marks = [], [], [], []
    for text, label, weight in zip(texts.to_pylist(), toxic.to_pylist(), weights.to_pylist()):
        own = np.unique(np.concatenate(_grams(text)[1]))
        own = own[own != 0]
        if not len(own):
            continue
        hashed = own.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
        bit = np.uint64(1) << ((hashed.min() ^ (hashed.min() >> np.uint64(29))) & np.uint64(63))
        marks.append(np.full(len(own), bit if label else 0, np.uint64))
        grams.append(own)
        shares.append(np.full(len(own), weight, np.int64))
        labels.append(np.full(len(own), weight * label, np.int64))
    if not grams:
        return {"gram": [], "toxic_texts": [], "ordinary_texts": [], "marks": []}
    values, shares, labels, marks = map(np.concatenate, (grams, shares, labels, marks))
    order = np.argsort(values, kind="stable")
    values, shares, labels, marks = values[order], shares[order], labels[order], marks[order]
    first = np.flatnonzero(np.append(True, values[1:] != values[:-1]))
    toxic_texts = np.add.reduceat(labels, first)
    return {
        "gram": values[first],
        "toxic_texts": toxic_texts,
        "ordinary_texts": np.add.reduceat(shares, first) - toxic_texts,
        "marks": np.bitwise_or.reduceat(marks, first).view(np.int64),
    }


def _telling_passages(texts: pa.Array, telling: np.ndarray) -> dict:
    """The stretches of each text that are covered by telling grams."""
    found: list[bytes] = []
    for text in texts.to_pylist():
        data, codes = _grams(text)
        cover = np.zeros(len(data) + 2, np.int64)
        for length, own in zip(GRAMS, codes):
            hits = np.flatnonzero(np.isin(own, telling))
            np.add.at(cover, hits + 1, 1)
            np.add.at(cover, hits + length + 1, -1)
        edges = np.flatnonzero(np.diff(np.cumsum(cover) > 0))
        found += {data[a:b].tobytes() for a, b in zip(edges[::2], edges[1::2])}
    return {"passage": found}


class _Gains:
    """Gains of the windows of texts; gains of recent windows are remembered."""

    def __init__(self, ordinary: bytes, toxic: bytes):
        self.ordinary = self._compressor(ordinary, 16)
        self.toxic = self._compressor(toxic, 12)
        self.known: dict[bytes, float] = {}
        content = np.frombuffer(toxic, np.uint8)
        self.shared = np.zeros(1 << 20, bool)
        self.shared[self._slots(content)] = True

    @staticmethod
    def _compressor(content: bytes, table_log: int) -> zstandard.ZstdCompressor:
        wide = _widened(content)
        settings = zstandard.ZstdCompressionParameters(
            window_log=19, chain_log=table_log, hash_log=table_log, search_log=6, min_match=2 * (SHARED - 1), target_length=64,
            strategy=zstandard.STRATEGY_BTOPT, write_content_size=False, write_dict_id=False,
        )
        data = zstandard.ZstdCompressionDict(wide, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
        data.precompute_compress(compression_params=settings)
        return zstandard.ZstdCompressor(dict_data=data, compression_params=settings)

    @staticmethod
    def _slots(data: np.ndarray) -> np.ndarray:
        """A 20-bit hash of the four bytes from each position."""
        n = max(0, len(data) - SHARED + 1)
        code = np.zeros(n, np.uint32)
        for k in range(SHARED):
            code = code * np.uint32(0x01000193) + data[k : n + k]
        return (code * np.uint32(0x9E3779B1)) >> np.uint32(12)

    def _gain(self, window: bytes) -> float:
        gain = 0
        for at in range(0, len(window), WINDOW_BYTES):
            wide = _widened(b" " + window[at : at + WINDOW_BYTES] + b" ")
            gain = max(gain, len(self.ordinary.compress(wide)) - len(self.toxic.compress(wide)))
        return float(gain)

    def features(self, texts: pa.Array) -> np.ndarray:
        """Per text: largest gain, mean of the three largest, and how many gains
        are at least 3 and 5.

        The compressor looks for matches of six bytes or more, which take four bytes of
        text.  A window that shares no four bytes with the toxic dictionary is left out; of
        27,677 such words in a sample, 4 would have gained a byte.
        """
        gains: list[list[float]] = [[] for _ in range(len(texts))]
        for row, data, ends in text_bytes(pc.utf8_lower(texts)):
            data = np.where(data <= 32, np.uint8(32), data)
            hits = np.flatnonzero(self.shared[self._slots(data)])
            if not len(hits):
                continue
            # A hit on a leading space belongs to the word after it.
            hits += data[hits] == 32
            stops = np.union1d(np.flatnonzero(data == 32), ends)
            stop = np.unique(np.searchsorted(stops, hits, "right"))
            stop = stop[stop < len(stops)]
            last = stops[stop]
            first = np.where(stop > 0, stops[stop - 1], 0)
            owner = np.searchsorted(ends, last, "left")
            content = data.tobytes()
            if len(self.known) > CACHED_WINDOWS:
                self.known.clear()
            for a, b, text in zip(first.tolist(), last.tolist(), (owner + row).tolist()):
                window = content[a:b].strip()
                gain = self.known.get(window)
                if gain is None:
                    gain = self.known[window] = self._gain(window)
                if gain > 0:
                    gains[text].append(gain)
        found = np.zeros((len(texts), 4))
        for row, own in enumerate(gains):
            if own:
                top = sorted(own, reverse=True)[:3]
                found[row] = top[0], sum(top) / 3, sum(g >= 3 for g in own), sum(g >= 5 for g in own)
        found[:, 2:] = np.log1p(found[:, 2:])
        return found


def _logistic(features: np.ndarray, labels: np.ndarray) -> tuple[float, ...]:
    """Weights of a logistic regression by Newton's method, with a small penalty."""
    x = np.column_stack([np.ones(len(features)), features])
    weights = np.zeros(x.shape[1])
    penalty = np.full(x.shape[1], 0.1)
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        slope = x.T @ (p - labels) + penalty * weights
        curve = (x * (p * (1 - p))[:, None]).T @ x + np.diag(penalty)
        weights -= np.linalg.solve(curve, slope)
    return tuple(weights.tolist())


def learn_toxicity(labelled: DataFrame, text_col: str = "text", label_col: str = "toxic") -> ToxicityModel:
    """Train on rows with a text and a label of 0 or 1; other rows are ignored.

    Counts cover all labelled rows; copies and near copies with one label share
    the weight of one text, so rates compare different texts however many there
    are.  The toxic dictionary takes the 16 KB of
    telling passages found in most texts, the ordinary one 64 KB of passages from
    different texts, and the calibration at most 20,000 rows, chosen by a hash of
    the text.  Without toxic examples every text scores low.
    """
    schema = "text string, toxic int, origin long"

    def with_origin(texts, toxic) -> dict:
        return {"text": texts, "toxic": toxic, "origin": _origins(texts)}

    rows = stored(
        labelled.select(F.col(text_col).alias("text"), F.col(label_col).cast("int").alias("toxic"))
        .where("text is not null and toxic in (0, 1)")
        .mapInArrow(per_batch(with_origin, ["text", "toxic"], schema), schema)
    )
    totals = {r["toxic"]: r["count"] for r in rows.groupBy("toxic").count().collect()}
    toxic_texts, ordinary_texts = totals.get(1, 0), totals.get(0, 0)

    copied = stored(rows.groupBy("toxic", "origin").agg(F.count(F.lit(1)).alias("copies")).where("copies > 1"))
    spare = {r["toxic"]: r["n"] for r in copied.groupBy("toxic").agg(F.sum(F.col("copies") - 1).alias("n")).collect()}
    toxic_origins, ordinary_origins = toxic_texts - spare.get(1, 0), ordinary_texts - spare.get(0, 0)

    # Whole numbers add up alike in any order.
    weight = F.ceil(F.lit(ONE) / F.coalesce("copies", F.lit(1))).alias("weight")
    weighted = rows.join(copied, ["toxic", "origin"], "left").select("text", "toxic", weight)
    schema = "gram long, toxic_texts long, ordinary_texts long, marks long"
    more_often = F.col("t") * max(1, ordinary_origins) > CONTRAST * (F.col("o") + 0.5) * max(1, toxic_origins)
    telling = (
        weighted.mapInArrow(per_batch(_gram_counts, ["text", "toxic", "weight"], schema), schema)
        .groupBy("gram")
        .agg(
            (F.sum("toxic_texts") / ONE).alias("t"), (F.sum("ordinary_texts") / ONE).alias("o"),
            F.bit_count(F.bit_or("marks")).alias("different"),
        )
        .where((F.col("t") >= LEAST_TEXTS) & (F.col("different") >= LEAST_TEXTS) & more_often)
        .orderBy(F.desc("t"), "gram")
        .limit(TOXIC_BYTES)
    )
    grams = np.array(sorted(r["gram"] for r in telling.select("gram").collect()), np.int64)
    passages = (
        rows.where("toxic = 1")
        .mapInArrow(per_batch(_telling_passages, ["text"], "passage binary", grams), "passage binary")
        .groupBy("passage")
        .count()
        .orderBy(F.desc("count"), "passage")
        .limit(TOXIC_BYTES // GRAMS[0])
    )
    # zstandard refers to the end of a dictionary most cheaply: common ones go last.
    toxic = b"".join(bytes(r["passage"]) for r in reversed(passages.collect()))[-TOXIC_BYTES:]
    pieces = sampled_pieces(rows.where("toxic = 0"), "toxic", 160).orderBy("slot").collect()
    ordinary = " ".join(" ".join(r["piece"].lower().split()) for r in pieces).encode()

    schema = "toxic int, features array<double>"

    def measured(toxic, texts, gains) -> dict:
        return {"toxic": toxic, "features": list(gains.features(texts))}

    # A share of the hash range that holds about the wanted number of rows.
    share = CALIBRATION_ROWS / max(1, toxic_texts + ordinary_texts)
    chosen = rows.where(F.pmod(F.xxhash64("text"), F.lit(1_000_000)) < int(1_000_000 * share))
    found = (
        chosen.mapInArrow(per_batch(measured, ["toxic", "text"], schema, ordinary, toxic, prepare=_Gains), schema)
        .limit(2 * CALIBRATION_ROWS)
        .collect()
    )
    if not found:
        return ToxicityModel(ordinary, toxic, (-5.0, 0.0, 0.0, 0.0, 0.0))
    features = np.array([r["features"] for r in found])
    return ToxicityModel(ordinary, toxic, _logistic(features, np.array([r["toxic"] for r in found])))


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, id_col: str = "doc_id", text_col: str = "text", threshold: float = 0.7
) -> DataFrame:
    """``id_col``, ``score`` (0 to 1, higher when toxic is likelier) and
    ``predicted`` (1 from ``threshold`` on) per row.

    NULL and empty texts get the score of a text without gains.  Repeated rows
    score alike, and other columns are not read.
    """
    kind = docs.schema[id_col].dataType.simpleString()
    schema = f"id {kind}, score double"
    weights = np.array(model.weights)

    def score(ids: pa.Array, texts: pa.Array, gains: _Gains) -> dict:
        fit = weights[0] + gains.features(texts) @ weights[1:]
        return {"id": ids, "score": 1 / (1 + np.exp(-np.clip(fit, -30, 30)))}

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    scored = rows.mapInArrow(
        per_batch(score, ["id", "text"], schema, model.ordinary, model.toxic, prepare=_Gains), schema
    )
    return scored.select(F.col("id").alias(id_col), "score", (F.col("score") >= threshold).cast("int").alias("predicted"))
