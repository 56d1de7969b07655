"""Benchmark decontamination with one Aho-Corasick automaton.

Benchmark questions and answers are normalised to words and coded as one character
per distinct word.  A window of ``n`` words always holds a whole block of
``(n + 1) / 2`` words that starts at a multiple of that length, so the automaton has
these blocks only, and every document is scanned once.  Around a block that
occurs, the words of item and document are compared; where they agree over a window,
its words are hit, and their numbers give the passage's place in the original text.

Benchmarks of over 4 MB are scanned in parts, each with an automaton of its own, and a
document's hits are added up.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import repeat

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillflow.llm.tables import stored

WINDOW = 13
PART_BYTES = 4_000_000

# Bytes of UTF-8 text: A-Z become a-z; digits, letters and all bytes of
# non-ASCII characters make words; everything else separates them.
_WORDS = bytes(
    b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32 for b in range(256)
)
_WORD = re.compile("[0-9A-Za-z\u0080-\U0010ffff]+")
_FIRST_CODE = 0x10000  # word codes are characters beyond the basic plane
_OTHER = "\0"


def _words(text: str | None) -> list[bytes]:
    return (text or "").encode("utf-8", "surrogatepass").translate(_WORDS).split(b" ")


class _Windows:
    """Finds where windows of benchmark items occur in coded documents."""

    def __init__(self, items: list[tuple], window: int):
        self.items, self.window, self.block = items, window, (window + 1) // 2
        self.codes: dict[bytes, str] = {}
        self.texts: list[str] = []
        places: dict[str, list[tuple[int, int]]] = {}
        for number, (_, text) in enumerate(items):
            words = [w for w in _words(text) if w]
            if len(self.codes) + len(words) > 0x10FFFF - _FIRST_CODE and len(self.codes.keys() | set(words)) > 0x10FFFF - _FIRST_CODE:
                raise ValueError("over a million different words in one part of the benchmark")
            coded = "".join(self.codes.setdefault(w, chr(_FIRST_CODE + len(self.codes))) for w in words)
            self.texts.append(coded)
            if 0 < len(coded) < window:  # a short item is one window
                places.setdefault(coded, []).append((number, -1))
            else:
                for at in range(0, len(coded) - self.block + 1, self.block):
                    places.setdefault(coded[at : at + self.block], []).append((number, at))
        self.automaton = ahocorasick.Automaton()
        for coded, held in places.items():
            self.automaton.add_word(coded, held)
        if places:
            self.automaton.make_automaton()

    def find(self, words: list[bytes]) -> Iterator[tuple[int, int, int]]:
        """First word, end and item number of every agreement over a window."""
        if not words or not len(self.automaton):
            return
        coded = "".join(map(self.codes.get, words, repeat(_OTHER)))
        for last, held in self.automaton.iter(coded):
            for number, at in held:
                text = self.texts[number]
                if at < 0:
                    yield last + 1 - len(text), last + 1, number
                    continue
                start, end = last + 1 - self.block, last + 1
                shift, reach = at - start, self.window - self.block
                first, stop = start, end
                while first > max(0, start - reach) and first + shift > 0 and coded[first - 1] == text[first - 1 + shift]:
                    first -= 1
                while stop < min(len(coded), end + reach) and stop + shift < len(text) and coded[stop] == text[stop + shift]:
                    stop += 1
                if stop - first >= self.window:
                    yield first, stop, number


def _passages(text: str, n_words: int, ranges: list[int]) -> tuple[int, list[dict]]:
    """How many words the ranges hit, and the passages they make in the text."""
    if not ranges:
        return 0, []
    change = np.zeros(n_words + 1, np.int64)
    np.add.at(change, ranges[::2], 1)
    np.add.at(change, ranges[1::2], -1)
    hit = np.cumsum(change[:-1]) > 0
    edges = np.flatnonzero(np.diff(np.concatenate([[False], hit, [False]])))
    places = [m.span() for m in _WORD.finditer(text)]
    return int(hit.sum()), [{"start": places[a][0], "end": places[b - 1][1]} for a, b in zip(edges[::2], edges[1::2])]


def benchmark_items(benchmark: DataFrame, id_col: str = "item_id", text_col: str = "text") -> list[DataFrame]:
    """The benchmark's distinct ids and texts in parts of about 4 MB, small enough to go
    to every worker."""
    rows = benchmark.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).where("text is not null").distinct()
    parts = (rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // PART_BYTES + 1
    if parts == 1:
        return [rows]
    rows = stored(rows.withColumn("part", F.pmod(F.xxhash64("id", "text"), F.lit(parts))))
    return [rows.where(F.col("part") == part).drop("part") for part in range(parts)]


def _scanned(docs: DataFrame, items: list[DataFrame], text_col: str, window: int) -> DataFrame:
    """Every row of ``docs`` as ``row``, with ``n_words``, ``ranges`` (first word and end of
    each agreement in turn), ``items`` and, after the last part, ``n_hit`` and ``passages``."""
    found = docs.select(
        F.struct("*").alias("row"), F.col(text_col).alias("text"), F.lit(0).cast("long").alias("n_words"),
        F.lit(0).cast("long").alias("n_hit"), F.array().cast("array<int>").alias("ranges"),
        F.array().cast("array<string>").alias("items"),
        F.array().cast("array<struct<start: int, end: int>>").alias("passages"),
    )
    for part, rows in enumerate(items):
        known = sorted(((r["id"], r["text"]) for r in rows.collect()), key=str)
        is_last = part == len(items) - 1

        def scan(batches, known=known, is_last=is_last):
            windows = _Windows(known, window)
            for batch in batches:
                out: dict = {name: [] for name in ("n_words", "n_hit", "ranges", "items", "passages")}
                for text, ranges, held in zip(*(batch[c].to_pylist() for c in ("text", "ranges", "items"))):
                    words = list(filter(None, _words(text)))
                    numbers = set()
                    for first, end, number in windows.find(words):
                        ranges += (first, end)
                        numbers.add(number)
                    hit, passages = _passages(text, len(words), ranges) if is_last else (0, [])
                    out["n_words"].append(len(words))
                    out["n_hit"].append(hit)
                    out["ranges"].append(ranges)
                    out["items"].append(sorted({*held, *(str(known[n][0]) for n in numbers if known[n][0] is not None)}))
                    out["passages"].append(passages)
                columns = [pa.array(out[f.name], f.type) if f.name in out else batch[f.name] for f in batch.schema]
                yield pa.RecordBatch.from_arrays(columns, schema=batch.schema)

        found = found.mapInArrow(scan, found.schema)
        if not is_last:
            found = stored(found)
    return found


def _contaminated(percent: int) -> F.Column:
    return (F.col("n_hit") > 0) & (100 * F.col("n_hit") >= percent * F.col("n_words"))


def find_contamination(
    docs: DataFrame, items: list[DataFrame], id_col: str = "doc_id", text_col: str = "text",
    window: int = WINDOW, percent: int = 5,
) -> DataFrame:
    """Per row: ``id_col``, ``n_words``, ``n_hit`` (words inside any benchmark
    window), ``items`` (ids, as sorted strings, of items with an occurring
    window), ``passages`` (``start`` and ``end`` characters in the original text)
    and ``contaminated`` (some word is hit, and at least ``percent`` of all).

    ``items`` comes from :func:`benchmark_items`.  An item shorter than ``window``
    words is one window; an item without words has none.  NULL and empty texts have
    no words.  Items without an id still hit words but are not listed.  Repeated rows
    are judged alike, other columns are not read, and an empty table has no rows.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    return _scanned(rows, items, "text", window).select(
        F.col("row.id").alias(id_col), "n_words", "n_hit", "items", "passages", _contaminated(percent).alias("contaminated")
    )


def drop_contaminated(
    docs: DataFrame, items: list[DataFrame], text_col: str = "text", window: int = WINDOW, percent: int = 5
) -> DataFrame:
    """The rows of ``docs``, all columns, that :func:`find_contamination` would
    not call contaminated."""
    return _scanned(docs, items, text_col, window).where(~_contaminated(percent)).select("row.*")
