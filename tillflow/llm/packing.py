"""Packing token sequences by harmonic classes.

A length class k holds the lengths just below a k-th of the capacity, so a bin of
that class takes exactly k pieces and is nearly full whatever they are.  Lengths
that would leave a gap are cut first: the largest k-th of the capacity that fits
becomes a piece of its own, and the rest is classed again.  Every task fills the
bins of its classes on its own, without a shuffle and with at most one open bin
per class in memory.  What is in open bins at a task's end is laid end to end and
cut into full sequences and powers of two, which need no padding either.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillflow.llm.token_files import TextTokens

CAPACITY = 2048
LEAST_FILL = 0.95
ROWS = 20_000

Piece = tuple[int, int, int, bytes]  # document's row key, start, tokens of the document, ids


def cut_lengths(length: int, capacity: int = CAPACITY, least_fill: float = LEAST_FILL) -> list[int]:
    """Lengths of the pieces of a document, in order, each of which fills at
    least ``least_fill`` of its share of a bin."""
    cuts = [capacity] * (length // capacity)
    rest = length % capacity
    while rest:
        share = capacity // (capacity // rest)
        piece = rest if rest >= least_fill * share else capacity // (capacity // rest + 1)
        cuts.append(piece)
        rest -= piece
    return cuts


class _Bins:
    """The open bins of one task."""

    def __init__(self, capacity: int, least_fill: float, first: int):
        self.capacity, self.least_fill, self.next = capacity, least_fill, first
        self.open: dict[int, list[Piece]] = {}

    def close(self, pieces: list[Piece]) -> Iterator[tuple]:
        at = 0
        for key, start, total, ids in pieces:
            yield key, start, len(ids) // 4, ids, total, self.next, at
            at += len(ids) // 4
        self.next += 1

    def add(self, key, tokens: bytes) -> Iterator[tuple]:
        total, start = len(tokens) // 4, 0
        for length in cut_lengths(total, self.capacity, self.least_fill):
            kind = self.capacity // length
            own = self.open.setdefault(kind, [])
            own.append((key, start, total, tokens[4 * start : 4 * (start + length)]))
            start += length
            if len(own) == kind:
                yield from self.close(self.open.pop(kind))

    def finish(self) -> Iterator[tuple]:
        """Sequences of the pieces left in open bins."""
        pieces = [p for kind in sorted(self.open) for p in self.open[kind]]
        self.open = {}
        left = sum(len(p[3]) // 4 for p in pieces)
        own: list[Piece] = []
        room = 0
        for key, start, total, ids in pieces:
            while ids:
                if not room:
                    room = self.capacity if left >= self.capacity else 1 << (left.bit_length() - 1)
                part = ids[: 4 * room]
                own.append((key, start, total, part))
                taken = len(part) // 4
                ids, start, room, left = ids[len(part) :], start + taken, room - taken, left - taken
                if not room:
                    yield from self.close(own)
                    own = []


def pack_sequences(
    docs: DataFrame, tokenizer_file: str, end_id: int, id_col: str = "doc_id", text_col: str = "text",
    capacity: int = CAPACITY, least_fill: float = LEAST_FILL,
) -> DataFrame:
    """Pack the tokens of whole texts into sequences of at most ``capacity``.

    One row per piece of a document: ``id_col``, ``start`` (tokens of the document
    before the piece), ``length``, ``ids`` (32-bit little-endian), ``doc_tokens``,
    ``sequence_id`` and ``offset`` (tokens of the sequence before the piece).

    Every document ends with ``end_id``; a NULL or empty text is only that.  Rows
    without an id and repeated rows are packed like any other.  Texts of any
    length are cut.  An empty table has no sequences, and other columns are not read.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        definition = file.read()
    kind = docs.schema[id_col].dataType.simpleString()
    schema = f"id {kind}, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"
    names = ["id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"]
    end = np.array([end_id], "<u4").tobytes()

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = TextTokens(definition)
        # A task numbers its own sequences; the upper bits keep tasks apart.
        bins = _Bins(capacity, least_fill, TaskContext.get().partitionId() << 40)
        rows: list[tuple] = []
        id_type = None

        def flushed() -> pa.RecordBatch:
            columns = [list(c) for c in zip(*rows)]
            types = [id_type, pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64()]
            rows.clear()
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names)

        for batch in batches:
            id_type = batch["id"].type
            for key, text in zip(batch["id"].to_pylist(), batch["text"]):
                rows.extend(bins.add(key, encoder.encode(text.as_py() or "") + end))
                if len(rows) >= ROWS:
                    yield flushed()
        rows.extend(bins.finish())
        if rows:
            yield flushed()

    packed = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).mapInArrow(pack, schema)
    return packed.withColumnRenamed("id", id_col)
