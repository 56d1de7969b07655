"""Token ids in wavelet-matrix files.

A shard holds the tokens of consecutive documents as a wavelet matrix: ids are
numbered by rank among the shard's distinct ids, and each bit of that rank has a
plane.  A plane's bits follow the order in which the planes above it sorted the
tokens, zeros first.  With counts of ones per block, one file answers which token
is at a place, how often an id occurs before a place, and where its k-th
occurrence is, without being unpacked.

Layout, integers little-endian: the bytes ``WVM1``; 64-bit counts of documents,
tokens, distinct ids and bits; document ids (64-bit); document lengths (64-bit);
distinct ids (32-bit, ascending); then the planes, each packed in 8 bits a byte
from the low bit and padded to 64 bytes; then per plane the ones before every
block of 512 bits (32-bit).  Shards may follow each other in a file, each ended by
a line feed.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillflow.llm.tables import per_batch, remove_at_exit, shared_folder, stored
from tillflow.llm.token_files import TEXTS_AT_ONCE, WordTokens

MAGIC = b"WVM1"
BLOCK_BITS = 512
SHARD_TOKENS = 2_000_000
TEXT_BYTES = 32_000_000


class WaveletShard:
    """Reads one shard from ``data`` at byte ``at``; ``end`` is where it stops."""

    def __init__(self, data: bytes, at: int = 0):
        if data[at : at + 4] != MAGIC:
            raise ValueError("not a wavelet shard")
        documents, self.n, distinct, self.bits = np.frombuffer(data, "<i8", 4, at + 4).tolist()
        at += 36
        self.doc_ids = np.frombuffer(data, "<i8", documents, at)
        self.lengths = np.frombuffer(data, "<i8", documents, at + 8 * documents)
        at += 16 * documents
        self.ids = np.frombuffer(data, "<u4", distinct, at)
        at += 4 * distinct
        blocks = -(-self.n // BLOCK_BITS)
        self.planes = np.frombuffer(data, np.uint8, self.bits * blocks * 64, at).reshape(self.bits, blocks * 64)
        at += self.planes.size
        self.ones = np.frombuffer(data, "<u4", self.bits * (blocks + 1), at).reshape(self.bits, blocks + 1)
        self.end = at + 4 * self.ones.size

    def _rank(self, plane: int, place: int) -> int:
        """Ones of a plane before ``place``."""
        block, rest = divmod(place, BLOCK_BITS)
        bits = np.unpackbits(self.planes[plane, 64 * block : 64 * block + 64], bitorder="little")
        return int(self.ones[plane, block]) + int(bits[:rest].sum())

    def _zeros(self, plane: int) -> int:
        return self.n - int(self.ones[plane, -1])

    def token(self, place: int) -> int:
        """The id at ``place``."""
        if not 0 <= place < self.n:
            raise IndexError(place)
        code = 0
        for plane in range(self.bits):
            ones = self._rank(plane, place)
            bit = self.planes[plane, place >> 3] >> (place & 7) & 1
            code = 2 * code + int(bit)
            place = self._zeros(plane) + ones if bit else place - ones
        return int(self.ids[code])

    def _code(self, token: int) -> int | None:
        code = int(np.searchsorted(self.ids, token))
        return code if code < len(self.ids) and self.ids[code] == token else None

    def count(self, token: int, place: int | None = None) -> int:
        """How often ``token`` occurs before ``place`` (by default, in all)."""
        code, start, end = self._code(token), 0, self.n if place is None else min(place, self.n)
        if code is None:
            return 0
        for plane in range(self.bits):
            a, b = self._rank(plane, start), self._rank(plane, end)
            if code >> (self.bits - 1 - plane) & 1:
                start, end = self._zeros(plane) + a, self._zeros(plane) + b
            else:
                start, end = start - a, end - b
        return end - start

    def find(self, token: int, k: int) -> int:
        """Place of the ``k``-th occurrence of ``token``, counted from 0."""
        if not 0 <= k < self.count(token):
            raise IndexError(k)
        low, high = 0, self.n
        while high - low > 1:
            middle = (low + high) // 2
            low, high = (middle, high) if self.count(token, middle) <= k else (low, middle)
        return low

    def tokens(self) -> np.ndarray:
        """All ids in order, by undoing the planes from the last to the first."""
        codes = np.zeros(self.n, np.uint32)
        for plane in reversed(range(self.bits)):
            bit = np.unpackbits(self.planes[plane], count=self.n, bitorder="little").astype(bool)
            above, zeros = np.empty_like(codes), self._zeros(plane)
            above[~bit] = codes[:zeros]
            above[bit] = codes[zeros:] | np.uint32(1 << (self.bits - 1 - plane))
            codes = above
        return self.ids[codes] if self.n else codes


def write_shard(doc_ids: list[int], documents: list[bytes]) -> bytes:
    """One shard from documents given as 32-bit little-endian ids."""
    tokens = np.frombuffer(b"".join(documents), "<u4")
    seen = np.zeros(int(tokens.max(initial=0)) + 1, bool)
    seen[tokens] = True
    ids = np.flatnonzero(seen).astype("<u4") if len(tokens) else np.empty(0, "<u4")
    rank = np.cumsum(seen, dtype=np.uint32) - np.uint32(1)
    codes = rank[tokens]
    codes = codes.astype(np.uint16) if len(ids) <= 1 << 16 else codes
    bits = max(0, len(ids) - 1).bit_length()
    padded = -(-len(tokens) // BLOCK_BITS) * BLOCK_BITS
    planes, counts = [], []
    for plane in range(bits):
        bit = (codes >> (bits - 1 - plane) & 1).astype(bool)
        packed = np.zeros(padded // 8, np.uint8)
        packed[: -(-len(bit) // 8)] = np.packbits(bit, bitorder="little")
        planes.append(packed.tobytes())
        per_block = np.bitwise_count(packed.view("<u8")).reshape(-1, 8).sum(1, dtype=np.uint32)
        counts.append(np.concatenate([[0], np.cumsum(per_block)]).astype("<u4").tobytes())
        codes = np.concatenate([codes[~bit], codes[bit]])
    head = np.array([len(documents), len(tokens), len(ids), bits], "<i8")
    lengths = np.array([len(d) // 4 for d in documents], "<i8")
    return b"".join([MAGIC, head.tobytes(), np.array(doc_ids, "<i8").tobytes(), lengths.tobytes(), ids.tobytes(), *planes, *counts])


def shards_of(data: bytes) -> Iterator[WaveletShard]:
    """The shards of a file."""
    at = 0
    while at < len(data):
        shard = WaveletShard(data, at)
        yield shard
        at = shard.end + 1


def write_token_files(
    docs: DataFrame, folder: str, tokenizer_file: str, end_id: int, id_col: str = "doc_id", text_col: str = "text"
) -> None:
    """Encode whole texts and write them to wavelet files under ``folder``, which
    must not exist yet, in ascending order of the integer ``id_col`` across files.

    Every document ends with ``end_id``; a NULL text is only that.  Rows without an
    id are left out, and repeated ids follow each other.  A shard closes at two
    million tokens, so memory holds one shard and one document at most.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        definition = file.read()
    end = np.array([end_id], "<u4").tobytes()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = WordTokens(definition)
        ids, documents, size = [], [], 0
        for batch in batches:
            for at in range(0, batch.num_rows, TEXTS_AT_ONCE):
                part = batch.slice(at, TEXTS_AT_ONCE)
                for doc_id, tokens in zip(part["id"].to_pylist(), encoder.encode(part["text"])):
                    ids.append(doc_id)
                    documents.append(tokens + end)
                    size += len(tokens) // 4 + 1
                    if size >= SHARD_TOKENS:
                        yield pa.RecordBatch.from_pydict({"shard": [write_shard(ids, documents)]})
                        ids, documents, size = [], [], 0
        if ids:
            yield pa.RecordBatch.from_pydict({"shard": [write_shard(ids, documents)]})

    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text")).where("id is not null")
    size = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    (
        rows.repartitionByRange(size // TEXT_BYTES + 1, "id")
        .sortWithinPartitions("id")
        .mapInArrow(encode, "shard binary")
        # The text writer puts out a string's bytes as they are.
        .select(F.col("shard").cast("string"))
        .write.text(folder)
    )


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """One row per document of the wavelet files under ``folder``: ``doc_id``,
    ``start`` (tokens of all documents before it), ``n_tokens`` and ``ids_crc32``
    (of its ids as 32-bit little-endian integers)."""
    schema = "file string, at long, doc_id long, n_tokens long, ids_crc32 long"

    def unpack(paths: pa.Array, contents: pa.Array) -> dict:
        out: dict = {name: [] for name in ("file", "at", "doc_id", "n_tokens", "ids_crc32")}
        for path, content in zip(paths.to_pylist(), contents):
            before = 0
            for shard in shards_of(content.as_buffer()):
                data = memoryview(shard.tokens().astype("<u4").tobytes())
                stops = np.cumsum(shard.lengths)
                starts = stops - shard.lengths
                out["file"] += [path] * len(stops)
                out["at"] += (starts + before).tolist()
                out["doc_id"] += shard.doc_ids.tolist()
                out["n_tokens"] += shard.lengths.tolist()
                out["ids_crc32"] += [zlib.crc32(data[4 * a : 4 * b]) for a, b in zip(starts.tolist(), stops.tolist())]
                before += shard.n
        return out

    files = spark.read.format("binaryFile").load(folder).select("path", "content")
    documents = stored(files.mapInArrow(per_batch(unpack, ["path", "content"], schema), schema))
    # Files hold ranges of document ids; there are few files.
    earlier = Window.partitionBy().orderBy("least").rowsBetween(Window.unboundedPreceding, -1)
    offsets = documents.groupBy("file").agg(F.sum("n_tokens").alias("n"), F.min("doc_id").alias("least")).select(
        "file", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("offset")
    )
    return documents.join(offsets, "file").select(
        "doc_id", (F.col("offset") + F.col("at")).alias("start"), "n_tokens", "ids_crc32"
    )


def index_tokens(docs: DataFrame, tokenizer_file: str, end_id: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Write ``docs`` to wavelet files in a new shared folder, removed when the
    session ends, and return :func:`read_token_files` of them."""
    folder = shared_folder(docs.sparkSession)
    write_token_files(docs, folder, tokenizer_file, end_id, id_col, text_col)
    remove_at_exit(docs.sparkSession, folder)
    return read_token_files(docs.sparkSession, folder)
