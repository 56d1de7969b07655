"""Token ids of texts, and token counts from flat files without an index.

A flat token file is a row of little-endian ids, of 16 or 32 bits each, in which a
separator id ends every document.  :func:`scan_separators` cuts files into blocks, searches
each block for separators with one vectorised comparison, and finds documents
that cross blocks with a prefix scan over the blocks' last separators.
"""

from __future__ import annotations

import json
import os
import re
import struct
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.fs
import tiktoken
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tillflow.llm.tables import stored

BLOCK_TOKENS = 4_000_000
CACHED_WORDS = 700_000
TEXTS_AT_ONCE = 2500
# Latin letters and printable ASCII signs but the apostrophe, which has rules of its own.
_PLAIN_WORD = re.compile("[!-&(-~À-ÖØ-öø-ÿ]*")
_PARTS = re.compile("[a-zà-öø-ÿß]+|[0-9]|[^a-z0-9à-öø-ÿß\n]+")
# Byte-level vocabularies write a printable Latin-1 byte as its own character and
# number the others from 256 on.
_PRINTABLE = {*range(33, 127), *range(161, 173), *range(174, 256)}
_OTHERS = [b for b in range(256) if b not in _PRINTABLE]
_BYTE_LEVEL = {b: b if b in _PRINTABLE else 256 + _OTHERS.index(b) for b in range(256)}


class WordTokens:
    """Token ids of whole texts by a ``tokenizers`` file whose tokens never cross
    a space, so that each distinct word is encoded once and looked up from then on.

    Where the tokenizer also ignores case, parts letters, digits and punctuation and
    marks word ends, new words in Latin letters and ASCII signs are encoded together
    by the byte pairs of its model, without its general text rules.
    """

    END = "\ue000"  # stands for the end of a word

    def __init__(self, definition: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one task per core
        self.tokenizer = Tokenizer.from_str(definition)
        self.known: dict[str, bytes] = {}
        self.pairs = self._pairs(json.loads(definition))
        probes = ["Probe", "the,", "WORDS...", "a!?", "Él", "größe.", "àÿ", "x-1_20%", "", "(a+b)=~c|<d>"]
        if self.pairs and self._plain(probes) != self._general(probes):
            self.pairs = None

    def _pairs(self, content: dict) -> tiktoken.Encoding | None:
        """The model's merges over bytes; first of all, a word's last byte joins the
        mark of its end, as it does in the vocabulary."""
        suffix, special = content["model"].get("end_of_word_suffix"), {t["content"] for t in content["added_tokens"]}
        if not suffix:
            return None
        byte_of = {chr(character): byte for byte, character in _BYTE_LEVEL.items()}
        end = self.END.encode()
        ids = {}
        for token, number in content["model"]["vocab"].items():
            if token not in special:
                ids[bytes(map(byte_of.__getitem__, token.removesuffix(suffix))) + end * token.endswith(suffix)] = number
        bytes_alone = [bytes([b]) for b in range(256)]
        first = dict.fromkeys([*bytes_alone, end[:2], end, *(b + end for b in bytes_alone)])
        order = [*first, *sorted(ids.keys() - first.keys(), key=ids.__getitem__)]
        self.ids = np.array([ids.get(token, 0) for token in order], "<u4")
        self.line = order.index(b"\n")
        return tiktoken.Encoding(
            "words", pat_str=f"\n|[^\n{self.END}]+{self.END}", mergeable_ranks={t: i for i, t in enumerate(order)}, special_tokens={}
        )

    def _plain(self, words: list[str]) -> list[bytes]:
        marked = _PARTS.sub(rf"\g<0>{self.END}", "\n".join(words).lower() + "\n")
        ranks = self.pairs.encode_to_numpy(marked)
        ends = np.flatnonzero(ranks == self.line)
        data = self.ids[ranks].tobytes()
        starts = np.append(0, ends[:-1] + 1)
        return [data[a:b] for a, b in zip((4 * starts).tolist(), (4 * ends).tolist())]

    def _general(self, words: list[str]) -> list[bytes]:
        found = self.tokenizer.encode_batch_fast(words, add_special_tokens=False)
        return [struct.pack(f"<{len(f.ids)}I", *f.ids) for f in found]

    def _encode_new(self, words: list[str]) -> None:
        plain = [w for w in words if _PLAIN_WORD.fullmatch(w) and "<|" not in w] if self.pairs else []
        if plain:
            self.known.update(zip(plain, self._plain(plain)))
        if len(plain) < len(words):
            rest = [w for w in words if w not in self.known]
            self.known.update(zip(rest, self._general(rest)))

    def encode(self, texts: pa.Array | list[str | None]) -> list[bytes]:
        """Per text its ids as 32-bit little-endian integers; NULL has none.

        Arrow numbers the distinct words of all texts; their ids are looked up once
        each and then gathered by number.
        """
        texts = (texts if isinstance(texts, pa.Array) else pa.array(texts, pa.string())).cast(pa.large_string()).fill_null("")
        split = pc.ascii_split_whitespace(texts) if self.pairs else pc.split_pattern(texts, " ")
        words = split.flatten().dictionary_encode()
        distinct = words.dictionary.to_pylist()
        if len(self.known) + len(distinct) > CACHED_WORDS:
            self.known.clear()
        self._encode_new([w for w in distinct if w not in self.known])
        ids = list(map(self.known.__getitem__, distinct))
        ends = np.cumsum(np.fromiter(map(len, ids), np.int64, len(ids))) // 4
        tokens = pa.array(np.frombuffer(b"".join(ids), "<u4"))
        found = pa.LargeListArray.from_arrays(pa.array(np.append(0, ends)), tokens).take(words.indices)
        stops = 4 * found.offsets.to_numpy()[split.offsets.to_numpy() - split.offsets[0].as_py()]
        data = found.flatten().to_numpy().tobytes()
        return [data[a:b] for a, b in zip(stops[:-1].tolist(), stops[1:].tolist())]


class TextTokens:
    """Token ids of whole texts by a ``tokenizers`` file with a byte-level vocabulary.

    Such a vocabulary numbers its merges in order, so ``tiktoken`` finds the same ids
    from the byte strings alone, several times faster.  What it refuses, such as a
    million spaces in a row, goes to ``tokenizers``.
    """

    PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"

    def __init__(self, definition: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one task per core
        self.tokenizer = Tokenizer.from_str(definition)
        content = json.loads(definition)
        special = {t["content"]: t["id"] for t in content["added_tokens"]}
        byte_of = {chr(character): byte for byte, character in _BYTE_LEVEL.items()}
        ranks = {
            bytes(map(byte_of.__getitem__, token)): number
            for token, number in content["model"]["vocab"].items() if token not in special
        }
        self.fast = tiktoken.Encoding("texts", pat_str=self.PATTERN, mergeable_ranks=ranks, special_tokens=special)

    def encode(self, text: str) -> bytes:
        """The text's ids as 32-bit little-endian integers."""
        try:
            return self.fast.encode_to_numpy(text, allowed_special="all").astype("<u4", copy=False).tobytes()
        except ValueError:
            return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()


def write_flat_files(
    docs: DataFrame, folder: str, tokenizer_file: str, separator: int, separator_text: str, text_col: str = "text"
) -> None:
    """Whole texts as flat files of 16-bit ids under ``folder``, which must not exist
    yet, each document ended by ``separator`` and without an index.

    ``separator_text`` would be read as a separator inside a text, so it is written
    as a space.  NULL and empty texts are a separator alone.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        definition = file.read()
    end = separator.to_bytes(2, "little")

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, parts = WordTokens(definition), []
        for batch in batches:
            for at in range(0, batch.num_rows, TEXTS_AT_ONCE):
                texts = pc.replace_substring(batch["text"].slice(at, TEXTS_AT_ONCE), separator_text, " ")
                parts += [np.frombuffer(ids, "<u4").astype("<u2").tobytes() + end for ids in encoder.encode(texts)]
        if parts:
            yield pa.RecordBatch.from_pydict({"ids": [b"".join(parts)]})

    # One line per file; its end is a single byte past the last whole id.
    rows = docs.select(F.col(text_col).alias("text")).mapInArrow(encode, "ids binary")
    rows.select(F.col("ids").cast("string")).write.option("lineSep", "\0").text(folder)


def scan_separators(
    spark: SparkSession, folder: str, separator: int, block_tokens: int = BLOCK_TOKENS, id_bytes: int = 4
) -> DataFrame:
    """One row per document of the flat token files under ``folder``: ``file``,
    ``document`` (its number in the file, from 0), ``start`` (first token in the file),
    ``n_tokens`` (separator included) and ``ended`` (false for tokens after a file's
    last separator).

    Files may have any size; each is read in blocks of ``block_tokens``, also by
    several tasks at once.  The prefix scan over a file sees one row per block.  Two
    separators in a row enclose a document of one token.  Empty files have no
    documents; bytes past the last whole token are not read.
    """
    files = (
        spark.read.format("binaryFile").load(folder).select("path", (F.col("length") / id_bytes).cast("long").alias("tokens"))
    )
    blocks = files.where("tokens > 0").select(
        "path", "tokens", F.explode(F.sequence(F.lit(0), F.col("tokens") - 1, F.lit(block_tokens))).alias("first")
    )
    schema = "path string, tokens long, first long, ends array<long>"

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, tokens, first in zip(*(batch[c].to_pylist() for c in ("path", "tokens", "first"))):
                system, name = pyarrow.fs.FileSystem.from_uri(path)
                with system.open_input_file(name) as file:
                    data = file.read_at(id_bytes * min(block_tokens, tokens - first), id_bytes * first)
                ends = np.flatnonzero(np.frombuffer(data, f"<u{id_bytes}") == separator) + (first + 1)
                yield pa.RecordBatch.from_pydict(
                    {"path": [path], "tokens": [tokens], "first": [first], "ends": pa.array([ends], pa.list_(pa.int64()))}
                )

    found = stored(blocks.repartition("path", "first").mapInArrow(search, schema))
    earlier = Window.partitionBy("path").orderBy("first").rowsBetween(Window.unboundedPreceding, -1)
    # Per block: where its first document starts, after the last separator before it, and that document's number.
    carried = found.select("path", "first", F.size("ends").alias("n"), F.try_element_at("ends", F.lit(-1)).alias("last")).select(
        "path", "first", F.coalesce(F.max("last").over(earlier), F.lit(0)).alias("before"),
        F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("documents"),
    )
    bounds = (
        found.join(carried, ["path", "first"])
        .withColumn("bounds", F.concat(F.array("before"), "ends"))
        # What follows a file's last separator is a document that has not ended.
        .withColumn("open", (F.col("first") + block_tokens >= F.col("tokens")) & (F.element_at("bounds", -1) < F.col("tokens")))
        .withColumn("bounds", F.when(F.col("open"), F.concat("bounds", F.array("tokens"))).otherwise(F.col("bounds")))
    )
    return (
        bounds.where(F.size("bounds") > 1)
        .select(
            F.col("path").alias("file"), "documents", "open", F.size("bounds").alias("n"), "bounds",
            F.posexplode(F.slice("bounds", 2, F.size("bounds") - 1)).alias("at", "end"),
        )
        .withColumn("start", F.element_at("bounds", F.col("at") + 1))
        .select(
            "file", (F.col("documents") + F.col("at")).alias("document"), "start", (F.col("end") - F.col("start")).alias("n_tokens"),
            (~(F.col("open") & (F.col("at") == F.col("n") - 2))).alias("ended"),
        )
    )
