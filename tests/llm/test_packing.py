"""Packed sequences hold every token of every document once."""

import os
from collections import defaultdict

import numpy as np
from tokenizers import Tokenizer

from tillflow.llm import packing
from tillflow.llm.token_files import TextTokens

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def check(rows, texts, capacity):
    """Pieces join to the tokenizer's ids, sequences have no gap; returns the padding."""
    tokenizer = Tokenizer.from_file(TOKENIZER)
    documents, sequences = defaultdict(list), defaultdict(list)
    for r in rows:
        ids = np.frombuffer(r["ids"], "<u4").tolist()
        assert len(ids) == r["length"] > 0
        documents[r["doc_id"]].append((r["start"], ids, r["doc_tokens"]))
        sequences[r["sequence_id"]].append((r["offset"], r["length"]))
    assert documents.keys() == texts.keys()
    for key, text in texts.items():
        joined = []
        for start, ids, total in sorted(documents[key]):
            assert start == len(joined)
            joined += ids
        assert joined == [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        assert total == len(joined)
    padding = 0
    for pieces in sequences.values():
        at = 0
        for offset, length in sorted(pieces):
            assert offset == at
            at += length
        assert at <= capacity
        padding += 0 if at & (at - 1) == 0 else capacity - at
    return padding / sum(r["length"] for r in rows)


def test_packs_whole_documents_with_little_padding(spark, sf0001):
    docs = spark.read.parquet(f"{sf0001}/documents.parquet").repartition(3)
    texts = {r["doc_id"]: r["text"] for r in docs.collect()}
    rows = packing.pack_sequences(docs, TOKENIZER, 1).collect()
    assert check(rows, texts, 2048) < 0.02
    assert len(rows) < 3 * len(texts)


def test_odd_texts(spark):
    texts = {1: None, 2: "", 3: " " * 5000, 4: "word " * 5000, 5: "a <|endoftext|> b", 6: "\n\t x  é 日本 😀", 7: "x", 8: "x"}
    docs = spark.createDataFrame([(k, t, 0, 0) for k, t in texts.items()], "doc_id long, text string, start int, ids int")
    for capacity in (64, 100):
        rows = packing.pack_sequences(docs.coalesce(2), TOKENIZER, 1, capacity=capacity).collect()
        check(rows, texts, capacity)
    assert packing.pack_sequences(docs.where("false"), TOKENIZER, 1).collect() == []
    repeated = packing.pack_sequences(docs.where("doc_id = 7").unionByName(docs.where("doc_id = 7")), TOKENIZER, 1)
    assert [r["length"] for r in repeated.collect()] == [2, 2]


def test_pieces_fill_their_share_of_a_bin():
    for capacity in (64, 1000, 2048):
        for length in range(1, 3 * capacity):
            cuts = packing.cut_lengths(length, capacity)
            assert sum(cuts) == length
            assert all(cut >= packing.LEAST_FILL * (capacity // (capacity // cut)) for cut in cuts)


def test_text_the_fast_tokenizer_refuses():
    with open(TOKENIZER, encoding="utf-8") as file:
        encoder = TextTokens(file.read())
    text = " " * 1_000_000 + "a"
    assert np.frombuffer(encoder.encode(text), "<u4").tolist() == Tokenizer.from_file(TOKENIZER).encode(text).ids
