"""Decontamination, mixing, sharding, chat rendering, vectors and token files
against brute force, exact round trips and the laws they promise."""

import itertools
import os
import re
import struct
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tillflow.llm import decontamination, mixing, perspectives, sharding, token_files, vector_index, wavelet
from tillflow.llm.tables import shared_folder

WORD = re.compile("[0-9a-z\u0080-\U0010ffff]+")


@pytest.fixture
def tokenizer_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


@pytest.mark.parametrize("part_bytes", [4_000_000, 20])
def test_benchmark_passages_against_brute_force(spark, monkeypatch, part_bytes):
    monkeypatch.setattr(decontamination, "PART_BYTES", part_bytes)
    rng = np.random.default_rng(3)
    vocabulary = ["ä", "b1", "cc", "Don't", "e", "-", "x_y"]
    some = lambda n: " ".join(rng.choice(vocabulary, n))
    items = [(1, some(9)), (10, some(3)), (2, some(6)), (3, ""), (4, None), (5, "-- --")]
    texts = [None, "", "!", *(some(n) for n in rng.integers(1, 60, 60)), "q " * 300 + items[0][1].upper() + "."]
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string")
    known = decontamination.benchmark_items(spark.createDataFrame(items, "item_id long, text string"))
    found = decontamination.find_contamination(docs, known, window=5).collect()
    kept = {r["doc_id"] for r in decontamination.drop_contaminated(docs, known, window=5).collect()}
    split = lambda t: WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    for row in found:
        words, hit, held = split(texts[row["doc_id"]]), set(), set()
        for item, text in items:
            own = split(text)
            for at in range(max(1, len(own) - 4) if own else 0):
                window = own[at : at + 5]
                for i in range(len(words) - len(window) + 1):
                    if words[i : i + len(window)] == window:
                        hit.update(range(i, i + len(window)))
                        held.add(str(item))
        assert (row["n_words"], row["n_hit"], row["items"]) == (len(words), len(hit), sorted(held))
        passages = " ".join(texts[row["doc_id"]][p["start"] : p["end"]] for p in row["passages"])
        assert split(passages) == [words[i] for i in sorted(hit)]
        assert row["contaminated"] == bool(hit and 20 * len(hit) >= len(words)) == (row["doc_id"] not in kept)


def test_mix_meets_its_targets(spark):
    rows = [(i, "w " * (i % 37), ["b", "a", None, "hot", "hot", "hot"][i % 6], 7) for i in range(900)]
    docs = spark.createDataFrame(rows + rows[:3], "doc_id long, text string, source string, size int")
    found = mixing.mix_sources(docs).collect()
    assert sorted(found) == sorted(mixing.mix_sources(docs).collect())
    assert len(found) == 903 and all(0 <= r["taken"] <= 2 * r["size"] for r in found)
    sizes: dict = {}
    for _, text, source, _ in rows + rows[:3]:
        sizes[source] = sizes.get(source, 0) + len(text.split())
    # Shares by weight; what exceeds twice a source goes to the others.
    weights, caps = {"a": 5, "b": 2, "hot": 1, None: 5}, {}
    while True:
        left = 1.5 * sum(sizes.values()) - sum(caps.values())
        open_weight = sum(w for s, w in weights.items() if s not in caps)
        target = {s: caps.get(s, left * w / open_weight if open_weight else 0) for s, w in weights.items()}
        over = {s: 2.0 * sizes[s] for s in target if target[s] > 2 * sizes[s] + 1e-9}
        if not over:
            break
        caps |= over
    assert {round(r["target"], 6) for r in found} == {round(t, 6) for t in target.values()}
    for t in set(target.values()):
        assert abs(sum(r["taken"] for r in found if abs(r["target"] - t) < 1e-6) - sum(x for x in target.values() if abs(x - t) < 1e-6)) < 40
    mixed = mixing.mixed_documents(docs.dropDuplicates())
    assert mixed.columns == docs.columns
    assert {len(r["text"]) > 0 for r in mixed.collect()} == {True}  # some texts are empty
    assert mixing.mix_sources(docs.where("false")).count() == 0


def test_small_sources_meet_their_targets(spark):
    # One source has nearly all words; the others have 1, 5 and 300.
    rows = [(i, "w " * 500, "large") for i in range(2000)] + [(-1, "w", "a"), (-2, "w " * 5, "b")]
    rows += [(-i, "w " * 10, None) for i in range(3, 33)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    found: dict = {}
    for r in mixing.mix_sources(docs, slots=2000).collect():
        found.setdefault((r["source_size"], r["target"]), []).append(r["taken"])
    assert sorted(size for size, _ in found) == [1, 5, 300, 1_000_000]
    assert all(abs(sum(taken) - target) <= 1 + 0.01 * target for (_, target), taken in found.items())


def test_hilbert_neighbours_touch(spark):
    cells = spark.createDataFrame(list(itertools.product(range(4), range(4), range(4))), "a int, b int, c int")
    path = cells.withColumn("h", sharding.hilbert_index(["a", "b", "c"], bits=2)).orderBy("h").collect()
    assert [r["h"] for r in path] == list(range(64))
    assert all(sum(abs(x - y) for x, y in zip(p[:3], q[:3])) == 1 for p, q in zip(path, path[1:]))


def test_shards_are_even_and_gapless(spark):
    rows = [(i, None if i % 9 == 0 else i * i % 5000, ["en", "en", "fr", None][i % 4], "s", -1) for i in range(500)]
    docs = spark.createDataFrame(rows + rows[:2], "doc_id long, n_chars int, lang string, source string, shard int")
    found = sharding.hilbert_shards(docs, ["n_chars", "lang", "source"], 7)
    by_shard: dict = {}
    for r in found.collect():
        by_shard.setdefault(r["shard"], []).append(r["slot"])
    assert sorted(by_shard) == list(range(7)) and {len(s) for s in by_shard.values()} == {71, 72}
    assert all(sorted(s) == list(range(len(s))) for s in by_shard.values())
    assert sharding.hilbert_shards(docs.where("false"), ["n_chars", "lang"], 7).count() == 0
    few = sharding.hilbert_shards(docs.limit(3), ["n_chars"], 7).collect()
    assert len({r["shard"] for r in few}) == 3 and {r["slot"] for r in few} == {0}


def test_every_speaker_becomes_the_assistant(spark):
    # A dialogue made up for the test.
    turns = [
        (1, 0, "system", "Be kind."), (1, 1, "ann", "Hi!"), (1, 2, "bob", "Hello."), (1, 3, "ann", ""),
        (1, 4, None, "?"), (1, 5, "bob", None), (1, None, "cy", "late"), (2, 0, "system", "alone"),
    ]
    table = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")
    found = {r["assistant"]: r for r in perspectives.render_perspectives(table).collect()}
    assert sorted(found) == ["ann", "bob", "cy"]
    said = lambda r: [r["text"][s["start"] : s["end"]] for s in r["trained"]]
    assert said(found["ann"]) == ["Hi!<|im_end|>", "<|im_end|>"]
    assert said(found["cy"]) == ["late<|im_end|>"]
    assert found["bob"]["text"].startswith(
        "<|im_start|>system\nBe kind.<|im_end|>\n<|im_start|>user name=ann\nHi!<|im_end|>\n<|im_start|>assistant\nHello."
    )
    nameless = table.where("conv_id = 1").withColumn("conv_id", F.lit(None).cast("long"))
    again = perspectives.render_perspectives(nameless).collect()
    assert {(r["conv_id"], r["assistant"], r["text"]) for r in again} == {(None, a, r["text"]) for a, r in found.items()}
    parts = perspectives.render_perspectives(table, part_chars=4).where("assistant = 'bob'").orderBy("part").collect()
    assert len(parts) > 1 and "".join(p["text"] for p in parts) == found["bob"]["text"]


def test_neighbours_against_brute_force(spark):
    rng = np.random.default_rng(4)
    points = rng.normal(size=(700, 6)).astype("float32").tolist()
    points[100:160] = [points[100]] * 60
    odd = [None, [0.0] * 6, [1.0, None, 0.0, 0.0, 0.0, 0.0], [float("nan")] * 6, [1.0] * 5]
    table = spark.createDataFrame(list(enumerate(points + odd)), "vec_id long, embedding array<float>")
    queries = table.where("vec_id % 20 = 0")
    exact = np.array(points) @ np.array(points).T
    for share, least in ((1.0, 1.0), (0.55, 0.9)):
        found: dict = {}
        for r in sorted(vector_index.nearest_vectors(table, queries, k=5, visited_share=share).collect()):
            found.setdefault(r["query_id"], []).append(r["vec_id"])
            assert r["score"] == pytest.approx(exact[r["query_id"], r["vec_id"]], abs=1e-12)
        assert sorted(found) == list(range(0, 700, 20))
        recall = []
        for query, got in found.items():
            order = [i for i in np.lexsort((np.arange(700), -exact[query].round(12))) if i != query][:5]
            recall.append(len(set(order) & set(got)) / 5)
        assert np.mean(recall) >= least
    assert vector_index.nearest_vectors(table.where("vec_id >= 700 and vec_id < 704"), queries).count() == 0


def test_wavelet_answers_match_the_tokens():
    rng = np.random.default_rng(5)
    documents = [rng.choice([2, 7, 9, 40000, 49407], n).astype("<u4").tobytes() for n in (0, 1, 700, 3)]
    data = wavelet.write_shard([1, 5, 6, 9], documents) + b"\n" + wavelet.write_shard([10], [b""])
    shard, empty = wavelet.shards_of(data)
    tokens = np.frombuffer(b"".join(documents), "<u4")
    assert (shard.tokens() == tokens).all() and shard.lengths.tolist() == [0, 1, 700, 3] and empty.n == 0
    for place in (0, 1, 511, 512, 703):
        assert shard.token(place) == tokens[place]
    for token in (2, 9, 49407, 8):
        places = np.flatnonzero(tokens == token)
        assert shard.count(token) == len(places) and shard.count(token, 300) == (places < 300).sum()
        assert [shard.find(token, k) for k in range(0, len(places), 50)] == places[::50].tolist()


def test_token_files_round_trip(spark, tokenizer_file, monkeypatch):
    monkeypatch.setattr(wavelet, "TEXT_BYTES", 2000)
    texts = ["Größe, it's  A#b\n\tΣΑΣ é", None, "", "#", "x" * 3000, *(f"word{i} Test! " * i for i in range(40))]
    docs = spark.createDataFrame([(3 * i - 9, t) for i, t in enumerate(texts)], "doc_id long, text string")
    found = wavelet.index_tokens(docs.repartition(5), tokenizer_file, 2).orderBy("doc_id").collect()
    direct, start = Tokenizer.from_file(tokenizer_file), 0
    assert len(found) == len(texts)
    for row, text in zip(found, texts):
        ids = [*direct.encode(text or "", add_special_tokens=False).ids, 2]
        crc = zlib.crc32(struct.pack(f"<{len(ids)}I", *ids))
        assert tuple(row)[1:] == (start, len(ids), crc)
        start += len(ids)


@pytest.mark.parametrize("block", [1, 3, 1000])
def test_documents_found_across_blocks(spark, block):
    end = 99
    files = {"a": [5, 6, 99, 99, 1, 2, 3, 4, 5, 6, 7, 99], "b": [1, 2, 99, 8, 8], "c": [1, 2, 3]}
    folder = shared_folder(spark)
    for name, ids in files.items():
        text = struct.pack(f"<{len(ids)}I", *ids).decode("latin-1")
        spark.createDataFrame([(text,)], "ids string").coalesce(1).write.text(f"{folder}/{name}")
    found = token_files.scan_separators(spark, f"{folder}/*", end, block)
    rows = sorted((r["file"].split("/")[-2], r["start"], r["n_tokens"], r["ended"]) for r in found.collect())
    assert rows == [
        ("a", 0, 3, True), ("a", 3, 1, True), ("a", 4, 8, True),
        ("b", 0, 3, True), ("b", 3, 2, False), ("c", 0, 3, False),
    ]
    assert found.where(F.col("n_tokens") < 1).count() == 0


def test_separator_scan_of_documents(spark, sf0001, tokenizer_file):
    # Made-up texts beside the table: a separator's own string, repeats, no text, odd spaces.
    from tillflow.llm import queries

    encoder = token_files.WordTokens(open(tokenizer_file, encoding="utf-8").read())
    tokenizer = Tokenizer.from_file(tokenizer_file)
    texts = ["", None, "a\u00a0b\u2003c", "It's 24\u00bd  <b> x\ty\n", "O'Neil\x1f \u0130I", "\ue000 \uf8ff", "word,", "word,"]
    want = [tokenizer.encode(t or "", add_special_tokens=False).ids for t in texts]
    assert [np.frombuffer(ids, "<u4").tolist() for ids in encoder.encode(texts)] == want
    docs = spark.read.parquet(f"{sf0001}/documents.parquet").collect()
    want = sorted(len(tokenizer.encode(r["text"] or "", add_special_tokens=False).ids) + 1 for r in docs)
    rows = queries.document_token_counts(spark, sf0001).collect()
    assert sorted(r["n_tokens"] for r in rows) == want and all(r["ended"] for r in rows)
    assert len({(r["file"], r["document"]) for r in rows}) == len(rows)
    files = shared_folder(spark)
    odd = spark.createDataFrame([("a <|endoftext|> b",), (None,), ("",)], "text string").coalesce(1)
    token_files.write_flat_files(odd, files, tokenizer_file, 49407, "<|endoftext|>")
    assert sorted(r["n_tokens"] for r in token_files.scan_separators(spark, files, 49407, id_bytes=2).collect()) == [1, 1, 3]


def test_token_files_follow_document_ids_not_file_names(spark, scratch):
    folder = os.path.join(scratch, "named-files")
    os.makedirs(folder)
    tokens = np.arange(7, dtype="<u4").tobytes()
    for name, ids in (("part-99999", [1, 2]), ("part-100000", [3])):
        with open(os.path.join(folder, name), "wb") as file:
            file.write(wavelet.write_shard(ids, [tokens] * len(ids)))
    rows = wavelet.read_token_files(spark, folder).collect()
    assert {r["doc_id"]: r["start"] for r in rows} == {1: 0, 2: 7, 3: 14}


def test_automaton_grows_with_the_benchmark_not_with_its_windows():
    items = [(i, " ".join(f"w{i}x{k}" for k in range(300))) for i in range(200)]
    windows = decontamination._Windows(items, 13)
    stats = windows.automaton.get_stats()
    assert stats["nodes_count"] <= 1.1 * 200 * 300


def test_contamination_of_an_empty_table_and_repeated_rows(spark):
    words = " ".join(f"w{i}" for i in range(20))
    items = decontamination.benchmark_items(spark.createDataFrame([(1, words)], "item_id long, text string"))
    docs = spark.createDataFrame([(1, words, 3), (1, words, 3), (2, "w1 w2", 4)], "doc_id long, text string, ranges int")
    found = decontamination.find_contamination(docs, items)
    assert sorted(r["n_hit"] for r in found.collect()) == [0, 20, 20]
    assert [tuple(r) for r in decontamination.drop_contaminated(docs, items).collect()] == [(2, "w1 w2", 4)]
    assert decontamination.find_contamination(docs.where("false"), items).collect() == []
