"""Near-duplicate groups against a brute-force comparison of all pairs."""

import random
import re

import numpy as np
import pyarrow as pa
import pytest

from tillflow.llm import near_duplicates as nd


def shingles(text, words):
    found = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    if len(found) < words:
        return {tuple(found)} if found else set()
    return set(zip(*(found[i:] for i in range(words))))


def brute_force(rows, words, percent):
    sets = {i: shingles(t, words) for i, t in rows}
    root = {i: i for i in sets}

    def top(i):
        while root[i] != i:
            i = root[i]
        return i

    ids = sorted(sets)
    for n, a in enumerate(ids):
        for b in ids[n + 1 :]:
            if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                low, high = sorted((top(a), top(b)))
                root[high] = low
    return {i: (len(sets[i]), top(i), top(i) == i) for i in ids}


def made_up_texts(rng):
    """Texts made up for the test: chains of edited copies, exact copies, a
    passage shared by unrelated texts, and odd ones."""
    word = lambda: "".join(rng.choice("abcdeéß") for _ in range(rng.randint(2, 7)))
    passage = " ".join(word() for _ in range(30))
    texts = [None, "", " \t\n", "one", "ONE", "one two", "One  Two\n", "a\x1fb c d e f", "x " * 500]
    for size in (4, 12, 60, 400):
        for _ in range(4):
            base = [word() for _ in range(size)]
            for _ in range(8):
                texts.append(" ".join(base))
                for _ in range(rng.randint(0, 1 + size // 40)):
                    base[rng.randrange(size)] = word()
            texts += [" ".join(base).upper()] * 3
    texts += [passage + " " + " ".join(word() for _ in range(rng.randint(3, 80))) for _ in range(30)]
    rng.shuffle(texts)
    return [(i * 3 + 1, t) for i, t in enumerate(texts)]


@pytest.mark.parametrize(("words", "percent"), [(3, 85), (5, 80)])
def test_groups_match_brute_force(spark, monkeypatch, words, percent):
    rows = made_up_texts(random.Random(words))
    docs = spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id long, text string, component_id string")
    found = {r[0]: tuple(r)[1:] for r in nd.near_duplicates(docs, words=words, percent=percent).collect()}
    assert found == brute_force(rows, words, percent)


def test_large_groups_are_compared_in_blocks(spark, monkeypatch):
    monkeypatch.setattr(nd, "BLOCK_SETS", 5)
    rows = made_up_texts(random.Random(9))
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = {r[0]: tuple(r)[1:] for r in nd.near_duplicates(docs, words=3, percent=85).collect()}
    assert found == brute_force(rows, 3, 85)


def test_empty_table_and_kept_rows(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert nd.near_duplicates(empty).count() == 0
    docs = spark.createDataFrame(
        [(1, "a b c d e f"), (2, "A b c d e f"), (3, None), (None, "a b c d e f")], "doc_id long, text string"
    )
    left = nd.drop_near_duplicates(docs)
    assert sorted(left.collect(), key=str) == sorted([(1, "a b c d e f"), (3, None), (None, "a b c d e f")], key=str)


def test_comparisons_grow_with_the_table_where_all_texts_share_a_passage(spark):
    def compared(n):
        # Made-up texts: the same licence passage in each, otherwise words of their own.
        licence = " ".join(f"licence{i}" for i in range(25))
        texts = [licence + " " + " ".join(f"w{i}x{k}" for k in range(60)) for i in range(n)]
        sets = [(i, h) for i, h in enumerate(nd.shingle_sets(pa.array(texts), 3))]
        rows = [(i, len(h), h[: nd.LISTED_FROM].view(np.int64).tolist()) for i, h in sets]
        distinct = spark.createDataFrame(rows, "id long, n_shingles long, keys array<long>")
        lists = nd._rarest_shared(distinct, 85).groupBy("key").count()
        return lists.selectExpr("coalesce(sum(count * (count - 1) / 2), 0)").first()[0]

    assert compared(2000) <= 4 * compared(500) + 2000
