"""Phrase mining against counting every phrase."""

import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from tillflow.llm import phrases


def every_phrase(rows, most=2000, least=30, percent=80):
    """The result by definition: count all runs of one to four words, score, drop, sort."""
    counts, total = defaultdict(Counter), Counter()
    for text, lang in rows:
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split("[.,;:!?\n-\r]", lower):
            words = re.findall("[^ \t]+", piece)
            total[lang or "und"] += len(words)
            for n in (1, 2, 3, 4):
                counts[lang or "und"].update(tuple(words[i : i + n]) for i in range(len(words) - n + 1))
    out = []
    for lang, own in counts.items():
        frequent = {p: a for p, a in own.items() if a >= least and len(p) > 1}
        inside = set()
        for p, a in frequent.items():
            for n in range(2, len(p)):
                for i in range(len(p) - n + 1):
                    if 100 * a >= percent * own[p[i : i + n]]:
                        inside.add(p[i : i + n])
        found = []
        for p, a in frequent.items():
            if p not in inside:
                score, _, l, r = min((2000000 * a // (own[p[:k]] + own[p[k:]]), k, own[p[:k]], own[p[k:]]) for k in range(1, len(p)))
                found.append((-score, -a, " ".join(p).encode(), l, r))
        for rank, (score, a, phrase, l, r) in enumerate(sorted(found)[:most], 1):
            out.append((lang, rank, phrase.decode(), -a, l, r, total[lang], -score))
    return sorted(out)


def mined(spark, rows, **options):
    docs = spark.createDataFrame(rows, "text string, lang string").repartition(3)
    return sorted(map(tuple, phrases.collocations(docs, **options).collect()))


@pytest.fixture(scope="module")
def rows():
    """Random words with set phrases among them, made up for the test."""
    rng = np.random.default_rng(3)
    fixed = ["new york city", "of the", "to be or not", "a a a a a", "over there", "Été été", "x-ray y-ray"]
    out = []
    for i in range(300):
        words = [f"w{int(w)}" for w in rng.zipf(1.5, 60) % 40]
        for at in rng.integers(0, 60, 12):
            words[at] = fixed[int(rng.integers(len(fixed)))]
        text = "".join(w + str(rng.choice([" ", " ", "  ", "\t", ". ", "\n", ","], p=[0.6, 0.1, 0.1, 0.05, 0.05, 0.05, 0.05])) for w in words)
        out.append((text, [None, "en", "fr", "und"][i % 4]))
    return out + [(None, "en"), ("", None), (" ... ", "fr"), ("\x00 nul \x1f", "en"), ("word", "lone")] + out[:20]


def test_equals_counting_every_phrase(spark, rows):
    assert mined(spark, rows, least=5) == every_phrase(rows, least=5)


@pytest.mark.parametrize("most", [1, 7, 40])
def test_stops_early_with_the_same_result(spark, rows, most):
    assert mined(spark, rows, most=most, least=3) == every_phrase(rows, most=most, least=3)


def test_threshold_falls_until_enough_phrases_survive(spark):
    # Made-up text: the best pairs all lie inside longer phrases, so the first
    # rounds find too few survivors.
    long = [" ".join(f"p{i}q{k}" for k in range(4)) for i in range(30)]
    weak = [f"u{i % 7} v{i % 5}" for i in range(35)]
    rows = [(". ".join(long + weak), "en")] * 6
    assert mined(spark, rows, most=35, least=5) == every_phrase(rows, most=35, least=5)


def test_empty_table_and_extra_columns(spark):
    assert mined(spark, []) == []
    docs = spark.createDataFrame([("a b " * 20, "en", 1, 2)], "text string, lang string, words int, key int")
    assert [r["phrase"] for r in phrases.collocations(docs, least=5).collect()] == ["a b a b", "b a b a"]
