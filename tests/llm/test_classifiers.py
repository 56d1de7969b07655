"""Compression classifiers: held-out accuracy on invented words, and odd rows."""

import random

import pyarrow as pa

from tillflow.llm.language import UNKNOWN, identify_language, keep_identified, learn_languages
from tillflow.llm.toxicity import _origins, learn_toxicity, score_toxicity

# Languages and insults made up for the test.
SYLLABLES = {"north": ["ka", "tor", "vin", "ske", "ral"], "south": ["mio", "lua", "zée", "pao", "nui"]}
INSULTS = ["grobnak", "flurpid", "snazzle"]


def sentence(rng, lang, words):
    return " ".join("".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4))) for _ in range(words))


def test_language_of_unseen_texts(spark):
    rng = random.Random(1)
    rows = [(i, sentence(rng, lang, rng.randint(20, 90)), lang) for i in range(120) for lang in SYLLABLES]
    schema = "doc_id long, text string, lang string"
    dictionaries = learn_languages(spark.createDataFrame(rows[:160] + [(0, None, "north"), (0, "kator", None)], schema))
    assert sorted(dictionaries) == sorted(SYLLABLES)
    found = identify_language(spark.createDataFrame(rows[160:], schema), dictionaries).collect()
    right = [r["lang_pred"] == row[2] for r, row in zip(found, rows[160:])]
    assert sum(right) >= 0.97 * len(right)


def test_language_left_out_of_training_is_rejected(spark):
    rng = random.Random(4)
    syllables = SYLLABLES | {"west": ["bru", "hof", "lig", "dem", "wux"]}
    texts = {
        lang: [" ".join("".join(rng.choices(own, k=rng.randint(1, 4))) for _ in range(150)) for _ in range(100)]
        for lang, own in syllables.items()
    }
    known = [(0, text, lang) for lang in SYLLABLES for text in texts[lang][:60]]
    dictionaries = learn_languages(spark.createDataFrame(known, "doc_id long, text string, lang string"))
    rows = [(i, text) for i, lang in enumerate(syllables) for text in texts[lang][60:]]
    found = identify_language(spark.createDataFrame(rows, "doc_id long, text string"), dictionaries).collect()
    rejected = [sum(r["rejected"] for r in found if r["doc_id"] == i) for i in range(3)]
    assert rejected[0] <= 1 and rejected[1] <= 1 and rejected[2] >= 36


def test_digits_and_fractions_are_no_letters(spark):
    dictionaries = {"a": b"the kator vinska toral", "b": b"mio luapao nuimio"}
    rows = [(i, t) for i, t in enumerate(["5\u00b2 + 3\u00b2 = 34", "\u00bd", "\u2460\u2461", "\u0663"])]
    found = identify_language(spark.createDataFrame(rows, "doc_id long, text string"), dictionaries).collect()
    assert {r["lang_pred"] for r in found} == {UNKNOWN}


def test_short_insults_are_learned(spark):
    rng = random.Random(5)
    rows = [(f"{sentence(rng, 'north', 8)} {'zog' if i % 5 == 0 else 'kat'} {sentence(rng, 'north', 8)}", int(i % 5 == 0)) for i in range(600)]
    assert b" zog " in learn_toxicity(spark.createDataFrame(rows, "text string, toxic int")).toxic


def test_texts_without_language(spark):
    dictionaries = {"a": b"the kator vinska toral", "b": b"mio luapao nuimio"}
    odd = spark.createDataFrame(
        [(1, None), (2, ""), (3, "12 -- 34 …"), (4, "kator " * 50_000), (None, "the kator vinska")], "doc_id long, text string"
    )
    found = {r["doc_id"]: r for r in identify_language(odd, dictionaries).collect()}
    assert [found[i]["lang_pred"] for i in (1, 2, 3)] == [UNKNOWN] * 3
    assert all(found[i]["rejected"] and found[i]["score"] == 0 for i in (1, 2, 3))
    assert {found[4]["lang_pred"], found[None]["lang_pred"]} == {"a"}
    assert {r["doc_id"] for r in keep_identified(odd, dictionaries).collect()} == {4, None}
    assert identify_language(odd, {}).where(f"lang_pred = '{UNKNOWN}'").count() == 5
    assert identify_language(odd.where("false"), dictionaries).count() == 0


def test_toxicity_of_unseen_texts(spark):
    rng = random.Random(2)
    rows = []
    for i in range(600):
        words = sentence(rng, "north", rng.randint(30, 120)).split()
        toxic = int(i % 6 == 0)
        for _ in range(3 * toxic):
            words.insert(rng.randrange(len(words)), rng.choice(INSULTS))
        rows.append((i, " ".join(words), toxic))
    schema = "doc_id long, text string, toxic int"
    model = learn_toxicity(spark.createDataFrame(rows[:450] + [(0, None, 1), (0, "x", None)], schema))
    found = score_toxicity(spark.createDataFrame(rows[450:], schema), model).collect()
    wrong = [r for r, row in zip(found, rows[450:]) if r["predicted"] != row[2]]
    assert len(wrong) <= 3
    odd = spark.createDataFrame([(1, None), (2, ""), (3, "x" * 200_000)], "doc_id long, text string")
    assert all(0 <= r["score"] < 0.7 for r in score_toxicity(odd, model).collect())


def test_toxic_words_are_found_in_any_number_of_texts(spark):
    rng = random.Random(3)
    rows = []
    for i in range(10_000):
        toxic = int(i % 8 == 0)
        # Most toxic texts hold the insult, and so does one of 175 ordinary ones.
        insult = INSULTS[0] if (i % 5 if toxic else i % 175 == 1) else ""
        rows.append((f"{sentence(rng, 'north', 6)} {insult} {sentence(rng, 'north', 6)}", toxic))
    rows += [(f"{sentence(rng, 'north', 6)} umbrella {sentence(rng, 'north', 6)}", 1)] * 400
    model = learn_toxicity(spark.createDataFrame(rows, "text string, toxic int"))
    assert INSULTS[0].encode() in model.toxic
    assert b"umbrella" not in model.toxic  # one text, copied


def test_copies_share_an_origin():
    passage = "the quick brown fox jumps over the lazy dog"
    same = _origins(pa.array([passage, "x", passage.upper(), "", None, "x", passage + "!", "short text"]))
    assert same[0] == same[2] and same[1] == same[5] and same[3] == same[4]
    assert len({same[0], same[1], same[3], same[7]}) == 4
    assert (_origins(pa.array(["x", passage])) == same[[1, 0]]).all()


def test_nothing_labelled(spark):
    model = learn_toxicity(spark.createDataFrame([], "text string, toxic int"))
    found = score_toxicity(spark.createDataFrame([(1, "grobnak")], "doc_id long, text string"), model).first()
    assert found["predicted"] == 0
