"""Learned text scores on small made-up corpora, odd rows included."""

from __future__ import annotations

import random

from hypemeter.llm import decontamination, language_id, toxicity

ODD = [None, "", " \n", "12 34", "é" * 20_000]


def _texts(rng, words, n):
    return [" ".join(rng.choices(words, k=rng.randrange(5, 40))) for _ in range(n)]


def test_toxicity_finds_altered_insults(spark):
    rng = random.Random(1)
    words = ["garden", "window", "letter", "morning", "thinking", "river", "stone", "paper", "idle", "stump"]
    clean = _texts(rng, words, 200)
    # an insult must occur in many contexts to be told from a copied passage
    insults = ["blockhead", "numskull"]
    toxic = [f"{t} {rng.choice(words)}{i} {rng.choice(insults)} {t}" for i, t in enumerate(clean)]
    rows = [(i, t, int(i >= 200), "x") for i, t in enumerate(clean + toxic)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, toxic int, toxicity string")
    model = toxicity.fit_toxicity(frame, frame)
    asked = ["you blockhead", "you bl.ock.head", "you b l o c k h e a d", "you blocxkhead", *clean[:20], *ODD]
    docs = spark.createDataFrame(list(enumerate(asked)), "doc_id long, text string")
    scores = {r.doc_id: r.toxicity for r in toxicity.score_toxicity(docs, model).collect()}
    assert len(scores) == len(asked) and all(0 <= s <= 1 for s in scores.values())
    assert all(scores[i] >= 0.5 for i in range(4))
    assert all(scores[i] < 0.5 for i in range(4, len(asked)))


def test_languages(spark):
    rng = random.Random(2)
    words = {
        "en": "the house and water with night about people there where".split(),
        "de": "das haus und wasser mit nacht leute dort wohin über".split(),
    }
    rows = [(i, t, lang) for lang, w in words.items() for i, t in enumerate(_texts(rng, w, 60))]
    rows += [(1000, None, "en"), (1001, "no language", None)]
    pieces = language_id.read_pieces()
    model = language_id.fit_languages(spark.createDataFrame(rows, "doc_id long, text string, lang string"), pieces)
    asked = [*_texts(rng, words["en"], 20), *_texts(rng, words["de"], 20), *ODD]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(asked)], "doc_id long, text string, score string")
    found = {r.doc_id: r for r in language_id.identify_languages(docs, model).collect()}
    assert [found[i].lang_pred for i in range(40)] == ["en"] * 20 + ["de"] * 20
    assert [found[i].lang_pred for i in range(40, 44)] == ["und"] * 4
    assert found[44].lang_pred in words and all(0 <= r.score <= 1 for r in found.values())


def test_leaks_and_paraphrases(spark):
    rng = random.Random(3)
    words = [f"{a}{b}" for a in ("ka", "lo", "mi", "nu", "pe") for b in ("ran", "sel", "tis", "von", "wur", "zad")]
    items = [[f"q{i}{w}" for w in rng.choices(words, k=30)] for i in range(6)]
    reworded = [w if k % 5 else "other" for k, w in enumerate(items[1])]
    texts = [" ".join(rng.choices(words, k=200)) for _ in range(40)]
    texts += [f"{texts[0]} {' '.join(items[0])} {texts[1]}", " ".join(reworded), *ODD]
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, item_id int")
    benchmark = [(i, " ".join(x)) for i, x in enumerate(items)] + [(9, None), (10, ""), (11, "karan"), (0, " ".join(items[0]))]
    found = decontamination.benchmark_leaks(docs, spark.createDataFrame(benchmark, "item_id long, text string"))
    assert {(r.doc_id, r.item_id) for r in found.collect()} == {(40, 0), (41, 1)}
