"""Phrase fingerprints against phrase sets built in memory."""

import random

import pytest

from tabcluster.llm.phrase_fingerprint import KEPT, add_fingerprints, likeness, phrase_ends


def phrases(symbols):
    seen, ends, at = set(), [], 0
    while at < len(symbols):
        size = 1
        while tuple(symbols[at : at + size]) in seen and at + size < len(symbols):
            size += 1
        seen.add(tuple(symbols[at : at + size]))
        at += size
        ends.append(at)
    return seen, ends


def test_phrases_are_the_shortest_new_runs():
    deal = random.Random(1)
    for size in (0, 1, 2, 50, 3000):
        symbols = [deal.randrange(7) for _ in range(size)]
        assert phrase_ends(symbols) == phrases(symbols)[1]


def test_likeness_is_the_similarity_of_phrase_sets(spark):
    deal = random.Random(2)
    word = lambda: "".join(deal.choice("abcdeéß") for _ in range(3))
    texts = [" ".join(word() for _ in range(n)) for n in (5, 40, 90, 4000)]
    pairs = [(a, b[: len(b) // 2] + a[len(a) // 2 :]) for a in texts for b in texts]
    pairs += [("", None), (None, "a"), ("中文字符", "中文字母"), ("a b", "a b")]
    df = add_fingerprints(add_fingerprints(spark.createDataFrame(pairs, "text string, other string"), out="x"), "other", "y")
    for r in df.withColumn("alike", likeness("x", "y")).collect():
        known = [phrases(_symbols(t or ""))[0] for t in (r.text, r.other)]
        exact = len(known[0] & known[1]) / (len(known[0] | known[1]) or 1) if r.text or r.other else 1
        assert len(r.x) == min(KEPT, len(known[0]))
        assert r.alike == pytest.approx(exact, abs=1e-9 if len(known[0] | known[1]) <= KEPT else 0.2)


def _symbols(text):
    out = []
    for at, c in enumerate(text):
        joined = at and c.isalnum() and text[at - 1].isalnum() and ord(c) < 0x800
        if out and (joined or c == " "):
            out[-1] += c
        else:
            out.append(c)
    return out
