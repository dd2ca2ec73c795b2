"""Collocations against a count of every phrase in memory, on texts made up for the test."""

import random
import re
from collections import Counter

import numpy as np
import pytest

from tabcluster.llm import collocations


def expected(rows, least, longest=5):
    counts, total = {}, Counter()
    for lang, text in rows:
        lang, text = lang or "und", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", text):
            words = re.findall(r"[^\x20\x09]+", piece)
            total[lang] += len(words)
            for size in range(1, longest + 1):
                for i in range(len(words) - size + 1):
                    counts.setdefault(lang, Counter())[tuple(words[i : i + size])] += 1
    out = set()
    for lang, found in counts.items():
        frequent = {p for p, n in found.items() if n >= least and len(p) > 1}
        inside = {p for q in frequent for p in (q[1:], q[:-1]) if found[p] == found[q]}
        for p in frequent - inside:
            cuts = [(1000 * found[p] * total[lang] // (found[p[:k]] * found[p[k:]]), k) for k in range(1, len(p))]
            score, k = min(cuts)
            out.add((lang, " ".join(p), found[p], found[p[:k]], found[p[k:]], total[lang], score))
    return out


def made_up(seed, rows):
    deal = random.Random(seed)
    words = ["the", "The", "new", "york", "times", "É", "straße", "a\x0bb", "x-1", "中文"]
    breaks = [" ", " ", " ", "  ", "\t", ". ", "\n", ",", "!?"]
    text = lambda: "".join(deal.choice(words) + deal.choice(breaks) for _ in range(deal.randrange(40)))
    return [(deal.choice(["en", "de", None]), text()) for _ in range(rows)] + [(None, None), ("en", ""), ("en", " ,. ")]


@pytest.mark.parametrize("slice_size", [4_000_000, 20])
def test_phrases_and_scores_equal_a_count_in_memory(spark, monkeypatch, slice_size):
    monkeypatch.setattr(collocations, "SLICE", slice_size)
    rows = made_up(5, 300)
    longest = 5 if slice_size > 20 else 3
    df = spark.createDataFrame(rows, "lang string, text string").repartition(5)
    assert {tuple(r) for r in collocations.phrases(df, least=6, longest=longest).collect()} == expected(rows, 6, longest)


def test_no_documents_have_no_phrases(spark):
    assert collocations.phrases(spark.createDataFrame([], "lang string, text string"), longest=3).count() == 0


def test_dense_and_sparse_tiles_count_alike(monkeypatch):
    a, b = np.random.default_rng(3).zipf(1.3, (2, 50_000)).clip(0, 10**6)
    expected = Counter(zip(a.tolist(), b.tolist(), strict=True))
    for dense in (1, 10**9):
        monkeypatch.setattr(collocations, "DENSE", dense)
        codes, counts = collocations.count_pairs(a, b)
        assert dict(zip(zip((codes >> 32).tolist(), (codes & 0xFFFFFFFF).tolist(), strict=True), counts.tolist(), strict=True)) == expected
