"""Line deduplication against all pairs of lines compared in memory, on lines made up for the test."""

import random

import pytest

from tabcluster.llm.line_dedup import drop_repeated_lines
from tabcluster.llm.tables import Scratch
from tests.llm.work_folders import folders


def shingles(line):
    line = line.lower().strip(" \t\x0b\f\r")
    return {line[i : i + 5] for i in range(len(line) - 4)} or {line}


def expected(docs):
    lines = [(key, at, line) for key, text in sorted(docs.items()) for at, line in enumerate(text.split("\n")) if line.strip()]
    sets = [shingles(line) for _, _, line in lines]
    group = list(range(len(lines)))

    def root(i):
        while group[i] != i:
            i = group[i]
        return i

    for i in range(len(lines)):
        for j in range(i):
            if len(sets[i] & sets[j]) >= 0.75 * len(sets[i] | sets[j]):
                a, b = sorted((root(i), root(j)))
                group[b] = a
    gone = {lines[i][:2] for i in range(len(lines)) if root(i) != i}
    return {key: "\n".join(x for at, x in enumerate(text.split("\n")) if (key, at) not in gone) for key, text in docs.items()}


def test_kept_lines_equal_those_of_all_pairs(spark):
    deal = random.Random(11)
    word = lambda: "".join(deal.choice("abcdefghijklmnopqrstuvwxyzéß") for _ in range(deal.randrange(2, 9)))
    lines = [" ".join(word() for _ in range(deal.randrange(1, 30))) for _ in range(150)]
    lines += ["", "ab", "AB ", "中文一行没有空格的文字", "https://www.example.org/one", "https://www.example.org/two-other"]

    def changed(line):
        at = deal.randrange(len(line) + 1)
        return deal.choice([line, line.upper(), f" {line}", line[:at] + "x" + line[at:], line])

    docs = {i: "\n".join(changed(deal.choice(lines)) for _ in range(deal.randrange(12))) for i in range(60)}
    df = spark.createDataFrame(list(docs.items()), "doc_id long, text string").repartition(5)
    found = {r.doc_id: r.text for r in drop_repeated_lines(df).collect()}
    want = expected(docs)
    differing = [k for k in docs if found[k] != want[k]]
    assert len(differing) <= 1, [(found[k], want[k]) for k in differing[:2]]  # bands may miss a pair near the limit


def test_what_the_search_staged_is_removed(spark):
    before = folders(spark)
    df = spark.createDataFrame([(i, f"one line that nearly all have {i}\nanother of number {i * i}") for i in range(20)], "doc_id long, text string")
    found = drop_repeated_lines(df)
    assert {name for name, _ in folders(spark) - before} <= {"lines", "links", "first-lines", "removed-lines"}
    assert found.count() == 20


@pytest.fixture
def compared(monkeypatch):
    """The numbers of pairs of lines whose shingle sets were compared."""
    found = []
    stage = Scratch.stage

    def counted(self, df, name):
        staged = stage(self, df, name)
        if name == "line-pairs":
            found.append(staged.count())
        return staged

    monkeypatch.setattr(Scratch, "stage", counted)
    return found


def test_copies_with_too_many_changes_are_not_compared_with_each_other(spark, compared):
    deal = random.Random(3)
    letters = lambda n: "".join(deal.choice("abcdefghijklmnopqrstuvwxyz") for _ in range(n))
    passage = [letters(5) for _ in range(80)]
    docs = {i: " ".join(letters(5) if deal.random() < 0.12 else word for word in passage) for i in range(150)}
    found = drop_repeated_lines(spark.createDataFrame(list(docs.items()), "doc_id long, text string"))
    assert {r.doc_id: r.text for r in found.collect()} == expected(docs)
    assert sum(compared) < 10 * len(docs), compared


def test_groups_that_are_only_half_alike_are_not_compared_line_by_line(spark, compared):
    deal = random.Random(5)
    letters = lambda n: "".join(deal.choice("abcdefghijklmnopqrstuvwxyz ") for _ in range(n))
    start, other, end = letters(100), letters(100), letters(300)

    def changed(line):
        at = deal.randrange(20, 480)
        return line[:at] + "#" + line[at + 1 :]

    docs = {i: changed((start if i % 2 else other) + end) for i in range(120)}
    found = drop_repeated_lines(spark.createDataFrame(list(docs.items()), "doc_id long, text string"))
    assert {r.doc_id: r.text for r in found.collect()} == expected(docs)
    assert sum(compared) < 10 * len(docs), compared
