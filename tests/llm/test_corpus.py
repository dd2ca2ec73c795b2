"""Corpus operators against brute force, exact round trips and the libraries they agree with.

All texts are made up for the tests.
"""

import os
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from tabcluster.llm import (
    bpe,
    decontaminate,
    language,
    line_dedup,
    pii,
    quality,
    sharding,
    similar_documents,
    vector_search,
    warc,
)

TOKENIZERS = os.environ["TOKENIZER_DIR"]
ODD = [None, "", " \n\t ", "a", "Ärger über ½ ² 日本語", "word " * 3000, "x" * 20_000, "<|endoftext|> \r\n\r\n  y", "same text here", "same text here"]


def _text(rng, n):
    return " ".join("".join(rng.choices("abcdeio", k=rng.randint(1, 7))) for _ in range(n))


@pytest.fixture(scope="module")
def odd(spark):
    rows = [(i, t, "en", "clash") for i, t in enumerate(ODD)] + [(None, "no key", None, None), (3, "a", "en", "clash")]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, score string")


def _operators(df):
    spec = bpe.read_spec(TOKENIZERS)
    labels = df.select("doc_id", F.lit(1).alias("quality"))
    yield "tokens", bpe.decode(bpe.encode(df, spec), spec)
    yield "language", language.identify(df, language.fit(df, language.read_pieces(TOKENIZERS), passes=1))
    yield "quality", quality.score(df, quality.fit(df, labels))
    yield "personal data", pii.find(df, pii.train([]))
    yield "similar", similar_documents.link(df)
    yield "shards", sharding.assign(df, 3)
    yield "lines", line_dedup.drop_repeated_lines(df)
    yield "pages", warc.round_trip(df, "doc_id", "lang", "text")


def test_odd_rows_give_one_result_each(odd):
    for name, result in _operators(odd):
        assert result.count() == odd.count(), name


def test_empty_tables_give_empty_results(odd):
    for name, result in _operators(odd.limit(0)):
        assert result.count() == 0, name


def test_tokens_equal_the_library(spark, odd):
    library = Tokenizer.from_file(f"{TOKENIZERS}/byte_bpe_50k.json")
    rng = random.Random(1)
    texts = ["".join(rng.choices("aab  '\n\ts19é½!?日‍", k=60)) for _ in range(300)] + ["aaaaaaa", "I'll we've"]
    df = spark.createDataFrame([(t,) for t in texts], "text string").unionByName(odd.select("text"))
    spec = bpe.read_spec(TOKENIZERS)
    for row in bpe.decode(bpe.encode(df, spec), spec).collect():
        assert row.token_ids == library.encode(row.text or "", add_special_tokens=False).ids
        assert row.decoded == (row.text or "")


def test_similar_documents_equal_brute_force(spark):
    rng = random.Random(2)
    texts = []
    for _ in range(12):
        base = _text(rng, rng.choice([3, 8, 40, 200])).split()
        for _ in range(rng.randint(1, 12)):
            words = list(base)
            for _ in range(rng.randint(0, 3)):
                words[rng.randrange(len(words))] = _text(rng, 1)
            texts.append(" ".join(words).upper() if rng.random() < 0.2 else "  ".join(words))

    def shingles(text):
        w = text.lower().split()
        return {tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))}

    sets, group = [shingles(t) for t in texts], list(range(len(texts)))
    for i in range(len(texts)):
        for j in range(i):
            if 100 * len(sets[i] & sets[j]) >= 75 * len(sets[i] | sets[j]):
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for common in (2, 32):  # with 2, nearly all shingles are indexed in pairs
        found = {r.doc_id: r.component_id for r in similar_documents.link(df, common=common).collect()}
        assert found == dict(enumerate(group))


def test_personal_data_patterns_equal_plain_expressions():
    plain = {
        "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
        "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        "card": r"[0-9]([ -]?[0-9])+",
        "phone": r"\+[0-9][ ().0-9-]+[0-9]",
    }

    def fits(kind, match):
        digits = re.sub("[^0-9]", "", match)
        return {
            "email": True,
            "ip": kind == "ip" and all(int(p) <= 255 for p in match.split(".")),
            "card": 13 <= len(digits) <= 19 and pii.luhn(digits),
            "phone": 9 <= len(digits) <= 15,
        }[kind]

    rng = random.Random(3)
    for _ in range(20_000):
        text = "".join(rng.choices("ab@.1290 -+()é", k=rng.randint(0, 40)))
        want = [(k, *m.span()) for k, p in plain.items() for m in re.finditer(p, text) if fits(k, m[0])]
        assert pii.pattern_spans(text) == want


def test_the_field_adds_phones_that_no_pattern_has(spark):
    field = pii.fit(pii.labelled_examples(spark))
    df = spark.createDataFrame([("Ask for (555) 201-7788 at noon",), ("It was version 2.0 of it",)], "text string")
    found = [[tuple(s) for s in r.spans] for r in pii.find(df, field).collect()]
    assert found == [[("phone", 8, 22)], []]


def test_models_tell_held_out_documents(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet")
    labels = spark.read.parquet(f"{data_root}/sf0.01/labels.parquet")
    test, train = docs.where("doc_id % 4 = 0"), docs.where("doc_id % 4 != 0")
    model = language.fit(train, language.read_pieces(TOKENIZERS))
    assert language.identify(test, model).where("lang_pred = lang").count() >= 0.97 * test.count()
    scored = quality.score(test, quality.fit(train, labels)).join(labels, "doc_id")
    assert scored.where("(score >= 0.7) = (quality = 1)").count() >= 0.95 * scored.count()


def test_rare_languages_and_long_pieces_are_learnt(spark):
    rng = random.Random(8)
    common = [(_text(rng, 5), "common") for _ in range(6000)]
    rows = [*common, *[("always the same", "copied")] * 3000, ("zut zut wuz", "rare")]
    df = spark.createDataFrame(rows, "text string, lang string")
    pieces = language.read_pieces(TOKENIZERS)
    model = language.fit(df, pieces, passes=1)
    assert model.languages == ["common", "copied", "rare"]
    assert language.identify(df.where("lang = 'rare'"), model).first().lang_pred == "rare"
    (row, found), = model._grids([b"xinternational"])
    assert found[12, 13, 0] >= 0  # a piece of 13 bytes


def test_documents_without_a_language_stay_in_the_corpus(spark):
    df = spark.createDataFrame([(1, "some text", None), (2, " 12 !", None), (3, None, None), (4, "日本", None)], "doc_id long, text string, lang string")
    assert {r.doc_id for r in corpus_pipeline.keep_known_languages(spark, df, "").collect()} == {1, 4}


def test_quality_reads_all_of_a_text_without_spaces():
    texts = ["語" * 64, "語" * 64 + "12!AB?" * 50, "語" * 64 + "ab,CD;" * 50]
    counts, _ = quality.term_counts(texts, quality.Numbering(), np.zeros(0, np.int64))
    assert len({c.tobytes() for c in counts}) == 3


def test_nearest_vectors(spark):
    random = np.random.default_rng(4)
    vectors = random.normal(size=(1500, 16))
    vectors[100:400] = vectors[100]  # many equal vectors
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(9000, None), (9020, [0.0] * 16), (9040, [float("nan")] * 16)]
    found = vector_search.search(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), F.col("vec_id") % 20 == 0, 10)
    got = {}
    for r in found.orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append(r.vec_id)
    hits = 0
    for q in range(0, 1500, 20):
        score = vectors @ vectors[q]
        score[q] = -np.inf
        hits += len(set(np.lexsort((np.arange(1500), -score))[:10]) & set(got[q]))
    assert len(got) == 75 and hits >= 0.9 * 750


def test_shards_are_even_gapless_and_keep_equal_texts(spark):
    rng = random.Random(5)
    texts = [_text(rng, rng.randint(1, 80)) for _ in range(2000)]
    df = spark.createDataFrame([(i, texts[i % 1500]) for i in range(2000)], "doc_id long, text string")
    rows = sharding.assign(df, 5).collect()
    sizes = [sum(r.size for r in rows if r.shard == s) for s in range(5)]
    assert max(sizes) - min(sizes) <= 0.02 * sum(sizes)
    for s in range(5):
        assert sorted(r.slot for r in rows if r.shard == s) == list(range(sum(r.shard == s for r in rows)))
    assert len({(r.text_crc32, r.shard) for r in rows}) == len({r.text_crc32 for r in rows})


def test_a_text_with_many_copies_leaves_the_other_shards_even(spark):
    rng = random.Random(9)
    texts = [_text(rng, 20) for _ in range(1400)] + ["a text of which there are so many copies that they fill a third of it all"] * 960
    rows = sharding.assign(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), 8).collect()
    sizes = sorted(sum(r.size for r in rows if r.shard == s) for s in range(8))
    assert sizes[7] == 960 * (len(texts[-1]) + 1) and sizes[7] > 0.3 * sum(sizes)
    assert sizes[6] - sizes[0] <= 0.02 * sum(sizes)


def test_benchmark_items_are_found_when_reworded(spark):
    rng = random.Random(6)
    items = [_text(rng, 30) for _ in range(20)]
    docs = [_text(rng, 300) for _ in range(60)]
    words = items[3].split()
    words[5], words[12] = "other", "words"
    docs[7] += " " + " ".join(words) + " " + _text(rng, 50)
    docs[9] = items[4]
    df = spark.createDataFrame([*enumerate(docs), (99, None)], "doc_id long, text string")
    benchmark = spark.createDataFrame([*enumerate(items), (98, None), (97, "")], "item_id long, text string")
    prepared = decontaminate.prepare(benchmark, decontaminate.document_weights(df))
    assert {(r.doc_id, r.item) for r in decontaminate.find(df, prepared).collect()} == {(7, "3"), (9, "4")}


def test_copies_are_found_in_a_benchmark_of_thousands_of_items(spark):
    rng = random.Random(10)
    known = [_text(rng, 1) for _ in range(6000)]
    items = [" ".join(rng.choices(known, k=24)) for _ in range(2000)]
    docs = [" ".join([*rng.choices(known, k=45), items[i], *rng.choices(known, k=45)]) for i in range(0, 2000, 20)]
    df = spark.createDataFrame(list(enumerate(docs)), "doc_id long, text string")
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    prepared = decontaminate.prepare(benchmark, decontaminate.document_weights(df))
    assert {(r.doc_id, r.item) for r in decontaminate.find(df, prepared).collect()} == {(i, str(20 * i)) for i in range(100)}


def test_different_lines_with_equal_starts_stay(spark):
    text = "https://www.one.example/apples\nhttps://www.two.test/some/pears\n今天天气很好我们一起去公园散步吧\n今天天气很好我们一起去学校上课学习"
    row = line_dedup.drop_repeated_lines(spark.createDataFrame([(1, text)], "doc_id long, text string")).first()
    assert row.text == text


def test_repeated_lines_stay_once(spark):
    rng = random.Random(7)
    line, other = _text(rng, 40), _text(rng, 40)
    near = line.replace(line.split()[20], "changed", 1)
    texts = [f"{line}\n\n{other}", f"{near}\nnew line", None, f"{other}\n{other}", "Word", "kept here\n  word"]
    rows = line_dedup.drop_repeated_lines(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    assert [r.text for r in rows.orderBy("doc_id").collect()] == [texts[0], "new line", None, "", "Word", "kept here"]


def test_magic_inside_payloads_is_no_record(spark, tmp_path):
    def record(i, body):
        head = f"WARC/1.0\r\nWARC-Record-ID: <urn:page:{i}>\r\nContent-Length: {len(body.encode())}\r\n\r\n"
        return head + body + "\r\n\r\n"

    inner = record(77, "é") + record(78, "WARC/1.0\r\nWARC/1.0\r\n")
    bodies = ["one", "WARC/1.0\r\n", inner * 3, "", "x" * 3000 + "WARC/1.0\r\nContent-Length: 10\r\n\r\n", "last"]
    (tmp_path / "a.warc").write_bytes("".join(record(i, b) for i, b in enumerate(bodies)).encode())
    size = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "700")  # several splits, some without a record
    try:
        rows = warc.read(spark, str(tmp_path)).orderBy("start").collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)
    assert [bytes(r.content).decode() for r in rows] == [b + "\r\n\r\n" for b in bodies]
