"""The memory that linking similar documents takes and what it leaves behind, on texts made up for the test."""

import tracemalloc
from collections import Counter

import numpy as np
import pyarrow as pa

from tabcluster.llm import similar_documents, words
from tabcluster.llm.similar_documents import link
from tabcluster.llm.tables import BATCH, stage
from tests.llm.work_folders import folders


def test_what_the_join_staged_is_removed(spark):
    words = [f"w{i}" for i in range(60)]
    df = spark.createDataFrame([(i, " ".join([*words, str(i)])) for i in range(10)], "doc_id long, text string")
    before = folders(spark)
    found = link(df)
    assert {name for name, _ in folders(spark) - before} <= {"document-sets", "links", "document-groups"}
    assert {r.component_id for r in found.collect()} == {0}


def test_hashing_words_takes_little_memory_besides_the_texts():
    texts = pa.array(["".join(f"w{i * j} " for i in range(400)) for j in range(2000)])
    tracemalloc.start()
    try:
        found = sum(len(chunk.hashes) for _, chunk in words.chunks(texts))
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert found == 800_000
    assert peak < 30_000_000


def test_python_workers_get_staged_texts_in_small_batches(spark):
    df = spark.range(4000, numPartitions=1).selectExpr("id", "repeat('some words ', 500) as text")

    def sizes(batches):
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array([batch.num_rows]), pa.array([batch.nbytes])], ["n", "bytes"])

    found = stage(df.mapInArrow(sizes, "n long, bytes long"), "batch-sizes").collect()
    assert sum(r.n for r in found) == 4000
    assert max(r.bytes for r in found) < 1.5 * BATCH


def test_common_shingles_are_those_that_enough_different_sets_hold(spark):
    texts = [" ".join(f"w{j}" for j in range(i % 30, 40 + i % 7)) for i in range(300)] + ["", None, "one"]
    df = spark.createDataFrame([(t,) for t in texts], "text string").repartition(1)
    bits = np.unpackbits(similar_documents._common_filter(df.na.fill(""), "text", 50), bitorder="little")
    held = Counter()
    for text in {t for t in texts if t}:
        for _, chunk in words.chunks(pa.array([text])):
            held.update(words.shingles(chunk.hashes).tolist())
    common = {(shingle >> 32) % similar_documents.FILTER_BITS for shingle, n in held.items() if n >= 50}
    assert 0 < len(common) < len(held)
    assert set(np.flatnonzero(bits).tolist()) == common
