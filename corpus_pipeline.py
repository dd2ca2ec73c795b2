"""Preparing a corpus for training: from raw documents to token ids, in stages that each work on what the last kept.

Every stage takes the session, the documents so far and the folder with the tables, and returns documents with
the columns it was given; the last returns their token ids. Each result is written and read again, so a stage can
be rerun alone and no lineage builds up.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabcluster.llm import bpe, decontaminate, language, line_dedup, similar_documents
from tabcluster.llm.tables import held_out, if_small, read, stage


def keep_known_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drops documents without a letter, whose language cannot be told."""
    model = language.fit(docs.where(~held_out()), language.read_pieces(os.environ["TOKENIZER_DIR"]))
    if not model.languages:  # no document says its language
        return docs.where(F.col("text").rlike(r"\p{L}"))
    found = language.identify(docs, model)
    return found.where(F.col("lang_pred") != language.UNKNOWN).select(*docs.columns)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Takes out lines that nearly repeat an earlier one, and documents that had no other lines."""
    found = line_dedup.drop_repeated_lines(docs).where((F.col("n_removed") == 0) | F.col("text").rlike(r"\S"))
    return found.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(*docs.columns)


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keeps one document of each group of near copies, the one with the smallest key."""
    rows = stage(similar_documents.link(docs).where("n_shingles > 0"), "groups")
    row = F.struct("doc_id", "text_key")
    groups = rows.groupBy("group_key").agg(F.min(row).alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1").drop("n")
    members = rows.join(if_small(stage(groups, "large-groups")), "group_key")
    members = members.groupBy("doc_id", "text_key").agg(F.max(row.eqNullSafe(F.col("first"))).alias("kept"), F.count(F.lit(1)).alias("n"))
    members = if_small(stage(members.where("not kept or n > 1"), "group-members")).alias("m")
    keyed = docs.withColumn("__text", F.xxhash64(F.coalesce("text", F.lit("")))).alias("d")
    same = F.col("d.doc_id").eqNullSafe(F.col("m.doc_id")) & (F.col("d.__text") == F.col("m.text_key"))
    single = keyed.join(members, same, "left_anti")
    repeated = keyed.join(members.where("kept"), same, "left_semi").dropDuplicates(["doc_id", "__text"])
    return single.unionByName(repeated).select(*docs.columns)


def drop_leaked_benchmarks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drops documents that hold an item of the benchmark."""
    items = decontaminate.prepare(read(spark, data_dir, "benchmark"), decontaminate.document_weights(docs))
    found = stage(decontaminate.find(docs, items).select(F.col("text_key").alias("__text")).distinct(), "leaks")
    return docs.join(if_small(found), F.xxhash64("text") == F.col("__text"), "left_anti")


def encode_tokens(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The token ids of every document, and whether they decode to its text."""
    spec = bpe.read_spec(os.environ["TOKENIZER_DIR"])
    decoded = bpe.decode(bpe.encode(docs.select("doc_id", "text"), spec), spec)
    return decoded.select("doc_id", "token_ids", F.size("token_ids").alias("n_tokens"), (F.col("decoded") == F.coalesce("text", F.lit(""))).alias("exact"))


STAGES = [
    ("language identification", keep_known_languages),
    ("line deduplication", drop_repeated_lines),
    ("similar documents", keep_one_of_similar),
    ("benchmark decontamination", drop_leaked_benchmarks),
    ("byte-pair encoding", encode_tokens),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Applies all stages to ``documents``."""
    docs = read(spark, data_dir, "documents")
    for name, step in STAGES:
        docs = stage(step(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
