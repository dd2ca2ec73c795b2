"""The corpus operators applied to whole tables: ``documents``, ``labels``, ``benchmark``, ``embeddings`` and ``pages``.

Every job takes the session and the folder with the tables. Models learn only from documents that are not held
out (a fixed quarter, by a checksum of the key), so the held-out ones measure their accuracy.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabcluster.llm import (
    bpe,
    collocations,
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
from tabcluster.llm.tables import held_out, read

SHARDS = 8
NEIGHBOURS = 20
PHRASES = 2000


def score_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely is each document to be of good quality? Predicts 1 from a score of 0.7."""
    documents = read(spark, data_dir, "documents").select("doc_id", "text")
    model = quality.fit(documents, read(spark, data_dir, "labels").where(~held_out()))
    scored = quality.score(documents, model)
    return scored.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))


def identify_languages(spark: SparkSession, data_dir: str, tokenizers: str | None = None) -> DataFrame:
    """Which language is each document in?"""
    documents = read(spark, data_dir, "documents").select("doc_id", "text", "lang")
    pieces = language.read_pieces(tokenizers or os.environ["TOKENIZER_DIR"])
    model = language.fit(documents.where(~held_out()), pieces)
    found = language.identify(documents.drop("lang"), model)
    return found.select("doc_id", held_out().alias("held_out"), "lang_pred", "score")


def find_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where does each document hold e-mail and IP addresses, card and phone numbers?"""
    documents = read(spark, data_dir, "documents").select("doc_id", "text")
    found = pii.find(documents, pii.fit(pii.labelled_examples(spark))).drop("text")

    def number(kind: str) -> Column:
        return F.size(F.filter("base_spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select(
        "doc_id",
        *map(number, pii.KINDS),
        F.sha2(pii.as_text("base_spans").cast("binary"), 256).alias("base_sha256"),
        pii.as_text("spans").alias("spans"),
    )


def group_similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents are linked by near copies?"""
    return similar_documents.link(read(spark, data_dir, "documents")).select("doc_id", "n_shingles", "component_id")


def tokenize_documents(spark: SparkSession, data_dir: str, tokenizers: str | None = None) -> DataFrame:
    """Token counts and digests of every document's token ids and of the text decoded from them."""
    spec = bpe.read_spec(tokenizers or os.environ["TOKENIZER_DIR"])
    encoded = bpe.encode(read(spark, data_dir, "documents").select("doc_id", "text"), spec).drop("text")
    return bpe.decode(encoded, spec).select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), ",").cast("binary"), 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"),
    )


def search_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The nearest vectors of every twentieth vector, by inner product."""
    vectors = read(spark, data_dir, "embeddings").select("vec_id", "embedding")
    return vector_search.search(vectors, F.col("vec_id") % 20 == 0, NEIGHBOURS)


def shard_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deals the documents into shards of near equal bytes that keep equal texts together."""
    placed = sharding.assign(read(spark, data_dir, "documents"), SHARDS)
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )


def find_leaked_benchmarks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents hold which benchmark items?"""
    documents = read(spark, data_dir, "documents").select("doc_id", "text")
    items = decontaminate.prepare(read(spark, data_dir, "benchmark"), decontaminate.document_weights(documents))
    return decontaminate.find(documents, items).drop("text_key")


def drop_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the lines that nearly repeat an earlier one of the corpus."""
    return line_dedup.drop_repeated_lines(read(spark, data_dir, "documents").select("doc_id", "text"))


def archive_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archives every page and reads the archives back; a revisit's size is that of the response it refers to."""
    found = warc.round_trip(read(spark, data_dir, "pages"))
    return found.select(
        F.col("key").alias("page_id"), "payload_bytes", F.col("digest").alias("payload_digest"), "record_type", "refers_to"
    )


def mine_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The phrases of each language whose words belong together most."""
    found = collocations.phrases(read(spark, data_dir, "documents").select("lang", "text"))
    best = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = found.withColumn("rank", F.row_number().over(best).cast("long")).where(F.col("rank") <= PHRASES)
    return ranked.select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
