"""Web archives: writing pages as WARC records, and reading archives whose payloads may hold anything.

Pages with equal payloads are stored once: the one with the largest key as a ``response``, the others as
``revisit`` records that refer to it. Payloads are stored gzip-encoded, as HTTP allows.

Archives are read in splits, cut at every occurrence of the magic line. Each cut is a candidate record, whose
headers give the offset of its successor. Only candidates that a chain of successors links to the start of their
file are records; magic inside a payload is not reached, and its piece is joined to the payload around it.
"""

from __future__ import annotations

import gzip
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabcluster.llm.tables import if_small, stage
from tabcluster.sources.storage import new_work_dir

MAGIC = "WARC/1.0\r\n"
_END = "\r\n\r\n"
_HTTP = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Encoding: gzip\r\n\r\n"


def digest(payload: Column) -> Column:
    """The base32 SHA-1 of a binary column, as WARC headers write it."""
    sha = F.sha1(payload)
    # Five hexadecimal digits make four of base 32; conv writes those as 0-9 and A-V.
    parts = [F.lpad(F.conv(F.substring(sha, 1 + 5 * i, 5), 16, 32), 4, "0") for i in range(8)]
    return F.translate(F.concat(*parts), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def _zipped(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        at = batch.schema.get_field_index("payload")
        packed = [None if p is None else gzip.compress(p, 1, mtime=0) for p in batch.column(at).to_pylist()]
        yield batch.set_column(at, "payload", pa.array(packed, pa.binary()))


def _unzipped(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        at = batch.schema.get_field_index("payload")
        texts = [None if p is None else gzip.decompress(p) for p in batch.column(at).to_pylist()]
        yield batch.set_column(at, "payload", pa.array(texts, pa.binary()))


def write(pages: DataFrame, path: str, key: str = "page_id", url: str = "url", html: str = "html", least: int = 0) -> None:
    """Writes one record for each page to files in the new folder ``path``.

    A NULL page is written with an empty payload. Payloads under ``least`` bytes are never stored as revisits.
    Rows that repeat the key of the stored response are responses too.
    """
    payload = F.coalesce(F.col(html), F.lit("")).cast("binary")
    rows = pages.select(F.col(key).alias("key"), F.col(url).alias("url"), payload.alias("payload"), digest(payload).alias("digest"))
    groups = (
        rows.where(F.octet_length("payload") >= least).groupBy("digest").agg(F.max("key").alias("first"), F.count(F.lit(1)).alias("n"))
    )
    groups = stage(groups.where("n > 1").drop("n"), "equal-payloads")
    joined = rows.join(if_small(groups), "digest", "left")
    revisit = F.coalesce((F.octet_length("payload") >= least) & ~F.col("key").eqNullSafe(F.col("first")) & F.col("first").isNotNull(), F.lit(False))
    joined = joined.withColumn("revisit", revisit).withColumn("payload", F.when(~F.col("revisit"), F.col("payload")))
    packed = joined.mapInArrow(_zipped, joined.schema)
    name = lambda c: F.concat(F.lit("<urn:page:"), F.coalesce(F.col(c).cast("string"), F.lit("")), F.lit(">"))
    body = F.when(F.col("revisit"), F.lit("").cast("binary")).otherwise(F.concat(F.lit(_HTTP).cast("binary"), F.col("payload")))
    head = F.concat(
        F.lit(MAGIC + "WARC-Type: "),
        F.when(F.col("revisit"), "revisit").otherwise("response"),
        F.lit("\r\nWARC-Record-ID: "),
        name("key"),
        F.when(F.col("revisit"), F.concat(F.lit("\r\nWARC-Refers-To: "), name("first"))).otherwise(""),
        F.lit("\r\nWARC-Target-URI: "),
        F.regexp_replace(F.coalesce("url", F.lit("")), r"[\x00-\x20]", "%20"),
        F.lit("\r\nWARC-Payload-Digest: sha1:"),
        F.col("digest"),
        F.lit("\r\nContent-Type: application/http; msgtype=response\r\nContent-Length: "),
        F.octet_length("body").cast("string"),
        F.lit(_END),
    )
    # The text writer puts the bytes of each value and the separator, which is what ends a WARC record.
    record = F.concat(head.cast("binary"), F.col("body")).cast("string")
    packed.withColumn("body", body).select(record.alias("value")).write.option("lineSep", _END).text(path)


def _running(df: DataFrame, value: Column, out: str, how: Callable, pair: Callable) -> DataFrame:
    """Adds the aggregate ``how`` of ``value`` over all earlier pieces of a file.

    Each block of the file has a window of its own; the blocks' totals are carried forward and joined by ``pair``.
    """
    inside = Window.partitionBy("file", "block").orderBy("at").rowsBetween(Window.unboundedPreceding, -1)
    blocks = df.groupBy("file", "block").agg(how(value).alias("__all"))
    before = Window.partitionBy("file").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    carry = blocks.select("file", "block", how("__all").over(before).alias("__carry"))
    return df.withColumn("__own", how(value).over(inside)).join(carry, ["file", "block"]).withColumn(out, pair("__carry", "__own")).drop("__own", "__carry")


def _plus(a: str, b: str) -> Column:
    return F.coalesce(a, F.lit(0)) + F.coalesce(b, F.lit(0))


def reachable(candidates: DataFrame) -> DataFrame:
    """The candidates (``file``, ``start``, ``next``) that a chain of successors links to offset 0 of their file.

    Pointer jumping: each round doubles the reach of every pointer and marks what marked candidates point to, so
    rounds grow with the logarithm of the records in a file.
    """
    state = stage(candidates.select("file", "start", F.col("next").alias("jump"), (F.col("start") == 0).alias("reached")), "chains")
    known = state.where("reached").count()
    while True:
        marked = state.where("reached").select("file", F.col("jump").alias("start"), F.lit(True).alias("hit")).distinct()
        onward = state.select("file", F.col("start").alias("jump"), F.col("jump").alias("further"))
        state = stage(
            state.join(marked, ["file", "start"], "left")
            .join(onward, ["file", "jump"], "left")
            .select("file", "start", F.col("further").alias("jump"), (F.col("reached") | F.col("hit").isNotNull()).alias("reached")),
            "chains",
        )
        now, moving = state.select(F.count_if("reached"), F.count_if(F.col("reached") & F.col("jump").isNotNull())).first()
        if now == known or not moving:
            return state.where("reached").select("file", "start")
        known = now


def read(spark: SparkSession, path: str) -> DataFrame:
    """The records of the archives in ``path``: ``file``, ``start``, ``head`` (header text) and ``block`` (binary content)."""
    pieces = stage(
        spark.read.option("lineSep", MAGIC)
        .text(path)
        .select(
            F.col("_metadata.file_path").alias("file"),
            F.col("_metadata.file_block_start").alias("block"),
            F.monotonically_increasing_id().alias("at"),
            F.col("value").cast("binary").alias("value"),
        ),
        "archive-pieces",
    )
    head = F.substring_index(F.col("value").cast("string"), _END, 1)
    sizes = pieces.select(
        "file",
        "block",
        "at",
        (F.octet_length("value") + len(MAGIC)).cast("long").alias("size"),
        F.octet_length(head).alias("head"),
        F.regexp_extract(head, r"(?i)(?:^|\r\n)Content-Length: *(\d{1,18})", 1).try_cast("long").alias("length"),
    )
    # A piece follows the magic that ended the piece before it; what precedes the first magic is no candidate.
    placed = _running(sizes, F.col("size"), "end", F.sum, _plus).withColumn("start", F.col("end") - len(MAGIC)).where("start >= 0")
    placed = placed.withColumn("next", F.col("end") + F.col("head") + 2 * len(_END) + F.col("length"))
    placed = stage(placed.select("file", "block", "at", "start", "next"), "archive-offsets")
    records = reachable(placed.where("next is not null")).withColumn("record", F.col("start"))
    marked = stage(placed.join(records, ["file", "start"], "left").select("file", "block", "at", "start", "record"), "archive-records")
    owned = _running(marked, F.col("record"), "owner", F.max, F.greatest).select("at", "start", F.coalesce("record", "owner").alias("record"))
    owned = stage(owned, "archive-owners")
    several = stage(owned.where("start != record").join(marked.select("at", "file"), "at").select("file", "record").distinct(), "split-payloads")
    whole = pieces.join(if_small(owned), "at").join(if_small(several.withColumn("split", F.lit(True))), ["file", "record"], "left")
    single = whole.where("split is null").select("file", "record", "value")
    in_order = F.transform(F.array_sort(F.collect_list(F.struct("start", F.hex("value").alias("value")))), lambda p: p["value"])
    magic = MAGIC.encode().hex().upper()
    joined = whole.where("split").groupBy("file", "record").agg(F.unhex(F.array_join(in_order, magic)).alias("value"))
    text = F.substring_index(F.col("value").cast("string"), _END, 1)
    return single.unionByName(joined).select(
        "file",
        F.col("record").alias("start"),
        text.alias("head"),
        F.expr(f"substring(value, octet_length(substring_index(cast(value as string), '\\r\\n\\r\\n', 1)) + {len(_END) + 1})").alias("content"),
    )


def header(name: str) -> Column:
    """The value of a header in ``head``, NULL if absent."""
    return F.nullif(F.regexp_extract("head", rf"(?i)(?:^|\r\n){name}: *([^\r\n]*)", 1), F.lit(""))


def pages(records: DataFrame, key_type: str = "long") -> DataFrame:
    """Pages of records that :func:`write` made: ``key``, ``url``, ``record_type``, ``refers_to``, ``digest``, ``payload``.

    ``payload`` is the decoded page of a response and NULL for a revisit.
    """
    number = lambda name: F.regexp_extract(header(name), r"^<urn:page:(.*)>$", 1).try_cast(key_type)
    length = header("Content-Length").cast("int")
    rows = records.select(
        number("WARC-Record-ID").alias("key"),
        header("WARC-Target-URI").alias("url"),
        header("WARC-Type").alias("record_type"),
        number("WARC-Refers-To").alias("refers_to"),
        F.substring(header("WARC-Payload-Digest"), 6, 32).alias("digest"),
        F.when(length > 0, F.col("content").substr(F.lit(len(_HTTP) + 1), length - len(_HTTP))).alias("payload"),
    )
    return rows.mapInArrow(_unzipped, rows.schema)


def round_trip(source: DataFrame, key: str = "page_id", url: str = "url", html: str = "html", least: int = 0) -> DataFrame:
    """Archives pages in a new folder on shared storage and describes what :func:`pages` reads back.

    Columns: ``key``, ``url``, ``record_type``, ``refers_to``, and the ``digest`` and size (``payload_bytes``) of the full
    payload. Both are taken from the page that was read; a revisit's are those of the response it refers to.
    """
    path = new_work_dir(source.sparkSession, "archives")
    write(source, path, key, url, html, least)
    found = pages(read(source.sparkSession, path), source.schema[key].dataType.simpleString())
    known = {"digest": F.coalesce(digest(F.col("payload")), "digest"), "payload_bytes": F.octet_length("payload").cast("long")}
    found = stage(found.withColumns(known).drop("payload"), "archived-pages")
    stored = found.where("record_type = 'revisit'").select("digest").distinct()
    sizes = found.where("record_type = 'response'").join(stored, "digest", "left_semi").groupBy("digest").agg(F.max("payload_bytes").alias("__full"))
    known = found.join(if_small(stage(sizes, "payload-sizes")), "digest", "left")
    return known.withColumn("payload_bytes", F.coalesce("payload_bytes", "__full")).drop("__full")
