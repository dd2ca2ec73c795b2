"""Collocations: phrases whose words occur together far more often than their parts would by chance.

Words are numbered by frequency. Pairs of neighbouring numbers are counted in tiles of TILE by TILE numbers: a tile
with many pairs by direct addressing in a dense array, all others by sorting. Frequent pairs are numbered by frequency
in turn, and the text becomes a sequence of pairs, whose neighbours overlap in one word: counting those gives the
phrases of three words, and so on. A phrase is at most as frequent as its parts, so nothing frequent is missed.

Each level reads the numbers of the level before. A table of numbers reaches the tasks in slices of at most SLICE
entries, one pass each, so it never outgrows their memory.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabcluster.llm import words
from tabcluster.llm.tables import stage
from tabcluster.operators.keys import number_rows
from tabcluster.sources.storage import new_work_dir

LONGEST = 5
LEAST = 100
SLICE = 4_000_000
TILE = 1024
GRID = 64
"""Tiles of the GRID most frequent ranges of numbers may be counted densely."""
DENSE = TILE * TILE // 16
"""Pairs that make a dense count of a tile cheaper than sorting."""
PENDING = 2_000_000

_FOLD = np.arange(256, dtype=np.uint8)
_FOLD[65:91] += 32
_FOLD[9] = 32
_FOLD[np.frombuffer(b".,;:!?\n\x0b\x0c\r", np.uint8)] = 10

_Batches = Iterator[pa.RecordBatch]


def _spoken(batch: pa.RecordBatch) -> Iterator[tuple[int, words.Words, np.ndarray, np.ndarray]]:
    """(first text, words, text of each word, key of each word and its language) for the slices of a batch."""
    languages = batch.column("lang").dictionary_encode()
    names = words.hash_slices(*_bytes(languages.dictionary))
    codes = languages.indices.to_numpy(zero_copy_only=False)
    for at, found in words.chunks(batch.column("text"), _FOLD):
        text = np.repeat(np.arange(len(found.first) - 1), np.diff(found.first))
        yield at, found, text, words.mix(found.hashes + names[codes[at + text]])


def _bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    values = [t.encode() for t in texts.to_pylist()]
    ends = np.cumsum([0, *map(len, values)])
    return words.BYTE_VALUE[np.frombuffer(b"".join(values), np.uint8)], ends[:-1], ends[1:]


def _count_words(batches: _Batches) -> _Batches:
    """(``lang``, ``word``, ``key``, ``n``) within slices of the texts; rows with a NULL word count all words of a text."""
    for batch in batches:
        for at, found, _, keys in _spoken(batch):
            order = np.argsort(keys)
            first = np.flatnonzero(np.diff(keys[order], prepend=~keys[order[:1]]))
            one = order[first]
            data = found.data.tobytes()
            spelled = [data[a:b] for a, b in zip(found.start[one].tolist(), found.end[one].tolist(), strict=True)]
            langs = batch.column("lang").slice(at, len(found.first) - 1)
            owner = np.searchsorted(found.first, one, "right") - 1
            columns = [
                pa.concat_arrays([langs.take(pa.array(owner)), langs]),
                pa.array([*spelled, *[None] * len(langs)], pa.binary()).cast(pa.string()),
                pa.array(np.concatenate([keys[one].astype(np.int64), np.zeros(len(langs), np.int64)])),
                pa.array(np.concatenate([np.diff(first, append=len(keys)), np.diff(found.first)]).astype(np.int64)),
            ]
            yield pa.RecordBatch.from_arrays(columns, ["lang", "word", "key", "n"])


def _word_keys(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """The keys of all words and where each text's begin; 0 stands between pieces of a text."""
    keys, sizes = [np.zeros(0, np.int64)], [np.zeros(1, np.int64)]
    for _, found, text, key in _spoken(batch):
        marks = np.cumsum(found.data == 10)
        seen = marks[found.start]
        broken = np.flatnonzero((np.diff(seen) > 0) & (np.diff(text) == 0)) + 1
        keys.append(np.insert(key.astype(np.int64), broken, 0))
        sizes.append(np.diff(found.first) + np.bincount(text[broken], minlength=len(found.first) - 1))
    return np.concatenate(keys), np.cumsum(np.concatenate(sizes))


def _pair_keys(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """The key of the pair that starts at each place of a sequence, 0 where there is none."""
    ids, offsets = _sequences(batch.column("below"))
    keys = np.zeros(len(ids), np.int64)
    a, b = ids[:-1].astype(np.int64), ids[1:].astype(np.int64)
    keys[:-1] = np.where((a >= 0) & (b >= 0), (a << 32 | b) + 1, 0)
    last = offsets[1:][np.diff(offsets) > 0] - 1
    keys[last] = 0
    return keys, offsets


def _sequences(column: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    offsets = column.offsets.to_numpy().astype(np.int64)
    return column.values.to_numpy(zero_copy_only=False)[offsets[0] : offsets[-1]], offsets - offsets[0]


def _numbered(rows: DataFrame, keys_of: Callable, table: DataFrame, name: str) -> DataFrame:
    """One array ``below`` for each row of ``rows``: the number in ``table`` (``key``, ``id``) of each of its keys, else -1.

    Rows without any number are left out: no longer phrase can start there.
    """
    slices = max(1, -(-table.count() // SLICE))
    rows = rows.withColumn("ids", F.lit(None).cast("array<int>"))
    for i in range(slices):
        part = table.where(F.pmod(F.xxhash64("key"), F.lit(slices)) == i).select("key", "id").toArrow()
        keys, ids = (part.column(c).to_numpy() for c in ("key", "id"))
        order = np.argsort(keys)
        table_slice = rows.sparkSession.sparkContext.broadcast((keys[order], ids[order].astype(np.int32)))
        last = i == slices - 1
        rows = rows.mapInArrow(_numbering(table_slice, keys_of, last), "ids array<int>" if last else rows.schema)
        rows = stage(rows.where(F.exists("ids", lambda n: n >= 0)) if last else rows, name)
    return rows.withColumnRenamed("ids", "below")


def _numbering(table, keys_of: Callable, last: bool) -> Callable[[_Batches], _Batches]:
    def number(batches: _Batches) -> _Batches:
        keys, ids = table.value
        for batch in batches:
            wanted, offsets = keys_of(batch)
            found = np.full(len(wanted), -1, np.int32)
            if len(keys):
                at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
                found = np.where(keys[at] == wanted, ids[at], found)
            before = batch.column("ids")
            if before.null_count < len(before):
                found = np.maximum(found, _sequences(before)[0])
            column = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(found))
            columns = [column] if last else [*batch.columns[:-1], column]
            yield pa.RecordBatch.from_arrays(columns, ["ids"] if last else batch.schema.names)

    return number


def count_pairs(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct pairs of numbers as ``a << 32 | b``, and how often each occurs."""
    near = (a < TILE * GRID) & (b < TILE * GRID)
    tile = np.where(near, a // TILE * GRID + b // TILE, GRID * GRID).astype(np.uint16)
    order = np.argsort(tile, kind="stable")
    bounds = np.concatenate([[0], np.cumsum(np.bincount(tile, minlength=GRID * GRID + 1))])
    dense = np.flatnonzero(np.diff(bounds[:-1]) >= DENSE)
    codes, counts = [], []
    sparse = np.ones(len(a), bool)
    for t in dense:
        inside = order[bounds[t] : bounds[t + 1]]
        sparse[inside] = False
        cells = np.bincount(a[inside] % TILE * TILE + b[inside] % TILE, minlength=TILE * TILE)
        cell = np.flatnonzero(cells)
        codes.append((t // GRID * TILE + cell // TILE) << 32 | (t % GRID * TILE + cell % TILE))
        counts.append(cells[cell])
    rest = np.sort(a[sparse] << 32 | b[sparse])
    first = np.flatnonzero(np.diff(rest, prepend=-1))
    return np.concatenate([*codes, rest[first]]), np.concatenate([*counts, np.diff(first, append=len(rest))])


def _count_neighbours(batches: _Batches) -> _Batches:
    """(``a``, ``b``, ``n``) for neighbouring numbers, counted over many sequences at a time."""
    kept, size = [], 0

    def flush() -> pa.RecordBatch:
        pairs = np.concatenate([np.zeros(0, np.int64), *kept]) - 1
        codes, counts = count_pairs(pairs >> 32, pairs & 0xFFFFFFFF)
        columns = [codes >> 32, codes & 0xFFFFFFFF, counts]
        return pa.RecordBatch.from_arrays([pa.array(c.astype(np.int64)) for c in columns], ["a", "b", "n"])

    for batch in batches:
        keys = _pair_keys(batch)[0]
        kept.append(keys[keys > 0])
        size += len(kept[-1])
        if size >= PENDING:
            yield flush()
            kept, size = [], 0
    yield flush()


def _ranked(frequent: DataFrame, ties: list[str], name: str) -> DataFrame:
    """Adds ``id``, numbers from 0 on by falling frequency."""
    ordered = frequent.withColumn("__rare", -F.col("f"))
    return stage(number_rows(ordered, ["__rare", *ties], new_work_dir(frequent.sparkSession, name), 0, "id").drop("__rare"), name)


def phrases(df: DataFrame, text: str = "text", lang: str = "lang", least: int = LEAST, longest: int = LONGEST) -> DataFrame:
    """All phrases of 2 to ``longest`` words that occur at least ``least`` times in a language, with their scores.

    A-Z are lower-cased. Phrases stay within pieces, which end at ``.,;:!?`` and line breaks; their words are what stands
    between spaces and tabs. Columns: ``lang`` (NULL becomes ``und``), ``phrase``, ``a`` (its occurrences), ``n`` (all words
    of the language), ``score``, ``l`` and ``r``. The score is ``1000 * a * n / (l * r)``, rounded down, for the cut into two
    parts, seen ``l`` and ``r`` times, that makes it least; of equal ones the first. Phrases that only occur within one
    longer phrase of the table are left out. NULL and empty texts have no words; repeated rows count each time.
    """
    docs = df.select(F.coalesce(F.col(lang), F.lit("und")).alias("lang"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    counted = docs.mapInArrow(_count_words, "lang string, word string, key long, n long")
    counted = counted.groupBy("lang", "word", "key").agg(F.sum("n").alias("f"))
    counted = stage(counted.where((F.col("f") >= least) | F.col("word").isNull()), "words")
    totals = counted.where("word is null").select("lang", F.col("f").alias("n"))
    known = _ranked(counted.where("word is not null"), ["lang", "word"], "frequent-words")
    none = F.array().cast("array<long>")
    level = known.select("id", "lang", F.array("word").alias("words"), "f", none.alias("heads"), none.alias("tails"))
    rows, keys_of, kept = docs, _word_keys, []
    for size in range(2, longest + 1):
        rows = _numbered(rows, keys_of, known, "sequences")
        pairs = rows.mapInArrow(_count_neighbours, "a long, b long, n long").groupBy("a", "b").agg(F.sum("n").alias("f"))
        pairs = _ranked(pairs.where(F.col("f") >= least), ["a", "b"], "frequent-pairs")
        known, keys_of = pairs.select((F.shiftleft("a", 32).bitwiseOR(F.col("b")) + 1).alias("key"), "id"), _pair_keys
        first, second = ({c: f"{part}_{c}" for c in level.columns} for part in ("first", "second"))
        longer = pairs.join(level.withColumnsRenamed(first), F.col("a") == F.col("first_id"))
        longer = longer.join(level.withColumnsRenamed(second), F.col("b") == F.col("second_id"))
        longer = stage(
            longer.select(
                "id",
                F.col("first_lang").alias("lang"),
                F.concat("first_words", F.slice("second_words", -1, 1)).alias("words"),
                "f",
                F.concat("first_heads", F.array("first_f")).alias("heads"),
                F.concat(F.array("second_f"), "second_tails").alias("tails"),
                F.filter(F.array(_if_as_frequent("first"), _if_as_frequent("second")), lambda i: i.isNotNull()).alias("replaced"),
            ),
            "phrases",
        )
        if size > 2:
            replaced = longer.select(F.explode("replaced").alias("id")).distinct()
            kept.append(level.join(replaced, "id", "left_anti"))
        level = longer.drop("replaced")
    return _scored(reduce(DataFrame.unionByName, [*kept, level]).join(totals, "lang"))


def _if_as_frequent(part: str) -> Column:
    """The number of a part that occurs as often as the whole, thus only within it."""
    return F.when(F.col(f"{part}_f") == F.col("f"), F.col(f"{part}_id"))


def _scored(found: DataFrame) -> DataFrame:
    """Decimals hold the products, which may pass 64 bits."""
    best = F.expr(
        """array_min(transform(heads, (l, i) -> struct(
            1000BD * cast(f as decimal(19, 0)) * cast(n as decimal(19, 0))
                div (cast(l as decimal(19, 0)) * cast(tails[i] as decimal(19, 0))) as score,
            i, l, tails[i] as r)))"""
    )
    found = found.withColumn("cut", best)
    return found.select("lang", F.array_join("words", " ").alias("phrase"), F.col("f").alias("a"), "cut.l", "cut.r", "n", "cut.score")
