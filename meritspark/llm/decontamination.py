"""Finding benchmark passages in documents by SimHash over item-sized windows.

A window slides over each document for each length that benchmark items have; a document
somewhat shorter than an item is one window as a whole. Its 64-bit
fingerprint is compared with those of the items of that length: cut in blocks, any two
fingerprints within the distance have a block in which they differ by few bits, so items are
indexed under every such variation of their blocks and windows look up their own. The
weighted overlap of the word shingles then decides.

A window that reaches the required overlap must share most of its shingles with items of its
length. Two bit tables of fixed size tell which shingles those are, so only such windows
get a fingerprint and the rest of a large corpus costs one pass over its words.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .near_dedup import BITS, _simhash
from ..session import stage
from .text import text_or_empty

SHINGLE = 5
#: Fingerprints within this distance meet: five blocks, one with at most three differing bits.
DISTANCE, BLOCKS = 19, 5
TABLE_BITS = 24

_WORD_BREAK = r"[^\p{L}\p{N}]+"
_MIX = np.uint64(0x9E3779B97F4A7C15)
_FOUND = "doc_id bigint, start int, length int, fingerprint bigint, shingles array<bigint>"


def _word_ids(docs: DataFrame, key: str) -> DataFrame:
    """Words are runs of letters and digits, in lower case."""
    found = F.filter(F.split(F.lower(text_or_empty(F.col("text"))), _WORD_BREAK), lambda w: w != "")
    return docs.select(F.col(key).cast("long"), F.transform(found, lambda w: F.xxhash64(w)))


def _shingles(ids: np.ndarray) -> np.ndarray:
    """A hash for each run of five word ids."""
    ids, total = ids.view(np.uint64), np.uint64(0)
    count = max(len(ids) - SHINGLE + 1, 0)
    for at in range(SHINGLE):
        total = (total ^ ids[at:at + count]) * _MIX
        total = total ^ (total >> np.uint64(29))
    return total


def _table_slots(shingles: np.ndarray, length: int = 0) -> np.ndarray:
    return ((shingles + np.uint64(length)) * _MIX) >> np.uint64(64 - TABLE_BITS)


def _numbered(shingles: np.ndarray) -> np.ndarray:
    """Repeats made distinct, so that common elements add up the smaller count of each shingle."""
    order = np.argsort(shingles, kind="stable")
    ranked = shingles[order]
    first = np.concatenate(([True], ranked[1:] != ranked[:-1]))
    at = np.arange(len(ranked))
    nth = at - np.maximum.accumulate(np.where(first, at, 0))
    return (ranked + nth.astype(np.uint64) * _MIX).view(np.int64)


def _lists(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray, pa.Array]]:
    """All word ids of a batch, where each row's begin (and the last ends), and the row keys."""
    for batch in batches:
        lists = batch.column(1)
        yield (lists.flatten().to_numpy(), np.concatenate(([0], np.cumsum(lists.value_lengths().to_numpy()))),
               batch.column(0))


def _rows(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(column, kind.type) for column, kind
                                       in zip(zip(*rows) if rows else [[]] * len(schema), schema)], schema=schema)


_SCHEMA = pa.schema([("doc_id", pa.int64()), ("start", pa.int32()), ("length", pa.int32()),
                     ("fingerprint", pa.int64()), ("shingles", pa.list_(pa.int64()))])


def _item_prints(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for ids, ends, keys in _lists(batches):
        rows = []
        for key, lo, hi in zip(keys.to_pylist(), ends, ends[1:]):
            shingles = _shingles(ids[lo:hi])
            if len(shingles):
                rows.append((key, 0, len(shingles), _simhash(shingles), _numbered(shingles)))
        yield _rows(rows, _SCHEMA)


def _table_words(length_too: bool):
    """The table slots that items fill, as (table word, bit)."""
    def slots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, ends, _ in _lists(batches):
            filled = [np.empty(0, np.uint64)]
            for lo, hi in zip(ends, ends[1:]):
                shingles = _shingles(ids[lo:hi])
                filled.append(_table_slots(shingles, len(shingles) if length_too else 0))
            slot = np.unique(np.concatenate(filled)).view(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(slot >> 6), pa.array((slot & 63).astype(np.int32))],
                                             ["word", "bit"])
    return slots


def _bit_table(items: DataFrame, length_too: bool) -> np.ndarray:
    """A table of 2 MB, whatever the number of items, with a bit set for each shingle."""
    words = (items.mapInArrow(_table_words(length_too), "word bigint, bit int").groupBy("word")
             .agg(F.expr("bit_or(shiftleft(1L, bit))").alias("bits")).toPandas())
    table = np.zeros(1 << (TABLE_BITS - 6), dtype=np.uint64)
    table[words["word"].to_numpy(np.int64)] = words["bits"].to_numpy(np.int64).view(np.uint64)
    return table


def _is_set(table: np.ndarray, slots: np.ndarray) -> np.ndarray:
    return (table[slots >> np.uint64(6)] >> (slots & np.uint64(63))) & np.uint64(1) == 1


def _window_finder(tables, lengths: list[int], similarity: float):
    """Windows in which enough shingles belong to items of the window's length."""
    def least_common(size, length: int):
        """Shingles that a window and an item of these sizes share at the required overlap ratio."""
        return np.ceil(similarity * (size + length) / (1 + similarity) - 1e-9)

    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        any_item, by_length = tables.value
        for ids, ends, keys in _lists(batches):
            shingles, rows = _shingles(ids), []
            hits = np.concatenate(([0], np.cumsum(_is_set(any_item, _table_slots(shingles)))))
            last = np.minimum(np.maximum(ends[1:] - SHINGLE + 1, ends[:-1]), len(shingles))
            begin = np.minimum(ends[:-1], last)
            enough = least_common(np.minimum(last - begin, lengths[0]), lengths[0])
            for row in np.flatnonzero(hits[last] - hits[begin] >= enough):
                own = shingles[begin[row]:last[row]]
                near = np.concatenate(([0], np.cumsum(_is_set(any_item, _table_slots(own)))))
                for length in lengths:
                    size = min(length, len(own))
                    enough = least_common(size, length)
                    if size < enough:
                        break
                    if (near[size:] - near[:-size]).max() < enough:
                        continue
                    same = np.concatenate(([0], np.cumsum(_is_set(by_length, _table_slots(own, length)))))
                    for at in np.flatnonzero(same[size:] - same[:-size] >= enough):
                        window = own[at:at + size]
                        rows.append((keys[int(row)].as_py(), at, length, _simhash(window), _numbered(window)))
                    if len(rows) > 5_000:
                        yield _rows(rows, _SCHEMA)
                        rows = []
            yield _rows(rows, _SCHEMA)
    return windows


def _blocks(vary: bool) -> Column:
    """Arrays of (block, value) of a fingerprint; with `vary`, of all values at most
    DISTANCE / BLOCKS bits away."""
    edges = np.linspace(0, BITS, BLOCKS + 1).astype(int).tolist()
    entries = []

    def changed(block: int, value: Column, changes: list[int]) -> Column:
        return F.transform(F.lit(changes).cast("array<bigint>"), lambda change: F.struct(
            F.lit(block).alias("block"), value.bitwiseXOR(change).alias("value")))

    for block, (lo, hi) in enumerate(zip(edges, edges[1:])):
        value = F.shiftrightunsigned("fingerprint", lo).bitwiseAND(F.lit((1 << (hi - lo)) - 1))
        changes = [sum(1 << bit for bit in bits) for few in range(DISTANCE // BLOCKS + 1 if vary else 1)
                   for bits in combinations(range(hi - lo), few)]
        entries.append(changed(block, value, changes))
    return F.inline(F.flatten(F.array(*entries)))


def benchmark_passages(docs: DataFrame, items: DataFrame, similarity: float = 0.8) -> DataFrame:
    """Where documents (doc_id, text) hold items (item_id, text): doc_id, item_id, the passage's
    first word `start`, its number of `words` and its `similarity`, at most one row per pair.

    Similarity is the weighted overlap ratio of five-word shingles, each weighing as often as
    it occurs. Letter case and punctuation don't matter. Items and documents of fewer than
    five words have no shingle and never match, null texts neither; nor do items without an id.
    Several texts may share an item_id. Other columns are ignored.
    """
    spark, item_ids = docs.sparkSession, _word_ids(items, "item_id")
    indexed = stage(item_ids.mapInArrow(_item_prints, _FOUND).withColumnRenamed("doc_id", "item_id")
                    .drop("start"), "benchmark-items")
    lengths = sorted(r["length"] for r in indexed.select("length").distinct().collect())
    if not lengths:
        return spark.createDataFrame([], "doc_id bigint, item_id bigint, start int, words int, similarity double")
    tables = spark.sparkContext.broadcast((_bit_table(item_ids, False), _bit_table(item_ids, True)))
    windows = stage(_word_ids(docs, "doc_id").mapInArrow(_window_finder(tables, lengths, similarity), _FOUND)
                    .withColumn("window", F.xxhash64("shingles")), "benchmark-windows")

    # A passage that many documents share is looked up once.
    different = stage(windows.groupBy("window", "length", "fingerprint")
                      .agg(F.first("shingles").alias("shingles")), "different-windows")
    looked_up = different.select("window", "length", "fingerprint", _blocks(vary=False))
    # Stored, so that Spark knows how large the index is before it decides to broadcast it.
    index = stage(indexed.select("item_id", "length", F.col("fingerprint").alias("item_print"),
                                 _blocks(vary=True)), "benchmark-blocks")
    close = (looked_up.join(index, ["length", "block", "value"])
             .filter(F.bit_count(F.col("fingerprint").bitwiseXOR(F.col("item_print"))) <= DISTANCE)
             .select("window", "length", "item_id").distinct())
    found, wanted = F.size("shingles"), F.size("item_shingles")
    common = F.size(F.array_intersect("shingles", "item_shingles"))
    matched = stage(
        close.join(different.select("window", "length", "shingles"), ["window", "length"])
        .join(indexed.select("item_id", "length", F.col("shingles").alias("item_shingles")), ["item_id", "length"])
        .withColumn("similarity", common / (found + wanted - common))
        .filter(F.col("similarity") >= similarity)
        .select("window", "item_id", "similarity").distinct(), "benchmark-matches")
    best = F.max_by(F.struct("start", found.alias("length")), F.struct("similarity", -F.col("start")))
    return (windows.join(matched, "window").groupBy("doc_id", "item_id")
            .agg(best.alias("at"), F.max("similarity").alias("similarity"))
            .select("doc_id", "item_id", "at.start", (F.col("at.length") + SHINGLE - 1).alias("words"),
                    "similarity"))


def mark_contaminated(docs: DataFrame, items: DataFrame, similarity: float = 0.8) -> DataFrame:
    """`docs` with `item_ids`, the benchmark items that each holds in order, empty if clean.

    Rows that repeat a doc_id share their items; rows without an id do too. An existing column
    of that name is replaced."""
    found = (benchmark_passages(docs, items, similarity).groupBy(F.col("doc_id").alias("_id"))
             .agg(F.sort_array(F.collect_set("item_id")).alias("item_ids")))
    return (docs.drop("item_ids").join(found, F.col("doc_id").eqNullSafe(F.col("_id")), "left")
            .withColumn("item_ids", F.coalesce("item_ids", F.array().cast("array<bigint>"))).drop("_id"))
