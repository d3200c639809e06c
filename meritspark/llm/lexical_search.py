"""Ranked search for texts: the documents that score highest for each item, found exactly.

Documents are searched in blocks. Within a block every term has a posting list in document
order, and over each list lies a sparse table that gives the greatest impact in any range of
documents at once. The sum of these maxima over an item's terms is more than no document of
the range can score. The search starts from the whole block and always goes on in the ranges of
highest sums: it cuts them at the document with the greatest impact, which so gets its true
score, and drops ranges that can't reach the best documents found so far.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..session import stage

#: ASCII letters and digits and all other characters from U+0080 make terms. In UTF-8 the latter
#: consist of bytes from 0x80, so texts can be cut as bytes. Only A-Z are lower-cased.
_TERM_BYTES = bytes(b if b >= 0x80 or chr(b).isalnum() else 0x20 for b in range(256)).lower()
#: Documents in a block, ranges cut at a time, and bytes of item texts searched for in one go.
BLOCK, CUT_AT_ONCE, ITEM_BYTES = 8192, 128, 1 << 24


def terms(text: bytes | None) -> list[bytes]:
    """The terms of a text in UTF-8, in order; none for null."""
    return (text or b"").translate(_TERM_BYTES).split()


@dataclass(frozen=True)
class Wanted:
    """Items to search for: their ids, the numbers and uses of their terms, and every term's number."""

    ids: list[int | None]
    items: list[tuple[np.ndarray, np.ndarray]]
    numbers: dict[bytes, int]

    @classmethod
    def read(cls, items: DataFrame) -> Wanted:
        ids, found, numbers = [], [], {}
        for item_id, text in zip(*(column.to_pylist() for column in items.select(
                F.col("item_id").cast("long"), F.col("text").cast("binary")).toArrow().columns)):
            uses = Counter(numbers.setdefault(term, len(numbers)) for term in terms(text))
            ids.append(item_id)
            found.append((np.array(list(uses), np.int64), np.array(list(uses.values()), np.int64)))
        return cls(ids, found, numbers)


def count_terms(docs: DataFrame, numbers: dict[bytes, int]) -> DataFrame:
    """Per document its `size` in terms, and which numbered `terms` it has how often (`uses`)."""
    known = docs.sparkSession.sparkContext.broadcast(numbers)

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        wanted = known.value
        for batch in batches:
            sizes, found, uses = [], [], []
            for text in batch.column(1).to_pylist():
                all_terms = terms(text)
                held = Counter(filter(wanted.__contains__, all_terms))
                sizes.append(len(all_terms))
                found.append([wanted[term] for term in held])
                uses.append(list(held.values()))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes, pa.int64()), pa.array(found, pa.list_(pa.int32())),
                 pa.array(uses, pa.list_(pa.int32()))], ["doc_id", "size", "terms", "uses"])

    return stage(docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary")).mapInArrow(
        counted, "doc_id bigint, size bigint, terms array<int>, uses array<int>"), "term-counts")


class Postings:
    """Posting lists of a block of documents, one after the other in `impacts`.

    `tables[k][i]` is where the greatest of the 2 ** k impacts from the i-th on stands, the
    first one among equals. Lists are never mixed, as long as ranges stay within one."""

    def __init__(self, terms: np.ndarray, places: np.ndarray, impacts: np.ndarray, documents: int, kinds: int):
        order = np.lexsort((places, terms))
        self.documents, self.places, self.impacts = documents, places[order], impacts[order]
        self.begins = np.searchsorted(terms[order], np.arange(kinds + 1))
        tables = [np.arange(len(order), dtype=np.int32)]
        for level in range(int(np.diff(self.begins).max(initial=1)).bit_length() - 1):
            last = tables[level]
            later = np.append(last[1 << level:], last[len(last) - (1 << level):])
            greater = self.impacts[later] > self.impacts[last]
            tables.append(np.where(greater, later, last))
        self.tables = np.stack(tables)

    def best(self, terms: np.ndarray, weights: np.ndarray, most: int, floor: tuple[int, int]
             ) -> tuple[np.ndarray, np.ndarray]:
        """Places and scores of up to `most` documents with the highest sums of weighted impacts
        over `terms`, equal ones by place. `floor` is a score and a place: only higher scores count,
        and equal ones before that place."""
        held = (self.begins[terms + 1] > self.begins[terms]) & (weights > 0)
        terms, weights = terms[held], weights[held]
        # How many postings of each term lie before each document.
        before = np.zeros((len(terms), self.documents + 1), np.int32)
        for row, term in enumerate(terms):
            before[row, self.places[self.begins[term]:self.begins[term + 1]] + 1] = 1
        before = np.cumsum(before, axis=1, out=before).T + self.begins[terms].astype(np.int32)
        low, high = np.array([0]), np.array([self.documents])
        bound, cut = self._bounds(before, weights, low, high)
        while True:
            open_ranges = (bound > floor[0]) | ((bound == floor[0]) & (low < floor[1]))
            low, high, bound, cut = (x[open_ranges] for x in (low, high, bound, cut))
            order = np.lexsort((low, -bound))
            single = high[order] - low[order] == 1
            found, wide = order[single][:most], order[~single]
            if len(found) == most:
                floor = bound[found[-1]], low[found[-1]] + 1
                reach = (bound[wide] > floor[0]) | ((bound[wide] == floor[0]) & (low[wide] < floor[1]))
                wide = wide[reach]
            if not len(wide):
                return low[found], bound[found]
            now, later = wide[:CUT_AT_ONCE], np.concatenate([found, wide[CUT_AT_ONCE:]])
            new_low = np.concatenate([low[now], cut[now], cut[now] + 1])
            new_high = np.concatenate([cut[now], cut[now] + 1, high[now]])
            real = new_low < new_high
            new_bound, new_cut = self._bounds(before, weights, new_low[real], new_high[real])
            low, high, bound, cut = (np.concatenate([old[later], new]) for old, new in (
                (low, new_low[real]), (high, new_high[real]), (bound, new_bound), (cut, new_cut)))

    def _bounds(self, before: np.ndarray, weights: np.ndarray, low: np.ndarray, high: np.ndarray
                ) -> tuple[np.ndarray, np.ndarray]:
        """For each range of documents the sum of the terms' greatest weighted impacts, and the
        document that has the greatest of them."""
        if not len(weights):
            return np.zeros(len(low), np.int64), low
        begin, end = before[low], before[high]
        level = np.frexp(np.maximum(end - begin, 1))[1] - 1
        first = self.tables[level, np.minimum(begin, len(self.impacts) - 1)]
        last = self.tables[level, np.maximum(end - (1 << level), 0)]
        top = np.where(self.impacts[last] > self.impacts[first], last, first)
        worth = np.where(end > begin, self.impacts[top] * weights, 0)
        return worth.sum(axis=1), self.places[top[np.arange(len(low)), worth.argmax(axis=1)]]


def _searcher(wanted: Wanted, weights: np.ndarray, documents: int, corpus_size: int, most: int):
    """Searches the documents of one task for every item, block by block. What earlier blocks
    hold raises the floor for later ones."""
    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
        held, rows = [], 0
        for batch in batches:
            for at in range(0, batch.num_rows, BLOCK):
                held.append(batch.slice(at, BLOCK))
                rows += held[-1].num_rows
                if rows >= BLOCK:
                    yield pa.Table.from_batches(held)
                    held, rows = [], 0
        if rows:
            yield pa.Table.from_batches(held)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = [(np.empty(0, np.int64), np.empty(0, np.int64)) for _ in wanted.items]
        last_id = np.iinfo(np.int64).max
        for block in blocks(batches):
            # A null id comes after all others.
            ids = block["doc_id"].fill_null(last_id).to_numpy()
            order = np.argsort(ids, kind="stable")
            place, ids = np.argsort(order, kind="stable"), ids[order]
            lists = block["terms"].combine_chunks()
            row = np.repeat(np.arange(len(ids)), lists.value_lengths().to_numpy())
            uses = block["uses"].combine_chunks().flatten().to_numpy().astype(np.int64)
            length = 75 + 25 * block["size"].to_numpy() * documents // corpus_size
            impacts = 1_000_000_000 * uses // (1000 * uses + 12 * length[row])
            postings = Postings(lists.flatten().to_numpy(), place[row], impacts, len(ids), len(weights))
            for number, (terms_there, repeats) in enumerate(wanted.items):
                old_ids, old_scores = best[number]
                floor = (0, 0)
                if len(old_ids) == most:
                    floor = (old_scores[-1], np.searchsorted(ids, old_ids[-1]))
                places, scores = postings.best(terms_there, weights[terms_there] * repeats, most, floor)
                if len(places):
                    both_ids, both = np.append(old_ids, ids[places]), np.append(old_scores, scores)
                    kept = np.lexsort((both_ids, -both))[:most]
                    best[number] = both_ids[kept], both[kept]
        for number, (ids, scores) in enumerate(best):
            if len(ids):
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(ids), number)), pa.array([wanted.ids[number]] * len(ids), pa.int64()),
                     pa.array(ids, mask=ids == last_id), pa.array(scores)], ["item", "item_id", "doc_id", "score"])

    return search


def rank_documents(docs: DataFrame, items: DataFrame, most: int = 20) -> DataFrame:
    """For each item (item_id, text) the `most` documents (doc_id, text) with the highest scores
    above 0: `item_id`, `rank` from 1, `doc_id`, `score`. Equal scores rank by ascending doc_id.

    A term weighs more the fewer documents hold it, and its further uses in a document add less
    and less, the more so in long documents. Every row of `docs` is a document, also if it
    repeats an id; a null id ranks last among equals. Items that repeat both id and text count once.
    Null and empty texts have no terms, so they neither find nor are found. Other columns are ignored.
    """
    items = items.select("item_id", "text").distinct()
    parts = 1 + (items.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // ITEM_BYTES
    found = None
    for part in range(parts):
        chosen = items.filter(F.pmod(F.xxhash64("item_id", "text"), F.lit(parts)) == part)
        ranked = _rank(docs, Wanted.read(chosen), most)
        found = ranked if found is None else found.unionByName(ranked)
    return found


def _rank(docs: DataFrame, wanted: Wanted, most: int) -> DataFrame:
    counts = count_terms(docs, wanted.numbers)
    documents, corpus_size = counts.agg(F.count_if(F.col("size") > 0), F.coalesce(F.sum("size"), F.lit(0))).first()
    weights = np.zeros(len(wanted.numbers), np.int64)
    for term, holders in counts.select(F.explode("terms")).groupBy("col").count().collect():
        weights[term] = math.floor(1000 * math.log((2 * documents + 2) / (2 * holders + 1)))
    hits = counts.filter(F.size("terms") > 0).mapInArrow(
        _searcher(wanted, weights, documents, corpus_size, most),
        "item bigint, item_id bigint, doc_id bigint, score bigint")
    order = Window.partitionBy("item").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    return (hits.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= most)
            .select("item_id", "rank", "doc_id", "score"))
