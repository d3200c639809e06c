"""Exact de-duplication of texts through an extendible-hash index on shared files.

The index holds one entry per different text. Texts are grouped by their hash and their
bytes, so two texts that share a hash stay apart, chained under the same key. Copies collapse
before the shuffle, which keeps a text that fills a third of the corpus cheap.

Entries lie in buckets named by the leading bits of the hash. A directory has a cell for each
value of so many leading bits that occurs, and says which bucket holds it. While a bucket holds too
many entries, the directory doubles, so that the bucket splits by further bits. One task owns a range
of buckets and keys and writes it sorted. A text is looked up like an entry: its cell names the bucket,
its hash the chain within the bucket, and a digest of its bytes the entry within the chain.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import stage
from .text import fold_case, text_or_empty

#: A directory can use all bits of a hash but the last.
MOST_BITS = 63


def _keyed(docs: DataFrame) -> DataFrame:
    folded = docs.select("doc_id", fold_case(text_or_empty(F.col("text"))).alias("folded"))
    return folded.withColumn("text_key", F.xxhash64("folded"))


def _cell(bits: int) -> Column:
    """The leading bits of a text's hash."""
    return F.shiftrightunsigned(F.shiftrightunsigned("text_key", 1), MOST_BITS - bits).alias("cell")


def _directory(entries: DataFrame, bucket_rows: int) -> tuple[DataFrame, int]:
    """The directory (`cell`, and the `depth` and `bucket` that hold it) and its number of bits.

    It doubles until no cell holds more than `bucket_rows` entries, or only such that share a
    hash, which no further bit can part. A bucket spans as many neighbouring cells as fit in it."""
    bits, more = 0, max(entries.count() / bucket_rows, 1)
    while True:
        bits = min(bits + math.ceil(math.log2(more)), MOST_BITS)
        cells = stage(entries.groupBy(_cell(bits)).agg(
            F.count(F.lit(1)).alias("held"), (F.min("text_key") < F.max("text_key")).alias("parts")), "text-cells")
        largest = cells.filter("parts").agg(F.max("held")).first()[0] or 0
        if largest <= bucket_rows or bits == MOST_BITS:
            break
        more = max(largest / bucket_rows, 2)
    around = cells.select("cell", "held", F.explode(F.sequence(F.lit(0), F.lit(bits))).alias("depth")).withColumn(
        "bucket", F.expr(f"shiftright(cell, {bits} - depth)"))
    fitting = (around.groupBy("depth", "bucket").agg(F.sum("held").alias("held"))
               .filter((F.col("held") <= bucket_rows) | (F.col("depth") == bits)))
    found = around.join(fitting.drop("held"), ["depth", "bucket"]).groupBy("cell").agg(
        F.min(F.struct("depth", "bucket")).alias("at"))
    return found.select("cell", "at.depth", "at.bucket"), bits


@dataclass(frozen=True)
class TextIndex:
    """Written index with a directory of `bits` bits.

    `entries` has a row per different text with its hash `text_key`, its `text_sha256`, `keep_id`
    (the largest doc_id) and `group_size`, stored by `depth` and `bucket`."""

    spark: SparkSession
    path: str
    bits: int

    @property
    def entries(self) -> DataFrame:
        return self.spark.read.schema(
            "text_key long, text_sha256 string, keep_id long, group_size long, depth int, bucket long"
        ).parquet(f"{self.path}/entries")

    @property
    def directory(self) -> DataFrame:
        return self.spark.read.schema("cell long, depth int, bucket long").parquet(f"{self.path}/directory")

    def look_up(self, texts: DataFrame) -> DataFrame:
        """`texts` (text_key, text_sha256 and others) with the entry of each: keep_id, group_size."""
        placed = texts.withColumn("cell", _cell(self.bits)).join(self.directory, "cell").drop("cell")
        return placed.join(self.entries, ["depth", "bucket", "text_key", "text_sha256"]).drop("depth", "bucket")


def build_index(docs: DataFrame, path: str, bucket_rows: int = 1_000_000) -> TextIndex:
    """Index every text of `docs` (doc_id, text) below `path`, a new folder."""
    entries = stage(
        _keyed(docs).groupBy("text_key", "folded")
        .agg(F.max("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
        .select("text_key", F.sha2("folded", 256).alias("text_sha256"), "keep_id", "group_size"),
        "text-entries")
    directory, bits = _directory(entries, bucket_rows)
    directory.write.parquet(f"{path}/directory")
    index = TextIndex(docs.sparkSession, path, bits)
    placed = entries.withColumn("cell", _cell(bits)).join(index.directory, "cell").drop("cell")
    (placed.repartitionByRange("depth", "bucket", "text_key")
     .sortWithinPartitions("depth", "bucket", "text_key")
     .write.partitionBy("depth", "bucket").parquet(f"{path}/entries"))
    return index


def find_copies(docs: DataFrame, index: TextIndex) -> DataFrame:
    """For every document the group of equal texts that it belongs to.

    Texts are equal when they are identical after lower-casing A-Z; null counts as empty.
    Returns doc_id, keep_id, group_size, kept and text_sha256, one row per row of `docs`.
    `kept` marks the largest doc_id of the group. Rows that repeat a doc_id and text share
    its answer. A null doc_id stays only where no copy has an id. Other columns are ignored.
    """
    keys = _keyed(docs).select("doc_id", "text_key", F.sha2("folded", 256).alias("text_sha256"))
    return index.look_up(keys).select(
        "doc_id", "keep_id", "group_size",
        F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256")
