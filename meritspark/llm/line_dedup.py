"""Removing lines that many documents repeat, with levelled sorted runs of line hashes.

Documents arrive in batches, the largest ids first. Each batch adds a sorted run: per line
hash, how many documents hold it and the largest of their ids. Lines that the runs already
show to be repeated are anti-joined away before the batch is written: their count can't
change the outcome, nor can a smaller id, so boilerplate isn't stored again and again. When a
level is full its runs merge into one run of the next level.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import stage
from .text import BLANKS, bind, fold_case, text_or_empty

_HASH = ["hash_a", "hash_b"]


class LineRuns:
    """Runs of line hashes by level, each a sorted table in the shared folder."""

    def __init__(self, spark: SparkSession, min_docs: int, runs_per_level: int = 3):
        self.spark, self.min_docs, self.runs_per_level = spark, min_docs, runs_per_level
        self.levels: list[list[DataFrame]] = [[]]

    def _write(self, run: DataFrame) -> DataFrame:
        return stage(run.sortWithinPartitions(*_HASH), "line-runs")

    def _merged(self, runs: list[DataFrame]) -> DataFrame:
        return reduce(DataFrame.unionByName, runs).groupBy(*_HASH).agg(
            F.sum("docs").alias("docs"), F.max("keep_id").alias("keep_id"))

    def add(self, lines: DataFrame) -> None:
        """Add a batch with a row (doc_id, hash_a, hash_b) per document and different line.
        Its ids must not exceed those of earlier batches."""
        fresh = lines.groupBy(*_HASH).agg(F.count(F.lit(1)).alias("docs"),
                                          F.max("doc_id").alias("keep_id"))
        for run in (run for level in self.levels for run in level):
            fresh = fresh.join(run.filter(F.col("docs") >= self.min_docs), _HASH, "left_anti")
        self.levels[0].append(self._write(fresh))
        for depth, level in enumerate(self.levels):
            if len(level) < self.runs_per_level:
                break
            if depth + 1 == len(self.levels):
                self.levels.append([])
            self.levels[depth + 1].append(self._write(self._merged(level)))
            self.levels[depth] = []

    def repeated(self) -> DataFrame:
        """Hashes of lines in at least `min_docs` documents, with the `keep_id` that keeps them.

        Stored as a table of its own: a join with it can then split a very common line."""
        runs = [run for level in self.levels for run in level]
        return stage(self._merged(runs).filter(F.col("docs") >= self.min_docs).drop("docs"),
                     "repeated-lines")


def _line_keys(text: Column) -> Column:
    """Each line stripped of outer blanks, A-Z lower-cased."""
    return F.transform(F.split(fold_case(text), "\n"), lambda line: F.btrim(line, F.lit(BLANKS)))


def drop_repeated_lines(docs: DataFrame, min_docs: int = 3, min_chars: int = 20,
                        batches: int = 3) -> DataFrame:
    """Documents (doc_id, text) without the lines that at least `min_docs` documents repeat.

    Lines count as equal after stripping outer blanks and lower-casing A-Z; those shorter
    than `min_chars` always stay. The largest doc_id that holds a repeated line keeps it.
    Returns doc_id, text (the lines left, joined by newlines), n_lines and n_dropped, one row
    per input row. A null or empty text is one empty line. Rows that repeat a doc_id count as
    documents of their own and keep or lose a line together; a null id ranks below all
    others. Other columns are ignored.
    """
    text = text_or_empty(F.col("text"))
    rows = docs.select("doc_id", text.alias("text"), F.xxhash64(text).alias("text_hash"))
    # Hashes of two independent seeds: 128 bits keep different lines apart at any corpus size.
    hashed = F.transform(_line_keys(F.col("text")), lambda key, at: F.struct(
        at.alias("at"), F.char_length(key).alias("chars"), F.xxhash64(key).alias("hash_a"),
        F.xxhash64(F.lit("line"), key).alias("hash_b")))
    lines = stage(rows.select("doc_id", "text_hash", F.filter(
        hashed, lambda line: line["chars"] >= min_chars).alias("lines")), "line-hashes")

    bounds = lines.select(F.percentile_approx("doc_id", [n / batches for n in range(1, batches)])
                          ).first()[0] or []
    # From the largest ids down; ids equal to a bound, and nulls last, fall in one batch each.
    batch = F.lit(0)
    for bound in bounds:
        batch = batch + (F.coalesce(F.col("doc_id") <= bound, F.lit(True))).cast("int")
    runs = LineRuns(docs.sparkSession, min_docs)
    distinct = F.array_distinct(F.transform("lines", lambda line: F.struct(
        line["hash_a"].alias("hash_a"), line["hash_b"].alias("hash_b"))))
    for number in range(batches):
        runs.add(lines.filter(batch == number).select("doc_id", F.inline(distinct)))

    dropped = (lines.select("doc_id", "text_hash", F.inline("lines"))
               .join(runs.repeated(), _HASH)
               .filter(~F.col("doc_id").eqNullSafe(F.col("keep_id")))
               .groupBy("doc_id", "text_hash").agg(F.collect_set("at").alias("dropped"))
               .select(F.col("doc_id").alias("_id"), F.col("text_hash").alias("_hash"), "dropped"))
    joined = rows.join(dropped, F.col("doc_id").eqNullSafe(F.col("_id"))
                       & (F.col("text_hash") == F.col("_hash")), "left")

    def without_dropped(lines: Column) -> Column:
        kept = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), F.col("dropped"))
        return F.array_join(F.transform(kept, lambda at: F.get(lines, at)), "\n")

    return joined.select(
        "doc_id",
        F.when(F.col("dropped").isNull(), F.col("text")).otherwise(
            bind(F.split("text", "\n"), without_dropped)).alias("text"),
        (F.regexp_count("text", F.lit("\n")) + 1).cast("long").alias("n_lines"),
        F.coalesce(F.size("dropped"), F.lit(0)).cast("long").alias("n_dropped"))
