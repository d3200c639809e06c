"""Prepares a training corpus from the `documents` table, stage by stage.

    python corpus_pipeline.py TABLES_DIR OUTPUT_DIR

Each stage takes all documents that the one before it kept, written as Parquet in between, so
a failed run loses one stage at most. The last stage adds the shard and slot of each document.
"""

from __future__ import annotations

import sys

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meritspark.llm import decontamination, mixing, near_dedup, sharding, toxicity
from meritspark.session import stage
from meritspark.llm.text import fold
from meritspark.sources.tables import read_table


def _with_whole_rows(docs: DataFrame) -> DataFrame:
    """The columns that the operators read, and each document as it came in `row`, so that its
    other columns come through unchanged, whatever their names."""
    return docs.select("doc_id", "text", "source", F.struct("*").alias("row"))


def reject_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that the toxicity model finds more likely clean than toxic.

    Where the labels tell nothing about the texts, or there are none, every document stays."""
    labels = read_table(spark, tables_dir, "labels").filter(fold(F.col("doc_id")) != 0)
    model = toxicity.fit(docs, labels)
    if not model.weights.any():
        return docs
    return toxicity.score(_with_whole_rows(docs), model, carried=["row"]).filter("toxicity < 0.5").select("row.*")


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The document with the smallest id of each group of near copies.

    Texts without words are copies of each other. Rows that repeat an id are one document and
    stay or go together."""
    groups = near_dedup.near_duplicate_groups(docs, shingle=4, distance=4)
    kept = groups.filter(F.col("doc_id").eqNullSafe(F.col("component_id"))).select(F.col("doc_id").alias("_kept"))
    return _with_whole_rows(docs).join(
        kept, F.col("doc_id").eqNullSafe(F.col("_kept")), "left_semi").select("row.*")


def remove_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that hold no benchmark item. Those without text or id stay unless a row with
    the same id holds one."""
    marked = decontamination.mark_contaminated(_with_whole_rows(docs), read_table(spark, tables_dir, "benchmark"))
    return marked.filter(F.size("item_ids") == 0).select("row.*")


def mix(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents repeated or thinned until their sources have the wanted weights.

    A null source is one source. One without any word has nothing to add and goes."""
    return mixing.mix_sources(docs, weights=(5, 2, 1), most_repeats=3)


def shuffle_into_shards(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents with their shard and slot in a reproducible shuffle. Columns of these names
    are replaced."""
    return sharding.shard_rows(docs, "doc_id", shards=40)


STAGES = [
    ("toxicity", reject_toxic),
    ("near_duplicates", keep_one_of_near_copies),
    ("decontamination", remove_benchmark_leaks),
    ("mixing", mix),
    ("sharding", shuffle_into_shards),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The prepared corpus: the columns of `documents`, `shard` and `slot`."""
    docs = read_table(spark, tables_dir, "documents")
    for number, (name, apply) in enumerate(STAGES, start=1):
        docs = apply(spark, docs, tables_dir)
        if number < len(STAGES):
            docs = stage(docs, f"corpus-{name}")
    return docs


if __name__ == "__main__":
    from meritspark.session import build_session

    run(build_session(app_name="corpus-pipeline"), sys.argv[1]).write.partitionBy("shard").parquet(sys.argv[2])
