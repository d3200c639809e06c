"""Mixing sources to target weights by repeating and thinning documents.

Each source's size and its target give a repetition rate. A document is taken floor(rate)
times, and once more with a probability equal to the fraction. That draw comes from a hash
of the document, so reruns take the same copies. Over many documents a source comes near its
target; one of a few documents has the right size only on average.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..operators.ordering import with_position
from ..session import stage
from .text import text_or_empty, uniform, word_count

SEED = 7


def cycled_weights(weights: tuple[float, ...]) -> Column:
    """Weights dealt to the sources by rank, from the start again when they run out."""
    return F.get(F.array(*[F.lit(float(w)) for w in weights]),
                 F.pmod("rank", F.lit(len(weights))).cast("int"))


def fill_targets(sizes: DataFrame, weight: Column, most_repeats: float) -> DataFrame:
    """Split the total `source_size` over the sources by weight: adds `target` and `rate`.

    No target exceeds `most_repeats` times its source; what a source can't take goes to the
    others by weight. The level per unit of weight rises until no further source is full.
    Each step brings three sums to the driver, whatever the number of sources.
    """
    weighted = sizes.withColumn("_weight", weight.cast("double"))
    ceiling = F.col("source_size") * F.lit(float(most_repeats))
    total, free = weighted.agg(F.sum("source_size"), F.sum("_weight")).first()
    level, full = (total or 0) / (free or 1.0), -1
    while True:
        is_full = F.col("_weight") * F.lit(level) >= ceiling
        count, held, free = weighted.agg(
            F.count_if(is_full), F.sum(F.when(is_full, ceiling)),
            F.sum(F.when(~is_full, F.col("_weight")))).first()
        if count == full:
            break
        full, level = count, (total - (held or 0.0)) / free if free else math.inf
    share = F.when(is_full, ceiling).otherwise(F.col("_weight") * F.lit(level))
    return (weighted.withColumn("target", share)
            .withColumn("rate", F.when(F.col("source_size") > 0, share / F.col("source_size"))
                        .otherwise(0.0)).drop("_weight"))


def source_rates(docs: DataFrame, weights: tuple[float, ...] = (5, 2, 1),
                 most_repeats: float = 3) -> DataFrame:
    """One row per source (null is one) with `source_size` in words, `rank`, `target` and `rate`.
    Weights go round the sources in code-point order, null last."""
    sizes = docs.groupBy("source").agg(F.sum(word_count(F.col("text"))).alias("source_size"))
    ranked = with_position(sizes, [F.col("source").asc_nulls_last()], "rank").withColumn(
        "rank", F.col("rank") - 1)
    return stage(fill_targets(ranked, cycled_weights(weights), most_repeats), "source-rates")


def _with_rates(docs: DataFrame, rates: DataFrame) -> DataFrame:
    renamed = rates.withColumnRenamed("source", "_source")
    kept = docs.drop(*[c for c in rates.columns if c != "source"])
    return kept.join(renamed, F.col("source").eqNullSafe(F.col("_source"))).drop("_source")


def with_copies(docs: DataFrame, rates: DataFrame) -> DataFrame:
    """The documents with their size in words, their source's rates and `copies`, how often
    the mix takes each. Rows that repeat a doc_id and text get equal draws; null ids, texts
    and sources take part like other values. Existing columns of these names are replaced."""
    size = word_count(F.col("text"))
    draw = uniform(F.lit(SEED), F.col("doc_id"), text_or_empty(F.col("text")))
    extra = (draw < F.col("rate") - F.floor("rate")).cast("int")
    return _with_rates(docs.withColumn("size", size), rates).withColumn(
        "copies", (F.floor("rate") + extra).cast("int"))


def mix_sources(docs: DataFrame, weights: tuple[float, ...] = (5, 2, 1),
                most_repeats: float = 3) -> DataFrame:
    """The mixed corpus: each document as often as the mix takes it, all columns as they came."""
    whole = docs.select("doc_id", "text", "source", F.struct("*").alias("row"))
    taken = with_copies(whole, source_rates(docs, weights, most_repeats)).filter("copies > 0")
    return taken.select("row", F.explode(F.sequence(F.lit(1), F.col("copies")))).select("row.*")
