"""Reproducible shuffle of a corpus into shards.

Every row has a number, its place in a total order. A keyed Feistel permutation over exactly
those numbers gives the row's place in the shuffled corpus, and that place alone gives shard
and slot. Nothing is drawn at random, so a rerun, a retried task or another cluster size
gives the same result, and the location of any row can be computed without the data.
"""

from __future__ import annotations

from math import isqrt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..operators.ordering import with_position

_ROUNDS = 4


def _grid(rows: int) -> tuple[int, int]:
    """Sides of a nearly square grid with at least `rows` cells and few cells to spare."""
    root = max(1, isqrt(max(rows - 1, 0)) + 1)
    height = min(range(root, root + 256), key=lambda side: side * -(-rows // side))
    return height, max(1, -(-rows // height))


def permuted(number: Column, rows: int, seed: int) -> Column:
    """Where the permutation of 0 .. rows - 1 chosen by `seed` sends `number`.

    The Feistel rounds act on the row and column of a grid cell. The grid can have a few
    cells more than there are numbers. A number sent to such a spare cell walks on through
    the permutation until it lands among the numbers; a walk meets each spare cell at most
    once, which bounds its steps.
    """
    height, width = _grid(rows)
    spare = height * width - rows

    def once(cell: Column) -> Column:
        row, col = F.floor(cell / width).cast("long"), cell % width
        for turn in range(_ROUNDS):
            row = F.pmod(row + F.pmod(F.xxhash64(F.lit(seed), F.lit(2 * turn), col), F.lit(height)),
                         F.lit(height))
            col = F.pmod(col + F.pmod(F.xxhash64(F.lit(seed), F.lit(2 * turn + 1), row), F.lit(width)),
                         F.lit(width))
        return (row * width + col).cast("long")

    first = once(number.cast("long"))
    if not spare:
        return first
    walked = F.aggregate(F.sequence(F.lit(1), F.lit(spare)), first,
                         lambda cell, _: F.when(cell < rows, cell).otherwise(once(cell)))
    return F.when(first < rows, first).otherwise(walked)


def shard_rows(df: DataFrame, key: str, shards: int, seed: int = 7) -> DataFrame:
    """The rows with `shard` (0 .. shards - 1) and `slot` (0, 1, ... within the shard).

    Shard sizes differ by one row at most. Rows are numbered by `key` (null first), then by
    a hash of the whole row, so only equal rows can tie and it doesn't matter which comes
    first. Existing columns named `shard` or `slot` are replaced. No rows give no rows.
    """
    carried = df.drop("shard", "slot")
    order = [F.col(key).asc_nulls_first(), F.xxhash64(*[F.col(c) for c in carried.columns])]
    numbered = with_position(carried, order, "_row_number")
    place = permuted(F.col("_row_number") - 1, numbered.count(), seed)
    return (numbered.withColumn("_place", place)
            .withColumn("shard", F.pmod("_place", F.lit(shards)).cast("int"))
            .withColumn("slot", F.floor(F.col("_place") / shards).cast("long"))
            .drop("_place", "_row_number"))
