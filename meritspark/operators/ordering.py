"""Global positions (1, 2, 3, ...) in a total order, without a single-partition window.

`row_number()` over an unpartitioned window moves every row into one task. Instead the rows
are range-partitioned on the order, sorted inside each partition and written to the shared
folder with their partition and their place in it, so that both stay fixed. A partition's
offset is the number of rows in all earlier partitions; only one count per partition reaches
the driver.
"""

from __future__ import annotations

from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import new_output_path

_PLACE_BITS = 33


def with_position(df: DataFrame, order: list[Column], name: str = "position") -> DataFrame:
    """Add a 1-based position column following `order`, which must be a total order."""
    spark = df.sparkSession
    path = new_output_path(spark, "positions")
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    place = F.monotonically_increasing_id()
    (df.repartitionByRange(parts, *order).sortWithinPartitions(*order)
     .withColumn("_part", F.shiftright(place, _PLACE_BITS).cast("int"))
     .withColumn("_place", place.bitwiseAND(F.lit((1 << _PLACE_BITS) - 1)))
     .write.parquet(path))
    numbered = spark.read.parquet(path)
    rows = {r["_part"]: r["count"] for r in numbered.groupBy("_part").count().collect()}
    before = list(accumulate((rows.get(p, 0) for p in range(max(rows, default=0))), initial=0))
    offset = F.get(F.array(*[F.lit(n).cast("long") for n in before]), F.col("_part"))
    return numbered.withColumn(name, offset + F.col("_place") + 1).drop("_part", "_place")
