"""A projection boundary that keeps derived columns as plain attributes.

Catalyst merges adjacent projections and, in doing so, substitutes a derived column's full
expression into every later use. Across the many steps of the reward rules this repeats
the cleaning, score and flag expressions dozens of times per row, and expressions inside
CASE branches are not shared by common-subexpression elimination. The generated code can
then exceed the JVM's 64 KB method limit, and Spark falls back to slower execution.

`boundary` passes each row through a one-element generator, which projections are not
merged across: later steps read the columns computed before it instead of recomputing
them. It adds no shuffle and keeps the row count and partitioning.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def boundary(df: DataFrame) -> DataFrame:
    return df.select(F.inline(F.array(F.struct(*[F.col(c) for c in df.columns]))))
