"""CSV sinks for BI tools and downloads.

Spark's CSV defaults would trim values, escape quotes with a backslash and write booleans
as 'true'. These writers keep text byte-exact (RFC 4180 quoting, no trimming), write nulls
as empty fields and booleans as True/False, and replace the target folder on every run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

CSV_WRITE_OPTIONS = {
    "header": "true",
    "encoding": "UTF-8",
    "quote": '"',
    "escape": '"',
    "escapeQuotes": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "",
    "emptyValue": '""',
    "lineSep": "\n",
}
CSV_READ_OPTIONS = {
    "header": "true",
    "encoding": "UTF-8",
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "inferSchema": "false",
}


def csv_ready(df: DataFrame) -> DataFrame:
    """Booleans as True/False; other columns unchanged."""
    cols = []
    for f in df.schema.fields:
        if isinstance(f.dataType, T.BooleanType):
            cols.append(F.when(F.col(f.name), F.lit("True"))
                        .when(~F.col(f.name), F.lit("False")).alias(f.name))
        else:
            cols.append(F.col(f.name))
    return df.select(*cols)


def write_csv(df: DataFrame, path: str) -> None:
    """Replace `path` with the rows of `df` as UTF-8 CSV part files with a header row."""
    csv_ready(df).write.mode("overwrite").options(**CSV_WRITE_OPTIONS).csv(path)


_EMPTY_MARK = "\u0000"


def read_csv_text(spark: SparkSession, path: str) -> DataFrame:
    """Read such a CSV folder back with every value as text.

    An empty unquoted field is null and a quoted empty field ("") is the empty text, as
    written. The reader marks quoted empties so they are not folded into nulls.
    """
    df = spark.read.options(**CSV_READ_OPTIONS).option("emptyValue", _EMPTY_MARK).csv(path)
    return df.select([F.when(F.col(c) == _EMPTY_MARK, F.lit("")).otherwise(F.col(c)).alias(c)
                      for c in df.columns])
