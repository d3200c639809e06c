"""Roster sources: the HR roster export as delivered (every value still text)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import policy
from ..operators.ordering import with_position

# pandas' default null tokens; a CSV roster treats these texts as missing values.
CSV_NULL_TOKENS = ("", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan",
                   "1.#IND", "1.#QNAN", "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a",
                   "nan", "null")


class MissingColumnsError(ValueError):
    """A roster lacks required metric columns."""

    def __init__(self, missing: list[str]):
        self.missing = list(missing)
        super().__init__(missing_columns_message(self.missing))


def missing_columns(columns, required=policy.REQUIRED_COLUMNS) -> list[str]:
    """Required names absent from `columns`, in the required order; names match exactly."""
    present = set(columns)
    return [name for name in required if name not in present]


def missing_columns_message(missing: list[str]) -> str | None:
    return "Missing required columns: " + ", ".join(missing) if missing else None


def require_columns(df: DataFrame, required=policy.REQUIRED_COLUMNS) -> DataFrame:
    """Fail with one error naming every missing required column; reads no rows."""
    missing = missing_columns(df.columns, required)
    if missing:
        raise MissingColumnsError(missing)
    return df


def read_roster(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Read a roster delivery. Parquet is read as is; CSV is read as text with a header.

    CSV values stay text (no inference) and pandas' null tokens become null, so the same
    cleaning applies to both formats. A CSV without line numbers gets `line_no` in file order,
    counting records from 2, since the header is line 1; several files follow by name.
    """
    if fmt == "parquet":
        return spark.read.parquet(path)
    if fmt == "csv":
        df = (spark.read.option("header", True).option("multiLine", True)
              .option("escape", '"').option("inferSchema", False)
              .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
              .csv(path))
        values = [F.when(F.col(c).isin(*CSV_NULL_TOKENS), F.lit(None)).otherwise(F.col(c)).alias(c)
                  for c in df.columns]
        if "line_no" in df.columns:
            return df.select(values)
        # One task reads a whole file, so ids rise in its record order.
        placed = df.select(*values, F.col("_metadata.file_path").alias("_file"),
                           F.monotonically_increasing_id().alias("_record"))
        numbered = with_position(placed, [F.col("_file"), F.col("_record")], "line_no")
        return numbered.withColumn("line_no", F.col("line_no") + 1).drop("_file", "_record")
    raise ValueError(f"unsupported roster format: {fmt}")
