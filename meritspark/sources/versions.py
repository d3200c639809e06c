"""Stored tables whose content changes at one moment, as a whole.

The rows lie in part folders that are written once and never changed. A version is the list of
the parts that make up the table. A job writes its parts first and publishes the list last, by a
rename that fails if the version exists. So a job can read the table that it changes, readers see
one version or the next, a job that breaks off changes nothing, and of two jobs that change the same
version one gets an error instead of undoing the other's work. Parts that no later version lists stay
for readers that still use them.
"""

from __future__ import annotations

import uuid

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def _path(spark: SparkSession, name: str) -> tuple[JavaObject, JavaObject]:
    """A path and its file system."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(name)
    return path, path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def latest_version(spark: SparkSession, table: str) -> int:
    """The number of the latest published version; 0 before the first."""
    pattern, files = _path(spark, f"{table}/versions/*")
    return max((int(found.getPath().getName()) for found in files.globStatus(pattern) or []), default=0)


def published_tables(spark: SparkSession, folder: str) -> list[str]:
    """Names of the tables below `folder` that have a published version."""
    pattern, files = _path(spark, f"{folder}/*/versions")
    return [found.getPath().getParent().getName() for found in files.globStatus(pattern) or []]


def version_parts(spark: SparkSession, table: str, version: int) -> list[str]:
    """The part folders of a version; none for version 0."""
    if not version:
        return []
    return [row["part"] for row in spark.read.schema("part string").json(f"{table}/versions/{version}").collect()]


def read_version(spark: SparkSession, table: str, schema: StructType | str, version: int) -> DataFrame:
    parts = version_parts(spark, table, version)
    if not parts:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*[f"{table}/{part}" for part in parts])


def write_part(rows: DataFrame, table: str) -> str:
    """Write rows to a part folder of their own, which no version lists yet; returns its name."""
    part = f"parts/{uuid.uuid4().hex}"
    rows.write.parquet(f"{table}/{part}")
    return part


def publish(spark: SparkSession, table: str, version: int, parts: list[str]) -> None:
    """Make `parts` the table's content. It is an error if that version was published before."""
    draft = f"{table}/drafts/{uuid.uuid4().hex}"
    spark.createDataFrame([(part,) for part in parts], "part string").coalesce(1).write.json(draft)
    source, files = _path(spark, draft)
    target, _ = _path(spark, f"{table}/versions/{version}")
    files.mkdirs(target.getParent())
    hadoop = spark.sparkContext._jvm.org.apache.hadoop.fs
    no_options = spark.sparkContext._gateway.new_array(getattr(hadoop, "Options$Rename"), 0)
    hadoop.FileContext.getFileContext(
        files.getUri(), spark.sparkContext._jsc.hadoopConfiguration()).rename(source, target, no_options)
