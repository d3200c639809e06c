"""Streaming sessionisation of the activity log, correct under late and repeated events.

Events may arrive hours late and may be delivered twice, so a session can grow or merge with
another long after it was first seen. Each micro-batch therefore:

1. keeps only events whose event_id no earlier batch stored. Repeated deliveries are
   identical rows, so a copy has the same UTC day, and only the stored days that occur in the
   batch are read;
2. finds the sessions of the new events alone, where copies within the batch count once, and
   merges them with the stored sessions of the days that they can touch. Only those days are
   written again.

A batch writes into folders of its own and then publishes a version: the list of folders that
make up events and sessions from now on. A batch that fails before that changes nothing, and
its repetition starts from the version before it; one that was published isn't repeated.
Readers see one version or the next, never a mixture. A day whose events have spread over many
folders is merged into one, so the number of folders read doesn't grow with the stream's age.
Folders that newer versions no longer list stay on disk, for readers that still use them.

The driver handles one entry per calendar day and folder, never events or sessions.
"""

from __future__ import annotations

from collections import Counter

from py4j.java_gateway import JavaObject
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from ..operators.activity import MICROS, distinct_user_events, merge_sessions, session_table, sessions_from_events
from ..policy import SESSION_IDLE_SECONDS

SESSIONS_SCHEMA = "user_id string, start_us long, last_us long, events long"
#: `kind` is events or sessions; `last_day` is the latest day that anything in the part reaches.
PARTS_SCHEMA = "kind string, folder string, day long, last_day long"


def _day(micros: Column) -> Column:
    return F.floor(micros / F.lit(86_400 * MICROS)).cast("long")


def _found(spark: SparkSession, pattern: str) -> list[JavaObject]:
    """Paths of the files and folders that match a pattern."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(pattern)
    files = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(path)
    return [file.getPath() for file in files or []]


def _published(spark: SparkSession, out_dir: str, batch: int | str) -> list[int]:
    """Published versions among those that `batch`, an id or *, stands for."""
    return [int(mark.getParent().getName()) for mark in _found(spark, f"{out_dir}/versions/{batch}/_SUCCESS")]


def version_parts(spark: SparkSession, out_dir: str, version: int) -> list[Row]:
    """The folders that make up a published version."""
    return spark.read.schema(PARTS_SCHEMA).parquet(f"{out_dir}/versions/{version}").collect()


def _publish(spark: SparkSession, out_dir: str, version: int, parts: list[Row]) -> None:
    (spark.createDataFrame([tuple(part) for part in parts], PARTS_SCHEMA).coalesce(1)
     .write.mode("overwrite").parquet(f"{out_dir}/versions/{version}"))


def _read(spark: SparkSession, out_dir: str, parts: list[Row], schema) -> DataFrame:
    if not parts:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*[f"{out_dir}/{p.folder}/day={p.day}" for p in parts])


def _write(rows: DataFrame, path: str, at: str) -> None:
    """Write rows by the day of `at`. Spark shares a large day among tasks by the size of what it
    shuffled, so the rows are computed once; cutting ranges would compute them before, for a sample."""
    (rows.withColumn("day", _day(F.col(at))).hint("rebalance", F.col("day"))
     .write.mode("overwrite").partitionBy("day").parquet(path))


def _write_events(events: DataFrame, out_dir: str, folder: str) -> list[Row]:
    """Write events by day; returns the parts."""
    _write(events, f"{out_dir}/{folder}", "ts_us")
    days = [int(path.getName().removeprefix("day=")) for path in _found(events.sparkSession, f"{out_dir}/{folder}/day=*")]
    return [Row(kind="events", folder=folder, day=day, last_day=day) for day in days]


def _write_sessions(sessions: DataFrame, out_dir: str, folder: str) -> list[Row]:
    """Write sessions by the day they start; returns the parts, which reach to the latest day of a session."""
    path = f"{out_dir}/{folder}"
    _write(sessions, path, "start_us")
    written = sessions.sparkSession.read.schema(sessions.schema.add("day", "long")).parquet(path)
    return (written.groupBy("day").agg(_day(F.max("last_us")).alias("last_day"))
            .select(F.lit("sessions").alias("kind"), F.lit(folder).alias("folder"), "day", "last_day").collect())


def _days_near(events: DataFrame, gap: int) -> set[int]:
    """The days that lie at most `gap` microseconds from an event."""
    spans = events.groupBy(_day(F.col("ts_us"))).agg(F.min("ts_us").alias("first"), F.max("ts_us").alias("last"))
    days = F.explode(F.sequence(_day(F.col("first") - gap), _day(F.col("last") + gap)))
    return {r["day"] for r in spans.select(days.alias("day")).collect()}


def process_activity_batch(batch: DataFrame, batch_id: int, out_dir: str,
                           idle_seconds: int = SESSION_IDLE_SECONDS, most_folders: int = 24) -> None:
    """Add a micro-batch of the activity log to the sessions below `out_dir`.

    Batches are numbered from 0 without gaps, as a stream's checkpoint does; `out_dir` belongs
    to one checkpoint. A day's events are merged once they lie in more than `most_folders`.
    """
    spark = batch.sparkSession
    if _published(spark, out_dir, batch_id):
        return
    before = version_parts(spark, out_dir, batch_id - 1) if batch_id else []
    incoming = distinct_user_events(batch)
    schema = incoming.schema
    stored = [p for p in before if p.kind == "events"]
    if stored:
        days = {r["day"] for r in incoming.select(_day(F.col("ts_us")).alias("day")).distinct().collect()}
        stored = [p for p in stored if p.day in days]
    if stored:
        incoming = incoming.join(_read(spark, out_dir, stored, schema).select("event_id"), "event_id", "left_anti")
    added = _write_events(incoming.select(*schema.names), out_dir, f"events/{batch_id}")

    events = _read(spark, out_dir, added, schema)
    touched = [p for p in before if p.kind == "sessions"]
    if touched:
        near = _days_near(events, idle_seconds * MICROS)
        touched = [p for p in touched if any(p.day <= day <= p.last_day for day in near)]
    merged = sessions_from_events(events, idle_seconds)
    if touched:
        merged = merge_sessions(merged.unionByName(_read(spark, out_dir, touched, SESSIONS_SCHEMA)), idle_seconds)
    sessions = _write_sessions(merged, out_dir, f"sessions/{batch_id}")

    parts = [p for p in before if p not in touched] + added + sessions
    folders = Counter(p.day for p in parts if p.kind == "events")
    spread = [p for p in parts if p.kind == "events" and folders[p.day] > most_folders]
    if spread:
        parts = [p for p in parts if p not in spread] + _write_events(
            _read(spark, out_dir, spread, schema), out_dir, f"events/{batch_id}-merged")
    _publish(spark, out_dir, batch_id, parts)


def start_activity_sessions(spark: SparkSession, source_path: str, out_dir: str, checkpoint: str,
                            schema, available_now: bool = True, max_files_per_trigger: int | None = None):
    """Start the stream over Parquet files of the activity log found at `source_path`."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    stream = reader.parquet(source_path)
    writer = (stream.writeStream
              .foreachBatch(lambda df, batch_id: process_activity_batch(df, batch_id, out_dir))
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def stored_sessions(spark: SparkSession, out_dir: str, idle_seconds: int = SESSION_IDLE_SECONDS) -> DataFrame:
    """The sessions of the latest published version; none before the first."""
    versions = _published(spark, out_dir, "*")
    parts = version_parts(spark, out_dir, max(versions)) if versions else []
    return session_table(_read(spark, out_dir, [p for p in parts if p.kind == "sessions"], SESSIONS_SCHEMA),
                         idle_seconds)
