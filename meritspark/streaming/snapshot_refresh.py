"""Streaming refresh of the reward analysis from complete roster deliveries.

Every delivered snapshot is a complete roster, so it is analysed on its own: statistics and peer
groups depend on the whole population. Its rows may arrive in several files. They are stored by
snapshot, and the analysis takes those of the latest delivery, each line once. So a delivery that is
repeated changes nothing, and a corrected one replaces the lines before it.

Each analysis is published as a whole (see `sources.versions`): readers see the one before until the
new one is complete. The stream's checkpoint records which files are done, so a restart resumes
without redoing finished snapshots.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ..plans.analysis import ANALYSIS_COLUMNS, analyse_roster
from ..policy import DEFAULT_POLICY, RewardPolicy
from ..sources.versions import latest_version, publish, published_tables, version_parts, write_part

REFRESH_COLUMNS = ("snapshot_id",) + ANALYSIS_COLUMNS


def delivered_lines(spark: SparkSession, out_dir: str, snapshot_id: int, schema: StructType) -> DataFrame:
    """The lines of a snapshot's latest delivery, each once, from all files that brought some."""
    rows = spark.read.schema(schema).parquet(f"{out_dir}/deliveries/snapshot={snapshot_id}")
    latest = rows.agg(F.max("delivered_at")).first()[0]
    fields = [F.col(name) for name in schema.names if name != "line_no"]
    return (rows.where(F.col("delivered_at").eqNullSafe(F.lit(latest))).groupBy("line_no")
            .agg(F.min(F.struct(*fields)).alias("line")).select("line_no", "line.*"))


def analyse_snapshot_batch(batch: DataFrame, batch_id: int, out_dir: str,
                           rules: RewardPolicy = DEFAULT_POLICY) -> list[int]:
    """Store a micro-batch, then analyse and publish every snapshot that it adds to.

    Rows are stored under the batch's id: a repeated batch replaces its own rows. Returns the
    snapshots' ids."""
    spark = batch.sparkSession
    # Each snapshot's rows of the batch have a folder of their own, and only that is replaced.
    (batch.withColumns({"snapshot": F.col("snapshot_id"), "batch": F.lit(batch_id)})
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("snapshot", "batch").parquet(f"{out_dir}/deliveries"))
    ids = sorted(r["snapshot_id"] for r in batch.select("snapshot_id").distinct().collect())
    for sid in ids:
        lines = delivered_lines(spark, out_dir, sid, batch.schema)
        result = analyse_roster(lines.drop("snapshot_id", "delivered_at"), rules)
        table = f"{out_dir}/analyses/{sid}"
        try:
            part = write_part(result.analysis.withColumn("snapshot_id", F.lit(sid).cast("long"))
                              .select(*REFRESH_COLUMNS), table)
        finally:
            result.release()
        publish(spark, table, latest_version(spark, table) + 1, [part])
    return ids


def start_snapshot_refresh(spark: SparkSession, source_path: str, out_dir: str, checkpoint: str,
                           schema, available_now: bool = True, max_files_per_trigger: int | None = None,
                           rules: RewardPolicy = DEFAULT_POLICY):
    """Start the refresh stream over Parquet deliveries found at `source_path`."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    stream = reader.parquet(source_path)
    writer = (stream.writeStream
              .foreachBatch(lambda df, batch_id: analyse_snapshot_batch(df, batch_id, out_dir, rules))
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def latest_analysis(spark: SparkSession, out_dir: str) -> DataFrame:
    """The published analysis of the greatest snapshot_id so far."""
    table = f"{out_dir}/analyses/{max(map(int, published_tables(spark, f'{out_dir}/analyses')))}"
    part, = version_parts(spark, table, latest_version(spark, table))
    return spark.read.parquet(f"{table}/{part}")
