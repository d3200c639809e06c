"""Session settings and shared storage locations.

Jobs that cut lineage or write intermediate tables use the shared folder that the cluster
names in ``spark.checkpoint.dir``. Job outputs without an explicit path go below
``spark.meritspark.outputDir`` when it is set, else below the checkpoint folder.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

OUTPUT_DIR_CONF = "spark.meritspark.outputDir"


def build_session(master: str | None = None, app_name: str = "meritspark",
                  shuffle_partitions: int | None = None, extra: dict | None = None) -> SparkSession:
    """A session with the settings these jobs assume: UTC clock, adaptive execution, no UI."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = {
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
    }
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session.

    Taken from the context, else from `spark.checkpoint.dir`. A local-mode session runs on
    one machine, so when neither is set it gets a fresh folder of its own; on a cluster an
    unset folder is an error, since executors must share it.
    """
    jsc = spark.sparkContext._jsc.sc()
    current = jsc.getCheckpointDir()
    if current.isDefined():
        return current.get()
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at a folder every executor can reach")
        configured = tempfile.mkdtemp(prefix="meritspark-checkpoints-")
    spark.sparkContext.setCheckpointDir(configured)
    return jsc.getCheckpointDir().get()


def output_root(spark: SparkSession) -> str:
    """Folder below which jobs place outputs that the caller did not name."""
    configured = spark.conf.get(OUTPUT_DIR_CONF, None)
    if configured:
        return configured.rstrip("/")
    return checkpoint_dir(spark).rstrip("/") + "/meritspark-outputs"


def new_output_path(spark: SparkSession, name: str) -> str:
    """A fresh, unique output folder for one run of the named job."""
    return f"{output_root(spark)}/{name}/{uuid.uuid4().hex}"


def stage(df: DataFrame, name: str) -> DataFrame:
    """Write the rows to a fresh shared folder and return them as read back.

    That cuts a plan in two: later steps read files that every executor can reach, so a lost
    executor costs only its running tasks, and nothing is computed twice."""
    path = new_output_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def one_math_thread_per_task(spark: SparkSession) -> None:
    """Let NumPy use one thread in each task of the functions that are sent out from now on.

    Tasks already fill the cores. By default every task would start as many threads as its
    executor has cores, which doubles the processor time of small matrix products and more."""
    spark.sparkContext.environment["OPENBLAS_NUM_THREADS"] = "1"
