"""Rosters and accounts as other systems deliver them, constant features, and split deliveries.
All rows are made up for the test."""

import json

from pyspark.sql import functions as F

from conftest import tables
from meritspark.operators.anomalies import feature_stats, with_anomaly_flags, with_zscores
from meritspark.operators.cleaning import clean_metrics
from meritspark.operators.snapshots import scored_snapshots
from meritspark.plans import queries
from meritspark.plans.analysis import analyse_roster
from meritspark.sources.accounts import read_account_store
from meritspark.sources.roster import read_roster

METRICS = ("attendance_percent,project_completion_rate,peer_feedback_score,attendance_jan,attendance_feb,"
           "attendance_mar,attendance_apr,reward_history_points")


def test_plain_csv_is_analysed_in_file_order(spark, scratch_dir):
    path = f"{scratch_dir}/roster.csv"
    with open(path, "w") as out:
        out.write(f"employee_id,employee_name,{METRICS}\nEMP1,\"Ann,\nB\",90,80,70,1,2,3,4,5\n"
                  "EMP2,N/A,100,100,100,1,2,3,4,5\nEMP3,Cy,0,0,0,1,2,3,4,5\n")
    result = analyse_roster(read_roster(spark, path, "csv"))
    got = [(r.line_no, r.employee_id, r.employee_name, r.total_score) for r in result.analysis.orderBy("line_no").collect()]
    result.release()
    assert got == [(2, "EMP1", "Ann,\nB", 82.0), (3, "EMP2", None, 100.0), (4, "EMP3", "Cy", 0.0)]


def test_account_array_over_many_lines(spark, scratch_dir):
    path = f"{scratch_dir}/users.json"
    with open(path, "w") as out:
        json.dump([{"user_id": "u1", "email": "a@example.com", "password_hash": "x"}, {"user_id": "u2"}], out, indent=2)
    got = read_account_store(spark, path)
    assert "password_hash" not in got.columns
    assert [(r.user_id, r.email) for r in got.collect()] == [("u1", "a@example.com"), ("u2", None)]


def test_constant_features_never_flag(spark):
    names = METRICS.split(",")
    lines = spark.range(59_952).repartition(12).select(
        F.col("id").alias("line_no"), F.lit(1).cast("long").alias("snapshot_id"), F.lit("E").alias("employee_id"),
        *[F.lit("21.8").alias(n) for n in names])
    cleaned = clean_metrics(lines)
    stats = feature_stats(cleaned).first()
    assert (stats.std_attendance, stats.std_completion, stats.mean_feedback) == (0.0, 0.0, 21.8)
    assert with_anomaly_flags(with_zscores(cleaned)).filter("needs_manager_review").count() == 0
    assert scored_snapshots(lines).filter("needs_manager_review").count() == 0


def test_streams_read_tables_in_several_files(spark, scratch_dir):
    for name in ("roster_snapshots", "activity_log"):
        spark.read.parquet(f"{tables('sf0.001')}/{name}.parquet").repartition(3).write.parquet(f"{scratch_dir}/{name}.parquet")
    got, snapshots = queries.snapshot_refresh(spark, scratch_dir), spark.read.parquet(f"{scratch_dir}/roster_snapshots.parquet")
    assert got.schema["snapshot_id"].dataType.typeName() == "long"
    assert got.count() == snapshots.filter("snapshot_id = 4").count()
    sessions = queries.activity_sessions_stream(spark, scratch_dir)
    assert sessions.count() == queries.activity_sessions(spark, scratch_dir).count()
