"""Streaming jobs equal their batch counterparts, also across a stop and restart."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from conftest import tables
from meritspark.operators.activity import activity_sessions
from meritspark.plans.analysis import scored_roster
from meritspark.streaming import activity_sessions as stream
from meritspark.streaming.activity_sessions import start_activity_sessions, stored_sessions
from meritspark.streaming.snapshot_refresh import latest_analysis, start_snapshot_refresh


def _session_rows(df):
    return sorted((r["user_id"], r["session_start"], r["session_expiry"], r["events"]) for r in df.collect())


def test_activity_stream_equals_batch_after_restart(spark, scratch_dir):
    log = spark.read.parquet(f"{tables('sf0.001')}/activity_log.parquet")
    source, out, progress = f"{scratch_dir}/in", f"{scratch_dir}/out", f"{scratch_dir}/progress"
    cut1, cut2 = log.select(F.percentile_approx(F.unix_micros("received_ts"), [0.4, 0.8], 10000)).first()[0]
    arrived = F.unix_micros("received_ts")
    parts = [log.where(arrived <= cut1), log.where((arrived > cut1) & (arrived <= cut2)),
             # the last delivery repeats some events that were already delivered
             log.where(arrived > cut2).unionByName(log.where(arrived <= cut1).limit(50))]
    for i, part in enumerate(parts[:2]):
        part.coalesce(1).write.parquet(f"{source}/part{i}")
    schema = log.schema

    def run():
        q = start_activity_sessions(spark, f"{source}/*", out, progress, schema, max_files_per_trigger=1)
        q.awaitTermination()

    run()
    parts[2].coalesce(1).write.parquet(f"{source}/part2")
    run()  # restart from saved progress: only the new delivery is processed
    assert _session_rows(stored_sessions(spark, out)) == _session_rows(activity_sessions(log))


def test_snapshot_refresh_keeps_latest_snapshot(spark, scratch_dir):
    snaps = spark.read.parquet(f"{tables('sf0.01')}/roster_snapshots.parquet")
    source, out, progress = f"{scratch_dir}/in", f"{scratch_dir}/out", f"{scratch_dir}/progress"
    ids = sorted(r[0] for r in snaps.select("snapshot_id").distinct().collect())
    for sid in ids[:2]:
        snaps.where(F.col("snapshot_id") == sid).coalesce(1).write.parquet(f"{source}/s{sid}")

    def run():
        q = start_snapshot_refresh(spark, f"{source}/*", out, progress, snaps.schema, max_files_per_trigger=1)
        q.awaitTermination()

    run()
    for sid in ids[2:]:
        snaps.where(F.col("snapshot_id") == sid).coalesce(1).write.parquet(f"{source}/s{sid}")
    run()
    got = latest_analysis(spark, out)
    last = snaps.where(F.col("snapshot_id") == ids[-1]).drop("snapshot_id", "delivered_at")
    expected = scored_roster(last)
    cols = ["line_no", "total_score", "reward_points", "badge_earned", "anomaly_flags", "needs_manager_review"]
    assert sorted(tuple(r) for r in got.select(*cols).collect()) == \
        sorted(tuple(r) for r in expected.select(*cols).collect())
    assert got.select("snapshot_id").distinct().collect()[0][0] == ids[-1]
    assert got.select("fairness_group").distinct().count() == 3


def test_repeated_split_and_corrected_deliveries(spark, scratch_dir):
    snaps = spark.read.parquet(f"{tables('sf0.001')}/roster_snapshots.parquet")
    first = snaps.where("snapshot_id = 1").persist()
    source, out, progress = f"{scratch_dir}/in", f"{scratch_dir}/out", f"{scratch_dir}/progress"
    corrected = (first.where("line_no % 3 = 0").withColumn("employee_name", F.lit("Corrected Name"))
                 .withColumn("delivered_at", F.col("delivered_at") + F.expr("interval 1 day")))

    def lines_after(*deliveries):
        for delivery in deliveries:
            delivery.coalesce(1).write.mode("append").parquet(source)
        start_snapshot_refresh(spark, source, out, progress, snaps.schema, max_files_per_trigger=1).awaitTermination()
        return sorted((r.line_no, r.employee_name) for r in latest_analysis(spark, out).collect())

    def lines(rows):
        return sorted((r.line_no, r.employee_name) for r in rows.collect())

    halves = [first.where(f"line_no % 2 = {half}") for half in (0, 1)]
    assert lines_after(*halves) == lines(first)
    assert lines_after(first) == lines(first)
    assert lines_after(corrected) == lines(corrected)


def test_late_event_merges_stored_sessions(spark, scratch_dir):
    t0 = dt.datetime(2026, 2, 1, 23, 30)

    def minutes(m):
        return t0 + dt.timedelta(minutes=m)

    schema = "event_id long, user_id string, event_ts timestamp, received_ts timestamp"
    deliveries = [
        [(1, "u1", minutes(0), minutes(0)), (2, "u1", minutes(80), minutes(80)), (3, "u2", minutes(5), minutes(5))],
        # late event between the two sessions of u1, 40 minutes from both: they merge
        [(4, "u1", minutes(40), minutes(600))],
        # a repeated delivery of event 1 and a new session much later
        [(1, "u1", minutes(0), minutes(0)), (5, "u1", minutes(2000), minutes(2000))],
    ]
    source, out, progress = f"{scratch_dir}/in", f"{scratch_dir}/out", f"{scratch_dir}/progress"
    for i, rows in enumerate(deliveries):
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(f"{source}/d{i}")
        q = start_activity_sessions(spark, f"{source}/*", out, progress,
                                    spark.createDataFrame([], schema).schema, max_files_per_trigger=1)
        q.awaitTermination()
    got = sorted((r["user_id"], r["session_start"], r["events"]) for r in stored_sessions(spark, out).collect())
    assert got == [("u1", minutes(0), 3), ("u1", minutes(2000), 1), ("u2", minutes(5), 1)]
    everything = spark.createDataFrame([r for rows in deliveries for r in rows], schema)
    assert _session_rows(stored_sessions(spark, out)) == _session_rows(activity_sessions(everything))


LOG = "event_id long, user_id string, event_ts timestamp, received_ts timestamp"


def _log(spark, *events):
    """Events (event_id, user_id, hours since 1 February), received at once."""
    times = [(e, u, dt.datetime(2026, 2, 1) + dt.timedelta(hours=h)) for e, u, h in events]
    return spark.createDataFrame([(e, u, t, t) for e, u, t in times], LOG)


def test_batch_rewrites_only_days_it_touches(spark, scratch_dir):
    first = _log(spark, (1, "u1", 10), (2, "u1", 23.8), (3, "u2", 60), (4, "u2", 100))
    late = _log(spark, (5, "u1", 24.2), (3, "u2", 60))  # goes on past midnight; a repeated event
    stream.process_activity_batch(first, 0, scratch_dir)
    stream.process_activity_batch(late, 1, scratch_dir)
    day = (dt.date(2026, 2, 1) - dt.date(1970, 1, 1)).days
    held = {p.day - day: p.folder for p in stream.version_parts(spark, scratch_dir, 1) if p.kind == "sessions"}
    assert held == {0: "sessions/1", 2: "sessions/0", 4: "sessions/0"}
    assert _session_rows(stored_sessions(spark, scratch_dir)) == _session_rows(
        activity_sessions(first.unionByName(late)))


def test_failed_batch_loses_nothing(spark, scratch_dir, monkeypatch):
    first, second = _log(spark, (1, "u1", 1), (2, "u2", 30)), _log(spark, (3, "u1", 1.5), (4, "u3", 31))
    stream.process_activity_batch(first, 0, scratch_dir)

    def fail(*args):
        raise OSError("storage went away")

    with monkeypatch.context() as broken:
        broken.setattr(stream, "_publish", fail)
        with pytest.raises(OSError):
            stream.process_activity_batch(second, 1, scratch_dir)
    assert _session_rows(stored_sessions(spark, scratch_dir)) == _session_rows(activity_sessions(first))
    for _ in range(2):  # the restart repeats the batch; repeating a published one changes nothing
        stream.process_activity_batch(second, 1, scratch_dir)
        assert _session_rows(stored_sessions(spark, scratch_dir)) == _session_rows(
            activity_sessions(first.unionByName(second)))


def test_events_of_a_day_are_merged_into_one_folder(spark, scratch_dir):
    batches = [_log(spark, (n, "u1", n), (1, "u1", 1)) for n in range(1, 5)]
    for number, batch in enumerate(batches):
        stream.process_activity_batch(batch, number, scratch_dir, most_folders=2)
    events = [p.folder for p in stream.version_parts(spark, scratch_dir, 3) if p.kind == "events"]
    assert sorted(events) == ["events/2-merged", "events/3"]
    assert sum(r["events"] for r in stored_sessions(spark, scratch_dir).collect()) == 4


def test_sessions_of_a_batch_are_computed_once(spark, scratch_dir, monkeypatch):
    computed, find = spark.sparkContext.accumulator(0), stream.sessions_from_events

    def counted(batches):
        for batch in batches:
            computed.add(batch.num_rows)
            yield batch

    def find_counted(*args):
        sessions = find(*args)
        return sessions.mapInArrow(counted, sessions.schema)

    monkeypatch.setattr(stream, "sessions_from_events", find_counted)
    stream.process_activity_batch(_log(spark, (1, "u1", 1), (2, "u1", 30), (3, "u2", 2)), 0, scratch_dir)
    assert computed.value == 3


def test_copies_within_a_batch_and_batches_without_users(spark, scratch_dir):
    batches = [_log(spark, (1, None, 1)), _log(spark, (2, "u1", 2), (2, "u1", 2), (3, "u1", 2), (4, None, 2)),
               _log(spark, (4, None, 2)), _log(spark, (2, "u1", 2), (5, "u1", 2.5), (5, "u1", 2.5), (6, "", 30))]
    for number, batch in enumerate(batches):
        stream.process_activity_batch(batch, number, scratch_dir)
    start = dt.datetime(2026, 2, 1)
    assert [(r["user_id"], r["session_start"] - start, r["events"]) for r in
            stored_sessions(spark, scratch_dir).orderBy("user_id").collect()] == [
        ("", dt.timedelta(hours=30), 1), ("u1", dt.timedelta(hours=2), 3)]
