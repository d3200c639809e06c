"""Reports over deliveries, sessions and groups against plain Python. All people are made up for the test."""

import collections
import datetime as dt
import random

import numpy as np
from pyspark.sql import functions as F

from meritspark.operators import activity, reports, snapshots

DAY = dt.datetime(2026, 2, 1)


def test_peaks_equal_brute_force(spark):
    rnd = random.Random(7)
    spans = []
    for n in range(150):
        start = DAY + dt.timedelta(minutes=rnd.choice([rnd.randrange(4000), 60 * rnd.randrange(60)]))
        spans.append((f"u{n}", start, start + dt.timedelta(minutes=rnd.choice([45, 60, 300])), 1))
    # Open over two days without a start or end of its own on the second.
    spans.append(("kiosk", DAY + dt.timedelta(days=10), DAY + dt.timedelta(days=12, minutes=1), 1))
    got = activity.peak_concurrent_sessions(spark.createDataFrame(
        spans, "user_id string, session_start timestamp, session_expiry timestamp, events long")).collect()

    def open_at(moment):
        return sum(start <= moment <= end for _, start, end, _ in spans)

    want = []
    for day in range(14):
        midnight, next_day = DAY + dt.timedelta(days=day), DAY + dt.timedelta(days=day + 1)
        touched = [s for s in spans if s[1] < next_day and s[2] >= midnight]
        if touched:
            moments = {midnight} | {s[1] for s in touched if s[1] >= midnight}
            at = min(moments, key=lambda moment: (-open_at(moment), moment))
            want.append((midnight.date(), len(touched), open_at(at), at))
    assert sorted(map(tuple, got)) == want


def test_sessions_and_steps_of_ordinary_and_busy_users(spark):
    rnd = random.Random(9)
    users = [f"u{n % 1500}" for n in range(4500)] + ["kiosk"] * 900
    log = [(n, user, rnd.choice(["/a", "/b", None]), DAY + dt.timedelta(minutes=15 * rnd.randrange(60 if user != "kiosk" else 2000)))
           for n, user in enumerate(users)]
    want, sessions, idle = [], [], dt.timedelta(minutes=45)
    for user in set(users):
        before = None
        for _, _, route, at in sorted((e for e in log if e[1] == user), key=lambda e: (e[3], e[0])):
            if before is None or at - before > idle:
                sessions.append([user, at, at + idle, 0])
                want.append([user, at, 1, route, at, 0])
            elif route != want[-1][3]:
                want.append([user, want[-1][1], want[-1][2] + 1, route, at, 0])
            want[-1][-1] += 1
            sessions[-1][2:] = at + idle, sessions[-1][3] + 1
            before = at
    # One event in three is delivered twice.
    events = spark.createDataFrame(log + log[::3], "event_id long, user_id string, route string, event_ts timestamp")
    accounts = spark.createDataFrame([("kiosk", "manager")], "user_id string, role string")
    assert sorted(map(list, activity.activity_sessions(events).collect())) == sorted(sessions)
    steps = activity.session_routes(events, accounts)
    assert sorted(map(list, steps.drop("role").collect()), key=lambda r: r[:3]) == sorted(want, key=lambda r: r[:3])
    assert {r.role for r in steps.filter("user_id = 'kiosk'").collect()} == {"manager"}


def test_longer_logs_take_more_tasks(spark, monkeypatch):
    monkeypatch.setattr(activity, "EVENTS_PER_TASK", 50)
    monkeypatch.setattr(activity, "BUSY_SHARE", 0.1)
    log = spark.range(4000).select(
        F.col("id").alias("event_id"), F.format_string("u%d", F.col("id") % 1000).alias("user_id"), F.lit("/a").alias("route"),
        F.timestamp_seconds(F.lit(1_770_000_000) + F.col("id")).alias("event_ts"))
    accounts = spark.createDataFrame([], "user_id string, role string")
    for found in (activity.activity_sessions(log), activity.session_routes(log, accounts)):
        tasks = [r["count"] for r in found.groupBy(F.spark_partition_id()).count().collect()]
        # 80 tasks share the events, though Spark's own number is 8.
        assert len(tasks) > 60 and sum(tasks) == 1000 and max(tasks) < 100


def test_one_row_per_user_meets_the_accounts(spark):
    # Two users made up for the test: one with many sessions and an account, one without.
    sessions = spark.range(5000).select(
        F.when(F.col("id") < 4999, "busy").otherwise("guest").alias("user_id"),
        F.timestamp_seconds(F.col("id") * 9000).alias("session_start"),
        F.timestamp_seconds(F.col("id") * 9000 + 2700 + F.col("id") % 2).alias("session_expiry"), F.lit(2).cast("long").alias("events"))
    accounts = spark.createDataFrame([("busy", "manager")], "user_id string, role string")
    summary = activity.session_summary_by_role(sessions, accounts)
    assert sorted(map(tuple, summary.collect()), key=str) == [("manager", 1, 4999, 9998, 2499 / 4999), (None, 1, 1, 2, 1.0)]
    joined = summary._jdf.queryExecution().optimizedPlan().toString().split("Join ")[1]
    assert "Aggregate [user_id" in joined


def brute_release(people, k):
    """(department, role, badge) -> employees, by trying each level for whoever is left."""
    result, left = {}, people
    for level in (2, 1, 0):
        groups = collections.defaultdict(list)
        for person in left:
            groups[person[:level]].append(person)
        left = []
        for name, members in groups.items():
            badges = collections.Counter(badge for _, _, badge in members)
            if None not in name and len(members) >= k and sum(n >= 2 for n in badges.values()) >= 2:
                for badge, number in badges.items():
                    result[(*name, None, None)[:2] + (badge,)] = number
            else:
                left += members
    return result


def test_release_equals_brute_force(spark):
    rnd = random.Random(8)
    for size in (0, 3, 40, 400):
        people = [(rnd.choice(["Sales", "HR", "Finance", None]), rnd.choice(["a", "b", "c", "d", None]),
                   rnd.choice(["Gold", "Gold", "Silver", "Bronze"])) for _ in range(size)]
        rows = [(n, f"id-{n} ", *person) for n, person in enumerate(people)]
        rows += [(10_000 + n, f"ID-{n}", "Sales", "a", "Gold") for n in range(size // 2)]
        rows += [(20_000, None, "Sales", "a", "Gold")]
        got = reports.transparency_release(spark.createDataFrame(
            rows, "line_no long, employee_id string, department string, role string, badge_earned string"))
        assert {tuple(r)[:3]: r.employees for r in got.collect()} == brute_release(people, 5)


METRICS = ["attendance_percent", "project_completion_rate", "peer_feedback_score", "attendance_jan", "attendance_feb",
           "attendance_mar", "attendance_apr"]


def roster(spark, lines):
    """Lines of (snapshot_id, line_no, employee_id, value of all metrics)."""
    rows = [(s, n, e, *[v] * 7) for s, n, e, v in lines]
    return spark.createDataFrame(rows, "snapshot_id long, line_no long, employee_id string, "
                                 + ", ".join(f"{m} string" for m in METRICS))


def test_drift(spark):
    values = {2: ["60", "70"], 5: ["70", "80", "n/a", None], 6: ["x", ""], 7: ["150", "100.0", "-3", "NaN"]}
    rnd = random.Random(9)
    values |= {8: [str(rnd.randrange(100)) for _ in range(50)], 9: [str(rnd.randrange(30, 130) / 2) for _ in range(70)]}
    got = snapshots.delivery_drift(roster(spark, [
        (s, n, None, v) for s, texts in values.items() for n, v in enumerate(texts)])).collect()
    found = {r.snapshot_id: (r.unusable_share, r.previous_unusable_share, r.drift) for r in got}
    assert len(got) == 7 * 5
    assert found[5] == (0.5, 0.0, 0.5) and found[6] == (1.0, 0.5, None) and found[7] == (0.25, 1.0, None)
    one, other = (np.array(list(map(float, values[s]))) for s in (8, 9))
    apart = max(abs((one <= x).mean() - (other <= x).mean()) for x in [*one, *other])
    assert np.isclose(found[9][2], apart) and found[9][:2] == (0.0, 0.0)


def test_ledger(spark):
    plain = [(s, n, f"filler-{n}", "70") for s in (1, 2, 3) for n in range(10, 40)]
    lines = [(1, 1, " emp-1", "90"), (1, 2, "EMP-1", "10"), (2, 1, "other", "80"), (3, 1, "emp-1 ", "80"), (3, 2, None, "80")]
    # Attendance and completion of 0 against 70 everywhere else is an outlier, so that line is paused.
    lines += [(2, 3, "Emp-1", "0")]
    got = snapshots.points_ledger(snapshots.scored_snapshots(roster(spark, plain + lines).withColumn(
        "reward_history_points", snapshots.F.lit("999"))))
    rows = [(r.snapshot_id, r.total_score, r.reward_points, r.badge_earned.split()[0], r.paused, r.released_points)
            for r in got.filter("employee_key = 'EMP-1'").orderBy("snapshot_id").collect()]
    first, second, third = rows
    assert second == (2, 0.0, 0, "Coaching", True, first[5])
    assert first[:4] == (1, 90.0, 900, "Gold") and third[:4] == (3, 80.0, 800, "Silver")
    assert first[5] == (0 if first[4] else 900) and third[5] == first[5] + (0 if third[4] else 800)
    assert got.count() == 90 + 4 and got.filter("employee_key = 'FILLER-10'").orderBy("snapshot_id").collect()[2].released_points == 2100
