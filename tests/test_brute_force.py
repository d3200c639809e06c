"""Jobs without a SQL statement of their result, checked against brute-force versions,
laws and round trips on rows the tests build (emails, names and ids are invented)."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from conftest import tables
from meritspark import policy
from meritspark.operators import accounts as acc
from meritspark.operators import people
from meritspark.operators.activity import activity_sessions
from meritspark.operators.ordering import with_position
from meritspark.operators.peers import S_COLS, fit_kmeans
from meritspark.plans import jobs
from meritspark.plans.analysis import scored_roster
from meritspark.sources.exports import read_csv_text, write_csv
from meritspark.sources.tables import read_table


def sequential_outcomes(requests, accounts):
    """The one-at-a-time signup loop."""
    emails = {a["email"].strip().lower() for a in accounts if a["email"] is not None}
    ids = {a["employee_id"].upper() for a in accounts if a["employee_id"] is not None}
    out = {}
    for r in sorted(requests, key=lambda r: r["request_seq"]):
        e, i = r["email"].strip().lower(), r["employee_id"].strip().upper()
        if e in emails:
            out[r["request_seq"]] = policy.CONFLICT_EMAIL
        elif i in ids:
            out[r["request_seq"]] = policy.CONFLICT_ID
        else:
            out[r["request_seq"]] = "accepted"
            emails.add(e)
            ids.add(i)
    return out


def test_conflict_chain(spark):
    reqs = spark.createDataFrame(
        [(1, "Ann Test", "ID-001", "one@example.com", "Sales"),
         (2, "Bob Test", "ID-002", "ONE@example.com ", "Sales"),
         (3, "Cid Test", "id-002", "two@example.com", "Sales")],
        "request_seq long, full_name string, employee_id string, email string, department string")
    accounts = spark.createDataFrame([], "email string, employee_id string")
    got = {r["request_seq"]: r["outcome"] for r in acc.resolve_signup_conflicts(reqs, accounts).collect()}
    assert got == {1: "accepted", 2: policy.CONFLICT_EMAIL, 3: "accepted"}


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_conflicts_equal_sequential_loop(spark, seed):
    rnd = random.Random(seed)
    reqs = [{"request_seq": s, "full_name": "Test Name", "employee_id": f"ID-{rnd.randrange(40):03d}",
             "email": f"user{rnd.randrange(40)}@example.com", "department": "Sales"}
            for s in rnd.sample(range(1000), 150)]
    accounts = [{"email": f"USER{k}@example.com ", "employee_id": f"id-{k + 30:03d}"} for k in range(5)]
    got = acc.resolve_signup_conflicts(
        spark.createDataFrame(reqs, "request_seq long, full_name string, employee_id string, email string, "
                                    "department string"),
        spark.createDataFrame(accounts, "email string, employee_id string")).collect()
    assert {r["request_seq"]: r["outcome"] for r in got} == sequential_outcomes(reqs, accounts)


def test_plan_does_not_grow_with_conflict_chain(spark):
    def chain(length):
        # Request n shares its email with the one before it and its id with the one after, or
        # the other way round, so each is decided only once the one before it is.
        reqs = [{"request_seq": n, "full_name": "Test Name", "employee_id": f"ID-{n // 2:03d}",
                 "email": f"user{(n + 1) // 2}@example.com", "department": "Sales"} for n in range(length)]
        outcome = acc.resolve_signup_conflicts(
            spark.createDataFrame(reqs), spark.createDataFrame([], "email string, employee_id string"))
        assert {r["request_seq"]: r["outcome"] for r in outcome.collect()} == sequential_outcomes(reqs, [])
        return outcome._jdf.queryExecution().optimizedPlan().toString().count("\n")

    assert chain(30) == chain(3)


def test_long_conflict_chain_takes_few_jobs(spark):
    """200 requests, each of which can only be decided after the one before it."""
    def jobs_for(length):
        reqs = [{"request_seq": n, "full_name": "Test Name", "employee_id": f"ID-{n // 2:03d}",
                 "email": f"user{(n + 1) // 2}@example.com", "department": "Sales"} for n in range(length)]
        spark.sparkContext.setJobGroup(f"chain-{length}", "")
        outcome = acc.resolve_signup_conflicts(
            spark.createDataFrame(reqs), spark.createDataFrame([], "email string, employee_id string")).collect()
        assert {r["request_seq"]: r["outcome"] for r in outcome} == sequential_outcomes(reqs, [])
        return len(spark.sparkContext.statusTracker().getJobIdsForGroup(f"chain-{length}"))

    # Finding the chain takes a few more rounds each time that it doubles.
    assert jobs_for(200) < jobs_for(20) + 150


def brute_people(records):
    """Groups of (source, key, id, email) by going through each person's records one by one."""
    by_value = {}
    for record in records:
        for value in record[2:]:
            by_value.setdefault(value, []).append(record)
    person = {}
    for start in sorted(records, key=lambda r: f"{r[0]}:{r[1]}"):
        if start in person:
            continue
        group, front = {start}, [start]
        while front:
            for value in front.pop()[2:]:
                if value is not None:
                    front += [r for r in by_value[value] if r not in group]
                    group.update(by_value[value])
        ids, emails = ({r[at] for r in group} - {None} for at in (2, 3))
        for record in group:
            person[record] = (f"{start[0]}:{start[1]}", len(group), len(ids), len(emails))
    return {record[:2]: found for record, found in person.items()}


def test_person_records_equal_brute_force(spark):
    """Ids and emails are invented; many are shared, some in other case, with spaces or invalid."""
    rnd = random.Random(4)

    def employee_id():
        return rnd.choice([None, "x", "ID-001 ", f"emp{rnd.randrange(150):03d}", f"\tEMP{rnd.randrange(150):03d}"])

    def email():
        return rnd.choice([None, "no at sign", f"user{rnd.randrange(150)}@example.com", f" USER{rnd.randrange(150)}@example.com"])

    rows = {"staff_metrics": [(n, employee_id()) for n in range(60)],
            "accounts": [(f"u{n}", employee_id(), email()) for n in range(60)],
            "account_requests": [(n, employee_id(), email()) for n in range(60)]}
    rows["accounts"] += [(f"c{n}", f"CHAIN-{n // 2}", f"chain{(n + 1) // 2}@example.com") for n in range(40)]
    schemas = {"staff_metrics": "key long, employee_id string", "accounts": "key string, employee_id string, email string",
               "account_requests": "key long, employee_id string, email string"}
    got = people.person_records({name: (spark.createDataFrame(r, schemas[name]), "key") for name, r in rows.items()})

    def valid(record):
        known_id, known_email = (*record[1:], None)[:2]
        known_id = known_id.strip().upper() if known_id and known_id != "x" else None
        known_email = known_email.strip().lower() if known_email and "@" in known_email else None
        return str(record[0]), known_id, known_email

    want = brute_people([(name, *valid(record)) for name, records in rows.items() for record in records])
    assert {(r.source, r.record_key): (r.person, r.records, r.employee_ids, r.emails) for r in got.collect()} == want


def brute_sessions(events, gap=policy.SESSION_IDLE_SECONDS):
    by_user = {}
    for user, eid, ts in {(u, e, t) for u, e, t in events if u is not None}:
        by_user.setdefault(user, {})[eid] = ts
    out = set()
    for user, evs in by_user.items():
        times = sorted(evs.values())
        start = prev = times[0]
        n = 1
        for t in times[1:]:
            if (t - prev).total_seconds() > gap:
                out.add((user, start, prev + dt.timedelta(seconds=gap), n))
                start, n = t, 0
            prev = t
            n += 1
        out.add((user, start, prev + dt.timedelta(seconds=gap), n))
    return out


def test_session_edge(spark):
    base = dt.datetime(2026, 1, 1, 0, 30)
    events = [("u1", 1, base), ("u1", 2, base + dt.timedelta(seconds=2700)),
              ("u1", 3, base + dt.timedelta(seconds=5401))]
    df = spark.createDataFrame(events, "user_id string, event_id long, event_ts timestamp")
    got = sorted(r["events"] for r in activity_sessions(df).collect())
    assert got == [1, 2]


def test_sessions_equal_brute_force(spark):
    rnd = random.Random(11)
    base = dt.datetime(2026, 1, 1)
    events = []
    eid = 0
    for user in ["hot", "a", "b", "c", None]:
        t = base
        for _ in range(400 if user == "hot" else 60):
            t += dt.timedelta(seconds=rnd.choice([5, 60, 1800, 2700, 2701, 3600, 7200, 86400]))
            eid += 1
            events.append((user, eid, t))
            if rnd.random() < 0.05:  # a repeated delivery of the same event
                events.append((user, eid, t))
    df = spark.createDataFrame(events, "user_id string, event_id long, event_ts timestamp")
    got = {(r["user_id"], r["session_start"], r["session_expiry"], r["events"])
           for r in activity_sessions(df).collect()}
    assert got == brute_sessions(events)


def test_positions_follow_total_order(spark):
    rnd = random.Random(5)
    rows = [(i, rnd.choice([None, "a", "b"]), rnd.randrange(10)) for i in range(500)]
    df = spark.createDataFrame(rows, "k long, s string, v long")
    order = [F.col("v").desc(), F.col("s").asc_nulls_last(), F.col("k").asc()]
    got = {r["k"]: r["position"] for r in with_position(df, order).collect()}
    expected = sorted(rows, key=lambda r: (-r[2], (r[1] is None, r[1] or ""), r[0]))
    assert got == {r[0]: i for i, r in enumerate(expected, start=1)}


def test_kmeans_laws(spark):
    scored = scored_roster(read_table(spark, tables("sf0.01"), "staff_metrics"))
    model = fit_kmeans(scored)
    points = [tuple(r) for r in scored.select(*S_COLS).collect()]
    assert sum(model.members) == len(points) and len(model.centres) == 3

    def d2(p, c):
        return sum((a - b) ** 2 for a, b in zip(p, c))

    members = {i: [] for i in range(len(model.centres))}
    cost = 0.0
    for p in points:
        ds = [d2(p, c) for c in model.centres]
        j = min(range(len(ds)), key=lambda i: (ds[i], i))
        members[j].append(p)
        cost += ds[j]
    for j, c in enumerate(model.centres):
        mean = [sum(x[i] for x in members[j]) / len(members[j]) for i in range(3)]
        assert all(abs(a - b) <= 1e-6 for a, b in zip(mean, c))
        assert len(members[j]) == model.members[j]
    assert abs(cost - model.cost) <= 1e-6 * cost


def test_csv_round_trip_keeps_text(spark, scratch_dir):
    # Made-up text with delimiters, quotes, line breaks, padding and non-ASCII characters.
    rows = [(1, 'a, "quoted", name', True, 1.5), (2, "line\nbreak", False, None), (3, "  padded  ", None, 2.0),
            (4, None, True, 0.0), (5, "Zoë – 日本", False, -1.25), (6, "", True, 3.0)]
    df = spark.createDataFrame(rows, "id long, text string, flag boolean, x double")
    path = f"{scratch_dir}/export"
    write_csv(df, path)
    write_csv(df, path)  # a rerun replaces the folder
    back = sorted(tuple(r) for r in read_csv_text(spark, path).collect())
    expected = sorted((str(i), t, None if f is None else str(f), None if x is None else str(x))
                      for i, t, f, x in rows)
    assert back == expected


def test_account_store_seed_keeps_existing_store(spark, scratch_dir):
    # Invented accounts.
    first = spark.createDataFrame([("u1", " Ann ", "emp1", "A@x.io ", None, "employee", None, False, None)],
                                  "user_id string, full_name string, employee_id string, email string, "
                                  "department string, role string, role_locked boolean, admin_created boolean, "
                                  "created_at string")
    second = first.withColumn("user_id", F.lit("u2"))
    path = f"{scratch_dir}/store"
    assert [r["user_id"] for r in jobs.seed_account_store(first, path, "seed").collect()] == ["u1"]
    assert [r["user_id"] for r in jobs.seed_account_store(second, path, "seed").collect()] == ["u1"]
    back = jobs.seed_account_store(second, path, "overwrite").collect()
    assert [r["user_id"] for r in back] == ["u2"] and back[0]["full_name"] == " Ann "
    assert back[0]["department"] is None and back[0]["role_locked"] is None
