"""Account files, live account stores and versioned tables. All accounts are made up for the test."""

import json

import pytest
from pyspark.errors import PythonException
from pyspark.sql import functions as F

from meritspark.plans import jobs
from meritspark.sources import accounts as stores
from meritspark.sources.versions import latest_version, publish, read_version, write_part

REQUESTS = "request_seq long, full_name string, employee_id string, email string, department string"


def import_text(spark, folder, text):
    with open(f"{folder}/users.json", "w", encoding="utf-8") as file:
        file.write(text)
    return jobs.import_account_file(spark, f"{folder}/users.json", f"{folder}/table")


@pytest.mark.parametrize("indent", [None, 2])
def test_account_file_keeps_positions_and_fields(spark, scratch_dir, indent):
    accounts = [{"user_id": f"u{n}", "full_name": " Ann \"Ä\" ]},{[ \n", "email": None, "role_locked": n % 2 == 0,
                 "created_at": "2026-01-01T00:00:00+00:00", "password_hash": "secret", "extra": {"a": [1]}}
                for n in range(25_000)]
    accounts[7] = {"employee_id": 42}
    got = import_text(spark, scratch_dir, json.dumps(accounts, indent=indent, ensure_ascii=False))
    assert got.columns == stores.PLACED_SCHEMA.names
    rows = got.orderBy("store_position").collect()
    assert [r.store_position for r in rows] == list(range(1, 25_001))
    assert [r.user_id for r in rows] == [a.get("user_id") for a in accounts]
    assert rows[7].employee_id == "42" and rows[7].role_locked is None and rows[8].role_locked is True
    assert rows[0].full_name == accounts[0]["full_name"] and rows[0].email is None
    assert not got.filter(F.to_json(F.struct("*")).contains("secret")).count()


@pytest.mark.parametrize("text", ["", "{}", '{"user_id": "a"}\n{"user_id": "b"}', "[1]", "[null]", '[{"user_id": "a"}',
                                  '[{"user_id": "a"} {"user_id": "b"}]', '[{"user_id": "a"},]', "[] []", "[{]", "null",
                                  '[{"role_locked": "yes"}]'])
def test_other_files_are_errors(spark, scratch_dir, text):
    with pytest.raises((PythonException, ValueError)):
        import_text(spark, scratch_dir, text)


@pytest.mark.parametrize("indent", [None, 1])
def test_tasks_share_an_account_file(spark, scratch_dir, indent):
    """Blocks begin anywhere: in strings with brackets and quotes, in nested objects and between accounts."""
    accounts = [{"user_id": f"u{n}", "full_name": "}, {\\" * (n % 7) + '"', "extra": {"a": [{"b": "]}"}] * (n % 5)}}
                for n in range(3000)]
    accounts[1500]["full_name"] = "{long}" * 5000
    spark.conf.set("spark.sql.files.maxPartitionBytes", "7001")
    try:
        got = import_text(spark, scratch_dir, "\ufeff" + json.dumps(accounts, indent=indent))
        read = stores.read_account_file(spark, f"{scratch_dir}/users.json")
        assert read.rdd.getNumPartitions() > 10
        rows = got.orderBy("store_position").collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert [(r.store_position, r.user_id, r.full_name) for r in rows] == [
        (n, a["user_id"], a["full_name"]) for n, a in enumerate(accounts, start=1)]


def test_empty_account_file(spark, scratch_dir):
    assert import_text(spark, scratch_dir, " [ ]\n").count() == 0


def request(seq, employee_id, email):
    return seq, "Test Name", employee_id, email, "Sales"


FIRST = [request(1, "ID-001", "one@example.com"), request(2, "ID-002", "ONE@example.com"), request(3, "ID-003", "old@example.com")]
SECOND = [request(4, "ID-001", "four@example.com"), request(5, "ID-005", "five@example.com")]


@pytest.fixture()
def store(spark, scratch_dir):
    old = [("u2", "Later", "old@example.com", "2026-02-01T00:00:00+00:00"), ("u1", " First ", "a@example.com", None),
           ("u3", "Earlier", "b@example.com", "2026-01-01T00:00:00+00:00")]
    jobs.open_live_store(spark.createDataFrame(old, "user_id string, full_name string, email string, created_at string"),
                         f"{scratch_dir}/store")
    return f"{scratch_dir}/store"


def held(spark, store):
    return [(r.store_position, r.email) for r in stores.read_live_store(spark, store).orderBy("store_position").collect()]


OLD = [(1, "b@example.com"), (2, "old@example.com"), (3, "a@example.com")]


def test_live_store_grows_with_each_run(spark, store):
    assert held(spark, store) == OLD
    outcomes = [{r.request_seq: r.accepted for r in jobs.sign_up(spark.createDataFrame(rows, REQUESTS), store).collect()}
                for rows in (FIRST, SECOND, FIRST)]
    assert outcomes == [{1: True, 2: False, 3: False}, {4: False, 5: True}, {1: False, 2: False, 3: False}]
    assert held(spark, store) == [*OLD, (4, "one@example.com"), (5, "five@example.com")]


def test_broken_signup_run_changes_nothing(spark, store, monkeypatch):
    def fail(*args):
        raise OSError("storage went away")

    with monkeypatch.context() as broken:
        broken.setattr(jobs, "publish", fail)
        with pytest.raises(OSError):
            jobs.sign_up(spark.createDataFrame(FIRST, REQUESTS), store)
    assert held(spark, store) == OLD
    jobs.sign_up(spark.createDataFrame(FIRST, REQUESTS), store)
    assert held(spark, store) == [*OLD, (4, "one@example.com")]


def test_a_version_is_published_once(spark, scratch_dir):
    parts = [write_part(spark.range(n, n + 1), scratch_dir) for n in range(3)]
    publish(spark, scratch_dir, 1, parts[:1])
    publish(spark, scratch_dir, 2, parts[:2])
    with pytest.raises(Exception, match="exist"):
        publish(spark, scratch_dir, 2, parts[2:])
    assert latest_version(spark, scratch_dir) == 2
    assert sorted(r.id for r in read_version(spark, scratch_dir, "id long", 2).collect()) == [0, 1]
    assert read_version(spark, scratch_dir, "id long", 0).count() == 0
