"""Account roster jobs: identity keys, audits, lookups, reconciliation and bulk signup.

Key matching is done with semi/anti joins and grouped aggregates, never with per-row
lookups. Batch signup resolves conflicts on two keys exactly as a one-at-a-time loop would
(see `resolve_signup_conflicts`).
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .. import policy
from ..functions.text import email_key, employee_id_key, strip_ws, valid_email, valid_employee_id
from ..session import stage
from ..sources.accounts import PUBLIC_FIELDS, parse_instant, with_store_schema
from .components import component_roots


def normalize_identity(accounts: DataFrame) -> DataFrame:
    return accounts.select(
        "user_id",
        strip_ws("full_name").alias("full_name_norm"),
        employee_id_key("employee_id").alias("employee_id_norm"),
        email_key("email").alias("email_norm"),
        strip_ws("department").alias("department_norm"))


def identity_audit(accounts: DataFrame) -> DataFrame:
    """Email and id validity, and whether another account shares the normalised email.

    Shared emails are found with a grouped count joined back on the key, so a very common
    email is counted with partial aggregation rather than gathered in one window task.
    """
    keyed = accounts.select("user_id", "email", "employee_id", email_key("email").alias("_ek"))
    shared = keyed.groupBy("_ek").agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > 1).select("_ek")
    flagged = keyed.join(shared.withColumn("_shared", F.lit(True)), "_ek", "left")
    return flagged.select(
        "user_id",
        valid_email("email").alias("email_valid"),
        valid_employee_id("employee_id").alias("employee_id_valid"),
        F.coalesce(F.col("_shared"), F.lit(False)).alias("email_shared"))


def account_lookup(accounts: DataFrame, email: str) -> DataFrame:
    """First account in store order whose normalised email equals the normalised `email`."""
    target = F.lower(strip_ws(F.lit(email)))
    return (accounts.where(email_key("email") == target)
            .orderBy(parse_instant("created_at").asc_nulls_last(), F.col("user_id").asc())
            .limit(1)
            .select("user_id", "full_name", "employee_id", "email", "department", "role"))


def first_roster_lines(analysis: DataFrame, columns: list[str]) -> DataFrame:
    """One row per upper-cased employee id: the values of its line with the smallest line_no.

    `min_by` over a struct is a single aggregate with partial aggregation, so a repeated id
    does not gather its lines in one task.
    """
    values = F.struct(*[F.col(c) for c in columns])
    return (analysis.where(F.col("employee_id").isNotNull())
            .groupBy(F.upper("employee_id").alias("_key"))
            .agg(F.min_by(values, F.col("line_no")).alias("_first"))
            .select("_key", "_first.*"))


def employee_accounts(accounts: DataFrame) -> DataFrame:
    return accounts.where(F.col("role") == "employee")


def account_rewards(accounts: DataFrame, analysis: DataFrame,
                    columns=("line_no", "employee_id", "total_score", "badge_earned")) -> DataFrame:
    """Each employee account paired with its first matching roster line (id compared upper-cased)."""
    firsts = first_roster_lines(analysis, list(columns))
    acc = employee_accounts(accounts).where(F.col("employee_id").isNotNull()) \
        .select("user_id", "email", F.upper("employee_id").alias("_key"))
    return acc.join(firsts, "_key").drop("_key")


def accounts_awaiting_data(accounts: DataFrame, roster: DataFrame) -> DataFrame:
    """Employee accounts whose upper-cased id matches no roster line (null ids included)."""
    keys = roster.where(F.col("employee_id").isNotNull()).select(F.upper("employee_id").alias("_key"))
    acc = employee_accounts(accounts).withColumn("_key", F.upper("employee_id"))
    return acc.join(keys, "_key", "left_anti").select(
        "user_id", "full_name", "employee_id", "email", "department", "role")


def roster_without_accounts(roster: DataFrame, accounts: DataFrame) -> DataFrame:
    """Roster lines whose upper-cased id belongs to no account of any role (null ids included)."""
    keys = accounts.where(F.col("employee_id").isNotNull()).select(F.upper("employee_id").alias("_key"))
    return (roster.withColumn("_key", F.upper("employee_id"))
            .join(keys, "_key", "left_anti")
            .select("line_no", "employee_id", "employee_name", "department"))


def role_scoped_rows(accounts: DataFrame, rows: DataFrame, viewer_user_id: str) -> DataFrame:
    """Rows a viewer may see: managers every row, employees their own lines, others none.

    The viewer is one account (user ids are unique), so its role and id come to the driver
    and become a plain filter.
    """
    viewer = accounts.where(F.col("user_id") == F.lit(viewer_user_id)) \
        .select("role", "employee_id").limit(1).collect()
    if not viewer:
        return rows.where(F.lit(False))
    role, employee_id = viewer[0]["role"], viewer[0]["employee_id"]
    if role == "manager":
        return rows
    if role == "employee" and employee_id is not None:
        return rows.where(F.upper("employee_id") == F.upper(F.lit(employee_id)))
    return rows.where(F.lit(False))


# ---- signup -----------------------------------------------------------------------------

def signup_errors(requests: DataFrame) -> DataFrame:
    """Every form error per request, in fixed order; valid when there is none."""
    name_len = F.length(strip_ws(F.coalesce(F.col("full_name"), F.lit(""))))
    checks = F.array(
        F.when(name_len < 2, F.lit(policy.ERROR_NAME)),
        F.when(~valid_employee_id("employee_id"), F.lit(policy.ERROR_ID)),
        F.when(~valid_email("email"), F.lit(policy.ERROR_EMAIL)),
        F.when(~F.coalesce(F.col("department").isin(*policy.DEPARTMENTS), F.lit(False)),
               F.lit(policy.ERROR_DEPARTMENT)),
    )
    return (requests.withColumn("errors", F.array_compact(checks))
            .withColumn("valid", F.size("errors") == 0))


#: Rounds that settle most conflicts, before those that hang together in chains.
_ROUNDS = 3


def resolve_signup_conflicts(valid_requests: DataFrame, accounts: DataFrame) -> DataFrame:
    """Outcome of each valid request, equal to handling the requests one at a time in order.

    A request is rejected when its email key, else its id key, is taken by an existing
    account or an earlier accepted request; rejected requests take no key. Requests blocked
    by existing accounts are set aside first. Then, in a few rounds, every request that comes
    first among the undecided ones on both of its keys is accepted, and those that share a key
    with it are rejected. That also settles keys that very many requests share. What is left
    hangs together in chains, where each decision waits for the one before. Each chain is
    decided in one ordered pass, so the number of jobs doesn't depend on its length. Reasons
    are settled at the end against accounts and earlier accepted requests.
    """
    req = stage(valid_requests.select("request_seq", email_key("email").alias("_ek"),
                                      employee_id_key("employee_id").alias("_ik")), "signup-keys")
    taken_e = accounts.select(email_key("email").alias("_ek")).where(F.col("_ek").isNotNull()).distinct()
    taken_i = accounts.select(F.upper("employee_id").alias("_ik")).where(F.col("_ik").isNotNull()).distinct()
    undecided = stage(req.join(taken_e, "_ek", "left_anti").join(taken_i, "_ik", "left_anti"), "signup-undecided")
    accepted = []
    for _ in range(_ROUNDS):
        first = (F.col("request_seq") == F.col("_me")) & (F.col("request_seq") == F.col("_mi"))
        accepted.append(stage(_with_first_requests(undecided).where(first).select("request_seq", "_ek", "_ik"),
                              "signup-accepted"))
        undecided = stage(undecided.join(accepted[-1].select("_ek"), "_ek", "left_anti")
                          .join(accepted[-1].select("_ik"), "_ik", "left_anti"), "signup-undecided")
    if not undecided.isEmpty():
        accepted.append(_accepted_in_chains(undecided))
    accepted_all = stage(reduce(DataFrame.unionByName, accepted), "signup-accepted")
    by_email = accepted_all.select(F.col("_ek"), F.col("request_seq").alias("_seq_e"))
    by_id = accepted_all.select(F.col("_ik"), F.col("request_seq").alias("_seq_i"))
    te = taken_e.withColumn("_acc_e", F.lit(True))
    ti = taken_i.withColumn("_acc_i", F.lit(True))
    judged = (req.join(te, "_ek", "left").join(ti, "_ik", "left")
              .join(by_email, "_ek", "left").join(by_id, "_ik", "left"))
    email_taken = F.coalesce(F.col("_acc_e"), F.lit(False)) | F.coalesce(F.col("_seq_e") < F.col("request_seq"), F.lit(False))
    id_taken = F.coalesce(F.col("_acc_i"), F.lit(False)) | F.coalesce(F.col("_seq_i") < F.col("request_seq"), F.lit(False))
    outcome = (F.when(email_taken, F.lit(policy.CONFLICT_EMAIL))
               .when(id_taken, F.lit(policy.CONFLICT_ID))
               .otherwise(F.lit("accepted")))
    return judged.select("request_seq", outcome.alias("outcome"))


def _with_first_requests(undecided: DataFrame) -> DataFrame:
    """Adds the earliest request with the same email (`_me`) and with the same id (`_mi`)."""
    first_e = undecided.groupBy("_ek").agg(F.min("request_seq").alias("_me"))
    first_i = undecided.groupBy("_ik").agg(F.min("request_seq").alias("_mi"))
    return undecided.join(first_e, "_ek").join(first_i, "_ik")


def _accepted_in_chains(undecided: DataFrame) -> DataFrame:
    """Accepted requests among those that only an ordered pass can decide.

    Requests that share keys, directly or through others, form a group. A task reads its
    groups in order and keeps only the keys that the present group's accepted requests took."""
    links = stage(_with_first_requests(undecided).select(
        "request_seq", F.explode(F.array("_me", "_mi")).alias("other")), "signup-links")
    roots = component_roots(links.select(F.col("request_seq").alias("a"), F.col("other").alias("b")))
    grouped = (undecided.join(roots, undecided["request_seq"] == roots["node"], "left")
               .select(F.coalesce("root", "request_seq").alias("group"), "request_seq", "_ek", "_ik"))

    def decide(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, taken = None, set()
        for batch in batches:
            keep = []
            for group, _, email, employee_id in zip(*(column.to_pylist() for column in batch.columns)):
                if group != current:
                    current, taken = group, set()
                keys = {("email", email), ("id", employee_id)}
                keep.append(taken.isdisjoint(keys))
                if keep[-1]:
                    taken |= keys
            yield batch.filter(pa.array(keep, pa.bool_())).drop_columns(["group"])

    return stage(grouped.repartition("group").sortWithinPartitions("group", "request_seq").mapInArrow(
        decide, undecided.select("request_seq", "_ek", "_ik").schema), "signup-accepted")


def utc_iso_now() -> F.Column:
    """The query's current time as UTC ISO-8601 text with '+00:00', whatever the session zone."""
    tz = F.current_timezone()
    utc_wall = F.to_utc_timestamp(F.current_timestamp(), tz)
    return F.concat(F.date_format(utc_wall, "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"), F.lit("+00:00"))


def new_account_rows(accepted_requests: DataFrame) -> DataFrame:
    """Account rows for accepted requests: normalised fields, fresh UUID, fixed employee settings."""
    return accepted_requests.select(
        "request_seq",
        F.expr("uuid()").alias("user_id"),
        strip_ws("full_name").alias("full_name"),
        employee_id_key("employee_id").alias("employee_id"),
        email_key("email").alias("email"),
        strip_ws("department").alias("department"),
        F.lit("employee").alias("role"),
        F.lit(True).alias("role_locked"),
        F.lit(False).alias("admin_created"),
        utc_iso_now().alias("created_at"),
    )


def appended_store(accounts: DataFrame, new_rows: DataFrame) -> DataFrame:
    """Existing accounts unchanged, followed by the new rows, as public store fields."""
    return with_store_schema(accounts).unionByName(new_rows.select(*PUBLIC_FIELDS))
