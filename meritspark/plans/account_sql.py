"""Reference SQL (DuckDB dialect) for the account, activity and snapshot queries."""

from __future__ import annotations

from .. import policy
from .roster_sql import (CLEANED_CTE, FLAGGED_CTE, SCORED_CTE, _round_half_even_ratio, strip_sql)

_EMAIL_KEY = f"lower({strip_sql('email')})"
_NAME_STRIPPED = strip_sql("coalesce(full_name, '')")
_DEPARTMENTS = ", ".join(f"'{d}'" for d in policy.DEPARTMENTS)
_ROSTER_FIRST = (
    f"WITH {CLEANED_CTE}, {SCORED_CTE}, firsts AS (SELECT upper(employee_id) AS k, line_no, employee_id, total_score, "
    "badge_earned, row_number() OVER (PARTITION BY upper(employee_id) ORDER BY line_no) AS rn FROM scored "
    "WHERE employee_id IS NOT NULL)"
)

ACCOUNTS_SCAN_SQL = (
    "SELECT user_id, full_name, employee_id, email, department, role, role_locked, admin_created, "
    "TRY_CAST(created_at AS TIMESTAMPTZ) AS created_at FROM accounts"
)
NORMALIZE_IDENTITY_SQL = (
    f"SELECT user_id, {strip_sql('full_name')} AS full_name_norm, upper({strip_sql('employee_id')}) AS employee_id_norm, "
    f"{_EMAIL_KEY} AS email_norm, {strip_sql('department')} AS department_norm FROM accounts"
)
ACCOUNT_IDENTITY_AUDIT_SQL = (
    f"SELECT user_id, coalesce(regexp_full_match({_EMAIL_KEY}, '{policy.EMAIL_PATTERN}'), false) AS email_valid, "
    f"coalesce(regexp_full_match({strip_sql('employee_id')}, '{policy.EMPLOYEE_ID_PATTERN}'), false) "
    "AS employee_id_valid, "
    f"count(*) OVER (PARTITION BY {_EMAIL_KEY}) > 1 AS email_shared FROM accounts"
)
ACCOUNT_LOOKUP_SQL = (
    "SELECT user_id, full_name, employee_id, email, department, role FROM accounts "
    f"WHERE {_EMAIL_KEY} = lower({strip_sql(chr(39) + ' Kiosk.FrontDesk@example.com' + chr(39))}) "
    "ORDER BY TRY_CAST(created_at AS TIMESTAMPTZ) NULLS LAST, user_id LIMIT 1"
)
ACCOUNT_REWARDS_SQL = (
    f"{_ROSTER_FIRST} SELECT a.user_id, a.email, f.line_no, f.employee_id, f.total_score, f.badge_earned "
    "FROM accounts a JOIN firsts f ON f.k = upper(a.employee_id) AND f.rn = 1 "
    "WHERE a.role = 'employee' AND a.employee_id IS NOT NULL"
)
ACCOUNTS_AWAITING_DATA_SQL = (
    "SELECT user_id, full_name, employee_id, email, department, role FROM accounts a WHERE role = 'employee' "
    "AND NOT EXISTS (SELECT 1 FROM staff_metrics r WHERE upper(r.employee_id) = upper(a.employee_id))"
)
ROSTER_ACCOUNT_RECONCILIATION_SQL = (
    "SELECT line_no, employee_id, employee_name, department FROM staff_metrics r "
    "WHERE NOT EXISTS (SELECT 1 FROM accounts a WHERE upper(a.employee_id) = upper(r.employee_id))"
)
ROLE_SCOPED_ROWS_SQL = (
    f"WITH {CLEANED_CTE}, {SCORED_CTE}, viewer AS ({ACCOUNT_LOOKUP_SQL.replace('SELECT user_id, full_name,', 'SELECT user_id, full_name,', 1)}) "
    "SELECT s.line_no, s.employee_id, s.employee_name, s.total_score, s.badge_earned FROM scored s, viewer v "
    "WHERE v.role = 'manager' OR (v.role = 'employee' AND upper(s.employee_id) = upper(v.employee_id))"
)
SIGNUP_VALIDATION_SQL = (
    "WITH e AS (SELECT request_seq, list_filter([" 
    f"CASE WHEN length({_NAME_STRIPPED}) < 2 THEN '{policy.ERROR_NAME}' END, "
    f"CASE WHEN NOT coalesce(regexp_full_match({strip_sql('employee_id')}, '{policy.EMPLOYEE_ID_PATTERN}'), false) "
    f"THEN '{policy.ERROR_ID}' END, "
    f"CASE WHEN NOT coalesce(regexp_full_match({_EMAIL_KEY}, '{policy.EMAIL_PATTERN}'), false) "
    f"THEN '{policy.ERROR_EMAIL}' END, "
    f"CASE WHEN NOT coalesce(department IN ({_DEPARTMENTS}), false) THEN '{policy.ERROR_DEPARTMENT}' END"
    "], lambda x: x IS NOT NULL) AS errors FROM account_requests) "
    "SELECT request_seq, errors, len(errors) = 0 AS valid FROM e"
)

_GAP_US = policy.SESSION_IDLE_SECONDS * 1_000_000
_SESSIONS_CTE = (
    "ev AS (SELECT DISTINCT user_id, event_id, epoch_us(event_ts) AS ts FROM activity_log WHERE user_id IS NOT NULL), "
    "ev1 AS (SELECT *, CASE WHEN lag(ts) OVER w IS NULL OR ts - lag(ts) OVER w > " + str(_GAP_US) + " THEN 1 ELSE 0 END "
    "AS new FROM ev WINDOW w AS (PARTITION BY user_id ORDER BY ts, event_id)), "
    "ev2 AS (SELECT *, sum(new) OVER (PARTITION BY user_id ORDER BY ts, event_id ROWS UNBOUNDED PRECEDING) AS sid FROM ev1), "
    "sess AS (SELECT user_id, min(ts) AS s, max(ts) AS l, CAST(count(*) AS BIGINT) AS events FROM ev2 GROUP BY user_id, sid)"
)
ACTIVITY_SESSIONS_SQL = (
    f"WITH {_SESSIONS_CTE} SELECT user_id, make_timestamp(s) AS session_start, "
    f"make_timestamp(l + {_GAP_US}) AS session_expiry, events FROM sess"
)
SESSION_SUMMARY_BY_ROLE_SQL = (
    f"WITH {_SESSIONS_CTE} SELECT a.role, CAST(count(DISTINCT s.user_id) AS BIGINT) AS users, "
    "CAST(count(*) AS BIGINT) AS sessions, CAST(sum(s.events) AS BIGINT) AS events, "
    "avg((s.l - s.s) / 1000000.0) AS avg_session_seconds FROM sess s LEFT JOIN accounts a USING (user_id) GROUP BY a.role"
)
ROUTE_DAILY_USAGE_SQL = (
    "SELECT CAST(event_ts AS DATE) AS day, route, event_type, CAST(count(DISTINCT event_id) AS BIGINT) AS events, "
    "CAST(count(DISTINCT user_id) AS BIGINT) AS users FROM activity_log GROUP BY 1, 2, 3"
)
LATE_ARRIVALS_SQL = (
    "SELECT CAST(event_ts AS DATE) AS day, CAST(count(DISTINCT event_id) AS BIGINT) AS events, "
    "CAST(count(DISTINCT event_id) FILTER (WHERE epoch_us(received_ts) - epoch_us(event_ts) > 3600000000) AS BIGINT) "
    "AS late_events, max(epoch_us(received_ts) - epoch_us(event_ts)) / 1000000.0 AS max_delay_seconds "
    "FROM activity_log GROUP BY 1"
)

# Snapshots: the roster rules applied to each snapshot as its own population.
_SNAP_CLEANED = (CLEANED_CTE.replace("SELECT line_no,", "SELECT snapshot_id, line_no,", 1)
                 .replace("FROM staff_metrics", "FROM roster_snapshots"))
_A, _C, _F = policy.FEATURES
_SNAP_STATS = (
    f"stats AS (SELECT snapshot_id, avg({_A}) AS mean_attendance, avg({_C}) AS mean_completion, "
    f"avg({_F}) AS mean_feedback, stddev_pop({_A}) AS std_attendance, stddev_pop({_C}) AS std_completion, "
    f"stddev_pop({_F}) AS std_feedback FROM cleaned GROUP BY snapshot_id)"
)
_SNAP_Z = (
    "zscored AS (SELECT s.*, "
    f"CASE WHEN st.std_attendance = 0 THEN NULL ELSE (s.{_A} - st.mean_attendance) / st.std_attendance END AS z_attendance, "
    f"CASE WHEN st.std_completion = 0 THEN NULL ELSE (s.{_C} - st.mean_completion) / st.std_completion END AS z_completion, "
    f"CASE WHEN st.std_feedback = 0 THEN NULL ELSE (s.{_F} - st.mean_feedback) / st.std_feedback END AS z_feedback "
    "FROM scored s JOIN stats st USING (snapshot_id))"
)
_SNAP_BASE = f"WITH {_SNAP_CLEANED}, {SCORED_CTE}, {_SNAP_STATS}, {_SNAP_Z}, {FLAGGED_CTE}"
_KEY = f"upper({strip_sql('employee_id')})"

SNAPSHOT_DEPARTMENT_SUMMARY_SQL = (
    f"{_SNAP_BASE}, d AS (SELECT snapshot_id, department, CAST(count(employee_id) AS BIGINT) AS employees, "
    "CAST(count(*) AS BIGINT) AS n, CAST(sum(score_h) AS BIGINT) AS sh, CAST(sum(reward_points) AS BIGINT) * 100 AS sp, "
    "CAST(count_if(needs_manager_review) AS BIGINT) AS review_cases FROM flagged WHERE department IS NOT NULL "
    "GROUP BY snapshot_id, department) SELECT snapshot_id, department, employees, "
    f"{_round_half_even_ratio('sh', 'n')} / 100.0 AS average_score, "
    f"{_round_half_even_ratio('sp', 'n')} / 100.0 AS average_points, review_cases FROM d"
)
TIER_TRANSITIONS_SQL = (
    f"{_SNAP_BASE}, k AS (SELECT snapshot_id, {_KEY} AS employee_key, arg_min(badge_earned, line_no) AS badge "
    f"FROM flagged WHERE {_KEY} IS NOT NULL GROUP BY 1, 2), "
    "ids AS (SELECT snapshot_id, lag(snapshot_id) OVER (ORDER BY snapshot_id) AS prev FROM "
    "(SELECT DISTINCT snapshot_id FROM roster_snapshots)) "
    "SELECT cur.snapshot_id, before.badge AS from_badge, cur.badge AS to_badge, CAST(count(*) AS BIGINT) AS employees "
    "FROM k cur JOIN ids USING (snapshot_id) JOIN k before ON before.snapshot_id = ids.prev "
    "AND before.employee_key = cur.employee_key GROUP BY 1, 2, 3"
)
REPEAT_REVIEW_CASES_SQL = (
    f"{_SNAP_BASE}, f AS (SELECT DISTINCT {_KEY} AS employee_key, snapshot_id FROM flagged "
    f"WHERE {_KEY} IS NOT NULL AND needs_manager_review) "
    "SELECT employee_key, CAST(count(*) AS BIGINT) AS snapshots_flagged, min(snapshot_id) AS first_flagged, "
    "max(snapshot_id) AS last_flagged FROM f GROUP BY employee_key HAVING count(*) >= 2"
)
SNAPSHOT_HEADCOUNT_CHANGES_SQL = (
    f"WITH k AS (SELECT DISTINCT snapshot_id, {_KEY} AS employee_key FROM roster_snapshots WHERE {_KEY} IS NOT NULL), "
    "ids AS (SELECT snapshot_id, lag(snapshot_id) OVER (ORDER BY snapshot_id) AS prev FROM "
    "(SELECT DISTINCT snapshot_id FROM roster_snapshots)) "
    "SELECT i.snapshot_id, "
    "CAST((SELECT count(*) FROM k WHERE k.snapshot_id = i.snapshot_id) AS BIGINT) AS employees, "
    "CAST((SELECT count(*) FROM k WHERE k.snapshot_id = i.snapshot_id AND NOT EXISTS (SELECT 1 FROM k p "
    "WHERE p.snapshot_id = i.prev AND p.employee_key = k.employee_key)) AS BIGINT) AS joiners, "
    "CAST((SELECT count(*) FROM k p WHERE p.snapshot_id = i.prev AND NOT EXISTS (SELECT 1 FROM k c "
    "WHERE c.snapshot_id = i.snapshot_id AND c.employee_key = p.employee_key)) AS BIGINT) AS leavers FROM ids i"
)
APPROX_DAILY_ACTIVE_USERS_EXACT_SQL = (
    "SELECT CAST(event_ts AS DATE) AS day, CAST(count(DISTINCT user_id) AS BIGINT) AS active_users "
    "FROM activity_log WHERE user_id IS NOT NULL GROUP BY 1"
)
SNAPSHOT_TIER_MIX_SQL = (
    f"{_SNAP_BASE}, c AS (SELECT snapshot_id, department, badge_earned, CAST(count(*) AS BIGINT) AS lines "
    "FROM flagged WHERE department IS NOT NULL GROUP BY 1, 2, 3) "
    "SELECT snapshot_id, department, badge_earned, lines, "
    "lines / sum(lines) OVER (PARTITION BY snapshot_id, department) AS share FROM c"
)

SESSION_ROUTE_PATHS_SQL = """
WITH events AS (
  SELECT DISTINCT user_id, event_id, event_ts, route FROM activity_log WHERE user_id IS NOT NULL),
opened AS (
  SELECT *, coalesce(event_ts - lag(event_ts) OVER w > INTERVAL 45 MINUTE, true) AS opens
  FROM events WINDOW w AS (PARTITION BY user_id ORDER BY event_ts, event_id)),
sessions AS (
  SELECT *, count_if(opens) OVER (PARTITION BY user_id ORDER BY event_ts, event_id) AS session FROM opened),
moved AS (
  SELECT *, opens OR route IS DISTINCT FROM lag(route) OVER w AS moves, min(event_ts) OVER w AS session_start
  FROM sessions WINDOW w AS (PARTITION BY user_id, session ORDER BY event_ts, event_id)),
steps AS (
  SELECT *, count_if(moves) OVER (PARTITION BY user_id, session ORDER BY event_ts, event_id) AS step FROM moved)
SELECT s.user_id, s.session_start, s.step::BIGINT AS step, a.role, s.route,
       min(s.event_ts) AS entered_at, count(*) AS events
FROM steps s LEFT JOIN accounts a ON a.user_id = s.user_id
GROUP BY ALL
"""
