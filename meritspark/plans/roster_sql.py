"""Reference SQL (DuckDB dialect) for the roster queries, used to test the Spark jobs.

Each constant states, in plain SQL over the tables as views, what one job returns. The
common table expressions below spell out the cleaning, scoring, flag and peer rules once.
"""

from __future__ import annotations

from .. import policy

_WS = r"[ \t\n\r\f\x0B]*"
_NUM = "^" + _WS + r"([+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?)" + _WS + "$"
_INF = "(?i)^" + _WS + r"([+-]?)(inf|infinity)" + _WS + "$"


def _num(c: str) -> str:
    return (f"(CASE WHEN regexp_extract({c}, '{_NUM}', 1) <> '' "
            f"THEN CAST(regexp_extract({c}, '{_NUM}', 1) AS DOUBLE) "
            f"WHEN regexp_matches({c}, '{_INF}') THEN "
            f"(CASE WHEN regexp_extract({c}, '{_INF}', 1) = '-' THEN '-inf'::DOUBLE ELSE 'inf'::DOUBLE END) "
            f"ELSE 0.0 END)")


def _clamped(c: str) -> str:
    return f"least(greatest({_num(c)}, 0.0), 100.0)"


def _tier(attr: str) -> str:
    whens = " ".join(f"WHEN total_score >= {float(t.minimum_score)} THEN '{getattr(t, attr)}'"
                     for t in policy.TIERS[:-1])
    return f"CASE {whens} ELSE '{getattr(policy.TIERS[-1], attr)}' END"


def _round_half_even_ratio(num: str, den: str) -> str:
    q = f"(({num}) // ({den}))"
    r = f"(({num}) - {q} * ({den}))"
    return f"(CASE WHEN 2 * {r} > ({den}) OR (2 * {r} = ({den}) AND {q} % 2 = 1) THEN {q} + 1 ELSE {q} END)"


def _extreme(fn: str) -> str:
    a, c, f = policy.FEATURES
    la, lc, lf = policy.COACHING_LABELS
    return (f"CASE WHEN {a} = {fn}({a}, {c}, {f}) THEN '{la}' "
            f"WHEN {c} = {fn}({a}, {c}, {f}) THEN '{lc}' ELSE '{lf}' END")


_A, _C, _F = policy.FEATURES
_momentum_a, _momentum_b = policy.COACHING_MOMENTUM.split("{strongest}")
_close_a, _close_rest = policy.COACHING_CLOSE.split("{weakest}")
_close_b, _close_c = _close_rest.split("{strongest}")
_support_a, _support_b = policy.COACHING_SUPPORT.split("{weakest}")

# Cleaned metrics of every roster line.
CLEANED_CTE = (
    "cleaned AS (SELECT line_no, employee_id, employee_name, department, role, badge_history, "
    + ", ".join(f"{_clamped(c)} AS {c}" for c in policy.REQUIRED_COLUMNS)
    + f", {_num('reward_history_points')} AS reward_history_points FROM staff_metrics)"
)

# Components, 2-place total (nearest hundredth, halves to even) and points.
SCORED_CTE = (
    "scored0 AS (SELECT *, "
    f"{_A} * CAST(0.4 AS DOUBLE) AS attendance_component, "
    f"{_C} * CAST(0.4 AS DOUBLE) AS performance_component, "
    f"{_F} * CAST(0.2 AS DOUBLE) AS feedback_component FROM cleaned), "
    "scored1 AS (SELECT *, round_even(((attendance_component + performance_component) + feedback_component) * 100, 0) / 100 "
    "AS total_score FROM scored0), "
    "scored AS (SELECT *, CAST(round_even(total_score * 10, 0) AS BIGINT) AS reward_points, "
    "CAST(round_even(total_score * 100, 0) AS BIGINT) AS score_h, "
    f"{_tier('badge')} AS badge_earned, {_tier('action')} AS reward_action, {_tier('bonus')} AS bonus_amount, "
    f"{_tier('badge_asset')} AS badge_asset, {_tier('certificate_asset')} AS certificate_asset, "
    f"{_extreme('least')} AS weakest, {_extreme('greatest')} AS strongest FROM scored1)"
)

COACHING_EXPR = (
    f"CASE WHEN total_score >= 70 THEN '{_momentum_a}' || strongest || '{_momentum_b}' "
    f"WHEN total_score >= 60 THEN '{_close_a}' || weakest || '{_close_b}' || strongest || '{_close_c}' "
    f"ELSE '{_support_a}' || weakest || '{_support_b}' END"
)

# Population statistics and z-scores against the whole roster.
STATS_CTE = (
    "stats AS (SELECT CAST(count(*) AS BIGINT) AS rows, "
    f"avg({_A}) AS mean_attendance, avg({_C}) AS mean_completion, avg({_F}) AS mean_feedback, "
    f"stddev_pop({_A}) AS std_attendance, stddev_pop({_C}) AS std_completion, stddev_pop({_F}) AS std_feedback "
    "FROM cleaned)"
)
ZSCORED_CTE = (
    "zscored AS (SELECT s.*, "
    f"CASE WHEN st.std_attendance = 0 THEN NULL ELSE (s.{_A} - st.mean_attendance) / st.std_attendance END AS z_attendance, "
    f"CASE WHEN st.std_completion = 0 THEN NULL ELSE (s.{_C} - st.mean_completion) / st.std_completion END AS z_completion, "
    f"CASE WHEN st.std_feedback = 0 THEN NULL ELSE (s.{_F} - st.mean_feedback) / st.std_feedback END AS z_feedback "
    "FROM scored s CROSS JOIN stats st)"
)

TECHNICAL_EXPR = f"CASE WHEN {_A} <= 5 AND {_C} >= 85 THEN '{policy.FLAG_TECHNICAL}' END"
LOW_COMPLETION_EXPR = f"CASE WHEN {_A} >= 90 AND {_C} < 65 THEN '{policy.FLAG_LOW_COMPLETION}' END"
MISMATCH_EXPR = f"CASE WHEN {_C} >= 80 AND {_F} < 55 THEN '{policy.FLAG_FEEDBACK_MISMATCH}' END"
_hits = ", ".join(f"CASE WHEN abs({z}) >= {policy.OUTLIER_Z} THEN '{label}' END"
                  for z, label in zip(("z_attendance", "z_completion", "z_feedback"), policy.OUTLIER_LABELS))
OUTLIER_EXPR = f"CASE WHEN concat_ws(', ', {_hits}) <> '' THEN '{policy.OUTLIER_PREFIX}' || concat_ws(', ', {_hits}) END"

FLAGGED_CTE = (
    "flagged0 AS (SELECT *, concat_ws('; ', "
    f"{TECHNICAL_EXPR}, {LOW_COMPLETION_EXPR}, {MISMATCH_EXPR}, {OUTLIER_EXPR}) AS flags_joined FROM zscored), "
    "flagged AS (SELECT *, coalesce(nullif(flags_joined, ''), 'Clear') AS anomaly_flags, "
    "flags_joined <> '' AS needs_manager_review, "
    "coalesce(z_attendance, 0.0) AS s_attendance, coalesce(z_completion, 0.0) AS s_completion, "
    "coalesce(z_feedback, 0.0) AS s_feedback, "
    f"{COACHING_EXPR} AS motivation_trigger FROM flagged0)"
)


def _dist(centre) -> str:
    parts = [f"(s_{n} - ({float(v)})) * (s_{n} - ({float(v)}))"
             for n, v in zip(("attendance", "completion", "feedback"), centre)]
    return f"(({parts[0]} + {parts[1]}) + {parts[2]})"


_d0, _d1, _d2 = (_dist(c) for c in policy.DEFAULT_CENTRES)
ASSIGNED_CTE = (
    f"assigned0 AS (SELECT *, {_d0} AS d0, {_d1} AS d1, {_d2} AS d2 FROM flagged), "
    "assigned AS (SELECT *, CAST(CASE WHEN d0 <= d1 AND d0 <= d2 THEN 0 WHEN d1 <= d2 THEN 1 ELSE 2 END AS INTEGER) "
    "AS fairness_cluster, least(d0, d1, d2) AS distance FROM assigned0)"
)
_names = policy.GROUP_NAMES
CLUSTERS_CTE = (
    "clusters0 AS (SELECT fairness_cluster, CAST(count(*) AS BIGINT) AS lines, CAST(count(employee_id) AS BIGINT) AS employees, "
    "CAST(sum(score_h) AS BIGINT) AS sh, avg(attendance_percent) AS ma, avg(project_completion_rate) AS mc, "
    "avg(peer_feedback_score) AS mf, CAST(count_if(needs_manager_review) AS BIGINT) AS review_cases "
    "FROM assigned GROUP BY fairness_cluster), "
    "clusters AS (SELECT *, sh / lines / 100.0 AS mean_score, "
    "CAST(row_number() OVER (ORDER BY sh / lines / 100.0 DESC, fairness_cluster) AS INTEGER) AS cluster_rank, "
    f"{_round_half_even_ratio('sh', 'lines')} AS avg_h FROM clusters0)"
)
PEERS_CTE = (
    "peers AS (SELECT a.*, CASE WHEN c.cluster_rank = 1 THEN '" + _names[0] + "' WHEN c.cluster_rank = 2 THEN '"
    + _names[1] + "' ELSE '" + _names[2] + "' END AS fairness_group, c.avg_h / 100.0 AS cluster_average_score, "
    "(a.score_h - c.avg_h) / 100.0 AS score_vs_peer_group FROM assigned a JOIN clusters c USING (fairness_cluster)), "
    "compared AS (SELECT *, CASE WHEN needs_manager_review THEN '" + policy.NOTE_PAUSE + "' "
    "WHEN score_vs_peer_group >= 5 THEN '" + policy.NOTE_ABOVE + "' "
    "WHEN score_vs_peer_group <= -5 THEN '" + policy.NOTE_BELOW + "' ELSE '" + policy.NOTE_ALIGNED + "' END "
    "AS fairness_note FROM peers)"
)

_BASE = f"WITH {CLEANED_CTE}, {SCORED_CTE}, {STATS_CTE}, {ZSCORED_CTE}, {FLAGGED_CTE}"
_PEERS = f"{_BASE}, {ASSIGNED_CTE}, {CLUSTERS_CTE}, {PEERS_CTE}"

CLEAN_METRICS_SQL = f"WITH {CLEANED_CTE} SELECT line_no, " + ", ".join(
    policy.REQUIRED_COLUMNS + ("reward_history_points",)) + " FROM cleaned"
SCORE_ROWS_SQL = (f"WITH {CLEANED_CTE}, {SCORED_CTE} SELECT line_no, attendance_component, performance_component, "
                  "feedback_component, total_score, reward_points FROM scored")
REWARD_TIERS_SQL = (f"WITH {CLEANED_CTE}, {SCORED_CTE} SELECT line_no, total_score, badge_earned, reward_action, "
                    "bonus_amount, badge_asset, certificate_asset FROM scored")
METRIC_EXTREMES_SQL = f"WITH {CLEANED_CTE}, {SCORED_CTE} SELECT line_no, weakest, strongest FROM scored"
COACHING_MESSAGES_SQL = f"WITH {CLEANED_CTE}, {SCORED_CTE} SELECT line_no, {COACHING_EXPR} AS motivation_trigger FROM scored"
TECHNICAL_ISSUE_FLAGS_SQL = (f"WITH {CLEANED_CTE} SELECT line_no, {TECHNICAL_EXPR} AS flag FROM cleaned "
                             f"WHERE {TECHNICAL_EXPR} IS NOT NULL")
LOW_COMPLETION_FLAGS_SQL = (f"WITH {CLEANED_CTE} SELECT line_no, {LOW_COMPLETION_EXPR} AS flag FROM cleaned "
                            f"WHERE {LOW_COMPLETION_EXPR} IS NOT NULL")
FEEDBACK_MISMATCH_FLAGS_SQL = (f"WITH {CLEANED_CTE} SELECT line_no, {MISMATCH_EXPR} AS flag FROM cleaned "
                               f"WHERE {MISMATCH_EXPR} IS NOT NULL")
FEATURE_STATS_SQL = f"WITH {CLEANED_CTE}, {STATS_CTE} SELECT * FROM stats"
FEATURE_ZSCORES_SQL = f"{_BASE} SELECT line_no, z_attendance, z_completion, z_feedback FROM flagged"
STATISTICAL_OUTLIERS_SQL = f"{_BASE} SELECT line_no, {OUTLIER_EXPR} AS flag FROM flagged WHERE {OUTLIER_EXPR} IS NOT NULL"
ANOMALY_FLAGS_SQL = f"{_BASE} SELECT line_no, anomaly_flags, needs_manager_review FROM flagged"
STANDARDIZED_FEATURES_SQL = f"{_BASE} SELECT line_no, s_attendance, s_completion, s_feedback FROM flagged"
CLUSTER_ASSIGNMENT_SQL = f"{_BASE}, {ASSIGNED_CTE} SELECT line_no, fairness_cluster, distance FROM assigned"
CLUSTER_RANK_SQL = f"{_BASE}, {ASSIGNED_CTE}, {CLUSTERS_CTE} SELECT fairness_cluster, mean_score, cluster_rank FROM clusters"
PEER_GROUP_LABELS_SQL = f"{_PEERS} SELECT line_no, fairness_cluster, fairness_group FROM compared"
PEER_AVERAGE_SQL = f"{_PEERS} SELECT line_no, fairness_cluster, cluster_average_score FROM compared"
PEER_COMPARISON_SQL = (f"{_PEERS} SELECT line_no, cluster_average_score, score_vs_peer_group, fairness_note "
                       "FROM compared")
CLUSTER_SUMMARY_SQL = (
    f"{_BASE}, {ASSIGNED_CTE}, {CLUSTERS_CTE} SELECT fairness_cluster, "
    f"CASE WHEN cluster_rank = 1 THEN '{_names[0]}' WHEN cluster_rank = 2 THEN '{_names[1]}' ELSE '{_names[2]}' END "
    "AS fairness_group, employees, avg_h / 100.0 AS average_score, round_even(ma * 100, 0) / 100 AS average_attendance, "
    "round_even(mc * 100, 0) / 100 AS average_completion, round_even(mf * 100, 0) / 100 AS average_feedback, "
    "review_cases, cluster_rank AS position FROM clusters"
)
REWARD_DECISIONS_SQL = (
    f"{_PEERS} SELECT line_no, employee_id, employee_name, department, total_score, reward_points, badge_earned, "
    "bonus_amount, fairness_group, needs_manager_review, fairness_note, "
    "row_number() OVER (ORDER BY total_score DESC, employee_id ASC NULLS LAST, line_no) AS position FROM compared"
)
REVIEW_QUEUE_SQL = (
    f"{_PEERS} SELECT line_no, employee_id, employee_name, department, attendance_percent, project_completion_rate, "
    "peer_feedback_score, anomaly_flags, fairness_note FROM compared WHERE needs_manager_review"
)
EXPORT_PREVIEW_SQL = (
    f"{_PEERS} SELECT line_no, employee_id, employee_name, department, total_score, reward_points, badge_earned, "
    "bonus_amount, fairness_group, needs_manager_review, anomaly_flags, motivation_trigger FROM compared"
)
OVERVIEW_KPIS_SQL = (
    f"{_BASE}, k AS (SELECT CAST(count(*) AS BIGINT) AS n, CAST(sum(score_h) AS BIGINT) AS sh, "
    "CAST(sum(reward_points) AS BIGINT) AS sp, "
    f"CAST(count_if(badge_earned = '{policy.GOLD_BADGE}') AS BIGINT) AS gold_count, "
    "CAST(count_if(needs_manager_review) AS BIGINT) AS review_count FROM flagged) "
    "SELECT sh / n / 100.0 AS average_score, sp / n AS average_points, gold_count, review_count, "
    f"{_round_half_even_ratio('sh', 'n')} / 100.0 AS average_score_shown, "
    f"CAST({_round_half_even_ratio('sp', 'n')} AS BIGINT) AS average_points_shown FROM k WHERE n > 0"
)
BADGE_DISTRIBUTION_SQL = (
    f"{_BASE}, b AS (SELECT badge_earned AS Badge, CAST(count(*) AS BIGINT) AS Count FROM flagged GROUP BY 1) "
    "SELECT Badge, Count, CAST(row_number() OVER (ORDER BY Count DESC, Badge) AS INTEGER) AS position FROM b"
)
DEPARTMENT_RANKING_SQL = (
    f"{_BASE}, d AS (SELECT department, CAST(sum(score_h) AS BIGINT) / count(*) / 100.0 AS average_score "
    "FROM flagged GROUP BY department) SELECT department, average_score, "
    "CAST(row_number() OVER (ORDER BY average_score DESC, department ASC NULLS LAST) AS INTEGER) AS position FROM d"
)
DEPARTMENT_SUMMARY_SQL = (
    f"{_BASE}, d AS (SELECT department, CAST(count(employee_id) AS BIGINT) AS employees, CAST(count(*) AS BIGINT) AS n, "
    "CAST(sum(score_h) AS BIGINT) AS sh, CAST(sum(reward_points) AS BIGINT) * 100 AS sp, "
    "CAST(count_if(needs_manager_review) AS BIGINT) AS review_cases FROM flagged WHERE department IS NOT NULL "
    "GROUP BY department) SELECT department, employees, "
    f"{_round_half_even_ratio('sh', 'n')} / 100.0 AS average_score, "
    f"{_round_half_even_ratio('sp', 'n')} / 100.0 AS average_points, review_cases FROM d ORDER BY department"
)
RUN_SUMMARY_SQL = (
    f"{_BASE} SELECT CAST(count(*) AS BIGINT) AS rows_analysed, "
    "CAST(count_if(needs_manager_review) AS BIGINT) AS review_cases FROM flagged"
)
ATTENDANCE_HISTORY_SQL = (
    f"WITH {CLEANED_CTE} "
    + " UNION ALL ".join(
        f"SELECT line_no, employee_id, {i} AS month_no, '{m}' AS month, {c} AS attendance FROM cleaned"
        for i, (c, m) in enumerate(zip(policy.HISTORY_COLUMNS, policy.HISTORY_MONTHS), start=1))
)
SCORE_BREAKDOWN_SQL = (
    f"WITH {CLEANED_CTE}, {SCORED_CTE} "
    + " UNION ALL ".join(
        f"SELECT line_no, '{label}' AS metric, {feat} AS value, CAST({policy.WEIGHTS[feat]} AS DOUBLE) AS weight, "
        f"{comp} AS points FROM scored"
        for label, feat, comp in zip(policy.BREAKDOWN_LABELS, policy.FEATURES,
                                     ("attendance_component", "performance_component", "feedback_component")))
)
DEPARTMENT_VOCABULARY_CHECK_SQL = (
    "SELECT department, CAST(count(*) AS BIGINT) AS lines FROM staff_metrics WHERE department IS NULL OR department "
    "NOT IN (" + ", ".join(f"'{d}'" for d in policy.DEPARTMENTS) + ") GROUP BY department"
)
DUPLICATE_EMPLOYEE_IDS_SQL = (
    "WITH v AS (SELECT upper(employee_id) AS employee_key, line_no, ROW(employee_id, employee_name, department, role, "
    "attendance_percent, project_completion_rate, peer_feedback_score, attendance_jan, attendance_feb, attendance_mar, "
    "attendance_apr, reward_history_points, badge_history, certificate_placeholder, badge_placeholder) AS version "
    "FROM staff_metrics WHERE employee_id IS NOT NULL) "
    "SELECT employee_key, CAST(count(*) AS BIGINT) AS lines, min(line_no) AS first_line_no, "
    "CAST(count(*) - count(DISTINCT version) AS BIGINT) AS exact_copies FROM v GROUP BY employee_key HAVING count(*) >= 2"
)
REQUIRED_COLUMNS_CHECK_SQL = (
    "SELECT CAST([] AS VARCHAR[]) AS missing_columns, CAST(NULL AS VARCHAR) AS error"
)

# Whitespace class in RE2 syntax: the Unicode white space stripped from names and ids.
WS_RE2 = (r"[\t\n\x0b\x0c\r\x1c-\x20\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}"
          r"\x{202f}\x{205f}\x{3000}]")


def strip_sql(c: str) -> str:
    return f"regexp_replace({c}, '^{WS_RE2}+|{WS_RE2}+$', '', 'g')"


EMPLOYEE_LOOKUP_SQL = (
    f"{_BASE} SELECT line_no, employee_id, employee_name, department, total_score, reward_points, badge_earned, "
    "needs_manager_review FROM flagged WHERE upper(employee_id) = upper('emp00000042') ORDER BY line_no LIMIT 1"
)
DISPLAY_FORMATS_SQL = (
    f"{_PEERS} SELECT line_no, printf('%.1f', attendance_component) AS attendance_component_text, "
    "printf('%.1f', performance_component) AS performance_component_text, "
    "printf('%.1f', feedback_component) AS feedback_component_text, printf('%.1f', total_score) AS total_score_text, "
    "printf('%.2f', cluster_average_score) AS peer_mean_text, "
    "(CASE WHEN score_vs_peer_group >= 0 THEN '+' ELSE '-' END) || printf('%.2f', abs(score_vs_peer_group)) "
    "AS delta_text, '40% / 40% / 20%' AS weights_text FROM compared"
)
NAME_INITIALS_SQL = (
    "SELECT line_no, CASE WHEN employee_name IS NULL OR employee_name = '' THEN 'U' ELSE upper(array_to_string("
    f"list_transform(list_slice(list_filter(regexp_split_to_array({strip_sql('employee_name')}, '{WS_RE2}+'), "
    "lambda x: x <> ''), 1, 2), lambda x: substring(x, 1, 1)), '')) END AS initials FROM staff_metrics"
)

_RANK = " ".join(f"WHEN '{t.badge}' THEN {len(policy.TIERS) - i}" for i, t in enumerate(policy.TIERS))
BADGE_MOVEMENT_SQL = (
    f"{_BASE}, r AS (SELECT department, CASE badge_history {_RANK} END AS before, "
    f"CASE badge_earned {_RANK} END AS after FROM flagged WHERE department IS NOT NULL) "
    "SELECT department, CAST(count(*) AS BIGINT) AS lines, "
    "CAST(count(*) FILTER (WHERE after > before) AS BIGINT) AS moved_up, "
    "CAST(count(*) FILTER (WHERE after = before) AS BIGINT) AS unchanged, "
    "CAST(count(*) FILTER (WHERE after < before) AS BIGINT) AS moved_down, "
    "CAST(count(*) FILTER (WHERE before IS NULL) AS BIGINT) AS unranked FROM r GROUP BY department"
)
FLAG_RATES_BY_DEPARTMENT_SQL = (
    f"{_BASE} SELECT department, CAST(count(*) AS BIGINT) AS lines, "
    f"CAST(count({TECHNICAL_EXPR}) AS BIGINT) AS technical_issue, "
    f"CAST(count({LOW_COMPLETION_EXPR}) AS BIGINT) AS low_completion, "
    f"CAST(count({MISMATCH_EXPR}) AS BIGINT) AS feedback_mismatch, "
    f"CAST(count({OUTLIER_EXPR}) AS BIGINT) AS statistical_outlier, "
    "count_if(needs_manager_review) / count(*) AS review_rate FROM flagged GROUP BY department"
)
_SLOPE = "((attendance_apr - attendance_jan) * 1.5 + (attendance_mar - attendance_feb) * 0.5) / 5.0"
ATTENDANCE_TREND_SQL = (
    f"WITH {CLEANED_CTE} SELECT line_no, employee_id, {_SLOPE} AS attendance_slope, "
    f"CASE WHEN {_SLOPE} >= {policy.TREND_SLOPE} THEN 'rising' WHEN {_SLOPE} <= -{policy.TREND_SLOPE} "
    "THEN 'falling' ELSE 'steady' END AS trend FROM cleaned"
)
