"""Employee scorecards, display texts and personalised statements.

Scorecards pair each employee account with its first analysed roster line. Statements fill
caller-supplied templates: each template is split into literal text and `{placeholder}`
names once, on the driver (templates are a small configuration table),
and becomes one `concat` expression, so filling runs natively over every scorecard with no
join. Unknown or differently-cased placeholders and other braces stay as written.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .. import policy
from ..functions import formats
from ..functions.text import initials
from ..policy import DEFAULT_POLICY, RewardPolicy
from .accounts import account_rewards

SCORECARD_LINE_COLUMNS = (
    "line_no", "employee_id", "employee_name", "role", "badge_earned", "reward_action",
    "motivation_trigger", "fairness_group", "fairness_note", "total_score",
    "attendance_percent", "project_completion_rate", "peer_feedback_score",
    "attendance_component", "performance_component", "feedback_component",
    "cluster_average_score", "score_vs_peer_group", "needs_manager_review", "anomaly_flags",
)


_TEXT_SOURCES = {
    "attendance_component_text": ("attendance_component", 1, formats.fixed),
    "performance_component_text": ("performance_component", 1, formats.fixed),
    "feedback_component_text": ("feedback_component", 1, formats.fixed),
    "total_score_text": ("total_score", 1, formats.fixed),
    "peer_mean_text": ("cluster_average_score", 2, formats.fixed),
    "delta_text": ("score_vs_peer_group", 2, formats.signed),
}


def with_display_texts(df: DataFrame, rules: RewardPolicy = DEFAULT_POLICY) -> DataFrame:
    """Add the display texts. Each rounded value is its own column first, so the exact
    rounding runs once per value and row rather than once per use."""
    scaled = {f"_scaled_{name}": formats.rounded_scaled(F.col(src), places)
              for name, (src, places, _) in _TEXT_SOURCES.items()}
    texts = {name: fn(F.col(src), places, F.col(f"_scaled_{name}"))
             for name, (src, places, fn) in _TEXT_SOURCES.items()}
    texts["weights_text"] = F.lit(" / ".join(formats.percent(rules.weights[f]) for f in policy.FEATURES))
    return df.withColumns(scaled).withColumns(texts).drop(*scaled)


DISPLAY_TEXT_COLUMNS = tuple(_TEXT_SOURCES) + ("weights_text",)


def display_formats(analysis: DataFrame, rules: RewardPolicy = DEFAULT_POLICY) -> DataFrame:
    return with_display_texts(analysis, rules).select("line_no", *DISPLAY_TEXT_COLUMNS)


def scorecards(accounts: DataFrame, analysis: DataFrame, display_date: Column | None = None,
               rules: RewardPolicy = DEFAULT_POLICY) -> DataFrame:
    """One scorecard per employee account with a matching roster line (the first one)."""
    paired = with_display_texts(account_rewards(accounts, analysis, SCORECARD_LINE_COLUMNS), rules)
    date = display_date if display_date is not None else F.date_format(F.current_date(), "dd MMM yyyy")
    review = F.col("needs_manager_review")
    return paired.select(
        "user_id", "line_no", "employee_name",
        initials("employee_name").alias("avatar_initials"),
        "role", "email", "badge_earned", "reward_action",
        "total_score_text",
        "motivation_trigger", "fairness_group", "fairness_note",
        "peer_mean_text",
        "delta_text",
        F.when(F.col("score_vs_peer_group") >= 0, "up").otherwise("down").alias("direction"),
        F.when(review, "anomaly-warn").otherwise("anomaly-ok").alias("anomaly_status"),
        F.when(review, F.col("anomaly_flags")).otherwise(F.lit(policy.NO_ANOMALY_TEXT)).alias("anomaly_text"),
        date.alias("display_date"),
        # Extra fields used by statement templates.
        "attendance_component_text",
        "performance_component_text",
        "feedback_component_text",
        F.col("attendance_percent").cast("string").alias("attendance_percent_text"),
        F.col("project_completion_rate").cast("string").alias("project_completion_rate_text"),
        F.col("peer_feedback_score").cast("string").alias("peer_feedback_score_text"),
    )


SCORECARD_COLUMNS = ("user_id", "line_no", "employee_name", "avatar_initials", "role", "email",
                     "badge_earned", "reward_action", "total_score_text", "motivation_trigger",
                     "fairness_group", "fairness_note", "peer_mean_text", "delta_text", "direction",
                     "anomaly_status", "anomaly_text", "display_date")

# Template placeholder name -> scorecard column.
PLACEHOLDERS = {
    "employee_name": "employee_name",
    "avatar_initials": "avatar_initials",
    "role": "role",
    "email": "email",
    "current_date": "display_date",
    "reward_action": "reward_action",
    "score_vs_peer_group_str": "delta_text",
    "badge_earned": "badge_earned",
    "attendance_percent": "attendance_percent_text",
    "project_completion_rate": "project_completion_rate_text",
    "peer_feedback_score": "peer_feedback_score_text",
    "motivation_trigger": "motivation_trigger",
    "attendance_component": "attendance_component_text",
    "performance_component": "performance_component_text",
    "feedback_component": "feedback_component_text",
    "total_score": "total_score_text",
    "fairness_note": "fairness_note",
    "cluster_average_score": "peer_mean_text",
    "fairness_group": "fairness_group",
    "diff_class": "direction",
    "anomaly_text": "anomaly_text",
    "anomaly_class": "anomaly_status",
}
_PLACEHOLDER = re.compile(r"\{([A-Za-z_][A-Za-z0-9_]*)\}")


def template_parts(body: str) -> list[tuple[bool, str]]:
    """Split a template into (is_placeholder, text) parts; only known names are placeholders."""
    parts, pos = [], 0
    for m in _PLACEHOLDER.finditer(body):
        if m.group(1) not in PLACEHOLDERS:
            continue
        if m.start() > pos:
            parts.append((False, body[pos:m.start()]))
        parts.append((True, m.group(1)))
        pos = m.end()
    if pos < len(body):
        parts.append((False, body[pos:]))
    return parts


def html_escape(col: Column) -> Column:
    out = F.replace(col, F.lit("&"), F.lit("&amp;"))
    for ch, ent in (("<", "&lt;"), (">", "&gt;"), ('"', "&quot;"), ("'", "&#x27;")):
        out = F.replace(out, F.lit(ch), F.lit(ent))
    return out


def fill_expression(body: str, channel: str) -> Column:
    pieces = []
    for is_field, text in template_parts(body):
        if is_field:
            value = F.coalesce(F.col(PLACEHOLDERS[text]).cast("string"), F.lit(""))
            pieces.append(html_escape(value) if channel == "html" else value)
        else:
            pieces.append(F.lit(text))
    return F.concat(*pieces) if pieces else F.lit("")


def statements(cards: DataFrame, templates: DataFrame) -> DataFrame:
    """One statement per scorecard and template: (user_id, template_id, locale, channel, statement).

    The templates are configuration, a few rows whatever the number of employees. They become
    one generator over the scorecards, so no join is needed.
    """
    rows = templates.select("template_id", "locale", "channel", "body").orderBy("template_id").collect()
    schema = "user_id string, template_id long, locale string, channel string, statement string"
    if not rows:
        return cards.sparkSession.createDataFrame([], schema)
    structs = [F.struct(F.lit(r["template_id"]).cast("long").alias("template_id"),
                        F.lit(r["locale"]).alias("locale"), F.lit(r["channel"]).alias("channel"),
                        fill_expression(r["body"], r["channel"]).alias("statement"))
               for r in rows]
    return cards.select("user_id", F.inline(F.array(*structs)))
