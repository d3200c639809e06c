"""Reward policy: the features, weights, tiers, thresholds and texts of the scoring rules.

Everything that a reward decision depends on lives in one immutable object, so a team can
run the same jobs under another policy without touching the operators. The defaults are
the published reward rules of the HR reward system this library serves.
"""

from __future__ import annotations

from dataclasses import dataclass, field


@dataclass(frozen=True)
class RewardTier:
    minimum_score: float
    badge: str
    action: str
    bonus: str
    slug: str

    @property
    def badge_asset(self) -> str:
        return f"assets/badge_{self.slug}.png"

    @property
    def certificate_asset(self) -> str:
        return f"assets/certificate_{self.slug}.png"


# The three scored features, in the order that breaks ties and orders flag text.
FEATURES = ("attendance_percent", "project_completion_rate", "peer_feedback_score")

# Monthly attendance history columns, January to April.
HISTORY_COLUMNS = ("attendance_jan", "attendance_feb", "attendance_mar", "attendance_apr")
HISTORY_MONTHS = ("Jan", "Feb", "Mar", "Apr")

# Columns a roster must carry before any work starts, in the order errors name them.
REQUIRED_COLUMNS = FEATURES + HISTORY_COLUMNS

# Identity and pass-through text columns of a roster.
IDENTITY_COLUMNS = ("employee_id", "employee_name", "department", "role")

# Feature weights of the score: attendance 40%, completion 40%, peer feedback 20%.
WEIGHTS = {
    "attendance_percent": 0.40,
    "project_completion_rate": 0.40,
    "peer_feedback_score": 0.20,
}

# Labels used by coaching messages (weakest/strongest metric) and by outlier flags.
COACHING_LABELS = ("attendance", "project completion", "peer feedback")
OUTLIER_LABELS = ("attendance percent", "project completion rate", "peer feedback score")

# Scorecard labels of the three score components.
BREAKDOWN_LABELS = ("Attendance", "Performance", "Peer Feedback")

# Reward tiers in descending order of minimum score; the last one catches everything.
TIERS = (
    RewardTier(90, "Gold Performance Badge", "Annual performance bonus and public recognition",
               "15 percent bonus", "gold"),
    RewardTier(80, "Silver Performance Badge", "Quarterly spot bonus and manager appreciation note",
               "10 percent bonus", "silver"),
    RewardTier(70, "Bronze Performance Badge", "Learning credit and team recognition",
               "5 percent bonus", "bronze"),
    RewardTier(60, "Progress Badge", "Skill-building plan with monthly review",
               "Recognition points", "progress"),
    RewardTier(0, "Coaching Support Badge", "Personalized improvement plan",
               "No bonus yet", "support"),
)
GOLD_BADGE = TIERS[0].badge

# Coaching messages by score band; {weakest} and {strongest} are metric labels.
COACHING_MOMENTUM = ("Keep the momentum: your strongest area is {strongest}. "
                     "Maintain consistency to move toward the next reward tier.")
COACHING_CLOSE = ("You are close to the Bronze tier. Focus on {weakest} this month "
                  "while using your strength in {strongest} to rebuild points.")
COACHING_SUPPORT = ("Motivation trigger: your reward score needs support. Start with "
                    "{weakest}, schedule a manager check-in, and set one weekly target.")
COACHING_MOMENTUM_MIN = 70.0
COACHING_CLOSE_MIN = 60.0

# Rule-based anomaly flags and their texts.
FLAG_TECHNICAL = "Technical issue: high performance with near-zero attendance"
FLAG_LOW_COMPLETION = "Review needed: high attendance but low completion"
FLAG_FEEDBACK_MISMATCH = "Review needed: performance-feedback mismatch"
OUTLIER_PREFIX = "Statistical outlier in "
OUTLIER_Z = 2.25
CLEAR = "Clear"

# Fairness notes, first match wins.
NOTE_PAUSE = "Pause automatic reward until the anomaly is reviewed."
NOTE_ABOVE = "Above peer-group average; strong candidate for recognition."
NOTE_BELOW = "Below peer-group average; use coaching before reward escalation."
NOTE_ALIGNED = "Aligned with peer-group average; reward decision is consistent."
PEER_DELTA = 5.0

# Peer-group names by mean-score rank; ranks past the last reuse the last name.
GROUP_NAMES = (
    "High productivity peer group",
    "Consistent productivity peer group",
    "Growth support peer group",
)
SINGLE_GROUP_NAME = "Single employee review group"

# Default fixed peer-group centres in standardized space, ids 0, 1, 2.
DEFAULT_CENTRES = ((1.0, 1.0, 1.0), (0.0, 0.0, 0.0), (-1.0, -1.0, -1.0))

# The seven departments of the signup form and the roster.
DEPARTMENTS = ("Engineering", "Sales", "HR", "Operations", "Finance", "Marketing", "Customer Success")

# Account and signup rules.
EMAIL_PATTERN = r"^[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+\.[A-Za-z]{2,}$"
EMPLOYEE_ID_PATTERN = r"^[A-Za-z0-9-]{3,20}$"
ERROR_NAME = "Full name must be at least 2 characters."
ERROR_ID = "Employee ID must be 3-20 letters, numbers, or hyphens."
ERROR_EMAIL = "Use a valid email address."
ERROR_DEPARTMENT = "Please select a department."
CONFLICT_EMAIL = "An account already exists for this email."
CONFLICT_ID = "An account already exists for this employee ID."
SIGNUP_OK = "Employee signup successful. Please sign in."
NO_ANOMALY_TEXT = "No anomaly flags for this record"

# Activity sessions end after more than this many idle seconds.
SESSION_IDLE_SECONDS = 45 * 60


@dataclass(frozen=True)
class RewardPolicy:
    """All knobs of the reward pipeline. The defaults are the production rules."""

    weights: dict = field(default_factory=lambda: dict(WEIGHTS))
    tiers: tuple = TIERS
    outlier_z: float = OUTLIER_Z
    peer_delta: float = PEER_DELTA
    n_clusters: int = 3
    kmeans_starts: int = 10
    kmeans_seed: int = 42
    kmeans_max_iter: int = 300


DEFAULT_POLICY = RewardPolicy()

# Attendance trend: least-squares slope (points per month) beyond which a series counts as
# rising or falling.
TREND_SLOPE = 2.0
