"""Peer groups: k-means centres, nearest-centre assignment, group ranking and comparison.

Only cluster centres and k-row group statistics reach the driver. Assignment is a native
expression over literal centres, and the k-row group table joins back by broadcast, whose
size is bounded by the number of centres.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, replace

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .. import policy
from ..functions.numbers import exact_mean_2places, hundredths, round2, rounded_ratio
from ..policy import DEFAULT_POLICY, RewardPolicy
from ..session import stage
from .anomalies import S_COLUMNS

S_COLS = tuple(S_COLUMNS[c] for c in policy.FEATURES)


@dataclass(frozen=True)
class PeerModel:
    """Fitted or given centres in standardized space, with member counts and total cost."""

    centres: tuple  # ((x, y, z), ...) indexed by cluster id
    members: tuple = ()
    cost: float | None = None


def squared_distance(centre) -> Column:
    total = None
    for col, value in zip(S_COLS, centre):
        diff = F.col(col) - F.lit(float(value))
        term = diff * diff
        total = term if total is None else total + term
    return total


def assign_centres(df: DataFrame, centres) -> DataFrame:
    """Nearest centre by squared Euclidean distance, ties to the lowest id.

    Adds fairness_cluster (int) and distance (double). Needs the s_* columns. Each centre's
    distance is a column of its own, the minimum is `least`, and the id is the first centre
    reaching it, so the choice is plain arithmetic and comparisons.
    """
    dists = {f"_d{i}": squared_distance(c) for i, c in enumerate(centres)}
    names = list(dists)
    nearest = F.least(*[F.col(n) for n in names]) if len(names) > 1 else F.col(names[0])
    out = df.withColumns(dists).withColumn("distance", nearest)
    cluster = None
    for i, name in enumerate(names):
        cond = F.col(name) == F.col("distance")
        cluster = F.when(cond, F.lit(i)) if cluster is None else cluster.when(cond, F.lit(i))
    return out.withColumn("fairness_cluster", cluster.cast("int")).drop(*names)


def group_name(rank: Column) -> Column:
    names = F.array(*[F.lit(n) for n in policy.GROUP_NAMES])
    return F.element_at(names, F.least(rank, F.lit(len(policy.GROUP_NAMES))))


def cluster_table(assigned: DataFrame) -> DataFrame:
    """One row per non-empty group: counts, sums and means, rank and name.

    The mean score is taken from exact hundredth sums, so it does not depend on partitioning.
    The ranking window runs over at most k rows.
    """
    A, C, FB = policy.FEATURES
    agg = assigned.groupBy("fairness_cluster").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count("employee_id").alias("employees"),
        F.sum(hundredths(F.col("total_score"))).alias("score_hundredths"),
        F.avg(A).alias("mean_attendance"),
        F.avg(C).alias("mean_completion"),
        F.avg(FB).alias("mean_feedback"),
        F.count_if(F.col("needs_manager_review")).alias("review_cases"),
    )
    mean_score = F.col("score_hundredths") / F.col("lines") / 100.0
    rank = F.row_number().over(Window.orderBy(F.col("mean_score").desc(), F.col("fairness_cluster")))
    return (agg.withColumn("mean_score", mean_score)
            .withColumn("cluster_rank", rank.cast("int"))
            .withColumn("fairness_group", group_name(F.col("cluster_rank")))
            .withColumn("cluster_average_hundredths",
                        rounded_ratio(F.col("score_hundredths"), F.col("lines")))
            .withColumn("cluster_average_score", exact_mean_2places(F.col("score_hundredths"), F.col("lines"))))


def with_peer_comparison(assigned: DataFrame, clusters: DataFrame,
                         rules: RewardPolicy = DEFAULT_POLICY) -> DataFrame:
    """Attach group name, 2-place group mean, exact delta and fairness note to every line."""
    small = F.broadcast(clusters.select("fairness_cluster", "fairness_group", "cluster_average_score",
                                        "cluster_average_hundredths"))
    joined = assigned.join(small, "fairness_cluster", "left")
    delta = ((hundredths(F.col("total_score")) - F.col("cluster_average_hundredths")) / 100.0)
    return (joined.withColumn("score_vs_peer_group", delta)
            .withColumn("fairness_note", fairness_note(F.col("needs_manager_review"),
                                                       F.col("score_vs_peer_group"), rules))
            .drop("cluster_average_hundredths"))


def fairness_note(needs_review: Column, delta: Column, rules: RewardPolicy = DEFAULT_POLICY) -> Column:
    return (F.when(needs_review, F.lit(policy.NOTE_PAUSE))
            .when(delta >= F.lit(rules.peer_delta), F.lit(policy.NOTE_ABOVE))
            .when(delta <= F.lit(-rules.peer_delta), F.lit(policy.NOTE_BELOW))
            .otherwise(F.lit(policy.NOTE_ALIGNED)))


def cluster_summary(clusters: DataFrame) -> DataFrame:
    """Per group: size, rounded means and review cases; best group first."""
    return (clusters.select(
        "fairness_cluster", "fairness_group", "employees",
        F.col("cluster_average_score").alias("average_score"),
        round2(F.col("mean_attendance")).alias("average_attendance"),
        round2(F.col("mean_completion")).alias("average_completion"),
        round2(F.col("mean_feedback")).alias("average_feedback"),
        "review_cases",
        F.col("cluster_rank").alias("position"))
        .orderBy("position"))


def single_group(df: DataFrame) -> DataFrame:
    """Fewer than two lines: every line in group 0 with the single-employee group name."""
    return df.withColumns({"fairness_cluster": F.lit(0).cast("int"),
                           "fairness_group": F.lit(policy.SINGLE_GROUP_NAME)})


def _weighted(points: DataFrame) -> DataFrame:
    """Each different point once, with the number of `lines` there.

    They are stored, so that every pass over them has as many tasks as their size calls for."""
    return stage(points.groupBy(*S_COLS).agg(F.count(F.lit(1)).alias("lines")), "peer-points")


def fit_kmeans(points: DataFrame, rules: RewardPolicy = DEFAULT_POLICY) -> PeerModel | None:
    """Best of several k-means starts on the standardized features of the whole roster.

    Every row of `points` (which must carry the s_* columns) is a point, repeated lines
    included: equal points are fitted as one with their number as weight. The starts share one
    persisted vector column and run together; the one with the lowest total squared distance is
    settled so that its centres are the means of their members. Returns None when there are
    fewer than two points.
    """
    coordinates = _with_vectors(_weighted(points)).persist()
    try:
        return _best_fit(coordinates, rules)
    finally:
        coordinates.unpersist()


def _with_vectors(points: DataFrame) -> DataFrame:
    return points.select(*S_COLS, "lines", array_to_vector(F.array(*S_COLS)).alias("features"))


def _best_fit(coordinates: DataFrame, rules: RewardPolicy) -> PeerModel | None:
    size = coordinates.agg(F.sum("lines").alias("lines"), F.count(F.lit(1)).alias("points")).first()
    if (size.lines or 0) < 2:
        return None
    k = min(rules.n_clusters, size.lines)
    if size.points <= k:  # Each point is a group of its own.
        return settle_centres(coordinates, sorted(map(tuple, coordinates.select(*S_COLS).collect())), k)
    if k == 1:
        return settle_centres(coordinates, [(0.0, 0.0, 0.0)], k)

    def start(number: int):
        return KMeans(k=k, seed=rules.kmeans_seed + number, maxIter=rules.kmeans_max_iter,
                      weightCol="lines").fit(coordinates)

    with ThreadPoolExecutor(rules.kmeans_starts) as pool:
        best = min(pool.map(start, range(rules.kmeans_starts)), key=lambda m: m.summary.trainingCost)
    return settle_centres(coordinates, [tuple(map(float, c)) for c in best.clusterCenters()], k)


def settle_centres(points: DataFrame, centres, k: int, tolerance: float = 1e-10, max_steps: int = 1000) -> PeerModel:
    """Move centres to the mean of the lines nearest to them until none moves further than
    `tolerance`. A group that is empty, while there are fewer than k, starts anew at the line
    farthest from its centre. Centres that never settle are an error."""
    for _ in range(max_steps):
        groups = (assign_centres(points.select(*S_COLS, "lines"), centres).groupBy("fairness_cluster")
                  .agg(F.sum("lines").alias("members"), F.sum(F.col("distance") * F.col("lines")).alias("cost"),
                       F.max("distance").alias("farthest"), F.max_by(F.struct(*S_COLS), "distance").alias("line"),
                       *[(F.sum(F.col(c) * F.col("lines")) / F.sum("lines")).alias(c) for c in S_COLS])
                  .orderBy("fairness_cluster").collect())
        means = [tuple(r[c] for c in S_COLS) for r in groups]
        if len(groups) < k:
            far = max(groups, key=lambda r: r["farthest"])
            if far["farthest"] > 0:
                centres = [*means, tuple(far["line"])]
                continue
        if len(groups) == len(centres) and all(
                abs(a - b) <= tolerance for mean, c in zip(means, centres) for a, b in zip(mean, c)):
            return PeerModel(tuple(map(tuple, centres)), tuple(r["members"] for r in groups),
                             float(sum(r["cost"] for r in groups)))
        centres = means
    raise RuntimeError(f"peer-group centres did not settle in {max_steps} steps")


def mean_separation(points: DataFrame, centres) -> float:
    """How clearly lines belong to their group, from 0 to 1: the mean over all lines of how much
    nearer the nearest centre is than the second-nearest, as a share of the latter."""
    nearest = F.array_sort(F.array(*[F.sqrt(squared_distance(c)) for c in centres]))
    first, second = F.get(nearest, F.lit(0)), F.get(nearest, F.lit(1))
    return points.select(F.sum((second - first) / second * F.col("lines")) / F.sum("lines")).first()[0]


def compare_group_counts(points: DataFrame, counts: range = range(2, 9), rules: RewardPolicy = DEFAULT_POLICY
                         ) -> dict[int, tuple[PeerModel, float]]:
    """For each number of groups up to that of different points, the fitted model and its
    separation. More groups never fit worse: where all starts did, the groups of the model
    before are kept and one more is split off. All numbers of groups are fitted side by side, since a
    single fit is a chain of short jobs that leaves most of a cluster idle."""
    points = _with_vectors(_weighted(points)).persist()
    try:
        different = points.limit(max(counts)).count()
        possible = [k for k in counts if k <= different]
        with ThreadPoolExecutor(len(counts)) as pool:
            fitted = list(pool.map(lambda k: _best_fit(points, replace(rules, n_clusters=k)), possible))
        models, before = {}, None
        for k, model in zip(possible, fitted):
            if before and model.cost > before.cost:
                model = settle_centres(points, before.centres, k)
            models[k], before = (model, mean_separation(points, model.centres)), model
        return models
    finally:
        points.unpersist()
