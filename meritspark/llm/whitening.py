"""Whitening of embeddings: uncorrelated components of variance one.

Entries are first put on a grid of whole numbers, so that sums over any number of vectors are
exact and do not depend on how the rows are spread. The covariance is summed in tasks and has
only dimensions x dimensions entries. Its eigenvectors start from a fast single-precision
solution. Iterations that consist of matrix products in extended precision (Ogita and Aishima)
then correct them to double precision. Eigenvalues that lie too close to tell apart are solved
again within the small space that their vectors span.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import one_math_thread_per_task, stage
from .vectors import all_finite, common_size, matrix

#: Eigenvalues are told apart if they differ by so many times the error that is left.
CLEAR = 100


@dataclass(frozen=True)
class Whitening:
    """Fitted on `rows` different vectors with per-dimension `sums`: unit eigenvectors of their
    covariance as columns, its eigenvalues in falling order, and the total variance."""

    rows: int
    sums: np.ndarray
    components: np.ndarray
    variances: np.ndarray
    total_variance: float

    def project(self, vectors: np.ndarray) -> np.ndarray:
        """Whitened coordinates; not a number for components without variance."""
        centred = (self.rows * vectors - self.sums) / self.rows
        scale = np.where(self.variances > 0, np.sqrt(self.variances), np.nan)
        return centred @ self.components / scale


def on_grid(embeddings: DataFrame, steps: int = 64, offset: int = 1_000_000) -> DataFrame:
    """`vec_id` and `vector`: each entry as floor(steps * entry) + offset.

    Rows whose embedding is null, holds null or non-finite entries, or has another length than
    most, are left out. Other columns are ignored."""
    entry = lambda x: F.floor(x.cast("double") * F.lit(float(steps))).cast("long") + F.lit(offset)
    usable = embeddings.filter(all_finite(F.col("embedding"))).select(
        "vec_id", F.transform("embedding", entry).alias("vector"))
    stored = stage(usable, "grid-vectors")
    return stored.filter(F.size("vector") == common_size(stored, "vector"))


def _sum_over(vectors: DataFrame, part: Callable[[np.ndarray], np.ndarray], kind: str) -> np.ndarray | None:
    """Sum of the matrices that `part` makes of blocks of rows; None without rows.

    Each task adds up its own. Then every matrix row is summed in a group of its own, which
    holds one line per task."""
    def within(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if batch.num_rows:
                found = part(matrix(batch.column(0)))
                total = found if total is None else total + found
        if total is not None:
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.arange(len(total), dtype=np.int32)), pa.array(list(total))], ["line", "entries"])

    def across(table: pa.Table) -> pa.Table:
        entries = matrix(table["entries"].combine_chunks()).sum(axis=0)
        return pa.table({"line": table["line"][:1], "entries": pa.array([entries])})

    schema = f"line int, entries array<{kind}>"
    lines = vectors.select("vector").mapInArrow(within, schema).groupBy("line").applyInArrow(across, schema).toArrow()
    if not len(lines):
        return None
    return matrix(lines["entries"].combine_chunks())[np.argsort(lines["line"].to_numpy())]


def eigenpairs(symmetric: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues in falling order and unit eigenvectors (columns), right to double precision."""
    exact = np.asarray(symmetric, np.longdouble)
    size = len(exact)
    vectors = np.linalg.eigh(exact.astype(np.float32))[1].astype(np.longdouble)
    least = np.inf
    while True:
        skew = np.eye(size) - vectors.T @ vectors
        turned = vectors.T @ exact @ vectors
        turned = (turned + turned.T) / 2
        values = np.diag(turned) / (1 - np.diag(skew))
        error = np.linalg.norm(turned - np.diag(values)) + np.linalg.norm(exact) * np.linalg.norm(skew)
        # Each correction about doubles the number of right digits until there are no more to gain.
        if not error < least / 2:
            break
        least, best, blur = error, vectors, CLEAR * error
        gaps = values[None, :] - values[:, None]
        near = np.abs(gaps) <= blur
        change = np.where(near, skew / 2, (turned + values * skew) / np.where(near, 1, gaps))
        vectors = vectors + vectors @ change
        order = np.argsort(-values, kind="stable")
        vectors, values = vectors[:, order], values[order]
        for cluster in np.split(np.arange(size), np.flatnonzero(-np.diff(values) > blur) + 1):
            if len(cluster) > 1:
                vectors[:, cluster] = _separated(exact, vectors[:, cluster], values[cluster].mean())
    values = np.einsum("ij,ij->j", best, exact @ best)
    order = np.argsort(-values, kind="stable")
    return values[order].astype(float), best[:, order].astype(float)


def _separated(exact: np.ndarray, basis: np.ndarray, centre: np.longdouble) -> np.ndarray:
    """The eigenvectors within a space whose eigenvalues lie close together.

    With their mean taken off, their differences have as many digits as there are."""
    within = basis.T @ (exact @ basis - centre * basis)
    largest = np.abs(within).max()
    if largest == 0:
        return basis
    turn = np.linalg.eigh((within / largest).astype(float))[1][:, ::-1].astype(np.longdouble)
    turn += turn @ (np.eye(len(turn)) - turn.T @ turn) / 2
    return basis @ turn


def fit(vectors: DataFrame, most_components: int = 16) -> tuple[Whitening | None, DataFrame]:
    """Fit on the different vectors of `vector` (arrays of whole numbers of equal length), each
    counted once. Also returns these vectors. Without any there is no fit."""
    one_math_thread_per_task(vectors.sparkSession)
    distinct = stage(vectors.select("vector").distinct(), "distinct-vectors")
    sums = _sum_over(distinct, lambda x: x.sum(axis=0, keepdims=True), "bigint")
    if sums is None:
        return None, distinct
    rows, sums = distinct.count(), sums[0]
    middle = (2 * sums + rows) // (2 * rows)

    def products(block: np.ndarray) -> np.ndarray:
        near_middle = (block - middle).astype(float)
        return near_middle.T @ near_middle

    # Products of small whole numbers add up without rounding; what the whole middle
    # misses of the true mean is taken off at the end.
    missed = (sums - rows * middle).astype(np.longdouble) / rows
    covariance = _sum_over(distinct, products, "double").astype(np.longdouble) / rows - np.outer(missed, missed)
    values, components = eigenpairs(covariance)
    total = float(np.trace(covariance))
    values = np.where(values > len(values) * np.finfo(float).eps * max(total, 0.0), values, 0.0)
    return Whitening(rows, sums, components[:, :most_components], values[:most_components], total), distinct


def identity_error(distinct: DataFrame, fitted: Whitening) -> float:
    """How far the covariance of the whitened vectors is from the identity, at most, over the
    components that have variance."""
    varying = fitted.variances > 0

    def products(block: np.ndarray) -> np.ndarray:
        whitened = fitted.project(block)[:, varying]
        return np.vstack([whitened.T @ whitened, whitened.sum(axis=0)])

    if not varying.any():
        return 0.0
    *squares, sums = _sum_over(distinct, products, "double") / fitted.rows
    return float(np.abs(squares - np.outer(sums, sums) - np.eye(len(sums))).max())


def whiten(vectors: DataFrame, fitted: Whitening | None) -> DataFrame:
    """`vec_id`, `whitened` (one coordinate per component, null where the component has no
    variance) and `deviation`, the exact sum over dimensions of (rows * entry - sum) squared, null
    if it exceeds a long. One row per input row, repeated ones too."""
    def whitened(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            block = matrix(batch.column(1))
            apart = fitted.rows * block - fitted.sums
            found = fitted.project(block)
            too_large = (apart.astype(float) ** 2).sum(axis=1) >= 2.0 ** 63
            lists = pa.ListArray.from_arrays(
                np.arange(0, found.size + 1, found.shape[1], dtype=np.int32), pa.array(found.ravel(), from_pandas=True))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), lists, pa.array((apart ** 2).sum(axis=1), mask=too_large)],
                ["vec_id", "whitened", "deviation"])

    kept = vectors.select(F.col("vec_id").cast("long"), "vector")
    return kept.mapInArrow(whitened, "vec_id bigint, whitened array<double>, deviation bigint")
