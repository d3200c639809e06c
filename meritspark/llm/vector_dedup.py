"""Near-duplicate embeddings, linked by cosine and found through a flat proximity graph.

Equal vectors are searched for once. Centres from a bounded sample cut the space into cells, and
every vector joins its few nearest ones, so cells overlap. Each cell's task builds a graph in
which a vector's edges lead to near vectors in different directions (robust pruning), so a greedy
walk from the middle reaches any place in few steps. The edges that a vector has in all of its
cells are joined into one list. The search walks this graph towards every vector and, once there,
spreads over all neighbours that are similar enough. Their cosines are computed in double precision.

An audit compares a sample of vectors with all others. Where the search misses too many, it is
repeated with more overlap.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..operators.components import component_roots
from ..session import one_math_thread_per_task, stage
from .text import bind
from .vectors import all_finite, common_size, matrix

#: Vectors that a cell should hold, and the most that one task builds a graph of.
CELL_ROWS, BLOCK_ROWS = 4096, 16384
MOST_CELLS = 1 << 14
#: Edges of a vector in a cell, and how many of the best candidates a walk keeps in view.
DEGREE, VIEW = 24, 32
#: A neighbour makes another needless if it is so many times nearer to it than the vector itself.
SPREAD = 1.2
#: Walks that go in step, and steps of the spreading search that are taken at once.
IN_STEP, STEPS_AT_ONCE = 512, 8192
#: Room for single precision when candidates are gathered for the exact comparison.
ROUNDING = 1e-5


def _distinct_vectors(embeddings: DataFrame) -> DataFrame:
    """`node`, `unit` (the vector at length one), `first_id` and `copies` of each different vector
    that can be compared."""
    usable = embeddings.filter(all_finite(F.col("embedding")))
    size = common_size(usable, "embedding")
    wide = F.transform("embedding", lambda x: x.cast("double"))
    kept = usable.filter(F.size("embedding") == size).select("vec_id", wide.alias("vector"))
    same = kept.groupBy("vector").agg(F.min("vec_id").alias("first_id"), F.count(F.lit(1)).alias("copies"))
    # Scaling by the largest entry first keeps tiny and huge vectors from vanishing or overflowing.
    largest = F.array_max(F.transform("vector", F.abs))
    scaled = F.transform("vector", lambda x: x / F.col("largest"))
    length = F.sqrt(F.aggregate("scaled", F.lit(0.0), lambda total, x: total + x * x))
    # Without `bind`, the length would be computed again for each entry.
    unit = bind(F.col("length"), lambda length: F.transform("scaled", lambda x: x / length))
    return stage(same.withColumn("largest", largest).filter("largest > 0").withColumn("scaled", scaled)
                 .withColumn("length", length).select(
                     F.monotonically_increasing_id().alias("node"), "vector", "first_id", "copies",
                     unit.alias("unit")), "distinct-embeddings")


def _centres(nodes: DataFrame, cells: int, rounds: int = 5, per_cell: int = 32) -> np.ndarray:
    """Centres of cells, settled on a sample of `per_cell` vectors for each, chosen by hash."""
    sample = matrix(nodes.select("unit").orderBy(F.xxhash64("vector")).limit(cells * per_cell)
                    .toArrow()["unit"].combine_chunks()).astype(np.float32)
    centres = sample[:cells].copy()
    for _ in range(rounds):
        nearest = np.concatenate([(part @ centres.T).argmax(axis=1) for part in np.array_split(
            sample, 1 + len(sample) // 4096)])
        for cell in range(len(centres)):
            members = sample[nearest == cell]
            if len(members):
                middle = members.sum(axis=0)
                centres[cell] = middle / max(np.linalg.norm(middle), 1e-12)
    return centres


def _assigned(nodes: DataFrame, centres: np.ndarray, overlap: int) -> DataFrame:
    """Each vector with its `cells`, the nearest ones, in ascending order."""
    shared = nodes.sparkSession.sparkContext.broadcast(centres)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                near = matrix(batch.column(2)).astype(np.float32) @ shared.value.T
                cells = np.sort(np.argpartition(-near, overlap - 1, axis=1)[:, :overlap], axis=1).astype(np.int32)
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(list(cells))], [*batch.schema.names, "cells"])

    return stage(nodes.select("node", "copies", "unit").mapInArrow(
        assign, "node bigint, copies bigint, unit array<double>, cells array<int>"), "cell-members")


class Graph:
    """A proximity graph over the rows of `vectors` (of length one). Unused edges lead back."""

    def __init__(self, vectors: np.ndarray, edges: np.ndarray | None = None):
        self.vectors = vectors.astype(np.float32)
        self.edges = np.repeat(np.arange(len(vectors))[:, None], DEGREE, axis=1) if edges is None else edges
        self.middle = int((self.vectors @ self.vectors.mean(axis=0)).argmax())

    @classmethod
    def build(cls, vectors: np.ndarray) -> Graph:
        """Adds vectors in batches that double the graph, each linked by what its walk came across."""
        graph = cls(vectors)
        order = np.random.default_rng(len(vectors)).permutation(len(vectors))
        order = np.concatenate(([graph.middle], order[order != graph.middle]))
        done = 1
        while done < len(order):
            rows = order[done:done + min(done, IN_STEP)]
            seen, _ = graph.walk(graph.vectors[rows])
            # Vectors that come together can't meet on their walks.
            close = graph.vectors[rows] @ graph.vectors[rows].T
            together = rows[np.argpartition(-close, min(8, len(rows) - 1), axis=1)[:, :9]]
            graph.link(rows, np.hstack([seen, together]))
            done += len(rows)
        return graph

    def walk(self, targets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Greedy walks from the middle towards each target: the VIEW best vectors that each came
        across, and their similarities."""
        count, size = len(targets), len(self.vectors)
        view = np.full((count, VIEW), self.middle)
        worth = np.full((count, VIEW), -2, np.float32)
        worth[:, 0] = targets @ self.vectors[self.middle]
        # Similarities of what is in view and hasn't been visited.
        ahead = worth.copy()
        known = np.zeros(count * size, bool)
        known[np.arange(count) * size + self.middle] = True
        while True:
            at = ahead.argmax(axis=1)
            going = np.flatnonzero(ahead[np.arange(count), at] > -2)
            if not len(going):
                return view, worth
            ahead[going, at[going]] = -2
            near = self.edges.take(view[going, at[going]], axis=0)
            place = near + going[:, None] * size
            new = ~known.take(place)
            known[place] = True
            similar = np.einsum("qed,qd->qe", self.vectors.take(near, axis=0), targets.take(going, axis=0))
            similar = np.where(new, similar, np.float32(-2))
            worths = np.hstack([worth[going], similar])
            best = np.argpartition(-worths, VIEW - 1, axis=1)[:, :VIEW]
            best += np.arange(len(going))[:, None] * worths.shape[1]
            worth[going] = worths.take(best)
            view[going] = np.hstack([view[going], near]).take(best)
            ahead[going] = np.hstack([ahead[going], similar]).take(best)

    def link(self, rows: np.ndarray, candidates: np.ndarray) -> None:
        """Edges from `rows` to the best of their candidates, and back."""
        self.edges[rows] = self.pruned(rows, candidates)
        ends, begins = self.edges[rows].ravel(), np.repeat(rows, DEGREE)
        real = ends != begins
        ends, begins = ends[real], begins[real]
        order = np.lexsort((-np.einsum("ed,ed->e", self.vectors[ends], self.vectors[begins]), ends))
        ends, begins = ends[order], begins[order]
        back, first, at = np.unique(ends, return_index=True, return_inverse=True)
        place = np.arange(len(ends)) - first[at]
        offered = np.repeat(back[:, None], DEGREE, axis=1)
        kept = place < DEGREE
        offered[at[kept], place[kept]] = begins[kept]
        self.edges[back] = self.pruned(back, np.hstack([self.edges[back], offered]))

    def pruned(self, rows: np.ndarray, candidates: np.ndarray) -> np.ndarray:
        """Up to DEGREE candidates for each row, nearest first, without those that another one
        chosen before makes needless."""
        chosen = np.repeat(rows[:, None], DEGREE, axis=1)
        for at in range(0, len(rows), 256):
            part = slice(at, at + 256)
            own, offered = self.vectors[rows[part]], candidates[part]
            near = np.einsum("qcd,qd->qc", self.vectors[offered], own)
            order = np.argsort(-near, axis=1)
            offered, away = np.take_along_axis(offered, order, axis=1), 1 - np.take_along_axis(near, order, axis=1)
            among = self.vectors[offered]
            between = SPREAD ** 2 * (1 - among @ among.transpose(0, 2, 1))
            left = offered != rows[part][:, None]
            row = np.arange(len(offered))
            for edge in range(DEGREE):
                first = left.argmax(axis=1)
                some = left[row, first]
                if not some.any():
                    break
                chosen[part][some, edge] = offered[some, first[some]]
                left &= between[row, first] > away
                left &= offered != offered[row, first][:, None]
        return chosen

    def within(self, targets: np.ndarray, least: float) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """(target, row) pairs at least so similar: from where each walk ends, the search spreads
        over all rows that are similar enough."""
        view, worth = self.walk(targets)
        size = len(self.vectors)
        known = np.zeros(len(targets) * size, bool)
        target, at = np.nonzero(worth >= least)
        front = np.unique(target * size + view[target, at])
        known[front] = True
        while len(front):
            now, front = front[:STEPS_AT_ONCE], front[STEPS_AT_ONCE:]
            target, row = np.divmod(now, size)
            yield target, row
            reached = np.unique((target[:, None] * size + self.edges[row]).ravel())
            reached = reached[~known[reached]]
            known[reached] = True
            target, row = np.divmod(reached, size)
            similar = np.einsum("pd,pd->p", self.vectors[row], targets[target])
            front = np.concatenate([front, reached[similar >= least]])


def _blocks(members: DataFrame) -> DataFrame:
    """Members by `cell` and `block`. Cells that are too large for one task are cut into blocks
    by a hash; `blocks` is their number."""
    placed = members.withColumn("cell", F.explode("cells"))
    counts = placed.groupBy("cell").agg((1 + F.floor(F.count(F.lit(1)) / BLOCK_ROWS)).cast("int").alias("blocks"))
    # One row per cell, of which there are at most MOST_CELLS.
    return placed.join(F.broadcast(stage(counts, "cell-blocks")), "cell").withColumn(
        "block", F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int"))


def _build(table: pa.Table) -> pa.Table:
    """The edges of each vector in the graph of one block."""
    nodes = table["node"].to_numpy()
    graph = Graph.build(matrix(table["unit"].combine_chunks()))
    return pa.table({"node": nodes, "edges": pa.array(list(nodes[graph.edges]))})


def _smallest_linked(roots: np.ndarray, one: np.ndarray, other: np.ndarray) -> np.ndarray:
    """Roots of rows after linking pairs; each root is the smallest row of its group."""
    while True:
        low = np.minimum(roots[one], roots[other])
        before = roots.copy()
        for side in (one, other):
            np.minimum.at(roots, before[side], low)
        while not np.array_equal(roots, roots[roots]):
            roots = roots[roots]
        if np.array_equal(roots, before):
            return roots


def _searcher(least: float):
    """Searches one block for the vectors of one block of the same cell. A pair counts only in
    the first cell that both vectors share."""
    def search(table: pa.Table) -> pa.Table:
        nodes, cell = table["node"].to_numpy(), table["cell"][0].as_py()
        order = np.argsort(nodes, kind="stable")
        table, nodes = table.take(pa.array(order)), nodes[order]
        exact, cells = (matrix(table[name].combine_chunks()) for name in ("unit", "cells"))
        copies = table["copies"].to_numpy()
        held = np.flatnonzero(table["held"].to_numpy(zero_copy_only=False))
        asked = np.flatnonzero(table["asked"].to_numpy(zero_copy_only=False))
        links, roots = np.zeros(len(nodes), np.int64), np.arange(len(nodes))
        if len(held) and len(asked):
            # Edges to vectors outside this block lead back to where they start.
            lists = table["edges"].combine_chunks().take(pa.array(held))
            widths = lists.value_lengths().to_numpy()
            ends = lists.flatten().to_numpy()
            at = np.minimum(np.searchsorted(nodes[held], ends), len(held) - 1)
            row = np.repeat(np.arange(len(held)), widths)
            edges = np.repeat(np.arange(len(held))[:, None], widths.max(), axis=1)
            edges[row, np.arange(len(ends)) - np.repeat(np.cumsum(widths) - widths, widths)] = np.where(
                nodes[held][at] == ends, at, row)
            graph = Graph(exact[held], edges)
            for begin in range(0, len(asked), IN_STEP):
                rows = asked[begin:begin + IN_STEP]
                for target, found in graph.within(exact[rows].astype(np.float32), least - ROUNDING):
                    one, other = rows[target], held[found]
                    true = (np.einsum("pd,pd->p", exact[one], exact[other]) >= least) & (one != other)
                    one, other = one[true], other[true]
                    roots = _smallest_linked(roots, one, other)
                    shared = (cells[one][:, :, None] == cells[other][:, None, :]).any(axis=2)
                    first = cells[one][np.arange(len(one)), shared.argmax(axis=1)] == cell
                    np.add.at(links, one[first], copies[other[first]])
        told = (links > 0) | (roots != np.arange(len(nodes)))
        return pa.table({"node": nodes[told], "links": links[told], "root": nodes[roots[told]]})

    return search


def _found_links(members: DataFrame, least: float) -> DataFrame:
    """For each vector and task that found others near it: the copies linked there (`links`), and
    the smallest node it is connected to (`root`)."""
    placed = _blocks(members)
    lists = stage(placed.groupBy("cell", "block").applyInArrow(_build, "node bigint, edges array<bigint>"), "graph-edges")
    joined = lists.groupBy("node").agg(F.array_distinct(F.flatten(F.collect_list("edges"))).alias("edges"))
    # With one block a vector is held and asked for in the same task. With more, every block
    # of askers meets every block of held vectors.
    others = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other")
    walked = placed.join(joined, "node").select("*", others)
    held = walked.select("*", F.col("block").alias("here"), F.col("other").alias("from"), F.lit(True).alias("held"),
                         (F.col("block") == F.col("other")).alias("asked"))
    asked = walked.filter("block <> other").select("*", F.col("other").alias("here"), F.col("block").alias("from"),
                                                   F.lit(False).alias("held"), F.lit(True).alias("asked"))
    columns = ["cell", "node", "copies", "unit", "cells", "edges", "here", "from", "held", "asked"]
    return stage(held.select(columns).unionByName(asked.select(columns)).groupBy("cell", "here", "from").applyInArrow(
        _searcher(least), "node bigint, links bigint, root bigint"), "found-links")


def audit(nodes: DataFrame, found: DataFrame, least: float, sample: int = 512) -> float:
    """The share of links that were found, over `sample` vectors compared with all others."""
    asked = nodes.select("node", "unit").orderBy(F.xxhash64("vector", F.lit(1))).limit(sample).toArrow()
    shared = nodes.sparkSession.sparkContext.broadcast(
        (asked["node"].to_numpy(), matrix(asked["unit"].combine_chunks())))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, units = shared.value
        links = np.zeros(len(ids), np.int64)
        for batch in batches:
            if batch.num_rows:
                near = (matrix(batch.column(1)) @ units.T >= least) & (batch.column(0).to_numpy()[:, None] != ids)
                links += batch.column(2).to_numpy() @ near
        yield pa.RecordBatch.from_arrays([pa.array(ids), pa.array(links)], ["node", "true_links"])

    true = nodes.select("node", "unit", "copies").mapInArrow(compare, "node bigint, true_links bigint").groupBy(
        "node").agg(F.sum("true_links").alias("true_links"))
    seen = found.groupBy("node").agg(F.sum("links").alias("links"))
    total, hits = true.join(seen, "node", "left").agg(
        F.sum("true_links"), F.sum(F.least("true_links", F.coalesce("links", F.lit(0))))).first()
    return hits / total if total else 1.0


def linked_embeddings(embeddings: DataFrame, least: float = 0.95, recall: float = 0.98) -> DataFrame:
    """`vec_id`, `n_links` (other rows whose cosine is at least `least`), `component_id` (the smallest
    vec_id that links reach, itself included) and `kept` (the two are equal), one row per input row.

    Equal vectors link with each other. Vectors that are null, zero, hold null or non-finite
    entries or have another length than most link with nothing. A null vec_id never names a
    component that has another id. Other columns are ignored.
    """
    one_math_thread_per_task(embeddings.sparkSession)
    rows = embeddings.select("vec_id", "embedding")
    nodes = _distinct_vectors(rows)
    cells = min(1 + nodes.count() // CELL_ROWS, MOST_CELLS)
    centres = _centres(nodes, cells) if nodes.take(1) else None
    found, overlap = None, min(2, cells)
    while centres is not None:
        found = _found_links(_assigned(nodes, centres, overlap), least)
        if overlap == cells or audit(nodes, found, least) >= recall:
            break
        overlap = min(2 * overlap, cells)
    if found is None:
        found = nodes.select("node", F.lit(0).cast("long").alias("links"), F.col("node").alias("root"))
    roots = component_roots(found.select(F.col("node").alias("a"), F.col("root").alias("b")))
    links = found.groupBy("node").agg(F.sum("links").alias("links"))
    rooted = stage(nodes.join(links, "node", "left").join(roots.withColumnRenamed("root", "top"), "node", "left").select(
        "vector", "first_id", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        F.coalesce("top", "node").alias("top")), "rooted-embeddings")
    named = rooted.join(rooted.groupBy("top").agg(F.min("first_id").alias("component_id")), "top")
    known = F.transform("embedding", lambda x: x.cast("double"))
    # Sorting by a hash first rarely has to compare whole vectors.
    key = F.xxhash64("vector").alias("hash")
    return rows.withColumn("vector", known).select("*", key).join(
        named.select("vector", key, "n_links", "component_id"), ["hash", "vector"], "left").select(
        F.col("vec_id").cast("long"), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        F.coalesce("component_id", "vec_id").cast("long").alias("component_id")).withColumn(
        "kept", F.col("vec_id").eqNullSafe(F.col("component_id")))
