"""Operators on embeddings and ranked search against plain Python. All rows are made up for the test."""

import collections
import math
import re

import numpy as np
import pytest

from meritspark.llm import lexical_search, queries, vector_dedup, whitening
from meritspark.session import new_output_path

VECTORS = "vec_id long, embedding array<float>, label int, vector string, whitened string"


def with_extras(rows):
    return [(vec_id, vector, 1, "v", "w") for vec_id, vector in rows]


def write_tables(spark, **tables):
    path = new_output_path(spark, "test-tables")
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).repartition(3).write.parquet(f"{path}/{name}.parquet")
    return path


def test_whitened_embeddings_match_numpy(spark):
    rng = np.random.default_rng(3)
    plain = (rng.normal(0, 0.4, (300, 6)) @ rng.normal(0, 1, (6, 6))).astype(np.float32)
    rows = [(i, v.tolist()) for i, v in enumerate(plain)]
    odd = [(400, None), (401, [1.0, None] * 3), (402, [float("nan")] * 6), (403, [float("inf")] * 6), (404, [1.0])]
    repeated = [(500 + i, plain[0].tolist()) for i in range(40)] + [(None, plain[1].tolist())]
    folder = write_tables(spark, embeddings=(with_extras(rows + odd + repeated), VECTORS))
    got = queries.whitened_embeddings(spark, folder).collect()
    assert len(got) == 6 * 341 and {r.n for r in got} == {300}

    grid = np.floor(64 * plain.astype(float)).astype(np.int64) + 1_000_000
    sums = grid.sum(axis=0)
    values, vectors = np.linalg.eigh(np.cov(grid.T, bias=True))
    values, vectors = values[::-1], vectors[:, ::-1]
    want = (grid - sums / 300) @ vectors / np.sqrt(values)
    found = np.full((300, 6), np.nan)
    for r in got:
        if r.vec_id is not None and r.vec_id < 300:
            found[r.vec_id, r.component - 1] = r.whitened
            assert r.deviation == sum((300 * int(x) - int(s)) ** 2 for x, s in zip(grid[r.vec_id], sums))
        assert math.isclose(r.explained, values[r.component - 1] / values.sum(), rel_tol=1e-9)
        assert r.identity_error < 1e-9
    assert np.allclose(found * np.sign(found[0]), want * np.sign(want[0]), atol=1e-7)


def test_whitening_without_rows_or_variance(spark):
    one = write_tables(spark, embeddings=(with_extras([(1, [0.5, 0.25]), (2, [0.5, 0.25])]), VECTORS))
    got = queries.whitened_embeddings(spark, one).collect()
    assert [(r.deviation, r.whitened, r.explained, r.identity_error) for r in got] == [(0, None, 0.0, 0.0)] * 4
    none = write_tables(spark, embeddings=(with_extras([(1, None)]), VECTORS))
    assert queries.whitened_embeddings(spark, none).collect() == []


@pytest.mark.parametrize("gap", [0.0, 1e-13, 1e-9, 1e-5])
def test_eigenvectors_of_clustered_eigenvalues(gap):
    rng = np.random.default_rng(4)
    basis = np.linalg.qr(rng.normal(size=(40, 40)))[0].astype(np.longdouble)
    for _ in range(3):
        basis += basis @ (np.eye(40) - basis.T @ basis) / 2
    values = np.array([5.0] + [3 + gap * i for i in range(9)] + list(np.linspace(0.1, 2, 30)), np.longdouble)
    matrix = basis * values @ basis.T
    got, vectors = whitening.eigenpairs(matrix)
    assert np.all(np.diff(got) <= 0) and np.allclose(got, np.sort(values)[::-1].astype(float), rtol=1e-15, atol=1e-15)
    assert np.abs(vectors.T @ vectors - np.eye(40)).max() < 1e-15
    # Separate eigenvalues have one vector each; how exact it can be depends on the gap.
    if gap >= 1e-9:
        same = np.abs((vectors.T @ basis).astype(float))
        assert np.allclose(same.max(axis=0), 1, atol=1e-12)


def near_groups(rng, sizes, noise):
    """Vectors in groups of near copies of one each."""
    parts = [rng.normal(size=16) + noise * rng.normal(size=(size, 16)) for size in sizes]
    return np.vstack(parts).astype(np.float32)


@pytest.mark.parametrize("cell_rows, block_rows", [(4096, 16384), (60, 16384), (200, 70)])
def test_linked_embeddings_match_brute_force(spark, monkeypatch, cell_rows, block_rows):
    monkeypatch.setattr(vector_dedup, "CELL_ROWS", cell_rows)
    monkeypatch.setattr(vector_dedup, "BLOCK_ROWS", block_rows)
    plain = near_groups(np.random.default_rng(6), [1] * 150 + [2] * 30 + [5] * 10 + [120], 0.2)
    rows = [(i, v.tolist()) for i, v in enumerate(plain)]
    rows += [(1000 + i, plain[7].tolist()) for i in range(60)] + [(900, (plain[8] * 1e-3).tolist())]
    unlinked = [(2000, None), (2001, [0.0] * 16), (2002, [1.0, None] * 8), (2003, [float("nan")] * 16), (2004, [1.0])]
    docs = spark.createDataFrame(with_extras(rows + unlinked), VECTORS).repartition(3)
    got = {r.vec_id: r for r in vector_dedup.linked_embeddings(docs, recall=0.99).collect()}
    assert len(got) == len(rows) + len(unlinked)
    assert all(got[i].n_links == 0 and got[i].component_id == i and got[i].kept for i, _ in unlinked)

    ids, vectors = [i for i, _ in rows], np.array([v for _, v in rows], float)
    vectors /= np.linalg.norm(vectors, axis=1)[:, None]
    near = vectors @ vectors.T >= 0.95
    want = near.sum(axis=1) - 1
    found = np.array([got[i].n_links for i in ids])
    assert np.all(found <= want) and found.sum() >= 0.97 * want.sum()
    root = {i: i for i in ids}
    for _ in range(8):
        for at, i in enumerate(ids):
            root[i] = min(root[ids[other]] for other in np.flatnonzero(near[at]))
    assert np.mean([got[i].component_id == root[i] for i in ids]) > 0.97
    assert all(r.kept == (r.vec_id == r.component_id) for r in got.values())


def test_linked_embeddings_without_usable_rows(spark):
    rows = spark.createDataFrame(with_extras([(1, None), (None, None), (2, [])]), VECTORS)
    assert sorted((str(r.vec_id), r.n_links, r.kept) for r in vector_dedup.linked_embeddings(rows).collect()) == [
        ("1", 0, True), ("2", 0, True), ("None", 0, True)]
    assert vector_dedup.linked_embeddings(rows.limit(0)).count() == 0
    same = spark.createDataFrame(with_extras([(None, [1.0, 2.0]), (5, [1.0, 2.0])]), VECTORS)
    assert {(r.n_links, r.component_id) for r in vector_dedup.linked_embeddings(same).collect()} == {(1, 5)}


def scored(texts, items, most):
    """Every document's score for every item, one term at a time."""
    def split(text):
        return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))

    bags = [(doc_id, collections.Counter(split(text))) for doc_id, text in texts]
    count, total = sum(bool(bag) for _, bag in bags), sum(bag.total() for _, bag in bags)
    holders = collections.Counter(term for _, bag in bags for term in bag)
    result = []
    for item_id, text in items:
        scores = []
        for doc_id, bag in bags:
            score = 0
            for term in split(text):
                if bag[term]:
                    weight = math.floor(1000 * math.log((2 * count + 2) / (2 * holders[term] + 1)))
                    length = 100 - 25 + 25 * bag.total() * count // total
                    score += weight * (10 ** 9 * bag[term] // (1000 * bag[term] + 12 * length))
            if score > 0:
                scores.append((-score, doc_id is None, doc_id))
        result += [(item_id, rank, doc_id, -score)
                   for rank, (score, _, doc_id) in enumerate(sorted(scores, key=lambda s: s[:2] + (s[2] or 0,))[:most], 1)]
    return sorted(result, key=str)


@pytest.mark.parametrize("block", [7, 64, 8192])
def test_ranking_matches_brute_force(spark, monkeypatch, block):
    rng = np.random.default_rng(5)
    vocabulary = [f"Term{i}" for i in range(60)] + ["ÄRGER", "naïve", "l'été", "日本", "x-y", "ß"]
    chances = 1 / np.arange(1, len(vocabulary) + 1)
    texts = [(i, " ".join(rng.choice(vocabulary, rng.integers(1, 60), p=chances / chances.sum()))) for i in range(400)]
    texts += [(1000 + i, texts[3][1]) for i in range(50)] + [(3, texts[3][1])] * 2
    texts += [(2000, None), (2001, ""), (2002, "?!"), (None, texts[3][1]), (2003, "term1 " * 20_000)]
    items = [(i, " ".join(rng.choice(vocabulary, 12))) for i in range(8)] + [
        (8, texts[3][1]), (9, None), (10, "unheard of"), (11, "term1 TERM1 term2"), (None, "naïve"), (11, "term1 TERM1 term2")]
    monkeypatch.setattr(lexical_search, "BLOCK", block)
    docs = spark.createDataFrame([(i, t, 7, "s") for i, t in texts], "doc_id long, text string, score int, item_id string")
    got = lexical_search.rank_documents(docs.repartition(3), spark.createDataFrame(items, "item_id long, text string"), 20)
    assert sorted(map(tuple, got.collect()), key=str) == scored(texts, items[:-1], 20)


def test_ranking_without_documents_or_items(spark):
    docs = spark.createDataFrame([(1, "some words")], "doc_id long, text string")
    items = spark.createDataFrame([(1, "some words")], "item_id long, text string")
    assert lexical_search.rank_documents(docs.limit(0), items).count() == 0
    assert lexical_search.rank_documents(docs, items.limit(0)).count() == 0
    assert lexical_search.rank_documents(docs, items).count() == 1


def test_length_of_an_embedding_is_computed_once(spark, monkeypatch):
    plans = []

    def planned(df, name):
        plans.append(df._jdf.queryExecution().optimizedPlan().toString())
        return df

    rows = spark.createDataFrame([(1, [3.0, -4.0]), (2, [0.0, 0.0]), (3, [3e30, 4e30]), (4, [3e-30, 4e-30])],
                                 "vec_id long, embedding array<float>")
    monkeypatch.setattr(vector_dedup, "stage", planned)
    units = {r.first_id: r.unit for r in vector_dedup._distinct_vectors(rows).collect()}
    assert units.keys() == {1, 3, 4} and np.allclose([units[1], units[3], units[4]], [[0.6, -0.8], [0.6, 0.8], [0.6, 0.8]])
    assert "aggregate(" in plans[0]
    assert "/ sqrt(" not in plans[0].lower()  # the length isn't computed for each entry


def test_embeddings_that_differ_in_the_sign_of_zero_are_copies(spark):
    rows = spark.createDataFrame([(7, [0.0, 1.0]), (8, [-0.0, 1.0]), (9, [1.0, 0.0]), (9, [1.0, 0.0]), (None, [float("nan"), 1.0])],
                                 "vec_id long, embedding array<float>")
    got = sorted((r.vec_id or 0, r.n_links, r.component_id) for r in vector_dedup.linked_embeddings(rows).collect())
    assert got == [(0, 0, None), (7, 1, 7), (8, 1, 7), (9, 1, 9), (9, 1, 9)]
