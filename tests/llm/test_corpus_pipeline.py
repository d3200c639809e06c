"""Each stage of the corpus pipeline on odd rows. All texts are made up for the test."""

import collections

import numpy as np
import pytest

import corpus_pipeline as pipeline
from meritspark.session import new_output_path

# The last columns are named like ones that the operators use.
SCHEMA = ("doc_id long, text string, source string, n_chars long, toxicity string, item_ids string, "
          "size string, rate string, copies string, fingerprint string, row string, _id string, _kept string")
EXTRA = ("t", "i", "s", "r", None, "f", "w", "d", "k")
PASSAGE = "one two three four five six seven eight nine ten eleven twelve"


def document(doc_id, text, source="a"):
    return (doc_id, text, source, len(text or ""), *EXTRA)


def random_text(seed, words=60):
    rng = np.random.default_rng(seed)
    return " ".join(f"w{n}" for n in rng.integers(0, 5000, words))


@pytest.fixture(scope="module")
def folder(spark):
    """Tables with one toxic document in five, and a benchmark item."""
    path = new_output_path(spark, "test-tables")
    rows = [document(i, random_text(i) + (" nastyword vileword" if i % 5 == 0 else ""), "ab"[i % 2]) for i in range(400)]
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{path}/documents.parquet")
    labels = [(i, 1, int(i % 5 == 0)) for i in range(400)] + [(None, 1, 1), (3, None, None), (9999, 0, 1)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{path}/labels.parquet")
    items = [(1, PASSAGE), (2, None), (None, PASSAGE), (3, "")]
    spark.createDataFrame(items, "item_id long, text string").write.parquet(f"{path}/benchmark.parquet")
    return path


ODD = [document(1, None), document(2, ""), document(3, " \n "), document(4, random_text(4, 30_000), None),
       document(None, random_text(5)), document(6, random_text(6)), document(6, random_text(6)),
       document(7, random_text(6).upper()), document(8, f"{random_text(8)} {PASSAGE.title()}.")]


def ids(rows):
    return collections.Counter(r.doc_id for r in rows)


def test_toxic_documents_go(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    assert set(ids(pipeline.reject_toxic(spark, docs, folder).collect())) == {i for i in range(400) if i % 5}


def test_one_near_copy_stays(spark, folder):
    kept = pipeline.keep_one_of_near_copies(spark, spark.createDataFrame(ODD, SCHEMA), folder).collect()
    assert ids(kept) == {1: 1, 4: 1, None: 1, 6: 2, 8: 1}
    assert {tuple(r) for r in kept} <= set(ODD)


def test_documents_with_benchmark_items_go(spark, folder):
    kept = pipeline.remove_benchmark_leaks(spark, spark.createDataFrame(ODD, SCHEMA), folder).collect()
    assert sorted(map(str, map(tuple, kept))) == sorted(map(str, ODD[:-1]))


def test_mix_keeps_rows_as_they_came(spark, folder):
    wordless = document(9, "", "wordless")
    mixed = pipeline.mix(spark, spark.createDataFrame([*ODD, wordless], SCHEMA), folder).collect()
    assert {tuple(r) for r in mixed} <= set(ODD) and 0 < max(ids(mixed).values()) <= 2 * 3


@pytest.mark.parametrize("name, apply", pipeline.STAGES)
def test_stages_accept_odd_and_no_rows(spark, folder, name, apply):
    odd = spark.createDataFrame(ODD, SCHEMA)
    added = ["shard", "slot"] if name == "sharding" else []
    assert apply(spark, odd, folder).columns == odd.columns + added
    assert apply(spark, odd.limit(0), folder).collect() == []


def test_whole_pipeline(spark, folder):
    rows = pipeline.run(spark, folder).collect()
    assert rows and all(r.doc_id % 5 for r in rows)
    slots = collections.defaultdict(list)
    for row in rows:
        slots[row.shard].append(row.slot)
    assert all(sorted(found) == list(range(len(found))) for found in slots.values())
