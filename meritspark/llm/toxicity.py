"""Toxicity scores learned by weak supervision.

Texts are read in overlapping passages of fixed length, so abuse counts the same in a short
text and deep inside a long one. Terms that lean towards toxic or clean texts in a labelled
sample are dealt into many small lexicons. Each lexicon votes on a text, and so do a few
patterns such as shouting and the annotation itself. A generative model of the votes, with an
average vote for toxic and for clean texts and the correlations between voters, tells how likely
each sampled text is toxic. A linear classifier scores every passage by its terms, and a text is
as toxic as its most toxic passage; it learns those likelihoods in the same way.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ..session import stage
from .text import text_or_empty

#: Terms are hashed to this many slots: whole words in the first half, word stems in the second.
SLOTS = 1 << 19
STEM_LETTERS = 5
#: A passage is two steps of so many words, and the next begins a step later.
STEP = 25
LEXICONS = 24
#: Repeated exclamation marks, masked words, shouted words and direct address.
PATTERNS = (r"[!?]{2,}", r"\p{L}[*#@$%]+\p{L}", r"\b\p{Lu}{4,}\b", r"(?i)\byou(?:'re| are)\b")


@dataclass(frozen=True)
class ToxicityModel:
    """Weight of each term in a passage, and the score of a passage without any."""

    weights: np.ndarray
    bias: float


def _terms(text: Column) -> list[Column]:
    """Hashes of the words of a text and of the words' first letters."""
    found = F.filter(F.split(F.lower(text_or_empty(text)), r"[^\p{L}\p{N}]+"), lambda w: w != "")
    return [F.transform(found, lambda w: F.hash(w)),
            F.transform(found, lambda w: F.hash(F.substring(w, 1, STEM_LETTERS)))]


def _uses(words: pa.ListArray, stems: pa.ListArray, wanted: np.ndarray
          ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(passage, slot), once for each `wanted` slot that a passage uses, and where each text's
    passages begin (and the last text's end)."""
    sizes = words.value_lengths().to_numpy().astype(np.int64)
    ends = np.concatenate(([0], np.cumsum(np.maximum(-(-sizes // STEP) - 1, 1))))
    half = SLOTS // 2
    row, step = np.repeat(np.arange(len(sizes)), sizes), np.arange(sizes.sum())
    step = (step - np.repeat(np.cumsum(sizes) - sizes, sizes)) // STEP
    pairs = []
    for slots in (words.flatten().to_numpy() % half, stems.flatten().to_numpy() % half + half):
        chosen = np.flatnonzero(wanted[slots])
        text, at, slots = row[chosen], step[chosen], slots[chosen]
        # A word stands in the passage that begins with its step and in the one before.
        for passage in (np.minimum(ends[text] + at, ends[text + 1] - 1), ends[text] + np.maximum(at - 1, 0)):
            pairs.append(passage * SLOTS + slots)
    passage, slots = np.divmod(np.unique(np.concatenate(pairs)), SLOTS)
    return passage, slots, ends


def _texts_with_slot(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How many toxic and clean texts use each slot."""
    for batch in batches:
        toxic, half = batch.column(0).to_numpy(), SLOTS // 2
        row = np.repeat(np.arange(len(toxic)), batch.column(1).value_lengths().to_numpy())
        slots = [batch.column(1).flatten().to_numpy() % half, batch.column(2).flatten().to_numpy() % half + half]
        row, slots = np.divmod(np.unique(np.concatenate([row * SLOTS + part for part in slots])), SLOTS)
        used, at = np.unique(slots, return_inverse=True)
        counts = [np.bincount(at[toxic[row] == label], minlength=len(used)) for label in (1, 0)]
        yield pa.RecordBatch.from_arrays([pa.array(x) for x in (used, *counts)], ["slot", "toxic", "clean"])


def _lean(texts: DataFrame, toxic_texts: int, clean_texts: int) -> np.ndarray:
    """How surely toxic (above 0) or clean texts (below) use each slot more often, in standard
    errors: the signed root of the likelihood ratio, which also holds for rare terms."""
    counts = (texts.select("toxic", *_terms(F.col("text"))).mapInArrow(
        _texts_with_slot, "slot bigint, toxic bigint, clean bigint")
        .groupBy("slot").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")).toArrow())
    toxic, clean = counts["toxic"].to_numpy(), counts["clean"].to_numpy()
    used, total = toxic + clean, toxic_texts + clean_texts
    ratio = np.zeros(len(used))
    for found, users, size in ((toxic, used, toxic_texts), (clean, used, clean_texts),
                               (toxic_texts - toxic, total - used, toxic_texts),
                               (clean_texts - clean, total - used, clean_texts)):
        ratio += found * np.log(np.maximum(found, 1) * total / np.maximum(users * size, 1))
    lean = np.zeros(SLOTS)
    lean[counts["slot"].to_numpy()] = np.sign(toxic * clean_texts - clean * toxic_texts) * np.sqrt(
        2 * np.maximum(ratio, 0))
    return lean


def _telling(lean: np.ndarray) -> np.ndarray:
    """The lean of terms that tell, zero for all others.

    By chance alone hardly one of the terms in use leans further than the bar, which is lower
    for a small sample with few different terms."""
    bar = np.sqrt(2 * np.log(max(np.count_nonzero(lean), 2)))
    return np.where(np.abs(lean) > bar, lean, 0.0)


def _telling_uses(wanted: np.ndarray):
    """The `wanted` slots that each text uses, with the passage of the text that does."""
    def uses(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            passage, slots, ends = _uses(batch.column(2), batch.column(3), wanted)
            text = np.searchsorted(ends, passage, side="right") - 1
            lists = np.searchsorted(text, np.arange(batch.num_rows + 1)).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(np.diff(ends)),
                 pa.ListArray.from_arrays(lists, pa.array(passage - ends[text])),
                 pa.ListArray.from_arrays(lists, pa.array(slots))],
                ["toxic", "patterns", "passages", "at", "slots"])
    return uses


def posterior_labels(votes: np.ndarray, annotated: np.ndarray, rounds: int = 20) -> np.ndarray:
    """How likely each row is toxic, given the votes (rows x voters, -1 to 1).

    Expectation-maximisation from the annotations. Each class has a mean vote per voter, which
    is its accuracy; the shared covariance keeps voters that repeat each other from counting
    twice."""
    belief = np.where(annotated > 0, 0.95, 0.05)
    for _ in range(rounds):
        share = np.clip(belief.mean(), 1e-3, 1 - 1e-3)
        toxic = belief @ votes / belief.sum()
        clean = (1 - belief) @ votes / (1 - belief).sum()
        rest = votes - np.outer(belief, toxic) - np.outer(1 - belief, clean)
        covariance = rest.T @ rest / len(votes) + 0.05 * np.eye(votes.shape[1])
        weight = np.linalg.solve(covariance, toxic - clean)
        score = (votes - (toxic + clean) / 2) @ weight + np.log(share / (1 - share))
        belief = 1 / (1 + np.exp(-np.clip(score, -30, 30)))
    return belief


def _lexicon_votes(row, slots, lean: np.ndarray, rows: int) -> np.ndarray:
    """Votes of lexicons dealt from the terms that lean to toxic texts, the strongest first,
    and of as many that lean to clean ones. A lexicon without a term in the text abstains."""
    votes = []
    for side in (1, -1):
        ranked = np.argsort(-side * lean)[:np.count_nonzero(side * lean > 0)]
        lexicon = np.full(SLOTS, -1)
        lexicon[ranked] = np.arange(len(ranked)) % LEXICONS
        held = lexicon[slots] >= 0
        vote = np.zeros((rows, LEXICONS), np.float32)
        vote[row[held], lexicon[slots[held]]] = side
        votes.append(vote)
    return np.hstack(votes)


def _linear_fit(passage, slots, begins, passages: int, start: np.ndarray, target: np.ndarray, steps: int = 200
                ) -> tuple[np.ndarray, float]:
    """Logistic regression of each text's highest passage on soft labels, by Adam with weight
    decay. Toxic texts, being few, weigh more, half-way to balance. Training starts from the
    terms' lean, which tells the passages of a text apart."""
    used, column = np.unique(slots, return_inverse=True)
    toxic = max(target.sum(), 1.0)
    weigh = 1 + target * (np.sqrt(max(len(target) - toxic, 1.0) / toxic) - 1)
    weigh /= weigh.sum()
    text = np.repeat(np.arange(len(target)), np.diff(np.append(begins, passages)))
    value, first, second = (np.zeros(len(used) + 1) for _ in range(3))
    value[:-1] = start[used] / np.abs(start).max()
    value[-1] = np.log(toxic / max(len(target) - toxic, 1.0))
    for step in range(1, steps + 1):
        score = np.bincount(passage, value[column], passages) + value[-1]
        highest = np.maximum.reduceat(score, begins)
        error = (1 / (1 + np.exp(-np.clip(highest, -30, 30))) - target) * weigh
        # Equally high passages share the error.
        top = score == highest[text]
        pull = top * (error / np.bincount(text, top))[text]
        slope = np.append(np.bincount(column, pull[passage], len(used)) + 1e-4 * value[:-1], error.sum())
        first, second = 0.9 * first + 0.1 * slope, 0.99 * second + 0.01 * slope ** 2
        value -= 0.1 * first / (1 - 0.9 ** step) / (np.sqrt(second / (1 - 0.99 ** step)) + 1e-8)
    weights = np.zeros(SLOTS, dtype=np.float32)
    weights[used] = value[:-1]
    return weights, float(value[-1])


def fit(docs: DataFrame, labels: DataFrame, sample_rows: int = 10_000) -> ToxicityModel:
    """Learn from `labels` (doc_id, toxic 0 or 1) and their texts in `docs` (doc_id, text).

    Uses at most `sample_rows` labels, chosen by a hash of their doc_id, and brings only the
    telling terms of their passages to the driver. Where no term tells, every text scores the share
    of toxic labels; without any labelled text, one half."""
    chosen = (labels.filter("toxic is not null and doc_id is not null").select("doc_id", "toxic")
              .orderBy(F.xxhash64("doc_id"), "doc_id", "toxic").limit(sample_rows))
    # The sample is bounded, so it can go to every task and the texts stay where they are.
    # Rows that repeat a doc_id give one text, or a common id would outweigh the other labels.
    text = text_or_empty(F.col("text"))
    texts = stage(docs.join(F.broadcast(chosen), "doc_id").groupBy("doc_id", F.col("toxic").cast("int"))
                  .agg(F.min_by(text, F.xxhash64(text)).alias("text")).drop("doc_id"), "labelled-texts")
    sizes = {r["toxic"]: r["count"] for r in texts.groupBy("toxic").count().collect()}
    toxic_texts, clean_texts = sizes.get(1, 0), sizes.get(0, 0)
    lean = _telling(_lean(texts, toxic_texts, clean_texts))
    if not lean.any():
        odds = (toxic_texts + 1e-3) / (clean_texts + 1e-3)
        return ToxicityModel(np.zeros(SLOTS, dtype=np.float32), float(np.log(odds)))

    patterns = F.array(*[F.least(F.regexp_count("text", F.lit(p)), F.lit(3)) for p in PATTERNS])
    rows = (texts.select("toxic", patterns, *_terms(F.col("text")))
            .mapInArrow(_telling_uses(lean != 0), "toxic int, patterns array<int>, passages bigint, "
                        "at array<bigint>, slots array<bigint>").toArrow().combine_chunks())
    toxic, passages = rows["toxic"].to_numpy(), rows["passages"].to_numpy()
    begins, lists = np.cumsum(passages) - passages, rows["slots"].combine_chunks()
    slots, row = lists.flatten().to_numpy(), np.repeat(np.arange(len(toxic)), lists.value_lengths().to_numpy())
    passage = begins[row] + rows["at"].combine_chunks().flatten().to_numpy()
    pattern_votes = np.array(rows["patterns"].to_pylist()) / 3
    annotation = np.where(toxic > 0, 1.0, -1.0)[:, None]
    votes = np.hstack([_lexicon_votes(row, slots, lean, len(toxic)), pattern_votes, annotation])
    return ToxicityModel(*_linear_fit(passage, slots, begins, passages.sum(), lean, posterior_labels(votes, toxic)))


def score(docs: DataFrame, model: ToxicityModel, carried: Sequence[str] = ("doc_id",)) -> DataFrame:
    """The `carried` columns of each row of `docs` and the `toxicity` (0 to 1) of its text, which
    is that of its most toxic passage.

    Null and empty texts get the toxicity of a text without telling terms. A carried column
    named `toxicity` is replaced."""
    shared = docs.sparkSession.sparkContext.broadcast(model)
    carried = [name for name in carried if name != "toxicity"]
    words, stems = _terms(F.col("text"))

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights, wanted = shared.value.weights, shared.value.weights != 0
        for batch in batches:
            passage, slots, ends = _uses(batch.column(0), batch.column(1), wanted)
            total = np.bincount(passage, weights[slots], ends[-1]) + shared.value.bias
            highest = np.maximum.reduceat(total, ends[:-1])
            likely = pa.array(1 / (1 + np.exp(-np.clip(highest, -30, 30))))
            yield pa.RecordBatch.from_arrays([*batch.columns[2:], likely], [*carried, "toxicity"])

    kinds = StructType([docs.schema[name] for name in carried]).add("toxicity", "double")
    return docs.select(words, stems, *carried).mapInArrow(scored, kinds)
