"""Log-likelihood of whole documents under a gated recurrent language model.

The model predicts a document word by word. Its output is factored: first the class of the
next word, then the word within the class. The most frequent words have classes whose members
the network tells apart; all others fall in classes by their ending, within which a word is as
likely as its count in the whole training corpus says. So the network stays small while every
word of a growing vocabulary keeps a likelihood of its own.

Training is data-parallel. In each round every task trains on its own documents by truncated
backpropagation through time, and the tasks' weights are averaged. State is carried from
window to window, in training and in scoring, so a document of any length is scored whole.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import one_math_thread_per_task, stage
from .text import fold_case, text_or_empty, words

HIDDEN = 16
#: Words the network tells apart, in classes by frequency, and classes of all others by ending.
HEAD_CLASSES, CLASS_SIZE, TAIL_CLASSES = 16, 32, 64
HEAD = HEAD_CLASSES * CLASS_SIZE
#: Most frequent words whose counts go to every task; others are looked up by a join.
COMMON = 1 << 18
WINDOW = 32
#: Documents that are read in step, sorted by length.
IN_STEP = 512
END = 0


def token_ids(text: Column) -> Column:
    """The words of a text, A-Z lower-cased, and one end, as numbers.

    A number holds a hash of the word; its last bits are a hash of the word's ending."""
    def number(word: Column) -> Column:
        ending = F.pmod(F.xxhash64(F.right(word, F.lit(2))), F.lit(TAIL_CLASSES))
        return F.xxhash64(word).bitwiseAND(F.lit(-TAIL_CLASSES)).bitwiseOR(ending)

    return F.concat(F.transform(words(fold_case(text_or_empty(text))), number),
                    F.array(F.lit(END).cast("long")))


@dataclass(frozen=True)
class Vocabulary:
    """Corpus counts: `total` tokens of `distinct` kinds; the common `tokens` in order with their
    `counts` and `symbols` (below HEAD for words the network tells apart, else the tail class
    plus HEAD); `tail_sizes`, the smoothed size of each tail class."""

    total: int
    distinct: int
    tokens: np.ndarray
    counts: np.ndarray
    symbols: np.ndarray
    tail_sizes: np.ndarray

    @property
    def smoothed_total(self) -> float:
        return self.total + 0.5 * (self.distinct + 1)


def tokenize(docs: DataFrame) -> DataFrame:
    """`doc_id` and `tokens` of each document (doc_id, text), stored for the steps that follow.

    A null text has the tokens of an empty one. Other columns are ignored."""
    return stage(docs.select(F.col("doc_id").cast("long"), token_ids(F.col("text")).alias("tokens")),
                 "document-tokens")


def count_tokens(texts: DataFrame) -> DataFrame:
    """How often each token occurs in all tokenized texts: `token`, `uses`."""
    tokens = texts.select(F.explode("tokens").alias("token"))
    return stage(tokens.groupBy("token").agg(F.count(F.lit(1)).alias("uses")), "token-counts")


def read_vocabulary(counts: DataFrame) -> Vocabulary:
    """Corpus totals, and the words frequent enough that no more than COMMON are as frequent."""
    level = F.floor(F.log2("uses") * 16).cast("int").alias("level")
    levels = sorted(counts.groupBy(level).count().collect(), reverse=True)
    enough, held = levels[0]["level"] if levels else 0, 0
    for at, size in levels:
        held += size
        if held > COMMON:
            break
        enough = at
    common = counts.filter(level >= enough).limit(COMMON).toArrow()
    tokens, uses = (common[name].to_numpy() for name in ("token", "uses"))
    order = np.argsort(tokens)
    tokens, uses = tokens[order], uses[order]
    symbols = HEAD + tokens % TAIL_CLASSES
    head = np.lexsort((tokens, -uses))[:HEAD]
    symbols[head] = np.arange(len(head))

    sizes = np.full(TAIL_CLASSES, 0.5)
    distinct = total = 0
    by_class = F.pmod("token", F.lit(TAIL_CLASSES)).alias("tail")
    for tail, uses_there, kinds in counts.groupBy(by_class).agg(F.sum("uses"), F.count(F.lit(1))).collect():
        sizes[tail] += uses_there + 0.5 * kinds
        total, distinct = total + uses_there, distinct + kinds
    np.subtract.at(sizes, tokens[head] % TAIL_CLASSES, uses[head] + 0.5)
    return Vocabulary(total, distinct, tokens, uses, symbols, sizes)


class Network:
    """Weights of the recurrent network, as views into one vector."""

    SHAPES = {"inputs": (HEAD + TAIL_CLASSES, 3 * HIDDEN), "state": (HIDDEN, 3 * HIDDEN),
              "classes": (HIDDEN, HEAD_CLASSES + TAIL_CLASSES), "class_bias": (HEAD_CLASSES + TAIL_CLASSES,),
              "members": (HEAD_CLASSES, HIDDEN, CLASS_SIZE), "member_bias": (HEAD_CLASSES, CLASS_SIZE)}

    def __init__(self, vector: np.ndarray | None = None):
        sizes = [int(np.prod(shape)) for shape in self.SHAPES.values()]
        self.vector = np.zeros(sum(sizes), np.float32) if vector is None else vector
        for (name, shape), part in zip(self.SHAPES.items(), np.split(self.vector, np.cumsum(sizes)[:-1])):
            setattr(self, name, part.reshape(shape))

    @classmethod
    def untrained(cls, vocabulary: Vocabulary, seed: int = 5) -> Network:
        """Small random weights, and biases that predict each word by its corpus count."""
        network = cls()
        network.vector[:] = np.random.default_rng(seed).normal(0, 0.1, len(network.vector))
        uses = np.full(HEAD, 1e-9)
        head = vocabulary.symbols < HEAD
        uses[vocabulary.symbols[head]] = vocabulary.counts[head]
        uses = uses.reshape(HEAD_CLASSES, CLASS_SIZE)
        network.member_bias[:] = np.log(uses / uses.sum(axis=1, keepdims=True))
        mass = np.concatenate([uses.sum(axis=1), vocabulary.tail_sizes])
        network.class_bias[:] = np.log(mass / mass.sum())
        return network

    def step(self, state: np.ndarray, symbols: np.ndarray) -> tuple[np.ndarray, tuple]:
        """The state after reading one symbol per row, and what its gradient needs."""
        fed, kept = self.inputs[symbols], state @ self.state
        gates = 1 / (1 + np.exp(-(fed[:, :2 * HIDDEN] + kept[:, :2 * HIDDEN])))
        keep, reset = gates[:, :HIDDEN], gates[:, HIDDEN:]
        new = np.tanh(fed[:, 2 * HIDDEN:] + reset * kept[:, 2 * HIDDEN:])
        return new + keep * (state - new), (state, keep, reset, new, kept[:, 2 * HIDDEN:])


def _log_chances(logits: np.ndarray, chosen: np.ndarray, with_error: bool) -> tuple[np.ndarray, np.ndarray | None]:
    """Per row the log chance of the chosen column; also the gradient of its negation if asked.

    The weights stay small, so the exponentials can't overflow. Overwrites the logits."""
    at = np.arange(len(chosen))
    picked = logits[at, chosen]
    np.exp(logits, out=logits)
    total = logits @ np.ones(logits.shape[1], np.float32)
    if with_error:
        logits /= total[:, None]
        logits[at, chosen] -= 1
    return picked - np.log(total), logits if with_error else None


def _log_likelihood(network: Network, states: np.ndarray, symbols: np.ndarray,
                    slope: tuple[Network, np.ndarray] | None = None) -> np.ndarray:
    """Natural log of the chance of each symbol given the state before it. With `slope`, also
    adds the gradients of the negated sum for the weights and the states."""
    chosen = np.where(symbols < HEAD, symbols // CLASS_SIZE, symbols - (HEAD - HEAD_CLASSES)).astype(np.uint8)
    logits = states @ network.classes
    logits += network.class_bias
    result, error = _log_chances(logits, chosen, bool(slope))
    if slope:
        slope[0].classes += states.T @ error
        slope[0].class_bias += error.sum(axis=0)
        slope[1][:] += error @ network.classes.T
    by_class = np.argsort(chosen, kind="stable")
    bounds = np.concatenate(([0], np.cumsum(np.bincount(chosen, minlength=HEAD_CLASSES)[:HEAD_CLASSES])))
    for group, (lo, hi) in enumerate(zip(bounds, bounds[1:])):
        if lo == hi:
            continue
        rows = by_class[lo:hi]
        known = states[rows]
        logits = known @ network.members[group]
        logits += network.member_bias[group]
        logs, error = _log_chances(logits, symbols[rows] % CLASS_SIZE, bool(slope))
        result[rows] += logs
        if slope:
            slope[0].members[group] += known.T @ error
            slope[0].member_bias[group] += error.sum(axis=0)
            slope[1][rows] += error @ network.members[group].T
    return result


def _windows(symbols: np.ndarray, begins: np.ndarray, sizes: np.ndarray) -> Iterator[tuple]:
    """Windows over documents sorted by falling length: the symbols (time x documents) of
    those that go on, and which of them are real. Documents that ended leave from the right."""
    for start in range(0, int(sizes[0]), WINDOW):
        rows = int(np.searchsorted(-sizes, -start))
        steps = np.arange(start, min(start + WINDOW, int(sizes[0])))[:, None]
        real = steps < sizes[:rows]
        yield symbols[np.where(real, begins[:rows] + steps, begins[:rows])], real


def _window_slope(network: Network, state: np.ndarray, window: np.ndarray,
                  real: np.ndarray) -> tuple[Network, np.ndarray]:
    """Gradients of the negated log-likelihood of one window's real symbols (time x documents),
    and the state after it. What lies before the window counts as given."""
    states, tape = [], []
    for row in window:
        states.append(state)
        state, used = network.step(state, row)
        tape.append(used)
    slope = Network()
    before = np.concatenate(states)
    pull = np.zeros_like(before)
    kept = np.flatnonzero(real.ravel())
    pulled = np.zeros((len(kept), HIDDEN), np.float32)
    _log_likelihood(network, before[kept], window.ravel()[kept], (slope, pulled))
    pull[kept] = pulled
    later = np.zeros_like(state)
    on_inputs = np.empty((len(tape), len(state), 3 * HIDDEN), np.float32)
    for at in range(len(tape) - 1, -1, -1):
        old, keep, reset, new, kept_new = tape[at]
        on_new = later * (1 - keep) * (1 - new ** 2)
        gates = np.hstack([later * (old - new) * keep * (1 - keep), on_new * kept_new * reset * (1 - reset)])
        on_state = np.hstack([gates, on_new * reset])
        on_inputs[at, :, :2 * HIDDEN], on_inputs[at, :, 2 * HIDDEN:] = gates, on_new
        slope.state += old.T @ on_state
        later = later * keep + on_state @ network.state.T + pull[at * len(old):(at + 1) * len(old)]
    by_symbol = np.argsort(window, axis=None, kind="stable")
    read = window.ravel()[by_symbol]
    first = np.flatnonzero(np.diff(read, prepend=-1))
    slope.inputs[read[first]] = np.add.reduceat(on_inputs.reshape(-1, 3 * HIDDEN)[by_symbol], first)
    return slope, state


def _train(network: Network, symbols: np.ndarray, begins: np.ndarray, sizes: np.ndarray, rate: float,
           moments: np.ndarray, updates: int) -> int:
    """Truncated backpropagation over a few documents; returns the number of updates so far."""
    state = np.zeros((len(sizes), HIDDEN), np.float32)
    for window, real in _windows(symbols, begins, sizes):
        slope, state = _window_slope(network, state[:window.shape[1]], window, real)
        updates += 1
        step = slope.vector / real.sum()
        moments[0] += 0.1 * (step - moments[0])
        moments[1] += 0.01 * (step ** 2 - moments[1])
        network.vector -= rate * (moments[0] / (1 - 0.9 ** updates)) / (
            np.sqrt(moments[1] / (1 - 0.99 ** updates)) + 1e-6)
    return updates


def _sorted_groups(batch_lists: pa.ListArray, size: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Groups of documents of similar length: their places in the batch, begins and sizes."""
    sizes = batch_lists.value_lengths().to_numpy().astype(np.int64)
    begins = np.cumsum(sizes) - sizes
    order = np.argsort(-sizes, kind="stable")
    for at in range(0, len(order), size):
        rows = order[at:at + size]
        yield rows, begins[rows], sizes[rows]


def _places(ordered: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """Where each wanted token stands, or would stand, among the ordered ones.

    Tokens are hashes, so few share their leading bits: from the first of those, a few steps
    reach the place, much faster than a binary search over all."""
    def leading(tokens: np.ndarray) -> np.ndarray:
        return (tokens >> 44) + (1 << 19)

    sharing = np.bincount(leading(ordered), minlength=1 << 20)
    at = (np.cumsum(sharing) - sharing)[leading(wanted)]
    padded = np.append(ordered, np.iinfo(np.int64).max)
    for _ in range(sharing.max()):
        at += padded[at] < wanted
    return at


def _symbols(vocabulary: Vocabulary, tokens: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each token's symbol, and its corpus count if it is common, else 0."""
    if not len(vocabulary.tokens):
        return HEAD + tokens % TAIL_CLASSES, np.zeros(len(tokens), np.int64)
    at = np.minimum(_places(vocabulary.tokens, tokens), len(vocabulary.tokens) - 1)
    common = vocabulary.tokens[at] == tokens
    return (np.where(common, vocabulary.symbols[at], HEAD + tokens % TAIL_CLASSES),
            np.where(common, vocabulary.counts[at], 0))


def fit(texts: DataFrame, vocabulary: Vocabulary, rounds: int = 1) -> Network:
    """Train on every tokenized document, once in each round.

    The vocabulary's counts give the words' likelihoods within the tail classes and the weights
    that training starts from."""
    spark, network = texts.sparkSession, Network.untrained(vocabulary)
    one_math_thread_per_task(spark)
    known = spark.sparkContext.broadcast(vocabulary)

    def trainer(start: np.ndarray, rate: float):
        def train(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            own, updates, seen = Network(start.copy()), 0, 0
            moments = np.zeros((2, len(start)), np.float32)
            for batch in batches:
                symbols = _symbols(known.value, batch.column(0).flatten().to_numpy())[0]
                for _, begins, sizes in _sorted_groups(batch.column(0), IN_STEP):
                    updates = _train(own, symbols, begins, sizes, rate, moments, updates)
                seen += len(symbols)
            if seen:
                yield pa.RecordBatch.from_arrays([pa.array([seen]), pa.array([own.vector])], ["seen", "weights"])
        return train

    for turn in range(rounds):
        trained = texts.select("tokens").mapInArrow(trainer(network.vector, 0.01 / (turn + 1)), "seen bigint, weights array<float>")
        mean = (trained.select("seen", F.posexplode("weights").alias("at", "weight")).groupBy("at")
                .agg((F.sum(F.col("weight") * F.col("seen")) / F.sum("seen")).alias("weight")).toArrow())
        if len(mean):
            network.vector[mean["at"].to_numpy()] = mean["weight"].to_numpy()
    return network


_SCORED = ("doc_id bigint, n_tokens bigint, n_known bigint, base_score double, score double, "
           "rare array<bigint>")


def score(texts: DataFrame, counts: DataFrame, vocabulary: Vocabulary, network: Network) -> DataFrame:
    """Log10 likelihood of every tokenized text, whole.

    Returns doc_id, n_tokens, n_known (tokens that the corpus has), base_score (each token by
    its smoothed corpus count alone) and score (the model's), one row per input row. An empty
    or null text is its end alone."""
    one_math_thread_per_task(texts.sparkSession)
    shared = texts.sparkSession.sparkContext.broadcast((vocabulary, network.vector))

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, vector = shared.value
        model = Network(vector)
        for batch in batches:
            lists = batch.column(1)
            tokens = lists.flatten().to_numpy()
            symbols, uses = _symbols(known, tokens)
            sizes = lists.value_lengths().to_numpy()
            doc = np.repeat(np.arange(len(sizes)), sizes)
            # What rare tokens' counts add follows from the join; here they count as if they were 1.
            own = np.where(uses > 0, np.log10(uses + 0.5), 0)
            base = np.bincount(doc, own, len(sizes)) - sizes * np.log10(known.smoothed_total)
            tail = symbols >= HEAD
            total = np.zeros(len(sizes))
            total += np.bincount(doc[tail], own[tail] - np.log10(known.tail_sizes[symbols[tail] - HEAD]), len(sizes))
            for rows, begins, lengths in _sorted_groups(lists, IN_STEP):
                state = np.zeros((len(rows), HIDDEN), np.float32)
                for window, real in _windows(symbols, begins, lengths):
                    state, states = state[:window.shape[1]], []
                    for row in window:
                        states.append(state)
                        state, _ = model.step(state, row)
                    logs = np.zeros(real.shape)
                    logs[real] = _log_likelihood(model, np.stack(states)[real], window[real])
                    total[rows[:window.shape[1]]] += logs.sum(axis=0) / np.log(10)
            rare = uses == 0
            ends = np.concatenate(([0], np.cumsum(np.bincount(doc[rare], minlength=len(sizes))))).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes.astype(np.int64)),
                 pa.array(np.bincount(doc[~rare], minlength=len(sizes))), pa.array(base), pa.array(total),
                 pa.ListArray.from_arrays(ends, pa.array(tokens[rare]))],
                ["doc_id", "n_tokens", "n_known", "base_score", "score", "rare"])

    partly = stage(texts.select("doc_id", "tokens").mapInArrow(scored, _SCORED).withColumn("row", F.monotonically_increasing_id()), "partly-scored")
    rare = (partly.select("row", F.explode("rare").alias("token")).join(counts, "token", "left")
            .groupBy("row").agg(F.sum(F.log10(F.coalesce("uses", F.lit(0)) + 0.5)).alias("more"),
                                F.count("uses").alias("found")))
    more = F.coalesce("more", F.lit(0.0))
    return partly.drop("rare").join(rare, "row", "left").select(
        "doc_id", "n_tokens", (F.col("n_known") + F.coalesce("found", F.lit(0))).alias("n_known"),
        (F.col("base_score") + more).alias("base_score"), (F.col("score") + more).alias("score"))
