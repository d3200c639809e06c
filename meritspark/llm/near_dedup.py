"""Near-duplicate documents by SimHash, found through deletion-variant signatures.

Documents with nearly the same word shingles have 64-bit fingerprints that differ in few
bits. Cut a fingerprint into so few segments that among any two within the distance one
segment differs by at most one bit. Deleting each bit of a segment in turn gives its
variants; two segments that differ by at most one bit share one. So documents within the
distance always meet under an equal variant, where the whole fingerprints are compared.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..operators.components import component_roots
from ..session import stage
from .text import bind, fold_case, text_or_empty, words

BITS = 64


def shingle_hashes(text: Column, length: int) -> Column:
    """Hashes of each run of `length` words; of all words if there are fewer; none without any."""
    def runs(found: Column) -> Column:
        starts = F.sequence(F.lit(1), F.greatest(F.size(found) - length + 1, F.lit(1)))
        return F.transform(starts, lambda at: F.xxhash64(F.array_join(F.slice(found, at, length), " ")))

    hashes = bind(words(text), lambda found: F.when(F.size(found) > 0, runs(found)))
    return F.coalesce(hashes, F.array().cast("array<bigint>"))


def _simhash(hashes: np.ndarray) -> int:
    """The bits that are set in more than half of the hashes; zero for none."""
    votes = np.unpackbits(hashes.astype(">i8").view(np.uint8).reshape(-1, 8), axis=1)
    return int(np.packbits(2 * votes.sum(axis=0, dtype=np.int64) > len(hashes)).view(">i8")[0])


def _fingerprinted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(doc_id, hashes) to (doc_id, fingerprint)."""
    for batch in batches:
        lists = batch.column(1)
        flat, ends = lists.flatten().to_numpy(), np.cumsum(lists.value_lengths().to_numpy())
        prints = [_simhash(hashes) for hashes in np.split(flat, ends[:-1])] if len(ends) else []
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(prints, pa.int64())],
                                         ["doc_id", "fingerprint"])


def segment_masks(distance: int) -> list[int]:
    """For each bit, the mask of its segment. With more than distance / 2 segments, two
    fingerprints within the distance can't differ by two bits in every one."""
    edges = np.linspace(0, BITS, distance // 2 + 2).astype(int).tolist()
    return [((1 << hi) - (1 << lo)) for lo, hi in zip(edges, edges[1:]) for _ in range(lo, hi)]


def _spanning_links(prints: np.ndarray, distance: int) -> Iterator[tuple[int, np.ndarray]]:
    """(root, members) of each group that steps within the distance connect."""
    rest = prints
    while len(rest) > 1:
        root, frontier, rest = rest[0], [rest[0]], rest[1:]
        while frontier and len(rest):
            near = np.bitwise_count(rest ^ frontier.pop()) <= distance
            if near.any():
                yield root, rest[near]
                frontier.extend(rest[near])
                rest = rest[~near]


def _linker(masks: list[int], distance: int, long_run: int = 16) -> Callable:
    """Links fingerprints that share a variant. Rows come sorted by variant.

    Short runs compare each row with the next few. In long runs, such as those of a large
    group of near copies, whatever is already linked isn't compared again, and each member
    gets one link instead of one to every other member."""
    segments = np.array(masks, dtype=np.uint64)
    bit = np.uint64(1) << np.arange(BITS, dtype=np.uint64)
    first_bit = np.array([mask & -mask for mask in masks], dtype=np.uint64)

    def links(variant: np.ndarray, prints: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        value = prints & segments[variant] & ~bit[variant]
        new = np.flatnonzero((variant[1:] != variant[:-1]) | (value[1:] != value[:-1])) + 1
        starts = np.concatenate(([0], new))
        sizes = np.diff(np.concatenate((starts, [len(prints)])))
        for at in np.flatnonzero(sizes > long_run):
            run = prints[starts[at]:starts[at] + sizes[at]]
            for root, members in _spanning_links(run, distance):
                yield np.full(len(members), root), members
        left = np.repeat(np.where(sizes > long_run, 0, sizes), sizes) - (
            np.arange(len(prints)) - np.repeat(starts, sizes))
        for step in range(1, long_run):
            one = np.flatnonzero(left > step)
            if not len(one):
                break
            differing = prints[one] ^ prints[one + step]
            # Equal segments share every variant; the first one speaks for all.
            telling = ((differing & segments[variant[one]]) != 0) | (
                bit[variant[one]] == first_bit[variant[one]])
            one = one[telling & (np.bitwise_count(differing) <= distance)]
            yield prints[one], prints[one + step]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def linked(variant: np.ndarray, prints: np.ndarray) -> Iterator[pa.RecordBatch]:
            for pair in links(variant, prints) if len(prints) > 1 else ():
                yield pa.RecordBatch.from_arrays([pa.array(x.view(np.int64)) for x in pair], ["a", "b"])

        variant, prints = np.empty(0, np.int32), np.empty(0, np.uint64)
        for batch in batches:
            if not batch.num_rows:
                continue
            variant = np.concatenate((variant, batch.column(0).to_numpy()))
            prints = np.concatenate((prints, batch.column(1).to_numpy().view(np.uint64)))
            value = prints & segments[variant] & ~bit[variant]
            # The last run may go on in the next batch.
            last = (variant == variant[-1]) & (value == value[-1])
            done = len(prints) - int(last.sum())
            yield from linked(variant[:done], prints[:done])
            variant, prints = variant[done:], prints[done:]
        yield from linked(variant, prints)

    return run


def _pieces(masks: list[int]) -> list[list[int]]:
    """The bits of each segment, cut into up to four pieces."""
    segments = [[at for at in range(BITS) if masks[at] == mask] for mask in dict.fromkeys(masks)]
    return [piece.tolist() for bits in segments for piece in np.array_split(bits, min(4, len(bits)))]


def fingerprint_links(prints: DataFrame, distance: int) -> DataFrame:
    """Links (a, b) that connect any two different `fingerprint`s within `distance` bits.

    Variants that delete a bit of the same piece keep the rest of the segment, so what the rest
    holds decides where they meet. A fingerprint is sent there once for each piece, and its
    variants are made on arrival."""
    masks = segment_masks(distance)
    pieces = _pieces(masks)

    def left_of(masks_left: list[int], place: str) -> Column:
        kept = F.get(F.array(*[F.lit(_signed(mask)) for mask in masks_left]), F.col(place))
        return F.col("fingerprint").bitwiseAND(kept)

    rest = left_of([masks[piece[0]] & ~sum(1 << at for at in piece) for piece in pieces], "piece")
    # Adaptive execution would size the tasks by what is sent, not by the variants made of it.
    parts = int(prints.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    sent = prints.select("fingerprint", F.explode(F.array(*map(F.lit, range(len(pieces))))).alias("piece")).repartition(
        parts, "piece", rest)
    bits = F.get(F.array(*[F.array(*map(F.lit, piece)) for piece in pieces]), F.col("piece"))
    variants = sent.select("fingerprint", F.explode(bits).alias("variant")).withColumn(
        "value", left_of([mask & ~(1 << at) for at, mask in enumerate(masks)], "variant"))
    return (variants.sortWithinPartitions("variant", "value")
            .select("variant", "fingerprint").mapInArrow(_linker(masks, distance), "a bigint, b bigint"))


def _signed(mask: int) -> int:
    return mask - (1 << BITS) if mask >> (BITS - 1) else mask


def near_duplicate_groups(docs: DataFrame, shingle: int = 4, distance: int = 4) -> DataFrame:
    """Documents (doc_id, text) with their `fingerprint` and `component_id`, the smallest doc_id
    that steps of at most `distance` differing bits reach, itself included.

    One row per input row. A-Z is lower-cased before shingling; a text of fewer words than a
    shingle is one shingle; texts without words, null ones too, share the fingerprint zero,
    which links like any other. A null doc_id never names a component that has another id.
    Other columns are ignored.
    """
    text = fold_case(text_or_empty(F.col("text")))
    shingled = docs.select(F.col("doc_id").cast("long"), shingle_hashes(text, shingle))
    marked = stage(shingled.mapInArrow(_fingerprinted, "doc_id bigint, fingerprint bigint"),
                   "fingerprints")
    prints = stage(marked.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")), "distinct-prints")
    roots = component_roots(fingerprint_links(prints, distance))
    rooted = stage(prints.join(roots, prints["fingerprint"] == roots["node"], "left").select(
        "fingerprint", "first_id", F.coalesce("root", "fingerprint").alias("root")), "rooted-prints")
    named = rooted.join(rooted.groupBy("root").agg(F.min("first_id").alias("component_id")), "root")
    return marked.join(stage(named.select("fingerprint", "component_id"), "components"), "fingerprint"
                       ).select("doc_id", "fingerprint", "component_id")
