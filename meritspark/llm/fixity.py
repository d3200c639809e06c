"""Fixity audit of archived web records: hash trees that find damage without rereading it all.

Every record of a replica is hashed once. Hashes are combined over ordered offset ranges,
ranges over files, files over groups, up to one root. Equal roots mean equal replicas. Where
they differ, only the children of differing nodes are compared, down to single records.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import stage

_KEY = ["file_group", "file", "range"]
#: Bytes of a file under one lowest node, ranges under the next, and file groups.
_SPAN, _FAN, _GROUPS = 1 << 20, 64, 4096


def _parent(level: int) -> dict[str, Column]:
    """How a node's key becomes that of the node above it, from level - 1 to `level`."""
    return {
        1: {"range": F.floor(F.col("range") / _FAN)},
        2: {"range": F.lit(0).cast("long")},
        3: {"file": F.lit("")},
        4: {"file_group": F.floor(F.col("file_group") / _FAN)},
        5: {"file_group": F.lit(0).cast("long")},
    }[level]


_TOP = 5


@dataclass(frozen=True)
class HashTree:
    """A replica's tree below `path`: `records`, and nodes by level up to the root."""

    spark: SparkSession
    path: str

    @property
    def records(self) -> DataFrame:
        return self.spark.read.parquet(f"{self.path}/records")

    def nodes(self, level: int) -> DataFrame:
        return self.spark.read.parquet(f"{self.path}/nodes-{level}")


def build_tree(records: DataFrame, path: str) -> HashTree:
    """Hash the records (file, offset, record_id, content) of a replica into a tree below
    `path`, a new folder. `content` is text or binary.

    Null content differs from empty content. A null file or offset counts as a file without a
    name or as offset -1. Records repeated at one offset count as often as they occur. No
    records give a tree without nodes. Other columns are ignored.
    """
    tree = HashTree(records.sparkSession, path)
    file = F.coalesce("file", F.lit(""))
    offset = F.coalesce(F.col("offset").cast("long"), F.lit(-1).cast("long"))
    (records.select(
        F.pmod(F.xxhash64(file), F.lit(_GROUPS)).alias("file_group"), file.alias("file"),
        F.floor(offset / _SPAN).alias("range"), offset.alias("offset"), "record_id",
        F.coalesce(F.sha2("content", 256), F.lit("null")).alias("hash"))
     .groupBy(*_KEY, "offset", "record_id", "hash").agg(F.count(F.lit(1)).alias("copies"))
     .write.parquet(f"{path}/records"))

    def combined(children: DataFrame, *order: str) -> DataFrame:
        # Few children each: a range holds few records, and each level above fans out by 64.
        ordered = F.sort_array(F.collect_list(F.concat_ws(":", *order, "hash")))
        return children.groupBy(*_KEY).agg(F.sha2(F.array_join(ordered, ","), 256).alias("hash"))

    place = F.lpad(F.col("offset").cast("string"), 20, "0")
    below = tree.records.withColumn("place", place)
    combined(below, "place", "record_id", "copies").write.parquet(f"{path}/nodes-0")
    for level in range(1, _TOP + 1):
        name = F.concat_ws("/", *_KEY)
        children = tree.nodes(level - 1).withColumn("place", name).withColumns(_parent(level))
        combined(children, "place").write.parquet(f"{path}/nodes-{level}")
    return tree


def _differing(left: DataFrame, right: DataFrame, key: list[str]) -> DataFrame:
    """Keys whose hash differs or that only one side has."""
    none = F.lit(None).cast("string")
    sides = left.select(*key, F.col("hash").alias("left_hash"), none.alias("right_hash")).unionByName(
        right.select(*key, none.alias("left_hash"), F.col("hash").alias("right_hash")))
    # Grouping also brings null ids together, which a join would keep apart.
    return (sides.groupBy(*key).agg(F.max("left_hash").alias("left_hash"), F.max("right_hash").alias("right_hash"))
            .filter(~F.col("left_hash").eqNullSafe(F.col("right_hash"))))


def damaged_records(left: HashTree, right: HashTree) -> DataFrame:
    """Where two replicas differ: record_id, file, offset, `problem` and both hashes.

    `problem` is 'changed' when both hold the record at that offset but with other content or
    another number of times, 'missing' when only the left one holds it, 'extra' when only the
    right one does. Records without an id are told apart by file and offset alone.
    """
    suspects = _differing(left.nodes(_TOP), right.nodes(_TOP), _KEY)
    for level in range(_TOP - 1, -1, -1):
        # Both replicas use the nodes found so far; stored, they aren't searched for again.
        above = stage(suspects.select(*[F.col(c).alias(f"_{c}") for c in _KEY]), "differing-nodes")
        parent = {c: F.col(c) for c in _KEY} | _parent(level + 1)
        inside = F.lit(True)
        for c in _KEY:
            inside = inside & (parent[c] == F.col(f"_{c}"))
        suspects = _differing(*[side.nodes(level).join(above, inside, "left_semi") for side in (left, right)], _KEY)
    place, ranges = [*_KEY, "offset", "record_id"], stage(suspects.select(*_KEY), "differing-nodes")

    def held(tree: HashTree) -> DataFrame:
        return (tree.records.join(ranges, _KEY, "left_semi").groupBy(*place)
                .agg(F.array_join(F.sort_array(F.collect_list(F.concat_ws("*", "hash", "copies"))), ",").alias("hash")))

    found = _differing(held(left), held(right), place)
    problem = F.when(F.col("right_hash").isNull(), "missing").when(F.col("left_hash").isNull(), "extra")
    return found.select("record_id", "file", F.col("offset"), problem.otherwise("changed").alias("problem"),
                        "left_hash", "right_hash")
