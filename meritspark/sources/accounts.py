"""The account store: public account fields under a fixed schema, as JSON Lines or Parquet.

Credentials are never part of these schemas, so no job can read or write them.
"""

from __future__ import annotations

import json
import re
from collections import Counter
from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .versions import latest_version, read_version

# The nine public fields, in store order; created_at is ISO-8601 text in the store.
STORE_SCHEMA = T.StructType([
    T.StructField("user_id", T.StringType()),
    T.StructField("full_name", T.StringType()),
    T.StructField("employee_id", T.StringType()),
    T.StructField("email", T.StringType()),
    T.StructField("department", T.StringType()),
    T.StructField("role", T.StringType()),
    T.StructField("role_locked", T.BooleanType()),
    T.StructField("admin_created", T.BooleanType()),
    T.StructField("created_at", T.StringType()),
])
PUBLIC_FIELDS = [f.name for f in STORE_SCHEMA.fields]
# The same with each account's place in the store, from 1.
PLACED_SCHEMA = T.StructType([T.StructField("store_position", T.LongType()), *STORE_SCHEMA.fields])


def with_store_schema(df: DataFrame) -> DataFrame:
    """Exactly the nine public fields with their types; an absent field is null."""
    cols = []
    for f in STORE_SCHEMA.fields:
        if f.name in df.columns:
            cols.append(F.col(f.name).cast(f.dataType).alias(f.name))
        else:
            cols.append(F.lit(None).cast(f.dataType).alias(f.name))
    return df.select(*cols)


def parse_instant(col) -> F.Column:
    """ISO-8601 text with offset, with or without fractional seconds, to a timestamp."""
    return F.col(col).try_cast("timestamp") if isinstance(col, str) else col.try_cast("timestamp")


def scan_accounts(df: DataFrame) -> DataFrame:
    """Public fields as stored, plus created_at read as an instant (null when unreadable)."""
    return with_store_schema(df).withColumn("created_at", parse_instant("created_at"))


def read_account_store(spark: SparkSession, path: str, fmt: str = "json") -> DataFrame:
    """Accounts from JSON Lines, from one JSON array over any number of lines, or from Parquet.
    Text that isn't JSON is an error."""
    if fmt == "json":
        # Only the first character comes here: an array may fill a single line.
        start = spark.read.text(path).select(F.ltrim("value", F.lit("\ufeff \t")).substr(1, 1).alias("sign")).filter(
            F.col("sign") != "").first()
        is_array = start is not None and start["sign"] == "["
        return spark.read.schema(STORE_SCHEMA).option("mode", "FAILFAST").json(path, multiLine=is_array)
    return with_store_schema(spark.read.parquet(path))


def write_account_store(accounts: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Write the store as JSON Lines. mode 'overwrite' replaces it; 'seed' writes only when
    no store exists at `path` yet and otherwise leaves it untouched."""
    spark_mode = {"overwrite": "overwrite", "seed": "ignore"}[mode]
    with_store_schema(accounts).write.mode(spark_mode).json(path)


def _array_objects(text: str) -> Iterator[dict]:
    """The objects of a text that is one JSON array, one after the other; anything else is an error."""
    decoder, gap = json.JSONDecoder(), re.compile(r"[ \t\n\r]*")

    def sign(at: int, allowed: str) -> int:
        at = gap.match(text, at).end()
        if at == len(text) or text[at] not in allowed:
            raise ValueError(f"not a JSON array of accounts: expected one of '{allowed}' at character {at}")
        return at

    at = sign(0, "[") + 1
    more = text[sign(at, "{]")] == "{"
    while more:
        found, at = decoder.raw_decode(text, sign(at, "{"))
        yield found
        at = sign(at, ",]")
        more = text[at] == ","
        at += more
    at = gap.match(text, sign(at, "]") + 1).end()
    if at != len(text):
        raise ValueError(f"not a JSON array of accounts: more text follows at character {at}")


#: Text is cut after each of these signs, so that tasks can share a file with or without line breaks.
_END = "}"
_STRING = re.compile(r'"[^"\\]*(?:\\.[^"\\]*)*"', re.DOTALL)
_BLOCK_SCHEMA = "block long, quoted boolean, pieces long, bytes long, still_quoted boolean, deeper long, ends string"


def _follow(piece: str, quoted: bool) -> tuple[bool, int]:
    """Whether a piece that begins inside a string (`quoted`) or outside ends inside one, and how many
    more brackets are open after it and the sign that ends it."""
    bare, unclosed, _ = _STRING.sub("", f'"{piece}' if quoted else piece).partition('"')
    return bool(unclosed), bare.count("{") + bare.count("[") - bare.count("]") - (not unclosed)


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, Iterator[tuple[str, int]]]]:
    """The pieces of each block of the file, with their length in bytes."""
    pieces = (row for batch in batches for row in zip(*(column.to_pylist() for column in batch.columns)))
    for block, rows in groupby(pieces, key=itemgetter(0)):
        yield block, ((text, size) for _, text, size in rows)


def _outline(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """What each block does to strings and brackets, were it to begin outside or inside a string.
    `ends` counts the objects that end in it by the brackets then open, from its start."""
    for block, pieces in _blocks(batches):
        states, ends, number, total = [False, True], [Counter(), Counter()], 0, 0
        depths = [0, 0]
        for text, size in pieces:
            number, total = number + 1, total + size + 1
            for way in (0, 1):
                states[way], deeper = _follow(text, states[way])
                depths[way] += deeper
                if not states[way]:
                    ends[way][depths[way]] += 1
        yield pa.RecordBatch.from_pydict({
            "block": [block] * 2, "quoted": [False, True], "pieces": [number] * 2, "bytes": [total] * 2,
            "still_quoted": states, "deeper": depths, "ends": [json.dumps(found) for found in ends]})


def _stored_account(text: str, place: int, complete: bool) -> list[dict]:
    """The public fields of the object in a file's `place`th stretch of text, which runs from the end of
    the object before to its own. The last stretch isn't `complete`: it only closes the array."""
    def as_stored(value, kind: T.DataType):
        if value is None or isinstance(value, bool if kind == T.BooleanType() else str):
            return value
        if kind == T.BooleanType():
            raise ValueError(f"not true, false or null: {json.dumps(value)}")
        return json.dumps(value, ensure_ascii=False)

    first = place == 1
    array = (text.removeprefix("\ufeff") if first else "[{}" + text) + ("]" if complete else "")
    return [{"store_position": place} | {f.name: as_stored(found.get(f.name), f.dataType) for f in STORE_SCHEMA}
            for found in list(_array_objects(array))[not first:]]


def read_account_file(spark: SparkSession, path: str) -> DataFrame:
    """Accounts of a file that holds one JSON array of objects, in any number of lines.

    `store_position` is an object's place from 1; the public fields are as in the file, null where
    they are null or absent, and no other field is read. Numbers in text fields are kept as text.
    A file that isn't an array of objects stops the job with an error.

    Tasks read blocks of the file, piece by piece. A first pass tells for each block whether it begins
    inside a string, how many brackets are open there and how many objects came before. In the second,
    each task reads the objects of its block; only those that lie across blocks are put together first."""
    kinds = {T.LongType(): pa.int64(), T.StringType(): pa.string(), T.BooleanType(): pa.bool_()}
    arrow_schema = pa.schema([(field.name, kinds[field.dataType]) for field in PLACED_SCHEMA])
    cut_schema = arrow_schema.append(pa.field("block", pa.int64())).append(pa.field("text", pa.string())).append(
        pa.field("complete", pa.bool_()))

    file = spark.read.option("lineSep", _END).text(path).select(
        F.col("_metadata.file_block_start").alias("block"), "value", F.octet_length("value").alias("size"),
        "_metadata.file_path", "_metadata.file_size")
    if len(file.inputFiles()) != 1:
        raise ValueError(f"expected one account file at {path}")
    pieces = file.select("block", "value", "size")
    outline = {(row.block, row.quoted): row for row in pieces.mapInArrow(_outline, _BLOCK_SCHEMA).collect()}
    if not outline:
        raise ValueError(f"not a JSON array of accounts: {path} is empty")
    starts, quoted, depth, before, length = {}, False, 0, 0, 0
    for block in sorted({block for block, _ in outline}):
        row = outline[block, quoted]
        starts[block] = quoted, depth, before
        before += json.loads(row.ends).get(str(1 - depth), 0)
        quoted, depth, length = row.still_quoted, depth + row.deeper, length + row.bytes
    # The last piece has no sign after it, unless the file ends with one. Readers skip a mark of 3 bytes at the start.
    if file.select("file_size").first()[0] - length in (0, 3):
        raise ValueError(f"not a JSON array of accounts: {path} ends with {_END}")
    last = block, row.pieces

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The accounts within each block, and as text what lies before the first end and after the last."""
        for block, pieces in _blocks(batches):
            quoted, depth, place = starts[block]
            rows, held, at_edge = [], [], True
            for number, (text, _) in enumerate(pieces, start=1):
                quoted, deeper = _follow(text, quoted)
                depth += deeper
                held.append(text if (block, number) == last else text + _END)
                if depth == 1 and not quoted and (block, number) != last:
                    place += 1
                    text, held = "".join(held), []
                    rows += [{"store_position": place, "block": block, "text": text, "complete": True}] if at_edge else (
                        _stored_account(text, place, True))
                    at_edge = False
                if len(rows) >= 10_000:
                    yield pa.RecordBatch.from_pylist(rows, cut_schema)
                    rows = []
            if held:
                rows.append({"store_position": place + 1, "block": block, "text": "".join(held), "complete": False})
            yield pa.RecordBatch.from_pylist(rows, cut_schema)

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_pylist([account for row in batch.to_pylist() for account in _stored_account(
                "".join(part["text"] for part in row["parts"]), row["store_position"], row["complete"])], arrow_schema)

    found = pieces.mapInArrow(cut, T.StructType([*PLACED_SCHEMA.fields, T.StructField("block", T.LongType()),
                                                 T.StructField("text", T.StringType()),
                                                 T.StructField("complete", T.BooleanType())]))
    across = (found.filter(F.col("text").isNotNull()).groupBy("store_position")
              .agg(F.array_sort(F.collect_list(F.struct("block", "text"))).alias("parts"), F.max("complete").alias("complete"))
              .mapInArrow(join, PLACED_SCHEMA))
    return found.filter(F.col("text").isNull()).select(*PLACED_SCHEMA.names).unionByName(across)


def read_live_store(spark: SparkSession, store: str, version: int | None = None) -> DataFrame:
    """The accounts of a live store, as of its latest version or a given one."""
    return read_version(spark, store, PLACED_SCHEMA, latest_version(spark, store) if version is None else version)
