"""Finding credentials in texts, with weak parts linked by where they stand.

Some patterns are telling on their own: an assignment to a secret's name, a cloud access
key, a long hexadecimal string. Other parts of a credential look like ordinary text: a user
name, a bare random token, a service address. Those count only when complementary parts
stand within the same scope, a stretch of characters around them. That interval join is a
window over each document's parts in text order, so its work grows with the number of parts
and not with their pairs.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import stage
from .text import text_or_empty


@dataclass(frozen=True)
class Pattern:
    """`part` says what it contributes to a credential; `strong` ones need no company.
    A match counts if `group` has at least `chars` characters, all kinds of `needs` among them."""

    kind: str
    part: str
    strong: bool
    regex: str
    group: int = 0
    chars: int = 0
    needs: str = ""


_ASSIGNED = r"""["']?\x20*[:=]\x20*["']?"""

#: In the order in which spans that start together are listed.
PATTERNS = (
    Pattern("assign", "secret", True, rf"(?i:(password|passwd|secret|token|api_?key)){_ASSIGNED}"
                                      r"([A-Za-z0-9+/_.=-]+)", group=2, chars=6),
    Pattern("access", "identifier", True, r"AKIA[A-Z0-9]{16,}"),
    Pattern("hex", "secret", True, r"[0-9a-f]{24,}"),
    Pattern("identifier", "identifier", False,
            rf"(?i:client_?id|access_?key_?id|user_?name|account_?id){_ASSIGNED}[A-Za-z0-9@._-]+"),
    Pattern("secret", "secret", False, r"[A-Za-z0-9+/]{32,}={0,2}",
            needs=r"^(?=.*[0-9])(?=.*[a-z])(?=.*[A-Z])"),
    Pattern("endpoint", "endpoint", False,
            r"(?:https?|s3|ftp|jdbc:[a-z]+|postgres(?:ql)?|mysql|mongodb|redis|amqps?)://[^\s\"'<>]+"),
)
BASE_KINDS = tuple(p.kind for p in PATTERNS if p.strong)


def _found(text: Column, rank: int) -> Column:
    """Matches of one pattern in order: the characters before each (since the last match),
    its length, and whether it counts. Null without a match, which most texts are."""
    pattern = PATTERNS[rank]
    between = F.split(text, pattern.regex)
    matches = F.regexp_extract_all(text, F.lit(pattern.regex), F.lit(0))
    judged = F.regexp_extract_all(text, F.lit(pattern.regex), F.lit(pattern.group)) \
        if pattern.group else matches
    counts = F.transform(judged, lambda m: (F.char_length(m) >= pattern.chars)
                         & (m.rlike(pattern.needs) if pattern.needs else F.lit(True)))
    # There is one stretch more than there are matches; the last one follows no match.
    zipped = F.filter(F.arrays_zip(matches.alias("m"), counts.alias("ok"), between.alias("before")),
                      lambda x: x["m"].isNotNull())
    rows = F.transform(zipped, lambda x, at: F.struct(
        F.lit(rank).alias("rank"), at.alias("nth"), F.char_length(x["before"]).alias("gap"),
        F.char_length(x["m"]).alias("length"), x["ok"].alias("ok")))
    return F.when(text.rlike(pattern.regex), rows)


def credential_spans(docs: DataFrame, reach: int = 300) -> DataFrame:
    """Credential spans of every document (doc_id, text): doc_id and `spans`, an array of
    (start, rank, end, kind) in text order, one row per input row.

    Offsets count code points, the end is exclusive, and matches of one kind never overlap.
    Strong kinds always count. A weak secret counts with an identifier or endpoint that starts
    within `reach` characters of it, a weak identifier or endpoint with a secret there; weak
    parts inside a strong span add nothing. A null or empty text has no spans. Rows that
    repeat a doc_id and text get equal answers. Other columns are ignored.
    """
    text = text_or_empty(F.col("text"))
    key = ["doc_id", "text_hash"]
    scanned = stage(docs.select("doc_id", F.xxhash64(text).alias("text_hash"), F.flatten(
        F.array_compact(F.array(*[_found(text, rank) for rank in range(len(PATTERNS))]))
    ).alias("matches")), "secret-matches")

    in_order = Window.partitionBy(*key, "rank").orderBy("nth")
    end = F.sum(F.col("gap") + F.col("length")).over(in_order)
    parts = (scanned.select(*key, F.inline("matches")).distinct()
             .withColumn("end", end).filter("ok")
             .withColumn("start", F.col("end") - F.col("length")))

    part = F.get(F.array(*[F.lit(p.part) for p in PATTERNS]), F.col("rank"))
    strong = F.get(F.array(*[F.lit(p.strong) for p in PATTERNS]), F.col("rank"))
    by_start = Window.partitionBy(*key).orderBy("start")
    scope = by_start.rangeBetween(-reach, reach)
    # Strong spans that start later can't hold a part, so the frame ends at the part itself.
    inside = F.coalesce(F.max(F.when(strong, F.col("end"))).over(
        by_start.rangeBetween(Window.unboundedPreceding, 0)) >= F.col("end"), F.lit(False))
    near_secret = F.max(part == "secret").over(scope)
    near_other = F.max(part != "secret").over(scope)
    linked = F.when(part == "secret", near_other).otherwise(near_secret)
    kind = F.get(F.array(*[F.lit(p.kind) for p in PATTERNS]), F.col("rank"))
    spans = (parts.withColumn("counts", strong | (linked & ~inside)).filter("counts")
             .groupBy(*key).agg(F.sort_array(F.collect_list(
                 F.struct("start", "rank", "end", kind.alias("kind")))).alias("spans"))
             .select(F.col("doc_id").alias("_id"), F.col("text_hash").alias("_hash"), "spans"))
    joined = scanned.select(*key).join(
        spans, F.col("doc_id").eqNullSafe(F.col("_id")) & (F.col("text_hash") == F.col("_hash")), "left")
    return joined.select("doc_id", F.coalesce("spans", F.array().cast(spans.schema["spans"].dataType))
                         .alias("spans"))
