"""Text rules shared by the corpus operators, as column expressions."""

from __future__ import annotations

import string
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Characters that separate words and that are stripped around lines.
BLANKS = " \t\n\x0b\x0c\r"
WORD_BREAK = r"[\x20\x09-\x0D]+"


def text_or_empty(text: Column) -> Column:
    return F.coalesce(text, F.lit(""))


def fold_case(text: Column) -> Column:
    """A-Z lower-cased, every other character unchanged.

    A text without multi-byte characters goes through the plain `lower`, which is much
    faster and changes the same letters there.
    """
    return F.when(F.octet_length(text) == F.char_length(text), F.lower(text)).otherwise(
        F.translate(text, string.ascii_uppercase, string.ascii_lowercase))


def words(text: Column) -> Column:
    """The words of a text in order; an empty array when it has none."""
    stripped = F.btrim(text_or_empty(text), F.lit(BLANKS))
    return F.when(stripped == "", F.array().cast("array<string>")).otherwise(
        F.split(stripped, WORD_BREAK))


def word_count(text: Column) -> Column:
    return F.size(words(text)).cast("long")


def uniform(*columns: Column) -> Column:
    """A number in [0, 1) that depends only on the columns' values."""
    bits = F.xxhash64(*columns)
    return F.shiftrightunsigned(bits, 11) / F.lit(float(1 << 53))


def fold(doc_id: Column, folds: int = 5) -> Column:
    """A document's fold, by a checksum of its id as text, for holding rows out of training."""
    return F.crc32(text_or_empty(doc_id.cast("string"))) % folds


def bind(value: Column, body: Callable[[Column], Column]) -> Column:
    """`body` of a value that is computed once per row.

    A function applied to each element of an array recomputes whatever it takes from outside
    the array; binding that first keeps long texts from costing the square of their length.
    """
    return F.get(F.transform(F.array(value), body), F.lit(0))
