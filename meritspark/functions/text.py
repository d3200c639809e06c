"""Text column expressions: Unicode stripping, identity keys, validators and initials."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from .. import policy

# Unicode white space: the characters Python's str.isspace accepts (tabs, newlines, spaces,
# information separators, next line, no-break spaces and the Unicode space separators).
WHITESPACE_CODEPOINTS = (
    [0x09, 0x0A, 0x0B, 0x0C, 0x0D, 0x1C, 0x1D, 0x1E, 0x1F, 0x20, 0x85, 0xA0, 0x1680]
    + list(range(0x2000, 0x200B))
    + [0x2028, 0x2029, 0x202F, 0x205F, 0x3000]
)
WS_CLASS = "[" + "".join(f"\\u{cp:04x}" for cp in WHITESPACE_CODEPOINTS) + "]"
_STRIP_PATTERN = f"^{WS_CLASS}+|{WS_CLASS}+$"


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def strip_ws(col: Column | str) -> Column:
    """Remove Unicode white space at both ends; inner white space stays; null stays null."""
    return F.regexp_replace(_c(col), _STRIP_PATTERN, "")


def email_key(col: Column | str) -> Column:
    """Normalised email: stripped and lower-cased."""
    return F.lower(strip_ws(col))


def employee_id_key(col: Column | str) -> Column:
    """Normalised employee id: stripped and upper-cased."""
    return F.upper(strip_ws(col))


def valid_email(col: Column | str) -> Column:
    """The normalised email matches the email pattern; null is not valid."""
    return F.coalesce(email_key(col).rlike(policy.EMAIL_PATTERN), F.lit(False))


def valid_employee_id(col: Column | str) -> Column:
    """The stripped id is 3 to 20 ASCII letters, digits or hyphens; null is not valid."""
    return F.coalesce(strip_ws(col).rlike(policy.EMPLOYEE_ID_PATTERN), F.lit(False))


def initials(col: Column | str) -> Column:
    """First characters of the first two words, upper-cased; 'U' for a null or empty name.

    Words are runs of characters between Unicode white space; a name of white space only
    gives an empty text.
    """
    name = _c(col)
    words = F.filter(F.split(strip_ws(name), WS_CLASS + "+"), lambda w: F.length(w) > 0)
    firsts = F.transform(F.slice(words, 1, 2), lambda w: F.substring(w, 1, 1))
    return (
        F.when(name.isNull() | (F.length(name) == 0), F.lit("U"))
        .otherwise(F.upper(F.array_join(firsts, "")))
    )
