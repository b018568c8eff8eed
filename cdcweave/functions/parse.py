"""Strict scalar parsing shared by every operator.

Upstream ids are 64-bit and arrive as JSON strings, often above 2^53, so
they are parsed from text straight to BIGINT and never pass through a
double. Anything that is not plain decimal digits is NULL: Spark's own
cast would accept blanks and signs, which the feed must not.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Plain decimal digits, the only accepted spelling of an id.
PLAIN_DIGITS = r"^[0-9]+\z"
#: An optionally negative integer, for small enum-like fields.
SIGNED_DIGITS = r"^-?[0-9]+\z"
#: ISO-8601 date-time with a mandatory zone: Z or +hh:mm / -hh:mm.
ISO_INSTANT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]{1,9})?)?(Z|[+-][0-9]{2}:[0-9]{2})\z"


def parse_plain_id(text: Column) -> Column:
    """Text of plain decimal digits to BIGINT; anything else (or overflow) is NULL."""
    return F.when(text.rlike(PLAIN_DIGITS), text.try_cast("bigint"))


def parse_int(text: Column, type_name: str = "int") -> Column:
    """Text of an optionally signed integer to ``type_name``; else NULL."""
    return F.when(text.rlike(SIGNED_DIGITS), text.try_cast(type_name))


def iso_instant(text: Column) -> Column:
    """An ISO-8601 instant with Z or an offset to TIMESTAMP; anything else is NULL."""
    return F.when(text.rlike(ISO_INSTANT), text.try_cast("timestamp"))


def is_true_text(text: Column, loose: bool = False) -> Column:
    """True only for JSON ``true`` or the text ``true``; missing or other values are false.

    With ``loose``, other spellings of yes count too, in any letter case.
    """
    return F.coalesce(F.lower(text).isin("true", "t", "yes", "y", "1") if loose else text == "true", F.lit(False))


def first_present(struct_col: Column, fields: tuple[str, ...]) -> Column:
    """First alias field of a parsed payload that is present and not null, as text."""
    return F.coalesce(*[struct_col.getField(f) for f in fields])


def cast_text(text: Column, type_name: str) -> Column:
    """Lenient cast of payload text to a declared column type (NULL on failure).

    BIGINT/INT/SMALLINT use the strict integer rules above; strings are kept
    exactly as given; other types go through ``try_cast``.
    """
    t = type_name.strip().lower()
    if t in ("bigint", "long"):
        return parse_plain_id(text)
    if t in ("int", "integer", "smallint", "tinyint"):
        return parse_int(text, t)
    if t in ("string", "varchar", "text"):
        return text
    if t == "boolean":
        return F.when(text == "true", F.lit(True)).when(text == "false", F.lit(False))
    if t in ("timestamp", "timestamptz"):
        return iso_instant(text)
    if t.endswith("[]"):
        return F.transform(F.from_json(text, "array<string>"), lambda item: cast_text(item, t[:-2]))
    return text.try_cast(t)
