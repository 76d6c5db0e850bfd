"""Text cleaning expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from millrace.functions.numeric import INTEGER_TEXT

# Outer white space removed from raw lines: space, tab, CR, LF, vertical tab, form feed.
OUTER_SPACE = r"^[ \t\r\n\x0b\x0c]+|[ \t\r\n\x0b\x0c]+$"


def _c(col) -> Column:
    return F.col(col) if isinstance(col, str) else col


def strip_outer(col) -> Column:
    """Remove leading and trailing white space, tabs and carriage returns included.

    ``trim`` only removes spaces, so a regular expression is used.
    """
    return F.regexp_replace(_c(col), OUTER_SPACE, "")


def split_name(col, strict: bool = False) -> tuple[Column, Column]:
    """First and last piece of a name split at every single space.

    ``Ann Marie Lee`` gives ``Ann``/``Lee`` and a lone token fills both. In
    strict mode both are null unless the name has exactly two non-empty pieces.
    """
    parts = F.split(_c(col), " ", -1)
    first = F.element_at(parts, 1)
    last = F.element_at(parts, -1)
    if strict:
        ok = (F.size(parts) == 2) & (F.length(first) > 0) & (F.length(last) > 0)
        return F.when(ok, first), F.when(ok, last)
    return first, last


def two_part_name_ok(col) -> Column:
    """True when the name splits at spaces into exactly two non-empty pieces."""
    parts = F.split(_c(col), " ", -1)
    return (
        _c(col).isNotNull()
        & (F.size(parts) == 2)
        & (F.length(F.element_at(parts, 1)) > 0)
        & (F.length(F.element_at(parts, -1)) > 0)
    )


def canonicalize_surface(col) -> Column:
    """Playing surface: any ``Grass,`` variant is ``Grass``; a name ending in
    ``Turf`` is ``FieldTurf``; anything else, null included, is unchanged."""
    c = _c(col)
    return (
        F.when(c.contains("Grass,"), F.lit("Grass"))
        .when(c.endswith("Turf"), F.lit("FieldTurf"))
        .otherwise(c)
    )


def to_whole_int(col, default: int | None = 0, type_name: str = "int") -> Column:
    """Read text as a whole integer (surrounding white space allowed); else ``default``."""
    t = F.trim(_c(col).cast("string"))
    parsed = F.when(t.rlike(INTEGER_TEXT), t.try_cast(type_name))
    return parsed if default is None else F.coalesce(parsed, F.lit(default).cast(type_name))


def parse_grouped_int(col, default: int = 0) -> Column:
    """Integer text with thousands commas (``76,416``); anything unreadable gives ``default``."""
    return to_whole_int(F.replace(_c(col).cast("string"), F.lit(","), F.lit("")), default)


def bool_text(col) -> Column:
    """A boolean as the text ``True`` / ``False`` (null stays null)."""
    c = _c(col)
    return F.when(c, F.lit("True")).when(~c, F.lit("False"))
