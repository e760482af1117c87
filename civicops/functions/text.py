"""Text helpers built from native string and regex expressions (Java regex dialect)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Leading or trailing runs of Unicode white space (Java's \s with UNICODE_CHARACTER_CLASS).
_EDGE_SPACE = r"(?U)^\s+|\s+$"


def strip_ws(c: Column) -> Column:
    """Remove leading and trailing white space, Unicode spaces included."""
    return F.regexp_replace(c, _EDGE_SPACE, "")


def is_blank(c: Column) -> Column:
    """True for NULL or white-space-only text."""
    return c.isNull() | (strip_ws(c) == "")


def contains_match(c: Column, pattern: str, ignore_case: bool = True) -> Column:
    """Unanchored regex search; NULL text never matches. Case folding covers Unicode letters."""
    flags = "(?iu)" if ignore_case else ""
    return F.coalesce(c.rlike(flags + pattern), F.lit(False))


def any_element_matches(arr: Column, pattern: str, ignore_case: bool = True) -> Column:
    flags = "(?iu)" if ignore_case else ""
    return F.coalesce(F.exists(arr, lambda t: t.rlike(flags + pattern)), F.lit(False))


def extract_or_null(c: Column, pattern: str, group: int = 1) -> Column:
    """First match group of ``pattern``, or NULL when the pattern does not match."""
    return F.when(c.rlike(pattern), F.regexp_extract(c, pattern, group))


def strip_tags(c: Column) -> Column:
    """Remove every span from a ``<`` to the next ``>``."""
    return F.regexp_replace(c, "<[^>]*>", "")


def plain_text(c: Column) -> Column:
    """Text without tags and without white space around it."""
    return strip_ws(strip_tags(c))


def mask_phone(c: Column) -> Column:
    """First three characters, ``****``, last four; shorter than seven gives ``****``."""
    return (F.when(c.isNull(), F.lit(None).cast("string"))
            .when(F.length(c) < 7, F.lit("****"))
            .otherwise(F.concat(F.substring(c, 1, 3), F.lit("****"), F.substring(c, -4, 4))))


def url_host(c: Column) -> Column:
    """Full host name of a URL, lower-cased; NULL when the URL has no parsable host."""
    return F.lower(F.try_parse_url(c, F.lit("HOST")))


def url_path(c: Column) -> Column:
    """Path of a URL without the query."""
    return F.try_parse_url(c, F.lit("PATH"))
