"""Moderation lifecycle predicates of posts, comments and accounts.

A NULL in a tested field makes the test false: the predicates are written for
``where`` and ``when``, where NULL already counts as false, and are left
unwrapped so Parquet scans can take them as pushed filters. Use ``flag`` to
turn one into a never-NULL boolean value. ``threshold`` is the audit score at
or above which content counts as flagged (99 by default).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DEFAULT_THRESHOLD = 99

POST_STATUSES = ("is_issued", "not_audit", "unqualified", "draft", "no_issued", "recycle", "user_remove")
COMMENT_STATUSES = ("is_issued", "not_audit", "unqualified", "user_remove")


def flag(expr: Column) -> Column:
    """A predicate as a boolean value, NULL read as false."""
    return F.coalesce(expr, F.lit(False))


def status_predicate(entity: str, status: str, threshold: int = DEFAULT_THRESHOLD) -> Column:
    """Predicate of one named status for ``post``, ``comment`` or ``user``."""
    issued, deleted = F.col("issued"), F.col("is_delete")
    audited, score = F.col("audited"), F.col("audit_score")
    live = (issued == 1) & (deleted == 0)
    if entity == "user":
        table = {
            "normal": (~F.col("is_delete")) & F.col("active"),
            "inactive": (~F.col("is_delete")) & (~F.col("active")),
            "cancelled": F.col("is_delete"),
        }
        return table[status]
    common = {
        "is_issued": live & (score < threshold),
        "not_audit": live & (audited == 0) & (score >= threshold),
        "unqualified": live & (audited == 1) & (score >= threshold),
    }
    if status in common:
        return common[status]
    if entity == "post":
        table = {
            "draft": (issued == 0) & (deleted == 0),
            "no_issued": (issued == 0) | (deleted == 1) | ((audited == 1) & (score >= threshold)),
            "recycle": deleted == 1,
            "user_remove": deleted.isin(2, 3),
        }
    elif entity == "comment":
        table = {"user_remove": deleted.isin(1, 2)}
    else:
        raise ValueError(f"unknown entity {entity!r}")
    if status not in table:
        raise ValueError(f"unknown status {status!r} for {entity}")
    return table[status]


def is_issued(threshold: int = DEFAULT_THRESHOLD) -> Column:
    return status_predicate("post", "is_issued", threshold)


def matching_statuses(entity: str, threshold: int = DEFAULT_THRESHOLD) -> Column:
    """Array of every status an item satisfies, in declaration order."""
    names = POST_STATUSES if entity == "post" else COMMENT_STATUSES
    return F.array_compact(F.array(*[
        F.when(status_predicate(entity, n, threshold), F.lit(n)) for n in names]))
