"""Format rules of the platform and row validation built from them."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from civicops.functions.text import is_blank, strip_ws

# Format rules as regular expressions (Java dialect, ASCII classes).
NAME_FORBIDDEN = r"[.*#?]"
HANDLE = r"[A-Za-z0-9]{4}"
EMAIL = r"^[A-Za-z0-9_.\-]+@[A-Za-z0-9\-]+(\.[A-Za-z0-9\-]+)+\z"
PHONE = r"^[0-9]{11}\z"
URL = r"https?://[A-Za-z0-9\-]+(\.[A-Za-z0-9\-]+)+"

KNOWN_ROLES = ("r_member", "r_author", "r_editor", "r_admin", "r_root", "r_guest")


def name_ok(c: Column) -> Column:
    return (F.length(c) > 0) & ~c.rlike(NAME_FORBIDDEN)


def handle_ok(c: Column) -> Column:
    return c.rlike(HANDLE)


def email_ok(c: Column) -> Column:
    return c.rlike(EMAIL)


def phone_ok(c: Column) -> Column:
    return c.rlike(PHONE)


def url_ok(c: Column) -> Column:
    return c.rlike(URL)


def password_ok(c: Column) -> Column:
    """Eight or more characters that are not one run of ascending consecutive code points."""
    codes = F.transform(F.split(c, ""), lambda ch: F.ascii(ch))
    idx = F.sequence(F.lit(1), F.size(codes) - 1)
    ascending = F.forall(idx, lambda i: F.element_at(codes, i + 1) == F.element_at(codes, i) + 1)
    return (F.length(c) >= 8) & ~ascending


CHECKS = (
    ("username", "name", name_ok),
    ("username", "handle", handle_ok),
    ("email", "email", email_ok),
    ("mphone_num", "phone", phone_ok),
)


def format_audit(df: DataFrame, checks=CHECKS) -> DataFrame:
    """Per (column, format): non-NULL values checked and how many fail, in one pass."""
    aggs = []
    for col, fmt, rule in checks:
        c = F.col(col)
        aggs += [F.count(c).alias(f"{col}|{fmt}|checked"),
                 F.count_if(c.isNotNull() & ~rule(c)).alias(f"{col}|{fmt}|failing")]
    wide = df.agg(*aggs)
    rows = F.array(*[F.struct(F.lit(col).alias("column"), F.lit(fmt).alias("format"),
                              F.col(f"`{col}|{fmt}|checked`").alias("checked"),
                              F.col(f"`{col}|{fmt}|failing`").alias("failing")) for col, fmt, _ in checks])
    return wide.select(F.explode(rows).alias("r")).select("r.*")


def first_failure(rules: Sequence[tuple[str, Column]]) -> Column:
    """Name of the first rule whose failure predicate holds, else NULL."""
    out = None
    for name, failed in rules:
        cond = F.coalesce(failed, F.lit(False))
        out = F.when(cond, F.lit(name)) if out is None else out.when(cond, F.lit(name))
    return out


def account_rules(roles: Sequence[str] = KNOWN_ROLES, username_max: int = 30) -> list[tuple[str, Column]]:
    u, e, p, r = F.col("username"), F.col("email"), F.col("mphone_num"), F.col("role_id")
    return [
        ("username_required", is_blank(u)),
        ("username_length", F.length(strip_ws(u)) > username_max),
        ("email_required", is_blank(e)),
        ("email_format", ~email_ok(e)),
        ("phone_format", p.isNotNull() & ~phone_ok(p)),
        ("role_unknown", r.isNull() | ~r.isin(*roles)),
    ]


def validate(df: DataFrame, rules: Sequence[tuple[str, Column]]) -> DataFrame:
    """Add ``valid`` and ``reason`` (the first failed rule)."""
    reason = first_failure(rules)
    return df.withColumn("reason", reason).withColumn("valid", F.col("reason").isNull())
