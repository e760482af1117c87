"""Lookups that the platform did one row at a time, re-expressed as joins and windows.

* ``latest_match``: as-of join of attempts to the newest earlier issued record.
* ``geo_enrich``: address ranges by the leading bits of their networks.
* ``unreferenced_rows``: parents no live child refers to (anti join).
* ``role_access``: which roles meet a rule's bit mask.
* ``unread_counts`` and ``named_counters``: message counters in one pass.
"""

from __future__ import annotations

import ipaddress
import sys
from collections.abc import Iterator, Mapping, Sequence

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from civicops.operators.joins import broadcast_if_small

# Helpers in this module run inside Python workers; ship them by value so
# executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def latest_match(attempts: DataFrame, issued: DataFrame, key: str, ts: str, value: str, attempt_id: str,
                 ttl_seconds: int = 600, chunk_seconds: int = 86_400) -> DataFrame:
    """For each attempt, the newest issued record of its key at or before it.

    Adds ``issued_at``, ``issued_value``, ``age_s`` and ``valid`` (values equal
    ignoring case and age under ``ttl_seconds``). Both sides are unioned and the
    newest issued record is carried forward with ``last(..., ignorenulls)``, so
    no pair of rows is ever formed. The carry runs per (key, time chunk); the
    newest record of each earlier chunk comes from a scan over per-chunk
    summaries, so a busy key spreads over its chunks.
    """
    width = chunk_seconds * 1_000_000
    a = attempts.select(F.col(key), F.col(ts).alias("_t"), F.lit(1).alias("_side"), F.col(attempt_id).alias("_aid"),
                        F.col(value).alias("_v"), F.lit(None).cast("struct<t:timestamp,v:string>").alias("_iss"))
    i = issued.select(F.col(key), F.col(ts).alias("_t"), F.lit(0).alias("_side"),
                      F.lit(None).cast(attempts.schema[attempt_id].dataType).alias("_aid"),
                      F.lit(None).cast("string").alias("_v"),
                      F.struct(F.col(ts).alias("t"), F.col(value).cast("string").alias("v")).alias("_iss"))
    both = a.unionByName(i).withColumn("_c", F.floor(F.unix_micros("_t") / F.lit(width)))
    w = Window.partitionBy(key, "_c").orderBy("_t", "_side").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    local = both.withColumn("_last", F.last("_iss", ignorenulls=True).over(w)).where(F.col("_side") == 1)
    newest = (both.where(F.col("_side") == 0).groupBy(key, "_c")
              .agg(F.max(F.struct(F.col("_t").alias("k"), F.col("_iss").alias("iss"))).alias("_m")))
    # Attempt chunks with no issued record of their own still need the carry: add them as empty summaries.
    att_chunks = local.select(F.col(key).alias("_ck"), F.col("_c").alias("_cc")).distinct()
    all_chunks = (newest.select(F.col(key).alias("_ck"), F.col("_c").alias("_cc"), F.col("_m.iss").alias("_own"))
                  .unionByName(att_chunks.withColumn("_own", F.lit(None).cast("struct<t:timestamp,v:string>"))))
    carried = all_chunks.groupBy("_ck", "_cc").agg(F.max("_own").alias("_own")).withColumn(
        "_prev", F.last("_own", ignorenulls=True).over(
            Window.partitionBy("_ck").orderBy("_cc").rowsBetween(Window.unboundedPreceding, -1))).drop("_own")
    joined = local.join(carried, F.col(key).eqNullSafe(F.col("_ck")) & (F.col("_c") == F.col("_cc")), "left")
    last = F.coalesce(F.col("_last"), F.col("_prev"))
    age = F.unix_micros("_t") - F.unix_micros(last.getField("t"))
    valid = F.coalesce((F.lower(F.col("_v")) == F.lower(last.getField("v"))) & (age < ttl_seconds * 1_000_000),
                       F.lit(False))
    return joined.select(F.col("_aid").alias(attempt_id), key, F.col("_t").alias(ts), F.col("_v").alias(value),
                         last.getField("t").alias("issued_at"), last.getField("v").alias("issued_value"),
                         (age / 1_000_000).alias("age_s"), valid.alias("valid"))


def _address(text: str | None) -> int | None:
    """An IPv4 or IPv6 address as a number of 128 bits, an IPv4 one as its IPv6 form; None if malformed."""
    try:
        found = ipaddress.ip_address(text or "")
    except ValueError:
        return None
    return int(found) if found.version == 6 else int(found) + (0xFFFF << 32)


def _network_rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Ranges with each of the networks that make them up: the bits that its addresses share."""
    for pdf in batches:
        place, rows = [], []
        for i, (first, last) in enumerate(zip(map(_address, pdf["first_ip"]), map(_address, pdf["last_ip"]))):
            if first is None or last is None or first > last:
                continue
            for network in ipaddress.summarize_address_range(ipaddress.IPv6Address(first), ipaddress.IPv6Address(last)):
                place.append(i)
                rows.append((f"{int(network.network_address):0128b}"[:network.prefixlen], f"{last - first:039d}", f"{first:039d}"))
        columns = {c: pdf[c].to_numpy(object)[place] for c in pdf}
        yield pd.DataFrame(columns | {c: np.array([r[i] for r in rows], object) for i, c in enumerate(("_bits", "_width", "_first"))})


def geo_enrich(logins: DataFrame, ranges: DataFrame, ip_col: str = "ip") -> DataFrame:
    """Attach the geo columns of the narrowest address range holding each login's IP; no match gives NULL.

    ``ranges`` has ``first_ip`` and ``last_ip``, IPv4 or IPv6, both included. A range of any width is a few
    networks at most (254), each known by the leading bits of its addresses. Each different address is looked up
    once, by its leading bits of every length that some network has.
    """
    geo_cols = [c for c in ranges.columns if c not in ("first_ip", "last_ip")]
    schema = T.StructType([*ranges.schema.fields, *[T.StructField(c, T.StringType()) for c in ("_bits", "_width", "_first")]])
    networks = ranges.mapInPandas(_network_rows, schema)
    lengths = sorted(r[0] for r in networks.select(F.length("_bits")).distinct().collect())  # 129 at most
    to_bits = F.pandas_udf(lambda ips: ips.map(lambda ip: None if (n := _address(ip)) is None else f"{n:0128b}"), "string")
    ips = logins.select(F.col(ip_col).alias("_ip")).distinct().withColumn("_all", to_bits("_ip")).where("_all IS NOT NULL")
    leading = F.array(*[F.left("_all", F.lit(n)) for n in lengths]).cast("array<string>")
    found = (ips.select("_ip", F.explode(leading).alias("_bits")).join(networks, "_bits").groupBy("_ip")
             .agg(F.min(F.struct("_width", "_first", *geo_cols)).alias("_geo")))
    return logins.join(found, F.col(ip_col) == F.col("_ip"), "left").select(
        *logins.columns, *[F.col(f"_geo.{c}").alias(c) for c in geo_cols])


def unreferenced_rows(parents: DataFrame, children: DataFrame, parent_key: str, child_key: str,
                      live: Column | None = None) -> DataFrame:
    """Parents with no (live) child referring to them."""
    kids = children if live is None else children.where(live)
    return parents.join(kids.select(F.col(child_key).alias(parent_key)).distinct(), parent_key, "left_anti")


def role_access(rules: DataFrame, roles: DataFrame, accounts: DataFrame, permissions: Mapping[str, int]) -> DataFrame:
    """One row per rule and role: what the rule requires, whether the role has it, and how many live accounts that admits.

    A rule's ``custom_permission`` replaces its ``permission`` unless it is null or 0. A role is
    allowed if it shares a bit with what is required, or if nothing is. The result has every pair,
    so each rule meets the roles, of which a platform has few.
    """
    required = F.coalesce(F.when(F.col("custom_permission") != 0, F.col("custom_permission")), "permission", F.lit(0)).cast("long")
    names = F.array_compact(F.array(*[F.when(F.col("required").bitwiseAND(F.lit(bit).cast("long")) != 0, name)
                                      for name, bit in sorted(permissions.items())]))
    live = accounts.where("active AND NOT is_delete").groupBy(F.col("role_id").alias("of")).agg(F.count(F.lit(1)).alias("live"))
    held = roles.select("role_id", F.coalesce("permission", F.lit(0)).alias("held")).join(live, F.col("role_id") == F.col("of"), "left")
    allowed = (F.col("required") == 0) | (F.col("required").bitwiseAND(F.col("held")) != 0)
    return (rules.select("rule_id", required.alias("required")).crossJoin(broadcast_if_small(held, 10_000))
            .select("rule_id", "role_id", "required", allowed.alias("allowed"), names.alias("permission_names"),
                    F.when(allowed, F.coalesce("live", F.lit(0))).otherwise(0).cast("long").alias("live_accounts")))


def unread_counts(messages: DataFrame, user: str = "user_id", label: str = "label", status: str = "status",
                  read_value: str = "have_read") -> DataFrame:
    """Messages per user and label whose status is not read; a missing status counts as unread."""
    unread = messages.where(~F.col(status).eqNullSafe(F.lit(read_value)))
    return unread.groupBy(user, label).agg(F.count(F.lit(1)).alias("unread"))


def named_counters(df: DataFrame, counters: Sequence[tuple[str, Column]]) -> DataFrame:
    """Fixed named counters in one pass: one row per name, zero when nothing matches."""
    wide = df.agg(*[F.count_if(F.coalesce(cond, F.lit(False))).alias(f"c{i}") for i, (_, cond) in enumerate(counters)])
    rows = F.array(*[F.struct(F.lit(name).alias("counter"), F.col(f"c{i}").alias("value"))
                     for i, (name, _) in enumerate(counters)])
    return wide.select(F.explode(rows).alias("r")).select("r.counter", "r.value")
