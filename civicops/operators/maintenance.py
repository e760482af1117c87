"""Table maintenance: a snapshot plus a table of changes gives the next snapshot.

Nothing is updated in place. Each operator returns the next state (and a
report of what changed); callers write it to a new location, so the previous
snapshot stays readable and a failed run leaves it untouched.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from civicops.functions.text import strip_ws
from civicops.functions.times import instant_lit, parse_instant


def bulk_transition(df: DataFrame, key: str, ids: DataFrame, guard: Column, updates: dict[str, Column]) -> DataFrame:
    """Apply ``updates`` to rows whose key is in ``ids`` and whose ``guard`` holds; adds ``changed``.

    ``ids`` is reduced to distinct keys before the join, so a key listed many
    times changes its row once.
    """
    marked = df.join(ids.select(F.col(key)).distinct().withColumn("_hit", F.lit(True)), key, "left")
    changed = F.coalesce(F.col("_hit") & guard, F.lit(False))
    out = marked.withColumn("changed", changed)
    for col, value in updates.items():
        out = out.withColumn(col, F.when(F.col("changed"), value).otherwise(F.col(col)))
    return out.drop("_hit")


def reported_by_many(interactions: DataFrame, min_reporters: int = 3, target_type: str = "post") -> DataFrame:
    """Targets reported by at least ``min_reporters`` distinct users."""
    reports = interactions.where((F.col("action") == "report") & (F.col("target_type") == target_type)
                                 & F.col("user_id").isNotNull())
    pairs = reports.select("target_id", "user_id").distinct()
    return (pairs.groupBy("target_id").agg(F.count(F.lit(1)).alias("reporters"))
            .where(F.col("reporters") >= min_reporters).select(F.col("target_id").alias("post_id")))


def bulk_recycle(posts: DataFrame, interactions: DataFrame, min_reporters: int = 3) -> DataFrame:
    """Move live posts reported by several distinct users to admin removal (``is_delete`` 3)."""
    ids = reported_by_many(interactions, min_reporters)
    return bulk_transition(posts, "post_id", ids, F.col("is_delete") == 0, {"is_delete": F.lit(3)})


def retract_comments(comments: DataFrame, accounts: DataFrame, posts: DataFrame):
    """Soft-delete comments of deleted accounts and their direct replies.

    Returns ``(next_comments, next_posts, report)``; the report has one row per
    post losing at least one counted (issued, live) comment.
    """
    gone = accounts.where(F.col("is_delete")).select("user_id")
    ids = comments.join(gone, "user_id", "left_semi").select("comment_id")
    direct = ids.select(F.col("comment_id").alias("_rid"), F.lit(True).alias("_r1"))
    own = ids.select(F.col("comment_id"), F.lit(True).alias("_r0"))
    marked = (comments.join(own, "comment_id", "left")
              .join(direct, F.col("reply_id") == F.col("_rid"), "left").drop("_rid"))
    retracted = F.coalesce(F.col("_r0"), F.col("_r1"), F.lit(False))
    counted = F.coalesce((F.col("issued") == 1) & (F.col("is_delete") == 0), F.lit(False))
    step = (marked.withColumn("_changed", retracted & F.coalesce(F.col("is_delete") == 0, F.lit(False)))
            .withColumn("_lost", retracted & counted))
    nxt = step.withColumn("is_delete", F.when(F.col("_changed"), F.lit(1)).otherwise(F.col("is_delete")))
    lost = (step.where("_lost").groupBy(F.col("target_id").alias("post_id")).agg(F.count(F.lit(1)).alias("removed")))
    report = (posts.select("post_id", F.col("comment_num").alias("comment_num_before"))
              .join(lost, "post_id")
              .select("post_id", F.col("removed").cast("long"), "comment_num_before",
                      (F.col("comment_num_before") - F.col("removed")).alias("comment_num_after")))
    next_posts = (posts.join(lost, "post_id", "left")
                  .withColumn("comment_num", F.col("comment_num") - F.coalesce(F.col("removed"), F.lit(0)))
                  .drop("removed"))
    next_comments = nxt.drop("_r0", "_r1", "_changed", "_lost")
    return next_comments, next_posts, report


def cascade_purge(posts: DataFrame, comments: DataFrame, interactions: DataFrame, states: Sequence[int] = (2, 3)):
    """Take out posts in the given delete states, and mark their comments and interactions.

    Returns ``(kept_posts, comments, interactions)``; the last two have all rows and a boolean
    column ``purged``, so that one pass can write kept and removed rows apart.
    """
    purged = F.coalesce(F.col("is_delete").isin(*states), F.lit(False))
    ids = posts.where(purged).select(F.col("post_id").alias("_gone")).distinct()

    def marked(rows: DataFrame, on: Column) -> DataFrame:
        return rows.join(ids, on & (F.col("target_id") == F.col("_gone")), "left").withColumn("purged", F.col("_gone").isNotNull()).drop("_gone")

    return posts.where(~purged), marked(comments, F.lit(True)), marked(interactions, F.col("target_type") == "post")


def purge_manifest(posts: DataFrame, removed_comments: DataFrame, removed_interactions: DataFrame, states: Sequence[int] = (2, 3)) -> DataFrame:
    """One row per purged post with its file keys and the number of comments and interactions removed with it."""
    def counts(rows: DataFrame, name: str) -> DataFrame:
        return rows.groupBy(F.col("target_id").alias("post_id")).agg(F.count(F.lit(1)).alias(name))

    files = F.coalesce(F.transform("imgs", lambda i: i.getField("key")), F.array().cast("array<string>"))
    return (posts.where(F.col("is_delete").isin(*states)).select("post_id", files.alias("files"))
            .join(counts(removed_comments, "comments_removed"), "post_id", "left")
            .join(counts(removed_interactions, "interactions_removed"), "post_id", "left")
            .select("post_id", F.coalesce("comments_removed", F.lit(0)).cast("long").alias("comments_removed"),
                    F.coalesce("interactions_removed", F.lit(0)).cast("long").alias("interactions_removed"), "files"))


def expire_rows(df: DataFrame, ts: str, ttl: dt.timedelta, as_of) -> tuple[DataFrame, DataFrame]:
    """Split into kept rows and rows strictly older than ``as_of - ttl`` (complementary filters)."""
    cutoff = instant_lit(parse_instant(as_of) - ttl)
    t = F.col(ts)
    return df.where((t >= cutoff) | t.isNull()), df.where(t < cutoff)


def insert_unique(target: DataFrame, incoming: DataFrame, key_exprs: Sequence[tuple[str, Column]],
                  id_col: str, order: Sequence[str]) -> tuple[DataFrame, DataFrame]:
    """Add incoming rows that break no uniqueness rule; returns ``(next_table, report)``.

    For each key, an incoming row is blocked when the target already has the key
    or an earlier incoming row (by ``order``) has it; NULL keys never conflict.
    ``conflict`` names the first blocking key. Earliest rows per key are found
    with an aggregate (``min`` of a struct), not a window, so a popular key is
    combined map-side.
    """
    cand = incoming
    blocks = []
    for name, expr in key_exprs:
        k = f"_k_{name}"
        cand = cand.withColumn(k, expr)
        taken = target.select(expr.alias(k)).where(F.col(k).isNotNull()).distinct().withColumn(f"_t_{name}", F.lit(True))
        first = (cand.where(F.col(k).isNotNull()).groupBy(k)
                 .agg(F.min(F.struct(*[F.col(o) for o in order], F.col(id_col).alias("_id"))).alias("_first"))
                 .select(k, F.col("_first._id").alias(f"_f_{name}")))
        cand = cand.join(taken, k, "left").join(first, k, "left")
        blocked = F.col(k).isNotNull() & (F.col(f"_t_{name}").isNotNull() | (F.col(f"_f_{name}") != F.col(id_col)))
        blocks.append((name, blocked))
    conflict = None
    for name, blocked in blocks:
        conflict = F.when(blocked, F.lit(name)) if conflict is None else conflict.when(blocked, F.lit(name))
    helper = [c for c in cand.columns if c.startswith(("_k_", "_t_", "_f_"))]
    decided = cand.withColumn("conflict", conflict).withColumn("inserted", F.col("conflict").isNull()).drop(*helper)
    next_table = target.unionByName(decided.where("inserted").drop("conflict", "inserted"))
    report = decided.select(id_col, "inserted", "conflict")
    return next_table, report


def account_keys() -> list[tuple[str, Column]]:
    """Uniqueness keys of accounts: trimmed lower-cased username, lower-cased email."""
    return [("username", F.lower(strip_ws(F.col("username")))), ("email", F.lower(F.col("email")))]


def upsert(target: DataFrame, changes: DataFrame, key: str, version: str, keep_from_target: Sequence[str] = (),
           insert_defaults: dict[str, Column] | None = None, first_nonzero: Sequence[str] = ()) -> DataFrame:
    """Insert new keys or update existing ones; the latest change per key wins.

    Columns in ``keep_from_target`` keep their stored values on update (counters)
    and take ``insert_defaults`` on insert; columns in ``first_nonzero`` keep the
    stored value once it is set (a first issue time). Columns that the changes do
    not have keep their stored values too.
    """
    latest = changes.groupBy(key).agg(F.max_by(F.struct(*[F.col(c) for c in changes.columns]), F.col(version)).alias("_c"))
    latest = latest.select("_c.*")
    t = target.select(*[F.col(c).alias(f"_t_{c}") for c in target.columns])
    joined = t.join(latest, F.col(f"_t_{key}") == F.col(key), "full_outer")
    has_change = F.col(key).isNotNull()
    defaults = insert_defaults or {}
    cols = []
    for c in target.columns:
        stored, new = F.col(f"_t_{c}"), (F.col(c) if c in changes.columns else F.lit(None))
        if c == key:
            value = F.coalesce(new, stored)
        elif c in keep_from_target or c not in changes.columns:
            value = F.when(stored.isNotNull() | F.col(f"_t_{key}").isNotNull(), stored).otherwise(
                defaults.get(c, F.lit(None)))
        elif c in first_nonzero:
            value = F.when(F.col(f"_t_{key}").isNotNull() & stored.isNotNull(), stored).otherwise(new)
        else:
            value = F.when(has_change, new).otherwise(stored)
        cols.append(value.alias(c))
    action = (F.when(F.col(f"_t_{key}").isNull(), "insert").when(has_change, "update").otherwise("keep"))
    return joined.select(*cols, action.alias("action"))


def propagate_rename(facts: DataFrame, dimension: DataFrame, fact_key: str, dim_key: str, name_col: str,
                     dim_name_col: str) -> DataFrame:
    """Refresh a copied name in ``facts`` from its dimension; unmatched rows keep their value."""
    dim = dimension.select(F.col(dim_key).alias("_dk"), F.col(dim_name_col).alias("_dn")).dropDuplicates(["_dk"])
    out = facts.join(dim, F.col(fact_key) == F.col("_dk"), "left")
    return out.withColumn("renamed", F.coalesce(F.col("_dn").isNotNull() & (F.col("_dn") != F.col(name_col)), F.lit(False))) \
        .withColumn(name_col, F.coalesce(F.col("_dn"), F.col(name_col))).drop("_dk", "_dn")


def sync_snapshot(stored: DataFrame, declared: DataFrame, keys: Sequence[str], keep_cols: Sequence[str],
                  protect: Column | None = None) -> DataFrame:
    """Add declared keys that are new, keep stored values (``keep_cols``) but refresh the rest on
    shared keys, and drop stored keys no longer declared unless ``protect`` holds for them.

    Adds ``sync_action``: added, kept or dropped (dropped rows are returned so they can be reported).
    """
    s = stored.select(*[F.col(c).alias(f"_s_{c}") for c in stored.columns])
    cond = None
    for k in keys:
        e = F.col(f"_s_{k}").eqNullSafe(F.col(k))
        cond = e if cond is None else cond & e
    joined = s.join(declared, cond, "full_outer")
    in_s = F.col(f"_s_{keys[0]}").isNotNull()
    in_d = F.col(keys[0]).isNotNull()
    prot = F.lit(False) if protect is None else F.coalesce(protect, F.lit(False))  # read on the merged columns
    cols = []
    for c in declared.columns:
        if c in keys:
            cols.append(F.coalesce(F.col(c), F.col(f"_s_{c}")).alias(c))
        elif c in keep_cols and c in stored.columns:
            cols.append(F.when(in_s, F.col(f"_s_{c}")).otherwise(F.col(c)).alias(c))
        else:
            fallback = F.col(f"_s_{c}") if c in stored.columns else F.lit(None)
            cols.append(F.when(in_d, F.col(c)).otherwise(fallback).alias(c))
    merged = joined.select(*cols, F.when(in_d & ~in_s, "added").when(in_d, "kept").alias("sync_action"))
    return merged.withColumn("sync_action", F.coalesce("sync_action", F.when(prot, "kept").otherwise("dropped")))


def version_snapshot(history: DataFrame, edits: DataFrame, version: str, keys: Sequence[str], value_cols: Sequence[str],
                     keep: int = 15, next_version: str | int | None = None) -> DataFrame:
    """Copy the newest version, apply ``edits`` (by ``keys``) as a new version, keep ``keep`` older versions.

    The new version is ``next_version``, or the newest number plus one.

    Versions are ranked with a distinct-and-rank over the version column only
    (one row per version), so the retention rule costs one small aggregate.
    """
    newest = history.agg(F.max(version)).first()[0]
    following = next_version if next_version is not None else (newest or 0) + 1
    current = history.where(F.col(version) == newest)
    upd = edits.select(*keys, *[F.col(c).alias(f"_e_{c}") for c in value_cols])
    applied = current.join(upd, list(keys), "full_outer")  # an edit may name a new key
    for c in value_cols:
        applied = applied.withColumn(c, F.coalesce(F.col(f"_e_{c}"), F.col(c))).drop(f"_e_{c}")
    new_rows = applied.withColumn(version, F.lit(following).cast(history.schema[version].dataType))
    combined = history.unionByName(new_rows.select(*history.columns))
    versions = combined.select(version).distinct()
    ranked = versions.withColumn("_r", F.row_number().over(Window.orderBy(F.col(version).desc())))
    keep_versions = ranked.where(F.col("_r") <= keep + 1).select(version)
    return combined.join(keep_versions, version, "left_semi")
