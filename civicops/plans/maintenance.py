"""Maintenance and export jobs: next snapshots written to new folders, cells and text exports."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civicops.functions.times import instant_lit
from civicops.operators import maintenance as M
from civicops.session import ensure_utc, run_dir
from civicops.sources import cells as CELLS
from civicops.sources.tables import read_table

DEFAULT_AS_OF = "2026-06-30 23:59:59"
ACCOUNT_CELL_FIELDS = ("username", "email", "mphone_num", "custom_domain", "gender", "role_id", "permissions",
                       "active", "is_delete", "create_at")


def _t(spark: SparkSession, base: str, name: str) -> DataFrame:
    ensure_utc(spark)
    return read_table(spark, base, name)


def _save(df: DataFrame, path: str) -> DataFrame:
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path)


def post_bulk_recycle(spark: SparkSession, base: str, min_reporters: int = 3, out_dir: str | None = None) -> DataFrame:
    """Write the next post snapshot after recycling heavily reported posts; one row per post."""
    out = out_dir or run_dir(spark, "post_bulk_recycle")
    nxt = M.bulk_recycle(_t(spark, base, "posts"), _t(spark, base, "interactions"), min_reporters)
    saved = _save(nxt, f"{out}/posts")
    return saved.select("post_id", "is_delete", "changed")


def comment_retract(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    out = out_dir or run_dir(spark, "comment_retract")
    comments, posts = _t(spark, base, "comments"), _t(spark, base, "posts")
    nxt_c, nxt_p, report = M.retract_comments(comments, _t(spark, base, "accounts"), posts)
    _save(nxt_c, f"{out}/comments")
    _save(nxt_p, f"{out}/posts")
    return _save(report, f"{out}/report")


def post_cascade_purge(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    """Write the next posts, comments and interactions, and what was removed with each purged post.

    Comments and interactions are read once: the next ones lie under ``purged=false``, the removed ones under ``purged=true``.
    """
    out = out_dir or run_dir(spark, "post_cascade_purge")
    posts = _t(spark, base, "posts")
    kept, comments, interactions = M.cascade_purge(posts, _t(spark, base, "comments"), _t(spark, base, "interactions"))
    _save(kept, f"{out}/posts")
    removed = []
    for name, rows in (("comments", comments), ("interactions", interactions)):
        rows.write.mode("errorifexists").partitionBy("purged").parquet(f"{out}/{name}")
        removed.append(spark.read.schema(rows.schema).parquet(f"{out}/{name}").where("purged"))
    return _save(M.purge_manifest(posts, *removed), f"{out}/manifest")


def interaction_expire(spark: SparkSession, base: str, as_of: str = DEFAULT_AS_OF, ttl_days: int = 90,
                       out_dir: str | None = None) -> DataFrame:
    """Write kept and expired interactions apart; count both per action from the written tables."""
    out = out_dir or run_dir(spark, "interaction_expire")
    kept, expired = M.expire_rows(_t(spark, base, "interactions"), "event_time", dt.timedelta(days=ttl_days), as_of)
    k = _save(kept, f"{out}/kept").groupBy("action").agg(F.count(F.lit(1)).alias("kept"))
    e = _save(expired, f"{out}/expired").groupBy("action").agg(F.count(F.lit(1)).alias("expired"))
    both = k.join(e, "action", "full_outer")
    return both.select("action", F.coalesce("kept", F.lit(0)).cast("long").alias("kept"),
                       F.coalesce("expired", F.lit(0)).cast("long").alias("expired"))


def account_insert_unique(spark: SparkSession, base: str, cutoff: str = "2026-01-01 00:00:00",
                          out_dir: str | None = None) -> DataFrame:
    out = out_dir or run_dir(spark, "account_insert_unique")
    accounts = _t(spark, base, "accounts")
    cut = instant_lit(cutoff)
    target = accounts.where(F.col("create_at") < cut)
    incoming = accounts.where(~(F.col("create_at") < cut) | F.col("create_at").isNull())
    nxt, report = M.insert_unique(target, incoming, M.account_keys(), "user_id", ["create_at", "user_id"])
    _save(nxt, f"{out}/accounts")
    return _save(report, f"{out}/conflicts").select("user_id", "inserted", "conflict")


def _cells(spark: SparkSession, base: str) -> DataFrame:
    return CELLS.to_cells(_t(spark, base, "accounts"), "user_id", ACCOUNT_CELL_FIELDS)


def cell_bulk_load(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    """Write account fields as keyed cells ordered by row key then qualifier, and read them back."""
    out = out_dir or run_dir(spark, "cell_bulk_load")
    CELLS.write_cells(_cells(spark, base), out)
    return spark.read.parquet(out)


def cell_scan_pivot(spark: SparkSession, base: str) -> DataFrame:
    return CELLS.scan_pivot(_cells(spark, base), ["email", "mphone_num"])


def cell_export_text(spark: SparkSession, base: str, out_dir: str | None = None, single_file: bool = False) -> DataFrame:
    out = out_dir or run_dir(spark, "cell_export_text")
    lines = CELLS.delimited_lines(CELLS.scan_pivot(_cells(spark, base), ["email", "mphone_num"]),
                                  ["row_key", "email", "mphone_num"])
    CELLS.export_text(lines, out, single_file)
    return spark.read.text(out).withColumnRenamed("value", "line")


# Reference SQL (DuckDB dialect).
POST_BULK_RECYCLE_SQL = """WITH c AS (SELECT target_id FROM interactions WHERE action = 'report' AND target_type = 'post'
 AND user_id IS NOT NULL GROUP BY target_id HAVING count(DISTINCT user_id) >= 3)
SELECT post_id, CASE WHEN post_id IN (SELECT target_id FROM c) AND is_delete = 0 THEN 3 ELSE is_delete END AS is_delete,
 coalesce(post_id IN (SELECT target_id FROM c) AND is_delete = 0, false) AS changed FROM posts"""
INTERACTION_EXPIRE_SQL = """SELECT action, count(*) FILTER (WHERE NOT (event_time < TIMESTAMPTZ '2026-04-01 23:59:59+00')) AS kept,
 count(*) FILTER (WHERE event_time < TIMESTAMPTZ '2026-04-01 23:59:59+00') AS expired FROM interactions GROUP BY action"""
POST_CASCADE_PURGE_SQL = """SELECT p.post_id,
 (SELECT count(*) FROM comments c WHERE c.target_id = p.post_id) AS comments_removed,
 (SELECT count(*) FROM interactions i WHERE i.target_type = 'post' AND i.target_id = p.post_id) AS interactions_removed,
 coalesce(list_transform(p.imgs, lambda x: x.key), []) AS files
FROM posts p WHERE p.is_delete IN (2, 3)"""
CELL_SCAN_PIVOT_SQL = """SELECT user_id AS row_key, coalesce(email, '0') AS email, coalesce(mphone_num, '0') AS mphone_num FROM accounts"""
CELL_EXPORT_TEXT_SQL = """SELECT user_id || ',' || coalesce(email, '0') || ',' || coalesce(mphone_num, '0') AS line FROM accounts"""
COMMENT_RETRACT_SQL = """WITH ids AS (SELECT comment_id FROM comments WHERE user_id IN (SELECT user_id FROM accounts WHERE is_delete)),
r AS (SELECT * FROM comments WHERE comment_id IN (SELECT comment_id FROM ids) OR reply_id IN (SELECT comment_id FROM ids)),
l AS (SELECT target_id AS post_id, count(*) AS removed FROM r WHERE issued = 1 AND is_delete = 0 GROUP BY 1)
SELECT l.post_id, l.removed, p.comment_num AS comment_num_before, p.comment_num - l.removed AS comment_num_after
FROM l JOIN posts p ON p.post_id = l.post_id"""
