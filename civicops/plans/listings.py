"""Listing jobs over the stored accounts, comments and likes, and the recount of post counters."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civicops.operators import listings as L
from civicops.operators import social as S
from civicops.session import ensure_utc, run_dir
from civicops.sources.tables import read_table


def _t(spark: SparkSession, base: str, name: str) -> DataFrame:
    ensure_utc(spark)
    return read_table(spark, base, name)


def _comment_likes(spark: SparkSession, base: str) -> DataFrame:
    return _t(spark, base, "platform_log").where("kind = 'comment_like'").select("user_id", "comment_id", "time")


def account_listing(spark: SparkSession, base: str, status: str = "normal", keyword: str = "", per_page: int = 10) -> DataFrame:
    roles = _t(spark, base, "platform_items").where("kind = 'role'").select(
        F.col("key").alias("role_id"), F.col("name").alias("role_name"))
    return L.account_listing(_t(spark, base, "accounts"), roles, _t(spark, base, "login_log"), status, keyword, per_page)


def comment_listing(spark: SparkSession, base: str, status: str = "is_issued", keyword: str = "",
                    order_by: str = "issue_time", per_page: int = 10, viewer_id: str | None = None) -> DataFrame:
    """Without ``viewer_id``, the listing is that of the user with most like actions on comments."""
    likes = _comment_likes(spark, base)
    return L.comment_listing(_t(spark, base, "comments"), likes, viewer_id or L.most_active_liker(likes), status,
                             keyword, order_by, per_page)


def current_likes(spark: SparkSession, base: str) -> DataFrame:
    return L.current_likes(_t(spark, base, "interactions"), _comment_likes(spark, base))


def post_counter_rebuild(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    """Write the post table with corrected counters and report each post's counters and whether they had drifted."""
    interactions = _t(spark, base, "interactions")
    out = out_dir or run_dir(spark, "post-counters")
    posts = _t(spark, base, "posts")
    counted = L.recounted_posts(posts, S.like_state(interactions), _t(spark, base, "comments"), S.unique_views(interactions))
    # One pass counts; the table and the report are both taken from what it wrote.
    counted.write.parquet(f"{out}/counted")
    counted = spark.read.parquet(f"{out}/counted")
    counted.drop("changed").write.parquet(f"{out}/posts")
    return counted.select("post_id", "like", "comment_num", "pv", "changed")


# Reference SQL (DuckDB dialect).
ACCOUNT_LISTING_SQL = """WITH s AS (SELECT user_id, list(time ORDER BY time DESC) AS sign_ins FROM (
 SELECT user_id, time, row_number() OVER (PARTITION BY user_id ORDER BY time DESC, login_id DESC) AS n FROM login_log) WHERE n <= 30 GROUP BY user_id),
r AS (SELECT DISTINCT key, name FROM platform_items WHERE kind = 'role'),
a AS (SELECT *, row_number() OVER (ORDER BY create_at DESC, user_id) AS position, count(*) OVER () AS data_total
 FROM accounts WHERE active AND NOT is_delete)
SELECT position, (position + 9) // 10 AS page, data_total, a.user_id, username, r.name AS role_name, coalesce(sign_ins, []) AS sign_ins
FROM a LEFT JOIN r ON r.key = a.role_id LEFT JOIN s ON s.user_id = a.user_id"""
COMMENT_LISTING_SQL = """WITH l AS (SELECT * FROM platform_log WHERE kind = 'comment_like'),
v AS (SELECT user_id FROM l GROUP BY user_id ORDER BY count(*) DESC, user_id LIMIT 1),
m AS (SELECT comment_id FROM l WHERE user_id = (SELECT user_id FROM v) GROUP BY comment_id HAVING count(*) % 2 = 1),
c AS (SELECT comment_id, row_number() OVER (ORDER BY issue_time DESC NULLS LAST, comment_id) AS position, count(*) OVER () AS data_total
 FROM comments WHERE issued = 1 AND is_delete = 0 AND audit_score < 99)
SELECT position, (position + 9) // 10 AS page, data_total, c.comment_id, m.comment_id IS NOT NULL AS liked
FROM c LEFT JOIN m ON m.comment_id = c.comment_id"""
CURRENT_LIKES_SQL = """SELECT user_id, target_type, target_id, max(time) AS since FROM (
 SELECT user_id, target_type, target_id, max(event_time) AS time FROM interactions WHERE action = 'like'
 GROUP BY user_id, target_type, target_id, event_id
 UNION ALL SELECT user_id, 'comment', comment_id, time FROM platform_log WHERE kind = 'comment_like' AND comment_id IS NOT NULL)
WHERE user_id IS NOT NULL GROUP BY user_id, target_type, target_id HAVING count(*) % 2 = 1"""
POST_COUNTER_REBUILD_SQL = """WITH l AS (SELECT target_id, count(*) AS n FROM (SELECT target_id, user_id FROM interactions
 WHERE action = 'like' AND target_type = 'post' AND user_id IS NOT NULL GROUP BY target_id, user_id HAVING count(DISTINCT event_id) % 2 = 1) GROUP BY target_id),
c AS (SELECT target_id, count(*) AS n FROM comments WHERE type = 'post' AND issued = 1 AND is_delete = 0 AND audit_score < 99 GROUP BY target_id),
v AS (SELECT target_id, count(DISTINCT session_id) AS n FROM interactions WHERE action = 'view' AND target_type = 'post' GROUP BY target_id),
p AS (SELECT post_id, coalesce(l.n, 0) AS "like", coalesce(c.n, 0) AS comment_num, coalesce(v.n, 0) AS pv,
  posts."like" AS old_like, posts.comment_num AS old_comment_num, posts.pv AS old_pv
 FROM posts LEFT JOIN l ON l.target_id = post_id LEFT JOIN c ON c.target_id = post_id LEFT JOIN v ON v.target_id = post_id)
SELECT post_id, "like", comment_num, pv, ("like", comment_num, pv) IS DISTINCT FROM (old_like, old_comment_num, old_pv) AS changed FROM p"""
