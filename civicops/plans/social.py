"""Interaction-log jobs: views, likes, follows, reports and hot targets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from civicops.operators import reports as R
from civicops.operators import social as S
from civicops.session import ensure_utc
from civicops.sources.tables import read_table

DEFAULT_AS_OF = "2026-06-30 23:59:59"


def _t(spark: SparkSession, base: str, name: str) -> DataFrame:
    ensure_utc(spark)
    return read_table(spark, base, name)


def post_unique_views(spark: SparkSession, base: str) -> DataFrame:
    return S.unique_views(_t(spark, base, "interactions"))


def approx_distinct_viewers(spark: SparkSession, base: str) -> DataFrame:
    return S.approx_distinct_viewers(_t(spark, base, "interactions"))


def heavy_hitter_targets(spark: SparkSession, base: str, k: int = 20) -> DataFrame:
    return S.heavy_hitters(_t(spark, base, "interactions"), k)


def like_state(spark: SparkSession, base: str) -> DataFrame:
    return S.like_state(_t(spark, base, "interactions"))


def follow_edges(spark: SparkSession, base: str) -> DataFrame:
    return S.follow_edges(_t(spark, base, "interactions"), _t(spark, base, "accounts"))


def follow_degrees(spark: SparkSession, base: str) -> DataFrame:
    accounts = _t(spark, base, "accounts")
    return S.follow_degrees(accounts, S.follow_edges(_t(spark, base, "interactions"), accounts))


def follow_lists(spark: SparkSession, base: str) -> DataFrame:
    accounts = _t(spark, base, "accounts")
    return S.follow_lists(S.follow_edges(_t(spark, base, "interactions"), accounts), accounts)


def author_leaderboard(spark: SparkSession, base: str, k: int = 50) -> DataFrame:
    return S.author_leaderboard(_t(spark, base, "posts"), _t(spark, base, "interactions"),
                                _t(spark, base, "accounts"), k)


def report_recency(spark: SparkSession, base: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    return R.report_recency(_t(spark, base, "interactions"), as_of)


def report_rollup(spark: SparkSession, base: str) -> DataFrame:
    return R.report_rollup(_t(spark, base, "interactions"))


# Reference SQL (DuckDB dialect).
_EVENTS = "(SELECT DISTINCT * FROM interactions)"
POST_UNIQUE_VIEWS_SQL = """SELECT target_id AS post_id, count(DISTINCT event_id) AS views, count(DISTINCT session_id) AS sessions
FROM interactions WHERE action = 'view' AND target_type = 'post' GROUP BY target_id"""
LIKE_STATE_SQL = """SELECT target_type, target_id, count(*) FILTER (WHERE n % 2 = 1) AS like_count FROM (
 SELECT target_type, target_id, user_id, count(DISTINCT event_id) AS n FROM interactions
 WHERE action = 'like' AND user_id IS NOT NULL GROUP BY 1, 2, 3) GROUP BY 1, 2"""
FOLLOW_EDGES_SQL = """SELECT follower_id, followee_id, since FROM (
 SELECT user_id AS follower_id, target_id AS followee_id, event_time AS since, action,
   row_number() OVER (PARTITION BY user_id, target_id ORDER BY event_time DESC, event_id DESC) AS rn
 FROM interactions WHERE action IN ('follow', 'unfollow') AND target_type = 'user' AND user_id IS NOT NULL
   AND user_id <> target_id AND user_id IN (SELECT user_id FROM accounts) AND target_id IN (SELECT user_id FROM accounts))
WHERE rn = 1 AND action = 'follow'"""
FOLLOW_DEGREES_SQL = f"""WITH e AS ({FOLLOW_EDGES_SQL})
SELECT a.user_id, (SELECT count(*) FROM e WHERE e.followee_id = a.user_id) AS fans,
 (SELECT count(*) FROM e WHERE e.follower_id = a.user_id) AS following FROM accounts a"""
FOLLOW_LISTS_SQL = f"""WITH e AS ({FOLLOW_EDGES_SQL})
SELECT e.follower_id, e.followee_id, CAST(row_number() OVER (PARTITION BY e.follower_id ORDER BY e.since, e.followee_id) AS INT) AS position,
 f.username AS follower_name, g.username AS followee_name
FROM e LEFT JOIN accounts f ON f.user_id = e.follower_id LEFT JOIN accounts g ON g.user_id = e.followee_id"""
AUTHOR_LEADERBOARD_SQL = f"""WITH v AS ({POST_UNIQUE_VIEWS_SQL}), l AS ({LIKE_STATE_SQL}),
p AS (SELECT p.user_id, count(*) AS posts, coalesce(sum(v.sessions), 0)::BIGINT AS sessions, coalesce(sum(l.like_count), 0)::BIGINT AS likes
 FROM posts p LEFT JOIN v ON v.post_id = p.post_id LEFT JOIN l ON l.target_type = 'post' AND l.target_id = p.post_id
 WHERE p.issued = 1 AND p.is_delete = 0 AND p.audit_score < 99 GROUP BY p.user_id)
SELECT CAST(row_number() OVER (ORDER BY sessions DESC, likes DESC, p.user_id) AS INT) AS rank, p.user_id, a.username, posts, sessions, likes
FROM p LEFT JOIN accounts a USING (user_id) ORDER BY rank LIMIT 50"""
REPORT_RECENCY_SQL = """SELECT target_type, count(*) AS items,
 count(*) FILTER (WHERE last_report >= TIMESTAMPTZ '2026-06-24 00:00:00+00') AS in_7_days,
 count(*) FILTER (WHERE last_report >= TIMESTAMPTZ '2026-06-30 00:00:00+00') AS today,
 count(*) FILTER (WHERE last_report >= TIMESTAMPTZ '2026-06-30 15:59:59+00') AS in_8_hours,
 count(*) FILTER (WHERE last_report >= TIMESTAMPTZ '2026-06-30 20:59:59+00') AS in_3_hours
FROM (SELECT target_type, target_id, max(event_time) AS last_report FROM interactions WHERE action = 'report' GROUP BY 1, 2)
GROUP BY target_type"""
REPORT_ROLLUP_SQL = r"""WITH v AS (SELECT DISTINCT target_type, target_id, event_id, event_time,
   lower(regexp_replace(category, '^\s+|\s+$', '', 'g')) AS category, regexp_replace(details, '^\s+|\s+$', '', 'g') AS details
 FROM interactions WHERE action = 'report'),
ok AS (SELECT * FROM v WHERE category IN ('ad', 'junk_info', 'plagiarize', 'other')
 AND (category <> 'other' OR coalesce(length(details), 0) > 0)),
c AS (SELECT target_type, target_id, category, count(DISTINCT event_id) AS cnt,
   coalesce(list_sort(list_distinct(list(details) FILTER (WHERE length(details) > 0))), []) AS details
 FROM ok GROUP BY 1, 2, 3),
t AS (SELECT target_type, target_id, count(DISTINCT event_id) AS total, max(event_time) AS last_time FROM ok GROUP BY 1, 2)
SELECT c.*, t.total, t.last_time FROM c JOIN t USING (target_type, target_id)"""
