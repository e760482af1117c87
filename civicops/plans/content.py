"""Content-platform jobs over the stored post, comment and account tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civicops.functions import formats
from civicops.functions.status import DEFAULT_THRESHOLD
from civicops.operators import content as P
from civicops.operators import reports as R
from civicops.operators import social as S
from civicops.session import ensure_utc, run_dir
from civicops.sources.tables import read_table

DEFAULT_AS_OF = "2026-06-30 23:59:59"


def _t(spark: SparkSession, base: str, name: str) -> DataFrame:
    ensure_utc(spark)
    return read_table(spark, base, name)


def post_status_sets(spark: SparkSession, base: str) -> DataFrame:
    return P.status_sets(_t(spark, base, "posts"), _t(spark, base, "comments"))


def post_keyword_search(spark: SparkSession, base: str, pattern: str = "lantern|灯",
                        status: str = "is_issued") -> DataFrame:
    return P.keyword_search(_t(spark, base, "posts"), pattern, status).select(
        "post_id", "user_id", "title", "issue_time")


def default_viewer(posts: DataFrame, accounts: DataFrame) -> str:
    """The account with the most posts (ties by smallest id): a single scalar."""
    counts = posts.groupBy("user_id").agg(F.count(F.lit(1)).alias("n")).join(
        accounts.select("user_id"), "user_id", "left_semi")
    row = counts.orderBy(F.col("n").desc(), F.col("user_id").asc()).select("user_id").first()
    if row is None:
        raise ValueError("no account has posts")
    return row["user_id"]


def viewer_is_admin(accounts: DataFrame, viewer_id: str) -> bool:
    return accounts.where((F.col("user_id") == viewer_id) & F.col("role_id").isin(*P.ADMIN_ROLES)).limit(1).count() > 0


def _visible(spark: SparkSession, base: str, viewer_id: str | None):
    posts, accounts = _t(spark, base, "posts"), _t(spark, base, "accounts")
    viewer = viewer_id or default_viewer(posts, accounts)
    return P.visible_to(posts, viewer, viewer_is_admin(accounts, viewer)), viewer


def post_visible_to_viewer(spark: SparkSession, base: str, viewer_id: str | None = None) -> DataFrame:
    visible, _ = _visible(spark, base, viewer_id)
    return visible.select("post_id", "own")


def post_with_author(spark: SparkSession, base: str) -> DataFrame:
    out = P.with_author(_t(spark, base, "posts"), _t(spark, base, "accounts"))
    return out.select("post_id", "user_id", "title", "author_name", "author_avatar_key", "author_active")


def post_viewer_flags(spark: SparkSession, base: str, viewer_id: str | None = None) -> DataFrame:
    visible, viewer = _visible(spark, base, viewer_id)
    interactions, accounts = _t(spark, base, "interactions"), _t(spark, base, "accounts")
    edges = S.follow_edges(interactions, accounts)
    return S.viewer_flags(visible.select("post_id", "user_id"), interactions, edges, viewer)


def posts_in_categories(spark: SparkSession, base: str, names: Sequence[str] = ("tech", "Sports")) -> DataFrame:
    return P.in_categories(_t(spark, base, "posts"), names).select("post_id", "category")


def top_posts(spark: SparkSession, base: str, k: int = 100) -> DataFrame:
    return P.top_posts(_t(spark, base, "posts"), k)


def post_page(spark: SparkSession, base: str, page: int = 3, per_page: int = 10) -> DataFrame:
    return P.post_page(_t(spark, base, "posts"), page, per_page)


def unified_search(spark: SparkSession, base: str, pattern: str = "lantern", per_page: int = 10) -> DataFrame:
    return P.unified_search(_t(spark, base, "posts"), _t(spark, base, "accounts"), pattern, per_page)


DEFAULT_SELECTIONS = (("hobby", ("music", "games", "books")), ("outdoor", ("travel", "Sports", "photo")))


def named_selections(spark: SparkSession, base: str, selections=DEFAULT_SELECTIONS) -> DataFrame:
    return P.named_selections(_t(spark, base, "posts"), selections)


def post_prepare(spark: SparkSession, base: str) -> DataFrame:
    return P.prepare_posts(_t(spark, base, "posts"))


def post_image_extract(spark: SparkSession, base: str) -> DataFrame:
    return P.extract_images(_t(spark, base, "posts"), "post_id", "content")


def post_asset_urls(spark: SparkSession, base: str, cdn: str = "https://cdn.example.test") -> DataFrame:
    return P.asset_urls(_t(spark, base, "posts"), _t(spark, base, "accounts"), cdn)


def account_public_copy(spark: SparkSession, base: str) -> DataFrame:
    return P.public_copy(_t(spark, base, "accounts")).select(
        "user_id", "username", "mphone_num", "custom_domain", "gender", "role_id", "active", "is_delete", "create_at")


def account_validation_quarantine(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    """Split accounts into valid and quarantined tables (with the first failed rule)."""
    checked = formats.validate(_t(spark, base, "accounts"), formats.account_rules())
    out = out_dir or run_dir(spark, "account_validation_quarantine")
    checked.where("valid").drop("valid", "reason").write.mode("errorifexists").parquet(f"{out}/valid")
    checked.where("NOT valid").drop("valid").write.mode("errorifexists").parquet(f"{out}/quarantine")
    good = spark.read.parquet(f"{out}/valid").select("user_id", F.lit(True).alias("valid"),
                                                       F.lit(None).cast("string").alias("reason"))
    bad = spark.read.parquet(f"{out}/quarantine").select("user_id", F.lit(False).alias("valid"), "reason")
    return good.unionByName(bad)


def account_format_audit(spark: SparkSession, base: str) -> DataFrame:
    return formats.format_audit(_t(spark, base, "accounts"))


DEFAULT_BLOCK_RULES = ("river.*", ".*market signal.*", "的.*|.*理")


def block_rule_screen(spark: SparkSession, base: str, rules: Sequence[str] = DEFAULT_BLOCK_RULES) -> DataFrame:
    return P.rule_screen(_t(spark, base, "comments"), _t(spark, base, "accounts"), rules)


def orphan_uploads(spark: SparkSession, base: str) -> DataFrame:
    return P.orphan_uploads(_t(spark, base, "posts"))


DEFAULT_RESOURCES = (("/api/post", 0), ("/api/comment", 1), ("/api/media", 2), ("/api/admin/users", 2147483648))


def permission_audit(spark: SparkSession, base: str, resources=DEFAULT_RESOURCES) -> DataFrame:
    return P.permission_audit(_t(spark, base, "accounts"), resources)


def content_activity_summary(spark: SparkSession, base: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    return R.activity_summary(_t(spark, base, "posts"), _t(spark, base, "comments"), _t(spark, base, "accounts"), as_of)


def post_daily_trend(spark: SparkSession, base: str, as_of: str = DEFAULT_AS_OF, days: int = 7) -> DataFrame:
    return R.post_daily_trend(_t(spark, base, "posts"), as_of, days)


def comment_daily_trend(spark: SparkSession, base: str, as_of: str = DEFAULT_AS_OF, days: int = 7) -> DataFrame:
    return R.daily_trend(_t(spark, base, "comments"), "issue_time", as_of, days)


def comment_notifications(spark: SparkSession, base: str) -> DataFrame:
    return S.comment_notifications(_t(spark, base, "comments"), _t(spark, base, "posts"))


def comment_reply_tree(spark: SparkSession, base: str) -> DataFrame:
    return S.reply_tree(spark, _t(spark, base, "comments"))


def broadcast_audience(spark: SparkSession, base: str, usernames: Sequence[str] | None = None,
                       channels: Sequence[str] = ("email", "sms")) -> DataFrame:
    return S.broadcast_audience(_t(spark, base, "accounts"), usernames, channels)


# Reference SQL (DuckDB dialect).
_ISSUED = "(issued = 1 AND is_delete = 0 AND audit_score < 99)"
POST_STATUS_SETS_SQL = f"""
SELECT 'post' AS entity, post_id AS item_id, s AS status FROM posts, (VALUES
 ('is_issued'), ('not_audit'), ('unqualified'), ('draft'), ('no_issued'), ('recycle'), ('user_remove')) v(s)
WHERE coalesce(CASE s
  WHEN 'is_issued' THEN {_ISSUED}
  WHEN 'not_audit' THEN issued = 1 AND is_delete = 0 AND audited = 0 AND audit_score >= 99
  WHEN 'unqualified' THEN issued = 1 AND is_delete = 0 AND audited = 1 AND audit_score >= 99
  WHEN 'draft' THEN issued = 0 AND is_delete = 0
  WHEN 'no_issued' THEN coalesce(issued = 0, false) OR coalesce(is_delete = 1, false) OR coalesce(audited = 1 AND audit_score >= 99, false)
  WHEN 'recycle' THEN is_delete = 1
  WHEN 'user_remove' THEN is_delete IN (2, 3) END, false)
UNION ALL
SELECT 'comment', comment_id, s FROM comments, (VALUES ('is_issued'), ('not_audit'), ('unqualified'), ('user_remove')) v(s)
WHERE coalesce(CASE s
  WHEN 'is_issued' THEN {_ISSUED}
  WHEN 'not_audit' THEN issued = 1 AND is_delete = 0 AND audited = 0 AND audit_score >= 99
  WHEN 'unqualified' THEN issued = 1 AND is_delete = 0 AND audited = 1 AND audit_score >= 99
  WHEN 'user_remove' THEN is_delete IN (1, 2) END, false)
"""
POST_KEYWORD_SEARCH_SQL = f"""SELECT post_id, user_id, title, issue_time FROM posts WHERE coalesce({_ISSUED}, false) AND (
 coalesce(regexp_matches(title, 'lantern|灯', 'i'), false) OR coalesce(regexp_matches(content, 'lantern|灯', 'i'), false)
 OR coalesce(regexp_matches(category, 'lantern|灯', 'i'), false)
 OR coalesce(len(list_filter(tags, lambda t: regexp_matches(t, 'lantern|灯', 'i'))) > 0, false))"""
POST_WITH_AUTHOR_SQL = """SELECT p.post_id, p.user_id, p.title, a.username AS author_name, a.avatar_url.key AS author_avatar_key,
 a.active AS author_active FROM posts p LEFT JOIN accounts a USING (user_id)"""
POSTS_IN_CATEGORIES_SQL = "SELECT post_id, category FROM posts WHERE category IN ('tech', 'Sports')"
TOP_POSTS_SQL = f"""SELECT CAST(row_number() OVER (ORDER BY "like" DESC, comment_num DESC, pv DESC, issue_time DESC NULLS LAST, post_id) AS INT) AS rank,
 post_id, "like", comment_num, pv, issue_time FROM posts WHERE coalesce({_ISSUED}, false)
 ORDER BY rank LIMIT 100"""
POST_PAGE_SQL = f"""WITH s AS (SELECT post_id, issue_time, row_number() OVER (ORDER BY issue_time DESC, update_time DESC, post_id) AS position,
 count(*) OVER () AS data_total FROM posts WHERE coalesce({_ISSUED}, false))
SELECT position, post_id, issue_time, data_total, 3 AS current_page, CAST(ceil(data_total / 10) AS BIGINT) AS page_total
FROM s WHERE position BETWEEN 21 AND 30"""
NAMED_SELECTIONS_SQL = """SELECT 'hobby' AS label, post_id, title FROM posts WHERE category IN ('music', 'games', 'books')
UNION ALL SELECT 'outdoor', post_id, title FROM posts WHERE category IN ('travel', 'Sports', 'photo')"""
POST_ASSET_URLS_SQL = """SELECT 'post_img' AS entity, post_id AS owner_id, CAST(i AS INT) AS position,
 'https://cdn.example.test/' || imgs[i].key AS url FROM posts, range(1, len(imgs) + 1) r(i)
UNION ALL SELECT 'avatar', user_id, 1, CASE WHEN avatar_url.key IS NULL OR avatar_url.key = ''
 THEN 'https://cdn.example.test/static/default-avatar.png' ELSE 'https://cdn.example.test/' || avatar_url.key END FROM accounts"""
ACCOUNT_PUBLIC_COPY_SQL = """SELECT user_id, username, CASE WHEN mphone_num IS NULL THEN NULL WHEN length(mphone_num) < 7 THEN '****'
 ELSE substr(mphone_num, 1, 3) || '****' || right(mphone_num, 4) END AS mphone_num, custom_domain, gender, role_id,
 active, is_delete, create_at FROM accounts"""
ACCOUNT_FORMAT_AUDIT_SQL = r"""SELECT 'username' AS "column", 'name' AS format, count(username) AS checked,
 count(*) FILTER (WHERE username IS NOT NULL AND NOT (length(username) > 0 AND NOT regexp_matches(username, '[.*#?]'))) AS failing FROM accounts
UNION ALL SELECT 'username', 'handle', count(username), count(*) FILTER (WHERE username IS NOT NULL AND NOT regexp_matches(username, '[A-Za-z0-9]{4}')) FROM accounts
UNION ALL SELECT 'email', 'email', count(email), count(*) FILTER (WHERE email IS NOT NULL AND NOT regexp_matches(email, '^[A-Za-z0-9_.\-]+@[A-Za-z0-9\-]+(\.[A-Za-z0-9\-]+)+$')) FROM accounts
UNION ALL SELECT 'mphone_num', 'phone', count(mphone_num), count(*) FILTER (WHERE mphone_num IS NOT NULL AND NOT regexp_matches(mphone_num, '^[0-9]{11}$')) FROM accounts"""
PERMISSION_AUDIT_SQL = """SELECT user_id, resource, (required = 0 OR coalesce(active AND NOT is_delete AND (permissions & required) <> 0, false)) AS allowed,
 CAST(CASE WHEN permissions = 0 THEN 0 ELSE length(bin(permissions)) END AS INT) AS rank
FROM accounts, (VALUES ('/api/post', 0::BIGINT), ('/api/comment', 1), ('/api/media', 2), ('/api/admin/users', 2147483648)) r(resource, required)"""
CONTENT_ACTIVITY_SUMMARY_SQL = """SELECT 'post' AS entity, count(*) AS total,
 count(*) FILTER (WHERE issue_time >= TIMESTAMPTZ '2026-06-24 00:00:00+00') AS last_7_days,
 count(*) FILTER (WHERE issue_time >= TIMESTAMPTZ '2026-06-01 00:00:00+00') AS last_30_days,
 count(*) FILTER (WHERE issued = 1 AND is_delete = 0 AND audited = 0 AND audit_score >= 99) AS backlog FROM posts
UNION ALL SELECT 'comment', count(*), count(*) FILTER (WHERE issue_time >= TIMESTAMPTZ '2026-06-24 00:00:00+00'),
 count(*) FILTER (WHERE issue_time >= TIMESTAMPTZ '2026-06-01 00:00:00+00'),
 count(*) FILTER (WHERE issued = 1 AND is_delete = 0 AND audited = 0 AND audit_score >= 99) FROM comments
UNION ALL SELECT 'account', count(*), count(*) FILTER (WHERE create_at >= TIMESTAMPTZ '2026-06-24 00:00:00+00'),
 count(*) FILTER (WHERE create_at >= TIMESTAMPTZ '2026-06-01 00:00:00+00'), NULL FROM accounts"""
COMMENT_DAILY_TREND_SQL = """WITH c AS (SELECT CAST(timezone('UTC', issue_time) AS DATE) AS day, count(*) AS num FROM comments
 WHERE issue_time >= TIMESTAMPTZ '2026-06-23 00:00:00+00' GROUP BY 1),
s AS (SELECT CAST(d AS DATE) AS day FROM (SELECT unnest(generate_series(DATE '2026-06-23', (SELECT max(day) FROM c), INTERVAL 1 DAY)) AS d))
SELECT s.day, coalesce(c.num, 0) AS num FROM s LEFT JOIN c USING (day)"""
BROADCAST_AUDIENCE_SQL = """SELECT user_id, 'email' AS channel, email AS address FROM accounts
 WHERE active AND NOT is_delete AND email IS NOT NULL AND regexp_replace(email, '\\s', '', 'g') <> ''
UNION ALL SELECT user_id, 'sms', mphone_num FROM accounts
 WHERE active AND NOT is_delete AND mphone_num IS NOT NULL AND regexp_replace(mphone_num, '\\s', '', 'g') <> ''"""
_VIEWER = """(SELECT p.user_id FROM posts p WHERE p.user_id IN (SELECT user_id FROM accounts)
 GROUP BY p.user_id ORDER BY count(*) DESC, p.user_id LIMIT 1)"""
_VIEWER_IS_ADMIN = f"""(SELECT count(*) > 0 FROM accounts WHERE user_id = {_VIEWER} AND role_id IN ('r_admin', 'r_root'))"""
_VISIBLE = f"""SELECT post_id, user_id, coalesce(user_id = {_VIEWER}, false) AS own FROM posts
WHERE {_VIEWER_IS_ADMIN} OR coalesce({_ISSUED}, false) OR coalesce(user_id = {_VIEWER} AND is_delete = 0, false)"""
POST_VISIBLE_TO_VIEWER_SQL = f"SELECT post_id, own FROM ({_VISIBLE})"
POST_VIEWER_FLAGS_SQL = f"""WITH vis AS ({_VISIBLE}),
liked AS (SELECT target_id FROM interactions WHERE action = 'like' AND target_type = 'post' AND user_id = {_VIEWER}
 GROUP BY target_id HAVING count(DISTINCT event_id) % 2 = 1),
e AS (SELECT follower_id, followee_id FROM (
 SELECT user_id AS follower_id, target_id AS followee_id, action,
   row_number() OVER (PARTITION BY user_id, target_id ORDER BY event_time DESC, event_id DESC) AS rn
 FROM interactions WHERE action IN ('follow', 'unfollow') AND target_type = 'user' AND user_id IS NOT NULL
   AND user_id <> target_id AND user_id IN (SELECT user_id FROM accounts) AND target_id IN (SELECT user_id FROM accounts))
 WHERE rn = 1 AND action = 'follow')
SELECT post_id, post_id IN (SELECT target_id FROM liked) AS liked,
 EXISTS (SELECT 1 FROM e WHERE e.follower_id = {_VIEWER} AND e.followee_id = vis.user_id) AS following_author
FROM vis"""
_LANTERN = "'lantern'"
UNIFIED_SEARCH_SQL = f"""WITH p AS (SELECT post_id, row_number() OVER (ORDER BY issue_time DESC, post_id) AS position,
   count(*) OVER () AS total FROM posts WHERE coalesce({_ISSUED}, false) AND (
   coalesce(regexp_matches(title, {_LANTERN}, 'i'), false) OR coalesce(regexp_matches(content, {_LANTERN}, 'i'), false)
   OR coalesce(regexp_matches(category, {_LANTERN}, 'i'), false)
   OR coalesce(len(list_filter(tags, lambda t: regexp_matches(t, {_LANTERN}, 'i'))) > 0, false))),
a AS (SELECT user_id, row_number() OVER (ORDER BY username, user_id) AS position, count(*) OVER () AS total
  FROM accounts WHERE active AND NOT is_delete AND (coalesce(regexp_matches(username, {_LANTERN}, 'i'), false)
   OR coalesce(regexp_matches(email, {_LANTERN}, 'i'), false) OR coalesce(regexp_matches(custom_domain, {_LANTERN}, 'i'), false)))
SELECT 'post' AS entity, CAST(position AS INT) AS position, post_id AS item_id, total FROM p WHERE position <= 10
UNION ALL SELECT 'account', CAST(position AS INT), user_id, total FROM a WHERE position <= 10"""
COMMENT_NOTIFICATIONS_SQL = f"""WITH acc AS (SELECT c.comment_id, c.user_id, c.reply_user_id, p.user_id AS owner
  FROM comments c LEFT JOIN posts p ON p.post_id = c.target_id
  WHERE c.issued = 1 AND c.is_delete = 0 AND c.audit_score < 99),
cand AS (SELECT comment_id, user_id, reply_user_id AS r, 'reply' AS kind FROM acc
  WHERE reply_user_id IS NOT NULL AND regexp_replace(reply_user_id, '\\s', '', 'g') <> ''
  UNION ALL SELECT comment_id, user_id, owner, 'comment' FROM acc WHERE owner IS NOT NULL)
SELECT comment_id, r AS recipient_id, max(kind) AS kind FROM cand WHERE r <> user_id GROUP BY 1, 2
UNION ALL SELECT comment_id, user_id, 'rejected' FROM comments
 WHERE issued = 1 AND is_delete = 0 AND audited = 1 AND audit_score >= 99 AND user_id IS NOT NULL"""
ACCOUNT_VALIDATION_QUARANTINE_SQL = r"""SELECT user_id, reason IS NULL AS valid, reason FROM (SELECT user_id, CASE
 WHEN username IS NULL OR regexp_replace(username, '^\s+|\s+$', '', 'g') = '' THEN 'username_required'
 WHEN length(regexp_replace(username, '^\s+|\s+$', '', 'g')) > 30 THEN 'username_length'
 WHEN email IS NULL OR regexp_replace(email, '^\s+|\s+$', '', 'g') = '' THEN 'email_required'
 WHEN NOT regexp_matches(email, '^[A-Za-z0-9_.\-]+@[A-Za-z0-9\-]+(\.[A-Za-z0-9\-]+)+$') THEN 'email_format'
 WHEN mphone_num IS NOT NULL AND NOT regexp_matches(mphone_num, '^[0-9]{11}$') THEN 'phone_format'
 WHEN role_id IS NULL OR role_id NOT IN ('r_member', 'r_author', 'r_editor', 'r_admin', 'r_root', 'r_guest') THEN 'role_unknown'
 END AS reason FROM accounts)"""
POST_DAILY_TREND_SQL = """WITH q AS (SELECT CAST(timezone('UTC', update_time) AS DATE) AS day,
   CASE WHEN issued = 0 AND is_delete = 0 THEN 'draft' WHEN is_delete = 1 THEN 'recycle'
        WHEN issued = 1 AND is_delete = 0 AND audit_score < 99 THEN 'normal' END AS series
 FROM posts WHERE issue_time >= TIMESTAMPTZ '2026-06-23 00:00:00+00' OR update_time >= TIMESTAMPTZ '2026-06-23 00:00:00+00'),
c AS (SELECT series, day, count(*) AS num FROM q WHERE series IS NOT NULL AND day >= DATE '2026-06-23' GROUP BY 1, 2),
s AS (SELECT series, CAST(unnest(generate_series(DATE '2026-06-23', last, INTERVAL 1 DAY)) AS DATE) AS day
 FROM (SELECT series, max(day) AS last FROM c GROUP BY series))
SELECT s.series, s.day, coalesce(c.num, 0) AS num FROM s LEFT JOIN c USING (series, day)"""
