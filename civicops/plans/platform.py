"""Jobs over what the platform has sent, received and registered: messages, codes, files, roles, categories and settings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civicops.functions.text import plain_text
from civicops.operators import lookups as L
from civicops.operators import maintenance as M
from civicops.operators import settings as S
from civicops.session import ensure_utc, run_dir
from civicops.sources import files
from civicops.sources.tables import read_table

MEDIA_TYPES = ("image", "text", "video", "audio", "other")
INBOX = ("notice", "private_letter")
AVATAR_TYPES = ("image/png", "image/jpeg", "image/jpg", "image/gif")
AVATAR_BYTES = 10 * 1024 * 1024
#: The permission that each bit of a role's or an address's mask stands for.
PERMISSIONS = {
    "USER": 1, "STAFF": 128, "REPORT": 256, "EDITOR": 512, "AUDIT": 1024, "USER_MANAGE": 2048, "ORDER": 4096, "FINANCE": 8192,
    "DATA_MANAGE": 16384, "WEB_SETTING": 32768, "SYS_SETTING": 65536, "ADMIN": 134217728, "IMPORTANT_DATA_DEL": 536870912,
    "ROOT": 2147483648,
}


def _t(spark: SparkSession, base: str, name: str) -> DataFrame:
    ensure_utc(spark)
    return read_table(spark, base, name)


def _log(spark: SparkSession, base: str, *kinds: str) -> DataFrame:
    return _t(spark, base, "platform_log").where(F.col("kind").isin(*kinds))


def _items(spark: SparkSession, base: str, *kinds: str) -> DataFrame:
    return _t(spark, base, "platform_items").where(F.col("kind").isin(*kinds))


def message_failure_summary(spark: SparkSession, base: str) -> DataFrame:
    """Sent and failed messages by channel, plugins in all, active and with an error, and media by type."""
    kind, sent = F.col("kind"), F.col("status") == "normal"
    messages = L.named_counters(_log(spark, base, "email", "sms"), [
        ("email_sent", (kind == "email") & sent), ("email_failed", (kind == "email") & ~sent),
        ("sms_sent", (kind == "sms") & sent), ("sms_failed", (kind == "sms") & ~sent)])
    plugin = kind == "plugin"
    items = L.named_counters(_items(spark, base, "plugin", "media"), [
        ("plugins", plugin), ("plugins_active", plugin & F.col("active")),
        ("plugins_with_error", plugin & (F.col("error") != "")),
        *[(f"media_{t}", (kind == "media") & (F.col("type") == t)) for t in MEDIA_TYPES]])
    return messages.unionByName(items)


def message_unread_counts(spark: SparkSession, base: str) -> DataFrame:
    """Unread inbox messages per account and label."""
    return L.unread_counts(_log(spark, base, *INBOX))


def unused_roles(spark: SparkSession, base: str) -> DataFrame:
    """Registered roles that no account which still exists holds."""
    roles = _items(spark, base, "role").select(F.col("key").alias("role_id"), F.col("name").alias("role_name"))
    return L.unreferenced_rows(roles, _t(spark, base, "accounts"), "role_id", "role_id", live=~F.col("is_delete"))


def url_role_access(spark: SparkSession, base: str) -> DataFrame:
    """Which roles may call each registered address, under its custom permission where it has one, and how many accounts hold them."""
    rules = _items(spark, base, "url_rule").select(F.col("key").alias("rule_id"), "permission", "custom_permission")
    roles = _items(spark, base, "role").select(F.col("key").alias("role_id"), "permission")
    return L.role_access(rules, roles, _t(spark, base, "accounts"), PERMISSIONS)


def media_file_inventory(spark: SparkSession, base: str, pattern: str | None = None, keep: bool = True,
                         prefix: str | None = None) -> DataFrame:
    """Key, size, time and hash of the stored files, without or with only those that ``prefix`` and ``pattern`` select."""
    return files.file_inventory(_items(spark, base, "stored_file"), pattern, keep, prefix)


def category_rename_propagate(spark: SparkSession, base: str) -> DataFrame:
    """Posts whose copied category name is an old one get the current name."""
    renamed = _items(spark, base, "category").where("type = 'post' AND old_name IS NOT NULL")
    names = renamed.groupBy("old_name").agg(F.min("name").alias("name"))
    posts = _t(spark, base, "posts").select("post_id", "category")
    return M.propagate_rename(posts, names, "category", "old_name", "category", "name").select("post_id", "category", "renamed")


def code_verify_match(spark: SparkSession, base: str) -> DataFrame:
    """Every typed verification code beside the newest one issued to the account before it."""
    typed, issued = _log(spark, base, "code_typed"), _log(spark, base, "code_issued")
    found = L.latest_match(typed, issued, "user_id", "time", "text", "record_id", ttl_seconds=600)
    return found.withColumnRenamed("text", "code")


def login_geo_enrich(spark: SparkSession, base: str) -> DataFrame:
    """Sign-ins with the region, country and continent of the narrowest range that holds their address."""
    ranges = _items(spark, base, "ip_range").select("first_ip", "last_ip", "region", "country", "continent")
    return L.geo_enrich(_t(spark, base, "login_log").select("login_id", "user_id", "time", "ip"), ranges)


def object_checksum_reconcile(spark: SparkSession, base: str) -> DataFrame:
    """Files that should be stored: whether they are, with the expected content."""
    expected = _items(spark, base, "expected_file").select("key", F.lower("sha256").alias("sha256"))
    stored = _items(spark, base, "stored_file").select("key", F.sha2("content", 256).alias("sha256"))
    return files.checksum_reconcile(expected, stored)


def avatar_blob_ingest(spark: SparkSession, base: str) -> DataFrame:
    """Uploaded avatars as binary rows, or the reason why they are refused."""
    found = files.blob_ingest(_log(spark, base, "avatar"), "text", AVATAR_TYPES, AVATAR_BYTES)
    return found.select("record_id", "user_id", "mime", "size", F.when(F.col("reject").isNull(), F.col("data")).alias("data"), "reject")


def _settings(spark: SparkSession, base: str, source: str) -> DataFrame:
    return _t(spark, base, "settings").where(F.col("source") == source)


def _newest(stored: DataFrame) -> DataFrame:
    return stored.where(F.col("conf_version") == F.lit(stored.agg(F.max("conf_version")).first()[0]))


def settings_map(spark: SparkSession, base: str) -> DataFrame:
    """The newest stored settings as one map per project."""
    return S.settings_map(_settings(spark, base, "stored"), time_col=None)


def setting_value_coerce(spark: SparkSession, base: str) -> DataFrame:
    """Typed values of the newest stored settings; ``error`` says why a text does not fit its type."""
    return S.coerce_values(_newest(_settings(spark, base, "stored")).select("project", "key", "type", "value"))


def settings_sync(spark: SparkSession, base: str) -> DataFrame:
    """The newest stored settings brought in line with those that the program declares."""
    synced = M.sync_snapshot(_newest(_settings(spark, base, "stored")), _settings(spark, base, "declared"),
                             ["project", "key"], keep_cols=["value"], protect=F.col("protected"))
    return synced.select("project", "key", "value", "type", "info", "sync_action")


def settings_version_snapshot(spark: SparkSession, base: str, keep: int = 15, out_dir: str | None = None) -> DataFrame:
    """Write the stored versions with a new one that holds all edits, the latest of each key, and drop the oldest."""
    edits = _settings(spark, base, "edit")
    latest = edits.groupBy("project", "key").agg(F.max_by("value", "conf_version").alias("value"))
    made = edits.agg(F.max("conf_version")).first()[0]
    out = out_dir or run_dir(spark, "settings-versions")
    (M.version_snapshot(_settings(spark, base, "stored"), latest, "conf_version", ["project", "key"], ["value"], keep, made)
     .write.partitionBy("conf_version").parquet(out))
    return spark.read.schema("project string, key string, value string, type string, conf_version string").parquet(out)


def post_upsert(spark: SparkSession, base: str) -> DataFrame:
    """Posts after all waiting edits, as if each had been applied in turn.

    Edits by others than the owner are refused; a new post belongs to its first editor. The first
    edit that publishes a post sets its issue time, also if a later one makes it a draft again.
    An edit sets the word count anew; who edited a post first stays its ``editor``.
    """
    posts, edits = _t(spark, base, "posts"), _t(spark, base, "post_edits")
    order = F.struct("edit_time", "edit_id")
    owners = (edits.groupBy("post_id").agg(F.min_by("user_id", order).alias("first_editor"))
              .join(posts.select("post_id", F.col("user_id").alias("stored_owner")), "post_id", "left")
              .select("post_id", F.coalesce("stored_owner", "first_editor").alias("owner")))
    allowed = edits.join(owners, "post_id").where("user_id = owner")
    firsts = allowed.groupBy("post_id").agg(F.min(F.when(F.col("issued") == 1, F.col("edit_time"))).alias("issue_time"),
                                            F.min_by("editor", order).alias("made_with"))
    changes = allowed.join(firsts, "post_id").select(
        "post_id", "user_id", "title", "content", "category", "tags", "issued", "issue_time", "made_with",
        F.col("edit_time").alias("update_time"), F.length(plain_text(F.col("content"))).cast("long").alias("word_num"), order.alias("edited"))
    none = F.lit(0)
    defaults = {c: none.cast(posts.schema[c].dataType) for c in ("like", "comment_num", "pv", "is_delete", "audited", "audit_score")}
    defaults |= {"imgs": F.array().cast(posts.schema["imgs"].dataType), "editor": F.col("made_with")}
    return M.upsert(posts, changes, "post_id", "edited", keep_from_target=("like", "comment_num", "pv", "editor"),
                    insert_defaults=defaults, first_nonzero=("issue_time",))


# Reference SQL (DuckDB dialect).
MESSAGE_FAILURE_SUMMARY_SQL = """SELECT kind || CASE WHEN s THEN '_sent' ELSE '_failed' END AS counter,
 (SELECT count(*) FROM platform_log l WHERE l.kind = k.kind AND (status = 'normal') = s) AS value
FROM (SELECT unnest(['email', 'sms']) AS kind) k, (SELECT unnest([true, false]) AS s)
UNION ALL SELECT 'plugins', count(*) FROM platform_items WHERE kind = 'plugin'
UNION ALL SELECT 'plugins_active', count(*) FROM platform_items WHERE kind = 'plugin' AND active
UNION ALL SELECT 'plugins_with_error', count(*) FROM platform_items WHERE kind = 'plugin' AND error <> ''
UNION ALL SELECT 'media_' || t, (SELECT count(*) FROM platform_items WHERE kind = 'media' AND type = t)
FROM (SELECT unnest(['image', 'text', 'video', 'audio', 'other']) AS t)"""
MESSAGE_UNREAD_COUNTS_SQL = """SELECT user_id, label, count(*) AS unread FROM platform_log
WHERE kind IN ('notice', 'private_letter') AND status IS DISTINCT FROM 'have_read' GROUP BY user_id, label"""
UNUSED_ROLES_SQL = """SELECT key AS role_id, name AS role_name FROM platform_items WHERE kind = 'role'
AND key NOT IN (SELECT role_id FROM accounts WHERE NOT is_delete AND role_id IS NOT NULL)"""
_PERMISSION_ROWS = ", ".join(f"('{name}', {bit})" for name, bit in PERMISSIONS.items())
URL_ROLE_ACCESS_SQL = f"""WITH u AS (SELECT key AS rule_id, coalesce(nullif(custom_permission, 0), permission, 0) AS required
 FROM platform_items WHERE kind = 'url_rule'),
r AS (SELECT key AS role_id, coalesce(permission, 0) AS held FROM platform_items WHERE kind = 'role'),
p AS (SELECT *, required = 0 OR required & held <> 0 AS allowed FROM u, r)
SELECT rule_id, role_id, required, allowed,
 (SELECT coalesce(list(name ORDER BY name), []) FROM (VALUES {_PERMISSION_ROWS}) n(name, bit) WHERE bit & required <> 0) AS permission_names,
 CASE WHEN allowed THEN (SELECT count(*) FROM accounts a WHERE a.role_id = p.role_id AND active AND NOT is_delete) ELSE 0 END AS live_accounts
FROM p"""
MEDIA_FILE_INVENTORY_SQL = """SELECT key, octet_length(content) AS size, time AS mtime, sha256(content) AS sha256
FROM platform_items WHERE kind = 'stored_file'"""
CATEGORY_RENAME_PROPAGATE_SQL = """SELECT post_id, coalesce(c.name, category) AS category, coalesce(c.name <> category, false) AS renamed
FROM posts LEFT JOIN (SELECT old_name, min(name) AS name FROM platform_items WHERE kind = 'category' AND type = 'post'
 AND old_name IS NOT NULL GROUP BY old_name) c ON c.old_name = category"""
CODE_VERIFY_MATCH_SQL = """SELECT t.record_id, t.user_id, t.time, t.text AS code, i.time AS issued_at, i.text AS issued_value,
 epoch(t.time) - epoch(i.time) AS age_s, coalesce(lower(t.text) = lower(i.text) AND epoch(t.time) - epoch(i.time) < 600, false) AS valid
FROM (SELECT * FROM platform_log WHERE kind = 'code_typed') t
ASOF LEFT JOIN (SELECT * FROM platform_log WHERE kind = 'code_issued') i ON t.user_id = i.user_id AND t.time >= i.time"""
_IP = "list_sum(list_transform(string_split({0}, '.'), lambda x, i: x::BIGINT * [16777216, 65536, 256, 1][i]))::BIGINT"
LOGIN_GEO_ENRICH_SQL = f"""WITH r AS (SELECT *, {_IP.format('first_ip')} AS a, {_IP.format('last_ip')} AS b
 FROM platform_items WHERE kind = 'ip_range'),
l AS (SELECT login_id, user_id, time, ip, CASE WHEN regexp_full_match(ip, '[0-9]+([.][0-9]+){{3}}') THEN {_IP.format('ip')} END AS n FROM login_log)
SELECT login_id, user_id, l.time, ip, region, country, continent FROM l LEFT JOIN r ON n BETWEEN a AND b
QUALIFY row_number() OVER (PARTITION BY login_id ORDER BY b - a, a, region, country, continent) = 1"""
OBJECT_CHECKSUM_RECONCILE_SQL = """SELECT e.key, lower(e.sha256) AS expected_digest, sha256(s.content) AS stored_digest,
 CASE WHEN s.key IS NULL THEN 'missing' WHEN sha256(s.content) = lower(e.sha256) THEN 'match' ELSE 'different' END AS status
FROM platform_items e LEFT JOIN platform_items s ON s.kind = 'stored_file' AND s.key = e.key WHERE e.kind = 'expected_file'"""
SETTINGS_SYNC_SQL = """WITH s AS (SELECT * FROM settings WHERE source = 'stored'
 AND conf_version = (SELECT max(conf_version) FROM settings WHERE source = 'stored')),
d AS (SELECT * FROM settings WHERE source = 'declared')
SELECT coalesce(d.project, s.project) AS project, coalesce(d.key, s.key) AS key, CASE WHEN s.key IS NULL THEN d.value ELSE s.value END AS value,
 CASE WHEN d.key IS NULL THEN s.type ELSE d.type END AS type, CASE WHEN d.key IS NULL THEN s.info ELSE d.info END AS info,
 CASE WHEN s.key IS NULL THEN 'added' WHEN d.key IS NOT NULL OR s.protected THEN 'kept' ELSE 'dropped' END AS sync_action
FROM s FULL JOIN d ON s.project = d.project AND s.key = d.key"""
SETTINGS_VERSION_SNAPSHOT_SQL = """WITH s AS (SELECT project, key, value, type, conf_version FROM settings WHERE source = 'stored'),
e AS (SELECT project, key, arg_max(value, conf_version) AS value FROM settings WHERE source = 'edit' GROUP BY project, key),
n AS (SELECT * FROM s WHERE conf_version = (SELECT max(conf_version) FROM s)),
a AS (SELECT * FROM s UNION ALL SELECT coalesce(n.project, e.project), coalesce(n.key, e.key), coalesce(e.value, n.value), n.type,
 (SELECT max(conf_version) FROM settings WHERE source = 'edit') FROM n FULL JOIN e ON n.project = e.project AND n.key = e.key)
SELECT * FROM a WHERE conf_version IN (SELECT DISTINCT conf_version FROM a ORDER BY conf_version DESC LIMIT 16)"""
