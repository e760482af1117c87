"""Moderation jobs over posts and comments."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civicops.operators import moderation as MOD
from civicops.operators.content import STAFF_ROLES
from civicops.session import ensure_utc
from civicops.sources.tables import read_table

DEFAULT_WORDS = ("market signal", "casino", "spam")


def _items(spark: SparkSession, base: str) -> DataFrame:
    """Posts (title and content) and comments as ``(entity, item_id, user_id, text, issued, audited, audit_score)``."""
    ensure_utc(spark)
    posts = read_table(spark, base, "posts").select(
        F.lit("post").alias("entity"), F.col("post_id").alias("item_id"), "user_id",
        F.concat_ws("\n", "title", "content").alias("text"), "issued", "audited", "audit_score")
    comments = read_table(spark, base, "comments").select(
        F.lit("comment").alias("entity"), F.col("comment_id").alias("item_id"), "user_id",
        F.col("content").alias("text"), "issued", "audited", "audit_score")
    return posts.unionByName(comments)


def moderation_route(spark: SparkSession, base: str, words: Sequence[str] = DEFAULT_WORDS, enabled: bool = True) -> DataFrame:
    items = _items(spark, base)
    staff_ids = read_table(spark, base, "accounts").where(F.col("role_id").isin(*STAFF_ROLES)).select(
        "user_id", F.lit(True).alias("is_staff"))
    tagged = items.join(staff_ids, "user_id", "left")
    out = MOD.moderate(tagged, "text", MOD.keyword_scorer(words), enabled, staff=F.col("is_staff"),
                       draft=F.col("issued") == 0)
    return out.select("entity", "item_id", "audit_score", "audit_label", "route", "flagged")


def audited_texts(spark: SparkSession, base: str) -> DataFrame:
    """Texts submitted for audit: ``(entity, item_id, text, violation)``; ``violation`` is null for waiting ones."""
    log = read_table(spark, base, "platform_log").where(F.col("kind").isin("audit_post", "audit_comment"))
    return log.select(F.col("kind").alias("entity"), F.col("record_id").cast("string").alias("item_id"), "text", "violation")


def moderation_score_model(spark: SparkSession, base: str) -> DataFrame:
    """Learn from all audit decisions; score what waits for one: submitted texts, and posts and comments not audited."""
    texts = audited_texts(spark, base)
    weights, prior = MOD.train_naive_bayes(texts.where("violation IS NOT NULL"), "text", "violation")
    pending = _items(spark, base).where(F.coalesce("audited", F.lit(0)) == 0).select("entity", "item_id", "text").unionByName(
        texts.where("violation IS NULL").drop("violation"))
    scored = MOD.apply_naive_bayes(pending, ["entity", "item_id"], "text", weights, prior)
    return scored.withColumn("suggestion", F.when(F.col("score") >= 50, "review").otherwise("pass"))
