"""Paged listings for administrators and readers, and who currently likes what.

A listing covers all its pages at once: every row has its position and page, so
a serving table can be read by page. Positions come from a range-partitioned
sort and an offset per partition; no task sees the whole listing.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from civicops.functions.status import DEFAULT_THRESHOLD, status_predicate
from civicops.operators.content import MAX_PER_PAGE, keyword_match
from civicops.operators.security import keep_last_n
from civicops.session import shared_dir

COMMENT_ORDERS = ("issue_time", "like")


def all_pages(df: DataFrame, order: Sequence[Column], per_page: int) -> DataFrame:
    """Add ``position`` (1-based, by ``order``), ``page`` and ``data_total`` to every row.

    ``order`` must tell all rows apart. The sorted rows are checkpointed, so that
    the counts per partition and the rows themselves come from one sort.
    """
    if per_page < 1:
        raise ValueError("per_page must be positive")
    shared_dir(df.sparkSession)
    # An increasing id holds the partition's number above bit 33 and the row's place in it below.
    ranged = (df.repartitionByRange(*order).sortWithinPartitions(*order)
              .withColumn("_id", F.monotonically_increasing_id()).checkpoint())
    part = F.shiftright("_id", 33)
    sizes = ranged.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("_rows"))
    # One row per partition: small whatever the listing's length.
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_part", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_before"),
                           F.sum("_rows").over(Window.partitionBy()).alias("data_total"))
    position = F.col("_before") + F.col("_id").bitwiseAND(F.lit((1 << 33) - 1)) + 1
    return (ranged.withColumn("_part", part).join(F.broadcast(offsets), "_part").withColumn("position", position)
            .withColumn("page", F.ceil(F.col("position") / per_page).cast("long")).drop("_id", "_part", "_before"))


def account_listing(accounts: DataFrame, roles: DataFrame, sign_ins: DataFrame, status: str = "normal",
                    keyword: str = "", per_page: int = 10, last_sign_ins: int = 30) -> DataFrame:
    """Accounts in ``status`` that match ``keyword``, newest first, with role name and latest sign-in times.

    ``roles`` has ``role_id`` and ``role_name``. A blank keyword keeps every account.
    """
    found = accounts.where(status_predicate("user", status))
    if keyword.strip():
        found = found.where(keyword_match(keyword.strip(), ["username", "email", "custom_domain"]))
    listed = all_pages(found.select("user_id", "username", "role_id", "create_at"),
                       [F.col("create_at").desc(), F.col("user_id").asc()], per_page)
    # At most ``last_sign_ins`` times per account are gathered.
    times = (keep_last_n(sign_ins, "user_id", [F.col("time").desc(), F.col("login_id").desc()], last_sign_ins)
             .groupBy("user_id").agg(F.sort_array(F.collect_list("time"), asc=False).alias("sign_ins")))
    names = roles.groupBy("role_id").agg(F.min("role_name").alias("role_name"))
    return (listed.join(names, "role_id", "left").join(times, "user_id", "left")
            .select("position", "page", "data_total", "user_id", "username", "role_name",
                    F.coalesce("sign_ins", F.array().cast("array<timestamp>")).alias("sign_ins")))


def comment_listing(comments: DataFrame, likes: DataFrame, viewer_id: str | None, status: str = "is_issued",
                    keyword: str = "", order_by: str = "issue_time", per_page: int = 10,
                    threshold: int = DEFAULT_THRESHOLD) -> DataFrame:
    """Comments in ``status`` that match ``keyword``, and whether the viewer likes each.

    ``likes`` has one row per like action (``user_id, comment_id``); a second one
    takes the like back. ``order_by`` is ``issue_time`` or ``like``, highest first.
    """
    if order_by not in COMMENT_ORDERS:
        raise ValueError(f"order_by must be one of {COMMENT_ORDERS}")
    if per_page > MAX_PER_PAGE:
        raise ValueError(f"per_page {per_page} exceeds the limit of {MAX_PER_PAGE}")
    found = comments.where(status_predicate("comment", status, threshold))
    if keyword.strip():
        found = found.where(keyword_match(keyword.strip(), ["content"]))
    listed = all_pages(found.select("comment_id", order_by), [F.col(order_by).desc_nulls_last(), F.col("comment_id").asc()], per_page)
    liked = (likes.where(F.col("user_id") == F.lit(viewer_id)).groupBy("comment_id")
             .agg((F.count(F.lit(1)) % 2 == 1).alias("liked")))
    return listed.join(liked, "comment_id", "left").select(
        "position", "page", "data_total", "comment_id", F.coalesce("liked", F.lit(False)).alias("liked"))


def most_active_liker(likes: DataFrame) -> str | None:
    """The user with most like actions, of equals the smallest id; None without any."""
    row = likes.where("user_id IS NOT NULL").groupBy("user_id").count().orderBy(F.desc("count"), "user_id").first()
    return row["user_id"] if row else None


def current_likes(interactions: DataFrame, comment_likes: DataFrame) -> DataFrame:
    """One row per user and target whose like holds, with the time of its latest action.

    Each action flips the like, so it holds after an odd number. ``comment_likes``
    has ``user_id, comment_id, time``. Redelivered interactions count once.
    """
    posts = (interactions.where(F.col("action") == "like")
             .select("user_id", "target_type", "target_id", "event_id", F.col("event_time").alias("time"))
             .dropDuplicates(["user_id", "target_type", "target_id", "event_id"]).drop("event_id"))
    comments = comment_likes.where("comment_id IS NOT NULL").select(
        "user_id", F.lit("comment").alias("target_type"), F.col("comment_id").alias("target_id"), "time")
    actions = posts.unionByName(comments).where("user_id IS NOT NULL")
    return (actions.groupBy("user_id", "target_type", "target_id")
            .agg(F.count(F.lit(1)).alias("actions"), F.max("time").alias("since"))
            .where("actions % 2 = 1").drop("actions"))


def recounted_posts(posts: DataFrame, like_counts: DataFrame, comments: DataFrame, views: DataFrame,
                    threshold: int = DEFAULT_THRESHOLD) -> DataFrame:
    """``posts`` with ``like``, ``comment_num`` and ``pv`` counted anew, and ``changed`` where a stored value differed.

    ``like_counts`` is one row per target as ``social.like_state`` returns it, and
    ``views`` one per post as ``social.unique_views`` does. A session counts one visit.
    """
    likes = like_counts.where("target_type = 'post'").select(F.col("target_id").alias("post_id"), F.col("like_count").alias("_like"))
    replies = (comments.where((F.col("type") == "post") & status_predicate("comment", "is_issued", threshold))
               .groupBy(F.col("target_id").alias("post_id")).agg(F.count(F.lit(1)).alias("_comment_num")))
    visits = views.select("post_id", F.col("sessions").alias("_pv"))
    counted = posts.join(likes, "post_id", "left").join(replies, "post_id", "left").join(visits, "post_id", "left")
    fresh = {c: F.coalesce(f"_{c}", F.lit(0)).cast("long") for c in ("like", "comment_num", "pv")}
    same = F.lit(True)
    for name, value in fresh.items():
        same = same & F.col(name).eqNullSafe(value)
    return counted.select(*[fresh[c].alias(c) if c in fresh else c for c in posts.columns], (~same).alias("changed"))
