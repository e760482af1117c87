"""Social operators over the interaction log: likes, views, follows, notifications and reply trees.

The interaction log is the largest table and one post draws about a tenth of
it, so counts are staged aggregates whose first grouping includes a
high-cardinality column (event or session id). Each stage combines map-side
before its shuffle, so no task receives the hot post's raw rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from civicops.functions.status import DEFAULT_THRESHOLD, is_issued, status_predicate
from civicops.functions.text import is_blank
from civicops.functions.times import utc_date
from civicops.operators.scans import chunked_row_number
from civicops.session import shared_dir


def unique_views(interactions: DataFrame) -> DataFrame:
    """Per post: distinct view events and distinct viewing sessions (anonymous views count)."""
    views = interactions.where((F.col("action") == "view") & (F.col("target_type") == "post"))
    per_event = views.select("target_id", "session_id", "event_id").distinct()
    per_session = per_event.groupBy("target_id", "session_id").agg(F.count(F.lit(1)).alias("n"))
    return per_session.groupBy(F.col("target_id").alias("post_id")).agg(
        F.sum("n").cast("long").alias("views"), F.count(F.lit(1)).alias("sessions"))


def approx_distinct_viewers(interactions: DataFrame, log_size: int = 12) -> DataFrame:
    """HyperLogLog estimate of distinct sessions per post and UTC day.

    A sketch starts small and grows to at most ``2 ** log_size`` slots; 12 keeps the
    relative standard error under 2%. Sketches merge before the shuffle.
    """
    views = interactions.where((F.col("action") == "view") & (F.col("target_type") == "post"))
    return views.groupBy(F.col("target_id").alias("post_id"), utc_date("event_time").alias("day")).agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("session_id", log_size)).alias("approx_sessions"))


def heavy_hitters(interactions: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` targets with most distinct events; counts are exact, so they meet any approximation bound."""
    per_event = interactions.select("target_type", "target_id", "event_id").distinct()
    counts = per_event.groupBy("target_type", "target_id").agg(F.count(F.lit(1)).alias("approx_events"))
    return counts.orderBy(F.col("approx_events").desc(), "target_type", "target_id").limit(k)


def like_toggles(interactions: DataFrame) -> DataFrame:
    """Per (target, user): number of distinct like events; odd means currently liked."""
    likes = interactions.where((F.col("action") == "like") & F.col("user_id").isNotNull())
    per_event = likes.select("target_type", "target_id", "user_id", "event_id").distinct()
    return per_event.groupBy("target_type", "target_id", "user_id").agg(F.count(F.lit(1)).alias("toggles"))


def like_state(interactions: DataFrame) -> DataFrame:
    """Current like count per target from toggle events; two toggles cancel."""
    return like_toggles(interactions).groupBy("target_type", "target_id").agg(
        F.count_if(F.col("toggles") % 2 == 1).alias("like_count"))


def follow_edges(interactions: DataFrame, accounts: DataFrame) -> DataFrame:
    """Current follow graph: latest follow/unfollow per pair wins; self and unknown accounts refused.

    Pairs are reduced to their latest event first, so the account checks join
    one row per pair rather than the raw log.
    """
    acts = interactions.where(F.col("action").isin("follow", "unfollow") & (F.col("target_type") == "user")
                              & F.col("user_id").isNotNull() & (F.col("user_id") != F.col("target_id")))
    latest = acts.groupBy(F.col("user_id").alias("follower_id"), F.col("target_id").alias("followee_id")).agg(
        F.max(F.struct("event_time", "event_id", "action")).alias("last"))
    ids = accounts.select(F.col("user_id").alias("_id")).distinct()
    known = (latest.join(ids, F.col("follower_id") == F.col("_id"), "left_semi")
             .join(ids, F.col("followee_id") == F.col("_id"), "left_semi"))
    return known.where(F.col("last.action") == "follow").select(
        "follower_id", "followee_id", F.col("last.event_time").alias("since"))


def follow_degrees(accounts: DataFrame, edges: DataFrame) -> DataFrame:
    fans = edges.groupBy(F.col("followee_id").alias("user_id")).agg(F.count(F.lit(1)).alias("fans"))
    following = edges.groupBy(F.col("follower_id").alias("user_id")).agg(F.count(F.lit(1)).alias("following"))
    out = accounts.select("user_id").join(fans, "user_id", "left").join(following, "user_id", "left")
    return out.select("user_id", F.coalesce("fans", F.lit(0)).cast("long").alias("fans"),
                      F.coalesce("following", F.lit(0)).cast("long").alias("following"))


def follow_lists(edges: DataFrame, accounts: DataFrame) -> DataFrame:
    """Each follower's followees in follow order, with both sides' public names."""
    names = accounts.select("user_id", "username")
    ranked = chunked_row_number(edges, ["follower_id"], "since", [F.col("since").asc(), F.col("followee_id").asc()],
                                "position")
    out = (ranked
           .join(names.withColumnRenamed("user_id", "follower_id").withColumnRenamed("username", "follower_name"),
                 "follower_id", "left")
           .join(names.withColumnRenamed("user_id", "followee_id").withColumnRenamed("username", "followee_name"),
                 "followee_id", "left"))
    return out.select("follower_id", "followee_id", "position", "follower_name", "followee_name")


def author_leaderboard(posts: DataFrame, interactions: DataFrame, accounts: DataFrame, k: int = 50,
                       threshold: int = DEFAULT_THRESHOLD) -> DataFrame:
    """Authors ranked by distinct sessions, then current likes, over their issued posts."""
    issued = posts.where(is_issued(threshold)).select("post_id", "user_id")
    sessions = unique_views(interactions).select("post_id", "sessions")
    likes = like_state(interactions).where(F.col("target_type") == "post").select(
        F.col("target_id").alias("post_id"), "like_count")
    per_post = issued.join(sessions, "post_id", "left").join(likes, "post_id", "left")
    per_author = per_post.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("posts"),
        F.coalesce(F.sum("sessions"), F.lit(0)).cast("long").alias("sessions"),
        F.coalesce(F.sum("like_count"), F.lit(0)).cast("long").alias("likes"))
    order = [F.col("sessions").desc(), F.col("likes").desc(), F.col("user_id").asc()]
    head = per_author.orderBy(*order).limit(k)
    ranked = head.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))
    return ranked.join(accounts.select("user_id", "username"), "user_id", "left").select(
        "rank", "user_id", "username", "posts", "sessions", "likes")


def viewer_flags(visible: DataFrame, interactions: DataFrame, edges: DataFrame, viewer_id: str) -> DataFrame:
    """``liked`` and ``following_author`` for one viewer; joins to per-key sets never multiply rows."""
    mine = interactions.where(F.col("user_id") == viewer_id)
    liked = (like_toggles(mine.where(F.col("target_type") == "post"))
             .where(F.col("toggles") % 2 == 1).select(F.col("target_id").alias("post_id"), F.lit(True).alias("liked")))
    follows = edges.where(F.col("follower_id") == viewer_id).select(
        F.col("followee_id").alias("user_id"), F.lit(True).alias("following_author")).distinct()
    out = visible.join(liked, "post_id", "left").join(follows, "user_id", "left")
    return out.select("post_id", F.coalesce("liked", F.lit(False)).alias("liked"),
                      F.coalesce("following_author", F.lit(False)).alias("following_author"))


def comment_notifications(comments: DataFrame, posts: DataFrame, threshold: int = DEFAULT_THRESHOLD) -> DataFrame:
    """Recipients per comment: post owner and replied-to user, or the author on rejection."""
    accepted = comments.where(is_issued(threshold))
    rejected = comments.where(status_predicate("comment", "unqualified", threshold))
    owners = posts.select(F.col("post_id").alias("target_id"), F.col("user_id").alias("owner_id"))
    acc = accepted.join(owners, "target_id", "left")
    reply = F.when(~is_blank(F.col("reply_user_id")), F.col("reply_user_id"))
    cands = acc.select("comment_id", "user_id", F.explode(F.array(
        F.struct(reply.alias("recipient_id"), F.lit("reply").alias("kind")),
        F.struct(F.col("owner_id").alias("recipient_id"), F.lit("comment").alias("kind")))).alias("c"))
    cands = cands.where(F.col("c.recipient_id").isNotNull() & (F.col("c.recipient_id") != F.col("user_id")))
    # "reply" sorts after "comment", so max keeps reply when both name the same user.
    notify = cands.groupBy("comment_id", F.col("c.recipient_id").alias("recipient_id")).agg(
        F.max("c.kind").alias("kind"))
    rej = rejected.select("comment_id", F.col("user_id").alias("recipient_id"), F.lit("rejected").alias("kind"))
    return notify.unionByName(rej.where(F.col("recipient_id").isNotNull()))


def reply_tree(spark: SparkSession, comments: DataFrame, threshold: int = DEFAULT_THRESHOLD) -> DataFrame:
    """Visible comment threads expanded to any depth as flat rows.

    Each comment knows the way up to some ancestor. In every round it is joined
    to that ancestor and takes over its way, which doubles the distance, so a
    thread of depth ``d`` needs about ``log2(d)`` rounds. A comment whose way meets
    a hidden or unknown comment finds no row and is dropped, as is one that
    meets itself. The rows of each round are checkpointed.
    """
    shared_dir(spark)  # make sure checkpoints have a shared home
    visible = comments.where(status_predicate("comment", "is_issued", threshold))
    parent = F.when(~is_blank(F.col("reply_id")), F.col("reply_id"))
    state = visible.select("target_id", "comment_id", "issue_time", parent.alias("parent_id"), parent.alias("up"),
                           F.array("comment_id").alias("path"))
    waiting = True
    while waiting:
        above = state.select(F.col("comment_id").alias("_above"), F.col("up").alias("_next"), F.col("path").alias("_way"))
        climbed = (state.join(above, F.col("up") == F.col("_above")).where(~F.array_contains("_way", F.col("comment_id")))
                   .select("target_id", "comment_id", "issue_time", "parent_id", F.col("_next").alias("up"),
                           F.concat("_way", "path").alias("path")))
        state = state.where("up IS NULL").unionByName(climbed).checkpoint()
        waiting = not state.where("up IS NOT NULL").isEmpty()
    ranked = chunked_row_number(state, ["target_id", "parent_id"], "issue_time",
                                [F.col("issue_time").desc(), F.col("comment_id").asc()], "sibling_rank",
                                descending=True)
    return ranked.select("target_id", "comment_id", F.element_at("path", 1).alias("root_id"),
                         (F.size("path") - 1).alias("depth"), "path", "sibling_rank")


def broadcast_audience(accounts: DataFrame, usernames: Sequence[str] | None = None,
                       channels: Sequence[str] = ("email", "sms")) -> DataFrame:
    """Outbox rows per active recipient and channel with a non-blank address."""
    address_of = {"email": "email", "sms": "mphone_num"}
    people = accounts.where(F.coalesce(F.col("active") & ~F.col("is_delete"), F.lit(False)))
    if usernames is not None:
        people = people.where(F.col("username").isin(*list(usernames)))
    rows = F.array(*[F.struct(F.lit(ch).alias("channel"), F.col(address_of[ch]).alias("address"))
                     for ch in channels])
    out = people.select("user_id", F.explode(rows).alias("r")).select("user_id", "r.channel", "r.address")
    return out.where(~is_blank(F.col("address")))
