"""Interaction-log operators: reference SQL, a brute-force reply tree and toggle laws."""

from __future__ import annotations

import pytest

from civicops.operators import social as S
from civicops.plans import content as PC
from civicops.plans import social as P
from tests.compare import assert_same

ORACLES = [
    ("post_unique_views", P.POST_UNIQUE_VIEWS_SQL), ("like_state", P.LIKE_STATE_SQL),
    ("follow_edges", P.FOLLOW_EDGES_SQL), ("follow_degrees", P.FOLLOW_DEGREES_SQL),
    ("follow_lists", P.FOLLOW_LISTS_SQL), ("author_leaderboard", P.AUTHOR_LEADERBOARD_SQL),
    ("report_recency", P.REPORT_RECENCY_SQL), ("report_rollup", P.REPORT_ROLLUP_SQL),
]


@pytest.mark.parametrize("name,sql", ORACLES, ids=[n for n, _ in ORACLES])
def test_matches_reference_sql(spark, sf001, name, sql):
    assert_same(getattr(P, name)(spark, sf001), sf001, sql)


@pytest.mark.parametrize("name,sql", ORACLES, ids=[n for n, _ in ORACLES])
def test_matches_reference_sql_on_odd_rows(spark, odd, name, sql):
    assert_same(getattr(P, name)(spark, odd), odd, sql)


def brute_reply_tree(rows):
    visible = {r["comment_id"]: r for r in rows
               if r["issued"] == 1 and r["is_delete"] == 0 and r["audit_score"] is not None and r["audit_score"] < 99}
    children = {}
    for c in visible.values():
        children.setdefault(c["reply_id"] or "", []).append(c)
    out = {}
    stack = [(c, c["comment_id"], 0, [c["comment_id"]]) for c in visible.values() if not (c["reply_id"] or "").strip()]
    while stack:
        c, root, depth, path = stack.pop()
        out[c["comment_id"]] = (c["target_id"], root, depth, tuple(path))
        for k in children.get(c["comment_id"], []):
            stack.append((k, root, depth + 1, path + [k["comment_id"]]))
    return out


def test_reply_tree_matches_brute_force(spark, sf001):
    comments = spark.read.parquet(f"{sf001}/comments.parquet")
    expect = brute_reply_tree(comments.collect())
    got = {r["comment_id"]: (r["target_id"], r["root_id"], r["depth"], tuple(r["path"]))
           for r in PC.comment_reply_tree(spark, sf001).collect()}
    assert got == expect


def test_reply_tree_hidden_child_hides_subtree(spark):
    # Made-up thread: root, hidden child, visible grandchild.
    rows = [("r", "p", None, 1, 0, 0), ("c", "p", "r", 1, 1, 0), ("g", "p", "c", 1, 0, 0)]
    df = spark.createDataFrame(rows, "comment_id string, target_id string, reply_id string, issued int, "
                                     "is_delete int, audit_score int").selectExpr("*", "current_timestamp() AS issue_time")
    assert [r["comment_id"] for r in S.reply_tree(spark, df).collect()] == ["r"]


def test_like_toggles_cancel(spark):
    # Made-up toggles: one user three times, another twice.
    rows = [(i, u, "like", "post", "p") for i, u in [(1, "a"), (2, "a"), (3, "a"), (4, "b"), (5, "b"), (5, "b")]]
    df = spark.createDataFrame(rows, "event_id long, user_id string, action string, target_type string, target_id string")
    assert S.like_state(df).first()["like_count"] == 1


def test_notifications_examples(spark):
    # Made-up comments: accepted reply to the post owner, reply to self, and a rejected one.
    comments = spark.createDataFrame([
        ("c1", "p", "u1", "owner", 1, 0, 1, 0), ("c2", "p", "owner", "owner", 1, 0, 1, 0),
        ("c3", "p", "u2", "", 1, 0, 1, 100)],
        "comment_id string, target_id string, user_id string, reply_user_id string, issued int, is_delete int, "
        "audited int, audit_score int")
    posts = spark.createDataFrame([("p", "owner")], "post_id string, user_id string")
    got = {(r["comment_id"], r["recipient_id"], r["kind"]) for r in S.comment_notifications(comments, posts).collect()}
    assert got == {("c1", "owner", "reply"), ("c3", "u2", "rejected")}


def test_approx_views_within_bounds(spark, sf001):
    approx = {(r["post_id"], r["day"]): r["approx_sessions"] for r in P.approx_distinct_viewers(spark, sf001).collect()}
    from pyspark.sql import functions as F
    from civicops.functions.times import utc_date
    inter = spark.read.parquet(f"{sf001}/interactions.parquet").where("action = 'view' and target_type = 'post'")
    exact = inter.groupBy("target_id", utc_date("event_time").alias("day")).agg(F.count_distinct("session_id").alias("n"))
    for r in exact.collect():
        est = approx[(r["target_id"], r["day"])]
        assert abs(est - r["n"]) <= (2 if r["n"] < 20 else 0.1 * r["n"])


def test_heavy_hitters_are_the_top_targets(spark, sf001):
    from pyspark.sql import functions as F
    inter = spark.read.parquet(f"{sf001}/interactions.parquet").dropDuplicates(["event_id"])
    total = inter.count()
    exact = inter.groupBy("target_type", "target_id").count()
    hot = {(r[0], r[1]) for r in exact.where(F.col("count") > total / 100).collect()}
    got = {(r["target_type"], r["target_id"]): r["approx_events"] for r in P.heavy_hitter_targets(spark, sf001).collect()}
    assert hot <= set(got) or len(got) == 20
    counts = {(r[0], r[1]): r[2] for r in exact.collect()}
    for k, v in got.items():
        assert counts[k] <= v <= counts[k] + total / 1000


def test_sibling_ranks_match_brute_force(spark, sf001):
    comments = spark.read.parquet(f"{sf001}/comments.parquet")
    tree = {r["comment_id"]: r for r in PC.comment_reply_tree(spark, sf001).collect()}
    info = {r["comment_id"]: r for r in comments.collect()}
    groups = {}
    for cid, r in tree.items():
        parent = None if r["depth"] == 0 else info[cid]["reply_id"]
        groups.setdefault((r["target_id"], parent), []).append(cid)
    for members in groups.values():
        members.sort(key=lambda c: (-info[c]["issue_time"].timestamp(), c))
        assert [tree[c]["sibling_rank"] for c in members] == list(range(1, len(members) + 1))


def test_chunked_row_number_is_chunk_invariant(spark, sf001):
    from pyspark.sql import functions as F
    from civicops.operators.scans import chunked_row_number
    inter = spark.read.parquet(f"{sf001}/interactions.parquet").dropDuplicates(["event_id"])
    order = [F.col("event_time").desc(), F.col("event_id").asc()]

    def ranks(chunk):
        out = chunked_row_number(inter, ["target_id"], "event_time", order, "rn", descending=True, chunk_seconds=chunk)
        return sorted((r["event_id"], r["rn"]) for r in out.collect())

    assert ranks(3_600) == ranks(10 ** 9)


def test_counts_on_a_skewed_log(spark):
    import random

    import pandas as pd
    from pyspark.sql import functions as F
    # Made-up interaction log: one post draws a third of all rows, and some rows are redelivered copies.
    rng = random.Random(3)
    rows = []
    for i in range(6000):
        target = "hot" if i % 3 == 0 else f"p{rng.randint(0, 200)}"
        action = rng.choice(["view", "view", "like"])
        rows.append((i, f"u{rng.randint(0, 50)}", f"s{rng.randint(0, 300)}", action, "post", target))
    rows += rows[:500]
    schema = "event_id long, user_id string, session_id string, action string, target_type string, target_id string"
    df = spark.createDataFrame(rows, schema).repartition(8)
    pdf = pd.DataFrame(rows, columns=[c.split()[0] for c in schema.split(", ")]).drop_duplicates("event_id")
    views = pdf[pdf.action == "view"].groupby("target_id").agg(views=("event_id", "nunique"), sessions=("session_id", "nunique"))
    got = {r["post_id"]: (r["views"], r["sessions"]) for r in S.unique_views(df).collect()}
    assert got == {k: (v.views, v.sessions) for k, v in views.iterrows()}
    toggles = pdf[pdf.action == "like"].groupby(["target_id", "user_id"]).event_id.nunique()
    likes = (toggles % 2 == 1).groupby(level=0).sum()
    got_likes = {r["target_id"]: r["like_count"] for r in S.like_state(df).collect()}
    assert got_likes == {k: int(v) for k, v in likes.items()}
    top = S.heavy_hitters(df, 1).first()
    assert top["target_id"] == "hot" and top["approx_events"] == int((pdf.target_id == "hot").sum())
    assert df.where(F.col("target_id") == "hot").count() > 2000


def test_reply_tree_of_a_long_chain_and_a_cycle(spark):
    # Made-up threads: 300 comments that each answer the one before, and three that answer each other in a circle.
    rows = [(f"c{i:03}", f"c{i - 1:03}" if i else "") for i in range(300)]
    rows += [("x", "y"), ("y", "z"), ("z", "x"), ("below", "x")]
    df = spark.createDataFrame(rows, "comment_id string, reply_id string").selectExpr(
        "*", "'p' AS target_id", "1 AS issued", "0 AS is_delete", "0 AS audit_score", "timestamp'2026-01-01' AS issue_time")
    got = {r["comment_id"]: r for r in S.reply_tree(spark, df).collect()}
    assert len(got) == 300
    assert all(got[f"c{i:03}"]["path"] == [f"c{j:03}" for j in range(i + 1)] and got[f"c{i:03}"]["depth"] == i for i in range(300))
