"""Listings, current likes and recounted posts against reference SQL, and their own laws."""

from __future__ import annotations

import pytest

from civicops.operators import listings as L
from civicops.plans import cases as C
from civicops.plans import listings as P
from tests.compare import assert_same

QUERIES = [
    (P.account_listing, P.ACCOUNT_LISTING_SQL), (P.comment_listing, P.COMMENT_LISTING_SQL),
    (P.current_likes, P.CURRENT_LIKES_SQL), (P.post_counter_rebuild, P.POST_COUNTER_REBUILD_SQL),
    (C.case_overdue_list, C.CASE_OVERDUE_LIST_SQL), (C.case_source_reconcile, C.CASE_SOURCE_RECONCILE_SQL),
]


@pytest.mark.parametrize("query,sql", QUERIES, ids=[q.__name__ for q, _ in QUERIES])
def test_matches_reference_sql(spark, sf001, query, sql):
    assert_same(query(spark, sf001), sf001, sql)


@pytest.mark.parametrize("query,sql", QUERIES, ids=[q.__name__ for q, _ in QUERIES])
def test_matches_reference_sql_on_odd_rows(spark, odd, query, sql):
    assert_same(query(spark, odd), odd, sql)


def test_listing_by_likes_puts_missing_counts_last(spark):
    # Made-up comments: equal counts, a missing one and a hidden comment.
    comments = spark.createDataFrame(
        [("a", 1, 0, 0, 5), ("b", 1, 0, 0, None), ("c", 1, 0, 0, 9), ("d", 1, 0, 0, 5), ("e", 1, 1, 0, 7)],
        "comment_id string, issued int, is_delete int, audit_score int, like long").selectExpr(
            "*", "0 AS audited", "'A lantern' AS content")
    likes = spark.createDataFrame([("u", "a"), ("u", "a"), ("u", "b"), ("v", "c")], "user_id string, comment_id string")
    rows = L.comment_listing(comments, likes, "u", keyword=" LANTERN ", order_by="like", per_page=3).orderBy("position").collect()
    assert [(r["comment_id"], r["page"], r["data_total"], r["liked"]) for r in rows] == [
        ("c", 1, 4, False), ("a", 1, 4, False), ("d", 1, 4, False), ("b", 2, 4, True)]


def test_listing_refuses_wide_pages_and_unknown_orders(spark, sf001):
    with pytest.raises(ValueError):
        P.comment_listing(spark, sf001, per_page=31)
    with pytest.raises(ValueError):
        P.comment_listing(spark, sf001, order_by="content")


def test_recounting_the_corrected_posts_changes_nothing(spark, sf001, scratch_dir):
    first = P.post_counter_rebuild(spark, sf001, scratch_dir)
    posts = spark.read.parquet(f"{scratch_dir}/posts")
    stored = spark.read.parquet(f"{sf001}/posts.parquet")
    counters = ["like", "comment_num", "pv"]
    assert posts.columns == stored.columns and first.where("changed").count() > 0
    assert posts.drop(*counters).exceptAll(stored.drop(*counters)).isEmpty()
    assert posts.select("post_id", *counters).exceptAll(first.drop("changed")).isEmpty()
