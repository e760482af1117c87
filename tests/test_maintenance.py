"""Snapshot maintenance: reference SQL, idempotence and edge cases."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from civicops.operators import maintenance as M
from civicops.plans import maintenance as P
from tests.compare import assert_same

ORACLES = [("post_bulk_recycle", P.POST_BULK_RECYCLE_SQL), ("comment_retract", P.COMMENT_RETRACT_SQL),
           ("post_cascade_purge", P.POST_CASCADE_PURGE_SQL), ("interaction_expire", P.INTERACTION_EXPIRE_SQL),
           ("cell_scan_pivot", P.CELL_SCAN_PIVOT_SQL), ("cell_export_text", P.CELL_EXPORT_TEXT_SQL)]


@pytest.mark.parametrize("name,sql", ORACLES, ids=[n for n, _ in ORACLES])
def test_matches_reference_sql(spark, sf001, name, sql, scratch_dir):
    assert_same(getattr(P, name)(spark, sf001, out_dir=f"{scratch_dir}/{name}") if name not in ("cell_scan_pivot",)
                else getattr(P, name)(spark, sf001), sf001, sql)


def test_bulk_recycle_is_idempotent(spark, sf001):
    posts = spark.read.parquet(f"{sf001}/posts.parquet")
    inter = spark.read.parquet(f"{sf001}/interactions.parquet")
    once = M.bulk_recycle(posts, inter).drop("changed")
    twice = M.bulk_recycle(once, inter)
    assert twice.where("changed").count() == 0


def test_expire_law(spark, sf001, scratch_dir):
    out = P.interaction_expire(spark, sf001, out_dir=scratch_dir)
    total = {r["action"]: r["count"] for r in spark.read.parquet(f"{sf001}/interactions.parquet").groupBy("action").count().collect()}
    assert {r["action"]: r["kept"] + r["expired"] for r in out.collect()} == total


def test_insert_unique_rules(spark):
    # Made-up accounts: one clashes with the table, two incoming rows share an email.
    t = dt.datetime
    target = spark.createDataFrame([("t1", "Ann", "a@x.io", t(2025, 1, 1))], "user_id string, username string, email string, create_at timestamp")
    incoming = spark.createDataFrame([("n1", " ann ", "b@x.io", t(2026, 1, 2)), ("n2", "bo", "C@x.io", t(2026, 1, 2)),
                                      ("n3", "cy", "c@x.io", t(2026, 1, 3)), ("n4", "dee", None, t(2026, 1, 4))],
                                     "user_id string, username string, email string, create_at timestamp")
    nxt, report = M.insert_unique(target, incoming, M.account_keys(), "user_id", ["create_at", "user_id"])
    got = {r["user_id"]: (r["inserted"], r["conflict"]) for r in report.collect()}
    assert got == {"n1": (False, "username"), "n2": (True, None), "n3": (False, "email"), "n4": (True, None)}
    assert nxt.count() == 3


def test_cell_load_orders_and_types(spark, sf001, scratch_dir):
    cells = P.cell_bulk_load(spark, sf001, out_dir=scratch_dir)
    accounts = spark.read.parquet(f"{sf001}/accounts.parquet")
    expect = sum(accounts.where(F.col(c).isNotNull()).count() for c in P.ACCOUNT_CELL_FIELDS)
    assert cells.count() == expect
    row = cells.where("qualifier = 'create_at'").first()
    assert len(row["value"]) == 26
    assert {r[0] for r in cells.where("qualifier = 'active'").select("value").distinct().collect()} <= {"true", "false"}


def test_upsert_keeps_counters(spark):
    # Made-up posts: one updated, one inserted.
    t = dt.datetime
    target = spark.createDataFrame([("p1", "old", t(2026, 1, 1), t(2026, 1, 1), 5)],
                                   "post_id string, title string, issue_time timestamp, update_time timestamp, like long")
    changes = spark.createDataFrame([("p1", "new", t(2026, 2, 1), t(2026, 2, 1)), ("p1", "newer", t(2026, 2, 1), t(2026, 2, 2)),
                                     ("p2", "fresh", t(2026, 2, 1), t(2026, 2, 1))],
                                    "post_id string, title string, issue_time timestamp, update_time timestamp")
    out = {r["post_id"]: r for r in M.upsert(target, changes, "post_id", "update_time", keep_from_target=("like",),
                                             insert_defaults={"like": F.lit(0).cast("long")},
                                             first_nonzero=("issue_time",)).collect()}
    assert out["p1"]["title"] == "newer" and out["p1"]["like"] == 5 and out["p1"]["issue_time"] == t(2026, 1, 1)
    assert out["p2"]["like"] == 0 and out["p2"]["action"] == "insert" and out["p1"]["action"] == "update"


def test_purge_writes_every_row_once(spark, sf001, scratch_dir):
    gone = {r["post_id"]: r for r in P.post_cascade_purge(spark, sf001, out_dir=scratch_dir).collect()}
    assert gone and spark.read.parquet(f"{scratch_dir}/posts").where(F.col("post_id").isin(*gone)).count() == 0
    for name, counted in (("comments", "comments_removed"), ("interactions", "interactions_removed")):
        stored, written = spark.read.parquet(f"{sf001}/{name}.parquet"), spark.read.parquet(f"{scratch_dir}/{name}").withColumn("purged", F.col("purged").cast("boolean"))
        assert stored.exceptAll(written.select(*stored.columns)).isEmpty() and stored.count() == written.count()
        assert written.where("purged").count() == sum(r[counted] for r in gone.values()) > 0
        on_posts = F.lit(True) if name == "comments" else F.col("target_type") == "post"
        assert written.where(~F.col("purged") & on_posts & F.col("target_id").isin(*gone)).count() == 0


def test_purge_reads_interactions_once(spark, sf001):
    tables = [spark.read.parquet(f"{sf001}/{t}.parquet") for t in ("posts", "comments", "interactions")]
    plan = M.cascade_purge(*tables)[2]._jdf.queryExecution().executedPlan().toString()
    assert plan.count("FileScan parquet") == 2  # posts and interactions
