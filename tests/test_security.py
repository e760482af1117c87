"""Sign-in history, streaks, anomalies, call frequency and rate limits against brute force."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from civicops.operators import security as X

T0 = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)


def brute_rate_limit(events, seconds, limit):
    out, accepted = {}, defaultdict(list)
    for key, t, tie in sorted(events, key=lambda e: (e[0], e[1], e[2])):
        recent = [a for a in accepted[key] if a > t - seconds]
        ok = len(recent) < limit
        if ok:
            accepted[key].append(t)
        out[tie] = ok
    return out


def test_rate_limit_example(spark):
    # Made-up comment times in seconds.
    times = [0, 1, 2, 3, 30, 30.5]
    df = spark.createDataFrame([(f"c{i}", "u", T0 + dt.timedelta(seconds=s)) for i, s in enumerate(times)],
                               "comment_id string, user_id string, issue_time timestamp")
    got = {r["comment_id"]: r["accepted"] for r in X.rate_limit(df, "user_id", "issue_time", "comment_id").collect()}
    assert [got[f"c{i}"] for i in range(6)] == [True, True, True, False, True, False]


def test_rate_limit_matches_brute_force(spark, sf001):
    comments = spark.read.parquet(f"{sf001}/comments.parquet").select("comment_id", "user_id", "issue_time")
    rows = [(r["user_id"], r["issue_time"].timestamp(), r["comment_id"]) for r in comments.collect()]
    expect = brute_rate_limit(rows, 86400, 3)
    got = X.rate_limit(comments, "user_id", "issue_time", "comment_id", seconds=86400, limit=3)
    assert {r["comment_id"]: r["accepted"] for r in got.collect()} == expect


@pytest.mark.parametrize("every_second", [True, False])
def test_rate_limit_spreads_an_unbroken_burst(spark, every_second):
    """A user who never pauses has a million made-up events, others a few between them."""
    second = F.floor(F.col("id") / 10) if every_second else F.floor(F.rand(1) * 100_000)
    user = F.when(F.col("id") < 1_000_000, "m").otherwise(F.concat(F.substring(F.lit("aelmnz"), 1, 1 + (F.col("id") % 6).cast("int")), F.lit("")))
    events = spark.range(1_000_300).select("id", user.alias("user"), F.timestamp_seconds(second).alias("at")).repartition(5)
    got = X.rate_limit(events, "user", "at", "id")
    spread = got.where("user = 'm'").groupBy(F.spark_partition_id()).count().collect()
    assert len(spread) >= 6 and max(r["count"] for r in spread) < 400_000
    found = got.select("user", F.unix_seconds("at").alias("at"), "id", "accepted").toPandas().sort_values(["user", "at", "id"])
    accepted, last = [], None
    expect = []
    for user, at in zip(found["user"].tolist(), found["at"].tolist()):
        accepted = [a for a in accepted if a > at - 30] if user == last else []
        expect.append(len(accepted) < 3)
        if expect[-1]:
            accepted.append(at)
        last = user
    assert len(found) == 1_000_300 and found["accepted"].tolist() == expect


def test_rate_limit_without_events_or_allowance(spark):
    events = spark.createDataFrame([(1, "u", T0), (2, None, T0)], "id long, user string, at timestamp")
    assert X.rate_limit(events.limit(0), "user", "at", "id").count() == 0
    assert [r["accepted"] for r in X.rate_limit(events, "user", "at", "id", limit=0).collect()] == [False]


@pytest.mark.parametrize("chunk_seconds", [60, 86_400, 10 ** 9])
def test_failure_streak_brute_force(spark, sf001, chunk_seconds):
    logs = spark.read.parquet(f"{sf001}/login_log.parquet")
    got = {r["login_id"]: r["streak_before"] for r in
           X.failure_streak(logs, limit=2, chunk_seconds=chunk_seconds).collect()}
    per_user = defaultdict(list)
    for r in logs.collect():
        per_user[r["user_id"]].append((r["time"], r["login_id"], r["success"]))
    for rows in per_user.values():
        streak = 0
        for _, lid, ok in sorted(rows):
            assert got[lid] == streak
            streak = 0 if ok else streak + 1


def test_region_anomaly_examples(spark):
    # Made-up sign-ins: A, A, A then B (abnormal) and A, A then B (normal).
    rows = []
    for user, regions in [("x", "AAAB"), ("y", "AAB")]:
        for i, reg in enumerate(regions):
            rows.append((user, i, T0 + dt.timedelta(hours=i), reg))
    df = spark.createDataFrame(rows, "user_id string, login_id int, time timestamp, region string")
    got = {(r["user_id"], r["login_id"]): r["abnormal"] for r in X.region_anomaly(df).collect()}
    assert got[("x", 3)] is True and got[("y", 2)] is False


@pytest.mark.parametrize("block", [29, 40, 1_000])
def test_region_anomaly_brute_force(spark, sf001, block):
    ok = spark.read.parquet(f"{sf001}/login_log.parquet").where("success").withColumn("region", F.col("geo.region"))
    out = X.region_anomaly(ok, block=block).collect()
    logs = spark.read.parquet(f"{sf001}/login_log.parquet").where("success").collect()
    per_user = defaultdict(list)
    for r in logs:
        per_user[r["user_id"]].append((r["time"], r["login_id"], r["geo"]["region"] if r["geo"] else None))
    expect = {}
    for rows in per_user.values():
        rows.sort()
        for i, (_, lid, reg) in enumerate(rows):
            hist = [h[2] for h in rows[max(0, i - 29):i]]
            n = len(hist)
            differ = sum(1 for h in hist if h is not None and h != reg)
            same = sum(1 for h in hist if h == reg)
            expect[lid] = reg is not None and differ >= 2 and same < n // 3
    assert {r["login_id"]: r["abnormal"] for r in out} == expect


def test_call_frequency_example(spark):
    # Made-up calls at 0, 10, 60 and 121 seconds.
    df = spark.createDataFrame([(i, "/p", "ip", None, T0 + dt.timedelta(seconds=s)) for i, s in enumerate([0, 10, 60, 121])],
                               "id int, path string, ip string, user_id string, st_time timestamp")
    got = sorted((r["id"], r["calls"], r["level"]) for r in
                 X.call_frequency(df, ["path", "ip", "user_id"], "st_time", 60, 1, 15).collect())
    assert got == [(0, 1, "allow"), (1, 2, "challenge"), (2, 3, "verify"), (3, 1, "allow")]


def test_latest_match_ttl_boundary(spark):
    from civicops.operators.lookups import latest_match
    # Made-up verification codes: one issued, then attempts 599 s and 600 s later, and one with no code.
    issued = spark.createDataFrame([("u", T0, "AbC")], "user_id string, time timestamp, code string")
    attempts = spark.createDataFrame([(1, "u", T0 + dt.timedelta(seconds=599), "abc"),
                                      (2, "u", T0 + dt.timedelta(seconds=600), "abc"),
                                      (3, "v", T0, "abc")], "id int, user_id string, time timestamp, code string")
    got = {r["id"]: r["valid"] for r in latest_match(attempts, issued, "user_id", "time", "code", "id", 600).collect()}
    assert got == {1: True, 2: False, 3: False}


def test_latest_match_chunks_do_not_change_results(spark, sf001):
    from civicops.operators.lookups import latest_match
    logs = spark.read.parquet(f"{sf001}/login_log.parquet")
    issued = logs.where("NOT success").select("user_id", "time", F.col("login_id").cast("string").alias("code"))
    attempts = logs.where("success").select("login_id", "user_id", "time", F.lit("x").alias("code"))

    def result(chunk):
        out = latest_match(attempts, issued, "user_id", "time", "code", "login_id", chunk_seconds=chunk)
        return sorted((r["login_id"], r["issued_value"]) for r in out.collect())

    small, whole = result(3_600), result(10 ** 9)
    assert small == whole
    assert sum(1 for _, v in whole if v is not None) > 0
