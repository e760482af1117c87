"""Case reports: reference SQL at sf0.01, laws and edge cases."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from civicops.operators import cases as C
from civicops.plans import cases as P
from tests.compare import assert_same

ORACLES = [
    ("case_kind_counts", P.CASE_KIND_COUNTS_SQL), ("case_service_counts", P.CASE_SERVICE_COUNTS_SQL),
    ("case_state_counts", P.CASE_STATE_COUNTS_SQL), ("case_daily_volume", P.CASE_DAILY_VOLUME_SQL),
    ("case_daily_volume_stats", P.CASE_DAILY_VOLUME_STATS_SQL),
    ("case_daily_state_volume", P.CASE_DAILY_STATE_VOLUME_SQL),
    ("case_daily_state_stats", P.CASE_DAILY_STATE_STATS_SQL), ("case_turnaround", P.CASE_TURNAROUND_SQL),
    ("case_turnaround_stats", P.CASE_TURNAROUND_STATS_SQL),
    ("case_calendar_workdays", P.CASE_CALENDAR_WORKDAYS_SQL), ("case_open_days", P.CASE_OPEN_DAYS_SQL),
    ("case_department_totals", P.CASE_DEPARTMENT_TOTALS_SQL), ("case_service_catalog", P.CASE_SERVICE_CATALOG_SQL),
    ("case_rating_breakdown", P.CASE_RATING_BREAKDOWN_SQL), ("case_outcome_breakdown", P.CASE_OUTCOME_BREAKDOWN_SQL),
    ("case_sla_breach", P.CASE_SLA_BREACH_SQL), ("department_scorecard", P.DEPARTMENT_SCORECARD_SQL),
    ("case_daily_backlog", P.CASE_DAILY_BACKLOG_SQL), ("case_join", P.CASE_JOIN_SQL), ("case_split_by_type", P.CASE_SPLIT_BY_TYPE_SQL),
]


@pytest.mark.parametrize("name,sql", ORACLES, ids=[n for n, _ in ORACLES])
def test_matches_reference_sql(spark, sf001, name, sql):
    assert_same(getattr(P, name)(spark, sf001), sf001, sql)


@pytest.mark.parametrize("name,sql", ORACLES[:6], ids=[n for n, _ in ORACLES[:6]])
def test_matches_reference_sql_on_odd_rows(spark, odd, name, sql):
    assert_same(getattr(P, name)(spark, odd), odd, sql)


def test_latest_version_law(spark, sf001):
    apply = spark.read.parquet(f"{sf001}/case_apply.parquet")
    latest = P.case_latest_version(spark, sf001)
    assert latest.count() == apply.select("projid").distinct().count()
    best = apply.groupBy("projid").agg(F.max("dataversion").alias("dv"))
    assert latest.join(best, "projid").where(F.col("dv") != F.col("dataversion")).count() == 0


def test_case_join_one_row_per_case(spark, sf001, scratch_dir):
    joined = P.case_join(spark, sf001, out_dir=f"{scratch_dir}/join")
    assert joined.count() == joined.select("projid").distinct().count()
    assert tuple(joined.columns) == C.CASE_COLUMNS


def test_report_job_rerun_replaces(spark, sf001, scratch_dir):
    first = {r["report"]: r["row_count"] for r in P.run_case_reports(spark, sf001, scratch_dir).collect()}
    second = {r["report"]: r["row_count"] for r in P.run_case_reports(spark, sf001, scratch_dir).collect()}
    assert set(first) == set(P.REPORTS)
    assert first == second
    kinds = spark.read.parquet(f"{scratch_dir}/case_kind_counts")
    assert kinds.count() == first["case_kind_counts"]


def test_split_by_type_is_disjoint(spark, sf001, scratch_dir):
    out = P.case_split_by_type(spark, sf001, out_dir=f"{scratch_dir}/split")
    assert out.count() == out.select("projid").distinct().count()
    assert {r[0] for r in out.select("type_key").distinct().collect()} <= set(C.CASE_TYPES)
    folders = spark.read.parquet(f"{scratch_dir}/split").select("type_key").distinct().count()
    assert folders == out.select("type_key").distinct().count()


def test_state_upsert_laws(spark, sf001, scratch_dir):
    nxt = P.case_state_upsert(spark, sf001, out_dir=f"{scratch_dir}/upsert")
    latest = P.case_latest_version(spark, sf001)
    a = {(r["projid"], r["dataversion"], r["sync_time"]) for r in nxt.collect()}
    b = {(r["projid"], r["dataversion"], r["sync_time"]) for r in latest.collect()}
    assert a == b
    apply = spark.read.parquet(f"{sf001}/case_apply.parquet")
    changes = apply.where(F.col("sync_time") >= F.lit(dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)))
    snapshot = spark.read.parquet(f"{scratch_dir}/upsert/snapshot=1").drop("action")
    again = C.state_upsert(snapshot, changes)
    assert again.where(F.col("action") != "keep").count() == 0


def test_daily_volume_stats_example(spark):
    # Made-up cases: three on day 1, none on day 2, one on day 3.
    t = dt.datetime
    rows = [(1, "d", t(2025, 1, 1, 9)), (2, "d", t(2025, 1, 1, 10)), (3, "d", t(2025, 1, 1, 11)), (4, "d", t(2025, 1, 3, 9))]
    cases = spark.createDataFrame(rows, "projid long, deptname string, accept_time timestamp").withColumn(
        "infotype", F.lit(None).cast("string"))
    r = C.spread_stats(C.daily_volume(cases)).first()
    assert (r["max_num"], r["min_num"], r["avg_num"]) == (3, 1, 2.0)


def test_value_counts_null_group_is_zero(spark):
    df = spark.createDataFrame([("a",), ("a",), (None,)], "k string")
    got = {r["k"]: r["num"] for r in C.value_counts(df, "k").collect()}
    assert got == {"a": 2, None: 0}
