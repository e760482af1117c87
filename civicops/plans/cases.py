"""Case-report jobs: load the case tables, join them and compute every case report."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civicops.operators import cases as C
from civicops.session import ensure_utc, run_dir, shared_dir
from civicops.sources.tables import read_table, write_reports
from civicops.functions.workdays import register_sql_workdays
from civicops.functions.times import instant_lit


def _tables(spark: SparkSession, base: str):
    ensure_utc(spark)
    return (read_table(spark, base, "case_apply"), read_table(spark, base, "case_accept"),
            read_table(spark, base, "case_transact"))


def load_cases(spark: SparkSession, base: str) -> DataFrame:
    apply, accept, transact = _tables(spark, base)
    return C.case_join(apply, accept, transact)


def load_applications(spark: SparkSession, base: str) -> DataFrame:
    ensure_utc(spark)
    return C.latest_applications(read_table(spark, base, "case_apply"))


def case_latest_version(spark: SparkSession, base: str) -> DataFrame:
    return load_applications(spark, base)


def case_join(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    """Write the joined case table and return it read back from storage."""
    out = out_dir or run_dir(spark, "case_join")
    load_cases(spark, base).write.mode("errorifexists").parquet(out)
    return spark.read.parquet(out)


def case_kind_counts(spark: SparkSession, base: str) -> DataFrame:
    return C.value_counts(load_applications(spark, base), "ql_kind")


def case_service_counts(spark: SparkSession, base: str) -> DataFrame:
    return C.value_counts(load_applications(spark, base), "servicename")


def case_state_counts(spark: SparkSession, base: str, kind: str = "JF") -> DataFrame:
    return C.state_counts(load_applications(spark, base), kind).select("handlestate", "ql_kind", "num")


def case_daily_volume(spark: SparkSession, base: str, infotype: str = "all") -> DataFrame:
    return C.daily_volume(load_cases(spark, base), infotype).select("day", "deptname", "num")


def case_daily_volume_stats(spark: SparkSession, base: str) -> DataFrame:
    return C.spread_stats(C.daily_volume(load_cases(spark, base), "all"))


def case_daily_state_volume(spark: SparkSession, base: str, infotype: str = "all") -> DataFrame:
    return C.daily_state_volume(load_cases(spark, base), infotype)


def case_daily_state_stats(spark: SparkSession, base: str, infotype: str = "all") -> DataFrame:
    return C.spread_stats(C.daily_state_volume(load_cases(spark, base), infotype))


def case_turnaround(spark: SparkSession, base: str, infotype: str = C.IMMEDIATE) -> DataFrame:
    register_sql_workdays(spark)
    return C.turnaround(load_cases(spark, base), infotype)


def case_turnaround_stats(spark: SparkSession, base: str, infotype: str = C.IMMEDIATE) -> DataFrame:
    return C.turnaround_stats(C.turnaround(load_cases(spark, base), infotype))


def case_department_totals(spark: SparkSession, base: str) -> DataFrame:
    return C.department_totals(load_cases(spark, base))


def case_service_catalog(spark: SparkSession, base: str) -> DataFrame:
    return C.service_catalog(load_cases(spark, base))


def case_rating_breakdown(spark: SparkSession, base: str, object_type: str | None = None) -> DataFrame:
    ensure_utc(spark)
    return C.rating_breakdown(read_table(spark, base, "case_rating"), object_type)


def case_outcome_breakdown(spark: SparkSession, base: str, apply_type: str | None = None) -> DataFrame:
    return C.outcome_breakdown(load_cases(spark, base), apply_type)


def case_split_by_type(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    """Persist one folder per case type (``type_key=<type>``) and return the tagged cases."""
    out = out_dir or run_dir(spark, "case_split_by_type")
    C.split_by_type(load_cases(spark, base)).write.mode("errorifexists").partitionBy("type_key").parquet(out)
    back = spark.read.parquet(out)
    return back.select("projid", "type_key", "infotype", "deptname", "servicename", "accept_time",
                       "transact_time", "promisevalue")


def case_open_days(spark: SparkSession, base: str) -> DataFrame:
    return C.open_days(load_cases(spark, base))


def case_daily_backlog(spark: SparkSession, base: str) -> DataFrame:
    """Open cases per department and day (a case is open from acceptance to completion date)."""
    return C.daily_backlog(load_cases(spark, base))


def case_calendar_workdays(spark: SparkSession, base: str) -> DataFrame:
    return C.calendar_turnaround(load_cases(spark, base), read_table(spark, base, "days_off"))


def case_overdue_list(spark: SparkSession, base: str, as_of: str = "2026-06-30") -> DataFrame:
    return C.overdue_cases(*_tables(spark, base), read_table(spark, base, "days_off"), as_of)


def case_source_reconcile(spark: SparkSession, base: str) -> DataFrame:
    return C.source_problems(*_tables(spark, base))


def case_sla_breach(spark: SparkSession, base: str) -> DataFrame:
    return C.sla_breach(load_cases(spark, base), read_table(spark, base, "days_off"))


def department_scorecard(spark: SparkSession, base: str) -> DataFrame:
    return C.department_scorecard(load_cases(spark, base), read_table(spark, base, "case_rating"))


def case_state_upsert(spark: SparkSession, base: str, cutoff: str = "2026-03-01 00:00:00",
                      out_dir: str | None = None) -> DataFrame:
    """Merge rows synced at or after ``cutoff`` into the snapshot built from earlier rows.

    The next snapshot goes to a new folder; the previous one is written first and
    stays readable beside it.
    """
    ensure_utc(spark)
    apply = read_table(spark, base, "case_apply")
    cut = instant_lit(cutoff)
    out = out_dir or run_dir(spark, "case_state_upsert")
    C.latest_applications(apply.where(F.col("sync_time") < cut)).write.mode("errorifexists").parquet(f"{out}/snapshot=0")
    previous = spark.read.parquet(f"{out}/snapshot=0")
    nxt = C.state_upsert(previous, apply.where(F.col("sync_time") >= cut))
    nxt.write.mode("errorifexists").parquet(f"{out}/snapshot=1")
    return spark.read.parquet(f"{out}/snapshot=1").select("projid", "dataversion", "handlestate", "sync_time", "action")


REPORTS = (
    "case_kind_counts", "case_service_counts", "case_state_counts", "case_daily_volume",
    "case_daily_volume_stats", "case_daily_state_volume", "case_daily_state_stats", "case_turnaround",
    "case_turnaround_stats", "case_department_totals", "case_service_catalog", "case_rating_breakdown",
    "case_outcome_breakdown",
)


def report_frames(applications: DataFrame, cases: DataFrame, ratings: DataFrame) -> dict[str, DataFrame]:
    """Every case report with default parameters, from current applications and joined cases."""
    daily = C.daily_volume(cases, "all").select("day", "deptname", "num")
    state_daily = C.daily_state_volume(cases, "all")
    turn = C.turnaround(cases, C.IMMEDIATE)
    return {
        "case_kind_counts": C.value_counts(applications, "ql_kind"),
        "case_service_counts": C.value_counts(applications, "servicename"),
        "case_state_counts": C.state_counts(applications).select("handlestate", "ql_kind", "num"),
        "case_daily_volume": daily,
        "case_daily_volume_stats": C.spread_stats(daily),
        "case_daily_state_volume": state_daily,
        "case_daily_state_stats": C.spread_stats(state_daily),
        "case_turnaround": turn,
        "case_turnaround_stats": C.turnaround_stats(turn),
        "case_department_totals": C.department_totals(cases),
        "case_service_catalog": C.service_catalog(cases),
        "case_rating_breakdown": C.rating_breakdown(ratings),
        "case_outcome_breakdown": C.outcome_breakdown(cases),
    }


def run_case_reports(spark: SparkSession, base: str, out_dir: str, parallel: int = 4) -> DataFrame:
    """The whole case-report run, writing into ``out_dir``.

    Reads the case tables with declared schemas, writes the joined case table
    (``out_dir/case_join``), then overwrites one table per report
    (``out_dir/<report>``). The current applications are computed and checkpointed
    once, for the join and for the reports, and every report reads the written join.
    Reports are written by ``parallel`` concurrent jobs. Returns
    ``(report, row_count)`` counted from the written tables; a rerun replaces
    every table.
    """
    ensure_utc(spark)
    shared_dir(spark)
    apply, accept, transact = _tables(spark, base)
    ratings = read_table(spark, base, "case_rating")
    apps = C.latest_applications(apply).checkpoint()
    C.join_current(apps, accept, transact).write.mode("overwrite").parquet(f"{out_dir}/case_join")
    cases = spark.read.parquet(f"{out_dir}/case_join")
    return write_reports(spark, report_frames(apps, cases, ratings), out_dir, parallel)


def case_report_job(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    return run_case_reports(spark, base, out_dir or run_dir(spark, "case_report_job"))


# Reference SQL (DuckDB dialect) for the case reports, over views named as the tables.
LATEST_APPLICATIONS_SQL = """
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY projid ORDER BY dataversion DESC, sync_time DESC) AS rn
  FROM case_apply WHERE projid IS NOT NULL) WHERE rn = 1
"""

JOINED_CASES_SQL = f"""
SELECT l.projid, l.ql_kind, l.servicename, l.infotype, l.handlestate, l.apply_type, l.deptname,
       a.accept_time, a.promisevalue, a.promisetype, t.transact_time, t.transact_result
FROM ({LATEST_APPLICATIONS_SQL}) l
JOIN (SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY projid ORDER BY accept_time ASC NULLS LAST) AS rn
        FROM case_accept) WHERE rn = 1) a ON a.projid = l.projid
JOIN case_transact t ON t.projid = l.projid
"""

CASE_KIND_COUNTS_SQL = f"SELECT ql_kind, count(ql_kind) AS num FROM ({LATEST_APPLICATIONS_SQL}) GROUP BY ql_kind"
CASE_SERVICE_COUNTS_SQL = f"SELECT servicename, count(servicename) AS num FROM ({LATEST_APPLICATIONS_SQL}) GROUP BY servicename"
CASE_STATE_COUNTS_SQL = f"""SELECT handlestate, 'JF' AS ql_kind, count(*) AS num FROM ({LATEST_APPLICATIONS_SQL})
WHERE ql_kind = 'JF' AND infotype = '即办件' GROUP BY handlestate"""
CASE_DAILY_VOLUME_SQL = f"""SELECT CAST(timezone('UTC', accept_time) AS DATE) AS day, deptname, count(DISTINCT projid) AS num
FROM ({JOINED_CASES_SQL}) WHERE accept_time IS NOT NULL GROUP BY 1, 2"""
CASE_DAILY_VOLUME_STATS_SQL = f"""SELECT deptname, max(num) AS max_num, min(num) AS min_num, avg(num) AS avg_num
FROM ({CASE_DAILY_VOLUME_SQL}) GROUP BY deptname"""
CASE_DAILY_STATE_VOLUME_SQL = f"""SELECT deptname, handlestate, CAST(timezone('UTC', accept_time) AS DATE) AS day,
count(DISTINCT projid) AS num FROM ({JOINED_CASES_SQL}) WHERE accept_time IS NOT NULL GROUP BY 1, 2, 3"""
CASE_DAILY_STATE_STATS_SQL = f"""SELECT deptname, max(num) AS max_num, min(num) AS min_num, avg(num) AS avg_num
FROM ({CASE_DAILY_STATE_VOLUME_SQL}) GROUP BY deptname"""
_WEEKDAY_SQL = """CASE WHEN e >= s THEN CAST(
 (floor((e + 4) / 7) * 5 + least(((e + 4) % 7 + 7) % 7, 5)) - (floor((s + 3) / 7) * 5 + least(((s + 3) % 7 + 7) % 7, 5)) AS INT) END"""
CASE_TURNAROUND_SQL = f"""SELECT projid, accept_time, transact_time, {_WEEKDAY_SQL} AS actual_days, promisevalue FROM (
 SELECT *, (CAST(timezone('UTC', accept_time) AS DATE) - DATE '1970-01-01') AS s,
           (CAST(timezone('UTC', transact_time) AS DATE) - DATE '1970-01-01') AS e
 FROM ({JOINED_CASES_SQL})) WHERE trim(infotype) = '即办件'"""
CASE_TURNAROUND_STATS_SQL = f"""SELECT max(actual_days) AS max_actual, min(actual_days) AS min_actual, avg(actual_days) AS avg_actual,
 max(promisevalue) AS max_promise, min(promisevalue) AS min_promise, avg(promisevalue) AS avg_promise
FROM ({CASE_TURNAROUND_SQL})"""
CASE_DEPARTMENT_TOTALS_SQL = f"SELECT deptname, count(DISTINCT projid) AS num FROM ({JOINED_CASES_SQL}) GROUP BY deptname"
CASE_SERVICE_CATALOG_SQL = f"SELECT DISTINCT servicename, deptname FROM ({JOINED_CASES_SQL})"
CASE_RATING_BREAKDOWN_SQL = """SELECT object_type, object_name, evaluate_result, count(evaluate_result) AS num
FROM case_rating GROUP BY 1, 2, 3"""
CASE_OUTCOME_BREAKDOWN_SQL = f"""SELECT apply_type, transact_result, count(transact_result) AS num
FROM ({JOINED_CASES_SQL}) WHERE apply_type IN ('法人', '个人') GROUP BY 1, 2"""
CASE_OPEN_DAYS_SQL = f"""SELECT projid, CAST(d AS DATE) AS day, deptname FROM (
 SELECT projid, deptname, unnest(generate_series(CAST(timezone('UTC', accept_time) AS DATE),
   CAST(timezone('UTC', transact_time) AS DATE), INTERVAL 1 DAY)) AS d
 FROM ({JOINED_CASES_SQL}) WHERE CAST(timezone('UTC', transact_time) AS DATE) >= CAST(timezone('UTC', accept_time) AS DATE))"""
CASE_CALENDAR_WORKDAYS_SQL = f"""SELECT projid, a AS accept_day, t AS transact_day,
 CASE WHEN a IS NULL OR t IS NULL THEN NULL WHEN t < a THEN 0
      ELSE CAST((t - a + 1) - (SELECT count(*) FROM days_off WHERE day BETWEEN a AND t) AS INT) END AS workdays,
 promisevalue
FROM (SELECT projid, CAST(timezone('UTC', accept_time) AS DATE) AS a, CAST(timezone('UTC', transact_time) AS DATE) AS t,
      promisevalue FROM ({JOINED_CASES_SQL}))"""
CASE_SLA_BREACH_SQL = f"""SELECT c.deptname, count(*) AS measured, count(*) FILTER (WHERE w.workdays > w.promisevalue) AS late,
 (count(*) FILTER (WHERE w.workdays > w.promisevalue))::DOUBLE / count(*) AS late_share
FROM ({CASE_CALENDAR_WORKDAYS_SQL}) w JOIN ({JOINED_CASES_SQL}) c USING (projid)
WHERE w.workdays IS NOT NULL AND w.promisevalue IS NOT NULL GROUP BY c.deptname"""
DEPARTMENT_SCORECARD_SQL = f"""WITH t AS ({CASE_TURNAROUND_SQL.replace("WHERE trim(infotype) = '即办件'", "")}),
c AS ({JOINED_CASES_SQL}),
r AS (SELECT object_name AS deptname, count(*) AS ratings,
        count(*) FILTER (WHERE evaluate_result IN ('非常满意', '满意')) AS sat
      FROM case_rating WHERE object_type = '部门' AND evaluate_result IS NOT NULL GROUP BY 1)
SELECT c.deptname, count(DISTINCT c.projid) AS cases, avg(t.actual_days) AS avg_actual_days,
 coalesce(max(r.ratings), 0) AS ratings,
 CASE WHEN coalesce(max(r.ratings), 0) > 0 THEN max(r.sat)::DOUBLE / max(r.ratings) END AS satisfied_share
FROM c JOIN t USING (projid) LEFT JOIN r ON r.deptname = c.deptname
WHERE c.deptname IS NOT NULL GROUP BY c.deptname"""
CASE_JOIN_SQL = JOINED_CASES_SQL
CASE_SPLIT_BY_TYPE_SQL = f"""SELECT projid, trim(infotype) AS type_key, infotype, deptname, servicename, accept_time,
 transact_time, promisevalue FROM ({JOINED_CASES_SQL}) WHERE trim(infotype) IN ('即办件', '承诺件')"""
CASE_DAILY_BACKLOG_SQL = f"""SELECT deptname, day, count(*) AS open_cases FROM ({CASE_OPEN_DAYS_SQL}) GROUP BY deptname, day"""
CASE_OVERDUE_LIST_SQL = f"""WITH o AS (SELECT l.projid, l.deptname, l.servicename, CAST(timezone('UTC', a.accept_time) AS DATE) AS accept_day,
  a.promisevalue, a.promisetype FROM ({LATEST_APPLICATIONS_SQL}) l
 JOIN (SELECT * FROM case_accept QUALIFY row_number() OVER (PARTITION BY projid ORDER BY accept_time NULLS LAST) = 1) a USING (projid)
 WHERE l.projid NOT IN (SELECT projid FROM case_transact WHERE projid IS NOT NULL)),
e AS (SELECT * EXCLUDE (promisetype), CAST(DATE '2026-06-30' - accept_day + 1 - CASE WHEN promisetype = '自然日' THEN 0
  ELSE (SELECT count(DISTINCT day) FROM days_off WHERE day BETWEEN accept_day AND DATE '2026-06-30') END AS INT) AS elapsed_days
 FROM o WHERE accept_day <= DATE '2026-06-30')
SELECT *, elapsed_days - promisevalue AS days_over FROM e WHERE elapsed_days > promisevalue"""
CASE_SOURCE_RECONCILE_SQL = """WITH p AS (SELECT projid FROM case_apply UNION SELECT projid FROM case_accept UNION SELECT projid FROM case_transact),
a AS (SELECT projid, count(*) AS n, min(accept_time) AS first FROM (SELECT DISTINCT * FROM case_accept) GROUP BY projid)
SELECT projid, 'no_application' AS problem FROM p WHERE projid NOT IN (SELECT projid FROM case_apply)
UNION ALL SELECT projid, 'no_acceptance' FROM p WHERE projid NOT IN (SELECT projid FROM case_accept)
UNION ALL SELECT projid, 'no_completion' FROM p WHERE projid NOT IN (SELECT projid FROM case_transact)
UNION ALL SELECT projid, 'no_end_time' FROM case_transact WHERE transact_time IS NULL
UNION ALL SELECT t.projid, 'ended_early' FROM case_transact t JOIN a USING (projid) WHERE t.transact_time < a.first
UNION ALL SELECT projid, 'repeat_acceptance' FROM a WHERE n > 1"""
