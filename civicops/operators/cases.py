"""Service-case operators: current application records, the case join and the case reports.

Per-key picks (latest version, first acceptance) are aggregates of ordered
structs, so Spark combines them map-side before the shuffle instead of sorting
every row of a key in one task; grouped reports are partial plus final
aggregates, which keeps the department that holds a third of all cases from
becoming a single hot task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from civicops.functions.text import strip_ws
from civicops.functions.times import utc_date
from civicops.functions.workdays import calendar_workdays, weekdays_between

IMMEDIATE = "即办件"   # handled on the spot
PROMISED = "承诺件"    # handled within a promised time
CASE_TYPES = (IMMEDIATE, PROMISED)
CALENDAR_DAYS = "自然日"  # a promise counted in calendar days

BOOKKEEPING_COLUMNS = (
    "areacode", "belongsystem", "dataversion", "sync_status", "create_time", "sync_time",
    "extend", "hander_deptid", "hander_deptname", "accept_user", "transact_user", "transact_describe",
)

CASE_COLUMNS = (
    "projid", "ql_kind", "servicename", "infotype", "handlestate", "apply_type", "deptname",
    "accept_time", "promisevalue", "promisetype", "transact_time", "transact_result",
)

SATISFIED_GRADES = ("非常满意", "满意")  # "very satisfied", "satisfied"


def pick_per_key(df: DataFrame, key: str, order: list[Column], highest: bool = True) -> DataFrame:
    """One row per ``key``: the row whose ``order`` tuple is highest (or lowest).

    Implemented as ``max``/``min`` of a struct led by the ordering fields, an
    aggregate with a map-side partial step. Remaining ties resolve on the other
    columns, so the choice is deterministic.
    """
    others = [c for c in df.columns if c != key]
    packed = F.struct(*[o.alias(f"_o{i}") for i, o in enumerate(order)], *[F.col(c) for c in others])
    agg = F.max(packed) if highest else F.min(packed)
    return df.groupBy(key).agg(agg.alias("_best")).select(key, *[F.col(f"_best.{c}").alias(c) for c in others])


def latest_applications(apply: DataFrame) -> DataFrame:
    """Current record per case: highest ``dataversion``, then latest ``sync_time``."""
    cur = pick_per_key(apply.where(F.col("projid").isNotNull()), "projid",
                       [F.col("dataversion"), F.col("sync_time")], highest=True)
    return cur.select(*apply.columns)


def first_acceptance(accept: DataFrame) -> DataFrame:
    """Earliest acceptance per case, NULL times last."""
    cur = pick_per_key(accept.where(F.col("projid").isNotNull()), "projid",
                       [F.col("accept_time").isNull(), F.col("accept_time")], highest=False)
    return cur.select(*accept.columns)


def case_join(applications: DataFrame, acceptances: DataFrame, completions: DataFrame) -> DataFrame:
    """Inner join of current applications, first acceptances and completions on ``projid``.

    Bookkeeping columns are dropped. All three inputs are already one row per
    ``projid`` and hash-partitioned on it by their aggregates, so the joins reuse
    that partitioning.
    """
    return join_current(latest_applications(applications), acceptances, completions)


def join_current(apps: DataFrame, acceptances: DataFrame, completions: DataFrame) -> DataFrame:
    """``case_join`` of applications that are already one current record per case."""
    acc = first_acceptance(acceptances)
    done = pick_per_key(completions.where(F.col("projid").isNotNull()), "projid",
                        [F.col("transact_time")], highest=False).select(*completions.columns)
    joined = apps.join(acc, "projid").join(done, "projid")
    return joined.drop(*BOOKKEEPING_COLUMNS).select(*CASE_COLUMNS)


def of_type(cases: DataFrame, infotype: str | None) -> DataFrame:
    """Cases of one type after trimming white space; ``None`` or ``'all'`` keeps every case."""
    if infotype is None or infotype == "all":
        return cases
    return cases.where(strip_ws(F.col("infotype")) == infotype)


def value_counts(df: DataFrame, col: str) -> DataFrame:
    """Rows per distinct value; counts non-NULL values, so the NULL group reports 0."""
    return df.groupBy(col).agg(F.count(col).alias("num"))


def state_counts(applications: DataFrame, kind: str = "JF", infotype: str = IMMEDIATE) -> DataFrame:
    """Handling-state counts of applications of one power kind and type (exact matches)."""
    kept = applications.where((F.col("ql_kind") == kind) & (F.col("infotype") == infotype))
    return kept.groupBy("handlestate").agg(F.lit(kind).alias("ql_kind"), F.count(F.lit(1)).alias("num"))


def daily_volume(cases: DataFrame, infotype: str | None = None) -> DataFrame:
    """Cases per department and UTC acceptance date; days without cases give no row."""
    kept = of_type(cases, infotype).where(F.col("accept_time").isNotNull())
    return (kept.groupBy(utc_date("accept_time").alias("day"), "deptname")
            .agg(F.count("projid").alias("num")))


def spread_stats(counts: DataFrame, key: str = "deptname") -> DataFrame:
    """Largest, smallest and mean ``num`` per key over the existing rows."""
    return counts.groupBy(key).agg(F.max("num").alias("max_num"), F.min("num").alias("min_num"),
                                   F.avg("num").alias("avg_num"))


def daily_state_volume(cases: DataFrame, infotype: str | None = None) -> DataFrame:
    """Cases per department, handling state and UTC acceptance date."""
    kept = of_type(cases, infotype).where(F.col("accept_time").isNotNull())
    return (kept.groupBy("deptname", "handlestate", utc_date("accept_time").alias("day"))
            .agg(F.count("projid").alias("num")))


def turnaround(cases: DataFrame, infotype: str | None = IMMEDIATE) -> DataFrame:
    """Monday-to-Friday dates from acceptance to completion, inclusive, beside the promise."""
    kept = of_type(cases, infotype)
    days = weekdays_between(utc_date("accept_time"), utc_date("transact_time"))
    return kept.select("projid", "accept_time", "transact_time", days.alias("actual_days"), "promisevalue")


def turnaround_stats(turnarounds: DataFrame) -> DataFrame:
    """One row: max, min and mean of actual and promised days, NULLs ignored."""
    return turnarounds.agg(
        F.max("actual_days").alias("max_actual"), F.min("actual_days").alias("min_actual"),
        F.avg("actual_days").alias("avg_actual"),
        F.max("promisevalue").alias("max_promise"), F.min("promisevalue").alias("min_promise"),
        F.avg("promisevalue").alias("avg_promise"))


def department_totals(cases: DataFrame) -> DataFrame:
    return cases.groupBy("deptname").agg(F.count("projid").alias("num"))


def service_catalog(cases: DataFrame) -> DataFrame:
    return cases.select("servicename", "deptname").distinct()


def rating_breakdown(ratings: DataFrame, object_type: str | None = None) -> DataFrame:
    """Rating counts per (object_type, object_name, evaluate_result); NULL results count 0.

    ``object_type`` keeps one kind of rated object (exact match); ``None`` keeps all.
    """
    kept = ratings if object_type is None else ratings.where(F.col("object_type") == object_type)
    return (kept.groupBy("object_type", "object_name", "evaluate_result")
            .agg(F.count("evaluate_result").alias("num")))


def outcome_breakdown(cases: DataFrame, apply_type: str | None = None) -> DataFrame:
    """Completion results per applicant type; ``None`` reports both types, NULL types excluded."""
    types = ["法人", "个人"] if apply_type is None else [apply_type]  # company, individual
    kept = cases.where(F.col("apply_type").isin(*types))
    return kept.groupBy("apply_type", "transact_result").agg(F.count("transact_result").alias("num"))


def split_by_type(cases: DataFrame, types: tuple[str, ...] = CASE_TYPES) -> DataFrame:
    """Every case of a known type once, tagged with ``type_key`` (the trimmed infotype)."""
    keyed = cases.withColumn("type_key", strip_ws(F.col("infotype")))
    return keyed.where(F.col("type_key").isin(*types)).select(
        "projid", "type_key", "infotype", "deptname", "servicename", "accept_time", "transact_time",
        "promisevalue")


def open_days(cases: DataFrame) -> DataFrame:
    """One row per UTC date each case was open, acceptance to completion inclusive."""
    s, e = utc_date("accept_time"), utc_date("transact_time")
    return cases.select("projid", F.explode(F.when(e >= s, F.sequence(s, e))).alias("day"), "deptname")


def daily_backlog(cases: DataFrame) -> DataFrame:
    """Open cases per department and UTC date, from the first acceptance to the last completion date.

    Same count as grouping ``open_days`` by department and day, but no case is
    expanded into days: each case adds +1 on its acceptance date and -1 on the
    day after its completion, the changes are summed per (department, date),
    and a running sum over each department's change dates gives the backlog.
    Dates between change dates carry the previous value, so a date spine per
    department (bounded by its date span) fills them in.
    """
    s, e = utc_date("accept_time"), utc_date("transact_time")
    valid = cases.where(e >= s)
    changes = (valid.select("deptname", s.alias("day"), F.lit(1).alias("delta"))
               .unionByName(valid.select("deptname", F.date_add(e, 1).alias("day"), F.lit(-1).alias("delta"))))
    per_day = changes.groupBy("deptname", "day").agg(F.sum("delta").alias("delta"))
    running = per_day.withColumn("open_cases", F.sum("delta").over(
        Window.partitionBy("deptname").orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    nxt = F.lead("day").over(Window.partitionBy("deptname").orderBy("day"))
    spans = running.withColumn("_next", nxt).where(F.col("_next").isNotNull() & (F.col("open_cases") > 0))
    filled = spans.select("deptname", F.explode(F.sequence(F.col("day"), F.date_sub("_next", 1))).alias("day"),
                          "open_cases")
    return filled.select("deptname", "day", F.col("open_cases").cast("long").alias("open_cases"))


def calendar_turnaround(cases: DataFrame, days_off: DataFrame) -> DataFrame:
    """Working days per case by a calendar of days off."""
    dated = cases.select("projid", utc_date("accept_time").alias("accept_day"),
                         utc_date("transact_time").alias("transact_day"), "promisevalue")
    out = calendar_workdays(dated, "accept_day", "transact_day", days_off)
    return out.select("projid", "accept_day", "transact_day", "workdays", "promisevalue")


def overdue_cases(applications: DataFrame, acceptances: DataFrame, completions: DataFrame, days_off: DataFrame,
                  as_of: str) -> DataFrame:
    """Accepted cases without a completion whose promised days have passed on ``as_of``.

    Days run from acceptance to ``as_of``, both included. A promise in calendar
    days counts all of them, any other only those that are no days off.
    """
    still_open = (latest_applications(applications).select("projid", "deptname", "servicename")
                  .join(first_acceptance(acceptances).where("promisevalue IS NOT NULL"), "projid")
                  .join(completions.select("projid"), "projid", "left_anti")
                  .select("projid", "deptname", "servicename", utc_date("accept_time").alias("accept_day"), "promisevalue",
                          "promisetype", F.lit(as_of).cast("date").alias("as_of")).where("accept_day <= as_of"))
    counted = calendar_workdays(still_open, "accept_day", "as_of", days_off)
    all_days = F.datediff("as_of", "accept_day") + 1
    elapsed = F.when(F.col("promisetype") == CALENDAR_DAYS, all_days).otherwise(F.col("workdays"))
    return (counted.withColumn("elapsed_days", elapsed).where("elapsed_days > promisevalue")
            .select("projid", "deptname", "servicename", "accept_day", "promisevalue", "elapsed_days",
                    (F.col("elapsed_days") - F.col("promisevalue")).alias("days_over")))


def source_problems(applications: DataFrame, acceptances: DataFrame, completions: DataFrame) -> DataFrame:
    """``(projid, problem)``: why the reports would lose or misdate a case.

    Each source is reduced to one row per case before they meet. Exact copies of
    an acceptance count once.
    """
    applied = applications.select("projid").distinct().withColumn("applied", F.lit(True))
    accepted = acceptances.distinct().groupBy("projid").agg(F.count(F.lit(1)).alias("acceptances"),
                                                            F.min("accept_time").alias("accept_time"))
    done = completions.groupBy("projid").agg(F.min("transact_time").alias("transact_time"),
                                             F.bool_or(F.col("transact_time").isNull()).alias("endless"))
    cases = applied.join(accepted, "projid", "full").join(done, "projid", "full").where("projid IS NOT NULL")
    problems = {
        "no_application": F.col("applied").isNull(),
        "no_acceptance": F.col("acceptances").isNull(),
        "no_completion": F.col("endless").isNull(),
        "no_end_time": F.col("endless"),
        "ended_early": F.col("transact_time") < F.col("accept_time"),
        "repeat_acceptance": F.col("acceptances") > 1,
    }
    found = F.array_compact(F.array(*[F.when(test, F.lit(name)) for name, test in problems.items()]))
    return cases.select("projid", F.explode(found).alias("problem"))


def sla_breach(cases: DataFrame, days_off: DataFrame) -> DataFrame:
    """Per department: measured cases, cases later than promised by working days, and their share."""
    dated = cases.where("promisevalue IS NOT NULL").select("deptname", "promisevalue", utc_date("accept_time").alias("accept_day"),
                                                           utc_date("transact_time").alias("transact_day"))
    measured = calendar_workdays(dated, "accept_day", "transact_day", days_off).where("workdays IS NOT NULL")
    agg = measured.groupBy("deptname").agg(
        F.count(F.lit(1)).alias("measured"),
        F.count_if(F.col("workdays") > F.col("promisevalue")).alias("late"))
    return agg.withColumn("late_share", F.col("late") / F.col("measured"))


def department_scorecard(cases: DataFrame, ratings: DataFrame) -> DataFrame:
    """Caseload, mean weekday turnaround and satisfaction per non-NULL department.

    Both sides are reduced to one row per department before they meet, so the
    join moves only department-level rows.
    """
    turn = weekdays_between(utc_date("accept_time"), utc_date("transact_time"))
    load = (cases.where(F.col("deptname").isNotNull())
            .groupBy("deptname")
            .agg(F.count("projid").alias("cases"), F.avg(turn).alias("avg_actual_days")))
    rated = (ratings.where((F.col("object_type") == "部门") & F.col("evaluate_result").isNotNull())
             .groupBy(F.col("object_name").alias("deptname"))
             .agg(F.count(F.lit(1)).alias("ratings"),
                  F.count_if(F.col("evaluate_result").isin(*SATISFIED_GRADES)).alias("satisfied")))
    out = load.join(rated, "deptname", "left")
    ratings_n = F.coalesce(F.col("ratings"), F.lit(0)).cast("long")
    return out.select("deptname", "cases", "avg_actual_days", ratings_n.alias("ratings"),
                      F.when(ratings_n > 0, F.col("satisfied") / ratings_n).alias("satisfied_share"))


def state_upsert(snapshot: DataFrame, changes: DataFrame) -> DataFrame:
    """Next application snapshot from the current one and newly synced rows.

    Adds ``action``: insert (new projid), update (a change wins) or keep. The
    winner is the highest ``dataversion`` then latest ``sync_time``; ties keep
    the snapshot row.
    """
    cols = snapshot.columns
    order = [F.col("dataversion"), F.col("sync_time"), F.lit(1) - F.col("_src")]
    tagged = (snapshot.withColumn("_src", F.lit(0))
              .unionByName(changes.select(*cols).withColumn("_src", F.lit(1))))
    best = pick_per_key(tagged, "projid", order, highest=True)
    had = snapshot.select("projid", F.lit(True).alias("_had"))
    out = best.join(had, "projid", "left")
    action = (F.when(F.col("_had").isNull(), "insert").when(F.col("_src") == 1, "update").otherwise("keep"))
    return out.withColumn("action", action).drop("_src", "_had")
