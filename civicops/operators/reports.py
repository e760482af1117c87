"""Dashboard reports: activity counters, daily trends, report recency and roll-ups.

Every report is one or two aggregates with map-side partial combination; gap
filling looks up each day of the report window in the counts.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from civicops.functions.status import DEFAULT_THRESHOLD
from civicops.functions.text import strip_ws
from civicops.functions.times import day_start_before, instant_lit, parse_instant, utc_date

REPORT_CATEGORIES = ("ad", "junk_info", "plagiarize", "other")


def activity_counts(df: DataFrame, entity: str, ts: str, as_of, backlog: Column | None) -> DataFrame:
    start7 = instant_lit(day_start_before(as_of, 6))
    start30 = instant_lit(day_start_before(as_of, 29))
    t = F.col(ts)
    return df.agg(
        F.count(F.lit(1)).alias("total"),
        F.count_if(t >= start7).alias("last_7_days"),
        F.count_if(t >= start30).alias("last_30_days"),
        (F.count_if(backlog) if backlog is not None else F.lit(None).cast("long")).alias("backlog"),
    ).select(F.lit(entity).alias("entity"), "*")


def review_backlog(threshold: int = DEFAULT_THRESHOLD) -> Column:
    return F.coalesce((F.col("issued") == 1) & (F.col("is_delete") == 0) & (F.col("audited") == 0)
                      & (F.col("audit_score") >= threshold), F.lit(False))


def activity_summary(posts: DataFrame, comments: DataFrame, accounts: DataFrame, as_of,
                     threshold: int = DEFAULT_THRESHOLD) -> DataFrame:
    return (activity_counts(posts, "post", "issue_time", as_of, review_backlog(threshold))
            .unionByName(activity_counts(comments, "comment", "issue_time", as_of, review_backlog(threshold)))
            .unionByName(activity_counts(accounts, "account", "create_at", as_of, None)))


def fill_daily(counts: DataFrame, start_day: dt.date, series: str | None = None) -> DataFrame:
    """Zero-fill ``(series?, day, num)`` from ``start_day`` to each series' last counted day.

    A series has one count per day of the window, so its counts fit one map and the table is read once.
    """
    keys = [series] if series else []
    per_series = counts.groupBy(*keys).agg(F.map_from_entries(F.collect_list(F.struct("day", "num"))).alias("nums"),
                                           F.max("day").alias("last"))
    days = per_series.select(*keys, "nums", F.explode(F.sequence(F.lit(start_day), F.col("last"))).alias("day"))
    return days.select(*keys, "day", F.coalesce(F.try_element_at("nums", "day"), F.lit(0)).cast("long").alias("num"))


def post_daily_trend(posts: DataFrame, as_of, days: int = 7, threshold: int = DEFAULT_THRESHOLD) -> DataFrame:
    """Daily draft, recycled and normal posts since UTC midnight ``days`` days before ``as_of``."""
    start = day_start_before(as_of, days)
    start_ts = instant_lit(start)
    day = utc_date("update_time")
    qualifies = (F.col("issue_time") >= start_ts) | (F.col("update_time") >= start_ts)
    series = (F.when((F.col("issued") == 0) & (F.col("is_delete") == 0), "draft")
              .when(F.col("is_delete") == 1, "recycle")
              .when((F.col("issued") == 1) & (F.col("is_delete") == 0) & (F.col("audit_score") < threshold), "normal"))
    counted = (posts.where(qualifies).select(series.alias("series"), day.alias("day"))
               .where(F.col("series").isNotNull() & (F.col("day") >= F.lit(start.date()))))
    counts = counted.groupBy("series", "day").agg(F.count(F.lit(1)).alias("num"))
    return fill_daily(counts, start.date(), "series")


def daily_trend(df: DataFrame, ts: str, as_of, days: int = 7) -> DataFrame:
    """Daily counts of rows with ``ts`` at or after UTC midnight ``days`` days before ``as_of``."""
    start = day_start_before(as_of, days)
    counts = (df.where(F.col(ts) >= instant_lit(start)).groupBy(utc_date(ts).alias("day"))
              .agg(F.count(F.lit(1)).alias("num")))
    return fill_daily(counts, start.date())


def report_recency(interactions: DataFrame, as_of) -> DataFrame:
    """Per target type: items whose latest report falls in each recent window.

    The latest report time is a ``max``, which repeated rows do not change, so no
    de-duplication shuffle is needed.
    """
    moment = parse_instant(as_of)
    last = (interactions.where(F.col("action") == "report")
            .groupBy("target_type", "target_id").agg(F.max("event_time").alias("last_report")))
    t = F.col("last_report")
    return last.groupBy("target_type").agg(
        F.count(F.lit(1)).alias("items"),
        F.count_if(t >= instant_lit(day_start_before(moment, 6))).alias("in_7_days"),
        F.count_if(t >= instant_lit(day_start_before(moment, 0))).alias("today"),
        F.count_if(t >= instant_lit(moment - dt.timedelta(hours=8))).alias("in_8_hours"),
        F.count_if(t >= instant_lit(moment - dt.timedelta(hours=3))).alias("in_3_hours"))


def report_rollup(interactions: DataFrame, categories: Sequence[str] = REPORT_CATEGORIES) -> DataFrame:
    """Per reported item and category: count, distinct details, item total and last time.

    Reports are de-duplicated by ``event_id`` with a grouping that includes the
    event id, so a hot item's rows spread over many tasks before they combine.
    """
    cat = F.lower(strip_ws(F.col("category")))
    details = strip_ws(F.col("details"))
    valid = (interactions.where(F.col("action") == "report")
             .select("target_type", "target_id", "event_id", "event_time", cat.alias("category"),
                     details.alias("details"))
             .where(F.col("category").isin(*categories)
                    & ((F.col("category") != "other") | (F.coalesce(F.length("details"), F.lit(0)) > 0))))
    events = valid.groupBy("target_type", "target_id", "category", "event_id").agg(
        F.max("event_time").alias("event_time"), F.max("details").alias("details"))
    per_cat = events.groupBy("target_type", "target_id", "category").agg(
        F.count(F.lit(1)).alias("cnt"),
        F.array_sort(F.collect_set(F.when(F.length("details") > 0, F.col("details")))).alias("details"),
        F.max("event_time").alias("_last"))
    per_item = per_cat.groupBy("target_type", "target_id").agg(
        F.sum("cnt").alias("total"), F.max("_last").alias("last_time"))
    return per_cat.join(per_item, ["target_type", "target_id"]).select(
        "target_type", "target_id", "category", "cnt", "details", F.col("total").cast("long"), "last_time")
