"""Working-day arithmetic.

Two rules are offered:

* ``weekdays_between`` counts Monday to Friday dates in an inclusive range by a
  closed form on day numbers, with no holidays and no per-day expansion.
* ``calendar_workdays`` counts dates that are not listed in a table of days
  off, through a running count of days off joined twice to the input.

Both keep every row: a range is never exploded into days unless the caller asks
for a day spine (``date_spine``).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window


SQL_FUNCTION_NAME = "workdays_between"


def _weekdays_up_to(n: Column) -> Column:
    """Weekdays among day numbers shifted so that a full week starts on Monday."""
    return F.floor(n / 7) * 5 + F.least(F.pmod(n, F.lit(7)), F.lit(5))


def weekdays_between(start: Column, end: Column) -> Column:
    """Inclusive count of Monday-to-Friday dates from ``start`` to ``end``.

    Same weekday date gives 1, Saturday to Sunday 0, Friday to Monday 2. A
    reversed range or a NULL end gives NULL. Day 0 of ``unix_date`` is a
    Thursday, so shifting by 3 and 4 aligns weeks on Monday.
    """
    s = F.unix_date(start)
    e = F.unix_date(end)
    count = _weekdays_up_to(e + 4) - _weekdays_up_to(s + 3)
    return F.when(e >= s, count.cast("int"))


WEEKDAYS_SQL_BODY = (
    "CASE WHEN unix_date(e) >= unix_date(s) THEN CAST("
    "(floor((unix_date(e) + 4) / 7) * 5 + least(pmod(unix_date(e) + 4, 7), 5)) - "
    "(floor((unix_date(s) + 3) / 7) * 5 + least(pmod(unix_date(s) + 3, 7), 5)) AS INT) END"
)


def register_sql_workdays(spark: SparkSession, name: str = SQL_FUNCTION_NAME) -> str:
    """Make the weekday count callable from SQL as ``name(start_date, end_date)``.

    It is a SQL function, so the optimiser sees through it and it runs inside
    generated code instead of a Python worker.
    """
    spark.sql(
        f"CREATE OR REPLACE TEMPORARY FUNCTION {name}(s DATE, e DATE) RETURNS INT "
        f"RETURN {WEEKDAYS_SQL_BODY}")
    return name


def days_off_calendar(days_off: DataFrame, lo, hi, day_col: str = "day") -> DataFrame:
    """Dense calendar ``(day, off_upto)`` over ``[lo - 1, hi]``; ``off_upto`` counts days off up to ``day``.

    One row per date of the covered span, so its size is set by the calendar,
    not by the data it is applied to.
    """
    listed = (days_off.select(F.col(day_col).alias("day")).where(F.col("day").isNotNull())
              .distinct().withColumn("is_off", F.lit(1)))
    spark = days_off.sparkSession
    dense = spark.range(1).select(F.explode(F.sequence(F.date_sub(F.lit(lo), 1), F.lit(hi))).alias("day"))
    marked = dense.join(listed, "day", "left")
    # A few hundred rows per covered year: one ordered window over them is small.
    w = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return marked.select("day", F.sum(F.coalesce("is_off", F.lit(0))).over(w).cast("int").alias("off_upto"))


def calendar_workdays(df: DataFrame, start_day: str, end_day: str, days_off: DataFrame,
                      out: str = "workdays", max_broadcast_days: int = 2_000_000) -> DataFrame:
    """Add ``out``: dates from ``start_day`` to ``end_day`` inclusive that are not days off.

    An unlisted weekend day counts as working, dates outside the calendar's
    coverage count as working, a reversed range gives 0 and a NULL end gives
    NULL. The count is ``len - (off(end) - off(start - 1))``: two equi-joins to
    a running count of days off, never a per-day expansion of the input. Dates
    are clamped into the calendar's span, whose bounds are two scalars read from
    the days-off table; the calendar's row count follows from them, so it is
    broadcast without a counting pass when it is small enough.
    """
    bounds = days_off.agg(F.min("day").alias("lo"), F.max("day").alias("hi")).first()
    lo, hi = bounds["lo"], bounds["hi"]
    if lo is None:
        length = F.datediff(F.col(end_day), F.col(start_day)) + 1
        return df.withColumn(out, F.when(F.col(end_day) < F.col(start_day), F.lit(0)).otherwise(length).cast("int"))
    cal = days_off_calendar(days_off, lo, hi)
    if (hi - lo).days + 2 <= max_broadcast_days:
        cal = F.broadcast(cal)
    first, last = F.date_sub(F.lit(lo), 1), F.lit(hi)

    def clamp(c: Column) -> Column:
        return F.least(F.greatest(c, first), last)

    keyed = (df.withColumn("_wd_ke", clamp(F.col(end_day)))
             .withColumn("_wd_ks", clamp(F.date_sub(F.col(start_day), 1))))
    at_end = cal.select(F.col("day").alias("_wd_ke"), F.col("off_upto").alias("_wd_off_e"))
    before_start = cal.select(F.col("day").alias("_wd_ks"), F.col("off_upto").alias("_wd_off_s"))
    joined = keyed.join(at_end, "_wd_ke", "left").join(before_start, "_wd_ks", "left")
    s, e = F.col(start_day), F.col(end_day)
    length = F.datediff(e, s) + 1
    count = F.when(e < s, F.lit(0)).otherwise(length - (F.col("_wd_off_e") - F.col("_wd_off_s")))
    return joined.withColumn(out, count.cast("int")).drop("_wd_ke", "_wd_ks", "_wd_off_e", "_wd_off_s")


def date_spine(df: DataFrame, start_day: str, end_day: str, out: str = "day") -> DataFrame:
    """One row per date of each inclusive range; a reversed range or a NULL end gives none."""
    s, e = F.col(start_day), F.col(end_day)
    return df.withColumn(out, F.explode(F.when(e >= s, F.sequence(s, e))))
