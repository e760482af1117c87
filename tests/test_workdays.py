"""Working-day counts checked against day-by-day enumeration."""

from __future__ import annotations

import datetime as dt

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from civicops.functions.workdays import (calendar_workdays, date_spine, register_sql_workdays,
                                         weekdays_between)


def enumerate_weekdays(a: dt.date, b: dt.date):
    if b < a:
        return None
    return sum(1 for i in range((b - a).days + 1) if (a + dt.timedelta(i)).weekday() < 5)


def test_weekday_examples(spark):
    d = dt.date
    cases = [(d(2017, 1, 2), d(2017, 1, 2), 1), (d(2017, 1, 2), d(2017, 1, 3), 2), (d(2017, 1, 2), d(2017, 1, 6), 5),
             (d(2017, 1, 2), d(2017, 1, 8), 5), (d(2017, 1, 6), d(2017, 1, 9), 2), (d(2017, 1, 7), d(2017, 1, 8), 0),
             (d(2017, 1, 6), d(2017, 1, 2), None), (d(2017, 1, 6), None, None)]
    df = spark.createDataFrame([(a, b) for a, b, _ in cases], "s date, e date")
    got = [r[0] for r in df.select(weekdays_between(F.col("s"), F.col("e"))).collect()]
    assert got == [c for _, _, c in cases]


@settings(max_examples=25, deadline=None)
@given(st.lists(st.tuples(st.dates(dt.date(1960, 1, 1), dt.date(2040, 1, 1)), st.integers(-20, 400)),
                min_size=1, max_size=40))
def test_weekdays_match_enumeration(spark, pairs):
    rows = [(a, a + dt.timedelta(days=n)) for a, n in pairs if dt.date.min < a + dt.timedelta(days=n) < dt.date.max]
    df = spark.createDataFrame(rows, "s date, e date")
    got = [r[0] for r in df.select(weekdays_between(F.col("s"), F.col("e"))).collect()]
    assert got == [enumerate_weekdays(a, b) for a, b in rows]


def test_sql_function(spark):
    name = register_sql_workdays(spark)
    got = spark.sql(f"SELECT {name}(DATE'2017-01-06', DATE'2017-01-09') AS n").first()["n"]
    assert got == 2


HOLIDAYS_2017 = ["01-02", "01-27", "01-30", "01-31", "02-01", "02-02", "04-03", "05-01", "05-29", "05-30",
                 "10-02", "10-03", "10-04", "10-05", "10-06"]
WORKED_WEEKENDS_2017 = ["01-22", "02-04", "04-01", "05-27", "09-30"]


def calendar_2017():
    """The 2017 days off: weekends minus worked weekend days plus weekday holidays (115 days)."""
    off = set()
    day = dt.date(2017, 1, 1)
    while day.year == 2017:
        if day.weekday() >= 5 and day.strftime("%m-%d") not in WORKED_WEEKENDS_2017:
            off.add(day)
        day += dt.timedelta(1)
    off |= {dt.date.fromisoformat(f"2017-{x}") for x in HOLIDAYS_2017}
    return sorted(off)


def test_calendar_examples(spark):
    off = calendar_2017()
    assert len(off) == 115
    days_off = spark.createDataFrame([(d,) for d in off], "day date")
    d = dt.date
    cases = [(d(2017, 1, 1), d(2017, 12, 31), 250), (d(2017, 10, 1), d(2017, 10, 8), 0),
             (d(2017, 9, 30), d(2017, 10, 9), 2), (d(2017, 12, 30), d(2018, 1, 7), 7),
             (d(2017, 3, 2), d(2017, 3, 1), 0), (d(2017, 3, 2), None, None)]
    df = spark.createDataFrame([(i, a, b) for i, (a, b, _) in enumerate(cases)], "id int, s date, e date")
    got = {r["id"]: r["workdays"] for r in calendar_workdays(df, "s", "e", days_off).collect()}
    assert [got[i] for i in range(len(cases))] == [c for _, _, c in cases]


@settings(max_examples=10, deadline=None)
@given(st.lists(st.tuples(st.dates(dt.date(2016, 10, 1), dt.date(2018, 3, 1)), st.integers(0, 120),
                          st.integers(0, 60)), min_size=1, max_size=20))
def test_calendar_matches_enumeration_and_adds(spark, triples):
    off = set(calendar_2017())
    days_off = spark.createDataFrame([(d,) for d in sorted(off)], "day date")
    rows = []
    for i, (a, n, m) in enumerate(triples):
        rows.append((i, a, a + dt.timedelta(n), a + dt.timedelta(n + 1), a + dt.timedelta(n + 1 + m)))
    df = spark.createDataFrame(rows, "id int, a date, b date, c date, d date")
    first = calendar_workdays(df, "a", "b", days_off, out="w1")
    both = calendar_workdays(first, "c", "d", days_off, out="w2")
    whole = calendar_workdays(both, "a", "d", days_off, out="w")
    for r in whole.collect():
        expect = sum(1 for k in range((r["d"] - r["a"]).days + 1) if r["a"] + dt.timedelta(k) not in off)
        assert r["w"] == expect
        assert r["w1"] + r["w2"] == r["w"]


def test_date_spine(spark):
    df = spark.createDataFrame([(1, dt.date(2020, 1, 30), dt.date(2020, 2, 2)), (2, dt.date(2020, 1, 2), dt.date(2020, 1, 1)),
                                (3, dt.date(2020, 1, 1), None)], "id int, s date, e date")
    out = date_spine(df, "s", "e").groupBy("id").count().collect()
    assert {r["id"]: r["count"] for r in out} == {1: 4}
