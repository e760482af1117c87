"""General operators on small hand-built tables."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F
from pyspark.sql import types as T

from civicops.operators import general as G
from civicops.sources.documents import document_scan


def test_select_fields(spark):
    df = spark.createDataFrame([("i", "a", ("x", "y"))], "id string, a string, s struct<p:string,q:string>")
    assert G.select_fields(df, ["a"], ["a"], id_col="id").columns == ["id", "a"]
    dropped = G.select_fields(df, unwanted=["a", "s.q"])
    assert dropped.columns == ["id", "s"] and dropped.schema["s"].dataType.fieldNames() == ["p"]


def test_recent_filter(spark):
    t = dt.datetime
    df = spark.createDataFrame([(t(2026, 1, 9, 0, 0),), (t(2026, 1, 9, 0, 0, 1),), (t(2026, 1, 10, 5),)], "ts timestamp")
    assert G.recent_filter(df, "ts", 2, "2026-01-10 12:00:00").count() == 2


def test_first_per_key_and_staged_sql(spark):
    df = spark.createDataFrame([("k", 2, "b"), ("k", 1, "a"), ("j", 3, "c")], "key string, o int, v string")
    got = {r["key"]: r["v"] for r in G.first_per_key(df, "key", [F.col("o")]).collect()}
    assert got == {"k": "a", "j": "c"}
    out = G.staged_sql(spark, {"t": df}, [("s", "SELECT key, count(*) AS n FROM t GROUP BY key"),
                                          ("s", "SELECT sum(n) AS total FROM s")])
    assert out.first()["total"] == 3


def test_apply_follows(spark):
    users = spark.createDataFrame([("a",), ("b",), ("c",)], "user_id string")
    edges = spark.createDataFrame([("a", "b")], "follower_id string, followee_id string")
    added = spark.createDataFrame([("a", "b"), ("b", "b"), ("b", "z"), ("c", "a")], "follower_id string, followee_id string")
    removed = spark.createDataFrame([("a", "b")], "follower_id string, followee_id string")
    got = {tuple(r) for r in G.apply_follows(edges, added, removed, users).collect()}
    assert got == {("c", "a")}


def test_normalize_times(spark):
    df = spark.createDataFrame([(0.0, "1768304011324", "2026-01-13 11:33:31", 20260113), (1.5, "x", "bad", 20261399)],
                               "s double, m string, t string, d int")
    out = G.normalize_times(df, {"s": "epoch_seconds", "m": "epoch_millis_text", "t": "utc_text", "d": "day_key"}).collect()
    assert out[0]["s"] is None and out[0]["m"] == dt.datetime(2026, 1, 13, 11, 33, 31, 324000)
    assert out[0]["t"] == dt.datetime(2026, 1, 13, 11, 33, 31) and out[0]["d"] == dt.datetime(2026, 1, 13)
    assert out[1]["s"] == dt.datetime(1970, 1, 1, 0, 0, 1, 500000) and out[1]["m"] is None and out[1]["t"] is None
    assert out[1]["d"] is None


def test_documents_with_broken_lines(spark, tmp_path):
    # Lines made up for the test: a full document, one without a field, a broken one, a blank one and one of a wrong type.
    lines = ['{"id": "a", "n": 1, "extra": true}', '{"id": "b"}', '{"id": ', "", '{"id": "c", "n": "x"}']
    (tmp_path / "docs.json").write_text("\n".join(lines))
    schema = T.StructType([T.StructField("id", T.StringType()), T.StructField("n", T.LongType())])
    good, corrupt = document_scan(spark, str(tmp_path), schema)
    assert sorted(map(tuple, good.collect())) == [("a", 1), ("b", None)]
    assert sorted(r["raw"] for r in corrupt.collect()) == sorted([lines[2], lines[4]])
