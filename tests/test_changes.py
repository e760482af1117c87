"""Changes applied to stored rows: what an edit does not name stays."""

from __future__ import annotations

from pyspark.sql import functions as F

from civicops.functions import formats
from civicops.operators import content
from civicops.operators import maintenance as M


def test_upsert_keeps_columns_that_the_edit_lacks(spark):
    stored = spark.createDataFrame([("a", "old", 1, ["x"], 5), ("b", "same", 1, None, 2)], "id string, title string, at int, tags array<string>, likes int")
    edits = spark.createDataFrame([("a", "new", 3), ("a", "middle", 2), ("c", "first", 1)], "id string, title string, at int")
    found = M.upsert(stored, edits, "id", "at", keep_from_target=["likes"], insert_defaults={"likes": F.lit(0)})
    assert sorted(map(tuple, found.collect())) == [("a", "new", 3, ["x"], 5, "update"), ("b", "same", 1, None, 2, "keep"),
                                                   ("c", "first", 1, None, 0, "insert")]


def test_protected_settings_stay(spark):
    schema = "project string, key string, value string"
    stored = spark.createDataFrame([("p", "a", "1"), ("p", "b", "2"), ("q", "b", "3")], schema)
    declared = spark.createDataFrame([("p", "a", "0"), ("p", "c", "0")], schema)
    found = M.sync_snapshot(stored, declared, ["project", "key"], ["value"], protect=F.col("project") == "q")
    assert sorted(map(tuple, found.collect())) == [("p", "a", "1", "kept"), ("p", "b", "2", "dropped"), ("p", "c", "0", "added"), ("q", "b", "3", "kept")]


def test_an_edit_of_a_new_key_is_in_the_new_version(spark):
    history = spark.createDataFrame([("a", "1", 1), ("a", "2", 2), ("b", "3", 2)], "key string, value string, version int")
    edits = spark.createDataFrame([("a", "9"), ("new", "8")], "key string, value string")
    found = M.version_snapshot(history, edits, "version", ["key"], ["value"], keep=1)
    assert sorted(map(tuple, found.select("version", "key", "value").collect())) == [(2, "a", "2"), (2, "b", "3"), (3, "a", "9"), (3, "b", "3"), (3, "new", "8")]


def test_a_final_line_break_is_no_part_of_a_valid_value(spark):
    row = spark.range(1).select(formats.phone_ok(F.lit("12345678901")), formats.phone_ok(F.lit("12345678901\n")),
                                formats.email_ok(F.lit("a@b.example")), formats.email_ok(F.lit("a@b.example\n"))).first()
    assert tuple(row) == (True, False, True, False)


def test_only_the_src_attribute_names_an_image(spark):
    text = """<img data-src="no" SRC='One'><img alt="a > b" src=two/><img data-src="no"><img alt="src='no'" src = "three">![x](four)<imgs src="no"><img alt="x"src="five">"""
    df = spark.createDataFrame([("p", text)], "post_id string, content string")
    assert [r["src"] for r in content.extract_images(df, "post_id", "content").collect()] == ["one", "two/", "three", "four", "five"]
