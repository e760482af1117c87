"""Format rules, validation, uploads and typed settings."""

from __future__ import annotations

from pyspark.sql import functions as F

from civicops.functions import formats as FM
from civicops.operators.settings import coerce_values
from civicops.sources.files import blob_ingest, checksum_reconcile


def test_format_rules(spark):
    # Made-up values for each rule.
    df = spark.createDataFrame([("ab.c", "a+b@x.io", "1234567890", "abc"), ("good1", "a_b@x.io", "12345678901", "12345678"),
                                ("", "a@x", "123-4567-890", "abcdefgh1")], "u string, e string, p string, pw string")
    got = df.select(FM.name_ok(F.col("u")).alias("n"), FM.handle_ok(F.col("u")).alias("h"), FM.email_ok(F.col("e")).alias("e"),
                    FM.phone_ok(F.col("p")).alias("p"), FM.password_ok(F.col("pw")).alias("w")).collect()
    assert [tuple(r) for r in got] == [(False, False, False, False, False), (True, True, True, True, False),
                                       (False, False, False, False, True)]


def test_validation_first_failure(spark):
    # Made-up accounts, each failing a different rule first.
    rows = [("1", "ok", "a@x.io", None, "r_member"), ("2", "  ", "a@x.io", None, "r_member"), ("3", "x" * 31, None, None, "r_member"),
            ("4", "ok", "bad", None, "r_member"), ("5", "ok", "a@x.io", "123", "r_member"), ("6", "ok", "a@x.io", None, "r_x")]
    df = spark.createDataFrame(rows, "user_id string, username string, email string, mphone_num string, role_id string")
    got = {r["user_id"]: r["reason"] for r in FM.validate(df, FM.account_rules()).collect()}
    assert got == {"1": None, "2": "username_required", "3": "username_length", "4": "email_format",
                   "5": "phone_format", "6": "role_unknown"}


def test_blob_ingest(spark):
    # Made-up uploads: valid, wrong type, broken encoding, too large, not a data URI.
    rows = [("data:image/png;base64,aGVsbG8=",), ("data:text/plain;base64,aGVsbG8=",), ("data:image/png;base64,@@",),
            ("data:image/png;base64," + "QUFB" * 100,), ("hello",)]
    out = blob_ingest(spark.createDataFrame(rows, "u string"), "u", max_bytes=100).collect()
    assert [r["reject"] for r in out] == [None, "bad_format", "bad_encoding", "too_large", "not_data_uri"]
    assert bytes(out[0]["data"]) == b"hello"


def test_coerce_values(spark):
    # Made-up setting values, including ones that must not be evaluated.
    rows = [("1", "int"), ("x", "int"), ("2.5", "float"), ("false", "bool"), ("[1]", "list"), ('{"a":1}', "object"),
            ("[1]", "object"), ("__import__('os')", "list"), ("s", "string"), ("s", "weird")]
    out = coerce_values(spark.createDataFrame(rows, "value string, type string")).collect()
    assert [r["error"] for r in out] == [None, "not_int", None, None, None, None, "not_object", "not_list", None, "unknown_type"]
    assert out[3]["bool_value"] is False and out[0]["int_value"] == 1


def test_checksum_reconcile(spark):
    exp = spark.createDataFrame([("a", "1"), ("b", "2"), ("c", "3")], "key string, sha256 string")
    got = spark.createDataFrame([("a", "1"), ("b", "9")], "key string, sha256 string")
    out = {r["key"]: r["status"] for r in checksum_reconcile(exp, got).collect()}
    assert out == {"a": "match", "b": "different", "c": "missing"}
