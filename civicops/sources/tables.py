"""Declared schemas of the stored tables, a reader that applies them, and a writer of report tables.

Reading with a declared schema keeps column types stable across files and lets
Parquet prune columns and push filters down to the scan.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

FILE_REF = T.StructType([
    T.StructField("key", T.StringType()),
    T.StructField("bucket_name", T.StringType()),
    T.StructField("d", T.StringType()),
    T.StructField("type", T.StringType()),
])



SCHEMAS: dict[str, T.StructType] = {
    "case_apply": T.StructType([
        T.StructField("projid", T.LongType()),
        T.StructField("ql_kind", T.StringType()),
        T.StructField("servicename", T.StringType()),
        T.StructField("infotype", T.StringType()),
        T.StructField("handlestate", T.StringType()),
        T.StructField("apply_type", T.StringType()),
        T.StructField("deptname", T.StringType()),
        T.StructField("areacode", T.StringType()),
        T.StructField("belongsystem", T.StringType()),
        T.StructField("dataversion", T.IntegerType()),
        T.StructField("sync_status", T.StringType()),
        T.StructField("create_time", T.TimestampType()),
        T.StructField("sync_time", T.TimestampType()),
        T.StructField("extend", T.StringType()),
    ]),
    "case_accept": T.StructType([
        T.StructField("projid", T.LongType()),
        T.StructField("accept_time", T.TimestampType()),
        T.StructField("promisevalue", T.IntegerType()),
        T.StructField("promisetype", T.StringType()),
        T.StructField("hander_deptid", T.StringType()),
        T.StructField("hander_deptname", T.StringType()),
        T.StructField("accept_user", T.StringType()),
    ]),
    "case_transact": T.StructType([
        T.StructField("projid", T.LongType()),
        T.StructField("transact_time", T.TimestampType()),
        T.StructField("transact_result", T.StringType()),
        T.StructField("transact_user", T.StringType()),
        T.StructField("transact_describe", T.StringType()),
    ]),
    "case_rating": T.StructType([
        T.StructField("rating_id", T.LongType()),
        T.StructField("projid", T.LongType()),
        T.StructField("object_type", T.StringType()),
        T.StructField("object_name", T.StringType()),
        T.StructField("evaluate_result", T.StringType()),
        T.StructField("evaluate_content", T.StringType()),
        T.StructField("evaluate_time", T.TimestampType()),
    ]),
    "days_off": T.StructType([
        T.StructField("day", T.DateType()),
        T.StructField("note", T.StringType()),
    ]),
    "accounts": T.StructType([
        T.StructField("user_id", T.StringType()),
        T.StructField("username", T.StringType()),
        T.StructField("email", T.StringType()),
        T.StructField("mphone_num", T.StringType()),
        T.StructField("custom_domain", T.StringType()),
        T.StructField("gender", T.StringType()),
        T.StructField("role_id", T.StringType()),
        T.StructField("permissions", T.LongType()),
        T.StructField("active", T.BooleanType()),
        T.StructField("is_delete", T.BooleanType()),
        T.StructField("avatar_url", FILE_REF),
        T.StructField("create_at", T.TimestampType()),
        T.StructField("update_at", T.TimestampType()),
    ]),
    "posts": T.StructType([
        T.StructField("post_id", T.StringType()),
        T.StructField("user_id", T.StringType()),
        T.StructField("title", T.StringType()),
        T.StructField("content", T.StringType()),
        T.StructField("category", T.StringType()),
        T.StructField("tags", T.ArrayType(T.StringType())),
        T.StructField("imgs", T.ArrayType(FILE_REF)),
        T.StructField("editor", T.StringType()),
        T.StructField("issued", T.IntegerType()),
        T.StructField("is_delete", T.IntegerType()),
        T.StructField("audited", T.IntegerType()),
        T.StructField("audit_score", T.IntegerType()),
        T.StructField("audit_label", T.StringType()),
        T.StructField("issue_time", T.TimestampType()),
        T.StructField("update_time", T.TimestampType()),
        T.StructField("word_num", T.LongType()),
        T.StructField("comment_num", T.LongType()),
        T.StructField("like", T.LongType()),
        T.StructField("pv", T.LongType()),
    ]),
    "comments": T.StructType([
        T.StructField("comment_id", T.StringType()),
        T.StructField("target_id", T.StringType()),
        T.StructField("type", T.StringType()),
        T.StructField("user_id", T.StringType()),
        T.StructField("username", T.StringType()),
        T.StructField("content", T.StringType()),
        T.StructField("reply_id", T.StringType()),
        T.StructField("reply_user_id", T.StringType()),
        T.StructField("issued", T.IntegerType()),
        T.StructField("is_delete", T.IntegerType()),
        T.StructField("audited", T.IntegerType()),
        T.StructField("audit_score", T.IntegerType()),
        T.StructField("issue_time", T.TimestampType()),
        T.StructField("like", T.LongType()),
    ]),
    "interactions": T.StructType([
        T.StructField("event_id", T.LongType()),
        T.StructField("user_id", T.StringType()),
        T.StructField("session_id", T.StringType()),
        T.StructField("action", T.StringType()),
        T.StructField("target_type", T.StringType()),
        T.StructField("target_id", T.StringType()),
        T.StructField("category", T.StringType()),
        T.StructField("details", T.StringType()),
        T.StructField("ip", T.StringType()),
        T.StructField("event_time", T.TimestampType()),
        T.StructField("ingest_time", T.TimestampType()),
    ]),
    "login_log": T.StructType([
        T.StructField("login_id", T.LongType()),
        T.StructField("user_id", T.StringType()),
        T.StructField("time", T.TimestampType()),
        T.StructField("ip", T.StringType()),
        T.StructField("geo", T.StructType([
            T.StructField("region", T.StringType()),
            T.StructField("country", T.StringType()),
            T.StructField("continent", T.StringType()),
        ])),
        T.StructField("client", T.StringType()),
        T.StructField("success", T.BooleanType()),
    ]),
    "web_log": T.StructType([T.StructField("value", T.StringType())]),
    "feed_raw": T.StructType([
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("value", T.StringType()),
    ]),
}


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read stored table ``name`` under folder ``base`` with its declared schema."""
    reader = spark.read
    schema = SCHEMAS.get(name)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(base, name))


def write_reports(spark: SparkSession, reports: dict[str, DataFrame], out_dir: str, parallel: int = 4) -> DataFrame:
    """Overwrite one table per report, ``out_dir/<name>``, in ``parallel`` concurrent jobs.

    Returns ``(report, row_count)`` counted from the written tables; a report without rows counts 0.
    """
    def write(name: str) -> None:
        reports[name].write.mode("overwrite").parquet(f"{out_dir}/{name}")

    with ThreadPoolExecutor(max_workers=max(1, parallel)) as pool:
        list(pool.map(write, reports))
    counts = [spark.read.parquet(f"{out_dir}/{name}").agg(F.count(F.lit(1)).alias("row_count"))
              .select(F.lit(name).alias("report"), "row_count") for name in reports]
    return reduce(DataFrame.unionByName, counts)
