"""Stream jobs: several micro-batches, a restart from the checkpoint, and equality with batch."""

from __future__ import annotations

import datetime as dt
import json
import pathlib
import shutil

from pyspark.sql import functions as F
from pyspark.sql.window import Window
from civicops.operators.security import rate_limit
from civicops.session import ensure_stream_state
from civicops.streaming import interactions as I


def rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def stage_in_chunks(df, order_col, path, chunks):
    """Write a table as ``chunks`` files in arrival order, one folder per chunk."""
    ranked = df.withColumn("_chunk", F.ntile(chunks).over(Window.orderBy(order_col)))
    for i in range(1, chunks + 1):
        ranked.where(F.col("_chunk") == i).drop("_chunk").coalesce(1).write.parquet(f"{path}/chunk={i:03d}")


def likes_of(inter):
    return inter.where("action = 'like' AND user_id IS NOT NULL").dropDuplicates(["event_id"]).select("event_id", "user_id", "event_time")


def test_events_older_than_the_delay_are_decided_without_state(spark, scratch_dir):
    """Months of events cost few changes of state, and copies that come right after them are not decided again."""
    made_up = spark.range(5000).selectExpr("id AS event_id", "concat('u', id % 20) AS user_id", "'like' AS action",
                                           "TIMESTAMP '2026-01-01 00:00:00' + make_interval(0, 0, 0, 0, 0, 20 * id) AS event_time")
    for _ in range(2):
        made_up.coalesce(1).write.mode("append").parquet(f"{scratch_dir}/feed")
    ensure_stream_state(spark)
    stream = spark.readStream.schema(made_up.schema).option("maxFilesPerTrigger", 1).parquet(f"{scratch_dir}/feed")
    decisions = I.stream_rate_limit(stream, seconds=86400, limit=3)
    query = (decisions.writeStream.format("parquet").option("path", f"{scratch_dir}/decided").option("checkpointLocation", f"{scratch_dir}/cp")
             .trigger(availableNow=True).start())
    query.awaitTermination()
    assert sum(p["stateOperators"][0]["numRowsUpdated"] for p in query.recentProgress if p["stateOperators"]) < 1000
    got = spark.read.parquet(f"{scratch_dir}/decided").unionByName(I.waiting_decisions(spark, f"{scratch_dir}/cp", seconds=86400, limit=3))
    expect = rate_limit(likes_of(made_up), "user_id", "event_time", "event_id", seconds=86400, limit=3)
    assert not expect.where("NOT accepted").isEmpty() and rows(got) == rows(expect)


def line_counts(events):
    return events.groupBy("line_no", F.date_trunc("hour", "event_time").alias("window_start")).agg(F.count(F.lit(1)).alias("events"))


def message(uid, **changes):
    """A transit message made up for the test."""
    fields = {"uid": uid, "event_time": "1767225600000", "city_no": "1", "line_no": 7, "dept_no": 1.0, "group_no": "2", "fila_no": 3}
    return json.dumps(fields | changes)
