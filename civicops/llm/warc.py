"""Writes web captures as WARC archives and assembles archives into one row per capture.

A capture is three records: the request, the response (or a revisit of an equal
one) and metadata. Request and metadata name the response in ``WARC-Concurrent-To``.
"""

from __future__ import annotations

import hashlib
import sys
from collections.abc import Iterator
from datetime import datetime, timezone

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from civicops.llm.common import slices
from civicops.operators.joins import broadcast_if_small
from civicops.session import shared_dir

cloudpickle.register_pickle_by_value(sys.modules[__name__])

VERSION = "WARC/1.1\r\n"
END = "\r\n\r\n"
RECORD = ("record_type string, record_id string, concurrent_to string, refers_to string, target_uri string, http string, "
          "payload_bytes long, payload_digest string, payload binary, fields map<string,string>")


def _record(kind: Column | str, capture: Column, role: str, date: str, headers: list[Column], content: str, block: Column) -> Column:
    """One record without its closing blank lines."""
    kind = kind if isinstance(kind, Column) else F.lit(kind)
    return F.concat(F.lit(f"{VERSION}WARC-Type: "), kind, F.lit("\r\nWARC-Record-ID: <urn:capture:"), capture,
                    F.lit(f":{role}>\r\nWARC-Date: {date}\r\n"), *headers, F.lit(f"Content-Type: {content}\r\nContent-Length: "),
                    F.octet_length(block).cast("string"), F.lit(END), block)


def write_archives(pages: DataFrame, out_dir: str, id_col: str = "page_id", url_col: str = "url", html_col: str = "html",
                   min_revisit_bytes: int = 1000, date: datetime | None = None) -> None:
    """Write one capture per page into a new folder of gzipped WARC files, one file per task.

    Of equal payloads of at least ``min_revisit_bytes``, the one with the largest
    identifier is stored and the others revisit it. A null page is stored as an empty
    one, a null address as an empty address. Each row is a capture with record names of
    its own, also where identifiers repeat or are null; metadata has the row's identifier.
    Of rows that are equal in all three columns, one is stored.
    """
    shared_dir(pages.sparkSession)
    stamp = (date or datetime.now(timezone.utc)).strftime("%Y-%m-%dT%H:%M:%SZ")
    rows = pages.select(F.col(id_col).alias("id"), F.regexp_replace(F.coalesce(F.col(url_col), F.lit("")), r"[\r\n]", " ").alias("url"),
                        F.coalesce(F.col(html_col), F.lit("")).alias("html"))
    rows = rows.withColumn("digest", F.sha1(F.col("html").cast("binary"))).withColumn("size", F.octet_length("html"))
    # Only payloads that repeat are looked up, so pages stay where they are unless these are very many.
    copied = (rows.where(F.col("size") >= min_revisit_bytes).groupBy("digest", "id", "url").agg(F.count(F.lit(1)).alias("n"))
              .groupBy(F.col("digest").alias("copied"))
              .agg(F.max(F.struct("id", "url", "n")).alias("stored"), F.sum("n").alias("n")).where("n > 1").drop("n").checkpoint())
    rows = rows.join(broadcast_if_small(copied, 500_000), F.col("digest") == F.col("copied"), "left")
    is_stored = F.col("stored").isNotNull() & F.col("id").eqNullSafe(F.col("stored.id")) & F.col("url").eqNullSafe(F.col("stored.url"))
    rows = rows.withColumn("is_stored", is_stored)
    if not copied.where("stored.n > 1").isEmpty():
        # Nothing tells equal rows apart: one is taken for all, and numbered copies of it follow.
        repeated = F.col("is_stored") & (F.col("stored.n") > 1)
        copies = (rows.where(repeated).dropDuplicates(["digest", "id", "url"])
                  .withColumn("copy", F.explode(F.sequence(F.lit(1).cast("long"), "stored.n"))))
        rows = rows.where(F.coalesce(~repeated, F.lit(True))).unionByName(
            copies.withColumn("is_stored", F.col("copy") == 1).drop("copy"))
    rows = rows.withColumn("revisit", F.col("stored").isNotNull() & ~F.col("is_stored"))
    # The stored one is named by its digest, so that the others can refer to it.
    rows = rows.withColumn("name", F.when(F.col("is_stored"), F.col("digest")).otherwise(F.expr("uuid()")))
    revisit, page = F.col("revisit"), F.coalesce(F.col("id").cast("string"), F.lit(""))
    capture = F.concat("name", F.lit(":"), page)
    target = F.concat(F.lit("WARC-Target-URI: "), F.col("url"), F.lit("\r\n"))
    response_id = F.concat(F.lit("WARC-Concurrent-To: <urn:capture:"), capture, F.lit(":response>\r\n"))
    refers = F.when(revisit, F.concat(F.lit("WARC-Refers-To: <urn:capture:"), F.col("digest"), F.lit(":"),
                                       F.coalesce(F.col("stored.id").cast("string"), F.lit("")), F.lit(
        ":response>\r\nWARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest\r\n"))).otherwise("")
    head = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=UTF-8\r\nContent-Length: "),
                    F.col("size").cast("string"), F.lit(END))
    records = F.array(
        _record("request", capture, "request", stamp, [target, response_id], "application/http;msgtype=request",
                F.concat(F.lit("GET "), F.col("url"), F.lit(" HTTP/1.1"), F.lit(END))),
        _record(F.when(revisit, "revisit").otherwise("response"), capture, "response", stamp,
                [target, refers, F.concat(F.lit("WARC-Payload-Digest: sha1:"), F.col("digest"), F.lit("\r\n"))],
                "application/http;msgtype=response", F.concat(head, F.when(revisit, "").otherwise(F.col("html")))),
        _record("metadata", capture, "metadata", stamp, [target, response_id], "application/warc-fields",
                F.concat(F.lit("captureId: "), page, F.lit("\r\n"))))
    # A record ends with two line breaks, so the text writer with that separator writes WARC.
    rows.select(F.explode(records)).write.option("lineSep", END).option("compression", "gzip").text(out_dir)


def parse_record(record: bytes, keep_payload: bool) -> tuple:
    """The columns of one record, without its version line."""
    head, _, rest = record.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode("utf-8", "replace").split("\r\n") if ": " in line)
    block = rest[:int(fields.get("Content-Length", 0))]
    kind, http, size, digest, payload, extra = fields.get("WARC-Type"), None, None, None, None, {}
    if fields.get("Content-Type", "").startswith("application/http"):
        http, _, payload = block.partition(b"\r\n\r\n")
        http = http.decode("utf-8", "replace")
        if kind == "revisit":  # the payload is stored elsewhere; its size and digest are here
            sizes = [line.split(":")[1] for line in http.split("\r\n") if line.lower().startswith("content-length:")]
            size, digest, payload = int(sizes[0]) if sizes else None, fields.get("WARC-Payload-Digest", "").removeprefix("sha1:"), None
        else:
            size, digest = len(payload), hashlib.sha1(payload).hexdigest()
    elif fields.get("Content-Type") == "application/warc-fields":
        extra = dict(line.split(": ", 1) for line in block.decode("utf-8", "replace").split("\r\n") if ": " in line)
    return (kind, fields.get("WARC-Record-ID"), fields.get("WARC-Concurrent-To"), fields.get("WARC-Refers-To"),
            fields.get("WARC-Target-URI"), http, size, digest, payload if keep_payload else None, list(extra.items()))


def read_records(spark: SparkSession, path: str, keep_payload: bool = True) -> DataFrame:
    """One row per record of the archives in a folder.

    Spark's text reader streams each file, cut at the version line that begins a
    record, so an archive may be of any size. A payload that holds such a line
    itself is put together again by the record's stated length.
    """
    parts = spark.read.option("lineSep", VERSION).text(path).select(F.col("value").cast("binary").alias("value"))
    mark = VERSION.encode()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = [c.split()[0] for c in RECORD.split(", ")]
        kinds = [pa.string()] * 6 + [pa.int64(), pa.string(), pa.binary(), pa.map_(pa.string(), pa.string())]
        held, missing = b"", 0
        for batch in slices(batches, 64):
            rows = []
            for part in batch.column(0).to_pylist():
                if missing > 0:
                    held, missing = held + mark + part, missing - len(mark) - len(part)
                else:
                    head, _, rest = part.partition(b"\r\n\r\n")
                    length = next((int(x[15:]) for x in head.split(b"\r\n") if x.lower().startswith(b"content-length:")), None)
                    if length is None:  # what stands before the first record of a file
                        continue
                    held, missing = part, length - len(rest)
                if missing <= 0:
                    rows.append(parse_record(held, keep_payload))
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names)

    return parts.mapInArrow(run, RECORD)


def assemble_captures(records: DataFrame) -> DataFrame:
    """One nested row per capture: ``capture, target_uri, request, response, metadata``.

    Records meet on the identifier of the response, their own or the one they are
    concurrent to. A part that an archive lacks is null; of repeated records one is kept.
    """
    capture = F.coalesce("concurrent_to", "record_id")
    answers = F.col("record_type").isin("response", "revisit")
    answer = F.struct("record_type", "record_id", "refers_to", "http", "payload_bytes", "payload_digest", "payload")
    return records.groupBy(capture.alias("capture")).agg(
        F.first("target_uri", ignorenulls=True).alias("target_uri"),
        F.first(F.when(F.col("record_type") == "request", F.struct("record_id", "http")), ignorenulls=True).alias("request"),
        F.first(F.when(answers, answer), ignorenulls=True).alias("response"),
        F.first(F.when(F.col("record_type") == "metadata", F.col("fields")), ignorenulls=True).alias("metadata"))
