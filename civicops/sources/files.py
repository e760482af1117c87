"""Stored objects: file inventories, checksum reconciliation and data-URI uploads."""

from __future__ import annotations

import hashlib
import sys
from collections.abc import Iterator, Sequence

from pyarrow import fs
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

# The data source runs inside Python workers; ship it by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


class FolderDigests(DataSource):
    """Size, time and SHA-256 of every file below a folder, read in blocks.

    Options: ``path``, a folder in any store that pyarrow opens (local, hdfs, s3, gs, abfs);
    ``blockBytes``, what a task holds of a file at a time; ``taskBytes``, about how much one task reads.
    """

    @classmethod
    def name(cls) -> str:
        return "folder_digests"

    def schema(self) -> str:
        return "key string, size long, mtime timestamp, sha256 string"

    def reader(self, schema: T.StructType) -> DataSourceReader:
        return FolderDigestReader(self.options)


class FolderDigestReader(DataSourceReader):
    def __init__(self, options: dict[str, str]):
        self.path = options["path"]
        self.block, self.task = int(options.get("blockBytes", 8 << 20)), int(options.get("taskBytes", 128 << 20))

    def partitions(self) -> Sequence[InputPartition]:
        """Names of files, in groups of about equal size; a larger file has its own."""
        store, folder = fs.FileSystem.from_uri(self.path)
        groups, held = [[]], 0
        for found in store.get_file_info(fs.FileSelector(folder, recursive=True)):
            if found.type != fs.FileType.File:
                continue
            if groups[-1] and (held + found.size > self.task or len(groups[-1]) >= 10_000):
                groups.append([])
                held = 0
            groups[-1].append((found.path, found.path[len(folder.rstrip("/")) + 1:], found.size, found.mtime))
            held += found.size
        return [InputPartition(g) for g in groups if g]

    def read(self, partition: InputPartition) -> Iterator[tuple]:
        store, _ = fs.FileSystem.from_uri(self.path)
        for path, key, size, changed in partition.value:
            digest = hashlib.sha256()
            with store.open_input_stream(path) as stream:
                while block := stream.read(self.block):
                    digest.update(block)
            yield key, size, changed, digest.hexdigest()


def folder_inventory(spark: SparkSession, path: str, pattern: str | None = None, keep: bool = True, prefix: str | None = None,
                     block_bytes: int = 8 << 20) -> DataFrame:
    """``file_inventory`` of a folder, empty files included. No file has to fit into memory.

    ``path`` is absolute or a URI; files are named by their path under it.
    """
    spark.dataSource.register(FolderDigests)
    found = spark.read.format(FolderDigests.name()).option("path", path).option("blockBytes", str(block_bytes)).load()
    return found.where(_selected(pattern, keep, prefix))


def file_inventory(files: DataFrame, pattern: str | None = None, keep: bool = True, prefix: str | None = None) -> DataFrame:
    """Table of stored files: key, size in bytes, time and SHA-256.

    ``prefix`` and ``pattern`` (a regex on the key) select files; ``keep=False``
    drops the selected ones instead.
    """
    return files.where(_selected(pattern, keep, prefix)).select(
        "key", F.octet_length("content").cast("long").alias("size"), F.col("time").alias("mtime"), F.sha2("content", 256).alias("sha256"))


def _selected(pattern: str | None, keep: bool, prefix: str | None) -> Column:
    selected = F.lit(True)
    if prefix is not None:
        selected = selected & F.col("key").startswith(prefix)
    if pattern is not None:
        selected = selected & F.col("key").rlike(pattern)
    return selected if keep else ~selected


def checksum_reconcile(expected: DataFrame, stored: DataFrame, key: str = "key", digest: str = "sha256") -> DataFrame:
    """Mark each expected object as ``match``, ``different`` or ``missing`` (left join on the key).

    A stored object without a digest could not be read, which counts as different.
    """
    s = stored.select(F.col(key), F.col(digest).alias("_stored"), F.lit(True).alias("_there"))
    out = expected.join(s, key, "left")
    status = (F.when(F.col("_there").isNull(), "missing").when(F.col("_stored") == F.col(digest), "match")
              .otherwise("different"))
    return out.select(key, F.col(digest).alias("expected_digest"), F.col("_stored").alias("stored_digest"),
                      status.alias("status"))


DATA_URI = r"(?s)^data:([A-Za-z0-9.+/-]+);base64,(.*)$"


def blob_ingest(df: DataFrame, col: str, allowed: Sequence[str] = ("image/png", "image/jpeg", "image/gif"),
                max_bytes: int = 1_048_576) -> DataFrame:
    """Decode base64 data URIs: adds ``mime``, ``data`` (binary), ``size`` and a ``reject`` reason.

    Reasons, first failing: ``not_data_uri``, ``bad_encoding``, ``bad_format``, ``too_large``.
    """
    c = F.col(col)
    is_uri = F.coalesce(c.rlike(DATA_URI), F.lit(False))
    mime = F.when(is_uri, F.lower(F.regexp_extract(c, DATA_URI, 1)))
    payload = F.regexp_replace(F.regexp_extract(c, DATA_URI, 2), r"\s+", "")  # line breaks are allowed
    data = F.when(is_uri, F.try_to_binary(payload, F.lit("base64")))
    size = F.length(data)
    reject = (F.when(~is_uri, "not_data_uri").when(data.isNull(), "bad_encoding")
              .when(~mime.isin(*allowed), "bad_format").when(size > max_bytes, "too_large"))
    return df.withColumn("mime", mime).withColumn("data", data).withColumn("size", size).withColumn("reject", reject)
