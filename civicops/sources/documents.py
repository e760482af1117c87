"""Document collections exported as JSON lines, read against a declared model."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

CORRUPT = "_corrupt_record"
ISO_MICROS = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"


def document_scan(spark: SparkSession, path: str, schema: T.StructType,
                  timestamp_format: str = ISO_MICROS) -> tuple[DataFrame, DataFrame]:
    """Read JSON lines against ``schema``: ``(documents, corrupt)``.

    Corrupt lines are set aside with their text (``raw``) instead of failing
    the read; a field missing from a document becomes NULL. Blank lines are skipped.
    """
    with_corrupt = T.StructType(schema.fields + [T.StructField(CORRUPT, T.StringType())])
    options = {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": CORRUPT, "timestampFormat": timestamp_format}
    lines = spark.read.text(path).where(F.trim("value") != "")
    parsed = lines.select("value", F.from_json("value", with_corrupt, options).alias("doc"))
    corrupt = F.col("doc").isNull() | F.col(f"doc.{CORRUPT}").isNotNull()
    return parsed.where(~corrupt).select("doc.*").drop(CORRUPT), parsed.where(corrupt).select(F.col("value").alias("raw"))


def documents_to_json(df: DataFrame, timestamp_format: str = ISO_MICROS) -> DataFrame:
    """One JSON object per row with every field, NULLs written as ``null``."""
    opts = {"timestampFormat": timestamp_format, "ignoreNullFields": "false"}
    return df.select(F.to_json(F.struct(*[F.col(c) for c in df.columns]), opts).alias("value"))
