"""Database tables in and out over JDBC.

Reads are split into parallel ranges of a numeric column so that a large table
is pulled by many tasks instead of one connection; writes replace a table with
batched inserts from every partition.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def jdbc_scan(spark: SparkSession, url: str, table: str, props: dict[str, str] | None = None,
              column: str | None = None, lower: int | None = None, upper: int | None = None,
              partitions: int | None = None, fetch_size: int = 10_000) -> DataFrame:
    """Load a table; with ``column``, bounds and ``partitions`` it is read in parallel ranges.

    Bounds only shape the ranges (rows outside them still load, in the edge
    ranges). When they are missing they are fetched with one ``min``/``max``
    query that the database answers.
    """
    options = dict(props or {})
    options["fetchsize"] = str(fetch_size)
    if column and partitions:
        if lower is None or upper is None:
            bounds = (spark.read.format("jdbc").options(url=url, **options)
                      .option("query", f"SELECT MIN({column}) AS lo, MAX({column}) AS hi FROM {table}").load().first())
            lower, upper = bounds["LO"] if "LO" in bounds else bounds[0], bounds["HI"] if "HI" in bounds else bounds[1]
        if lower is None:
            return spark.read.jdbc(url, table, properties=options)
        return spark.read.jdbc(url, table, column=column, lowerBound=int(lower), upperBound=int(upper) + 1,
                               numPartitions=partitions, properties=options)
    return spark.read.jdbc(url, table, properties=options)


def jdbc_overwrite(df: DataFrame, url: str, table: str, props: dict[str, str] | None = None,
                   batch_size: int = 10_000, column_types: str | None = None, truncate: bool = True) -> None:
    """Replace ``table`` with ``df``; ``truncate`` keeps the table definition and its grants."""
    writer = (df.write.mode("overwrite").option("batchsize", str(batch_size))
              .option("truncate", "true" if truncate else "false"))
    if column_types:
        writer = writer.option("createTableColumnTypes", column_types)
    writer.jdbc(url, table, properties=dict(props or {}))


def case_tables_from_db(spark: SparkSession, url: str, props: dict[str, str] | None = None,
                        partitions: int = 8, names: Sequence[str] = ("case_apply", "case_accept", "case_transact")
                        ) -> dict[str, DataFrame]:
    """Load the case tables in parallel ranges of ``projid``."""
    return {n: jdbc_scan(spark, url, n, props, column="projid", partitions=partitions) for n in names}


def write_reports_to_db(reports: dict[str, DataFrame], url: str, props: dict[str, str] | None = None) -> DataFrame:
    """Overwrite one database table per report and return ``(report, row_count)``."""
    spark = next(iter(reports.values())).sparkSession
    rows = []
    for name, frame in reports.items():
        jdbc_overwrite(frame, url, name, props)
        rows.append((name, jdbc_scan(spark, url, name, props).count()))
    return spark.createDataFrame(rows, "report string, row_count long").select("report", F.col("row_count"))
