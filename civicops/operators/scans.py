"""Row numbers within a key that do not put the whole key in one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window


def chunked_row_number(df: DataFrame, keys: Sequence[str], ts: str, order: Sequence[Column], out: str,
                       descending: bool = False, chunk_seconds: int = 86_400) -> DataFrame:
    """Add ``out``: the 1-based position of each row within ``keys`` by ``order``.

    ``order`` must lead with ``ts`` (descending when ``descending``). Rows are
    numbered inside each (keys, time chunk) and each chunk is offset by the row
    counts of the key's chunks that come before it, which are read from a
    count over the input and a scan over the few per-chunk totals. A key with
    a third of all rows is therefore numbered by many tasks.
    """
    width = chunk_seconds * 1_000_000
    keys = list(keys)
    chunked = df.withColumn("_rc", F.floor(F.unix_micros(F.col(ts)) / F.lit(width)))
    local = chunked.withColumn("_rl", F.row_number().over(Window.partitionBy(*keys, "_rc").orderBy(*order)))
    sizes = chunked.groupBy(*keys, "_rc").agg(F.count(F.lit(1)).alias("_rs"))
    chunk_order = F.col("_rc").desc() if descending else F.col("_rc").asc()
    before = Window.partitionBy(*keys).orderBy(chunk_order).rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(*[F.col(k).alias(f"_rk_{k}") for k in keys], F.col("_rc").alias("_rkc"),
                           F.coalesce(F.sum("_rs").over(before), F.lit(0)).alias("_ro"))
    cond = F.col("_rc").eqNullSafe(F.col("_rkc"))
    for k in keys:
        cond = cond & F.col(k).eqNullSafe(F.col(f"_rk_{k}"))
    joined = local.join(offsets, cond)
    return joined.withColumn(out, (F.col("_ro") + F.col("_rl")).cast("int")).drop(
        "_rc", "_rl", "_rkc", "_ro", *[f"_rk_{k}" for k in keys])
