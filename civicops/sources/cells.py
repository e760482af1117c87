"""Wide-column cells as a long table ``(row_key, family, qualifier, value)``.

Loading turns each non-NULL field into a text cell, and the cells are written
range-partitioned and sorted by row key and qualifier, the layout a keyed store
expects. Scanning pivots chosen qualifiers back into columns.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from civicops.functions.times import utc_text


def text_form(df: DataFrame, col: str):
    """Text of a value: strings as stored, numbers in decimal, booleans true/false, times in UTC."""
    dtype = df.schema[col].dataType
    c = F.col(col)
    if isinstance(dtype, T.TimestampType):
        return utc_text(c, "yyyy-MM-dd HH:mm:ss.SSSSSS")
    if isinstance(dtype, T.BooleanType):
        return F.when(c, F.lit("true")).when(~c, F.lit("false"))
    return c.cast("string")


def to_cells(df: DataFrame, key: str, columns: Sequence[str], family: str = "f1") -> DataFrame:
    """One cell per row and non-NULL column."""
    cells = F.array(*[F.struct(F.lit(c).alias("qualifier"), text_form(df, c).alias("value")) for c in columns])
    out = df.select(F.col(key).cast("string").alias("row_key"), F.explode(cells).alias("cell"))
    return out.select("row_key", F.lit(family).alias("family"), "cell.qualifier", "cell.value").where(
        F.col("value").isNotNull())


def write_cells(cells: DataFrame, path: str, partitions: int | None = None) -> None:
    """Write cells range-partitioned by row key and sorted by row key then qualifier."""
    ranged = cells.repartitionByRange(partitions, "row_key") if partitions else cells.repartitionByRange("row_key")
    ranged.sortWithinPartitions("row_key", "family", "qualifier").write.mode("errorifexists").parquet(path)


def scan_pivot(cells: DataFrame, qualifiers: Sequence[str], family: str = "f1", default: str = "0") -> DataFrame:
    """One row per row key with any cell in ``family``; each chosen qualifier or ``default``.

    The pivot values are given, so Spark skips the pass that would discover them.
    """
    fam = cells.where(F.col("family") == family)
    wide = fam.groupBy("row_key").pivot("qualifier", list(qualifiers)).agg(F.first("value"))
    return wide.select("row_key", *[F.coalesce(F.col(q), F.lit(default)).alias(q) for q in qualifiers])


def delimited_lines(df: DataFrame, columns: Sequence[str], sep: str = ",") -> DataFrame:
    """Fields joined by ``sep`` with no quoting; NULL fields become empty."""
    return df.select(F.concat_ws(sep, *[F.coalesce(F.col(c).cast("string"), F.lit("")) for c in columns]).alias("line"))


def export_text(lines: DataFrame, path: str, single_file: bool = False) -> None:
    """Write a text folder; ``single_file`` funnels it through one task and is meant for small exports."""
    (lines.repartition(1) if single_file else lines).write.mode("errorifexists").text(path)
