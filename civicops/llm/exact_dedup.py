"""Exact duplicate removal by sorting documents on their content.

Documents are range-partitioned on their normalised text with sampled
splitters, sorted, and compared in full with their neighbours; of equal texts
the row with the smallest identifier stays. Only DataFrame functions are used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Runs of white space that are not already a single space.
UNEVEN_SPACE = r"[\x09-\x0D][\x20\x09-\x0D]*|\x20[\x20\x09-\x0D]+"
#: Leading characters that splitters compare; equal ones are told apart by a hash of the beginning.
SPLITTER_CHARS = 64
#: Characters in the beginning of a text.
BEGINNING_CHARS = 256


def normalised(text: Column) -> Column:
    """The text with each run of ASCII white space turned into one space; null is empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), UNEVEN_SPACE, " ")


def _with_head(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """``row, id, text``, the ``beginning`` of the normalised text and its hash ``head``.

    Only if white space fills much of a text's start, more than that is normalised.
    """
    return (docs.select(F.struct("*").alias("row"), F.col(id_col).alias("id"), F.col(text_col).alias("text"))
            .withColumn("first", normalised(F.substring("text", 1, 2 * BEGINNING_CHARS)))
            .withColumn("beginning", F.substring(F.when(F.length("first") >= BEGINNING_CHARS, F.col("first"))
                                                 .otherwise(normalised(F.col("text"))), 1, BEGINNING_CHARS))
            .withColumn("head", F.xxhash64("beginning")).drop("first"))


def _content_sorted(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Every row as ``row``, with its place among the rows of equal text.

    Rows are dealt to ranges by the beginnings of their texts, so that whole texts are
    normalised only once, where they are compared. Beginnings that many texts share
    are counted first (one small row per beginning and task); such texts are told apart
    by their SHA-256.

    Copies of one text would all meet in one range. Texts with more copies than
    half a partition's share are counted too, and their copies are spread over several ranges.
    """
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # At most 2 * parts texts can each hold over 1 / (2 * parts) of the rows, and 16 * parts beginnings
    # over an eighth of that, so both lists fit a broadcast.
    share = max(docs.count() // (2 * parts), 1)
    texts = _with_head(docs, id_col, text_col)
    shared = F.broadcast(texts.groupBy("head").agg(F.count(F.lit(1)).alias("sharing")).where(F.col("sharing") > share // 8))
    # Never null, and said so: else the join below adds a filter that hashes every text as soon as it is read.
    sha = F.coalesce(F.sha2(normalised(F.col("text")), 256), F.lit(""))
    common = (texts.join(shared, "head").groupBy(sha.alias("common_sha"))
              .agg(F.count(F.lit(1)).alias("common_size"), F.min("id").alias("common_id"))
              .where(F.col("common_size") > share))
    rows = (texts.join(shared, "head", "left").withColumn("shared_sha", F.when(F.col("sharing").isNotNull(), sha))
            .join(F.broadcast(common), F.col("shared_sha") == F.col("common_sha"), "left")
            .withColumn("spread", F.when(F.col("common_size").isNotNull(),
                                         F.pmod(F.xxhash64("id"), F.ceil(F.col("common_size") / share))).otherwise(0))
            .select("row", "id", "common_size", "common_id", F.substring("beginning", 1, SPLITTER_CHARS).alias("start"),
                    F.when(F.col("sharing").isNull(), F.col("head")).otherwise(F.xxhash64("shared_sha")).alias("tie"), "spread"))
    # The range partitioning also serves the window, which sorts each range and compares neighbours.
    ranged = (rows.repartitionByRange("start", "tie", "spread")
              .withColumn("norm", normalised(F.col("row").getField(text_col))).withColumn("sha", F.sha2("norm", 256)))
    equal = Window.partitionBy("start", "tie", "spread", "norm").orderBy(F.col("id").asc_nulls_last())
    whole = equal.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    return (ranged.withColumn("place", F.row_number().over(equal))
            .withColumn("run_id", F.first("id").over(whole)).withColumn("run_size", F.count(F.lit(1)).over(whole))
            .withColumn("keep_id", F.when(F.col("common_size").isNull(), F.col("run_id")).otherwise(F.col("common_id")))
            .withColumn("group_size", F.coalesce("common_size", "run_size"))
            .withColumn("kept", (F.col("place") == 1) & F.col("id").eqNullSafe(F.col("keep_id"))))


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: ``doc_id, keep_id, group_size, kept, text_sha256``.

    Texts are equal when they match after white-space runs become one space; a
    null text equals an empty one. ``keep_id`` is the smallest identifier of the
    group; nulls come last. Exactly one row of a group is kept, also when rows
    repeat. Extra columns of any name are ignored; an empty table gives no rows.
    """
    found = _content_sorted(docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text")), "doc_id", "text")
    return found.select(F.col("id").alias("doc_id"), "keep_id", "group_size", "kept", F.col("sha").alias("text_sha256"))


def drop_exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` that ``exact_duplicates`` keeps, with all their columns."""
    return _content_sorted(docs, id_col, text_col).where("kept").select("row.*")
