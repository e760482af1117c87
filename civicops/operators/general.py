"""General table operators: field selection, recency, first row per key, staged SQL, follow-set
updates and time normalisation."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from civicops.functions.times import day_start_before, instant_lit
from civicops.operators.cases import pick_per_key


def select_fields(df: DataFrame, fields: Sequence[str] | None = None, unwanted: Sequence[str] | None = None,
                  id_col: str | None = None) -> DataFrame:
    """Keep ``fields`` (the id is always kept) or drop ``unwanted``; the keep list wins.

    Dotted names address nested struct fields: kept ones are projected by
    path, dropped ones are removed with ``dropFields`` so the struct keeps its
    other fields.
    """
    if fields:
        keep = list(fields)
        if id_col and id_col not in keep:
            keep.insert(0, id_col)
        return df.select(*[F.col(f).alias(f) if "." in f else F.col(f) for f in keep])
    out = df
    for name in unwanted or ():
        if "." in name:
            head, rest = name.split(".", 1)
            out = out.withColumn(head, F.col(head).dropFields(rest))
        else:
            out = out.drop(name)
    return out


def recent_filter(df: DataFrame, ts: str, days: int, as_of) -> DataFrame:
    """Rows strictly after UTC midnight ``days - 1`` days before the date of ``as_of``."""
    return df.where(F.col(ts) > instant_lit(day_start_before(as_of, days - 1)))


def first_per_key(df: DataFrame, key: str, order: Sequence[Column]) -> DataFrame:
    """One representative row per key: the lowest by ``order`` (an aggregate, not a window)."""
    return pick_per_key(df, key, list(order), highest=False)


def staged_sql(spark: SparkSession, tables: Mapping[str, DataFrame], steps: Sequence[tuple[str, str]]) -> DataFrame:
    """Name tables as views, then run SQL steps in order; each step's result is bound to its name.

    A later step may rebind an earlier name. Returns the last step's result.
    """
    for name, frame in tables.items():
        frame.createOrReplaceTempView(name)
    result = None
    for name, sql in steps:
        result = spark.sql(sql)
        result.createOrReplaceTempView(name)
    if result is None:
        raise ValueError("no steps given")
    return result


def apply_follows(edges: DataFrame, added: DataFrame, removed: DataFrame, users: DataFrame,
                  follower: str = "follower_id", followee: str = "followee_id", user_id: str = "user_id") -> DataFrame:
    """Add follow edges as a set, refusing self-follows and unknown users, then remove unfollows."""
    ids = users.select(F.col(user_id).alias("_u")).distinct()
    fresh = (added.select(follower, followee).where(F.col(follower) != F.col(followee))
             .join(ids, F.col(follower) == F.col("_u"), "left_semi")
             .join(ids, F.col(followee) == F.col("_u"), "left_semi"))
    merged = edges.select(follower, followee).unionByName(fresh).distinct()
    return merged.join(removed.select(follower, followee).distinct(), [follower, followee], "left_anti")


TIME_KINDS = ("epoch_seconds", "epoch_millis", "epoch_millis_text", "utc_text", "day_key")


def normalize_times(df: DataFrame, spec: Mapping[str, str], text_format: str = "yyyy-MM-dd HH:mm:ss") -> DataFrame:
    """Convert each column named in ``spec`` to a UTC timestamp from the given representation.

    Kinds: ``epoch_seconds`` (number), ``epoch_millis`` (number), ``epoch_millis_text`` (digits),
    ``utc_text`` (``text_format`` in UTC), ``day_key`` (integer yyyyMMdd, midnight UTC). Epoch 0
    means unset and gives NULL; unparsable values give NULL.
    """
    out = df
    for col, kind in spec.items():
        c = F.col(col)
        if kind == "epoch_seconds":
            v = F.when(c != 0, F.timestamp_micros((c.cast("double") * 1_000_000).cast("long")))
        elif kind == "epoch_millis":
            v = F.when(c != 0, F.timestamp_millis(c.cast("long")))
        elif kind == "epoch_millis_text":
            n = F.when(c.rlike(r"^[0-9]+$"), c.try_cast("long"))
            v = F.when(n != 0, F.timestamp_millis(n))
        elif kind == "utc_text":
            v = F.to_utc_timestamp(F.try_to_timestamp(c, F.lit(text_format)), F.current_timezone())
        elif kind == "day_key":
            d = F.try_to_timestamp(c.cast("string"), F.lit("yyyyMMdd"))
            v = F.to_utc_timestamp(d, F.current_timezone())
        else:
            raise ValueError(f"unknown time kind {kind!r}; use one of {TIME_KINDS}")
        out = out.withColumn(col, v)
    return out
