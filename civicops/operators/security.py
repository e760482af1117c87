"""Sign-in history, failure streaks, region anomalies, call frequency and rate limits.

Per-account history questions are window functions partitioned by the account.
``keep_last_n`` relies on Spark's window group limit, which trims each key to
``n`` rows on the map side before the shuffle. The accepted-events rate limit
is sequential by nature (a refusal changes later decisions), so sorted chunks are
decided in parallel from guessed states, again where a guess was wrong.
"""

from __future__ import annotations

import sys
from bisect import bisect_left
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from civicops.session import shared_dir

# Helpers in this module run inside Python workers; ship them by value so
# executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def keep_last_n(df: DataFrame, key: str, order: Sequence[Column], n: int = 30, rank_col: str = "recency_rank") -> DataFrame:
    """The newest ``n`` rows per ``key`` with a 1-based rank (``order`` lists newest first)."""
    w = Window.partitionBy(key).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w).cast("int")).where(F.col(rank_col) <= n)


def failure_streak(attempts: DataFrame, key: str = "user_id", ts: str = "time", tie: str = "login_id",
                   ok: str = "success", limit: int = 5, chunk_seconds: int = 86_400) -> DataFrame:
    """``streak_before``: failures since the key's latest earlier success; ``challenged`` at ``limit``.

    With ``F`` the running count of earlier failures, the streak is ``F`` minus
    ``F`` at the latest earlier success. Both are prefix scans of associative
    operations (sum and max), so they are computed in chunks: a scan inside each
    (key, time chunk) in parallel, then a scan over the per-chunk totals, which
    are few, supplies each chunk's offsets. A key with a third of all rows is
    thereby spread over its chunks instead of one task.
    """
    width = chunk_seconds * 1_000_000
    fail = F.when(F.col(ok), 0).otherwise(1)
    staged = (attempts.withColumn("_c", F.floor(F.unix_micros(F.col(ts)) / F.lit(width)))
              .withColumn("_f", fail))
    before = Window.partitionBy(key, "_c").orderBy(ts, tie).rowsBetween(Window.unboundedPreceding, -1)
    local = (staged.withColumn("_lf", F.coalesce(F.sum("_f").over(before), F.lit(0)))
             .withColumn("_lm", F.max(F.when(F.col(ok), F.col("_lf"))).over(before)))
    succ_at = F.when(F.col(ok), F.col("_lf"))
    chunks = local.groupBy(key, "_c").agg(F.sum("_f").alias("_tot"), F.max(succ_at).alias("_succ"))
    earlier = Window.partitionBy(key).orderBy("_c").rowsBetween(Window.unboundedPreceding, -1)
    chunks = (chunks.withColumn("_off", F.coalesce(F.sum("_tot").over(earlier), F.lit(0)))
              .withColumn("_prev", F.max(F.col("_off") + F.col("_succ")).over(earlier))
              .select(F.col(key).alias("_k"), F.col("_c").alias("_kc"), "_off", "_prev"))
    joined = local.join(chunks, F.col(key).eqNullSafe(F.col("_k")) & (F.col("_c") == F.col("_kc")))
    last_success = F.greatest(F.col("_prev"), F.col("_off") + F.col("_lm"))
    streak = F.col("_off") + F.col("_lf") - F.coalesce(last_success, F.lit(0))
    return (joined.withColumn("streak_before", streak.cast("int"))
            .withColumn("challenged", F.col("streak_before") >= limit)
            .drop("_c", "_f", "_lf", "_lm", "_k", "_kc", "_off", "_prev"))


def sequence_numbers(df: DataFrame, key: str, ts: str, tie: str, out: str = "_seq",
                     chunk_seconds: int = 86_400) -> DataFrame:
    """1-based position of each row within its key by (ts, tie), without one task per key.

    Rows are numbered inside each (key, time chunk); chunk sizes are summed
    over the key's earlier chunks (a scan over few rows) to give each chunk's offset.
    """
    width = chunk_seconds * 1_000_000
    chunked = df.withColumn("_sc", F.floor(F.unix_micros(F.col(ts)) / F.lit(width)))
    local = chunked.withColumn("_sl", F.row_number().over(Window.partitionBy(key, "_sc").orderBy(ts, tie)))
    sizes = chunked.groupBy(key, "_sc").agg(F.count(F.lit(1)).alias("_sn"))
    earlier = Window.partitionBy(key).orderBy("_sc").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(F.col(key).alias("_sk"), F.col("_sc").alias("_skc"),
                           F.coalesce(F.sum("_sn").over(earlier), F.lit(0)).alias("_so"))
    joined = local.join(offsets, F.col(key).eqNullSafe(F.col("_sk")) & (F.col("_sc") == F.col("_skc")))
    return joined.withColumn(out, F.col("_so") + F.col("_sl")).drop("_sc", "_sl", "_sk", "_skc", "_so")


def region_anomaly(logins: DataFrame, key: str = "user_id", ts: str = "time", tie: str = "login_id",
                   region: str = "region", history: int = 29, block: int = 1_000) -> DataFrame:
    """Flag a sign-in whose known region is unusual among the previous ``history`` ones.

    Abnormal when at least two earlier entries have a known region different
    from it and fewer than ``floor(n / 3)`` match it; unknown regions count in
    ``n`` only. Rows are numbered per key, grouped into blocks of ``block``
    numbers, and the last ``history`` rows of each block are copied into the
    next block as context, so the bounded frame is evaluated per (key, block)
    and a busy key spreads over its blocks. Counts are exact.
    """
    if block < history:
        raise ValueError("block must be at least history")
    seq = sequence_numbers(logins, key, ts, tie)
    g = F.floor((F.col("_seq") - 1) / block)
    in_tail = F.pmod(F.col("_seq") - 1, F.lit(block)) >= block - history
    copies = F.when(in_tail, F.array(F.struct(g.alias("g"), F.lit(True).alias("own")),
                                     F.struct((g + 1).alias("g"), F.lit(False).alias("own")))
                    ).otherwise(F.array(F.struct(g.alias("g"), F.lit(True).alias("own"))))
    both = seq.withColumn("_x", F.explode(copies)).withColumn("_g", F.col("_x.g")).withColumn(
        "_own", F.col("_x.own")).drop("_x")
    frame = Window.partitionBy(key, "_g").orderBy("_seq").rowsBetween(-history, -1)
    r = F.col(region)
    out = (both.withColumn("_seen", F.collect_list(r).over(frame))  # NULL regions skipped
           .withColumn("n", F.count(F.lit(1)).over(frame).cast("int")).where("_own"))
    differ = F.size(F.filter("_seen", lambda x: x != r))
    same = F.size(F.filter("_seen", lambda x: x == r))
    abnormal = r.isNotNull() & (differ >= 2) & (same < F.floor(F.col("n") / 3))
    return out.withColumn("abnormal", F.coalesce(abnormal, F.lit(False))).drop("_seen", "_seq", "_g", "_own")


def call_frequency(calls: DataFrame, keys: Sequence[str], ts: str, seconds: int = 60, soft: int = 1,
                   hard: int = 15, chunk_seconds: int = 3_600) -> DataFrame:
    """Calls with the same keys in the closed interval ``[t - seconds, t]`` and the resulting level.

    Time is cut into chunks at least ``seconds`` wide and the window runs per
    (keys, chunk), so a busy caller spreads over its chunks. Calls in the last
    ``seconds`` of a chunk are copied into the next chunk as context rows: they
    are counted there but not returned, which keeps every count exact.
    """
    width = max(seconds, chunk_seconds) * 1_000_000
    span = seconds * 1_000_000
    micros = F.unix_micros(F.col(ts))
    chunk = F.floor(micros / F.lit(width))
    near_end = micros >= (chunk + 1) * F.lit(width) - F.lit(span)
    copies = F.when(near_end, F.array(F.struct(chunk.alias("c"), F.lit(True).alias("own")),
                                      F.struct((chunk + 1).alias("c"), F.lit(False).alias("own")))
                    ).otherwise(F.array(F.struct(chunk.alias("c"), F.lit(True).alias("own"))))
    both = calls.withColumn("_x", F.explode(copies)).withColumn("_c", F.col("_x.c")).withColumn(
        "_own", F.col("_x.own")).drop("_x")
    w = Window.partitionBy(*keys, "_c").orderBy(micros).rangeBetween(-span, 0)
    counted = both.withColumn("calls", F.count(F.lit(1)).over(w)).where("_own")
    level = (F.when(F.col("calls") > hard, "block").when(F.col("calls") > soft + 1, "verify")
             .when(F.col("calls") > soft, "challenge").otherwise("allow"))
    return counted.withColumn("level", level).drop("_c", "_own")


def admit(times: list[int], latest: list[int], window: int, limit: int) -> tuple[list[int], list[int]]:
    """Which of a key's next events are accepted, as places in their sorted ``times``, and the new latest accepted times.

    ``latest`` are the up to ``limit`` times accepted last. While all are taken, nothing fits until the first of
    them is ``window`` old, so refused events are skipped and not looked at one by one.
    """
    taken, i = [], 0
    while i < len(times) and limit:
        if len(latest) == limit:
            i = bisect_left(times, latest[0] + window, i)
            if i == len(times):
                break
            latest = latest[1:]
        latest = [*latest, times[i]]
        taken.append(i)
        i += 1
    return taken, latest


def key_runs(pdf: pd.DataFrame, key: str) -> Iterator[tuple[object, int, int]]:
    """Key, start and end of each run of rows with one key."""
    keys = pdf[key]
    starts = np.flatnonzero((keys != keys.shift()).to_numpy()).tolist() if len(pdf) else []
    for a, b in zip(starts, [*starts[1:], len(pdf)]):
        yield keys.iloc[a], a, b


def _last_states(starts: dict[int, list[int]], key: str, window: int, limit: int):
    """Per chunk: its first and last key, whether these are one run, and the times accepted last for the last key."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        chunk = first = last = latest = None
        whole = True
        for pdf in batches:
            for k, a, b in key_runs(pdf, key):
                if chunk is None:
                    chunk, first, last = int(pdf["_chunk"].iloc[0]), k, k
                    latest = starts.get(chunk, [])
                elif k != last:
                    last, latest, whole = k, [], False
                latest = admit(pdf["_t"].iloc[a:b].tolist(), latest, window, limit)[1]
        if chunk is not None:
            yield pd.DataFrame({"chunk": [chunk], "first": [first], "last": [last], "whole": [whole], "latest": [latest]})
    return run


def _decisions(starts: dict[int, list[int]], key: str, window: int, limit: int):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        last, latest = None, None
        for pdf in batches:
            accepted = np.zeros(len(pdf), bool)
            for k, a, b in key_runs(pdf, key):
                if latest is None:
                    latest = starts.get(int(pdf["_chunk"].iloc[0]), [])
                elif k != last:
                    latest = []
                taken, latest = admit(pdf["_t"].iloc[a:b].tolist(), latest, window, limit)
                accepted[[a + i for i in taken]] = True
                last = k
            yield pdf.drop(columns=["_t", "_chunk"]).assign(accepted=accepted)
    return run


def rate_limit(events: DataFrame, key: str, ts: str, tie: str, seconds: float = 30, limit: int = 3) -> DataFrame:
    """Add ``accepted``: fewer than ``limit`` accepted events of the key lie in ``(t - seconds, t]``.

    Refused events never count, so decisions are sequential within a key. All events are sorted by
    key, time and ``tie`` into chunks of about equal size, so that a busy key is spread over many tasks.
    Each chunk starts from a guess: that nothing was accepted before. Then it starts again from the state in
    which the chunk before it ended, until no state changes. A chunk in which another key begins settles at once;
    only those within one key's rows may take several rounds, at most one for each chunk of that key.
    The driver sees ``limit`` times per chunk. Events without a key are left out.
    """
    shared_dir(events.sparkSession)
    window = int(seconds * 1_000_000)
    chunks = (events.where(F.col(key).isNotNull()).withColumn("_t", F.unix_micros(F.col(ts)))
              .repartitionByRange(key, "_t", tie).sortWithinPartitions(key, "_t", tie)
              .withColumn("_chunk", F.spark_partition_id()).checkpoint())
    schema = T.StructType([T.StructField("chunk", T.IntegerType()), T.StructField("first", events.schema[key].dataType),
                           T.StructField("last", events.schema[key].dataType), T.StructField("whole", T.BooleanType()),
                           T.StructField("latest", T.ArrayType(T.LongType()))])
    starts: dict[int, list[int]] = {}
    ends: dict[int, Row] = {}
    again = chunks
    while True:
        ran = again.select(key, "_t", "_chunk").mapInPandas(_last_states(starts, key, window, limit), schema).collect()
        ends |= {r["chunk"]: r for r in ran}
        order = sorted(ends)
        before = {c: list(ends[p]["latest"]) for p, c in zip(order, order[1:]) if ends[p]["last"] == ends[c]["first"]}
        # Where another key begins, the end does not depend on the start.
        changed = [c for c in before if before[c] != starts.get(c, []) and ends[c]["whole"]]
        starts = before
        if not changed:
            break
        again = chunks.where(F.col("_chunk").isin(changed))
    schema = T.StructType(events.schema.fields + [T.StructField("accepted", T.BooleanType())])
    return chunks.mapInPandas(_decisions(starts, key, window, limit), schema)
