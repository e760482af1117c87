"""Finds the nearest vectors by their binary codes, each indexed by several substrings.

A rotation learned from the vectors turns each into 64 signs. Codes within a Hamming radius ``r`` of a
query's agree with it up to ``r // 8`` bits in some byte, so looking up the few values near each of the
query's bytes yields every such code. What is found is ranked by the vectors themselves.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from civicops.session import shared_dir

cloudpickle.register_pickle_by_value(sys.modules[__name__])

BITS = 64
BYTES = BITS // 8
#: In how many bits each two byte values differ.
BITS_APART = np.bitwise_count(np.bitwise_xor.outer(np.arange(256, dtype=np.uint8), np.arange(256, dtype=np.uint8)))
#: Vectors of an index shard, and queries that meet it at a time; together they must fit into a task's memory.
SHARD_ROWS, GROUP_QUERIES = 131_072, 65_536
#: A smaller index is cut into shards of this size while cores are idle.
SMALL_SHARD = 4_096
#: Vectors that are indexed at a time; their bitmaps take 256 bytes each.
BLOCK_ROWS = 32_768


@dataclass
class Codes:
    """Maps vectors to codes: signs after subtracting ``centre`` and rotating by ``axes``."""

    centre: np.ndarray
    axes: np.ndarray

    def encode(self, vectors: np.ndarray) -> np.ndarray:
        """One row of ``BYTES`` bytes per vector."""
        signs = (vectors - self.centre) @ self.axes > 0
        return np.packbits(np.pad(signs, ((0, 0), (0, BITS - signs.shape[1]))), axis=1)


def learn_codes(sample: np.ndarray, rounds: int = 50, seed: int = 0) -> Codes:
    """Rotate the main axes of a sample until the signs lose least, alternating between signs and rotation."""
    centre = sample.mean(axis=0)
    main = np.linalg.eigh(np.cov((sample - centre).T, ddof=0).reshape(len(centre), -1))[1][:, ::-1][:, :BITS]
    flat = (sample - centre) @ main
    turn = np.linalg.qr(np.random.default_rng(seed).normal(size=(main.shape[1], main.shape[1])))[0]
    for _ in range(rounds):
        left, _, right = np.linalg.svd(flat.T @ np.where(flat @ turn > 0, 1.0, -1.0))
        turn = left @ right
    return Codes(centre, main @ turn)


class ByteIndex:
    """Codes indexed by each of their bytes: bitmaps tell which codes have a value near a given one there."""

    def __init__(self, codes: np.ndarray):
        self.codes = np.ascontiguousarray(codes).view(np.uint64).ravel()
        self.columns = np.ascontiguousarray(codes.T)
        self.bitmaps: dict[tuple[int, int], np.ndarray] = {}

    def near(self, j: int, bits: int) -> np.ndarray:
        """For each byte value the bitmap of the codes whose byte ``j`` differs from it in at most ``bits`` bits."""
        if (j, bits) not in self.bitmaps:
            self.bitmaps[j, bits] = np.stack([np.packbits(near.take(self.columns[j])) for near in BITS_APART <= bits])
        return self.bitmaps[j, bits]

    def within(self, code: np.ndarray, radius: int) -> np.ndarray:
        """The rows of all codes that differ from ``code`` in at most ``radius`` bits.

        Were the first ``radius % 8 + 1`` bytes all further than ``radius // 8`` and the others
        at least that far, the bits would add up to more than ``radius``.
        """
        seen = np.zeros(-(-len(self.codes) // 8), np.uint8)
        for j in range(BYTES):
            bits = radius // BYTES - (j > radius % BYTES)
            if bits >= 0:
                seen |= self.near(j, bits)[code[j]]
        rows = np.flatnonzero(np.unpackbits(seen, count=len(self.codes)))
        return rows[np.bitwise_count(self.codes[rows] ^ code.view(np.uint64)[0]) <= radius]


def matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """A column of equally long lists as a matrix of doubles."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy(zero_copy_only=False).astype(float).reshape(len(column), -1)


def longest(vectors: np.ndarray) -> float:
    """The length of the longest vector."""
    return float(np.sqrt(np.einsum("ij,ij->i", vectors, vectors, dtype=np.result_type(vectors, np.float32)).max(initial=0)))


def leading(vectors: np.ndarray, query: np.ndarray, top: int, length: float) -> np.ndarray:
    """Rows among which are the ``top`` nearest vectors and all as near as these, by quick sums in the vectors' own precision.

    ``length`` is the most that a vector has. It bounds how far such a sum can be off.
    """
    if len(vectors) <= top:
        return np.arange(len(vectors))
    kind = np.result_type(vectors, np.float32)
    score = vectors @ query.astype(kind)
    slack = 4 * len(query) * (np.finfo(kind).eps * length * np.linalg.norm(query) + np.finfo(kind).tiny)
    return np.flatnonzero(~(score < np.partition(score, len(score) - top)[len(score) - top] - slack))


def nearest(vectors: np.ndarray, ids: np.ndarray, query: np.ndarray, top: int, length: float) -> tuple[np.ndarray, np.ndarray]:
    """Rows and inner products of the ``top`` nearest vectors, equal ones by ascending ``ids``; for ``length`` see ``leading``."""
    rows = leading(vectors, query, top, length)
    # Summed row by row, so that equal vectors have equal scores wherever they stand.
    score = (vectors[rows] * query).sum(axis=1)
    order = np.lexsort((ids[rows], -score))[:top]
    return rows[order], score[order]


def _best(ids: np.ndarray, score: np.ndarray, more_ids: np.ndarray, more_score: np.ndarray, top: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``top`` highest of two lists of scores, with their ``ids``."""
    ids, score = np.concatenate((ids, more_ids)), np.concatenate((score, more_score))
    order = np.lexsort((ids, -score))[:top]
    return ids[order], score[order]


FOUND = "query long, vec_id long, score double"


def _found(queries: list[int], parts: list[tuple[np.ndarray, np.ndarray]]) -> pa.Table:
    sizes = [len(ids) for ids, _ in parts]
    return pa.table({"query": np.repeat(np.array(queries, np.int64), sizes),
                     "vec_id": np.concatenate([i for i, _ in parts] or [np.empty(0, np.int64)]),
                     "score": np.concatenate([s for _, s in parts] or [np.empty(0)])})


def _prober(radius: int, top: int):
    def run(index: pa.Table, queries: pa.Table) -> pa.Table:
        if not index.num_rows or not queries.num_rows:
            return _found([], [])
        codes = lambda t: np.frombuffer(b"".join(t["code"].to_pylist()), np.uint8).reshape(-1, BYTES)
        index_codes, own, ids = codes(index), index["row"].to_numpy(), index["vec_id"].to_numpy()
        floats = index["vector"].combine_chunks().flatten().to_numpy().reshape(len(own), -1)
        numbers, query_codes, vectors = queries["row"].to_pylist(), codes(queries), matrix(queries["vector"])
        length, parts = longest(floats), [(ids[:0], np.empty(0))] * len(numbers)
        for start in range(0, len(own), BLOCK_ROWS):
            table = ByteIndex(index_codes[start:start + BLOCK_ROWS])
            for i, number in enumerate(numbers):
                rows = start + table.within(query_codes[i], radius)
                rows = rows[own[rows] != number]
                best, score = nearest(floats.take(rows, axis=0), ids[rows], vectors[i], top, length)
                parts[i] = _best(*parts[i], ids[rows[best]], score, top) if start else (ids[rows[best]], score)
        return _found(numbers, parts)
    return run


def _ranked(found: DataFrame, top: int) -> DataFrame:
    order = Window.partitionBy("query").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)


def usable_vectors(table: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """``(row, vec_id, vector)`` of the vectors that can be compared.

    Left out are rows without identifier or vector, vectors of zeros only, those that hold a null, NaN or infinite
    component, and those of another length than most. ``row`` tells repeated rows apart.
    """
    shared_dir(table.sparkSession)
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    kept = (table.select(F.col(id_col).cast("long").alias("vec_id"), F.col(vector_col).alias("vector"))
            .where(F.col("vec_id").isNotNull() & F.coalesce(finite & F.exists("vector", lambda x: x != 0), F.lit(False)))
            .withColumn("row", F.monotonically_increasing_id()).checkpoint())
    lengths = kept.groupBy(F.size("vector").alias("length")).count().orderBy(F.desc("count"), "length").first()
    return kept.where(F.size("vector") == (lengths["length"] if lengths else 0))


def _sample(vectors: DataFrame, rows: int, total: int) -> pa.Table:
    """About ``rows`` of ``total`` vectors, chosen by a hash of their row; all if there are no more."""
    share = F.pmod(F.xxhash64("row"), F.lit(1_000_000)) * F.lit(total) < F.lit(1_000_000 * rows)
    return vectors.where(share).limit(2 * rows).select("row", "vector").toArrow()


def _exact(vectors: DataFrame, chosen: pa.Table, codes: Codes, top: int) -> DataFrame:
    """For each of a few queries its nearest of all vectors, with ``vec_id`` replaced by the number of differing bits."""
    numbers, queries = chosen["row"].to_numpy(), matrix(chosen["vector"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        query_codes = codes.encode(queries).view(np.uint64).ravel()
        for batch in batches:
            own, floats = batch["row"].to_numpy(), matrix(batch["vector"])
            bits = codes.encode(floats).view(np.uint64).ravel()
            length, parts = longest(floats), []
            for number, query, code in zip(numbers, queries, query_codes):
                best, score = nearest(floats, own, query, top + 1, length)
                others = np.flatnonzero(own[best] != number)[:top]
                parts.append((np.bitwise_count(bits[best[others]] ^ code).astype(np.int64), score[others]))
            yield from _found(numbers.tolist(), parts).to_batches()

    return _ranked(vectors.select("row", "vector").mapInArrow(run, FOUND), top)


def nearest_vectors(table: DataFrame, is_query: Column, top: int = 20, recall: float = 0.97, id_col: str = "vec_id",
                    vector_col: str = "embedding", sample_rows: int = 10_000, sample_queries: int = 64) -> DataFrame:
    """``query_id, rank, vec_id, score``: for each query its ``top`` nearest vectors by inner product.

    Queries are the rows of ``table`` for which ``is_query`` holds, a condition on ``vec_id``; each is compared with
    all rows but itself. ``score`` is the inner product of the original vectors in double precision; equal ones go
    by ascending ``vec_id``. See ``usable_vectors`` for rows that take no part; repeated rows each count.

    The codes are learned from about ``sample_rows`` vectors. The radius is the one that holds the share ``recall`` of the
    true neighbours of about ``sample_queries`` queries among all rows. Queries that find fewer than ``top`` vectors
    within it search again with a wider one, so a query has fewer only if there are no more.

    Index and queries meet in cells of bounded size, so neither has to fit into one task.
    """
    spark = table.sparkSession
    vectors = usable_vectors(table, id_col, vector_col)
    total = vectors.count()
    if total < 2:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    codes = learn_codes(matrix(_sample(vectors, sample_rows, total)["vector"]))
    asked = vectors.where(is_query)
    questions = asked.count()
    tried = _exact(vectors, _sample(asked, sample_queries, max(questions, 1)), codes, top).select("vec_id").toArrow()["vec_id"].to_numpy()
    radius = int(np.quantile(tried, recall, method="higher")) if len(tried) else BITS

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            code = pa.array([bytes(c) for c in codes.encode(matrix(b["vector"]))], pa.binary())
            yield pa.RecordBatch.from_arrays([*b.columns, code], [*b.schema.names, "code"])

    kind = dict(vectors.dtypes)["vector"]
    coded = vectors.select("row", "vec_id", "vector").mapInArrow(encode, f"row long, vec_id long, vector {kind}, code binary").checkpoint()
    shards = max(-(-total // SHARD_ROWS), min(spark.sparkContext.defaultParallelism, -(-total // SMALL_SHARD)))
    open_queries, done = coded.where(is_query), None
    while True:
        groups = -(-max(questions, 1) // GROUP_QUERIES)
        every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
        index = coded.withColumn("shard", F.pmod(F.xxhash64("row"), F.lit(shards)).cast("int")).withColumn("group", every(groups))
        queries = open_queries.withColumn("group", F.pmod(F.xxhash64("row"), F.lit(groups)).cast("int")).withColumn("shard", every(shards))
        found = (index.groupBy("shard", "group").cogroup(queries.groupBy("shard", "group"))
                 .applyInArrow(_prober(radius, top), FOUND))
        found = _ranked(found, top).checkpoint()
        enough = found.where(F.col("rank") == min(top, total - 1)).select("query")
        done = found.join(enough, "query", "left_semi") if done is None else done.unionByName(found.join(enough, "query", "left_semi"))
        open_queries = open_queries.join(enough, F.col("row") == F.col("query"), "left_anti").checkpoint()
        questions = open_queries.count()
        if not questions:
            names = coded.select(F.col("row").alias("query"), F.col("vec_id").alias("query_id"))
            return done.join(names, "query").select("query_id", "rank", "vec_id", "score")
        radius = min(radius + BYTES, BITS)
