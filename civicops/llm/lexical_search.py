"""Ranks documents for text queries with an index that groups documents by length.

A term's share in a document's score depends on how often it stands there (``tf``) and on
the document's length, rounded to a whole normaliser ``m``. Documents with the same ``m`` form a
stratum; its postings are ordered by term and ``tf``, so each share is computed once for all
documents that have it. The largest shares bound what a stratum can score: strata are visited from
the highest bound down, until no bound reaches the scores already found.
"""

from __future__ import annotations

import math
import sys
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civicops.llm.common import slices
from civicops.session import shared_dir

cloudpickle.register_pickle_by_value(sys.modules[__name__])

#: Bytes of query text that are searched for in one pass over the index.
PASS_BYTES = 4_000_000
#: Documents whose strata are in a task's memory at a time.
CHUNK_DOCS = 100_000
#: First merges of each query's finds, before they meet.
MERGES = 32
#: Every ASCII character but letters and digits becomes a space, A-Z become lower case; UTF-8 bytes of other characters stay.
TERM_BYTES = bytes(i + 32 if 65 <= i <= 90 else i if i > 127 or chr(i).isalnum() else 32 for i in range(256))


def terms(text: bytes | None) -> list[bytes]:
    """The terms of a UTF-8 text: runs of ASCII letters, digits and all characters beyond ASCII."""
    return (text or b"").translate(TERM_BYTES).split()


def term_weight(documents: int, holding: int) -> int:
    """A rare term weighs more: 1,000 times the logarithm of the inverse share of documents that hold it."""
    return math.floor(1000 * math.log((2 * documents + 2) / (2 * holding + 1)))


def term_share(tf: np.ndarray, m: np.ndarray) -> np.ndarray:
    """What a term adds for each unit of its weight, in millionths; it levels off as ``tf`` grows."""
    return 1_000_000_000 * tf // (1000 * tf + 20 * m)


def document_terms(docs: DataFrame, vocabulary: list[bytes], id_col: str, text_col: str) -> DataFrame:
    """Per document, its number of terms ``n`` and which terms of ``vocabulary`` it holds, how often."""
    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("binary").alias("text"))
    shared = docs.sparkSession.sparkContext.broadcast({t: i for i, t in enumerate(vocabulary)})

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = shared.value
        for part in slices(batches):
            lengths, cuts, found, counts = [], [0], [], []
            for text in part.column(1).to_pylist():
                words = terms(text)
                held = Counter(filter(number.__contains__, words))
                lengths.append(len(words))
                found += map(number.__getitem__, held)
                counts += held.values()
                cuts.append(len(found))
            yield pa.RecordBatch.from_arrays(
                [part.column(0), pa.array(lengths, pa.int64()), pa.ListArray.from_arrays(pa.array(cuts, pa.int32()), pa.array(found, pa.int32())),
                 pa.ListArray.from_arrays(pa.array(cuts, pa.int32()), pa.array(counts, pa.int32()))], ["doc_id", "n", "terms", "tfs"])

    return rows.mapInArrow(run, "doc_id long, n long, terms array<int>, tfs array<int>")


class Strata:
    """The strata of some documents: postings by normaliser, term and ``tf``."""

    def __init__(self, part: pa.Table, weights: np.ndarray):
        lists = part["terms"].combine_chunks()
        owner = np.repeat(np.arange(part.num_rows), lists.value_lengths().to_numpy(zero_copy_only=False))
        term, tf = lists.flatten().to_numpy(), part["tfs"].combine_chunks().flatten().to_numpy().astype(np.int64)
        m = part["m"].to_numpy()
        order = np.lexsort((tf, term, m[owner]))
        self.doc, self.term, tf, m = owner[order], term[order].astype(np.int64), tf[order], m[owner][order]
        self.ids = part["doc_id"].to_numpy()
        # One share for each stratum, term and tf, for all postings that have them.
        first = np.flatnonzero(np.concatenate(([True], (np.diff(m) != 0) | (np.diff(self.term) != 0) | (np.diff(tf) != 0))))
        share = weights[self.term[first]] * term_share(tf[first], m[first])
        self.share = np.repeat(share, np.diff(np.append(first, len(m)))).astype(float)
        self.cuts = np.append(np.flatnonzero(np.concatenate(([True], np.diff(m) != 0))), len(m))
        # Where each stratum's postings of a term begin; the last of them has the largest share.
        self.stride = len(weights) + 1
        self.key = np.repeat(np.arange(len(self.cuts) - 1), np.diff(self.cuts)) * self.stride + self.term

    def visit(self, wanted: np.ndarray, best: tuple[np.ndarray, np.ndarray], top: int) -> tuple[np.ndarray, np.ndarray]:
        """Merge the documents that hold ``wanted`` terms into ``best``, the highest scores and their documents so far."""
        keys = np.arange(len(self.cuts) - 1)[:, None] * self.stride + wanted
        low, high = np.searchsorted(self.key, keys), np.searchsorted(self.key, keys, "right")
        bound = np.where(high > low, self.share[high - 1], 0).sum(axis=1)
        for s in np.argsort(-bound, kind="stable"):
            least = best[0][-1] if len(best[0]) == top else 1
            if bound[s] < least:
                break
            runs = [slice(a, b) for a, b in zip(low[s], high[s]) if b > a]
            docs, at = np.unique(np.concatenate([self.doc[r] for r in runs]), return_inverse=True)
            # Sums of whole numbers below 2**53, so exact.
            score = np.bincount(at, np.concatenate([self.share[r] for r in runs]))
            good = score >= least
            best = highest(np.concatenate((best[0], score[good])), np.concatenate((best[1], self.ids[docs[good]])), top)
        return best


def highest(score: np.ndarray, doc: np.ndarray, top: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``top`` highest scores, equal ones by ascending document."""
    order = np.lexsort((doc, -score))[:top]
    return score[order], doc[order]


def _visitor(shared, top: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        queries, weights = shared.value
        best = [(np.empty(0), np.empty(0, np.int64))] * len(queries)

        def visit(held: list[pa.RecordBatch]) -> None:
            strata = Strata(pa.Table.from_batches(held), weights)
            for i, wanted in enumerate(queries):
                best[i] = strata.visit(wanted, best[i], top)

        held: list[pa.RecordBatch] = []
        for batch in batches:
            held.append(batch)
            if sum(b.num_rows for b in held) >= CHUNK_DOCS:
                visit(held)
                held = []
        if sum(b.num_rows for b in held):
            visit(held)
        sizes = [len(s) for s, _ in best]
        if sum(sizes):
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.repeat(np.arange(len(best)), sizes)), pa.array(np.concatenate([d for _, d in best])),
                 pa.array(np.concatenate([s for s, _ in best]).astype(np.int64))], ["query", "doc_id", "score"])
    return run


def _leading(found: DataFrame, top: int, *keys: str) -> DataFrame:
    rank = F.row_number().over(_window(*keys))
    return found.withColumn("rank", rank).where(F.col("rank") <= top)


def _window(*keys: str):
    from pyspark.sql import Window

    return Window.partitionBy(*keys).orderBy(F.desc("score"), "doc_id")


def search(docs: DataFrame, queries: DataFrame, top: int = 50, id_col: str = "doc_id", text_col: str = "text",
           item_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """The ``top`` best documents of every query: ``item_id, rank, doc_id, score``, best first.

    A document of ``n`` terms has the normaliser ``m = 50 + 50 * n * N div L``, where ``N`` is the number of
    documents with a term and ``L`` the number of all their terms. Its score adds ``weight * share`` over the
    query's different terms. Only scores above 0 count; equal ones go by ascending ``doc_id``.

    Texts that are null or have no terms find nothing and are not found. Documents without an identifier
    count in ``N``, ``L`` and the weights but are not listed, since nothing would name them. Repeated documents
    and repeated queries each get their own ranks. Empty tables give an empty result.

    Queries are few beside the documents. More text than ``PASS_BYTES`` is searched for in several
    passes, each over all documents; only the terms of one pass and their counts reach the driver.
    """
    shared_dir(docs.sparkSession)
    items = (queries.select(F.col(item_col).alias("item_id"), F.col(item_text_col).cast("binary").alias("text"))
             .where(F.length("text") > 0).withColumn("part", F.monotonically_increasing_id()).checkpoint())
    passes = items.agg(F.coalesce(F.sum(F.length("text")), F.lit(0))).first()[0] // PASS_BYTES + 1
    found = [_search_pass(docs, items.where(F.pmod(F.xxhash64("part"), F.lit(passes)) == i), top, id_col, text_col) for i in range(passes)]
    result = found[0]
    for more in found[1:]:
        result = result.unionByName(more)
    return result


def _search_pass(docs: DataFrame, items: DataFrame, top: int, id_col: str, text_col: str) -> DataFrame:
    spark = docs.sparkSession
    rows = items.select("part", "text").collect()
    wanted = [sorted(set(terms(bytes(r["text"])))) for r in rows]
    vocabulary = sorted(set().union(*wanted))
    number = {t: i for i, t in enumerate(vocabulary)}
    held = document_terms(docs, vocabulary, id_col, text_col).checkpoint()
    documents, total = held.where("n > 0").agg(F.count("n"), F.coalesce(F.sum("n"), F.lit(0))).first()
    weights = np.zeros(len(vocabulary), np.int64)
    for r in held.select(F.explode("terms").alias("term")).groupBy("term").count().toLocalIterator():
        weights[r["term"]] = term_weight(documents, r["count"])
    shared = spark.sparkContext.broadcast(([np.array([number[t] for t in q], np.int64) for q in wanted], weights))
    # Lengths may be large, so the product needs more than 64 bits.
    m = F.expr(f"50 + (50 * CAST(n AS DECIMAL(20, 0)) * {documents}) div {max(total, 1)}")
    by_length = (held.where(F.col("doc_id").isNotNull() & (F.size("terms") > 0)).select("doc_id", m.alias("m"), "terms", "tfs")
                 .repartitionByRange("m", "doc_id").sortWithinPartitions("m"))
    found = by_length.mapInArrow(_visitor(shared, top), "query long, doc_id long, score long")
    merged = _leading(found.withColumn("merge", F.pmod(F.xxhash64("doc_id"), F.lit(MERGES))), top, "query", "merge")
    ranked = _leading(merged.select("query", "doc_id", "score"), top, "query")
    names = spark.createDataFrame([(i, r["part"]) for i, r in enumerate(rows)], "query long, part long")
    # As many names as queries in this pass.
    return (ranked.join(F.broadcast(names), "query").join(F.broadcast(items.select("part", "item_id")), "part")
            .select("item_id", "rank", "doc_id", "score"))
