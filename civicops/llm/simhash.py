"""Near-duplicate documents by SimHash fingerprints that differ in a few bits.

Fingerprints within the radius are found with BK-trees: each tree node holds a
fingerprint and keys its children by their Hamming distance to it, so a search
follows only the branches whose key is within the radius of its own distance.
Trees are built per shard. Two fingerprints within ``r`` bits agree in at least
``j`` of ``r + j`` blocks of bits, so a shard is one choice of ``j`` blocks and
the value of their leading bits, and every close pair meets in some shard.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from itertools import combinations
from math import ceil, comb, log2

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civicops.llm.common import slices, without_keys
from civicops.llm.components import connected_components
from civicops.operators.joins import broadcast_if_small
from civicops.session import shared_dir

cloudpickle.register_pickle_by_value(sys.modules[__name__])

SEED = 42
#: Fingerprints that a tree's leaf compares directly.
LEAF = 8
#: Mean number of fingerprints per shard at most; shards are keyed by no more bits than that takes.
SHARD_MEAN = 256
#: Fingerprints that one tree may hold; a larger shard is divided.
SHARD_MAX = 8192


def fingerprint(text: bytes | None, words_per_shingle: int = 4) -> int:
    """The 64-bit fingerprint of a UTF-8 text; 0 if it has no words."""
    words = (text or b"").lower().split()
    if not words:
        return 0
    n = max(len(words) - words_per_shingle + 1, 1)
    joined, digest = b" ".join(words), xxhash.xxh64_intdigest
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))[:n].tolist()
    stops = ends[min(words_per_shingle, len(words)) - 1:].tolist()
    hashes = np.fromiter((digest(joined[i:j], SEED) for i, j in zip(starts, stops)), "<u8", n)
    ones = np.unpackbits(hashes.view(np.uint8).reshape(n, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > n, bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words_per_shingle: int = 4) -> DataFrame:
    """``(doc_id, fingerprint)`` of every row, the fingerprint as a signed long."""
    ids = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).cast("binary").alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            values = np.array([fingerprint(t, words_per_shingle) for t in part.column(1).to_pylist()], np.uint64)
            yield pa.RecordBatch.from_arrays([part.column(0), pa.array(values.view(np.int64))], ["doc_id", "fingerprint"])

    return ids.mapInArrow(run, f"doc_id {dict(ids.dtypes)['doc_id']}, fingerprint long")


class Groups:
    """Sets of items that merge as links are found; ``root`` names each item's set by its lowest item."""

    def __init__(self, n: int):
        self.root = np.arange(n)

    def merge(self, a: np.ndarray, b: np.ndarray) -> None:
        while True:
            x, y = self.root[a], self.root[b]
            apart = x != y
            if not apart.any():
                return
            target = np.arange(len(self.root))
            np.minimum.at(target, np.maximum(x, y)[apart], np.minimum(x, y)[apart])
            while (target[target] != target).any():
                target = target[target]
            self.root = target[self.root]


def _compare(prints: np.ndarray, asked: np.ndarray, leaf: np.ndarray, radius: int, groups: Groups) -> None:
    """Merge each asked item with all leaf items within the radius."""
    for start in range(0, len(asked), 65536):
        part = asked[start:start + 65536]
        near = np.bitwise_count(prints[part, None] ^ prints[None, leaf]) <= radius
        hit = near.any(axis=1)
        near, part = near[hit], part[hit]
        if len(part):
            first = leaf[near.argmax(axis=1)]
            groups.merge(part, first)
            together = near.T.astype(np.float32) @ near.astype(np.float32) > 0  # leaf items near one asked item
            i, j = np.nonzero(together)
            groups.merge(leaf[i], leaf[j])


def grow(prints: np.ndarray, items: np.ndarray) -> tuple[int, dict] | np.ndarray:
    """A BK-tree of the items: ``(item, {distance: subtree})``, or a leaf's items."""
    if len(items) <= LEAF:
        return items
    away = np.bitwise_count(prints[items[1:]] ^ prints[items[0]])
    return int(items[0]), {int(d): grow(prints, items[1:][away == d]) for d in np.unique(away)}


def _search(tree, prints: np.ndarray, asked: np.ndarray, radius: int, groups: Groups) -> None:
    """Search all asked items at once, following the branches that can hold a match."""
    if isinstance(tree, np.ndarray):
        return _compare(prints, asked, tree, radius, groups)
    item, children = tree
    away = np.bitwise_count(prints[asked] ^ prints[item]).astype(np.int64)
    close = asked[away <= radius]
    groups.merge(close, np.full(len(close), item))
    for distance, child in children.items():
        if len(below := asked[np.abs(away - distance) <= radius]):
            _search(child, prints, below, radius, groups)


def close_groups(prints: np.ndarray, radius: int) -> np.ndarray:
    """For distinct fingerprints, the index of each one's group under links within the radius."""
    groups, items = Groups(len(prints)), np.arange(len(prints))
    _search(grow(prints, items), prints, items, radius, groups)
    return groups.root


def shard_masks(count: int, radius: int) -> list[int]:
    """Bit masks that key the shards of ``count`` fingerprints; a single shard of all has the mask 0."""
    wanted = ceil(log2(max(count / SHARD_MEAN, 1)))
    if not wanted:
        return [0]
    for j in range(1, 64 - radius):
        blocks = radius + j
        if wanted <= j * (64 // blocks) or comb(blocks + 1, j + 1) > 500:
            break
    edges = [64 * i // blocks for i in range(blocks + 1)]
    masks = []
    for chosen in combinations(range(blocks), j):
        bits = [min((wanted + i) // j, edges[b + 1] - edges[b]) for i, b in enumerate(chosen)]
        masks.append(sum((1 << edges[b + 1]) - (1 << edges[b + 1] - n) for b, n in zip(chosen, bits)))
    return masks


def _signed(value: int) -> int:
    return value - (1 << 64) if value >> 63 else value


def close_links(prints: DataFrame, radius: int) -> DataFrame:
    """Links ``(a, b)`` that join the distinct long fingerprints of column ``fingerprint`` into groups.

    Each shard returns one link per fingerprint and group, never all pairs. The
    fingerprints of a shard over ``SHARD_MAX`` are dealt into parts, and every
    two parts meet in a task of their own.
    """
    masks = shard_masks(prints.count(), radius)
    keyed = prints.select("fingerprint", F.explode(F.array(*[
        F.struct(F.lit(i).alias("mask"), F.col("fingerprint").bitwiseAND(F.lit(_signed(m))).alias("value"))
        for i, m in enumerate(masks)])).alias("s")).select("fingerprint", "s.mask", "s.value")
    full = (keyed.groupBy("mask", "value").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > SHARD_MAX)
            .select("mask", "value", F.ceil(F.col("n") / SHARD_MAX).cast("int").alias("parts")))
    own = F.pmod(F.xxhash64("fingerprint"), F.col("parts")).cast("int")
    met = F.transform(F.sequence(F.lit(0), F.col("parts") - 1),
                      lambda other: F.struct(F.least(own, other).alias("p"), F.greatest(own, other).alias("q")))
    dealt = (keyed.join(broadcast_if_small(full, 1_000_000), ["mask", "value"], "left")
             .withColumn("parts", F.coalesce("parts", F.lit(1))).withColumn("met", F.explode(met))
             .select("mask", "value", "met.p", "met.q", "fingerprint"))
    keys = ["mask", "value", "p", "q"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def links(held: list[np.ndarray]) -> pa.RecordBatch:
            values = np.concatenate(held)
            root = close_groups(values.view(np.uint64), radius)
            linked = root != np.arange(len(values))
            return pa.RecordBatch.from_arrays([pa.array(values[linked]), pa.array(values[root[linked]])], ["a", "b"])

        held, last = [], None
        for batch in batches:
            if not batch.num_rows:
                continue
            columns = [c.to_numpy(zero_copy_only=False) for c in batch.columns]
            new = np.zeros(batch.num_rows - 1, bool)
            for c in columns[:4]:
                new |= c[1:] != c[:-1]
            cuts = [0, *(np.flatnonzero(new) + 1).tolist(), batch.num_rows]
            for i, j in zip(cuts, cuts[1:]):
                key = tuple(c[i] for c in columns[:4])
                if held and key != last:
                    if sum(map(len, held)) > 1:
                        yield links(held)
                    held = []
                held.append(columns[4][i:j])
                last = key
        if sum(map(len, held)) > 1:
            yield links(held)

    return dealt.repartition(*keys).sortWithinPartitions(*keys).mapInArrow(run, "a long, b long")


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words_per_shingle: int = 4,
                    max_bits: int = 4) -> DataFrame:
    """One row per document: ``doc_id, fingerprint`` (16 hex digits) and ``component_id``.

    ``component_id`` is the smallest identifier that is reachable over links of
    at most ``max_bits`` differing bits, the document's own included. Texts
    without words, null ones too, have the fingerprint zero and link like any
    other. Rows may repeat; null identifiers never name a group unless it has no
    other. Extra columns are ignored, and an empty table gives no rows.
    """
    shared_dir(docs.sparkSession)
    # Hashing every text is the costly step: its result, 16 bytes a row, is stored once.
    marked = fingerprints(docs, id_col, text_col, words_per_shingle).checkpoint()
    prints = marked.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")).checkpoint()
    groups = connected_components(close_links(prints, max_bits), "a", "b")
    placed = (prints.join(groups, prints["fingerprint"] == groups["node"], "left")
              .select("fingerprint", "first_id", F.coalesce("component", "fingerprint").alias("component")))
    lowest = placed.groupBy("component").agg(F.min("first_id").alias("component_id"))
    # The complement makes both sides shuffle anew, so adaptive execution can split a very large component.
    lowest = lowest.select(F.bitwise_not("component").alias("key"), "component_id")
    named = (placed.withColumn("key", F.bitwise_not("component")).join(lowest, "key")
             .select(F.col("fingerprint").alias("print"), "component_id"))
    return (marked.join(named, marked["fingerprint"] == named["print"])
            .select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"))


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words_per_shingle: int = 4,
                         max_bits: int = 4) -> DataFrame:
    """``docs`` with one document of each group of near duplicates, that with the smallest identifier.

    Rows without an identifier stay.
    """
    found = near_duplicates(docs, id_col, text_col, words_per_shingle, max_bits)
    return without_keys(docs, found.where("doc_id <> component_id").select(F.col("doc_id").alias(id_col)), id_col)
