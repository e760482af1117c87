"""Search and word operators against brute-force versions on small made-up rows."""

from __future__ import annotations

import math
import os
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pytest
from pyspark.sql import functions as F

from civicops.llm import lexical_search, spelling, vector_search

WORDS = "amber birch cedar delta ember fjord grove heron inlet jetty knoll larch maple north ocean prairie quartz ridge".split()


def prose(seed: int, words: int = 60) -> str:
    return " ".join(WORDS[i] for i in np.random.default_rng(seed).integers(0, len(WORDS), words) ** 2 % len(WORDS))


# --- ranked lexical search ---


def split_terms(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda c: c[0].lower(), text or ""))


def ranked(docs, items, top):
    held = [(i, Counter(split_terms(t))) for i, t in docs]
    n_docs, total = sum(bool(c) for _, c in held), sum(sum(c.values()) for _, c in held)
    df = Counter(t for _, c in held for t in c)
    rows = []
    for item, text in items:
        scores = []
        for i, c in held:
            m = 50 + 50 * sum(c.values()) * n_docs // max(total, 1)
            score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 20 * m))
                        for t in set(split_terms(text)) if c[t])
            if score and i is not None:
                scores.append((-score, i))
        rows += [(item, rank, i, -s) for rank, (s, i) in enumerate(sorted(scores)[:top], 1)]
    return sorted(rows, key=str)


DOCS = [(i, prose(i, 5 + i * 7 % 90)) for i in range(300)] + [
    (400 + i, "Amber FJORD, ember!") for i in range(70)] + [  # many equal texts, so ties at the last rank
    (900, None), (901, ""), (902, " .,\x7f\n"), (903, "Ünïcode amber-ÉTÉ 7up"), (904, prose(1, 20_000)), (5, prose(5)), (5, prose(5)), (None, "amber quartz")]
ITEMS = [(1, "amber ember Ember"), (2, "quartz"), (3, prose(7, 12)), (4, None), (5, "!"), (6, "absent"), (7, "ünïcode Ünïcode éTÉ 7UP"),
         (None, "ridge fjord")]


@pytest.mark.parametrize("chunk", [100_000, 64])
def test_search(spark, monkeypatch, chunk):
    monkeypatch.setattr(lexical_search, "CHUNK_DOCS", chunk)
    docs = spark.createDataFrame([(i, t, 9, "x", 0) for i, t in DOCS], "doc_id long, text string, n int, terms string, m int").repartition(3)
    items = spark.createDataFrame([(i, t, 5) for i, t in ITEMS], "item_id long, text string, part int")
    found = lexical_search.search(docs, items, top=20)
    assert found.columns == ["item_id", "rank", "doc_id", "score"]
    assert sorted(map(tuple, found.collect()), key=str) == ranked(DOCS, ITEMS, 20)


def test_search_in_passes(spark, monkeypatch):
    monkeypatch.setattr(lexical_search, "PASS_BYTES", 30)
    docs = spark.createDataFrame(DOCS, "doc_id long, text string")
    found = lexical_search.search(docs, spark.createDataFrame(ITEMS + ITEMS[:1], "item_id long, text string"), top=3)
    assert sorted(map(tuple, found.collect()), key=str) == ranked(DOCS, ITEMS + ITEMS[:1], 3)


def test_search_empty(spark):
    docs, items = spark.createDataFrame(DOCS, "doc_id long, text string"), spark.createDataFrame(ITEMS, "item_id long, text string")
    assert lexical_search.search(docs.limit(0), items).isEmpty()
    assert lexical_search.search(docs, items.limit(0)).isEmpty()


def test_low_strata_are_not_visited():
    """Once the last rank is taken by better scores, a stratum with a low bound is left out."""
    import pyarrow as pa

    part = pa.table({"doc_id": [1, 2, 3], "m": [50, 50, 4000], "terms": pa.array([[0], [0], [0]], pa.list_(pa.int32())),
                     "tfs": pa.array([[3], [1], [1]], pa.list_(pa.int32()))})
    strata = lexical_search.Strata(part, np.array([700]))
    strata.ids = np.array([1, 2, -1])  # would win a tie if it were looked at
    scores, docs = strata.visit(np.array([0]), (np.empty(0), np.empty(0, np.int64)), 2)
    assert docs.tolist() == [1, 2] and scores[0] == 700 * (3 * 10**9 // 4000)


# --- spelling variants ---


def one_edit(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(a) + 1 == len(b) and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def variants(counts: dict[str, int]):
    near = {w: [v for v in counts if one_edit(w, v)] for w in counts}
    form = {}
    for w in counts:
        best = min(near[w], key=lambda v: (-counts[v], v), default=None)
        form[w] = best if best is not None and counts[best] >= 10 * counts[w] else None
    rows = []
    for w, n in counts.items():
        root = w
        while form[root] is not None:
            root = form[root]
        rows.append((w, form[w], root, n, len(near[w]), counts.get(form[w])))
    return sorted(rows, key=str)


def made_up_words() -> dict[str, int]:
    rng = np.random.default_rng(3)
    words = {"".join(rng.choice(list("aeéñt"), rng.integers(6, 10))) for _ in range(900)}
    return {w: int(10 ** rng.uniform(0, 4)) for w in sorted(words)}


def test_spelling_variants(spark):
    counts = made_up_words() | {"abcdefg": 1, "abcdefgh": 12, "abcdefghi": 150, "abcdefghij": 2000, "tie": 1, "tia": 20, "tib": 20, "a" * 5000: 3, "a" * 5001: 40, "": 4, "b": 90}
    words = spark.createDataFrame([(w, n, "x", 1) for w, n in counts.items()] + [(None, 5, "x", 1)], "word string, n long, letters string, signature int")
    found = spelling.spelling_variants(words)
    assert found.columns == ["word", "form", "root", "n", "n_near", "form_n"]
    assert sorted(map(tuple, found.collect()), key=str) == variants(counts)
    assert spelling.spelling_variants(words.limit(0)).isEmpty()


def test_word_runs_and_counts(spark):
    texts = [None, "", "123", "Straße-ÉTÉ, été×÷x Kelvin İzmir", "ABCdefg abcdefg\nABCDEFG", "ab" * 9000 + " abcdefg"]
    docs = spark.createDataFrame([(t,) for t in texts], "text string")
    words = docs.select(F.explode(spelling.word_runs(F.col("text"))).alias("word")).where("word <> ''")
    expected = Counter(re.sub("[A-Z]", lambda c: c[0].lower(), w) for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", t or ""))
    assert Counter(r["word"] for r in words.collect()) == expected
    assert [tuple(r) for r in spelling.word_counts(words).collect()] == [("abcdefg", 4)]


# --- nearest vectors ---


def brute_nearest(ids, vectors, top):
    result = {}
    for i in np.flatnonzero(ids % 20 == 0):
        score = (vectors * vectors[i]).sum(axis=1)
        rows = [j for j in np.lexsort((ids, -score)) if j != i][:top]
        result[int(ids[i])] = [(int(ids[j]), float(score[j])) for j in rows]
    return result


def search_result(found):
    rows = defaultdict(list)
    for r in sorted(found.collect(), key=lambda r: (r["query_id"], r["rank"])):
        rows[r["query_id"]].append((r["vec_id"], r["score"]))
        assert r["rank"] == len(rows[r["query_id"]])
    return rows


def test_byte_index_finds_every_code_within_a_radius():
    codes = np.random.default_rng(0).integers(0, 256, (3000, 8), np.uint8)
    codes[:40] = codes[0]
    codes[:8, :] ^= np.eye(8, dtype=np.uint8)
    index = vector_search.ByteIndex(codes)
    for radius in (0, 1, 7, 8, 9, 20, 27, 64):
        for code in codes[:12]:
            bits = np.unpackbits(codes ^ code, axis=1).sum(axis=1)
            assert index.within(code, radius).tolist() == np.flatnonzero(bits <= radius).tolist()


def test_quick_sums_lose_no_near_vector():
    rng = np.random.default_rng(4)
    for kind, scale in ((np.float32, 1), (np.float32, 1e-20), (np.float32, 1e25), (np.float64, 1e-9), (np.int32, 40_000)):
        vectors = (scale * rng.normal(size=(3000, 24))).astype(kind)
        vectors[500:560] = vectors[500]  # equal vectors, so ties
        ids, query = rng.permutation(3000), vectors[500].astype(float)
        with np.errstate(all="ignore"):
            rows, score = vector_search.nearest(vectors, ids, query, 20, vector_search.longest(vectors))
        exact = (vectors.astype(float) * query).sum(axis=1)
        expected = np.lexsort((ids, -exact))[:20]
        assert rows.tolist() == expected.tolist() and score.tolist() == exact[expected].tolist()
    assert len(vector_search.leading(vectors, rng.normal(size=24), 20, vector_search.longest(vectors))) < 40


def test_an_index_in_blocks_finds_the_same(monkeypatch):
    rng = np.random.default_rng(5)
    vectors = rng.normal(size=(700, 16)).astype(np.float32)
    vectors[90:300] = vectors[90]
    codes = vector_search.learn_codes(vectors.astype(float)).encode(vectors)
    index = pa.table({"row": np.arange(700), "vec_id": np.arange(700) // 2, "vector": list(vectors), "code": [c.tobytes() for c in codes]})
    queries = index.take([0, 90, 91, 699])
    whole = vector_search._prober(5, 20)(index, queries)
    monkeypatch.setattr(vector_search, "BLOCK_ROWS", 64)
    assert vector_search._prober(5, 20)(index, queries).equals(whole)
    assert vector_search._prober(5, 20)(index.slice(0, 0), queries).num_rows == 0
    for query, number in ((0, 0), (1, 90)):
        near = np.flatnonzero((np.unpackbits(codes ^ codes[number], axis=1).sum(axis=1) <= 5) & (np.arange(700) != number))
        score = (vectors[near].astype(float) * vectors[number]).sum(axis=1)
        best = np.lexsort((near // 2, -score))[:20]
        found = whole.filter(pc.field("query") == number)
        assert found["vec_id"].to_pylist() == (near[best] // 2).tolist() and found["score"].to_pylist() == score[best].tolist()


def test_nearest_vectors(spark, monkeypatch):
    monkeypatch.setattr(vector_search, "SMALL_SHARD", 500)
    monkeypatch.setattr(vector_search, "GROUP_QUERIES", 40)
    rng = np.random.default_rng(1)
    centres = rng.normal(size=(12, 24))
    vectors = (centres[rng.integers(0, 12, 2000)] + 0.5 * rng.normal(size=(2000, 24))).astype(np.float32)
    vectors[100:160] = vectors[100]  # equal vectors, so ties
    rows = [(i, v.tolist(), 1, "x") for i, v in enumerate(vectors)] + [  # none of these takes part
        (5000, None, 1, "x"), (5020, [0.0] * 24, 1, "x"), (5040, [math.nan] * 24, 1, "x"), (5060, [None] + [9.0] * 23, 1, "x"),
        (5080, [math.inf] * 24, 1, "x"), (5100, [9.0] * 3, 1, "x"), (5120, [], 1, "x"), (None, [9.0] * 24, 1, "x")]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>, row int, code string").repartition(4)
    found = search_result(vector_search.nearest_vectors(table, F.col("vec_id") % 20 == 0))
    expected = brute_nearest(np.arange(2000), vectors.astype(float), 20)
    assert found.keys() == expected.keys() and all(len(r) == 20 for r in found.values())
    hits = sum(len(set(found[q]) & set(expected[q])) for q in expected)
    assert hits >= 0.95 * 20 * len(expected)
    assert found[100] == expected[100]


def test_nearest_vectors_widen_the_search(spark):
    """A vector far from all others still gets its full number of neighbours."""
    rng = np.random.default_rng(2)
    vectors = np.concatenate([rng.normal(size=(1, 16)) * -9, 5 + 0.01 * rng.normal(size=(300, 16))])
    table = spark.createDataFrame([(i * 10, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>")
    found = search_result(vector_search.nearest_vectors(table, F.col("vec_id") % 20 == 0, recall=0.5))
    assert len(found) == 151 and all(len(r) == 20 for r in found.values())


def test_few_vectors(spark):
    table = spark.createDataFrame([(0, [1.0, 0.0]), (1, [0.5, 1.0]), (1, [0.5, 1.0]), (20, [-1.0, 2.0])], "vec_id long, embedding array<double>")
    search = lambda t: search_result(vector_search.nearest_vectors(t, F.col("vec_id") % 20 == 0))
    assert search(table) == {0: [(1, 0.5), (1, 0.5), (20, -1.0)], 20: [(1, 1.5), (1, 1.5), (0, -1.0)]}
    assert search(table.where("vec_id = 0")) == search(table.limit(0)) == {}


def test_stored_embeddings(spark, sf001):
    table = spark.read.parquet(os.path.join(sf001, "embeddings.parquet"))
    found = search_result(vector_search.nearest_vectors(table, F.col("vec_id") % 20 == 0))
    rows = table.select("vec_id", "embedding").toArrow()
    expected = brute_nearest(rows["vec_id"].to_numpy(), vector_search.matrix(rows["embedding"]), 20)
    assert found.keys() == expected.keys()
    assert sum(len({i for i, _ in found[q]} & {i for i, _ in expected[q]}) for q in expected) >= 0.9 * 20 * len(expected)
