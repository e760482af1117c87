"""Document operators against brute-force versions on small made-up rows."""

from __future__ import annotations

import hashlib
import os
import re
import zlib
from collections import defaultdict

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from civicops.llm import decontaminate, exact_dedup, jobs, language_id, packing, secrets, simhash, toxicity

SCHEMA = "doc_id long, text string, lang string, norm string, sha int, fingerprint string, kept boolean"
WORDS = "amber birch cedar delta ember fjord grove heron inlet jetty knoll larch maple north ocean prairie quartz ridge".split()


def prose(seed: int, words: int = 60) -> str:
    return " ".join(WORDS[i] for i in np.random.default_rng(seed).integers(0, len(WORDS), words))


def table(spark, texts, langs=None):
    """Documents with extra columns whose names also occur inside the operators."""
    rows = [(i, t, (langs or {}).get(i), "x", 1, "y", None) for i, t in texts]
    return spark.createDataFrame(rows, SCHEMA)


ODD = [(1, None), (2, ""), (3, " \t\n"), (4, "word"), (5, "word"), (5, "word"), (None, "word"), (None, None), (6, prose(1, 9000)),
       (7, "é\U0001f600 zwölf"), (8, prose(2)), (9, prose(2).replace(" ", "\n", 1))]


def normal(text):
    return re.sub(r"[\x20\x09-\x0D]+", " ", text or "")


def test_exact_duplicates(spark):
    texts = ODD + [(100 + i, "the same") for i in range(150)]  # a text that holds most rows
    found = exact_dedup.exact_duplicates(table(spark, texts)).collect()
    groups = defaultdict(list)
    for i, t in texts:
        groups[normal(t)].append(i)
    assert len(found) == len(texts)
    ids = {i: normal(t) for i, t in texts if i is not None}
    for r in (r for r in found if r["doc_id"] is not None):
        group = groups[ids[r["doc_id"]]]
        assert (r["keep_id"], r["group_size"]) == (min(i for i in group if i is not None), len(group))
    kept = [r["text_sha256"] for r in found if r["kept"]]
    assert len(kept) == len(set(kept)) == len(groups)


def test_drop_exact_duplicates_keeps_columns(spark):
    docs = table(spark, ODD)
    left = exact_dedup.drop_exact_duplicates(docs)
    assert left.schema == docs.schema
    assert sorted(r["doc_id"] for r in left.collect()) == [1, 3, 4, 6, 7, 8]


def plain_fingerprint(text):
    words = [w for w in re.split(r"[\x20\x09-\x0D]+", "".join(c.lower() if c.isascii() else c for c in text or "")) if w]
    if not words:
        return 0
    hashes = [xxhash.xxh64(" ".join(words[i:i + 4]).encode(), 42).intdigest() for i in range(max(len(words) - 3, 1))]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_near_duplicates(spark):
    texts = ODD + [(20 + i, " ".join([*prose(3, 400).split()[:-1], w])) for i, w in enumerate(WORDS)]
    found = simhash.near_duplicates(table(spark, texts)).collect()
    prints = {i: plain_fingerprint(t) for i, t in texts if i is not None}
    group = {i: i for i in prints}
    for _ in prints:
        group = {i: min(group[j] for j in prints if (prints[i] ^ prints[j]).bit_count() <= 4) for i in prints}
    assert len(found) == len(texts)
    for r in (r for r in found if r["doc_id"] is not None):
        assert (r["fingerprint"], r["component_id"]) == (f"{prints[r['doc_id']]:016x}", group[r["doc_id"]])
    left = simhash.drop_near_duplicates(table(spark, [t for t in texts if t[0] is not None]).distinct())
    assert sorted(r["doc_id"] for r in left.collect()) == sorted(set(group.values()))


@pytest.mark.parametrize("radius", [2, 4])
def test_trees_find_all_links(radius):
    random = np.random.default_rng(radius)
    seeds = random.integers(0, 1 << 63, 40, dtype=np.uint64)
    flips = np.uint64(1) << random.integers(0, 64, (1500, 3), dtype=np.uint64)
    prints = np.unique(seeds[random.integers(0, 40, 1500)] ^ flips[:, 0] ^ flips[:, 1] ^ flips[:, 2])
    near = np.bitwise_count(prints[:, None] ^ prints) <= radius
    expected = np.arange(len(prints))
    while True:
        lower = np.where(near, expected, len(prints)).min(axis=1)
        if (lower == expected).all():
            break
        expected = lower
    assert (simhash.close_groups(prints, radius) == expected).all()


@pytest.mark.parametrize("count", [1, 256, 257, 10_000, 3_000_000, 10**9, 10**12])
def test_close_fingerprints_share_a_shard(count):
    random = np.random.default_rng(count % 97)
    masks = simhash.shard_masks(count, 4)
    assert all(count / 2 ** m.bit_count() <= simhash.SHARD_MEAN for m in masks) or len(masks) > 50
    for _ in range(300):
        a = int(random.integers(0, 1 << 64, dtype=np.uint64))
        b = a ^ sum(1 << int(i) for i in random.choice(64, 4, replace=False))
        assert any(a & m == b & m for m in masks)


def test_stored_documents_grow_trees(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.1/documents.parquet")
    found = simhash.fingerprints(docs).select("fingerprint").distinct().toPandas()["fingerprint"].to_numpy().view(np.uint64)
    masks, inner = simhash.shard_masks(len(found), 4), 0
    for mask in masks:
        _, shard = np.unique(found & np.uint64(mask), return_inverse=True)
        for i in range(shard.max() + 1):
            prints = found[shard == i]
            tree = simhash.grow(prints, np.arange(len(prints)))
            inner += not isinstance(tree, np.ndarray) and any(not isinstance(t, np.ndarray) for t in tree[1].values())
    assert inner > 0.9 * sum(len(np.unique(found & np.uint64(m))) for m in masks)


def test_crowded_shards_are_divided(spark, monkeypatch):
    monkeypatch.setattr(simhash, "SHARD_MAX", 16)
    prints = [sum(1 << b for b in (i % 20, 20 + i % 19, 40 + i % 23)) for i in range(120)]
    rows = spark.createDataFrame([(p,) for p in sorted(set(prints))], "fingerprint long")
    found = {(r["a"], r["b"]) for r in simhash.close_links(rows, 2).collect()}
    reached = {p: p for p in set(prints)}
    for _ in reached:
        for a, b in found:
            reached[a] = reached[b] = min(reached[a], reached[b])
    expected = {p: p for p in set(prints)}
    for _ in expected:
        expected = {p: min(expected[q] for q in expected if (p ^ q).bit_count() <= 2) for p in expected}
    assert reached == expected


def edits(item, text):
    """Fewest edits between ``item`` and any part of ``text``, by the plain table."""
    row = [0] * (len(text) + 1)
    for i, c in enumerate(item, 1):
        above, row = row, [i]
        for j, d in enumerate(text, 1):
            row.append(min(above[j - 1] + (c != d), above[j] + 1, row[-1] + 1))
    return min(row)


def test_benchmark_matches(spark):
    item = prose(5, 25)
    changed = item[:40] + "q" + item[42:90] + item[91:]
    texts = ODD + [(20, f"{prose(6)}\n{item.upper()} {prose(7)}"), (21, changed), (22, item[:len(item) // 2]), (23, prose(8, 500))]
    items = [(1, item), (1, item), (2, None), (3, "word"), (4, ""), (5, prose(8, 500)[300:420])]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    found = decontaminate.benchmark_matches(table(spark, texts), benchmark).collect()
    expected = {(d, i, e) for d, t in texts for i, b in set(items) if t and b and len(b) >= 20
                and (e := edits(decontaminate.plain(b), decontaminate.plain(t))) <= int(len(b) * 0.1)}
    assert {(r["doc_id"], r["item_id"], r["edits"]) for r in found} == expected
    assert len(found) == len(expected) and {r["doc_id"] for r in found} == {20, 21, 23}
    left = decontaminate.drop_contaminated(table(spark, texts), benchmark)
    assert left.count() == len(texts) - 3
    assert decontaminate.benchmark_matches(table(spark, texts), benchmark.limit(0)).count() == 0


def test_copies_with_a_tenth_of_edits_are_found(spark):
    # Copies are corrupted on purpose: a tenth of the characters is replaced, dropped or doubled.
    random = np.random.default_rng(3)
    items, texts = [], []
    for i in range(150):
        item = prose(1000 + i, int(random.integers(4, 45)))
        copy = list(item)
        for at in random.choice(len(item), int(len(item) * 0.1), replace=False):
            copy[at] = ("", "#", f"{copy[at]}#")[random.integers(3)]
        items.append((i, item))
        texts.append((i, f"{prose(i)} {''.join(copy)} {prose(i + 500)}"))
    found = decontaminate.benchmark_matches(table(spark, texts), spark.createDataFrame(items, "item_id long, text string")).collect()
    same = {r["doc_id"]: r["edits"] for r in found if r["doc_id"] == r["item_id"]}
    assert same == {i: edits(item, text) for (i, item), (_, text) in zip(items, texts) if len(item) >= 20}


def test_best_match_is_the_edit_distance():
    random = np.random.default_rng(0)
    for _ in range(60):
        item, text = ("".join(random.choice(list("abc"), n)) for n in random.integers(1, 30, 2))
        assert decontaminate.best_match(decontaminate.letter_bits(item), len(item), text)[0] == edits(item, text)


def test_languages(spark):
    # Two made-up languages with letters and word forms of their own.
    texts = {i: " ".join(np.random.default_rng(i).choice(["the", "sheep", "thing", "wash"] if i % 2 else ["der", "schaf", "ding", "über"], 30))
             for i in range(20, 220)}
    langs = {i: "aa" if i % 2 else "bb" for i in texts}
    docs = table(spark, [*ODD, *texts.items(), (300, "12 - 34")], langs)
    model = language_id.learn_languages(docs)
    found = {r["doc_id"]: r for r in language_id.predict_languages(docs, model).collect()}
    assert all(found[i]["lang_pred"] == langs[i] and 0.5 < found[i]["score"] <= 1 for i in texts)
    assert all(found[i]["lang_pred"] == "und" and found[i]["score"] == 0 for i in (1, 2, 3, 300))
    assert all(r["held_out"] == (zlib.crc32(str(i).encode()) % 5 == 0) for i, r in found.items() if i is not None)
    unlabelled = language_id.learn_languages(table(spark, ODD))
    assert {r["lang_pred"] for r in language_id.predict_languages(docs, unlabelled).collect()} == {"und"}


def test_many_languages(spark):
    # Made-up languages with letters of their own, and stray labels of one document each.
    def text(language, seed):
        letters = [chr(0x4E00 + 8 * language + k) for k in range(8)]
        return " ".join("".join(letters[(w + k) % 8] for k in range(5)) for w in np.random.default_rng(seed).integers(0, 8, 20))

    texts = {i: text(i % 150, i) for i in range(1500)}
    langs = {i: f"l{i % 150}" for i in texts} | {2000 + i: f"stray{i}" for i in range(300)}
    docs = table(spark, [*texts.items(), *((2000 + i, prose(i, 5)) for i in range(300))], langs)
    found = {r["doc_id"]: r["lang_pred"] for r in language_id.predict_languages(docs, language_id.learn_languages(docs)).collect()}
    assert all(found[i] == langs[i] for i in texts) and len(found) == 1800


def test_secrets_are_scanned_once(spark, scratch_dir):
    # All credentials here are made up for the test.
    key = "AKIA" + "Q7" * 8
    texts = ODD + [(20, f"é API_KEY = 'abcd1234' and {key}"), (21, "token: short, secret=" + "0a" * 20), (22, "0A" * 20 + "0f" * 16)]
    found = {r["path"]: [tuple(s) for s in r["spans"]]
             for r in secrets.scan_versions(table(spark, texts), scratch_dir, "doc_id").collect()}
    assert found[20] == [(2, 0, 21), (27, 1, 47)]
    assert found[21] == [(14, 0, 61), (21, 2, 61)] and found[22] == [(40, 2, 72)]
    assert not any(found[i] for i in (None, 1, 2, 3, 4, 5))
    ledger = spark.read.parquet(scratch_dir)
    assert ledger.count() == len({t or "" for _, t in texts})
    again = secrets.scan_versions(table(spark, [*texts, (23, texts[-1][1]), (24, "new")]), scratch_dir, "doc_id")
    assert {r["path"]: len(r["spans"]) for r in again.collect()}[23] == 1
    assert spark.read.parquet(scratch_dir).count() == ledger.count() + 1


def test_packing_round_trip(spark):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokenizer = Tokenizer.from_file(path)
    texts = [t for t in ODD if t[0] not in (None, 5)] + [(20 + i, prose(i, 40 * i)) for i in range(60)] + [(90, "a b\x1cć d\x85e")]
    found = packing.pack(table(spark, texts), path, length=512).collect()
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in found:
        pieces[r["doc_id"]].append((r["start"], np.frombuffer(r["ids"], "<u2").tolist(), r["doc_tokens"]))
        sequences[r["sequence_id"]].append((r["offset"], len(r["ids"]) // 2))
    for i, text in texts:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        joined = []
        for start, piece, total in sorted(pieces[i]):
            assert start == len(joined) and total == len(ids)
            joined += piece
        assert joined == ids
    ends = []
    for parts in sequences.values():
        end = 0
        for offset, length in sorted(parts):
            assert offset == end
            end += length
        ends.append(end)
    assert max(ends) == 512 and sum(e < 512 for e in ends) <= 1
    row = jobs.packed(table(spark, [(1, prose(1))])).first()
    ids = np.array([*tokenizer.encode(prose(1), add_special_tokens=False).ids, 2], "<u4")
    assert (row["ids_crc32"], row["length"]) == (zlib.crc32(ids.tobytes()), len(ids))


def test_documents_without_identifier_are_packed_in_many_groups(spark, monkeypatch):
    monkeypatch.setattr(packing, "GROUP_BYTES", 4000)
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    found = packing.pack(table(spark, [(None, prose(i)) for i in range(200)]), path, length=512).collect()
    sizes = defaultdict(int)
    for r in found:
        sizes[r["sequence_id"] >> 32] += len(r["ids"]) // 2
    assert len(sizes) > 10 and max(sizes.values()) < sum(sizes.values()) / 4


def test_packing_places_on_the_best_level():
    assert packing.place([6, 4, 10, 7], 10) == [[(0, 0, 6), (1, 0, 4)], [(2, 0, 10)], [(3, 0, 7)]]
    for seed in range(20):
        sizes = np.random.default_rng(seed).integers(1, 65, 300).tolist()
        done = packing.place(sizes, 64)
        cut = defaultdict(int)
        for window in done:
            for item, _, size in window:
                cut[item] += size
        assert [cut[i] for i in range(300)] == sizes
        assert sum(sum(s for _, _, s in w) < 64 for w in done) <= 1


def test_severity_on_held_out_texts(spark):
    # Harsh words are made up; texts with more of them have the higher grade.
    harsh = ["grumblefool", "snarkwit", "blightbag"]
    texts = {i: f"{prose(i)} {' '.join([harsh[i % 3]] * 1)} {harsh[(i + 1) % 3] if i % 4 == 1 else ''}" if i % 4 < 2 else prose(i) for i in range(400)}
    grade = {i: {0: 1, 1: 2}.get(i % 4, 0) for i in texts}
    docs = table(spark, [(i + 1000, t) for i, t in texts.items()] + ODD)
    grades = spark.createDataFrame([(i + 1000, g) for i, g in grade.items() if i < 300], "doc_id long, grade int")
    found = {r["doc_id"]: r for r in toxicity.predict_severity(docs, toxicity.learn_severity(docs, grades)).collect()}
    fresh = [found[i + 1000] for i in range(300, 400)]
    assert np.mean([r["toxic"] == (grade[r["doc_id"] - 1000] > 0) for r in fresh]) > 0.95
    mean = [np.mean([r["severity"] for r in fresh if grade[r["doc_id"] - 1000] == g]) for g in range(3)]
    assert mean[0] < mean[1] < mean[2]
    assert all(found[i]["severity"] == 0 and not found[i]["toxic"] for i in (1, 2, 3))


def test_grades(spark):
    labels = spark.createDataFrame([(1, 1, 0), (2, 1, 1), (3, 0, 1), (4, None, 1), (5, 1, None), (None, 1, 1), (1, 1, 0)],
                                   "doc_id long, quality int, toxic int")
    assert sorted(map(tuple, toxicity.severity_grades(labels).collect())) == [(1, 0), (2, 1), (3, 2), (4, 1)]


def test_empty_tables(spark, scratch_dir):
    docs = table(spark, [])
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    benchmark = spark.createDataFrame([(1, prose(1))], "item_id long, text string")
    grades = spark.createDataFrame([], "doc_id long, grade int")
    assert exact_dedup.exact_duplicates(docs).count() == 0
    assert simhash.near_duplicates(docs).count() == 0
    assert decontaminate.benchmark_matches(docs, benchmark).count() == 0
    assert language_id.predict_languages(docs, language_id.learn_languages(docs)).count() == 0
    assert secrets.scan_versions(docs, scratch_dir, "doc_id").count() == 0
    assert packing.pack(docs, path).count() == 0
    assert toxicity.predict_severity(docs, toxicity.learn_severity(docs, grades)).count() == 0


def test_exact_duplicates_plan_is_native(spark):
    docs = table(spark, ODD).withColumn("text", F.col("text"))
    plan = exact_dedup.exact_duplicates(docs)._jdf.queryExecution().executedPlan().toString()
    assert "rangepartitioning" in plan and not re.search("Python|Arrow|Pandas", plan)


def test_texts_are_dealt_out_by_their_beginnings(spark):
    plan = exact_dedup.exact_duplicates(table(spark, ODD))._jdf.queryExecution().optimizedPlan().toString()
    assert re.search(r"regexp_replace\(coalesce\(substring\(text#\d+, 1, 512\)", plan)
    assert not re.search(r"Filter.*sha2", plan)  # would hash every text


def test_exact_duplicates_with_equal_beginnings(spark):
    # Made-up texts: some begin alike and end otherwise, others begin with much white space or hold only that.
    header, wide = prose(7, 80), " \n" * 700
    bodies = [f"{header} {i}" for i in range(90)] + [wide + header, "\t" + header, header, header.replace(" ", "  "), wide, " ", wide + "a", " a",
                                                     header[:256], header[:256] + " ", header[:255] + wide, header[:255] + " ", header[:255] + " b"]
    texts = list(enumerate(bodies + bodies[:40:3] + [bodies[5]] * 200))
    found = exact_dedup.exact_duplicates(table(spark, texts)).collect()
    groups = defaultdict(list)
    for i, t in texts:
        groups[normal(t)].append(i)
    expected = {i: (min(g), len(g), i == min(g)) for g in groups.values() for i in g}
    assert len(found) == len(texts)
    assert {r["doc_id"]: (r["keep_id"], r["group_size"], r["kept"]) for r in found} == expected
    assert all(r["text_sha256"] == hashlib.sha256(normal(texts[r["doc_id"]][1]).encode()).hexdigest() for r in found)


def test_toxicity_agrees_with_held_out_labels(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.1/documents.parquet")
    grades = toxicity.severity_grades(spark.read.parquet(f"{data_root}/sf0.1/labels.parquet"))
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    found = toxicity.predict_severity(docs.where(held_out), toxicity.learn_severity(docs, grades.where(~held_out)))
    r = found.drop("grade").join(grades, "doc_id").agg(
        F.expr("avg(int(toxic)) FILTER (WHERE grade > 0)").alias("caught"),
        F.expr("avg(int(toxic)) FILTER (WHERE grade = 0)").alias("false_alarms")).first()
    assert r["caught"] > 0.8 and r["false_alarms"] < 0.02
