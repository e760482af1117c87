"""Moderation routing rules and the learned score's held-out accuracy."""

from __future__ import annotations

import random

import pandas as pd
from pyspark.sql import functions as F

from civicops.operators import moderation as MOD
from civicops.plans.moderation import audited_texts


def test_routing_rules(spark):
    # Made-up items: a clean text, a review hit, a blocked text, a draft and a staff author.
    rows = [("a", "hello there", False, False), ("b", "a casino night", False, False),
            ("c", "casino casino", False, False), ("d", "casino casino", False, True), ("e", "hi", True, False)]
    df = spark.createDataFrame(rows, "id string, text string, staff boolean, draft boolean")
    scorer = MOD.keyword_scorer(["casino"])
    got = {r["id"]: (r["audit_score"], r["route"], r["flagged"]) for r in
           MOD.moderate(df, "text", scorer, staff=F.col("staff"), draft=F.col("draft")).collect()}
    assert got == {"a": (0, "auto", False), "b": (60, "manual", None), "c": (100, "auto", True),
                   "d": (None, "not_scored", None), "e": (0, "auto", False)}
    off = {r["id"]: (r["audit_score"], r["audit_label"], r["route"]) for r in
           MOD.moderate(df, "text", scorer, enabled=False).collect()}
    assert off["c"] == (0, "detection_off", "manual")
    none = {r["id"]: (r["audit_score"], r["audit_label"]) for r in
            MOD.moderate(df, "text", None, staff=F.col("staff")).collect()}
    assert none["a"] == (100, "no_plugin") and none["e"] == (0, "no_plugin")


def test_learned_score_beats_majority_on_held_out_items(spark):
    # Made-up corpus: flagged texts usually carry one of a few marker words.
    rng = random.Random(7)
    words = [f"w{i}" for i in range(300)]
    markers = ["spamword", "scamword", "垃圾"]
    rows = []
    for i in range(3000):
        y = 1 if rng.random() < 0.2 else 0
        text = [rng.choice(words) for _ in range(rng.randint(5, 30))]
        if y and rng.random() < 0.9:
            text.insert(rng.randint(0, len(text)), rng.choice(markers))
        rows.append((str(i), " ".join(text), y))
    df = spark.createDataFrame(rows, "item_id string, text string, y int")
    fold = F.abs(F.hash("item_id")) % 5
    train, test = df.where(fold != 0), df.where(fold == 0)
    weights, prior = MOD.train_naive_bayes(train, "text", "y")
    scored = MOD.apply_naive_bayes(test, ["item_id"], "text", weights, prior).join(test, "item_id")
    r = scored.agg(F.avg(((F.col("score") >= 50).cast("int") == F.col("y")).cast("double")).alias("acc"),
                   F.avg("y").alias("pos")).first()
    assert r["acc"] > max(r["pos"], 1 - r["pos"]) + 0.05


def test_learned_score_agrees_with_held_out_decisions(spark, sf001):
    texts = audited_texts(spark, sf001).where("violation IS NOT NULL").withColumn("y", F.col("violation").cast("int"))
    held_out = F.crc32("item_id") % 5 == 0
    weights, prior = MOD.train_naive_bayes(texts.where(~held_out), "text", "y")
    scored = MOD.apply_naive_bayes(texts.where(held_out), ["item_id", "y"], "text", weights, prior)
    r = scored.agg(F.avg(((F.col("score") >= 50).cast("int") == F.col("y")).cast("double")).alias("right"), F.avg("y").alias("share")).first()
    assert r["right"] > max(r["share"], 1 - r["share"]) + 0.05


def test_scorer_reads_words_literally():
    found = MOD.keyword_scorer(["a.b"])(pd.Series(["axb axb", "A.B", None, "a.b a.b"]))
    assert found["score"].tolist() == [0, 60, 0, 100] and found["suggestion"].tolist() == ["pass", "review", "pass", "block"]
