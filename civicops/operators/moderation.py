"""Content moderation: routing with a user-supplied scorer, and a score learned from past audits.

Routing calls the scorer on Arrow batches (an iterator pandas UDF); every
other step is native. The learned score is a multinomial naive Bayes model
trained and applied with joins and aggregates, so it scales with the corpus.
"""

from __future__ import annotations

import math
import re
import sys
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from civicops.functions.status import DEFAULT_THRESHOLD
from civicops.session import shared_dir

# Scorer helpers run inside Python workers; ship them by value so executors
# do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

Scorer = Callable[[pd.Series], pd.DataFrame]
VERDICT = T.StructType([
    T.StructField("score", T.IntegerType()),
    T.StructField("label", T.StringType()),
    T.StructField("suggestion", T.StringType()),
])


def keyword_scorer(words: Sequence[str], hit_score: int = 100, review_score: int = 60) -> Scorer:
    """A simple scorer: full score when any word occurs twice or more, review on one hit."""
    patterns = [re.escape(w.lower()) for w in words]

    def score(texts: pd.Series) -> pd.DataFrame:
        t = texts.fillna("").str.lower()
        hits = sum((t.str.count(p) for p in patterns), pd.Series(0, index=t.index))
        level = np.minimum(hits.to_numpy(), 2)
        return pd.DataFrame({"score": np.array([0, review_score, hit_score], "int32")[level],
                             "label": np.array(["clean", "keyword", "keyword"], object)[level],
                             "suggestion": np.array(["pass", "review", "block"], object)[level]})

    return score


def _scorer_udf(scorer: Scorer):
    @F.pandas_udf(VERDICT)
    def run(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            yield scorer(texts)
    return run


def moderate(df: DataFrame, text_col: str, scorer: Scorer | None, enabled: bool = True,
             staff: Column | None = None, draft: Column | None = None,
             threshold: int = DEFAULT_THRESHOLD) -> DataFrame:
    """Add ``audit_score``, ``audit_label`` and ``route`` (auto, manual or not_scored).

    Disabled detection gives score 0 and ``detection_off``; without a scorer,
    ``no_plugin`` with 0 for staff and 100 otherwise. Those cases and a
    ``review`` suggestion go to manual audit; the rest are audited
    automatically (``flagged`` when the score reaches the threshold). Drafts
    are not scored.
    """
    is_draft = F.coalesce(draft, F.lit(False)) if draft is not None else F.lit(False)
    is_staff = F.coalesce(staff, F.lit(False)) if staff is not None else F.lit(False)
    if not enabled:
        verdict = F.struct(F.lit(0).alias("score"), F.lit("detection_off").alias("label"), F.lit("review").alias("suggestion"))
    elif scorer is None:
        verdict = F.struct(F.when(is_staff, 0).otherwise(100).alias("score"), F.lit("no_plugin").alias("label"),
                           F.lit("review").alias("suggestion"))
    else:
        verdict = _scorer_udf(scorer)(F.col(text_col))
    out = df.withColumn("_v", F.when(~is_draft, verdict))
    route = (F.when(is_draft, "not_scored").when(F.col("_v.suggestion") == "review", "manual").otherwise("auto"))
    return (out.withColumn("audit_score", F.col("_v.score")).withColumn("audit_label", F.col("_v.label"))
            .withColumn("route", route)
            .withColumn("flagged", F.when(F.col("route") == "auto", F.col("audit_score") >= threshold))
            .drop("_v"))


TOKEN = r"\p{IsHan}|[\p{L}\p{N}]+"


#: Tokens are hashed into this many weights, so that the weights always fit a broadcast.
BUCKETS = 1 << 18


def token_buckets(text: Column) -> Column:
    """The weight that each lower-cased word of a text adds; each Han character is its own word."""
    words = F.regexp_extract_all(F.lower(text), F.lit(TOKEN), 0)
    return F.transform(words, lambda w: F.pmod(F.xxhash64(w), F.lit(BUCKETS)))


def train_naive_bayes(docs: DataFrame, text_col: str, label_col: str, alpha: float = 1.0) -> tuple[DataFrame, float]:
    """Multinomial naive Bayes: ``(weights(bucket, llr), log_prior_ratio)``.

    ``llr`` is the log-likelihood ratio of a bucket's tokens for the positive class
    with add-``alpha`` smoothing. Rows without a label or text add nothing.
    """
    shared_dir(docs.sparkSession)  # the checkpoint below needs the shared folder
    y = F.col(label_col).cast("int")
    counts = (docs.select(y.alias("y"), F.explode(token_buckets(F.col(text_col))).alias("bucket")).groupBy("bucket")
              .agg(F.count_if(F.col("y") == 1).alias("pos"), F.count_if(F.col("y") == 0).alias("neg")).checkpoint())
    # Sums of tokens and documents per class come back to the driver.
    seen = counts.agg(F.sum("pos").alias("pos"), F.sum("neg").alias("neg"), F.count(F.lit(1)).alias("buckets")).first()
    classes = docs.agg(F.count_if(y == 1).alias("pos"), F.count_if(y == 0).alias("neg")).first()

    def log_share(side: str) -> Column:
        return F.log((F.col(side) + alpha) / ((seen[side] or 0) + alpha * max(seen["buckets"], 1)))

    weights = counts.select("bucket", (log_share("pos") - log_share("neg")).alias("llr"))
    return weights, math.log((classes["pos"] + 1) / (classes["neg"] + 1))


def apply_naive_bayes(items: DataFrame, id_cols: Sequence[str], text_col: str, weights: DataFrame, log_prior: float) -> DataFrame:
    """Score items: ``score`` is the positive-class probability scaled to 0-100.

    An item without words gets the score of the prior alone. The sums combine before the shuffle.
    """
    found = items.select(*id_cols, F.explode_outer(token_buckets(F.col(text_col))).alias("bucket")).join(
        F.broadcast(weights), "bucket", "left")
    logit = F.lit(log_prior) + F.coalesce(F.sum("llr"), F.lit(0.0))
    prob = 1 / (1 + F.exp(-F.greatest(F.least(logit, F.lit(700.0)), F.lit(-700.0))))
    return found.groupBy(*id_cols).agg((prob * 100).alias("score"))
