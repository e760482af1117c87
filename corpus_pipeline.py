"""From raw documents to packed training sequences, in five stages.

Each stage takes ``(spark, docs, base_dir)`` and returns a DataFrame, which is
written as Parquet and read again as the next stage's ``docs``. All but the last
return documents with their columns unchanged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from civicops.llm import decontaminate, exact_dedup, jobs, language_id, simhash
from civicops.llm.common import without_keys
from civicops.session import run_dir


def known_language(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents in a language that can be told; texts without letters go."""
    found = language_id.predict_languages(docs, language_id.learn_languages(docs))
    return without_keys(docs, found.where(found["lang_pred"] == language_id.UNKNOWN).select("doc_id"), "doc_id")


def no_exact_copies(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Of documents with equal text, the one with the smallest identifier."""
    return exact_dedup.drop_exact_duplicates(docs)


def no_near_copies(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """One document of each group whose fingerprints are linked over at most four bits."""
    return simhash.drop_near_duplicates(docs)


def no_benchmark_items(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents that hold no item of the stored benchmark."""
    return decontaminate.drop_contaminated(docs, spark.read.parquet(f"{base_dir}/benchmark.parquet"))


def packed_sequences(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Where each piece of each remaining document lies in the training sequences."""
    return jobs.packed(docs)


STAGES = [
    ("known language", known_language),
    ("no exact copies", no_exact_copies),
    ("no near copies", no_near_copies),
    ("no benchmark items", no_benchmark_items),
    ("packed sequences", packed_sequences),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """Apply all stages to the stored documents; the results in between are written to the shared folder."""
    out = run_dir(spark, "corpus-pipeline")
    docs = spark.read.parquet(f"{base_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, base_dir).write.parquet(f"{out}/{number}")
        docs = spark.read.parquet(f"{out}/{number}")
    return docs
