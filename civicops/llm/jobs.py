"""Jobs that apply the text operators to stored tables: each takes ``(spark, base_dir)`` and returns a DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civicops.llm import (decontaminate, exact_dedup, language_id, lexical_search, licenses, packing, secrets, simhash, site_style, spelling,
                          toxicity, vector_search, warc)
from civicops.session import run_dir


def _table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{base_dir}/{name}.parquet")


def page_main_text(spark: SparkSession, base_dir: str) -> DataFrame:
    """Main text of every stored page."""
    return site_style.main_text(_table(spark, base_dir, "pages"))


def document_secrets(spark: SparkSession, base_dir: str, ledger_dir: str | None = None) -> DataFrame:
    """Counts and places of secrets in every document: ``kind:start:end``, comma-joined, and the hash of that list.

    With ``ledger_dir``, texts that an earlier run scanned are not scanned again.
    """
    found = secrets.scan_versions(_table(spark, base_dir, "documents"), ledger_dir or run_dir(spark, "secret-ledger"), "doc_id")
    kinds = [r.kind for r in secrets.RULES]

    def count(kind: int):
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long")

    listed = F.array_join(F.transform("spans", lambda s: F.concat_ws(
        ":", F.element_at(F.array(*map(F.lit, kinds)), s["kind"] + 1), s["start"].cast("string"), s["end"].cast("string"))), ",")
    return found.select(F.col("path").alias("doc_id"), *[count(i).alias(f"n_{k}") for i, k in enumerate(kinds)],
                        F.sha2(listed, 256).alias("base_sha256"), listed.alias("spans"))


def document_copies(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which documents are exact copies of another, white space aside."""
    return exact_dedup.exact_duplicates(_table(spark, base_dir, "documents"))


def document_licenses(files: DataFrame) -> DataFrame:
    """The licence of every file, its own or that of the nearest folder above it."""
    return licenses.file_licenses(files, keep=["doc_id"])


def document_near_copies(spark: SparkSession, base_dir: str) -> DataFrame:
    """Groups of documents whose fingerprints are linked over at most four differing bits."""
    return simhash.near_duplicates(_table(spark, base_dir, "documents"))


def page_archive(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write all pages as WARC archives, read these back and describe each capture's payload."""
    out_dir = out_dir or run_dir(spark, "page-archive")
    warc.write_archives(_table(spark, base_dir, "pages"), out_dir)
    captures = warc.assemble_captures(warc.read_records(spark, out_dir, keep_payload=False))
    page = F.regexp_extract("response.refers_to", r"urn:capture:[^:]*:(.*):response", 1)
    return captures.select(F.col("metadata")["captureId"].try_cast("long").alias("page_id"), "response.payload_bytes",
                           "response.payload_digest", "response.record_type", page.try_cast("long").alias("refers_to"))


def packed_documents(spark: SparkSession, base_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Where each piece of each document lies in training sequences of 4,096 tokens."""
    return packed(_table(spark, base_dir, "documents"), tokenizer_dir)


def packed(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """``packing.pack`` with the word vocabulary of ``tokenizer_dir`` (default: ``$TOKENIZER_DIR``), without the ids themselves."""
    return packing.pack(docs, os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")).drop("ids")


def document_toxicity(spark: SparkSession, base_dir: str) -> DataFrame:
    """The expected toxicity of every document, learned from the labelled ones."""
    docs = _table(spark, base_dir, "documents")
    model = toxicity.learn_severity(docs, toxicity.severity_grades(_table(spark, base_dir, "labels")))
    return toxicity.predict_severity(docs, model)


def document_languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """The language of every document, learned from four fifths of the labelled ones."""
    docs = _table(spark, base_dir, "documents")
    return language_id.predict_languages(docs, language_id.learn_languages(docs))


def benchmark_leaks(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every benchmark item that stands in a document, also when slightly edited."""
    return decontaminate.benchmark_matches(_table(spark, base_dir, "documents"), _table(spark, base_dir, "benchmark"))


def benchmark_search(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 50 documents that best match the words of each benchmark item."""
    return lexical_search.search(_table(spark, base_dir, "documents"), _table(spark, base_dir, "benchmark"))


def word_variants(words: DataFrame) -> DataFrame:
    """Which of the words with 7 letters or more that occur twice or more are variants of a ten times as frequent one.

    ``words`` has one row, ``word``, per occurrence.
    """
    return spelling.spelling_variants(spelling.word_counts(words))


def embedding_neighbours(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 20 nearest of all embeddings for every twentieth one."""
    return vector_search.nearest_vectors(_table(spark, base_dir, "embeddings"), F.col("vec_id") % 20 == 0)
