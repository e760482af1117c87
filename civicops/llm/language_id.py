"""Language identification with a Bloom filter that holds one bit per language.

Each position of the filter is a bit mask of languages. Reading the positions of
an n-gram and combining their masks gives all languages that contain it at once.
A text's n-grams are counted per language, the count is corrected for the
filter's false positives, and the language with the most n-grams wins.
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

from civicops.llm.common import slices

cloudpickle.register_pickle_by_value(sys.modules[__name__])

#: Characters per n-gram, positions per n-gram, and the languages that a mask can hold; more have several filters.
GRAM, HASHES, MASK_LANGUAGES = 4, 3, 64
UNKNOWN = "und"
#: Code points from here on are no letters; the last entry of the letter table stands for them.
LETTER_LIMIT = 0x40000


def letter_table() -> np.ndarray:
    """For each code point, whether it is a letter."""
    return np.fromiter((chr(i).isalpha() for i in range(LETTER_LIMIT)), bool, LETTER_LIMIT)


def grams(text: str, letters: np.ndarray) -> np.ndarray:
    """Hashes of all n-grams of the lower-cased text, other characters than letters as single spaces."""
    points = np.frombuffer(f" {text.lower()} ".encode("utf-32-le", "surrogatepass"), "<u4")
    known = letters[np.minimum(points, LETTER_LIMIT - 1)]
    if not known.any():
        return np.empty(0, np.uint64)
    kept = known.copy()
    kept[0] = True
    kept[1:] |= known[:-1]  # the first of several other characters
    codes = np.where(known, points, 32)[kept].astype(np.uint64)
    if len(codes) < GRAM:
        codes = np.concatenate([codes, np.full(GRAM - len(codes), 32, np.uint64)])
    n = len(codes) - GRAM + 1
    mixed = codes[:n].copy()
    for i in range(1, GRAM):
        mixed = mixed * np.uint64(0x100000001B3) + codes[i:n + i]
    mixed *= np.uint64(0x9E3779B97F4A7C15)
    return mixed ^ (mixed >> np.uint64(29))


def positions(hashes: np.ndarray, bits: int) -> list[np.ndarray]:
    """The filter positions of each n-gram, taken from different bits of its hash."""
    step = (64 - bits) // (HASHES - 1)
    return [(hashes >> np.uint64(i * step)) & np.uint64((1 << bits) - 1) for i in range(HASHES)]


@dataclass
class LanguageFilter:
    """The masks of each 64 languages, the languages in the order of their bits, and each one's false-positive rate."""

    masks: list[np.ndarray]
    languages: list[str]
    wrong: np.ndarray

    def predict(self, text: str | None, letters: np.ndarray) -> tuple[str, float]:
        """The language of a text and the share of its n-grams that the language contains."""
        found = grams(text or "", letters)
        if not len(found) or not self.languages:
            return UNKNOWN, 0.0
        hits = np.zeros(len(self.languages), np.int64)
        for first, filled in zip(range(0, len(hits), MASK_LANGUAGES), self.masks):
            places = positions(found, len(filled).bit_length() - 1)
            masks = filled[places[0]]
            for p in places[1:]:
                masks &= filled[p]
            if masks.any():
                for i in range(min(len(hits) - first, MASK_LANGUAGES)):
                    hits[first + i] = np.count_nonzero(masks & masks.dtype.type(1 << i))
        share = (hits / len(found) - self.wrong) / (1 - self.wrong)
        best = int(share.argmax())
        return self.languages[best], float(min(max(share[best], 0.0), 1.0))


def build_filter(languages: list[str], gram: np.ndarray, language: np.ndarray) -> LanguageFilter:
    """Fill a filter with pairs of an n-gram's hash and the number of a language that contains it."""
    filters, wrong = [], [np.empty(0)]
    for first in range(0, len(languages), MASK_LANGUAGES):
        n = min(len(languages) - first, MASK_LANGUAGES)
        mine = (language >= first) & (language < first + n)
        kind = np.min_scalar_type((1 << n) - 1)
        bits = max(int(max(np.count_nonzero(mine), 1) * 12).bit_length(), 16)
        masks = np.zeros(1 << bits, kind)
        for place in positions(gram[mine].astype(np.uint64), bits):
            np.bitwise_or.at(masks, place, (np.uint64(1) << (language[mine] - first).astype(np.uint64)).astype(kind))
        full = np.array([np.count_nonzero(masks & kind.type(1 << i)) for i in range(n)]) / len(masks)
        filters.append(masks)
        wrong.append(full ** HASHES)
    return LanguageFilter(filters, languages, np.concatenate(wrong))


def held_out(id_col: str) -> Column:
    """Whether a document is kept from training: a fifth of all, by its identifier."""
    return F.coalesce(F.pmod(F.crc32(F.col(id_col).cast("string")), F.lit(5)) == 0, F.lit(False))


def learn_languages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang",
                    per_language: int = 2000, min_share: float = 0.01) -> LanguageFilter:
    """Learn a filter from labelled documents that are not held out.

    About ``per_language`` documents of each language are read, chosen by a hash
    of their identifier. An n-gram belongs to a language if at least ``min_share``
    of these contain it, and two at least. That bounds the n-grams by the length of a
    text over ``min_share``, whatever the size of the corpus. Labels without any
    n-gram, such as those of a single document, are not learned beside others.
    """
    train = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.col(lang_col).alias("lang"),
                        held_out(id_col).alias("held")).where("id IS NOT NULL AND lang IS NOT NULL AND NOT held")
    counts = train.groupBy("lang").count().orderBy(F.desc("count"), "lang").collect()  # one row per label
    if not counts:
        return build_filter([], np.empty(0, np.uint64), np.empty(0, np.int64))
    known = docs.sparkSession.createDataFrame(
        [(r["lang"], i, r["count"], max(2.0, min_share * min(r["count"], per_language))) for i, r in enumerate(counts)],
        f"lang {dict(train.dtypes)['lang']}, number int, n long, least double")
    chosen = F.pmod(F.xxhash64("id"), F.lit(1_000_000)) * F.col("n") < 1_000_000 * per_language

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        letters = letter_table()
        for part in slices(batches):
            numbers = part.column(0).to_numpy(zero_copy_only=False)
            each = [np.unique(grams(t or "", letters)) for t in part.column(1).to_pylist()]
            for n in np.unique(numbers):
                gram, texts = np.unique(np.concatenate([g for g, m in zip(each, numbers) if m == n]), return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(gram), n, np.int32)), pa.array(gram.view(np.int64)),
                                                  pa.array(texts.astype(np.int64))], ["lang", "gram", "texts"])

    found = (train.join(F.broadcast(known), "lang").where(chosen).select(F.col("number").alias("lang"), "text")
             .mapInArrow(run, "lang int, gram long, texts long").groupBy("lang", "gram").agg(F.sum("texts").alias("texts")))
    kept = (found.join(F.broadcast(known.select("number", "least")), F.col("lang") == F.col("number"))
            .where(F.col("texts") >= F.col("least")).select("lang", "gram").toArrow())
    numbers = kept["lang"].to_numpy()
    learned = np.unique(numbers) if len(numbers) else np.zeros(1, np.int64)
    return build_filter([counts[i]["lang"] for i in learned], kept["gram"].to_numpy().view(np.uint64), np.searchsorted(learned, numbers))


def predict_languages(docs: DataFrame, model: LanguageFilter, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: ``doc_id, held_out, lang_pred, score``.

    ``lang_pred`` is a learned language, or ``und`` with score 0 where the text is
    null or has no letter. ``score`` is the share, from 0 to 1, of the text's
    n-grams that the language contains. Ties go to the language with more
    training documents. Rows may repeat; extra columns are ignored.
    """
    rows = docs.select(F.col(id_col).alias("doc_id"), held_out(id_col).alias("held_out"), F.col(text_col).alias("text"))
    shared = docs.sparkSession.sparkContext.broadcast((model.masks, model.languages, model.wrong))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        letters, known = letter_table(), LanguageFilter(*shared.value)
        for part in slices(batches):
            found = [known.predict(t, letters) for t in part.column(2).to_pylist()]
            yield pa.RecordBatch.from_arrays([part.column(0), part.column(1), pa.array([f[0] for f in found], pa.string()),
                                              pa.array([f[1] for f in found], pa.float64())],
                                             ["doc_id", "held_out", "lang_pred", "score"])

    return rows.mapInArrow(run, f"doc_id {dict(rows.dtypes)['doc_id']}, held_out boolean, lang_pred string, score double")
