"""Packs tokenised documents into training sequences of a fixed length.

Documents arrive one by one. A level array counts the partly filled sequences at
each fill level; a document goes to the level that minimises the sum of the
squared counts, which keeps few sequences open and fills them to the brim.
"""

from __future__ import annotations

import re
import sys
import unicodedata
import zlib
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from civicops.llm.common import slices

cloudpickle.register_pickle_by_value(sys.modules[__name__])

#: Bytes of text whose documents are packed together by one task.
GROUP_BYTES = 8_000_000
#: Words whose tokens a task remembers.
CACHED_WORDS = 1_000_000


class WordTokens(dict):
    """The token ids of words, as bytes; encodes what it has not seen.

    Most words are letters in lower case, perhaps with a sign at the end. Byte-level
    vocabularies take these as they are, so their model is asked directly; other words
    go through the whole tokenizer.
    """

    def __init__(self, path: str):
        super().__init__()
        self.tokenizer = Tokenizer.from_file(path)
        self.model = self.tokenizer.model
        self.code = "H" if self.tokenizer.get_vocab_size() <= 65536 else "I"
        self.plain = re.compile(r"([^\W\d_]+)([^\w\s]*)")
        # Byte-level vocabularies write a byte as its character if that is visible, else as one from 256 on.
        hidden = [b for b in range(256) if not (33 <= b <= 126 or 161 <= b <= 172 or b >= 174)]
        self.visible = {b: 256 + i for i, b in enumerate(hidden)}
        self.direct = all(self.ask_model(w) == self.encode(w) for w in ("word", "größe"))
        self.lower = self.encode("WORD") == self.encode("word")

    def encode(self, word: str) -> bytes:
        return array(self.code, self.tokenizer.encode(word, add_special_tokens=False).ids).tobytes()

    def ids(self, text: bytes) -> bytes:
        """The ids of a whole text. Case is dropped early where no special token can be meant."""
        return b"".join(map(self.__getitem__, (text.lower() if self.lower and b"<|" not in text else text).split()))

    def ask_model(self, letters: str) -> bytes:
        name = letters if letters.isascii() else letters.encode().decode("latin-1").translate(self.visible)
        return array(self.code, [t.id for t in self.model.tokenize(name)]).tobytes()

    def __missing__(self, word: bytes) -> bytes:
        text = word.decode("utf-8", "replace")
        parts = self.direct and self.plain.fullmatch(text)
        if parts and parts[1].isalpha() and text == text.lower() and unicodedata.is_normalized("NFC", text):
            ids = self[parts[1].encode()] + self[parts[2].encode()] if parts[2] else self.ask_model(text)
        else:
            ids = self.encode(text)
        if len(self) >= CACHED_WORDS:
            self.clear()
        self[word] = ids
        return ids


def tokenise(docs: DataFrame, id_col: str, text_col: str, tokenizer_path: str, end_id: int, length: int) -> DataFrame:
    """Rows of at most ``length`` token ids: ``doc_id, start, ids, doc_tokens``, ids as little-endian bytes.

    The tokenizer must drop white space, as word vocabularies do: words are then
    encoded once and their ids joined, which gives the ids of the whole text.
    """
    texts = docs.select(F.col(id_col).alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).cast("binary").alias("text"))
    # A Python worker loads a broadcast value once, so what one task puts in is known to the worker's next ones.
    kept = docs.sparkSession.sparkContext.broadcast({})

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = kept.value.get("words") or WordTokens(tokenizer_path)
        kept.value["words"] = words
        width = array(words.code).itemsize
        end, step = array(words.code, [end_id]).tobytes(), length * width
        for part in slices(batches):
            rows = []
            for i, text in enumerate(part.column(1).to_pylist()):
                ids = words.ids(text) + end
                total = len(ids) // width
                rows += [(i, at // width, ids[at:at + step], total) for at in range(0, len(ids), step)]
            at, starts, ids, totals = zip(*rows)
            yield pa.RecordBatch.from_arrays([part.column(0).take(pa.array(at)), pa.array(starts, pa.int64()),
                                              pa.array(ids, pa.binary()), pa.array(totals, pa.int64())],
                                             ["doc_id", "start", "ids", "doc_tokens"])

    return texts.mapInArrow(run, f"doc_id {dict(texts.dtypes)['doc_id']}, start long, ids binary, doc_tokens long")


def place(sizes: list[int], length: int) -> list[list[tuple[int, int, int]]]:
    """Sequences as lists of ``(item, start in the item, size)``, at most one of them partly filled.

    Items come in order and are placed whole. At the end, those of the emptiest
    sequences that are still open are moved into the gaps of the fullest, cut where
    a gap ends.
    """
    counts = np.zeros(length + 1, np.int64)
    open_at: dict[int, list[list]] = {}
    done = []
    for item, size in enumerate(sizes):
        if size == length:
            done.append([(item, 0, size)])
            continue
        # What the sum of squares grows by if the item is put on each level; level 0 is a new sequence.
        growth = np.where(counts[:length - size + 1] > 0, 1 - 2 * counts[:length - size + 1], 1 << 40)
        growth[0] = 0
        growth[:-1] += 2 * counts[size:length] + 1
        level = len(growth) - 1 - int(growth[::-1].argmin())  # of equal levels, the fullest
        window = open_at[level].pop() if level else []
        window.append((item, 0, size))
        counts[level] -= level > 0
        if level + size == length:
            done.append(window)
        else:
            counts[level + size] += 1
            open_at.setdefault(level + size, []).append(window)
    rest = [(level, w) for level in sorted(open_at) for w in open_at[level]]  # emptiest first
    while len(rest) > 1:
        fill, window = rest.pop()
        while fill < length and rest:
            low, giver = rest[0]
            item, start, size = giver.pop()
            moved = min(size, length - fill)
            window.append((item, start, moved))
            if moved < size:
                giver.append((item, start + moved, size - moved))
            fill += moved
            rest[0] = (low - moved, giver)
            if not giver:
                rest.pop(0)
        if fill < length:
            rest.append((fill, window))
            break
        done.append(window)
    return done + [w for _, w in rest]


def pack(docs: DataFrame, tokenizer_path: str, id_col: str = "doc_id", text_col: str = "text", length: int = 4096,
         end_id: int = 2) -> DataFrame:
    """One row per piece: ``doc_id, start, length, ids, ids_crc32, doc_tokens, sequence_id, offset``.

    Each document's token ids, followed by ``end_id``, are in exactly one piece
    each. ``offset`` is the piece's place in its sequence; pieces leave no gap, and
    no sequence is longer than ``length``. ``ids`` are little-endian numbers of 2 bytes,
    or 4 for vocabularies of over 65,536; ``ids_crc32`` is their checksum as numbers of 4 bytes. Null and empty texts have the end id alone.
    Rows may repeat; extra columns are ignored.

    Runs of at most ``length`` ids are dealt by their document, place and content to groups
    of about ``GROUP_BYTES`` of text, each packed by itself, so that all but one sequence of
    a group are full. Documents that share an identifier, or have none, are spread like others.
    """
    size = docs.agg(F.sum(F.octet_length(text_col))).first()[0] or 0
    groups = size // GROUP_BYTES + 1
    tokens = tokenise(docs, id_col, text_col, tokenizer_path, end_id, length)
    width = 2 if Tokenizer.from_file(tokenizer_path).get_vocab_size() <= 65536 else 4
    dealt = tokens.withColumn("number", F.pmod(F.xxhash64("doc_id", "start", "ids"), F.lit(groups)))

    def run(table: pa.Table) -> pa.Table:
        table = table.sort_by([("doc_id", "ascending"), ("start", "ascending")]).combine_chunks()
        ids, starts = table["ids"].to_pylist(), table["start"].to_pylist()
        group = table["number"][0].as_py() << 32
        rows = []
        for sequence, window in enumerate(place([len(x) // width for x in ids], length)):
            offset = 0
            for item, start, count in window:
                rows.append((item, starts[item] + start, ids[item][start * width:(start + count) * width], group + sequence, offset))
                offset += count
        item, start, piece, sequence, offset = zip(*rows)
        taken = table.take(pa.array(item))
        checks = [zlib.crc32(np.frombuffer(x, f"<u{width}").astype("<u4")) for x in piece]
        return pa.table({"doc_id": taken["doc_id"], "start": pa.array(start, pa.int64()),
                         "length": pa.array([len(x) // width for x in piece], pa.int64()), "ids": pa.array(piece, pa.binary()),
                         "ids_crc32": pa.array(checks, pa.int64()), "doc_tokens": taken["doc_tokens"], "sequence_id": pa.array(sequence, pa.int64()),
                         "offset": pa.array(offset, pa.int64())})

    return dealt.groupBy("number").applyInArrow(run, f"doc_id {dict(tokens.dtypes)['doc_id']}, start long, length long, ids binary, "
                                                "ids_crc32 long, doc_tokens long, sequence_id long, offset long")
