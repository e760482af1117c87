"""Finds benchmark items in documents, also when a few characters were edited.

An item with an error budget of ``k`` edits is cut into ``k + 1`` pieces. In any
copy within the budget at least one piece is unchanged, so exact hits of the
pieces give all candidates. Most are chance hits of ordinary wording, which a look at
the next piece rules out; the others are verified with Myers' bit-parallel edit distance.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import ahocorasick
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civicops.llm.common import slices, without_keys

cloudpickle.register_pickle_by_value(sys.modules[__name__])

#: Bytes of item text that are searched for in one pass over the documents.
PASS_BYTES = 16_000_000


def plain(text: str) -> str:
    """Lower case, with each run of white space as one space."""
    return " ".join(text.lower().split())


def pieces(item: str, budget: int) -> list[tuple[int, str]]:
    """The item in ``budget + 1`` pieces of nearly equal length, each with its place."""
    cuts = [len(item) * i // (budget + 1) for i in range(budget + 2)]
    return [(a, item[a:b]) for a, b in zip(cuts, cuts[1:])]


def neighbours(item: str, budget: int) -> list[tuple[tuple[int, str], ...]]:
    """For each piece, what must partly stand near it: halves of pieces, with their distance from the piece's end.

    Pieces go in pairs, the last three together if their number is odd. In a copy within
    the budget, some pair has one edit at most, or the three have two. Then one of the pieces
    is unchanged and another has one edit at most, so that a half of it is unchanged too
    and at most two characters off its place.
    """
    parts = pieces(item, budget)
    near = []
    for i, (start, piece) in enumerate(parts):
        first = min(i - i % 2, max(len(parts) - 3, 0)) if len(parts) % 2 else i - i % 2
        last = len(parts) if len(parts) % 2 and first >= len(parts) - 3 else first + 2
        end, halves = start + len(piece), []
        for j in range(first, min(last, len(parts))):
            if j != i:
                at, other = parts[j]
                middle = len(other) // 2
                halves += [(at - end, other[:middle]), (at + middle - end, other[middle:])]
        near.append(tuple(halves))
    return near


def letter_bits(item: str) -> dict[str, int]:
    """For each character, the bits of the places where the item has it."""
    bits: dict[str, int] = {}
    for i, c in enumerate(item):
        bits[c] = bits.get(c, 0) | 1 << i
    return bits


def best_match(bits: dict[str, int], length: int, text: str) -> tuple[int, int]:
    """The fewest edits between the item and any part of ``text``, and where the first such part ends."""
    full, top = (1 << length) - 1, 1 << (length - 1)
    plus, minus, score = full, 0, length
    best, end = length, 0
    for i, c in enumerate(text, 1):
        equal = bits.get(c, 0)
        down = equal | minus
        across = (((equal & plus) + plus) ^ plus) | equal
        more = minus | ~(across | plus)
        less = plus & across
        if more & top:
            score += 1
        elif less & top:
            score -= 1
            if score < best:
                best, end = score, i
        more, less = more << 1, less << 1
        plus, minus = (less | ~(down | more)) & full, more & down & full
    return best, end


def piece_finder(items: list[tuple]) -> ahocorasick.Automaton:
    """Finds the pieces of all items; each has the items with it, its end there and its neighbours."""
    owners: dict[str, list[tuple[int, int, tuple]]] = {}
    for number, (_, item, budget, _) in enumerate(items):
        for (place, piece), near in zip(pieces(item, budget), neighbours(item, budget)):
            owners.setdefault(piece, []).append((number, place + len(piece), near))
    finder = ahocorasick.Automaton()
    for piece, where in owners.items():
        finder.add_word(piece, where)
    finder.make_automaton()
    return finder


def _matches(text: str, items: list[tuple], finder: ahocorasick.Automaton) -> dict[int, tuple[int, int]]:
    """For each item found in the plain text, the fewest edits and the place where the match ends."""
    found: dict[int, tuple[int, int]] = {}
    seen: dict[int, int] = {}  # the start that an item was last looked for at
    for last, owners in finder.iter(text):
        for number, offset, near in owners:
            if near and not any(text.find(half, max(last - 1 + away, 0), max(last + 3 + away + len(half), 0)) >= 0 for away, half in near):
                continue
            _, item, budget, bits = items[number]
            start = last + 1 - offset  # where the item begins if nothing was edited before the piece
            # Hits of one copy point to starts within the budget, so one wide look covers them all.
            if found.get(number, (1,))[0] == 0 or number in seen and abs(start - seen[number]) <= budget:
                continue
            low, seen[number] = max(start - 2 * budget, 0), start
            edits, end = best_match(bits, len(item), text[low:max(start + len(item) + 3 * budget, 0)])
            if edits <= budget and edits < found.get(number, (budget + 1,))[0]:
                found[number] = edits, low + end
    return found


def benchmark_matches(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                      item_col: str = "item_id", item_text_col: str = "text", error_rate: float = 0.1,
                      min_chars: int = 20) -> DataFrame:
    """One row per document and benchmark item found in it: ``doc_id, item_id, edits, match_end``.

    Texts are compared in lower case with single spaces. An item may differ by
    ``error_rate`` of its length in inserted, deleted or replaced characters.
    Items shorter than ``min_chars`` are ordinary wording and match nothing, nor
    do null texts. ``match_end`` counts characters of the plain text. Repeated
    documents each get their rows, repeated items one.

    Benchmarks are small beside a corpus; one larger than ``PASS_BYTES`` is
    searched for in several passes, each over all documents.
    """
    items = (benchmark.select(F.col(item_col).alias("item"), F.col(item_text_col).alias("text"))
             .where(F.length("text") >= min_chars).distinct())
    size = items.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    passes = size // PASS_BYTES + 1
    texts = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text")).where(F.col("text").isNotNull())
    types = dict(texts.dtypes)["doc_id"], dict(items.dtypes)["item"]
    found = None
    for part in range(passes):
        rows = items.where(F.pmod(F.xxhash64("text"), F.lit(passes)) == part).collect()
        wanted = [(r["item"], p, int(len(p) * error_rate)) for r in rows if len(p := plain(r["text"])) >= min_chars]
        one = texts.mapInArrow(_searcher(wanted, items.select("item").schema), f"doc_id {types[0]}, item_id {types[1]}, "
                               "edits long, match_end long")
        found = one if found is None else found.unionByName(one)
    return found


def _searcher(wanted: list[tuple], schema):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark.sql.pandas.types import to_arrow_type

        kind = to_arrow_type(schema[0].dataType)
        items = [(key, item, budget, letter_bits(item)) for key, item, budget in wanted]
        finder = piece_finder(items)
        for part in slices(batches) if items else ():
            rows = [(i, items[n][0], edits, end) for i, text in enumerate(part.column(1).to_pylist())
                    for n, (edits, end) in _matches(plain(text), items, finder).items()]
            if rows:
                at, keys, edits, ends = zip(*rows)
                yield pa.RecordBatch.from_arrays([part.column(0).take(pa.array(at)), pa.array(keys, kind),
                                                  pa.array(edits, pa.int64()), pa.array(ends, pa.int64())],
                                                 ["doc_id", "item_id", "edits", "match_end"])
    return run


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", **options) -> DataFrame:
    """``docs`` without those that hold a benchmark item; rows without an identifier stay."""
    found = benchmark_matches(docs, benchmark, id_col, **options)
    return without_keys(docs, found.select(F.col("doc_id").alias(id_col)), id_col)
