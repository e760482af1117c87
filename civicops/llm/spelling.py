"""Groups spelling variants: words one edit apart, each pointing to a far more frequent form.

One inserted or deleted letter changes a word's multiset of letters in one place, a replaced one in
two. The letters are dealt into groups, so an edit leaves all but one or two groups untouched: words whose
multisets agree on some choice of the other groups share a signature. Words are joined on equal signatures
and then compared, so no pair is missed and none is guessed.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from civicops.session import shared_dir

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: Groups of letters for words of equal length (of which a replaced letter touches two) and for words one letter apart in length.
EQUAL_GROUPS, LONGER_GROUPS = 5, 4


def ascii_lower(text: Column) -> Column:
    """``text`` with A-Z in lower case and every other character as it is."""
    # Texts without characters that lower() would also change take its much faster way.
    return F.when(text.rlike(r"[^\x00-\x7Fß-ÿ]"), F.translate(text, UPPER, LOWER)).otherwise(F.lower(text))


def word_runs(text: Column) -> Column:
    """The runs of Latin letters in a text, A-Z in lower case, with empty entries where it begins or ends otherwise."""
    return F.split(ascii_lower(text), r"[^A-Za-zÀ-ÿ]+")


def word_counts(words: DataFrame, min_chars: int = 7, min_count: int = 2) -> DataFrame:
    """``(word, n)`` of the words with at least ``min_chars`` characters and ``min_count`` rows; null words do not count."""
    return (words.where(F.length("word") >= min_chars).groupBy("word").agg(F.count(F.lit(1)).alias("n"))
            .where(F.col("n") >= min_count))


def letter_groups(words: DataFrame, groups: int) -> list[str]:
    """All letters of the words dealt into groups of about equal use. There are as many as the alphabet has."""
    letters = [r["letter"] for r in words.select(F.explode(F.split("word", "")).alias("letter")).where("letter <> ''")
               .groupBy("letter").count().orderBy(F.desc("count"), "letter").collect()]
    turns = [*range(groups), *reversed(range(groups))]
    return ["".join(c for i, c in enumerate(letters) if turns[i % len(turns)] == g) for g in range(groups)]


def signatures(groups: list[str], touched: int, length: Column) -> Column:
    """For each choice of ``touched`` groups, a hash of the word's letters outside them.

    ``letters`` has a word's letters in order. Equal hashes of different letters only make more pairs to compare.
    """
    chosen = enumerate(combinations(groups, touched))
    return F.array(*[F.xxhash64(F.lit(i), length, F.translate("letters", "".join(left_out), "")) for i, left_out in chosen])


def _halves(length: Column) -> list[Column]:
    """Hashes of a word's beginning and end that cover ``length`` characters together. One edit leaves one of them as it is."""
    half = F.floor(length / 2).cast("int")
    return [F.hash(F.left("word", half)).alias("head"), F.hash(F.right("word", length - half)).alias("tail")]


def near_words(words: DataFrame) -> DataFrame:
    """``(word, n, near, near_n)`` for each ordered pair of words that differ by exactly one inserted, deleted or replaced character.

    ``words`` has unique, non-null ``word`` and their ``n``.
    """
    sorted_words = words.select("word", "n", F.array_join(F.array_sort(F.split("word", "")), "").alias("letters"))
    length = F.length("word")

    def signed(groups: list[str], touched: int, shorter: Column) -> DataFrame:
        """``shorter`` is the length of the shorter word of a pair."""
        return sorted_words.select("word", "n", *_halves(shorter), F.explode(signatures(groups, touched, shorter)).alias("signature"))

    def pairs(a: DataFrame, b: DataFrame, condition: Column) -> DataFrame:
        a, b = a.alias("a"), b.alias("b")
        one_half = (F.col("a.head") == F.col("b.head")) | (F.col("a.tail") == F.col("b.tail"))
        return (a.join(b, (F.col("a.signature") == F.col("b.signature")) & condition & one_half
                       & (F.levenshtein("a.word", "b.word", 1) == 1))
                .select(F.col("a.word"), F.col("a.n"), F.col("b.word").alias("near"), F.col("b.n").alias("near_n")))

    five, four = letter_groups(words, EQUAL_GROUPS), letter_groups(words, LONGER_GROUPS)
    equal = signed(five, 2, length)
    replaced = pairs(equal, equal, F.col("a.word") < F.col("b.word"))
    longer = pairs(signed(four, 1, length), signed(four, 1, length - 1), F.length("a.word") < F.length("b.word"))
    once = replaced.unionByName(longer).distinct()
    return once.unionByName(once.select(F.col("near").alias("word"), F.col("near_n").alias("n"),
                                        F.col("word").alias("near"), F.col("n").alias("near_n")))


def spelling_variants(words: DataFrame, times: int = 10) -> DataFrame:
    """One row per word: ``word, form, root, n, n_near, form_n``.

    ``words`` has unique ``word`` and how often each occurs, ``n``. ``form`` is the most frequent word one edit away
    (of equal ones the first in code-point order) if it is at least ``times`` as frequent, else null.
    ``root`` is where the forms lead in the end, the word itself if it has none. ``n_near`` counts all words one edit away.
    Null words are left out; an empty table gives an empty result.
    """
    shared_dir(words.sparkSession)
    words = words.select("word", "n").where(F.col("word").isNotNull()).checkpoint()
    best = near_words(words).groupBy("word").agg(
        F.count(F.lit(1)).alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("less"), "near")).alias("best"))
    found = words.join(best, "word", "left").withColumn("form_n", -F.col("best.less"))
    found = found.select("word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
                         *[F.when(F.col("form_n") >= times * F.col("n"), F.col(c)).alias(name)
                           for c, name in (("best.near", "form"), ("form_n", "form_n"))]).checkpoint()
    roots = _roots(found.where(F.col("form").isNotNull()).select("word", F.col("form").alias("root")))
    return found.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def _roots(steps: DataFrame) -> DataFrame:
    """Follow ``(word, root)`` to the end. Each round doubles the steps taken, and counts rise along a way, so it ends."""
    while True:
        further = steps.select(F.col("word").alias("root"), F.col("root").alias("next"))
        steps = steps.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved"))
        steps = steps.checkpoint()
        if steps.where("moved").isEmpty():
            return steps.select("word", "root")
        steps = steps.select("word", "root")
