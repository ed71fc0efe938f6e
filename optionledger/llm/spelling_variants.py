"""Spelling variants of frequent words, found by partition and enumeration.

One inserted or deleted letter changes a word's letter multiset by one
element, one replaced letter by two. The multisets, read as sets of pairs
(letter, how many of it so far), therefore differ in at most two elements.
The letters are dealt into five parts; two differences touch at most two of
them, so near words agree on all letters of at least three parts. The letters
of every three parts are a signature: words are joined on equal signatures
and then compared letter by letter.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORD = r"[A-Za-zÀ-ÿ]+"
MIN_CHARS = 6
MIN_COUNT = 5
# A form occurs at least this many times as often as the words that take it.
FORM_RATIO = 5
PARTS = 5
DIFFERENCES = 2

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def lower_ascii(text: str | Column) -> Column:
    """Text with A-Z in lower case; other letters keep theirs."""
    return F.translate(text, _UPPER, _LOWER)


def word_occurrences(docs: DataFrame, text_column: str = "text", *kept: str) -> DataFrame:
    """One row per word of every text, in lower case, with the ``kept`` columns. Null texts have none."""
    words = F.regexp_extract_all(lower_ascii(F.col(text_column)), F.lit(WORD), F.lit(0))
    return docs.select(*kept, F.explode(words).alias("word"))


def _signatures(word: str) -> Column:
    """The letters of every choice of parts, with the lengths at which words of these letters can be near."""
    letters = F.array_sort(F.split(F.col(word), ""))

    def part(p: int) -> Column:
        return F.array_join(F.filter(letters, lambda letter: F.ascii(letter) % PARTS == p), "")

    parts = [part(p) for p in range(PARTS)]
    length = F.length(word)
    return F.array(*[
        F.xxhash64(F.lit(i), longest, *[parts[p] for p in chosen])
        for i, chosen in enumerate(combinations(range(PARTS), PARTS - DIFFERENCES))
        # Near words differ in length by one at most, so they share one of these.
        for longest in (length, length + 1)])


def near_words(vocabulary: DataFrame) -> DataFrame:
    """All pairs (``word``, ``near``), in both orders, that differ by one inserted, deleted or replaced letter.

    ``vocabulary`` has distinct words in ``word``.
    """
    signed = vocabulary.select("word", F.explode(F.array_distinct(_signatures("word"))).alias("signature"))
    other = signed.select(F.col("word").alias("near"), "signature")
    one_edit = F.levenshtein("word", "near", 1) == 1
    pairs = signed.join(other, "signature").where((F.col("word") < F.col("near")) & one_edit)
    pairs = pairs.select("word", "near").distinct()
    return pairs.union(pairs.select("near", "word"))


def spelling_variants(occurrences: DataFrame, min_chars: int = MIN_CHARS, min_count: int = MIN_COUNT,
                      form_ratio: int = FORM_RATIO) -> DataFrame:
    """Frequent words, each with the more frequent spelling that it is probably a variant of.

    ``occurrences`` has a row per occurrence in ``word``, as
    :func:`word_occurrences` gives them. Words of at least ``min_chars``
    letters and ``min_count`` occurrences are grouped: a word's ``form`` is its
    near word with the most occurrences (ties: the first in code point order)
    if that has at least ``form_ratio`` times as many, else null. ``root`` is
    the word that following forms leads to, the word itself without a form.
    Also returns ``n``, ``n_near`` (near words) and ``form_n``.

    Null words are skipped, other columns ignored; no occurrences give no
    rows. Every word counts whole, whatever its length.
    """
    words = occurrences.select("word").where(F.length("word") >= min_chars)
    vocabulary = words.groupBy("word").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= min_count).checkpoint()
    near = near_words(vocabulary).join(vocabulary.select(F.col("word").alias("near"), F.col("n").alias("near_n")), "near")
    best = near.groupBy("word").agg(F.count(F.lit(1)).alias("n_near"), F.min(
        F.struct((-F.col("near_n")).alias("order"), F.col("near").alias("form"))).alias("best"))
    form_n = -F.col("best.order")
    has_form = form_n >= form_ratio * F.col("n")
    found = vocabulary.join(best, "word", "left").select(
        "word", F.when(has_form, F.col("best.form")).alias("form"), "n",
        F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), F.when(has_form, form_n).alias("form_n"))
    found = found.checkpoint()
    # Each step multiplies the occurrences, so paths are short; every pass doubles the steps that are followed.
    steps = found.where("form is not null").select("word", F.col("form").alias("root"))
    reach, followed = 1, steps
    while form_ratio ** reach < 1 << 63 and form_ratio > 1:
        ahead = followed.select(F.col("word").alias("root"), F.col("root").alias("next"))
        followed = followed.join(ahead, "root", "left").select("word", F.coalesce("next", "root").alias("root"))
        reach *= 2
    return found.join(followed, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
