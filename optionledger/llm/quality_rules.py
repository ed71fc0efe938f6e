"""Quality rules: simple text statistics and a likelihood ratio against trusted text.

A document first has to pass two rules on its words. It is then compared with
two multinomial models over hashed word n-grams: one counted on trusted
documents, one on the whole corpus. Both count a repeated passage once, so text
is not held to be unlike trusted text for having many copies. The mean
log-likelihood ratio per n-gram says whether a document reads more like trusted
text than the corpus at large does, whatever its length; documents below a
fixed threshold are rejected.

Everything runs as built-in DataFrame functions. A document is never split
over rows for its own statistics, so nothing is shuffled by document.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from optionledger.llm.lookups import sized

WHITE_SPACE = r"[\x20\x09-\x0D]+"
SYMBOLS = "#*$%&|<>"
MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
BUCKET_BITS = 15
BUCKETS = 1 << BUCKET_BITS
# Bits that hold a word's place in its text; the rest of the 64 are its window's hash.
PLACE_BITS = 26
# One neighbouring pair of words in so many ends a passage. Where copies differ, a passage's length of equal words
# around that place counts again.
PASSAGE_WORDS = 4
# Occurrences added to a bucket's seen and expected trusted counts.
SMOOTHING = 8
# Mean log-likelihood ratio per n-gram that a document must reach.
MIN_RATIO = -0.08


def _words(text: Column) -> Column:
    return F.array_remove(F.split(text, WHITE_SPACE), "")


def _hashes(words: Column) -> Column:
    return F.transform(words, lambda w: F.xxhash64(w))


def _joined(left: Column, right: Column, skip: int) -> Column:
    """Hash of each element of ``left`` with the element of ``right`` that is ``skip`` places on."""
    count = F.greatest(F.size(right) - skip, F.lit(0))
    return F.zip_with(F.slice(left, F.lit(1), count), F.slice(right, F.lit(skip + 1), count),
                      lambda a, b: F.xxhash64(a, b))


def _bucket(hashed: Column) -> Column:
    """Bucket number from 0: the leading bits of a hash."""
    return F.shiftrightunsigned(hashed, 64 - BUCKET_BITS).cast("int")


def text_statistics(docs: DataFrame, text_column: str = "text") -> DataFrame:
    """``docs`` with the word statistics of every whole text.

    Adds ``n_words``, ``word_chars`` (code points in words), ``n_symbols``
    (characters of ``#*$%&|<>``), ``n_dup_lines`` (lines with a word, equal to
    an earlier line), ``n_repeat_words`` (words in three-word windows found
    twice or more), and the hashes ``word_hashes`` and ``pair_hashes`` of words
    and neighbouring pairs. A null text has no words.

    Three-word windows are sorted by hash, so equal ones are neighbours. Of the
    repeated windows' places in order, each adds the words up to the next one,
    three at most.
    """
    text = F.coalesce(F.col(text_column).cast("string"), F.lit(""))
    without_symbols = text
    for symbol in SYMBOLS:
        without_symbols = F.replace(without_symbols, F.lit(symbol), F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: F.btrim(line, F.lit(" \t\v\f\r")) != "")
    step = docs.withColumns({
        "_words": _words(text),
        "_lines": lines,
        "n_symbols": (F.length(text) - F.length(without_symbols)).cast("long"),
    })
    step = step.withColumns({
        "n_words": F.size("_words").cast("long"),
        "word_chars": F.length(F.array_join("_words", "")).cast("long"),
        "n_dup_lines": (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long"),
        "word_hashes": _hashes(F.col("_words")),
    }).drop("_words", "_lines")
    step = step.withColumn("pair_hashes", _joined(F.col("word_hashes"), F.col("word_hashes"), 1))
    step = step.withColumn("_windows", _joined(F.col("pair_hashes"), F.col("word_hashes"), 2))
    # One number holds a window's leading hash bits and its place, so plain numbers are sorted.
    place_mask = (1 << PLACE_BITS) - 1
    step = step.withColumn("_sorted", F.sort_array(F.transform(
        "_windows", lambda h, i: h.bitwiseAND(F.lit(~place_mask)).bitwiseOR(i.cast("long")))))
    neighbours = F.zip_with(
        F.slice("_sorted", F.lit(1), F.greatest(F.size("_sorted") - 1, F.lit(0))), F.slice("_sorted", F.lit(2), F.greatest(F.size("_sorted") - 1, F.lit(0))),
        lambda a, b: F.when(F.shiftright(a, PLACE_BITS) == F.shiftright(b, PLACE_BITS), F.struct(
            (a.bitwiseAND(F.lit(place_mask)).cast("int") + 1).alias("i"),
            (b.bitwiseAND(F.lit(place_mask)).cast("int") + 1).alias("j"))))
    step = step.withColumn("_alike", F.array_compact(neighbours))
    step = step.withColumn("_equal", F.filter("_alike", lambda two: F.element_at("_windows", two["i"])
                                              == F.element_at("_windows", two["j"])))
    # Another window with the same leading bits may stand between equal ones. Such rare texts are sorted by whole hashes.
    step = step.withColumn("_exact", F.when(F.size("_alike") > F.size("_equal"), F.sort_array(F.transform(
        "_windows", lambda h, i: F.struct(h.alias("h"), (i + 1).alias("i"))))))
    exact = F.array_compact(F.zip_with(
        "_exact", F.slice("_exact", F.lit(2), F.size("_exact")),
        lambda a, b: F.when(a["h"] == b["h"], F.struct(a["i"].alias("i"), b["i"].alias("j")))))
    step = step.withColumn("_equal", F.coalesce(exact, F.col("_equal")))
    step = step.withColumn("_places", F.sort_array(F.array_distinct(
        F.concat(F.col("_equal.i"), F.col("_equal.j")))))
    gaps = F.zip_with("_places", F.slice("_places", F.lit(2), F.greatest(F.size("_places"), F.lit(1))),
                      lambda a, b: F.least(F.coalesce(b - a, F.lit(3)), F.lit(3)))
    covered = F.aggregate(gaps, F.lit(0).cast("long"), lambda total, gap: total + gap)
    return step.withColumn("n_repeat_words", F.coalesce(covered, F.lit(0)).cast("long")) \
        .drop("_windows", "_sorted", "_alike", "_equal", "_exact", "_places")


def _passages(marked: DataFrame) -> DataFrame:
    """Distinct passages of the texts in ``_text``, and whether a trusted text has them.

    A passage is an array with a number per word that holds the buckets of the
    word and of its pair with the next word. The pair's hash alone decides
    whether the passage ends there, so copies are cut at the same places
    whatever stands around them.
    """
    words = marked.select("trusted", _hashes(_words(F.col("_text"))).alias("words")).where(F.size("words") > 0)
    pairs = words.withColumn("pairs", _joined(F.col("words"), F.col("words"), 1))
    # The last word has no pair, which a negative number says.
    grams = F.zip_with("words", "pairs", lambda w, p: F.coalesce(
        F.shiftleft(_bucket(w), BUCKET_BITS).bitwiseOR(_bucket(p)), -_bucket(w) - 1))
    ends = F.array_compact(F.transform("pairs", lambda p, i: F.when(p % PASSAGE_WORDS == 0, i + 1)))
    cut = pairs.select("trusted", grams.alias("grams"), F.concat(ends, F.array(F.size("words"))).alias("ends"))
    starts = F.concat(F.array(F.lit(0)), F.slice("ends", F.lit(1), F.size("ends") - 1))
    passages = F.zip_with(starts, "ends", lambda start, end: F.slice("grams", start + 1, end - start))
    return cut.select("trusted", F.explode(passages).alias("passage")) \
        .groupBy("passage").agg(F.max("trusted").alias("trusted"))


def _bucket_counts(marked: DataFrame) -> list[tuple[int, int, int]]:
    """Per n-gram bucket, its count in all distinct passages and in trusted ones: at most ``BUCKETS`` rows."""
    gram = F.col("gram")
    grams = _passages(marked).select("trusted", F.explode("passage").alias("gram")).select("trusted", F.explode(F.array(
        F.when(gram < 0, -gram - 1).otherwise(F.shiftright(gram, BUCKET_BITS)),
        F.when(gram >= 0, gram.bitwiseAND(F.lit(BUCKETS - 1))))).alias("bucket")).where("bucket is not null")
    counts = grams.groupBy("bucket").agg(F.count(F.lit(1)).alias("n"), F.count_if("trusted").alias("t"))
    return [(row["bucket"], row["n"], row["t"]) for row in counts.collect()]


def _ratios(counts: list[tuple[int, int, int]]) -> list[float]:
    """Log ratio of the two multinomials per bucket.

    A bucket's trusted count is compared with the count its share of the corpus
    leads one to expect. Both are smoothed, so rare n-grams say little. Without
    trusted text every ratio is 0.
    """
    ratios = [0.0] * BUCKETS
    corpus, trusted = sum(n for _, n, _ in counts), sum(t for _, _, t in counts)
    for bucket, n, t in counts if trusted else ():
        ratios[bucket] = math.log((t + SMOOTHING) / (n * trusted / corpus + SMOOTHING))
    return ratios


def judge_quality(docs: DataFrame, corpus: DataFrame, trusted_ids: DataFrame, id_column: str = "doc_id",
                  text_column: str = "text", min_ratio: float = MIN_RATIO) -> DataFrame:
    """``docs`` with their statistics, ``ratio`` and the verdict ``kept``.

    ``corpus`` is counted as a whole, each distinct passage once. The trusted
    text is that of its rows whose id is in ``trusted_ids`` (column
    ``id_column``), all of them, and of passages equal to theirs.
    ``base_failed`` marks fewer than 50 words, or more than half of the words
    in repeated windows.

    A null or empty text fails. Repeated rows are judged alike, a null id is
    judged but never trusted, and other columns are passed through except
    ones named like a result, which are replaced. An empty corpus or no
    trusted rows leave the verdict to the two rules.
    """
    text = F.coalesce(F.col(text_column).cast("string"), F.lit(""))
    trusted = sized(trusted_ids.select(F.col(id_column).alias("_trusted_id")).where("_trusted_id is not null").distinct())
    marked = corpus.select(F.col(id_column).alias("_id"), text.alias("_text")) \
        .join(trusted, F.col("_id") == F.col("_trusted_id"), "left") \
        .select("_text", F.col("_trusted_id").isNotNull().alias("trusted"))
    ratios = _ratios(_bucket_counts(marked))
    table = F.split(F.lit(",".join(f"{r:.5f}" for r in ratios)), ",").cast("array<double>")

    out = text_statistics(docs, text_column)
    total = F.lit(0.0)
    for hashes in ("word_hashes", "pair_hashes"):
        total = total + F.aggregate(hashes, F.lit(0.0), lambda score, h: score + F.get(table, _bucket(h)))
    ratio = total / F.greatest(F.size("word_hashes") + F.size("pair_hashes"), F.lit(1))
    failed = (F.col("n_words") < MIN_WORDS) \
        | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))
    judged = out.withColumn("ratio", ratio).withColumn("base_failed", failed) \
        .withColumn("_kept", ~F.col("base_failed") & (F.col("ratio") >= min_ratio))
    # A filter on the verdict would be moved below the statistics and work them all out again; not below this.
    return judged.select(*[c for c in judged.columns if c not in ("word_hashes", "pair_hashes", "_kept", "kept")],
                         F.explode(F.array("_kept")).alias("kept"))
