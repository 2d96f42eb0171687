"""Quality rules: plain counts per text, and a likelihood ratio against a trusted corpus.

Everything here is a Spark expression; no Python runs in the tasks.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, functions as F

from carbonlens.llm.shared import WORD

SPACES, SYMBOLS = " \t\n\x0b\f\r", "#*$%&|<>"
BUCKETS = 10_000
GRAMS = 3  # at each word
MIN_WORDS, MAX_REPEATED_PERCENT = 50, 50
#: Mean log-likelihood ratio per gram below which a text is rejected. Ratios leave a gap from
#: -0.7 to -0.1 between junk and plain texts; this is its middle.
MIN_RATIO = -0.4


def after(array: Column, places: int) -> Column:
    """The array without its first ``places`` elements."""
    return F.slice(array, F.lit(places + 1), F.size(array))


def with_words(documents: DataFrame, text_column: str) -> DataFrame:
    """Add ``_words`` and ``_pairs``, the hash of each word with the next one; for the last word, its own."""
    documents = documents.withColumn("_words", F.regexp_extract_all(F.coalesce(F.col(text_column), F.lit("")), F.lit(WORD), F.lit(0)))
    return documents.withColumn("_pairs", F.zip_with("_words", after(F.col("_words"), 1), lambda a, b: F.xxhash64(a, b)))


def with_counts(documents: DataFrame, text_column: str = "text") -> DataFrame:
    """Add ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines`` and ``n_repeat_words`` to rows from ``with_words``.

    ``n_repeat_words`` counts the words that lie in a 3-word window found twice
    or more in the text, the first one included. Only where windows repeat are
    their hashes sorted with their positions, so that equal ones are
    neighbours: the time grows with n log n, also for a text that repeats
    itself throughout.
    """
    text, words = F.coalesce(F.col(text_column), F.lit("")), F.col("_words")
    windows = F.slice(F.zip_with("_pairs", after(words, 2), lambda pair, c: F.xxhash64(pair, c)), F.lit(1), F.greatest(F.size(words) - 2, F.lit(0)))
    counted = documents.withColumns({
        "n_words": F.size(words).cast("long"),
        "word_chars": F.length(F.translate(text, SPACES, "")).cast("long"),
        "n_symbols": (F.length(text) - F.length(F.translate(text, SYMBOLS, ""))).cast("long"),
        "_lines": F.filter(F.split(text, "\n"), lambda line: F.translate(line, SPACES, "") != ""),
        "_windows": windows})
    repeats = F.size(F.array_distinct("_windows")) < F.size("_windows")
    counted = counted.withColumns({
        "n_dup_lines": (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long"),
        "_sorted": F.when(repeats, F.sort_array(F.transform("_windows", lambda h, i: F.struct(h.alias("h"), i.alias("at")))))}).drop("_lines", "_windows")
    ordered = F.col("_sorted")
    counted = counted.withColumn("_same", F.zip_with(ordered, after(ordered, 1), lambda a, b: F.coalesce(a["h"] == b["h"], F.lit(False))))
    repeated = F.zip_with(F.zip_with(F.col("_same"), F.concat(F.array(F.lit(False)), F.col("_same")), lambda a, b: a | b), ordered,
                          lambda found, window: F.when(found, window["at"]))
    counted = counted.withColumn("_places", F.sort_array(F.array_compact(repeated)))
    covered = F.zip_with("_places", after(F.col("_places"), 1), lambda at, following: F.least(F.coalesce(following - at, F.lit(3)), F.lit(3)))
    covered = F.aggregate(covered, F.lit(0).cast("long"), lambda total, n: total + n)
    return counted.withColumn("n_repeat_words", F.coalesce(covered, F.lit(0).cast("long"))).drop("_sorted", "_same", "_places")


def bucket(hashed: Column) -> Column:
    return F.pmod(hashed, F.lit(BUCKETS)).cast("int")


def word_buckets(word: Column) -> list[Column]:
    """Hash buckets of a word's own grams: the word itself and its last three characters."""
    return [bucket(F.xxhash64(gram)) for gram in (word, F.substring(word, -3, 3))]


def likelihood_ratios(documents: DataFrame, trusted: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> np.ndarray:
    """Log-likelihood ratio of each gram bucket: trusted texts against all texts.

    ``trusted`` has the ids of the trusted documents in ``id_column``; it is
    broadcast, so the caller bounds its size. Both multinomials are counted
    over whole texts, with one added to each bucket. Only the ``BUCKETS``
    sums reach the driver.
    """
    trusted = trusted.select(F.col(id_column).alias("_id")).where("_id is not null").distinct().withColumn("_trusted", F.lit(1))
    marked = documents.select(F.col(id_column).alias("_id"), F.col(text_column).alias("_text")).join(F.broadcast(trusted), "_id", "left")
    words = with_words(marked, "_text").select("_trusted", F.inline(F.arrays_zip("_words", "_pairs")).alias("word", "pair"))
    counts = (words.select("_trusted", F.explode(F.array(*word_buckets(F.col("word")), bucket(F.col("pair")))).alias("bucket")).groupBy("bucket")
              .agg(F.count("*").alias("raw"), F.count("_trusted").alias("target")).collect())
    raw, target = np.ones(BUCKETS), np.ones(BUCKETS)
    for row in counts:
        raw[row["bucket"]] += row["raw"]
        target[row["bucket"]] += row["target"]
    return np.log(target / target.sum()) - np.log(raw / raw.sum())


def apply_quality_rules(documents: DataFrame, trusted: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                        min_ratio: float = MIN_RATIO) -> DataFrame:
    """Add the counts of ``with_counts`` and ``base_failed``, ``ratio`` and ``kept`` to each document.

    A text fails the base rules with fewer than 50 words, or if more than half
    of its words lie in repeated 3-word windows. ``ratio`` is its mean
    log-likelihood ratio per gram, trusted corpus against all documents; a text
    is kept if it passes the base rules and ``ratio`` is at least ``min_ratio``.

    Null, empty and wordless texts have counts of 0, a ratio of 0 and fail the
    base rules. Repeated rows are judged alike. Without trusted documents all
    ratios are 0 up to smoothing. Input columns with the names of the new ones
    are replaced; all others stay. An empty table gives an empty result.
    """
    ratios = F.lit(likelihood_ratios(documents, trusted, id_column, text_column))
    total = (F.aggregate("_words", F.lit(0.0), lambda sum_, word: sum_ + sum(F.get(ratios, b) for b in word_buckets(word)))
             + F.aggregate("_pairs", F.lit(0.0), lambda sum_, pair: sum_ + F.get(ratios, bucket(pair))))
    scored = with_counts(with_words(documents, text_column).withColumn("ratio", total), text_column).drop("_words", "_pairs")
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))
    judged = (scored.withColumn("ratio", F.col("ratio") / F.greatest(GRAMS * F.col("n_words"), F.lit(1)))
              .withColumn("base_failed", failed).withColumn("kept", ~F.col("base_failed") & (F.col("ratio") >= min_ratio)))
    # A filter on a generator's output stays above it. On plain columns, it would move
    # below the counts and evaluate them all again for each mention.
    return judged.withColumn("_verdict", F.explode(F.array("kept"))).withColumn("kept", F.col("_verdict")).drop("_verdict")
