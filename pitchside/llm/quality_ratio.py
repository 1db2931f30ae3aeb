"""Quality rules: plain counts, then a likelihood ratio of hashed n-grams.

Trusted documents and the raw corpus each give a multinomial over hashed
token n-grams.  A document's score is the mean, over its n-grams, of the log
ratio of the two, so text that looks unlike everything trusted scores far
below 0 whatever its length.  All of it runs as Spark expressions.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Characters between words.
SPACE = "\t\n\x0b\x0c\r "
#: Characters counted as symbols.
SYMBOLS = "#*$%&|<>"
#: A token is a run of letters and digits, or a run of other visible characters.
TOKEN = r"[\p{L}\p{N}_]+|[^\p{L}\p{N}_\s]+"
WINDOW = 8
COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once, however often it is used."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def words(text: Column) -> Column:
    """The words of a text: runs of characters outside ``SPACE``."""
    return F.array_remove(F.split(text, r"[\x20\x09-\x0D]+"), "")


def repeated_words(tokens: Column, window: int = WINDOW) -> Column:
    """How many words lie in a window of words that occurs twice or more.

    Windows are hashed and sorted with their positions, so equal ones stand
    side by side.  Each repeated window then adds its words up to the start
    of the next one.
    """
    def hashes(w: Column) -> Column:
        return F.when(F.size(w) > window, F.transform(
            F.sequence(F.lit(1), F.size(w) - (window - 1)),
            lambda i: F.xxhash64(F.slice(w, i, window))))

    def starts(h: Column) -> Column:
        pairs = F.array_sort(F.transform(h, lambda x, i: F.struct(x.alias("h"), i.alias("i"))))
        return let(pairs, lambda s: F.array_sort(F.transform(
            F.filter(s, lambda p, j: F.coalesce(p["h"] == F.get(s, j + 1)["h"], F.lit(False))
                     | F.coalesce(p["h"] == F.get(s, j - 1)["h"], F.lit(False))),
            lambda p: p["i"])))

    def covered(at: Column) -> Column:
        return F.aggregate(
            F.transform(at, lambda p, j: F.least(
                F.lit(window), F.coalesce(F.get(at, j + 1) - p, F.lit(window)))),
            F.lit(0), lambda total, x: total + x)

    return let(tokens, lambda w: F.coalesce(let(hashes(w), lambda h: F.when(
        F.size(F.array_distinct(h)) < F.size(h), let(starts(h), covered))), F.lit(0)))


def base_counts(text: Column) -> Column:
    """The plain counts of a text that is not NULL, as a struct."""
    lines = F.filter(F.split(text, "\n"), lambda x: F.length(F.translate(x, SPACE, "")) > 0)
    return let(words(text), lambda w: F.struct(
        F.size(w).cast("long").alias("n_words"),
        F.length(F.translate(text, SPACE, "")).cast("long").alias("word_chars"),
        (F.length(text) - F.length(F.translate(text, SYMBOLS, ""))).cast("long").alias("n_symbols"),
        let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
        repeated_words(w).cast("long").alias("n_repeat_words")))


def ngram_buckets(text: Column, buckets: int) -> Column:
    """The hashed tokens and pairs of neighbouring tokens of a text."""
    return let(F.regexp_extract_all(text, F.lit(TOKEN), F.lit(0)), lambda t: F.concat(
        F.transform(t, lambda x: F.pmod(F.hash(x), F.lit(buckets))),
        F.transform(t, lambda x, i: F.pmod(F.hash(x, F.get(t, i + 1)), F.lit(buckets)))))


def log_ratios(documents: DataFrame, trusted: DataFrame, buckets: int) -> list[float]:
    """Per bucket, log(trusted share / corpus share), each with one added count.

    ``trusted`` holds distinct doc_id values, few enough to broadcast.  Every
    document counts for the corpus.  The result has ``buckets`` numbers.
    """
    marked = documents.select("doc_id", "text").join(
        F.broadcast(trusted.select("doc_id", F.lit(1).alias("trusted"))), "doc_id", "left")
    counts = (marked.select("trusted", F.explode(ngram_buckets(F.col("text"), buckets)).alias("b"))
              .groupBy("b").agg(F.count("*").alias("n"), F.count("trusted").alias("t")).collect())
    corpus, target = [1] * buckets, [1] * buckets
    for b, n, t in counts:
        corpus[b] += n
        target[b] += t
    shift = math.log(sum(corpus) / sum(target))
    return [math.log(t / n) + shift for t, n in zip(target, corpus)]


def quality_column(documents: DataFrame, labels: DataFrame, buckets: int = 16384,
                   trusted_rows: int = 20000, threshold: float = -0.5,
                   min_words: int = 20, max_repeated_percent: int = 30) -> Column:
    """The counts, score and verdict of column ``text``, as a struct.

    ``labels`` has doc_id and quality (1: trusted); the ``trusted_rows`` with
    the smallest hashes of doc_id are the trusted sample.  A document fails
    the base rules with fewer than ``min_words`` words or more than
    ``max_repeated_percent`` of its words in repeated 8-word windows; others
    are kept if their score is ``threshold`` or more.  NULL and empty texts
    have no words and fail.  Without trusted documents every score is about 0.
    """
    trusted = (labels.where("quality = 1 AND doc_id IS NOT NULL").select("doc_id").distinct()
               .orderBy(F.xxhash64("doc_id"), "doc_id").limit(trusted_rows))
    ratios = log_ratios(documents, trusted, buckets)
    weights = F.split(F.lit(",".join(f"{x:.6g}" for x in ratios)), ",").cast("array<double>")
    text = F.coalesce("text", F.lit(""))
    mean = let(ngram_buckets(text, buckets), lambda b: F.aggregate(
        b, F.lit(0.0), lambda total, x: total + F.get(weights, x))
        / F.greatest(F.size(b), F.lit(1)))

    def verdict(c: Column) -> Column:
        failed = ((c["n_words"] < min_words)
                  | (100 * c["n_repeat_words"] > max_repeated_percent * c["n_words"]))
        return let(mean, lambda score: F.struct(
            *(c[name].alias(name) for name in COUNTS), score.alias("score"),
            failed.alias("base_failed"), (~failed & (score >= threshold)).alias("kept")))

    return let(base_counts(text), verdict)


def judge_quality(documents: DataFrame, labels: DataFrame, **options) -> DataFrame:
    """doc_id, counts, score, base_failed and kept of every document; the
    options are those of ``quality_column``."""
    return documents.select("doc_id", quality_column(documents, labels, **options).alias("q")).select(
        "doc_id", "q.*")
