"""Quality rules for documents and for the sources they come from.

Each document is measured and tested by fixed rules. Failures are then counted
per source. A source with few documents says little about itself, so its failure
rate is drawn towards that of all sources by a beta prior, fitted to the spread
of the sources' own rates. Documents of a source whose drawn rate is too high go
too, even if they pass themselves.

A null text counts as empty and fails for want of words. Documents without a
source are judged by themselves alone. Repeated rows are judged and counted one by one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from natalis.llm.storage import stored

SPACES = r"[\x20\x09-\x0D]+"
WINDOW = 3


def word_windows(words: Column) -> Column:
    """Hash of every window of three words; null if there are fewer."""
    n = F.size(words)
    return F.when(n >= WINDOW, F.transform(F.sequence(F.lit(0), n - WINDOW), lambda i: F.xxhash64(
        *[F.get(words, i + k) for k in range(WINDOW)])))


def in_order(windows: Column) -> Column:
    """Windows with their places, sorted so that equal ones are neighbours."""
    return F.array_sort(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))


def measure(docs: DataFrame) -> DataFrame:
    """doc_id, source and the measures of every whole text of ``docs``.

    ``n_repeat_words`` counts words in windows of three that occur twice or more:
    the starts of such windows are put in order and their overlaps counted once.
    """
    text = F.coalesce("text", F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))
    first = docs.select(
        "doc_id", "source", F.array_remove(F.split(text, SPACES), "").alias("words"), lines.alias("lines"),
        F.length(F.regexp_replace(text, r"[^#*$%&|<>]+", "")).cast("bigint").alias("n_symbols"))
    second = first.select(
        "doc_id", "source", "n_symbols", F.size("words").cast("bigint").alias("n_words"),
        F.length(F.array_join("words", "")).cast("bigint").alias("word_chars"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("bigint").alias("n_dup_lines"),
        word_windows(F.col("words")).alias("windows"))
    # Most texts repeat no window and need no sorting.
    third = second.withColumn("ordered", F.when(
        F.size(F.array_distinct("windows")) < F.size("windows"), in_order(F.col("windows")))).drop("windows")
    same = lambda i, j: F.get("ordered", i)["h"] == F.get("ordered", j)["h"]
    fourth = third.withColumn("starts", F.array_sort(F.transform(F.filter("ordered", lambda x, i: F.coalesce(
        same(i, i - 1), F.lit(False)) | F.coalesce(same(i, i + 1), F.lit(False))), lambda x: x["i"]))).drop("ordered")
    covered = F.aggregate("starts", F.struct(F.lit(0).alias("n"), F.lit(-WINDOW).alias("last")), lambda s, i: F.struct(
        (s["n"] + F.least(F.lit(WINDOW), i - s["last"])).alias("n"), i.alias("last")), lambda s: s["n"])
    return fourth.select("doc_id", "source", "n_words", "word_chars", "n_symbols", "n_dup_lines",
                         F.coalesce(covered, F.lit(0)).cast("bigint").alias("n_repeat_words"))


def beta_prior(sources: DataFrame) -> tuple[float, float]:
    """Prior failures and passes, from the sources' ``failed`` documents of ``n``.

    Rates of small sources differ by chance alone. What chance explains is taken
    off their spread, in which a source counts by its documents less one; the less
    is left, the stronger the prior. Between 1 and 10,000 documents stand behind it.
    """
    rate, more = F.col("failed") / F.col("n"), F.col("n") - 1
    mean, squares, rates, weights, chance = sources.agg(
        F.avg(rate), F.sum(more * rate * rate), F.sum(more * rate), F.sum(more), F.sum(rate * (1 - rate))).first()
    if mean is None or not 0 < mean < 1:
        return (mean or 0.0) + 0.5, 1.5 - (mean or 0.0)
    spread = (squares - 2 * mean * rates + mean * mean * weights - chance) / weights if weights else 0.0
    weight = min(max(mean * (1 - mean) / max(spread, 1e-9) - 1, 1.0), 1e4)
    return mean * weight, (1 - mean) * weight


def judge_documents(docs: DataFrame, min_words: int = 50, max_repeat_percent: int = 50,
                    max_source_rate: float = 0.5) -> DataFrame:
    """Measures and verdicts of every row of ``docs`` (doc_id, text, source).

    ``base_failed``: fewer than ``min_words`` words, or more than
    ``max_repeat_percent`` of them in repeated windows. ``source_rate`` is the
    source's drawn failure rate; above ``max_source_rate`` its documents are not
    kept.
    """
    measured = stored(measure(docs).withColumn("base_failed", (F.col("n_words") < min_words) | (
        100 * F.col("n_repeat_words") > max_repeat_percent * F.col("n_words"))))
    # Stored, their size is known: few sources are broadcast, and of many the large ones are split.
    sources = stored(measured.where("source is not null").groupBy("source").agg(
        F.count("*").alias("n"), F.sum(F.col("base_failed").cast("int")).alias("failed")))
    failures, passes = beta_prior(sources)
    drawn = sources.select("source", ((F.col("failed") + failures) / (F.col("n") + failures + passes)).alias("source_rate"))
    bad = F.coalesce(F.col("source_rate") > max_source_rate, F.lit(False))
    return measured.join(drawn, "source", "left").select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
        (~F.col("base_failed") & ~bad).alias("kept"), "source_rate")
