"""Phrases whose words occur together more often than their parts do apart.

Phrases of one to four words that occur often enough are found in two passes. The
first gives every phrase of a text to one of many hash partitions as a 32-bit code.
Each partition keeps a Misra-Gries summary: when it holds more counters than its
capacity, the same amount is taken off all of them and those at zero go. Whatever
was taken off stays below the least frequency asked for, as long as the capacity
exceeds the partition's mass divided by that frequency; the capacity grows when it
no longer does. So every frequent phrase survives, and memory does not depend on how
many rare phrases there are.

The second pass counts the survivors exactly, as text. A filter of fixed size tells
the tasks which phrases may be survivors; what it lets through besides is counted as
well and falls below the least frequency.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from natalis.llm.storage import stored
from natalis.llm.text_arrays import U64, mix, slices, span_codes, window_codes

LONGEST = 4

# Bytes that end a word, and those of them that end a piece of text.
_ENDS_PIECE = np.zeros(256, bool)
_ENDS_PIECE[[*b".,;:!?", *range(0x0A, 0x0E)]] = True
_ENDS_WORD = _ENDS_PIECE.copy()
_ENDS_WORD[[0x20, 0x09]] = True

# Characters of text whose phrases are summed up together (about 100 bytes of arrays
# for each), and whose phrases one hash partition takes in.
HELD_CHARS = 1 << 20
PARTITION_CHARS = 1 << 24
# Counters that a summary starts with.
CAPACITY = 1 << 19

# Bits of the filter that travels to the tasks; partitions share them.
FILTER_BITS = 1 << 27


class Phrases:
    """All phrases of one to LONGEST words of a batch of texts, with the codes of their language and words."""

    def __init__(self, texts: list[str | None], langs: list[str]):
        raw = [(t or "").encode().lower() for t in texts]
        self.text = b"\n".join([*raw, b""])
        data = np.frombuffer(self.text, np.uint8)
        edge = np.flatnonzero(np.diff(~_ENDS_WORD[data], prepend=False, append=False))
        self.start, self.end = edge[::2], edge[1::2]
        piece = np.cumsum(_ENDS_PIECE[data])[self.start]
        words = span_codes(data, self.start, self.end)
        self.doc = np.searchsorted(np.cumsum([len(r) + 1 for r in raw]), self.start, "right")
        names = np.frombuffer(b"".join(x.encode() for x in langs), np.uint8)
        upto = np.cumsum([len(x.encode()) for x in langs])
        lang = span_codes(names, np.concatenate([[0], upto[:-1]]).astype(np.int64), upto.astype(np.int64), lower=False)[self.doc]
        codes, first, length = [], [], []
        for n in range(1, LONGEST + 1):
            whole = np.flatnonzero(piece[n - 1:] == piece[:piece.size - n + 1]) if piece.size >= n else np.zeros(0, np.int64)
            codes.append(mix(window_codes(words, n)[whole] ^ lang[whole]) if whole.size else np.zeros(0, U64))
            first.append(whole)
            length.append(np.full(whole.size, n, np.int8))
        self.codes, self.first, self.length = (np.concatenate(x) for x in (codes, first, length))

    def written(self, which: np.ndarray) -> list[str]:
        """The phrases of these numbers, their words joined by one space."""
        start, end = self.start[self.first[which]], self.end[self.first[which] + self.length[which] - 1]
        return [b" ".join(self.text[s:e].split()).decode() for s, e in zip(start.tolist(), end.tolist())]


def _places(codes: np.ndarray, parts: int) -> np.ndarray:
    """Hash partition (upper half) and 32-bit code within it (lower half)."""
    return (codes >> U64(32)) % U64(parts) << U64(32) | codes & U64(0xFFFFFFFF)


class Summary:
    """Misra-Gries summary of the codes of one hash partition.

    ``taken`` is how much was taken off every counter; a code that occurred
    ``least`` times or more always keeps a counter above zero.
    """

    def __init__(self, least: int, capacity: int = CAPACITY):
        self.least, self.capacity, self.taken = least, capacity, 0
        self.codes, self.counts = np.zeros(0, np.uint32), np.zeros(0, np.int64)
        self.waiting: list[tuple[np.ndarray, np.ndarray]] = []

    def add(self, codes: np.ndarray, counts: np.ndarray) -> None:
        self.waiting.append((codes, counts))
        if sum(c.size for c, _ in self.waiting) >= self.capacity:
            self.merge()

    def merge(self) -> None:
        codes = np.concatenate([self.codes, *(c for c, _ in self.waiting)])
        counts = np.concatenate([self.counts, *(n for _, n in self.waiting)])
        self.waiting = []
        order = np.argsort(codes, kind="stable")
        codes, counts = codes[order], counts[order]
        first = np.flatnonzero(np.diff(codes.astype(np.int64), prepend=-1))
        self.codes, self.counts = codes[first], np.add.reduceat(counts, first) if first.size else counts
        while self.codes.size > self.capacity:
            off = int(np.partition(self.counts, -self.capacity - 1)[-self.capacity - 1])
            if self.taken + off >= self.least:  # the capacity no longer exceeds mass / least
                self.capacity *= 2
                continue
            self.taken += off
            self.counts = self.counts - off
            keep = self.counts > 0
            self.codes, self.counts = self.codes[keep], self.counts[keep]

    def survivors(self) -> np.ndarray:
        """Codes that may have occurred ``least`` times."""
        self.merge()
        return self.codes[self.counts + self.taken >= self.least]


def _batches(batches: Iterator[pd.DataFrame]) -> Iterator[Phrases]:
    for batch in batches:
        texts, langs = batch["text"].tolist(), batch["lang"].tolist()
        for part in slices(texts, HELD_CHARS):
            yield Phrases(texts[part], langs[part])


def survivor_filter(docs: DataFrame, least: int) -> tuple[np.ndarray, int, int]:
    """Filter of all phrases that may occur ``least`` times: its bits, partitions and bits of each."""
    chars = docs.agg(F.sum(F.length("text"))).first()[0] or 0
    parts = 1 + chars // PARTITION_CHARS
    bits = max(8, FILTER_BITS // parts // 8 * 8)

    def give(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for phrases in _batches(batches):
            places, counts = np.unique(_places(phrases.codes, parts), return_counts=True)
            # Most codes occur once; they go first and their counts are left out.
            order = np.lexsort((counts > 1, places >> U64(32)))
            places, counts = places[order], counts[order]
            at = np.searchsorted(places >> U64(32), np.arange(parts + 1, dtype=U64))
            yield pd.DataFrame([(p, places[a:b].astype("<u4").tobytes(), counts[a:b][counts[a:b] > 1].astype("<u4").tobytes())
                                for p, (a, b) in enumerate(zip(at, at[1:])) if b > a], columns=["part", "codes", "counts"])

    def summarise(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        summaries: dict[int, Summary] = {}
        for batch in batches:
            for part, codes, counts in batch.itertuples(index=False, name=None):
                times = np.ones(len(codes) // 4, np.int64)
                times[times.size - len(counts) // 4:] = np.frombuffer(counts, "<u4")
                summaries.setdefault(part, Summary(least)).add(np.frombuffer(codes, "<u4"), times)
        for part, summary in summaries.items():
            own = np.zeros(bits, bool)
            own[summary.survivors() % bits] = True
            yield pd.DataFrame({"part": [part], "bits": [np.packbits(own).tobytes()]})

    # All bits together are FILTER_BITS, or one byte a partition.
    rows = docs.mapInPandas(give, "part bigint, codes binary, counts binary").repartition("part").mapInPandas(
        summarise, "part bigint, bits binary").collect()
    out = np.zeros(parts * bits // 8, np.uint8)
    for part, own in rows:
        out[part * bits // 8:(part + 1) * bits // 8] = np.frombuffer(bytes(own), np.uint8)
    return out, parts, bits


def frequent_phrases(docs: DataFrame, least: int) -> DataFrame:
    """lang, phrase, words and f of all phrases of ``docs`` (lang, text) that occur ``least`` times.

    The row with an empty phrase has the number of all words of its language.
    """
    found, parts, bits = survivor_filter(docs, least)

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for lang, own in batch.groupby("lang"):
                texts = own["text"].tolist()
                for part in slices(texts, HELD_CHARS):
                    phrases = Phrases(texts[part], [lang] * len(texts[part]))
                    places = _places(phrases.codes, parts)
                    at = (places >> U64(32)) * U64(bits) + (places & U64(0xFFFFFFFF)) % U64(bits)
                    may = np.flatnonzero(found[at >> U64(3)] >> (U64(7) - (at & U64(7))).astype(np.uint8) & 1)
                    _, first, times = np.unique(phrases.codes[may], return_index=True, return_counts=True)
                    which = may[first]
                    yield pd.DataFrame({"lang": lang, "phrase": ["", *phrases.written(which)],
                                        "words": [0, *phrases.length[which]], "f": [phrases.start.size, *times]})

    return docs.mapInPandas(count, "lang string, phrase string, words int, f bigint").groupBy("lang", "phrase").agg(
        F.first("words").alias("words"), F.sum("f").alias("f")).where(f"f >= {least} or words = 0")


def mine_collocations(docs: DataFrame, least: int = 30, top: int = 2000, nested_percent: int = 80) -> DataFrame:
    """The ``top`` phrases of two to four words of every language of ``docs`` (lang, text).

    Words are lower-cased (A-Z) and cut at white space; phrases do not cross
    punctuation or line ends. A phrase that occurs a times, cut into parts that
    occur l and r times, scores 2000000 * a / (l + r), rounded down, at its worst
    cut (of equal ones the first). Phrases within a longer one that occurs
    ``nested_percent`` as often or more are left out. Rows without a language
    count as ``und``; null texts have no words; repeated rows count each time.

    Returns lang, rank, phrase, a, l, r, n (words of the language) and score.
    """
    rows = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), "text").where("text is not null")
    f = stored(frequent_phrases(rows, least))
    phrases = f.where("words > 1").select("lang", "phrase", "words", F.col("f").alias("a"), F.split("phrase", " ").alias("w"))
    part = f.where("words > 0").select("lang", F.col("phrase").alias("part"), "f")
    cuts = phrases.select("lang", "phrase", "a", F.explode(F.sequence(F.lit(1), F.col("words") - 1)).alias("k"), "w").select(
        "lang", "phrase", "a", "k", F.array_join(F.slice("w", F.lit(1), F.col("k")), " ").alias("left"),
        F.array_join(F.slice("w", F.col("k") + 1, F.size("w")), " ").alias("right"))
    # Parts occur at least as often as the whole, so all of them are there.
    scored = cuts.join(part.select("lang", F.col("part").alias("left"), F.col("f").alias("l")), ["lang", "left"]).join(
        part.select("lang", F.col("part").alias("right"), F.col("f").alias("r")), ["lang", "right"]).withColumn(
        "score", F.expr("cast(a as decimal(20,0)) * cast(2000000 as decimal(7,0)) div (cast(l as decimal(20,0)) + r)"))
    worst = scored.groupBy("lang", "phrase").agg(F.first("a").alias("a"), F.min(F.struct("score", "k", "l", "r")).alias("cut"))
    inner = phrases.where("words > 2").select("lang", "a", "w", "words", F.explode(F.sequence(F.lit(2), F.col("words") - 1)).alias("size")).select(
        "lang", "a", "w", "size", F.explode(F.sequence(F.lit(1), F.col("words") - F.col("size") + 1)).alias("at")).groupBy(
        "lang", F.array_join(F.slice("w", F.col("at"), F.col("size")), " ").alias("phrase")).agg(F.max("a").alias("longer"))
    own = worst.join(inner, ["lang", "phrase"], "left").where(
        f"longer is null or cast(longer as decimal(20,0)) * 100 < cast(a as decimal(20,0)) * {nested_percent}").select(
        "lang", "phrase", "a", "cut.l", "cut.r", "cut.score")
    order = [F.desc("score"), F.desc("a"), "phrase"]
    # A language's best are among the best of its shares, so no task ranks them all.
    shares = own.withColumn("share", F.pmod(F.xxhash64("phrase"), F.lit(64)))
    best = shares.withColumn("rank", F.row_number().over(Window.partitionBy("lang", "share").orderBy(*order))).where(f"rank <= {top}")
    ranked = best.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order)).cast("bigint")).where(f"rank <= {top}")
    words = f.where("words = 0").select("lang", F.col("f").alias("n"))
    return ranked.join(words, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
