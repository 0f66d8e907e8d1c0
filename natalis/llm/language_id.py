"""Language identification by bit-sliced Bloom filters of letter trigrams.

One filter row is a bit mask with one bit per language, so a single lookup
returns every language that knows a trigram. A text's trigrams vote with these
masks; each language's count is corrected for the filter's false positives and
the largest share decides.

A null text, or one without a letter, gets the language ``und`` and the score 0.
Equal shares go to the alphabetically first language.

Languages with many characters spread over so many trigrams that clean text has a
low share, too. What is usual for a language is therefore measured on training
texts that the filters used for it were not learned from.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from natalis.llm.storage import stored
from natalis.llm.text_arrays import U64, mix, slices

UNDETERMINED = "und"

# A language knows a trigram that makes up at least this share of its own text,
# so no language has more than 1 / MIN_SHARE of them.
MIN_SHARE = 1e-4
ROWS_LOG2 = 17
PROBES = 3

_LETTER = np.zeros(0x110000, bool)


def _letters() -> np.ndarray:
    if not _LETTER.any():
        _LETTER[[c for c in range(0x110000) if chr(c).isalpha()]] = True
    return _LETTER


def trigrams(texts: Sequence[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """Codes of all letter trigrams and the number of the text that each is in.

    Anything but letters counts as one blank; a word of one letter gives one
    trigram with a blank on either side.
    """
    lower = [f"\n{(t or '').lower()}\n" for t in texts]
    chars = np.frombuffer("".join(lower).encode("utf-32-le", "replace"), np.uint32)
    line = np.repeat(np.arange(len(texts)), [len(t) for t in lower])
    letter = _letters()[chars]
    keep = letter | np.concatenate([letter[1:], [False]]) | np.concatenate([[False], letter[:-1]])
    c, line = np.where(letter, chars, 32)[keep].astype(U64), line[keep]
    blank = c == 32
    inner = np.flatnonzero(~blank[1:-1] & (line[:-2] == line[1:-1])) if c.size > 2 else np.zeros(0, np.int64)
    return mix(c[inner] << U64(42) | c[inner + 1] << U64(21) | c[inner + 2]), line[inner + 1]


@dataclass
class LanguageFilters:
    """Bit-sliced filters of all languages; 64 languages share one row of words.

    ``usual`` has the median score of unseen texts of each language; it is missing
    where there were too few texts to tell.
    """

    languages: list[str]
    rows: np.ndarray
    false_rate: np.ndarray
    usual: dict[str, float] = field(default_factory=dict)

    @classmethod
    def build(cls, grams: dict[str, np.ndarray]) -> LanguageFilters:
        languages = sorted(grams)
        rows = np.zeros((-(-max(1, len(languages)) // 64), 1 << ROWS_LOG2), U64)
        rate = np.zeros(len(languages))
        for i, name in enumerate(languages):
            bit = U64(1 << i % 64)
            for at in cls._slots(grams[name]):
                rows[i // 64][at] |= bit
            rate[i] = ((rows[i // 64] & bit) > 0).mean() ** PROBES
        return cls(languages, rows, rate)

    @staticmethod
    def _slots(grams: np.ndarray) -> list[np.ndarray]:
        return [(grams >> U64(k * ROWS_LOG2) & U64((1 << ROWS_LOG2) - 1)).astype(np.int64) for k in range(PROBES)]

    def shares(self, texts: Sequence[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """Each language's corrected share of the trigrams of each text, and their number."""
        grams, text = trigrams(texts)
        total = np.bincount(text, minlength=len(texts))[:len(texts)]
        masks = []
        slots = self._slots(grams)
        for row in self.rows:
            found = row[slots[0]]
            for at in slots[1:]:
                found = found & row[at]
            masks.append(found)
        share = np.zeros((len(texts), max(1, len(self.languages))))
        for i, rate in enumerate(self.false_rate):
            known = np.bincount(text[(masks[i // 64] >> U64(i % 64) & U64(1)).astype(bool)], minlength=len(texts))
            share[:, i] = (known[:len(texts)] / np.maximum(total, 1) - rate) / (1 - rate)
        return share, total

    def decide(self, texts: Sequence[str | None]) -> tuple[list[str], np.ndarray]:
        """Language and score (its corrected share of the trigrams) of each text."""
        return self.judge(texts)[:2]

    def judge(self, texts: Sequence[str | None]) -> tuple[list[str], np.ndarray, np.ndarray]:
        """Language and score of each text, and the least score usual for that language and length.

        Short texts scatter more: the least usual score lies three standard
        deviations below the median, and is 0 where that is not known.
        """
        share, total = self.shares(texts)
        best = share.argmax(1)
        score = np.clip(share.max(1), 0, 1)
        none = (total == 0) | (not self.languages)
        names = [UNDETERMINED if n else self.languages[b] for n, b in zip(none, best)]
        usual = np.array([self.usual.get(n, 0.0) for n in names])
        least = np.maximum(0.0, usual - 3 * np.sqrt(usual * (1 - usual) / np.maximum(total, 1)))
        return names, np.where(none, 0.0, score), least


def fit_languages(labelled: DataFrame, sample_rows: int = 5_000) -> LanguageFilters:
    """Learn the filters from ``lang`` and ``text``, at most about ``sample_rows`` different texts of each language.

    A language with fewer texts is learned from all of them, however many rows
    others have. Copies of a text count once. Texts are picked by their hash, so
    the sample does not depend on order or partitions. Rows without a language or
    a text teach nothing.
    """
    known = labelled.select("lang", "text", F.xxhash64("text").alias("hash")).where("lang is not null and text is not null")
    sizes = known.groupBy("lang").agg(F.approx_count_distinct("hash", 0.02).alias("texts"))
    # One short row a language is broadcast.
    sample = stored(known.join(F.broadcast(sizes), "lang").where(
        F.pmod("hash", F.lit(1_000_000_000)) / 1e9 * F.col("texts") < sample_rows).select("lang", "text").distinct().withColumn("half", F.expr("pmod(xxhash64(text, 1), 2)")))

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for (lang, half), own in batch.groupby(["lang", "half"]):
                texts = own["text"].tolist()
                for part in slices(texts):
                    grams, n = np.unique(trigrams(texts[part])[0], return_counts=True)
                    yield pd.DataFrame({"lang": lang, "gram": grams.view(np.int64), "n": n, "n_half": n * (half == 0)})

    counts = sample.mapInPandas(count, "lang string, gram bigint, n bigint, n_half bigint").groupBy("lang", "gram").agg(
        F.sum("n").alias("n"), F.sum("n_half").alias("n_half"))
    totals = counts.groupBy("lang").agg(F.sum("n").alias("total"), F.sum("n_half").alias("total_half"))
    common = counts.join(totals, "lang").select(
        "lang", "gram", (F.col("n") >= MIN_SHARE * F.col("total")).alias("whole"),
        ((F.col("n_half") > 0) & (F.col("n_half") >= MIN_SHARE * F.col("total_half"))).alias("half")).where("whole or half").collect()
    whole: dict[str, list[int]] = {}
    first: dict[str, list[int]] = {}
    for lang, gram, in_whole, in_half in common:
        if in_whole:
            whole.setdefault(lang, []).append(gram)
        if in_half:
            first.setdefault(lang, []).append(gram)
    filters, half_filters = (LanguageFilters.build({k: np.array(v, np.int64).view(U64) for k, v in g.items()}) for g in (whole, first))

    def measure(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            batch = batch[batch["lang"].isin(half_filters.languages)]
            texts = batch["text"].tolist()
            for part in slices(texts):
                share, total = half_filters.shares(texts[part])
                at = np.searchsorted(half_filters.languages, batch["lang"].iloc[part].tolist())
                yield pd.DataFrame({"lang": batch["lang"].iloc[part], "share": share[np.arange(len(at)), at]})[total > 0]

    usual = sample.where("half = 1").select("lang", "text").mapInPandas(measure, "lang string, share double")
    filters.usual = {r["lang"]: min(1.0, max(0.0, r["usual"])) for r in usual.groupBy("lang").agg(F.median("share").alias("usual")).collect()}
    return filters


def identify(docs: DataFrame, filters: LanguageFilters) -> DataFrame:
    """doc_id, lang_pred, score and usual_score of every row of ``docs``, from its whole text.

    ``usual_score`` is the least score that is usual for the language and the text's length.
    """

    def decide(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts = batch["text"].tolist()
            for part in slices(texts):
                names, score, usual = filters.judge(texts[part])
                yield pd.DataFrame({"doc_id": batch["doc_id"].iloc[part].to_numpy(), "lang_pred": names, "score": score,
                                    "usual_score": usual})

    return docs.select("doc_id", "text").mapInPandas(decide, "doc_id bigint, lang_pred string, score double, usual_score double")


def is_known_language(text: Column, filters: LanguageFilters, least_share: float) -> Column:
    """Whether a text scores ``least_share`` of what is usual for its language or more; false for a text without letters."""

    def judge(texts: pd.Series) -> pd.Series:
        out = []
        for part in slices(own := texts.tolist()):
            names, score, usual = filters.judge(own[part])
            out += [n != UNDETERMINED and s >= least_share * u for n, s, u in zip(names, score, usual)]
        return pd.Series(out, dtype=bool)

    return F.pandas_udf(judge, "boolean")(text)
