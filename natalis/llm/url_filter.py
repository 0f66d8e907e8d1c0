"""Rules for URLs, looked up in a cascade of Bloom filters.

Every URL gives a small set of keys: its host and each parent domain, joined to
the beginnings of its path that rules can have. The first filter of a cascade
holds the listed keys; the second the other keys of the corpus that the first
lets through; the third the listed keys that the second lets through, and so on
until nothing is left over. Over the corpus's own keys the answer is therefore
exact, without a join. The filters are literals of a few bits per listed key,
because the first one is made strict enough to let through about as many corpus
keys as there are listed ones.

A null URL, or one without ``://``, has an empty host and path and fits no rule.
URLs that fit no rule are on no list and get the verdict ``allow``.
"""

from __future__ import annotations

import math
import string
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from natalis.llm.storage import stored

WORD_BITS = 32


@dataclass(frozen=True)
class BloomFilter:
    """Bits as 32-bit words; ``seed`` keeps the levels of a cascade independent."""

    words: str
    bits: int
    probes: int
    seed: int

    @classmethod
    def of(cls, keys: DataFrame, count: int, false_rate: float, seed: int) -> BloomFilter:
        """Filter of the column ``key`` of ``keys``, which has ``count`` rows."""
        probes = max(1, math.ceil(-math.log2(false_rate)))
        bits = max(64, math.ceil(1.45 * probes * count))
        at = keys.select(F.explode(F.array(*[_slot(F.col("key"), bits, seed, k) for k in range(probes)])).alias("at"))
        rows = at.groupBy(F.expr(f"at div {WORD_BITS}").alias("word")).agg(
            F.bit_or(F.expr(f"shiftleft(1L, cast(at % {WORD_BITS} as int))")).alias("bits")).collect()
        words = [0] * (bits // WORD_BITS + 1)
        for word, value in rows:
            words[word] = value
        return cls(",".join(map(str, words)), bits, probes, seed)

    def has(self, key: Column) -> Column:
        words = F.split(F.lit(self.words), ",").cast("array<bigint>")  # folded into one literal
        out = F.lit(True)
        for k in range(self.probes):
            at = _slot(key, self.bits, self.seed, k)
            word = F.get(words, (at / WORD_BITS).cast("int"))
            out = out & (F.call_function("getbit", word, (at % WORD_BITS).cast("int")) == 1)
        return out


def _slot(key: Column, bits: int, seed: int, probe: int) -> Column:
    return F.pmod(F.xxhash64(key, F.lit(seed), F.lit(probe)), F.lit(bits).cast("bigint"))


@dataclass(frozen=True)
class FilterCascade:
    """Exact membership in a list, for every key of one corpus."""

    levels: tuple[BloomFilter, ...]

    @classmethod
    def build(cls, listed: DataFrame, universe: DataFrame) -> FilterCascade:
        """Cascade of the column ``key`` of ``listed`` over that of ``universe``; both may repeat keys."""
        listed = stored(listed.select("key").where("key is not null").distinct())
        n_listed = listed.count()
        if not n_listed:
            return cls(())
        universe = universe.select("key").where("key is not null")
        n_keys = universe.agg(F.approx_count_distinct("key")).first()[0]
        rate = min(0.5, n_listed / max(1, n_keys))
        levels = [BloomFilter.of(listed, n_listed, rate, seed=0)]
        inside = listed
        outside = universe.where(levels[0].has(F.col("key"))).distinct().join(listed, "key", "left_anti")
        while True:
            outside = stored(outside)
            count = outside.count()
            if not count:
                return cls(tuple(levels))
            levels.append(BloomFilter.of(outside, count, 0.5, seed=len(levels)))
            inside, outside = outside, inside.where(levels[-1].has(F.col("key")))

    def has(self, key: Column) -> Column:
        """Whether a key of the corpus is listed: the first filter that refuses it decides."""
        out = F.lit(len(self.levels) % 2 == 1)
        for i in range(len(self.levels) - 1, -1, -1):
            out = F.when(self.levels[i].has(key), out).otherwise(F.lit(i % 2 == 1))
        return out


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of a URL; both empty without ``://``."""
    part = lambda i: F.coalesce(F.regexp_extract(url, "://([^/?#]*)([^?#]*)", i), F.lit(""))
    return F.translate(part(1), string.ascii_uppercase, string.ascii_lowercase), part(2)


def url_keys(host: Column, path: Column, path_lengths: list[int]) -> Column:
    """Every key that a rule fitting this URL could have."""
    labels = F.split(host, r"\.")
    domains = F.transform(labels, lambda _, i: F.array_join(F.slice(labels, i + 1, F.size(labels)), "."))
    starts = F.array_compact(F.array(*[F.when(F.length(path) >= n, F.substring(path, 1, n)) for n in path_lengths]))
    return F.when(host != "", F.flatten(F.transform(domains, lambda d: F.transform(starts, lambda p: F.concat(d, p)))))


def judge_urls(pages: DataFrame, rules: DataFrame) -> DataFrame:
    """page_id, host, path, rule and verdict of every row of ``pages`` (page_id, url).

    ``rules`` has host, path (beginning with a slash, or empty) and verdict
    (``allow`` or ``block``). A rule fits its host and all subdomains if the path
    starts with the rule's. The longest fitting rule counts, of equally long ones
    that of the longer host; a rule listed with both verdicts blocks.
    """
    rules = rules.select(F.concat(F.lower("host"), "path").alias("key"), "path", "verdict")
    lengths = sorted(r[0] for r in rules.select(F.length("path")).where("path is not null").distinct().collect())
    host, path = host_and_path(F.col("url"))
    parts = pages.select("page_id", host.alias("host"), path.alias("path"))
    if not lengths:
        return parts.select("*", F.lit(None).cast("string").alias("rule"), F.lit("allow").alias("verdict"))
    keyed = parts.withColumn("keys", url_keys(F.col("host"), F.col("path"), lengths))
    universe = keyed.select(F.explode("keys").alias("key"))
    block, allow = (FilterCascade.build(rules.where(F.col("verdict") == v), universe) for v in ("block", "allow"))
    fitting = F.filter("keys", lambda k: block.has(k) | allow.has(k))
    by_length = F.transform(fitting, lambda k: F.struct(
        F.length(k).alias("length"), F.instr(F.concat(k, F.lit("/")), "/").alias("host"), k.alias("key")))
    judged = keyed.withColumn("rule", F.array_max(by_length)["key"])
    verdict = F.when(F.col("rule").isNotNull() & block.has(F.col("rule")), "block").otherwise("allow")
    return judged.select("page_id", "host", "path", "rule", verdict.alias("verdict"))
