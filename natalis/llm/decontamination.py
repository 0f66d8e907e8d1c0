"""Finding and cutting benchmark passages with a suffix automaton.

A generalised suffix automaton holds every passage of the benchmark items, as
word numbers. A training text runs through it once; the automaton's state tells
at each word how long a benchmark passage ends there and which items have it.
Words are runs of letters, digits and non-ASCII characters, A-Z lower-cased.

A window is ``width`` consecutive words of one item, or a whole shorter item.
A document word inside any occurrence of a window is hit. Null and wordless
texts have no hits; items without words match nothing; of items with equal ids
each text counts, and the id is named once. Items without an id are matched but
not named.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from natalis.llm.storage import unused_name
from natalis.llm.text_arrays import NOT_ALPHANUMERIC, slices, word_codes

_WORD = re.compile("[^\x00-\x2f\x3a-\x40\x5b-\x60\x7b-\x7f]+")

# Characters of benchmark text in one automaton (about 100 bytes of memory
# each). A larger benchmark is matched in as many passes as it has such blocks.
BLOCK_CHARS = 2_000_000

_FOUND = "doc_id bigint, n_words bigint, hits array<struct<start:bigint,end:bigint>>, items array<string>"


class PassageAutomaton:
    """All windows of a list of (item id, text), ready to be found in texts."""

    def __init__(self, items: Sequence[tuple[object, str | None]], width: int = 10):
        self.width = width
        codes, at = word_codes([text for _, text in items], NOT_ALPHANUMERIC)
        self.vocabulary, numbers = np.unique(codes, return_inverse=True)
        self.next: list[dict[int, int]] = [{}]
        self.link, self.length = [-1], [0]
        words = [numbers[a:b].tolist() for a, b in zip(at, at[1:])]
        ends = [self._add(ws) for ws in words]
        self.least = min([width, *(len(ws) for ws in words if ws)])
        self._name_items([None if i is None else str(i) for i, _ in items], words, ends)

    def _add(self, words: list[int]) -> int:
        last = 0
        for w in words:
            last = self._extend(last, w)
        return last

    def _extend(self, last: int, w: int) -> int:
        known = self.next[last].get(w)
        if known is not None and self.length[known] == self.length[last] + 1:
            return known
        new = -1
        if known is None:
            new = self._state({}, self.length[last] + 1, 0)
            while last >= 0 and w not in self.next[last]:
                self.next[last][w] = new
                last = self.link[last]
            if last < 0:
                return new
            known = self.next[last][w]
        if self.length[known] != self.length[last] + 1:
            split = self._state(dict(self.next[known]), self.length[last] + 1, self.link[known])
            self.link[known] = split
            while last >= 0 and self.next[last].get(w) == known:
                self.next[last][w] = split
                last = self.link[last]
            known = split
        if new < 0:
            return known
        self.link[new] = known
        return new

    def _state(self, follow: dict[int, int], length: int, link: int) -> int:
        self.next.append(follow)
        self.length.append(length)
        self.link.append(link)
        return len(self.link) - 1

    def _name_items(self, names: list[str | None], words: list[list[int]], ends: list[int]) -> None:
        """Which items have the passages of each state, and which short items end there."""
        self.items: list[set[str]] = [set() for _ in self.next]
        self.short: list[list[tuple[int, str | None]]] = [[] for _ in self.next]
        for name, ws, end in zip(names, words, ends):
            if 0 < len(ws) < self.width:
                self.short[end].append((len(ws), name))
            elif name is not None:
                state = 0
                for w in ws:
                    state = above = self.next[state][w]
                    while above > 0 and name not in self.items[above]:
                        self.items[above].add(name)
                        above = self.link[above]
        # The state on the way up that holds the last ``width`` words, and short items above.
        self.window, self.short_above = [0] * len(self.next), [[] for _ in self.next]
        for s in sorted(range(1, len(self.next)), key=self.length.__getitem__):
            up = self.link[s]
            self.window[s] = s if self.length[up] < self.width else self.window[up]
            self.short_above[s] = self.short_above[up] + self.short[up]

    def find(self, texts: Sequence[str | None]) -> Iterator[tuple[int, list[tuple[int, int]], list[str]]]:
        """Per text: its words, hit stretches of word numbers, and the items found."""
        codes, at = word_codes(texts, NOT_ALPHANUMERIC)
        if not self.vocabulary.size:
            yield from ((int(b - a), [], []) for a, b in zip(at, at[1:]))
            return
        number = np.minimum(np.searchsorted(self.vocabulary, codes), self.vocabulary.size - 1)
        known = self.vocabulary[number] == codes
        for a, b in zip(at.tolist(), at[1:].tolist()):
            # Only stretches of benchmark words as long as the shortest window can hold one.
            edge = np.flatnonzero(np.diff(known[a:b], prepend=False, append=False)).reshape(-1, 2)
            hits: list[tuple[int, int]] = []
            items: set[str] = set()
            for start, end in edge[edge[:, 1] - edge[:, 0] >= self.least].tolist():
                self._walk(number[a + start:a + end].tolist(), start, hits, items)
            yield b - a, hits, sorted(items)

    def _walk(self, words: list[int], offset: int, hits: list[tuple[int, int]], items: set[str]) -> None:
        follow, link, length, width = self.next, self.link, self.length, self.width
        state = matched = 0
        for i, w in enumerate(words, offset + 1):
            while state and w not in follow[state]:
                state = link[state]
                matched = length[state]
            if w in follow[state]:
                state = follow[state][w]
                matched += 1
            longest = 0
            if matched >= width:
                longest = width
                items |= self.items[self.window[state]]
            if self.short[state] or self.short_above[state]:
                for n, name in self.short[state] + self.short_above[state]:
                    if n <= matched:
                        longest = max(longest, n)
                        if name is not None:
                            items.add(name)
            if longest:
                add_stretch(hits, i - longest, i)


def add_stretch(hits: list[tuple[int, int]], start: int, end: int) -> None:
    """Append a stretch that ends last, joining those it overlaps or touches."""
    while hits and hits[-1][1] >= start:
        start = min(start, hits.pop()[0])
    hits.append((start, end))


def _scan(automaton: PassageAutomaton, carried: bool):
    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts = batch["text"].tolist()
            for part in slices(texts):
                rows = batch.iloc[part]
                found = list(automaton.find(texts[part]))
                hits, items = [f[1] for f in found], [f[2] for f in found]
                if carried:
                    items = [sorted({*new, *old}) for new, old in zip(items, rows["items"])]
                    for k, old in enumerate(rows["hits"]):
                        merged: list[tuple[int, int]] = []
                        for end, start in sorted([(e, s) for s, e in hits[k]] + [(x["end"], x["start"]) for x in old]):
                            add_stretch(merged, start, end)
                        hits[k] = merged
                yield pd.DataFrame({
                    "doc_id": rows["doc_id"].to_numpy(), "n_words": [f[0] for f in found],
                    "hits": [[{"start": s, "end": e} for s, e in h] for h in hits], "items": items,
                    "text": texts[part],
                })
    return scan


def benchmark_automata(benchmark: DataFrame, width: int) -> Iterator[PassageAutomaton]:
    """Automata that hold all items of ``benchmark`` (item_id, text), each at most about BLOCK_CHARS characters of them."""
    items = benchmark.select("item_id", "text").where("text is not null")
    blocks = 1 + (items.agg(F.sum(F.length("text"))).first()[0] or 0) // BLOCK_CHARS
    for block in range(blocks):
        own = items.where(F.pmod(F.xxhash64("text"), F.lit(blocks)) == block).collect()
        yield PassageAutomaton([tuple(r) for r in own], width)


def find_passages(docs: DataFrame, benchmark: DataFrame, width: int = 10, keep_text: bool = False) -> DataFrame:
    """Where benchmark passages occur in every row of ``docs``.

    Returns doc_id, n_words, n_hit, hits (stretches of word numbers from 0, end
    excluded) and items (ids of the items found, sorted as text); ``keep_text``
    adds the text. The benchmark's size is measured first; each automaton that
    travels to the workers holds at most about BLOCK_CHARS characters of it.
    """
    out = docs.select("doc_id", "text")
    for block, automaton in enumerate(benchmark_automata(benchmark, width)):
        out = out.mapInPandas(_scan(automaton, block > 0), _FOUND + ", text string")
    n_hit = F.aggregate("hits", F.lit(0).cast("bigint"), lambda n, h: n + h["end"] - h["start"])
    return out.select("doc_id", "n_words", n_hit.alias("n_hit"), "hits", "items", *(["text"] if keep_text else []))


def cut_words(text: str, hits: Sequence[tuple[int, int]]) -> str:
    """The text without the words of ``hits`` and what lies between them."""
    words = list(_WORD.finditer(text))
    out, at = [], 0
    for start, end in hits:
        out.append(text[at:words[start].start()])
        at = words[end - 1].end()
    return "".join([*out, text[at:]])


def decontaminate(docs: DataFrame, benchmark: DataFrame, width: int = 10, max_share: float = 0.5) -> DataFrame:
    """``docs`` (doc_id, text, ...) with benchmark passages cut out of the texts.

    A document of which more than ``max_share`` of the words are hit goes
    altogether. Documents without a passage keep their text as it is; the other
    columns stay, but for ``n_chars``, which follows the text.
    """
    automata = list(benchmark_automata(benchmark, width))

    def cut(texts: pd.Series) -> pd.DataFrame:
        rows, own = [], texts.tolist()
        for part in slices(own):
            for text, *found in zip(own[part], *(a.find(own[part]) for a in automata)):
                hits: list[tuple[int, int]] = []
                for end, start in sorted((e, s) for _, block, _ in found for s, e in block):
                    add_stretch(hits, start, end)
                share = sum(e - s for s, e in hits) / max(1, found[0][0])
                rows.append((cut_words(text, hits) if hits and share <= max_share else None, share <= max_share))
        return pd.DataFrame(rows, columns=["text", "keep"])

    result = unused_name(docs, "without_passages")
    # Marked so that Spark runs it once, not again for the filter.
    cut = F.pandas_udf(cut, "text string, keep boolean").asNondeterministic()
    out = docs.withColumn(result, cut("text")).where(f"{result}.keep")
    if "n_chars" in docs.columns:
        out = out.withColumn("n_chars", F.coalesce(F.length(f"{result}.text").cast("bigint"), "n_chars"))
    return out.withColumn("text", F.coalesce(f"{result}.text", "text")).drop(result)
