"""Alignment of the tokens that two tokenizers make of the same text.

Both tokenizers cut the same bytes, in different places. Every token points to the
token, of either kind, that overlaps it and ends farthest to the right. Following
pointers leads to the last token of the smallest stretch that both tokenizers cut
out whole; pointers of all tokens are followed at once, doubling their reach each
time, so the number of steps is the logarithm of the longest chain. Tokens that
arrive at the same one form a group.

Two tokens of different kinds that overlap are a link. How often two ids are linked
is counted over all documents, and every link is then judged by that count.

Texts that are null or empty, or that one of the tokenizers does not give back
unchanged, have no tokens. Repeated rows count each time.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Sequence
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from natalis.llm.byte_bpe import ByteBpeEncoder, token_bytes
from natalis.llm.piece_words import CHANGED, PieceEncoder
from natalis.llm.storage import stored
from natalis.llm.text_arrays import slices

# Characters of the texts whose links are counted together before they are shuffled.
CHUNK_CHARS = 1 << 23

_NONE = np.zeros(0, np.uint32)


def group_ends(a_end: np.ndarray, b_end: np.ndarray, a_upto: np.ndarray, b_upto: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each token of either kind, the byte at which its group ends.

    ``a_end`` and ``b_end`` hold the ends of the tokens, which cut the same bytes;
    ``a_upto`` and ``b_upto`` the numbers of tokens that end at or before each byte.
    """
    n = a_end.size
    end = np.concatenate([a_end, b_end])
    # The token of the other kind that holds a token's last byte reaches farthest.
    other = np.concatenate([n + b_upto[a_end - 1], a_upto[b_end - 1]])
    # Of two that end together, the second tokenizer's is the last of the group.
    points_on = end[other] > end
    points_on[:n] = True
    to = np.where(points_on, other, np.arange(end.size))
    while True:
        farther = to[to]
        if np.array_equal(farther, to):
            return end[to[:n]], end[to[n:]]
        to = farther


class TokenAligner:
    """Aligns a byte-level BPE tokenizer (A) with a SentencePiece BPE model (B)."""

    def __init__(self, tokenizer: str, model: bytes):
        self.a, self.b = ByteBpeEncoder(tokenizer, plain=True), PieceEncoder(model)
        self.a_bytes, self.b_bytes = token_bytes(self.a.tokenizer.get_vocab(with_added_tokens=False)), self.b.piece_bytes
        self.a_length, self.b_length = (np.array([len(x) for x in xs]) for xs in (self.a_bytes, self.b_bytes))
        numbers = [b"%d" % i for i in range(max(len(self.a_bytes), len(self.b_bytes)))]
        self.written = [mark + x for mark in (b"", b",", b";", b"|") for x in numbers]

    def tokens(self, text: str | None) -> tuple[np.ndarray, np.ndarray]:
        """Ids of both tokenizers for a space and the text; none where either changes the text."""
        if text:
            a, b = self.a.encode(" " + text), self.b.encode(text)
            # A's ids are bytes of the text in order, so they are all of them if the length is right.
            if b.max() != CHANGED and self.a_length[a].sum() == 1 + len(text.encode()):
                return a, b
        return _NONE, _NONE

    def align(self, texts: Sequence[str | None]) -> tuple[pd.DataFrame, list[np.ndarray]]:
        """Figures of each text (n_a, n_b, n_groups, n_links, groups_sha256) and its links as codes."""
        found = [self.tokens(t) for t in texts]
        a, b = (np.concatenate([_NONE, *(f[k] for f in found)]).astype(np.int64) for k in (0, 1))
        n_a, n_b = (np.array([f[k].size for f in found], np.int64) for k in (0, 1))
        # One row of bytes for all texts: no group crosses from one to the next.
        a_end, b_end = np.cumsum(self.a_length[a]), np.cumsum(self.b_length[b])
        text_end = np.concatenate([[0], a_end])[np.cumsum(n_a)]
        a_cut, b_cut = np.zeros(text_end[-1] + 1, bool), np.zeros(text_end[-1] + 1, bool)
        a_cut[a_end], b_cut[b_end] = True, True
        a_upto, b_upto = np.cumsum(a_cut), np.cumsum(b_cut)
        a_group, b_group = group_ends(a_end, b_end, a_upto, b_upto)
        groups = np.concatenate([[0], np.cumsum(np.diff(a_group, prepend=0) > 0)])[np.cumsum(n_a)]
        # Tokens overlap between any two neighbouring cuts, each pair once.
        cuts = np.flatnonzero(a_cut | b_cut)
        links = a[a_upto[cuts - 1]] * len(self.b_bytes) + b[b_upto[cuts - 1]]
        upto = np.searchsorted(cuts, text_end, "right")
        # In each group A's ids are written first.
        b_place = np.arange(b.size) + a_upto[b_group]
        is_b = np.zeros(a.size + b.size, bool)
        is_b[b_place] = True
        ids, group = np.empty(is_b.size, np.int64), np.empty(is_b.size, np.int64)
        ids[is_b], ids[~is_b], group[is_b], group[~is_b] = b, a, b_group, a_group
        mark = np.where(np.diff(group, prepend=0) > 0, 2, np.where(np.diff(is_b, prepend=False), 3, 1))
        written = list(map(self.written.__getitem__, (mark * (len(self.written) // 4) + ids).tolist()))
        size = n_a + n_b
        sha = [hashlib.sha256(b"".join(written[e - n:e]).removeprefix(b";")).hexdigest() if n else ""
               for e, n in zip(np.cumsum(size).tolist(), size.tolist())]
        return pd.DataFrame({"n_a": n_a, "n_b": n_b, "n_groups": np.diff(groups, prepend=0), "n_links": np.diff(upto, prepend=0),
                             "groups_sha256": sha}), np.split(links, upto)[:len(texts)]


@lru_cache(maxsize=1)
def token_aligner(tokenizer: str, model: bytes) -> TokenAligner:
    """The aligner of this process, so that later tasks find the words of earlier ones."""
    return TokenAligner(tokenizer, model)


def _unpacked(links: pd.Series) -> list[np.ndarray]:
    from zstandard import ZstdDecompressor

    unpacker = ZstdDecompressor()
    return [np.frombuffer(unpacker.decompress(x), np.int64) for x in links]


def align_tokens(docs: DataFrame, tokenizer_file: str, model_file: str) -> DataFrame:
    """How the tokens of every whole text of ``docs`` (doc_id, text) align.

    Returns doc_id, the numbers of tokens (n_a, n_b), groups (n_groups) and links
    (n_links), n_best: links whose count is the highest of all links of their B id,
    count_sum: the sum of the links' counts, and groups_sha256: a digest of the
    groups written as ``a1,a2|b1;a3|b2,b3``.
    """
    with open(tokenizer_file, encoding="utf-8") as f, open(model_file, "rb") as g:
        tokenizer, model = f.read(), g.read()

    def align(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        from pyspark import TaskContext
        from zstandard import ZstdCompressor

        aligner, packer = token_aligner(tokenizer, model), ZstdCompressor()
        chunk, held = TaskContext.get().partitionId() << 32, 0
        for batch in batches:
            texts = batch["text"].tolist()
            for part in slices(texts):
                out, links = aligner.align(texts[part])
                yield out.assign(doc_id=batch["doc_id"].iloc[part].to_numpy(), chunk=chunk, links=[packer.compress(x.tobytes()) for x in links])
                held += sum(len(t or "") for t in texts[part])
                if held >= CHUNK_CHARS:
                    chunk, held = chunk + 1, 0

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for chunk, own in batch.groupby("chunk"):
                links, times = np.unique(np.concatenate(_unpacked(own["links"])), return_counts=True)
                yield pd.DataFrame({"chunk": chunk, "link": links, "times": times})

    def judge(own: pd.DataFrame, counts: pd.DataFrame) -> pd.DataFrame:
        counts = counts.sort_values("link")
        links = _unpacked(own["links"])
        at = np.searchsorted(counts["link"].to_numpy(), np.concatenate(links))
        size = np.array([x.size for x in links])
        upto = np.cumsum(size)
        sums = [np.concatenate([[0], np.cumsum(counts[c].to_numpy(np.int64)[at])]) for c in ("best", "times")]
        best, times = (s[upto] - s[upto - size] for s in sums)
        return own.drop(columns=["chunk", "links"]).assign(n_best=best, count_sum=times)[names]

    figures = "n_a bigint, n_b bigint, n_groups bigint, n_links bigint, groups_sha256 string"
    names = ["doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"]
    aligned = stored(docs.select("doc_id", "text").mapInPandas(align, f"{figures}, doc_id bigint, chunk bigint, links binary"))
    in_chunks = stored(aligned.select("chunk", "links").mapInPandas(count, "chunk bigint, link bigint, times bigint")
                       .groupBy("chunk", "link").agg(F.sum("times").alias("times")))
    n_b = len(PieceEncoder(model).piece_bytes)
    counts = stored(in_chunks.groupBy("link").agg(F.sum("times").alias("times")).withColumn("b", F.col("link") % n_b))
    # One row for each id of the second vocabulary.
    highest = counts.groupBy("b").agg(F.max("times").alias("highest"))
    judged = counts.join(highest, "b").select("link", "times", (F.col("times") == F.col("highest")).alias("best"))
    per_chunk = in_chunks.select("chunk", "link").join(judged, "link")
    return aligned.groupBy("chunk").cogroup(per_chunk.groupBy("chunk")).applyInPandas(
        judge, "doc_id bigint, n_a bigint, n_b bigint, n_groups bigint, n_links bigint, n_best bigint, count_sum bigint, groups_sha256 string")
