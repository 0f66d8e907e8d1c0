"""SentencePiece BPE encoding and decoding by merge rounds over numpy arrays.

Text becomes words (white space run plus what follows it), since no vocabulary
piece continues past a word. The symbols of all new words of a batch lie in one
flat array. Each round finds every word's best-scored neighbouring pair and
merges it in all words at once, leftmost first, then compacts the array; words
without a pair leave. Encoded words are kept and reused by later texts.

A null text counts as empty; an empty text has only the begin and end ids.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator, Sequence
from itertools import chain

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from natalis.llm.text_arrays import slices

SPACE = "▁"
_WORD = re.compile(f"{SPACE}+[^{SPACE}]*|[^{SPACE}]+")

# Distinct words whose ids one Python worker keeps before it starts afresh. Half a
# million took 130 MB; the frequent ones, which matter, are among the first.
KEPT_WORDS = 100_000


class _Numbered(dict):
    """Numbers words as they are first looked up and lists the new ones."""

    def __init__(self):
        self.new: list[str] = []

    def __missing__(self, word: str) -> int:
        self.new.append(word)
        self[word] = number = len(self)
        return number


class BpeVocabulary:
    """Pieces, pair merges and byte ids of one SentencePiece BPE model.

    Reads models that leave text as it is but for a leading space (no character
    map, no white-space removal) and that fall back to bytes.
    """

    def __init__(self, model: bytes):
        from sentencepiece import sentencepiece_model_pb2

        proto = sentencepiece_model_pb2.ModelProto()
        proto.ParseFromString(model)
        norm = proto.normalizer_spec
        if norm.precompiled_charsmap or norm.remove_extra_whitespaces or not norm.add_dummy_prefix:
            raise ValueError("only models that keep text as it is, with a leading space, are supported")
        kinds = type(proto.pieces[0])
        ids = {p.piece: i for i, p in enumerate(proto.pieces) if p.type == kinds.NORMAL}
        if any(SPACE in p.lstrip(SPACE) for p in ids):
            raise ValueError("a piece of this model continues past a word")
        self.begin, self.end = (next(i for i, p in enumerate(proto.pieces) if p.piece == x) for x in ("<s>", "</s>"))
        self.scores = np.array([p.score for p in proto.pieces], np.float64)
        self.byte_ids = np.zeros(256, np.int64)
        self.piece_bytes: list[bytes] = []
        for i, p in enumerate(proto.pieces):
            if p.type == kinds.BYTE:
                self.byte_ids[int(p.piece[3:5], 16)] = i
                self.piece_bytes.append(bytes([int(p.piece[3:5], 16)]))
            else:
                self.piece_bytes.append(p.piece.replace(SPACE, " ").encode() if p.type == kinds.NORMAL else b"")
        self.char_ids = np.full(0x110000, -1, np.int32)
        for piece, i in ids.items():
            if len(piece) == 1:
                self.char_ids[ord(piece)] = i
        pairs, merged = [], []
        self.overtaken = np.zeros(len(proto.pieces), bool)
        for piece, i in ids.items():
            for cut in range(1, len(piece)):
                left, right = ids.get(piece[:cut]), ids.get(piece[cut:])
                if left is not None and right is not None:
                    pairs.append(left << 32 | right)
                    merged.append(i)
                    for part in (left, right):  # making this part can open a pair that goes first
                        self.overtaken[part] |= self.scores[i] >= self.scores[part]
        self._hash_pairs(np.array(pairs, np.uint64), np.array(merged, np.int64))

    def _hash_pairs(self, pairs: np.ndarray, merged: np.ndarray) -> None:
        """Tables from pair to merged piece; pairs that find their slot taken go to the next table."""
        self.tables: list[tuple[np.uint64, np.ndarray, np.ndarray]] = []
        while pairs.size:
            factor = np.uint64(0x9E3779B97F4A7C15 + 2 * len(self.tables))
            slot = pairs * factor >> np.uint64(46)
            keys, values = np.full(1 << 18, 1 << 63, np.uint64), np.full(1 << 18, -1, np.int64)
            keys[slot], values[slot] = pairs, merged
            self.tables.append((factor, keys, values))
            left_over = keys[slot] != pairs
            pairs, merged = pairs[left_over], merged[left_over]

    def merge_of(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Id of the piece that each pair makes, or -1."""
        pair = (left << 32 | right & 0xFFFFFFFF).astype(np.uint64)
        out = np.full(pair.size, -1, np.int64)
        for factor, keys, values in self.tables:
            slot = pair * factor >> np.uint64(46)
            np.copyto(out, values[slot], where=keys[slot] == pair)
        return out

    def encode_words(self, words: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
        """Flat ids of all words and the number of ids of each."""
        chars = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32).astype(np.int64)
        word = np.repeat(np.arange(len(words)), [len(w) for w in words])
        ids = self.char_ids[chars].astype(np.int64)
        symbols = np.where(ids >= 0, ids, -1 - chars)  # characters without a piece are negative
        done_symbols, done_words = [], []
        # Pairs lie at their left symbol; a word's last symbol has none.
        merge = self._pairs_of(symbols, word)
        while symbols.size:
            score = np.where(merge >= 0, self.scores[merge], -np.inf)
            first = np.flatnonzero(np.diff(word, prepend=-1))
            best = np.maximum.reduceat(score, first)
            length = np.diff(first, append=word.size)
            live = np.repeat(best > -np.inf, length)
            if not live.all():
                done_symbols.append(symbols[~live])
                done_words.append(word[~live])
                symbols, word, merge, score = symbols[live], word[live], merge[live], score[live]
                if not symbols.size:
                    break
                keep = best > -np.inf
                best, length = best[keep], length[keep]
            hit = np.flatnonzero(score == np.repeat(best, length))
            hit = self._leftmost(hit, word, merge)
            symbols[hit] = merge[hit]
            stay = np.ones(symbols.size, bool)
            stay[hit + 1] = False
            touched = np.zeros(symbols.size, bool)
            touched[hit] = True
            touched[np.maximum(hit - 1, 0)] = True
            touched[np.maximum(hit - 2, 0)] = True  # the left neighbour may itself be a merge's second half
            symbols, word, merge, touched = symbols[stay], word[stay], merge[stay], touched[stay]
            renew = np.flatnonzero(touched)
            merge[renew] = self._pairs_at(symbols, word, renew)
        symbols = np.concatenate(done_symbols) if done_symbols else np.zeros(0, np.int64)
        word = np.concatenate(done_words) if done_words else np.zeros(0, np.int64)
        order = np.argsort(word, kind="stable")
        return self._with_bytes(symbols[order], word[order], len(words))

    def _pairs_of(self, symbols: np.ndarray, word: np.ndarray) -> np.ndarray:
        return self._pairs_at(symbols, word, np.arange(symbols.size))

    def _pairs_at(self, symbols: np.ndarray, word: np.ndarray, at: np.ndarray) -> np.ndarray:
        after = np.minimum(at + 1, symbols.size - 1)
        same = (after > at) & (word[after] == word[at])
        return np.where(same, self.merge_of(symbols[at], symbols[after]), -1)

    def _leftmost(self, hit: np.ndarray, word: np.ndarray, merge: np.ndarray) -> np.ndarray:
        """Merges that one pass from the left would make among equal scores.

        Of overlapping pairs every second one stays. Where a merge could open a
        pair that goes before the others, only the word's first one is made.
        """
        new_run = np.diff(hit, prepend=-2) != 1
        run_start = np.maximum.accumulate(np.where(new_run, np.arange(hit.size), 0))
        keep = (np.arange(hit.size) - run_start) % 2 == 0
        first = np.diff(word[hit], prepend=-1) != 0
        index = np.cumsum(first) - 1
        wait = np.zeros(index[-1] + 1, bool)
        np.logical_or.at(wait, index, self.overtaken[merge[hit]])
        return hit[np.where(wait[index], first, keep)]

    def _with_bytes(self, symbols: np.ndarray, word: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
        """Replace characters without a piece by the ids of their UTF-8 bytes."""
        unknown = np.flatnonzero(symbols < 0)
        if unknown.size:
            parts = [self.byte_ids[list(chr(-1 - c).encode())] for c in symbols[unknown].tolist()]
            repeat = np.ones(symbols.size, np.int64)
            repeat[unknown] = [len(p) for p in parts]
            symbols, word = np.repeat(symbols, repeat), np.repeat(word, repeat)
            symbols[symbols < 0] = np.concatenate(parts)
        return symbols, np.bincount(word, minlength=n)


class BpeCodec:
    """Encodes and decodes texts, keeping the ids of words it has met."""

    def __init__(self, model: bytes):
        self.vocabulary = BpeVocabulary(model)
        self._forget()

    def _forget(self) -> None:
        self.known = _Numbered()
        self.flat, self.counts = np.zeros(0, np.int64), np.zeros(0, np.int64)

    def encode(self, texts: Sequence[str | None]) -> list[np.ndarray]:
        """Ids of each text, begin and end ids included."""
        if len(self.known) > KEPT_WORDS:
            self._forget()
        words = [_WORD.findall(SPACE + t.replace(" ", SPACE)) if t else [] for t in texts]
        at = np.fromiter(map(self.known.__getitem__, chain.from_iterable(words)), np.int64)
        if self.known.new:
            flat, counts = self.vocabulary.encode_words(self.known.new)
            self.flat, self.counts = np.concatenate([self.flat, flat]), np.concatenate([self.counts, counts])
            self.known.new = []
        counts = self.counts[at]
        upto = np.cumsum(counts)
        ids = self.flat[np.repeat(np.cumsum(self.counts)[at] - upto, counts) + np.arange(counts.sum())]
        text_end = np.concatenate([[0], upto])[np.cumsum([len(ws) for ws in words])]
        begin, end = [self.vocabulary.begin], [self.vocabulary.end]
        return [np.concatenate([begin, x, end]) for x in np.split(ids, text_end)[:len(words)]]

    def decode(self, ids: np.ndarray) -> str:
        """Text of a list of ids; begin and end ids stand for nothing."""
        data = b"".join(map(self.vocabulary.piece_bytes.__getitem__, ids.tolist()))
        return data.removeprefix(b" ").decode("utf-8", "replace")


def encode_documents(docs: DataFrame, model_file: str, keep_ids: bool = False) -> DataFrame:
    """Token ids of every whole text, checked by decoding them again.

    Returns one row per row of ``docs``: doc_id, n_tokens, ids_sha256 (of the ids
    as little-endian 32-bit integers) and decoded_sha256 (of the decoded text in
    UTF-8). With ``keep_ids`` an array column ``token_ids`` and the ``decoded``
    text follow. The model file is read once and sent along (half a megabyte).
    """
    with open(model_file, "rb") as f:
        model = f.read()

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        codec = BpeCodec(model)
        for batch in batches:
            texts = batch["text"].tolist()
            for part in slices(texts):
                ids = codec.encode(texts[part])
                decoded = [codec.decode(x) for x in ids]
                out = pd.DataFrame({
                    "doc_id": batch["doc_id"].iloc[part].to_numpy(),
                    "n_tokens": [x.size for x in ids],
                    "ids_sha256": [hashlib.sha256(x.astype("<u4").tobytes()).hexdigest() for x in ids],
                    "decoded_sha256": [hashlib.sha256(t.encode()).hexdigest() for t in decoded],
                })
                if keep_ids:
                    out["token_ids"], out["decoded"] = [x.astype(np.int32) for x in ids], decoded
                yield out

    extra = ", token_ids array<int>, decoded string" if keep_ids else ""
    return docs.select("doc_id", "text").mapInPandas(
        encode, "doc_id bigint, n_tokens bigint, ids_sha256 string, decoded_sha256 string" + extra)
