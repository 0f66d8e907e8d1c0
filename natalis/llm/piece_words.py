"""SentencePiece token ids through the library, with the ids of words that have been met kept."""

from __future__ import annotations

import re

import numpy as np

# No piece of the supported models continues past a word, so words are encoded apart.
_WORD = re.compile(" +[^ ]*|[^ ]+")
KEPT_WORDS = 300_000

# Stands in place of a word's ids that do not give back the word.
CHANGED = np.uint32(0xFFFFFFFF)


class PieceEncoder(dict):
    """Encodes texts by a SentencePiece BPE model; maps each word to its ids as bytes.

    ``piece_bytes`` has the bytes that each id stands for: a piece's text in UTF-8
    with its word marks as spaces, or the one byte of a byte piece.
    """

    def __init__(self, model: bytes):
        from sentencepiece import SentencePieceProcessor

        self.processor = SentencePieceProcessor(model_proto=model)
        ids = range(self.processor.get_piece_size())
        pieces = [self.processor.id_to_piece(i) for i in ids]
        if any("▁" in p.lstrip("▁") for p in pieces):
            raise ValueError("a piece of this model continues past a word")
        self.piece_bytes = [bytes([int(p[3:5], 16)]) if self.processor.is_byte(i) else
                            b"" if self.processor.is_control(i) or self.processor.is_unknown(i) else
                            p.replace("▁", " ").encode() for i, p in zip(ids, pieces)]

    def __missing__(self, word: str) -> bytes:
        if len(self) >= KEPT_WORDS:
            self.clear()
        # The library puts a space before what it encodes, unless that is empty.
        ids = self.processor.encode(word[1:]) or [self.processor.piece_to_id("▁")]
        same = b"".join(map(self.piece_bytes.__getitem__, ids)) == word.encode()
        self[word] = packed = np.array(ids if same else [CHANGED], "<u4").tobytes()
        return packed

    def encode(self, text: str) -> np.ndarray:
        """Ids of a text, which the model begins with a space; none for an empty text.

        Words that their ids do not give back are ``CHANGED``.
        """
        return np.frombuffer(b"".join(map(self.__getitem__, _WORD.findall(" " + text))), "<u4") if text else np.zeros(0, "<u4")
