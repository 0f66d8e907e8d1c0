"""Byte-level BPE token ids, with the ids of words that have been met kept."""

from __future__ import annotations

import json
import re
from array import array
from functools import lru_cache

import numpy as np

# Stretches that the tokenizer never joins: white space with the word after it, which
# may leave out punctuation that follows. \x1c to \x1f are no white space to it.
_STRETCH = re.compile(r"""[^\S\x1c-\x1f]*+(?:[^\W_]++(?=[!-/:-@\[-`{-~])|[\S\x1c-\x1f]++)|\s+""")

# Stretches whose ids one Python worker keeps before it starts afresh.
KEPT_STRETCHES = 600_000


class ByteBpeEncoder(dict):
    """Encodes texts by a ``tokenizers`` file; maps each stretch to its ids as bytes.

    ``plain`` takes the strings of special tokens as ordinary text.
    """

    def __init__(self, tokenizer: str, plain: bool = False):
        from tokenizers import Tokenizer

        settings = json.loads(tokenizer)
        cut = settings["pre_tokenizer"] or {}
        if settings["normalizer"] or cut.get("type") != "ByteLevel" or not cut["use_regex"] or cut["add_prefix_space"]:
            raise ValueError("only byte-level tokenizers that keep text as it is are supported")
        self.tokenizer = Tokenizer.from_str(tokenizer)
        self.tokenizer.encode_special_tokens = plain
        self.size = self.tokenizer.get_vocab_size()

    def __missing__(self, stretch: str) -> bytes:
        if len(self) >= KEPT_STRETCHES:
            self.clear()
        self[stretch] = ids = array("I", self.tokenizer.encode(stretch, add_special_tokens=False).ids).tobytes()
        return ids

    def encode(self, text: str | None) -> np.ndarray:
        """Ids of a text without added special tokens; none for a null text."""
        return np.frombuffer(b"".join(map(self.__getitem__, _STRETCH.findall(text or ""))), "<u4")


@lru_cache(maxsize=2)
def byte_encoder(tokenizer: str, plain: bool = False) -> ByteBpeEncoder:
    """The encoder of this process, so that later tasks find the stretches of earlier ones."""
    return ByteBpeEncoder(tokenizer, plain)


def token_bytes(vocabulary: dict[str, int]) -> list[bytes]:
    """The bytes that each id of a byte-level vocabulary stands for.

    Such vocabularies write printable bytes of Latin-1 as themselves and the
    others, in order, as the characters from U+0100 on.
    """
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    byte_of = {chr(b): b for b in printable}
    byte_of |= {chr(0x100 + i): b for i, b in enumerate(b for b in range(256) if b not in printable)}
    out = [b""] * (max(vocabulary.values()) + 1)
    for token, i in vocabulary.items():
        out[i] = bytes(map(byte_of.__getitem__, token))
    return out
