"""Words of many texts as flat numpy arrays of 64-bit codes.

Texts are joined as UTF-8 bytes, cut at separator bytes and hashed with prefix
sums, so no Python code runs per word. Equal words get equal codes in every
process; two different words share one with a chance of about 2**-64.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import lru_cache

import numpy as np

U64 = np.uint64
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)

# Bytes of one batch of texts that are turned into arrays at a time: each byte
# takes about 40 bytes of temporary arrays.
CHUNK_BYTES = 1 << 20

WHITE_SPACE = np.zeros(256, bool)
WHITE_SPACE[[0x20, *range(0x09, 0x0E)]] = True

# Everything in ASCII but letters and digits; bytes of other characters are words.
NOT_ALPHANUMERIC = np.ones(256, bool)
NOT_ALPHANUMERIC[[*range(0x30, 0x3A), *range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)]] = False


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit codes so that every output bit depends on every input bit."""
    x = x.astype(U64)
    x ^= x >> U64(30)
    x *= U64(0xBF58476D1CE4E5B9)
    x ^= x >> U64(27)
    x *= U64(0x94D049BB133111EB)
    x ^= x >> U64(31)
    return x


@lru_cache(maxsize=2)  # of the last length; tables of several lengths would stay in every worker
def _powers(base: int, bits: int) -> np.ndarray:
    out = np.full(1 << bits, base, U64)
    out[0] = 1
    return np.multiply.accumulate(out)


_BYTE_CODES = mix(np.arange(1, 257, dtype=U64) * U64(_BASE))
_LOWER_CODES = _BYTE_CODES.copy()
_LOWER_CODES[0x41:0x5B] = _BYTE_CODES[0x61:0x7B]


def span_codes(data: np.ndarray, start: np.ndarray, end: np.ndarray, lower: bool = True) -> np.ndarray:
    """Code of every stretch of bytes from ``start`` to ``end``, which depends on its bytes alone."""
    bits = max(20, int(data.size).bit_length())
    sums = np.zeros(data.size + 1, U64)
    np.cumsum((_LOWER_CODES if lower else _BYTE_CODES)[data] * _powers(_BASE, bits)[:data.size], out=sums[1:])
    return mix((sums[end] - sums[start]) * _powers(_INVERSE, bits)[start] + (end - start).astype(U64))


def word_codes(texts: Sequence[str | None], separators: np.ndarray,
               lower: bool = True) -> tuple[np.ndarray, np.ndarray]:
    """Codes of all words in order, and where each text's words begin.

    The second array has one entry more than there are texts; words of text i
    are ``codes[at[i]:at[i + 1]]``. ``lower`` folds A-Z. A null text has none.
    """
    raw = [(t or "").encode("utf-8", "replace") for t in texts]
    data = np.frombuffer(b" ".join([*raw, b""]), np.uint8)
    inside = ~separators[data]
    edge = np.flatnonzero(np.diff(inside, prepend=False, append=False))
    start, end = edge[::2], edge[1::2]
    codes = span_codes(data, start, end, lower)
    text_start = np.concatenate([[0], np.cumsum([len(r) + 1 for r in raw])])
    return codes, np.searchsorted(start, text_start)


def window_codes(codes: np.ndarray, width: int) -> np.ndarray:
    """Code of every run of ``width`` consecutive words (none if there are fewer)."""
    n = codes.size - width + 1
    if n <= 0:
        return codes[:0]
    out = np.zeros(n, U64)
    for k in range(width):
        out = out * U64(_BASE) + codes[k:k + n]
    return mix(out + U64(width))


def slices(texts: Sequence[str | None], limit: int = CHUNK_BYTES) -> Iterator[slice]:
    """Cut a batch where its text passes ``limit`` characters; one text is never cut."""
    start = size = 0
    for i, t in enumerate(texts):
        size += len(t or "")
        if size >= limit:
            yield slice(start, i + 1)
            start, size = i + 1, 0
    if start < len(texts):
        yield slice(start, len(texts))
