"""Splitting texts into lower-cased words and hashing them, many texts at a time.

A word is a run of ASCII letters and digits and of any characters beyond ASCII; only A-Z are
lower-cased. Words are represented by 64-bit hashes that are the same in every process, so that
they can be compared across tasks. Everything works on NumPy arrays over the UTF-8 bytes.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np

BLOCK_BYTES = 2 << 20
U = np.uint64


def _byte_table() -> np.ndarray:
    """Each byte's lower-cased word byte, or 0 where it separates words."""
    table = np.zeros(256, np.uint8)
    for low, high in ((0x30, 0x39), (0x61, 0x7A), (0x80, 0xFF)):
        table[low:high + 1] = np.arange(low, high + 1)
    table[0x41:0x5B] = np.arange(0x61, 0x7B)
    return table


WORD_BYTE = _byte_table()
SEPARATORS = bytes(b for b in range(256) if not WORD_BYTE[b])
_random = np.random.default_rng(20240501)
BYTE_VALUE = _random.integers(1, 2**63, 256, dtype=U) | U(1)
BASE = 0x9E3779B97F4A7C15
SHINGLE_BASE = 0xC2B2AE3D27D4EB4F


def _powers(base: int, n: int) -> np.ndarray:
    p = np.full(n, base, U)
    p[0] = 1
    return np.cumprod(p, dtype=U)


class _Powers:
    """Powers of the hash base and of its inverse modulo 2^64, made once for a process."""

    up = down = np.ones(1, U)

    @classmethod
    def upto(cls, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(cls.up) < n:
            cls.up, cls.down = _powers(BASE, n), _powers(pow(BASE, -1, 2**64), n)
        return cls.up, cls.down


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit hashes over all others."""
    h = (h ^ (h >> U(33))) * U(0xFF51AFD7ED558CCD)
    h = (h ^ (h >> U(33))) * U(0xC4CEB9FE1A85EC53)
    return h ^ (h >> U(33))


def _hash_block(data: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Hashes and start positions of the words of one block."""
    b = WORD_BYTE[np.frombuffer(data, np.uint8)]
    inside = np.zeros(len(b) + 2, np.int8)
    inside[1:-1] = b > 0
    edge = np.diff(inside)
    start, end = np.flatnonzero(edge == 1), np.flatnonzero(edge == -1)
    up, down = _Powers.upto(len(b) + 1)
    total = np.zeros(len(b) + 1, U)
    np.cumsum(BYTE_VALUE[b] * up[:len(b)], out=total[1:], dtype=U)
    return mix((total[end] - total[start]) * down[start]), start


def _blocks(text: bytes) -> Iterator[bytes]:
    """Parts of a long text, cut only between words."""
    at = 0
    while len(text) - at > BLOCK_BYTES:
        cut = at + BLOCK_BYTES
        while cut < len(text) and WORD_BYTE[text[cut]]:
            cut += 1
        yield text[at:cut]
        at = cut
    yield text[at:]


def slices(texts: Sequence[str | None]) -> Iterator[tuple[int, int]]:
    """Ranges of texts of about one block together; a longer text is alone in its range."""
    first = size = 0
    for i, t in enumerate(texts):
        n = len(t) if t else 0
        if size and size + n > BLOCK_BYTES:
            yield first, i
            first, size = i, 0
        size += n + 1
    if first < len(texts):
        yield first, len(texts)


def word_hashes(texts: Sequence[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """The word hashes of all texts in order, and where each text's words begin.

    The words of text i are hashes[offsets[i]:offsets[i + 1]]; a null text has none.
    """
    raw = [t.encode() if t else b"" for t in texts]
    if len(raw) == 1:
        parts = [_hash_block(x)[0] for x in _blocks(raw[0])]
        h = np.concatenate(parts)
        return h, np.array([0, len(h)])
    h, start = _hash_block(b"\n".join(raw))
    begins = np.concatenate([[0], np.cumsum([len(x) + 1 for x in raw])])
    return h, np.searchsorted(start, begins)


def shingles(hashes: np.ndarray, offsets: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every run of `size` words within a text; a shorter text is one run, unless empty."""
    n = np.diff(offsets)
    made = np.where(n >= size, n - size + 1, np.minimum(n, 1))
    out = np.concatenate([[0], np.cumsum(made)])
    long = np.repeat(n >= size, made)
    at = np.arange(out[-1]) - np.repeat(out[:-1], made) + np.repeat(offsets[:-1], made)
    padded = np.concatenate([hashes, np.zeros(size, U)])
    end = np.repeat(offsets[1:], made)
    total = np.zeros(len(at), U)
    for j in range(size):
        word = padded[at + j]
        total = total * U(SHINGLE_BASE) + np.where(long | (at + j < end), word, U(0))
    return mix(total), out
