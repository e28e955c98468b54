"""Shared helpers for whole texts of any length: blockwise code points, hashed words and word shingles."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

#: Bytes that separate words: space, tab, newline, vertical tab, form feed, carriage return.
SPACE_CLASS = r"[\x20\x09-\x0D]"
WORD_CLASS = r"[^\x20\x09-\x0D]"

_MIX = np.uint64(0x9E3779B97F4A7C15)
_BYTE_CODES = np.random.Generator(np.random.PCG64(11)).integers(1, 2**64 - 1, 256, dtype=np.uint64)
_BASE = 0x5851F42D4C957F2D


def blocks(texts: list[str | None], size: int, overlap: int) -> Iterator[list[tuple[int, str]]]:
    """Group texts into blocks of about ``size`` characters as (index, piece) pairs.

    Long texts are cut into pieces that repeat the last ``overlap`` characters of the piece before, so a scan of
    short windows sees each window once and memory does not grow with the length of a text.
    """
    held, room = [], size
    for i, text in enumerate(texts):
        start = 0
        while text and start < len(text):
            piece = text[max(0, start - overlap):start + size]
            held.append((i, piece))
            room -= len(piece)
            start += size
            if room <= 0:
                yield held
                held, room = [], size
    if held:
        yield held


def mixed(values: np.ndarray) -> np.ndarray:
    """A 64-bit finaliser: spreads every input bit over the whole word."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def _powers(n: int, base: int) -> np.ndarray:
    steps = np.full(n, base, dtype=np.uint64)
    steps[:1] = 1
    return np.multiply.accumulate(steps)


_FORWARD = _powers(1 << 20, _BASE)
_BACK = _powers(1 << 20, pow(_BASE, -1, 1 << 64))


def word_hashes(text: str) -> np.ndarray:
    """A 64-bit hash for each white-space separated word, in order."""
    data = np.frombuffer(text.encode("utf-8", "replace"), dtype=np.uint8)
    inside = (data != 32) & ((data < 9) | (data > 13))
    edges = np.flatnonzero(np.diff(inside, prepend=False, append=False))
    starts, ends = edges[::2], edges[1::2]
    out, size = np.empty(len(starts), dtype=np.uint64), len(_FORWARD)
    done = 0
    while done < len(starts):  # words are hashed in stretches that share one table of powers
        first = starts[done]
        upto = max(done + 1, int(np.searchsorted(ends, first + size, side="right")))
        last = ends[upto - 1]
        if last - first > size:  # one word longer than the table
            out[done] = hash_bytes(data[first:last])
            done += 1
            continue
        sums = np.zeros(last - first + 1, dtype=np.uint64)
        np.cumsum(_BYTE_CODES[data[first:last]] * _FORWARD[:last - first], out=sums[1:])
        a, b = starts[done:upto] - first, ends[done:upto] - first
        out[done:upto] = mixed((sums[b] - sums[a]) * _BACK[a] + (b - a).astype(np.uint64))
        done = upto
    return out


def hash_bytes(data: np.ndarray) -> np.uint64:
    """The word hash of one word of any length, from blocks."""
    total, shift = 0, 1
    for at in range(0, len(data), len(_FORWARD)):
        part = _BYTE_CODES[data[at:at + len(_FORWARD)]]
        total = (total + shift * int(np.sum(part * _FORWARD[:len(part)], dtype=np.uint64))) % 2**64
        shift = shift * pow(_BASE, len(part), 2**64) % 2**64
    return mixed(np.array([(total + len(data)) % 2**64], dtype=np.uint64))[0]


def shingles(text: str | None, words: int = 5) -> np.ndarray:
    """The 64-bit hashes of all windows of ``words`` words, in order; a shorter text is one window, an empty one none."""
    hashes = word_hashes(text or "")
    if not len(hashes):
        return hashes
    words = min(words, len(hashes))
    out = np.zeros(len(hashes) - words + 1, dtype=np.uint64)
    for k in range(words):
        out = mixed(out * _MIX + hashes[k:k + len(out)] + np.uint64(k + 1))
    return out
