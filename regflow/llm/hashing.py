"""Word and window hashes of whole batches of texts, computed with numpy.

A word is a run of bytes other than ASCII white space (``[^\\x20\\x09-\\x0D]+``).
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np

_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
#: 0 for ASCII white space, 1 for the bytes of words.
WORD_BYTES = np.ones(256, dtype=np.uint8)
WORD_BYTES[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = 0
_STEP = 1 << 16


def slices(texts: Sequence[str | None], most: int = 1_500_000) -> Iterator[slice]:
    """Cut a batch of texts into runs of about ``most`` characters, and under 2**16 texts, which bounds the memory of their hashes."""
    begin = size = 0
    for i, t in enumerate(texts):
        size += len(t or "")
        if size >= most or i - begin == 65_534:
            yield slice(begin, i + 1)
            begin, size = i + 1, 0
    if begin < len(texts):
        yield slice(begin, len(texts))


def mix(h: np.ndarray) -> np.ndarray:
    """Spread each hash's bits, so that any of them can pick a bucket."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


def _powers(base: np.uint64, n: int) -> np.ndarray:
    """1, base, base squared, ... modulo 2**64."""
    inner = np.cumprod(np.concatenate([[np.uint64(1)], np.full(min(n, _STEP), base)]))
    outer = np.cumprod(np.concatenate([[np.uint64(1)], np.full(n // _STEP, inner[-1])])) if n > _STEP else inner[:1]
    return (outer[:, None] * inner[None, :_STEP]).ravel()[:n] if n > _STEP else inner[:n]


def span_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hash of each run ``values[start:end]``; equal runs have equal hashes."""
    if not len(starts):
        return np.zeros(0, dtype=np.uint64)
    n = len(values)
    total = np.zeros(n + 1, dtype=np.uint64)
    np.cumsum(values * _powers(_BASE, n), out=total[1:])
    return mix((total[ends] - total[starts]) * _powers(_INVERSE, n + 1)[starts])


def runs(texts: Sequence[str | None], kind: np.ndarray = WORD_BYTES) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """All texts as bytes, with starts and ends of the runs of one kind, and where each text's runs begin.

    ``kind`` maps bytes to kinds; kind 0 separates and is left out. The last array has one entry more than texts.
    """
    encoded = [(t or "").encode("utf-8", "surrogatepass") for t in texts]
    data = np.frombuffer(b" ".join(encoded) + b" ", dtype=np.uint8)
    kinds = kind[data]
    edges = np.flatnonzero(np.diff(kinds, prepend=np.uint8(0)))
    starts, ends = edges[:-1], edges[1:]
    own = kinds[starts] > 0
    firsts = np.concatenate([[0], np.cumsum([len(e) + 1 for e in encoded])]).astype(np.int64)
    return data, starts[own], ends[own], np.searchsorted(starts[own], firsts)


def run_hashes(texts: Sequence[str | None], kind: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs, and where each text's runs begin."""
    data, starts, ends, firsts = runs(texts, kind)
    return span_hashes(data.astype(np.uint64) + np.uint64(1), starts, ends), firsts


def word_hashes(texts: Sequence[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of ``texts``, and where each text's words begin (one entry more than texts)."""
    return run_hashes(texts, WORD_BYTES)


def window_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """Hash of every run of ``size`` consecutive words, also those that cross from one text to the next."""
    at = np.arange(max(0, len(words) - size + 1))
    return span_hashes(words, at, at + size)
