"""Words, shingles and stable 64-bit hashes of a text, computed with numpy over its UTF-8 bytes."""

from __future__ import annotations

import numpy as np

WORD = r"[^\x20\x09-\x0D]+"

_IS_SPACE = np.zeros(256, bool)
_IS_SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32

_RANDOM = np.random.Generator(np.random.PCG64(20))
_BYTE_VALUE = _RANDOM.integers(0, 2**64, 256, dtype=np.uint64)
_PLACE = _RANDOM.integers(0, 2**64, 64, dtype=np.uint64) | np.uint64(1)
_BASE = 0x9E3779B97F4A7C15
_powers: dict[str, np.ndarray] = {}


def text_bytes(text: str | None) -> np.ndarray:
    """The UTF-8 bytes of a text; none for null."""
    return np.frombuffer((text or "").encode("utf-8", "surrogatepass"), np.uint8)


def lower_ascii(data: np.ndarray) -> np.ndarray:
    """The bytes with A-Z lower-cased."""
    return _LOWER[data]


def spans(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end byte of each word."""
    inside = np.zeros(len(data) + 2, np.int8)
    inside[1:-1] = ~_IS_SPACE[data]
    edge = np.diff(inside)
    return np.flatnonzero(edge == 1), np.flatnonzero(edge == -1)


def mix(h: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every input bit reaches every output bit."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def span_hashes(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each byte span; equal spans have equal hashes in every process.

    The hash is a polynomial of random byte values, read off one running sum over the text.
    """
    total = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE_VALUE[data] * _power("up", _BASE, len(data)), out=total[1:])
    h = total[end] - total[start]
    return mix(h * _power("down", pow(_BASE, -1, 2**64), len(data) + 1)[start] + (end - start).astype(np.uint64))


def _power(name: str, base: int, n: int) -> np.ndarray:
    """The first n powers of ``base`` modulo 2**64, kept for the next text."""
    if name not in _powers or len(_powers[name]) < n:
        steps = np.full(max(1 << 16, 2 * n), base, np.uint64)
        steps[0] = 1
        _powers[name] = np.cumprod(steps, dtype=np.uint64)
    return _powers[name][:n]


def windows(hashes: np.ndarray, size: int) -> np.ndarray:
    """A hash of every run of ``size`` consecutive words; empty if there are fewer words."""
    n = len(hashes) - size + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    total = hashes[:n] * _PLACE[0]
    for k in range(1, size):
        total = total + hashes[k:k + n] * _PLACE[k]
    return mix(total)


def shingles(text: str | None, size: int = 5) -> np.ndarray:
    """The sorted distinct hashes of a text's word shingles, A-Z lower-cased.

    A text of fewer than ``size`` words has one shingle, all its words; a text without words has none.
    """
    data = lower_ascii(text_bytes(text))
    hashes = span_hashes(data, *spans(data))
    return np.unique(windows(hashes, min(size, len(hashes)) or 1))
