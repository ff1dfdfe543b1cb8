"""Fingerprints of documents that don't depend on the order of paragraphs and follow edits.

A paragraph is a line of the text. It is hashed to a vector, and a text's fingerprint is the sum of its
paragraphs' vectors, each place modulo a power of two. So texts with the same paragraphs in any order have the same fingerprint,
and inserting or deleting a paragraph adds or subtracts its vector, without the rest of the text.

The vector has two parts. The first 8 places, modulo 2**64, come from the BLAKE2b digest of the paragraph and tell texts
apart. The other 128, modulo 2**32, tell how alike texts are: each run of up to 12 bytes adds or subtracts one at a
place drawn by its hash. Inner products of these places estimate how many runs two texts share.
"""

from __future__ import annotations

import base64
import hashlib

import numpy as np
from pyspark.sql import Column

from regspan.llm.batches import text_function
from regspan.llm.words import mix

DIGEST_PLACES = 8
PLACES = 128
#: Bytes in a run.
RUN = 12
#: Runs that numpy handles at a time.
PART = 1 << 18
#: A fingerprint: both parts, as unsigned numbers that wrap.
Print = tuple[np.ndarray, np.ndarray]


def fingerprint_of(text: str | None) -> Print:
    """The fingerprint of a text; null and empty texts are one empty paragraph."""
    data = (text or "").encode("utf-8", "surrogatepass")
    digests = b"".join(hashlib.blake2b(p).digest() for p in data.split(b"\n"))
    apart = np.frombuffer(digests, np.uint64).reshape(-1, DIGEST_PLACES).sum(0, np.uint64)
    # Line breaks before each paragraph keep runs from reaching into the one before.
    spaced = np.frombuffer(b"\n" * (RUN - 1) + data.replace(b"\n", b"\n" * RUN) + b"\n" * 4, np.uint8)
    count = np.zeros(2 * PLACES, np.int64)
    for at in range(0, len(spaced) - RUN - 3, PART):
        part = spaced[at:at + PART + RUN + 3]
        eight = np.lib.stride_tricks.sliding_window_view(part, 8).copy().view(np.uint64).ravel()
        run = mix(eight[:-8] + mix(eight[4:-4] >> np.uint64(32)))
        count += np.bincount((run[part[RUN - 1:-4] != 10] >> np.uint64(56)).astype(np.int64), minlength=2 * PLACES)
    return apart, (count[::2] - count[1::2]).astype(np.uint32)


def to_text(value: Print) -> str:
    return base64.b64encode(b"".join(part.tobytes() for part in value)).decode()


def from_text(value: str) -> Print:
    data = base64.b64decode(value)
    return np.frombuffer(data[:8 * DIGEST_PLACES], np.uint64), np.frombuffer(data[8 * DIGEST_PLACES:], np.uint32)


def _likeness(a: str, b: str) -> float:
    if a == b:
        return 1.0
    x, y = (from_text(p)[1].view(np.int32).astype(np.float64) for p in (a, b))
    both = x @ x + y @ y
    return float(np.clip(2 * (x @ y) / both, 0, 1)) if both else 0.0


def _of_prints(kind: str, apply) -> object:
    """A function of two columns of fingerprints; null if either is null."""
    run = text_function(f"value {kind}", lambda: lambda left, right: [
        [None if a is None or b is None else apply(a, b) for a, b in zip(left, right, strict=True)]])
    return lambda left, right: run(left, right)["value"]


def fingerprint(text: str | Column) -> Column:
    """The fingerprint of each text, as Base64. Repeated texts have equal ones; texts of any length are read whole."""
    return text_function("value string", lambda: lambda texts: [[to_text(fingerprint_of(t)) for t in texts]])(text)["value"]


def compare_texts(*texts: str | Column) -> Column:
    """For the texts of each row, their ``fingerprints`` and how ``near`` each one is to the first: a struct of two arrays.

    This takes one pass over all texts, where ``fingerprint`` and ``likeness`` would take one for each column.
    """
    def compare(*columns: list[str | None]) -> list[list]:
        prints = [[to_text(fingerprint_of(t)) for t in row] for row in zip(*columns, strict=True)]
        return [prints, [[_likeness(row[0], p) for p in row] for row in prints]]

    return text_function("fingerprints array<string>, near array<double>", lambda: compare)(*texts)


def with_paragraphs(left: str | Column, right: str | Column) -> Column:
    """The fingerprint of a text after the paragraphs of another one are inserted anywhere, from both fingerprints."""
    return _of_prints("string", lambda a, b: to_text(tuple(x + y for x, y in zip(from_text(a), from_text(b), strict=True))))(left, right)


def without_paragraphs(left: str | Column, right: str | Column) -> Column:
    """The fingerprint of a text after the paragraphs of another one, which it holds, are deleted."""
    return _of_prints("string", lambda a, b: to_text(tuple(x - y for x, y in zip(from_text(a), from_text(b), strict=True))))(left, right)


def likeness(left: str | Column, right: str | Column) -> Column:
    """An estimate of how much two texts share, from 0 to 1, by their fingerprints; 1 for equal ones.

    It is twice the number of shared runs over the number of all runs. It is off by about 0.09 (one deviation).
    """
    return _of_prints("double", _likeness)(left, right)
