"""Language identification by prediction by partial matching.

Each language has a tree of byte contexts of up to four bytes. A byte's cost in a language is the code
length that its tree gives under frozen statistics: the share of the byte after the longest known context,
or that context's escape cost and the cost after the context without its first byte. The language with the
shortest code wins. All trees share sorted tables with one column of costs for each language.
"""

from __future__ import annotations

import numpy as np
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from regspan.llm.batches import text_function
from regspan.llm.training import in_fold

CONTEXT = 4
_LETTER = regex.compile(r"\p{L}")


def _grams(data: np.ndarray) -> np.ndarray:
    """The last CONTEXT + 1 bytes up to each byte as one number; the text is taken to follow line breaks."""
    padded = np.concatenate([np.full(CONTEXT, 10, np.uint8), data]).astype(np.int64)
    key = padded[CONTEXT:].copy()
    for back in range(1, CONTEXT + 1):
        key |= padded[CONTEXT - back:len(padded) - back] << (8 * back)
    return key


class ContextTrees:
    """The context trees of all languages, with costs in bits."""

    def __init__(self, texts: dict[str, list[bytes]]) -> None:
        self.languages = sorted(texts)
        width = len(self.languages)
        grams = [np.concatenate([_grams(np.frombuffer(t, np.uint8)) for t in texts[name]]) for name in self.languages]
        self.levels: list[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]] = []
        for length in range(CONTEXT + 1):
            cut = [g & (256 ** (length + 1) - 1) for g in grams]
            keys = np.unique(np.concatenate(cut))
            count = np.stack([np.bincount(np.searchsorted(keys, c), minlength=len(keys)) for c in cut], 1)
            contexts, at = np.unique(keys >> 8, return_inverse=True)
            total, kinds = np.zeros((2, len(contexts), width))
            np.add.at(total, at, count)
            np.add.at(kinds, at, count > 0)
            with np.errstate(divide="ignore", invalid="ignore"):
                escape = np.where(total > 0, -np.log2(kinds / (total + kinds)), 0)
                found = -np.log2(count / (total + kinds)[at])
            shorter = escape[at] + self._cost(keys & (256**length - 1), length - 1)
            self.levels.append((keys, np.where(count > 0, found, shorter).astype(np.float32), contexts, escape.astype(np.float32)))

    def _cost(self, keys: np.ndarray, level: int) -> np.ndarray:
        """Bits of each key's last byte after its other ``level`` bytes, in each language."""
        if level < 0:
            return np.full((len(keys), len(self.languages)), 8, np.float32)
        known, cost, contexts, escape = self.levels[level]
        at = np.minimum(np.searchsorted(known, keys), len(known) - 1)
        out = cost[at]
        missed = np.flatnonzero(known[at] != keys)
        if len(missed):
            rest = keys[missed]
            place = np.minimum(np.searchsorted(contexts, rest >> 8), len(contexts) - 1)
            left = np.where((contexts[place] == rest >> 8)[:, None], escape[place], 0)
            out[missed] = left + self._cost(rest & (256**level - 1), level - 1)
        return out

    def code_lengths(self, data: np.ndarray) -> np.ndarray:
        """Bits that each language's tree takes to code the whole text."""
        total = np.zeros(len(self.languages))
        for at in range(0, len(data), 1 << 16):  # bounded memory for long texts
            before = min(at, CONTEXT)
            total += self._cost(_grams(data[at - before:at + (1 << 16)])[before:], CONTEXT).sum(0, np.float64)
        return total


def _folded(text: str | None) -> bytes:
    return (text or "").lower().encode("utf-8", "surrogatepass")


def train(docs: DataFrame, held_out, bytes_per_language: int = 500_000) -> ContextTrees | None:
    """Build trees from about ``bytes_per_language`` of text with a known language, outside the held-out
    fold. Documents are taken by a hash of their id, each language at its own rate, and of each language at
    least one; of a text, no more than ``bytes_per_language`` characters are learned. None without any."""
    draw = (F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) + 0.5) / (1 << 30)
    known = docs.where(F.col("lang").isNotNull() & (F.length("text") > 0) & ~held_out).select(
        "lang", "text", draw.alias("draw"))
    sizes = known.groupBy("lang").agg(  # one row per language
        F.sum(F.octet_length("text")).alias("total"), F.min("draw").alias("first"))
    taken = (F.col("draw") * F.col("total") < bytes_per_language) | (F.col("draw") == F.col("first"))
    rows = (known.join(F.broadcast(sizes), "lang").where(taken)
            .select("lang", F.substring("text", 1, bytes_per_language).alias("text")).collect())
    texts: dict[str, list[bytes]] = {}
    for r in rows:
        texts.setdefault(r.lang, []).append(_folded(r.text))
    return ContextTrees(texts) if texts else None


def identify_language(docs: DataFrame, bytes_per_language: int = 500_000) -> DataFrame:
    """Predict the language of every document; learn from ``lang`` outside the held-out quarter.

    Returns doc_id, held_out, lang_pred and score for each row. The score is the probability of the
    predicted language if all are equally likely beforehand and each byte counts a tenth, as bytes of a
    text depend on each other. Texts that are null or have no letter get ``und`` and 0. Of languages with equal
    code lengths, the first by name wins. Repeated rows each get a row; very long texts are coded piece by piece.
    """
    held_out = in_fold("doc_id", 4, 2)
    trees = docs.sparkSession.sparkContext.broadcast(train(docs, held_out, bytes_per_language))

    def one(text: str | None) -> tuple[str, float]:
        model = trees.value
        if model is None or text is None or not _LETTER.search(text):
            return "und", 0.0
        bits = model.code_lengths(np.frombuffer(_folded(text), np.uint8))
        best = int(bits.argmin())
        return model.languages[best], float(1 / np.exp2((bits[best] - bits) / 10).sum())

    predict = text_function("lang_pred string, score double",
                            lambda: lambda texts: [*zip(*map(one, texts), strict=True)])
    return docs.select("doc_id", held_out.alias("held_out"), predict("text").alias("p")).select("doc_id", "held_out", "p.*")
