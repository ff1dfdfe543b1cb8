"""Byte-level BPE encoding and decoding with the vocabulary of a ``tokenizers`` JSON file.

A piece of text is a doubly linked list of symbols. A priority queue holds the merges of neighbours by
rank; entries whose symbols have changed meanwhile are skipped. Decoding joins vocabulary strings.
"""

from __future__ import annotations

import hashlib
import heapq
import json

import numpy as np
import regex
from pyspark.sql import DataFrame

from regspan.llm.batches import text_function

#: How byte-level BPE parts a text before merging.
PIECE = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
#: Encoded pieces that a task keeps at most before it starts anew.
KEPT_PIECES = 400_000


def _byte_of_character() -> dict[str, int]:
    """Byte-level vocabularies write printable Latin-1 characters as they are, other bytes from U+0100 on."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


class BytePairs:
    """The vocabulary: token bytes by id, and the rank and result of each merge of two ids."""

    def __init__(self, definition: str) -> None:
        """``definition`` is the text of the JSON file."""
        told = json.loads(definition)
        ids, byte = told["model"]["vocab"], _byte_of_character()
        special = {t["content"]: t["id"] for t in told["added_tokens"]}
        self.strings = {i: bytes(byte[c] for c in t) for t, i in ids.items()}
        self.strings |= {i: t.encode() for t, i in special.items()}
        self.first = [ids[c] for c, _ in sorted(byte.items(), key=lambda x: x[1])]
        pairs = (m if isinstance(m, list) else m.split(" ") for m in told["model"]["merges"])
        self.merges = {(ids[a], ids[b]): (rank, ids[a + b]) for rank, (a, b) in enumerate(pairs)}
        self.special = {t: np.array([i], "<u4").tobytes() for t, i in special.items()}
        self.part = regex.compile("(" + "|".join(map(regex.escape, special)) + ")") if special else None
        self.piece = regex.compile(PIECE)
        self.kept: dict[str, bytes] = {}

    def merge(self, piece: bytes) -> list[int]:
        """The token ids of one piece."""
        symbol = [self.first[b] for b in piece]
        end = len(symbol)
        merges = self.merges
        queue = [(*found, i, i + 1) for i, pair in enumerate(zip(symbol, symbol[1:], strict=False)) if (found := merges.get(pair))]
        if not queue:
            return symbol
        before, after = list(range(-1, end - 1)), list(range(1, end + 1))
        queue = [(rank, i, j, symbol[i], symbol[j], new) for rank, new, i, j in queue]
        heapq.heapify(queue)
        while queue:
            _, i, j, left, right, new = heapq.heappop(queue)
            if symbol[i] != left or after[i] != j or symbol[j] != right:
                continue  # stale: a neighbour has merged meanwhile
            symbol[i], symbol[j] = new, -1
            k = after[i] = after[j]
            if k < end:
                before[k] = i
                if found := merges.get((new, symbol[k])):
                    heapq.heappush(queue, (found[0], i, k, new, symbol[k], found[1]))
            h = before[i]
            if h >= 0 and (found := merges.get((symbol[h], new))):
                heapq.heappush(queue, (found[0], h, i, symbol[h], new, found[1]))
        return [s for s in symbol if s >= 0]

    def encode(self, text: str) -> bytes:
        """The token ids of a text as little-endian unsigned 32-bit integers."""
        if self.part and self.part.search(text):
            return b"".join(self.special.get(t) or self._encode(t) for t in self.part.split(text))
        return self._encode(text)

    def _encode(self, text: str) -> bytes:
        pieces, kept = self.piece.findall(text), self.kept
        if len(kept) > KEPT_PIECES:
            kept.clear()
        for p in set(pieces).difference(kept):
            kept[p] = np.array(self.merge(p.encode()), "<u4").tobytes()
        return b"".join(map(kept.__getitem__, pieces))

    def decode(self, ids: bytes) -> str:
        """The text of packed token ids; bytes that aren't UTF-8 become U+FFFD."""
        return b"".join(map(self.strings.__getitem__, np.frombuffer(ids, "<u4").tolist())).decode("utf-8", "replace")


def bpe_function(spark, tokenizer_path: str, schema: str, result):
    """A column function that gives ``result(vocabulary, text)`` as a struct of ``schema`` for each text.

    The driver reads the file; tasks get its vocabulary, whose size is fixed.
    """
    with open(tokenizer_path, encoding="utf-8") as f:
        definition = spark.sparkContext.broadcast(f.read())

    def prepare():
        key = hashlib.sha256(definition.value.encode()).hexdigest()
        if key not in _LOADED:
            _LOADED.clear()
            _LOADED[key] = BytePairs(definition.value)
        return lambda texts: [*zip(*(result(_LOADED[key], t or "") for t in texts), strict=True)]

    return text_function(schema, prepare)


#: The vocabulary that this Python worker used last, with its encoded pieces.
_LOADED: dict[str, BytePairs] = {}


def _round_trip(pairs: BytePairs, text: str) -> tuple[int, str, str]:
    ids = pairs.encode(text)
    return len(ids) // 4, hashlib.sha256(ids).hexdigest(), hashlib.sha256(pairs.decode(ids).encode()).hexdigest()


def token_digests(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Encode and decode every whole text.

    Returns doc_id, n_tokens, ids_sha256 (of the ids as little-endian unsigned 32-bit integers) and
    decoded_sha256 (of the decoded text in UTF-8) for each row. A null text counts as empty: no tokens.
    """
    digest = bpe_function(docs.sparkSession, tokenizer_path, "n_tokens long, ids_sha256 string, decoded_sha256 string", _round_trip)
    return docs.select("doc_id", digest("text").alias("t")).select("doc_id", "t.*")


def _encoded(pairs: BytePairs, text: str) -> tuple[int, np.ndarray, bool]:
    ids = pairs.encode(text)
    return len(ids) // 4, np.frombuffer(ids, "<i4"), pairs.decode(ids) == text


def encode_documents(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Every row of ``docs`` as doc_id, n_tokens, its token_ids in order, and whether they decode to its text."""
    ids = bpe_function(docs.sparkSession, tokenizer_path, "n_tokens long, token_ids array<int>, decodes boolean", _encoded)
    return docs.select("doc_id", ids("text").alias("t")).select("doc_id", "t.*")
