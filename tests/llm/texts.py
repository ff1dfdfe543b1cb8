"""Small made-up corpora with odd rows, and plain restatements to compare operators with."""

from __future__ import annotations

import random

WORDS = "the of and to a in river stone cloud Market über señal 日本 train, house. light paper green".split(" ")
ODD = [None, "", " \t\n ", "one", "\n\n", "It's <|endoftext|> 🎉 don't ", "x" * 3000, "word " * 400]


def prose(seed: int, n: int) -> str:
    draw = random.Random(seed)
    return " ".join(draw.choice(WORDS) + str(draw.randrange(60)) for _ in range(n))


def corpus(spark, texts, **columns):
    """Documents with ids from 0, and columns whose names could clash with inner ones."""
    rows = [(i, t, "en", "a", "kept", 7, "m") for i, t in enumerate(texts)]
    names = "doc_id long, text string, lang string, source string, drop string, id int, mix string"
    return spark.createDataFrame(rows, names)


def by_id(df):
    return {r["doc_id"]: r for r in df.collect()}
