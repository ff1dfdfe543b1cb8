"""Quality rules: repetition counts, then a band of n-gram perplexity for each language.

Spark counts a modified Kneser-Ney model over the letters of all scripts from all documents: one model for each
language and one for texts without a language. The number of n-grams grows with the corpus, so
the model stays a table. Only the n-grams that make up a fixed share of all text are sent to every task, as
arrays sorted by their 64-bit hashes; their number has a bound. The rare ones
that a document holds are joined with the table, where for want of frequent keys no task gets more than others.

An n-gram counts once for each class that precedes it, at every length. So a text is no likelier for having
thousands of copies, and copies aren't rejected for being too predictable.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from regspan.llm.batches import TEXTS, stored, text_function
from regspan.llm.words import mix, span_hashes, spans, windows

ORDER = 5
#: An n-gram is frequent if it makes up at least one part in so many of all n-grams; so there are no more than that.
FREQUENT = 1 << 22
#: N-grams that a task adds up at a time.
CHUNK = 1 << 18
#: Rows in each batch that a task sends.
SENT = 1 << 16
#: A document is rejected when its log-perplexity is further from its language's median than this many
#: times the median distance.
SPREAD = 8.0
#: Bytes of text that numpy handles at a time; longer texts are handled alone.
PART = 1 << 18
#: What separates joined texts: one line break for each letter that an n-gram can see before a text.
GAP = "\n" * ORDER
COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]

#: What n-grams tell apart, by code point: in ASCII 26 letters, white space, digits, sentence marks and other
#: marks; beyond it, every character without its case.
_CLASS = np.arange(0x110000)
_CLASS[:128] = 29
_CLASS[65:91] = _CLASS[97:123] = np.arange(26)
_CLASS[[32, 9, 10, 11, 12, 13]] = 26
_CLASS[48:58] = 27
_CLASS[[ord(c) for c in ".,;:?!'\"-()"]] = 28
for _point in range(128, 0x1F000):  # no character beyond has a case
    if len(_lower := chr(_point).lower()) == 1:
        _CLASS[_point] = _CLASS[ord(_lower)]
#: An n-gram is a model's number and two numbers of three characters each, the later ones in ``low``.
GRAM = ["model", "high", "low"]
BITS = 21

_SYMBOL = np.zeros(256, bool)
_SYMBOL[[ord(c) for c in "#*$%&|<>"]] = True
#: Bytes that start a character of a word.
_IN_WORD = np.ones(256, bool)
_IN_WORD[[32, 9, 10, 11, 12, 13, *range(128, 192)]] = False


@dataclass(frozen=True)
class Joined:
    """Several texts as one byte array, so that each numpy call covers all of them. GAP line breaks precede
    each text: no word or line crosses them, and n-grams at a text's start see white space."""

    data: np.ndarray
    owner: np.ndarray  # the text of each byte
    first: np.ndarray  # where each text's gap starts
    letters: np.ndarray  # the classes of all characters, gaps included
    size: np.ndarray  # characters of each text

    @staticmethod
    def parts(texts: list[str | None]) -> Iterator[tuple[slice, Joined]]:
        """The texts in order, as many at a time as have about PART bytes; at least one and at most TEXTS."""
        held, at, size = [], 0, 0
        for i, text in enumerate(texts, 1):
            held.append(GAP + (text or ""))
            size += len(held[-1].encode("utf-8", "surrogatepass"))
            if size >= PART or len(held) == TEXTS or i == len(texts):
                data = [t.encode("utf-8", "surrogatepass") for t in held]
                whole = np.array([len(d) for d in data])
                letters = _CLASS[np.frombuffer("".join(held).encode("utf-32-le", "surrogatepass"), np.uint32)]
                yield slice(at, i), Joined(np.frombuffer(b"".join(data), np.uint8), np.repeat(np.arange(len(held)), whole),
                                           np.cumsum(whole) - whole, letters, np.array([len(t) for t in held]) - len(GAP))
                held, at, size = [], i, 0

    def total(self, values: np.ndarray) -> np.ndarray:
        """The sum of a value of each byte over each text."""
        return np.add.reduceat(values, self.first, dtype=np.int64)

    def count(self, owners: np.ndarray) -> np.ndarray:
        """How many of ``owners`` are each text."""
        return np.bincount(owners, minlength=len(self.first))

    def ngrams(self, models: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
        """The n-gram of four to six characters that ends at each character of the texts, and its text."""
        whole = self.size + len(GAP)
        inside = np.ones(len(self.letters), bool)
        inside[((np.cumsum(whole) - whole)[:, None] + np.arange(len(GAP))).ravel()] = False
        three = self.letters.copy()
        three[1:] |= self.letters[:-1] << BITS
        three[2:] |= self.letters[:-2] << 2 * BITS
        end = np.flatnonzero(inside)
        owner = np.repeat(np.arange(len(whole)), self.size)
        return models[owner], three[end - 3] & ((1 << BITS * (length - 3)) - 1), three[end], owner


def hashes_of(model: np.ndarray, high: np.ndarray, low: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each n-gram."""
    spread = model.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15)  # so that neighbouring numbers lie far apart
    return (mix(low.view(np.uint64) + spread) + high.view(np.uint64)).view(np.int64)


def _starts(ordered: np.ndarray) -> np.ndarray:
    """Where each run of equal values starts."""
    return np.flatnonzero(np.diff(ordered, prepend=ordered[:1] ^ 1))


def _add_up(parts: list[tuple[np.ndarray, ...]]) -> tuple[np.ndarray, ...]:
    """Sum the last column of equal n-grams (hash, model, high, low, uses)."""
    gram, *fields, uses = (np.concatenate(c) for c in zip(*parts, strict=True))
    order = np.argsort(gram)
    new = _starts(gram[order])
    return gram[order[new]], *(f[order[new]] for f in fields), np.add.reduceat(uses[order], new)


def count_ngrams(docs: DataFrame) -> DataFrame:
    """Uses of n-grams one longer than the model's, in all texts (model, text): (model, high, low, uses)."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple[np.ndarray, ...]] = []

        def total() -> Iterator[pa.RecordBatch]:
            columns = _add_up(held)[1:]
            held.clear()
            for start in range(0, len(columns[0]), SENT):
                part = (c[start:start + SENT] for c in columns)
                yield pa.RecordBatch.from_pydict(dict(zip([*GRAM, "uses"], part, strict=True)))

        for batch in batches:
            for at in range(0, batch.num_rows, TEXTS):
                part = batch.slice(at, TEXTS)
                models = part.column(0).to_numpy()
                for rows, texts in Joined.parts(part.column(1).to_pylist()):
                    gram = texts.ngrams(models[rows], ORDER + 1)[:3]
                    held.append(_add_up([(hashes_of(*gram), *gram, np.ones(len(gram[0]), np.int64))]))
                    if sum(len(h[0]) for h in held) >= CHUNK:
                        yield from total()
        if held:
            yield from total()

    return (docs.select("model", "text").mapInArrow(count, "model long, high long, low long, uses long")
            .groupBy(*GRAM).agg(F.sum("uses").alias("uses")))


def _without_first(length: int) -> list[Column]:
    """The model, high and low of a gram of ``length`` characters without its first one."""
    left = length - 1
    return [F.col("model"), *(F.col(name).bitwiseAND(F.lit((1 << BITS * n) - 1).cast("long")).alias(name)
                              for name, n in (("high", max(0, left - 3)), ("low", min(3, left))))]


def _discounts(counts: DataFrame) -> DataFrame:
    """What each model takes off counts of one, two, and three or more, and its number of n-grams: one row a model."""
    of = counts.groupBy("model").agg(
        F.count("*").alias("grams"), *(F.count_if(F.col("n") == k).alias(f"n{k}") for k in (1, 2, 3, 4)))
    y = F.col("n1") / (F.col("n1") + 2 * F.col("n2"))

    def cut(k: int) -> Column:
        a, b = F.col(f"n{k}"), F.col(f"n{k + 1}")
        told = F.least(F.lit(float(k)), F.greatest(F.lit(0.1), k - (k + 1) * y * b / a))
        return F.when((F.col("n1") > 0) & (F.col("n2") > 0) & (a > 0) & (b > 0), told).otherwise(0.5)

    return of.select("model", "grams", *(cut(k).alias(f"cut{k}") for k in (1, 2, 3)))


def kneser_ney(counts: DataFrame) -> DataFrame:
    """Interpolated modified Kneser-Ney costs of n-grams: (gram, uses, cost), gram as a hash and cost in nats.

    ``counts`` has the n-grams that are one longer. A context has no more continuations than its language has
    characters, so every window and join here deals small groups.
    """
    levels = [counts]
    for length in range(ORDER + 1, 1, -1):
        levels.append(stored(levels[-1].groupBy(*_without_first(length)).agg(
            F.count("*").alias("n"), F.sum("uses").alias("uses")), "ngrams"))
    shorter = None
    for length, level in enumerate(reversed(levels[1:]), 1):
        context = W.partitionBy("model", "high", F.shiftright("low", BITS))
        cut = F.when(F.col("n") == 1, F.col("cut1")).when(F.col("n") == 2, F.col("cut2")).otherwise(F.col("cut3"))
        rows = (level.join(F.broadcast(_discounts(level)), "model").withColumn("cut", cut)  # one row a model
                .select(*GRAM, "grams", "n", "uses", "cut", F.sum("n").over(context).alias("total"), F.sum("cut").over(context).alias("left")))
        if shorter is None:
            rows = rows.withColumn("lower", 1 / F.col("grams"))
        else:
            rest = [c.alias(f"short_{name}") for name, c in zip(GRAM, _without_first(length), strict=True)]
            known = shorter.select(*(F.col(name).alias(f"short_{name}") for name in GRAM), F.col("p").alias("lower"))
            rows = rows.select("*", *rest).join(known.hint("merge"), [f"short_{name}" for name in GRAM])
        p = (F.col("n") - F.col("cut") + F.col("left") * F.col("lower")) / F.col("total")
        shorter = stored(rows.select(*GRAM, "uses", p.alias("p")), "probabilities")

    def gram(model: pa.Array, high: pa.Array, low: pa.Array) -> pa.Array:
        return pa.array(hashes_of(*(c.to_numpy() for c in (model, high, low))))

    return shorter.select(F.arrow_udf(gram, "long")(*GRAM).alias("gram"), "uses", (-F.log("p")).alias("cost"))


def rule_counts(texts: Joined) -> list[np.ndarray]:
    """For each text: words, their code points, symbols, repeated lines with a word, and words in repeated
    3-word windows."""
    data = texts.data
    start, end = spans(data)
    breaks = np.flatnonzero(data == 10)
    first, last = breaks + 1, np.append(breaks[1:], len(data))
    worded = np.searchsorted(start, last) > np.searchsorted(start, first)
    first, last = first[worded], last[worded]
    hashes = span_hashes(data, np.concatenate([start, first]), np.concatenate([end, last]))
    n = len(start)
    word_of, line_of = texts.owner[start], texts.owner[first]
    _, new = np.unique(_within(hashes[n:], line_of), return_index=True)
    one_text = np.flatnonzero(word_of[2:] == word_of[:-2])
    triples = _within(windows(hashes[:n], 3)[one_text], word_of[one_text])
    ordered = np.sort(triples)
    often = ordered[1:][ordered[1:] == ordered[:-1]]
    again = np.zeros(0, np.int64)
    if len(often):
        again = one_text[often[np.minimum(np.searchsorted(often, triples), len(often) - 1)] == triples]
    inside = np.zeros(n, bool)
    for k in range(3):
        inside[again + k] = True
    return [texts.count(word_of), texts.total(_IN_WORD[data]), texts.total(_SYMBOL[data]),
            texts.count(line_of) - texts.count(line_of[new]), texts.count(word_of[inside])]


def _within(hashes: np.ndarray, owner: np.ndarray) -> np.ndarray:
    """Hashes that are equal only within one text."""
    return hashes + owner.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)


def costs_of(texts: Joined, models: np.ndarray, grams: np.ndarray, costs: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
    """The cost of each text's n-grams that are in the sorted ``grams``, and the n-grams that aren't.

    The last of ``grams`` is the largest number there is."""
    *fields, owner = texts.ngrams(models, ORDER)
    gram = hashes_of(*fields)
    order = np.argsort(gram)  # each n-gram is looked up once for all texts
    gram, owner = gram[order], owner[order]
    new = _starts(gram)
    place = np.searchsorted(grams, gram[new])
    known = grams[place] == gram[new]
    times = np.diff(new, append=len(gram))
    cost = np.repeat(np.where(known, costs[place], 0), times)
    rare = np.repeat(~known, times)
    order = np.argsort(owner[rare], kind="stable")
    return (np.bincount(owner, cost, len(texts.first)),
            np.split(gram[rare][order], np.cumsum(texts.count(owner[rare]))[:-1]))


def _measure(docs: DataFrame) -> DataFrame:
    """Rule counts, log-perplexity and a digest of the text of each row (doc_id, model, text)."""
    model = kneser_ney(stored(count_ngrams(docs), "ngrams"))
    total = model.agg(F.sum("uses")).first()[0] or 0
    frequent = F.col("uses") * FREQUENT >= total
    table = model.where(frequent).select("gram", F.col("cost").cast("float").alias("cost")).orderBy("gram").toArrow()
    known = docs.sparkSession.sparkContext.broadcast(tuple(
        np.append(table.column(k).to_numpy(), end) for k, end in enumerate((np.int64(2**63 - 1), np.float32(0)))))

    def measure(models: list[int], texts: list[str | None]) -> list[list]:
        fields: list[list] = [[] for _ in range(len(COUNTS) + 3)]
        for rows, part in Joined.parts(texts):
            values = *rule_counts(part), part.size, *costs_of(part, np.array(models[rows]), *known.value)
            for field, more in zip(fields, values, strict=True):
                field.extend(more)
        return fields

    schema = ", ".join(f"{c} long" for c in COUNTS) + ", n_letters long, cost double, rare array<long>"
    apply = text_function(schema, lambda: measure)
    rows = stored(docs.select("doc_id", "model", F.monotonically_increasing_id().alias("row"),
                              F.xxhash64("text").alias("digest"), apply("model", "text").alias("m"))
                  .select("doc_id", "model", "row", "digest", "m.*"), "rules")
    rare = (rows.select("row", F.explode("rare").alias("gram"))
            .join(model.where(~frequent).select("gram", F.col("cost").alias("more")).hint("merge"), "gram")
            .groupBy("row").agg(F.sum("more").alias("more")))
    cost = (F.col("cost") + F.coalesce("more", F.lit(0.0))) / F.greatest("n_letters", F.lit(1))
    return rows.drop("rare").join(rare.hint("merge"), "row", "left").select(
        "doc_id", "model", "digest", *COUNTS, cost.alias("log_perplexity"))


def apply_quality_rules(docs: DataFrame) -> DataFrame:
    """Judge every document by repetition rules and its language's perplexity band.

    Returns doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, base_failed, kept and
    log_perplexity for each row. Null and empty texts have no words and fail the rules. Each language has
    a model and a band of its own; rows without a language share one. The bands come from the distinct texts that pass the rules,
    so copies of a text don't move them.
    """
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    rows = stored(_measure(docs.select("doc_id", "text", F.xxhash64("lang").alias("model"))).withColumn("base_failed", failed), "scores")
    good = rows.where(~F.col("base_failed")).groupBy("model", "digest").agg(F.min("log_perplexity").alias("log_perplexity"))
    middle = good.groupBy("model").agg(F.percentile_approx("log_perplexity", 0.5, 10_000).alias("middle"))
    band = good.join(F.broadcast(middle), "model").groupBy("model", "middle").agg(
        (-F.percentile_approx(-F.abs(F.col("log_perplexity") - F.col("middle")), 0.5, 10_000)).alias("distance"))  # of two, the larger
    inside = F.abs(F.col("log_perplexity") - F.col("middle")) <= SPREAD * F.col("distance") + 1e-9
    return rows.join(F.broadcast(band), "model", "left").select(
        "doc_id", *COUNTS, "base_failed", (~F.col("base_failed") & F.coalesce(inside, F.lit(True))).alias("kept"), "log_perplexity")
