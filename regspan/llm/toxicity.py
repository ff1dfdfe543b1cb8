"""Toxicity scores: gradient-boosted trees over dense features, calibrated by isotonic regression.

The features are densities of two lexicons, how close abusive words stand to a second-person pronoun,
capitals, punctuation, and words that hide an insult behind digits, symbols or spaced letters. One lexicon
is given below; the other is learned from the labelled sample, so that other languages are covered.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from regspan.llm.batches import text_function
from regspan.llm.boosting import Calibration, Trees, fit_isotonic, fit_trees
from regspan.llm.training import in_fold, labelled_sample

#: Abusive words by kind, lower case, without accents beyond ASCII.
LEXICON = {
    "insult": """arschloch asshole bastard bitch cabron clown connard coward creep cretin degenerate disgusting
        dumb dumbass estupido fool freak garbage hideous idiot idiota idiote idioten imbecile imbecil
        jerk lazy liar loser lowlife maggot miststueck moron morons mongrel parasite pathetic pig pendejo rat
        repulsive retard salaud scum scumbag shameful stupid subhuman swine trash trottel ugly useless
        vermin worthless wretch""",
    "profanity": """bloody bullshit crap damn fuck fucked fucker fucking joder merde mierda piss puta putain
        scheisse shit shitty""",
    "threat": """beat burn die hang hurt kill murder punch rape shoot stab strangle suffer""",
}
SECOND_PERSON = "du dein deine dich dir ihr te toi ton tu tus tú u ur usted vos votre vous you your youre yours yourself"

_KIND = {w.encode(): k for k, words in enumerate(LEXICON.values()) for w in words.split()}
_YOU = {w.encode() for w in SECOND_PERSON.split()}
#: Lower-case letters stay, capitals fold, bytes beyond ASCII stay, all else parts words.
_PLAIN = bytes(c + 32 if 65 <= c <= 90 else c if 97 <= c <= 122 or c >= 128 else 32 for c in range(256))
#: As above, with digits and symbols read as the letters they resemble.
_LOOKALIKE = bytes(dict(zip(b"013457@$!|", b"oieastasii", strict=True)).get(c, _PLAIN[c]) for c in range(256))
_HIDDEN = re.compile(rb"[A-Za-z][013457@$!|*]+[A-Za-z]")
_SPACED = re.compile(rb"(?<![A-Za-z])(?:[A-Za-z][ .*_-]){3,}[A-Za-z](?![A-Za-z])")
#: How many words apart an insult and a second-person pronoun still belong together.
NEAR = 6


def terms(text: str | None) -> list[str]:
    """The distinct words of a text in lower case, and their first five letters marked by ``*``."""
    data = (text or "").encode("utf-8", "surrogatepass").translate(_PLAIN)
    words = {w for w in data.decode("utf-8", "replace").lower().split() if len(w) > 2}
    return [*words, *{w[:5] + "*" for w in words if len(w) > 5}]


@dataclass(frozen=True)
class Learned:
    """Terms found mostly in toxic training documents, with the numbers of toxic and other documents."""

    index: dict[str, int]
    toxic: np.ndarray
    other: np.ndarray

    def measure(self, hits: list[int], label: float | None = None) -> list[float]:
        """Sum, maximum and number of the log-odds of terms in a document. For a training document,
        its own label is first taken out of the counts, so that it can't vouch for itself."""
        if not hits:
            return [0.0, 0.0, 0.0]
        toxic = self.toxic[hits] - (label == 1)
        weight = np.maximum(0, np.log((toxic + 0.3) / (self.other[hits] - (label == 0) + 1.5)))
        return [float(weight.sum()), float(weight.max()), float((weight > 0).sum())]


def learn_terms(sample: DataFrame, most: int = 5000) -> Learned:
    """The ``most`` telling terms that at least three toxic documents of the sample hold."""
    split = text_function("terms array<string>", lambda: lambda texts: [[terms(t) for t in texts]])
    rows = (
        sample.select("label", F.explode(split("text").terms).alias("term"))
        .groupBy("term").agg(F.sum("label").alias("toxic"), F.sum(1 - F.col("label")).alias("other"))
        .where((F.col("toxic") >= 3) & (F.col("toxic") > F.col("other")))
        .orderBy(F.desc(F.col("toxic") - 2 * F.col("other")), "term").limit(most).collect()
    )
    return Learned({r.term: i for i, r in enumerate(rows)}, np.array([r.toxic for r in rows]),
                   np.array([r.other for r in rows]))


def features(text: str | None) -> list[float]:
    """The features of one whole text that need no learned lexicon; all zero for a null or empty text."""
    data = (text or "").encode("utf-8", "surrogatepass")
    words = data.translate(_PLAIN).split()
    n = max(1, len(words))
    hits = [(i, _KIND[w]) for i, w in enumerate(words) if w in _KIND]
    count = [0, 0, 0]
    for _, kind in hits:
        count[kind] += 1
    near = sum(any(w in _YOU for w in words[max(0, i - NEAR):i + NEAR + 1]) for i, _ in hits)
    hidden = 0
    if _HIDDEN.search(data):
        hidden = max(0, sum(w in _KIND for w in data.translate(_LOOKALIKE).split()) - len(hits))
    for run in _SPACED.findall(data):
        hidden += re.sub(rb"[^a-z]", b"", run.lower()) in _KIND
    char = np.bincount(np.frombuffer(data, np.uint8), minlength=256)
    letters = max(1, int(char[65:91].sum() + char[97:123].sum() + char[192:].sum()))
    size = max(1, len(data))
    return [
        *(1000 * c / n for c in count), *(float(min(c, 20)) for c in count), float(len({words[i] for i, _ in hits})),
        1000 * near / n, float(min(near, 20)), 1000 * hidden / n, float(min(hidden, 20)),
        char[65:91].sum() / letters, char[33] / size, char[63] / size,
        char[[35, 36, 37, 38, 42, 64]].sum() / size, char[48:58].sum() / size, np.log1p(len(words)),
    ]


WIDTH = len(features(None)) + 3


@dataclass(frozen=True)
class Model:
    learned: Learned
    trees: Trees
    calibration: Calibration
    informed: bool  # whether the sample had both toxic and other documents

    def score(self, texts: list) -> np.ndarray:
        find = self.learned.index.get
        x = [features(t) + self.learned.measure([i for i in map(find, terms(t)) if i is not None]) for t in texts]
        return self.calibration(self.trees.margin(np.array(x, float).reshape(-1, WIDTH)))


def fit(sample: DataFrame) -> Model:
    """Fit trees on four fifths of a bounded sample of (doc_id, text, label) and calibrate on the rest."""
    learned = learn_terms(sample)
    measure = text_function("x array<double>, hits array<int>", lambda: lambda texts: [
        [features(t) for t in texts], [[i for i in map(learned.index.get, terms(t)) if i is not None] for t in texts]])
    rows = sample.select("doc_id", "label", measure("text").alias("m")).orderBy("doc_id").collect()
    x = np.array([r.m.x + learned.measure(r.m.hits, r.label) for r in rows], float).reshape(-1, WIDTH)
    y = np.array([r.label for r in rows], float)
    rest = np.arange(len(y)) % 5 == 4
    trees = fit_trees(x[~rest], y[~rest])
    return Model(learned, trees, fit_isotonic(trees.margin(x[rest]), y[rest]), len(np.unique(y)) > 1)


def fit_labelled(docs: DataFrame, labels: DataFrame, training_rows: int) -> Model:
    """Fit on the labelled documents outside the held-out fifth."""
    return fit(labelled_sample(docs, labels, "toxic", in_fold("doc_id", 5, 0), training_rows))


def score_function(model: Model):
    """A column function from text to score."""
    return text_function("score double", lambda: lambda texts: [model.score(texts)])


def score_toxicity(docs: DataFrame, labels: DataFrame, training_rows: int = 20_000) -> DataFrame:
    """Score every document; learn from labels outside the held-out fifth.

    Returns every row of ``docs`` as doc_id, held_out, score (higher: likelier toxic) and predicted
    (1 from a score of 0.5). Null and empty texts get the score of a text without words. At most
    ``training_rows`` labelled documents are used to fit; without any, every score is about 0.5.
    """
    score = score_function(fit_labelled(docs, labels, training_rows))
    return (docs.select("doc_id", in_fold("doc_id", 5, 0).alias("held_out"), score("text").score.alias("score"))
            .withColumn("predicted", (F.col("score") >= 0.5).cast("int")))


def keep_clean(docs: DataFrame, labels: DataFrame, training_rows: int = 20_000) -> DataFrame:
    """The rows of ``docs`` whose toxicity score is under 0.5, with all their columns.

    Unless both toxic and other documents are labelled, nothing tells them apart, and every row stays.
    """
    model = fit_labelled(docs, labels, training_rows)
    return docs.where(score_function(model)("text").score < 0.5) if model.informed else docs
