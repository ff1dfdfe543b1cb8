"""Classifiers by held-out accuracy, rules and mixing by restatement, tokens by an independent encoder."""

import hashlib
import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from tokenizers import Tokenizer

from regspan.llm import bpe, jobs, language, mixing, perplexity, quality, toxicity
from texts import ODD, by_id, corpus, prose

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def held_out_accuracy(scores, labels, label):
    told = {r["doc_id"]: r[label] for r in labels.collect()}
    rows = [r for r in scores.collect() if r["held_out"] and r["doc_id"] in told]
    assert all(0 <= r["score"] <= 1 for r in rows)
    return np.mean([r["predicted"] == told[r["doc_id"]] for r in rows])


def test_classifiers_on_held_out_documents(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.01")
    assert held_out_accuracy(jobs.toxicity_scores(spark, folder), jobs.labels(spark, folder), "toxic") > 0.9
    assert held_out_accuracy(jobs.quality_scores(spark, folder), jobs.labels(spark, folder), "quality") > 0.93
    known = {r["doc_id"]: r["lang"] for r in jobs.documents(spark, folder).collect()}
    rows = [r for r in jobs.languages(spark, folder).collect() if r["held_out"]]
    assert all(r["held_out"] == (zlib.crc32(str(r["doc_id"]).encode()) % 4 == 2) for r in rows)
    assert np.mean([r["lang_pred"] == known[r["doc_id"]] for r in rows]) > 0.97


def test_scores_without_labels_and_with_odd_texts(spark):
    docs = corpus(spark, ODD)
    labels = spark.createDataFrame([], "doc_id long, toxic int, quality int")
    for scores in (toxicity.score_toxicity(docs, labels), quality.score_quality(docs, labels)):
        assert {r["doc_id"] for r in scores.collect() if 0.4 < r["score"] < 0.6} == set(range(len(ODD)))
    one_kind = [spark.createDataFrame([(i, toxic) for i in range(len(ODD))], "doc_id long, toxic int") for toxic in (None, 0, 1)]
    for useless in (labels, *one_kind):
        left = toxicity.keep_clean(docs, useless)
        assert left.columns == docs.columns and left.count() == len(ODD)
    told = by_id(language.identify_language(docs))
    assert [told[i]["lang_pred"] for i in range(5)] == ["und", "und", "und", "en", "und"]


def test_languages_with_few_long_texts_and_texts_without_letters(spark):
    rows = [(i, "the cat sat on the mat and the dog ran after it " * 3, "en") for i in range(20)]
    rows += [(100 + i, "o gato dorme na cama e o cachorro corre atras dele " * 200, "pt") for i in range(8)]
    rows += [(200, "\u00bd \u00b2 \u2460 12", None), (201, "\u2167", None), (202, "o cachorro dorme", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    told = by_id(language.identify_language(docs, bytes_per_language=2_000))
    assert [told[i]["lang_pred"] for i in (0, 100, 200, 201, 202)] == ["en", "pt", "und", "und", "pt"]


def rules(text):
    words = WORD.findall(text or "")
    triples = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    often = Counter(triples)
    again = {i + k for i, t in enumerate(triples) if often[t] > 1 for k in range(3)}
    lines = Counter(x for x in (text or "").split("\n") if WORD.search(x))
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")),
            sum(lines.values()) - len(lines), len(again))


def test_quality_rules(spark):
    texts = ODD + [prose(i, 60 + i) for i in range(40)] + ["a b c\na b c\n# * é\n" * 30, "qxz!zq? " * 3 + "J@v#k " * 60]
    got = by_id(perplexity.apply_quality_rules(corpus(spark, texts)))
    for i, t in enumerate(texts):
        counts = rules(t)
        assert tuple(got[i])[1:6] == counts
        failed = counts[0] < 50 or 100 * counts[4] > 50 * counts[0]
        assert got[i]["base_failed"] == failed and not (failed and got[i]["kept"])
    assert all(got[len(ODD) + i]["kept"] for i in range(40))


def test_copies_do_not_narrow_the_band(spark):
    texts = [prose(0, 80)] * 60 + [prose(i, 60 + i) for i in range(1, 41)]
    assert all(r["kept"] for r in perplexity.apply_quality_rules(corpus(spark, texts)).collect())


def test_random_letters_of_any_script_are_rejected(spark):
    """Made-up texts of common words, and one of random letters in words of the same lengths."""
    draw = random.Random(1)
    for common in ("река камень город зелёный свет бумага поезд дом рынок облако и на тихий вечер".split(),
                   "ποτάμι πέτρα πόλη πράσινο φως χαρτί τρένο σπίτι αγορά σύννεφο και στο ήσυχο βράδυ".split()):
        letters = sorted(set("".join(common)))
        texts = [" ".join(draw.choices(common, k=150)) for _ in range(40)]
        texts.append(" ".join("".join(draw.choices(letters, k=len(w))) for w in texts[0].split()))
        kept = {i: r["kept"] for i, r in by_id(perplexity.apply_quality_rules(corpus(spark, texts))).items()}
        assert not kept.pop(40) and sum(kept.values()) >= 39


def test_a_language_is_judged_alone(spark):
    texts = [prose(i, 60) for i in range(6)] + [prose(i, 50) for i in range(100, 170)]
    docs = corpus(spark, texts).selectExpr("doc_id", "text", "case when doc_id < 2 then 'a' when doc_id < 4 then 'b' else 'en' end lang")
    among, alone = (by_id(perplexity.apply_quality_rules(d)) for d in (docs, docs.where("lang = 'a'")))
    for i in range(2):
        assert among[i]["kept"] and alone[i]["kept"]
        assert among[i]["log_perplexity"] == pytest.approx(alone[i]["log_perplexity"], rel=1e-5)


def plain_kneser_ney(grams):
    """Probability of each n-gram, straight from the definition."""
    levels = [Counter(g[1:] for g in set(grams))]
    while len(next(iter(levels[-1]))) > 1:
        levels.append(Counter(g[1:] for g in levels[-1]))
    known = {(): 1 / len(levels[-1])}
    for level in reversed(levels):
        n = Counter(level.values())
        y = n[1] / (n[1] + 2 * n[2]) if n[1] and n[2] else 0
        cut = {k: min(k, max(0.1, k - (k + 1) * y * n[k + 1] / n[k])) if y and n[k] and n[k + 1] else 0.5 for k in (1, 2, 3)}
        after = {}
        for g, c in level.items():
            after.setdefault(g[:-1], []).append(c)
        known |= {g: (c - cut[min(c, 3)] + sum(cut[min(x, 3)] for x in after[g[:-1]]) * known[g[1:]]) / sum(after[g[:-1]])
                  for g, c in level.items()}
    return known


@pytest.mark.parametrize("frequent", [1 << 22, 400, 1])
def test_perplexity_matches_the_definition(spark, monkeypatch, frequent):
    """Whether n-grams are looked up in the arrays or joined, also for equal rows and two languages."""
    monkeypatch.setattr(perplexity, "FREQUENT", frequent)
    texts = [prose(i, 60) for i in range(12)] + ["Zq9!", "Zq9!", "", None]
    docs = corpus(spark, texts).selectExpr("doc_id", "text", "case when doc_id % 3 = 0 then null else 'en' end lang")
    got = by_id(perplexity.apply_quality_rules(docs))

    def grams(text):
        data = [int(perplexity._CLASS[ord(c)]) for c in text or ""]
        padded = [26] * perplexity.ORDER + data
        return [tuple(padded[i:i + perplexity.ORDER + 1]) for i in range(len(data))]

    for own in (range(0, len(texts), 3), [i for i in range(len(texts)) if i % 3]):
        known = plain_kneser_ney([g for i in own for g in grams(texts[i])])
        for i in own:
            want = -np.mean([np.log(known[g[1:]]) for g in grams(texts[i])]) if texts[i] else 0
            assert got[i]["log_perplexity"] == pytest.approx(want, rel=1e-5)


def test_code_lengths_match_a_plain_walk():
    trees = language.ContextTrees({"a": [b"abracadabra abra"], "b": [b"banana band"]})
    seen = {name: Counter() for name in "ab"}
    for name, text in (("a", b"abracadabra abra"), ("b", b"banana band")):
        padded = b"\n" * 4 + text
        for i in range(4, len(padded)):
            for k in range(5):
                seen[name][padded[i - k:i + 1]] += 1

    def bits(name, context, byte):
        after = {g: n for g, n in seen[name].items() if len(g) == len(context) + 1 and g.startswith(context)}
        shorter = (lambda: bits(name, context[1:], byte)) if context else (lambda: 8.0)
        if not after:
            return shorter()
        total = sum(after.values()) + len(after)
        n = after.get(context + bytes([byte]), 0)
        return -np.log2(n / total) if n else -np.log2(len(after) / total) + shorter()

    text = b"abandon zebra"
    padded = b"\n" * 4 + text
    want = [sum(bits(name, padded[i - 4:i], padded[i]) for i in range(4, len(padded))) for name in "ab"]
    assert np.allclose(trees.code_lengths(np.frombuffer(text, np.uint8)), want, rtol=1e-4)


def test_tokens_equal_an_independent_encoder(spark):
    other = Tokenizer.from_file(jobs.tokenizer_path())
    texts = ODD + [prose(3, 50), "  lead\r\n\ttabs  ", "ab" * 2000, "I'll we've 12345 ½²"]
    got = by_id(bpe.token_digests(corpus(spark, texts), jobs.tokenizer_path()))
    full = by_id(bpe.encode_documents(corpus(spark, texts), jobs.tokenizer_path()))
    for i, t in enumerate(texts):
        ids = other.encode(t or "", add_special_tokens=False).ids
        assert full[i]["token_ids"] == ids and full[i]["decodes"]
        digests = [hashlib.sha256(b).hexdigest() for b in (np.array(ids, "<u4").tobytes(), (t or "").encode())]
        assert list(got[i])[1:] == [len(ids), *digests]


@pytest.mark.parametrize("sizes, want", [([100] * 3, [187.5, 75, 37.5]), ([1, 1000, 1000], [3, 1332, 666]), ([], []), ([0, 0], [0, 0])])
def test_targets(sizes, want):
    assert mixing.targets(sizes) == want


def test_overlapping_sources_share_their_documents():
    # The first set serves only the first source; the second can serve both.
    assert mixing.route([100, 50], [[0], [0, 1]], [120, 60]) == [100, 80]
    assert mixing.route([10], [[0]], [25]) == [25]
    assert mixing.route([10], [[0]], [99]) == [30]


def test_mix(spark):
    texts = [None, ""] + [prose(i, 5 + i % 40) for i in range(600)]
    docs = corpus(spark, texts).selectExpr("doc_id", "text", "case when doc_id % 6 = 0 then null when doc_id % 2 = 0 then 'a' else 'b' end source", "1 copies")
    first, again = (by_id(mixing.mix_sources(docs)) for _ in range(2))
    assert first == again
    source = {r["doc_id"]: r["source"] for r in docs.collect()}
    for name in ("a", "b", None):
        rows = [r for i, r in first.items() if source[i] == name]
        assert {r["source_sizes"][0] for r in rows} == {sum(r["size"] for r in rows)}
        assert abs(sum(r["size"] * r["copies"] for r in rows) - rows[0]["targets"][0]) <= 45
    mixed = mixing.repeat_documents(docs)
    assert mixed.columns == docs.columns and mixed.count() == sum(r["copies"] for r in first.values())
    assert mixing.mix_sources(docs.limit(0)).count() == 0


def test_long_documents_that_do_not_fit_are_passed_over(spark):
    texts = [prose(i, 50 if i % 11 else 500) for i in range(33)]
    docs = corpus(spark, texts).selectExpr("doc_id", "text", "substr('abc', int(doc_id / 11) + 1, 1) source")
    for seed in range(4):
        rows = [r for r in mixing.mix_sources(docs, seed=seed).collect() if r["doc_id"] >= 22]
        assert rows[0]["targets"] == [375] and sum(r["size"] * r["copies"] for r in rows) == 350
