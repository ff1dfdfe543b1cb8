"""Deduplication operators against brute force over small texts."""

import hashlib
from collections import defaultdict

import numpy as np
import pytest

from regspan.llm import exact_dedup, fuse_filter, line_dedup, near_copies, passages
from regspan.llm.components import connect
from regspan.llm.words import shingles
from texts import ODD, by_id, corpus, prose


def lower(text):
    return "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")


@pytest.mark.parametrize("n", [0, 1, 2, 7, 5000])
def test_fuse_filter_holds_every_key(n):
    draw = np.random.default_rng(n)
    keys = np.unique(draw.integers(0, 2**63, n).astype(np.uint64))
    made = fuse_filter.build(keys)
    assert made.may_hold(keys).all()
    assert made.may_hold(draw.integers(0, 2**63, 20_000).astype(np.uint64)).mean() < 0.01


def test_exact_copies(spark):
    texts = ODD + ["ÉTÉ Abc", "ÉTÉ aBC", "été abc"] * 4 + [prose(i % 5, 30) for i in range(20)]
    groups = defaultdict(list)
    for i, t in enumerate(texts):
        groups[lower(t)].append(i)
    docs = corpus(spark, texts)
    got = by_id(exact_dedup.find_copies(docs))
    for text, ids in groups.items():
        for i in ids:
            assert tuple(got[i])[1:] == (max(ids), len(ids), i == max(ids), hashlib.sha256(text.encode()).hexdigest())
    left = exact_dedup.drop_copies(docs)
    assert left.columns == docs.columns and left.count() == len(groups)


def test_repeated_lines(spark):
    shared = ["This made-up line stands in many texts", "short line", "  THIS made-up line stands in many texts\t"]
    texts = ODD + [f"{shared[i % 3]}\nown line number {i} of this text\n{shared[0]}" for i in range(9)]
    texts += ["twice only, but long enough"] * 2
    space = " \t\n\v\f\r"
    lines = {i: (t or "").split("\n") for i, t in enumerate(texts)}
    holders = defaultdict(set)
    for i, own in lines.items():
        for line in own:
            holders[lower(line.strip(space))].add(i)
    last = {k: max(v) for k, v in holders.items() if len(k) >= 20 and len(v) >= 3}
    got = by_id(line_dedup.drop_repeated_lines(corpus(spark, texts)))
    for i, own in lines.items():
        left = [x for x in own if last.get(lower(x.strip(space)), i) == i]
        assert tuple(got[i]) == (i, len(own), len(own) - len(left), "\n".join(left))


def similar_texts():
    """Texts with a few changed words, equal ones, and a large group that one block can't hold."""
    texts = list(ODD) + [prose(i % 6, 80) for i in range(12)]
    for i in range(60):
        words = prose(99, 120).split(" ")
        words[2 * i % 120] = f"changed{i}"
        texts.append(" ".join(words))
    return texts


@pytest.mark.parametrize("block", [16, 1])  # with blocks of one document, many are empty
def test_near_copies(spark, monkeypatch, block):
    monkeypatch.setattr(near_copies, "BLOCK", block)
    texts = similar_texts()
    sets = [{*shingles(t).tolist()} for t in texts]
    linked = {i: {j for j in range(len(texts)) if i != j and sets[i] and sets[j]
                  and len(sets[i] & sets[j]) >= 0.8 * len(sets[i] | sets[j])} for i in range(len(texts))}
    docs = corpus(spark, texts)
    got = by_id(near_copies.join_near_copies(docs))
    assert {i: r["n_links"] for i, r in got.items()} == {i: len(x) for i, x in linked.items()}
    assert all(got[i]["class_id"] == got[j]["class_id"] for i, x in linked.items() for j in x)
    assert all(got[i]["class_id"] == i for i, x in linked.items() if not x)
    left = near_copies.keep_one_of_each(docs)
    assert left.columns == docs.columns and left.count() == len({r["class_id"] for r in got.values()})


def test_components(spark):
    path = [(i, i + 1) for i in range(40)] + [(100, 102), (102, 101), (7, 7)]
    got = {r["node"]: r["root"] for r in connect(spark.createDataFrame(path, "a long, b long")).collect()}
    assert got == {**dict.fromkeys(range(41), 0), **dict.fromkeys((100, 101, 102), 100)}


def test_passages(spark):
    passage = prose(5, 70).split(" ")
    changed = [w if k % 23 else "other" for k, w in enumerate(passage)]
    texts = ODD + [prose(10, 90) + " " + " ".join(passage) + " " + prose(11, 50), prose(12, 200),
                   prose(13, 30) + " " + " ".join(changed), " ".join(passage[:20]) + " " + prose(14, 60)]
    n = len(ODD)
    got = passages.find_passages(corpus(spark, texts)).collect()
    assert [(r["doc_id"], r["other_ids"]) for r in got] == [(n + 2, [n])]
    assert abs(got[0]["first_word"] - 30) <= 3 and abs(got[0]["n_words"] - 70) <= 6


def test_passage_whose_seeds_occur_in_earlier_documents(spark):
    passage = prose(5, 55).split(" ")
    texts = [*(" ".join(passage[k:k + 5]) for k in range(51)), *(" ".join([prose(n, 40), *passage, prose(n + 1, 40)]) for n in (300, 400))]
    got = by_id(passages.find_passages(corpus(spark, texts)))
    row = got[len(texts) - 1]
    assert len(texts) - 2 in row["other_ids"] and row["identity"] > 0.95
    assert abs(row["first_word"] - 40) <= 3 and abs(row["n_words"] - 55) <= 6


def test_empty_tables(spark):
    none = corpus(spark, ["x"]).limit(0)
    for operator in (exact_dedup.find_copies, line_dedup.drop_repeated_lines, near_copies.join_near_copies,
                     passages.find_passages):
        assert operator(none).count() == 0
