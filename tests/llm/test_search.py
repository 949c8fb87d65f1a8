"""Ranked searches against plain restatements. All texts and vectors are made up for the tests."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from parley.llm import hard_negatives, lexical_search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def _terms(text):
    return Counter(re.sub("[A-Z]", lambda letter: letter[0].lower(), term) for term in TERM.findall(text or ""))


def _ranked(docs, items, top):
    held = [(doc, terms) for doc, terms in ((doc, _terms(text)) for doc, text in docs) if terms]
    count, length = len(held), sum(sum(terms.values()) for _, terms in held)
    df = Counter(term for _, terms in held for term in terms)
    weight = {t: math.floor(1000 * math.log((2 * count + 2) / (2 * n + 1))) for t, n in df.items()}
    rows = []
    for item, text in items:
        scores = []
        for doc, terms in held:
            norm = 25 + 75 * sum(terms.values()) * count // length
            gain = lambda t: weight[t] * (10**9 * terms[t] // (1000 * terms[t] + 8 * norm))
            score = sum(times * gain(t) for t, times in _terms(text).items() if t in terms)
            if score > 0 and doc is not None:
                scores.append((-score, doc))
        rows += [(item, rank, doc, -score) for rank, (score, doc) in enumerate(sorted(scores)[:top], 1)]
    return sorted(rows, key=str)


def test_documents_ranked_for_items(spark):
    rng = random.Random(4)
    words = "Ärger été naïve ÉTÉ Zug zug2 x-ray don't 雪山 the THE a".split() + [f"w{i}" for i in range(40)]
    text = lambda n: rng.choice([" ", "\n", ", "]).join(rng.choice(words) for _ in range(n))
    docs = [(i, text(rng.randint(1, 60))) for i in range(300)] + [(300, None), (301, ""), (302, "?! ..."), (None, "the w1 w2")]
    docs += [(i, "the same words again w1") for i in range(310, 340)] + [(400, "w3 " * 200_000)]
    items = [(1, text(12)), (2, "the the same"), (3, None), (4, "-"), (5, "nowhere"), (None, "w1 w2"), (7, text(30))]
    given = spark.createDataFrame([(*doc, "other") for doc in docs], "doc_id long, text string, score string").repartition(4)
    asked = spark.createDataFrame([(*item, 0) for item in items + items[:2]], "item_id long, text string, rank int")
    want = _ranked(docs, items, 10)
    for block_chars in (2_000_000, 40):
        got = lexical_search.search_items(given, asked, block_chars=block_chars)
        assert got.columns == ["item_id", "rank", "doc_id", "score"]
        assert sorted(map(tuple, got.collect()), key=str) == want
    assert lexical_search.search_items(given.limit(0), asked).count() == 0
    assert lexical_search.search_items(given, asked.limit(0)).count() == 0


def _mined(rows):
    whole = sorted((i, label, [math.floor(256 * x) for x in v]) for i, label, v in rows)
    found = []
    for anchor, label, vector in (row for row in whole if row[0] % 10 == 0):
        scores = sorted((-sum(map(int.__mul__, vector, v)), i, other) for i, other, v in whole if i != anchor)
        for positive, i, _ in [row for row in scores if row[2] == label][:5]:
            inside = [row for row in scores if row[2] != label and -50 * positive <= -100 * row[0] <= -95 * positive]
            found += [(anchor, i, rank, j, -positive, -score) for rank, (score, j, _) in enumerate(inside[:3], 1)]
    return sorted(found)


def test_hard_negatives_of_all_anchors(spark, monkeypatch):
    rng = np.random.default_rng(5)
    centres = rng.normal(size=(6, 8))
    vectors = [(centres[i % 6] + rng.normal(size=8) / 2).tolist() for i in range(700)]
    # A third of all rows share one vector, so that their scores tie.
    rows = [(i, int(rng.integers(0, 4)), vectors[0] if i % 3 == 0 else v) for i, v in enumerate(vectors)]
    rows += [(700, 9, vectors[3]), (710, 1, [0.0] * 8), (720, 1, [3e30] + [0.0] * 7)]
    odd = [(730, None, vectors[1]), (731, 1, None), (732, 1, [None] * 8), (733, 1, [math.nan] * 8), (734, 1, [math.inf] * 8), (None, 1, vectors[1])]
    schema = "vec_id long, label int, embedding array<double>, block string"
    given = spark.createDataFrame([(*row, "x") for row in rows + odd + rows[:5]], schema).repartition(5)
    is_anchor = F.col("vec_id") % 10 == 0
    usual = [row for row in rows if row[0] != 720]
    small = given.where("vec_id is null or vec_id <> 720")
    assert sorted(map(tuple, hard_negatives.hard_negatives(small, is_anchor).collect())) == _mined(usual)
    # Small blocks and groups of anchors change nothing.
    monkeypatch.setattr(hard_negatives, "BLOCK_BITS", 4)
    monkeypatch.setattr(hard_negatives, "ANCHORS_AT_ONCE", 20)
    assert sorted(map(tuple, hard_negatives.hard_negatives(small, is_anchor).collect())) == _mined(usual)
    assert hard_negatives.hard_negatives(given, is_anchor).count() > 0
    assert hard_negatives.hard_negatives(given.limit(0), is_anchor).count() == 0


def test_neighbours_on_the_curve_are_neighbours_in_space():
    cells = np.array([(x, y, z) for x in range(8) for y in range(8) for z in range(8)])
    keys = hard_negatives.hilbert_keys(cells, 3)
    path = cells[sorted(range(len(cells)), key=keys.__getitem__)]
    assert len(set(keys)) == len(cells) and (np.abs(np.diff(path, axis=0)).sum(axis=1) == 1).all()
