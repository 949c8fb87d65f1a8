"""Operators that compare documents with each other, against plain restatements. All texts are made up for the tests."""

from __future__ import annotations

import hashlib
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from parley.llm import graph, mixing, near_duplicates, quality_classifier, repeated_text


def _prose(rng, words):
    return " ".join(rng.choice("alpha beta gamma delta rho sigma tau phi chi psi omega".split()) + str(rng.randint(0, 99)) for _ in range(words))


def test_components_equal_a_walk(spark):
    rng = random.Random(1)
    edges = [(rng.randint(0, 300), rng.randint(0, 300)) for _ in range(200)] + [(i, i + 1) for i in range(400, 440)] + [(5, 5)]
    parent = {n: n for edge in edges for n in edge}

    def root(n):
        while parent[n] != n:
            n = parent[n]
        return n

    for a, b in edges:
        low, high = sorted((root(a), root(b)))
        parent[high] = low
    got = dict(map(tuple, graph.connected_components(spark.createDataFrame(edges, "a long, b long")).collect()))
    linked = {n for a, b in edges if a != b for n in (a, b)}
    assert got == {n: root(n) for n in linked}


def test_signatures_estimate_similarity():
    rng = random.Random(2)
    errors = []
    for _ in range(30):
        a = _prose(rng, 150).split()
        b = a[: rng.randint(20, 150)] + _prose(rng, 30).split()
        x, y = near_duplicates.shingles(" ".join(a)), near_duplicates.shingles(" ".join(b))
        agree = (near_duplicates.signature(x) == near_duplicates.signature(y)).mean()
        errors.append(agree - near_duplicates.similarity(x, y))
    assert abs(np.mean(errors)) < 0.03 and np.max(np.abs(errors)) < 0.2


def test_near_duplicates_share_a_class_and_one_stays(spark):
    rng = random.Random(3)
    texts = [None, "", "", "one two", "one two", " ".join(["same"] * 9)]
    base = _prose(rng, 300)
    texts += [base] * 3 + [base + f" tail{i}" for i in range(40)] + [_prose(rng, 100) for _ in range(30)]
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "doc_id long, text string, bucket int").repartition(5)
    got = {r.doc_id: (r.class_id, r.class_size) for r in near_duplicates.duplicate_classes(docs).collect()}
    assert {got[i] for i in (0, 1, 2)} == {(0, 3)} and {got[3], got[4]} == {(3, 2)} and got[5] == (5, 1)
    assert {got[i] for i in range(6, 49)} == {(6, 43)}
    assert all(got[i] == (i, 1) for i in range(49, len(texts)))
    kept = near_duplicates.drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert {got[r.doc_id][0] for r in kept.collect()} == {c for c, _ in got.values()} and kept.count() == 34
    assert near_duplicates.drop_near_duplicates(docs.limit(0)).count() == 0


def test_no_link_is_lost_in_a_crowd_of_half_similar_texts(spark, monkeypatch):
    """Texts share half of their words, so buckets are crowded, and pairs of them are near duplicates."""
    monkeypatch.setattr(near_duplicates, "BLOCK_TEXTS", 7)
    rng = random.Random(9)
    shared = _prose(rng, 260)
    texts = []
    for _ in range(150):
        own = _prose(rng, 90).split()
        texts += [f"{shared} {' '.join(own)}", f"{shared} {' '.join(own[:70])} {_prose(rng, 12)}"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(5)
    got = {r.doc_id: r.class_id for r in near_duplicates.duplicate_classes(docs).collect()}
    hashes = [near_duplicates.shingles(text) for text in texts]
    near = lambda i, j: near_duplicates.similarity(hashes[i], hashes[j]) >= near_duplicates.THRESHOLD
    links = [(i, j) for i in range(len(texts)) for j in range(i) if near(i, j)]
    assert len(links) >= 150
    assert all(got[i] == got[j] for i, j in links)
    assert len(set(got.values())) == 150


@pytest.mark.parametrize("length", [10, 30, 110])
def test_repeated_bytes_equal_a_count_of_all_windows(spark, length, monkeypatch):
    rng = random.Random(length)
    shared = [_prose(rng, 30) for _ in range(4)]
    texts = [None, "", "é" * 200, "abc" * 120, "x"]
    texts += [_prose(rng, 12) + rng.choice(shared)[rng.randint(0, 40) :] + _prose(rng, 12) for _ in range(40)] + [shared[0]] * 3
    monkeypatch.setattr(repeated_text, "BLOCK_BYTES", 2000)
    monkeypatch.setattr(repeated_text, "BUCKET_BYTES", 3000)
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(4)
    got = {r.doc_id: r for r in repeated_text.repeats_report(docs, length).collect()}
    data = [(t or "").encode() for t in texts]
    seen: dict[bytes, int] = {}
    for text in data:
        for i in range(len(text) - length + 1):
            seen[text[i : i + length]] = seen.get(text[i : i + length], 0) + 1
    for i, text in enumerate(data):
        gone = np.zeros(len(text), bool)
        for at in range(len(text) - length + 1):
            if seen[text[at : at + length]] > 1:
                gone[at : at + length] = True
        kept = bytes(np.frombuffer(text, np.uint8)[~gone])
        spans = int((np.diff(np.r_[0, gone.astype(int)]) == 1).sum())
        assert (got[i].n_bytes, got[i].n_removed, got[i].n_spans) == (len(text), gone.sum(), spans)
        assert got[i].kept_sha256 == hashlib.sha256(kept).hexdigest()


def test_difference_covers_hold_every_difference():
    for length in (10, 30, 110, 400):
        modulus, cover = repeated_text.difference_cover(length)
        assert {(a - b) % modulus for a in cover for b in cover} == set(range(modulus))


def test_seats_go_to_the_highest_quotients(spark):
    rng = random.Random(4)
    rows = [(g, p, float(rng.choice([0, 1, 7, 50, 900]) * rng.random()), 5 + 20 * g) for g in range(12) for p in range(7)]
    parties = spark.createDataFrame(rows, "mix int, party int, votes double, seats long")
    got = {(r.mix, r.party): r.quota for r in mixing.apportion(parties, ["mix"], "party", "votes", "seats").collect()}
    for group in range(12):
        quotients = sorted(((-v / (2 * k + 1), p) for g, p, v, _ in rows if g == group for k in range(300) if v > 0))
        for party in range(7):
            assert got[group, party] == sum(p == party for _, p in quotients[: 5 + 20 * group])


@pytest.mark.parametrize("seats", [1, 40, 100, 5000])
def test_a_large_party_gets_all_its_seats_among_many_tiny_ones(spark, seats):
    votes = [50.0] + [0.4] * 125
    parties = spark.createDataFrame([(1, p, v, seats) for p, v in enumerate(votes)], "mix int, party int, votes double, seats long")
    got = {r.party: r.quota for r in mixing.apportion(parties, ["mix"], "party", "votes", "seats").collect()}
    quotients = sorted((-v / (2 * k + 1), p) for p, v in enumerate(votes) for k in range(seats))[:seats]
    assert got == {party: sum(p == party for _, p in quotients) for party in range(126)}


def test_a_mix_meets_its_targets(spark):
    rng = random.Random(6)
    rows = [(i, rng.choice(["a", "a", "a", "b", "c", None]), rng.randint(0, 400)) for i in range(3000)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, size long")
    weights = mixing.rotating_weights(docs)
    assert {r.source: r.weight for r in weights.collect()} == {"a": 5.0, "b": 2.0, "c": 1.0, None: 5.0}
    mix = mixing.mix_sources(docs, weights, shard_words=50_000)
    got = mix.collect()
    assert all(0 <= r.taken <= 2 * r.size for r in got) and len(got) == 3000
    for r in mix.groupBy("source").agg(F.sum("taken").alias("taken"), F.max("target").alias("target"), F.max("source_size").alias("size")).collect():
        assert abs(r.taken - r.target) <= 0.01 * r.target and r.target <= 2 * r.size
    totals = {r.source: r.target for r in got}
    assert abs(sum(totals.values()) - 1.5 * sum(r[2] for r in rows)) < 1
    assert sorted(map(repr, mixing.mix_sources(docs.repartition(7), weights, shard_words=50_000).collect())) == sorted(map(repr, got))
    assert mixing.mix_sources(docs.limit(0), weights).count() == 0


def test_scores_tell_prose_from_junk_on_held_out_documents(spark):
    rng = random.Random(8)
    junk = lambda: rng.choice([" ".join([_prose(rng, 1)] * 60), _prose(rng, 60).replace(" ", "*** "), _prose(rng, 60).upper().replace(" ", "!! ")])
    rows = [(i, junk() if i % 4 == 0 else _prose(rng, rng.randint(5, 200)), int(i % 4 != 0)) for i in range(1200)]
    docs = spark.createDataFrame([(i, t) for i, t, _ in rows] + [(9000, None), (9001, "")], "doc_id long, text string")
    labels = spark.createDataFrame([(i, q) for i, _, q in rows] + [(None, 1), (7, None)], "doc_id long, quality int")
    got = {r.doc_id: r for r in quality_classifier.quality_scores(docs, labels).collect()}
    held = [(got[i].predicted, q) for i, _, q in rows if got[i].held_out]
    assert len(held) > 200 and np.mean([p == q for p, q in held]) > 0.97
    assert all(0 <= r.score <= 1 for r in got.values()) and len(got) == 1202


def test_without_labels_every_document_stays(spark):
    docs = spark.createDataFrame([(1, "some words", "x"), (2, None, "y")], "doc_id long, text string, stats string")
    labels = spark.createDataFrame([], "doc_id long, quality int")
    assert {r.score for r in quality_classifier.quality_scores(docs, labels).collect()} == {1.0}
    assert sorted(quality_classifier.keep_good(docs, labels).collect()) == sorted(docs.collect())
    assert quality_classifier.keep_good(docs.limit(0), labels).count() == 0


def test_isotonic_curve():
    assert quality_classifier.isotonic(np.array([1.0, 0.0, 2.0]), np.array([1.0, 3.0, 1.0])).tolist() == [0.25, 0.25, 2.0]
