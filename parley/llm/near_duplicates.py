"""Near duplicates by DartMinHash signatures.

A text is the multiset of its five-word shingles; each shingle owns a region as
wide as the number of times it occurs. Darts thrown at the regions by hashing
arrive in order of time, and each coordinate of the signature keeps the
earliest dart that fell to it. Two texts agree in a coordinate with a
probability equal to their weighted Jaccard similarity (shared shingles over
all shingles, counted with repeats), at a cost that hardly depends on how many
coordinates there are.

Texts that agree in a whole band of coordinates meet in a bucket. They are compared
in three steps that together leave out no pair which could join two classes:

1. Each text is compared with the leader of its bucket, chosen by an order that all
   bands share, so that a group of thousands of copies is tied to a few texts. Most
   groups become one class here.
2. In buckets that still hold several classes, texts outside the largest one look for
   their closest partner in another class, block by block inside the tasks. One link
   joins two classes, so most of the others need no look at the texts.
3. Classes that are still apart are compared in the same way, but all their pairs
   that may be similar enough are followed up.

Pairs clearly above or below the threshold are settled by their signatures, all
others by their whole texts.

Equal texts (null counts as empty) are always in one class. Texts of one to four
words have a single shingle, texts without words none, so those only match
equal ones.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, DoubleType, LongType, StructType
from xxhash import xxh3_64_intdigest

from parley.llm.graph import connected_components
from parley.session import materialize, new_scratch_dir

SHINGLE_WORDS = 5
THRESHOLD = 0.8
BANDS, ROWS = 24, 6
#: Length of a signature. Bands take the first coordinates, estimates of similarity take all.
COORDINATES = 512
#: Similarities that signatures settle: beyond four standard errors of the threshold.
MARGIN = 4 * math.sqrt(THRESHOLD * (1 - THRESHOLD) / COORDINATES)
#: Darts thrown at a text: enough to hit every coordinate in most cases.
DARTS = COORDINATES * (math.log(COORDINATES) + 2)
#: Most texts of a bucket on either side of one block of comparisons, on average.
BLOCK_TEXTS = 2000

ODD = np.uint64(0x9E3779B97F4A7C15)


def _mix(values: np.ndarray) -> np.ndarray:
    """Well-spread 64-bit hashes of 64-bit numbers."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def shingles(text: str | None) -> np.ndarray:
    """Sorted hashes of a text's shingles, repeats included."""
    words = (text or "").encode("utf-8", "surrogatepass").split()
    if not words:
        return np.empty(0, np.uint64)
    hashes = np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))
    width = min(SHINGLE_WORDS, len(words))
    total = np.full(len(words) - width + 1, width, np.uint64)
    for i in range(width):
        total = total * ODD + hashes[i : len(words) - width + 1 + i]
    total = _mix(total)
    total.sort()
    return total


def _regions(hashes: np.ndarray) -> np.ndarray:
    """One cell of unit width for each occurrence, the n-th of a shingle being the same in every text."""
    if not len(hashes):
        return hashes
    place = np.arange(len(hashes))
    first = np.r_[True, hashes[1:] != hashes[:-1]]
    occurrence = place - np.maximum.accumulate(np.where(first, place, 0))
    return _mix(hashes + occurrence.astype(np.uint64) * ODD)


def signature(hashes: np.ndarray) -> np.ndarray:
    """The arrival of the earliest dart at each coordinate, for the sorted shingle hashes of a text.

    The darts of a cell arrive as a Poisson process: exponential waits drawn from
    hashes of the cell and the dart's number. Arrivals are sums in a fixed order,
    so a dart has the same bits in every text and its arrival names it. Only darts
    before a deadline are thrown; if a coordinate stays empty, the deadline doubles.
    """
    cells = _regions(hashes)
    deadline = DARTS / len(cells)
    while True:
        earliest = np.full(COORDINATES, np.inf)
        alive, clock, number = cells, 0.0, 0
        step = math.ceil(deadline)
        while len(alive):
            darts = _mix(alive[:, None] + np.arange(number + 1, number + step + 1, dtype=np.uint64) * ODD)
            arrival = ((darts >> np.uint64(12)).astype(np.float64) + 0.5) * 2.0**-52
            np.negative(np.log(arrival, out=arrival), out=arrival)
            arrival[:, 0] += clock
            np.cumsum(arrival, axis=1, out=arrival)
            early = arrival <= deadline
            coordinate = ((darts[early] * ODD) >> np.uint64(33)) % np.uint64(COORDINATES)
            np.minimum.at(earliest, coordinate.astype(np.int64), arrival[early])
            last = early[:, -1]
            alive, clock, number = alive[last], arrival[last, -1], number + step
        if earliest.max() < np.inf:
            return earliest.view(np.uint64)
        deadline *= 2


def similarity(a: np.ndarray, b: np.ndarray) -> float:
    """Weighted Jaccard similarity of two texts given by their sorted shingle hashes."""
    shared = np.intersect1d(_regions(a), _regions(b), assume_unique=True).size
    return shared / max(1, len(a) + len(b) - shared)


@F.pandas_udf(StructType().add("sketch", BinaryType()).add("buckets", ArrayType(LongType())))
def _signed(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
    """One byte of each coordinate, to estimate similarity, and a bucket for each band."""
    seeds = np.arange(1, BANDS + 1, dtype=np.uint64) * ODD
    for batch in texts:
        sketches, buckets = [], []
        for text in batch:
            hashes = shingles(text)
            if not len(hashes):
                sketches.append(b"")
                buckets.append([])
                continue
            sketch = (signature(hashes) >> np.uint64(8)).astype(np.uint8)
            band = seeds.copy()
            for column in sketch[: BANDS * ROWS].reshape(BANDS, ROWS).T:
                band = _mix(band * ODD + column)
            sketches.append(sketch.tobytes())
            buckets.append(band.view(np.int64))
        yield pd.DataFrame({"sketch": sketches, "buckets": buckets})


@F.pandas_udf(DoubleType())
def _estimate(a: pd.Series, b: pd.Series) -> pd.Series:
    """Similarity by sketches, less the one byte in 256 that agrees by chance."""
    left = np.frombuffer(b"".join(a), np.uint8).reshape(-1, COORDINATES)
    right = np.frombuffer(b"".join(b), np.uint8).reshape(-1, COORDINATES)
    return pd.Series(((left == right).mean(axis=1) - 1 / 256) / (1 - 1 / 256))


# Else Spark would estimate each pair twice, in two Python processes at once: to filter and to return it.
_estimate = _estimate.asNondeterministic()


@F.pandas_udf(DoubleType())
def _exact(a: pd.Series, b: pd.Series) -> pd.Series:
    return pd.Series([similarity(shingles(x), shingles(y)) for x, y in zip(a, b)])


def text_key(text: Column) -> Column:
    """Sixteen bytes that stand for a text."""
    return F.unhex(F.md5(F.coalesce(text, F.lit(""))))


def _stored(rows: DataFrame) -> DataFrame:
    """``rows`` written as a table, so that Spark knows its size and broadcasts it in joins if it is small."""
    path = new_scratch_dir(rows.sparkSession, "near-duplicates")
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def _shared_buckets(signed: DataFrame) -> DataFrame:
    """(key, band, bucket, leader) for every text in a bucket of two or more texts."""
    members = signed.select("key", F.posexplode("buckets").alias("band", "bucket"))
    leaders = (
        members.groupBy("bucket")
        .agg(F.min(F.struct(F.xxhash64("key"), "key")).alias("first"), F.count("*").alias("members"))
        .where("members > 1")
        .select("bucket", F.col("first.key").alias("leader"))
    )
    return members.join(leaders, "bucket").select("key", "band", "bucket", "leader")


def _candidates(shared: DataFrame) -> DataFrame:
    """Distinct pairs (a, b) of text keys: each member of a bucket with its leader."""
    return (
        shared.where("key <> leader")
        .select(F.greatest("key", "leader").alias("a"), F.least("key", "leader").alias("b"))
        .distinct()
    )


def _estimated(candidates: DataFrame, signed: DataFrame) -> DataFrame:
    """The pairs (a, b) of ``candidates`` that may reach the threshold, with their estimated similarity.

    Each text is still a class of its own.
    """
    sketch = lambda side: signed.select(F.col("key").alias(side), F.col("sketch").alias(f"sketch_{side}"))
    estimated = candidates.join(sketch("a"), "a").join(sketch("b"), "b")
    estimate = _estimate("sketch_a", "sketch_b").alias("estimate")
    return estimated.select("a", "b", F.col("a").alias("class_a"), F.col("b").alias("class_b"), estimate).where(
        F.col("estimate") >= THRESHOLD - MARGIN
    )


def _links(docs: DataFrame, pairs: DataFrame) -> DataFrame:
    """The classes (a, b) to join: those of the ``pairs`` whose similarity reaches the threshold.

    However many texts link two classes, these are one row.
    Only the texts of unclear pairs are shuffled, as long as their keys can be broadcast.
    """
    pairs = _stored(pairs)
    unclear = pairs.where(F.col("estimate") < THRESHOLD + MARGIN).drop("estimate")
    wanted = _stored(unclear.select(F.explode(F.array("a", "b")).alias("key")).distinct())
    texts = docs.select(text_key(F.col("text")).alias("key"), "text").join(wanted, "key", "left_semi").dropDuplicates(["key"])
    side = lambda name: texts.select(F.col("key").alias(name), F.col("text").alias(f"text_{name}"))
    exact = unclear.join(side("a"), "a").join(side("b"), "b").where(_exact("text_a", "text_b") >= THRESHOLD)
    clear = pairs.where(F.col("estimate") >= THRESHOLD + MARGIN)
    return clear.select("class_a", "class_b").union(exact.select("class_a", "class_b")).distinct().toDF("a", "b")


def _compare_block(block: pd.DataFrame, closest: bool) -> pd.DataFrame:
    """Pairs of a text on the left and one on the right, of different classes, that may reach the threshold.

    A pair that shares several buckets is only given in the first one. With ``closest``
    each text on the left gives only its most similar pair.
    """
    sketches = np.frombuffer(b"".join(block["sketch"]), np.uint8).reshape(-1, COORDINATES)
    keys, class_keys = block["key"].to_numpy(), block["class_key"].to_numpy()
    classes = pd.factorize(block["class_key"])[0]
    right = np.flatnonzero(~block["is_left"].to_numpy(bool))
    least = (THRESHOLD - MARGIN) * (1 - 1 / 256) + 1 / 256
    band = int(block["band"].iloc[0])
    earlier = sketches[:, : band * ROWS].reshape(len(sketches), band, ROWS)
    found = []
    for i in np.flatnonzero(block["is_left"].to_numpy(bool)):
        others = right[classes[right] != classes[i]]
        agree = (sketches[others] == sketches[i]).mean(axis=1)
        others, agree = others[agree >= least], agree[agree >= least]
        new = ~(earlier[others] == earlier[i]).all(axis=2).any(axis=1)
        others, agree = others[new], agree[new]
        if closest and len(others):
            others, agree = others[[agree.argmax()]], agree[[agree.argmax()]]
        for j, share in zip(others, agree):
            a, b = (i, j) if keys[i] > keys[j] else (j, i)
            found.append((keys[a], keys[b], class_keys[a], class_keys[b], (share - 1 / 256) / (1 - 1 / 256)))
    return pd.DataFrame(found, columns=["a", "b", "class_a", "class_b", "estimate"])


def _between_classes(signed: DataFrame, shared: DataFrame, classes: DataFrame, closest: bool) -> DataFrame:
    """Pairs (a, b) of texts that share a bucket but no class yet and may reach the threshold.

    The largest class of a bucket is compared with the rest, and the rest with each
    other; the largest is never compared with itself. Both sides are cut into slices,
    and each block of two slices is a group of its own, so no bucket is too large.
    """
    members = shared.join(classes, "key", "left").withColumn("class_key", F.coalesce("class_key", "key"))
    slices = lambda texts: F.ceil(texts / BLOCK_TEXTS).cast("int")
    mixed = (
        members.groupBy("bucket", "class_key")
        .agg(F.count("*").alias("texts"))
        .groupBy("bucket")
        .agg(F.sum("texts").alias("texts"), F.max(F.struct("texts", "class_key")).alias("largest"))
        .where("texts > 2 and texts > largest.texts")
        .select(
            "bucket",
            F.col("largest.class_key").alias("largest"),
            slices(F.col("texts") - F.col("largest.texts")).alias("lefts"),
            slices(F.col("texts")).alias("rights"),
        )
    )
    placed = members.join(mixed, "bucket").join(signed.select("key", "sketch"), "key")
    slice_of = lambda count: F.pmod(F.xxhash64("key"), F.col(count)).cast("int")
    every = lambda count: F.explode(F.sequence(F.lit(0), F.col(count) - 1))
    row = ["bucket", "band", "key", "class_key", "sketch"]
    left = placed.where("class_key <> largest").select(
        *row, F.lit(True).alias("is_left"), slice_of("lefts").alias("left"), every("rights").alias("right")
    )
    right = placed.select(*row, F.lit(False).alias("is_left"), every("lefts").alias("left"), slice_of("rights").alias("right"))
    blocks = left.union(right).groupBy("bucket", "left", "right")
    compare = lambda block: _compare_block(block, closest)
    pair = "a binary, b binary, class_a binary, class_b binary, estimate double"
    return blocks.applyInPandas(compare, pair).dropDuplicates(["a", "b"])


def text_classes(docs: DataFrame) -> DataFrame:
    """(key, class_key) of every text that has a near duplicate; ``key`` is ``text_key`` of the text."""
    signed = materialize(
        docs.select(text_key(F.col("text")).alias("key"), _signed("text").alias("signed"))
        .select("key", "signed.*")
        .dropDuplicates(["key"])
    )
    shared = _stored(_shared_buckets(signed))
    named = lambda links: _stored(connected_components(links).toDF("key", "class_key"))
    classes = named(_links(docs, _estimated(_candidates(shared), signed)))
    for closest in (True, False):
        classes = named(classes.toDF("a", "b").union(_links(docs, _between_classes(signed, shared, classes, closest))))
    return classes


def _with_class(docs: DataFrame, classes: DataFrame) -> DataFrame:
    """``docs`` with ``_class``: the key of their class, which is their own key without near duplicates."""
    keyed = docs.withColumn("_key", text_key(F.col("text")))
    named = classes.select(F.col("key").alias("_key"), F.col("class_key").alias("_class"))
    return keyed.join(named, "_key", "left").withColumn("_class", F.coalesce("_class", "_key"))


def duplicate_classes(docs: DataFrame) -> DataFrame:
    """Each document's ``doc_id`` with its class: the least ``doc_id`` of the class, and the documents in it."""
    member = materialize(_with_class(docs.select("doc_id", "text"), text_classes(docs)).select("doc_id", "_class"))
    classes = member.groupBy("_class").agg(F.min("doc_id").alias("class_id"), F.count("*").alias("class_size"))
    return member.join(classes, "_class").select("doc_id", "class_id", "class_size")


def drop_near_duplicates(docs: DataFrame) -> DataFrame:
    """``docs`` with one document of each class: the text that names the class, at its least row.

    Documents without a duplicate stay as they are. Only those with an exact copy are
    grouped, so the others need no shuffle while the keys to look for can be broadcast.
    """
    keyed = docs.select(text_key(F.col("text")).alias("key"), F.struct("*").alias("doc"))
    copied = _stored(keyed.groupBy("key").count().where("count > 1").select("key"))
    leading = keyed.join(text_classes(docs).where("key <> class_key"), "key", "left_anti")
    alone = leading.join(copied, "key", "left_anti").select("doc.*")
    first = leading.join(copied, "key", "left_semi").groupBy("key").agg(F.min("doc").alias("doc"))
    return alone.union(first.select("doc.*"))
