"""Ranked search of documents for the words of given items, without an index of the documents.

One Aho-Corasick automaton holds all terms of all items and reads every document
once. Each term stands between guards, and so do the terms of a text, so that only
whole terms match. The automaton counts how often each term occurs; the terms lead
back to their items. After the scan the number of documents that hold a term is
known, and every task scores its documents and keeps the best of each item.

A term is a run of digits, letters A to Z in either case and characters outside
ASCII. With N documents that hold a term, L terms in them, n terms in a document, df
documents with a term and tf places of it in a document, that document gains for each
time the item names the term

    floor(1000 ln((2N + 2) / (2 df + 1))) * (10^9 tf div (1000 tf + 8m)),  m = 25 + 75 n N div L.

Null and empty texts have no terms. Texts that share an ``item_id`` are one item,
repeated ones counted once. Documents without a ``doc_id`` count for N, L and df but
are not ranked. Repeated documents are ranked each. Extra columns are ignored.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from operator import itemgetter

import ahocorasick
import numpy as np
import pandas as pd
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, LongType, StructType

from parley.llm.leaders import Leaders
from parley.session import materialize, new_scratch_dir

GUARD = " "
#: Each byte as terms see it: letters in lower case, digits and bytes beyond ASCII as they are, all else a guard.
TERM_BYTES = bytes(b if b > 127 or chr(b).isalnum() else ord(GUARD) for b in range(256)).lower()
COUNTS_TYPE = StructType().add("n", LongType()).add("terms", ArrayType(IntegerType())).add("counts", ArrayType(IntegerType()))
#: Places of terms in items that are scored at once in a task.
SCORED_AT_ONCE = 1_000_000


def guarded(text: str | None) -> bytes:
    """The terms of a text in order, with guards around them."""
    return b" " + (text or "").encode().translate(TERM_BYTES) + b" "


class ItemTerms:
    """The terms of some items, numbered, and for each term the items that name it and how often."""

    def __init__(self, texts: list[str]):
        named = [Counter(guarded(text).decode().split(GUARD)) for text in texts]
        places = [(term, item, times) for item, terms in enumerate(named) for term, times in terms.items() if term]
        self.items = len(texts)
        self.terms = sorted({term for term, _, _ in places})
        number = {term: i for i, term in enumerate(self.terms)}
        places.sort(key=lambda place: number[place[0]])
        self.term = np.array([number[term] for term, _, _ in places], np.int64)
        self.item = np.array([item for _, item, _ in places], np.int64)
        self.times = np.array([times for _, _, times in places], np.int64)
        self.first = np.searchsorted(self.term, np.arange(len(self.terms) + 1))

    def automaton(self) -> ahocorasick.Automaton:
        found = ahocorasick.Automaton()
        for number, term in enumerate(self.terms):
            found.add_word(f"{GUARD}{term}{GUARD}", number)
        found.make_automaton()
        return found


def _term_counts(shared: Broadcast):
    """A column function: the number of terms in a text, and which terms of the items it holds how often."""

    @F.pandas_udf(COUNTS_TYPE)
    def count(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        automaton = shared.value.automaton()
        for batch in texts:
            rows = []
            for text in batch:
                plain = guarded(text)
                found = Counter(map(itemgetter(1), automaton.iter(plain.decode())))
                rows.append((len(plain.split()), list(found), list(found.values())))
            yield pd.DataFrame(rows, columns=COUNTS_TYPE.names)

    return count


def _scores(items: ItemTerms, weights: np.ndarray, norm: np.ndarray, sizes: np.ndarray, terms: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The score of each document (rows) for each item; ``sizes`` says how many of ``terms`` and ``counts`` are whose."""
    doc = np.repeat(np.arange(len(sizes)), sizes)
    gain = weights[terms] * ((1_000_000_000 * counts) // (1000 * counts + 8 * norm[doc]))
    named = items.first[terms + 1] - items.first[terms]
    entry = np.repeat(np.arange(len(terms)), named)
    place = np.arange(len(entry)) - np.repeat(np.cumsum(named) - named, named) + items.first[terms][entry]
    cell = doc[entry] * items.items + items.item[place]
    gain = gain[entry] * items.times[place]
    # Sums of halves stay below 2^53, so that they are exact as doubles.
    total = lambda part: np.bincount(cell, part, len(sizes) * items.items).astype(np.int64)
    return ((total(gain >> 24) << 24) + total(gain & 0xFFFFFF)).reshape(-1, items.items)


def _best_of_task(shared: Broadcast, weights: np.ndarray, documents: int, length: int, top: int):
    """The ``top`` documents of each item among those that a task reads."""

    def rank(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        items = shared.value
        best = Leaders(items.items, top)
        step = max(1, SCORED_AT_ONCE // max(len(items.item), items.items))
        for batch in batches:
            for start in range(0, len(batch), step):
                docs = batch.iloc[start : start + step]
                norm = 25 + 75 * docs["n"].to_numpy(np.int64) * documents // length
                sizes = docs["terms"].map(len).to_numpy(np.int64)
                flat = lambda name: np.concatenate(docs[name].to_list()).astype(np.int64)
                scores = _scores(items, weights, norm, sizes, flat("terms"), flat("counts"))
                doc, item = np.nonzero((scores > 0) & (scores >= best.floor))
                best.offer(item, scores[doc, item], docs["doc_id"].to_numpy(np.int64)[doc])
        yield pd.DataFrame({"item": best.slot, "doc_id": best.id, "score": best.score})

    return rank


def _search_block(docs: DataFrame, items: list[str], top: int) -> DataFrame:
    """(item, rank, doc_id, score), ``item`` being the place in ``items``."""
    spark = docs.sparkSession
    held = ItemTerms(items)
    if not held.terms:
        return spark.createDataFrame([], "item long, rank int, doc_id long, score long")
    shared = spark.sparkContext.broadcast(held)
    counted = docs.select("doc_id", _term_counts(shared)("text").alias("found")).select("doc_id", "found.*")
    counted = materialize(counted.where("n > 0"))
    documents, length = counted.agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(0))).first()
    holders = np.zeros(len(held.terms), np.int64)
    for term, holding in counted.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
        holders[term] = holding
    weights = np.array([math.floor(1000 * math.log((2 * documents + 2) / (2 * df + 1))) for df in holders.tolist()], np.int64)
    best = counted.where("doc_id is not null and size(terms) > 0").mapInPandas(
        _best_of_task(shared, weights, documents, length, top), "item long, doc_id long, score long"
    )
    order = Window.partitionBy("item").orderBy(F.desc("score"), "doc_id")
    return best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)


def search_items(docs: DataFrame, items: DataFrame, top: int = 10, block_chars: int = 2_000_000) -> DataFrame:
    """The ``top`` documents of each item by score, as (item_id, rank, doc_id, score); scores are above 0.

    Items are a stated query set: they are dealt into blocks of about ``block_chars``
    characters, and each block goes through all documents alone, so that what is sent
    to the tasks is bounded however many items there are.
    """
    spark = docs.sparkSession
    texts = F.concat_ws(GUARD, F.array_sort(F.collect_set("text")))
    named = materialize(items.groupBy("item_id").agg(texts.alias("text")).withColumn("_deal", F.rand(0)))
    blocks = -(-(named.agg(F.sum(F.length("text").cast("long"))).first()[0] or 1) // block_chars)
    folder = new_scratch_dir(spark, "lexical-search")
    for number in range(blocks):
        block = named.where(F.floor(F.col("_deal") * blocks) == number).select("item_id", "text").collect()
        numbered = spark.createDataFrame(
            [(i, row.item_id) for i, row in enumerate(block)], StructType().add("item", LongType()).add(items.schema["item_id"])
        )
        found = _search_block(docs, [row.text for row in block], top).join(F.broadcast(numbered), "item")
        found.select("item_id", "rank", "doc_id", "score").write.mode("append").parquet(folder)
    return spark.read.parquet(folder)
