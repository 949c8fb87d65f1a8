"""Find benchmark items inside documents, allowing for small edits.

An item with an error budget of k edits is cut into k + 1 pieces: k edits cannot
touch every piece, so a passage within budget holds one piece unchanged
(pigeonhole). One Aho-Corasick automaton finds all pieces of all items in one
pass over a document, and Myers' bit-parallel edit distance then decides each
place where a piece was found.

Texts are compared by their lower-cased words, so case, punctuation and line
breaks don't matter. The budget is a share of the item's length. Items are a
stated query set: they are read in blocks of bounded size, and each block is
compared with every document.

An item or document that is null or has no word matches nothing. Repeated items
and repeated documents each give their own matches, equal distances go to the
leftmost place, and extra columns pass through. Items of few words stand in many innocent
texts: they are reported with their number of words, but don't drop a document.
"""

from __future__ import annotations

import re
from bisect import bisect_right
from collections.abc import Iterator

import ahocorasick
import pandas as pd
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, LongType, StructType

from parley.session import materialize, new_scratch_dir

WORDS = re.compile(r"\w+")
MATCHES_TYPE = ArrayType(
    StructType().add("item_id", LongType()).add("distance", IntegerType()).add("start", IntegerType()).add("end", IntegerType()).add("words", IntegerType())
)
#: Fewest words of an item that drops the documents that hold it.
LEAST_WORDS = 8


def plain(text: str | None) -> str:
    """The lower-cased words of a text between single spaces, with one at each end."""
    words = WORDS.findall((text or "").lower())
    return f" {' '.join(words)} " if words else ""


def find_nearest(pattern: str, text: str) -> tuple[int, int]:
    """(distance, end) of the place in ``text`` that is fewest edits from ``pattern``; the leftmost of equals.

    Myers' algorithm: bit i of ``up`` and ``down`` says whether the edit distance
    grows or shrinks from row i to row i + 1 of the current column.
    """
    size = len(pattern)
    full, top = (1 << size) - 1, 1 << (size - 1)
    places: dict[str, int] = {}
    for i, char in enumerate(pattern):
        places[char] = places.get(char, 0) | 1 << i
    up, down, distance = full, 0, size
    best = (size, 0)
    for end, char in enumerate(text, 1):
        same = places.get(char, 0)
        diagonal = (((same & up) + up) ^ up) | same | down
        right_up = down | ~(diagonal | up) & full
        right_down = up & diagonal
        if right_up & top:
            distance += 1
        elif right_down & top:
            distance -= 1
        right_up, right_down = right_up << 1, right_down << 1
        up = (right_down | ~(diagonal | right_up)) & full
        down = right_up & diagonal & full
        if distance < best[0]:
            best = (distance, end)
    return best


class ItemFinder:
    """The pieces of a block of items, ready to be looked up in many texts."""

    def __init__(self, items: list[tuple[int, str]], error_rate: float):
        self.items = []
        pieces: dict[str, list[tuple[int, int]]] = {}
        for item_id, text in items:
            pattern = plain(text)
            if not pattern:
                continue
            budget = int(len(pattern) * error_rate)
            cuts = [len(pattern) * i // (budget + 1) for i in range(budget + 2)]
            for start, end in zip(cuts, cuts[1:]):
                pieces.setdefault(pattern[start:end], []).append((len(self.items), start))
            self.items.append((item_id, pattern, budget))
        self.automaton = ahocorasick.Automaton()
        for piece, owners in pieces.items():
            self.automaton.add_word(piece, (len(piece), owners))
        if pieces:
            self.automaton.make_automaton()

    def find(self, text: str | None) -> list[dict]:
        """The best place of each item that lies within its budget, in code points of ``text``."""
        words = plain(text)
        if not words or not self.items:
            return []
        best: dict[int, tuple[int, int, int]] = {}
        tried: set[tuple[int, int]] = set()
        for last, (length, owners) in self.automaton.iter(words):
            for number, offset in owners:
                _, pattern, budget = self.items[number]
                begin = last - length + 1 - offset
                if (number, begin) in tried or best.get(number, (1,))[0] == 0:
                    continue
                tried.add((number, begin))
                low = max(0, begin - budget)
                window = words[low : begin + len(pattern) + budget]
                distance, end = find_nearest(pattern, window)
                if distance <= budget and (number not in best or distance < best[number][0]):
                    _, back = find_nearest(pattern[::-1], window[:end][::-1])
                    best[number] = (distance, low + end - back, low + end)
        return self._located(text, best) if best else []

    def _located(self, text: str, best: dict[int, tuple[int, int, int]]) -> list[dict]:
        """Places among the plain words as places in the text."""
        spans = [match.span() for match in WORDS.finditer(text)]
        starts, at = [], 1
        for match in WORDS.findall(text.lower()):
            starts.append(at)
            at += len(match) + 1
        word = lambda place: min(max(0, bisect_right(starts, place) - 1), len(spans) - 1)
        return [
            {
                "item_id": self.items[n][0],
                "distance": d,
                "start": spans[word(s + 1)][0],
                "end": spans[word(e - 2)][1],
                "words": self.items[n][1].count(" ") - 1,
            }
            for n, (d, s, e) in sorted(best.items())
        ]


def _finder_column(shared: Broadcast, error_rate: float) -> Column:
    """The matches of ``text`` with a block of items that was sent to the executors."""

    @F.pandas_udf(MATCHES_TYPE)
    def found(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        finder = ItemFinder(shared.value, error_rate)
        for batch in texts:
            yield pd.Series([finder.find(text) for text in batch])

    return found.asNondeterministic()("text")


def find_items(
    docs: DataFrame, items: DataFrame, error_rate: float = 0.05, block_chars: int = 2_000_000
) -> DataFrame:
    """``docs`` with a column ``matches``: the items found in each text, with distance and place.

    Items are dealt at random into blocks of about ``block_chars`` characters. If there
    are several, each goes through all documents alone and its matches are written before
    the next is read, so memory is bounded however many items there are.
    """
    spark = docs.sparkSession
    items = items.select("item_id", "text").where(F.length("text") > 0)
    chars = items.agg(F.sum(F.length("text").cast("long"))).first()[0] or 0
    nothing = F.array().cast(MATCHES_TYPE)
    if not chars:
        return docs.withColumn("matches", nothing)
    send = lambda block: spark.sparkContext.broadcast([(row.item_id, row.text) for row in block.collect()])
    blocks = -(-chars // block_chars)
    if blocks == 1:
        return docs.withColumn("matches", _finder_column(send(items), error_rate))

    dealt = materialize(items.withColumn("block", F.floor(F.rand(0) * blocks)))
    folder = new_scratch_dir(spark, "item-matches")
    digest = F.sha2("text", 256).alias("_text")
    for number in range(blocks):
        shared = send(dealt.where(F.col("block") == number))
        found = docs.select(digest, F.lit(number).alias("block"), _finder_column(shared, error_rate).alias("matches"))
        found.where(F.size("matches") > 0).write.mode("append").parquet(folder)
        shared.destroy()
    # Equal texts have equal matches, so each text needs those of a block once.
    by_text = spark.read.parquet(folder).groupBy("_text").agg(F.collect_set(F.struct("block", "matches")).alias("_found"))
    matches = F.coalesce(F.flatten("_found.matches"), nothing)
    return docs.withColumn("_text", digest).join(by_text, "_text", "left").withColumn("matches", matches).drop("_text", "_found")


def drop_contaminated(docs: DataFrame, items: DataFrame, error_rate: float = 0.05, least_words: int = LEAST_WORDS) -> DataFrame:
    """``docs`` without those that hold a benchmark item of ``least_words`` or more; all others stay as they are."""
    whole = docs.select("text", F.struct("*").alias("doc"))
    return find_items(whole, items, error_rate).where(~F.exists("matches", lambda match: match.words >= least_words)).select("doc.*")


def contamination_report(docs: DataFrame, items: DataFrame) -> DataFrame:
    """One row for each document and the item it holds: edits between them, place in the text, words of the item."""
    found = find_items(docs.select("doc_id", "text"), items)
    return found.select("doc_id", F.explode("matches").alias("match")).select("doc_id", "match.*")
