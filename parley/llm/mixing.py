"""Mix sources to target weights.

Sizes are in words. A source's target is its weighted share of the mix, but at
most ``MOST_REPEATS`` times its size; what it cannot give is shared out among
the others by weight until none is above its limit.

Targets become whole blocks of equal length by Sainte-Laguë's method: seats go
one by one to the highest quotient of votes by 1, 3, 5, ... First sources compete
for the blocks of the mix, then the shards of a source for the source's blocks.
A shard is a part of a source of bounded size, so a huge source is many shards.
Within a shard documents stand in an order drawn from a seed, cut into blocks of
equal length regardless of where documents end; the shard takes all its blocks
as often as its quota goes round and the first ones once more. A document on the
border of a block is taken in part. The same rows and seed give the same mix.

Null sources are one source, null and empty texts have size 0 and are not taken,
repeated rows are documents of their own, and an empty table gives an empty mix.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from parley.session import materialize

MOST_REPEATS = 2
WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: Column) -> Column:
    """Runs of characters other than white space; 0 for a null text."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sources: DataFrame, share: float) -> DataFrame:
    """``sources`` (one row each: source_size, weight) with ``target`` words for a mix of ``share`` times all words.

    Sources that hit their limit are a prefix of the order by limit per weight,
    so running sums find them without repeated rounds.
    """
    everyone = Window.partitionBy()
    order = Window.orderBy(F.col("source_size") / F.col("weight"), "source")
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    onwards = order.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    limit = (F.col("source_size") * MOST_REPEATS).cast("double")
    level = (F.col("mix_words") - F.coalesce(F.sum("limit").over(before), F.lit(0.0))) / F.sum("weight").over(onwards)
    full = F.col("limit") <= F.col("weight") * F.col("level")
    left = F.col("mix_words") - F.coalesce(F.sum(F.when(F.col("full"), F.col("limit"))).over(everyone), F.lit(0.0))
    open_weight = F.sum(F.when(~F.col("full"), F.col("weight"))).over(everyone)
    return (
        sources.withColumn("limit", limit)
        .withColumn("mix_words", F.sum("source_size").over(everyone) * F.lit(float(share)))
        .withColumn("level", level)
        .withColumn("full", full)
        .withColumn("target", F.when(F.col("full"), F.col("limit")).otherwise(F.col("weight") * left / open_weight))
        .drop("limit", "mix_words", "level", "full")
    )


def apportion(parties: DataFrame, group: list[str], party: str, votes: str, seats: str) -> DataFrame:
    """``parties`` with ``quota``: the ``seats`` of their group, dealt out by highest quotients (Sainte-Laguë).

    Dividing all votes by a common number and rounding gives the seats. Rounding moves
    the sum of n parties by n / 2 at most, so the number lies between those for n / 2
    seats less and n / 2 more. What a party gets by the first is certain, and only its
    quotients from there to the second are ranked: about four for each party on average.
    Equal quotients go to the lesser ``party``.
    """
    in_group = Window.partitionBy(*group)
    all_votes = F.sum(votes).over(in_group)
    share = F.when(all_votes > 0, F.col(votes) / all_votes).otherwise(0.0)
    moved = F.count(F.when(F.col(votes) > 0, 1)).over(in_group) / 2
    # One seat to either side makes up for inexact division.
    bounds = parties.withColumn("sure", F.greatest(F.floor(share * (F.col(seats) - moved) - 0.5), F.lit(0)).cast("long"))
    bounds = bounds.withColumn("most", F.floor(share * (F.col(seats) + moved) + 1.5).cast("long"))
    contested = bounds.withColumn("open", F.col(seats) - F.sum("sure").over(in_group)).withColumn(
        "step", F.explode(F.sequence(F.col("sure") + 1, F.col("most")))
    )
    quotient = F.col(votes) / (2 * F.col("step") - 1)
    rank = F.row_number().over(in_group.orderBy(quotient.desc(), party, "step"))
    won = F.sum(F.when((F.col("rank") <= F.col("open")) & (F.col(votes) > 0), 1).otherwise(0))
    rest = [c for c in parties.columns if c not in (*group, party)]
    return (
        contested.withColumn("rank", rank)
        .groupBy(*group, party, *rest, "sure")
        .agg(won.alias("won"))
        .withColumn("quota", F.col("sure") + F.col("won"))
        .drop("sure", "won")
    )


def mix_sources(
    docs: DataFrame,
    weights: DataFrame,
    share: float = 1.5,
    block_words: int = 64,
    shard_words: int = 5_000_000,
    seed: int = 20,
) -> DataFrame:
    """Each row of ``docs`` (doc_id, source, size) with what the mix takes of it.

    Further columns of ``docs`` pass through and decide the order of rows that are equal otherwise.
    ``weights`` holds one row for each source: source, weight (above 0). The mix is
    ``share`` times as long as all documents. Adds ``source_size`` and ``target`` of the
    source, and ``taken``: the words taken from the document, repeats counted.
    """
    sizes = docs.groupBy("source").agg(F.sum("size").alias("source_size"))
    sources = sizes.join(weights.withColumnRenamed("source", "_s"), F.col("source").eqNullSafe(F.col("_s"))).drop("_s")
    targets = source_targets(sources, share).withColumn(
        "seats", F.round(F.sum("target").over(Window.partitionBy()) / block_words).cast("long")
    )
    plan = apportion(targets.withColumn("mix", F.lit(1)), ["mix"], "source", "target", "seats").select(
        F.col("source").alias("_s"), "source_size", "target", F.col("quota").alias("source_quota")
    )
    order = F.xxhash64(F.lit(seed), "doc_id", "size")
    shards = F.ceil(F.greatest(F.col("source_size"), F.lit(1)) / shard_words)
    placed = materialize(
        docs.join(plan, F.col("source").eqNullSafe(F.col("_s")))
        .drop("_s")
        .withColumn("order", order)
        .withColumn("shard", F.pmod(F.xxhash64("order"), shards))
    )
    in_source, in_shard = ["source"], ["source", "shard"]
    cells = placed.groupBy("source", "source_quota", "shard").agg(F.sum("size").alias("shard_size"))
    quotas = apportion(cells, in_source, "shard", "shard_size", "source_quota").select(
        F.col("source").alias("_s"), F.col("shard").alias("_h"), "shard_size", "quota"
    )
    blocks = F.greatest(F.round(F.col("shard_size") / block_words), F.ceil(F.col("quota") / MOST_REPEATS), F.lit(1))
    running = Window.partitionBy(*in_shard).orderBy("order", *docs.columns).rowsBetween(Window.unboundedPreceding, 0)
    border = F.floor(F.col("quota") % F.col("blocks") * F.col("shard_size") / F.col("blocks"))
    once_more = F.greatest(F.lit(0), F.least(F.col("end"), F.col("border")) - (F.col("end") - F.col("size")))
    return (
        placed.withColumn("end", F.sum("size").over(running))
        .join(quotas, F.col("source").eqNullSafe(F.col("_s")) & (F.col("shard") == F.col("_h")))
        .withColumn("blocks", blocks)
        .withColumn("border", border)
        .withColumn("taken", (F.floor(F.col("quota") / F.col("blocks")) * F.col("size") + once_more).cast("long"))
        .select(*docs.columns, "source_size", "target", "taken")
    )


def rotating_weights(docs: DataFrame, weights: tuple[float, ...] = (5.0, 2.0, 1.0)) -> DataFrame:
    """A weight for each source: the given ones in turn, over the sources in the order of their names, null last."""
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    listed = F.array(*(F.lit(w) for w in weights))
    return docs.select("source").distinct().select("source", F.get(listed, place % len(weights)).alias("weight"))


def source_mix(docs: DataFrame) -> DataFrame:
    """The mix of all documents with rotating weights: what it takes of each, by ``doc_id``."""
    sized = materialize(docs.select("doc_id", "source", word_count(F.col("text")).alias("size")))
    return mix_sources(sized, rotating_weights(sized)).select("doc_id", "size", "source_size", "target", "taken")


def mixed_documents(docs: DataFrame) -> DataFrame:
    """The documents that the mix of all of them takes, whole, with ``size`` and ``taken`` in words.

    ``docs`` is read from files. The mix is planned without the texts, and its rows find
    their documents again by file and place there, since a ``doc_id`` may repeat.
    """
    place = {"_file": F.col("_metadata.file_path"), "_row": F.col("_metadata.row_index")}
    sized = materialize(
        docs.select("doc_id", "source", word_count(F.col("text")).alias("size"), *(c.alias(n) for n, c in place.items()))
    )
    plan = mix_sources(sized, rotating_weights(sized)).where("taken > 0")
    taken = plan.select("_row", "_file", "size", "source_size", "target", "taken")
    return docs.withColumns(place).join(taken, ["_row", "_file"]).drop("_row", "_file")
