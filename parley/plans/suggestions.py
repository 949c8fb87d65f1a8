"""Channels to suggest to members: those that people from their own channels have joined."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from parley.plans.landed_sql import with_landed
from parley.session import materialize


def channel_sets(memberships: DataFrame) -> DataFrame:
    """Each member's channels as a set that is named by its content: member_id, channels and set_id."""
    known = memberships.where(F.col("member_id").isNotNull() & F.col("channel_id").isNotNull()).select("member_id", "channel_id").distinct()
    sets = known.groupBy("member_id").agg(F.sort_array(F.collect_list("channel_id")).alias("channels"))
    return sets.withColumn("set_id", F.sha2(F.to_json("channels"), 256))


def sizes_of_sets(sets: DataFrame) -> DataFrame:
    """The different sets among ``channel_sets``, a row for each channel, with the number of members that have the set."""
    counted = sets.groupBy("set_id").agg(F.first("channels").alias("channels"), F.count(F.lit(1)).alias("members"))
    return counted.select("set_id", "members", F.explode("channels").alias("channel_id"))


def channel_suggestions(memberships: DataFrame, channels: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` best open channels for each member, among those the member is not in.

    Two channels are alike by the members they share, divided by the root of the product
    of their sizes; a channel scores the sum of its likeness to each of the member's own
    channels. Members who are in the same channels get the same suggestions, so each set
    of channels is compared and scored once, weighted by its members: a channel that all have
    joined costs no more than the different sets it is part of. Likeness is summed as a
    decimal, so that equal scores stay equal in whatever order rows arrive.
    """
    joined = materialize(channel_sets(memberships))
    sets = materialize(sizes_of_sets(joined))
    is_open = ~(F.coalesce("is_archived", F.lit(False)) | F.coalesce("is_deleted", F.lit(False)))
    candidates = sets.join(channels.where(is_open).select(F.col("id").alias("channel_id")), "channel_id", "left_semi")
    sizes = sets.groupBy("channel_id").agg(F.sum("members").alias("size"))

    other = candidates.select("set_id", F.col("channel_id").alias("candidate"))
    shared = (
        sets.join(other, "set_id")
        .where(F.col("channel_id") != F.col("candidate"))
        .groupBy("channel_id", "candidate")
        .agg(F.sum("members").alias("shared"))
    )
    likeness = (
        shared.join(sizes, "channel_id")
        .join(sizes.select(F.col("channel_id").alias("candidate"), F.col("size").alias("other_size")), "candidate")
        .select("channel_id", "candidate",
                (F.col("shared") / F.sqrt(F.col("size").cast("double") * F.col("other_size"))).cast("decimal(28,18)").alias("likeness"))
    )
    scores = (
        sets.join(likeness, "channel_id")
        .groupBy("set_id", "candidate")
        .agg(F.round(F.sum("likeness"), 6).cast("double").alias("score"))
        .where(F.col("score") > 0)
        .join(other, ["set_id", "candidate"], "left_anti")
    )
    best = Window.partitionBy("set_id").orderBy(F.desc("score"), "candidate")
    ranked = scores.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
    return joined.select("member_id", "set_id").join(ranked, "set_id").select(
        "member_id", "rank", F.col("candidate").alias("channel_id"), "score"
    )


CHANNEL_SUGGESTIONS_SQL = with_landed(r"""
, joined AS (SELECT DISTINCT member_id, channel_id FROM channel_members WHERE member_id IS NOT NULL AND channel_id IS NOT NULL),
sizes AS (SELECT channel_id, count(*) AS size FROM joined GROUP BY ALL),
shared AS (SELECT a.channel_id, b.channel_id AS candidate, count(*) AS shared
           FROM joined a JOIN joined b USING (member_id) WHERE a.channel_id <> b.channel_id GROUP BY ALL),
scores AS (
  SELECT j.member_id, s.candidate AS channel_id, round(sum(s.shared / sqrt(x.size * y.size)), 6) AS score
  FROM joined j JOIN shared s USING (channel_id) JOIN sizes x USING (channel_id) JOIN sizes y ON y.channel_id = s.candidate
  JOIN channels c ON c.id = s.candidate
  WHERE NOT coalesce(c.is_archived, false) AND NOT coalesce(c.is_deleted, false)
  GROUP BY ALL)
SELECT member_id, CAST(row_number() OVER (PARTITION BY member_id ORDER BY score DESC, channel_id) AS INTEGER) AS rank, channel_id, score
FROM scores WHERE score > 0 AND (member_id, channel_id) NOT IN (SELECT (member_id, channel_id) FROM joined)
QUALIFY rank <= 5
""")
