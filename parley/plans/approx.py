"""Approximate aggregates for dashboards over the full history.

Quantile sketches (Greenwald-Khanna) merge map-side, so the shuffle carries one small
sketch per key and task instead of the rows themselves.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Quantile sketch accuracy: rank error at most 1/accuracy of the row count.
QUANTILE_ACCURACY = 10000


def approx_daily_active_members(messages: DataFrame) -> DataFrame:
    """Distinct posting members per day, each day counted the same way and exactly.

    Messages collapse to one row per day and member before the shuffle, so the count
    costs little more than a sketch and carries no error.
    """
    posts = messages.filter(F.col("date_key").isNotNull() & F.col("member_id").isNotNull())
    return posts.groupBy("date_key").agg(F.countDistinct("member_id").cast("double").alias("active_members"))


def approx_message_length_quantiles(messages: DataFrame) -> DataFrame:
    """Per channel: message count and approximate 50th, 90th and 99th percentile of text length."""
    lengths = messages.filter(F.col("text").isNotNull()).select(
        "channel_id", F.char_length("text").alias("n")
    )
    q = F.percentile_approx("n", [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    return lengths.groupBy("channel_id").agg(F.count(F.lit(1)).alias("messages"), q.alias("_q")).select(
        "channel_id",
        "messages",
        F.col("_q")[0].cast("int").alias("p50"),
        F.col("_q")[1].cast("int").alias("p90"),
        F.col("_q")[2].cast("int").alias("p99"),
    )


def top_reaction_names(reactions: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` most used reaction names across the workspace with their counts.

    Counts are exact: per-name counting combines map-side into one row per
    name and task, which is already as cheap as a heavy-hitter sketch over a
    vocabulary of reaction names, and carries no estimation error.
    """
    return (
        reactions.groupBy("name")
        .agg(F.count(F.lit(1)).alias("uses"))
        .orderBy(F.desc("uses"), F.asc("name"))
        .limit(k)
    )
