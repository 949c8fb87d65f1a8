"""Mentions of members in message texts, and whether the mentioned ones answered."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parley.functions.epoch import epoch_seconds, ts_value

# "<@ID>" or "<@ID|label>" with any id; the id is group 1.
MENTION = r"<@([^<>|]+)(?:\|[^<>]*)?>"


def unanswered_mentions(mentioning: DataFrame, messages: DataFrame, hours: int = 24) -> DataFrame:
    """Mentions in ``mentioning`` whose member wrote nothing in the channel of ``messages`` within ``hours``.

    One row per message and mentioned id; authors who mention themselves don't count, and
    neither do messages whose time cannot be read. Time is cut into stretches as long as the
    wait. An answer then lies in the stretch of the mention, where any later message is in time, or
    in the next one, where the earliest decides. So a member's messages are never
    compared one by one with their mentions: two numbers for each stretch settle them all.
    """
    wait = hours * 3600

    def timed(rows: DataFrame) -> DataFrame:
        seconds = epoch_seconds("ts")
        return rows.withColumn("at", ts_value("ts").try_cast("decimal(20,6)")).where(F.col("at").isNotNull()).withColumn(
            "stretch", seconds - F.pmod(seconds, F.lit(wait))
        )

    mentions = (
        timed(mentioning)
        .select("channel_id", "member_id", "ts", "at", "stretch",
                F.explode(F.array_distinct(F.regexp_extract_all("text", F.lit(MENTION), F.lit(1)))).alias("mentioned_id"))
        .where(~F.col("mentioned_id").eqNullSafe(F.col("member_id")))
        .withColumn("due_at", (F.col("at") + F.lit(wait)).try_cast("decimal(20,6)"))
    )
    wrote = (
        timed(messages)
        .groupBy("channel_id", F.col("member_id").alias("mentioned_id"), "stretch")
        .agg(F.min("at").alias("first_at"), F.max("at").alias("last_at"))
    )
    same = wrote.select("channel_id", "mentioned_id", "stretch", "last_at")
    following = wrote.select("channel_id", "mentioned_id", (F.col("stretch") - wait).alias("stretch"), "first_at")
    place = ["channel_id", "mentioned_id", "stretch"]
    return (
        mentions.join(same, place, "left")
        .join(following, place, "left")
        .where(~F.coalesce((F.col("last_at") > F.col("at")) | (F.col("first_at") <= F.col("due_at")), F.lit(False)))
        .select("channel_id", "member_id", "ts", "mentioned_id", "due_at")
    )
