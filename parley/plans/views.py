"""Reporting views of the star schema, as lazy DataFrames over the stored tables.

Dimension lookups are left outer joins: the tables have no foreign keys, so
facts pointing at ids no list contains are kept. Join strategy is left to the
optimizer: adaptive execution broadcasts a dimension only when its measured
size is below the broadcast threshold, and otherwise splits skewed keys of the
sort-merge join. Only the time dimension is broadcast explicitly: it always
has 86,400 rows. The date dimension widens to the years of every message, so
a stray far-future timestamp can make it large; it goes through the same
measured decision as the other dimensions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parley.functions.calendar import render_as_text
from parley.functions.epoch import (
    epoch_seconds,
    seconds_to_date_key,
    seconds_to_time_key,
    seconds_to_timestamp,
)
from parley.operators.entities import UNKNOWN
from parley.operators.messages import MESSAGE_KEY, join_on_key
from parley.plans.landed_sql import with_landed


def fact_message(messages: DataFrame, members: DataFrame, channels: DataFrame) -> DataFrame:
    """Every message with its member and channel resolved to 'Unknown' when not listed,
    plus its UTC time, date key and time key.

    The date key is the stored one, derived from ``ts`` when the message was loaded.
    """
    member_ids = members.select(F.col("id").alias("_member"))
    channel_ids = channels.select(F.col("id").alias("_channel"))
    secs = epoch_seconds("ts")
    return (
        messages.join(member_ids, F.col("member_id") == F.col("_member"), "left")
        .join(channel_ids, F.col("channel_id") == F.col("_channel"), "left")
        .withColumn("_secs", secs)
        .select(
            F.col("channel_id").alias("source_channel_id"),
            F.col("member_id").alias("source_member_id"),
            "ts",
            F.coalesce("_member", F.lit(UNKNOWN)).alias("member_id"),
            F.coalesce("_channel", F.lit(UNKNOWN)).alias("channel_id"),
            "text",
            seconds_to_timestamp("_secs").alias("ts_utc"),
            "date_key",
            seconds_to_time_key("_secs").alias("time_key"),
        )
    )


def dim_member(members: DataFrame) -> DataFrame:
    """The member dimension for reporting: renamed, image URL dropped, placeholder kept."""
    return members.select(
        F.col("id").alias("member_id"),
        F.col("name").alias("user_name"),
        F.col("real_name").alias("user_full_name"),
        "email",
        "is_admin",
        "is_bot",
        "is_deleted",
        "is_owner",
        "time_zone",
        "is_primary_owner",
    )


def dim_channel(channels: DataFrame) -> DataFrame:
    """The channel dimension for reporting, with creation time, date key and time key."""
    created = F.col("created")
    return channels.select(
        F.col("id").alias("channel_id"),
        F.col("name").alias("channel_name"),
        "is_archived",
        "is_deleted",
        "is_general",
        "purpose",
        "topic",
        "topic_creator_id",
        "purpose_creator_id",
        seconds_to_timestamp(created).alias("created_utc"),
        seconds_to_date_key(created).alias("date_key"),
        seconds_to_time_key(created).alias("time_key"),
    )


def reactions_given(reactions: DataFrame, members: DataFrame) -> DataFrame:
    """Each reaction with the reactor's user name and full name (NULL when not listed)."""
    names = members.select(
        F.col("id").alias("reactor_id"),
        F.col("name").alias("user_name"),
        F.col("real_name").alias("user_full_name"),
    )
    return reactions.join(names, "reactor_id", "left").select(
        *MESSAGE_KEY,
        F.col("name").alias("reaction_name"),
        "reactor_id",
        "user_name",
        "user_full_name",
    )


def reactions_received(
    reactions: DataFrame, messages: DataFrame, members: DataFrame
) -> DataFrame:
    """One row per message with at least one reaction, with its author's names.

    A semi join keeps each message once however many reactions it has, so
    counting rows counts messages; reactions whose message is absent give nothing.
    """
    reacted = join_on_key(messages, reactions, MESSAGE_KEY + ["date_key"], "left_semi")
    names = members.select(
        F.col("id").alias("member_id"),
        F.col("name").alias("user_name"),
        F.col("real_name").alias("user_full_name"),
    )
    return reacted.join(names, "member_id", "left").select(
        *MESSAGE_KEY, "user_name", "user_full_name"
    )


def fact_channel_member(
    memberships: DataFrame, members: DataFrame, channels: DataFrame
) -> DataFrame:
    """Each membership row as member names and channel name; repeats kept, NULL when unmatched."""
    m = members.select(
        F.col("id").alias("member_id"),
        F.col("name").alias("user_name"),
        F.col("real_name").alias("full_name"),
    )
    c = channels.select(F.col("id").alias("channel_id"), F.col("name").alias("channel_name"))
    return (
        memberships.join(m, "member_id", "left")
        .join(c, "channel_id", "left")
        .select("member_id", "channel_id", "user_name", "full_name", "channel_name")
    )


def message_star(
    fact: DataFrame,
    members_dim: DataFrame,
    channels_dim: DataFrame,
    dates: DataFrame,
    times: DataFrame,
) -> DataFrame:
    """The message fact related to its member, channel, date and time dimensions."""
    m = members_dim.select("member_id", "user_name")
    c = channels_dim.select("channel_id", "channel_name")
    d = dates.select(
        "date_key", "date", "day_of_week", "month_name", "year", "fiscal_year", "holiday_text"
    )
    t = times.select("time_key", "military_hour", "am_pm")
    return (
        fact.join(m, "member_id", "left")
        .join(c, "channel_id", "left")
        .join(d, "date_key", "left")
        .join(F.broadcast(t), "time_key", "left")
        .select(
            "source_channel_id",
            "source_member_id",
            "ts",
            "user_name",
            "channel_name",
            "date_key",
            "date",
            "day_of_week",
            "month_name",
            "year",
            "fiscal_year",
            "holiday_text",
            "military_hour",
            "am_pm",
        )
    )


def fact_message_compat(fact: DataFrame, message_ids: DataFrame) -> DataFrame:
    """The message fact in the original report's column order and text rendering.

    ``message_ids`` carries an integer ``message_id`` per natural key.
    """
    ids = message_ids.select(
        F.col("channel_id").alias("_c"),
        F.col("member_id").alias("_m"),
        F.col("ts").alias("_t"),
        "message_id",
    )
    on = (
        F.col("source_channel_id").eqNullSafe(F.col("_c"))
        & F.col("source_member_id").eqNullSafe(F.col("_m"))
        & F.col("ts").eqNullSafe(F.col("_t"))
    )
    return fact.join(ids, on, "left").select(
        F.col("message_id").alias("message"),
        "member_id",
        "channel_id",
        render_as_text("text").alias("mesage_text"),
        F.col("ts_utc").alias("local_date"),
        F.col("date_key").alias("date_sk"),
        F.col("time_key").alias("time_sk"),
    )


# Reference SQL (DuckDB) of the views, over the landed tables.

FACT_MESSAGE_SQL = with_landed("SELECT * FROM fact")

DIM_MEMBER_SQL = with_landed(r"""
SELECT id AS member_id, name AS user_name, real_name AS user_full_name, email, is_admin, is_bot,
       is_deleted, is_owner, time_zone, is_primary_owner
FROM members
""")

DIM_CHANNEL_SQL = with_landed(r"""
SELECT id AS channel_id, name AS channel_name, is_archived, is_deleted, is_general, purpose, topic,
       topic_creator_id, purpose_creator_id, make_timestamp(created * 1000000) AS created_utc,
       CAST(strftime(make_timestamp(created * 1000000), '%Y%m%d') AS INTEGER) AS date_key,
       CAST(((created % 86400) + 86400) % 86400 AS INTEGER) AS time_key
FROM channels
""")

REACTIONS_GIVEN_SQL = with_landed(r"""
SELECT r.channel_id, r.member_id, r.ts, r.name AS reaction_name, r.reactor_id,
       m.name AS user_name, m.real_name AS user_full_name
FROM reactions r LEFT JOIN members m ON m.id = r.reactor_id
""")

REACTIONS_RECEIVED_SQL = with_landed(r"""
SELECT g.channel_id, g.member_id, g.ts, m.name AS user_name, m.real_name AS user_full_name
FROM msg g LEFT JOIN members m ON m.id = g.member_id
WHERE EXISTS (SELECT 1 FROM reactions r WHERE r.channel_id = g.channel_id
              AND r.member_id IS NOT DISTINCT FROM g.member_id AND r.ts = g.ts)
""")

FACT_CHANNEL_MEMBER_SQL = with_landed(r"""
SELECT cm.member_id, cm.channel_id, m.name AS user_name, m.real_name AS full_name, c.name AS channel_name
FROM channel_members cm LEFT JOIN members m ON m.id = cm.member_id LEFT JOIN channels c ON c.id = cm.channel_id
""")

FACT_MESSAGE_COMPAT_SQL = with_landed(r"""
, numbered AS (SELECT channel_id, member_id, ts,
                      row_number() OVER (ORDER BY channel_id NULLS FIRST, member_id NULLS FIRST, ts NULLS FIRST) AS message_id FROM msg)
SELECT n.message_id AS message, f.member_id, f.channel_id, coalesce(f.text, '') AS mesage_text,
       f.ts_utc AS local_date, f.date_key AS date_sk, f.time_key AS time_sk
FROM fact f JOIN numbered n ON n.channel_id = f.source_channel_id
  AND n.member_id IS NOT DISTINCT FROM f.source_member_id AND n.ts IS NOT DISTINCT FROM f.ts
""")
