"""Unnesting of landed pages into element rows.

Every element keeps its coordinates: the fetch run (``fetched_at``), the page
number and its 1-based ``position`` on the page. Together they order repeated
sightings of the same entity, so "the last fetch wins" is an aggregation over
those coordinates instead of an ordered loop.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F



def _elements(pages: DataFrame, payload: str, *keep: str) -> DataFrame:
    """One row per payload element with (request_id, fetched_at, page, position, e, *keep)."""
    return pages.select(
        "request_id",
        "fetched_at",
        "page",
        *keep,
        F.posexplode(payload).alias("pos", "e"),
    ).select("request_id", "fetched_at", "page", *keep, (F.col("pos") + 1).alias("position"), "e")


def member_elements(pages: DataFrame) -> DataFrame:
    """Member list elements, flattened to the member table's columns."""
    return _elements(pages, "members").select(
        "request_id",
        "fetched_at",
        "page",
        "position",
        F.col("e.id").alias("id"),
        F.col("e.name").alias("name"),
        F.col("e.is_deleted").alias("is_deleted"),
        F.col("e.real_name").alias("real_name"),
        F.col("e.tz").alias("time_zone"),
        F.col("e.profile.email").alias("email"),
        F.col("e.profile.image_512").alias("image_url"),
        F.col("e.is_admin").alias("is_admin"),
        F.col("e.is_owner").alias("is_owner"),
        F.col("e.is_primary_owner").alias("is_primary_owner"),
        F.col("e.is_bot").alias("is_bot"),
    )


def channel_elements(pages: DataFrame, with_members: bool = False) -> DataFrame:
    """Channel list elements, flattened to the channel table's columns."""
    extra = [F.col("e.members").alias("members")] if with_members else []
    return _elements(pages, "channels").select(
        "request_id",
        "fetched_at",
        "page",
        "position",
        F.col("e.id").alias("id"),
        F.col("e.name").alias("name"),
        F.col("e.is_deleted").alias("is_deleted"),
        F.col("e.created").alias("created"),
        F.col("e.creator").alias("creator_id"),
        F.col("e.is_archived").alias("is_archived"),
        F.col("e.is_general").alias("is_general"),
        F.col("e.is_member").alias("is_member"),
        F.col("e.topic.value").alias("topic"),
        F.col("e.topic.creator").alias("topic_creator_id"),
        F.col("e.purpose.value").alias("purpose"),
        F.col("e.purpose.creator").alias("purpose_creator_id"),
        *extra,
    )


def usergroup_elements(pages: DataFrame) -> DataFrame:
    """User group elements with their member and channel lists."""
    return _elements(pages, "usergroups").select(
        "request_id",
        "fetched_at",
        "page",
        "position",
        F.col("e.id").alias("id"),
        F.col("e.name").alias("name"),
        F.col("e.description").alias("description"),
        F.col("e.handle").alias("handle"),
        F.col("e.users").alias("users"),
        F.col("e.prefs.channels").alias("channels"),
    )


def history_items(pages: DataFrame, with_reactions: bool = False) -> DataFrame:
    """History page items, any type, tagged with the channel their page was requested for."""
    extra = [F.col("e.reactions").alias("reactions")] if with_reactions else []
    return _elements(pages, "messages", "channel_id").select(
        "request_id",
        "channel_id",
        "fetched_at",
        "page",
        "position",
        F.col("e.type").alias("type"),
        F.col("e.user").alias("member_id"),
        F.col("e.ts").alias("ts"),
        F.col("e.text").alias("text"),
        *extra,
    )


def is_message_type(type_col: str = "type"):
    """Items kept as messages: type 'message', compared ignoring case; NULL type is dropped."""
    return F.coalesce(F.lower(F.col(type_col)) == "message", F.lit(False))


def message_items(pages: DataFrame, with_reactions: bool = False) -> DataFrame:
    """History items kept as messages."""
    return history_items(pages, with_reactions).filter(is_message_type())


def star_items(pages: DataFrame) -> DataFrame:
    """Starred items of each member's star pages."""
    return _elements(pages, "items", "member_id").select(
        "request_id",
        "member_id",
        "fetched_at",
        "page",
        "position",
        F.col("e.type").alias("type"),
        F.col("e.channel").alias("channel"),
        F.col("e.message.type").alias("message_type"),
        F.col("e.message.ts").alias("message_ts"),
        F.col("e.message.user").alias("message_user"),
    )
