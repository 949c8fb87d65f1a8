"""The original report's views under their own names, headings and text rendering, and a profile of their columns."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parley.functions.calendar import render_as_text
from parley.operators.entities import UNKNOWN
from parley.operators.messages import MESSAGE_KEY, join_on_key
from parley.plans import views

# Headings of each view, in order, with the columns that fill them.
HEADINGS = {
    "DimReactionGiven": {"Message": "message_id", "User Name": "user_name", "User Full Name": "user_full_name", "Reaction Name": "reaction_name"},
    "DimReactionReceived": {"Message": "message_id", "User Name": "user_name", "User Full Name": "user_full_name"},
    "DimMember": {
        "MemberID": "member_id", "User Name": "user_name", "User Full Name": "user_full_name", "Email": "email", "IsAdmin": "is_admin",
        "IsBot": "is_bot", "IsDeleted": "is_deleted", "IsOwner": "is_owner", "TimeZone": "time_zone", "IsPrimaryOwner": "is_primary_owner",
    },
    "DimChannel": {
        "ChannelID": "channel_id", "Channel Name": "channel_name", "IsArchived": "is_archived", "IsDeleted": "is_deleted",
        "IsGeneral": "is_general", "Purpose": "purpose", "Topic": "topic", "TopicCreatorMemberID": "topic_creator_id",
        "PurposeCreatorMemberID": "purpose_creator_id", "LocalDate": "created_utc", "DateID": "date_key", "TimeID": "time_key",
    },
    "FactChannelMember": {"User Name": "user_name", "Full Name": "full_name", "Channel Name": "channel_name"},
}


def as_text(dimension: DataFrame) -> DataFrame:
    """Texts and flags of a stored dimension as the report shows them; the placeholder's flags are 'Unknown' too."""
    shown = {}
    for name, kind in dimension.dtypes:
        if kind == "boolean":
            shown[name] = F.when(F.col("id") == UNKNOWN, F.lit(UNKNOWN)).otherwise(render_as_text(name))
        elif kind == "string" and name != "id":
            shown[name] = render_as_text(name)
    return dimension.withColumns(shown)


def report_views(
    messages: DataFrame, reactions: DataFrame, memberships: DataFrame, members: DataFrame, channels: DataFrame, message_ids: DataFrame
) -> dict[str, DataFrame]:
    """The five views by name. Names without a matching id stay NULL, as do dates."""
    members, channels = as_text(members), as_text(channels)
    numbered = lambda rows: join_on_key(rows, message_ids, MESSAGE_KEY, "left")
    given = numbered(views.reactions_given(reactions, members)).withColumn("reaction_name", render_as_text("reaction_name"))
    found = {
        "DimReactionGiven": given,
        "DimReactionReceived": numbered(views.reactions_received(reactions, messages, members)),
        "DimMember": views.dim_member(members),
        "DimChannel": views.dim_channel(channels),
        "FactChannelMember": views.fact_channel_member(memberships, members, channels),
    }
    return {name: rows.select(*(F.col(column).alias(heading) for heading, column in HEADINGS[name].items())) for name, rows in found.items()}


def profile(name: str, view: DataFrame) -> DataFrame:
    """One row per heading of a view: rows, NULLs, distinct values, and the least and greatest value as text.

    The view is read once: each row gives one value per heading, and equal values are
    counted together before the headings are summed up.
    """
    shown = lambda column, kind: F.date_format(column, "yyyy-MM-dd HH:mm:ss") if kind.startswith("timestamp") else F.col(column).cast("string")
    values = [F.struct(F.lit(i).alias("position"), shown(f"`{column}`", kind).alias("value")) for i, (column, kind) in enumerate(view.dtypes, 1)]
    counted = view.select(F.explode(F.array(*values)).alias("v")).groupBy("v.position", "v.value").agg(F.count(F.lit(1)).alias("n"))
    found = counted.groupBy("position").agg(
        F.sum("n").alias("row_count"),
        F.sum(F.when(F.col("value").isNull(), F.col("n")).otherwise(0)).alias("nulls"),
        F.count("value").alias("distinct_values"),
        F.min("value").alias("least"),
        F.max("value").alias("greatest"),
    )
    headings = view.sparkSession.createDataFrame(list(enumerate(view.columns, 1)), "position int, heading string")
    none = F.lit(0).cast("bigint")
    return headings.join(found, "position", "left").select(
        F.lit(name).alias("view_name"), "position", "heading", *(F.coalesce(c, none).alias(c) for c in ("row_count", "nulls", "distinct_values")), "least", "greatest"
    )


def publish(found: dict[str, DataFrame]) -> DataFrame:
    """Register the views under their names and profile all their columns."""
    for name, view in found.items():
        view.createOrReplaceTempView(name)
    return reduce(DataFrame.union, (profile(name, view) for name, view in found.items()))
