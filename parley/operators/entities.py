"""Member, channel and user-group tables, their bridges, and the star fact.

Members and channels are type-1 dimensions: the latest sighting of an id sets
every column (NULL included) and ids missing from later lists stay. Bridges,
user groups and stars are snapshots rebuilt from the newest fetch run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from parley.operators.flatten import (
    channel_elements,
    member_elements,
    star_items,
    usergroup_elements,
)
from parley.plans.landed_sql import with_landed
from parley.schemas import CHANNEL, MEMBER
from parley.sources.pages import latest_fetch, usable, usable_distinct

UNKNOWN = "Unknown"

MEMBER_COLUMNS = [f.name for f in MEMBER.fields]
CHANNEL_COLUMNS = [f.name for f in CHANNEL.fields]


def latest_by_id(elements: DataFrame, columns: list[str]) -> DataFrame:
    """One row per non-NULL id: the columns of its element with the greatest (fetched_at, page, position)."""
    order = F.struct("fetched_at", "page", "position")
    values = F.struct(*[F.col(c) for c in columns if c != "id"])
    return (
        elements.filter(F.col("id").isNotNull())
        .groupBy("id")
        .agg(F.max_by(values, order).alias("v"))
        .select("id", "v.*")
        .select(*columns)
    )


def placeholder_row(spark: SparkSession, schema: T.StructType, **overrides) -> DataFrame:
    """The single 'Unknown' row of a dimension: strings 'Unknown', flags NULL, numbers as given."""
    values = []
    for f in schema.fields:
        if f.name in overrides:
            values.append(overrides[f.name])
        elif isinstance(f.dataType, T.StringType):
            values.append(UNKNOWN)
        else:
            values.append(None)
    return spark.createDataFrame([tuple(values)], schema)


def add_unknown_row(dim: DataFrame, placeholder: DataFrame) -> DataFrame:
    """Exactly one placeholder: drop any row already keyed 'Unknown', then add the placeholder."""
    return dim.filter(~F.col("id").eqNullSafe(F.lit(UNKNOWN))).unionByName(placeholder)


def members_table(user_pages: DataFrame) -> DataFrame:
    """The member table: every member list fetch applied in order, last sighting wins, plus 'Unknown'."""
    spark = user_pages.sparkSession
    latest = latest_by_id(member_elements(usable(user_pages)), MEMBER_COLUMNS)
    return add_unknown_row(latest, placeholder_row(spark, MEMBER))


def channels_table(channel_pages: DataFrame) -> DataFrame:
    """The channel table: last sighting of each id wins, plus 'Unknown' created at epoch 0."""
    spark = channel_pages.sparkSession
    latest = latest_by_id(channel_elements(usable(channel_pages)), CHANNEL_COLUMNS)
    return add_unknown_row(latest, placeholder_row(spark, CHANNEL, created=0))


def upsert_dimension(target: DataFrame, source: DataFrame, columns: list[str]) -> DataFrame:
    """Type-1 upsert by id: source rows replace matching target rows; other target rows stay."""
    keep = target.join(source.select("id"), "id", "left_anti")
    return keep.select(*columns).unionByName(source.select(*columns))


def distinct_ids(members: DataFrame, channels: DataFrame) -> DataFrame:
    """Stored member and channel ids, placeholder excluded: the ids that drive history and star fetches."""
    def ids(df: DataFrame, kind: str) -> DataFrame:
        return (
            df.filter(F.col("id").isNotNull() & (F.col("id") != UNKNOWN))
            .select(F.lit(kind).alias("kind"), "id")
            .distinct()
        )

    return ids(members, "member").unionByName(ids(channels, "channel"))


def channel_members(channel_pages: DataFrame) -> DataFrame:
    """The membership bridge from the newest channel list fetch: one row per listed member, repeats kept."""
    latest = usable_distinct(latest_fetch(channel_pages))
    return channel_elements(latest, with_members=True).select(
        F.explode("members").alias("member_id"), F.col("id").alias("channel_id")
    )


def latest_user_groups(usergroup_pages: DataFrame) -> DataFrame:
    """Group elements of the newest user group fetch, each page once."""
    return usergroup_elements(usable_distinct(latest_fetch(usergroup_pages)))


def user_groups(usergroup_pages: DataFrame) -> DataFrame:
    """The user group table, rebuilt from the newest fetch."""
    return latest_user_groups(usergroup_pages).select("id", "name", "description", "handle")


def group_members(usergroup_pages: DataFrame) -> DataFrame:
    """Group membership bridge from the users lists of the newest fetch."""
    return latest_user_groups(usergroup_pages).select(
        F.explode("users").alias("member_id"), F.col("id").alias("group_id")
    )


def group_channels(usergroup_pages: DataFrame) -> DataFrame:
    """Group-to-channel bridge from prefs.channels of the newest fetch."""
    return latest_user_groups(usergroup_pages).select(
        F.explode("channels").alias("channel_id"), F.col("id").alias("group_id")
    )


def stars_table(star_pages: DataFrame, members: DataFrame) -> DataFrame:
    """The star fact from every page of the newest star fetch, for stored members only.

    Channel stars keep (member, type, channel); message stars whose inner
    message type is 'message' add its ts and author; types compare ignoring
    case and every other item is dropped. Repeated items stay repeated. Pages
    that count no items give none.
    """
    stored = members.filter(F.col("id") != UNKNOWN).select(F.col("id").alias("member_id"))
    holds_items = F.coalesce(F.col("paging.count") != 0, F.lit(True))
    pages = usable_distinct(latest_fetch(star_pages)).filter(holds_items).join(stored, "member_id", "left_semi")
    items = star_items(pages)
    kind = F.lower("type")
    is_channel = kind == "channel"
    is_message = (kind == "message") & (F.lower("message_type") == "message")
    return items.filter(F.coalesce(is_channel | is_message, F.lit(False))).select(
        "member_id",
        F.col("type").alias("star_type"),
        F.col("channel").alias("channel_id"),
        F.when(is_message, F.col("message_ts")).alias("ts"),
        F.when(is_message, F.col("message_user")).alias("message_member_id"),
    )


# Reference SQL (DuckDB) of the entity tables, over the landed tables.

LOAD_MEMBERS_SQL = with_landed("SELECT * FROM members")
LOAD_CHANNELS_SQL = with_landed("SELECT * FROM channels")
LOAD_CHANNEL_MEMBERS_SQL = with_landed("SELECT * FROM channel_members")
LOAD_USER_GROUPS_SQL = with_landed("SELECT * FROM user_groups")
LOAD_GROUP_MEMBERS_SQL = with_landed("SELECT * FROM group_members")
LOAD_GROUP_CHANNELS_SQL = with_landed("SELECT * FROM group_channels")
DISTINCT_IDS_SQL = with_landed(r"""
SELECT DISTINCT 'member' AS kind, id FROM members WHERE id <> 'Unknown'
UNION ALL
SELECT DISTINCT 'channel' AS kind, id FROM channels WHERE id <> 'Unknown'
""")
LOAD_STARS_SQL = with_landed(r"""
, sp AS (SELECT DISTINCT ON (request_id) * FROM star_pages
         WHERE ok AND fetched_at = (SELECT max(fetched_at) FROM star_pages WHERE ok)
           AND paging.count IS DISTINCT FROM 0
           AND member_id IN (SELECT id FROM members WHERE id <> 'Unknown')),
items AS (SELECT member_id, unnest(items) AS i FROM sp)
SELECT member_id, i.type AS star_type, i.channel AS channel_id,
       CASE WHEN lower(i.type) = 'message' THEN i.message.ts END AS ts,
       CASE WHEN lower(i.type) = 'message' THEN i.message."user" END AS message_member_id
FROM items
WHERE lower(i.type) = 'channel' OR (lower(i.type) = 'message' AND lower(i.message.type) = 'message')
""")
