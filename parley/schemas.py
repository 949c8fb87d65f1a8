"""Explicit schemas of the landed API pages and of the warehouse tables.

Landed pages are read with these schemas instead of inferring them, so a JSON
landing zone and a Parquet one give the same columns, and nested-column pruning
can reach the scan.
"""

from __future__ import annotations

from pyspark.sql import types as T

_S = T.StringType()
_B = T.BooleanType()
_L = T.LongType()
_I = T.IntegerType()


def _envelope(*payload: T.StructField) -> T.StructType:
    """Columns every landed page carries, followed by the endpoint's own columns."""
    return T.StructType(
        [
            T.StructField("request_id", _S),
            T.StructField("fetched_at", _L),
            T.StructField("page", _I),
            T.StructField("ok", _B),
            T.StructField("error", _S),
            *payload,
        ]
    )


MEMBER_ELEMENT = T.StructType(
    [
        T.StructField("id", _S),
        T.StructField("name", _S),
        T.StructField("is_deleted", _B),
        T.StructField("real_name", _S),
        T.StructField("tz", _S),
        T.StructField(
            "profile",
            T.StructType([T.StructField("email", _S), T.StructField("image_512", _S)]),
        ),
        T.StructField("is_admin", _B),
        T.StructField("is_owner", _B),
        T.StructField("is_primary_owner", _B),
        T.StructField("is_bot", _B),
    ]
)

_TEXT_BY = T.StructType([T.StructField("value", _S), T.StructField("creator", _S)])

CHANNEL_ELEMENT = T.StructType(
    [
        T.StructField("id", _S),
        T.StructField("name", _S),
        T.StructField("is_deleted", _B),
        T.StructField("created", _L),
        T.StructField("creator", _S),
        T.StructField("is_archived", _B),
        T.StructField("is_general", _B),
        T.StructField("is_member", _B),
        T.StructField("members", T.ArrayType(_S)),
        T.StructField("topic", _TEXT_BY),
        T.StructField("purpose", _TEXT_BY),
    ]
)

USERGROUP_ELEMENT = T.StructType(
    [
        T.StructField("id", _S),
        T.StructField("name", _S),
        T.StructField("description", _S),
        T.StructField("handle", _S),
        T.StructField("prefs", T.StructType([T.StructField("channels", T.ArrayType(_S))])),
        T.StructField("users", T.ArrayType(_S)),
    ]
)

REACTION_ELEMENT = T.StructType(
    [T.StructField("name", _S), T.StructField("users", T.ArrayType(_S))]
)

HISTORY_ELEMENT = T.StructType(
    [
        T.StructField("type", _S),
        T.StructField("ts", _S),
        T.StructField("user", _S),
        T.StructField("text", _S),
        T.StructField("reactions", T.ArrayType(REACTION_ELEMENT)),
    ]
)

THREAD_ELEMENT = T.StructType(
    [
        T.StructField("type", _S),
        T.StructField("ts", _S),
        T.StructField("user", _S),
        T.StructField("thread_ts", _S),
        T.StructField("reply_count", _L),
    ]
)

STAR_ELEMENT = T.StructType(
    [
        T.StructField("type", _S),
        T.StructField("channel", _S),
        T.StructField(
            "message",
            T.StructType(
                [T.StructField("type", _S), T.StructField("ts", _S), T.StructField("user", _S)]
            ),
        ),
    ]
)

USER_PAGES = _envelope(T.StructField("members", T.ArrayType(MEMBER_ELEMENT)))
CHANNEL_PAGES = _envelope(T.StructField("channels", T.ArrayType(CHANNEL_ELEMENT)))
USERGROUP_PAGES = _envelope(T.StructField("usergroups", T.ArrayType(USERGROUP_ELEMENT)))
HISTORY_PAGES = _envelope(
    T.StructField("channel_id", _S),
    T.StructField("has_more", _B),
    T.StructField("messages", T.ArrayType(HISTORY_ELEMENT)),
)
THREAD_PAGES = _envelope(
    T.StructField("channel_id", _S),
    T.StructField("has_more", _B),
    T.StructField("messages", T.ArrayType(THREAD_ELEMENT)),
)
STAR_PAGES = _envelope(
    T.StructField("member_id", _S),
    T.StructField(
        "paging", T.StructType([T.StructField("count", _I), T.StructField("pages", _I)])
    ),
    T.StructField("items", T.ArrayType(STAR_ELEMENT)),
)

RUN_LOG = T.StructType(
    [
        T.StructField("run_id", _L),
        T.StructField("mark", T.DecimalType(20, 6)),
        T.StructField("created_at", T.TimestampNTZType()),
    ]
)

# Page table name -> (schema, payload column, subject column or None)
PAGE_TABLES = {
    "user_pages": (USER_PAGES, "members", None),
    "channel_pages": (CHANNEL_PAGES, "channels", None),
    "usergroup_pages": (USERGROUP_PAGES, "usergroups", None),
    "history_pages": (HISTORY_PAGES, "messages", "channel_id"),
    "thread_pages": (THREAD_PAGES, "messages", "channel_id"),
    "star_pages": (STAR_PAGES, "items", "member_id"),
}

MESSAGE = T.StructType(
    [
        T.StructField("channel_id", _S),
        T.StructField("member_id", _S),
        T.StructField("ts", _S),
        T.StructField("text", _S),
        T.StructField("date_key", _I),
    ]
)

REACTION = T.StructType(
    [
        T.StructField("channel_id", _S),
        T.StructField("member_id", _S),
        T.StructField("ts", _S),
        T.StructField("name", _S),
        T.StructField("reactor_id", _S),
        T.StructField("date_key", _I),
    ]
)

MEMBER = T.StructType(
    [
        T.StructField("id", _S),
        T.StructField("name", _S),
        T.StructField("is_deleted", _B),
        T.StructField("real_name", _S),
        T.StructField("time_zone", _S),
        T.StructField("email", _S),
        T.StructField("image_url", _S),
        T.StructField("is_admin", _B),
        T.StructField("is_owner", _B),
        T.StructField("is_primary_owner", _B),
        T.StructField("is_bot", _B),
    ]
)

CHANNEL = T.StructType(
    [
        T.StructField("id", _S),
        T.StructField("name", _S),
        T.StructField("is_deleted", _B),
        T.StructField("created", _L),
        T.StructField("creator_id", _S),
        T.StructField("is_archived", _B),
        T.StructField("is_general", _B),
        T.StructField("is_member", _B),
        T.StructField("topic", _S),
        T.StructField("topic_creator_id", _S),
        T.StructField("purpose", _S),
        T.StructField("purpose_creator_id", _S),
    ]
)
