"""Threads: items of a channel's history that refer to the message that opened them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parley.operators.flatten import is_message_type
from parley.sources.pages import usable


def thread_items(thread_pages: DataFrame) -> DataFrame:
    """Message items that belong to a thread, with where they were seen. Copies of a page give copies of its items."""
    items = usable(thread_pages).select("channel_id", "fetched_at", "page", F.posexplode("messages").alias("position", "e"))
    items = items.select("channel_id", "fetched_at", "page", "position", "e.type", "e.thread_ts", "e.user", "e.ts", "e.reply_count")
    return items.where(is_message_type() & F.col("thread_ts").isNotNull())


def thread_depth(thread_pages: DataFrame) -> DataFrame:
    """Replies and repliers of each thread, next to the newest reply count that the API reported for it.

    Items are reduced to distinct replies, then to repliers, then to threads. A thread that
    draws most replies of a channel is thus spread over many tasks until it is one row per replier.
    """
    opens = F.col("ts").eqNullSafe(F.col("thread_ts"))
    seen = F.struct("fetched_at", "page", "position", "reply_count")
    thread = ["channel_id", "thread_ts"]
    distinct = thread_items(thread_pages).groupBy(*thread, "user", "ts").agg(F.max(F.when(opens, seen)).alias("opening"))
    by_replier = distinct.groupBy(*thread, "user").agg(F.count_if(~opens).alias("replies"), F.max("opening").alias("opening"))
    return by_replier.groupBy(*thread).agg(
        F.sum("replies").alias("replies"),
        F.count(F.when(F.col("replies") > 0, F.col("user"))).alias("repliers"),
        F.max("opening").getField("reply_count").alias("reported_replies"),
    )


THREAD_DEPTH_SQL = r"""
WITH p AS (SELECT DISTINCT ON (request_id) * FROM thread_pages WHERE ok),
i AS (SELECT channel_id, fetched_at, page, unnest(messages) AS e, generate_subscripts(messages, 1) AS position FROM p),
t AS (SELECT channel_id, e.thread_ts AS thread_ts, e."user" AS member, e.ts AS ts, e.reply_count AS n,
             coalesce(e.ts = e.thread_ts, false) AS opens, fetched_at, page, position
      FROM i WHERE lower(e.type) = 'message' AND e.thread_ts IS NOT NULL),
o AS (SELECT *, row_number() OVER (PARTITION BY channel_id, thread_ts
                                   ORDER BY fetched_at DESC, page DESC, position DESC, n DESC NULLS LAST) AS rn
      FROM t WHERE opens)
SELECT t.channel_id, t.thread_ts,
       count(DISTINCT CASE WHEN NOT opens THEN coalesce('u' || member, '') || ' ' || coalesce('t' || ts, '') END) AS replies,
       count(DISTINCT CASE WHEN NOT opens THEN member END) AS repliers,
       (SELECT n FROM o WHERE o.channel_id = t.channel_id AND o.thread_ts = t.thread_ts AND rn = 1) AS reported_replies
FROM t GROUP BY t.channel_id, t.thread_ts
"""
