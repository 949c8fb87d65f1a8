"""Ordered scans within a channel: conversation sessions and first-reply latency.

A window partitioned by channel alone would put a whole busy channel into
one task. Both scans here cut each channel's timeline into time buckets:
rows are windowed per (channel, bucket), and what crosses a bucket edge is
carried by a summary table with one row per (channel, bucket). Buckets are
an hour by default, a day for replies; one of a channel holding more than ``bucket_rows``
rows is cut into equal time slices so that each holds about that many, so a
burst in one channel is spread over many tasks too. Results do not
depend on the bucket widths: a bucket only has to be ordered in time within
its channel and to keep equal timestamps together.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from parley.functions.epoch import is_readable_ts, ts_value
from parley.plans.landed_sql import with_landed

BUCKET_SECONDS = 3600
# Replies are sought day by day, so that the summaries stay few beside the messages.
REPLY_BUCKET_SECONDS = 86400
# Rows a bucket should hold at most before its hour is cut into time slices.
BUCKET_ROWS = 1_000_000
# Slices an hour can be cut into (2**20: each at least 3.4 ms of a 3600 s hour).
MAX_SLICES = 1 << 20
# The last bucket, which all later timestamps share.
LAST_BUCKET = 1 << 62


def _timeline(messages: DataFrame, bucket_seconds: int, bucket_rows: int = BUCKET_ROWS) -> DataFrame:
    """Readable messages with their timestamp value ``v`` and bucket ``b``.

    ``b`` is the hour's number with the slice. Row counts per (channel, hour) combine
    map-side, so a hot hour reaches the shuffle as one row per task. Only hours
    that need more than one slice are joined back, and there are at most
    (rows / ``bucket_rows``) of them, so at runtime that side is small and
    adaptive execution broadcasts it (or drops the join when it is empty)
    instead of shuffling the messages for it.
    """
    rows = (
        messages.filter(is_readable_ts("ts"))
        .select("channel_id", "member_id", "ts", ts_value("ts").alias("v"))
        .filter(F.col("v").isNotNull())
        .withColumn("_h", F.least(F.floor(F.col("v") / bucket_seconds), F.lit(LAST_BUCKET)).cast("bigint"))
    )
    hot = (
        rows.groupBy("channel_id", "_h")
        .agg(F.least(F.ceil(F.count(F.lit(1)) / F.lit(bucket_rows)), F.lit(MAX_SLICES)).cast("bigint").alias("_n"))
        .filter(F.col("_n") > 1)
    )
    n = F.coalesce(F.col("_n"), F.lit(1).cast("bigint"))
    offset = F.col("v") - F.col("_h").cast("decimal(20,0)") * F.lit(bucket_seconds)
    part = F.least(F.floor(offset / F.lit(bucket_seconds) * n), n - 1).cast("bigint")
    return rows.join(hot, ["channel_id", "_h"], "left").select(
        "channel_id", "member_id", "ts", "v", F.struct("_h", part.alias("_slice")).alias("b")
    )


def conversation_sessions(
    messages: DataFrame,
    gap_seconds: int = 1800,
    bucket_seconds: int = BUCKET_SECONDS,
    bucket_rows: int = BUCKET_ROWS,
) -> DataFrame:
    """Split each channel's messages into sessions wherever the silence exceeds ``gap_seconds``.

    One row per session: first and last ts (equal values resolve to the least
    text), number of messages and of distinct non-NULL members.
    """
    rows = _timeline(messages, bucket_seconds, bucket_rows)
    in_bucket = Window.partitionBy("channel_id", "b").orderBy("v", "ts")
    per_channel = Window.partitionBy("channel_id").orderBy("b")
    gap = F.lit(gap_seconds).cast("decimal(20,6)")

    spans = rows.groupBy("channel_id", "b").agg(F.max("v").alias("_hi"))
    before = spans.select("channel_id", "b", F.lag("_hi").over(per_channel).alias("_prev_hi"))
    marked = rows.join(before, ["channel_id", "b"]).withColumn(
        "_prev", F.coalesce(F.lag("v").over(in_bucket), F.col("_prev_hi"))
    )
    marked = marked.withColumn(
        "_start", F.when(F.col("_prev").isNull() | ((F.col("v") - F.col("_prev")) > gap), F.col("v"))
    ).withColumn(
        "_open", F.max("_start").over(in_bucket.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    )
    carried = (
        marked.groupBy("channel_id", "b")
        .agg(F.max("_start").alias("_last_start"))
        .select(
            "channel_id",
            "b",
            F.last("_last_start", ignorenulls=True)
            .over(per_channel.rowsBetween(Window.unboundedPreceding, -1))
            .alias("_carry"),
        )
    )
    sessions = marked.join(carried, ["channel_id", "b"]).withColumn(
        "_session", F.coalesce("_open", "_carry")
    )
    return sessions.groupBy("channel_id", "_session").agg(
        F.min(F.struct("v", "ts")).getField("ts").alias("start_ts"),
        F.min(F.struct((-F.col("v")).alias("nv"), "ts")).getField("ts").alias("end_ts"),
        F.count(F.lit(1)).alias("messages"),
        F.countDistinct("member_id").alias("members"),
    ).drop("_session")


def first_reply_latency(
    messages: DataFrame, bucket_seconds: int = REPLY_BUCKET_SECONDS, bucket_rows: int = BUCKET_ROWS
) -> DataFrame:
    """For each message, the next message in its channel by someone else, and the delay to it.

    The reply is at the least ts value above the message's own that holds a
    different member; ties at that value go to the least member id. A delay that
    its type cannot hold is NULL.

    A bucket is sorted once, by time and member from its end, and all windows follow that order. The reply is
    the first row at the next ts value or, if the author wrote that one too, the next row
    where the member changes. Past the bucket edge both come from the bucket summaries,
    skipping whole buckets written by the author alone.
    """
    rows = _timeline(messages.filter(F.col("member_id").isNotNull()), bucket_seconds, bucket_rows)
    backwards = Window.partitionBy("channel_id", "b").orderBy(F.desc("v"), F.desc("member_id"), F.desc("ts"))
    row = F.struct("v", "member_id")
    before = F.lead("member_id").over(backwards)
    marked = rows.withColumn("_start", F.when(before.isNull() | (before != F.col("member_id")), row))
    marked = marked.withColumn("_change", F.min("_start").over(backwards.rowsBetween(Window.unboundedPreceding, -1)))
    later = F.lag(F.struct("v", "member_id", "_change")).over(backwards)
    marked = marked.withColumn("_later", F.when(F.lag("v").over(backwards) != F.col("v"), later))
    marked = marked.withColumn("_next", F.min("_later").over(backwards.rowsBetween(Window.unboundedPreceding, Window.currentRow)))

    # One row per (channel, bucket): its first row, the first change after it, and its member if there is no other.
    per_channel = Window.partitionBy("channel_id").orderBy("b")
    summary = marked.withColumn("_first", before.isNull()).where("_first").select(
        "channel_id", "b", F.struct(row.alias("f"), F.col("_change").alias("c")).alias("t"),
        F.when(F.col("_change").isNull(), F.col("member_id")).alias("u"),
    )
    prev_u = F.lag("u").over(per_channel)
    summary = summary.withColumn("_schange", F.col("u").isNull() | prev_u.isNull() | (F.col("u") != prev_u))
    # "Every later bucket" as "every earlier one in descending order": Spark extends a frame that starts
    # unbounded-preceding row by row, while one that ends unbounded-following is recomputed for every row.
    following = Window.partitionBy("channel_id").orderBy(F.desc("b")).rowsBetween(Window.unboundedPreceding, -1)
    summary = summary.withColumn("_after", F.min(F.when(F.col("_schange"), F.struct("b", "t"))).over(following))
    summary = summary.select(
        "channel_id", "b", F.lead(F.struct("t", "u", F.col("_after.t").alias("after"))).over(per_channel).alias("_b1")
    )

    author, b1, following_row = F.col("member_id"), F.col("_b1"), F.col("_next")
    across = F.when(F.coalesce(b1.getField("u") == author, F.lit(False)), b1.getField("after")).otherwise(b1.getField("t"))
    first = across.getField("f")
    reply = (
        F.when(following_row.getField("member_id") != author, F.struct(following_row.getField("v").alias("v"), following_row.getField("member_id").alias("member_id")))
        .when(following_row.getField("_change").isNotNull(), following_row.getField("_change"))
        .when(first.getField("member_id") != author, first)
        .otherwise(across.getField("c"))
    )
    return (
        marked.select("channel_id", "b", "v", "member_id", "ts", "_next")
        .join(summary, ["channel_id", "b"])
        .withColumn("_reply", reply)
        .filter(F.col("_reply").isNotNull())
        .select(
            "channel_id",
            "member_id",
            "ts",
            F.col("_reply.member_id").alias("reply_member_id"),
            (F.col("_reply.v") - F.col("v")).try_cast("decimal(20,6)").alias("reply_seconds"),
        )
    )


# Reference SQL (DuckDB) of the scans, over the landed tables: plain windows
# over whole channels for sessions, and a pairwise search for replies.

CONVERSATION_SESSIONS_SQL = with_landed(r"""
, t AS (SELECT channel_id, member_id, ts, TRY_CAST(ts AS DECIMAL(20,6)) AS v FROM msg
        WHERE regexp_full_match(ts, '[0-9]+(\.[0-9]{1,6})?')),
g AS (SELECT *, CASE WHEN lag(v) OVER w IS NULL OR v - lag(v) OVER w > 1800 THEN 1 ELSE 0 END AS s
      FROM t WHERE v IS NOT NULL WINDOW w AS (PARTITION BY channel_id ORDER BY v, ts)),
n AS (SELECT *, sum(s) OVER (PARTITION BY channel_id ORDER BY v, ts ROWS UNBOUNDED PRECEDING) AS sid FROM g)
SELECT channel_id, first(ts ORDER BY v ASC, ts ASC) AS start_ts, first(ts ORDER BY v DESC, ts ASC) AS end_ts,
       count(*) AS messages, count(DISTINCT member_id) AS members
FROM n GROUP BY channel_id, sid
""")

FIRST_REPLY_LATENCY_SQL = with_landed(r"""
, t AS (SELECT channel_id, member_id, ts, TRY_CAST(ts AS DECIMAL(20,6)) AS v FROM msg
        WHERE member_id IS NOT NULL AND regexp_full_match(ts, '[0-9]+(\.[0-9]{1,6})?')),
t2 AS (SELECT * FROM t WHERE v IS NOT NULL),
cand AS (SELECT a.channel_id, a.member_id, a.ts, a.v, min(b.v) AS rv
         FROM t2 a JOIN t2 b ON b.channel_id = a.channel_id AND b.v > a.v AND b.member_id <> a.member_id
         GROUP BY ALL)
SELECT c.channel_id, c.member_id, c.ts,
       (SELECT min(b.member_id) FROM t2 b WHERE b.channel_id = c.channel_id AND b.v = c.rv
          AND b.member_id <> c.member_id) AS reply_member_id,
       CAST(c.rv - c.v AS DECIMAL(20,6)) AS reply_seconds
FROM cand c
""")
