"""Message loads: incremental runs, full reprocess, replay of every landed run, surrogate keys.

A run loads the history pages of one fetch run whose timestamps lie in the
window (last mark, run start]. Its messages are upserted, its reactions are
inserted when absent, and the run log is appended only after both writes,
so a crash leaves the mark where it was and the next run repeats the window
harmlessly. A run whose pages are incomplete (a failed page, or a channel's
last page still reporting more) writes its data but holds the mark.
"""

from __future__ import annotations

import datetime as dt
import logging
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from parley.functions.epoch import is_readable_ts, ts_value
from parley.operators import messages as msg
from parley.operators.flatten import channel_elements, history_items, is_message_type
from parley.operators.numbering import number_in_order
from parley.plans.landed_sql import with_landed
from parley.session import materialize
from parley.sinks.tables import Warehouse, append_run_log_row, last_watermark
from parley.sources.pages import succeeded, usable

log = logging.getLogger(__name__)


def stored_channel_ids(channel_pages: DataFrame) -> DataFrame:
    """Non-NULL channel ids listed on any usable channel page: the channels whose history is loaded."""
    return (
        channel_elements(usable(channel_pages))
        .filter(F.col("id").isNotNull())
        .select(F.col("id").alias("channel_id"))
        .distinct()
    )


def in_window(ts: Column, oldest: Column, latest: Column) -> Column:
    """Readable ``ts`` in (oldest, latest], compared as decimals."""
    v = ts_value(ts)
    return is_readable_ts(ts) & (v > oldest) & (v <= latest)


def incremental_window(
    history_pages: DataFrame, oldest: Decimal, latest: Decimal, lookback: int = 0
) -> DataFrame:
    """Items of any type on usable pages whose ts lies in (oldest - lookback, latest].

    Copies of a page are dropped item by item, after the window has left few of them.
    """
    lo = F.lit(Decimal(oldest) - lookback).cast("decimal(20,6)")
    hi = F.lit(Decimal(latest)).cast("decimal(20,6)")
    items = history_items(usable(history_pages)).filter(in_window(F.col("ts"), lo, hi))
    return items.dropDuplicates(["request_id", "position"]).select(
        "channel_id",
        "fetched_at",
        "page",
        "position",
        "type",
        "member_id",
        "ts",
        "text",
    )


def run_is_complete(history_pages: DataFrame, fetched_at: int) -> bool:
    """True when no page of the run failed and every channel's last usable page reports no more."""
    pages = history_pages.filter(F.col("fetched_at") == fetched_at)
    last = F.max(F.when(succeeded(), F.struct("page", "has_more")))
    status = pages.agg(
        F.max(~succeeded()).alias("failed"),
    ).first()
    if status is None or status["failed"] is None:
        return True
    if status["failed"]:
        return False
    more = (
        pages.groupBy("channel_id")
        .agg(last.alias("_last"))
        .filter(F.coalesce(F.col("_last.has_more"), F.lit(False)))
        .limit(1)
        .count()
    )
    return more == 0


def kept_run_items(history_pages: DataFrame, channels: DataFrame) -> DataFrame:
    """Message items of all usable pages, with reactions, for stored channels only."""
    return (
        history_items(usable(history_pages), with_reactions=True)
        .filter(is_message_type())
        .join(channels, "channel_id", "left_semi")
    )


def run_items(
    history_pages: DataFrame,
    channels: DataFrame,
    fetched_at: int,
    oldest: Decimal,
    now: Decimal,
    lookback: int = 0,
) -> DataFrame:
    """Kept message items of one fetch run in its window, for stored channels only."""
    lo = F.lit(Decimal(oldest) - lookback).cast("decimal(20,6)")
    hi = F.lit(Decimal(now)).cast("decimal(20,6)")
    pages = history_pages.filter(F.col("fetched_at") == fetched_at)
    return kept_run_items(pages, channels).filter(in_window(F.col("ts"), lo, hi))


def load_run(
    wh: Warehouse,
    history_pages: DataFrame,
    channels: DataFrame,
    fetched_at: int,
    now: Decimal,
    lookback: int = 0,
    created_at: dt.datetime | None = None,
) -> DataFrame:
    """One incremental run against a warehouse; returns the message rows it upserted.

    Reads the mark, upserts messages, inserts absent reactions, and appends
    the log row last, unless the run's pages are incomplete or the mark is
    there or beyond already.
    """
    oldest = last_watermark(wh.run_log()).first()["mark"]
    items = run_items(history_pages, channels, fetched_at, oldest, now, lookback)
    wh.upsert_messages(msg.stored_rows(items))
    wh.insert_reactions(msg.reaction_rows(items))
    if Decimal(now) <= oldest:
        log.info("run %s is loaded already: the mark stays at %s", fetched_at, oldest)
    elif run_is_complete(history_pages, fetched_at):
        wh.append_run_log(Decimal(now), created_at or dt.datetime.now(dt.timezone.utc).replace(tzinfo=None))
    else:
        log.warning("run %s is incomplete: the mark stays at %s", fetched_at, oldest)
    return msg.latest_occurrences(items).select(*msg.MESSAGE_COLUMNS)


def reload_items(history_pages: DataFrame, channels: DataFrame, now: Decimal) -> DataFrame:
    """The message items that a full reload up to ``now`` keeps."""
    start, end = (F.lit(Decimal(mark)).cast("decimal(20,6)") for mark in (0, now))
    return kept_run_items(history_pages, channels).filter(in_window(F.col("ts"), start, end))


def reprocess(
    wh: Warehouse,
    history_pages: DataFrame,
    channels: DataFrame,
    now: Decimal,
    created_at: dt.datetime | None = None,
    max_chars: int | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Full reload: replace messages, reactions and the run log from every landed page up to ``now``.

    Returns (messages, report of texts replaced by 'Unknown'). Only text that
    is not valid UTF-8, or longer than ``max_chars`` when given, is replaced.
    A log that holds just this mark stays as it is, so a repeated reload changes nothing.
    """
    items = reload_items(history_pages, channels, now)
    stored = msg.latest_occurrences(items)
    repaired, report = msg.repair_text(stored, max_chars or 2**31 - 1)
    wh.replace("message", repaired, "date_key")
    wh.replace("reaction", msg.reactions_of(items), "date_key")
    entry = append_run_log_row(wh.run_log().limit(0), Decimal(now), created_at or dt.datetime.now(dt.timezone.utc).replace(tzinfo=None))
    if [row.mark for row in wh.run_log().select("mark").limit(2).collect()] != [Decimal(now)]:
        wh.replace("run_log", entry)
    return wh.read("message").select(*msg.MESSAGE_COLUMNS), report


def run_windows(history_pages: DataFrame) -> DataFrame:
    """Per fetch run: the window (oldest, latest] a replay from an empty log gives it.

    Whether a run advances the mark depends only on its own pages, so the
    marks of all runs follow from one pass over the run list (one row per
    run): a run starts at the mark left by the last complete run before it.
    """
    page_status = history_pages.dropDuplicates(["request_id"]).select(
        "fetched_at", "channel_id", "page", succeeded().alias("good"), "has_more"
    )
    per_channel = page_status.groupBy("fetched_at", "channel_id").agg(
        F.max(~F.col("good")).alias("_failed"),
        F.max(F.when(F.col("good"), F.struct("page", "has_more"))).alias("_last"),
    )
    runs = per_channel.groupBy("fetched_at").agg(
        (
            ~F.max("_failed") & ~F.max(F.coalesce(F.col("_last.has_more"), F.lit(False)))
        ).alias("complete")
    )
    order = Window.orderBy("fetched_at").rowsBetween(Window.unboundedPreceding, -1)
    latest = (F.col("fetched_at") + 1).cast("decimal(20,6)")
    previous_mark = F.max(F.when(F.col("complete"), latest)).over(order)
    return runs.select(
        "fetched_at",
        F.coalesce(previous_mark, F.lit(0).cast("decimal(20,6)")).alias("oldest"),
        latest.alias("latest"),
        "complete",
    )


def replay_items(history_pages: DataFrame, channels: DataFrame) -> DataFrame:
    """Every kept item that a replay of all landed runs, in order, loads."""
    windows = run_windows(history_pages)
    items = kept_run_items(history_pages, channels)
    return items.join(windows, "fetched_at").filter(
        in_window(F.col("ts"), F.col("oldest"), F.col("latest"))
    )


def replay(wh: Warehouse, history_pages: DataFrame, channels: DataFrame, created_at: dt.datetime) -> DataFrame:
    """Replay every landed run in order from an empty warehouse, as one set-based load.

    Later runs replace earlier text, which is what keeping each message's
    latest occurrence over all loaded items gives; reactions are the distinct
    reactions of those items; the log gets one row per run that advanced.
    """
    items = replay_items(history_pages, channels)
    wh.replace("message", msg.latest_occurrences(items), "date_key")
    wh.replace("reaction", msg.reactions_of(items), "date_key")
    advanced = run_windows(history_pages).filter("complete")
    order = Window.orderBy("fetched_at")
    log_rows = advanced.select(
        F.row_number().over(order).cast("bigint").alias("run_id"),
        F.col("latest").alias("mark"),
        F.lit(created_at).cast("timestamp_ntz").alias("created_at"),
    )
    wh.replace("run_log", log_rows)
    return wh.read("message").select(*msg.MESSAGE_COLUMNS)


def assign_surrogate_keys(old: DataFrame, new: DataFrame) -> DataFrame:
    """Stable integer ids: ``old`` messages are numbered 1..n, messages only in ``new`` n+1 onward,
    each group in ascending (channel_id, member_id with NULL first, ts) order.

    Numbering is a distributed rank: rows are range-partitioned on the key,
    sorted within each partition, counted per partition, and each partition
    adds the row counts of the partitions before it. Only the per-partition
    counts (one row per partition) are broadcast; no window spans the data.
    """
    keys = msg.MESSAGE_KEY
    # The key sets are read by the count, the anti join and both passes of the
    # rank, so each is computed once (they hold the three key columns only).
    old_keys = materialize(old.select(*keys).distinct())
    new_keys = new.select(*keys).distinct()
    fresh = materialize(msg.join_on_key(new_keys, old_keys, keys, "left_anti"))
    first = number_in_order(old_keys, keys, F.lit(0))
    n = old_keys.agg(F.count(F.lit(1)).alias("n")).scalar()
    return first.unionByName(number_in_order(fresh, keys, n))


# Reference SQL (DuckDB) of the loads with their default parameters, over the
# landed tables: ``now`` just after the newest fetch run, the incremental run
# being the newest one against the log as it stood when it started, and the
# surrogate key split at the middle fetch run.

LOAD_CTES_SQL = r"""
, stored AS (SELECT DISTINCT e.id AS channel_id FROM cp_el WHERE e.id IS NOT NULL),
newest AS (SELECT max(fetched_at) AS f FROM history_pages),
readable AS (SELECT k.*, TRY_CAST(k.ts AS DECIMAL(20,6)) AS v FROM kept k
             WHERE regexp_full_match(k.ts, '[0-9]+(\.[0-9]{1,6})?')
               AND k.channel_id IN (SELECT channel_id FROM stored))
"""

_LATEST_OF_SQL = r"""
, latest AS (SELECT *, row_number() OVER (PARTITION BY channel_id, member_id, ts
                                          ORDER BY fetched_at DESC, page DESC, position DESC) AS rn FROM win)
SELECT channel_id, member_id, ts, text,
       CAST(strftime(make_timestamp(secs * 1000000), '%Y%m%d') AS INTEGER) AS date_key
FROM latest WHERE rn = 1
"""

_REACTIONS_OF_SQL = r"""
, wrx AS (SELECT channel_id, member_id, ts, secs, unnest(reactions) AS r FROM win),
wru AS (SELECT channel_id, member_id, ts, secs, r.name AS name, unnest(r.users) AS reactor_id FROM wrx)
SELECT DISTINCT channel_id, member_id, ts, name, reactor_id,
       CAST(strftime(make_timestamp(secs * 1000000), '%Y%m%d') AS INTEGER) AS date_key
FROM wru
"""

_REPROCESS_WINDOW_SQL = r"""
, win AS (SELECT * FROM readable WHERE v > 0 AND v <= (SELECT CAST(f + 1 AS DECIMAL(20,6)) FROM newest))
"""

REPROCESS_MESSAGES_SQL = with_landed(LOAD_CTES_SQL + _REPROCESS_WINDOW_SQL + _LATEST_OF_SQL)

LOAD_REACTIONS_SQL = with_landed(LOAD_CTES_SQL + _REPROCESS_WINDOW_SQL + _REACTIONS_OF_SQL)

# The window that each run has in a replay.
RUN_WINDOWS_SQL = r"""
, hp AS (SELECT DISTINCT ON (request_id) * FROM history_pages),
lastp AS (SELECT fetched_at, channel_id, has_more,
                 row_number() OVER (PARTITION BY fetched_at, channel_id ORDER BY page DESC) AS rn
          FROM hp WHERE ok),
runs AS (SELECT h.fetched_at,
                NOT bool_or(h.ok IS NOT TRUE)
                AND NOT coalesce((SELECT bool_or(coalesce(l.has_more, false)) FROM lastp l
                                  WHERE l.rn = 1 AND l.fetched_at = h.fetched_at), false) AS complete
         FROM hp h GROUP BY h.fetched_at),
wins AS (SELECT fetched_at,
                coalesce(max(CASE WHEN complete THEN CAST(fetched_at + 1 AS DECIMAL(20,6)) END)
                         OVER (ORDER BY fetched_at ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS oldest,
                CAST(fetched_at + 1 AS DECIMAL(20,6)) AS latest
         FROM runs)
"""

REPLAY_RUNS_SQL = with_landed(LOAD_CTES_SQL + RUN_WINDOWS_SQL + r"""
, win AS (SELECT r.* FROM readable r JOIN wins w ON w.fetched_at = r.fetched_at
        WHERE r.v > w.oldest AND r.v <= w.latest)
""" + _LATEST_OF_SQL)

# The log as it stood when the newest fetch run started, and its last mark.
_LOG_BEFORE_NEWEST_SQL = r"""
, log_before AS (SELECT * FROM run_log
                 WHERE created_at < make_timestamp((SELECT f FROM newest) * 1000000)),
oldest AS (SELECT coalesce((SELECT mark FROM log_before ORDER BY run_id DESC LIMIT 1), 0) AS mark)
"""

INCREMENTAL_WINDOW_SQL = with_landed(
    LOAD_CTES_SQL
    + _LOG_BEFORE_NEWEST_SQL
    + r"""
, items AS (SELECT channel_id, fetched_at, page, position, e.type AS type, e."user" AS member_id,
                   e.ts AS ts, e.text AS text
            FROM (SELECT p.channel_id, p.fetched_at, p.page, unnest(p.messages) AS e,
                         generate_subscripts(p.messages, 1) AS position
                  FROM (SELECT DISTINCT ON (request_id) * FROM history_pages WHERE ok) p))
SELECT channel_id, fetched_at, page, CAST(position AS INTEGER) AS position, type, member_id, ts, text
FROM items
WHERE regexp_full_match(ts, '[0-9]+(\.[0-9]{1,6})?')
  AND TRY_CAST(ts AS DECIMAL(20,6)) > (SELECT mark FROM oldest)
  AND TRY_CAST(ts AS DECIMAL(20,6)) <= (SELECT CAST(f + 1 AS DECIMAL(20,6)) FROM newest)
"""
)

LOAD_INCREMENTAL_SQL = with_landed(
    LOAD_CTES_SQL
    + _LOG_BEFORE_NEWEST_SQL
    + r"""
, win AS (SELECT * FROM readable
          WHERE fetched_at = (SELECT f FROM newest)
            AND v > (SELECT mark FROM oldest) AND v <= (SELECT CAST(f + 1 AS DECIMAL(20,6)) FROM newest))
"""
    + _LATEST_OF_SQL
)

LAST_WATERMARK_SQL = r"""
SELECT CAST(coalesce((SELECT mark FROM run_log ORDER BY run_id DESC LIMIT 1), 0) AS DECIMAL(20,6)) AS mark
"""

ASSIGN_SURROGATE_KEYS_SQL = with_landed(r"""
, runs AS (SELECT fetched_at, row_number() OVER (ORDER BY fetched_at) - 1 AS i, count(*) OVER () AS n
           FROM (SELECT DISTINCT fetched_at FROM history_pages)),
split AS (SELECT fetched_at AS f FROM runs WHERE i = n // 2),
old AS (SELECT DISTINCT channel_id, member_id, ts FROM kept WHERE fetched_at < (SELECT f FROM split)),
fresh AS (SELECT channel_id, member_id, ts FROM msg m
          WHERE NOT EXISTS (SELECT 1 FROM old o WHERE o.channel_id = m.channel_id
                            AND o.member_id IS NOT DISTINCT FROM m.member_id
                            AND o.ts IS NOT DISTINCT FROM m.ts))
SELECT channel_id, member_id, ts,
       row_number() OVER (ORDER BY channel_id NULLS FIRST, member_id NULLS FIRST, ts NULLS FIRST) AS message_id
FROM old
UNION ALL
SELECT channel_id, member_id, ts,
       (SELECT count(*) FROM old)
       + row_number() OVER (ORDER BY channel_id NULLS FIRST, member_id NULLS FIRST, ts NULLS FIRST)
FROM fresh
""")
