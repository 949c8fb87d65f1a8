"""Runnable jobs: each takes a SparkSession and the folder holding the landed tables.

A job reads the landed page tables (and the run log where it needs one),
derives the warehouse tables it depends on, and returns its result as a lazy
DataFrame. Optional keyword parameters carry the job's own settings.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from decimal import Decimal

from parley.operators import conform, entities, history, keywords, sequence, threads
from parley.operators import messages as msg
from parley.plans import approx, coverage, drift, erasure, influence, loads, publishing, reports, suggestions, transcripts, views
from parley.plans import warehouse as warehouse_plan
from parley.plans import dimensions as dims
from parley.plans.landed import Landed
from parley.schemas import CHANNEL, MEMBER
from parley.session import materialize, new_scratch_dir
from parley.sinks import tables
from parley.sinks.tables import Warehouse
from parley.sources import audit
from parley.sources import pages as src
from parley.streaming import loads as streaming


def _messages(w: Landed) -> DataFrame:
    """The message table with its storage columns only."""
    return w.messages.select(*msg.MESSAGE_COLUMNS)


def _fact(w: Landed) -> DataFrame:
    return views.fact_message(_messages(w), w.members, w.channels)


def _as_of(w: Landed, as_of: dt.date | None) -> Column:
    return F.lit(as_of) if as_of is not None else reports.default_as_of(w.history_pages)


# Loads of the dimension and bridge tables.


def _load(spark: SparkSession, base: str, warehouse: str | None, table: str, source: str, rows: str) -> DataFrame:
    """Write one derived table and the report of its source's failed pages; returns the stored table."""
    w = Landed(spark, base)
    wh = Warehouse(spark, warehouse) if warehouse else _warehouse(spark, f"load-{table}")
    wh.report_failed_pages(src.failures(w.pages(source), source), src.ENDPOINTS[source])
    if table in ("member", "channel"):
        schema = MEMBER if table == "member" else CHANNEL
        zero = {} if table == "member" else {"created": 0}
        warehouse_plan.upsert_entity(wh, table, getattr(w, rows), schema, entities.placeholder_row(spark, schema, **zero))
    else:
        wh.replace(table, getattr(w, rows))
    return wh.read(table, getattr(w, rows).schema)


def load_members(spark: SparkSession, base: str, warehouse: str | None = None) -> DataFrame:
    """Member table: every member list applied in fetch order, last sighting wins, plus 'Unknown'."""
    return _load(spark, base, warehouse, "member", "user_pages", "members")


def load_channels(spark: SparkSession, base: str, warehouse: str | None = None) -> DataFrame:
    """Channel table: every channel list applied in fetch order, last sighting wins, plus 'Unknown'."""
    return _load(spark, base, warehouse, "channel", "channel_pages", "channels")


def load_channel_members(spark: SparkSession, base: str, warehouse: str | None = None) -> DataFrame:
    """Channel membership bridge of the newest channel list."""
    return _load(spark, base, warehouse, "channel_member", "channel_pages", "channel_members")


def load_user_groups(spark: SparkSession, base: str, warehouse: str | None = None) -> DataFrame:
    """User group table of the newest user group list."""
    return _load(spark, base, warehouse, "user_group", "usergroup_pages", "user_groups")


def load_group_members(spark: SparkSession, base: str, warehouse: str | None = None) -> DataFrame:
    """Group membership bridge of the newest user group list."""
    return _load(spark, base, warehouse, "group_member", "usergroup_pages", "group_members")


def load_group_channels(spark: SparkSession, base: str, warehouse: str | None = None) -> DataFrame:
    """Group-to-channel bridge of the newest user group list."""
    return _load(spark, base, warehouse, "group_channel", "usergroup_pages", "group_channels")


def load_stars(spark: SparkSession, base: str, warehouse: str | None = None) -> DataFrame:
    """Star fact of the newest star fetch, for stored members."""
    return _load(spark, base, warehouse, "star", "star_pages", "stars")


def distinct_ids(spark: SparkSession, base: str) -> DataFrame:
    """Stored member and channel ids without the placeholder."""
    w = Landed(spark, base)
    return entities.distinct_ids(w.members, w.channels)


def page_errors(spark: SparkSession, base: str) -> DataFrame:
    """Every distinct failed page over the five endpoints."""
    return src.failed_pages(spark, base)


# Reporting views.


def fact_message(spark: SparkSession, base: str) -> DataFrame:
    """Message fact view: member and channel resolved to 'Unknown' when not listed, UTC time and keys."""
    return _fact(Landed(spark, base))


def dim_member(spark: SparkSession, base: str) -> DataFrame:
    """Member dimension view."""
    return views.dim_member(Landed(spark, base).members)


def dim_channel(spark: SparkSession, base: str) -> DataFrame:
    """Channel dimension view with creation time and keys."""
    return views.dim_channel(Landed(spark, base).channels)


def reactions_given(spark: SparkSession, base: str) -> DataFrame:
    """Each reaction with the reactor's names."""
    w = Landed(spark, base)
    return views.reactions_given(w.reactions, w.members)


def reactions_received(spark: SparkSession, base: str) -> DataFrame:
    """Each reacted-to message with its author's names."""
    w = Landed(spark, base)
    return views.reactions_received(w.reactions, w.messages, w.members)


def fact_channel_member(spark: SparkSession, base: str) -> DataFrame:
    """Memberships with member and channel names."""
    w = Landed(spark, base)
    return views.fact_channel_member(w.channel_members, w.members, w.channels)


def message_star(spark: SparkSession, base: str) -> DataFrame:
    """The message fact with its member, channel, date and time dimensions."""
    w = Landed(spark, base)
    fact = _fact(w)
    dates = dims.dim_date(dims.date_span(spark, date_keys=fact.select("date_key")))
    return views.message_star(
        fact, views.dim_member(w.members), views.dim_channel(w.channels), dates, dims.dim_time(spark)
    )


# Calendar and time dimensions.


def _dates(spark: SparkSession, w: Landed, start: dt.date, end: dt.date) -> DataFrame:
    keys = dims.message_date_keys(w.message_items())
    return dims.date_span(spark, start, end, keys)


def dim_date(
    spark: SparkSession,
    base: str,
    start: dt.date = dims.DEFAULT_START,
    end: dt.date = dims.DEFAULT_END,
    offset: int = dims.DEFAULT_FISCAL_OFFSET,
) -> DataFrame:
    """Date dimension over [start, end), widened to whole years around every message date."""
    return dims.dim_date(_dates(spark, Landed(spark, base), start, end), offset)


def dim_date_compat(
    spark: SparkSession,
    base: str,
    start: dt.date = dims.DEFAULT_START,
    end: dt.date = dims.DEFAULT_END,
    offset: int = dims.DEFAULT_FISCAL_OFFSET,
) -> DataFrame:
    """Date dimension with the original report's spellings, padding and Election Day ordering."""
    return dims.dim_date(_dates(spark, Landed(spark, base), start, end), offset, compat=True)


def holidays(
    spark: SparkSession,
    base: str,
    start: dt.date = dims.DEFAULT_START,
    end: dt.date = dims.DEFAULT_END,
) -> DataFrame:
    """Every holiday in the widened range with its label."""
    return dims.holidays(dims.dim_date(_dates(spark, Landed(spark, base), start, end)))


def fiscal_periods(
    spark: SparkSession,
    base: str,
    start: dt.date = dims.DEFAULT_START,
    end: dt.date = dims.DEFAULT_END,
    offset: int = dims.DEFAULT_FISCAL_OFFSET,
) -> DataFrame:
    """First day, last day and day count of every fiscal quarter in the widened range."""
    return dims.fiscal_periods(dims.dim_date(_dates(spark, Landed(spark, base), start, end), offset))


def _dim_time(spark: SparkSession, base: str, one_based: bool) -> DataFrame:
    times = dims.dim_time(spark, one_based)
    dims.report_time_key_gaps(Landed(spark, base).messages, times)
    return times


def dim_time(spark: SparkSession, base: str) -> DataFrame:
    """Time-of-day dimension, key 0 at midnight; reports messages whose time key has no row."""
    return _dim_time(spark, base, one_based=False)


def dim_time_compat(spark: SparkSession, base: str) -> DataFrame:
    """Time-of-day dimension with the original report's one-based key."""
    return _dim_time(spark, base, one_based=True)


# Analytic reports.


def channel_daily_activity(spark: SparkSession, base: str) -> DataFrame:
    """Messages and distinct members per channel and day."""
    return reports.channel_daily_activity(_fact(Landed(spark, base)))


def member_monthly_activity(spark: SparkSession, base: str) -> DataFrame:
    """Messages, active days and channels per member and month."""
    return reports.member_monthly_activity(_fact(Landed(spark, base)))


def channel_hourly_heatmap(spark: SparkSession, base: str) -> DataFrame:
    """Messages per channel, weekday and UTC hour."""
    return reports.channel_hourly_heatmap(_fact(Landed(spark, base)))


def holiday_activity(spark: SparkSession, base: str) -> DataFrame:
    """Message volume on each holiday inside the span of stored messages."""
    return reports.holiday_activity(_fact(Landed(spark, base)))


def fiscal_quarter_activity(spark: SparkSession, base: str, offset: int = 3) -> DataFrame:
    """Messages and members per channel and fiscal quarter."""
    return reports.fiscal_quarter_activity(_fact(Landed(spark, base)), offset)


def top_reactions_per_channel(spark: SparkSession, base: str, k: int = 5) -> DataFrame:
    """The k most used reaction names per channel."""
    return reports.top_reactions_per_channel(Landed(spark, base).reactions, k)


def member_engagement(spark: SparkSession, base: str) -> DataFrame:
    """Messages sent, reactions given and received, and channels per listed member."""
    w = Landed(spark, base)
    return reports.member_engagement(w.members, w.messages, w.reactions, w.channel_members)


def reaction_pairs(spark: SparkSession, base: str) -> DataFrame:
    """Reaction counts between reactor and author, with a mutual flag."""
    return reports.reaction_pairs(Landed(spark, base).reactions)


def inactive_members(
    spark: SparkSession, base: str, as_of: dt.date | None = None, days: int = 90
) -> DataFrame:
    """Listed humans with no message in the ``days`` before ``as_of`` (default: day of the newest fetch)."""
    w = Landed(spark, base)
    return reports.inactive_members(w.members, w.messages, _as_of(w, as_of), days)


def stale_channels(
    spark: SparkSession, base: str, as_of: dt.date | None = None, days: int = 60
) -> DataFrame:
    """Open channels with no message in the ``days`` before ``as_of`` (default: day of the newest fetch)."""
    w = Landed(spark, base)
    return reports.stale_channels(w.channels, w.messages, w.channel_members, _as_of(w, as_of), days)


def channel_growth(spark: SparkSession, base: str) -> DataFrame:
    """Channels created per month, running total, archived now."""
    return reports.channel_growth(Landed(spark, base).channels)


def bot_message_share(spark: SparkSession, base: str) -> DataFrame:
    """Per channel and month, the share of messages written by bots."""
    w = Landed(spark, base)
    return reports.bot_message_share(w.messages, w.members)


def starred_message_authors(spark: SparkSession, base: str) -> DataFrame:
    """Star counts and starrers per author of starred messages."""
    return reports.starred_message_authors(Landed(spark, base).stars)


def user_group_reach(spark: SparkSession, base: str) -> DataFrame:
    """Members, channels and channel reach per user group."""
    w = Landed(spark, base)
    return reports.user_group_reach(w.user_groups, w.group_members, w.group_channels, w.channel_members)


def reactions_per_message(spark: SparkSession, base: str) -> DataFrame:
    """Messages, reactions and reactions per message per channel and month."""
    w = Landed(spark, base)
    return reports.reactions_per_message(w.messages, w.reactions)


def monthly_reaction_trends(spark: SparkSession, base: str) -> DataFrame:
    """Uses and distinct reactors per reaction name and month, against the month before."""
    return reports.monthly_reaction_trends(Landed(spark, base).reactions)


def channel_participation(spark: SparkSession, base: str) -> DataFrame:
    """Listed members, posting members, their share and unlisted posters per channel."""
    w = Landed(spark, base)
    return reports.channel_participation(w.channels, w.channel_members, _messages(w))


def channel_suggestions(spark: SparkSession, base: str, k: int = 5) -> DataFrame:
    """The ``k`` channels each member might join, by what people from the member's channels have joined."""
    w = Landed(spark, base)
    return suggestions.channel_suggestions(w.channel_members, w.channels, k)


def mention_pairs(spark: SparkSession, base: str) -> DataFrame:
    """Mentions between members in stored message texts, with mutual and listed flags."""
    w = Landed(spark, base)
    return reports.mention_pairs(_messages(w), w.members)


def member_influence(spark: SparkSession, base: str) -> DataFrame:
    """Members scored by the reactions they draw, those from influential members counting more."""
    return influence.member_influence(reports.reaction_pairs(Landed(spark, base).reactions))


def member_retention(spark: SparkSession, base: str) -> DataFrame:
    """Per month of first posts, how many of these members posted again so many months later."""
    return reports.member_retention(_messages(Landed(spark, base)))


def off_hours_messages(spark: SparkSession, base: str, first_hour: int = 9, last_hour: int = 18) -> DataFrame:
    """How much each member writes at night and on weekends, by the clock of their own time zone."""
    w = Landed(spark, base)
    return reports.off_hours_messages(_messages(w), w.members, first_hour, last_hour)


def channel_keywords(spark: SparkSession, base: str, k: int = 10) -> DataFrame:
    """The ``k`` words that set each channel apart."""
    return keywords.channel_keywords(_messages(Landed(spark, base)), k)


def thread_depth(spark: SparkSession, base: str) -> DataFrame:
    """Replies and repliers of each thread, next to the reply count that the API reported."""
    return threads.thread_depth(Landed(spark, base).thread_pages)


def search_messages(
    spark: SparkSession, base: str, channel_name: str = "general", query: str = "release"
) -> DataFrame:
    """Messages of a named channel whose text contains ``query``, ignoring case."""
    w = Landed(spark, base)
    return msg.search_messages(w.messages, w.channels, channel_name, query)


# Quality checks and audits.


def audit_history_paging(spark: SparkSession, base: str) -> DataFrame:
    """Per fetch run and channel: completeness of the landed history and the next cursor."""
    return audit.audit_history_paging(Landed(spark, base).history_pages)


def audit_star_paging(spark: SparkSession, base: str) -> DataFrame:
    """Per star fetch run and member: missing page numbers and failures."""
    return audit.audit_star_paging(Landed(spark, base).star_pages)


def conform_messages(spark: SparkSession, base: str) -> DataFrame:
    """Violations of the message table's storage rules."""
    _, rejects = conform.conform_messages(_messages(Landed(spark, base)))
    return rejects


def conform_members(spark: SparkSession, base: str) -> DataFrame:
    """Violations of the member table's rules by member list elements."""
    _, rejects = conform.conform_members(Landed(spark, base).user_pages)
    return rejects


def conform_channels(spark: SparkSession, base: str) -> DataFrame:
    """Violations of the channel table's rules by channel list elements."""
    _, rejects = conform.conform_channels(Landed(spark, base).channel_pages)
    return rejects


def conform_reactions(spark: SparkSession, base: str) -> DataFrame:
    """Violations of the reaction table's limits."""
    _, rejects = conform.conform_reactions(Landed(spark, base).reactions)
    return rejects


def repair_text(spark: SparkSession, base: str, max_chars: int = 4000, warehouse: str | None = None) -> DataFrame:
    """Store all messages, with 'Unknown' for text that is invalid UTF-8 or over ``max_chars``; returns those."""
    repaired, report = msg.repair_text(materialize(Landed(spark, base).messages), max_chars)
    wh = Warehouse(spark, warehouse) if warehouse else _warehouse(spark, "repair-text")
    wh.replace("message", repaired, "date_key")
    return report


def late_messages(spark: SparkSession, base: str) -> DataFrame:
    """Messages first landed after a fetch that could have returned them."""
    w = Landed(spark, base)
    return history.late_messages(w.message_items(), w.history_pages)


def orphan_references(spark: SparkSession, base: str) -> DataFrame:
    """Ids used by messages and reactions that no member or channel list contains."""
    w = Landed(spark, base)
    return history.orphan_references(w.messages, w.reactions, w.members, w.channels)


def refetch_windows(spark: SparkSession, base: str) -> DataFrame:
    """Stretches of each channel's history that no complete fetch covers, to be requested again."""
    w = Landed(spark, base)
    return coverage.refetch_windows(w.history_pages, w.channels, w.run_log)


def vanished_messages(spark: SparkSession, base: str, warehouse: str | None = None) -> DataFrame:
    """Messages probably deleted at the source, stored as a table that reports can leave out; the messages stay."""
    w = Landed(spark, base)
    wh = Warehouse(spark, warehouse) if warehouse else _warehouse(spark, "vanished")
    found = coverage.vanished_messages(w.messages, w.history_pages, w.run_log)
    wh.replace("vanished_message", found)
    return wh.read("vanished_message", found.schema)


def incremental_drift(spark: SparkSession, base: str, now: Decimal | None = None) -> DataFrame:
    """Messages that incremental runs missed, or hold with another text or fewer reactions than a full reload."""
    w = Landed(spark, base)
    now = now if now is not None else _default_now(w)
    return drift.incremental_drift(w.history_pages, loads.stored_channel_ids(w.channel_pages), now)


def import_json_pages(spark: SparkSession, base: str, target: str | None = None) -> DataFrame:
    """Import pages landed as JSON lines into ``target`` (default: a new folder), whose tables every load reads; one row per line."""
    return src.import_json_pages(spark, base, target or new_scratch_dir(spark, "imported"))


# History kept by the type-1 tables only as their latest state.


def message_edits(spark: SparkSession, base: str) -> DataFrame:
    """Every distinct text of each edited message, in order of first appearance."""
    return history.message_edits(Landed(spark, base).message_items())


def member_changes(spark: SparkSession, base: str) -> DataFrame:
    """Type-2 history of member attributes."""
    return history.member_changes(Landed(spark, base).user_pages)


def channel_membership_changes(spark: SparkSession, base: str) -> DataFrame:
    """Joins and leaves between consecutive channel list snapshots."""
    return history.channel_membership_changes(Landed(spark, base).channel_pages)


# Approximate dashboards.


def approx_daily_active_members(spark: SparkSession, base: str) -> DataFrame:
    """Estimated distinct posting members per day."""
    return approx.approx_daily_active_members(_messages(Landed(spark, base)))


def approx_message_length_quantiles(spark: SparkSession, base: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of message length per channel."""
    return approx.approx_message_length_quantiles(_messages(Landed(spark, base)))


def approx_top_reaction_names(spark: SparkSession, base: str, k: int = 20) -> DataFrame:
    """The most used reaction names of the workspace."""
    return approx.top_reaction_names(Landed(spark, base).reactions, k)


# Message loads against a warehouse.


def _fetch_runs(w: Landed) -> list[int]:
    """The distinct fetch runs of the landed history (one value per run)."""
    rows = w.history_pages.select("fetched_at").distinct().orderBy("fetched_at").collect()
    return [r[0] for r in rows]


def _middle_run(w: Landed) -> int:
    runs = _fetch_runs(w)
    return runs[len(runs) // 2]


def _default_now(w: Landed) -> Decimal:
    return Decimal(_fetch_runs(w)[-1] + 1)


def _warehouse(spark: SparkSession, purpose: str) -> Warehouse:
    return Warehouse(spark, new_scratch_dir(spark, purpose))


def upsert_messages(spark: SparkSession, base: str, split_at: int | None = None) -> DataFrame:
    """Messages of pages fetched before ``split_at`` merged with those fetched from it on.

    The later batch is upserted into a warehouse holding the earlier one, so
    only the day partitions the later batch touches are rewritten.
    """
    w = Landed(spark, base)
    split_at = split_at if split_at is not None else _middle_run(w)
    items = w.message_items()
    wh = _warehouse(spark, "upsert-messages")
    wh.replace("message", msg.latest_occurrences(items.filter(F.col("fetched_at") < split_at)), "date_key")
    wh.upsert_messages(msg.stored_rows(items.filter(F.col("fetched_at") >= split_at)))
    return wh.read("message").select(*msg.MESSAGE_COLUMNS)


def upsert_reactions(spark: SparkSession, base: str, split_at: int | None = None) -> DataFrame:
    """Reactions of pages fetched before ``split_at``, plus the absent ones from later pages."""
    w = Landed(spark, base)
    split_at = split_at if split_at is not None else _middle_run(w)
    items = w.message_items(with_reactions=True)
    wh = _warehouse(spark, "upsert-reactions")
    wh.replace("reaction", msg.reactions_of(items.filter(F.col("fetched_at") < split_at)), "date_key")
    wh.insert_reactions(msg.reaction_rows(items.filter(F.col("fetched_at") >= split_at)))
    return wh.read("reaction").select(*msg.REACTION_COLUMNS)


def last_watermark(spark: SparkSession, base: str) -> DataFrame:
    """The mark the next incremental run starts from."""
    return tables.last_watermark(Landed(spark, base).run_log)


def append_run_log(
    spark: SparkSession, base: str, mark: Decimal | None = None, created_at: dt.datetime | None = None
) -> DataFrame:
    """The progress log after appending one row for a finished run."""
    w = Landed(spark, base)
    wh = _warehouse(spark, "run-log")
    wh.replace("run_log", w.run_log)
    mark = mark if mark is not None else _default_now(w)
    created_at = created_at or dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    wh.append_run_log(mark, created_at)
    return wh.run_log()


def _log_before(w: Landed, fetched_at: int) -> DataFrame:
    """The progress log as it stood when fetch run ``fetched_at`` started."""
    started = F.timestamp_add("SECOND", F.lit(fetched_at), F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"))
    return w.run_log.filter(F.col("created_at") < started)


def incremental_window(
    spark: SparkSession,
    base: str,
    oldest: Decimal | None = None,
    latest: Decimal | None = None,
    lookback: int = 0,
) -> DataFrame:
    """History items in (oldest - lookback, latest].

    Defaults describe the newest fetch run: ``latest`` just after it starts,
    ``oldest`` the mark the progress log held at that moment.
    """
    w = Landed(spark, base)
    newest = _fetch_runs(w)[-1]
    if oldest is None:
        oldest = tables.last_watermark(_log_before(w, newest)).first()["mark"]
    latest = latest if latest is not None else Decimal(newest + 1)
    return loads.incremental_window(w.history_pages, oldest, latest, lookback)


def load_incremental(
    spark: SparkSession,
    base: str,
    fetched_at: int | None = None,
    now: Decimal | None = None,
    lookback: int = 0,
) -> DataFrame:
    """One incremental run of fetch run ``fetched_at`` (default: the newest), returning the rows it upserts.

    The run starts from the progress log as it stood when that fetch started,
    in a fresh warehouse, and appends its own log row when its pages are complete.
    """
    w = Landed(spark, base)
    fetched_at = fetched_at if fetched_at is not None else _fetch_runs(w)[-1]
    now = now if now is not None else Decimal(fetched_at + 1)
    wh = _warehouse(spark, "incremental")
    wh.replace("run_log", _log_before(w, fetched_at))
    channels = loads.stored_channel_ids(w.channel_pages)
    return loads.load_run(wh, w.history_pages, channels, fetched_at, now, lookback)


def _reprocessed(spark: SparkSession, base: str, now: Decimal | None, warehouse: str | None = None) -> Warehouse:
    w = Landed(spark, base)
    now = now if now is not None else _default_now(w)
    wh = Warehouse(spark, warehouse) if warehouse else _warehouse(spark, "reprocess")
    _, report = loads.reprocess(wh, w.history_pages, loads.stored_channel_ids(w.channel_pages), now)
    wh.replace("repaired_text", report)
    wh.report_failed_pages(src.failures(w.history_pages, "history_pages"), src.ENDPOINTS["history_pages"])
    return wh


def reprocess_messages(
    spark: SparkSession, base: str, now: Decimal | None = None, warehouse: str | None = None
) -> DataFrame:
    """Full reload of messages up to ``now`` (default: just after the newest fetch run).

    Failed pages and texts that could not be stored are left in tables of their own beside the messages.
    """
    return _reprocessed(spark, base, now, warehouse).read("message").select(*msg.MESSAGE_COLUMNS)


def load_reactions(spark: SparkSession, base: str, now: Decimal | None = None) -> DataFrame:
    """The reaction table a full reload writes, without loading the messages."""
    w = Landed(spark, base)
    wh = _warehouse(spark, "reactions")
    items = loads.reload_items(w.history_pages, loads.stored_channel_ids(w.channel_pages), now if now is not None else _default_now(w))
    wh.replace("reaction", msg.reactions_of(items), "date_key")
    return wh.read("reaction").select(*msg.REACTION_COLUMNS)


def replay_runs(spark: SparkSession, base: str) -> DataFrame:
    """Every landed fetch run replayed in order from an empty warehouse."""
    w = Landed(spark, base)
    wh = _warehouse(spark, "replay")
    created_at = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    return loads.replay(wh, w.history_pages, loads.stored_channel_ids(w.channel_pages), created_at)


def assign_surrogate_keys(spark: SparkSession, base: str, split_at: int | None = None) -> DataFrame:
    """Integer message ids: messages of pages before ``split_at`` first, then the new ones."""
    w = Landed(spark, base)
    split_at = split_at if split_at is not None else _middle_run(w)
    items = w.message_items()
    old = msg.latest_occurrences(items.filter(F.col("fetched_at") < split_at))
    return loads.assign_surrogate_keys(old, w.messages)


def fact_message_compat(spark: SparkSession, base: str) -> DataFrame:
    """The message fact in the original report's layout, with integer message ids."""
    w = Landed(spark, base)
    ids = loads.assign_surrogate_keys(w.messages, w.messages.limit(0))
    return views.fact_message_compat(_fact(w), ids)


# Streaming loads over the landed page files.


def _run_history_stream(spark: SparkSession, base: str, daily_counts: bool = False) -> Warehouse:
    wh = _warehouse(spark, "stream")
    query = streaming.stream_history(
        spark, base, wh, streaming.checkpoint_of(wh.root, "history"), daily_counts=daily_counts
    )
    query.awaitTermination()
    return wh


def stream_messages(spark: SparkSession, base: str) -> DataFrame:
    """The message table a streaming load of the landed history leaves."""
    return _run_history_stream(spark, base).read("message").select(*msg.MESSAGE_COLUMNS)


def stream_reactions(spark: SparkSession, base: str) -> DataFrame:
    """The reaction table a streaming load of the landed history leaves."""
    return _run_history_stream(spark, base).read("reaction").select(*msg.REACTION_COLUMNS)


def stream_channel_daily_counts(spark: SparkSession, base: str) -> DataFrame:
    """Per channel and day counts maintained by the streaming load."""
    wh = _run_history_stream(spark, base, daily_counts=True)
    return wh.spark.read.parquet(wh.path("daily_count")).select(
        "channel_id", F.col("date_key").cast("int").alias("date_key"), "messages", "members"
    )


def stream_member_upserts(spark: SparkSession, base: str) -> DataFrame:
    """The member table a streaming load of the landed member lists leaves."""
    wh = _warehouse(spark, "stream-members")
    streaming.stream_members(spark, base, wh, streaming.checkpoint_of(wh.root, "members")).awaitTermination()
    return streaming.member_table(wh)


def stream_page_errors(spark: SparkSession, base: str) -> DataFrame:
    """Failed history pages quarantined by the streaming load, each once."""
    wh = _warehouse(spark, "stream-errors")
    sink = wh.path("page_error")
    streaming.stream_page_errors(spark, base, sink, streaming.checkpoint_of(wh.root, "errors")).awaitTermination()
    return spark.read.schema(
        "request_id string, fetched_at bigint, page int, channel_id string, error string"
    ).parquet(sink)


def stream_unanswered_mentions(spark: SparkSession, base: str, hours: int = 24, warehouse: str | None = None) -> DataFrame:
    """Mentions that no message of the mentioned member followed in the channel within ``hours``."""
    wh = Warehouse(spark, warehouse) if warehouse else _warehouse(spark, "stream-mentions")
    streaming.stream_mentions(spark, base, wh, streaming.checkpoint_of(wh.root, "mentions"), hours).awaitTermination()
    return streaming.due_alerts(wh)


# The whole job.


def export_transcripts(spark: SparkSession, base: str, folder: str | None = None) -> DataFrame:
    """Write the history as text, one transcript per channel and day, to a new ``folder``; returns them as a table."""
    w = Landed(spark, base)
    days = materialize(transcripts.transcripts(w.message_items(), w.members, w.channels))
    transcripts.write_transcripts(days, folder or new_scratch_dir(spark, "transcripts"))
    return days


def forget_deleted_members(spark: SparkSession, base: str, warehouse: str | None = None) -> DataFrame:
    """Erase members marked deleted from every stored table; returns the messages that are left.

    Without a ``warehouse``, one is first loaded from the landed pages.
    """
    wh = Warehouse(spark, warehouse) if warehouse else _warehouse(spark, "erasure")
    if not warehouse:
        w = Landed(spark, base)
        for name, rows in {"member": w.members, "channel": w.channels, "channel_member": w.channel_members,
                           "group_member": w.group_members, "star": w.stars}.items():
            wh.replace(name, rows)
        wh.upsert_messages(msg.stored_rows(w.message_items()))
        wh.insert_reactions(msg.reaction_rows(w.message_items(with_reactions=True)))
    erasure.forget_deleted_members(wh)
    return wh.read("message").select("channel_id", "member_id", "ts", "text")


def publish_report_views(spark: SparkSession, base: str) -> DataFrame:
    """Register the original report's views under their own names and headings; returns a profile of every column."""
    w = Landed(spark, base)
    ids = materialize(loads.assign_surrogate_keys(w.messages, w.messages.limit(0)))
    return publishing.publish(
        publishing.report_views(_messages(w), materialize(w.reactions), w.channel_members, w.members, w.channels, ids)
    )


def build_warehouse(
    spark: SparkSession,
    base: str,
    init: bool = True,
    full: bool = True,
    now: Decimal | None = None,
    warehouse: str | None = None,
) -> DataFrame:
    """Load every table from the landed pages into a warehouse and register the reporting views.

    Returns one row per table or view with its row count.
    """
    w = Landed(spark, base)
    wh = Warehouse(spark, warehouse) if warehouse else _warehouse(spark, "warehouse")
    return warehouse_plan.build(wh, w, init=init, full=full, now=now if now is not None else _default_now(w))


# Ordered scans within a channel.


def first_reply_latency(spark: SparkSession, base: str) -> DataFrame:
    """For each message, who wrote next in its channel and how many seconds later."""
    return sequence.first_reply_latency(_messages(Landed(spark, base)))


def conversation_sessions(spark: SparkSession, base: str, gap_seconds: int = 1800) -> DataFrame:
    """Each channel's messages split into conversations at silences over ``gap_seconds``."""
    return sequence.conversation_sessions(_messages(Landed(spark, base)), gap_seconds)
