"""Analytic reports over the message fact and the dimensions.

All reports aggregate before they join: per-key counts are computed with
partial (map-side) aggregation, so a hot channel, author or day shrinks to one
row per task before the shuffle, and joins then see one row per key.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from parley.functions import calendar as cal
from parley.functions.epoch import date_key_to_date, epoch_to_timestamp, seconds_to_date
from parley.operators.entities import UNKNOWN
from parley.plans.dimensions import HOLIDAY_CASE_SQL
from parley.plans.landed_sql import with_landed
from parley.plans.suggestions import channel_sets, sizes_of_sets


def _month_of(date_key: Column) -> Column:
    return F.floor(date_key / 100).cast("int")


def channel_daily_activity(fact: DataFrame) -> DataFrame:
    """Messages and distinct members per channel and day (a NULL day is its own group)."""
    return fact.groupBy("channel_id", "date_key").agg(
        F.count(F.lit(1)).alias("messages"),
        F.countDistinct("member_id").alias("members"),
    )


def member_monthly_activity(fact: DataFrame) -> DataFrame:
    """Messages, active days and channels used per member and month (yyyyMM)."""
    return (
        fact.filter(F.col("date_key").isNotNull())
        .withColumn("month", _month_of(F.col("date_key")))
        .groupBy("member_id", "month")
        .agg(
            F.count(F.lit(1)).alias("messages"),
            F.countDistinct("date_key").alias("active_days"),
            F.countDistinct("channel_id").alias("channels"),
        )
    )


def channel_hourly_heatmap(fact: DataFrame) -> DataFrame:
    """Messages per channel, weekday (1 = Sunday) and UTC hour."""
    return (
        fact.filter(F.col("ts_utc").isNotNull())
        .groupBy(
            "channel_id",
            F.dayofweek("ts_utc").alias("weekday"),
            F.hour("ts_utc").alias("hour"),
        )
        .agg(F.count(F.lit(1)).alias("messages"))
    )


def holiday_activity(fact: DataFrame) -> DataFrame:
    """Messages and members on each holiday inside the span of stored message days.

    Days are aggregated first; the span and the holiday dates inside it are
    generated from that one-row-per-day table, so the message fact is scanned
    once and only the daily counts are joined to the holidays. The join is on
    the stored day key, so the holiday rules are not copied into the scan.
    """
    from parley.functions.epoch import date_key_of_date
    from parley.plans.dimensions import date_span_between, dim_date, holidays

    per_day = (
        fact.filter(F.col("date_key").isNotNull())
        .groupBy("date_key")
        .agg(F.count(F.lit(1)).alias("messages"), F.countDistinct("member_id").alias("members"))
    )
    span = date_span_between(per_day.select(date_key_to_date(F.col("date_key")).alias("date")))
    inside = holidays(dim_date(span)).select(
        "date", "holiday_text", date_key_of_date(F.col("date")).alias("date_key")
    )
    return inside.join(per_day, "date_key", "left").select(
        "date",
        "holiday_text",
        F.coalesce("messages", F.lit(0)).cast("bigint").alias("messages"),
        F.coalesce("members", F.lit(0)).cast("bigint").alias("members"),
    )


def fiscal_quarter_activity(fact: DataFrame, offset: int = 3) -> DataFrame:
    """Messages and distinct members per channel and fiscal quarter."""
    d = date_key_to_date(F.col("date_key"))
    return (
        fact.filter(F.col("date_key").isNotNull())
        .groupBy(
            "channel_id",
            cal.fiscal_year_label(d, offset).alias("fiscal_year"),
            cal.fiscal_quarter(d, offset).alias("fiscal_quarter"),
        )
        .agg(F.count(F.lit(1)).alias("messages"), F.countDistinct("member_id").alias("members"))
    )


def top_reactions_per_channel(reactions: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` most used reaction names of each channel; ties by name.

    The window runs over per-(channel, name) counts, so a channel's group holds
    one row per distinct name rather than one per reaction.
    """
    counts = reactions.groupBy("channel_id", "name").agg(F.count(F.lit(1)).alias("uses"))
    w = Window.partitionBy("channel_id").orderBy(F.desc("uses"), F.asc("name"))
    return (
        counts.withColumn("rank", F.row_number().over(w))
        .filter(F.col("rank") <= k)
        .select("channel_id", F.col("rank").cast("int"), "name", "uses")
    )


def member_engagement(
    members: DataFrame, messages: DataFrame, reactions: DataFrame, memberships: DataFrame
) -> DataFrame:
    """Per listed member: messages sent, reactions given and received, channels joined."""
    listed = members.filter(F.col("id") != UNKNOWN).select(F.col("id").alias("member_id"))
    sent = messages.groupBy("member_id").agg(F.count(F.lit(1)).alias("messages_sent"))
    given = reactions.groupBy(F.col("reactor_id").alias("member_id")).agg(
        F.count(F.lit(1)).alias("reactions_given")
    )
    received = reactions.groupBy("member_id").agg(F.count(F.lit(1)).alias("reactions_received"))
    joined = memberships.groupBy("member_id").agg(F.countDistinct("channel_id").alias("channels"))
    out = listed
    for part in (sent, given, received, joined):
        out = out.join(part, "member_id", "left")
    return out.select(
        "member_id",
        *[
            F.coalesce(c, F.lit(0)).cast("bigint").alias(c)
            for c in ("messages_sent", "reactions_given", "reactions_received", "channels")
        ],
    )


def _zone_names(spark: SparkSession) -> list[str]:
    """Names of the IANA time zone database, as Java knows them; three of them it only holds as short names."""
    known = spark.sparkContext._jvm.java.time.ZoneId.getAvailableZoneIds()
    return sorted({name for name in known if not name.startswith("SystemV/")} | {"EST", "HST", "MST"})


def off_hours_messages(messages: DataFrame, members: DataFrame, first_hour: int = 9, last_hour: int = 18) -> DataFrame:
    """Messages of each listed member and local month, and those written at night or on weekends by their own clock.

    Times are wall-clock values converted from UTC, so the session's time zone plays no part.
    An unknown time zone counts as UTC.
    """
    zone = F.when(F.col("time_zone").isin(_zone_names(messages.sparkSession)), F.col("time_zone")).otherwise("UTC")
    listed = members.filter(F.col("id") != UNKNOWN).select(F.col("id").alias("member_id"), zone.alias("_zone"))
    written = messages.filter(F.col("date_key").isNotNull()).select("member_id", epoch_to_timestamp("ts").alias("_utc"))
    local = written.join(listed, "member_id").withColumn("_local", F.convert_timezone(F.lit("UTC"), F.col("_zone"), F.col("_utc")))
    off = F.dayofweek("_local").isin(1, 7) | (F.hour("_local") < first_hour) | (F.hour("_local") >= last_hour)
    month = (F.year("_local") * 100 + F.month("_local")).alias("month")
    return local.groupBy("member_id", month).agg(F.count(F.lit(1)).alias("messages"), F.count_if(off).alias("off_hours"))


def member_retention(messages: DataFrame) -> DataFrame:
    """Of the members who first posted in a month, how many posted again so many months later.

    Messages shrink to one row per member and month before anything is joined, and the
    window of a member spans the months in which they posted.
    """
    number = F.floor(F.col("date_key") / 10000) * 12 + F.pmod(F.floor(F.col("date_key") / 100), F.lit(100)) - 1
    posted = messages.filter(F.col("member_id").isNotNull() & F.col("date_key").isNotNull())
    months = posted.select("member_id", number.cast("int").alias("month")).distinct()
    first = F.min("month").over(Window.partitionBy("member_id"))
    active = months.withColumn("first", first).groupBy("first", "month").agg(F.count(F.lit(1)).alias("active"))
    cohort = active.filter(F.col("first") == F.col("month")).select("first", F.col("active").alias("members"))
    return active.join(cohort, "first").select(
        (F.floor(F.col("first") / 12) * 100 + F.pmod("first", F.lit(12)) + 1).cast("int").alias("cohort_month"),
        (F.col("month") - F.col("first")).alias("months_later"),
        "members",
        "active",
        (F.col("active") / F.col("members")).alias("share"),
    )


def reaction_pairs(reactions: DataFrame) -> DataFrame:
    """Reaction counts from each reactor to each message author, flagged when mutual."""
    pairs = (
        reactions.filter(
            F.col("reactor_id").isNotNull()
            & F.col("member_id").isNotNull()
            & (F.col("reactor_id") != F.col("member_id"))
        )
        .groupBy("reactor_id", F.col("member_id").alias("author_id"))
        .agg(F.count(F.lit(1)).alias("reactions"))
    )
    back = pairs.select(
        F.col("author_id").alias("reactor_id"), F.col("reactor_id").alias("author_id"), F.lit(True).alias("_back")
    )
    return pairs.join(back, ["reactor_id", "author_id"], "left").select(
        "reactor_id", "author_id", "reactions", F.coalesce("_back", F.lit(False)).alias("mutual")
    )


# A member mention in message text: "<@ID>" or "<@ID|label>"; the id is group 1.
MENTION_PATTERN = r"<@([A-Z0-9]+)(?:\|[^>]*)?>"


def mention_pairs(messages: DataFrame, members: DataFrame) -> DataFrame:
    """Who mentions whom: per author and mentioned id, the messages and channels with such a mention.

    A message counts once per id however often it repeats the mention, and
    self-mentions are left out. ``mutual`` marks pairs where the mentioned
    member also mentioned the author; ``listed`` whether the id is in the
    member list. Mentions are extracted with a built-in regular expression,
    so the scan stays in generated code; the pair counts combine map-side.
    """
    mentions = messages.filter(F.col("member_id").isNotNull() & F.col("text").isNotNull()).select(
        "channel_id",
        F.col("member_id").alias("author_id"),
        F.explode(F.array_distinct(F.regexp_extract_all("text", F.lit(MENTION_PATTERN), 1))).alias("mentioned_id"),
    ).filter(F.col("mentioned_id") != F.col("author_id"))
    pairs = mentions.groupBy("author_id", "mentioned_id").agg(
        F.count(F.lit(1)).alias("messages"), F.countDistinct("channel_id").alias("channels")
    )
    back = pairs.select(
        F.col("mentioned_id").alias("author_id"), F.col("author_id").alias("mentioned_id"), F.lit(True).alias("_back")
    )
    known = members.filter(F.col("id") != UNKNOWN).select(F.col("id").alias("mentioned_id")).distinct()
    return (
        pairs.join(back, ["author_id", "mentioned_id"], "left")
        .join(known.withColumn("_listed", F.lit(True)), "mentioned_id", "left")
        .select(
            "author_id",
            "mentioned_id",
            "messages",
            "channels",
            F.coalesce("_back", F.lit(False)).alias("mutual"),
            F.coalesce("_listed", F.lit(False)).alias("listed"),
        )
    )


def _last_message_dates(messages: DataFrame, key: str, as_of: Column) -> DataFrame:
    dated = messages.filter(F.col("date_key").isNotNull()).select(
        key, date_key_to_date(F.col("date_key")).alias("d")
    )
    return (
        dated.filter(F.col("d") <= as_of)
        .groupBy(key)
        .agg(F.max("d").alias("last_message_date"))
    )


def inactive_members(
    members: DataFrame, messages: DataFrame, as_of: Column, days: int = 90
) -> DataFrame:
    """Listed human members with no message in (as_of - days, as_of]."""
    humans = members.filter(
        (F.col("id") != UNKNOWN)
        & ~F.coalesce(F.col("is_deleted"), F.lit(False))
        & ~F.coalesce(F.col("is_bot"), F.lit(False))
    ).select(F.col("id").alias("member_id"), "name")
    last = _last_message_dates(messages, "member_id", as_of)
    return (
        humans.join(last, "member_id", "left")
        .filter(
            F.col("last_message_date").isNull()
            | (F.col("last_message_date") <= F.date_sub(as_of, days))
        )
        .select("member_id", "name", "last_message_date")
    )


def stale_channels(
    channels: DataFrame, messages: DataFrame, memberships: DataFrame, as_of: Column, days: int = 60
) -> DataFrame:
    """Unarchived channels, created by ``as_of``, with no message in (as_of - days, as_of]."""
    open_channels = channels.filter(
        (F.col("id") != UNKNOWN)
        & ~F.coalesce(F.col("is_archived"), F.lit(False))
        & (seconds_to_date(F.col("created")) <= as_of)
    ).select(F.col("id").alias("channel_id"), "name")
    last = _last_message_dates(messages, "channel_id", as_of)
    sizes = memberships.groupBy("channel_id").agg(F.count(F.lit(1)).alias("members"))
    return (
        open_channels.join(last, "channel_id", "left")
        .filter(
            F.col("last_message_date").isNull()
            | (F.col("last_message_date") <= F.date_sub(as_of, days))
        )
        .join(sizes, "channel_id", "left")
        .select(
            "channel_id",
            "name",
            "last_message_date",
            F.coalesce("members", F.lit(0)).cast("bigint").alias("members"),
        )
    )


def channel_growth(channels: DataFrame) -> DataFrame:
    """Channels created per month, the running total, and how many of them are archived now.

    The running total is a window over the monthly counts: one row per month,
    bounded by the calendar span, not by the number of channels.
    """
    d = seconds_to_date(F.col("created"))
    monthly = (
        channels.filter((F.col("id") != UNKNOWN) & F.col("created").isNotNull())
        .groupBy((F.year(d) * 100 + F.month(d)).cast("int").alias("month"))
        .agg(
            F.count(F.lit(1)).alias("created"),
            F.count(F.when(F.col("is_archived"), F.lit(1))).alias("archived"),
        )
    )
    running = Window.orderBy("month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return monthly.select(
        "month", "created", F.sum("created").over(running).cast("bigint").alias("total"), "archived"
    )


def bot_message_share(messages: DataFrame, members: DataFrame) -> DataFrame:
    """Per channel and month: messages, messages by bot accounts, and their share."""
    bots = members.filter(F.coalesce(F.col("is_bot"), F.lit(False))).select(
        F.col("id").alias("member_id"), F.lit(1).alias("_bot")
    )
    return (
        messages.filter(F.col("date_key").isNotNull())
        .join(bots, "member_id", "left")
        .groupBy("channel_id", _month_of(F.col("date_key")).alias("month"))
        .agg(F.count(F.lit(1)).alias("messages"), F.count("_bot").alias("bot_messages"))
        .withColumn("share", F.col("bot_messages").cast("double") / F.col("messages"))
    )


def starred_message_authors(stars: DataFrame) -> DataFrame:
    """Star counts and distinct starrers per author of starred messages."""
    return (
        stars.filter(F.lower("star_type") == "message")
        .groupBy(F.col("message_member_id").alias("author_id"))
        .agg(F.count(F.lit(1)).alias("stars"), F.countDistinct("member_id").alias("starrers"))
    )


def user_group_reach(
    groups: DataFrame, group_members: DataFrame, group_channels: DataFrame, memberships: DataFrame
) -> DataFrame:
    """Per user group: members, linked channels, and distinct members those channels reach.

    Members who are in the same linked channels are counted once for all groups, so a large channel's
    members are not repeated for each group that links it.
    """
    ids = groups.filter(F.col("id").isNotNull()).select(F.col("id").alias("group_id")).distinct()
    gm = group_members.groupBy("group_id").agg(F.countDistinct("member_id").alias("members"))
    links = group_channels.select("group_id", "channel_id").distinct()
    gc = links.groupBy("group_id").agg(F.count(F.lit(1)).alias("channels"))
    linked = memberships.join(links.select("channel_id"), "channel_id", "left_semi")
    reach = (
        sizes_of_sets(channel_sets(linked))
        .join(links, "channel_id")
        .select("group_id", "set_id", "members")
        .distinct()
        .groupBy("group_id")
        .agg(F.sum("members").alias("channel_members"))
    )
    out = ids.join(gm, "group_id", "left").join(gc, "group_id", "left").join(reach, "group_id", "left")
    return out.select(
        "group_id",
        *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("members", "channels", "channel_members")],
    )


def reactions_per_message(messages: DataFrame, reactions: DataFrame) -> DataFrame:
    """Per channel and month: messages, their reactions, reacted messages, reactions per message."""
    from parley.operators.messages import MESSAGE_KEY, null_safe_on

    per_message = reactions.groupBy(*MESSAGE_KEY).agg(F.count(F.lit(1)).alias("n"))
    m = messages.filter(F.col("date_key").isNotNull())
    joined = m.join(per_message, null_safe_on(m, per_message, MESSAGE_KEY), "left").select(
        m["channel_id"], m["date_key"], F.col("n")
    )
    return (
        joined.groupBy("channel_id", _month_of(F.col("date_key")).alias("month"))
        .agg(
            F.count(F.lit(1)).alias("messages"),
            F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("reactions"),
            F.count("n").alias("reacted"),
        )
        .withColumn("per_message", F.col("reactions").cast("double") / F.col("messages"))
    )


def monthly_reaction_trends(reactions: DataFrame) -> DataFrame:
    """Per reaction name and month of the reacted message: uses, distinct reactors, and the
    uses of the same name in the calendar month before (0 when it had none).

    Counts combine map-side per (name, month), so a name used by a third of all
    reactions still reaches the shuffle as one row per task and month. The
    previous month comes from joining the monthly counts to themselves shifted
    by one month: one row per name and month on each side, no window over a name.
    """
    monthly = (
        reactions.filter(F.col("date_key").isNotNull() & F.col("name").isNotNull())
        .groupBy("name", _month_of(F.col("date_key")).alias("month"))
        .agg(F.count(F.lit(1)).alias("uses"), F.countDistinct("reactor_id").alias("reactors"))
    )
    first_day = F.to_date(F.concat((F.col("month") * 100 + 1).cast("string")), "yyyyMMdd")
    next_day = F.add_months(first_day, 1)
    shifted = monthly.select(
        "name",
        (F.year(next_day) * 100 + F.month(next_day)).cast("int").alias("month"),
        F.col("uses").alias("previous_uses"),
    )
    return monthly.join(shifted, ["name", "month"], "left").select(
        "name",
        "month",
        "uses",
        "reactors",
        F.coalesce("previous_uses", F.lit(0)).cast("bigint").alias("previous_uses"),
        (F.col("uses") - F.coalesce("previous_uses", F.lit(0))).cast("bigint").alias("change"),
    )


def channel_participation(
    channels: DataFrame, memberships: DataFrame, messages: DataFrame
) -> DataFrame:
    """Per listed channel: members in the membership bridge, how many of them posted there,
    their share, and how many posters are not listed as members.

    Membership and posting are both reduced to distinct (channel, member) keys
    with partial aggregation, then full-joined on that key, so the join and the
    final per-channel count never hold more than one row per channel and member.
    """
    listed = (
        memberships.filter(F.col("member_id").isNotNull() & F.col("channel_id").isNotNull())
        .select("channel_id", "member_id")
        .distinct()
        .withColumn("_listed", F.lit(1))
    )
    posted = (
        messages.filter(F.col("member_id").isNotNull())
        .select("channel_id", "member_id")
        .distinct()
        .withColumn("_posted", F.lit(1))
    )
    per_channel = (
        listed.join(posted, ["channel_id", "member_id"], "full")
        .groupBy("channel_id")
        .agg(
            F.count("_listed").alias("members"),
            F.count(F.when(F.col("_listed").isNotNull() & F.col("_posted").isNotNull(), 1)).alias(
                "posting_members"
            ),
            F.count(F.when(F.col("_listed").isNull(), 1)).alias("outside_posters"),
        )
    )
    ids = channels.filter(F.col("id") != UNKNOWN).select(F.col("id").alias("channel_id"), "name")
    out = ids.join(per_channel, "channel_id", "left")
    members = F.coalesce("members", F.lit(0)).cast("bigint")
    posting = F.coalesce("posting_members", F.lit(0)).cast("bigint")
    return out.select(
        "channel_id",
        "name",
        members.alias("members"),
        posting.alias("posting_members"),
        F.when(members > 0, posting.cast("double") / members).alias("share"),
        F.coalesce("outside_posters", F.lit(0)).cast("bigint").alias("outside_posters"),
    )


def default_as_of(history_pages: DataFrame) -> Column:
    """The UTC day of the newest fetch run: the default reference date of inactivity reports."""
    newest = history_pages.agg(F.max("fetched_at").alias("f"))
    return seconds_to_date(newest.scalar())


# Reference SQL (DuckDB) of the reports, over the landed tables.


# Fiscal parts of a date ``d`` with the default offset of 3 (year starts in October).
_FISCAL_SQL = r"""
  'FY ' || lpad(((year(d) - CAST(month(d) < 10 AS INTEGER)) % 100)::VARCHAR, 2, '0') || '/' ||
  lpad(((year(d) - CAST(month(d) < 10 AS INTEGER) + 1) % 100)::VARCHAR, 2, '0')
"""

CHANNEL_DAILY_ACTIVITY_SQL = with_landed(r"""
SELECT channel_id, date_key, count(*) AS messages, count(DISTINCT member_id) AS members
FROM fact GROUP BY ALL
""")

MEMBER_MONTHLY_ACTIVITY_SQL = with_landed(r"""
SELECT member_id, date_key // 100 AS month, count(*) AS messages,
       count(DISTINCT date_key) AS active_days, count(DISTINCT channel_id) AS channels
FROM fact WHERE date_key IS NOT NULL GROUP BY ALL
""")

CHANNEL_HOURLY_HEATMAP_SQL = with_landed(r"""
SELECT channel_id, dayofweek(ts_utc) + 1 AS weekday, hour(ts_utc) AS hour, count(*) AS messages
FROM fact WHERE ts_utc IS NOT NULL GROUP BY ALL
""")

FISCAL_QUARTER_ACTIVITY_SQL = with_landed(r"""
, dated AS (SELECT *, CAST(strptime(CAST(date_key AS VARCHAR), '%Y%m%d') AS DATE) AS d
            FROM fact WHERE date_key IS NOT NULL)
SELECT channel_id, """ + _FISCAL_SQL + r""" AS fiscal_year,
       ((month(d) - 1 + 3) % 12) // 3 + 1 AS fiscal_quarter,
       count(*) AS messages, count(DISTINCT member_id) AS members
FROM dated GROUP BY ALL
""")

TOP_REACTIONS_PER_CHANNEL_SQL = with_landed(r"""
, counts AS (SELECT channel_id, name, count(*) AS uses FROM reactions GROUP BY ALL),
ranked AS (SELECT *, row_number() OVER (PARTITION BY channel_id ORDER BY uses DESC, name ASC) AS rank
           FROM counts)
SELECT channel_id, CAST(rank AS INTEGER) AS rank, name, uses FROM ranked WHERE rank <= 5
""")

MEMBER_ENGAGEMENT_SQL = with_landed(r"""
SELECT m.id AS member_id,
  (SELECT count(*) FROM msg WHERE msg.member_id = m.id) AS messages_sent,
  (SELECT count(*) FROM reactions r WHERE r.reactor_id = m.id) AS reactions_given,
  (SELECT count(*) FROM reactions r WHERE r.member_id = m.id) AS reactions_received,
  (SELECT count(DISTINCT channel_id) FROM channel_members cm WHERE cm.member_id = m.id) AS channels
FROM members m WHERE m.id <> 'Unknown'
""")

# Times by the clock of each member's zone, from 9:00 to 18:00 on weekdays being office hours.
OFF_HOURS_MESSAGES_SQL = with_landed(r"""
, l AS (SELECT member_id, timezone(CASE WHEN time_zone IN (SELECT name FROM pg_timezone_names()) THEN time_zone ELSE 'UTC' END,
                                   timezone('UTC', make_timestamp(secs * 1000000))) AS t
        FROM msg JOIN members ON members.id = msg.member_id WHERE date_key IS NOT NULL AND members.id <> 'Unknown')
SELECT member_id, CAST(strftime(t, '%Y%m') AS INTEGER) AS month, count(*) AS messages,
       count(*) FILTER (WHERE dayofweek(t) IN (0, 6) OR hour(t) < 9 OR hour(t) >= 18) AS off_hours
FROM l GROUP BY ALL
""")

MEMBER_RETENTION_SQL = with_landed(r"""
, posted AS (SELECT DISTINCT member_id, date_trunc('month', make_timestamp(secs * 1000000)) AS m
             FROM msg WHERE member_id IS NOT NULL AND date_key IS NOT NULL),
first AS (SELECT member_id, min(m) AS c FROM posted GROUP BY ALL),
size AS (SELECT c, count(*) AS members FROM first GROUP BY ALL)
SELECT CAST(strftime(c, '%Y%m') AS INTEGER) AS cohort_month, CAST(date_diff('month', c, m) AS INTEGER) AS months_later,
       members, count(*) AS active, count(*) / members AS share
FROM posted JOIN first USING (member_id) JOIN size USING (c) GROUP BY c, m, members
""")

REACTION_PAIRS_SQL = with_landed(r"""
, pairs AS (SELECT reactor_id, member_id AS author_id, count(*) AS reactions FROM reactions
            WHERE reactor_id IS NOT NULL AND member_id IS NOT NULL AND reactor_id <> member_id GROUP BY ALL)
SELECT p.reactor_id, p.author_id, p.reactions,
       EXISTS (SELECT 1 FROM pairs q WHERE q.reactor_id = p.author_id AND q.author_id = p.reactor_id) AS mutual
FROM pairs p
""")

MENTION_PAIRS_SQL = with_landed(r"""
, mentions AS (SELECT DISTINCT channel_id, member_id AS author_id, ts,
                      unnest(regexp_extract_all(text, '<@([A-Z0-9]+)(?:\|[^>]*)?>', 1)) AS mentioned_id
               FROM msg WHERE member_id IS NOT NULL AND text IS NOT NULL),
pairs AS (SELECT author_id, mentioned_id, count(*) AS messages, count(DISTINCT channel_id) AS channels
          FROM mentions WHERE mentioned_id <> author_id GROUP BY ALL)
SELECT p.author_id, p.mentioned_id, p.messages, p.channels,
       EXISTS (SELECT 1 FROM pairs q WHERE q.author_id = p.mentioned_id AND q.mentioned_id = p.author_id) AS mutual,
       EXISTS (SELECT 1 FROM members m WHERE m.id = p.mentioned_id AND m.id <> 'Unknown') AS listed
FROM pairs p
""")

_AS_OF_SQL = "(SELECT CAST(make_timestamp(max(fetched_at) * 1000000) AS DATE) FROM history_pages)"

INACTIVE_MEMBERS_SQL = with_landed(r"""
, dated AS (SELECT member_id, CAST(strptime(CAST(date_key AS VARCHAR), '%Y%m%d') AS DATE) AS d
            FROM msg WHERE date_key IS NOT NULL),
last AS (SELECT member_id, max(d) AS last_message_date FROM dated WHERE d <= """ + _AS_OF_SQL + r""" GROUP BY ALL)
SELECT m.id AS member_id, m.name, l.last_message_date
FROM members m LEFT JOIN last l ON l.member_id = m.id
WHERE m.id <> 'Unknown' AND NOT coalesce(m.is_deleted, false) AND NOT coalesce(m.is_bot, false)
  AND (l.last_message_date IS NULL OR l.last_message_date <= """ + _AS_OF_SQL + r""" - 90)
""")

STALE_CHANNELS_SQL = with_landed(r"""
, dated AS (SELECT channel_id, CAST(strptime(CAST(date_key AS VARCHAR), '%Y%m%d') AS DATE) AS d
            FROM msg WHERE date_key IS NOT NULL),
last AS (SELECT channel_id, max(d) AS last_message_date FROM dated WHERE d <= """ + _AS_OF_SQL + r""" GROUP BY ALL)
SELECT c.id AS channel_id, c.name, l.last_message_date,
       (SELECT count(*) FROM channel_members cm WHERE cm.channel_id = c.id) AS members
FROM channels c LEFT JOIN last l ON l.channel_id = c.id
WHERE c.id <> 'Unknown' AND NOT coalesce(c.is_archived, false)
  AND CAST(make_timestamp(c.created * 1000000) AS DATE) <= """ + _AS_OF_SQL + r"""
  AND (l.last_message_date IS NULL OR l.last_message_date <= """ + _AS_OF_SQL + r""" - 60)
""")

CHANNEL_GROWTH_SQL = with_landed(r"""
, monthly AS (
  SELECT CAST(strftime(make_timestamp(created * 1000000), '%Y%m') AS INTEGER) AS month,
         count(*) AS created, count(*) FILTER (WHERE is_archived) AS archived
  FROM channels WHERE id <> 'Unknown' AND created IS NOT NULL GROUP BY ALL)
SELECT month, created, CAST(sum(created) OVER (ORDER BY month) AS BIGINT) AS total, archived FROM monthly
""")

BOT_MESSAGE_SHARE_SQL = with_landed(r"""
SELECT m.channel_id, m.date_key // 100 AS month, count(*) AS messages,
       count(*) FILTER (WHERE m.member_id IN (SELECT id FROM members WHERE is_bot)) AS bot_messages,
       bot_messages / count(*) AS share
FROM msg m WHERE m.date_key IS NOT NULL GROUP BY ALL
""")

STARRED_MESSAGE_AUTHORS_SQL = with_landed(r"""
, sp AS (SELECT DISTINCT ON (request_id) * FROM star_pages
         WHERE ok AND fetched_at = (SELECT max(fetched_at) FROM star_pages WHERE ok)
           AND member_id IN (SELECT id FROM members WHERE id <> 'Unknown')),
items AS (SELECT member_id, unnest(items) AS i FROM sp)
SELECT i.message."user" AS author_id, count(*) AS stars, count(DISTINCT member_id) AS starrers
FROM items WHERE lower(i.type) = 'message' AND lower(i.message.type) = 'message' GROUP BY ALL
""")

USER_GROUP_REACH_SQL = with_landed(r"""
SELECT g.group_id,
  (SELECT count(DISTINCT member_id) FROM group_members gm WHERE gm.group_id = g.group_id) AS members,
  (SELECT count(DISTINCT channel_id) FROM group_channels gc WHERE gc.group_id = g.group_id) AS channels,
  (SELECT count(DISTINCT cm.member_id) FROM channel_members cm
    WHERE cm.channel_id IN (SELECT channel_id FROM group_channels gc WHERE gc.group_id = g.group_id))
    AS channel_members
FROM (SELECT DISTINCT id AS group_id FROM user_groups WHERE id IS NOT NULL) g
""")

REACTIONS_PER_MESSAGE_SQL = with_landed(r"""
, per AS (SELECT channel_id, member_id, ts, count(*) AS n FROM reactions GROUP BY ALL)
SELECT m.channel_id, m.date_key // 100 AS month, count(*) AS messages,
       CAST(coalesce(sum(p.n), 0) AS BIGINT) AS reactions, count(p.n) AS reacted,
       coalesce(sum(p.n), 0) / count(*) AS per_message
FROM msg m LEFT JOIN per p
  ON p.channel_id = m.channel_id AND p.member_id IS NOT DISTINCT FROM m.member_id AND p.ts = m.ts
WHERE m.date_key IS NOT NULL GROUP BY ALL
""")

HOLIDAY_ACTIVITY_SQL = with_landed(r"""
, span AS (SELECT min(date_key) AS lo, max(date_key) AS hi FROM fact WHERE date_key IS NOT NULL),
days AS (SELECT CAST(g AS DATE) AS date FROM span,
         generate_series(strptime(CAST(lo AS VARCHAR), '%Y%m%d'), strptime(CAST(hi AS VARCHAR), '%Y%m%d'),
                         INTERVAL 1 DAY) t(g)),
hol AS (SELECT date, """ + HOLIDAY_CASE_SQL + r""" AS holiday_text FROM days),
per_day AS (SELECT date_key, count(*) AS messages, count(DISTINCT member_id) AS members
            FROM fact WHERE date_key IS NOT NULL GROUP BY ALL)
SELECT h.date, h.holiday_text, coalesce(p.messages, 0) AS messages, coalesce(p.members, 0) AS members
FROM hol h LEFT JOIN per_day p ON p.date_key = CAST(strftime(h.date, '%Y%m%d') AS INTEGER)
WHERE h.holiday_text IS NOT NULL
""")

MONTHLY_REACTION_TRENDS_SQL = with_landed(r"""
, monthly AS (SELECT name, date_key // 100 AS month, count(*) AS uses, count(DISTINCT reactor_id) AS reactors
              FROM reactions WHERE date_key IS NOT NULL AND name IS NOT NULL GROUP BY ALL)
SELECT m.name, m.month, m.uses, m.reactors,
       coalesce(p.uses, 0) AS previous_uses, m.uses - coalesce(p.uses, 0) AS change
FROM monthly m LEFT JOIN monthly p
  ON p.name = m.name
 AND p.month = CASE WHEN m.month % 100 = 1 THEN m.month - 89 ELSE m.month - 1 END
""")

CHANNEL_PARTICIPATION_SQL = with_landed(r"""
, listed AS (SELECT DISTINCT channel_id, member_id FROM channel_members
             WHERE member_id IS NOT NULL AND channel_id IS NOT NULL),
posted AS (SELECT DISTINCT channel_id, member_id FROM msg WHERE member_id IS NOT NULL),
per_channel AS (
  SELECT c.id AS channel_id,
         (SELECT count(*) FROM listed l WHERE l.channel_id = c.id) AS members,
         (SELECT count(*) FROM listed l JOIN posted p USING (channel_id, member_id)
           WHERE l.channel_id = c.id) AS posting_members,
         (SELECT count(*) FROM posted p WHERE p.channel_id = c.id
           AND NOT EXISTS (SELECT 1 FROM listed l WHERE l.channel_id = p.channel_id
                           AND l.member_id = p.member_id)) AS outside_posters,
         c.name
  FROM channels c WHERE c.id <> 'Unknown'
)
SELECT channel_id, name, members, posting_members,
       CASE WHEN members > 0 THEN posting_members / members END AS share, outside_posters
FROM per_channel
""")
