"""Readable transcripts of the stored history, one text per channel and day."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parley.functions.epoch import ts_time_key, ts_value
from parley.operators.entities import UNKNOWN
from parley.operators.mentions import MENTION
from parley.operators.messages import MESSAGE_COLUMNS, latest_occurrences, stored_rows
from parley.plans.landed_sql import with_landed

# Member names that every task can hold, so that texts are not moved to meet their author's name.
HELD_NAMES = 200_000


def _with_names(text: Column, names: Column) -> Column:
    """``text`` with '@' and the name in place of each mention whose id is a key of ``names``."""
    mentions = F.regexp_extract_all(text, F.lit(MENTION), F.lit(0))
    ids = F.regexp_extract_all(text, F.lit(MENTION), F.lit(1))

    def followed(gap: Column, i: Column) -> Column:
        name = F.concat(F.lit("@"), F.try_element_at(names, F.get(ids, i)))
        return F.concat(gap, F.coalesce(name, F.get(mentions, i), F.lit("")))

    return F.array_join(F.transform(F.split(text, MENTION, -1), followed), "")


def mentioned_names(items: DataFrame, members: DataFrame) -> DataFrame:
    """The names of listed members that the texts of a channel's day mention, by id, one row per channel and day."""
    day = ["channel_id", "date_key"]
    ids = items.select(*day, F.explode(F.regexp_extract_all("text", F.lit(MENTION), F.lit(1))).alias("id")).distinct()
    named = members.where(F.col("name").isNotNull()).select("id", "name")
    return ids.join(named, "id").groupBy(*day).agg(F.map_from_entries(F.collect_list(F.struct("id", "name"))).alias("_names"))


def transcripts(items: DataFrame, members: DataFrame, channels: DataFrame) -> DataFrame:
    """One row per channel and day: the channel's name, the number of messages and the transcript.

    ``items`` are message items, each message's latest occurrence counts. Messages without a
    readable day are left out. A day becomes one text in the end, so its messages are brought together
    at once, and merged, named and joined there. Each hour is put in order on its own.
    An empty history gives no rows.
    """
    day = ["channel_id", "date_key"]
    dated = stored_rows(items).where(F.col("date_key").isNotNull())
    messages = latest_occurrences(dated.repartition(*day), "date_key").select(*MESSAGE_COLUMNS, ts_time_key("ts").alias("time_key"))
    author = members.select(F.col("id").alias("member_id"), F.col("name").alias("_author"))
    if author.limit(HELD_NAMES + 1).count() <= HELD_NAMES:
        author = F.broadcast(author)
    minute = F.floor(F.col("time_key") / 60)
    clock = F.format_string("%02d:%02d", F.floor(minute / 60), F.pmod(minute, F.lit(60)))
    mentions_someone = F.col("_names").isNotNull() & F.col("text").rlike(MENTION)
    text = F.when(mentions_someone, _with_names(F.col("text"), F.col("_names"))).otherwise(F.coalesce("text", F.lit("")))
    entry = F.concat(clock, F.lit(" "), F.coalesce("_author", F.lit(UNKNOWN)), F.lit(": "), text)
    entries = messages.join(author, "member_id", "left").join(mentioned_names(dated, members), day, "left").select(
        *day,
        F.floor(F.col("time_key") / 3600).alias("hour"),
        F.struct(ts_value("ts").alias("at"), "ts", "member_id", entry.alias("entry")).alias("line"),
    )
    hours = entries.groupBy(*day, "hour").agg(
        F.count(F.lit(1)).alias("messages"), F.array_join(F.sort_array(F.collect_list("line")).entry, "\n").alias("part")
    )
    days = hours.groupBy(*day).agg(
        F.sum("messages").alias("messages"),
        F.array_join(F.sort_array(F.collect_list(F.struct("hour", "part"))).part, "\n").alias("transcript"),
    )
    names = channels.select(F.col("id").alias("channel_id"), F.col("name").alias("channel_name"))
    return days.join(names, "channel_id", "left").select("channel_id", "date_key", "channel_name", "messages", "transcript")


def write_transcripts(days: DataFrame, folder: str) -> None:
    """Write the transcripts as text below ``folder``, a folder for each channel, its days in order.

    A line of '# ' and the day's key stands above each day. Days share files, as one file for each
    would leave a long history in millions of small ones.
    """
    text = F.concat(F.lit("# "), "date_key", F.lit("\n"), "transcript")
    ordered = days.repartitionByRange("channel_id", "date_key").sortWithinPartitions("channel_id", "date_key")
    ordered.select("channel_id", text.alias("value")).write.partitionBy("channel_id").text(folder)


EXPORT_TRANSCRIPTS_SQL = with_landed(r"""
, names AS (SELECT map(list(id), list(name)) AS known FROM members WHERE name IS NOT NULL),
cut AS (
  SELECT f.*, n.known, coalesce(f.text, '') AS body,
         string_split_regex(coalesce(f.text, ''), '<@[^<>|]+(?:\|[^<>]*)?>') AS gaps,
         regexp_extract_all(coalesce(f.text, ''), '<@[^<>|]+(?:\|[^<>]*)?>') AS mentions,
         regexp_extract_all(coalesce(f.text, ''), '<@([^<>|]+)(?:\|[^<>]*)?>', 1) AS ids
  FROM fact f, names n WHERE f.date_key IS NOT NULL),
entries AS (
  SELECT source_channel_id, date_key, ts, source_member_id,
         strftime(ts_utc, '%H:%M') || ' ' || coalesce(known[source_member_id], 'Unknown') || ': '
         || CASE WHEN len(mentions) = 0 THEN body ELSE
              array_to_string(list_transform(range(1, len(gaps) + 1),
                lambda i: gaps[i] || coalesce('@' || known[ids[i]], mentions[i], '')), '') END AS entry
  FROM cut)
SELECT e.source_channel_id AS channel_id, e.date_key, any_value(c.name) AS channel_name, count(*) AS messages,
       string_agg(e.entry, chr(10) ORDER BY CAST(e.ts AS DECIMAL(20, 6)), e.ts, e.source_member_id NULLS FIRST) AS transcript
FROM entries e LEFT JOIN channels c ON c.id = e.source_channel_id GROUP BY e.source_channel_id, e.date_key
""")
