"""Message and reaction facts: keyed reduction, set-based upserts, text repair, search.

A message is identified by (channel_id, member_id, ts): the channel its history
page was requested for, the item's author, and the timestamp exactly as text.
A NULL author is a value of its own, so every comparison of message keys is
null-safe. Keys stay natural; nothing depends on load order.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parley.functions.epoch import ts_date_key
from parley.plans.landed_sql import with_landed

MESSAGE_KEY = ["channel_id", "member_id", "ts"]
REACTION_KEY = MESSAGE_KEY + ["name", "reactor_id"]
MESSAGE_COLUMNS = MESSAGE_KEY + ["text", "date_key"]
REACTION_COLUMNS = REACTION_KEY + ["date_key"]


def null_safe_on(left: DataFrame, right: DataFrame, cols: list[str]) -> Column:
    """Join condition equating ``cols`` of both sides, NULL equal to NULL."""
    return reduce(lambda a, b: a & b, [left[c].eqNullSafe(right[c]) for c in cols])


def join_on_key(left: DataFrame, right: DataFrame, keys: list[str], how: str = "inner") -> DataFrame:
    """Join on ``keys`` with NULL equal to NULL, keeping the left key columns once.

    The right keys are renamed first, so both sides may come from the same
    tables (or a checkpoint of them) without ambiguous columns.
    """
    renamed = right.select(*[F.col(c).alias(f"_r_{c}") if c in keys else F.col(c) for c in right.columns])
    joined = left.join(renamed, [F.col(c).eqNullSafe(F.col(f"_r_{c}")) for c in keys], how)
    return joined.drop(*[f"_r_{c}" for c in keys])


def occurrence_order() -> Column:
    """Order of repeated sightings: later fetch run, then later page, then later position."""
    return F.struct("fetched_at", "page", "position")


ORDER_COLUMNS = ["fetched_at", "page", "position"]
STORED_MESSAGE_COLUMNS = MESSAGE_COLUMNS + ORDER_COLUMNS


def latest_occurrences(rows: DataFrame, *within: str) -> DataFrame:
    """One row per message: its latest occurrence's text and coordinates.

    ``rows`` carry the message key, text and the occurrence coordinates; they
    may be raw items or stored rows. Keeping the coordinates in the stored
    table makes merges commutative and idempotent: merging batches in any
    order, or one batch twice, gives the same table. Rows that are already dealt to
    tasks by the columns ``within``, which follow from the key, are not moved again.
    """
    latest = F.max(F.struct(*ORDER_COLUMNS, "text"))
    return (
        rows.groupBy(*within, *MESSAGE_KEY)
        .agg(latest.alias("_l"))
        .select(
            *MESSAGE_KEY,
            F.col("_l.text").alias("text"),
            F.col("date_key") if "date_key" in within else ts_date_key("ts").alias("date_key"),
            *[F.col(f"_l.{c}").alias(c) for c in ORDER_COLUMNS],
        )
    )


def stored_rows(items: DataFrame) -> DataFrame:
    """Message items with the columns of the stored table, a row for each occurrence."""
    return items.withColumn("date_key", ts_date_key("ts")).select(*STORED_MESSAGE_COLUMNS)


def reaction_rows(items: DataFrame) -> DataFrame:
    """A (message, reaction name, reactor) row for each time that message items list one."""
    per_reaction = items.select(*MESSAGE_KEY, F.explode("reactions").alias("r"))
    listed = per_reaction.select(*MESSAGE_KEY, F.col("r.name").alias("name"), F.explode("r.users").alias("reactor_id"))
    return listed.withColumn("date_key", ts_date_key("ts")).select(*REACTION_COLUMNS)


def reactions_of(items: DataFrame) -> DataFrame:
    """Distinct (message, reaction name, reactor) rows of message items with reactions.

    A reactor listed twice counts once; a reaction seen in any occurrence stays.
    """
    return reaction_rows(items).dropDuplicates(REACTION_KEY)


def new_reactions(rows: DataFrame, *within: str) -> DataFrame:
    """Reactions none of whose ``rows`` is ``stored``, each once: those an insert-if-absent merge adds.

    Rows that are already dealt to tasks by the columns ``within`` are not moved again.
    """
    keys = list(dict.fromkeys([*within, *REACTION_KEY, "date_key"]))
    return rows.groupBy(*keys).agg(F.max("stored").alias("stored")).where(~F.col("stored")).select(*REACTION_COLUMNS)


def unstorable_text(text: Column, max_chars: int) -> Column:
    """Text that cannot be stored: invalid UTF-8, or longer than ``max_chars`` characters."""
    valid = F.is_valid_utf8(text)
    return text.isNotNull() & (~valid | (F.char_length(text) > F.lit(max_chars)))


def repair_text(messages: DataFrame, max_chars: int) -> tuple[DataFrame, DataFrame]:
    """(messages with unstorable text replaced by 'Unknown', report of those messages).

    The report has channel_id, member_id, ts and ``chars``, the text's length
    in characters (NULL when the text is not valid UTF-8).
    """
    if max_chars <= 0:
        raise ValueError("max_chars must be a positive integer")
    bad = unstorable_text(F.col("text"), max_chars)
    repaired = messages.withColumn(
        "text", F.when(bad, F.lit("Unknown")).otherwise(F.col("text"))
    )
    report = messages.filter(bad).select(
        *MESSAGE_KEY,
        F.when(F.is_valid_utf8("text"), F.char_length("text")).cast("int").alias("chars"),
    )
    return repaired, report


def search_messages(
    messages: DataFrame, channels: DataFrame, channel_name: str, query: str
) -> DataFrame:
    """Messages of the channel(s) named exactly ``channel_name`` whose text contains ``query``, ignoring case."""
    named = channels.filter(F.col("name") == F.lit(channel_name)).select(
        F.col("id").alias("channel_id")
    )
    hits = messages.filter(
        F.col("text").isNotNull() & F.contains(F.lower("text"), F.lower(F.lit(query)))
    )
    return hits.join(named, "channel_id", "left_semi").select(*MESSAGE_KEY, "text")


# Reference SQL (DuckDB) of the message and reaction tables, over the landed tables.

MESSAGE_TABLE_SQL = with_landed("SELECT channel_id, member_id, ts, text, date_key FROM msg")

REACTION_TABLE_SQL = with_landed("SELECT channel_id, member_id, ts, name, reactor_id, date_key FROM reactions")

# Search of channel 'general' for 'release', the defaults of the search job.
SEARCH_MESSAGES_SQL = with_landed(r"""
SELECT channel_id, member_id, ts, text FROM msg
WHERE channel_id IN (SELECT id FROM channels WHERE name = 'general')
  AND text IS NOT NULL AND contains(lower(text), lower('release'))
""")

# Texts over 4000 characters, the default limit of the repair job. Text that is
# not valid UTF-8 cannot be loaded into DuckDB, so only the length rule appears.
REPAIR_TEXT_SQL = with_landed(r"""
SELECT channel_id, member_id, ts, CAST(length(text) AS INTEGER) AS chars FROM msg WHERE length(text) > 4000
""")
