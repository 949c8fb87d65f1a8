"""Erasing members from the stored warehouse while conversations stay readable.

Rows that are about a forgotten member go: their member row, memberships, reactions and
stars. All other rows stay and name 'Unknown' instead: messages, mentions in other
people's texts, the creators of channels.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parley.operators.entities import UNKNOWN
from parley.plans.landed_sql import with_landed
from parley.sinks.tables import TABLES, Warehouse

# Per stored table: columns whose rows go with the member, and columns that name 'Unknown' instead.
MEMBER_COLUMNS: dict[str, tuple[list[str], list[str]]] = {
    "member": (["id"], []),
    "member_state": (["id"], []),
    "channel_member": (["member_id"], []),
    "group_member": (["member_id"], []),
    "reaction": (["reactor_id"], ["member_id"]),
    "star": (["member_id"], ["message_member_id"]),
    "message": ([], ["member_id"]),
    "repaired_text": ([], ["member_id"]),
    "channel": ([], ["creator_id", "topic_creator_id", "purpose_creator_id"]),
    "failed_page": ([], ["subject_id"]),
}

# Ids that every task can hold, so that stored rows stay in the order of their days.
HELD_IDS = 200_000

# What follows '<@' up to the end of an id.
MENTIONED = r"<@([^<>|]*)"


def deleted_ids(members: DataFrame) -> DataFrame:
    """Ids of the members that are marked deleted."""
    return members.where(F.col("is_deleted") & (F.col("id") != UNKNOWN)).select("id").distinct()


def without(rows: DataFrame, column: str, ids: DataFrame) -> DataFrame:
    """``rows`` that don't name one of ``ids`` in ``column``."""
    return rows.join(ids.select(F.col("id").alias("_forgotten")), F.col(column) == F.col("_forgotten"), "left_anti")


def renamed(rows: DataFrame, column: str, ids: DataFrame) -> DataFrame:
    """``rows`` with 'Unknown' for each of ``ids`` in ``column``; no row is lost or added."""
    marked = rows.join(ids.select(F.col("id").alias("_forgotten")), F.col(column) == F.col("_forgotten"), "left")
    return marked.withColumn(column, F.when(F.col("_forgotten").isNotNull(), F.lit(UNKNOWN)).otherwise(F.col(column))).drop("_forgotten")


def _any_of(ids: Column) -> Column:
    """A pattern for a mention of exactly one of ``ids``, with or without a label."""
    quoted = F.transform(ids, lambda id: F.regexp_replace(id, r"([^\p{L}\p{N}])", r"\\$1"))
    return F.concat(F.lit("<@(?:"), F.array_join(quoted, "|"), F.lit(r")(?:\|[^>]*)?>"))


def without_mentions(messages: DataFrame, ids: DataFrame) -> DataFrame:
    """``messages`` with every mention of one of ``ids`` in a text turned into ``<@Unknown>``.

    Only texts that hold a mention are looked up, each once however often it is stored.
    """
    holds = F.coalesce(F.contains("text", F.lit("<@")), F.lit(False))
    mentioning = messages.where(holds)
    named = mentioning.select("text").distinct()
    named = named.select("text", F.explode(F.array_distinct(F.regexp_extract_all("text", F.lit(MENTIONED), 1))).alias("id"))
    patterns = named.join(ids, "id").groupBy("text").agg(_any_of(F.collect_set("id")).alias("_pattern"))
    cleaned = mentioning.join(patterns, "text", "left").withColumn(
        "text", F.when(F.col("_pattern").isNull(), F.col("text")).otherwise(F.regexp_replace("text", F.col("_pattern"), F.lit(f"<@{UNKNOWN}>")))
    )
    cleaned = cleaned.drop("_pattern")
    return messages.where(~holds).unionByName(cleaned.hint("rebalance", "date_key") if "date_key" in cleaned.columns else cleaned)


def forgotten(table: str, rows: DataFrame, ids: DataFrame) -> DataFrame:
    """The rows of a stored table after forgetting ``ids``."""
    gone, kept = MEMBER_COLUMNS[table]
    for column in gone:
        rows = without(rows, column, ids)
    for column in kept:
        rows = renamed(rows, column, ids)
    return without_mentions(rows, ids) if "text" in rows.columns else rows


def forget_deleted_members(wh: Warehouse) -> None:
    """Erase all members marked deleted from every stored table, at one moment for readers.

    The folders that held the old contents are emptied after the switch. After a
    crash the job can be run again: before the switch it finds everything as it was, after
    it nothing but the folders to empty.
    """
    stored = [name for name in MEMBER_COLUMNS if wh.exists(name)]
    read = lambda name: wh.read(name) if name in TABLES else wh.spark.read.parquet(wh.path(name))
    ids = deleted_ids(read("member"))
    partition = lambda name: TABLES.get(name, (None, None))[1]
    if not ids.isEmpty():
        held = ids.limit(HELD_IDS + 1).count() <= HELD_IDS
        ids = F.broadcast(ids) if held else ids
        wh.switch({name: wh.write_aside(name, forgotten(name, read(name), ids), partition(name), dealt=held) for name in stored})
    for name in stored:
        wh.write_aside(name, read(name).limit(0))


# Reference SQL (DuckDB) of the messages that are left. Ids of letters and digits need no quoting.
FORGET_DELETED_MEMBERS_SQL = with_landed(r"""
, gone AS (SELECT id FROM members WHERE is_deleted AND id <> 'Unknown')
SELECT channel_id, CASE WHEN member_id IN (SELECT id FROM gone) THEN 'Unknown' ELSE member_id END AS member_id, ts,
       CASE WHEN (SELECT count(*) FROM gone) = 0 THEN text
            ELSE regexp_replace(text, '<@(' || (SELECT string_agg(id, '|') FROM gone) || ')(\|[^>]*)?>', '<@Unknown>', 'g') END AS text
FROM msg
""")
