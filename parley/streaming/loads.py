"""Structured Streaming loads of landed pages.

Landed page files are read as a file stream with the pages' explicit schema.
Each micro-batch is merged into the warehouse with ``foreachBatch``, through
the same order-aware upserts as the batch loads: merges keep each message's
(or member's) occurrence with the greatest (fetched_at, page, position), so
pages may arrive in any order and a replayed batch changes nothing. Progress
lives in the query's checkpoint, so a restart resumes with the files not yet
committed. No watermark is used: late pages are upserted like any other.

Each step of a load reads the batch's files again. Pages unpacked in memory take several times
the room of their files, so a batch that is kept would crowd out the merges or go to disk.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from parley import schemas
from parley.functions.epoch import epoch_seconds, seconds_to_date_key, ts_date_key
from parley.operators import entities
from parley.operators import messages as msg
from parley.operators.flatten import member_elements, message_items
from parley.operators.mentions import unanswered_mentions
from parley.plans.landed_sql import with_landed
from parley.sinks.tables import Warehouse
from parley.sources.pages import file_status, json_path, matches, read_json_lines, succeeded, table_path, usable, with_failed_lines


# Files in one micro-batch, so that a long backlog is loaded in bounded steps.
FILES_PER_BATCH = 256


def page_stream(
    spark: SparkSession, folder: str, table: str, files_per_batch: int | None = None
) -> DataFrame:
    """A file stream of one table's landed pages.

    They lie in a folder of Parquet files, in single files named after the table, or as
    JSON lines in the folder ``<table>.json``; a line that is no page is a failed page.
    """
    schema, _, _ = schemas.PAGE_TABLES[table]
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    raw = json_path(spark, folder, table)
    if raw:
        return with_failed_lines(read_json_lines(reader, raw, table)).drop("line")
    path = table_path(spark, folder, table)
    if file_status(spark, path) == "folder":
        return reader.parquet(path)
    named = f"{table}*.parquet"
    if not matches(spark, folder, named):
        raise FileNotFoundError(f"no landed table at {path}")
    return reader.option("pathGlobFilter", named).parquet(folder)


def merge_history_batch(wh: Warehouse, pages: DataFrame) -> list[int | None]:
    """Upsert the messages and insert the reactions of one batch of history pages; returns the days of its messages."""
    items = message_items(usable(pages), with_reactions=True)
    days = wh.upsert_messages(msg.stored_rows(items))
    wh.insert_reactions(msg.reaction_rows(items))
    return days


def quarantine_failed_pages(wh: Warehouse, pages: DataFrame) -> None:
    """Append the batch's failed history pages not yet in the quarantine table."""
    failed = (
        pages.filter(~succeeded())
        .select("request_id", "fetched_at", "page", "channel_id", "error")
        .dropDuplicates(["request_id"])
    )
    if wh.exists("page_error"):
        failed = failed.join(wh.spark.read.parquet(wh.path("page_error")).select("request_id"), "request_id", "left_anti")
    wh.append("page_error", failed)


def _history_sink(wh: Warehouse, counts: bool):
    def sink(pages: DataFrame, batch_id: int) -> None:
        days = merge_history_batch(wh, pages)
        quarantine_failed_pages(wh, pages)
        if counts:
            refresh_daily_counts(wh, days)

    return sink


def stream_history(
    spark: SparkSession,
    folder: str,
    wh: Warehouse,
    checkpoint: str,
    files_per_batch: int | None = FILES_PER_BATCH,
    daily_counts: bool = False,
) -> StreamingQuery:
    """Start the history stream: messages, reactions and the failed-page quarantine, until caught up."""
    return (
        page_stream(spark, folder, "history_pages", files_per_batch)
        .writeStream.foreachBatch(_history_sink(wh, daily_counts))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def refresh_daily_counts(wh: Warehouse, days: list[int | None]) -> None:
    """Recount distinct messages and authors for the day partitions a batch touched."""
    if days:
        wh.overwrite_partitions("daily_count", channel_daily_counts(_on_days(wh.read("message"), days)), "date_key")


def _on_days(rows: DataFrame, keys: list[int | None]) -> DataFrame:
    """``rows`` of the day partitions named by ``keys``, None being the partition without a day."""
    cond = F.col("date_key").isin([k for k in keys if k is not None])
    return rows.filter(cond | F.col("date_key").isNull() if None in keys else cond)


def channel_daily_counts(messages: DataFrame) -> DataFrame:
    """Distinct messages and distinct non-NULL authors per channel and day."""
    return messages.groupBy("channel_id", "date_key").agg(
        F.count(F.lit(1)).alias("messages"), F.countDistinct("member_id").alias("members")
    )


# Mentions without an answer.

ALERTS = "channel_id string, member_id string, ts string, mentioned_id string, due_at decimal(20,6), date_key int"


def refresh_alerts(wh: Warehouse, pages: DataFrame, hours: int) -> None:
    """Judge the mentions again whose answer, or whose own text, may have come with the batch.

    These are on the days of its messages and as many days before as a wait spans. Each
    day judged also gets one row without a channel, so that a day whose last alert is withdrawn
    is rewritten like any other.
    """
    spanned = -(-hours // 24)
    touched = message_items(usable(pages)).select(epoch_seconds("ts").alias("secs")).select((F.col("secs") - F.pmod("secs", F.lit(86400))).alias("day"))
    around = touched.distinct().select("day", F.explode(F.sequence(F.lit(-spanned), F.lit(spanned))).alias("offset"))
    key = seconds_to_date_key(F.try_add("day", F.col("offset") * 86400))
    days = around.groupBy(key.alias("date_key")).agg(F.min("offset").alias("offset")).collect()
    if not days:
        return
    judged = [d.date_key for d in days if d.offset <= 0]
    messages = wh.read("message")
    alerts = unanswered_mentions(_on_days(messages, judged), _on_days(messages, [d.date_key for d in days]), hours)
    looked_at = wh.spark.createDataFrame([(None, None, None, None, None, key) for key in judged], ALERTS)
    wh.overwrite_partitions("mention_alert", alerts.withColumn("date_key", ts_date_key("ts")).unionByName(looked_at), "date_key")


def advance_clock(wh: Warehouse, pages: DataFrame) -> None:
    """Keep the start of the newest fetch among all usable pages seen."""
    seen = wh.read("alert_clock", T.StructType([T.StructField("fetched_at", T.LongType())]))
    newest = seen.unionByName(usable(pages).select("fetched_at")).agg(F.max("fetched_at").alias("fetched_at"))
    wh.replace("alert_clock", newest)


def stream_mentions(
    spark: SparkSession, folder: str, wh: Warehouse, checkpoint: str, hours: int = 24, files_per_batch: int | None = FILES_PER_BATCH
) -> StreamingQuery:
    """Start the stream that watches mentions for an answer within ``hours``, until caught up.

    A batch that is repeated after a crash finds the same days and judges them again, so no
    alert is lost or doubled.
    """

    def sink(pages: DataFrame, batch_id: int) -> None:
        wh.upsert_messages(msg.stored_rows(message_items(usable(pages))))
        refresh_alerts(wh, pages, hours)
        advance_clock(wh, pages)

    stream = page_stream(spark, folder, "history_pages", files_per_batch).writeStream.foreachBatch(sink)
    return stream.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()


def due_alerts(wh: Warehouse) -> DataFrame:
    """Mentions that are still unanswered and whose time was up when the newest fetch started."""
    schema = wh.spark.createDataFrame([], ALERTS).schema
    clock = wh.read("alert_clock", T.StructType([T.StructField("fetched_at", T.LongType())])).first()
    alerts = wh.read("mention_alert", schema).where(F.col("channel_id").isNotNull()).drop("date_key")
    return alerts.where(F.col("due_at") <= F.lit(clock.fetched_at if clock else None))


# Members.

STORED_MEMBER_COLUMNS = entities.MEMBER_COLUMNS + msg.ORDER_COLUMNS


def latest_members(rows: DataFrame) -> DataFrame:
    """One row per id with its latest sighting's columns and coordinates."""
    values = F.struct(*msg.ORDER_COLUMNS, *[c for c in entities.MEMBER_COLUMNS if c != "id"])
    return (
        rows.filter(F.col("id").isNotNull())
        .groupBy("id")
        .agg(F.max(values).alias("_v"))
        .select("id", "_v.*")
        .select(*STORED_MEMBER_COLUMNS)
    )


def _member_sink(wh: Warehouse):
    def sink(batch: DataFrame, batch_id: int) -> None:
        fresh = latest_members(member_elements(usable(batch)))
        current = wh.read("member_state", _member_state_schema(wh.spark))
        merged = latest_members(current.unionByName(fresh))
        wh.replace("member_state", merged)

    return sink


def _member_state_schema(spark: SparkSession):
    return T.StructType(
        schemas.MEMBER.fields
        + [
            T.StructField("fetched_at", T.LongType()),
            T.StructField("page", T.IntegerType()),
            T.StructField("position", T.IntegerType()),
        ]
    )


def stream_members(
    spark: SparkSession, folder: str, wh: Warehouse, checkpoint: str, files_per_batch: int | None = FILES_PER_BATCH
) -> StreamingQuery:
    """Start the member-list stream: last sighting per id wins, until caught up."""
    return (
        page_stream(spark, folder, "user_pages", files_per_batch)
        .writeStream.foreachBatch(_member_sink(wh))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def member_table(wh: Warehouse) -> DataFrame:
    """The member table the stream maintains, with the 'Unknown' placeholder."""
    state = wh.read("member_state", _member_state_schema(wh.spark)).select(*entities.MEMBER_COLUMNS)
    return entities.add_unknown_row(state, entities.placeholder_row(wh.spark, schemas.MEMBER))


def stream_page_errors(
    spark: SparkSession, folder: str, sink_path: str, checkpoint: str, files_per_batch: int | None = FILES_PER_BATCH
) -> StreamingQuery:
    """Start the failed-page stream: each failed history page once, appended to a Parquet table.

    Deduplication by request id is kept in the streaming state, and the file
    sink commits each batch exactly once against the checkpoint.
    """
    failed = (
        page_stream(spark, folder, "history_pages", files_per_batch)
        .filter(~succeeded())
        .select("request_id", "fetched_at", "page", "channel_id", "error")
        .dropDuplicates(["request_id"])
    )
    return (
        failed.writeStream.format("parquet")
        .option("path", sink_path)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
        .trigger(availableNow=True)
        .start()
    )


def checkpoint_of(root: str, name: str) -> str:
    return os.path.join(root, "_checkpoints", name)


# Reference SQL (DuckDB) of what the streams leave once every page has arrived.

STREAM_PAGE_ERRORS_SQL = r"""
SELECT DISTINCT ON (request_id) request_id, fetched_at, page, channel_id, error
FROM history_pages WHERE ok IS NOT TRUE
"""

STREAM_CHANNEL_DAILY_COUNTS_SQL = with_landed(r"""
SELECT channel_id, date_key, count(*) AS messages, count(DISTINCT member_id) AS members FROM msg GROUP BY ALL
""")

STREAM_UNANSWERED_MENTIONS_SQL = with_landed(r"""
, timed AS (SELECT channel_id, member_id, ts, text, CAST(ts AS DECIMAL(20, 6)) AS t FROM msg WHERE secs IS NOT NULL),
mentions AS (SELECT DISTINCT channel_id, member_id, ts, t, CAST(t + 86400 AS DECIMAL(20, 6)) AS due_at,
                    unnest(regexp_extract_all(text, '<@([^<>|]+)(?:\|[^<>]*)?>', 1)) AS mentioned_id FROM timed)
SELECT channel_id, member_id, ts, mentioned_id, due_at FROM mentions m
WHERE mentioned_id IS DISTINCT FROM member_id AND due_at <= (SELECT max(fetched_at) FROM history_pages WHERE ok)
  AND NOT EXISTS (SELECT 1 FROM timed a WHERE a.channel_id = m.channel_id AND a.member_id = m.mentioned_id AND a.t > m.t AND a.t <= m.due_at)
""")
