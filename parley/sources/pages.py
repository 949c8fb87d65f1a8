"""Landed API response pages: reading them and splitting good pages from failed ones.

Each landed page is one row: the envelope (request id, fetch run, page number,
``ok`` flag, error code) plus the endpoint's payload array. A page can land more
than once under the same ``request_id``; such rows are identical copies.
"""

from __future__ import annotations

import os
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from parley.schemas import PAGE_TABLES, RUN_LOG

# Endpoint name reported for each page table, as the API calls it.
ENDPOINTS = {
    "user_pages": "users",
    "channel_pages": "channels",
    "usergroup_pages": "usergroups",
    "history_pages": "history",
    "star_pages": "stars",
}


def table_path(spark: SparkSession, base: str, table: str) -> str:
    """Location of a landed table below ``base``: ``<table>.parquet`` if present, else ``<table>``."""
    candidate = os.path.join(base, f"{table}.parquet")
    if file_status(spark, candidate) or not file_status(spark, os.path.join(base, table)):
        return candidate
    return os.path.join(base, table)


def file_status(spark: SparkSession, path: str) -> str | None:
    """``folder``, ``file`` or None for a path on any storage that Spark reads."""
    sc = spark.sparkContext
    target = sc._jvm.org.apache.hadoop.fs.Path(path)
    fs = target.getFileSystem(sc._jsc.hadoopConfiguration())
    if not fs.exists(target):
        return None
    return "folder" if fs.getFileStatus(target).isDirectory() else "file"


def matches(spark: SparkSession, folder: str, pattern: str) -> bool:
    """Whether a folder holds anything whose name fits a pattern."""
    sc = spark.sparkContext
    target = sc._jvm.org.apache.hadoop.fs.Path(folder, pattern)
    return bool(target.getFileSystem(sc._jsc.hadoopConfiguration()).globStatus(target))


def read_json_lines(reader, path: str, table: str) -> DataFrame:
    """Raw response pages of one table, one JSON object per line, from a batch or stream ``reader``.

    ``line`` holds the text of a line that is no page; all its other columns are NULL,
    even where part of it could be read.
    """
    schema, _, _ = PAGE_TABLES[table]
    parsed = reader.schema(StructType([*schema.fields, StructField("line", StringType())]))
    rows = parsed.option("columnNameOfCorruptRecord", "line").json(path)
    is_page = F.col("line").isNull()
    return rows.select(*(F.when(is_page, F.col(name)).alias(name) for name in schema.fieldNames()), "line")


def with_failed_lines(lines: DataFrame) -> DataFrame:
    """Pages read from lines; each text that is no page becomes a failed page named after it, beside its ``line``."""
    unread = F.col("line").isNotNull()
    return lines.withColumns(
        {
            "request_id": F.when(unread, F.concat(F.lit("unreadable-"), F.md5("line"))).otherwise(F.col("request_id")),
            "ok": F.when(unread, F.lit(False)).otherwise(F.col("ok")),
            "error": F.when(unread, F.lit("unreadable")).otherwise(F.col("error")),
        }
    )


def json_path(spark: SparkSession, base: str, table: str, fmt: str = "parquet") -> str | None:
    """Where a table lies as JSON lines: ``<table>.json``, or ``<table>`` with ``fmt`` ``json``; else None."""
    raw = os.path.join(base, f"{table}.json")
    if file_status(spark, raw):
        return raw
    return os.path.join(base, table) if fmt == "json" else None


def import_json_pages(spark: SparkSession, base: str, target: str) -> DataFrame:
    """Store all pages that lie below ``base`` as JSON lines as the Parquet tables that every load and stream reads.

    A line that is no page is stored as a failed page, and with its endpoint and text in
    the table ``corrupt_line``. Returns one row per line: the page with its number of
    items, or that it is corrupt.
    """
    reports, corrupt = [], []
    for table, endpoint in ENDPOINTS.items():
        path = os.path.join(target, f"{table}.parquet")
        lines = read_json_lines(spark.read, json_path(spark, base, table, "json"), table)
        with_failed_lines(lines).write.mode("overwrite").parquet(path)
        pages = spark.read.parquet(path)
        payload = F.col(PAGE_TABLES[table][1])
        items = F.when(payload.isNotNull(), F.size(payload)).cast("bigint").alias("items")
        columns = [F.lit(endpoint).alias("endpoint"), F.lit("page").alias("status"), "request_id", "fetched_at", "page", "ok", "error", items]
        reports.append(pages.where("line is null").select(*columns))
        corrupt.append(pages.where("line is not null").select(F.lit(endpoint).alias("endpoint"), "line"))
    reduce(DataFrame.union, corrupt).write.mode("overwrite").parquet(os.path.join(target, "corrupt_line"))
    unread = spark.read.parquet(os.path.join(target, "corrupt_line")).select(F.lit("corrupt").alias("status"))
    return reduce(DataFrame.union, reports).unionByName(unread, allowMissingColumns=True)


def read_pages(spark: SparkSession, base: str, table: str, fmt: str = "parquet") -> DataFrame:
    """Read one landed page table with its explicit schema.

    Raw response pages, one JSON object per line, lie in ``<table>.json`` (a file
    or a folder) and are found without asking, or in ``<table>`` with ``fmt`` ``json``.
    A line that is no page becomes a failed page named after its content.
    """
    path = json_path(spark, base, table, fmt)
    if path:
        return with_failed_lines(read_json_lines(spark.read, path, table)).drop("line")
    return spark.read.schema(PAGE_TABLES[table][0]).parquet(table_path(spark, base, table))


def read_run_log(spark: SparkSession, base: str) -> DataFrame:
    """The loader's progress log."""
    df = spark.read.parquet(table_path(spark, base, "run_log"))
    return df.select(
        F.col("run_id").cast("bigint").alias("run_id"),
        F.col("mark").cast("decimal(20,6)").alias("mark"),
        F.col("created_at").cast("timestamp_ntz").alias("created_at"),
    )


def empty_run_log(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([], RUN_LOG)


def succeeded() -> Column:
    """Predicate of a usable page: ``ok`` is true (NULL counts as failed)."""
    return F.coalesce(F.col("ok"), F.lit(False))


def usable(pages: DataFrame) -> DataFrame:
    """Pages whose ``ok`` flag is true. Copies of a page are kept.

    Consumers that reduce to one row per entity or per distinct value (latest
    message, distinct reactions, latest member) are unaffected by copies, since
    copies carry identical payloads at identical (fetched_at, page, position).
    """
    return pages.filter(succeeded())


def distinct_pages(pages: DataFrame) -> DataFrame:
    """Each ``request_id`` once.

    Runs as an aggregation, so copies of one page collapse map-side before the
    shuffle even when a single page was landed many times.
    """
    return pages.dropDuplicates(["request_id"])


def usable_distinct(pages: DataFrame) -> DataFrame:
    """Usable pages, each ``request_id`` once: the input of anything that counts pages or items."""
    return distinct_pages(usable(pages))


def failures(pages: DataFrame, table: str) -> DataFrame:
    """The failed pages of one page table in the form of the error report."""
    _, _, subject = PAGE_TABLES[table]
    return pages.filter(~succeeded()).select(
        F.lit(ENDPOINTS[table]).alias("endpoint"),
        "request_id",
        "fetched_at",
        "page",
        (F.col(subject) if subject else F.lit(None).cast("string")).alias("subject_id"),
        "error",
    )


def failed_pages(spark: SparkSession, base: str, fmt: str = "parquet") -> DataFrame:
    """Every distinct landed page, over all five endpoints, whose ``ok`` is not true."""
    parts = [failures(read_pages(spark, base, table, fmt), table) for table in ENDPOINTS]
    union = parts[0]
    for p in parts[1:]:
        union = union.unionByName(p)
    return union.dropDuplicates(["request_id"])


def latest_fetch(pages: DataFrame) -> DataFrame:
    """Usable pages of the most recent fetch run that has any usable page.

    The newest run is found with a one-row aggregate used as a scalar
    subquery, so no page data reaches the driver.
    """
    good = usable(pages)
    newest = good.agg(F.max("fetched_at").alias("m"))
    return good.filter(F.col("fetched_at") == newest.scalar())


# Reference SQL (DuckDB) of the failed-page report, over the landed tables.

PAGE_ERRORS_SQL = r"""
SELECT DISTINCT ON (request_id) endpoint, request_id, fetched_at, page, subject_id, error FROM (
  SELECT 'users' AS endpoint, request_id, fetched_at, page, CAST(NULL AS VARCHAR) AS subject_id, error
  FROM user_pages WHERE ok IS NOT TRUE
  UNION ALL SELECT 'channels', request_id, fetched_at, page, NULL, error FROM channel_pages WHERE ok IS NOT TRUE
  UNION ALL SELECT 'usergroups', request_id, fetched_at, page, NULL, error FROM usergroup_pages WHERE ok IS NOT TRUE
  UNION ALL SELECT 'history', request_id, fetched_at, page, channel_id, error FROM history_pages WHERE ok IS NOT TRUE
  UNION ALL SELECT 'stars', request_id, fetched_at, page, member_id, error FROM star_pages WHERE ok IS NOT TRUE
)
"""
