"""The warehouse: Parquet tables below one root folder, and the writes that keep them.

Messages and reactions are partitioned by the message's day key. Parquet has
no MERGE. A table has two folders that take turns: a replacement is written to
the one that readers don't use, and then a small state file that names the folder of
every table is renamed into place. A load that breaks off leaves the old state, and
several tables can be switched at once. An upsert rewrites only the day
partitions its batch touches with dynamic partition overwrite, which swaps
the new partitions in at job commit and so may read what it replaces. A single writer
per warehouse is assumed.
"""

from __future__ import annotations

import datetime as dt
import json
import os
from collections import Counter
from collections.abc import Iterable
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from parley import schemas
from parley.operators import messages as msg

STORED_MESSAGE = T.StructType(
    schemas.MESSAGE.fields
    + [
        T.StructField("fetched_at", T.LongType()),
        T.StructField("page", T.IntegerType()),
        T.StructField("position", T.IntegerType()),
    ]
)

# Rows of one day that a task takes before the day is cut.
DAY_ROWS = 500_000

# Stored schema and partition column of each warehouse table.
TABLES: dict[str, tuple[T.StructType, str | None]] = {
    "message": (STORED_MESSAGE, "date_key"),
    "reaction": (schemas.REACTION, "date_key"),
    "run_log": (schemas.RUN_LOG, None),
    "member": (schemas.MEMBER, None),
    "channel": (schemas.CHANNEL, None),
}


class Warehouse:
    """Tables of one warehouse below ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self._made: str | None = None

    # Paths and reads.

    def _storage(self, *names: str):
        """The file system that holds a path below the root, and the path."""
        path = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(os.path.join(self.root, *names))
        return path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()), path

    def _state_files(self) -> list[str]:
        fs, pattern = self._storage("_tables", "*.json")
        return sorted(status.getPath().getName() for status in fs.globStatus(pattern) or [])

    def _folders(self) -> dict[str, str]:
        """The folder that readers use, for each table that was ever replaced."""
        states = self._state_files()
        if not states:
            return {}
        fs, path = self._storage("_tables", states[-1])
        stream = fs.open(path)
        try:
            return json.loads(self.spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8"))
        finally:
            stream.close()

    def path(self, name: str) -> str:
        return os.path.join(self.root, self._folders().get(name, name))

    def exists(self, name: str) -> bool:
        fs, path = self._storage(self._folders().get(name, name))
        return fs.exists(path)

    def read(self, name: str, schema: T.StructType | None = None) -> DataFrame:
        """A stored table, or an empty one with its schema when it was never written."""
        schema = schema or TABLES[name][0]
        if not self.exists(name):
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(self.path(name))

    # Writes.

    def _clustered(self, df: DataFrame, partition: str | None) -> DataFrame:
        """Rebalance rows on the partition column before a partitioned write.

        Each task then writes few day folders. With adaptive execution a day
        too large for one task is split over several tasks and small days are
        coalesced, both measured at runtime from shuffle statistics, so no
        sampling pass recomputes the input before the write.
        """
        if not partition:
            return df
        return df.hint("rebalance", partition)

    def write_aside(self, name: str, df: DataFrame, partition: str | None = None, dealt: bool = False) -> str:
        """Write new contents of a table to the folder that readers don't use, and return its name.

        ``df`` may read the table itself. Nothing changes for readers before ``switch``.
        Rows that are ``dealt`` by partition already are not moved for the write.
        """
        turn = f"{name}.turn"
        folder = name if self._folders().get(name) == turn else turn
        writer = self._clustered(df, None if dealt else partition).write.mode("overwrite").option("partitionOverwriteMode", "static")
        if partition:
            writer = writer.partitionBy(partition)
        writer.parquet(os.path.join(self.root, folder))
        return folder

    def switch(self, folders: dict[str, str]) -> None:
        """Let readers find the named tables in other folders, all at the same moment."""
        states = self._state_files()
        number = int(states[-1].split(".")[0]) + 1 if states else 1
        fs, draft = self._storage("_tables", f"{number:012d}.draft")
        stream = fs.create(draft, True)
        try:
            stream.write(json.dumps(self._folders() | folders, sort_keys=True).encode())
        finally:
            stream.close()
        _, state = self._storage("_tables", f"{number:012d}.json")
        if not fs.rename(draft, state):
            raise OSError(f"cannot write {state}")
        if self._made:
            fs.delete(self._storage("_tables", self._made)[1], False)
        self._made = state.getName()

    def replace(self, name: str, df: DataFrame, partition: str | None = None) -> None:
        """Replace a whole table; readers find the old contents until the new ones are complete."""
        self.switch({name: self.write_aside(name, df, partition)})

    def replace_all(self, tables: dict[str, DataFrame]) -> None:
        """Replace several tables together: readers find all of the old ones or all of the new ones."""
        self.switch({name: self.write_aside(name, df) for name, df in tables.items()})

    def overwrite_partitions(self, name: str, df: DataFrame, partition: str, dealt: bool = False) -> None:
        """Rewrite exactly the partitions present in ``df``; other partitions stay.

        ``df`` may read the partitions it replaces: with dynamic partition
        overwrite Spark writes the new partitions to a staging folder and swaps
        them in only when the job commits, after every task has read its input.
        Rows that are ``dealt`` by partition already are not moved for the write.
        """
        (
            self._clustered(df, None if dealt else partition)
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(partition)
            .parquet(self.path(name))
        )

    def append(self, name: str, df: DataFrame, partition: str | None = None, dealt: bool = False) -> None:
        writer = self._clustered(df, None if dealt else partition).write.mode("append")
        if partition:
            writer = writer.partitionBy(partition)
        writer.parquet(self.path(name))

    # Fact maintenance.

    def _days(self, rows: DataFrame) -> Counter[int | None]:
        """Rows per day key: one entry per day, bounded by the calendar span, None for rows without a day."""
        return Counter({r["date_key"]: r["count"] for r in rows.groupBy("date_key").count().collect()})

    def _on_days(self, table: DataFrame, days: Iterable[int | None]) -> DataFrame:
        cond = F.col("date_key").isin([day for day in days if day is not None])
        return table.filter(cond | F.col("date_key").isNull() if None in days else cond)

    def _dealt(self, rows: DataFrame, days: Counter[int | None], day_rows: int = DAY_ROWS) -> DataFrame:
        """``rows`` dealt so that a task has whole days, a day of more than ``day_rows`` rows cut by message into ``slice``.

        All rows of a message share a task. So they can be merged by day, slice and key and then
        written by day where they are: texts move once. There are as many tasks as the rows need.
        """
        large = {day: -(-n // day_rows) for day, n in days.items() if n > day_rows}
        slices = F.lit(large.pop(None, 1))
        if large:
            known = F.map_from_arrays(F.lit(list(large)), F.lit(list(large.values())))
            slices = F.when(F.col("date_key").isNull(), slices).otherwise(F.coalesce(F.try_element_at(known, "date_key"), F.lit(1)))
        else:
            slices = F.when(F.col("date_key").isNull(), slices).otherwise(F.lit(1))
        sliced = rows.withColumn("slice", F.pmod(F.hash(*msg.MESSAGE_KEY), slices))
        tasks = -(-days.total() // day_rows)
        usual = int(self.spark.conf.get("spark.sql.shuffle.partitions"))
        return sliced.repartition(*([tasks] if tasks > usual else []), "date_key", "slice")

    def upsert_messages(self, batch: DataFrame) -> list[int | None]:
        """Merge rows into the message table, rewriting only touched days, and return the keys of these days.

        ``batch`` has the stored columns and may hold several occurrences of a message. It is read twice.
        """
        batch = batch.select(*msg.STORED_MESSAGE_COLUMNS)
        days = self._days(batch)
        touched = list(days)
        if not days:
            return touched
        rows = batch
        if self.exists("message"):
            current = self._on_days(self.read("message"), days).select(*msg.STORED_MESSAGE_COLUMNS)
            days += self._days(current)
            rows = current.unionByName(batch)
        merged = msg.latest_occurrences(self._dealt(rows, days), "date_key", "slice")
        self.overwrite_partitions("message", merged, "date_key", dealt=True)
        return touched

    def insert_reactions(self, batch: DataFrame) -> None:
        """Append the batch's reactions that the reaction table lacks.

        ``batch`` may hold a reaction several times, and is read twice. The appended files only appear
        when the job commits, so reading the table in the same job is safe.
        """
        batch = batch.select(*msg.REACTION_COLUMNS)
        days = self._days(batch)
        if not days:
            return
        rows = batch.withColumn("stored", F.lit(False))
        if self.exists("reaction"):
            current = self._on_days(self.read("reaction"), days).select(*msg.REACTION_COLUMNS)
            days += self._days(current)
            rows = current.withColumn("stored", F.lit(True)).unionByName(rows)
        self.append("reaction", msg.new_reactions(self._dealt(rows, days), "date_key", "slice"), "date_key", dealt=True)

    def report_failed_pages(self, failed: DataFrame, endpoint: str) -> None:
        """Keep the failed pages of one endpoint's newest load beside those of the other endpoints."""
        others = self.read("failed_page", failed.schema).where(F.col("endpoint") != endpoint)
        self.replace("failed_page", others.unionByName(failed.dropDuplicates(["request_id"])))

    # Progress log.

    def run_log(self) -> DataFrame:
        return self.read("run_log")

    def append_run_log(self, mark: Decimal, created_at: dt.datetime) -> None:
        """Append one progress row: the next run id, the run's mark and its write time."""
        log = self.run_log()
        row = append_run_log_row(log, mark, created_at)
        self.append("run_log", row)


def append_run_log_row(log: DataFrame, mark: Decimal, created_at: dt.datetime) -> DataFrame:
    """The one row a finished run appends: run_id one past the greatest (1 when empty)."""
    return log.agg(F.max("run_id").alias("_m")).select(
        (F.coalesce(F.col("_m"), F.lit(0)) + 1).cast("bigint").alias("run_id"),
        F.lit(mark).cast("decimal(20,6)").alias("mark"),
        F.lit(created_at).cast("timestamp_ntz").alias("created_at"),
    )


def last_watermark(log: DataFrame) -> DataFrame:
    """One row: the mark of the most recently inserted log row (greatest run_id), 0 when empty."""
    return log.agg(F.max_by("mark", "run_id").alias("mark")).select(
        F.coalesce(F.col("mark"), F.lit(0).cast("decimal(20,6)")).cast("decimal(20,6)").alias("mark")
    )
