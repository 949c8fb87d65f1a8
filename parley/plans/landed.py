"""The landed tables of one workspace and the base tables derived from them.

Everything here is lazy: properties build DataFrames, and nothing runs until
a job's result is written or collected.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parley.operators import entities
from parley.operators.flatten import message_items
from parley.operators.messages import latest_occurrences, reactions_of
from parley.sources.pages import read_pages, read_run_log, usable


class Landed:
    """Landed response pages below ``base`` plus the warehouse tables a full load derives from them.

    With ``before``, only pages of fetch runs that started earlier are seen.
    """

    def __init__(self, spark: SparkSession, base: str, fmt: str = "parquet", before: int | None = None):
        self.spark = spark
        self.base = base
        self.fmt = fmt
        self.before = before

    def pages(self, table: str) -> DataFrame:
        pages = read_pages(self.spark, self.base, table, self.fmt)
        return pages if self.before is None else pages.where(F.col("fetched_at") < self.before)

    @cached_property
    def user_pages(self) -> DataFrame:
        return self.pages("user_pages")

    @cached_property
    def channel_pages(self) -> DataFrame:
        return self.pages("channel_pages")

    @cached_property
    def usergroup_pages(self) -> DataFrame:
        return self.pages("usergroup_pages")

    @cached_property
    def history_pages(self) -> DataFrame:
        return self.pages("history_pages")

    @cached_property
    def thread_pages(self) -> DataFrame:
        return self.pages("thread_pages")

    @cached_property
    def star_pages(self) -> DataFrame:
        return self.pages("star_pages")

    @cached_property
    def run_log(self) -> DataFrame:
        return read_run_log(self.spark, self.base)

    # Warehouse tables as one load of every landed page gives them.

    @cached_property
    def members(self) -> DataFrame:
        return entities.members_table(self.user_pages)

    @cached_property
    def channels(self) -> DataFrame:
        return entities.channels_table(self.channel_pages)

    @cached_property
    def channel_members(self) -> DataFrame:
        return entities.channel_members(self.channel_pages)

    @cached_property
    def user_groups(self) -> DataFrame:
        return entities.user_groups(self.usergroup_pages)

    @cached_property
    def group_members(self) -> DataFrame:
        return entities.group_members(self.usergroup_pages)

    @cached_property
    def group_channels(self) -> DataFrame:
        return entities.group_channels(self.usergroup_pages)

    @cached_property
    def stars(self) -> DataFrame:
        return entities.stars_table(self.star_pages, self.members)

    def message_items(self, with_reactions: bool = False) -> DataFrame:
        """Kept message items of all usable history pages."""
        return message_items(usable(self.history_pages), with_reactions)

    @cached_property
    def messages(self) -> DataFrame:
        """The message table of one upsert of every landed history page, with occurrence coordinates."""
        return latest_occurrences(self.message_items())

    @cached_property
    def reactions(self) -> DataFrame:
        """The reaction table of one insert-if-absent load of every landed history page."""
        return reactions_of(self.message_items(with_reactions=True))

