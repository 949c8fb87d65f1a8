"""The whole load: dimensions, entity tables, bridges, stars, messages, and the reporting views.

Order matters only where one table reads another: stars are kept for stored
members, so members load first; the message load appends the run log last.
Every table is rebuilt or merged idempotently, so rerunning with the same
landed pages leaves every table as it was.
"""

from __future__ import annotations

from decimal import Decimal
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parley.operators import entities
from parley.plans import dimensions as dims
from parley.plans import loads, views
from parley.plans.landed import Landed
from parley.schemas import CHANNEL, MEMBER
from parley.sinks.tables import TABLES, Warehouse, last_watermark

REPORTING_VIEWS = [
    "fact_message",
    "reactions_given",
    "reactions_received",
    "dim_member",
    "dim_channel",
    "fact_channel_member",
]


def upsert_entity(wh: Warehouse, name: str, source: DataFrame, schema, placeholder: DataFrame) -> None:
    cols = [f.name for f in schema.fields]
    latest = source.filter(F.col("id") != entities.UNKNOWN)
    if wh.exists(name):
        current = wh.read(name, schema).filter(F.col("id") != entities.UNKNOWN)
        latest = entities.upsert_dimension(current, latest, cols)
    wh.replace(name, entities.add_unknown_row(latest, placeholder))


def publish_snapshot(wh: Warehouse, landed: Landed, members: DataFrame | None = None) -> None:
    """Replace the tables that are rebuilt from the newest lists together: readers find all old ones or all new ones.

    A load that breaks off changes nothing for readers; running it again completes it.
    Stars are kept for ``members``, by default those that the landed lists name.
    """
    wh.replace_all(
        {
            "channel_member": landed.channel_members,
            "user_group": landed.user_groups,
            "group_member": landed.group_members,
            "group_channel": landed.group_channels,
            "star": landed.stars if members is None else entities.stars_table(landed.star_pages, members),
        }
    )


def register_views(wh: Warehouse) -> dict[str, DataFrame]:
    """Reporting views over the stored tables, registered as temporary views by name."""
    spark = wh.spark
    messages = wh.read("message").select("channel_id", "member_id", "ts", "text", "date_key")
    members = wh.read("member", MEMBER)
    channels = wh.read("channel", CHANNEL)
    reactions = wh.read("reaction")
    memberships = spark.read.parquet(wh.path("channel_member"))
    found = {
        "fact_message": views.fact_message(messages, members, channels),
        "reactions_given": views.reactions_given(reactions, members),
        "reactions_received": views.reactions_received(reactions, messages, members),
        "dim_member": views.dim_member(members),
        "dim_channel": views.dim_channel(channels),
        "fact_channel_member": views.fact_channel_member(memberships, members, channels),
    }
    for name in ("dim_date", "dim_time"):
        if wh.exists(name):
            found[name] = spark.read.parquet(wh.path(name))
    for name, df in found.items():
        df.createOrReplaceTempView(name)
    return found


def load_new_runs(wh: Warehouse, history_pages: DataFrame, channels: DataFrame, now: Decimal) -> None:
    """Load every fetch run that started at or after the stored mark and before ``now``, in order.

    Each run moves the mark just past its own start. A run whose pages are
    incomplete leaves the mark, and the next run's window then begins there too.
    """
    mark = last_watermark(wh.run_log()).first()["mark"]
    runs = history_pages.filter((F.col("fetched_at") >= mark) & (F.col("fetched_at") < now)).select("fetched_at")
    for run in runs.distinct().orderBy("fetched_at").collect():
        loads.load_run(wh, history_pages, channels, run.fetched_at, min(Decimal(now), Decimal(run.fetched_at + 1)))


def build(wh: Warehouse, landed: Landed, init: bool, full: bool, now: Decimal) -> DataFrame:
    """Run the whole load into ``wh``; returns (table_name, row_count) for every table and view."""
    spark = wh.spark
    if init:
        keys = dims.message_date_keys(landed.message_items())
        wh.replace("dim_date", dims.dim_date(dims.date_span(spark, date_keys=keys)))
        wh.replace("dim_time", dims.dim_time(spark))
    upsert_entity(wh, "member", landed.members, MEMBER, entities.placeholder_row(spark, MEMBER))
    upsert_entity(
        wh, "channel", landed.channels, CHANNEL, entities.placeholder_row(spark, CHANNEL, created=0)
    )
    publish_snapshot(wh, landed, wh.read("member", MEMBER))
    channels = loads.stored_channel_ids(landed.channel_pages)
    if full:
        loads.reprocess(wh, landed.history_pages, channels, now)
    else:
        load_new_runs(wh, landed.history_pages, channels, now)
    tables = [
        "member", "channel", "channel_member", "user_group", "group_member",
        "group_channel", "star", "message", "reaction", "run_log",
    ]
    if init:
        tables += ["dim_date", "dim_time"]
    counted = [
        (wh.read(t) if t in TABLES else spark.read.parquet(wh.path(t))).agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(t).alias("table_name"), "row_count"
        )
        for t in tables
    ]
    for name, df in register_views(wh).items():
        if name in REPORTING_VIEWS:
            counted.append(
                df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("table_name"), "row_count")
            )
    return reduce(DataFrame.unionByName, counted)
