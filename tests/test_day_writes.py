"""Loads bring the rows of a day together once, and write them where they are."""

from __future__ import annotations

import pytest

from builders import frame, history_page
from parley.operators import messages as msg
from parley.sinks import tables
from parley.sinks.tables import Warehouse
from parley.streaming import loads as streaming
from parley.streaming.loads import channel_daily_counts
from rows import plan_text

DAY = 86400


@pytest.fixture
def written(spark, tmp_path, monkeypatch):
    """A warehouse, and the plans of the rows that it writes."""
    plans = []
    wh = Warehouse(spark, str(tmp_path / "warehouse"))
    for name in ("overwrite_partitions", "append"):
        write = getattr(wh, name)
        monkeypatch.setattr(wh, name, lambda table, df, *args, _write=write, **kwargs: (plans.append((plan_text(df), kwargs)), _write(table, df, *args, **kwargs)))
    return wh, plans


def messages(spark, version):
    rows = [("C1", f"U{i}", str(DAY * (i % 2)), f"{version} of {i}", 19700101 + i % 2, version, 1, i) for i in range(8)]
    return spark.createDataFrame(rows, tables.STORED_MESSAGE).select(*msg.STORED_MESSAGE_COLUMNS)


def test_messages_move_once_for_merge_and_write(spark, written):
    wh, plans = written
    for version in (2, 1, 3):
        wh.upsert_messages(messages(spark, version))
    assert [plan.count("Exchange") for plan, _ in plans] == [1, 1, 1] and all(kwargs["dealt"] for _, kwargs in plans)
    assert sorted(r.text for r in wh.read("message").collect()) == [f"3 of {i}" for i in range(8)]


def test_reactions_move_once_for_merge_and_write(spark, written):
    wh, plans = written
    rows = [("C1", None, "5", "smile", f"U{i % 3}", 19700101) for i in range(6)]
    for count in (2, 6, 6):
        wh.insert_reactions(spark.createDataFrame(rows[:count], tables.schemas.REACTION))
    assert [plan.count("Exchange") for plan, _ in plans] == [1, 1, 1] and all(kwargs["dealt"] for _, kwargs in plans)
    assert sorted(r.reactor_id for r in wh.read("reaction").collect()) == ["U0", "U1", "U2"]


def test_daily_counts_follow_days_that_are_cut(spark, written):
    wh, _ = written
    rows = messages(spark, 1).unionByName(messages(spark, 2))
    merged = msg.latest_occurrences(wh._dealt(rows, wh._days(rows), day_rows=3), "date_key", "slice")
    assert plan_text(merged).count("Exchange") == 1
    assert sorted(map(tuple, channel_daily_counts(merged).collect())) == [("C1", 19700101, 4, 4), ("C1", 19700102, 4, 4)]


def test_tasks_grow_with_the_rows(spark, written):
    wh, _ = written
    rows = messages(spark, 1).unionByName(messages(spark, 2)).unionByName(messages(spark, 3))
    assert wh._dealt(rows, wh._days(rows), day_rows=2).rdd.getNumPartitions() == 12


def test_merge_names_the_days_to_count_again(spark, written):
    wh, _ = written
    assert sorted(wh.upsert_messages(messages(spark, 1))) == [19700101, 19700102]
    days = wh.upsert_messages(messages(spark, 2).where("date_key = 19700102"))
    assert days == [19700102]
    streaming.refresh_daily_counts(wh, days)
    counts = spark.read.parquet(wh.path("daily_count")).select("channel_id", "date_key", "messages", "members")
    assert list(map(tuple, counts.collect())) == [("C1", 19700102, 4, 4)]


def land_page(spark, base):
    """One page with a reaction and a mention, made up for the tests."""
    said = [("message", "10", "U1", "<@U2>", [("a", ["U2"])])]
    frame(spark, "history_pages", [history_page("C1", 100, said)]).write.parquet(f"{base}/history_pages.parquet")


def test_history_stream_keeps_no_pages(spark, tmp_path, written):
    wh, plans = written
    land_page(spark, tmp_path)
    streaming.stream_history(spark, str(tmp_path), wh, str(tmp_path / "progress"), daily_counts=True).awaitTermination()
    assert [r.reactor_id for r in wh.read("reaction").collect()] == ["U2"]
    assert len(plans) == 4 and not any("InMemoryTableScan" in plan for plan, _ in plans)


def test_mention_stream_keeps_no_pages(spark, tmp_path, written):
    wh, plans = written
    land_page(spark, tmp_path)
    streaming.stream_mentions(spark, str(tmp_path), wh, str(tmp_path / "progress")).awaitTermination()
    assert wh.read("message").count() == 1
    assert len(plans) == 2 and not any("InMemoryTableScan" in plan for plan, _ in plans)
