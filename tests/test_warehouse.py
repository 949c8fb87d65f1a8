"""Stored tables: what loads leave behind, incremental builds, landing layouts and unique ids.

All pages here are made up for the tests.
"""

from __future__ import annotations

import json
import os
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from builders import channel, channel_page, frame, history_page, member, star_page, user_page
from parley import jobs
from parley.plans import loads
from parley.functions import epoch
from parley.operators.numbering import number_in_order
from parley.sinks.tables import TABLES, Warehouse


def _land(spark, folder, tables, files=1):
    for name in ("user_pages", "channel_pages", "usergroup_pages", "history_pages", "star_pages"):
        frame(spark, name, tables.get(name, [])).repartition(files).write.mode("overwrite").parquet(f"{folder}/{name}.parquet")
    log = spark.createDataFrame([], "run_id bigint, mark decimal(20,6), created_at timestamp_ntz")
    log.write.mode("overwrite").parquet(f"{folder}/run_log.parquet")


def _workspace(runs):
    """One channel, one member and a message for each run, none with a reaction."""
    return {
        "user_pages": [user_page(runs[0], [member("U1", "ann")]), user_page(runs[0], [], page=2, ok=False)],
        "channel_pages": [channel_page(runs[0], [channel("C1", "general", ["U1"])])],
        "history_pages": [history_page("C1", run, [("message", f"{run - 1}.000000", "U1", f"m{run}", None)]) for run in runs],
    }


def _rows(wh, name):
    stored = wh.read(name) if name in TABLES else wh.spark.read.parquet(wh.path(name))
    return sorted(map(repr, stored.collect()))


def test_incremental_build_loads_every_run_since_the_mark_once(spark, tmp_path):
    landed, root = str(tmp_path / "landed"), str(tmp_path / "wh")
    _land(spark, landed, _workspace([100]))
    first = {r.table_name: r.row_count for r in jobs.build_warehouse(spark, landed, init=False, full=False, warehouse=root).collect()}
    assert first["message"] == 1 and first["reaction"] == 0
    _land(spark, landed, _workspace([100, 200, 300]))
    jobs.build_warehouse(spark, landed, init=False, full=False, warehouse=root)
    wh = Warehouse(spark, root)
    assert sorted(r.text for r in wh.read("message").collect()) == ["m100", "m200", "m300"]
    before = {name: _rows(wh, name) for name in ("message", "run_log", "member", "channel", "star")}
    jobs.build_warehouse(spark, landed, init=False, full=False, warehouse=root)
    assert before == {name: _rows(wh, name) for name in before}


def test_loads_store_their_tables_and_failed_pages(spark, tmp_path):
    landed, root = str(tmp_path / "landed"), str(tmp_path / "wh")
    _land(spark, landed, _workspace([100]))
    jobs.load_members(spark, landed, warehouse=root)
    wh = Warehouse(spark, root)
    assert sorted(r.id for r in wh.read("member").collect()) == ["U1", "Unknown"]
    assert [r.endpoint for r in spark.read.parquet(wh.path("failed_page")).collect()] == ["users"]
    report = jobs.repair_text(spark, landed, max_chars=3, warehouse=root).collect()
    assert [r.chars for r in report] == [4] and wh.read("message").first().text == "Unknown"


def test_star_pages_that_count_no_items_give_none(spark, tmp_path):
    landed = str(tmp_path)
    page = star_page("U1", 100, [("channel", "C1", None)])
    empty = star_page("U1", 100, [("channel", "C2", None)], page=2)
    empty["paging"]["count"] = 0
    _land(spark, landed, _workspace([100]) | {"star_pages": [page, empty]})
    assert [r.channel_id for r in jobs.load_stars(spark, landed).collect()] == ["C1"]


@pytest.mark.parametrize("files", [1, 3])
def test_streams_read_folders_of_files(spark, tmp_path, files):
    _land(spark, str(tmp_path), _workspace([100, 200, 300]), files)
    assert jobs.stream_messages(spark, str(tmp_path)).count() == 3
    assert jobs.stream_member_upserts(spark, str(tmp_path)).count() == 2


def test_a_missing_table_stops_a_stream(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        jobs.stream_messages(spark, str(tmp_path))


def test_json_lines_give_the_same_rows_and_report_each_corrupt_line(spark, tmp_path):
    landed = str(tmp_path)
    tables = _workspace([100, 200])
    _land(spark, landed, tables)
    want = sorted(map(tuple, jobs.upsert_messages(spark, landed).collect()))
    os.mkdir(tmp_path / "history_pages.json")
    lines = [json.dumps(page) for page in tables["history_pages"]] + ["{broken", "{also broken"]
    (tmp_path / "history_pages.json" / "pages.json").write_text("\n".join(lines))
    assert sorted(map(tuple, jobs.upsert_messages(spark, landed).collect())) == want
    errors = [r.error for r in jobs.page_errors(spark, landed).collect() if r.endpoint == "history"]
    assert errors == ["unreadable", "unreadable"]


def test_ids_are_unique_over_many_partitions(spark):
    before = spark.conf.get("spark.sql.adaptive.advisoryPartitionSizeInBytes")
    spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "64k")
    try:
        rows = spark.range(400_000).select(F.format_string("m%09d", "id").alias("name"))
        ids = number_in_order(rows, ["name"], F.lit(0)).union(number_in_order(rows.where("name >= 'm000300000'"), ["name"], F.lit(400_000)))
        found = ids.agg(F.count("*"), F.countDistinct("message_id"), F.min("message_id"), F.max("message_id")).first()
        assert tuple(found) == (500_000, 500_000, 1, 500_000)
    finally:
        spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", before)


def test_readable_timestamps_of_any_length(spark):
    texts = ["1451606400000", "0001451606400", "1451606400\n", "9" * 25, "1451606400.123456"]
    rows = spark.createDataFrame([(t,) for t in texts], "ts string")
    got = rows.select(epoch.is_readable_ts("ts"), epoch.epoch_seconds("ts"), epoch.ts_date_key("ts"), epoch.epoch_to_timestamp("ts").isNotNull())
    assert list(map(tuple, got.collect())) == [
        (True, 1451606400000, 479690730, True),
        (True, 1451606400, 20160101, True),
        (False, None, None, False),
        (True, None, None, False),
        (True, 1451606400, 20160101, True),
    ]


def test_a_broken_replacement_leaves_the_old_table(spark, tmp_path, monkeypatch):
    wh = Warehouse(spark, str(tmp_path))
    table = lambda *names: spark.createDataFrame([(name,) for name in names], "name string")
    names = lambda table: sorted(r.name for r in Warehouse(spark, str(tmp_path)).read(table, "name string").collect())
    assert not wh.exists("a") and names("a") == []
    wh.replace("a", table("old"))
    wh.replace_all({"a": table("older"), "b": table("old b")})
    # Broken off after the files of one table are written.
    wh.write_aside("a", table("new"))
    assert names("a") == ["older"] and names("b") == ["old b"]
    # Broken off just before the switch.
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Warehouse, "switch", lambda *_: (_ for _ in ()).throw(InterruptedError()))
        wh.replace_all({"a": table("new"), "b": table("new b")})
    assert names("a") == ["older"] and names("b") == ["old b"]
    again = Warehouse(spark, str(tmp_path))
    again.replace_all({"a": again.read("a", "name string").union(table("new")), "b": table("new b")})
    assert names("a") == ["new", "older"] and names("b") == ["new b"]


def test_loads_can_be_repeated(spark, tmp_path):
    landed, root = str(tmp_path / "landed"), str(tmp_path / "wh")
    tables = _workspace([100, 200]) | {"usergroup_pages": [
        {"request_id": "G1", "fetched_at": 100, "page": 1, "ok": False, "error": "fatal", "usergroups": None}]}
    _land(spark, landed, tables)
    wh = Warehouse(spark, root)
    channels = spark.createDataFrame([("C1",)], "channel_id string")
    pages = frame(spark, "history_pages", tables["history_pages"])
    for run in (100, 200, 100, 200):
        loads.load_run(wh, pages, channels, run, Decimal(run + 1))
    assert [r.mark for r in wh.run_log().orderBy("run_id").collect()] == [101, 201]
    jobs.load_members(spark, landed, warehouse=root)
    jobs.load_user_groups(spark, landed, warehouse=root)
    jobs.load_members(spark, landed, warehouse=root)
    assert sorted(r.endpoint for r in spark.read.parquet(wh.path("failed_page")).collect()) == ["usergroups", "users"]
    stored = ["message", "reaction", "run_log", "member", "channel", "star"]
    jobs.build_warehouse(spark, landed, init=False, full=True, warehouse=root)
    before = {name: _rows(wh, name) for name in stored}
    jobs.build_warehouse(spark, landed, init=False, full=True, warehouse=root)
    assert before == {name: _rows(wh, name) for name in stored}
