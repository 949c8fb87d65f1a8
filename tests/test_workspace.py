"""Jobs over the whole workspace: coverage, erasure, influence, drift, threads, keywords, JSON landing and published views.

All members, texts and pages here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import glob
import json
import random
from decimal import Decimal

import numpy as np
import pytest
from pyspark.sql import functions as F

from builders import channel, channel_page, frame, history_page, member, star_page, user_page
from conftest import data_dir
from parley import jobs
from parley.functions.epoch import ts_date_key
from parley.operators import keywords, threads
from parley.plans import coverage, drift, erasure, influence, loads, publishing, reports
from parley.plans.landed import Landed
from parley.sinks.tables import Warehouse
from parley.sources.pages import ENDPOINTS, distinct_pages
from test_warehouse import _land

CHANNEL = "id string, created bigint"
LOG = "run_id bigint, mark decimal(20,6), created_at timestamp_ntz"


def _at(second):
    return dt.datetime(1970, 1, 1) + dt.timedelta(seconds=second)


def test_uncovered_stretches_of_history(spark):
    empty = lambda c, run, **more: history_page(c, run, [], **more)
    pages = [
        empty("A", 100), empty("A", 200), empty("A", 300),
        empty("B", 100), empty("B", 200, ok=False), empty("B", 300), empty("B", 300, page=2, has_more=True), empty("B", 400),
        empty("C", 100, page=1, has_more=True), empty("C", 100, page=2), empty("C", 200, ok=False), empty("C", 300), empty("C", 400),
        empty("unlisted", 400),
    ]
    log = [(1, Decimal("101"), _at(150)), (2, Decimal("150.5"), _at(250)), (9, Decimal("301"), _at(350)), (5, Decimal("7"), _at(360))]
    channels = [("A", 50), ("B", None), ("C", -3), ("D", 380), ("E", 9999), ("Unknown", 0)]
    got = coverage.refetch_windows(
        frame(spark, "history_pages", pages + pages[:4]), spark.createDataFrame(channels, CHANNEL), spark.createDataFrame(log, LOG)
    )
    # Run 100 starts from 0, run 200 from 101, run 300 from 150.5 and run 400 from 301.
    want = {("A", "301", "401"), ("B", "101", "301"), ("C", "101", "150.5"), ("D", "380", "401")}
    assert {(r.channel_id, r.oldest, r.latest) for r in got.collect()} == {(c, Decimal(a), Decimal(b)) for c, a, b in want}


def _workspace_with_deleted(spark, root):
    wh = Warehouse(spark, root)
    people = [member("U1", "ann"), member("U12", "bob", is_deleted=True), member("U.3", "cy", is_deleted=True)]
    text = "hi <@U12> and <@U12|b o b>, not <@U123> nor <@U1|<x>; <@Uz3> <@U.3><@U12"
    pages = [history_page("C1", 100, [
        ("message", "1.0", "U12", "mine", [("a", ["U1", "U12"])]), ("message", "1.0", "U.3", "mine", None),
        ("message", "2.0", None, text, [("a", ["U.3"])]), ("message", "3.0", "U1", None, None), ("message", "4.0", "U1", text, None)])]
    _land(spark, f"{root}/landed", {
        "user_pages": [user_page(100, people)], "history_pages": pages,
        "channel_pages": [channel_page(100, [channel("C1", "general", ["U1", "U12", "U12"]) | {"creator": "U12"}])],
        "star_pages": [star_page("U12", 100, [("channel", "C1", None)]), star_page("U1", 100, [("message", "C1", ("message", "1.0", "U12"))])],
    })
    jobs.build_warehouse(spark, f"{root}/landed", init=False, warehouse=f"{root}/wh")
    return Warehouse(spark, f"{root}/wh")


def test_deleted_members_leave_no_trace(spark, tmp_path, monkeypatch):
    wh = _workspace_with_deleted(spark, str(tmp_path))
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Warehouse, "switch", lambda *_: (_ for _ in ()).throw(InterruptedError()))
        erasure.forget_deleted_members(wh)
    assert wh.read("member").count() == 4
    clean = "hi <@Unknown> and <@Unknown>, not <@U123> nor <@U1|<x>; <@Uz3> <@Unknown><@U12"
    want = sorted([("Unknown", "1.0", "mine"), ("Unknown", "1.0", "mine"), (None, "2.0", clean), ("U1", "3.0", None), ("U1", "4.0", clean)], key=str)
    for _ in range(2):
        erasure.forget_deleted_members(wh)
        assert sorted((tuple(r) for r in wh.read("message").select("member_id", "ts", "text").collect()), key=str) == want
        stored = {name: sorted(map(tuple, wh.spark.read.parquet(wh.path(name)).collect()), key=str) for name in ("member", "channel", "channel_member", "star", "reaction")}
        assert [row[0] for row in stored["member"]] == ["U1", "Unknown"] and stored["channel_member"] == [("U1", "C1")]
        assert [row[4] for row in stored["channel"] if row[0] == "C1"] == ["Unknown"]
        assert stored["star"] == [("U1", "message", "C1", "1.0", "Unknown")]
        assert [row[:5] for row in stored["reaction"]] == [("C1", "Unknown", "1.0", "a", "U1")]
    files = [path for path in glob.glob(f"{wh.root}/**/*.parquet", recursive=True)]
    left = [(path, str(row)) for path in files for row in spark.read.parquet(path).collect()]
    assert [found for found in left if "U.3" in found[1] or "='U12'" in found[1] or "<@U12>" in found[1]] == []


def test_influence_solves_its_equation(spark):
    rng = random.Random(8)
    links = {(rng.randint(0, 40), rng.randint(0, 60)): rng.randint(1, 9) for _ in range(200)} | {(70, 71): 3, (71, 70): 1, (80, 81): 2}
    pairs = [(f"U{a}", f"U{b}", n) for (a, b), n in links.items() if a != b]
    names = sorted({name for a, b, _ in pairs for name in (a, b)})
    place = {name: i for i, name in enumerate(names)}
    passed = np.zeros((len(names), len(names)))
    for a, b, n in pairs:
        passed[place[b], place[a]] = n
    given = passed.sum(axis=0)
    passed = np.where(given, passed / np.maximum(given, 1), 1 / len(names))
    want = np.linalg.solve(np.eye(len(names)) - 0.85 * passed, np.full(len(names), 0.15 / len(names)))
    for factor in (1, 2):
        rows = spark.createDataFrame([(a, b, n * factor, True) for a, b, n in pairs], "reactor_id string, author_id string, reactions long, mutual boolean")
        got = dict(map(tuple, influence.member_influence(rows).collect()))
        assert sorted(got) == names and abs(sum(got.values()) - 1) < 1e-9
        assert max(abs(got[name] / want[i] - 1) for name, i in place.items()) < 0.001
    assert influence.member_influence(rows.limit(0)).count() == 0


def test_one_run_does_not_drift(spark):
    channels = spark.createDataFrame([("C1",)], "channel_id string")
    first = [("message", "50.0", None, "a", [("x", ["U2", None])]), ("message", "60.0", "U1", None, None)]
    later = [("message", "50.0", None, "b", [("x", ["U2", None, "U3"]), ("y", ["U2"])]), ("message", "70.0", "U1", "late", [("x", ["U1"])]),
             ("message", "60.0", "U1", "text", None), ("message", "150.0", "U1", "new", None)]
    one = frame(spark, "history_pages", [history_page("C1", 200, first + later)])
    assert drift.incremental_drift(one, channels, Decimal(201)).count() == 0
    two = frame(spark, "history_pages", [history_page("C1", 100, first), history_page("C1", 200, later)])
    got = sorted(map(tuple, drift.incremental_drift(two, channels, Decimal(201)).collect()), key=str)
    want = [("C1", None, "50.0", False, True, 2), ("C1", "U1", "60.0", False, True, 0), ("C1", "U1", "70.0", True, False, 1)]
    assert got == sorted(want, key=str)


def test_threads_without_opening_or_with_odd_replies(spark):
    item = lambda ts, user, thread, count=None, kind="Message": {"type": kind, "ts": ts, "user": user, "thread_ts": thread, "reply_count": count}
    page = lambda run, items, number=1: {
        "request_id": f"T{run}-{number}", "fetched_at": run, "page": number, "ok": True, "error": None, "channel_id": "C1", "has_more": False, "messages": items}
    pages = [
        page(200, [item("1", "U1", "1", 5), item("2", "U1", "1"), item("2", "U2", "1"), item(None, None, "1"), item("3", None, "1")]),
        page(100, [item("1", "U1", "1", 9), item("2", "U1", "1"), item(None, None, "1"), item("4", "U4", "9"), item("5", "U1", "5", None)]),
        page(100, [item("6", "U1", None), item("7", "U1", "1", kind="channel_join")], 2),
    ]
    got = threads.thread_depth(frame(spark, "thread_pages", pages + pages[:1])).collect()
    assert {tuple(r)[1:] for r in got} == {("1", 4, 2, 5), ("9", 1, 1, None), ("5", 0, 0, None)}


def test_keywords_ignore_case_and_markup(spark):
    texts = [("A", "Große Straße <@U1> ÉCOLE été 42 42"), ("A", "the the <a\nb> große"), ("B", "the the the x-y"), ("B", None), ("C", "<only>")]
    rows = spark.createDataFrame(texts, "channel_id string, text string")
    got = [tuple(r) for r in keywords.channel_keywords(rows, 3).orderBy("channel_id", "rank").collect()]
    assert [r[:4] for r in got] == [("A", 1, "42", 2), ("A", 2, "große", 2), ("A", 3, "été", 1), ("B", 1, "the", 3), ("B", 2, "x", 1), ("B", 3, "y", 1)]
    upper = rows.withColumn("text", F.regexp_replace(F.upper(F.regexp_replace("text", "ß", "§")), "§", "ß"))
    assert [tuple(r) for r in keywords.channel_keywords(upper, 3).orderBy("channel_id", "rank").collect()] == got


@pytest.fixture(scope="module")
def json_landing(spark, tmp_path_factory):
    """The smallest sample as JSON lines, with two corrupt lines in each table."""
    folder = str(tmp_path_factory.mktemp("json"))
    corrupt = ['{"request_id": "R1", "fetched_at": 5, "ok": tr', "no page é "]
    for table in ENDPOINTS:
        lines = distinct_pages(Landed(spark, data_dir("sf0.001")).pages(table)).select(F.to_json(F.struct("*")).alias("value"))
        lines.union(spark.createDataFrame([(line,) for line in corrupt], "value string")).write.text(f"{folder}/{table}.json")
    Landed(spark, data_dir("sf0.001")).run_log.write.parquet(f"{folder}/run_log.parquet")
    return folder, corrupt


def test_imported_pages_equal_the_landed_ones(spark, json_landing, tmp_path):
    folder, corrupt = json_landing
    report = jobs.import_json_pages(spark, folder, str(tmp_path))
    assert report.where("status = 'corrupt' and coalesce(endpoint, request_id, error) is null and fetched_at is null and ok is null").count() == 10
    lines = spark.read.parquet(f"{tmp_path}/corrupt_line").collect()
    assert sorted((r.endpoint, r.line) for r in lines) == sorted((e, line) for e in ENDPOINTS.values() for line in corrupt)
    given, read = Landed(spark, data_dir("sf0.001")), Landed(spark, str(tmp_path))
    for table in ENDPOINTS:
        whole = lambda pages: sorted(json.dumps(r.asDict(recursive=True), sort_keys=True) for r in distinct_pages(pages).collect())
        assert whole(read.pages(table).where("error is null or error <> 'unreadable'")) == whole(given.pages(table))


@pytest.mark.parametrize("job", [jobs.load_members, jobs.upsert_messages, jobs.load_stars, jobs.stream_messages, jobs.stream_member_upserts])
def test_loads_and_streams_read_json_lines(spark, json_landing, job):
    rows = lambda folder: sorted(map(repr, job(spark, folder).collect()))
    assert rows(json_landing[0]) == rows(data_dir("sf0.001"))


def test_published_views_have_the_report_s_headings_and_text(spark):
    pages = [history_page("C1", 100, [("message", "1.0", "U1", "a", [("up", ["U2", "U9"]), (None, ["U1"])]), ("message", "2.0", None, "b", None)])]
    w = Landed(spark, "")
    w.history_pages = frame(spark, "history_pages", pages)
    w.user_pages = frame(spark, "user_pages", [user_page(100, [member("U1", "ann", "Ann"), member("U2", None, is_bot=True)])])
    w.channel_pages = frame(spark, "channel_pages", [channel_page(100, [channel("C1", "general", ["U1", "U7"])])])
    ids = loads.assign_surrogate_keys(w.messages, w.messages.limit(0))
    profile = publishing.publish(publishing.report_views(w.messages, w.reactions, w.channel_members, w.members, w.channels, ids))
    rows = {(r.view_name, r.heading): tuple(r)[3:] for r in profile.collect()}
    assert len(rows) == 4 + 3 + 10 + 12 + 3
    assert rows["DimReactionGiven", "User Name"] == (3, 1, 2, "", "ann") and rows["DimReactionGiven", "Reaction Name"] == (3, 0, 2, "", "up")
    assert rows["DimReactionReceived", "Message"] == (1, 0, 1, "2", "2")
    assert rows["DimMember", "IsBot"] == (3, 0, 3, "False", "Unknown") and rows["DimMember", "Email"] == (3, 0, 2, "", "Unknown")
    assert rows["DimChannel", "LocalDate"][3:] == ("1970-01-01 00:00:00", "2014-05-13 16:53:20")
    assert rows["FactChannelMember", "Full Name"] == (2, 1, 1, "Ann", "Ann")
    assert {r.IsBot for r in spark.table("DimMember").collect()} == {"True", "False", "Unknown"}
    empty = publishing.profile("Empty", spark.table("FactChannelMember").limit(0)).collect()
    assert [tuple(r)[3:] for r in empty] == [(0, 0, 0, None, None)] * 3


def test_messages_that_a_later_fetch_no_longer_returns(spark):
    item = lambda ts, user="U1": ("message", ts, user, "text", None)
    pages = [
        history_page("A", 100, [item("10.5"), item("20"), item("30", None), item("500"), item("junk")]),
        history_page("A", 200, [item("20")]), history_page("A", 300, [], ok=False), history_page("A", 400, []),
        history_page("B", 100, [item("10.5")]), history_page("B", 200, [], has_more=True),
    ]
    # Run 200 asks again for all after 15, run 400 for all after 5.
    log = [(1, Decimal("101"), _at(150)), (2, Decimal("15"), _at(160)), (3, Decimal("5"), _at(350))]
    w = Landed(spark, "")
    w.history_pages = frame(spark, "history_pages", pages + pages[1:2])
    got = coverage.vanished_messages(w.messages, w.history_pages, spark.createDataFrame(log, LOG)).collect()
    assert {tuple(r) for r in got} == {("A", "U1", "10.5", 100, 400), ("A", "U1", "20", 200, 400), ("A", None, "30", 100, 200)}


def test_office_hours_follow_each_member_s_clock(spark):
    utc = lambda *parts: f"{int(dt.datetime(*parts, tzinfo=dt.timezone.utc).timestamp())}.900000"
    people = [("ny", "America/New_York"), ("none", None), ("odd", "Middle/Earth"), ("est", "EST"), ("Unknown", "UTC")]
    # 18:00 and 17:59:59 in New York before and after the clocks change on 10 March 2024, and 9:00 on a Sunday.
    stamps = [("ny", utc(2024, 3, 8, 23)), ("ny", utc(2024, 3, 8, 22, 59, 59)), ("ny", utc(2024, 3, 11, 22)), ("ny", utc(2024, 3, 11, 21, 59, 59)),
              ("ny", utc(2024, 3, 10, 13)), ("ny", utc(2024, 4, 1, 2)), ("none", utc(2024, 3, 8, 9)), ("odd", utc(2024, 3, 8, 8, 59)),
              ("est", utc(2024, 7, 1, 14)), ("Unknown", utc(2024, 3, 8, 9)), ("stranger", utc(2024, 3, 8, 9)), ("ny", "junk")]
    messages = spark.createDataFrame(stamps, "member_id string, ts string").withColumn("date_key", ts_date_key("ts"))
    got = reports.off_hours_messages(messages, spark.createDataFrame(people, "id string, time_zone string")).collect()
    assert {tuple(r) for r in got} == {("ny", 202403, 6, 4), ("none", 202403, 1, 0), ("odd", 202403, 1, 1), ("est", 202407, 1, 0)}


def test_messages_with_all_their_dimensions(spark, tmp_path):
    stamps = [("message", "1720051201.5", "U1", "fireworks", None), ("message", "junk", "U9", None, None)]
    _land(spark, str(tmp_path), {
        "user_pages": [user_page(100, [member("U1", "ann")])], "channel_pages": [channel_page(100, [channel("C1", "general")])],
        "history_pages": [history_page("C1", 100, stamps), history_page("C2", 100, stamps[:1])],
    })
    rows = {(r.source_channel_id, r.ts): tuple(r)[3:] for r in jobs.message_star(spark, str(tmp_path)).collect()}
    day = (20240704, dt.date(2024, 7, 4), "Thursday", "July", 2024, "FY 23/24", "Independence Day", "00", "AM")
    assert rows == {
        ("C1", "1720051201.5"): ("ann", "general", *day),
        ("C2", "1720051201.5"): ("ann", "Unknown", *day),
        ("C1", "junk"): ("Unknown", "general", *[None] * 9),
    }
