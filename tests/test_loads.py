"""Load and view behaviour on small hand-built pages, and the laws the loads keep."""

from __future__ import annotations

import datetime as dt
import os
import tempfile
from decimal import Decimal

from pyspark.sql import functions as F

from builders import channel, channel_page, frame, history_page, member, star_page, user_page
from parley.operators import entities
from parley.operators import messages as msg
from parley.operators.flatten import message_items
from parley.plans import loads, views
from parley.sinks.tables import Warehouse, last_watermark
from parley.sources.pages import usable
from rows import assert_same_rows, spark_rows


def _warehouse(spark):
    return Warehouse(spark, tempfile.mkdtemp(prefix="wh-"))


def _messages(spark, pages):
    items = message_items(usable(frame(spark, "history_pages", pages)), with_reactions=True)
    return msg.latest_occurrences(items), msg.reactions_of(items)


def test_members_last_sighting_wins_and_one_placeholder(spark):
    # Made-up members: U1 renamed in the second run, U3 new, U2 absent from it.
    pages = [
        user_page(100, [member("U1", "ann"), member("U2", "bob")]),
        user_page(200, [member("U1", "anne", real_name="O'Brien 🎉"), member("U3", "cy"),
                        member(None, "ghost"), member("Unknown", "impostor")]),
        user_page(300, [member("U1", "broken")], ok=False),
    ]
    got = entities.members_table(frame(spark, "user_pages", pages)).select("id", "name", "real_name").collect()
    assert sorted(map(tuple, got)) == sorted([
        ("U1", "anne", "O'Brien 🎉"), ("U2", "bob", None), ("U3", "cy", None), ("Unknown", "Unknown", "Unknown"),
    ])


def test_member_split_at_any_fetch_equals_one_load(spark):
    pages = [user_page(f, [member("U1", f"n{f}"), member(f"U{f}", "x")]) for f in (100, 200, 300)]
    whole = entities.members_table(frame(spark, "user_pages", pages))
    for split in (150, 250):
        first = entities.members_table(frame(spark, "user_pages", [p for p in pages if p["fetched_at"] < split]))
        later = entities.members_table(frame(spark, "user_pages", [p for p in pages if p["fetched_at"] >= split]))
        merged = entities.upsert_dimension(
            first.filter(F.col("id") != "Unknown"), later.filter(F.col("id") != "Unknown"), entities.MEMBER_COLUMNS
        )
        assert_same_rows(spark_rows(merged), spark_rows(whole.filter(F.col("id") != "Unknown")))


def test_message_identity_text_and_reactions(spark):
    pages = [
        history_page("C1", 100, [
            ("message", "10.000001", "U1", "first", [("a", ["U1", "U2"]), ("b", ["U1"])]),
            ("message", "10.000001", "U2", "other author", None),
            ("message", "11.000000", None, "system", None),
            ("channel_join", "12.000000", "U3", "joined", [("c", ["U9"])]),
            ("Message", "13.000000", "U9", "by a stranger", [("d", ["U404", "U404"])]),
        ]),
        history_page("C1", 200, [
            ("message", "10.000001", "U1", "edited", None),
            ("message", "11.000000", None, "system", None),
        ]),
    ]
    messages, reactions = _messages(spark, pages)
    got = {(r["member_id"], r["ts"]): r["text"] for r in messages.collect()}
    assert got == {("U1", "10.000001"): "edited", ("U2", "10.000001"): "other author",
                   (None, "11.000000"): "system", ("U9", "13.000000"): "by a stranger"}
    assert reactions.count() == 4
    members = entities.members_table(frame(spark, "user_pages", [user_page(1, [member("U1", "ann", "Ann")])]))
    channels = entities.channels_table(frame(spark, "channel_pages", [channel_page(1, [channel("C1", "general")])]))
    given = views.reactions_given(reactions, members).filter(F.col("reactor_id") == "U404").collect()
    assert len(given) == 1 and given[0]["user_name"] is None
    received = views.reactions_received(reactions, messages.select(*msg.MESSAGE_COLUMNS), members).collect()
    assert sorted((r["member_id"], r["user_name"]) for r in received) == [("U1", "ann"), ("U9", None)]
    fact = views.fact_message(messages.select(*msg.MESSAGE_COLUMNS), members, channels)
    authors = sorted(r["member_id"] for r in fact.collect())
    assert authors == ["U1", "Unknown", "Unknown", "Unknown"]


def test_upsert_is_idempotent_and_order_free(spark):
    pages = [
        history_page("C1", 100, [("message", "10.5", "U1", "v1", [("a", ["U2"])])]),
        history_page("C1", 200, [("message", "10.5", "U1", "v2", [("b", ["U3"])]),
                                 ("message", "99999", "U1", "new day", None)]),
    ]
    early, early_r = _messages(spark, pages[:1])
    late, late_r = _messages(spark, pages[1:])
    for order in ((early, late), (late, early), (early, late, late)):
        wh = _warehouse(spark)
        for batch in order:
            wh.upsert_messages(batch)
        got = sorted((r["ts"], r["text"], r["date_key"]) for r in wh.read("message").collect())
        assert got == [("10.5", "v2", 19700101), ("99999", "new day", 19700102)]
    wh = _warehouse(spark)
    for batch in (early_r, late_r, late_r, early_r):
        wh.insert_reactions(batch)
    assert sorted(r["name"] for r in wh.read("reaction").collect()) == ["a", "b"]


def test_watermark_is_the_latest_row_not_the_largest_mark(spark):
    wh = _warehouse(spark)
    assert last_watermark(wh.run_log()).first()["mark"] == Decimal("0")
    wh.append_run_log(Decimal("200"), dt.datetime(2025, 1, 1))
    wh.append_run_log(Decimal("150"), dt.datetime(2025, 1, 2))
    assert [r["run_id"] for r in wh.run_log().orderBy("run_id").collect()] == [1, 2]
    assert last_watermark(wh.run_log()).first()["mark"] == Decimal("150")


def test_failed_page_holds_the_mark_and_replay_matches_run_by_run_loads(spark):
    channels = spark.createDataFrame([("C1",), ("C2",)], "channel_id string")
    pages = [
        history_page("C1", 100, [("message", "50.0", "U1", "a", [("x", ["U2"])])]),
        history_page("C2", 100, [("message", "60.0", "U2", "b", None)]),
        history_page("C1", 200, [("message", "150.0", "U1", "c", None), ("message", "40.0", "U3", "late", None)]),
        history_page("C2", 200, [], ok=False),
        history_page("C2", 300, [("message", "160.0", "U2", "d", None), ("message", "60.0", "U2", "b2", None)]),
        history_page("C3", 300, [("message", "170.0", "U2", "unlisted channel", None)]),
    ]
    hp = frame(spark, "history_pages", pages)
    wh = _warehouse(spark)
    for run in (100, 200, 300):
        loads.load_run(wh, hp, channels, run, Decimal(run + 1), created_at=dt.datetime(2025, 1, 1))
    marks = [r["mark"] for r in wh.run_log().orderBy("run_id").collect()]
    assert marks == [Decimal("101"), Decimal("301")]
    stepwise = sorted(spark_rows(wh.read("message").select(*msg.MESSAGE_COLUMNS)), key=str)
    assert {r[2]: r[3] for r in stepwise} == {"50.0": "a", "60.0": "b", "150.0": "c", "160.0": "d"}
    replayed = loads.replay(_warehouse(spark), hp, channels, dt.datetime(2025, 1, 1))
    assert_same_rows(spark_rows(replayed), stepwise)


def test_stars_keep_channel_and_message_items_from_every_page(spark):
    pages = [
        star_page("U1", 500, [("channel", "C1", None), ("file", None, None)], page=1, pages=2),
        star_page("U1", 500, [("message", "C1", ("message", "1.0", "U2")), ("message", "C1", ("other", "2", "U2"))],
                  page=2, pages=2),
        star_page("U1", 400, [("channel", "C9", None)]),
        star_page("U7", 500, [("channel", "C1", None)]),
    ]
    members = entities.members_table(frame(spark, "user_pages", [user_page(1, [member("U1", "ann")])]))
    got = entities.stars_table(frame(spark, "star_pages", pages), members).collect()
    assert sorted(map(tuple, got), key=str) == sorted(
        [("U1", "channel", "C1", None, None), ("U1", "message", "C1", "1.0", "U2")], key=str
    )


def test_streaming_load_survives_a_restart_and_equals_the_batch_load(spark):
    from parley.streaming import loads as streaming

    landing = tempfile.mkdtemp(prefix="landing-")
    pages = [
        history_page("C1", 300, [("message", "10.0", "U1", "newest", [("a", ["U2"])])]),
        history_page("C1", 100, [("message", "10.0", "U1", "oldest", [("b", ["U3"])])]),
        history_page("C1", 200, [("message", "11.0", "U1", "middle", None)]),
        history_page("C1", 200, [], ok=False, page=2),
    ]
    flat = tempfile.mkdtemp(prefix="flat-")

    def land(i: int) -> None:
        # Stream files sit flat below the landing folder, named after the table.
        part = os.path.join(landing, f"part{i}")
        frame(spark, "history_pages", [pages[i]]).coalesce(1).write.parquet(part, mode="overwrite")
        name = next(f for f in os.listdir(part) if f.endswith(".parquet"))
        os.link(os.path.join(part, name), os.path.join(flat, f"history_pages-{i}.parquet"))

    wh = _warehouse(spark)
    checkpoint = os.path.join(wh.root, "_checkpoints", "history")
    for i in (0, 1):
        land(i)
    streaming.stream_history(spark, flat, wh, checkpoint, files_per_batch=1, daily_counts=True).awaitTermination()
    for i in (2, 3):
        land(i)
    streaming.stream_history(spark, flat, wh, checkpoint, files_per_batch=1, daily_counts=True).awaitTermination()
    streaming.stream_history(spark, flat, wh, checkpoint, files_per_batch=1, daily_counts=True).awaitTermination()
    batch_messages, batch_reactions = _messages(spark, pages)
    assert_same_rows(spark_rows(wh.read("message").select(*msg.MESSAGE_COLUMNS)),
                     spark_rows(batch_messages.select(*msg.MESSAGE_COLUMNS)))
    assert_same_rows(spark_rows(wh.read("reaction")), spark_rows(batch_reactions))
    errors = spark.read.parquet(wh.path("page_error")).collect()
    assert len(errors) == 1
    counts = spark.read.parquet(wh.path("daily_count")).select("channel_id", "date_key", "messages").collect()
    assert [tuple(r) for r in counts] == [("C1", 19700101, 2)]
