"""Mentions that wait for an answer, transcripts and channel suggestions. All names and texts are made up for the tests."""

from __future__ import annotations

import glob

from builders import channel, channel_page, frame, history_page, member, user_page
from parley import jobs
from parley.operators.mentions import unanswered_mentions
from parley.plans import erasure, transcripts
from parley.plans.suggestions import channel_suggestions
from parley.sinks.tables import Warehouse
from parley.streaming import loads as streaming
from rows import plan_text
from test_warehouse import _land

DAY = 86400
ROWS = "channel_id string, member_id string, ts string, text string"


def _say(ts, who, text):
    return ("message", ts, who, text, None)


def test_answers_count_up_to_the_last_microsecond(spark):
    asked = [("C", "A", "5.5", "<@B> <@B|b> <@A> <@c d>"), ("C", None, "7200", "<@B><@>"), ("C", "A", "soon", "<@B>"), ("C", "A", "1" * 19, "<@B>"),
             ("C", "A", "3599.999999", "<@E>"), ("C", "B", "9", None)]
    def waiting(*answers):
        rows = spark.createDataFrame(asked[:5] + list(answers), ROWS)
        return {(r.member_id, r.ts, r.mentioned_id, str(r.due_at)) for r in unanswered_mentions(rows, rows, hours=1).collect()}
    always = {("A", "5.5", "c d", "3605.500000")}
    first, second, third = ("A", "5.5", "B", "3605.500000"), (None, "7200", "B", "10800.000000"), ("A", "3599.999999", "E", "7199.999999")
    assert waiting() == always | {first, second, third}
    assert waiting(("C", "B", "5.5", ""), ("D", "B", "6", ""), ("C", "B", "3605.500001", ""), ("C", "B", "7200.0", "")) == always | {first, second, third}
    assert waiting(("C", "B", "3605.5", ""), ("C", "B", "10800", None), ("C", "E", "7199.999999", "")) == always
    assert waiting(("C", "B", "5.500001", ""), ("C", "B", "7200.1", ""), ("C", "E", "3600", "")) == always


def test_alerts_survive_restarts_and_are_withdrawn(spark, tmp_path):
    base, wh = str(tmp_path / "landed"), Warehouse(spark, str(tmp_path / "wh"))

    def alerts(fetched_at, *messages):
        frame(spark, "history_pages", [history_page("C", fetched_at, messages)]).coalesce(1).write.mode("append").parquet(f"{base}/history_pages.parquet")
        streaming.stream_mentions(spark, base, wh, str(tmp_path / "progress")).awaitTermination()
        return {(r.ts, r.mentioned_id) for r in streaming.due_alerts(wh).collect()}

    questions = [_say("100", "A", "<@B> and <@D>?"), _say(str(5 * DAY), "A", "<@B>")]
    assert alerts(DAY, *questions) == set()
    assert alerts(DAY + 100) == {("100", "B"), ("100", "D")}
    assert alerts(9 * DAY, _say(str(DAY + 50), "D", "late in, but in time")) == {("100", "B"), (str(5 * DAY), "B")}
    assert alerts(8 * DAY, _say("100", "A", "an edited text <@X>")) == {("100", "X"), (str(5 * DAY), "B")}
    assert alerts(10 * DAY, _say("100", "A", "never mind")) == {(str(5 * DAY), "B")}
    assert alerts(10 * DAY, _say(str(5 * DAY + 1), "B", "yes")) == set()


def test_transcripts_keep_every_character(spark, tmp_path):
    people = [member("U1", "ann"), member("u1", "Ämy $1\\"), member("U2", None)]
    said = [_say("60", "U1", " two\nlines "), _say("60.0", None, "<@u1|x>, <@U2> <@U9|y> <@U1><@U1> <@"), _say("59.9", "U2", None),
            _say("3600", "gone", "<@Unknown>"), _say("60", "U2", "tie"), _say("never", "U1", "no day"), _say(str(DAY), "u1", "")]
    _land(spark, str(tmp_path / "landed"), {
        "user_pages": [user_page(1, people)], "channel_pages": [channel_page(1, [channel("C", "general")])],
        "history_pages": [history_page("C", 1, said), history_page("c", 1, [_say("1", "U1", "x")])]})
    got = {(r.channel_id, r.date_key): tuple(r)[2:] for r in jobs.export_transcripts(spark, str(tmp_path / "landed"), str(tmp_path / "out")).collect()}
    first = ("00:00 Unknown: \n00:01 ann:  two\nlines \n00:01 Unknown: tie\n"
             "00:01 Unknown: @Ämy $1\\, <@U2> <@U9|y> @ann@ann <@\n01:00 Unknown: @Unknown")
    second = "00:00 Ämy $1\\: "
    assert got == {("C", 19700101): ("general", 5, first), ("C", 19700102): ("general", 1, second), ("c", 19700101): (None, 1, "00:00 ann: x")}
    written = "".join(open(path).read() for path in sorted(glob.glob(f"{tmp_path}/out/channel_id=C/*.txt")))
    assert written == f"# 19700101\n{first}\n# 19700102\n{second}\n"


def test_suggestions_skip_closed_and_joined_channels(spark):
    joined = {"a": "XY", "b": "XYZ", "c": "XZ", "d": "XYW", "e": "XYW", "f": "Q", "g": "YY"}
    rows = [(m, c) for m, cs in joined.items() for c in cs] + [(None, "X"), ("h", None)]
    listed = [("X", None, False), ("Y", False, None), ("Z", False, False), ("W", True, False), ("Q", False, False)]
    got = channel_suggestions(
        spark.createDataFrame(rows, "member_id string, channel_id string"), spark.createDataFrame(listed, "id string, is_archived boolean, is_deleted boolean"), k=1
    )
    # X has five members, Y five, Z two and W two. X and Y share four, Z shares two with X and one with Y.
    z = 2 / 10**0.5 + 1 / 10**0.5
    want = {"a": ("Z", z), "c": ("Y", 4 / 5 + 1 / 10**0.5), "d": ("Z", z), "e": ("Z", z), "g": ("X", 4 / 5)}
    assert {r.member_id: (r.rank, r.channel_id, r.score) for r in got.collect()} == {m: (1, c, round(s, 6)) for m, (c, s) in want.items()}
    assert channel_suggestions(spark.createDataFrame([], "member_id string, channel_id string"), spark.createDataFrame(listed, "id string, is_archived boolean, is_deleted boolean")).count() == 0


def test_transcripts_name_mentions_without_moving_texts_for_it(spark):
    items = spark.createDataFrame(
        [("C1", "U1", "60", "hi <@U2>", 1, 1, 1), ("C1", "U2", "61", None, 1, 1, 2)],
        "channel_id string, member_id string, ts string, text string, fetched_at long, page int, position int",
    )
    named = spark.createDataFrame([("U1", "ann"), ("U2", "bob")], "id string, name string")
    days = transcripts.transcripts(items, named, named)
    assert "hashpartitioning(text" not in plan_text(days)
    assert [r.transcript for r in days.collect()] == ["00:01 ann: hi @bob\n00:01 bob: "]


def test_erasing_leaves_texts_without_mentions_in_place(spark):
    stored = spark.createDataFrame([("C1", "U1", "1", "plain", 19700101), ("C1", "U2", "2", "to <@U1>", 19700101)],
                                   "channel_id string, member_id string, ts string, text string, date_key int")
    left = erasure.forgotten("message", stored, spark.createDataFrame([("U1",)], "id string"))
    assert "REBALANCE_PARTITIONS_BY_COL" in plan_text(left)
    assert sorted((r.member_id, r.text) for r in left.collect()) == [("U2", "to <@Unknown>"), ("Unknown", "plain")]
