"""Reports on small hand-built pages, against counts worked out by hand."""

from __future__ import annotations

from builders import channel, channel_page, frame, history_page
from parley.operators import entities
from parley.operators import messages as msg
from parley.operators.flatten import message_items
from parley.plans import reports
from parley.sources.pages import usable

# Epoch seconds of three made-up message days.
DEC_15_2023 = "1702598400.000100"
JAN_10_2024 = "1704844800.000200"
MAR_05_2024 = "1709596800.000300"


def _loaded(spark, pages):
    items = message_items(usable(frame(spark, "history_pages", pages)), with_reactions=True)
    return msg.latest_occurrences(items).select(*msg.MESSAGE_COLUMNS), msg.reactions_of(items)


def test_monthly_reaction_trends_compare_with_the_calendar_month_before(spark):
    # Made-up messages: 'tada' in December and January (across the year end), then March after a gap.
    pages = [
        history_page("C1", 100, [
            ("message", DEC_15_2023, "U1", "a", [("tada", ["U2", "U3"])]),
            ("message", JAN_10_2024, "U1", "b", [("tada", ["U2"]), ("eyes", ["U2", "U4"])]),
            ("message", MAR_05_2024, "U2", "c", [("tada", ["U1", "U3", "U4"])]),
            ("message", "not-a-ts", "U2", "d", [("tada", ["U9"])]),
        ]),
        # A copy of the December message in a later fetch adds no reaction.
        history_page("C1", 200, [("message", DEC_15_2023, "U1", "a", [("tada", ["U2", "U3"])])]),
    ]
    _, reactions = _loaded(spark, pages)
    got = {tuple(r) for r in reports.monthly_reaction_trends(reactions).collect()}
    assert got == {
        ("tada", 202312, 2, 2, 0, 2),
        ("tada", 202401, 1, 1, 2, -1),
        ("tada", 202403, 3, 3, 0, 3),
        ("eyes", 202401, 2, 2, 0, 2),
    }


def test_channel_participation_counts_listed_posting_and_outside_members(spark):
    # Made-up channels: C1 lists U1 twice and U2; U3 posts in C1 without being listed.
    channels = frame(spark, "channel_pages", [
        channel_page(100, [channel("C1", "general", ["U1", "U1", "U2"]), channel("C2", "quiet")]),
    ])
    messages, _ = _loaded(spark, [
        history_page("C1", 100, [
            ("message", DEC_15_2023, "U1", "a", None),
            ("message", JAN_10_2024, "U1", "b", None),
            ("message", MAR_05_2024, "U3", "c", None),
            ("message", "1709596801.000000", None, "system", None),
        ]),
    ])
    got = {
        tuple(r)
        for r in reports.channel_participation(
            entities.channels_table(channels), entities.channel_members(channels), messages
        ).collect()
    }
    assert got == {("C1", "general", 2, 1, 0.5, 1), ("C2", "quiet", 0, 0, None, 0)}


def test_mention_pairs_by_hand(spark):
    # Made-up messages and members for the test.
    messages = spark.createDataFrame(
        [
            ("C1", "U1", "1.0", "<@U2> and again <@U2|bob>, also <@U9>"),
            ("C2", "U1", "2.0", "ping <@U2>"),
            ("C1", "U2", "3.0", "<@U1> thanks, and <@U2> myself"),
            ("C1", "U3", "4.0", None),
            ("C1", None, "5.0", "<@U1> from nobody"),
            ("C1", "U3", "6.0", "lower case <@u1> and broken <@U1 is no mention"),
        ],
        "channel_id string, member_id string, ts string, text string",
    )
    members = spark.createDataFrame(
        [("U1",), ("U2",), ("U3",), ("Unknown",)], "id string"
    )
    got = sorted(map(tuple, reports.mention_pairs(messages, members).collect()))
    assert got == [
        ("U1", "U2", 2, 2, True, True),
        ("U1", "U9", 1, 1, False, False),
        ("U2", "U1", 1, 1, True, True),
    ]
