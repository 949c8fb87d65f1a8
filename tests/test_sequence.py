"""Ordered channel scans give the same result whatever the bucket widths."""

from __future__ import annotations

from decimal import Decimal

import pytest

from conftest import data_dir
from parley.operators import sequence
from parley.plans.landed import Landed
from rows import assert_same_rows, plan_text, spark_rows


@pytest.fixture(scope="module")
def messages(spark):
    w = Landed(spark, data_dir("sf0.01"))
    return w.messages.select("channel_id", "member_id", "ts", "text", "date_key").cache()


@pytest.mark.parametrize("bucket_seconds,bucket_rows", [(60, 2), (3600, 3), (86400, 1)])
def test_sessions_do_not_depend_on_buckets(messages, bucket_seconds, bucket_rows):
    default = sequence.conversation_sessions(messages)
    sliced = sequence.conversation_sessions(messages, bucket_seconds=bucket_seconds, bucket_rows=bucket_rows)
    assert_same_rows(spark_rows(sliced), spark_rows(default), default.columns)


@pytest.mark.parametrize("bucket_seconds,bucket_rows", [(60, 2), (3600, 3), (86400, 1)])
def test_replies_do_not_depend_on_buckets(messages, bucket_seconds, bucket_rows):
    default = sequence.first_reply_latency(messages)
    sliced = sequence.first_reply_latency(messages, bucket_seconds=bucket_seconds, bucket_rows=bucket_rows)
    assert_same_rows(spark_rows(sliced), spark_rows(default), default.columns)


def test_every_readable_timestamp_counts(spark):
    # Seconds, milliseconds, microseconds, nanoseconds and longer numbers, as a faulty client might stamp them.
    stamps = ["1451606400", "1451606401.5", "1451606400000", "1451606400000000", "1451606400000000000", "1" + "0" * 29, "1" + "0" * 28 + "5"]
    rows = spark.createDataFrame([("C1", f"U{i}", ts) for i, ts in enumerate(stamps)], "channel_id string, member_id string, ts string")
    for bucket_rows in (1, 1_000_000):
        sessions = sequence.conversation_sessions(rows, bucket_rows=bucket_rows).collect()
        assert sorted((r.start_ts, r.end_ts, r.messages) for r in sessions) == sorted(
            [(stamps[0], stamps[1], 2), *((ts, ts, 1) for ts in stamps[2:5]), (stamps[5], stamps[6], 2)]
        )
        replies = {r.ts: (r.reply_member_id, r.reply_seconds) for r in sequence.first_reply_latency(rows, bucket_rows=bucket_rows).collect()}
        assert [replies[ts][0] for ts in stamps[:-1]] == [f"U{i}" for i in range(1, 7)] and stamps[-1] not in replies
        assert replies[stamps[0]][1] == Decimal("1.5") and replies[stamps[4]][1] is None and replies[stamps[5]][1] == 5


def test_replies_join_messages_with_summaries_only(spark):
    rows = spark.createDataFrame([("C1", "U1", "10"), ("C1", "U2", "10"), ("C1", "U1", "11")], "channel_id string, member_id string, ts string")
    replies = sequence.first_reply_latency(rows)
    assert plan_text(replies).count("SortMergeJoin") + plan_text(replies).count("BroadcastHashJoin") <= 4
    assert {(r.member_id, r.ts, r.reply_member_id) for r in replies.collect()} == {("U2", "10", "U1")}
