"""Approximate reports against exact counts, surrogate key laws, and every job on the odd sample."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from conftest import data_dir, landed_views
from parley import jobs
from parley.plans import approx, loads
from parley.plans.landed import Landed
from reference_cases import CASES
from rows import assert_same_rows


def test_daily_active_members_within_bounds(spark, sample_dir):
    w = Landed(spark, sample_dir)
    got = {r[0]: r[1] for r in approx.approx_daily_active_members(w.messages).collect()}
    exact = {
        r[0]: r[1]
        for r in w.messages.filter(F.col("date_key").isNotNull() & F.col("member_id").isNotNull())
        .groupBy("date_key").agg(F.countDistinct("member_id")).collect()
    }
    assert got.keys() == exact.keys()
    for day, n in exact.items():
        if n <= 100:
            assert got[day] == n
        else:
            assert abs(got[day] - n) <= 0.05 * n


def test_daily_active_members_large_days(spark):
    # Made-up posts: one day with 5,000 distinct authors, one with 40.
    rows = spark.range(5000).select(
        F.lit(20250101).alias("date_key"), F.concat(F.lit("U"), F.col("id").cast("string")).alias("member_id")
    ).unionByName(
        spark.range(40).select(F.lit(20250102).alias("date_key"), F.concat(F.lit("U"), F.col("id").cast("string")).alias("member_id"))
    )
    got = {r[0]: r[1] for r in approx.approx_daily_active_members(rows).collect()}
    assert abs(got[20250101] - 5000) <= 250 and got[20250102] == 40


def test_length_quantiles_within_rank_tolerance(spark, sample_dir):
    w = Landed(spark, sample_dir)
    got = {r["channel_id"]: r for r in approx.approx_message_length_quantiles(w.messages).collect()}
    lengths = {}
    for r in w.messages.filter(F.col("text").isNotNull()).select("channel_id", F.char_length("text")).collect():
        lengths.setdefault(r[0], []).append(r[1])
    for channel, values in lengths.items():
        values.sort()
        n = len(values)
        row = got[channel]
        assert row["messages"] == n
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            target = math.ceil(q * n)
            value = row[col]
            ranks = [i + 1 for i, v in enumerate(values) if v == value]
            assert ranks and min(abs(r - target) for r in ranks) <= 0.01 * n + 1


def test_top_reaction_names_cover_heavy_hitters(spark, sample_dir):
    w = Landed(spark, sample_dir)
    k = 20
    got = {r[0]: r[1] for r in approx.top_reaction_names(w.reactions, k).collect()}
    counts = {r[0]: r[1] for r in w.reactions.groupBy("name").count().collect()}
    n = sum(counts.values())
    assert len(got) <= k
    for name, c in counts.items():
        if c > n / k + 0.001 * n:
            assert name in got
    for name, uses in got.items():
        assert abs(uses - counts[name]) <= 0.001 * n


def test_surrogate_keys_are_unique_and_old_ids_do_not_depend_on_new_pages(spark, sample_dir):
    w = Landed(spark, sample_dir)
    runs = sorted(r[0] for r in w.history_pages.select("fetched_at").distinct().collect())
    items = w.message_items()
    from parley.operators.messages import latest_occurrences

    split = runs[len(runs) // 2]
    old = latest_occurrences(items.filter(F.col("fetched_at") < split))
    ids_all = loads.assign_surrogate_keys(old, w.messages)
    ids_fewer = loads.assign_surrogate_keys(old, latest_occurrences(items.filter(F.col("fetched_at") < runs[-1])))
    total = ids_all.count()
    assert ids_all.select("message_id").distinct().count() == total == w.messages.count()
    assert sorted(r[0] for r in ids_all.select("message_id").collect()) == list(range(1, total + 1))
    n_old = old.count()
    keep = ["channel_id", "member_id", "ts", "message_id"]
    a = {tuple(r) for r in ids_all.filter(F.col("message_id") <= n_old).select(*keep).collect()}
    b = {tuple(r) for r in ids_fewer.filter(F.col("message_id") <= n_old).select(*keep).collect()}
    assert a == b


ODD_JOBS = [
    "load_members", "load_channels", "load_channel_members", "load_stars", "fact_message",
    "reactions_received", "member_engagement", "audit_history_paging", "audit_star_paging",
    "conform_members", "conform_channels", "conform_messages", "message_edits", "member_changes",
    "channel_membership_changes", "late_messages", "first_reply_latency", "conversation_sessions",
    "holiday_activity", "page_errors", "distinct_ids", "top_reactions_per_channel",
    "monthly_reaction_trends", "channel_participation", "refetch_windows", "incremental_drift",
    "channel_keywords", "thread_depth", "member_retention", "vanished_messages", "off_hours_messages",
    "channel_suggestions", "export_transcripts", "stream_unanswered_mentions",
]


@pytest.fixture(scope="module")
def odd_duck():
    with landed_views(data_dir("odd")) as con:
        yield con


@pytest.mark.parametrize("name", ODD_JOBS)
def test_jobs_on_odd_rows(spark, odd_duck, name):
    df = getattr(jobs, name)(spark, data_dir("odd"))
    rows = df.collect()
    if name in CASES:
        assert_same_rows(map(tuple, rows), odd_duck.execute(CASES[name][1]).fetchall(), df.columns)
    else:
        assert rows
    if name in ("load_members", "load_channels"):
        ids = [r["id"] for r in rows]
        assert len(ids) == len(set(ids)) and ids.count("Unknown") == 1
    if name == "page_errors":
        ids = [r["request_id"] for r in rows]
        assert len(ids) == len(set(ids))
