"""Edit history: versions of a message's text in the order of their first appearance."""

from __future__ import annotations

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from builders import frame, history_page
from conftest import data_dir
from parley.operators import history
from parley.operators.flatten import message_items
from parley.operators.messages import MESSAGE_KEY
from parley.plans.landed import Landed
from parley.sources.pages import usable
from rows import assert_same_rows, spark_rows


@pytest.mark.parametrize("scale", ["sf0.01"])
def test_versions_follow_a_window_over_each_message(spark, scale):
    items = Landed(spark, data_dir(scale)).message_items()
    texts = items.groupBy(*MESSAGE_KEY, "text").agg(F.min(F.struct("fetched_at", "page", "position")).alias("first"))
    message = Window.partitionBy(*MESSAGE_KEY)
    numbered = (
        texts.withColumn("version", F.row_number().over(message.orderBy("first")))
        .withColumn("n", F.count(F.lit(1)).over(message))
        .filter("n > 1")
    )
    want = numbered.select(*MESSAGE_KEY, "version", "text", "first.fetched_at")
    got = history.message_edits(items)
    assert_same_rows(spark_rows(got), spark_rows(want), got.columns)


def test_null_keys_and_repeated_texts(spark):
    # Made-up pages: one message edited twice, a system item without author or
    # ts whose texts change, and a repeated page that must not add versions.
    pages = [
        history_page("C1", 100, [("message", "1.000001", "U1", "a", None),
                                 ("message", None, None, "x", None)]),
        history_page("C1", 200, [("message", "1.000001", "U1", "b", None),
                                 ("message", None, None, None, None)]),
        history_page("C1", 200, [("message", "1.000001", "U1", "b", None)], page=2),
        history_page("C1", 300, [("message", "1.000001", "U1", "a", None),
                                 ("message", None, None, "y", None),
                                 ("message", "2.000000", "U2", "same", None)]),
        history_page("C1", 400, [("message", "2.000000", "U2", "same", None)]),
    ]
    items = message_items(usable(frame(spark, "history_pages", pages)))
    want = [
        ("C1", "U1", "1.000001", 1, "a", 100),
        ("C1", "U1", "1.000001", 2, "b", 200),
        ("C1", None, None, 1, "x", 100),
        ("C1", None, None, 2, None, 200),
        ("C1", None, None, 3, "y", 300),
    ]
    got = history.message_edits(items)
    assert sorted(map(tuple, got.collect()), key=repr) == sorted(want, key=repr)
