"""Audits of landed paging: is a fetch run's history complete, which star pages are missing.

The loader walks pages with a cursor (history) or a page counter (stars).
Over landed pages the same questions become aggregations per fetch run and
channel or member.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parley.sources.pages import distinct_pages, succeeded


def audit_history_paging(history_pages: DataFrame) -> DataFrame:
    """Per (fetched_at, channel_id): usable and failed page counts, last page number,
    whether the run's history is complete, and the cursor the next page would start from.

    The cursor is the ts of the last item on the usable page with the greatest
    page number; the history is complete when the last page succeeded and
    reports no more pages. Copies of a page are dropped after its few fields are taken.
    """
    pages = distinct_pages(
        history_pages.select(
            "request_id",
            "fetched_at",
            "channel_id",
            "page",
            succeeded().alias("good"),
            F.col("has_more"),
            F.try_element_at("messages", F.lit(-1)).getField("ts").alias("last_ts"),
        )
    )
    good_last = F.max(F.when(F.col("good"), F.struct("page", "last_ts")))
    last = F.max(F.struct("page", "good", "has_more"))
    return (
        pages.groupBy("fetched_at", "channel_id")
        .agg(
            F.count(F.when(F.col("good"), F.lit(1))).alias("pages"),
            F.count(F.when(~F.col("good"), F.lit(1))).alias("failed_pages"),
            F.max("page").alias("last_page"),
            last.alias("_last"),
            good_last.alias("_good_last"),
        )
        .select(
            "fetched_at",
            "channel_id",
            "pages",
            "failed_pages",
            "last_page",
            (F.col("_last.good") & F.coalesce(~F.col("_last.has_more"), F.lit(False))).alias(
                "complete"
            ),
            F.col("_good_last.last_ts").alias("next_cursor"),
        )
    )


def audit_star_paging(star_pages: DataFrame) -> DataFrame:
    """Per (fetched_at, member_id): expected and seen page counts, missing page numbers, failures.

    Missing numbers are found by expanding 1..expected_pages and anti-joining
    the pages seen, so no member's page list is collected in one place; only
    the missing numbers themselves are gathered into the result array.
    """
    pages = distinct_pages(star_pages).select(
        "fetched_at", "member_id", "page", succeeded().alias("good"), F.col("paging.pages").alias("n")
    )
    keys = ["fetched_at", "member_id"]
    summary = pages.groupBy(*keys).agg(
        F.max(F.when(F.col("good"), F.col("n"))).alias("expected_pages"),
        F.countDistinct(F.when(F.col("good"), F.col("page"))).alias("seen_pages"),
        F.max(~F.col("good")).alias("failed"),
    )
    expected = summary.filter(F.col("expected_pages") >= 1).select(
        *keys, F.explode(F.sequence(F.lit(1), F.col("expected_pages"))).alias("page")
    )
    seen = pages.filter(F.col("good")).select(*keys, "page").distinct()
    missing = (
        expected.join(seen, keys + ["page"], "left_anti")
        .groupBy(*keys)
        .agg(F.array_sort(F.collect_list("page")).alias("missing"))
    )
    return summary.join(missing, keys, "left").select(
        *keys,
        F.col("expected_pages").cast("int").alias("expected_pages"),
        "seen_pages",
        F.coalesce("missing", F.array().cast("array<int>")).alias("missing_pages"),
        "failed",
    )


# Reference SQL (DuckDB) of the paging audits, over the landed tables.

AUDIT_HISTORY_PAGING_SQL = r"""
WITH p AS (SELECT DISTINCT ON (request_id) * FROM history_pages),
agg AS (SELECT fetched_at, channel_id, count(*) FILTER (WHERE ok) AS pages,
               count(*) FILTER (WHERE ok IS NOT TRUE) AS failed_pages, max(page) AS last_page
        FROM p GROUP BY ALL),
lastp AS (SELECT fetched_at, channel_id, ok, has_more,
                 row_number() OVER (PARTITION BY fetched_at, channel_id ORDER BY page DESC) AS rn FROM p),
goodp AS (SELECT fetched_at, channel_id, messages[-1].ts AS last_ts,
                 row_number() OVER (PARTITION BY fetched_at, channel_id ORDER BY page DESC) AS rn
          FROM p WHERE ok)
SELECT a.fetched_at, a.channel_id, a.pages, a.failed_pages, a.last_page,
       coalesce(l.ok, false) AND coalesce(NOT l.has_more, false) AS complete, g.last_ts AS next_cursor
FROM agg a
JOIN lastp l ON l.fetched_at = a.fetched_at AND l.channel_id = a.channel_id AND l.rn = 1
LEFT JOIN goodp g ON g.fetched_at = a.fetched_at AND g.channel_id = a.channel_id AND g.rn = 1
"""

AUDIT_STAR_PAGING_SQL = r"""
WITH p AS (SELECT DISTINCT ON (request_id) * FROM star_pages),
agg AS (SELECT fetched_at, member_id, max(paging.pages) FILTER (WHERE ok) AS expected_pages,
               count(DISTINCT page) FILTER (WHERE ok) AS seen_pages,
               coalesce(list(DISTINCT page) FILTER (WHERE ok), []) AS seen,
               bool_or(ok IS NOT TRUE) AS failed
        FROM p GROUP BY ALL)
SELECT fetched_at, member_id, expected_pages, seen_pages,
       CASE WHEN expected_pages IS NULL THEN []
            ELSE list_sort(list_filter(range(1, expected_pages + 1), lambda x: NOT list_contains(seen, x))) END
         AS missing_pages,
       failed
FROM agg
"""
