"""Which stretches of each channel's history the landed fetches cover, and which must be requested again.

A fetch run asks for what was written after the mark that the progress log held when it
started. A channel's fetch is complete when all its pages arrived and the last one
reports no more; then it covers everything from that mark to the run's own start.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from parley.functions.epoch import is_readable_ts, seconds_to_timestamp, ts_value
from parley.operators.entities import UNKNOWN
from parley.operators.messages import MESSAGE_KEY
from parley.plans.landed_sql import with_landed
from parley.sources.pages import succeeded


def starting_marks(history_pages: DataFrame, run_log: DataFrame) -> DataFrame:
    """(fetched_at, mark): the newest log row's mark at the moment each fetch run started, 0 before the first.

    The window spans one row per run and per log row.
    """
    runs = history_pages.select("fetched_at").distinct()
    started = runs.select(seconds_to_timestamp("fetched_at").alias("at"), "fetched_at", F.lit(None).cast("struct<run_id:bigint,mark:decimal(20,6)>").alias("entry"))
    logged = run_log.select("created_at", F.lit(None).cast("bigint"), F.struct("run_id", "mark"))
    # A log row written at the very start of a run comes after it.
    before = Window.orderBy("at", F.col("fetched_at").isNull()).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    newest = started.union(logged).withColumn("newest", F.max("entry").over(before))
    return newest.where("fetched_at is not null").select("fetched_at", F.coalesce("newest.mark", F.lit(0)).cast("decimal(20,6)").alias("mark"))


def complete_fetches(history_pages: DataFrame) -> DataFrame:
    """(channel_id, fetched_at) of every fetch whose pages all arrived and whose last page reports no more.

    Only a few fields of each page are grouped, so copies of a page need no removing.
    """
    last = F.max(F.struct("page", F.coalesce("has_more", F.lit(True)).alias("more")))
    fetches = history_pages.select("channel_id", "fetched_at", "page", "has_more", succeeded().alias("good"))
    fetches = fetches.groupBy("channel_id", "fetched_at").agg(F.min("good").alias("good"), last.alias("last"))
    return fetches.where(F.col("good") & ~F.col("last.more")).select("channel_id", "fetched_at")


def refetch_windows(history_pages: DataFrame, channels: DataFrame, run_log: DataFrame) -> DataFrame:
    """The longest stretches (oldest, latest] of each stored channel's history that no complete fetch covers.

    The history of a channel runs from its creation to just after the newest fetch. In the
    order of their starts, a covered stretch leaves a gap if it starts after all
    earlier ones have ended, so each channel is one pass over its fetches.
    """
    newest = history_pages.agg((F.max("fetched_at") + 1).cast("decimal(20,6)").alias("end"))
    spans = channels.where(F.col("id").isNotNull() & (F.col("id") != UNKNOWN)).select(
        F.col("id").alias("channel_id"), F.greatest(F.coalesce("created", F.lit(0)), F.lit(0)).cast("decimal(20,6)").alias("begin")
    )
    spans = spans.withColumn("end", newest.scalar())
    covered = complete_fetches(history_pages).join(starting_marks(history_pages, run_log), "fetched_at")
    covered = covered.select("channel_id", F.col("mark").alias("from"), (F.col("fetched_at") + 1).cast("decimal(20,6)").alias("to"))
    stretches = spans.join(covered, "channel_id").select("channel_id", "begin", "from", F.least("to", "end").alias("to"))
    # The end of the span closes the last gap.
    stretches = stretches.where(F.col("from") < F.col("to")).union(spans.select("channel_id", "begin", "end", "end"))
    earlier = Window.partitionBy("channel_id").orderBy("from", "to").rowsBetween(Window.unboundedPreceding, -1)
    reached = F.greatest("begin", F.coalesce(F.max("to").over(earlier), F.col("begin")))
    return stretches.select("channel_id", reached.alias("oldest"), F.col("from").alias("latest")).where("oldest < latest")


def vanished_messages(occurrences: DataFrame, history_pages: DataFrame, run_log: DataFrame) -> DataFrame:
    """Stored messages that a later complete fetch of their time no longer returned: probably deleted at the source.

    ``occurrences`` holds each message with the run that last returned it. The complete
    fetches of a channel travel to its messages as one array, with an entry per run, so that no
    message is repeated for the runs it is compared with.
    """
    fetches = complete_fetches(history_pages).join(starting_marks(history_pages, run_log), "fetched_at")
    fetches = fetches.groupBy("channel_id").agg(F.collect_list(F.struct("fetched_at", "mark")).alias("fetches"))
    seen = occurrences.where(is_readable_ts("ts")).select(*MESSAGE_KEY, F.col("fetched_at").alias("last_fetched_at"), ts_value("ts").alias("_v"))
    covers = lambda f: (f.fetched_at > F.col("last_fetched_at")) & (f.mark < F.col("_v")) & (F.col("_v") <= f.fetched_at)
    missed = F.array_min(F.transform(F.filter("fetches", covers), lambda f: f.fetched_at)).alias("missed_at")
    return seen.join(fetches, "channel_id").select(*MESSAGE_KEY, "last_fetched_at", missed).where("missed_at is not null")


VANISHED_MESSAGES_SQL = with_landed(r"""
, fetches AS (SELECT channel_id, fetched_at,
                     bool_and(ok) AND NOT bool_or(coalesce(has_more, true)) FILTER (WHERE page = last) AS complete
              FROM (SELECT *, max(page) OVER (PARTITION BY channel_id, fetched_at) AS last FROM history_pages) GROUP BY ALL),
cov AS (SELECT channel_id, fetched_at AS hi, coalesce((SELECT arg_max(mark, run_id) FROM run_log
                                                       WHERE created_at < make_timestamp(fetched_at * 1000000)), 0) AS lo
        FROM fetches WHERE complete),
seen AS (SELECT channel_id, member_id, ts, max(fetched_at) AS last_fetched_at FROM kept
         WHERE regexp_full_match(ts, '[0-9]+(\.[0-9]{1,6})?') GROUP BY ALL)
SELECT s.channel_id, member_id, ts, last_fetched_at, min(hi) AS missed_at
FROM seen s JOIN cov c ON c.channel_id = s.channel_id AND hi > last_fetched_at
     AND lo < TRY_CAST(ts AS DECIMAL(20,6)) AND TRY_CAST(ts AS DECIMAL(20,6)) <= hi
GROUP BY ALL
""")


# Reference SQL (DuckDB): every border between covered stretches starts a piece, pieces
# inside a stretch go, and neighbouring pieces are joined again.
REFETCH_WINDOWS_SQL = with_landed(r"""
, ends AS (SELECT CAST(max(fetched_at) + 1 AS DECIMAL(20,6)) AS e FROM history_pages),
span AS (SELECT id AS channel_id, CAST(greatest(coalesce(created, 0), 0) AS DECIMAL(20,6)) AS b, e
         FROM channels, ends WHERE id <> 'Unknown'),
fetches AS (SELECT channel_id, fetched_at,
                 bool_and(ok) AND NOT bool_or(coalesce(has_more, true)) FILTER (WHERE page = last) AS complete
          FROM (SELECT *, max(page) OVER (PARTITION BY channel_id, fetched_at) AS last FROM history_pages)
          GROUP BY ALL),
cov AS (SELECT channel_id, CAST(fetched_at + 1 AS DECIMAL(20,6)) AS hi,
               coalesce((SELECT arg_max(mark, run_id) FROM run_log
                         WHERE created_at < make_timestamp(fetched_at * 1000000)), 0)::DECIMAL(20,6) AS lo
        FROM fetches WHERE complete),
points AS (SELECT channel_id, b AS p FROM span UNION SELECT channel_id, e FROM span
           UNION SELECT s.channel_id, unnest([greatest(lo, b), least(hi, e)]) FROM cov c JOIN span s USING (channel_id)),
pieces AS (SELECT channel_id, p AS lo, lead(p) OVER (PARTITION BY channel_id ORDER BY p) AS hi FROM points),
gaps AS (SELECT p.* FROM pieces p JOIN span s USING (channel_id)
         WHERE p.hi IS NOT NULL AND p.lo >= s.b AND p.hi <= s.e
           AND NOT EXISTS (SELECT 1 FROM cov c WHERE c.channel_id = p.channel_id AND c.lo <= p.lo AND c.hi >= p.hi)),
marked AS (SELECT *, CASE WHEN lag(hi) OVER w = lo THEN 0 ELSE 1 END AS starts FROM gaps
           WINDOW w AS (PARTITION BY channel_id ORDER BY lo)),
grouped AS (SELECT *, sum(starts) OVER (PARTITION BY channel_id ORDER BY lo) AS g FROM marked)
SELECT channel_id, min(lo) AS oldest, max(hi) AS latest FROM grouped GROUP BY channel_id, g
""")
