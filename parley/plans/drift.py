"""What the incremental loads missed, compared with a full reload."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parley.operators.messages import MESSAGE_KEY, REACTION_KEY, occurrence_order
from parley.plans.landed_sql import with_landed
from parley.plans.loads import LOAD_CTES_SQL, RUN_WINDOWS_SQL, in_window, kept_run_items, run_windows


def incremental_drift(history_pages: DataFrame, channels: DataFrame, now: Decimal) -> DataFrame:
    """Messages of a full reload up to ``now`` that a replay of all fetch runs lacks, or holds with another text or fewer reactions.

    Both loads read the same items, the replay fewer of them. So one pass marks each
    item with whether its run loads it, and both versions of a message come out of one
    aggregation; nothing is joined by message.
    """
    windows = run_windows(history_pages)
    items = kept_run_items(history_pages, channels).join(windows, "fetched_at")
    items = items.where(in_window(F.col("ts"), F.lit(0).cast("decimal(20,6)"), F.lit(Decimal(now)).cast("decimal(20,6)")))
    items = items.withColumn("loaded", in_window(F.col("ts"), F.col("oldest"), F.col("latest")))

    latest = F.struct(occurrence_order().alias("order"), "text")
    texts = items.groupBy(*MESSAGE_KEY).agg(F.max(latest).alias("whole"), F.max(F.when(F.col("loaded"), latest)).alias("stored"))
    missing = F.col("stored").isNull()
    texts = texts.select(
        *MESSAGE_KEY, missing.alias("missing"), (~missing & ~F.col("whole.text").eqNullSafe(F.col("stored.text"))).alias("stale_text"), F.lit(0).alias("reactions")
    )
    given = items.select(*MESSAGE_KEY, "loaded", F.explode("reactions").alias("r"))
    given = given.select(*MESSAGE_KEY, "loaded", F.col("r.name").alias("name"), F.explode("r.users").alias("reactor_id"))
    unloaded = given.groupBy(*REACTION_KEY).agg(F.max("loaded").alias("loaded")).where(~F.col("loaded"))
    unloaded = unloaded.groupBy(*MESSAGE_KEY).agg(F.count("*").alias("reactions"))
    no = F.lit(False)
    both = texts.union(unloaded.select(*MESSAGE_KEY, no, no, "reactions"))
    drift = both.groupBy(*MESSAGE_KEY).agg(F.max("missing").alias("missing"), F.max("stale_text").alias("stale_text"), F.sum("reactions").alias("missing_reactions"))
    return drift.where(F.col("missing") | F.col("stale_text") | (F.col("missing_reactions") > 0))


# Reference SQL (DuckDB): both loads in full, joined by message.
INCREMENTAL_DRIFT_SQL = with_landed(LOAD_CTES_SQL + RUN_WINDOWS_SQL + r"""
, whole AS (SELECT *, row_number() OVER (PARTITION BY channel_id, member_id, ts ORDER BY fetched_at DESC, page DESC, position DESC) AS rn
            FROM readable WHERE v > 0 AND v <= (SELECT f + 1 FROM newest)),
part AS (SELECT r.*, row_number() OVER (PARTITION BY channel_id, member_id, ts ORDER BY r.fetched_at DESC, page DESC, position DESC) AS rn
         FROM readable r JOIN wins w ON w.fetched_at = r.fetched_at WHERE v > oldest AND v <= latest),
given AS (SELECT channel_id, member_id, ts, r.name AS name, unnest(r.users) AS reactor_id
          FROM (SELECT channel_id, member_id, ts, unnest(reactions) AS r FROM whole)),
held AS (SELECT channel_id, member_id, ts, r.name AS name, unnest(r.users) AS reactor_id
         FROM (SELECT channel_id, member_id, ts, unnest(reactions) AS r FROM part)),
lost AS (SELECT channel_id, member_id, ts, count(*) AS n FROM (SELECT * FROM given EXCEPT SELECT * FROM held) GROUP BY ALL),
both_sides AS (SELECT f.channel_id, f.member_id, f.ts, i.channel_id IS NULL AS missing,
                      i.channel_id IS NOT NULL AND f.text IS DISTINCT FROM i.text AS stale_text, coalesce(l.n, 0) AS missing_reactions
               FROM (SELECT * FROM whole WHERE rn = 1) f
               LEFT JOIN (SELECT * FROM part WHERE rn = 1) i
                 ON i.channel_id = f.channel_id AND i.ts = f.ts AND i.member_id IS NOT DISTINCT FROM f.member_id
               LEFT JOIN lost l ON l.channel_id = f.channel_id AND l.ts = f.ts AND l.member_id IS NOT DISTINCT FROM f.member_id)
SELECT * FROM both_sides WHERE missing OR stale_text OR missing_reactions > 0
""")
