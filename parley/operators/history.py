"""What the type-1 tables overwrite: edits, member history, membership changes,
late arrivals and references to ids that no list contains.

Every landed fetch is a snapshot, so history is recovered by comparing
consecutive snapshots per key. Windows here are partitioned by one entity
(a message, a member) and run over its distinct snapshots, whose number is
bounded by the number of fetch runs, not by data volume.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from parley.functions.epoch import epoch_seconds
from parley.operators.entities import UNKNOWN
from parley.operators.flatten import channel_elements, member_elements
from parley.operators.messages import MESSAGE_KEY, join_on_key
from parley.operators.numbering import number_in_order
from parley.plans.landed_sql import with_landed
from parley.session import materialize
from parley.sources.pages import usable


def message_edits(items: DataFrame) -> DataFrame:
    """Every distinct text of messages that had more than one, numbered by first appearance.

    NULL is a text value here. Occurrences collapse to one row per (message,
    text) with its first occurrence, combined map-side. Versions come from a
    distributed rank over all these rows: a text's version is its global position
    minus the least position of its message, so no task holds a whole message,
    however many texts it had (the NULL-author, NULL-ts items of a channel share one).
    """
    first = F.min(F.struct("fetched_at", "page", "position"))
    texts = items.groupBy(*MESSAGE_KEY, "text").agg(first.alias("_first"))
    counts = texts.groupBy(*MESSAGE_KEY).agg(F.count(F.lit(1)).alias("_n")).filter(F.col("_n") > 1)
    kept = materialize(join_on_key(texts, counts, MESSAGE_KEY))
    # (key, _first) is unique: two texts of one key cannot first occur at the same item.
    numbered = number_in_order(kept.select(*MESSAGE_KEY, "_first"), [*MESSAGE_KEY, "_first"], F.lit(0))
    starts = numbered.groupBy(*MESSAGE_KEY).agg(F.min("message_id").alias("_start"))
    ranked = join_on_key(numbered, starts, MESSAGE_KEY).select(
        *MESSAGE_KEY, "_first", (F.col("message_id") - F.col("_start") + 1).cast("int").alias("version")
    )
    return join_on_key(kept, ranked, [*MESSAGE_KEY, "_first"]).select(
        *MESSAGE_KEY, "version", "text", F.col("_first.fetched_at").alias("first_fetched_at")
    )


# Member attributes whose change opens a new period.
TRACKED_MEMBER_COLUMNS = ["name", "real_name", "is_deleted", "is_admin", "is_bot", "email"]


def member_changes(user_pages: DataFrame) -> DataFrame:
    """Type-2 member history: one row per period in which the tracked attributes stayed equal."""
    elements = member_elements(usable(user_pages)).filter(F.col("id").isNotNull())
    snapshots = elements.groupBy("id", "fetched_at").agg(
        F.max_by(F.struct(*TRACKED_MEMBER_COLUMNS), F.struct("page", "position")).alias("v")
    )
    by_run = Window.partitionBy("id").orderBy("fetched_at")
    starts = snapshots.withColumn("_prev", F.lag("v").over(by_run)).filter(
        F.col("_prev").isNull() | ~F.col("v").eqNullSafe(F.col("_prev"))
    )
    periods = Window.partitionBy("id").orderBy("fetched_at")
    return starts.select(
        "id",
        F.col("fetched_at").alias("valid_from"),
        F.lead("fetched_at").over(periods).alias("valid_to"),
        "v.*",
    ).select(
        "id",
        "valid_from",
        "valid_to",
        F.col("valid_to").isNull().alias("is_current"),
        *TRACKED_MEMBER_COLUMNS,
    )


def channel_membership_changes(channel_pages: DataFrame) -> DataFrame:
    """Joins and leaves between consecutive channel list snapshots, per channel listed in both.

    Snapshots are numbered over the distinct fetch runs (one row per run), and
    each snapshot's member sets are re-keyed onto the next run, so the
    comparison is a pair of anti joins rather than a full outer join.
    """
    pages = usable(channel_pages)
    elements = channel_elements(pages, with_members=True).filter(F.col("id").isNotNull())
    runs = pages.select("fetched_at").distinct()
    order = Window.orderBy("fetched_at")
    next_run = runs.select(
        F.col("fetched_at").alias("_prev_run"), F.lead("fetched_at").over(order).alias("fetched_at")
    ).filter(F.col("fetched_at").isNotNull())
    listed = elements.select("fetched_at", F.col("id").alias("channel_id")).distinct()
    members = elements.select(
        "fetched_at", F.col("id").alias("channel_id"), F.explode("members").alias("member_id")
    ).filter(F.col("member_id").isNotNull()).distinct()

    def onto_next(df: DataFrame) -> DataFrame:
        return df.withColumnRenamed("fetched_at", "_prev_run").join(next_run, "_prev_run").drop("_prev_run")

    in_both = listed.join(onto_next(listed), ["fetched_at", "channel_id"], "left_semi")
    before = onto_next(members).join(in_both, ["fetched_at", "channel_id"], "left_semi")
    after = members.join(in_both, ["fetched_at", "channel_id"], "left_semi")
    keys = ["fetched_at", "channel_id", "member_id"]
    joined = after.join(before, keys, "left_anti").withColumn("change", F.lit("joined"))
    left = before.join(after, keys, "left_anti").withColumn("change", F.lit("left"))
    return joined.unionByName(left)


def late_messages(items: DataFrame, history_pages: DataFrame) -> DataFrame:
    """Messages first seen in a later fetch than one that could have returned them.

    A message is late if the run before the one that brought it already started after
    it was written, so one comparison settles all messages in time. Only for late ones the
    missed runs are counted, inside an array of the channel's runs, without expanding rows.
    """
    first_seen = (
        items.filter(epoch_seconds("ts").isNotNull())
        .groupBy(*MESSAGE_KEY)
        .agg(F.min("fetched_at").alias("first_fetched_at"))
        .withColumn("_secs", epoch_seconds("ts"))
    )
    fetches = usable(history_pages).select("channel_id", F.col("fetched_at").alias("first_fetched_at")).distinct()
    previous = F.lag("first_fetched_at").over(Window.partitionBy("channel_id").orderBy("first_fetched_at"))
    late = first_seen.join(fetches.withColumn("_previous", previous), ["channel_id", "first_fetched_at"]).filter(F.col("_previous") >= F.col("_secs"))
    runs = fetches.groupBy("channel_id").agg(F.collect_list("first_fetched_at").alias("_runs"))
    missed = F.size(
        F.filter(
            "_runs",
            lambda f: (f >= F.col("_secs")) & (f < F.col("first_fetched_at")),
        )
    )
    return (
        late.join(runs, "channel_id")
        .withColumn("missed_fetches", missed.cast("bigint"))
        .select(
            *MESSAGE_KEY,
            "first_fetched_at",
            "missed_fetches",
            (F.col("first_fetched_at") - F.col("_secs")).alias("delay_seconds"),
        )
    )


def orphan_references(
    messages: DataFrame, reactions: DataFrame, members: DataFrame, channels: DataFrame
) -> DataFrame:
    """Ids used by messages and reactions that no member or channel list contains, with use counts.

    Uses are counted per id first, so only one row per distinct id meets the
    anti join against the known ids.
    """
    def known(dim: DataFrame) -> DataFrame:
        return dim.filter(F.col("id") != UNKNOWN).select("id")

    def unknown_uses(df: DataFrame, col: str, dim: DataFrame, kind: str) -> DataFrame:
        counts = (
            df.filter(F.col(col).isNotNull())
            .groupBy(F.col(col).alias("id"))
            .agg(F.count(F.lit(1)).alias("uses"))
        )
        return counts.join(known(dim), "id", "left_anti").select(F.lit(kind).alias("kind"), "id", "uses")

    return (
        unknown_uses(messages, "member_id", members, "message_author")
        .unionByName(unknown_uses(messages, "channel_id", channels, "message_channel"))
        .unionByName(unknown_uses(reactions, "reactor_id", members, "reactor"))
    )


# Reference SQL (DuckDB) of the history reports, over the landed tables.

MESSAGE_EDITS_SQL = with_landed(r"""
, occ AS (SELECT channel_id, member_id, ts, text, fetched_at, page, position,
                 row_number() OVER (PARTITION BY channel_id, member_id, ts, text
                                    ORDER BY fetched_at, page, position) AS rn
          FROM kept),
firsts AS (SELECT * FROM occ WHERE rn = 1),
multi AS (SELECT channel_id, member_id, ts FROM firsts GROUP BY ALL HAVING count(*) > 1)
SELECT f.channel_id, f.member_id, f.ts,
       CAST(row_number() OVER (PARTITION BY f.channel_id, f.member_id, f.ts
                               ORDER BY f.fetched_at, f.page, f.position) AS INTEGER) AS version,
       f.text, f.fetched_at AS first_fetched_at
FROM firsts f JOIN multi m ON m.channel_id = f.channel_id
  AND m.member_id IS NOT DISTINCT FROM f.member_id AND m.ts IS NOT DISTINCT FROM f.ts
""")

MEMBER_CHANGES_SQL = with_landed(r"""
, snap AS (SELECT e.id AS id, fetched_at, e.name AS name, e.real_name AS real_name,
                  e.is_deleted AS is_deleted, e.is_admin AS is_admin, e.is_bot AS is_bot,
                  e.profile.email AS email,
                  row_number() OVER (PARTITION BY e.id, fetched_at ORDER BY page DESC, position DESC) AS rn
           FROM up_el WHERE e.id IS NOT NULL),
s AS (SELECT * FROM snap WHERE rn = 1),
ch AS (SELECT *, lag(ROW(name, real_name, is_deleted, is_admin, is_bot, email))
                   OVER (PARTITION BY id ORDER BY fetched_at) AS prev FROM s),
starts AS (SELECT * FROM ch
           WHERE prev IS NULL OR prev IS DISTINCT FROM ROW(name, real_name, is_deleted, is_admin, is_bot, email)),
periods AS (SELECT *, lead(fetched_at) OVER (PARTITION BY id ORDER BY fetched_at) AS valid_to FROM starts)
SELECT id, fetched_at AS valid_from, valid_to, valid_to IS NULL AS is_current,
       name, real_name, is_deleted, is_admin, is_bot, email
FROM periods
""")

CHANNEL_MEMBERSHIP_CHANGES_SQL = r"""
WITH pages AS (SELECT DISTINCT ON (request_id) * FROM channel_pages WHERE ok),
el AS (SELECT fetched_at, unnest(channels) AS e FROM pages),
runs AS (SELECT fetched_at, lag(fetched_at) OVER (ORDER BY fetched_at) AS prev
         FROM (SELECT DISTINCT fetched_at FROM pages)),
listed AS (SELECT DISTINCT fetched_at, e.id AS channel_id FROM el WHERE e.id IS NOT NULL),
mem AS (SELECT DISTINCT fetched_at, channel_id, member_id FROM (
          SELECT fetched_at, e.id AS channel_id, unnest(e.members) AS member_id FROM el WHERE e.id IS NOT NULL)
        WHERE member_id IS NOT NULL),
pairs AS (SELECT r.fetched_at, r.prev, l.channel_id FROM runs r
          JOIN listed l ON l.fetched_at = r.fetched_at
          JOIN listed l2 ON l2.fetched_at = r.prev AND l2.channel_id = l.channel_id)
SELECT p.fetched_at, p.channel_id, a.member_id, 'joined' AS change
FROM pairs p JOIN mem a ON a.fetched_at = p.fetched_at AND a.channel_id = p.channel_id
WHERE NOT EXISTS (SELECT 1 FROM mem b WHERE b.fetched_at = p.prev AND b.channel_id = p.channel_id
                  AND b.member_id = a.member_id)
UNION ALL
SELECT p.fetched_at, p.channel_id, b.member_id, 'left'
FROM pairs p JOIN mem b ON b.fetched_at = p.prev AND b.channel_id = p.channel_id
WHERE NOT EXISTS (SELECT 1 FROM mem a WHERE a.fetched_at = p.fetched_at AND a.channel_id = p.channel_id
                  AND a.member_id = b.member_id)
"""

LATE_MESSAGES_SQL = with_landed(r"""
, firsts AS (SELECT channel_id, member_id, ts, min(fetched_at) AS first_fetched_at, any_value(secs) AS secs
             FROM kept WHERE secs IS NOT NULL GROUP BY channel_id, member_id, ts),
runs AS (SELECT DISTINCT channel_id, fetched_at FROM history_pages WHERE ok)
SELECT f.channel_id, f.member_id, f.ts, f.first_fetched_at, count(*) AS missed_fetches,
       f.first_fetched_at - f.secs AS delay_seconds
FROM firsts f JOIN runs r ON r.channel_id = f.channel_id AND r.fetched_at < f.first_fetched_at
  AND r.fetched_at >= f.secs
GROUP BY ALL
""")

ORPHAN_REFERENCES_SQL = with_landed(r"""
SELECT 'message_author' AS kind, member_id AS id, count(*) AS uses FROM msg
WHERE member_id IS NOT NULL AND member_id NOT IN (SELECT id FROM members WHERE id <> 'Unknown') GROUP BY ALL
UNION ALL
SELECT 'message_channel', channel_id, count(*) FROM msg
WHERE channel_id IS NOT NULL AND channel_id NOT IN (SELECT id FROM channels WHERE id <> 'Unknown') GROUP BY ALL
UNION ALL
SELECT 'reactor', reactor_id, count(*) FROM reactions
WHERE reactor_id IS NOT NULL AND reactor_id NOT IN (SELECT id FROM members WHERE id <> 'Unknown') GROUP BY ALL
""")
