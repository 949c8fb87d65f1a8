"""Storage rules of the warehouse tables, checked as data.

Each check returns (valid rows, violations). A violation row names the
offending row and one reason; a row breaking several rules gives several
violation rows, and valid rows pass on unchanged.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parley.functions.epoch import is_readable_ts
from parley.operators.flatten import channel_elements, member_elements
from parley.operators.messages import MESSAGE_KEY, REACTION_KEY
from parley.plans.landed_sql import with_landed
from parley.sources.pages import usable_distinct

# Longest values the reference tables store: text columns of the entity
# tables, and the key columns of the message and reaction facts.
ENTITY_TEXT_LIMIT = 255
MESSAGE_TS_LIMIT = 60
MESSAGE_ID_LIMIT = 40
REACTION_LIMIT = 50


def _too_long(c: Column, limit: int) -> Column:
    return F.coalesce(F.char_length(c) > F.lit(limit), F.lit(False))


def _violations(df: DataFrame, rules: list[tuple[Column, str]]) -> Column:
    """Array of the reasons a row breaks, in rule order."""
    reasons = F.array(*[F.when(cond, F.lit(reason)) for cond, reason in rules])
    return F.filter(reasons, lambda r: r.isNotNull())


def _split(df: DataFrame, rules: list[tuple[Column, str]], ident: list[str]) -> tuple[DataFrame, DataFrame]:
    marked = df.withColumn("_reasons", _violations(df, rules))
    valid = marked.filter(F.size("_reasons") == 0).drop("_reasons")
    rejects = marked.select(*ident, F.explode("_reasons").alias("reason"))
    return valid, rejects


def conform_messages(messages: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Message rows against the fact's limits: key lengths and a readable ts."""
    rules = [
        (_too_long(F.col("ts"), MESSAGE_TS_LIMIT), "ts_too_long"),
        (_too_long(F.col("member_id"), MESSAGE_ID_LIMIT), "member_id_too_long"),
        (_too_long(F.col("channel_id"), MESSAGE_ID_LIMIT), "channel_id_too_long"),
        (~is_readable_ts("ts"), "ts_unreadable"),
    ]
    return _split(messages, rules, MESSAGE_KEY)


def conform_reactions(reactions: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Reaction rows against the fact's limits: name and reactor id length, reactor present."""
    rules = [
        (_too_long(F.col("name"), REACTION_LIMIT), "name_too_long"),
        (_too_long(F.col("reactor_id"), REACTION_LIMIT), "reactor_id_too_long"),
        (F.col("reactor_id").isNull(), "reactor_id_null"),
    ]
    return _split(reactions, rules, REACTION_KEY)


def _repeated_ids(elements: DataFrame) -> DataFrame:
    """(fetched_at, id) pairs listed more than once within one fetch run."""
    return (
        elements.filter(F.col("id").isNotNull())
        .groupBy("fetched_at", "id")
        .agg(F.count(F.lit(1)).alias("_n"))
        .filter(F.col("_n") > 1)
        .select("fetched_at", "id", F.lit(True).alias("_repeated"))
    )


def _conform_elements(elements: DataFrame, text_cols: list[str]) -> tuple[DataFrame, DataFrame]:
    flagged = elements.join(_repeated_ids(elements), ["fetched_at", "id"], "left")
    long_text = None
    for c in text_cols:
        cond = _too_long(F.col(c), ENTITY_TEXT_LIMIT)
        long_text = cond if long_text is None else long_text | cond
    rules = [
        (F.col("id").isNull(), "id_null"),
        (F.coalesce(F.col("_repeated"), F.lit(False)), "id_repeated"),
        (long_text, "too_long"),
    ]
    valid, rejects = _split(flagged, rules, ["request_id", "position", "id"])
    return valid.drop("_repeated"), rejects.select("request_id", F.col("position").cast("int"), "id", "reason")


def conform_members(user_pages: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Member list elements of usable pages against the member table's rules."""
    elements = member_elements(usable_distinct(user_pages))
    return _conform_elements(elements, ["name", "real_name", "time_zone", "email", "image_url"])


def conform_channels(channel_pages: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Channel list elements of usable pages against the channel table's rules."""
    elements = channel_elements(usable_distinct(channel_pages))
    return _conform_elements(
        elements,
        ["name", "creator_id", "topic", "topic_creator_id", "purpose", "purpose_creator_id"],
    )


# Reference SQL (DuckDB) of the checks, over the landed tables.

CONFORM_MESSAGES_SQL = with_landed(r"""
SELECT channel_id, member_id, ts, 'ts_too_long' AS reason FROM msg WHERE length(ts) > 60
UNION ALL SELECT channel_id, member_id, ts, 'member_id_too_long' FROM msg WHERE length(member_id) > 40
UNION ALL SELECT channel_id, member_id, ts, 'channel_id_too_long' FROM msg WHERE length(channel_id) > 40
UNION ALL SELECT channel_id, member_id, ts, 'ts_unreadable' FROM msg
  WHERE ts IS NULL OR NOT regexp_full_match(ts, '[0-9]+(\.[0-9]{1,6})?')
""")

CONFORM_REACTIONS_SQL = with_landed(r"""
SELECT channel_id, member_id, ts, name, reactor_id, 'name_too_long' AS reason FROM reactions WHERE length(name) > 50
UNION ALL SELECT channel_id, member_id, ts, name, reactor_id, 'reactor_id_too_long' FROM reactions
  WHERE length(reactor_id) > 50
UNION ALL SELECT channel_id, member_id, ts, name, reactor_id, 'reactor_id_null' FROM reactions WHERE reactor_id IS NULL
""")


def _conform_elements_sql(table: str, payload: str, long_text: str) -> str:
    return r"""
WITH el AS (
  SELECT p.request_id, p.fetched_at, unnest(p.{payload}) AS e, generate_subscripts(p.{payload}, 1) AS position
  FROM (SELECT DISTINCT ON (request_id) * FROM {table} WHERE ok) p),
rep AS (SELECT fetched_at, e.id AS id FROM el WHERE e.id IS NOT NULL GROUP BY ALL HAVING count(*) > 1)
SELECT request_id, CAST(position AS INTEGER) AS position, e.id AS id, 'id_null' AS reason FROM el WHERE e.id IS NULL
UNION ALL
SELECT request_id, CAST(position AS INTEGER), e.id, 'id_repeated' FROM el
  WHERE EXISTS (SELECT 1 FROM rep WHERE rep.fetched_at = el.fetched_at AND rep.id = el.e.id)
UNION ALL
SELECT request_id, CAST(position AS INTEGER), e.id, 'too_long' FROM el WHERE {long_text}
""".format(table=table, payload=payload, long_text=long_text)


CONFORM_MEMBERS_SQL = _conform_elements_sql(
    "user_pages",
    "members",
    "coalesce(length(e.name) > 255 OR length(e.real_name) > 255 OR length(e.tz) > 255"
    " OR length(e.profile.email) > 255 OR length(e.profile.image_512) > 255, false)",
)

CONFORM_CHANNELS_SQL = _conform_elements_sql(
    "channel_pages",
    "channels",
    "coalesce(length(e.name) > 255 OR length(e.creator) > 255 OR length(e.topic.value) > 255"
    " OR length(e.topic.creator) > 255 OR length(e.purpose.value) > 255 OR length(e.purpose.creator) > 255, false)",
)
