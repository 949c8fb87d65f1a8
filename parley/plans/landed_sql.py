"""The base tables of a full load, stated in SQL (DuckDB dialect) for reference."""

from __future__ import annotations


# The same base tables in SQL (DuckDB dialect), over the landed tables
# registered as views under their own names. Query SQL elsewhere in the
# library extends these common table expressions; tests compare the jobs
# with it.
LANDED_SQL = r"""
WITH
hp_items AS (
  SELECT p.request_id, p.channel_id, p.fetched_at, p.page,
         unnest(p.messages) AS e, generate_subscripts(p.messages, 1) AS position
  FROM history_pages p WHERE p.ok
),
kept AS (
  SELECT request_id, channel_id, fetched_at, page, position,
         e.type AS type, e."user" AS member_id, e.ts AS ts, e.text AS text, e.reactions AS reactions,
         CASE WHEN regexp_full_match(e.ts, '[0-9]{1,12}(\.[0-9]{1,6})?')
              THEN CAST(split_part(e.ts, '.', 1) AS BIGINT) END AS secs
  FROM hp_items WHERE lower(e.type) = 'message'
),
msg_ranked AS (
  SELECT *, row_number() OVER (PARTITION BY channel_id, member_id, ts
                               ORDER BY fetched_at DESC, page DESC, position DESC, text DESC) AS rn
  FROM kept
),
msg AS (
  SELECT channel_id, member_id, ts, text,
         CAST(strftime(make_timestamp(secs * 1000000), '%Y%m%d') AS INTEGER) AS date_key, secs
  FROM msg_ranked WHERE rn = 1
),
rx AS (SELECT channel_id, member_id, ts, secs, unnest(reactions) AS r FROM kept),
rx_users AS (SELECT channel_id, member_id, ts, secs, r.name AS name, unnest(r.users) AS reactor_id FROM rx),
reactions AS (
  SELECT DISTINCT channel_id, member_id, ts, name, reactor_id,
         CAST(strftime(make_timestamp(secs * 1000000), '%Y%m%d') AS INTEGER) AS date_key
  FROM rx_users
),
up_el AS (
  SELECT p.request_id, p.fetched_at, p.page, unnest(p.members) AS e, generate_subscripts(p.members, 1) AS position
  FROM user_pages p WHERE p.ok
),
member_ranked AS (
  SELECT e.id AS id, e.name AS name, e.is_deleted AS is_deleted, e.real_name AS real_name,
         e.tz AS time_zone, e.profile.email AS email, e.profile.image_512 AS image_url,
         e.is_admin AS is_admin, e.is_owner AS is_owner, e.is_primary_owner AS is_primary_owner,
         e.is_bot AS is_bot,
         row_number() OVER (PARTITION BY e.id ORDER BY fetched_at DESC, page DESC, position DESC) AS rn
  FROM up_el WHERE e.id IS NOT NULL
),
members AS (
  SELECT id, name, is_deleted, real_name, time_zone, email, image_url, is_admin, is_owner,
         is_primary_owner, is_bot
  FROM member_ranked WHERE rn = 1 AND id <> 'Unknown'
  UNION ALL
  SELECT 'Unknown', 'Unknown', NULL, 'Unknown', 'Unknown', 'Unknown', 'Unknown', NULL, NULL, NULL, NULL
),
cp_el AS (
  SELECT p.request_id, p.fetched_at, p.page, unnest(p.channels) AS e, generate_subscripts(p.channels, 1) AS position
  FROM channel_pages p WHERE p.ok
),
channel_ranked AS (
  SELECT e.id AS id, e.name AS name, e.is_deleted AS is_deleted, e.created AS created,
         e.creator AS creator_id, e.is_archived AS is_archived, e.is_general AS is_general,
         e.is_member AS is_member, e.topic.value AS topic, e.topic.creator AS topic_creator_id,
         e.purpose.value AS purpose, e.purpose.creator AS purpose_creator_id,
         row_number() OVER (PARTITION BY e.id ORDER BY fetched_at DESC, page DESC, position DESC) AS rn
  FROM cp_el WHERE e.id IS NOT NULL
),
channels AS (
  SELECT id, name, is_deleted, created, creator_id, is_archived, is_general, is_member, topic,
         topic_creator_id, purpose, purpose_creator_id
  FROM channel_ranked WHERE rn = 1 AND id <> 'Unknown'
  UNION ALL
  SELECT 'Unknown', 'Unknown', NULL, 0, 'Unknown', NULL, NULL, NULL, 'Unknown', 'Unknown', 'Unknown', 'Unknown'
),
cp_latest AS (
  SELECT DISTINCT ON (request_id) * FROM channel_pages
  WHERE ok AND fetched_at = (SELECT max(fetched_at) FROM channel_pages WHERE ok)
),
cp_latest_el AS (SELECT unnest(channels) AS e FROM cp_latest),
channel_members AS (SELECT unnest(e.members) AS member_id, e.id AS channel_id FROM cp_latest_el),
ug_latest AS (
  SELECT DISTINCT ON (request_id) * FROM usergroup_pages
  WHERE ok AND fetched_at = (SELECT max(fetched_at) FROM usergroup_pages WHERE ok)
),
ug_el AS (SELECT unnest(usergroups) AS e FROM ug_latest),
user_groups AS (SELECT e.id AS id, e.name AS name, e.description AS description, e.handle AS handle FROM ug_el),
group_members AS (SELECT unnest(e.users) AS member_id, e.id AS group_id FROM ug_el),
group_channels AS (SELECT unnest(e.prefs.channels) AS channel_id, e.id AS group_id FROM ug_el),
fact AS (
  SELECT m.channel_id AS source_channel_id, m.member_id AS source_member_id, m.ts,
         coalesce(mb.id, 'Unknown') AS member_id, coalesce(c.id, 'Unknown') AS channel_id, m.text,
         make_timestamp(m.secs * 1000000) AS ts_utc, m.date_key, CAST(m.secs % 86400 AS INTEGER) AS time_key
  FROM msg m LEFT JOIN members mb ON m.member_id = mb.id LEFT JOIN channels c ON m.channel_id = c.id
)
"""


def with_landed(select: str) -> str:
    """A query over the landed tables: the common base tables, then ``select``."""
    return LANDED_SQL + select
