"""Small landed pages built in tests. All names, ids and texts are made up for the tests."""

from __future__ import annotations

import itertools

from pyspark.sql import SparkSession

from parley import schemas

_ids = itertools.count(1)


def _request() -> str:
    return f"R{next(_ids):06d}"


def history_page(channel, fetched_at, messages, page=1, ok=True, has_more=False, error=None, request_id=None):
    """One history page; ``messages`` are (type, ts, user, text, reactions) tuples."""
    items = None if not ok else [
        {"type": t, "ts": ts, "user": u, "text": x,
         "reactions": None if r is None else [{"name": n, "users": us} for n, us in r]}
        for t, ts, u, x, r in messages
    ]
    return {
        "request_id": request_id or _request(), "fetched_at": fetched_at, "page": page, "ok": ok,
        "error": error, "channel_id": channel, "has_more": has_more if ok else None, "messages": items,
    }


def member(id, name, real_name=None, is_bot=False, is_deleted=False, email=None):
    return {"id": id, "name": name, "is_deleted": is_deleted, "real_name": real_name, "tz": "UTC",
            "profile": {"email": email, "image_512": None}, "is_admin": False, "is_owner": False,
            "is_primary_owner": False, "is_bot": is_bot}


def user_page(fetched_at, members, page=1, ok=True, request_id=None):
    return {"request_id": request_id or _request(), "fetched_at": fetched_at, "page": page, "ok": ok,
            "error": None if ok else "ratelimited", "members": members if ok else None}


def channel(id, name, members=(), created=1400000000, archived=False):
    return {"id": id, "name": name, "is_deleted": False, "created": created, "creator": None,
            "is_archived": archived, "is_general": False, "is_member": True, "members": list(members),
            "topic": {"value": None, "creator": None}, "purpose": {"value": None, "creator": None}}


def channel_page(fetched_at, channels, page=1, ok=True, request_id=None):
    return {"request_id": request_id or _request(), "fetched_at": fetched_at, "page": page, "ok": ok,
            "error": None if ok else "fatal", "channels": channels if ok else None}


def star_page(member_id, fetched_at, items, page=1, pages=1, ok=True):
    """Star items are (type, channel, (message type, ts, user) or None)."""
    return {"request_id": _request(), "fetched_at": fetched_at, "page": page, "ok": ok,
            "error": None if ok else "fatal", "member_id": member_id,
            "paging": {"count": len(items), "pages": pages} if ok else None,
            "items": [{"type": t, "channel": c,
                       "message": None if m is None else {"type": m[0], "ts": m[1], "user": m[2]}}
                      for t, c, m in items] if ok else None}


def frame(spark: SparkSession, table: str, rows: list[dict]):
    schema, _, _ = schemas.PAGE_TABLES[table]
    return spark.createDataFrame(rows, schema)
