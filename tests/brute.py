"""Plain-Python versions of the lake and feed rules, for checking the Spark jobs."""

from __future__ import annotations

import datetime as dt
import json

import pandas as pd

BLANK = b" \t\n\r\x0b\x0c"
FIELDS = ["message_id", "channel_name", "message_date", "message_text", "has_media", "image_path", "views", "forwards"]


def current_files(landed: pd.DataFrame) -> dict[str, tuple]:
    cur: dict[str, tuple] = {}
    for path, mod, content in landed[["path", "modified_at", "content"]].itertuples(index=False):
        if path not in cur or mod > cur[path][0]:
            cur[path] = (mod, bytes(content))
    return cur


def parse_file(content: bytes):
    """('ok', [objects]) or ('empty' | 'malformed', None)."""
    try:
        text = content.decode("utf-8")
    except UnicodeDecodeError:
        return "malformed", None
    if all(b in BLANK for b in content):
        return "empty", None
    if content.startswith(b"\xef\xbb\xbf"):
        return "malformed", None
    try:
        value = json.loads(text)
    except ValueError:
        return "malformed", None
    if isinstance(value, dict):
        return "ok", [value]
    if isinstance(value, list) and value and all(isinstance(v, dict) for v in value):
        return "ok", value
    return "malformed", None


def _int(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return None
    if isinstance(v, (int, float)):
        return int(v)
    try:
        return int(str(v))
    except ValueError:
        return None


def _instant(v):
    if v is None:
        return None
    t = dt.datetime.fromisoformat(v)
    return t.astimezone(dt.timezone.utc).replace(tzinfo=None)


def lake_records(landed: pd.DataFrame):
    """(records, quarantine) as lists of tuples, by the lake rules."""
    records, bad = [], []
    for path, (mod, content) in current_files(landed).items():
        if not path.endswith(".json"):
            continue
        status, objs = parse_file(content)
        if status != "ok":
            bad.append((path, mod, status))
            continue
        for o in objs:
            records.append(
                (
                    path,
                    _int(o.get("message_id")),
                    None if o.get("channel_name") is None else str(o.get("channel_name")),
                    _instant(o.get("message_date")),
                    o.get("message_text"),
                    o.get("has_media"),
                    o.get("image_path"),
                    _int(o.get("views")),
                    _int(o.get("forwards")),
                )
            )
    return records, bad
