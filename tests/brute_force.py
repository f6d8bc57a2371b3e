"""The lake's per-line rules written out in plain Python, row by row, to check the
Spark jobs against on small tables."""

from __future__ import annotations

import collections
import datetime as dt
import json
import re

TAG = re.compile(r"#_*[0-9A-Za-z][0-9A-Za-z_]*[0-9A-Za-z]")
MAX_MS = 253402300799999
_DECODER = json.JSONDecoder()


def first_object(value):
    if value is None:
        return None
    text = value.lstrip(" \t\n\r")
    try:
        obj, _ = _DECODER.raw_decode(text)
    except ValueError:
        return None
    return obj if isinstance(obj, dict) else None


def timestamp_text(obj):
    if obj is None:
        return None
    t = obj.get("timestamp_ms")
    if isinstance(t, bool):
        return None
    if isinstance(t, str):
        return t
    if isinstance(t, int):
        return str(t)
    return None


def valid_ms(text):
    if text is None or not re.fullmatch(r"[0-9]+", text):
        return None
    v = int(text)
    return v if v <= MAX_MS else None


def post_text(obj, default=""):
    if obj is None:
        return default
    ext = obj.get("extended_tweet")
    if isinstance(ext, dict) and isinstance(ext.get("full_text"), str):
        return ext["full_text"]
    t = obj.get("text")
    return t if isinstance(t, str) else default


def location(obj):
    if obj is None:
        return ""
    user = obj.get("user")
    if isinstance(user, dict) and isinstance(user.get("location"), str):
        return user["location"]
    return ""


def ms_date(ms):
    return dt.date(1970, 1, 1) + dt.timedelta(days=ms // 86_400_000)


def silver_row(value):
    obj = first_object(value)
    ts = timestamp_text(obj)
    ms = valid_ms(ts)
    text = post_text(obj)
    return (ts, ms_date(ms) if ms is not None else None, text, location(obj), ",".join(TAG.findall(text)))


def only_objects(value):
    """True when the text is one or more complete JSON objects, white space between."""
    rest = value.strip(" \t\n\r")
    if not rest:
        return False
    while rest:
        if rest[0] != "{":
            return False
        try:
            _, end = _DECODER.raw_decode(rest)
        except ValueError:
            return False
        rest = rest[end:].lstrip(" \t\n\r")
    return True


def line_status(value):
    if value is None:
        return "null"
    obj = first_object(value)
    if obj is None or not only_objects(value):
        return "not_json"
    if all(obj.get(k) is None for k in ("text", "extended_tweet", "timestamp_ms")):
        return "not_post"
    if valid_ms(timestamp_text(obj)) is None:
        return "bad_time"
    return "ok"


def clock(batch_key):
    return int(batch_key[::-1])


def replay(rows, delay_ms=300_000, size_ms=300_000):
    """Landed batches replayed in clock order through a watermark, one at a time."""
    batches = collections.defaultdict(list)
    for value, ingest_date, batch_key in rows:
        obj = first_object(value)
        ms = valid_ms(timestamp_text(obj))
        if ms is None:
            continue
        for tag in TAG.findall(post_text(obj)):
            batches[clock(batch_key)].append((ingest_date, ms, tag))
    seen, kept, audit = None, collections.Counter(), {}
    for c in sorted(batches):
        mark = None if seen is None else seen - delay_ms
        for ingest_date, ms, tag in batches[c]:
            a = audit.setdefault(ingest_date, [0, 0, None])
            a[0] += 1
            start = ms - ms % size_ms
            if mark is not None and start + size_ms <= mark:
                a[1] += 1
                a[2] = mark - ms if a[2] is None else max(a[2], mark - ms)
            else:
                kept[(start, tag)] += 1
        batch_max = max(ms for _, ms, _ in batches[c])
        seen = batch_max if seen is None else max(seen, batch_max)
    if seen is None:
        return [], []
    final = seen - delay_ms
    epoch = dt.datetime(1970, 1, 1)
    gold = [
        (epoch + dt.timedelta(milliseconds=s), epoch + dt.timedelta(milliseconds=s + size_ms), tag, n)
        for (s, tag), n in kept.items()
        if s + size_ms <= final
    ]
    return gold, [(d, *a) for d, a in audit.items()]


def late_tags(rows, delay_ms=300_000, size_ms=300_000):
    """Per tag: timed occurrences and those dropped when batches are replayed in order."""
    batches = collections.defaultdict(list)
    for value, _, batch_key in rows:
        obj = first_object(value)
        ms = valid_ms(timestamp_text(obj))
        if ms is None:
            continue
        for tag in TAG.findall(post_text(obj)):
            batches[clock(batch_key)].append((ms, tag))
    seen, out = None, {}
    for c in sorted(batches):
        mark = None if seen is None else seen - delay_ms
        for ms, tag in batches[c]:
            a = out.setdefault(tag, [0, 0])
            a[0] += 1
            a[1] += mark is not None and ms - ms % size_ms + size_ms <= mark
        top = max(ms for ms, _ in batches[c])
        seen = top if seen is None else max(seen, top)
    return [(tag, n, d, round(d / n, 9)) for tag, (n, d) in out.items()]


def closed_gold(rows, delay_ms=300_000, size_ms=300_000):
    """Window counts from bronze rows all arriving at once, closed windows only."""
    counts, latest = collections.Counter(), None
    for value, _, _ in rows:
        obj = first_object(value)
        ms = valid_ms(timestamp_text(obj))
        tags = TAG.findall(post_text(obj))
        if ms is None or not tags:
            continue
        latest = ms if latest is None else max(latest, ms)
        for tag in tags:
            counts[(ms - ms % size_ms, tag)] += 1
    if latest is None:
        return []
    epoch = dt.datetime(1970, 1, 1)
    return [
        (epoch + dt.timedelta(milliseconds=s), epoch + dt.timedelta(milliseconds=s + size_ms), tag, n, "5m")
        for (s, tag), n in counts.items()
        if s + size_ms <= latest - delay_ms
    ]


def top_peaks(gold_rows, k=10):
    peaks = {}
    for _, _, tag, n, _ in gold_rows:
        peaks[tag] = max(peaks.get(tag, 0), n)
    ranked = sorted(peaks.items(), key=lambda kv: (-kv[1], kv[0].encode()))
    return ranked[:k]


def keyword_match(text, terms):
    if text is None:
        return False
    tokens = {w.lower() for w in re.findall(r"[^\W]+", text)}
    tags = {t.lower() for t in TAG.findall(text)}
    return any(all((w in tags) if w.startswith("#") else (w in tokens) for w in words) for words in terms)


def parse_terms(keywords):
    return [term.lower().split() for term in keywords.split(",") if term.split()]
