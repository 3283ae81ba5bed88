"""Plain-Python versions of the jobs' rules, row by row, used as test oracles.

They read the raw Parquet files with pyarrow and follow each rule literally,
with no Spark, so the Spark jobs can be compared against them on small tables.
"""

from __future__ import annotations

import datetime as dt
import json
import re
from collections import defaultdict
from urllib.parse import unquote_to_bytes

import pyarrow.parquet as pq

# Unicode White_Space, the 25 code points in code point order.
WS = (
    "\u0009\u000a\u000b\u000c\u000d\u0020\u0085\u00a0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)
BAD_PAIR = re.compile(r"%(?![0-9A-Fa-f]{2})|;")
HOUR = dt.timedelta(hours=1)
DAY = dt.timedelta(days=1)


def rows(base: str, name: str) -> list[dict]:
    return pq.read_table(f"{base}/{name}.parquet").to_pylist()


def distinct_by(rs: list[dict], col: str) -> list[dict]:
    seen = {}
    for r in rs:
        seen.setdefault(r[col], r)
    return list(seen.values())


def strip(s: str) -> str:
    return s.strip(WS)


def lower(s: str) -> str:
    return "".join("i" if c == "İ" else c.lower() for c in s)


def key_of(q: str) -> str:
    return "airesp:" + lower(q)


def decode(s: str) -> str:
    return unquote_to_bytes(s.replace("+", " ")).decode("utf-8", errors="replace")


def parse_pairs(form: str, skip_bad: bool):
    out = []
    for p in form.split("&"):
        if BAD_PAIR.search(p):
            if skip_bad:
                continue
            return None
        name, eq, value = p.partition("=")
        out.append((decode(name), decode(value) if eq else ""))
    return out


def first(pairs, name, default=""):
    for k, v in pairs:
        if k == name:
            return v
    return default


def utterances(base: str) -> list[dict]:
    out = []
    for h in distinct_by([r for r in rows(base, "speech_hooks") if r["path"] == "/speech-result"], "hook_id"):
        pairs = parse_pairs(h["body"] or "", skip_bad=False)
        if pairs is None:
            out.append(dict(request_id=h["hook_id"], ts=h["received_at"], caller=None, host=h["host"], text=None, error="bad_request"))
        else:
            out.append(
                dict(
                    request_id=h["hook_id"], ts=h["received_at"], caller=first(pairs, "From"), host=h["host"],
                    text=strip(first(pairs, "SpeechResult")), error=None,
                )
            )
    return out


def phrases(base: str) -> list[str]:
    return [r["phrase"] for r in rows(base, "hangup_phrases") if r["phrase"] is not None]


def turns(base: str) -> list[dict]:
    ph = phrases(base)
    out = []
    for u in utterances(base):
        if u["error"] is None:
            low = lower(u["text"] or "")
            u = dict(u, action="hangup" if any(p in low for p in ph) else "answer")
            out.append(u)
    return out


def requests(base: str) -> list[dict]:
    out = []
    for f in distinct_by(rows(base, "audio_fetches"), "fetch_id"):
        url = f["url"]
        q = url.split("?", 1)[1] if "?" in url else ""
        q = q.split("#", 1)[0]
        pairs = parse_pairs(q, skip_bad=True)
        question = strip(first(pairs, "question"))
        out.append(
            dict(
                request_id=f["fetch_id"], ts=f["fetched_at"], question=question,
                cache_key=key_of(question) if question else None,
                error="missing_question" if not question else None,
            )
        )
    return out


# ---- SSE -----------------------------------------------------------------

def _reject_constant(name):
    raise ValueError(name)


def chunk_text(payload: str):
    try:
        v = json.loads(payload, parse_constant=_reject_constant)
    except (ValueError, RecursionError):
        return None
    if not isinstance(v, dict):
        return None
    t = v.get("text")
    if not isinstance(t, str):
        return None
    t = strip(t)
    return t or None


def scan_body(body: str):
    """(chunks [(pos, text)], data_lines, long_line, lost_data_lines)."""
    lines = body.split("\n")
    if body.endswith("\n"):
        lines = lines[:-1]
    long_line = 0
    for i, l in enumerate(lines):
        if len(l.encode("utf-8")) >= 65536:
            long_line = i + 1
            break
    scanned = lines if long_line == 0 else lines[: long_line - 1]
    chunks, data = [], 0
    for i, l in enumerate(scanned):
        if l.endswith("\r"):
            l = l[:-1]
        if not l.startswith("data: "):
            continue
        data += 1
        t = chunk_text(strip(l[6:]))
        if t is not None:
            chunks.append((i + 1, t))
    lost = sum(1 for l in lines[long_line:] if l.startswith("data: ")) if long_line else 0
    return chunks, data, long_line, lost


def answer_of(body) -> str:
    if body is None:
        return ""
    return " ".join(t for _, t in scan_body(body)[0])


# ---- TTL and store -------------------------------------------------------

def ttl_dedup(reqs: list[dict], ttl: dt.timedelta) -> dict[int, tuple[str, int]]:
    by_key = defaultdict(list)
    for r in reqs:
        if r["cache_key"] is not None:
            by_key[r["cache_key"]].append(r)
    out = {}
    for rs in by_key.values():
        rs.sort(key=lambda r: (r["ts"], r["request_id"]))
        fill = None
        for r in rs:
            if fill is not None and fill["ts"] <= r["ts"] < fill["ts"] + ttl:
                out[r["request_id"]] = ("hit", fill["request_id"])
            else:
                fill = r
                out[r["request_id"]] = ("fill", r["request_id"])
    return out


def write_order(w):
    src = w["source_request_id"]
    return (w["written_at"], src is not None, src if src is not None else 0)


def latest_write(writes: list[dict], t):
    best = None
    for w in writes:
        if w["written_at"] <= t and (best is None or write_order(w) > write_order(best)):
            best = w
    return best


def store_by_key(base: str) -> dict[str, list[dict]]:
    by = defaultdict(list)
    for w in rows(base, "response_store"):
        by[w["cache_key"]].append(w)
    return by


def lookup(base: str) -> dict[int, tuple]:
    store = store_by_key(base)
    out = {}
    for r in requests(base):
        if r["cache_key"] is None:
            continue
        w = latest_write(store.get(r["cache_key"], []), r["ts"])
        if w is not None and len(w["audio"]) > 0 and r["ts"] < w["expires_at"]:
            out[r["request_id"]] = (True, w["source_request_id"], len(w["audio"]))
        else:
            out[r["request_id"]] = (False, None, None)
    return out


def replay(base: str) -> dict[str, tuple]:
    """question -> (outcome, audio length when generated)."""
    latest = {}
    for r in rows(base, "agent_replies"):
        q = r["question"]
        if q not in latest or (r["requested_at"], r["reply_id"]) > (latest[q]["requested_at"], latest[q]["reply_id"]):
            latest[q] = r
    renders = {}
    for t in rows(base, "tts_renders"):
        k = t["reply_id"]
        if k not in renders or (t["requested_at"], t["render_id"]) > (renders[k]["requested_at"], renders[k]["render_id"]):
            renders[k] = t
    out = {}
    for q, r in latest.items():
        if r["error"] is not None:
            out[q] = ("ai_error", None)
        elif answer_of(r["body"]) == "":
            out[q] = ("empty_answer", None)
        else:
            t = renders.get(r["reply_id"])
            if t is None or t["status"] != 200 or t["audio"] is None:
                out[q] = ("tts_error", None)
            else:
                out[q] = ("generated", len(t["audio"]))
    return out


def answer_questions(base: str) -> dict[int, dict]:
    rep = replay(base)
    store = store_by_key(base)
    reqs = sorted(requests(base), key=lambda r: (r["ts"], r["request_id"]))
    out = {}
    for r in reqs:
        if r["cache_key"] is None:
            out[r["request_id"]] = dict(outcome="missing_question", source_request_id=None, audio_length=None, ts=r["ts"], cache_key=None)
            continue
        writes = store[r["cache_key"]]
        w = latest_write(writes, r["ts"])
        if w is not None and len(w["audio"]) > 0 and r["ts"] < w["expires_at"]:
            out[r["request_id"]] = dict(outcome="hit", source_request_id=w["source_request_id"], audio_length=len(w["audio"]), ts=r["ts"], cache_key=r["cache_key"])
            continue
        outcome, n = rep.get(r["question"], ("ai_error", None))
        src = None
        if outcome == "generated" and n > 0:
            writes.append(dict(written_at=r["ts"], expires_at=r["ts"] + DAY, source_request_id=r["request_id"], audio=b"x" * n))
            src = r["request_id"]
        out[r["request_id"]] = dict(outcome=outcome, source_request_id=src, audio_length=n, ts=r["ts"], cache_key=r["cache_key"])
    return out


# ---- calls ---------------------------------------------------------------

def sessionize(base: str, gap: dt.timedelta) -> dict[int, tuple]:
    by = defaultdict(list)
    for t in turns(base):
        by[t["caller"]].append(t)
    out = {}
    for ts in by.values():
        ts.sort(key=lambda t: (t["ts"], t["request_id"]))
        call, turn, prev = 0, 0, None
        for t in ts:
            if prev is None or prev["action"] == "hangup" or t["ts"] - prev["ts"] >= gap:
                call, turn = call + 1, 1
            else:
                turn += 1
            out[t["request_id"]] = (t["caller"], call, turn, t["action"], t["ts"], t["text"])
            prev = t
    return out


# ---- logs ----------------------------------------------------------------

PREFIXES = [
    ("Received from ", "utterance"), ("Redis cache hit: ", "hit"), ("Cache miss: ", "miss"),
    ("Error calling Python AI: ", "ai_error"), ("TTS error: ", "tts_error"), ("Redis SET error: ", "store_error"),
    ("Cached response for: ", "stored"), ("JSON parse error: ", "parse_error"), ("Calling ", "tts_call"),
]


def parse_log(value: str):
    m = re.match(r"(\d{4}/\d{2}/\d{2} \d{2}:\d{2}:\d{2}) ", value)
    ts = None
    if m:
        try:
            ts = dt.datetime.strptime(m.group(1), "%Y/%m/%d %H:%M:%S").replace(tzinfo=dt.timezone.utc)
        except ValueError:
            ts = None
    if ts is None:
        return (None, "other", None, value)
    msg = value[20:]
    i = 0
    while i < len(msg) and ord(msg[i]) > 127:
        i += 1
    msg = msg[i:].lstrip(" ")
    for p, kind in PREFIXES:
        if msg.startswith(p):
            rest = msg[len(p):]
            if kind == "utterance":
                if ": " not in rest:
                    return (ts, "other", None, msg)
                caller, _, detail = rest.partition(": ")
                return (ts, kind, caller, detail)
            if kind == "tts_call":
                if " with text: " not in rest:
                    return (ts, "other", None, msg)
                return (ts, kind, None, rest.partition(" with text: ")[2])
            return (ts, kind, None, rest)
    return (ts, "other", None, msg)
