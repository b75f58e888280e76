"""Plain-Python activity decoding, enrichment, emotions and windows, for comparison."""

from __future__ import annotations

import json
import re
from collections import Counter

import pandas as pd

INT, STR, ARR = "int", "str", "arr"
FIELDS = [
    ("id", INT), ("createdAt", STR), ("eventType", STR), ("login", STR), ("userId", INT), ("avatar", STR),
    ("repoId", INT), ("repoName", STR), ("commitMessages", ARR), ("commentBody", STR), ("prBody", STR), ("language", STR),
]

SWEAR = r"wtf|wth|omfg|hell|ass|bitch|bullshit|bloody|fuckin|fucking|shit+y?|crap+y?|fuck(?:e)?(?:d)?|damne?d?|pisse?d?|screwe?d?|sucke?d?"
WORDS = {
    "joy": r"yes|yay|hallelujah|hurray|bingo|amused|cheerful|excited|glad|proud",
    "amusement": r"lol|lolz|lulz|rofl|rotfl|lmfao|lawl|hilarious|ha(?:ha)+|he(?:he)+",
    "surprise": r"yikes|gosh|baffled|stumped|surprised|shocked",
    "swearing": SWEAR,
    "anger": r"angry|annoyed|annoying|appalled|bitter|cranky|hate|hating|mad|a+rgh|" + SWEAR,
}
PATTERNS = {k: re.compile(r"(?<!\w)(?:" + v + r")(?!\w)", re.IGNORECASE) for k, v in WORDS.items()}


def _ok(v, kind):
    if kind == INT:
        return type(v) is int and -(1 << 63) <= v < (1 << 63)
    if kind == STR:
        return type(v) is str
    return type(v) is list and all(type(x) is str for x in v)


def decode(value):
    if value is None or len(value) == 0:
        return "empty", None
    try:
        obj = json.loads(bytes(value).decode("utf-8"))
    except (UnicodeDecodeError, ValueError):
        return "malformed", None
    if not isinstance(obj, dict):
        return "malformed", None
    if any(obj.get(k) is None for k, _ in FIELDS):
        return "missing", None
    if not all(_ok(obj[k], t) for k, t in FIELDS):
        return "type", None
    return None, obj


def events(data_dir):
    df = pd.read_parquet(f"{data_dir}/activity_messages.parquet")
    seen, out, rej = set(), [], {}
    for row in df.itertuples(index=False):
        key = (row.partition, row.offset)
        if key in seen:
            continue
        seen.add(key)
        reason, obj = decode(row.value)
        if reason:
            rej[key] = reason
        else:
            obj = dict(obj)
            obj["partition"], obj["offset"] = row.partition, row.offset
            obj["ms"] = int(pd.Timestamp(row.timestamp).value // 1_000_000)
            out.append(obj)
    return out, rej


def labels(ev):
    text = "\n".join([ev["commentBody"], ev["prBody"], *ev["commitMessages"]])
    return [k for k, p in PATTERNS.items() if p.search(text)]


def resolved(data_dir, evs, prefix):
    repos = pd.read_parquet(f"{data_dir}/repositories.parquet")
    dim = {}
    for url, lang in zip(repos["repository_url"], repos["repository_language"]):
        lang = None if lang is None or (isinstance(lang, float) and pd.isna(lang)) else lang
        if url not in dim:
            dim[url] = lang
        elif lang is not None and (dim[url] is None or lang > dim[url]):
            dim[url] = lang
    out = {}
    for ev in evs:
        url = prefix + ev["repoName"]
        if url in dim:
            out[(ev["partition"], ev["offset"])] = (True, dim[url])
        else:
            out[(ev["partition"], ev["offset"])] = (False, ev["language"] or None)
    return out


def sliding(items, length_ms, slide_ms):
    """items: iterable of (ms, key). Returns Counter of (end_ms, key)."""
    c = Counter()
    for ms, key in items:
        p = ms - ms % slide_ms
        for end in range(p + slide_ms, p + length_ms + 1, slide_ms):
            c[(end, key)] += 1
    return c
