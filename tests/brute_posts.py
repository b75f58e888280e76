"""Plain-Python versions of the posts and text queries, for comparison with the Spark jobs.

They parse lines with ``xml.etree`` instead of regular expressions, so they check the Spark
parser against an independent XML reader.
"""

from __future__ import annotations

import re
import xml.etree.ElementTree as ET
from collections import Counter
from datetime import datetime

_DATE = re.compile(r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}\.\d{3}$")
_INT = re.compile(r"^[+-]?[0-9]+$")


def _int(text, bits):
    if text is None or not _INT.match(text):
        return None
    v = int(text)
    lim = 1 << (bits - 1)
    return v if -lim <= v < lim else None


def _date(text):
    if text is None or not _DATE.match(text):
        return None
    try:
        return datetime.strptime(text, "%Y-%m-%dT%H:%M:%S.%f")
    except ValueError:
        return None


def _tags(text):
    if not text:
        return []
    out, at = [], 0
    while (start := text.find("<", at)) >= 0 and (end := text.find(">", start)) >= 0:
        if end > start + 1:
            out.append(text[start + 1 : end])
        at = end + 1
    return out


def parse_line(line: str):
    """Return (reason, post_dict) for a line containing 'row'."""
    stripped = line.strip(" \t\r\n")
    try:
        el = ET.fromstring(stripped)
        ok = el.tag == "row" and len(el) == 0 and not (el.text or "") and stripped.endswith("/>")
    except ET.ParseError:
        ok = False
    if not ok:
        return "malformed", None
    a = el.attrib
    pid = _int(a.get("Id"), 64)
    if pid is None:
        return "bad_id", None
    ptype = _int(a.get("PostTypeId"), 32)
    if ptype is None:
        return "bad_type", None
    created = _date(a.get("CreationDate"))
    if created is None:
        return "bad_date", None
    return None, {
        "id": pid,
        "post_type_id": ptype,
        "parent_id": _int(a.get("ParentId"), 64),
        "creation_date": created,
        "score": _int(a.get("Score"), 32),
        "owner_user_id": _int(a.get("OwnerUserId"), 64),
        "title": a.get("Title"),
        "body": a.get("Body"),
        "tags": _tags(a.get("Tags")),
    }


def parse_all(rows):
    """rows: iterable of (line_no, line). Returns (posts, rejects)."""
    posts, rejects = [], []
    for line_no, line in rows:
        if "row" not in line:
            continue
        reason, post = parse_line(line)
        if reason is None:
            post["line_no"] = line_no
            posts.append(post)
        else:
            rejects.append((line_no, reason, line))
    return posts, rejects


def questions(posts):
    return [p for p in posts if p["post_type_id"] == 1]


def cotags(posts, topic):
    c = Counter()
    for p in questions(posts):
        if topic in p["tags"]:
            tags = list(p["tags"])
            tags.remove(topic)
            c.update(tags)
    return c


def months(posts, topic):
    return Counter(
        p["creation_date"].strftime("%Y-%m") for p in questions(posts) if topic in p["tags"]
    )


def tag_counts(posts):
    c = Counter()
    for p in questions(posts):
        c.update(set(p["tags"]))
    return c


def pair_counts(posts):
    c = Counter()
    for p in questions(posts):
        d = sorted(set(p["tags"]))
        for i in range(len(d)):
            for j in range(i + 1, len(d)):
                c[(d[i], d[j])] += 1
    return c


def word_counts(lines):
    c = Counter()
    for line in lines:
        c.update(w for w in line.split(" ") if w)
    return c
