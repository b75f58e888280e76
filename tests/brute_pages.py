"""Plain-Python page validation, flattening and marks, for comparison."""

from __future__ import annotations

import json
import re

_DIGITS = re.compile(r"^[0-9]+$")


def _get(obj, path):
    cur = obj
    for part in path.split("."):
        if not isinstance(cur, dict) or part not in cur:
            return None, False
        cur = cur[part]
    return cur, True


def element_ok(el):
    if not isinstance(el, dict):
        return False
    v = el.get("id")
    if type(v) is not str or not _DIGITS.match(v) or int(v) >= 1 << 63:
        return False
    for p in ["created_at", "type", "actor.login", "actor.avatar_url", "repo.name"]:
        val, _ = _get(el, p)
        if type(val) is not str:
            return False
    for p in ["actor.id", "repo.id"]:
        val, _ = _get(el, p)
        if type(val) is not int or not -(1 << 63) <= val < (1 << 63):
            return False
    for p in ["payload.comment.body", "payload.pull_request.body", "payload.pull_request.head.repo.language"]:
        val, _ = _get(el, p)
        if val is not None and type(val) is not str:
            return False
    commits, present = _get(el, "payload.commits")
    if present and commits is not None:
        if type(commits) is not list:
            return False
        for c in commits:
            if isinstance(c, dict) and "message" in c and type(c["message"]) is not str:
                return False
    return True


def parse(response):
    try:
        arr = json.loads(response)
    except ValueError:
        return None
    return arr if isinstance(arr, list) else None


def flatten_event(el):
    def text(p):
        val, _ = _get(el, p)
        return val if isinstance(val, str) else ""
    commits, _ = _get(el, "payload.commits")
    msgs = [c["message"] for c in (commits or []) if isinstance(c, dict) and isinstance(c.get("message"), str)]
    return (int(el["id"]), el["created_at"], el["type"], el["actor"]["login"], el["actor"]["id"], el["actor"]["avatar_url"],
            el["repo"]["id"], el["repo"]["name"], msgs, text("payload.comment.body"), text("payload.pull_request.body"),
            text("payload.pull_request.head.repo.language"))


def run(rows):
    """rows: iterable of (feed, page_seq, response). Returns dict of results."""
    pages = {}
    for feed, seq, resp in rows:
        pages.setdefault((feed, seq), resp)
    validate, events, marks, gaps, new = {}, [], {}, {}, []
    summary = {}
    for feed in sorted({f for f, _ in pages}):
        mark = None
        for seq in sorted(s for f, s in pages if f == feed):
            arr = parse(pages[(feed, seq)])
            if arr is None:
                validate[(feed, seq)] = (False, None, None)
                valid = False
            else:
                errs = sum(not element_ok(e) for e in arr)
                valid = errs == 0
                validate[(feed, seq)] = (valid, len(arr), errs)
            page_max = None
            if valid:
                flat = [flatten_event(e) for e in arr]
                events += [(feed, seq) + f for f in flat]
                ids = [f[0] for f in flat]
                page_max = max(ids) if ids else None
                fresh = [f for f in flat if mark is None or f[0] > mark]
                new += [(feed, seq) + f for f in fresh]
                if mark is not None and fresh:
                    first = min(f[0] for f in fresh)
                    if first - mark > 1:
                        gaps[(feed, seq)] = (mark, first, first - mark, first - mark - 1)
            marks[(feed, seq)] = (page_max, mark)
            if page_max is not None:
                mark = page_max if mark is None else max(mark, page_max)
        fp = [k for k in pages if k[0] == feed]
        vp = [k for k in fp if validate[k][0]]
        summary[feed] = (
            len(fp), len(vp), len(fp) - len(vp), sum(validate[k][1] for k in vp),
            sum(1 for e in new if e[0] == feed), sum(1 for k in gaps if k[0] == feed),
            sum(g[3] for k, g in gaps.items() if k[0] == feed),
        )
    return {"validate": validate, "events": events, "marks": marks, "gaps": gaps, "new": new, "summary": summary}
