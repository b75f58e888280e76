"""The main text of web pages by tag-path ratios.

Text nodes of one kind (paragraphs of an article, entries of a menu) share their path of block
tags.  For each path of a page this adds up how much text and how much punctuation its nodes
hold, fuses both ratios, and smooths them over neighbouring nodes.  The paths that stand out show
which element holds the article, and all text in that element stays, however short its blocks are.
Elements that never hold an article's text by their meaning (menus, forms, adverts, reader
comments) have no ratio and are left out everywhere.  So are lists of mere links around the text.  A form, or a word in a name such as
"share-prices" or "has-sidebar", doesn't tell: what the element holds and where it stands decides.
"""

from __future__ import annotations

import re
from collections import Counter
from html import unescape
from os.path import commonprefix
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from signalyard.llm.arrow_text import text_slices

_RAW = "script|style|title|textarea|noscript|template|iframe|svg"
#: Neither part gives back what it took, and a new tag ends an open one, so broken markup is read in one pass.
_ATTRIBUTES = r"(?:[^<>\"']++|\"[^\"]*+\"|'[^']*+')*+"
#: A comment or declaration, an svg without content, an element whose content is not text, or a tag.
_MARKUP = re.compile(
    rf"<!--.*?(?:-->|\Z)|<svg\b{_ATTRIBUTES}(?<=/)>|<({_RAW})\b{_ATTRIBUTES}>.*?(?:</\1\s*+>|\Z)|"
    rf"<(/?)([a-z][^\s/<>]*+)({_ATTRIBUTES})>|<[!?/][^<>]*+>",
    re.IGNORECASE | re.DOTALL,
)
#: Tags inside a block of text; br is white space.
INLINE = frozenset("a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd mark q s samp small span strike strong sub sup time tt u var wbr".split())
VOID = frozenset("area base col embed hr input link meta param source track".split())
ASIDE = frozenset("nav footer aside button select dialog menu".split())
#: Elements that hold an article with all its parts.
WHOLE = frozenset(("article", "main"))
LIST = frozenset("ul ol dl table".split())
#: Elements that are only a part of the text around them.
PART = LIST | frozenset("p h1 h2 h3 h4 h5 h6 li dt dd caption thead tbody tfoot tr pre blockquote figure figcaption address details summary".split())
#: Whole names that only asides have.
_ASIDE_NAME = re.compile(
    r"(?:google[-_])?ads?(?:[-_](?:area|banner|block|box|container|label|slot|space|unit|wrapper))?|advert\w*|adsbygoogle|sponsor(?:s|ed)?(?:[-_]content)?|"
    r"promos?(?:[-_](?:banner|block|box))?|sidebar|disqus(?:[-_]thread)?|"
    r"(?:(?:article|post|reader|user)[-_])?comments?(?:[-_](?:area|author|body|content|form|item|list|section|text|thread|wrapper))?|"
    r"cookie[-_](?:banner|bar|consent|message|notice|popup)|menu|nav(?:bar|igation)?|breadcrumbs?|popup|modal|"
    r"(?:newsletter|subscribe|subscription)(?:[-_](?:box|form|sign-?up|widget))?|(?:site[-_]notice|notice[-_]bar)|"
    r"(?:share|social)[-_](?:buttons|icons|links)|related[-_](?:articles|links|posts)",
    re.IGNORECASE,
)
#: Words that asides often have in their names, but other elements too.
_ASIDE_WORD = re.compile(
    r"(?:^|[\s_-])(?:ads?|advert\w*|banner|sponsor\w*|promo\w*|cookies?|consent|notices?|sidebar|comments?|repl(?:y|ies)|menu|nav\w*|"
    r"breadcrumbs?|(?<!article.)(?<!content.)(?<!entry.)(?<!page.)(?<!post.)(?<!story.)header|footer|related|share|social|newsletter|"
    r"subscribe|popup|modal|login)(?:$|[\s_-])",
    re.IGNORECASE,
)
_NAMES = re.compile(r"\b(class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+))", re.IGNORECASE)
_WORD = re.compile(r"\w")
_WHITE = re.compile(r"\s+")
_PUNCTUATION = re.compile(r"[^\w\s]")
#: A path stands out if its ratio is at least this share of the page's highest.
SHARE = 0.1


class Block(NamedTuple):
    """A block of text, the tags around it, and the numbers of those elements in page order."""

    path: str
    inside: tuple[int, ...]
    text: str
    linked: bool  # all of the text is in links


def _is_aside(tag: str, attributes: str, path: list[str]) -> bool | None:
    """Whether an element is an aside; None if that depends on its text and its place."""
    whole = not WHOLE.isdisjoint(path)
    if tag in ASIDE or tag == "header" and not whole:
        return True
    if tag in ("html", "body", "main", "article"):
        return False
    names = [(m[0].lower(), "".join(m[1:])) for m in _NAMES.findall(attributes)]
    # The id of a heading, or of anything in an article, is a link target named after its subject.
    text = whole or tag in PART - LIST
    if any(_ASIDE_NAME.fullmatch(n) for kind, value in names if kind != "id" or not text for n in value.split()):
        return True
    if tag == "form":
        return None
    if not text and any(_ASIDE_WORD.search(value) for kind, value in names if kind != "id" or tag != "section"):
        return None
    return False


def text_blocks(html: str) -> tuple[list[Block], list[str], set[int]]:
    """The blocks of text in page order without those of asides, the tag of every element, and the elements that may be asides."""
    blocks: list[Block] = []
    tags: list[str] = []
    doubtful: set[int] = set()
    path: list[str] = []
    inside: list[int] = []
    aside = 0  # depth at which an aside element began, counted from 1
    block: list[str] = []
    in_link = False
    outside_links = False  # whether the block has words outside of links

    def add(text: str) -> None:
        nonlocal outside_links
        block.append(text)
        outside_links = outside_links or not in_link and _WORD.search(text) is not None

    def close_block() -> None:
        nonlocal outside_links
        text = _WHITE.sub(" ", unescape("".join(block))).strip()
        if text and not aside:
            blocks.append(Block("/".join(path), tuple(inside), text, not outside_links))
        block.clear()
        outside_links = False

    at = 0
    for found in _MARKUP.finditer(html):
        add(html[at : found.start()])
        at = found.end()
        tag = (found[3] or "").lower()
        if not tag or tag in INLINE:
            if tag == "br":
                block.append(" ")
            elif tag == "a":
                in_link = not found[2]
            continue
        close_block()
        if found[2]:
            if tag in path:
                while path.pop() != tag:
                    pass
                del inside[len(path) :]
        else:
            if path and path[-1] == "p" or tag == "li" and path and path[-1] == "li":
                path.pop()
                inside.pop()
            if tag in VOID or found[4].endswith("/"):
                continue
            path.append(tag)
            inside.append(len(tags))
            tags.append(tag)
            if not aside:
                is_aside = _is_aside(tag, found[4], path[:-1])
                if is_aside:
                    aside = len(path)
                elif is_aside is None:
                    doubtful.add(inside[-1])
        if len(path) < aside:
            aside = 0
    add(html[at:])
    close_block()
    return blocks, tags, doubtful


def _scores(blocks: list[Block]) -> np.ndarray:
    """For each block the smoothed ratio of its path."""
    _, path = np.unique([b.path for b in blocks], return_inverse=True)
    count = np.bincount(path)
    length = np.bincount(path, [len(b.text) for b in blocks]) / count
    punctuation = np.bincount(path, [len(_PUNCTUATION.findall(b.text)) for b in blocks]) / count
    fused = (length * np.log(np.e + punctuation))[path]
    around = np.pad(fused, 1, mode="edge")
    return (np.bincount(path, 0.25 * around[:-2] + 0.5 * fused + 0.25 * around[2:]) / count)[path]


def _around(blocks: list[Block], tags: list[str]) -> tuple[int, ...]:
    """The innermost element that holds all the blocks and is more than a part of a text."""
    around = commonprefix([b.inside for b in blocks])
    while around and tags[around[-1]] in PART:
        around = around[:-1]
    return around


def _asides(blocks: list[Block], doubtful: set[int]) -> set[int]:
    """The doubtful elements that hold less than half of the text, unless there is no text elsewhere."""
    held = Counter()
    for block in blocks:
        for element in doubtful.intersection(block.inside):
            held[element] += len(block.text)
    asides = {element for element, size in held.items() if 2 * size < sum(len(b.text) for b in blocks)}
    return set() if all(not asides.isdisjoint(b.inside) for b in blocks) else asides


def _without_menus(blocks: list[Block], prose: set[str], tags: list[str]) -> list[Block]:
    """The blocks without lists and tables of mere links before the first and after the last block of the paths in ``prose``."""
    places = [i for i, b in enumerate(blocks) if b.path in prose and not b.linked]
    if not places:
        return blocks
    menu = [b.linked and any(tags[element] in LIST for element in b.inside) for b in blocks]
    return [b for i, b in enumerate(blocks) if not menu[i] or places[0] < i < places[-1]]


def main_text(html: str) -> str:
    """The blocks of the element that holds the article, joined by a line feed."""
    blocks, tags, doubtful = text_blocks(html)
    if not blocks:
        return ""
    asides = _asides(blocks, doubtful)
    sure = [b for b in blocks if asides.isdisjoint(b.inside)]
    scores = _scores(sure)
    # What lies between the paragraphs that stand out most is no aside for a word in its name.
    core = _around([b for b, score in zip(sure, scores) if score == scores.max()], tags)
    if core and tags[core[-1]] not in ("html", "body"):
        asides = {a for a in asides if tags[a] == "form" or not any(a in b.inside and b.inside[: len(core)] == core for b in blocks)}
    holder = _around([b for b, score in zip(sure, scores) if score >= SHARE * scores.max()], tags)
    whole = (i + 1 for i, element in enumerate(holder) if tags[element] in WHOLE)
    holder = holder[: next(whole, len(holder))]
    kept = [b for b in blocks if b.inside[: len(holder)] == holder and asides.isdisjoint(b.inside)]
    if not any(tags[element] in WHOLE for element in holder):
        kept = _without_menus(kept, {b.path for b, score in zip(sure, scores) if score == scores.max()}, tags)
    return "\n".join(b.text for b in kept)


def extract(html: Column) -> Column:
    """Main text of a page; empty for null, empty, or textless pages."""

    @F.arrow_udf("string")
    def extracted(pages: pa.Array) -> pa.Array:
        return pa.array([main_text(h) for part in text_slices(pages) for h in part], pa.string())

    return extracted(html)
