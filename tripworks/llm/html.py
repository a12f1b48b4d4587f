"""Main text of web pages, found by a vote among the pages of each host.

A page's containers are named by their path of tags and classes, with numbers
generalised (``html>body>div.post-#``).  Each page votes for the container that
holds most running text.  Pages of a host share templates, so the host's winning
path finds the article even on pages where it is short, or where an advert or a
comment outweighs it.  The path is then widened to the container around it that
holds the rest of the article, and each page is extracted again by that path.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from html import unescape
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripworks.llm.urls import host
from tripworks.operators.broadcast import bounded_broadcast
from tripworks.session import ensure_checkpoint_dir

# Elements whose content is never shown as text.
_HIDDEN = ("script", "style", "noscript", "template", "svg", "iframe", "object", "textarea", "title")
_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)"
    rf"|<({'|'.join(_HIDDEN)})\b[^>]*>.*?(?:</\1\s*>|\Z)"
    r"""|<(/?)([a-zA-Z][\w:-]*)((?:[^<>"']|"[^"]*"|'[^']*')*)/?>"""
    r"|<[!?/][^>]*(?:>|\Z)|<[a-zA-Z][^<>]*\Z",
    re.S | re.I,
)
_CLASS = re.compile(r"""\b(class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
_NUMBER = re.compile(r"\d+")

_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
_INLINE = frozenset(
    "a abbr b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span strike strong sub sup"
    " time tt u var wbr img".split()
)
#: Blocks of text; they end where the next block begins, closed or not.
_TEXT_BLOCKS = frozenset("p h1 h2 h3 h4 h5 h6 li dt dd pre blockquote td th tr figcaption caption br hr".split())
_BOILERPLATE_TAGS = frozenset("nav header footer aside form button select menu dialog head".split())
_BOILERPLATE_WORDS = frozenset(
    "ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments consent cookie"
    " cookies disqus footer header masthead menu menus modal nav navbar navigation newsletter notice notices popup"
    " promo promoted related reply replies respond share sharing sidebar social sponsor sponsored subscribe"
    " toolbar widget widgets complementary contentinfo banner".split()
)
#: ``has-sidebar`` and ``no-comments`` tell of a page's layout, not of what they mark.
_LAYOUT_WORDS = frozenset("has no with without is not hide hidden show".split())
_WORD = re.compile(r"[a-z]+")
_ARTICLE = re.compile(r"(?:^|>)article\b")


class Block(NamedTuple):
    """A stretch of running text and the container it stands in."""

    container: str
    text: str
    link_chars: int


def _marks_boilerplate(name: str) -> bool:
    words = _WORD.findall(name)
    return not _BOILERPLATE_WORDS.isdisjoint(words) and _LAYOUT_WORDS.isdisjoint(words)


def _name(tag: str, attributes: str, path: str = "") -> tuple[str, bool]:
    """An element's part of the path, and whether it is boilerplate.

    The header of an article holds its headline, so it is not.
    """
    first, skipped = "", tag in _BOILERPLATE_TAGS and not (tag == "header" and _ARTICLE.search(path))
    for kind, *values in _CLASS.findall(attributes) if attributes else ():
        value = "".join(values).lower()
        if kind.lower() == "class" and value.split():
            first = "." + _NUMBER.sub("#", value.split()[0])
        if tag not in ("html", "body", "article", "main"):
            skipped = skipped or any(map(_marks_boilerplate, value.split()))
    return tag + first, skipped


def blocks(page: str) -> list[Block]:
    """The page's text blocks in order, without boilerplate and hidden elements.

    Tags may be left open, misplaced or cut off; an end tag closes the nearest
    element of its name, and no text is lost.
    """
    found: list[Block] = []
    stack: list[tuple[str, str, bool]] = [("", "", False)]  # tag, path, skipped
    parts: list[str] = []
    links = link_chars = 0

    def finish() -> None:
        nonlocal link_chars
        if parts:
            text = " ".join(unescape("".join(parts)).split())
            if text:
                found.append(Block(stack[-1][1], text, link_chars))
            parts.clear()
        link_chars = 0

    muted = False  # within a text block that its class marks as boilerplate
    at = 0
    for token in _TOKEN.finditer(page):
        if token.start() > at and not muted and not stack[-1][2]:
            parts.append(page[at : token.start()])
            link_chars += (token.start() - at) * bool(links)
        at = token.end()
        tag = token[3]
        if tag is None:
            continue
        tag = tag.lower()
        closing = bool(token[2])
        if tag in _INLINE:
            if tag == "a":
                links = 0 if closing else 1
            continue
        finish()
        if tag not in _VOID:
            muted = tag in _TEXT_BLOCKS and not closing and _name(tag, token[4])[1]
        if tag in _TEXT_BLOCKS or tag in _VOID:
            continue
        if not closing:
            _, path, inherited = stack[-1]
            name, skipped = _name(tag, token[4], path)
            stack.append((tag, f"{path}>{name}" if path else name, skipped or inherited))
        else:
            for depth in range(len(stack) - 1, 0, -1):
                if stack[depth][0] == tag:
                    del stack[depth:]
                    break
    if at < len(page) and not muted and not stack[-1][2]:
        parts.append(page[at:])
    finish()
    return found


def best_container(found: list[Block]) -> str | None:
    """The path of the container with most running text.

    A block counts fully for its own container and half for the one around it,
    so an article split into sections still wins over the whole page.
    """
    scores: dict[str, float] = {}
    for block in found:
        worth = max(0, len(block.text) - 2 * block.link_chars)
        scores[block.container] = scores.get(block.container, 0) + worth
        outer = block.container.rpartition(">")[0]
        if outer:
            scores[outer] = scores.get(outer, 0) + worth / 2
    return max(scores, key=lambda path: (scores[path], path)) if scores else None


def widened(found: list[Block], path: str | None) -> str | None:
    """The outermost container around ``path`` that adds only running text.

    That is the enclosing article, if there is one, whatever it holds.  Otherwise
    a container with further blocks that are mostly links is not taken.
    """
    names = path.split(">") if path else []
    for depth, name in enumerate(names, 1):
        if name.partition(".")[0] == "article":
            return ">".join(names[:depth])
    for depth in range(1, len(names)):
        outer = ">".join(names[:depth])
        added = [b for b in _inside(found, outer) if not f"{b.container}>".startswith(f"{path}>")]
        if added and all(len(b.text) > 2 * b.link_chars for b in added):
            return outer
    return path


def _inside(found: list[Block], path: str | None) -> list[Block]:
    return [b for b in found if f"{b.container}>".startswith(f"{path}>")]


def text_within(found: list[Block], path: str | None) -> str:
    """The blocks inside the containers of that path, joined by spaces."""
    return " ".join(b.text for b in _inside(found, path))


def host_paths(pages: DataFrame, url: str = "url", page: str = "html") -> DataFrame:
    """The winning container path of each host, widened as on most of its pages: ``host``, ``path``, ``votes``."""

    def vote(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            votes: Counter[tuple[str, str, str]] = Counter()
            for name, source in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                found = blocks(source.as_py() or "")
                if path := best_container(found):
                    votes[name, path, widened(found, path)] += 1
            names, paths, wide = zip(*votes, strict=True) if votes else ((), (), ())
            columns = [*(pa.array(c, pa.string()) for c in (names, paths, wide)), pa.array(votes.values(), pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, ["host", "path", "wide", "votes"])

    sources = pages.select(host(F.col(url).cast("string")).alias("host"), F.col(page).cast("string").alias("page"))
    counted = sources.mapInArrow(vote, "host string, path string, wide string, votes bigint")
    counted = counted.groupBy("host", "path", "wide").agg(F.sum("votes").alias("votes"))
    counted = counted.groupBy("host", "path").agg(F.sum("votes").alias("votes"), F.max(F.struct("votes", "wide")).alias("most"))
    best = counted.groupBy("host").agg(F.max(F.struct("votes", "path", "most.wide")).alias("best"))
    return best.select("host", F.col("best.wide").alias("path"), "best.votes")


def with_main_text(pages: DataFrame, url: str = "url", page: str = "html", into: str = "text") -> DataFrame:
    """Add the main text as column ``into``, replacing one of that name.

    A page without its host's winning container is read by its own best one.  A
    null or empty page, or one without text, gives the empty text.  Pages with a
    null URL vote together, as one host.
    """

    def extract(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for sources, paths in batches:
            texts = []
            for source, path in zip(sources, paths.to_pylist(), strict=True):
                found = blocks(source.as_py() or "")
                texts.append(text_within(found, path) or text_within(found, widened(found, best_container(found))))
            yield pa.array(texts, pa.string())

    winners = host_paths(pages, url, page).select(F.col("host").alias("_host"), F.col("path").alias("_path"))
    ensure_checkpoint_dir(pages.sparkSession)
    winners = bounded_broadcast(winners.checkpoint())
    main: Column = F.arrow_udf(extract, "string")(F.col("row")[page].cast("string"), F.col("_path"))
    rows = pages.select(F.struct(*[F.col(f"`{c}`") for c in pages.columns]).alias("row"), host(F.col(url).cast("string")).alias("_host"))
    joined = rows.join(winners, "_host", "left").select("row", main.alias("found"))
    kept = [F.col(f"row.`{c}`") for c in pages.columns if c.lower() != into.lower()]
    return joined.select(*kept, F.col("found").alias(into))
