"""Allow and block lists for URLs, matched longest rule first.

Rules form a trie: host labels from the last to the first (``com``, ``example``,
``www``), then path segments.  A rule covers its host, all subdomains, and every
path that starts with the rule's path.  Of the rules that fit, the one with the
most host labels wins, then the one with the longest path, whichever list it is
on; the same host and path on both lists counts as blocked.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ALLOW, BLOCK = "allow", "block"
#: Characters of rule text that every worker holds as one trie, in about 100 MB.
#: Larger lists are joined.
MAX_RULE_CHARS = 3_000_000

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


class Rule(NamedTuple):
    """``pattern`` is a host, optionally followed by a path: ``example.com/en/``."""

    verdict: str
    pattern: str


def host(url: Column) -> Column:
    """The host after the first ``://``, A-Z lower-cased; empty if there is none."""
    return F.translate(F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1), _UPPER, _LOWER)


def path(url: Column) -> Column:
    """What stands between the host and ``?``, ``#`` or the end."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


class _Node:
    __slots__ = ("labels", "paths")

    def __init__(self) -> None:
        self.labels: dict[str, _Node] = {}
        self.paths: _Segment | None = None


class _Segment:
    __slots__ = ("children", "rule", "starts")

    def __init__(self) -> None:
        self.children: dict[str, _Segment] = {}
        self.rule: Rule | None = None
        self.starts: dict[str, Rule] = {}  # rules that end within the next segment


class RuleTrie:
    """The trie of a list of rules."""

    def __init__(self, rules: Iterable[Rule]) -> None:
        self.root = _Node()
        for rule in rules:
            name, slash, rest = rule.pattern.partition("/")
            node = self.root
            for label in reversed(name.translate(str.maketrans(_UPPER, _LOWER)).split(".")):
                node = node.labels.setdefault(label, _Node())
            node.paths = at = node.paths or _Segment()
            *whole, start = (slash + rest).split("/")
            for segment in whole:
                at = at.children.setdefault(segment, _Segment())
            if start:
                old = at.starts.get(start)
                at.starts[start] = old if old and old.verdict == BLOCK else rule
            else:
                at.rule = at.rule if at.rule and at.rule.verdict == BLOCK else rule

    def match(self, name: str, location: str) -> Rule | None:
        """The winning rule for a host and path, or None."""
        node, nodes = self.root, []
        for label in reversed(name.split(".")):
            node = node.labels.get(label)
            if node is None:
                break
            if node.paths:
                nodes.append(node.paths)
        segments = location.split("/")
        for top in reversed(nodes):
            if found := self._match_path(top, segments):
                return found
        return None

    @staticmethod
    def _match_path(at: _Segment, segments: list[str]) -> Rule | None:
        best = at.rule
        for depth, segment in enumerate(segments):
            fitting = [s for s in at.starts if segment.startswith(s)] if at.starts else []
            if fitting:
                best = at.starts[max(fitting, key=len)]
            if depth == len(segments) - 1 or segment not in at.children:
                break
            at = at.children[segment]
            best = at.rule or best
        return best


def _size(rules: DataFrame) -> int:
    return rules.agg(F.sum(F.length("pattern"))).first()[0] or 0


def with_verdicts(pages: DataFrame, rules: Iterable[Rule] | DataFrame, default: str = ALLOW, url: str = "url") -> DataFrame:
    """Add ``host``, ``path``, ``rule`` and ``verdict``; columns so named are replaced.

    A URL that no rule fits gets a null rule and the ``default`` verdict; so does
    a null URL or one without ``://``, whose host and path are empty.  Rules come as
    a list, or as a table with the columns ``verdict`` and ``pattern``.  A table
    beyond :data:`MAX_RULE_CHARS` is joined, not broadcast.
    """
    source = F.col(url).cast("string")
    pages = pages.withColumns({"host": host(source), "path": path(source)})
    if isinstance(rules, DataFrame):
        if _size(rules) > MAX_RULE_CHARS:
            return _joined_verdicts(pages, rules, default)
        rules = rules.select("verdict", "pattern").where("pattern is not null").toLocalIterator()
    shipped = pages.sparkSession.sparkContext.broadcast([Rule(*rule) for rule in rules])

    @F.arrow_udf("struct<rule:string,verdict:string>")
    def judge(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        trie = RuleTrie(shipped.value)
        for hosts, paths in batches:
            found = [trie.match(h, p) for h, p in zip(hosts.to_pylist(), paths.to_pylist(), strict=True)]
            yield pa.StructArray.from_arrays(
                [
                    pa.array([r.pattern if r else None for r in found], pa.string()),
                    pa.array([r.verdict if r else default for r in found], pa.string()),
                ],
                ["rule", "verdict"],
            )

    judged = pages.withColumn("verdict", judge("host", "path"))
    return judged.withColumns({"rule": F.col("verdict.rule"), "verdict": F.col("verdict.verdict")})


def _joined_verdicts(pages: DataFrame, rules: DataFrame, default: str) -> DataFrame:
    """The same verdicts from a join of the distinct hosts and paths with the rules.

    Rules meet a URL by host suffix and by whole path segments, so a key has few
    rules.  No more segments are tried than the longest rule has.
    """
    name, slash = F.split_part("pattern", F.lit("/"), F.lit(1)), F.locate("/", "pattern")
    start = F.when(slash > 0, F.substring("pattern", slash, F.length("pattern"))).otherwise("")
    keyed = rules.where("pattern is not null").select(
        "verdict", "pattern", F.translate(name, _UPPER, _LOWER).alias("suffix"), start.alias("start"), F.regexp_extract(start, "(?s)^(.*/)?", 0).alias("segments")
    )
    depth = keyed.agg(F.max(F.size(F.split("segments", "/")))).first()[0] or 1
    labels, parts = F.split("host", r"\."), F.slice(F.split("path", "/"), 1, depth)
    suffixes = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    whole = F.filter(F.transform(F.sequence(F.lit(0), F.size(parts)), lambda i: F.array_join(F.slice(parts, 1, i), "/")), lambda p: F.startswith("path", F.concat(p, F.lit("/"))))
    prefixes = F.array_distinct(F.concat(F.array(F.lit("")), F.transform(whole, lambda p: F.concat(p, F.lit("/")))))
    urls = pages.select("host", "path").distinct().withColumn("suffix", F.explode(suffixes)).withColumn("segments", F.explode(prefixes))
    fitting = urls.join(keyed, ["suffix", "segments"]).where(F.startswith("path", F.col("start")))
    rank = F.struct(F.size(F.split("suffix", r"\.")), F.length("start"), (F.col("verdict") == BLOCK), F.col("pattern").alias("rule"), "verdict")
    best = fitting.groupBy("host", "path").agg(F.max(rank).alias("best")).select("host", "path", "best.rule", "best.verdict")
    judged = pages.drop("rule", "verdict").join(best, ["host", "path"], "left")
    names = [c for c in pages.columns if c.lower() not in ("host", "path", "rule", "verdict")]
    return judged.select(*[F.col(f"`{c}`") for c in names], "host", "path", "rule", F.coalesce("verdict", F.lit(default)).alias("verdict"))
