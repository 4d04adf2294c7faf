"""Allow and block rules for page addresses, held in one trie.

A rule names a host and the start of a path. The trie goes down the host's
labels from the last to the first and then along the path's segments, so a
rule fits its host and every subdomain, and one walk down finds the longest
rule that fits. The trie is built from a list the caller holds in memory,
so its size is known before it is sent to the executors.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ALLOW, BLOCK = "allow", "block"


class Rule(NamedTuple):
    verdict: str
    host: str
    path: str = "/"


#: The rules of the registered job.
RULES = (
    Rule(BLOCK, "net"),
    Rule(ALLOW, "example.net", "/en/"),
    Rule(BLOCK, "example.com", "/de/"),
    Rule(ALLOW, "org", "/fr/"),
)


class Node:
    __slots__ = ("labels", "segments", "ends")

    def __init__(self) -> None:
        self.labels: dict[str, Node] = {}
        self.segments: dict[str, Node] = {}
        #: Rules whose path ends inside a segment here, by that last piece.
        self.ends: dict[str, Rule] = {}


def build_trie(rules: Iterable[Rule]) -> Node:
    """The trie of the rules; of two rules for one place, the later one holds."""
    root = Node()
    for rule in rules:
        node = root
        for label in reversed(rule.host.split(".")):
            node = node.labels.setdefault(label, Node())
        *whole, last = rule.path.removeprefix("/").split("/")
        for segment in whole:
            node = node.segments.setdefault(segment, Node())
        node.ends[last] = rule
    return root


def _along_path(node: Node, path: str) -> Rule | None:
    found, rest = None, path.removeprefix("/")
    while node is not None:
        ending = [end for end in node.ends if rest.startswith(end)]
        if ending:
            found = node.ends[max(ending, key=len)]
        segment, slash, rest = rest.partition("/")
        node = node.segments.get(segment) if slash else None
    return found


def longest_rule(root: Node, host: str, path: str) -> Rule | None:
    """The fitting rule with the most host labels, and of those the longest path.

    An empty path starts with no rule's path.
    """
    found, node = None, root if path else Node()
    for label in reversed(host.split(".")):
        node = node.labels.get(label)
        if node is None:
            break
        found = _along_path(node, path) or found
    return found


def judge_urls(pages: DataFrame, rules: Iterable[Rule] = RULES, otherwise: str = ALLOW,
               page_id: str = "page_id", url: str = "url") -> DataFrame:
    """page_id, host, path, rule and verdict of every row of ``pages``.

    The host is what follows the first ``://`` up to ``/``, ``?``, ``#`` or the
    end, with A-Z lower-cased; the path follows it up to ``?``, ``#`` or the end.
    An address that is NULL or has no ``://`` has an empty host and path. Where no
    rule fits, as for an empty path, rule is NULL and the verdict is ``otherwise``.
    """
    trie = pages.sparkSession.sparkContext.broadcast(build_trie(rules))

    @F.pandas_udf("rule string, verdict string")
    def judge(parts: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        for hosts, paths in parts:
            found = [longest_rule(trie.value, h, p) for h, p in zip(hosts, paths)]
            yield pd.DataFrame({
                "rule": [None if r is None else r.host + r.path for r in found],
                "verdict": [otherwise if r is None else r.verdict for r in found]})

    address = F.col(url)
    rest = F.when(F.instr(address, "://") > 0,
                  F.substr(address, F.instr(address, "://") + 3)).otherwise("")
    host = F.translate(F.regexp_extract(rest, "^[^/?#]*", 0), "ABCDEFGHIJKLMNOPQRSTUVWXYZ",
                       "abcdefghijklmnopqrstuvwxyz")
    path = F.regexp_extract(rest, "^[^/?#]*([^?#]*)", 1)
    return (pages.select(F.col(page_id).alias("page_id"), host.alias("host"), path.alias("path"))
            .withColumn("found", judge("host", "path"))
            .select("page_id", "host", "path", "found.rule", "found.verdict"))
