"""Allow and block rules for URLs, looked up in a trie of host labels and path segments.

Hosts are stored from the last label to the first, so a rule for `example.net` is met on
the way to every subdomain; below a host the trie goes on with the path's segments. The
deepest rule met wins, which makes an allow entry inside a blocked domain work and the
other way round. The trie holds the rules alone and is sent to each task once.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass, field

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

VERDICT_SCHEMA = "rule string, verdict string"


@dataclass
class _Node:
    below: dict = field(default_factory=dict)
    path: _Node | None = None
    #: (start of the next segment, rule, verdict), longest start first
    rules: list = field(default_factory=list)


class RuleTrie:
    """Rules as (host, path, verdict); a path matches every URL path that starts with it."""

    def __init__(self, rules: Iterable[tuple[str, str, str]]):
        self.root = _Node()
        for host, path, verdict in rules:
            if verdict not in ("allow", "block"):
                raise ValueError(f"unknown verdict {verdict!r}")
            node = self.root
            for label in reversed(host.lower().split(".")) if host else ():
                node = node.below.setdefault(label, _Node())
            node.path = node = node.path or _Node()
            *whole, partial = path.split("/")
            for segment in whole:
                node = node.below.setdefault(segment, _Node())
            node.rules.append((partial, host + path, verdict))
            node.rules.sort(key=lambda r: -len(r[0]))

    @staticmethod
    def _in_path(node: _Node | None, path: str) -> tuple[str, str] | None:
        found = None
        for segment in path.split("/") if node else ():
            found = next(((rule, verdict) for start, rule, verdict in node.rules if segment.startswith(start)), found)
            node = node.below.get(segment)
            if node is None:
                break
        return found

    def match(self, host: str, path: str) -> tuple[str, str] | None:
        """The longest rule that fits and its verdict: the longer host first, then the longer path."""
        node, found = self.root, self._in_path(self.root.path, path)
        for label in reversed(host.split(".")):
            node = node.below.get(label)
            if node is None:
                break
            found = self._in_path(node.path, path) or found
        return found


def judge_urls(
    pages: DataFrame,
    rules: Iterable[tuple[str, str, str]],
    default: str = "allow",
    id_column: str = "page_id",
    url_column: str = "url",
) -> DataFrame:
    """Host, path, winning rule and verdict per row; URLs without a rule get the default.

    The host lies between the first `://` and the next `/`, `?` or `#`, with A-Z in lower
    case; the path follows up to `?` or `#`. A null URL or one without `://` has neither and
    gets the default verdict. Repeated rows and null ids are kept. Other columns are ignored.
    """
    trie = pages.sparkSession.sparkContext.broadcast(RuleTrie(rules))

    @F.pandas_udf(VERDICT_SCHEMA)
    def judge(host: pd.Series, path: pd.Series) -> pd.DataFrame:
        found = [trie.value.match(h, p) or (None, default) for h, p in zip(host, path)]
        return pd.DataFrame(found, columns=["rule", "verdict"])

    at = F.locate("://", F.col(url_column))
    rest = F.when(at > 0, F.expr(f"substring(`{url_column}`, locate('://', `{url_column}`) + 3)")).otherwise("")
    rest = F.coalesce(rest, F.lit(""))
    host = F.translate(F.regexp_extract(rest, r"^([^/?#]*)", 1), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    path = F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)
    parts = pages.select(F.col(id_column).alias("page_id"), host.alias("host"), path.alias("path"))
    judged = parts.withColumn("judged", judge("host", "path"))
    return judged.select("page_id", "host", "path", "judged.rule", "judged.verdict")
