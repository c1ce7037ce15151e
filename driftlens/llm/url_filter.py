"""Allow and block lists for urls, matched by host and path prefix.

The rules form a trie: first the host's labels from the right (``com``,
``example``, ``www``), then the path's segments from the left.  One walk down
the trie finds every rule that fits a url, and the deepest one decides.  The
trie is broadcast; its size is that of the rule list the caller passes in.
"""

from __future__ import annotations

import re
from collections.abc import Iterable
from dataclasses import dataclass, field

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from driftlens.sources.tables import read_table

URL = re.compile(r"^.*?://([^/?#]*)([^?#]*)", re.DOTALL)
LOWER = {upper: upper + 32 for upper in range(ord("A"), ord("Z") + 1)}

#: Rules used by :func:`judge_pages`: verdict, host, path.
PAGE_RULES = (
    ("allow", "com", "/"),
    ("block", "example.com", "/en/"),
    ("allow", "www.example.com", "/en/"),
    ("block", "net", "/es/"),
    ("block", "net", "/fr/"),
)


def host_and_path(url: str | None) -> tuple[str, str]:
    """Host (A-Z lower-cased) and path of a url; both empty without ``://``."""
    found = URL.match(url) if url is not None else None
    return (found[1].translate(LOWER), found[2]) if found else ("", "")


@dataclass
class Node:
    """One host label or path segment; ``ends`` maps the start of the next segment to a rule."""

    labels: dict[str, Node] = field(default_factory=dict)
    segments: dict[str, Node] = field(default_factory=dict)
    ends: dict[str, tuple[str, str]] = field(default_factory=dict)


class UrlTrie:
    """Rules by reversed host labels, then path segments.

    A rule fits its host and all subdomains when the url's path starts with
    the rule's path.  The rule with the longest host wins, then the one with
    the longest path; of an allow and a block entry for the same place, the
    block entry wins.
    """

    def __init__(self, rules: Iterable[tuple[str, str, str]]):
        self.root = Node()
        for verdict, host, path in rules:
            if verdict not in ("allow", "block"):
                raise ValueError(f"unknown verdict {verdict!r}")
            node = self.root
            host = host.translate(LOWER)
            for label in reversed(host.split(".")):
                node = node.labels.setdefault(label, Node())
            *whole, start = path.split("/")
            for segment in whole:
                node = node.segments.setdefault(segment, Node())
            if node.ends.get(start, ("",))[0] != "block":
                node.ends[start] = (verdict, host + path)

    def match(self, host: str, path: str) -> tuple[str, str] | None:
        """Verdict and text of the rule that decides, or None."""
        node, hosts = self.root, []
        for label in reversed(host.split(".")):
            node = node.labels.get(label)
            if node is None:
                break
            hosts.append(node)
        segments = path.split("/")
        for node in reversed(hosts):
            best = None
            for segment in segments:
                fitting = [start for start in node.ends if segment.startswith(start)]
                if fitting:
                    best = node.ends[max(fitting, key=len)]
                node = node.segments.get(segment)
                if node is None:
                    break
            if best:
                return best
        return None


def judge_urls(pages: DataFrame, rules: Iterable[tuple[str, str, str]], default: str = "allow") -> DataFrame:
    """``page_id, host, path, rule, verdict`` for every row of ``pages``.

    ``rules`` are (verdict, host, path).  Urls that no rule fits get the
    ``default`` verdict and a NULL rule; so do NULL urls and texts without
    ``://``, whose host and path are empty.  Repeated rows are judged each;
    other columns are ignored.
    """
    shared = pages.sparkSession.sparkContext.broadcast(UrlTrie(rules))

    @F.pandas_udf("host string, path string, rule string, verdict string")
    def judge(urls: pd.Series) -> pd.DataFrame:
        rows = []
        for url in urls:
            host, path = host_and_path(url)
            verdict, rule = shared.value.match(host, path) or (default, None)
            rows.append((host, path, rule, verdict))
        return pd.DataFrame(rows, columns=["host", "path", "rule", "verdict"])

    return pages.select("page_id", judge(F.col("url").cast("string")).alias("found")).select("page_id", "found.*")


def judge_pages(spark: SparkSession, root: str) -> DataFrame:
    """Judge the url of every crawled page in folder ``root`` by :data:`PAGE_RULES`."""
    return judge_urls(read_table(spark, root, "pages"), PAGE_RULES)
