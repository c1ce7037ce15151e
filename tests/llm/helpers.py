"""Small tables and plain Python versions of what the operators compute."""

from __future__ import annotations

import re

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def documents(spark, rows, extra="source string"):
    """A documents table from (doc_id, text, ...) rows."""
    return spark.createDataFrame(rows, f"doc_id long, text string, {extra}")


def lower_ascii(text: str) -> str:
    return re.sub("[A-Z]+", lambda m: m[0].lower(), text)


def shingles(text: str | None, words: int = 5) -> set[tuple[str, ...]]:
    found = WORD.findall(lower_ascii(text or ""))
    if len(found) < words:
        return {tuple(found)} if found else set()
    return {tuple(found[i:i + words]) for i in range(len(found) - words + 1)}


def least_reachable(nodes, links) -> dict:
    """The smallest node that links lead to, for every node."""
    head = {n: n for n in nodes}

    def find(n):
        while head[n] != n:
            n = head[n]
        return n

    for a, b in links:
        a, b = find(a), find(b)
        head[max(a, b)] = min(a, b)
    return {n: find(n) for n in nodes}
