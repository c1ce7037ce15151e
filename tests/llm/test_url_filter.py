from __future__ import annotations

import re

import pytest

from driftlens.llm import url_filter


def plain_judgement(url, rules, default):
    """Every rule against the url; the longest host, then the longest path decides."""
    host = path = ""
    if url is not None and "://" in url:
        rest = url.split("://", 1)[1]
        host = re.split("[/?#]", rest)[0]
        path = re.split("[?#]", rest[len(host):])[0]
        host = re.sub("[A-Z]", lambda m: m[0].lower(), host)
    fitting = [(len(h), len(p), v == "block", v, h + p) for v, h, p in rules
               if (host == h or host.endswith("." + h)) and path.startswith(p)]
    best = max(fitting, default=None)
    return host, path, best and best[4], best[3] if best else default


URLS = [None, "", "no scheme.com/x", "http://", "HTTP://WWW.Example.COM/en/1", "https://example.com/en/", "https://example.com/en",
        "http://a.example.com/en/x?y#z", "http://example.com", "http://example.com?x=/en/", "http://notexample.com/en/1",
        "http://x.net/es/1", "http://x.net/est/1", "http://net/fr/", "http://com/", "http://com./", "http://a.com:80/", "http://\u00c9.com/a",
        "http://x.org/a://b.com/en/", "http://a.com/\nen/", "ftp://b.example.com//en/", "http://.com/", "http://x.com/" + "a/" * 5000]


@pytest.mark.parametrize("rules", [url_filter.PAGE_RULES, (
    ("allow", "com", ""), ("block", "com", "/e"), ("allow", "example.com", "/en"), ("block", "example.com", "/en"),
    ("allow", "net", "/es/1"), ("block", "net", "/"), ("allow", "x.com", "/a/a/"), ("block", "", "/"))])
def test_verdicts(spark, rules):
    pages = spark.createDataFrame([(i, u, "x") for i, u in enumerate(URLS)], "page_id long, url string, host string")
    got = {r.page_id: tuple(r)[1:] for r in url_filter.judge_urls(pages, rules, "allow").collect()}
    for i, url in enumerate(URLS):
        assert got[i] == plain_judgement(url, rules, "allow"), url


def test_tables(spark, data_dir):
    for folder in ("sf0.01", "odd"):
        pages = spark.read.parquet(f"{data_dir}/{folder}/pages.parquet").select("page_id", "url").collect()
        got = sorted(map(tuple, url_filter.judge_pages(spark, f"{data_dir}/{folder}").collect()), key=repr)
        assert got == sorted(((r.page_id, *plain_judgement(r.url, url_filter.PAGE_RULES, "allow")) for r in pages), key=repr)


def test_unknown_verdict_is_an_error():
    with pytest.raises(ValueError):
        url_filter.UrlTrie([("deny", "com", "/")])
