"""URL filters against a plain loop over all rules."""

from __future__ import annotations

import re

from tabkit.llm.url_filter import filter_urls

HOST_RULES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow",
              "bare.io": "block"}
PATTERNS = ["^casino^", "^ads^*^track^", "free-"]
# Made-up addresses for the test.
URLS = ["http://A.Example.NET/en/1", "https://x.net", "https://x.net/", "http://example.com/de/?a", "http://casino.org/x",
        "http://megacasino.org/x", "http://b.org/fr/casino", "http://b.org/ads/9/track", "http://b.org/Track/ads",
        "http://q.free-stuff.org", "http://bare.io", "http://a.bare.io?x", "http://rebare.io/", None, "", "casino/x",
        "mailto:a", "http://", "http://example.com/DE/1", "http://x.org#/ads/track", "a://b.net/x://c.org/fr/",
        "http://example.network/en/", "http://ünet/é", "http://x.net/\nfree-"]


def judged_by_hand(url):
    host = path = ""
    if url and "://" in url:
        rest = url.split("://", 1)[1]
        host = re.match(r"[^/?#]*", rest)[0]
        path = re.match(r"[^?#]*", rest[len(host):])[0]
        host = "".join(c.lower() if c.isascii() else c for c in host)
    best = None
    for rule in HOST_RULES:
        name, _, tail = rule.partition("/")
        if (host == name or host.endswith("." + name)) and path.startswith("/" + tail if "/" in rule else ""):
            best = max(best or "", rule, key=len)
    text = f" {(url or '').lower()} "
    blocked = (re.search(r"[^a-z0-9]casino[^a-z0-9]", text) or re.search(r"[^a-z0-9]ads[^a-z0-9].*[^a-z0-9]track[^a-z0-9]", text)
               or "free-" in text)
    return host, path, best, HOST_RULES[best] if best else "block" if blocked else "allow"


def test_verdicts_equal_a_loop_over_all_rules(spark):
    pages = spark.createDataFrame([(n, url, "x") for n, url in enumerate(URLS)], "page_id long, url string, rule string")
    found = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in filter_urls(pages, HOST_RULES, PATTERNS).collect()}
    assert found == {n: judged_by_hand(url) for n, url in enumerate(URLS)}


def test_empty_table_and_no_rules(spark):
    pages = spark.createDataFrame([(1, "http://x.net/"), (1, "http://x.net/"), (None, None)], "page_id long, url string")
    assert filter_urls(pages.where("false"), HOST_RULES, PATTERNS).count() == 0
    assert [r.verdict for r in filter_urls(pages, {}, []).collect()] == ["allow"] * 3
