"""URL parts and rules on single cases, and the character models on hosts they have not seen."""

from __future__ import annotations

import random

from staybook.llm.url_filter import filter_urls

RULES = [("allow", "org", "/"), ("block", "bad.org", "/x/"), ("block", "net", "/")]


def test_parts_and_rules(spark):
    urls = {
        "HTTP://WWW.Bad.ORG/x/Y?z#f": ("www.bad.org", "/x/Y", "bad.org/x/", "block"),
        "http://bad.org/y": ("bad.org", "/y", "org/", "allow"),
        "http://notbad.org/x/": ("notbad.org", "/x/", "org/", "allow"),
        "http://a.net/x://b.org/": ("a.net", "/x://b.org/", "net/", "block"),
        "a.org/x": ("", "", None, None),
        "x://a.org?q=/": ("a.org", "", None, None),
        "": ("", "", None, None),
        None: ("", "", None, None),
    }
    rows = spark.createDataFrame([(k, u, "x") for k, u in enumerate(urls)], "page_id long, url string, host string")
    got = {r.page_id: r for r in filter_urls(rows, RULES).collect()}
    for k, (host, path, rule, verdict) in enumerate(urls.values()):
        assert (got[k].host, got[k].path, got[k].rule) == (host, path, rule)
        assert got[k].verdict == verdict or verdict is None and got[k].verdict in ("allow", "block")
    assert filter_urls(rows.limit(0), RULES).count() == 0
    assert {r.verdict for r in filter_urls(rows, []).collect()} == {"allow"}


def test_models_tell_unseen_hosts_apart(spark):
    pick = random.Random(5)
    good = lambda end: f"http://{''.join(pick.choice(['news', 'city', 'school', 'garden']) for _ in range(2))}{pick.randrange(99)}.{end}/a"
    bad = lambda end: f"http://{''.join(pick.choice('xqzjk0123456789') for _ in range(12))}.{end}/a"
    urls = [good("org") for _ in range(300)] + [bad("net") for _ in range(300)]
    urls += [good("com") for _ in range(100)] + [bad("com") for _ in range(100)]
    rows = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    got = {r.page_id: r.verdict for r in filter_urls(rows, RULES).collect()}
    right = sum(got[k] == "allow" for k in range(600, 700)) + sum(got[k] == "block" for k in range(700, 800))
    assert right >= 185
