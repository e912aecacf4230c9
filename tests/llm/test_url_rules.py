from __future__ import annotations

import os

from pyspark.sql import functions as F

from rillflow.llm import url_rules as m

URLS = [
    None,
    "",
    "no scheme.org/es/",
    "http://",
    "https://Example.ORG",
    "https://example.org/es/7?x=/en/1#y",
    "https://a.b.example.org/en/1",
    "https://a.example.org/en/198/es/",
    "https://badexample.org/es/1",
    "http://x.com/fr/1://y.org/",
    "http://com/de/",
    "http://telecom/de/",
    "http://x.com?/de/",
    "http://x.com:80/de/1",
    "http://spam-site.example.net/text",
    "http://x.example.net/a/feed/b",
    "HTTP://É.Net/\n/login/",
]


def plain(url):
    """Every rule tried on every address by plain text comparison."""
    host = path = ""
    if url and "://" in url:
        rest = url.split("://", 1)[1]
        end = min([i for i, c in enumerate(rest) if c in "/?#"], default=len(rest))
        host = "".join(c.lower() if "A" <= c <= "Z" else c for c in rest[:end])
        path = rest[end:].split("?")[0].split("#")[0]
    fits = []
    for rule in m.SITE_RULES:
        domain, start = rule.pattern.split("/", 1)
        if (host == domain or host.endswith("." + domain)) and path.startswith("/" + start):
            fits.append(rule)
    best = max(fits, key=lambda r: len(r.pattern), default=None)
    return host, path, best and best.pattern, best and best.verdict


def check(pages, found):
    urls = {r.page_id: r.url for r in pages.collect()}
    rows = found.collect()
    assert len(rows) == len(urls)
    for r in rows:
        host, path, rule, verdict = plain(urls[r.page_id])
        assert (r.host, r.path, r.rule) == (host, path, rule), urls[r.page_id]
        assert r.verdict == (verdict or (m.BLOCK if r.general_rule else m.ALLOW))
    return {urls[r.page_id]: r for r in rows}


def test_odd_addresses(spark):
    pages = spark.createDataFrame(list(enumerate(URLS)), "page_id long, url string").withColumn("host", F.lit(1))
    found = check(pages, m.judge(pages, m.SITE_RULES, m.GENERAL_RULES))
    assert [found[u].verdict for u in URLS[-3:]] == ["block"] * 3
    assert m.judge(pages.limit(0), m.SITE_RULES, []).collect() == []
    assert {r.verdict for r in m.judge(pages, [], []).collect()} == {"allow"}


def test_each_site_rule_gives_its_own_verdict(spark):
    expected = {
        "http://a.org/x": ("org/", "allow"),
        "http://example.org/es/1": ("example.org/es/", "block"),
        "http://example.org/en/1": ("example.org/en/1", "block"),
        "http://www.example.org/en/19": ("example.org/en/1", "block"),
        "http://example.org/en/2": ("org/", "allow"),
        "http://a.com/fr/1": ("com/fr/", "allow"),
        "http://a.com/de/1": ("com/de/", "block"),
    }
    pages = spark.createDataFrame(list(enumerate(expected)), "page_id long, url string")
    found = m.judge(pages, m.SITE_RULES, m.GENERAL_RULES).collect()
    urls = list(expected)
    assert {urls[r.page_id]: (r.rule, r.verdict) for r in found} == expected


def test_general_rules_hit_whole_words_and_endings(spark):
    allowed = [
        "http://www.json.net", "http://www.executive-guide.net/", "http://blog.gifts.net/a", "http://www.zipcar.net",
        "http://a.net/data.json", "http://a.net/login", "http://a.net/research/x", "http://a.net/x.js/about", "http://casinos.net/", "http://a.net/casino",
    ]
    blocked = [
        "http://a.net/lib/menu.js", "http://a.net/PHOTO.JPG?x=1", "http://best-casino.net", "http://a.casino.b.net/x",
        "http://a.net/login/", "http://a.net/shop/cart/3", "http://a.net/x/wp-admin/y",
    ]
    pages = spark.createDataFrame(list(enumerate(allowed + blocked)), "page_id long, url string")
    found = {r.page_id: r.verdict for r in m.judge(pages, m.SITE_RULES, m.GENERAL_RULES).collect()}
    assert [u for i, u in enumerate(allowed) if found[i] != "allow"] == []
    assert [u for i, u in enumerate(blocked, len(allowed)) if found[i] != "block"] == []
    assert "" not in m.RuleIndex(m.SITE_RULES + m.GENERAL_RULES, {}).by_token


def test_stored_pages(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    check(spark.read.parquet(f"{folder}/pages.parquet"), m.page_verdicts(spark, folder))


def test_rules_are_filed_under_their_rarest_token():
    index = m.RuleIndex([m.Rule("common.rare.org/en/1", "block")], {"common": 9, "rare": 2, "org": 99, "en": 50})
    assert list(index.by_token) == ["rare"]
