from __future__ import annotations

from paygraph.llm.url_filter import Rule, judge_urls

RULES = [Rule("org/", "allow"), Rule("bad.org/x", "block"), Rule("net/", "block")]
#: URLs made up for the test, with host, path and fitting rule.
CASES = [
    (None, "", "", None),
    ("", "", "", None),
    ("no scheme.org/a", "", "", None),
    ("http://A.Bad.ORG/x1?q=/y", "a.bad.org", "/x1", "bad.org/x"),
    ("http://notbad.org/x1#f", "notbad.org", "/x1", "org/"),
    ("http://bad.org?x", "bad.org", "", None),
    ("ftp://é.net/", "é.net", "/", "net/"),
    ("http://net/a://b/c", "net", "/a://b/c", "net/"),
    ("http://other.com/" + "long/" * 5000, "other.com", "/" + "long/" * 5000, None),
]


def judged(spark, urls, rules=RULES):
    pages = spark.createDataFrame([(i, u, "kept out") for i, u in enumerate(urls)], "page_id bigint, url string, host string")
    return {r.page_id: r for r in judge_urls(pages, rules).collect()}


def test_hosts_paths_and_longest_rules(spark):
    rows = judged(spark, [c[0] for c in CASES])
    assert [(rows[i].host, rows[i].path, rows[i].rule) for i in range(len(CASES))] == [c[1:] for c in CASES]
    verdicts = {r.pattern: r.verdict for r in RULES}
    assert all(r.verdict == verdicts.get(r.rule, r.verdict) for r in rows.values())


def test_trees_carry_the_rules_to_other_hosts(spark):
    labelled = [f"http://a{i % 7}.org/{i}" for i in range(300)] + [f"http://b{i % 7}.net/p?id={i}&s={i * 977}&t={i}" for i in range(300)]
    others = [f"http://c.com/{i}" for i in range(30)] + [f"http://d.com/p?id={i}&s={i * 877}&t={i}" for i in range(30)]
    rows = judged(spark, labelled + others)
    assert [rows[600 + i].verdict for i in range(60)] == ["allow"] * 30 + ["block"] * 30


def test_suffix_rates_cover_labels_outside_the_sample(spark, monkeypatch):
    from paygraph.llm import url_filter

    monkeypatch.setattr(url_filter, "FIT_ROWS", 100)
    sites = {f"http://s{i}.{'org' if i % 2 else 'net'}/p": i % 2 for i in range(60)}
    urls = [f"{site}{n}" for site in sites for n in range(40)]
    # The same hosts' URLs tell nothing but their domain; few domains have URLs in the sample of 100.
    rows = judged(spark, urls, [Rule(f"s{i}.{'org' if i % 2 else 'net'}/p{n}", "allow" if i % 2 else "block") for i in range(60) for n in (1, 2, 3)])
    right = [rows[i].verdict == ("allow" if ".org" in u else "block") for i, u in enumerate(urls)]
    assert sum(right) > 0.95 * len(right)


def test_without_rules_or_rows(spark):
    assert judged(spark, ["http://a.org/"], [])[0].verdict == "allow"
    assert judged(spark, ["http://a.net/", "http://x.com/"])[1].verdict == "block"
    assert judged(spark, []) == {}
