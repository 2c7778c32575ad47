"""Url rules against a plain test of every rule on every url."""

from urllib.parse import quote

from creditstress.llm.url_rules import UrlRule, judge_urls, site_rule

SITES = [("allow", "com/"), ("block", "example.com/en/"), ("allow", "www.example.com/en/"), ("block", "net/es/")]


def plain(url):
    host, path = "", ""
    if url and "://" in url:
        rest = url.split("://", 1)[1]
        end = min([rest.find(c) for c in "/?#" if c in rest], default=len(rest))
        host, path = rest[:end], rest[end:].split("?")[0].split("#")[0]
        host = "".join(c.lower() if c.isascii() else c for c in host)
    fitting = [(len(site), site, action) for action, site in SITES
               if (host == site.split("/", 1)[0] or host.endswith("." + site.split("/", 1)[0])) and path.startswith("/" + site.split("/", 1)[1])]
    _, rule, action = max(fitting, default=(0, None, "allow"))
    return host, path, rule, action


def test_site_rules_equal_a_plain_search(spark):
    hosts = ["example.com", "www.example.com", "a.www.EXAMPLE.com", "example.com.net", "x.net", "net", "com", "anexample.com", "example.com:80", "É.com"]
    urls = [f"http://{h}{p}" for h in hosts for p in ("", "/", "/en", "/en/", "/en/a?x=/es/", "/es/#top", "?a://b/en/", "/EN/")]
    urls += [None, "", "no scheme", "//com/", "://com/", "a\nb://com/x\ny", "http://" + quote("x" * 50_000) + ".com/"]
    pages = spark.createDataFrame([(i, url, "x") for i, url in enumerate(urls)], "page_id long, url string, rule string")
    found = {r.page_id: tuple(r)[1:] for r in judge_urls(pages, [site_rule(*s) for s in SITES]).collect()}
    assert found == {i: plain(url) for i, url in enumerate(urls)}


def test_patterns_decide_where_no_site_rule_fits(spark):
    rules = [site_rule("allow", "good.org/"), UrlRule("block", "||ads."), UrlRule("block", "/login^"), UrlRule("allow", "/login/help"), UrlRule("block", "||x*y.org/")]
    urls = ["http://ads.org/", "http://ads.good.org/", "http://a.org/login", "http://a.org/loginx", "http://a.org/login/help", "http://xandy.org/", "http://loads.org/"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    found = [(r.rule, r.verdict) for r in judge_urls(pages, rules).orderBy("page_id").collect()]
    assert found == [(None, "block"), ("good.org/", "allow"), (None, "block"), (None, "allow"), (None, "allow"), (None, "block"), (None, "allow")]


def test_no_rules_or_urls(spark):
    pages = spark.createDataFrame([(1, "http://a/"), (1, "http://a/")], "page_id long, url string")
    assert [r.verdict for r in judge_urls(pages, []).collect()] == ["allow", "allow"]
    assert judge_urls(pages.limit(0), [site_rule("block", "a/")]).count() == 0
