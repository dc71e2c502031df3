"""Verdicts of urls against a plain search through links and rules. Urls and rules are made up for the tests."""

import random

from errorscope.llm.url_filters import RULE_TYPE, canonical_links, judge_pages

RULES = [("allow", "org", "/"), ("block", "a.org", "/x/"), ("block", "b.com", "/"), ("allow", "b.com", "/ok"), ("block", "c.net", "/q")]


def pages(spark, rows):
    return spark.createDataFrame([(*r, "k", 1) for r in rows], "page_id long, url string, html string, host string, component int")


def parts(url):
    if url is None or "://" not in url:
        return "", ""
    rest = url.split("://", 1)[1].split("#")[0].split("?")[0]
    host, slash, path = rest.partition("/")
    return host.lower(), slash + path


def own_rule(url):
    host, path = parts(url)
    fits = [(len(h + p), v == "allow", h + p, v) for v, h, p in RULES if (host == h or host.endswith("." + h)) and path.startswith(p)]
    return max(fits)[2:] if fits else (None, None)


def expected(urls, links):
    near = {}
    for a, b in links:
        a, b = a.split("#")[0], b.split("#")[0]
        near.setdefault(a, set()).add(b)
        near.setdefault(b, set()).add(a)
    found = []
    for url in urls:
        rule, verdict = own_rule(url)
        if verdict is None:
            seen, open_urls = set(), [url.split("#")[0]] if url else []
            while open_urls:
                u = open_urls.pop()
                if u not in seen:
                    seen.add(u)
                    open_urls += near.get(u, ())
            verdict = "block" if any(own_rule(u)[1] == "block" for u in seen) else "allow"
        found.append((*parts(url), rule, verdict))
    return found


def test_verdicts(spark):
    draw = random.Random(5)
    hosts = ["a.org", "www.a.org", "b.com", "M.B.com", "c.net", "d.net", "e.net", "xb.com", "org"]
    urls = [f"http://{draw.choice(hosts)}{draw.choice(['/x/', '/ok', '/q', '/', '', '/z?u=http://b.com/', '/x#top'])}{i % 7}" for i in range(300)]
    urls += [None, "", "no address", "http://b.com", "://c.net/q", "HTTP://A.ORG/x/1", urls[0], urls[0]]
    links = [(draw.choice(urls[:300]), draw.choice(urls[:300])) for _ in range(60)] + [("http://d.net/lone", "http://d.net/lone")]
    rules = spark.createDataFrame(RULES, RULE_TYPE)
    rows = judge_pages(pages(spark, [(i, u, None) for i, u in enumerate(urls)]), rules, spark.createDataFrame(links, "a string, b string")).collect()
    assert [tuple(r)[1:] for r in sorted(rows)] == expected(urls, links)


def test_links_named_by_html(spark):
    html = {
        "http://a.org/d/one": '<head><link rel="canonical" href="http://b.com/1?a=1&amp;b=2"></head>',
        "http://a.org/d/two?x": "<LINK href='/top' REL=canonical><link rel=stylesheet href=/s.css>",
        "http://a.org/d/three": '<meta http-equiv="refresh" content="0; url=//c.net/q#end">',
        "http://a.org/d/four": '<link rel="canonical" href="five">',
        "http://a.org": '<link rel="canonical" href="home">',
        "http://a.org/none": "<a href='/canonical'>x</a>",
    }
    rows = canonical_links(pages(spark, [(i, u, h) for i, (u, h) in enumerate(html.items())])).collect()
    assert {tuple(r) for r in rows} == {
        ("http://a.org/d/one", "http://b.com/1?a=1&b=2"), ("http://a.org/d/two?x", "http://a.org/top"),
        ("http://a.org/d/three", "http://c.net/q"), ("http://a.org/d/four", "http://a.org/d/five"), ("http://a.org", "http://a.org/home")}


def test_a_block_reaches_the_end_of_a_chain(spark):
    chain = [f"http://d.net/{i}" for i in range(12)] + ["http://b.com/"]
    rows = judge_pages(pages(spark, [(i, u, f'<link rel="canonical" href="{v}">') for i, (u, v) in enumerate(zip(chain, chain[1:], strict=False))]),
                       spark.createDataFrame(RULES, RULE_TYPE)).collect()
    assert {r["verdict"] for r in rows} == {"block"} and {r["rule"] for r in rows} == {None}


def test_empty_table(spark):
    assert judge_pages(pages(spark, [(1, None, None)]).limit(0), spark.createDataFrame([], RULE_TYPE)).count() == 0
