"""URL parts, rules and reputations, on invented addresses and the given pages."""
import re

from gridcast.llm.reputation import RULES, judge, page_verdicts, reputations, rule_table


def plain(url):
    if not url or "://" not in url:
        return "", "", None
    rest = re.split(r"[?#]", url.split("://", 1)[1])[0]
    cut = re.search(r"/", rest)
    host, path = (rest[:cut.start()], rest[cut.start():]) if cut else (rest, "")
    host = "".join(c.lower() if "A" <= c <= "Z" else c for c in host)
    fits = [r for r, _ in RULES if ("." + host).endswith("." + r.split("/")[0]) and path.startswith(r[r.index("/"):])]
    return host, path, max(fits, key=len, default=None)


ODD = [None, "", "no scheme", "http://", "https://A.Example.ORG/es/1?x=/", "x://org", "x://org/", "x://example.org/en/1#t",
       "x://notexample.org/es/", "x://a.com/de", "x://a.com/de/é", "x://a.com?b=://c.org/", "x://a.com/fr/ x", "x://..com/fr/"]


def test_parts_and_rules_on_odd_addresses(spark):
    pages = spark.createDataFrame([(i, u, "x", 1) for i, u in enumerate(ODD + ODD)], "page_id long, url string, host string, rule int")
    rows = judge(pages, rule_table(spark)).collect()
    assert len(rows) == 2 * len(ODD)
    for r in rows:
        host, path, rule = plain(ODD[r.page_id % len(ODD)])
        assert (r.host, r.path, r.rule) == (host, path, rule)
        assert r.verdict == dict(RULES)[rule] if rule else r.verdict in ("allow", "block")
    assert judge(pages.limit(0), rule_table(spark)).collect() == []


def test_given_pages(spark, sf):
    urls = {r.page_id: r.url for r in spark.read.parquet(f"{sf}/pages.parquet").collect()}
    rows = page_verdicts(spark, sf).collect()
    assert len(rows) == len(urls) and all((r.host, r.path, r.rule) == plain(urls[r.page_id]) for r in rows)


def test_hosts_shrink_towards_their_domain(spark):
    counts = [("bad.a.com", 50, 49), ("worse.a.com", 40, 40), ("new.a.com", 0, 0), ("one.b.com", 1, 1), ("good.b.com", 60, 1),
              ("fine.b.com", 70, 0), ("x.c.co.uk", 9, 0), ("y.d.co.uk", 8, 8), ("", 0, 0)]
    got = {r.host: r for r in reputations(spark.createDataFrame(counts, "host string, n long, blocked long")).collect()}
    assert len(got) == len(counts)
    assert got["new.a.com"].blocked_share > 0.8 > 0.6 > got["one.b.com"].blocked_share
    assert got["bad.a.com"].lower_bound > 0.5 > got["one.b.com"].lower_bound
    assert got["x.c.co.uk"].blocked_share < 0.3 < 0.7 < got["y.d.co.uk"].blocked_share


def test_pages_without_a_rule_follow_their_host(spark):
    # Made-up hosts: one blocked on nearly every ruled page, one allowed on them.
    urls = [f"x://bad.com/de/{i}" for i in range(60)] + [f"x://good.com/fr/{i}" for i in range(60)] + ["x://bad.com/other", "x://good.com/other"]
    rows = judge(spark.createDataFrame(list(enumerate(urls)), "page_id long, url string"), rule_table(spark)).orderBy("page_id").collect()
    assert [(r.rule, r.verdict) for r in rows[-2:]] == [(None, "block"), (None, "allow")]
