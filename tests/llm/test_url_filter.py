import random

from pyspark.sql import functions as F

from millrace.llm.url_filter import Cascade, judge_urls, listed_hosts


def test_cascade_is_exact(spark):
    rng = random.Random(9)
    keys = [f"h{i}.example" for i in range(4000)] + [""]
    for share in (0.0, 0.01, 0.5, 1.0):
        bad = {k for k in keys if rng.random() < share}
        universe = spark.createDataFrame([(k,) for k in keys * 2] + [(None,)], "key string")
        listed = spark.createDataFrame([(k,) for k in bad] + [("elsewhere",), (None,)], "key string")
        cascade = Cascade(universe, listed)
        rows = universe.select("key", cascade.contains(F.col("key")).alias("found")).collect()
        assert all(r.found == (r.key in bad) for r in rows)


def test_hosts_of_unwanted_sites_are_listed(spark):
    bad = ["free-bets.example.com", "www.cheap-pills.example.com", "m.ads-track.example.com", "adult-x.example.net", "mycasino1.example"]
    good = ["alphabet.example.com", "downloads.example.com", "sussex.example.org", "pillow.example.com", ""]
    pages = spark.createDataFrame([(f"http://{host}/a-bet/",) for host in bad + good] * 2 + [(None,)], "url string")
    assert sorted(r.key for r in listed_hosts(pages).collect()) == sorted(bad)


def test_rules_and_odd_urls(spark):
    urls = {
        "http://a.NET/x": ("a.net", "/x", "net/", "block"),
        "http://example.net/en/1?q#h": ("example.net", "/en/1", "example.net/en/", "allow"),
        "http://www.example.net/en": ("www.example.net", "/en", "net/", "block"),
        "http://notexample.com/de/": ("notexample.com", "/de/", None, "allow"),
        "http://m.example.com/de/2": ("m.example.com", "/de/2", "example.com/de/", "block"),
        "http://x.net": ("x.net", "", None, "allow"),
        "ftp://bad.org?to=http://x.net/": ("bad.org", "", None, "block"),
        "http://bad.org/fr/": ("bad.org", "/fr/", "org/fr/", "allow"),
        "http://a\nb.de/\n/c#d": ("a\nb.de", "/\n/c", None, "allow"),
        "no scheme/net/": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    pages = spark.createDataFrame([(i, u, "x") for i, u in enumerate(urls)] * 2, "page_id long, url string, host string")
    listed = spark.createDataFrame([("bad.org",)], "key string")
    rows = judge_urls(pages, listed).collect()
    assert len(rows) == 2 * len(urls)
    assert {(r.page_id, r.host, r.path, r.rule, r.verdict) for r in rows} == {
        (i, *want) for i, want in enumerate(urls.values())
    }
    assert judge_urls(pages.limit(0), listed).count() == 0
