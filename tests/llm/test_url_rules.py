import re

from pyspark.sql import functions as F

from access_audit.llm.url_rules import build_cascade, judge_urls

RULES = [
    ("com", "/", "allow"), ("example.com", "/en/", "block"), ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"), ("net", "/fr/", "block"), ("b.org", "/x/y/", "block"),
]
URLS = [
    None, "", "no scheme", "http://", "http://com", "http://com/", "HTTP://A.Example.COM/en/1?q=/fr/", "https://www.example.com/en/", "x://net/es",
    "x://net/es/", "x://a.net/fr/#top", "x://planet/fr/", "x://b.org/x/y/z", "x://b.org/x/y", "x://b.org//x/y/", "x://.net/es/", "x://net?/es/",
    "one://two://net/es/", "x://net/es/\n/more", "x://exAMPLE.com:80/en/", "x://example.com/EN/", "x://" + "a." * 3000 + "com/" + "d/" * 3000,
]


def expected(url):
    found = re.match(r"(?s).*?://([^/?#]*)([^?#]*)", url or "")
    host, path = found.groups() if found else ("", "")
    host = re.sub("[A-Z]", lambda m: m[0].lower(), host)
    fits = [r for r in RULES if (host == r[0] or host.endswith("." + r[0])) and path.startswith(r[1])]
    rule = max(fits, key=lambda r: len(r[0] + r[1]), default=None)
    return host, path, rule and rule[0] + rule[1], rule[2] if rule else "allow"


def test_verdicts_equal_a_search_of_all_rules(spark):
    rules = spark.createDataFrame(RULES + RULES[:2], "host string, path string, verdict string")
    pages = spark.createDataFrame([(i, u, "k", "r") for i, u in enumerate(URLS * 2)], "page_id long, url string, key string, rule string")
    rows = judge_urls(pages, rules).collect()
    assert {r.page_id: tuple(r)[1:] for r in rows} == {i: expected(u) for i, u in enumerate(URLS * 2)}


def test_empty_tables(spark):
    rules = spark.createDataFrame(RULES, "host string, path string, verdict string")
    pages = spark.createDataFrame([(1, "x://net/es/")], "page_id long, url string")
    assert judge_urls(pages.limit(0), rules).count() == 0
    assert judge_urls(pages, rules.limit(0)).first().verdict == "allow"


def test_cascade_is_exact_over_its_keys(spark):
    keys = spark.range(5000).select(
        F.xxhash64(F.lit(1), "id").alias("first"), F.xxhash64(F.lit(2), "id").alias("second"), (F.col("id") % 7 == 0).alias("member")
    )
    cascade = build_cascade(keys)
    table = keys.toPandas()
    assert len(cascade.levels) > 2
    assert (cascade.holds(table["first"].to_numpy(), table["second"].to_numpy()) == table["member"]).all()
