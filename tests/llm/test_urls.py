import random
import re

from leaseflow.llm import urls
from pyspark.sql import functions as F


def slow(url, rules, default="allow"):
    host, path = "", ""
    if url and "://" in url:
        rest = url.split("://", 1)[1]
        host = re.match(r"[^/?#]*", rest)[0]
        path = re.match(r"[^?#]*", rest[len(host) :])[0]
        host = re.sub("[A-Z]", lambda m: m[0].lower(), host)
    fits = [
        (len(h + p), len(h), v == "block", h + p, v)
        for h, p, v in rules
        if host and (host == h or host.endswith("." + h)) and path.startswith(p)
    ]
    best = max(fits, default=(0, 0, 0, None, default))
    return host, path, best[3], best[4]


ODD = [None, "", "x", "http://", "://a.net/es/", "HTTP://WWW.Example.COM/en/?q#f", "http://a.com?x=/en/", "a\n://b.com/\nx#"]


def test_matches_every_rule_in_turn(spark):
    rng = random.Random(3)
    label = lambda: rng.choice(["a", "b", "www", "com", "net", "É"])
    rules = [(".".join(label() for _ in range(rng.randint(1, 3))), rng.choice(["", "/", "/a", "/a/b", "/é"]), rng.choice(["allow", "block"])) for _ in range(40)]
    pages = ODD + ["http://" + ".".join(label() for _ in range(rng.randint(1, 4))) + rng.choice(["", "/", "/a", "/a/b/c", "/éa", "?a"]) for _ in range(300)]
    table = spark.createDataFrame(list(enumerate(pages)), "page_id long, url string").withColumn("verdict", F.lit(1))
    for own, block in ((rules, 7), (rules, 100), (urls.RULES, 100), ([], 1)):
        got = urls.judge(table, spark.createDataFrame(own, urls.RULE_SCHEMA), "block", block).collect()
        assert {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in got} == {
            i: slow(u, own, "block") for i, u in enumerate(pages)
        }


def test_equal_digests_are_told_apart(monkeypatch):
    monkeypatch.setattr(urls, "xxh64_intdigest", lambda text: len(text))
    rules = urls.Rules([("a.b", "/", "allow"), ("c.d", "/", "block")])
    found, allowed = rules.find(["c.d/", "x.y/", "a.b/", "long.host/"])
    assert found.tolist() == [True, False, True, False] and allowed.tolist() == [False, False, True, False]


def test_whole_table(spark, small):
    pages = spark.read.parquet(f"{small}/pages.parquet").select("page_id", "url").collect()
    got = {tuple(r) for r in urls.page_verdicts(spark, small).collect()}
    assert got == {(r.page_id, *slow(r.url, urls.RULES)) for r in pages}
