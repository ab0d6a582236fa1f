"""URL rules against a plain search of the longest rule. All addresses are made up for the tests."""

import random

from shroud.llm import url_filter


def longest_rule(url, rules):
    host, path = url_filter.split_url(url)
    fits = [r for r in rules if ("." + host).endswith("." + r.partition("/")[0]) and path.startswith("/" + r.partition("/")[2])]
    best = max(fits, key=len, default=None)
    return best, rules.get(best, "allow")


def test_many_urls_and_false_positives(spark):
    rng = random.Random(2)
    urls = [f"http://h{rng.randrange(900)}.s{rng.randrange(40)}.example.{rng.choice(['com', 'net'])}/p{rng.randrange(9)}/q{k}/x" for k in range(4000)]
    urls += [None, "", "no address", "http://", "HTTP://H1.Example.COM", "http://h1.example.com/p1?x=://"]
    rules = {f"h{rng.randrange(900)}.s{rng.randrange(40)}.example.com/": rng.choice(["allow", "block"]) for _ in range(300)}
    rules |= {"com/": "allow", "example.net/p3/": "block", "s7.example.net/p3/": "allow"}
    table = spark.createDataFrame([(k, u, "x") for k, u in enumerate(urls)], "page_id long, url string, host string")
    found = {r.page_id: (r.rule, r.verdict) for r in url_filter.judge_urls(table, rules).collect()}
    assert found == {k: longest_rule(u, rules) for k, u in enumerate(urls)}
    assert url_filter.judge_urls(table.limit(0), rules).count() == 0


def test_cascade_ends_on_small_lists(spark):
    # Filters of 64 bits hold many keys wrongly; every level has to part some of them.
    known = spark.range(3000).selectExpr("xxhash64(id) h", "id < 3 listed")
    levels = url_filter.cascade(known)
    hashes = known.toPandas()
    assert (url_filter.listed(levels, hashes["h"].to_numpy().view("uint64")) == hashes["listed"]).all()
    assert len(levels) > 1
