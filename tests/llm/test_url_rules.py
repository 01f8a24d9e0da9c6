"""Url rules against plain readings of the same urls, which the tests make up."""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from tidewater.llm import url_rules


def test_listed_rules(spark):
    cases = {
        "https://WWW.Example.ORG/es/5?x=/": ("www.example.org", "/es/5", "example.org/es/", "block"),
        "http://example.org/en/12#top": ("example.org", "/en/12", "example.org/en/1", "block"),
        "http://example.org/en/2": ("example.org", "/en/2", "org/", "allow"),
        "http://badexample.org/es/": ("badexample.org", "/es/", "org/", "allow"),
        "http://a.com/fr/": ("a.com", "/fr/", "com/fr/", "allow"),
        "http://a.com/fr": ("a.com", "/fr", None, "allow"),
        "http://x.org?q=1": ("x.org", "", None, "allow"),
        "x://y://z.com/de/": ("y:", "//z.com/de/", None, "allow"),
        "://com/de/#": ("com", "/de/", "com/de/", "block"),
        "http://ÄB.org/Ä": ("Äb.org", "/Ä", "org/", "allow"),
        "no address": ("", "", None, "allow"), "": ("", "", None, "allow"), None: ("", "", None, "allow"),
    }
    rows = [(i, url, "old", "old") for i, url in enumerate(cases)] * 2
    found = url_rules.filter_urls(spark.createDataFrame(rows, "page_id long, url string, host string, tokens string"))
    got = sorted((r["page_id"], r["host"], r["path"], r["rule"], r["verdict"]) for r in found.collect())
    assert got == sorted([(i, *want) for i, want in enumerate(cases.values())] * 2)


def test_tokens(spark):
    url = "https://m.Shop-24.example.com/en/2024/a_b.html?utm_source=x&page=3#part"
    found = spark.range(1).select(url_rules.tokens(F.lit(url)).alias("t")).first()["t"]
    assert found == ["h:m", "h:shop", "h:#", "h:example", "h:com", "p:en", "p:#", "p:a", "p:b", "p:html",
                     "q:utm", "q:source", "q:x", "q:page", "q:#"]


def test_mined_rules_equal_all_combinations(spark):
    random = np.random.default_rng(5)
    rows = []
    for _ in range(300):
        held = [t for t, share in zip("abcdef", (0.5, 0.4, 0.3, 0.5, 0.2, 0.1)) if random.random() < share]
        bad = "a" in held and "b" in held or "e" in held and random.random() < 0.95
        # Tokens x, y and z always come together.
        rows.append((held + ["x", "y", "z"] * ("c" in held and "d" in held) + ["all"], "block" if bad else "allow"))
    labelled = spark.createDataFrame(rows, "tokens array<string>, verdict string")
    rules = url_rules.mine_rules(labelled)
    got = {frozenset(r["tokens"]): (r["verdict"], r["mined_rule"]) for r in url_rules.judge(labelled, rules).collect()}

    sure = {frozenset(r["antecedent"]): r["confidence"] for r in rules.collect()}
    for held in {frozenset(tokens) for tokens, _ in rows}:
        best = (0, 0, None)
        for n in range(1, 5):
            for combination in combinations(sorted(held - {"all", "y", "z"}), n):
                verdicts = [v for tokens, v in rows if set(combination) <= set(tokens)]
                for verdict in ("allow", "block"):
                    surety = verdicts.count(verdict) / len(verdicts)
                    if verdicts.count(verdict) >= url_rules.MIN_URLS and surety >= url_rules.MIN_CONFIDENCE:
                        best = max(best, (surety, verdicts.count(verdict), verdict))
        verdict, rule = got.get(held, (None, None))
        assert verdict == best[2]
        assert verdict is None or sure[frozenset(rule.split())] == pytest.approx(best[0])


def test_unlisted_urls_follow_the_mined_rules(spark):
    urls = ([f"http://a{i}.org/en/{i + 20}" for i in range(40)] + [f"http://example.org/es/{i}" for i in range(40)]
            + [f"http://example.org/fr/{i}" for i in range(40)] + ["https://shop.net/es/7", "https://shop.net/en/7", "https://shop.net/it"])
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    verdicts = {r["page_id"]: r["verdict"] for r in url_rules.filter_urls(pages).filter("rule IS NULL").collect()}
    assert verdicts == {120: "block", 121: "allow", 122: "allow"}


def test_empty_table(spark):
    assert url_rules.filter_urls(spark.createDataFrame([], "page_id long, url string")).count() == 0
