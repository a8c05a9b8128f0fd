"""URL rules on hand-picked addresses, and the spread of trust against a power iteration over a matrix."""

import random

import numpy as np
import pytest

from inkstone.llm.storage import Workspace
from inkstone.llm.url_filters import DAMPING, host_links, host_verdicts, judge_pages

#: Made-up rules and addresses.
RULES = [("com", "/", "allow"), ("Shop.com", "/en/", "block"), ("www.shop.com", "/en/", "allow"), ("net", "/es/", "block")]


@pytest.fixture
def rules(spark):
    return spark.createDataFrame(RULES, "host string, path string, verdict string")


ADDRESSES = [
    ("http://WWW.Shop.COM/en/1?q=/x#y", "www.shop.com", "/en/1", "www.shop.com/en/", "allow"),
    ("https://m.shop.com/en/", "m.shop.com", "/en/", "shop.com/en/", "block"),
    ("https://workshop.com/en/", "workshop.com", "/en/", "com/", "allow"),
    ("x://a.com", "a.com", "", None, "allow"),
    ("http://b.net/ES/", "b.net", "/ES/", None, "allow"),
    ("http://É.net/es/?a://b", "É.net", "/es/", "net/es/", "block"),
    ("a.com/en/", "", "", None, "allow"),
    (None, "", "", None, "allow"),
]


def test_longest_rule_wins(spark, rules):
    pages = spark.createDataFrame([(i, a[0], None, "clash") for i, a in enumerate(ADDRESSES)], "page_id long, url string, html string, verdict string")
    got = judge_pages(pages, rules).orderBy("page_id").collect()
    assert [tuple(r)[1:5] for r in got] == [a[1:] for a in ADDRESSES]


def test_links_are_read_from_absolute_anchors(spark):
    html = '<a href="http://B.org/x">b</a><A class=c href=//c.org>c</A><a href="/own">o</a><a href=\'https://a.org\'>a</a><link href="http://d.org">'
    pages = spark.createDataFrame([("http://a.org/", html), ("http://a.org/2", html), (None, html), ("http://a.org", None)], "url string, html string")
    assert {tuple(r) for r in host_links(pages).collect() if r["source"]} == {("a.org", "b.org", 2), ("a.org", "c.org", 2)}
    assert host_links(spark.createDataFrame([("http://a.org/", "<a " * 300_000)], "url string, html string")).collect() == []


def test_shares_match_a_power_iteration(spark):
    rng = random.Random(2)
    n = 12
    links = {(i, j): rng.randint(1, 5) for i in range(n) for j in range(n) if i != j and i < 10 and rng.random() < 0.25}
    seeds = {(0, "allow"): 3, (1, "allow"): 1, (2, "block"): 2, (0, "block"): 1}

    def weights(kind):
        matrix = np.zeros((n, n))
        for (i, j), count in links.items():
            matrix[(i, j) if kind == "allow" else (j, i)] = count
        sums = matrix.sum(axis=1, keepdims=True)
        matrix = np.divide(matrix, sums, out=np.zeros_like(matrix), where=sums > 0)
        start = np.array([seeds.get((i, kind), 0) for i in range(n)], dtype=float)
        start /= start.sum()
        weight = start
        for _ in range(500):
            sent = DAMPING * weight @ matrix
            weight = sent + start * (1 - sent.sum())
        return weight

    edges = spark.createDataFrame([(f"h{i}", f"h{j}", c) for (i, j), c in links.items()], "source string, target string, links long")
    starts = spark.createDataFrame([(f"h{i}", kind, c) for (i, kind), c in seeds.items()], "host string, verdict string, pages long")
    got = {r["host"]: r["block_share"] for r in host_verdicts(edges, starts, Workspace(spark, "test"), rounds=60).collect()}
    trust, distrust = weights("allow"), weights("block")
    want = {f"h{i}": distrust[i] / (trust[i] + distrust[i]) for i in range(n) if trust[i] + distrust[i] > 0}
    assert got.keys() == want.keys() and all(abs(got[h] - want[h]) < 1e-4 for h in want)


def test_links_decide_where_no_rule_does(spark, rules):
    """A farm links to a blocked page, a club is linked by an allowed one; repeated pages keep their rows."""
    pages = spark.createDataFrame([
        (1, "http://farm.org/", '<a href="http://bad.net/es/">x</a>'), (1, "http://farm.org/", None), (2, "http://bad.net/es/", None),
        (3, "http://good.com/", '<a href="http://club.org/">x</a>'), (4, "http://club.org/", None), (5, "http://alone.org/", None),
    ], "page_id long, url string, html string")
    got = sorted((r["page_id"], r["verdict"]) for r in judge_pages(pages, rules).collect())
    assert got == [(1, "block"), (1, "block"), (2, "block"), (3, "allow"), (4, "allow"), (5, "allow")]
    assert judge_pages(pages.limit(0), rules).collect() == []
