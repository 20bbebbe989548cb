"""URL verdicts and vector search against direct versions, and the corpus pipeline end to end."""

from __future__ import annotations

import random
from oracle import compare

from reelcast.llm import exact_dedup, url_filter, vector_search

# made up for the test
RULES = [("org", "/", "allow"), ("a.org", "/x", "block"), ("org", "/x", "allow"), ("b.com", "", "block"), ("b.com", "", "allow"), (None, "/", "block")]
URLS = ["http://A.org/xy?q", "https://c.a.org/x", "http://b.org/x#t", "http://org", "http://b.com", "http://ab.com/x", "b.com/x", None, "", "x://b.com?://org/", "http://é.org/é"]


def test_longest_rule_wins(spark):
    name = url_filter.write_rules(spark.createDataFrame(RULES, "host string, path string, verdict string"))
    pages = spark.createDataFrame([(k, u, "old") for k, u in enumerate(URLS)], "page_id long, url string, path string")
    rows = {r["page_id"]: r for r in url_filter.judge_urls(pages, name).collect()}
    for k, url in enumerate(URLS):
        host, path = url_filter.host_and_path(url)
        fits = [(len(h + p), v, h + p) for h, p, v in RULES[:-1] if (host == h or host.endswith("." + h)) and path.startswith(p)]
        best = max((f[0] for f in fits), default=None)
        want = (None, "allow") if best is None else ([f[2] for f in fits if f[0] == best][0], "block" if any(f[1] == "block" for f in fits if f[0] == best) else "allow")
        assert (rows[k]["host"], rows[k]["path"], rows[k]["rule"], rows[k]["verdict"]) == (host, path, *want)


def test_search_is_exact_with_ties_and_uneven_rows(spark):
    draw = random.Random(2)
    vectors = {k: [draw.randrange(-3, 4) for _ in range(5)] for k in range(300)} | {k: [1, 1, 1, 1, 1] for k in range(300, 420)} | {500: [2], 501: [], 502: [1 << 28] * 3}
    index = vector_search.build_index(spark.createDataFrame(list(vectors.items()), "id long, vector array<long>"), pivots=7)
    found = vector_search.search(index, index.placed.where("id % 10 = 0"), k=6).collect()
    for q in (k for k in vectors if k % 10 == 0):
        scores = sorted((-sum(a * b for a, b in zip(vectors[q], v)), i) for i, v in vectors.items() if i != q)[:6]
        assert [(-r["score"], r["vec_id"]) for r in sorted(found, key=lambda r: r["rank"]) if r["query_id"] == q] == scores


def test_search_of_nothing_and_of_fewer_rows_than_asked(spark):
    for rows in ([], [(0, [1, 2])], [(0, [1, 2]), (10, [3, 4])]):
        index = vector_search.build_index(spark.createDataFrame(rows, "id long, vector array<long>"))
        assert vector_search.search(index, index.placed).count() == len(rows) * (len(rows) - 1)


def test_exact_copies_match_sql(spark, folder):
    ok, message = compare(exact_dedup.exact_copies(spark, folder), exact_dedup.EXACT_COPIES_SQL, folder)
    assert ok, message
