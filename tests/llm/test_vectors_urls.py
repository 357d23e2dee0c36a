from __future__ import annotations

import math

import numpy as np

from courtcast.llm import queries
from courtcast.llm.top_k_search import top_k
from courtcast.llm.url_filter import judge_urls


def test_top_k_equals_brute_force(spark):
    rng = np.random.default_rng(2)
    vectors = [(i, [float(x) for x in rng.normal(size=6).round(1)], "x") for i in range(300)]
    odd = [(300, None, "x"), (301, [1.0, None], "x"), (302, [math.nan] * 6, "x"), (303, [math.inf] * 6, "x"), (304, [], "x"), (None, [1.0], "x")]
    rows = spark.createDataFrame([*vectors, *odd, (305, vectors[0][1], "x")], "vec_id long, embedding array<float>, score string")
    found = top_k(rows, rows.where("vec_id % 50 = 0")).collect()
    whole = {i: [math.floor(256 * float(np.float32(x))) for x in v] for i, v, _ in [*vectors, (304, [0.0] * 6, ""), (305, vectors[0][1], "")]}
    for q in range(0, 300, 50):
        scores = sorted((-sum(a * b for a, b in zip(whole[q], v)), i) for i, v in whole.items() if i != q)[:5]
        assert sorted((r["rank"], r.vec_id, r.score) for r in found if r.query_id == q) == [
            (n, i, -s) for n, (s, i) in enumerate(scores, 1)
        ]
    assert len(found) == 30
    few = rows.where("vec_id < 3")
    assert top_k(few, few).count() == 6
    assert top_k(rows.where("false"), rows).count() == 0


def test_top_k_with_repeated_rows(spark):
    rng = np.random.default_rng(4)
    rows = [(i, [float(x) for x in rng.normal(size=4).round(1)]) for i in range(60)]
    rows += [rows[50], rows[6], rows[6], (50, [2.0, 0.0, 0.0, 1.0])]  # copies, and an id with two vectors
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>").repartition(5)
    found = top_k(table, table.where("vec_id in (6, 50)")).collect()
    whole = [(i, tuple(math.floor(256 * float(np.float32(x))) for x in v)) for i, v in rows]
    expected = []
    for query in {row for row in whole if row[0] in (6, 50)}:
        others = list(whole)
        others.remove(query)
        scores = sorted((-sum(a * b for a, b in zip(query[1], v)), i) for i, v in others)[:5]
        expected += [(query[0], n, i, -s) for n, (s, i) in enumerate(scores, 1)]
    assert sorted(map(tuple, found)) == sorted(expected) and len(found) == 15


def test_the_longest_listed_url_decides(spark):
    listed = spark.createDataFrame(
        [("com", "/", "allow", 1), ("example.com", "/en/", "block", 1), ("www.example.com", "/en/", "allow", 1), ("bad.org", "", "block", 0)],
        "host string, path string, verdict string, priority int",
    )
    cases = {
        "http://WWW.Example.com/en/a?x=/y": ("www.example.com", "/en/a", "www.example.com/en/", "allow"),
        "https://m.example.com/en/#t": ("m.example.com", "/en/", "example.com/en/", "block"),
        "https://badexample.com/en/1": ("badexample.com", "/en/1", "com/", "allow"),
        "https://example.com": ("example.com", "", None, "allow"),
        "x://a.bad.org?u=http://b.com/": ("a.bad.org", "", "bad.org", "block"),
        "no scheme.com/": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    pages = spark.createDataFrame([(url, "clash") for url in [*cases, None]], "url string, host string")
    found = judge_urls(pages, listed).collect()
    assert len(found) == len(cases) + 1
    assert {r.url: (r.host, r.path, r.rule, r.verdict) for r in found} == cases
    assert judge_urls(pages.where("false"), listed).count() == 0
    assert judge_urls(pages, listed.where("false")).where("verdict = 'allow'").count() == len(found)


def test_unwanted_sites_are_blocked_under_all_domains(spark, tmp_path):
    hosts = ["blog.adult-x.example.net", "ads-track.example.org", "www.casino-win.example.net", "www.other.example.org"]
    pages = [(i, f"https://{host}/a") for i, host in enumerate(hosts)]
    spark.createDataFrame(pages, "page_id long, url string").write.parquet(str(tmp_path / "pages.parquet"))
    found = queries.page_verdicts(spark, str(tmp_path)).orderBy("page_id").collect()
    assert [r.verdict for r in found] == ["block", "block", "block", "allow"]
    (tmp_path / "sites.txt").write_text("# own list\nother.example.org\n")
    found = queries.page_verdicts(spark, str(tmp_path), str(tmp_path / "sites.txt")).orderBy("page_id").collect()
    assert [r.verdict for r in found] == ["allow", "allow", "allow", "block"]
