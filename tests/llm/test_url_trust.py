import random

import numpy as np

from lakehold.llm import jobs, url_trust

RULES = jobs.URL_RULES


def judged(spark, rows):
    pages = spark.createDataFrame([(i, *row, "x") for i, row in enumerate(rows)], "page_id int, url string, html string, host string")
    found = url_trust.judge_urls(pages, RULES).collect()
    return {r["page_id"]: tuple(r)[1:5] for r in found}, {r["host"]: (r["trust"], r["distrust"]) for r in found}


def test_rules_fit_subdomains_and_paths_and_the_longest_wins(spark):
    urls = {
        "https://a.NET/x": ("a.net", "/x", "net/", "block"),
        "https://www.example.net/en/1?q#f": ("www.example.net", "/en/1", "example.net/en/", "allow"),
        "https://example.net/de": ("example.net", "/de", "net/", "block"),
        "http://www.example.com/de/": ("www.example.com", "/de/", "example.com/de/", "block"),
        "http://badexample.com/de/": ("badexample.com", "/de/", None, "allow"),
        "x://org/fr/?": ("org", "/fr/", "org/fr/", "allow"),
        "https://a.net?x": ("a.net", "", None, "block"),
        "https://É.org/a://b": ("É.org", "/a://b", None, "allow"),
        "no scheme.net/": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    got, _ = judged(spark, [(url, None) for url in urls] * 2)
    assert got == dict(enumerate([*urls.values()] * 2))


def test_trust_follows_links_and_distrust_goes_against_them(spark):
    link = lambda *hosts: " ".join(f"<a class=x href='https://{host}/p'>x</a>" for host in hosts)
    rows = [
        ("https://good.org/fr/1", link("friend.com", "good.org")),
        ("https://friend.com/", link("second.com")),
        ("https://second.com/", "<p>https://bad.net</p>"),
        ("https://shady.com/", link("bad.net", "BAD.net")),
        ("https://far.com/", link("shady.com")),
        ("https://bad.net/", link("second.com")),
        ("https://lone.com/", None),
    ]
    got, hosts = judged(spark, rows)
    assert [got[i][3] for i in range(7)] == ["allow", "allow", "allow", "block", "block", "block", "allow"]
    assert hosts["friend.com"][0] > hosts["second.com"][0] > 0 == hosts["second.com"][1]
    assert hosts["shady.com"][1] > hosts["far.com"][1] > 0 == hosts["far.com"][0]
    assert abs(sum(trust for trust, _ in hosts.values()) - (0.15 + 0.15 * 0.85 + 0.15 * 0.85**2)) < 0.01


def test_ranks_equal_a_plain_pagerank(spark):
    rng, hosts = random.Random(5), 12
    links = [(a, b, rng.randint(1, 4)) for a in range(hosts) for b in rng.sample(range(hosts), 3) if a != b and a % 5]
    matrix, seed = np.zeros((hosts, hosts)), np.zeros(hosts)
    for a, b, n in links:
        matrix[b, a] = n / sum(m for c, _, m in links if c == a)
    seed[[1, 7]] = 0.25, 0.75
    plain = 0.15 * np.linalg.solve(np.eye(hosts) - 0.85 * matrix, seed)
    rows = spark.createDataFrame([("trust", str(a), str(b), n) for a, b, n in links], "kind string, host string, to string, links int")
    seeds = spark.createDataFrame([("trust", "1", 1.0), ("trust", "7", 3.0)], "kind string, host string, seed double")
    found = {int(r["host"]): r["rank"] for r in url_trust.spread(rows, seeds).collect()}
    assert sum(abs(found.get(host, 0.0) - plain[host]) for host in range(hosts)) < 0.01


def test_empty_table(spark):
    assert url_trust.judge_urls(spark.createDataFrame([], "page_id int, url string, html string"), RULES).count() == 0
