"""Judge URLs by rules, and hosts without a rule by the company they keep in the link graph.

Trust spreads along links from hosts that rules allow: who is linked by trusted hosts is trusted.
Distrust spreads against them from hosts that rules block: who links to blocked hosts is not. Both
are personalised PageRanks over the links between hosts.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakehold.workspace import new_run_dir

#: Share of its rank that a host passes on, and the total change at which to stop.
DAMPING, SETTLED = 0.85, 1e-3
#: A host's pages are blocked if distrust makes up more than this of all that has reached it.
DISTRUSTED = 0.5
LINK = r"(?i)<a\s[^>]*?href\s*=\s*[\"']?\s*(?:https?:)?//([^/?#\"'>\s]+)"


def lower_ascii(text: Column) -> Column:
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Both are empty for a null URL and one without `://`."""
    parts = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    url = F.coalesce(url, F.lit(""))
    return lower_ascii(F.regexp_extract(url, parts, 1)), F.regexp_extract(url, parts, 2)


def host_links(pages: DataFrame, html_column: str = "html") -> DataFrame:
    """How many links (`links`) the pages of each host have `to` each other host; `pages` has a `host` column."""
    found = F.regexp_extract_all(F.coalesce(F.col(html_column), F.lit("")), F.lit(LINK), F.lit(1))
    links = pages.select("host", F.explode(found).alias("to")).select("host", lower_ascii(F.col("to")).alias("to"))
    return links.where("host != '' and host != to").groupBy("host", "to").agg(F.count("*").alias("links"))


def spread(links: DataFrame, seeds: DataFrame) -> DataFrame:
    """The personalised PageRank of `seeds` (kind, host, seed) over `links` (kind, host, to, links), for each kind.

    Seeds of a kind count in proportion and make up 1 together; what reaches hosts without links is
    lost. Each round is written to the shared folder. The change shrinks by DAMPING or more in each, so
    it settles on any graph.
    """
    spark = links.sparkSession
    path = new_run_dir(spark, "url-trust")
    totals = seeds.groupBy("kind").agg(F.sum("seed").alias("total")).where("total > 0")
    start = seeds.join(totals, "kind").select("kind", "host", (F.col("seed") / F.col("total")).alias("seed"))
    out = links.groupBy("kind", "host").agg(F.sum("links").alias("out"))
    shares = links.join(out, ["kind", "host"]).select("kind", "host", "to", (F.col("links") / F.col("out")).alias("share"))
    start.write.parquet(f"{path}/start")
    shares.write.parquet(f"{path}/shares")
    start, shares = spark.read.parquet(f"{path}/start"), spark.read.parquet(f"{path}/shares")
    ranks = start.withColumnRenamed("seed", "rank")
    for step in count():
        passed = ranks.join(shares, ["kind", "host"])
        passed = passed.select("kind", F.col("to").alias("host"), DAMPING * F.col("rank") * F.col("share"), F.lit(0.0))
        kept = start.select("kind", "host", (1 - DAMPING) * F.col("seed"), F.lit(0.0))
        before = ranks.select("kind", "host", F.lit(0.0), "rank")
        rounds = kept.union(passed).union(before).toDF("kind", "host", "rank", "before").groupBy("kind", "host")
        rounds.agg(F.sum("rank").alias("rank"), F.sum("before").alias("before")).write.parquet(f"{path}/{step}")
        ranks = spark.read.parquet(f"{path}/{step}")
        change = ranks.agg(F.sum(F.abs(F.col("rank") - F.col("before")))).first()[0]
        ranks = ranks.select("kind", "host", "rank")
        if not change or change < SETTLED:
            break
    return ranks


def _rules_of_hosts(hosts: DataFrame, rules: list[tuple[str, str]]) -> DataFrame:
    """Each `host` with its `rules`, an array of (length, rule, path, verdict), longest first."""
    given = [(rule.partition("/")[0], rule, "/" + rule.partition("/")[2], verdict) for verdict, rule in rules]
    table = hosts.sparkSession.createDataFrame(given, "domain string, rule string, path string, verdict string")
    labels = F.split("host", r"\.")
    domains = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    found = hosts.select("host", F.explode(domains).alias("domain")).join(table, "domain")
    rule = F.struct(F.length("rule").alias("length"), "rule", "path", "verdict")
    return found.groupBy("host").agg(F.sort_array(F.collect_list(rule), asc=False).alias("rules"))


def judge_urls(pages: DataFrame, rules: list[tuple[str, str]], id_column: str = "page_id") -> DataFrame:
    """Every row's id, `host`, `path`, `rule`, `verdict`, and the host's `trust` and `distrust`.

    `pages` has `url` and `html`. A rule is a verdict, `allow` or `block`, with a domain and the
    beginning of a path, as in `example.org/en/`; it fits the domain and all its subdomains. The
    longest rule that fits decides. Without one, the page is blocked if distrust outweighs trust at
    its host. Hosts that neither reaches are allowed, as are URLs without a host.
    """
    host, path = host_and_path(F.col("url"))
    pages = pages.select(F.col(f"`{id_column}`").alias("id"), host.alias("host"), path.alias("path"), "html")
    urls = pages.drop("html")
    of_hosts = _rules_of_hosts(urls.select("host").distinct(), rules)
    fitting = F.filter("rules", lambda rule: F.startswith(F.col("path"), rule["path"]))
    urls = urls.join(of_hosts, "host", "left").withColumn("fit", F.get(fitting, F.lit(0))).drop("rules")

    links = host_links(pages)
    links = links.select(F.lit("trust").alias("kind"), "host", "to", "links").union(
        links.select(F.lit("distrust"), F.col("to"), F.col("host"), "links")
    )
    kind = F.when(F.col("fit.verdict") == "allow", "trust").otherwise("distrust")
    seeds = urls.where("fit is not null").groupBy(kind.alias("kind"), "host")
    seeds = seeds.agg(F.count("*").cast("double").alias("seed"))
    ranks = spread(links, seeds).groupBy("host").pivot("kind", ["trust", "distrust"]).agg(F.first("rank"))
    trust, distrust = (F.coalesce(name, F.lit(0.0)) for name in ("trust", "distrust"))
    judged = F.when(distrust > DISTRUSTED * (trust + distrust), "block").otherwise("allow")
    return urls.join(ranks, "host", "left").select(
        F.col("id").alias(id_column),
        "host",
        "path",
        F.col("fit.rule").alias("rule"),
        F.coalesce("fit.verdict", judged).alias("verdict"),
        trust.alias("trust"),
        distrust.alias("distrust"),
    )
