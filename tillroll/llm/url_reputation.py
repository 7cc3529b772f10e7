"""URL filtering by host and path rules, and by shrunken host reputation where none fits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.common import staged

# (verdict, host and path): a rule fits the host, its subdomains and paths below its path.
RULES = (("block", "net/"), ("allow", "example.net/en/"), ("block", "example.com/de/"),
         ("allow", "org/fr/"))
# Suffixes of two labels below which names are registered.
SUFFIXES = ("ac.uk", "co.uk", "gov.uk", "org.uk", "com.au", "net.au", "org.au", "co.nz", "co.jp", "co.kr",
            "co.in", "co.za", "com.br", "com.cn", "com.mx", "com.tr")
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def with_url_parts(pages: DataFrame, suffixes: tuple[str, ...] = SUFFIXES) -> DataFrame:
    """Add host, path, registered domain and suffix of `url`.

    The suffix is the last label, or the last two if `suffixes` has them; the domain has one
    label more.
    The host follows the first "://"; without one, and for null, all parts are empty.
    """
    url = F.coalesce("url", F.lit(""))
    host = F.translate(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), UPPER, LOWER)
    two = F.substring_index(host, ".", -2)
    long = two.isin(*suffixes)
    return pages.withColumns({
        "host": host, "path": F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1),
        "domain": F.when(long, F.substring_index(host, ".", -3)).otherwise(two),
        "suffix": F.when(long, two).otherwise(F.substring_index(host, ".", -1))})


def _fitting_rule(rules: tuple[tuple[str, str], ...]) -> F.Column:
    """The longest rule that fits host and path, as a struct (rule, verdict)."""
    found = F.lit(None).cast("struct<rule:string,verdict:string>")
    for verdict, rule in sorted(rules, key=lambda r: (len(r[1]), r[1])):
        name, slash, path = rule.partition("/")
        fits = ((F.col("host") == name) | F.col("host").endswith(f".{name}")) & F.col("path").startswith(
            slash + path)
        found = F.when(fits, F.struct(F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict"))
                       ).otherwise(found)
    return found


def _shrink(groups: DataFrame, parents: DataFrame, parent: str) -> DataFrame:
    """Beta posterior (a bad, b good) of each group under a prior around its parent's mean.

    The prior's strength is the method-of-moments estimate for the beta-binomial: the less
    groups differ from their parents beyond chance, the harder they are pulled there.
    """
    joined = groups.join(parents.select(parent, F.expr("a / (a + b)").alias("mean")), parent, "left")
    spread = joined.agg(
        F.expr("sum(n * pow(bad / n - mean, 2)) - sum(mean * (1 - mean))").alias("excess"),
        F.expr("sum(n)").alias("rows"), F.expr("avg(mean * (1 - mean))").alias("noise"))
    strength = spread.select(F.expr("greatest(1, least(1000, coalesce(noise * rows / "
                                    "greatest(excess, 1e-9), 1000)))").alias("strength"))
    shrunk = joined.join(F.broadcast(strength)).withColumns({  # one row
        "a": F.expr("strength * mean + bad"), "b": F.expr("strength * (1 - mean) + n - bad")})
    return staged(shrunk, "reputation")  # every level is read several times


def host_reputation(outcomes: DataFrame) -> DataFrame:
    """Posterior share of bad pages per host from labelled pages (host, domain, suffix, bad).

    Counts are shrunk from host to registered domain to suffix to all pages. Returns host,
    a and b of a beta distribution, plus one row per domain, suffix and for everything,
    under the keys "*.domain", "*.suffix" and "*", for hosts without labels.
    """
    counts = staged(outcomes.groupBy("host", "domain", "suffix").agg(
        F.count("*").alias("n"), F.sum("bad").alias("bad")), "host-outcomes")
    domains = counts.groupBy("domain", "suffix").agg(F.sum("n").alias("n"), F.sum("bad").alias("bad"))
    suffixes = domains.groupBy("suffix").agg(F.sum("n").alias("n"), F.sum("bad").alias("bad"))
    everything = suffixes.agg(F.expr("coalesce(sum(bad), 0) + 1").alias("a"),
                              F.expr("coalesce(sum(n) - sum(bad), 0) + 1").alias("b"))
    suffixes = _shrink(suffixes.withColumn("every", F.lit("*")), everything.withColumn("every", F.lit("*")),
                       "every")
    domains = _shrink(domains, suffixes, "suffix")
    hosts = _shrink(counts, domains.select("domain", "a", "b"), "domain")
    return (hosts.select("host", "a", "b")
            .union(domains.select(F.concat(F.lit("*."), "domain"), "a", "b"))
            .union(suffixes.join(domains.select(F.col("domain").alias("suffix")), "suffix", "left_anti")
                   .select(F.concat(F.lit("*."), "suffix"), "a", "b"))
            .union(everything.select(F.lit("*"), "a", "b")))


def judge_urls(pages: DataFrame, outcomes: DataFrame, rules: tuple[tuple[str, str], ...] = RULES,
               most_bad: float = 0.5, errors: float = 1.645,
               suffixes: tuple[str, ...] = SUFFIXES) -> DataFrame:
    """Add host, path, rule and verdict to every page, replacing columns of those names only.

    pages: url; outcomes: url and bad (0 or 1) of labelled pages. The longest fitting rule
    decides. Elsewhere a page is blocked if its host's share of bad pages exceeds
    `most_bad` even at the posterior's lower bound, `errors` standard deviations below the
    mean; hosts without labels are judged by their domain, suffix or all pages. Null urls
    have an empty host. Only urls are aggregated, so page bodies are never read or moved.
    """
    added = ("host", "path", "rule", "verdict")
    # The caller's other columns travel in one struct, so that none meets a column of the same name here.
    kept = [c for c in pages.columns if c not in added]
    parts = with_url_parts(pages.select("url", F.struct(*(c for c in kept if c != "url")).alias("page")), suffixes)
    known = outcomes.where("bad is not null").select("url", "bad")
    judged = staged(host_reputation(with_url_parts(known, suffixes)).select(
        "host", F.expr(f"a / (a + b) - {errors} * sqrt(a * b / (pow(a + b, 2) * (a + b + 1))) "
                       f"> {most_bad}").alias("bad_host")), "judged-hosts")
    # Verdicts per distinct host first, so that a host with very many pages is looked up once.
    hosts = parts.select("host", "domain", "suffix").distinct()
    for level, key in enumerate(("host", "concat('*.', domain)", "concat('*.', suffix)", "'*'")):
        known = judged.select(F.col("host").alias("key"), F.col("bad_host").alias(f"level{level}"))
        hosts = hosts.withColumn("key", F.expr(key)).join(known, "key", "left").drop("key")
    blocked = hosts.select("host", F.coalesce(*(f"level{i}" for i in range(4))).alias("blocked"))
    return (parts.join(blocked, "host", "left").withColumn("fit", _fitting_rule(rules))
            .withColumns({"rule": F.col("fit.rule"),
                          "verdict": F.coalesce("fit.verdict", F.expr("if(blocked, 'block', 'allow')"))})
            .select(*(c if c == "url" else F.col(f"page.`{c}`") for c in kept), *added))


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Verdict on every page url; a page labelled as low quality counts as a bad outcome."""
    pages = spark.read.parquet(f"{folder}/pages.parquet").select("page_id", "url")
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    outcomes = pages.join(labels.select(F.col("doc_id").alias("page_id"),
                                        (1 - F.col("quality")).alias("bad")), "page_id")
    return judge_urls(pages, outcomes)
