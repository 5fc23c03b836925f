"""Allow or block web addresses by rules, and by host reputation where no rule speaks.

Reputation is the rate of bad pages among labelled ones, shrunk by empirical
Bayes: the rate of a suffix is drawn to the overall rate, that of a registered
domain to its suffix, that of a host to its domain. How strongly is estimated
at each level from how much the groups differ (beta-binomial moments). A group's
own pages are left out of its prior, so they count only once. A host is blocked when the lower bound of its posterior rate passes a limit, so a few
bad pages on a little-known host do not condemn it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from larch.llm.storage import broadcast_if_small, stored
from larch.sources.tables import read_table

RULES = (("allow", "com/"), ("block", "example.com/en/"), ("allow", "www.example.com/en/"),
         ("block", "net/es/"), ("block", "net/fr/"))
MOST_BAD = 0.3
# One-sided 95 % bound.
BOUND_SD = 1.645
# Names that are followed by one more label in a registered domain, such as co.uk.
SECOND_LEVEL = "co|com|org|net|ac|gov|edu"
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host_of(url: Column) -> Column:
    """Between the first ``://`` and the next ``/``, ``?`` or ``#``, A to Z lower-cased; else empty."""
    return F.translate(F.coalesce(F.regexp_extract(url, "://([^/?#]*)", 1), F.lit("")), _UPPER, _LOWER)


def path_of(url: Column) -> Column:
    """What follows the host up to ``?`` or ``#``; else empty."""
    return F.coalesce(F.regexp_extract(url, "://[^/?#]*([^?#]*)", 1), F.lit(""))


def suffix_of(host: Column) -> Column:
    return F.substring_index(host, ".", -1)


def domain_of(host: Column) -> Column:
    """The registered domain: the last two labels, or three below a second-level name."""
    deep = host.rlike(rf"(^|\.)({SECOND_LEVEL})\.[a-z]{{2}}$")
    return F.when(deep, F.substring_index(host, ".", -3)).otherwise(F.substring_index(host, ".", -2))


def matching_rule(host: Column, path: Column, rules: Sequence[tuple[str, str]] = RULES) -> Column:
    """Longest rule whose host is ``host`` or a parent of it and whose path begins ``path``; else null."""
    cases = []
    for _, rule in sorted(rules, key=lambda r: -len(r[1])):
        name, slash, rest = rule.partition("/")
        fits = (host == name) | host.endswith(f".{name}")
        cases.append(F.when(fits & path.startswith(slash + rest), F.lit(rule)))
    return F.coalesce(*cases)


def _strength(groups: DataFrame, rate: float) -> float:
    """Pseudo-counts of the prior, by the variance between groups beyond that of chance."""
    weight, own = F.col("n"), F.col("bad") / F.col("n")
    spread, n, k = groups.where("n > 0").agg(
        F.sum(weight * (own - rate) ** 2), F.sum(weight), F.count(F.lit(1))).first()
    if not k:
        return 1.0
    chance = rate * (1 - rate)
    between = max((spread - k * chance) / n, 0.0)
    return float(min(max(chance / between - 1, 1.0), 1000.0)) if between else 1000.0


def host_reputation(outcomes: DataFrame) -> DataFrame:
    """Posterior rate of bad pages for each host.

    ``outcomes`` has ``host`` and ``bad`` (1, 0, or null for a page without a
    label). Returns ``host``, ``labelled``, ``bad_rate`` and ``bad_rate_bound``
    (its lower bound). Without any label every rate is a half.
    """
    hosts = stored(outcomes.groupBy("host").agg(
        F.count("bad").alias("n"), F.coalesce(F.sum("bad"), F.lit(0)).alias("bad"))
        .withColumns({"domain": domain_of(F.col("host")), "suffix": suffix_of(F.col("host"))}), "host-outcomes")
    n, bad = hosts.agg(F.sum("n"), F.sum("bad")).first()
    rate = ((bad or 0) + 1) / ((n or 0) + 2)
    domains = hosts.groupBy("suffix", "domain").agg(F.sum("n").alias("n"), F.sum("bad").alias("bad"))
    suffixes = domains.groupBy("suffix").agg(F.sum("n").alias("n"), F.sum("bad").alias("bad"))
    by_host, by_domain, by_suffix = (_strength(x, rate) for x in (hosts, domains, suffixes))

    def drawn(bad: Column, n: Column, prior: Column | float, strength: float) -> Column:
        return (bad + prior * F.lit(strength)) / (n + F.lit(strength))

    suffixes = suffixes.select("suffix", F.col("n").alias("suffix_n"), F.col("bad").alias("suffix_bad"))
    domains = domains.join(suffixes, "suffix").select(
        "domain", F.col("n").alias("domain_n"), F.col("bad").alias("domain_bad"),
        drawn(F.col("suffix_bad") - F.col("bad"), F.col("suffix_n") - F.col("n"), rate, by_suffix).alias("suffix_rate"))
    hosts = hosts.join(domains, "domain").withColumn("domain_rate", drawn(
        F.col("domain_bad") - F.col("bad"), F.col("domain_n") - F.col("n"), F.col("suffix_rate"), by_domain))
    mean, total = drawn(F.col("bad"), F.col("n"), F.col("domain_rate"), by_host), F.col("n") + by_host
    return hosts.select(
        "host", F.col("n").alias("labelled"), mean.alias("bad_rate"),
        (mean - BOUND_SD * F.sqrt(mean * (1 - mean) / (total + 1))).alias("bad_rate_bound"))


def judge_pages(pages: DataFrame, labels: DataFrame, rules: Sequence[tuple[str, str]] = RULES) -> DataFrame:
    """Verdict on every row of ``pages`` (``page_id``, ``url``, ``label_id``).

    ``labels`` has ``label_id`` (unique) and ``bad``. Returns ``page_id``,
    ``host``, ``path``, ``rule``, ``verdict`` and ``bad_rate``. A null address,
    or one without ``://``, has an empty host and path and is judged by the
    reputation of that empty host.
    """
    parts = pages.select("page_id", "label_id", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"))
    marked = parts.select("host", "label_id").join(labels, "label_id", "left").select("host", "bad")
    known = stored(host_reputation(marked), "host-reputation")
    verdicts = dict((rule, verdict) for verdict, rule in rules)
    by_rule = F.coalesce(*[F.when(F.col("rule") == rule, F.lit(v)) for rule, v in verdicts.items()])
    by_rate = F.when(F.col("bad_rate_bound") > MOST_BAD, "block").otherwise("allow")
    return (parts.withColumn("rule", matching_rule(F.col("host"), F.col("path"), rules))
            .join(broadcast_if_small(known, 120), "host", "left")
            .select("page_id", "host", "path", "rule", F.coalesce(by_rule, by_rate).alias("verdict"), "bad_rate"))


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verdict on the address of every row of ``pages``.

    An address ends in the number of the document that the page shows, so the
    document's ``labels`` say whether the page was bad (toxic or of low quality).
    """
    number = F.regexp_extract("url", r"/([0-9]{1,18})(?:\.html|/)?(?:[?#].*)?$", 1)
    pages = read_table(spark, data_dir, "pages").select("page_id", "url", number.try_cast("bigint").alias("label_id"))
    bad = F.when((F.col("toxic") == 1) | (F.col("quality") == 0), 1).when(F.col("quality") == 1, 0)
    labels = read_table(spark, data_dir, "labels").groupBy(F.col("doc_id").alias("label_id")).agg(F.max(bad).alias("bad"))
    return judge_pages(pages, labels)
