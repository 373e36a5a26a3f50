"""Allow and block rules for page addresses, found through one indexed token per rule.

A rule names a host (with all its subdomains) and a path prefix. Each rule is
filed under its rarest literal token, by how many addresses hold it, so a common
token such as a top-level domain is only used where a rule has nothing better.
An address fetches the rules filed under its own tokens, and only those run their
regular expression.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from housegap.sources.tables import read_table

RULE_SCHEMA = "host string, path string, verdict string"
#: The site policy that `judged_pages` applies: (host, path prefix, verdict).
SITE_RULES = (
    ("net", "/", "block"),
    ("example.net", "/en/", "allow"),
    ("example.com", "/de/", "block"),
    ("org", "/fr/", "allow"),
)
DEFAULT_VERDICT = "allow"


def address_parts(url: F.Column) -> tuple[F.Column, F.Column]:
    """Lower-cased host and path of an address; both empty without ``://``."""
    rest = F.regexp_extract(url, r"(?s)^.*?://(.*)$", 1)
    host = F.translate(F.regexp_extract(rest, r"(?s)^([^/?#]*)", 1),
                       "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    path = F.regexp_extract(rest, r"(?s)^[^/?#]*([^?#]*)", 1)
    return F.coalesce(host, F.lit("")), F.coalesce(path, F.lit(""))


def _tokens(host: F.Column, path: F.Column) -> F.Column:
    """Distinct tokens: whole host labels, and whole path segments marked by a slash."""
    labels = F.split(host, r"\.")
    segments = F.transform(F.split(path, "/"), lambda s: F.concat(F.lit("/"), s))
    return F.array_distinct(F.concat(labels, segments))


def _literal(text: F.Column) -> F.Column:
    return F.regexp_replace(text, r"([\\.^$|?*+()\[\]{}])", r"\\$1")


def judge_urls(pages: DataFrame, rules: DataFrame, default: str = DEFAULT_VERDICT) -> DataFrame:
    """One row (page_id, host, path, rule, verdict) per row of ``pages``.

    A rule fits its host and every subdomain if the path starts with the rule's
    path; the longest fitting rule wins (of equally long ones the first by text,
    then ``allow`` before ``block``). Addresses that no rule fits, null ones
    included, get the default verdict and a null rule. Rules with a null part are
    ignored. Repeated page rows give repeated results.
    """
    host, path = address_parts(F.col("url"))
    parts = pages.select("page_id", host.alias("host"), path.alias("path"))
    named = (rules.dropna(subset=["host", "path", "verdict"]).select("host", "path", "verdict").distinct()
             .select(F.concat("host", "path").alias("rule"), "verdict",
                     F.concat(F.lit(r"(?s)^(?:[^/]*\.)?"), _literal(F.col("host")), F.lit(r"(?=/|\z)"), _literal(F.col("path")))
                     .alias("pattern"),
                     # The last path segment of a rule may be cut anywhere, so it is no whole token.
                     _tokens(F.col("host"), F.regexp_extract("path", r"(?s)^(.*)/", 1)).alias("tokens")))
    filed = named.select("rule", "verdict", "pattern", F.explode("tokens").alias("token"))
    address = parts.select("host", "path").distinct()
    uses = (address.select(F.explode(_tokens(F.col("host"), F.col("path"))).alias("token"))
            .join(filed.select("token").distinct(), "token").groupBy("token").count())
    index = (filed.join(uses, "token", "left").groupBy("rule", "verdict", "pattern")
             .agg(F.min_by("token", F.struct(F.coalesce("count", F.lit(0)), "token")).alias("token")))
    best = (address.withColumn("token", F.explode(_tokens(F.col("host"), F.col("path")))).join(index, "token")
            .filter("concat(host, path) RLIKE pattern")
            .groupBy("host", "path")
            .agg(F.min(F.struct((-F.length("rule")).alias("size"), "rule", "verdict")).alias("best")))
    return (parts.join(best, ["host", "path"], "left")
            .select("page_id", "host", "path", F.col("best.rule").alias("rule"),
                    F.coalesce("best.verdict", F.lit(default)).alias("verdict")))


def judged_pages(spark: SparkSession, root: str) -> DataFrame:
    """Every page of the pages table judged by the site policy."""
    rules = spark.createDataFrame(list(SITE_RULES), RULE_SCHEMA)
    return judge_urls(read_table(spark, root, "pages"), rules)
