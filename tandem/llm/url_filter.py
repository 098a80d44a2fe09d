"""Filter URLs by pattern rules that are indexed by their rarest literal token."""

from __future__ import annotations

import re
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tandem.llm.common import free_name, stored

# (verdict, rule): a host, then a path prefix. The host stands for its subdomains too.
SITE_RULES = (
    ("allow", "com/"), ("block", "example.com/en/"), ("allow", "www.example.com/en/"),
    ("block", "net/es/"), ("block", "net/fr/"),
)
# For URLs that no site rule fits: paths on any host. `*` stands for any characters.
PATH_RULES = (
    ("block", "/ads/"), ("block", "/advert/"), ("block", "/banner/"), ("block", "/cart/"), ("block", "/casino/"),
    ("block", "/login/"), ("block", "/search/"), ("block", "/wp-admin/"),
)
_TOKEN = r"[A-Za-z0-9]+"


def host_of(url: Column) -> Column:
    """Host of a URL, A-Z lower-cased: what follows the first `://`, up to `/`, `?`, `#` or the end; else empty."""
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return F.coalesce(F.translate(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), upper, upper.lower()), F.lit(""))


def path_of(url: Column) -> Column:
    """Path of a URL: what follows the host, up to `?`, `#` or the end; else empty."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def compile_rule(rule: str) -> tuple[str, list[str]]:
    """Regular expression of a rule over host and path, and the literal tokens each URL that fits must hold.

    A token counts only if other characters must stand on both its sides in any URL that fits.
    """
    host, slash, path = rule.partition("/")
    path = slash + path
    parts = [re.sub(r"([^\w/])", r"\\\1", p) for p in path.split("*")]
    start = r"^(?:[^/]*\.)?" + re.sub(r"([^\w])", r"\\\1", host) if host else r"^[^/]*(?:/.*)?"
    tokens = re.findall(_TOKEN, host) + re.findall(rf"(?<=[^A-Za-z0-9*]){_TOKEN}(?=[^A-Za-z0-9*])", path)
    return "(?s)" + start + ".*".join(parts), tokens


def rule_table(spark: SparkSession, site_rules: Iterable[tuple[str, str]] = SITE_RULES,
               path_rules: Iterable[tuple[str, str]] = PATH_RULES) -> DataFrame:
    """Rules as a table: verdict, rule, site (whether it is a site rule), pattern and tokens."""
    rows = [(verdict, rule, site, *compile_rule(rule))
            for site, rules in ((True, site_rules), (False, path_rules)) for verdict, rule in rules]
    return spark.createDataFrame(rows, "verdict string, rule string, site boolean, pattern string, tokens array<string>")


def judge_urls(urls: DataFrame, rules: DataFrame, url: str = "url", default: str = "allow") -> DataFrame:
    """Add host, path, rule and verdict to every row; existing columns of these names are replaced.

    Of the site rules that fit, the longest decides and is named; else the longest path
    rule that fits decides; else `default`. Null URLs and such without `://` have no host
    and fit no site rule.

    Each rule is filed under that of its tokens that the fewest URLs hold. A URL's tokens
    fetch the rules filed under them, and only those run their regular expression. Rules
    without a token are filed under the empty token, which every URL has.
    """
    rows = urls.drop("host", "path", "rule", "verdict").withColumns({"host": host_of(urls[url]), "path": path_of(urls[url])})
    own, address = free_name(rows, "own_address"), F.concat("host", "path")
    tokens = F.array_union(F.regexp_extract_all(F.col("address"), F.lit(_TOKEN), F.lit(0)), F.array(F.lit("")))
    held = stored(rows.select(address.alias("address")).distinct().select("address", F.explode(tokens).alias("token")), "url-tokens")
    wanted = rules.select("*", F.explode(F.when(F.size("tokens") > 0, F.col("tokens")).otherwise(F.array(F.lit("")))).alias("token"))
    counts = held.join(wanted.select("token").distinct(), "token", "left_semi").groupBy("token").count()
    filed = wanted.join(counts, "token", "left").groupBy("site", "rule", "verdict", "pattern").agg(
        F.min(F.struct(F.coalesce("count", F.lit(0)).alias("urls"), "token"))["token"].alias("token"))
    fits = held.join(filed, "token").where(F.rlike("address", F.col("pattern")))
    best = fits.groupBy("address").agg(F.max(F.struct("site", F.length("rule").alias("length"), "rule", "verdict")).alias("best"))
    found = best.select(F.col("address").alias(own), F.col("best").alias(f"{own}_best"))
    judged = rows.join(found, address == F.col(own), "left")
    return judged.withColumns({
        "rule": F.when(F.col(f"{own}_best.site"), F.col(f"{own}_best.rule")),
        "verdict": F.coalesce(f"{own}_best.verdict", F.lit(default)),
    }).drop(own, f"{own}_best")


def url_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Verdict on the URL of every crawled page."""
    pages = spark.read.parquet(f"{root}/pages.parquet").select("page_id", "url")
    return judge_urls(pages, rule_table(spark)).select("page_id", "host", "path", "rule", "verdict")
