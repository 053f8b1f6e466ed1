"""Allowing and blocking URLs by many pattern rules, of which few are tried on each URL.

Each rule is indexed by the one of its literal tokens that is rarest among the URLs. A URL's own
tokens fetch its candidate rules, and only their regular expressions run. All of it is DataFrame
operations; each distinct URL is judged once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: A rule: its name, verdict, rank (the highest rank wins), regular expression on host and path,
#: and the words that any URL it matches holds.
RULES = "rule string, verdict string, rank int, pattern string, tokens array<string>"
#: The verdict on URLs that no rule matches.
DEFAULT = "allow"
TOKEN = "[^a-z0-9]+"
#: Quotes a text so that a regular expression takes it literally.
SPECIAL = r"([\\.\[\](){}*+?^$|])"


def site_rules(rules: DataFrame) -> DataFrame:
    """Rules from the columns verdict, host and path: the host and its subdomains, below the path.

    The rule is named host/path, and the longer of two names wins. A path may end inside a word,
    so its last word is no token unless a slash follows.
    """
    name = F.concat("host", "path")
    quoted = F.regexp_replace("path", SPECIAL, r"\\$1")
    pattern = F.concat(F.lit(r"^([^/]*\.)?"), F.regexp_replace("host", SPECIAL, r"\\$1"), quoted)
    whole = F.regexp_replace(F.lower(name), "[a-z0-9]+$", "")
    return rules.select(name.alias("rule"), "verdict", F.length(name).alias("rank"), pattern.alias("pattern"),
                        F.filter(F.split(whole, TOKEN), lambda t: t != "").alias("tokens"))


def word_rules(words: DataFrame) -> DataFrame:
    """Rules from the columns verdict and word, on words of the host; they have no name and the lowest rank."""
    quoted = F.regexp_replace("word", SPECIAL, r"\\$1")
    return words.select(F.lit(None).cast("string").alias("rule"), "verdict", F.lit(0).alias("rank"),
                        F.concat(F.lit("^([^/]*[.-])?"), quoted, F.lit("[.-]")).alias("pattern"), F.array("word").alias("tokens"))


def split_url(url):
    """Host (A-Z in lower case) and path of a URL column; both empty without `://` or for a null."""
    rest = F.when(F.locate("://", url) > 0, F.substring(url, F.locate("://", url) + 3, F.length(url)))
    rest = F.coalesce(rest, F.lit(""))
    host = F.regexp_extract(rest, r"^[^/?#]*", 0)
    path = F.regexp_extract(F.substring(rest, F.length(host) + 1, F.length(rest)), r"^[^?#]*", 0)
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz").alias("host"), path.alias("path")


def index_rules(rules: DataFrame, tokens: DataFrame) -> DataFrame:
    """The rules with the token that finds them: of a rule's tokens, that which the fewest URLs hold.

    tokens has the columns token and url. A rule without tokens is found by the empty one, which
    every URL has.
    """
    own = rules.select("rule", "verdict", "rank", "pattern", F.explode(
        F.when(F.size("tokens") > 0, F.col("tokens")).otherwise(F.array(F.lit("")))).alias("token"))
    frequency = tokens.join(own.select("token").distinct(), "token", "left_semi").groupBy("token").agg(F.count("*").alias("n"))
    rarest = F.min_by("token", F.struct(F.coalesce("n", F.lit(0)), "token")).alias("token")
    return own.join(frequency, "token", "left").groupBy("rule", "verdict", "rank", "pattern").agg(rarest)


def judge(pages: DataFrame, rules: DataFrame, url_col: str = "url") -> DataFrame:
    """The pages with columns host, path, rule and verdict (older columns of these names go).

    Of the matching rules the one with the highest rank decides (ties: the first name); without
    one, rule is null and the verdict is DEFAULT. A null URL or one without `://` has an empty host
    and path and matches no rule that asks for a host.
    """
    pages = pages.drop(*[c for c in ("host", "path", "rule", "verdict") if c != url_col])
    sites = pages.select(*split_url(F.col(url_col))).distinct()
    target = F.concat("host", "path")
    words = F.array_distinct(F.concat(F.split(F.lower(target), TOKEN), F.array(F.lit(""))))
    tokens = sites.select("host", "path", F.explode(words).alias("token"))
    matched = tokens.join(index_rules(rules, tokens), "token").where(F.expr("concat(host, path) rlike pattern"))
    best = matched.groupBy("host", "path").agg(F.min_by(F.struct("rule", "verdict"), F.struct(-F.col("rank"), "rule")).alias("best"))
    split = pages.select(*[pages[c] for c in pages.columns], *split_url(pages[url_col]))
    return split.join(best, ["host", "path"], "left").select(
        *[split[c] for c in pages.columns], "host", "path", F.col("best.rule").alias("rule"),
        F.coalesce("best.verdict", F.lit(DEFAULT)).alias("verdict"))
