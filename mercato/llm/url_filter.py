"""URL filtering: judge page addresses by allow and block rules.

Each rule is stored under the one of its literal words that the fewest
addresses contain. An address fetches the rules stored under its own words,
and only those run their regular expression. Only built-in functions run.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ADDRESS_WORD = "[a-z0-9]+"


@dataclass(frozen=True)
class SiteRule:
    """Fits ``host`` and its subdomains where the path starts with ``path``.
    Site rules come before word rules, longer ones first."""

    verdict: str
    host: str
    path: str = "/"

    @property
    def name(self) -> str:
        return self.host + self.path

    @property
    def pattern(self) -> str:
        return rf"^(?:[^/]*\.)?{re.escape(self.host)}{re.escape(self.path)}"

    @property
    def literals(self) -> list[str]:
        # The path's last word may go on in the address, unless something follows it.
        path = re.sub("[a-z0-9]+$", "", self.path.lower())
        return re.findall(ADDRESS_WORD, self.host + path)


@dataclass(frozen=True)
class WordRule:
    """Fits hosts that contain ``words`` (joined by hyphens) as whole words."""

    verdict: str
    words: str

    @property
    def name(self) -> str:
        return self.words

    @property
    def pattern(self) -> str:
        return rf"^(?:[^/]*[.-])?{re.escape(self.words)}(?:[.-][^/]*)?(?:/|$)"

    @property
    def literals(self) -> list[str]:
        return re.findall(ADDRESS_WORD, self.words)


SITE_RULES = [
    SiteRule("allow", "com"),
    SiteRule("block", "example.com", "/en/"),
    SiteRule("allow", "www.example.com", "/en/"),
    SiteRule("block", "net", "/es/"),
    SiteRule("block", "net", "/fr/"),
]
# Host names of advertising, gambling, adult and link-farm sites.
WORD_RULES = [
    WordRule("block", words)
    for words in ("adult", "ads", "bets", "casino", "cheap-pills", "link-farm", "porn", "spam", "spam-farm", "xxx")
]


def host_of(url: Column) -> Column:
    """The part between the first ``://`` and the next ``/``, ``?`` or ``#``,
    A-Z in lower case; empty without ``://`` or for NULL."""
    host = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1)
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def path_of(url: Column) -> Column:
    """What follows the host up to ``?`` or ``#``."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def _rule_index(addresses: DataFrame, rules: list) -> DataFrame:
    """One row per rule, stored under its rarest literal word."""
    spark = addresses.sparkSession
    rows = [
        (r.name, r.verdict, r.pattern, isinstance(r, SiteRule), len(r.name), word)
        for r in rules for word in r.literals
    ]
    schema = "rule string, verdict string, pattern string, is_site boolean, length int, word string"
    literals = spark.createDataFrame(rows, schema)
    # As many rows as the rules have words, whatever the number of addresses.
    uses = addresses.select(F.explode("words").alias("word")).join(
        F.broadcast(literals.select("word").distinct()), "word"
    ).groupBy("word").count()
    return (
        literals.join(F.broadcast(uses), "word", "left")
        .groupBy("rule", "verdict", "pattern", "is_site", "length")
        .agg(F.min_by("word", F.struct(F.coalesce("count", F.lit(0)), "word")).alias("word"))
    )


def judge_urls(pages: DataFrame, rules: list | None = None) -> DataFrame:
    """``pages`` with ``host``, ``path``, ``rule`` and ``verdict`` added; columns
    of these names are replaced.

    Of the site rules that fit, the longest decides and is named in ``rule``.
    Where none fits, ``rule`` is NULL and the page is blocked if a word rule
    blocks its host, else allowed. An address without ``://`` has an empty
    host and path, fits no rule and is allowed. Repeated addresses are judged
    once.
    """
    rules = SITE_RULES + WORD_RULES if rules is None else rules
    judged = pages.select(F.coalesce("url", F.lit("")).alias("_url")).distinct()
    judged = judged.withColumn("address", F.concat(host_of(F.col("_url")), path_of(F.col("_url"))))
    judged = judged.withColumn(
        "words", F.array_distinct(F.regexp_extract_all(F.lower("address"), F.lit(ADDRESS_WORD), F.lit(0)))
    )
    candidates = judged.select("_url", "address", F.explode("words").alias("word")).join(
        F.broadcast(_rule_index(judged, rules)), "word"
    )
    decided = (
        candidates.where(F.regexp_like("address", F.col("pattern")))
        .groupBy("_url")
        .agg(F.max(F.struct("is_site", "length", "rule", "verdict")).alias("best"))
    )
    rows = pages.select(F.struct("*").alias("row"))
    return rows.join(decided, F.coalesce("row.url", F.lit("")) == F.col("_url"), "left").select(
        *[f"row.`{c}`" for c in pages.columns if c not in ("host", "path", "rule", "verdict")],
        host_of(F.col("row.url")).alias("host"),
        path_of(F.col("row.url")).alias("path"),
        F.when(F.col("best.is_site"), F.col("best.rule")).alias("rule"),
        F.coalesce("best.verdict", F.lit("allow")).alias("verdict"),
    )
