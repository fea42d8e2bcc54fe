"""Judge URLs by many pattern rules while running few regular expressions.

Each rule names literal tokens that every URL it matches must hold. It is filed under the one that
is rarest among the URLs. A URL's own tokens then fetch the rules that could match it, and only
those rules' expressions run.
"""

from __future__ import annotations

import json
import re
from collections.abc import Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chatpulse.sources.tables import read_table

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
DELIMITER = "[^a-z0-9]+"


@dataclass(frozen=True)
class UrlRule:
    """A rule matches where ``regex`` is found in host and path; the highest ``rank`` wins."""

    name: str
    verdict: str
    regex: str
    tokens: tuple[str, ...]
    rank: int


def site_rule(site: str, verdict: str) -> UrlRule:
    """A host with its subdomains, and the start of the path: ``example.com/en/``.

    The longer rule wins. The path's last token counts for the index only if the rule ends it.
    """
    tokens = re.split(DELIMITER, site.translate(str.maketrans(UPPER, LOWER)))[:-1]
    return _indexed(UrlRule(site, verdict, f"^(?:[^/]*[.])?{re.escape(site)}", tuple(filter(None, tokens)), len(site)))


def word_rule(word: str, verdict: str) -> UrlRule:
    """A whole token anywhere in host or path. Any site rule that matches overrides it."""
    regex = f"(?i)(?:^|[^a-z0-9]){re.escape(word)}(?:[^a-z0-9]|$)"
    return _indexed(UrlRule(word, verdict, regex, tuple(filter(None, re.split(DELIMITER, word))), 0))


def _indexed(rule: UrlRule) -> UrlRule:
    if not rule.tokens:
        raise ValueError(f"rule {rule.name!r} holds no whole token of a-z and 0-9 to be found by")
    return rule


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path; both empty for null and for text without ``://``."""
    part = lambda k: F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)([^?#]*)", k), F.lit(""))
    return F.translate(part(1), UPPER, LOWER), part(2)


def judge_urls(pages: DataFrame, url: str, rules: Sequence[UrlRule], default: str = "allow") -> DataFrame:
    """Add ``host``, ``path``, ``rule`` (the winning rule's name, or null), ``rank`` and ``verdict``.

    Columns of these names are replaced. A URL that no rule matches gets the ``default`` verdict
    and a null rule, as do null URLs. Rules of equal rank are taken in order of their names.
    """
    spark = pages.sparkSession
    host, path = host_and_path(F.col(url))
    pages = pages.drop("host", "path", "rule", "rank", "verdict").withColumns({"host": host, "path": path})
    pages = pages.withColumn("_subject", F.concat("host", "path"))
    kind = "array<struct<name:string,verdict:string,regex:string,tokens:array<string>,rank:int>>"
    given = F.from_json(F.lit(json.dumps([asdict(r) for r in rules])), kind)
    table = spark.range(1).select(F.inline(given))

    subjects = pages.groupBy("_subject").agg(F.count(F.lit(1)).alias("_pages"))
    lower = F.translate("_subject", UPPER, LOWER)
    tokens = subjects.select("_subject", "_pages", F.explode(F.array_distinct(F.split(lower, DELIMITER))).alias("token"))

    literals = table.select("name", F.explode("tokens").alias("token"))
    counts = tokens.join(literals.select("token").distinct(), "token").groupBy("token").agg(F.sum("_pages").alias("n"))
    rarity = F.struct(F.coalesce("n", F.lit(0)).alias("n"), "token")
    filed = literals.join(counts, "token", "left").groupBy("name").agg(F.min_by("token", rarity).alias("token"))

    index = table.drop("tokens").join(filed, "name")
    matching = tokens.join(index, "token").where(F.regexp_like("_subject", F.col("regex")))
    best = matching.groupBy("_subject").agg(
        F.min_by(F.struct("name", "rank", "verdict"), F.struct(-F.col("rank"), F.col("name"))).alias("_best")
    )
    return (
        pages.join(best, "_subject", "left")
        .withColumns(
            {
                "rule": F.col("_best.name"),
                "rank": F.col("_best.rank"),
                "verdict": F.coalesce("_best.verdict", F.lit(default)),
            }
        )
        .drop("_subject", "_best")
    )


#: Sites to keep or leave out, and words of link farms and shops that are left out elsewhere.
RULES = (
    site_rule("com/", "allow"),
    site_rule("example.com/en/", "block"),
    site_rule("www.example.com/en/", "allow"),
    site_rule("net/es/", "block"),
    site_rule("net/fr/", "block"),
    *(word_rule(w, "block") for w in ("casino", "pills", "porn", "spam", "viagra", "warez", "xxx")),
)


def pages_url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block every crawled page by its URL."""
    pages = read_table(spark, data_dir, "pages").select("page_id", "url")
    judged = judge_urls(pages, "url", RULES)
    site = F.when(F.col("rank") > 0, F.col("rule"))
    word = F.when(F.col("rank") == 0, F.col("rule"))
    return judged.select("page_id", "host", "path", site.alias("rule"), "verdict", word.alias("blocked_word"))
