"""URL filtering by pattern rules.

A rule is a regular expression with the literal words that any matching URL
holds.  Rules are filed under their rarest word, counted over the URLs
themselves.  The words of a URL fetch the few rules filed under them, and only
those run.
"""

from __future__ import annotations

import re
from collections.abc import Iterable
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORD = re.compile(r"[a-z0-9]+")
WORDS_SQL = "regexp_extract_all(lower({0}), '[a-z0-9]+', 0)"
#: Above this many rules, send them in several runs: each executor holds the whole index.
MOST_RULES = 500_000

#: Paths of advertising, tracking and account pages: a whole word of the URL, and the pattern around it.
PAGE_PATTERNS = (
    ("ad", r"/ad/"),
    ("ads", r"/ads/"),
    ("adserver", r"//adserver\."),
    ("banner", r"/banner[./]"),
    ("cart", r"/cart(?:/|$)"),
    ("checkout", r"/checkout(?:/|$)"),
    ("doubleclick", r"[/.]doubleclick\."),
    ("login", r"/login(?:[./]|$)"),
    ("pixel", r"/pixel[./]"),
    ("signup", r"/signup(?:[./]|$)"),
    ("tracking", r"/tracking/"),
)


@dataclass(frozen=True)
class Rule:
    """``pattern`` runs on ``//host/path``; of all rules that match, the highest ``rank`` decides."""

    name: str | None
    verdict: str
    words: tuple[str, ...]
    pattern: str
    rank: int


def site_rule(verdict: str, host: str, path: str) -> Rule:
    """Fits a host with its subdomains where the path starts with ``path``; longer rules win."""
    if not host or not path.startswith("/"):
        raise ValueError("a site rule needs a host, and a path that starts with /")
    # The last word of the path may go on in the URL, so only words that end within the rule are sure.
    sure = WORD.findall(host.lower()) + re.findall(r"[a-z0-9]+(?![a-z0-9]|$)", path.lower())
    name = host + path
    return Rule(name, verdict, tuple(sure), rf"^//(?:[^/]*\.)?{re.escape(host)}{re.escape(path)}", len(name))


def page_rules() -> list[Rule]:
    """Blocks pages of the kinds in PAGE_PATTERNS unless a site rule fits."""
    return [Rule(None, "block", (word,), f"(?i){pattern}", 0) for word, pattern in PAGE_PATTERNS]


def rule_index(rules: Iterable[Rule], frequency: dict[str, int]) -> dict[str, list[tuple]]:
    """Rules by their rarest word; ties go to the longer word."""
    index: dict[str, list[tuple]] = {}
    for rule in rules:
        if not rule.words:
            raise ValueError(f"rule {rule.name or rule.pattern} has no literal word")
        rarest = min(rule.words, key=lambda w: (frequency.get(w, 0), -len(w), w))
        index.setdefault(rarest, []).append((rule.rank, rule.name, rule.verdict, re.compile(rule.pattern)))
    return index


def url_parts(url: str | Column) -> tuple[Column, Column]:
    """Host in lower case and path, both empty if the URL is NULL or has no ``://``."""
    url = F.col(url) if isinstance(url, str) else url
    rest = F.coalesce(F.regexp_extract(url, r"(?s)^.*?://(.*)$", 1), F.lit(""))
    host = F.regexp_extract(rest, r"(?s)^([^/?#]*)", 1)
    path = F.regexp_extract(rest, r"(?s)^[^/?#]*([^?#]*)", 1)
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return F.translate(host, upper, upper.lower()), path


def judged_urls(pages: DataFrame, rules: list[Rule], key: str = "page_id", url: str = "url") -> DataFrame:
    """``key``, host, path, rule, verdict for every row of ``pages``.

    verdict is that of the highest-ranking rule that matches, else ``allow``;
    rule is its name.  NULL or broken URLs are allowed by no rule.  Repeated
    rows are judged alike.  Other columns are ignored.
    """
    if len(rules) > MOST_RULES:
        raise ValueError(f"at most {MOST_RULES} rules at a time")
    words = sorted({w for rule in rules for w in rule.words})
    used = pages.select(F.explode(F.expr(WORDS_SQL.format(f"`{url}`"))).alias("word"))
    wanted = F.broadcast(pages.sparkSession.createDataFrame([(w,) for w in words], "word string"))
    frequency = {r.word: r["count"] for r in used.join(wanted, "word").groupBy("word").count().collect()}
    index = pages.sparkSession.sparkContext.broadcast(rule_index(rules, frequency))

    @F.pandas_udf("rule string, verdict string")
    def judge(hosts: pd.Series, paths: pd.Series) -> pd.DataFrame:
        out = []
        for host, path in zip(hosts, paths, strict=True):
            place = f"//{host}{path}"
            best = (-1, None, "allow")
            for word in dict.fromkeys(WORD.findall(place.lower())):
                for rank, name, verdict, pattern in index.value.get(word, ()):
                    if rank > best[0] and pattern.search(place):
                        best = (rank, name, verdict)
            out.append(best[1:])
        return pd.DataFrame(out, columns=["rule", "verdict"])

    host, path = url_parts(url)
    parts = pages.select(F.col(key), host.alias("host"), path.alias("path"))
    return parts.select("*", judge("host", "path").alias("judged")).select(key, "host", "path", "judged.rule", "judged.verdict")
