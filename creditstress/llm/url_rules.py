"""Allow and block rules for urls, looked up by their rarest literal token.

A rule is a pattern on host and path, with ``||`` for the start of the host or
of one of its parent domains, ``*`` for any text and ``^`` for a separator or
the end. Every rule is filed under the one of its tokens that the fewest urls
hold. A url's own tokens fetch the few rules that could fit, and only those run
their regular expression, however many rules there are.
"""

from __future__ import annotations

import re
from collections import defaultdict
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TOKEN = "[A-Za-z0-9]+"


@dataclass(frozen=True)
class UrlRule:
    """``site`` rules outrank the others; of several of a kind that fit, the longest wins."""

    action: str
    pattern: str
    site: bool = False

    def regex(self) -> str:
        parts = {"||": r"^(?:[^/]*\.)?", "*": ".*", "^": "(?:[^A-Za-z0-9_.%-]|$)"}
        return "".join(parts.get(p) or re.escape(p) for p in re.split(r"(\|\||\*|\^)", self.pattern) if p)

    def tokens(self) -> set[str]:
        """Tokens that any fitting url must hold: runs closed on both sides by other literal characters."""
        return set(re.findall(rf"(?:(?<=\|\|)|(?<=[^A-Za-z0-9*]))({TOKEN})(?=[^A-Za-z0-9*])", self.pattern))


def site_rule(action: str, site: str) -> UrlRule:
    """A rule for a host with its subdomains and the start of a path, such as ``example.com/news/``."""
    return UrlRule(action, "||" + site, site=True)


#: Hosts and paths that hold no prose worth keeping.
PATTERN_RULES = (
    UrlRule("block", "||spam-farm."),
    UrlRule("block", "||ads."),
    UrlRule("block", "||casino*."),
    UrlRule("block", "/login^"),
    UrlRule("block", "/cart^"),
    UrlRule("block", "/wp-admin/"),
)


def url_host(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, ASCII letters lower-cased; else empty."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; else empty."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def token_counts(urls: DataFrame, place: str, tokens: set[str]) -> dict[str, int]:
    """How many urls hold each of ``tokens``; as many rows as there are tokens reach the driver."""
    held = urls.select(F.explode(F.array_distinct(F.regexp_extract_all(place, F.lit(f"({TOKEN})"), F.lit(1)))).alias("token"))
    return dict(held.where(F.col("token").isin(sorted(tokens))).groupBy("token").count().collect())


def judge_urls(pages: DataFrame, rules: list[UrlRule], default: str = "allow") -> DataFrame:
    """Verdict on the url of every row of ``pages`` (page_id, url).

    Returns page_id, host, path, ``rule`` (the site rule that decided, else
    null) and ``verdict``: the action of the longest fitting site rule, else of
    the longest other rule, else ``default``. Null urls and urls without ``://``
    have an empty host and path, which no rule fits. Repeated rows are judged
    alike, and other columns are ignored.
    """
    urls = pages.select("page_id", url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"))
    urls = urls.withColumn("_place", F.concat("host", "path"))
    tokens = set().union(*(rule.tokens() for rule in rules)) if rules else set()
    counts = token_counts(urls, "_place", tokens) if tokens else {}
    index: dict[str | None, list[UrlRule]] = defaultdict(list)
    for rule in rules:
        index[min(rule.tokens(), key=lambda t: (counts.get(t, 0), t), default=None)].append(rule)

    @F.pandas_udf("rule string, verdict string")
    def judge(places: pd.Series) -> pd.DataFrame:
        tests = {rule: re.compile(rule.regex(), re.DOTALL).search for rule in rules}
        found = []
        for place in places:
            near = [rule for token in {None, *re.findall(TOKEN, place)} for rule in index.get(token, ())]
            fitting = [rule for rule in near if tests[rule](place)]
            best = max(fitting, key=lambda r: (r.site, len(r.pattern), r.pattern), default=None)
            found.append((best.pattern.removeprefix("||") if best and best.site else None, best.action if best else default))
        return pd.DataFrame(found, columns=["rule", "verdict"])

    return urls.withColumn("_judged", judge("_place")).select("page_id", "host", "path", "_judged.rule", "_judged.verdict")
