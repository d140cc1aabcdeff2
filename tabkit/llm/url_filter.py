"""URL filters whose rules are looked up by their rarest literal token.

Two kinds of rules judge a URL. A host rule such as ``example.com/de/`` fits
its host and all subdomains where the path starts with the rule's path; the
longest fitting one decides. Pattern rules are written as in common filter
lists (``^`` stands for a separator or an end, ``*`` for any text) and block
what no host rule decides. Each rule is filed under the one of its whole
tokens that is rarest in the URLs at hand, so a URL runs only the regular
expressions of the few rules that its own tokens fetch.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Mapping, Sequence
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_SEPARATOR = "[^a-z0-9]"


def _quoted(text: str) -> str:
    return re.sub(r"([^A-Za-z0-9/])", r"\\\1", text)


def host_rule_regex(rule: str) -> str:
    """Regular expression over host and path for a rule ``host/path``."""
    host, slash, _ = rule.partition("/")
    return r"^(?:[^/]*\.)?" + _quoted(rule if slash else host) + ("" if slash else r"(?:/|\z)")


def pattern_regex(pattern: str) -> str:
    """Regular expression over a lower-case URL for a pattern with ``^`` and ``*``."""
    parts = {"^": f"(?:{_SEPARATOR}|^|$)", "*": ".*"}
    return "(?s)" + "".join(parts.get(c) or _quoted(c) for c in pattern)


def whole_tokens(rule: str) -> list[str]:
    """Tokens that every URL fitting the rule holds whole, not as a part of a longer one."""
    return re.findall(r"(?<![a-z0-9*])[a-z0-9]+(?=[^a-z0-9*])", rule)


def _rule_tokens(host_rules: Sequence[str], patterns: Sequence[str]) -> list[list[str]]:
    hosts = [rule.lower() if "/" in rule else rule.lower() + "/" for rule in host_rules]
    # A pattern's edges may lie inside a token of the URL.
    return [whole_tokens(rule) for rule in hosts] + [whole_tokens(f"*{pattern}*") for pattern in patterns]


def _lower(text: Column) -> Column:
    return F.translate(text, ascii_uppercase, ascii_lowercase)


def _url_tokens(url: Column) -> Column:
    return F.array_distinct(F.split(_lower(url), f"{_SEPARATOR}+"))


def _index(rules: Sequence[Sequence[str]], counts: Mapping[str, int]) -> tuple[list[str], list[int]]:
    """Rule numbers per slot of a hash table, and the rules without a whole token."""
    slots: list[list[str]] = [[] for _ in range(2 * len(rules) + 1)]
    always = []
    for number, tokens in enumerate(rules):
        if tokens:
            rarest = min(tokens, key=lambda token: (counts.get(token, 0), token))
            slots[zlib.crc32(rarest.encode()) % len(slots)].append(str(number))
        else:
            always.append(number)
    return [",".join(numbers) for numbers in slots], always


def filter_urls(pages: DataFrame, host_rules: Mapping[str, str], patterns: Sequence[str]) -> DataFrame:
    """(page_id, host, path, rule, verdict, pattern) for each row of ``pages`` (page_id, url).

    ``host_rules`` maps ``host/path`` to ``allow`` or ``block``; ``patterns``
    block. ``rule`` is the host rule that decided, ``pattern`` the first
    pattern that did. The host is lower-cased (A to Z), the path is taken as
    it is. A null url, or one without ``://``, has an empty host and path and
    is allowed unless a pattern fits. Repeated rows are judged one by one;
    other columns are ignored.
    """
    names = [*host_rules, *patterns]
    tokens = _rule_tokens(list(host_rules), patterns)
    known = sorted({token for rule in tokens for token in rule})
    counted = (pages.select(F.explode(_url_tokens(F.col("url"))).alias("token")).where(F.col("token").isin(known))
               .groupBy("token").count().collect()) if known else []  # a row per token of the rules at most
    slots, always = _index(tokens, {row["token"]: row["count"] for row in counted})
    regexes = [*map(host_rule_regex, host_rules), *map(pattern_regex, patterns)]

    at = F.instr("url", "://")
    rest = F.when(at > 0, F.expr("substring(url, instr(url, '://') + 3)")).otherwise("")
    pages = pages.select("page_id", "url", rest.alias("rest")).select(
        "page_id", F.coalesce("url", F.lit("")).alias("url"),
        _lower(F.regexp_extract("rest", r"^[^/?#]*", 0)).alias("host"),
        F.regexp_extract("rest", r"^[^/?#]*([^?#]*)", 1).alias("path"))

    slot = lambda token: F.get(F.array(*map(F.lit, slots)), F.pmod(F.crc32(token), F.lit(len(slots))).cast("int"))
    fetched = F.split(F.array_join(F.transform(_url_tokens(F.col("url")), slot), ","), ",")
    numbers = F.array_distinct(F.concat(F.transform(F.filter(fetched, lambda n: n != ""), lambda n: n.cast("int")),
                                        F.array(*map(F.lit, always)).cast("array<int>")))
    place = F.concat("host", "path")
    lower = _lower(F.col("url"))
    fits = lambda n: F.rlike(F.when(n < len(host_rules), place).otherwise(lower), F.get(F.array(*map(F.lit, regexes)), n))
    fitting = pages.withColumn("fits", F.filter(numbers, fits))
    # Longest host rule first; among patterns the first listed.
    named = F.transform("fits", lambda n: F.struct(
        F.when(n < len(host_rules), F.length(F.get(F.array(*map(F.lit, names)), n))).alias("length"),
        (-n).alias("order"), F.get(F.array(*map(F.lit, names)), n).alias("name")))
    best = F.array_max(F.filter(named, lambda r: r["length"].isNotNull()))
    pattern = F.array_max(F.filter(named, lambda r: r["length"].isNull()))
    verdicts = F.create_map(*(F.lit(x) for pair in host_rules.items() for x in pair)) if host_rules else None
    judged = fitting.select("page_id", "host", "path", best["name"].alias("rule"), pattern["name"].alias("pattern"))
    by_pattern = F.when(F.col("pattern").isNotNull(), "block").otherwise("allow")
    verdict = F.coalesce(verdicts[F.col("rule")], by_pattern) if host_rules else by_pattern
    return judged.select("page_id", "host", "path", "rule", verdict.alias("verdict"),
                         F.when(F.col("rule").isNull(), F.col("pattern")).alias("pattern"))
