"""Allow and block rules for URLs, looked up by their rarest literal token.

Every rule has literal tokens that a matching URL must contain.  It is filed under
the one that the fewest URLs of the corpus hold, so a URL's tokens fetch few
candidate rules, and only those run their regular expression.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ALLOW, BLOCK = "allow", "block"


class Rule(NamedTuple):
    """``pattern`` is searched in ``host + path``; of several matching rules the longest name wins."""

    name: str
    verdict: str
    pattern: str
    tokens: tuple[str, ...]
    named: bool = True


def host_rule(host: str, path: str, verdict: str) -> Rule:
    """A rule for a host and its subdomains, for paths that start with ``path``."""
    tokens = re.findall(r"[a-z0-9]+", host.lower()) + re.findall(r"[a-z0-9]+(?=[^a-z0-9])", path.lower())
    return Rule(host + path, verdict, rf"\A(?:[^/]*\.)?{re.escape(host)}{re.escape(path)}", tuple(tokens))


def word_rule(*words: str, verdict: str = BLOCK) -> Rule:
    """A rule for hosts or paths with these words side by side."""
    return Rule("-".join(words), verdict, r"(?i)(?<![a-z0-9])" + "[-_.]".join(map(re.escape, words)) + r"(?![a-z0-9])", words, named=False)


HOST_RULES = (
    host_rule("net", "/", BLOCK),
    host_rule("example.net", "/en/", ALLOW),
    host_rule("example.com", "/de/", BLOCK),
    host_rule("org", "/fr/", ALLOW),
)
# Words of gambling, spam, advertising and adult sites.
WORD_RULES = tuple(word_rule(*words.split()) for words in (
    "casino", "free bets", "cheap pills", "adult", "spam farm", "ads track", "track ads", "payday loans", "escort"))


def url_host(url: str | Column) -> Column:
    """Between the first ``://`` and the next ``/``, ``?`` or ``#``, ASCII letters in lower case; else empty."""
    column = F.col(url) if isinstance(url, str) else url
    host = F.regexp_extract(column, r"(?s)\A.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def url_path(url: str | Column) -> Column:
    """What follows the host up to ``?`` or ``#``; empty without ``://``."""
    column = F.col(url) if isinstance(url, str) else url
    return F.coalesce(F.regexp_extract(column, r"(?s)\A.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def token_counts(addresses: DataFrame, rules: Iterable[Rule]) -> dict[str, int]:
    """How many addresses hold each literal token of the rules (as many rows as the rules have tokens)."""
    wanted = sorted({token for rule in rules for token in rule.tokens})
    tokens = F.array_distinct(F.split(F.lower(F.concat("host", "path")), r"[^a-z0-9]+"))
    held = F.array_intersect(tokens, F.array(*map(F.lit, wanted)))
    counts = addresses.select(F.explode(held).alias("token")).groupBy("token").count()
    return {row["token"]: row["count"] for row in counts.collect()}


def judge_urls(pages: DataFrame, rules: Iterable[Rule], id_column: str = "page_id", url_column: str = "url") -> DataFrame:
    """``id, host, path, rule, verdict`` for every row.

    ``rule`` names the longest host rule that fits.  Without one, ``rule`` is null and the
    verdict is that of the longest matching word rule, or allow.  Null urls have an
    empty host and path and are allowed.  ``rules`` are sent to every task.
    """
    rules = tuple(rules)
    addresses = pages.select(F.col(id_column).alias("id"), url_host(url_column).alias("host"), url_path(url_column).alias("path"))
    counts = token_counts(addresses, rules)
    index: dict[str, list[Rule]] = {}
    for rule in rules:
        index.setdefault(min(rule.tokens, key=lambda token: (counts.get(token, 0), token)), []).append(rule)

    def rows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names, verdicts = [], []
            for host, path in zip(batch.column("host").to_pylist(), batch.column("path").to_pylist()):
                address = host + path
                candidates = [rule for token in set(re.findall(r"[a-z0-9]+", address.lower())) for rule in index.get(token, ())]
                fitting = [rule for rule in candidates if re.search(rule.pattern, address)]
                best = max(fitting, key=lambda rule: (rule.named, len(rule.name), rule.verdict), default=None)
                names.append(best.name if best and best.named else None)
                verdicts.append(best.verdict if best else ALLOW)
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(name) for name in ("id", "host", "path")), pa.array(names, pa.string()), pa.array(verdicts, pa.string())],
                ["id", "host", "path", "rule", "verdict"])

    return addresses.mapInArrow(rows, f"id {addresses.schema['id'].dataType.simpleString()}, host string, path string, rule string, verdict string")


def url_report(pages: DataFrame) -> DataFrame:
    """``page_id, host, path, rule, verdict`` of every page."""
    return judge_urls(pages, HOST_RULES + WORD_RULES).withColumnRenamed("id", "page_id")
