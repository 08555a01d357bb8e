"""URL filter: pattern rules indexed by their rarest literal token.

A pattern is literal text with three special signs: ``||`` at its start
anchors it to the host or to a dot inside the host, ``*`` matches anything,
and ``^`` matches a separator or the end.  Every URL that a pattern matches
contains the pattern's complete literal tokens (runs of letters and digits
with a boundary on both sides).  Each rule is filed under the one of these
tokens that the fewest URLs contain; a URL's own tokens fetch its candidate
rules, and only those run as regular expressions.  So the cost per URL follows
the rules that share a rare token with it, not the length of the rule list.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from caselens.llm.common import ascii_lower, stored
from caselens.sources.tables import read_table


class Rule(NamedTuple):
    """``label`` names a site rule in the result.  Of the rules that match, the
    highest ``priority`` decides, then the longest pattern, then the pattern
    that sorts first."""

    pattern: str
    verdict: str
    label: str | None = None
    priority: int = 0


def site_rule(site: str, verdict: str) -> Rule:
    """A rule for a host with all its subdomains and a path prefix, such as
    ``example.org/es/``.  Site rules go before general patterns."""
    return Rule("||" + site, verdict, site, 1)


SITE_RULES = (
    site_rule("org/", "allow"),
    site_rule("example.org/es/", "block"),
    site_rule("example.org/en/1", "block"),
    site_rule("com/fr/", "allow"),
    site_rule("com/de/", "block"),
)

#: Addresses that seldom hold prose: adverts, log-ins, baskets, downloads.
GENERAL_RULES = tuple(Rule(pattern, "block") for pattern in (
    "||ads.", "||doubleclick.", "/ads/", "/adserver/", "/banner/", "/login^", "/signin^",
    "/register^", "/cart^", "/checkout^", "/cgi-bin/", "/wp-admin/", ".exe^", ".zip^", ".iso^",
    "sessionid=", "jsessionid=", "/porn/", "/casino/",
))


def pattern_tokens(pattern: str) -> list[str]:
    """The complete literal tokens of a pattern, lower-cased."""
    anchored = pattern.startswith("||")
    text = pattern[2:] if anchored else pattern
    return sorted({m[0].lower() for m in re.finditer("[A-Za-z0-9]+", text)
                   if (m.start() > 0 and text[m.start() - 1] != "*" or m.start() == 0 and anchored)
                   and m.end() < len(text) and text[m.end()] != "*"})


def pattern_regex(pattern: str) -> str:
    """The pattern as a regular expression over host, path and query."""
    anchored = pattern.startswith("||")
    signs = {"*": "(?s:.*)", "^": "(?:[^A-Za-z0-9_.%-]|$)"}
    body = "".join(signs.get(c) or (c if c.isalnum() else "\\" + c)
                   for c in pattern[2 * anchored:])
    return (r"^(?:[^/?]*\.)?" if anchored else "") + body


def url_parts(url: Column) -> dict[str, Column]:
    """``host`` (A-Z lower-cased), ``path`` and ``address`` (host, path and
    query).  All are empty for a null URL or one without ``://``."""
    start = F.coalesce(F.locate("://", url), F.lit(0))
    rest = F.when(start > 0, F.substr(url, start + 3)).otherwise("")
    plain = F.regexp_extract(rest, r"^[^/?#]*", 0)
    return {
        "host": ascii_lower(plain),
        "path": F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1),
        "address": F.concat(ascii_lower(plain),
                            F.regexp_extract(rest, r"^[^/?#]*([^#]*)", 1)),
    }


def url_tokens(address: Column) -> Column:
    """Distinct tokens of an address, and the empty token under which rules
    without a complete token are filed."""
    return F.array_distinct(F.concat(
        F.array(F.lit("")), F.regexp_extract_all(ascii_lower(address), F.lit("[a-z0-9]+"), F.lit(0))))


def rule_index(addresses: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """One row per rule with the token that files it.

    ``addresses`` has one array column ``tokens``; the counts cover all rows.
    """
    spark = addresses.sparkSession
    table = spark.createDataFrame(
        [(i, r.pattern, pattern_regex(r.pattern), r.verdict, r.label, r.priority,
          pattern_tokens(r.pattern) or [""]) for i, r in enumerate(rules)],
        "rule_id int, pattern string, regex string, verdict string, label string, "
        "priority int, own array<string>")
    own = table.select("rule_id", F.explode("own").alias("token"))
    seen = (addresses.select(F.explode("tokens").alias("token"))
            .join(F.broadcast(own.select("token").distinct()), "token")
            .groupBy("token").agg(F.count("*").alias("urls")))
    rarest = (own.join(seen, "token", "left").groupBy("rule_id")
              .agg(F.min(F.struct(F.coalesce("urls", F.lit(0)), "token"))["token"].alias("token")))
    return table.drop("own").join(rarest, "rule_id")


def judge_urls(pages: DataFrame, rules: Sequence[Rule], key: str = "page_id", url: str = "url",
               otherwise: str = "allow") -> DataFrame:
    """One row per row of ``pages``: ``key``, ``host``, ``path``, ``rule`` (the
    label of the deciding rule), ``verdict`` and ``pattern``.

    URLs that no rule matches get ``otherwise``.  Each distinct address is
    judged once, so repeated addresses cost nothing and a hot host is spread
    over the tasks.  ``rules`` is a list on the caller's side and therefore
    small enough to send to every task.
    """
    parts = pages.select(F.col(key).alias(key), *[c.alias(n) for n, c in url_parts(F.col(url)).items()])
    addresses = stored(parts.select("address").distinct()
                       .withColumn("tokens", url_tokens(F.col("address"))), "url-filter")
    index = rule_index(addresses, rules)
    candidates = (addresses.select("address", F.explode("tokens").alias("token"))
                  .join(F.broadcast(index), "token").where("address rlike regex"))
    best = candidates.groupBy("address").agg(F.min(F.struct(
        (-F.col("priority")).alias("priority"), (-F.length("pattern")).alias("length"),
        "pattern", "label", "verdict")).alias("best"))
    return parts.join(best, "address", "left").select(
        key, "host", "path", F.col("best.label").alias("rule"),
        F.coalesce("best.verdict", F.lit(otherwise)).alias("verdict"),
        F.col("best.pattern").alias("pattern"))


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Allow or block every page's URL."""
    return judge_urls(read_table(spark, folder, "pages"), SITE_RULES + GENERAL_RULES)


URL_VERDICTS_SQL = """
WITH parts AS (
  SELECT page_id, CASE WHEN url LIKE '%://%' THEN substr(url, instr(url, '://') + 3) ELSE '' END AS rest
  FROM pages),
split AS (
  SELECT page_id, translate(regexp_extract(rest, '^[^/?#]*'), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ',
                            'abcdefghijklmnopqrstuvwxyz') AS host,
         regexp_extract(rest, '^[^/?#]*([^?#]*)', 1) AS path
  FROM parts),
rules(rule_host, rule_path, verdict) AS (VALUES
  ('org', '/', 'allow'), ('example.org', '/es/', 'block'), ('example.org', '/en/1', 'block'),
  ('com', '/fr/', 'allow'), ('com', '/de/', 'block')),
matched AS (
  SELECT page_id, max_by(rule_host || rule_path, length(rule_host || rule_path)) AS rule,
         max_by(verdict, length(rule_host || rule_path)) AS verdict
  FROM split JOIN rules ON (host = rule_host OR ends_with(host, '.' || rule_host))
                       AND starts_with(path, rule_path)
  GROUP BY page_id)
SELECT page_id, host, path, rule, verdict FROM split LEFT JOIN matched USING (page_id)
"""
