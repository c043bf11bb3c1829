"""Allow and block lists for web addresses.

A rule is a regular expression plus the literal tokens that every address it
matches must hold. The rule is filed under the one of its tokens that is
rarest in the addresses at hand. An address looks up the rules filed under its
own tokens and tries only those expressions, so the cost per address depends on
the rules that could apply, not on the length of the list."""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .common import stored

RULE_SCHEMA = "rule string, verdict string, pattern string, tokens array<string>, priority int"

TOKEN_BREAK = "[^0-9A-Za-z]+"


def tokens_of(text: str) -> list[str]:
    return [t for t in re.split(TOKEN_BREAK, text) if t]


def prefix_rule(rule: str, verdict: str) -> tuple:
    """A rule such as ``example.com/en/``: the host and all its subdomains,
    where the path starts with the rule's path. Longer rules come first."""
    host, slash, path = rule.partition("/")
    # The last token of a path that doesn't end in a separator may go on in an address.
    whole = tokens_of(host) + tokens_of(re.sub("[0-9A-Za-z]+$", "", path))
    if not host or not slash or not whole:
        raise ValueError(f"not a host and a path: {rule!r}")
    return (rule, verdict, rf"^(?:[^/]*\.)?\Q{host}/{path}\E", whole, len(rule))


def host_word_rule(word: str, verdict: str) -> tuple:
    """A rule for hosts that hold ``word`` between separators. It decides only
    where no prefix rule does, and is not reported as the deciding rule."""
    if tokens_of(word) != [word]:
        raise ValueError(f"not one word: {word!r}")
    return (None, verdict, rf"^(?:[^/]*[^0-9A-Za-z/])?{word}(?:[^0-9A-Za-z]|$)", [word], 0)


def host_and_path(url: Column) -> tuple[Column, Column]:
    """The host, lower-cased (A-Z), and the path; both empty without ``://``."""
    rest = F.coalesce(F.regexp_extract(url, r"(?s)^.*?://(.*)$", 1), F.lit(""))
    host = F.translate(F.regexp_extract(rest, r"^[^/?#]*", 0), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return host, F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)


def judged(pages: DataFrame, rules: list[tuple], url: str = "url", default: str = "allow") -> DataFrame:
    """``pages`` with ``host``, ``path``, ``rule`` and ``verdict`` (columns of
    these names are replaced).

    ``rules`` come from :func:`prefix_rule` and :func:`host_word_rule`; of those
    that match, the highest priority wins, and of equal ones ``block``. Where none matches,
    ``rule`` is NULL and ``verdict`` is ``default``, also for a NULL or
    malformed address. Each distinct host and path is judged once."""
    spark: SparkSession = pages.sparkSession
    host, path = host_and_path(F.col(url))
    pages = pages.withColumns({"host": host, "path": path}).drop("rule", "verdict")
    listed = spark.createDataFrame(rules, RULE_SCHEMA)
    places = pages.select("host", "path").distinct()
    tokens = places.select("host", "path", F.explode(F.array_distinct(F.split(F.concat("host", "path"), TOKEN_BREAK))).alias("token"))
    wanted = listed.select(F.explode("tokens").alias("token")).distinct()
    seen = tokens.join(wanted, "token", "left_semi").groupBy("token").agg(F.count(F.lit(1)).alias("n"))
    index = stored(
        listed.select("*", F.explode("tokens").alias("token")).join(seen, "token", "left")
        .groupBy("rule", "verdict", "pattern", "priority")
        .agg(F.min_by("token", F.struct(F.coalesce("n", F.lit(0)), "token")).alias("token")),
        "url-rule-index",
    )
    hits = (
        tokens.join(index, "token").where(F.expr("concat(host, path) RLIKE pattern"))
        .groupBy("host", "path").agg(F.max_by(F.struct("rule", "verdict"), F.struct("priority", F.col("verdict") == "block", "rule")).alias("__hit"))
    )
    return (
        pages.join(hits, ["host", "path"], "left")
        .withColumns({"rule": F.col("__hit.rule"), "verdict": F.coalesce("__hit.verdict", F.lit(default))}).drop("__hit")
    )
