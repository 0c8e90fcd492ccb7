"""Judge URLs by a list of rules, each for a host with its subdomains and the start of a path.

Every URL is cut to the canonical forms in which a rule could list it: the last labels of its
host with the first characters of its path, for each shape that occurs among the rules. Forms
that pass a blocked Bloom filter of the listed ones are joined with the rules themselves,
which removes false positives. So URLs that no rule could fit are never shuffled for the join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from buzzline.llm.bitset import bit_set, may_contain
from buzzline.llm.words import lower_ascii

FILTER_BITS = 1 << 18
FILTER_HASHES = 4
SALTS = 16


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host, with A-Z lower-cased, and path of a URL; both empty without ``://`` or for NULL."""
    at = F.instr(url, "://")
    rest = F.when(at > 0, F.substring(url, at + 3, F.length(url))).otherwise("")
    host = lower_ascii(F.regexp_extract(rest, r"^[^/?#]*", 0))
    return F.coalesce(host, F.lit("")), F.coalesce(F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1), F.lit(""))


def _labels(host: Column) -> Column:
    return F.size(F.split(host, r"\.", -1))


def judge(pages: DataFrame, rules: DataFrame, otherwise: str = "allow") -> DataFrame:
    """Per distinct page id and URL: ``page_id, host, path, rule, verdict, url``.

    ``rules`` has ``host``, ``path`` and ``verdict``. Of the rules that fit, the longest wins,
    then the one with the longer host; if the same rule is listed with several verdicts, the
    last in alphabetical order holds. Without one, ``rule`` is NULL and the verdict is
    ``otherwise``. Rules without host, path or verdict are ignored.
    """
    listed = rules.select("host", "path", "verdict").dropna()
    listed = listed.withColumn("form", F.xxhash64("host", "path"))
    shapes = listed.select(_labels(F.col("host")), F.char_length("path")).distinct().collect()
    known = bit_set(listed, "form", FILTER_BITS, FILTER_HASHES)

    host, path = host_and_path(F.col("url"))
    parts = pages.select("page_id", "url").select("*", host.alias("host"), path.alias("path"))
    forms = [
        F.struct(F.substring_index("host", ".", -labels).alias("h"), F.left("path", F.lit(length)).alias("p"))
        for labels, length in shapes
    ]
    if not forms:
        forms = [F.struct(F.col("host").alias("h"), F.col("path").alias("p"))]
    possible = F.filter(
        F.array(*forms), lambda f: may_contain(known, F.xxhash64(f["h"], f["p"]), FILTER_BITS, FILTER_HASHES)
    )
    cut = parts.select(
        "*", F.explode_outer(possible).alias("cut"), F.pmod(F.xxhash64("page_id", "url"), F.lit(SALTS)).alias("salt")
    )
    # One host may have a third of all pages, so each rule is met in several tasks.
    spread = listed.select(
        F.col("host").alias("rule_host"),
        F.col("path").alias("rule_path"),
        "verdict",
        F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit(SALTS - 1).cast("bigint"))).alias("rule_salt"),
    )
    exact = (
        (F.col("cut.h") == F.col("rule_host"))
        & (F.col("cut.p") == F.col("rule_path"))
        & (F.col("salt") == F.col("rule_salt"))
    )
    rule = F.concat("rule_host", "rule_path")
    fit = F.when(
        F.col("verdict").isNotNull(),
        F.struct(F.char_length(rule).alias("n"), F.char_length("rule_host").alias("m"), rule.alias("rule"), "verdict"),
    )
    best = cut.join(spread, exact, "left").groupBy("page_id", "url", "host", "path").agg(F.max(fit).alias("best"))
    return best.select(
        "page_id",
        "host",
        "path",
        F.col("best.rule").alias("rule"),
        F.coalesce("best.verdict", F.lit(otherwise)).alias("verdict"),
        "url",
    )
