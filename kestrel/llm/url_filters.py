"""Judges URLs by allow and block rules for hosts and paths.

A URL is expanded into every combination of a suffix of its host and a prefix of its path.
These meet the rules in a join on the first bytes of their digests, and the full digests
confirm each match.  The longest matching rule decides.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ALLOW, BLOCK = "allow", "block"
_PREFIX_HEX = 8


def lower_ascii(text: Column) -> Column:
    """``text`` with A-Z in lower case and all else unchanged."""
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host after the first ``://`` and the path behind it, up to ``?`` or ``#``.

    Both are empty if ``url`` is null or has no ``://``."""
    rest = F.regexp_extract(url, r"(?s)^.*?://(.*)\z", 1)
    host = F.regexp_extract(rest, r"^[^/?#]*", 0)
    path = F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)
    return F.coalesce(lower_ascii(host), F.lit("")), F.coalesce(path, F.lit(""))


def _digest(host: Column, path: Column) -> Column:
    return F.sha2(F.concat(host, F.lit("\n"), path), 256)


def judge_urls(pages: DataFrame, rules: DataFrame, default: str = ALLOW) -> DataFrame:
    """``page_id``, ``url``, ``host``, ``path``, ``rule`` and ``verdict`` of each row of
    ``pages(page_id, url)``.

    ``rules(host, path, verdict)`` fit their host and all its subdomains if the URL's path
    starts with theirs.  Of several, the longest wins, then the one with the longer host,
    then the one that blocks.  Without a rule, ``rule`` is null and the verdict ``default``.
    Repeated rows are judged each; other columns are ignored.
    """
    known = rules.where(F.col("host").isNotNull() & F.col("path").isNotNull() & F.col("verdict").isin(ALLOW, BLOCK))
    known = known.groupBy(lower_ascii(F.col("host")).alias("rule_host"), F.col("path").alias("rule_path")).agg(F.max("verdict").alias("verdict"))
    digests = known.select(
        _digest(F.col("rule_host"), F.col("rule_path")).alias("rule_digest"),
        F.struct(
            (F.length("rule_host") + F.length("rule_path")).alias("size"),
            F.length("rule_host").alias("host_size"),
            "verdict",
            F.concat("rule_host", "rule_path").alias("rule"),
        ).alias("match"),
    ).withColumn("short", F.left("rule_digest", F.lit(_PREFIX_HEX)))
    # A URL has few thousand characters, so there are at most as many lengths.
    lengths = sorted(r[0] for r in known.select(F.length("rule_path")).distinct().collect())

    host, path = host_and_path(F.col("url"))
    urls = pages.select("page_id", "url", host.alias("host"), path.alias("path"))
    labels = F.split("host", r"\.")
    suffixes = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    starts = F.filter(F.array(*[F.lit(n) for n in lengths]).cast("array<int>"), lambda n: n <= F.length("path"))
    expanded = urls.select("page_id", "url", F.explode(suffixes).alias("suffix"), "path", starts.alias("starts"))
    expanded = expanded.select("page_id", "url", "suffix", F.explode("starts").alias("n"), "path")
    expanded = expanded.select("page_id", "url", _digest(F.col("suffix"), F.expr("left(path, n)")).alias("digest"))
    expanded = expanded.withColumn("short", F.left("digest", F.lit(_PREFIX_HEX)))
    matches = expanded.join(digests, "short").where(F.col("digest") == F.col("rule_digest"))

    # Each row of pages adds one row without a match, which also counts repeated rows.
    none = F.lit(None).cast(digests.schema["match"].dataType)
    judged = (
        urls.select("page_id", "url", none.alias("match"), F.lit(1).alias("own"))
        .unionByName(matches.select("page_id", "url", "match", F.lit(0).alias("own")))
        .groupBy("page_id", "url")
        .agg(F.max("match").alias("match"), F.sum("own").alias("copies"))
        .withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("copies"))))
    )
    return judged.select(
        "page_id", "url", host.alias("host"), path.alias("path"), F.col("match.rule").alias("rule"),
        F.coalesce("match.verdict", F.lit(default)).alias("verdict"),
    )
