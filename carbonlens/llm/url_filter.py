"""URL allow and block lists, matched by hashed host and path expressions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F


def url_host(url: Column) -> Column:
    """From after the first ``://`` to the next ``/``, ``?``, ``#`` or the end, A to Z in lower case."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def url_path(url: Column) -> Column:
    """From the end of the host to the next ``?``, ``#`` or the end."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def _folder(path: Column) -> Column:
    """The path up to its last slash."""
    return F.regexp_extract(path, r"(?s)^(.*/)?", 0)


def judge_urls(pages: DataFrame, rules: DataFrame, default: str = "allow", url_column: str = "url") -> DataFrame:
    """Add ``host``, ``path``, ``rule`` and ``verdict`` to each page.

    ``rules`` has ``host``, ``path`` and ``verdict``. A rule fits its host and
    all subdomains if the url's path starts with the rule's; the longest
    fitting rule (host and path together) decides, then the longer host, then
    ``block``. Without one, ``rule`` is null and the verdict is ``default``.

    Each distinct url address is expanded into its host suffixes and path
    folders, down to the depth that any rule has. The expressions meet the
    rules on four bytes of their SHA-256 digest; the whole digest and the
    rule's own path are compared afterwards. Null urls and urls without
    ``://`` have an empty host and path and fit no rule. Columns of ``pages``
    with the names of the four new ones are replaced.
    """
    spark_rules = rules.select(
        F.lower("host").alias("rule_host"), F.col("path").alias("rule_path"), F.col("verdict").alias("rule_verdict"),
        F.sha2(F.concat(F.lower("host"), _folder(F.col("path"))), 256).alias("rule_digest"))
    depth = spark_rules.agg(F.max(F.size(F.split("rule_host", r"\."))).alias("labels"),
                            F.max(F.size(F.split("rule_path", "/"))).alias("folders"))
    pages = pages.withColumns({"host": url_host(F.col(url_column)), "path": url_path(F.col(url_column))})
    addresses = pages.select("host", "path").where("host <> ''").distinct()

    labels, folders = F.split("host", r"\."), F.split(_folder(F.col("path")), "/")
    suffixes = F.transform(F.sequence(F.lit(1), F.least(F.size(labels), "labels")), lambda n: F.array_join(F.slice(labels, -n, n), "."))
    nested = F.slice(folders, F.lit(1), F.least(F.size(folders) - 1, "folders"))
    prefixes = F.concat(F.array(F.lit("")), F.transform(nested, lambda _, i: F.concat(F.array_join(F.slice(folders, F.lit(1), i + 1), "/"), F.lit("/"))))
    expanded = (addresses.crossJoin(F.broadcast(depth)).where("labels is not null")
                .select("host", "path", F.explode(suffixes).alias("suffix"), prefixes.alias("prefixes"))
                .select("host", "path", "suffix", F.explode("prefixes").alias("prefix"))
                .select("host", "path", F.sha2(F.concat("suffix", "prefix"), 256).alias("digest")))
    short = F.substring("digest", 1, 8)
    fitting = (expanded.withColumn("short", short).join(spark_rules.withColumn("short", F.substring("rule_digest", 1, 8)), "short")
               .where((F.col("digest") == F.col("rule_digest")) & F.startswith("path", "rule_path")))
    rank = F.struct(F.length("rule_host") + F.length("rule_path"), F.length("rule_host"), F.col("rule_verdict") == "block",
                    F.concat("rule_host", "rule_path").alias("rule"), F.col("rule_verdict").alias("verdict"))
    best = fitting.groupBy("host", "path").agg(F.max(rank).alias("best")).select("host", "path", "best.rule", "best.verdict")
    return pages.drop("rule", "verdict").join(best, ["host", "path"], "left").withColumn(
        "verdict", F.coalesce("verdict", F.lit(default)))
