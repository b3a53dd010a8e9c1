"""Allow and block decisions for URLs from host and path rules.

A rule names a host and a path prefix. It fits the host itself, every subdomain, and every path
that starts with the prefix. Each URL is expanded into host-suffix and path-prefix expressions;
their short hash prefixes are joined with those of the rules, full digests confirm the match, and
the longest rule decides. Only column expressions and joins are used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
PREFIX_HEX = 8  # hex digits of the digest that the join compares first


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of a URL; both '' for NULL and without ``://``."""
    start = F.instr(url, "://")
    rest = F.when(start > 0, F.substring(url, start + F.lit(3), F.length(url))).otherwise("")
    host = F.translate(F.regexp_extract(rest, r"^[^/?#]*", 0), UPPER, LOWER)
    return (F.coalesce(host, F.lit("")),
            F.coalesce(F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1), F.lit("")))


def _digest(host: Column, path: Column) -> Column:
    return F.sha2(F.concat_ws("\n", host, path), 256)


def judge_urls(urls: DataFrame, rules: DataFrame, default: str = "allow",
               id_column: str = "page_id", url_column: str = "url") -> DataFrame:
    """One row per input row: id, host, path, rule, verdict.

    ``rules`` has host, path and verdict ('allow' or 'block'); rules with a NULL part or an empty
    host are ignored. The longest fitting rule wins, and 'block' wins between equal rules. ``rule``
    is that rule's host and path, or NULL where none fits and ``default`` applies. Repeated rows
    stay; other columns of ``urls`` are not read. A NULL URL has an empty host and path.

    The distinct (label count, path length) shapes of the rules are read first: a URL is expanded
    only into expressions that some rule could have. Their number is bounded by the longest host
    and path that a rule names, not by the number of rules or URLs.
    """
    rules = (rules.select("host", "path", "verdict").dropna().where("host <> ''")
             .withColumn("host", F.translate("host", UPPER, LOWER)))
    shapes = (rules.select(F.size(F.split("host", r"\.")).alias("labels"),
                           F.length("path").alias("chars")).distinct()
              .orderBy("labels", "chars").collect())
    host, path = url_parts(F.col(url_column))
    pages = urls.select(F.col(id_column), host.alias("host"), path.alias("path"))
    if not shapes:
        return pages.withColumns({"rule": F.lit(None).cast("string"), "verdict": F.lit(default)})

    shape = F.array(*[F.struct(F.lit(s.labels).alias("labels"), F.lit(s.chars).alias("chars"))
                      for s in shapes])
    labels = F.split("host", r"\.")
    expressions = (
        pages.select("host", "path").distinct()
        .withColumn("labels", labels)
        .withColumn("shape", F.explode(F.filter(
            shape, lambda s: (s.labels <= F.size("labels")) & (s.chars <= F.length("path")))))
        .select("host", "path", _digest(
            F.array_join(F.slice("labels", F.size("labels") - F.col("shape.labels") + 1,
                                 F.col("shape.labels")), "."),
            F.substring(F.col("path"), F.lit(1), F.col("shape.chars"))).alias("digest"))
        .withColumn("short", F.substring("digest", 1, PREFIX_HEX)))
    known = rules.select(
        _digest(F.col("host"), F.col("path")).alias("rule_digest"),
        F.struct(F.length(F.concat("host", "path")).alias("length"),
                 (F.col("verdict") == "block").alias("blocks"),
                 F.concat("host", "path").alias("rule"), "verdict").alias("found"),
    ).withColumn("short", F.substring("rule_digest", 1, PREFIX_HEX))
    decided = (expressions.join(known, "short").where("digest = rule_digest")
               .groupBy("host", "path").agg(F.max("found").alias("found")))
    return pages.join(decided, ["host", "path"], "left").select(
        id_column, "host", "path", F.col("found.rule").alias("rule"),
        F.coalesce("found.verdict", F.lit(default)).alias("verdict"))
