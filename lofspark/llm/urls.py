"""URL allow and block rules, matched by host suffix and path prefix.

A rule names a host and a path, such as ``example.net/en/``. It fits that host
and all its subdomains where the URL's path starts with the rule's path. Every
URL is expanded into its host-suffix and path-prefix expressions; expressions
and rules meet in an equi-join on a short hash prefix, and full digests confirm
the match. Many URLs share a host and a first folder, so the expansion runs once
per distinct pair, and a blocklist of any size joins by key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lofspark.llm.tables import ascii_lower, read

# Hexadecimal digits of the digest that serve as the join key (32 bits).
PREFIX_DIGITS = 8
# Parts that the pages of one site are dealt over, as a single site may hold much of a crawl.
SITE_PARTS = 32

SITE_RULES_SQL = """
SELECT * FROM VALUES
  ('net', '/', 'block'),
  ('example.net', '/en/', 'allow'),
  ('example.com', '/de/', 'block'),
  ('org', '/fr/', 'allow')
AS rules(host, path, verdict)
"""


def host_of(url: Column) -> Column:
    """Lower-cased host: from after the first ``://`` to ``/``, ``?``, ``#`` or the end; empty without ``://``."""
    return F.coalesce(ascii_lower(F.regexp_extract(_after_scheme(url), r"^[^/?#]*", 0)), F.lit(""))


def path_of(url: Column) -> Column:
    """Path: from after the host to ``?``, ``#`` or the end; empty without ``://``."""
    return F.coalesce(F.regexp_extract(_after_scheme(url), r"^[^/?#]*+([^?#]*+)", 1), F.lit(""))


def _after_scheme(url: Column) -> Column:
    at = F.instr(url, "://")
    return F.when(at > 0, F.substring(url, at + 3, F.length(url)))


def _keyed(expression: Column) -> list[Column]:
    digest = F.sha2(expression, 256)
    return [digest.alias("digest"), F.substring(digest, 1, PREFIX_DIGITS).alias("digest_prefix")]


def judge_urls(pages: DataFrame, rules: DataFrame, url: str = "url", default: str = "allow") -> DataFrame:
    """``pages`` with ``host``, ``path``, ``rule`` and ``verdict``.

    ``rules`` has ``host`` (without a leading dot), ``path`` (starting and ending
    with ``/``) and ``verdict`` (``allow`` or ``block``); other rows raise a
    ``ValueError``. The longest fitting rule wins; of rules for one host and path,
    ``block`` wins. URLs that no rule fits, null URLs and URLs without ``://`` get
    a null ``rule`` and the ``default`` verdict. Each input row gives one output
    row, repeated rows included. Columns of ``pages`` that bear the name of a new
    column are replaced.
    """
    depth = rules.select(
        F.max(F.size(F.split("host", r"\."))).alias("labels"),
        F.max(F.size(F.split("path", "/")) - 2).alias("folders"),
        F.count_if(
            F.coalesce(
                ~F.col("path").rlike("^/(.*/)?$") | (F.col("host") == "") | ~F.col("verdict").isin("allow", "block"),
                F.lit(True),
            )
        ).alias("malformed"),
    ).first()
    if depth["malformed"]:
        raise ValueError(f"{depth['malformed']} rules lack a host, a path from / to / or a verdict of allow or block")

    kept = [c for c in pages.columns if c.lower() not in ("host", "path", "rule", "verdict")]
    parts = pages.select(*(F.col(f"`{c}`") for c in kept), host_of(F.col(url)).alias("host"), path_of(F.col(url)).alias("path"))
    labels, folders = depth["labels"] or 0, depth["folders"] or 0

    # Only whole folders up to the depth of the deepest rule can decide.
    segments = F.split("path", "/", folders + 2)
    whole = F.slice(segments, 1, F.greatest(F.size(segments) - 1, F.lit(0)))
    parts = parts.withColumn("_folders", F.when(F.size(whole) > 0, F.array_join(whole, "/")))

    targets = parts.select("host", "_folders").where(F.col("_folders").isNotNull()).distinct()
    names, steps = F.split("host", r"\."), F.split("_folders", "/")
    suffixes = F.transform(
        F.sequence(F.lit(1), F.least(F.size(names), F.lit(max(labels, 1)))),
        lambda n: F.array_join(F.slice(names, F.size(names) - n + 1, n), "."),
    )
    prefixes = F.transform(F.sequence(F.lit(1), F.size(steps)), lambda n: F.concat(F.array_join(F.slice(steps, 1, n), "/"), F.lit("/")))
    expressions = (
        targets.select("host", "_folders", F.explode(suffixes).alias("suffix"), prefixes.alias("prefixes"))
        .select("host", "_folders", "suffix", F.explode("prefixes").alias("prefix"))
        .select("host", "_folders", *_keyed(F.concat("suffix", "prefix")))
    )
    known = rules.select(F.concat(ascii_lower(F.col("host")), F.col("path")).alias("rule"), "verdict")
    known = known.select("rule", "verdict", *_keyed(F.col("rule"))).withColumnRenamed("digest", "rule_digest")
    decided = (
        expressions.join(known, "digest_prefix")
        .where(F.col("digest") == F.col("rule_digest"))
        .groupBy("host", "_folders")
        .agg(F.max(F.struct(F.length("rule").alias("length"), F.col("rule"), F.col("verdict"))).alias("best"))
        .select("host", "_folders", F.col("best.rule").alias("rule"), F.col("best.verdict").alias("verdict"))
    )
    # The part follows from the row's values, so that a repeated task deals its rows as before.
    hashed = [F.col(f"`{c}`") for c, kind in parts.dtypes if "map<" not in kind and "variant" not in kind]
    dealt = parts.withColumn("_part", F.pmod(F.xxhash64(*hashed), F.lit(SITE_PARTS)).cast("int"))
    everywhere = decided.withColumn("_part", F.explode(F.sequence(F.lit(0), F.lit(SITE_PARTS - 1))))
    return dealt.join(everywhere, ["host", "_folders", "_part"], "left").select(
        *(F.col(f"`{c}`") for c in kept), "host", "path", "rule", F.coalesce("verdict", F.lit(default)).alias("verdict")
    )


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Allow or block every page of ``pages`` by the site rules: page_id, host, path, rule, verdict."""
    pages = read(spark, folder, "pages").select("page_id", "url")
    return judge_urls(pages, spark.sql(SITE_RULES_SQL)).select("page_id", "host", "path", "rule", "verdict")
