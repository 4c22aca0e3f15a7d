"""Allow and block rules for URLs, matched by hashed host suffixes and path prefixes.

A URL is expanded into every pair of a host suffix (``news.example.com``, ``example.com``,
``com``) and a path prefix (``/``, ``/en/``, ``/en/a``) as deep as any rule goes. The pairs meet
the rules in a join on a short hash, matches are confirmed by the full digest, and
the longest rule wins.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.llm.tables import apart, read_table

# Host, path and verdict.
RULES = [
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
]
# For URLs that no rule fits.
DEFAULT_VERDICT = "allow"


def ascii_lower(text: Column) -> Column:
    """``text`` with A-Z in lower case and all other characters as they are."""
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def host_of(url: Column) -> Column:
    """What follows the first ``://`` up to a slash, question mark or hash; empty without it."""
    return ascii_lower(F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1))


def path_of(url: Column) -> Column:
    """What follows the host up to a question mark or hash; empty without ``://``."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def _digest(host: Column, path: Column) -> Column:
    return F.sha2(F.concat(host, path), 256)


@apart("url")
def judge_urls(pages: DataFrame, rules: DataFrame) -> DataFrame:
    """Add ``host``, ``path``, ``rule`` and ``verdict`` to rows with a ``url``.

    ``rules`` has ``host``, ``path`` and ``verdict``; paths begin and end with a slash. A rule fits
    its host and all subdomains where the URL's path starts with the rule's path. Of several,
    the longest wins, then ``allow`` before ``block``. URLs that no rule fits, NULL and those
    without ``://`` among them, have a NULL ``rule`` and the default verdict. Earlier columns
    of these names are replaced; repeated rows stay.
    """
    depth = rules.agg(F.max(F.size(F.split("host", r"\."))).alias("labels"),
                      F.max(F.size(F.split("path", "/"))).alias("parts")).first()
    labels, parts = depth.labels or 1, (depth.parts or 2) - 1
    pages = pages.drop("host", "path", "rule", "verdict")
    places = pages.select(host_of(F.col("url")).alias("host"),
                          path_of(F.col("url")).alias("path")).distinct()

    suffix = F.expr(f"""explode(transform(sequence(1, least({labels}, size(split(host, '[.]')))),
                    n -> substring_index(host, '.', -n)))""")
    # Splitting leaves one part more than there are slashes.
    prefix = F.expr(f"""explode(filter(transform(sequence(1, {parts}),
                    n -> if(size(split(path, '/')) > n, concat(substring_index(path, '/', n), '/'), '')),
                    p -> p <> ''))""")
    expressions = places.withColumn("suffix", suffix).withColumn("prefix", prefix).select(
        "host", "path", _digest(F.col("suffix"), F.col("prefix")).alias("digest"))
    known = rules.select(_digest(F.col("host"), F.col("path")).alias("rule_digest"), F.struct(
        F.length(F.concat("host", "path")).alias("length"), (F.col("verdict") == "allow").alias("first"),
        F.concat("host", "path").alias("rule"), "verdict").alias("found"))

    def short(digest: str) -> Column:
        return F.substring(digest, 1, 8)

    best = (expressions.withColumn("short", short("digest"))
            .join(known.withColumn("short", short("rule_digest")), "short")
            .filter("digest = rule_digest")
            .groupBy("host", "path").agg(F.max("found").alias("found")))
    return (pages.withColumns({"host": host_of(F.col("url")), "path": path_of(F.col("url"))})
            .join(best, ["host", "path"], "left")
            .withColumns({"rule": F.col("found.rule"), "verdict": F.coalesce(
                "found.verdict", F.lit(DEFAULT_VERDICT))}).drop("found")
            .select(*pages.columns, "host", "path", "rule", "verdict"))


def judged_pages(spark: SparkSession, source_dir: str) -> DataFrame:
    """The verdict on every page's URL."""
    pages = read_table(spark, source_dir, "pages").select("page_id", "url")
    rules = spark.createDataFrame(RULES, "host string, path string, verdict string")
    return judge_urls(pages, rules).drop("url")
