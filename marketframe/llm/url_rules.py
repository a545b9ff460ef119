"""Block and allow rules for URLs, such as ``example.net/en/``.

A rule fits its host and all subdomains, where the URL's path starts with the rule's. Instead of comparing every URL with
every rule, each URL is expanded into the expressions a rule could have: every suffix of its host with every folder of its
path. These are joined with the rules on the first bytes of their hashes. Full digests then confirm a match, and the
longest rule decides.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

HASH_BYTES = 4
# A rule for a top-level domain can fit a third of all URLs, so each rule is dealt out to several groups.
SALTS = 16


def url_host(url: Column) -> Column:
    """What follows the first ``://``, up to ``/``, ``?``, ``#`` or the end, A-Z in lower case; else empty."""
    host = F.regexp_extract(F.coalesce(url, F.lit("")), "://([^/?#]*)", 1)
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def url_path(url: Column) -> Column:
    """What follows the host, up to ``?``, ``#`` or the end; else empty."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), "://[^/?#]*([^?#]*)", 1)


def _count(text: str | Column, sign: str) -> Column:
    return F.length(text) - F.length(F.replace(F.col(text) if isinstance(text, str) else text, F.lit(sign), F.lit("")))


def _digest(text: Column) -> Column:
    return F.unhex(F.sha2(text.cast("binary"), 256))


def hashed_rules(rules: DataFrame) -> DataFrame:
    """``rules`` (host, path, verdict) by the hash of their host and folder, the path up to its last slash."""
    host, path = F.lower("host"), F.coalesce("path", F.lit(""))
    # Of equal rules, block outranks allow.
    once = rules.where("host is not null").groupBy(host.alias("host"), path.alias("path")).agg(F.max("verdict").alias("verdict"))
    folder = F.regexp_extract("path", "(?s)^.*/", 0)
    return once.select(
        F.substring(_digest(F.concat("host", folder)), 1, HASH_BYTES).alias("hash"), _digest(F.concat("host", "path")).alias("digest"),
        F.length("path").alias("path_length"), F.concat("host", "path").alias("rule"), "verdict",
        (_count("host", ".") + 1).alias("labels"), _count("path", "/").alias("folders"))


def expressions(labels: int, folders: int) -> Column:
    """Array of (suffix, expression) for columns host and path, no deeper than the deepest rule."""
    part = lambda text, sign, n: F.call_function("substring_index", text, F.lit(sign), n)
    suffixes = F.transform(F.sequence(F.lit(1), F.least(F.lit(labels), _count("host", ".") + 1)), lambda n: part(F.col("host"), ".", -n))
    paths = F.transform(F.sequence(F.lit(0), F.least(F.lit(folders), _count("path", "/"))),
                        lambda n: F.when(n == 0, F.lit("")).otherwise(F.concat(part(F.col("path"), "/", n), F.lit("/"))))
    return F.flatten(F.transform(suffixes, lambda s: F.transform(paths, lambda p: F.struct(s.alias("suffix"), F.concat(s, p).alias("expression")))))


def judge_urls(pages: DataFrame, rules: DataFrame, default: str = "allow") -> DataFrame:
    """The rule and verdict for each row of ``pages`` (url and any other columns).

    ``rules`` has host, path and verdict (``allow`` or ``block``). Returns page (the row as it came), host, path, rule (host
    and path of the longest rule that fits, of equally long ones that with the longer host) and verdict. Where no rule fits,
    rule is null and the verdict is ``default``. A null url, or one without ``://``, has an empty host and path.
    """
    listed = hashed_rules(rules)
    deepest = listed.agg(F.max("labels"), F.max("folders")).first()
    parted = pages.select(F.struct("*").alias("page"), url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"))
    # Each URL is looked up once, however many pages have it.
    expanded = (parted.select("host", "path").distinct()
                .select("host", "path", F.pmod(F.xxhash64("host", "path"), F.lit(SALTS)).cast("int").alias("salt"),
                        F.explode(expressions(deepest[0] or 1, deepest[1] or 0)).alias("e"))
                .select("host", "path", "salt", "e.suffix", F.substring(_digest(F.col("e.expression")), 1, HASH_BYTES).alias("hash")))
    salted = listed.withColumn("salt", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))))
    whole = _digest(F.concat("suffix", F.substring("path", F.lit(1), F.col("path_length"))))
    best = F.max(F.struct(F.length("rule"), F.length("suffix"), "rule", "verdict")).alias("best")
    judged = expanded.join(salted, ["hash", "salt"]).where(whole == F.col("digest")).groupBy("host", "path").agg(best)
    return parted.join(judged, ["host", "path"], "left").select(
        "page", "host", "path", "best.rule", F.coalesce("best.verdict", F.lit(default)).alias("verdict"))


def allowed_pages(pages: DataFrame, rules: DataFrame, default: str = "allow") -> DataFrame:
    """The rows of ``pages`` whose url isn't blocked, with their own columns."""
    return judge_urls(pages, rules, default).where("verdict = 'allow'").select("page.*")
