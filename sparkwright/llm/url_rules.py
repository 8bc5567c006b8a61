"""Allow and block rules for URLs by host and path prefix, in DataFrame operations only.

A host's labels in reverse order make a key under which a rule's host and all its subdomains are one interval.
Hosts and interval bounds are sorted together, and a sweep keeps the stack of the rules whose intervals are open.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_PARTS = r"(?s)^.*?://([^/?#]*)([^?#]*)"


def url_host(url: Column | str) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z lower-cased; empty without ``://`` or for null."""
    return F.translate(F.coalesce(F.regexp_extract(url, _PARTS, 1), F.lit("")), _UPPER, _LOWER)


def url_path(url: Column | str) -> Column:
    """What follows the host up to ``?``, ``#`` or the end."""
    return F.coalesce(F.regexp_extract(url, _PARTS, 2), F.lit(""))


def host_key(host: Column | str) -> Column:
    """``a.example.com`` as ``com.example.a.``: keys of subdomains start with their domain's key."""
    return F.concat(F.array_join(F.reverse(F.split(host, r"\.")), "."), F.lit("."))


def _first(key: Column | str, labels: int) -> Column:
    return F.substring_index(key, ".", labels)


def rule_stacks(hosts: DataFrame, rules: DataFrame) -> DataFrame:
    """For each distinct ``key`` of ``hosts`` the rules whose host is the key's or one above it: (key, stack).

    Keys are swept apart for each registered name (the first two labels), so a top-level domain isn't one task. A
    rule for a whole top-level domain is open in all of them from the start.
    """
    rule = F.struct("path", "verdict", "rule")
    nodes = rules.groupBy("key").agg(F.array_sort(F.collect_list(rule)).alias("own"))  # rules for one host
    labels = F.split(F.col("key"), r"\.")
    above = F.explode(F.transform(F.sequence(F.lit(1), F.size(labels) - 1), lambda i: F.concat(F.array_join(F.slice(labels, 1, i), "."), F.lit("."))))
    opened = (
        rules.select("key").distinct().select("key", above.alias("over")).join(nodes.withColumnRenamed("key", "over"), "over")
        .groupBy("key").agg(
            F.flatten(F.collect_list("own")).alias("stack"),
            F.flatten(F.collect_list(F.when(F.col("over") != F.col("key"), F.col("own")))).alias("outer"),
        )
    )
    site = lambda c: _first(c, 2)
    below_top = opened.where(F.size(F.split("key", r"\.")) > 2)
    opens = below_top.select(site("key").alias("site"), F.col("key").alias("at"), F.lit(1).alias("kind"), "stack")
    closes = below_top.select(  # "/" follows "." in code point order
        site("key").alias("site"), F.concat(F.expr("substr(key, 1, length(key) - 1)"), F.lit("/")).alias("at"), F.lit(0).alias("kind"), F.col("outer").alias("stack"))
    keys = hosts.select("key").distinct()
    asks = keys.select(site("key").alias("site"), F.col("key").alias("at"), F.lit(2).alias("kind"), F.lit(None).cast(opened.schema["stack"].dataType).alias("stack"))
    sweep = Window.partitionBy("site").orderBy("at", "kind").rowsBetween(Window.unboundedPreceding, 0)
    swept = opens.unionByName(closes).unionByName(asks).withColumn("stack", F.last("stack", ignorenulls=True).over(sweep))
    tops = opened.where(F.size(F.split("key", r"\.")) == 2).select(F.col("key").alias("top"), F.col("stack").alias("top_stack"))
    return (
        swept.where("kind = 2").withColumn("top", F.concat(_first("at", 1), F.lit("."))).join(tops, "top", "left")
        .select(F.col("at").alias("key"), F.coalesce("stack", "top_stack").alias("stack")).where("size(stack) > 0")
    )


def judge_urls(pages: DataFrame, rules: DataFrame, url: str = "url", default: str = "allow") -> DataFrame:
    """Judge each URL by the longest rule that fits it.

    ``rules`` has host, path and verdict. A rule fits its host and all subdomains if the URL's path starts with the
    rule's. Returns the input's rows and columns with host, path, rule (host and path together; null if none fits)
    and verdict (``default`` without a rule); input columns of these names are replaced. Null or malformed URLs have
    an empty host and path. Rules with a null host or path fit nothing; of equal rules the last verdict in
    alphabetical order holds. Hosts are made distinct before the sweep, so it doesn't matter how many pages one has.
    """
    rules = rules.where("host is not null and path is not null").select(
        host_key(F.translate("host", _UPPER, _LOWER)).alias("key"), "path", "verdict", F.concat("host", "path").alias("rule"))
    judged = pages.drop("host", "path", "rule", "verdict").withColumns({"host": url_host(url), "path": url_path(url)})
    stacks = rule_stacks(judged.select("host").distinct().select(host_key("host").alias("key")), rules)
    fits = F.filter("_stack", lambda r: F.startswith(F.col("path"), r["path"]))
    longest = F.array_max(F.transform(fits, lambda r: F.struct(F.length(r["rule"]).alias("n"), r["rule"].alias("rule"), r["verdict"].alias("verdict"))))
    return (
        judged.withColumn("_key", host_key("host"))
        .join(stacks.select(F.col("key").alias("_key"), F.col("stack").alias("_stack")), "_key", "left")
        .withColumn("_rule", longest)
        .withColumns({"rule": F.col("_rule.rule"), "verdict": F.coalesce("_rule.verdict", F.lit(default))})
        .drop("_key", "_stack", "_rule")
    )
