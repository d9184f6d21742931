"""Allow and block rules for URLs.

A rule names a host and the start of a path.  Every URL is expanded into its
host suffixes and path prefixes, as browsers do against lists of unsafe sites;
the expressions meet the rules in an equi-join on a 32-bit digest prefix, and
the full digest and the rest of the rule's path confirm each meeting.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postlens.operators.partitioning import fits_broadcast

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
ADDRESS = r"(?s)^.*?://([^/?#]*)([^?#]*)"
PREFIX_HEX_DIGITS = 8


def url_host(url: Column) -> Column:
    """Host of a URL, A-Z lower-cased; empty for NULL or text without ``://``."""
    return F.coalesce(F.translate(F.regexp_extract(url, ADDRESS, 1), UPPER, LOWER), F.lit(""))


def url_path(url: Column) -> Column:
    """Path of a URL up to ``?`` or ``#``; empty for NULL or text without ``://``."""
    return F.coalesce(F.regexp_extract(url, ADDRESS, 2), F.lit(""))


def _up_to(n: Column, build) -> Column:
    """``build(1) .. build(n)`` as an array; empty when n is 0."""
    return F.when(n > 0, F.transform(F.sequence(F.lit(1), n), build)).otherwise(F.array().cast("array<string>"))


def _rule_table(rules: DataFrame) -> DataFrame:
    """Rules with the expression that finds them: host and path up to the last slash."""
    anchor = F.concat("host", F.regexp_extract("path", r"(?s)^(.*/)?", 1))
    return (rules.where(F.col("host").isNotNull() & F.col("path").isNotNull())
            .select(F.translate("host", UPPER, LOWER).alias("host"), "path", "action")
            .select(F.col("path").alias("_rule_path"), F.concat("host", "path").alias("_rule"),
                    F.col("action").alias("_action"), F.sha2(anchor, 256).alias("_rule_digest"),
                    F.size(F.split("host", r"\.")).alias("_labels"),
                    (F.size(F.split("path", "/")) - 1).alias("_depth")))


def judge_urls(pages: DataFrame, rules: DataFrame, url_col: str = "url", default: str = "allow") -> DataFrame:
    """Return ``pages`` with ``host``, ``path``, ``rule`` and ``verdict``.

    ``rules`` has ``host``, ``path`` and ``action`` (``allow`` or ``block``).  A
    rule fits its host and all subdomains when the URL's path starts with the
    rule's path.  The longest rule wins; of equally long ones, ``block``.  URLs
    without a fitting rule, NULL and unparsable ones get a NULL rule and
    ``default``.  Input columns with the names of the four results are
    replaced; repeated rows stay repeated.
    """
    table = _rule_table(rules)
    # No URL needs more suffixes or prefixes than the rules have.
    most = table.agg(F.max("_labels").alias("labels"), F.max("_depth").alias("depth")).first()
    rows = pages.withColumns({"host": url_host(F.col(url_col)), "path": url_path(F.col(url_col))}).drop("rule", "verdict")
    host, path = F.col("_host"), F.col("_path")
    hosts = _up_to(F.least(F.size(F.split(host, r"\.")), F.lit(most["labels"] or 0)),
                   lambda n: F.call_function("substring_index", host, F.lit("."), -n))
    paths = F.array_append(
        _up_to(F.least(F.size(F.split(path, "/")) - 1, F.lit(most["depth"] or 0)),
               lambda n: F.concat(F.call_function("substring_index", path, F.lit("/"), n), F.lit("/"))), F.lit(""))
    expressions = F.flatten(F.transform(hosts, lambda h: F.transform(paths, lambda p: F.sha2(F.concat(h, p), 256))))
    # Equal addresses are judged once.
    addresses = rows.select(F.col("host").alias("_host"), F.col("path").alias("_path")).distinct()
    expanded = addresses.select("_host", "_path", F.explode_outer(expressions).alias("_digest"))
    if fits_broadcast(table, ["_rule", "_rule_path"]):
        table = F.broadcast(table)
    met = expanded.join(table, (F.substring("_digest", 1, PREFIX_HEX_DIGITS) == F.substring("_rule_digest", 1, PREFIX_HEX_DIGITS))
                        & (F.col("_digest") == F.col("_rule_digest")) & F.col("_path").startswith(F.col("_rule_path")))
    best = met.groupBy("_host", "_path").agg(
        F.max(F.struct(F.length("_rule").alias("length"), (F.col("_action") == "block").alias("block"),
                       F.col("_rule").alias("rule"), F.col("_action").alias("action"))).alias("_best"))
    return (rows.join(best, (F.col("host") == F.col("_host")) & (F.col("path") == F.col("_path")), "left")
            .withColumns({"rule": F.col("_best.rule"), "verdict": F.coalesce(F.col("_best.action"), F.lit(default))})
            .drop("_host", "_path", "_best"))
