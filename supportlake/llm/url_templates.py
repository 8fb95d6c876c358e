"""Judge URLs by rules, and the rest by what rules say about URLs of the same shape.

Each host has a tree of path templates.  Going down from the host, a path segment stays as it is only if it is frequent there and
its labels differ from those of its siblings by more than chance; rare and similar branches merge into one wildcard.  A template
is rejected when the share of allowed pages among its labelled ones, smoothed by the host's and the corpus's share, is low.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


@dataclass(frozen=True)
class Rule:
    """Allow or block a host with all its subdomains where the path starts with the rule's: ``example.org/shop/``."""

    text: str
    allow: bool

    def fits(self, host: Column, path: Column) -> Column:
        name, slash, rest = self.text.partition("/")
        return ((host == name) | host.endswith(f".{name}")) & path.startswith(slash + rest)


def host_and_path(url: Column) -> tuple[Column, Column]:
    """The host between ``://`` and the next ``/``, ``?`` or ``#``, with A to Z lower-cased, and the path after it up to
    ``?`` or ``#``.  Both are empty for null and for text without ``://``."""
    at = F.instr(url, "://")
    rest = F.when(at > 0, url.substr(at + 3, F.length(url))).otherwise("")
    host = F.regexp_extract(rest, r"^[^/?#]*", 0)
    path = F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)
    return F.translate(host, UPPER, LOWER), path


def judge(pages: DataFrame, url: str, rules: list[Rule], store: Callable[[DataFrame], DataFrame], depth: int = 8,
          frequent: int = 20, deviations: float = 3.0, weight: float = 10.0, purity: float = 0.5) -> DataFrame:
    """Add ``host``, ``path``, ``rule`` (the longest that fits, or null), ``template``, ``purity`` and ``verdict``.

    A rule's verdict holds where one fits; elsewhere a template whose smoothed purity is under ``purity`` is blocked.  Segments
    below ``depth`` share their parent's template.  A branch stays apart with ``frequent`` pages and ``deviations`` standard
    deviations from its siblings; ``weight`` is how many labelled pages the wider share counts for.  ``store`` writes a table and
    reads it back; it gets one small table for each level of the tree.
    """
    host, path = host_and_path(F.col(f"`{url}`"))
    rows = pages.withColumns({"host": host, "path": path})
    rule, allowed = F.lit(None).cast("string"), F.lit(None).cast("boolean")
    for one in sorted(rules, key=lambda r: len(r.text)):
        fits = one.fits(F.col("host"), F.col("path"))
        rule, allowed = F.when(fits, one.text).otherwise(rule), F.when(fits, one.allow).otherwise(allowed)
    rows = rows.withColumns({"rule": rule, "__allowed": allowed.cast("double"), "template": F.lit(""),
                             "__parts": F.slice(F.filter(F.split("path", "/"), lambda s: s != ""), 1, depth)})
    levels = rows.agg(F.max(F.size("__parts"))).first()[0] or 0
    for level in range(levels):
        part = F.get("__parts", F.lit(level))
        branches = (rows.where(part.isNotNull()).groupBy("host", "template", part.alias("part"))
                    .agg(F.count("*").alias("n"), F.count("__allowed").alias("labelled"), F.sum("__allowed").alias("good")))
        parents = branches.groupBy("host", "template").agg((F.sum("good") / F.sum("labelled")).alias("share"))
        spread = F.sqrt(F.col("share") * (1 - F.col("share")) / F.col("labelled"))
        apart = (branches.join(parents, ["host", "template"])
                 .where((F.col("n") >= frequent) & (F.abs(F.col("good") / F.col("labelled") - F.col("share")) > deviations * spread)))
        kept = store(apart.select(F.col("host").alias("__host"), F.col("template").alias("__above"), F.col("part").alias("__kept")))
        same = (F.col("host") == F.col("__host")) & (F.col("template") == F.col("__above")) & (part == F.col("__kept"))
        rows = (rows.join(kept, same, "left")
                .withColumn("template", F.when(part.isNull(), F.col("template")).otherwise(F.concat("template", F.lit("/"), F.coalesce("__kept", F.lit("*")))))
                .drop("__host", "__above", "__kept"))

    sums = store(rows.groupBy("host", "template").agg(F.count("__allowed").alias("labelled"), F.coalesce(F.sum("__allowed"), F.lit(0.0)).alias("good")))
    overall = sums.agg(F.sum("good") / F.sum("labelled")).first()[0]
    smooth = lambda good, labelled, wider: (good + weight * wider) / (labelled + weight)
    hosts = sums.groupBy("host").agg(smooth(F.sum("good"), F.sum("labelled"), F.lit(1.0 if overall is None else overall)).alias("wider"))
    judged = (sums.join(hosts, "host").select(F.col("host").alias("__host"), F.col("template").alias("__template"),
                                              smooth(F.col("good"), F.col("labelled"), F.col("wider")).alias("purity")))
    allow = F.coalesce(F.col("__allowed") == 1, F.col("purity") >= purity)
    return (rows.drop("purity").join(judged, (F.col("host") == F.col("__host")) & (F.col("template") == F.col("__template")))
            .withColumn("verdict", F.when(allow, "allow").otherwise("block"))
            .drop("__host", "__template", "__allowed", "__parts"))
