"""URL filtering with a tree of path templates per host.

The path of a url is a way down its host's tree, one segment per level. Segments that vary from
page to page (numbers, long keys) become wildcards first. Then, level by level, each branch is
compared with all its siblings together: a branch whose own labelled pages show a significantly different
share of good ones stays on its own, and all others, among them those with few labels or none, join under a
wildcard. A template left in the end is rejected when its smoothed share of good pages is too low.

Only distinct templates with their counts pass from level to level, so a host with a third of all
pages is no larger than its tree.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.session import checkpoint


def url_host(url: Column) -> Column:
    """What follows the first ``://``, up to ``/``, ``?`` or ``#``, with A-Z lower-cased; else empty."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host, up to ``?`` or ``#``; else empty."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def matching_rule(host: Column, path: Column, rules: Sequence[tuple[str, str]]) -> Column:
    """The longest rule ``(verdict, 'host/path')`` that fits, as ``struct<rule, verdict>``; else null.

    A rule fits its host and all subdomains when the path starts with the rule's path. ``rules`` is
    a short hand-kept list that becomes part of the expression.
    """
    found = F.lit(None).cast("struct<rule:string,verdict:string>")
    for verdict, rule in sorted(rules, key=lambda r: len(r[1])):
        domain, _, rest = rule.partition("/")
        fits = ((host == domain) | host.endswith("." + domain)) & path.startswith("/" + rest)
        found = F.when(fits, F.struct(F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict"))).otherwise(found)
    return found


def path_shape(path: Column, levels: int = 8) -> Column:
    """The segments of a path with numbers as ``#`` and long keys as ``*``.

    What lies deeper than ``levels`` is one more segment, so a very deep path doesn't deepen the tree.
    """
    short = F.regexp_replace(F.regexp_replace(path, r"[^/]{40,}", "*"), r"[0-9]+", "#")
    return F.split(short, "/", levels + 2)


def learn_templates(pages: DataFrame, strength: float = 5.0, z_limit: float = 2.0, least_labels: int = 5) -> DataFrame:
    """``host, shape, template, purity`` for each distinct shape in ``pages`` (host, shape, good).

    ``good`` is 1 or 0 on labelled pages and null on others. ``purity`` is the share of good pages
    of the template, smoothed with ``strength`` pages at the overall share (1 without any labels). A branch needs
    ``least_labels`` labelled pages of its own to stay apart from its siblings.
    """
    shapes = checkpoint(pages.groupBy("host", "shape").agg(
        F.count("good").alias("n"), F.coalesce(F.sum("good"), F.lit(0)).alias("good")).withColumn("template", F.col("shape")))
    whole = shapes.agg(F.sum("n").alias("n"), F.sum("good").alias("good"), F.max(F.size("shape")).alias("depth")).first()
    prior = whole["good"] / whole["n"] if whole["n"] else 1.0

    for level in range(1, whole["depth"] or 0):
        above = F.slice("template", 1, level)
        branches = (shapes.filter(F.size("template") > level)
                    .groupBy("host", above.alias("above"), F.col("template")[level].alias("branch"))
                    .agg(F.sum("n").alias("n"), F.sum("good").alias("good")))
        siblings = branches.groupBy("host", "above").agg(F.sum("n").alias("all_n"), F.sum("good").alias("all_good"))
        # A two-proportion test of the branch's labelled pages against those of its siblings.
        others, pooled = F.col("all_n") - F.col("n"), F.col("all_good") / F.col("all_n")
        gap = F.abs(F.col("good") / F.col("n") - (F.col("all_good") - F.col("good")) / others)
        spread = F.sqrt(pooled * (1 - pooled) * (1 / F.col("n") + 1 / others))
        apart = (branches.filter(F.col("n") >= least_labels).join(siblings.filter("all_n > 0"), ["host", "above"])
                 .filter(F.when(others > 0, gap > z_limit * spread)).select("host", "above", "branch", F.lit(True).alias("apart")))
        shapes = checkpoint(
            shapes.withColumn("above", above).withColumn("branch", F.get("template", F.lit(level)))
            .join(apart, ["host", "above", "branch"], "left")
            .withColumn("template", F.when((F.size("template") > level) & F.col("apart").isNull(),
                                           F.concat(above, F.array(F.lit("*")), F.slice("template", level + 2, 100_000)))
                        .otherwise(F.col("template")))
            .drop("above", "branch", "apart"))

    purity = shapes.groupBy("host", "template").agg(
        ((F.sum("good") + strength * prior) / (F.sum("n") + strength)).alias("purity"))
    return shapes.join(purity, ["host", "template"]).select("host", "shape", F.array_join("template", "/").alias("template"), "purity")


def judge_urls(pages: DataFrame, rules: Sequence[tuple[str, str]], good: Column | None = None, id_col: str = "page_id",
               url_col: str = "url", min_purity: float = 0.5) -> DataFrame:
    """``<id_col>, host, path, rule, verdict, template, purity`` for each row of ``pages``.

    A fitting rule decides; elsewhere a page is blocked when its template's purity lies below
    ``min_purity``. ``good`` labels rows of ``pages`` with 1 or 0 (null: no label). A null url, or
    one without ``://``, has an empty host and path and is judged like any other. Repeated rows are separate
    pages. No pages give no rows, and without labels every page that no rule blocks is allowed.
    """
    parsed = pages.select(F.col(id_col), url_host(F.col(url_col)).alias("host"), url_path(F.col(url_col)).alias("path"),
                          (F.lit(None) if good is None else good).cast("int").alias("good"))
    parsed = checkpoint(parsed).withColumn("shape", path_shape(F.col("path")))
    templates = learn_templates(parsed)
    ruled = matching_rule(F.col("host"), F.col("path"), rules)
    learned = F.when(F.col("purity") < min_purity, "block").otherwise("allow")
    return (parsed.join(templates, ["host", "shape"]).withColumn("_rule", ruled)
            .select(id_col, "host", "path", F.col("_rule.rule").alias("rule"),
                    F.coalesce(F.col("_rule.verdict"), learned).alias("verdict"), "template", "purity"))
