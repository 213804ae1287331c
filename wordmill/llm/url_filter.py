"""Allow or block URLs by rules, and by what the rules teach about URL templates.

Rules decide the URLs they fit. These decided URLs are the labelled examples for the
rest. Each path is generalised into a template: segments that vary within their
branch of a host's path tree become ``*``. A second, wide template comes from the tree
of all hosts together, so that it is the same for a path on any host, however few
pages that host has. Sibling templates whose shares of blocked examples don't differ
significantly are judged together. Their share is mixed with that of the wide template,
and a template is rejected when the result is one half or more.

Everything is plain DataFrame operations. Pages are reduced to one row per host and
path shape before any tree is built.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wordmill.session import new_run_folder
from wordmill.sources.tables import save_and_reload

# A segment that stays literal holds at least this share of its branch's paths.
LITERAL_SHARE = 0.02
# A segment with so many paths is a section of its own.
SECTION_PATHS = 5
# The other segments of a branch vary if there are this many of them per path.
VARIED = 0.5
# Weight, in examples, of the wider evidence that a template's own share is mixed with.
PRIOR_EXAMPLES = 5.0
# Two-sided 5% test of equal shares.
SIGNIFICANT = 1.96
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def url_host(url: Column) -> Column:
    """From after the first ``://`` up to ``/``, ``?``, ``#`` or the end, ASCII lower-cased; else empty."""
    return F.translate(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")), _UPPER, _LOWER)


def url_path(url: Column) -> Column:
    """From after the host up to ``?``, ``#`` or the end; empty for null and without ``://``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def longest_rule(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest of ``rules`` that fits, or null.

    A rule is a host and a path start, as ``example.net/en/``. It fits the host and
    all its subdomains if the URL's path begins with the rule's path.
    """
    fits = []
    for rule in sorted(rules, key=lambda r: (-len(r), r)):
        own_host, slash, rest = rule.partition("/")
        same = (host == own_host) | host.endswith("." + own_host)
        fits.append(F.when(same & path.startswith(slash + rest), F.lit(rule)))
    return F.coalesce(*fits, F.lit(None).cast("string"))


def _shape(path: Column) -> Column:
    """The path with every run of digits as ``0`` and long hexadecimal names as ``f``."""
    return F.regexp_replace(F.regexp_replace(path, r"(?i)\b(?=[a-f]*[0-9])[0-9a-f]{16,}\b", "f"), "[0-9]+", "0")


def _literal(paths: DataFrame, branch: list[str]) -> DataFrame:
    """(branch, part) of the segments that stay literal in the branches of ``paths``."""
    seen = paths.groupBy(*branch, "part").agg(F.sum("n").alias("seen"))
    rare = F.col("seen") < SECTION_PATHS
    whole = seen.groupBy(*branch).agg(
        F.sum("seen").alias("all"),
        F.count_if(rare).alias("rare_parts"),
        F.sum(F.when(rare, F.col("seen"))).alias("rare_paths"),
    )
    repeated = F.col("rare_parts") < VARIED * F.col("rare_paths")
    return (
        seen.join(whole, branch)
        .where((F.col("seen") >= LITERAL_SHARE * F.col("all")) & (~rare | repeated))
        .select(*branch, "part")
    )


def _templates(shapes: DataFrame, folder: str) -> DataFrame:
    """Add ``template`` and ``wide`` to rows of (host, shape, n, ...), by growing the trees level by level.

    ``template`` keeps what is literal on the host or on all hosts together, ``wide`` only
    the latter. Each level is saved, as the next one reads it several times, and holds
    only the paths that reach it.
    """
    parts = F.split("shape", "/")
    tree = shapes.select("*", F.lit("").alias("template"), F.lit("").alias("wide"), parts.alias("parts"))
    tree = save_and_reload(tree, f"{folder}/levels/level=0")
    deepest = tree.agg(F.max(F.size("parts"))).first()[0] or 0
    for level in range(1, deepest):
        going = tree.where(F.size("parts") > level).withColumn("part", F.get("parts", F.lit(level)))
        on_all = _literal(going, ["wide"]).withColumn("on_all", F.lit(True))
        on_host = _literal(going, ["host", "template"]).withColumn("on_host", F.lit(True))
        going = going.join(on_all, ["wide", "part"], "left").join(on_host, ["host", "template", "part"], "left")
        for name, kept in (("template", F.coalesce("on_all", "on_host")), ("wide", F.col("on_all"))):
            going = going.withColumn(name, F.concat(name, F.lit("/"), F.when(kept, F.col("part")).otherwise("*")))
        tree = save_and_reload(going.select(*tree.columns), f"{folder}/levels/level={level}")
    levels = shapes.sparkSession.read.schema(f"{_ddl(tree)}, level int").parquet(f"{folder}/levels")
    return levels.where(F.size("parts") == F.col("level") + 1).drop("parts", "level")


def _ddl(table: DataFrame) -> str:
    return ", ".join(f"`{field.name}` {field.dataType.simpleString()}" for field in table.schema)


def _shares(templates: DataFrame) -> DataFrame:
    """(host, template, share): the smoothed share of blocked examples of each template.

    The share is mixed with that of the wide template on all hosts, and that one with
    0, so a template without examples anywhere is allowed.
    """
    sums = [F.sum(c).alias(c) for c in ("blocked", "labelled")]
    own = templates.groupBy("host", "template", "wide").agg(*sums)
    branch = F.regexp_replace("template", "/[^/]*$", "")
    own = own.withColumn("branch", branch)
    siblings = own.groupBy("host", "branch").agg(
        F.sum("blocked").alias("all_blocked"), F.sum("labelled").alias("all_labelled")
    )
    p, q = F.try_divide("blocked", "labelled"), F.try_divide("all_blocked", "all_labelled")
    error = F.sqrt(q * (1 - q) / F.col("labelled"))
    alike = (F.col("labelled") > 0) & (F.abs(p - q) <= SIGNIFICANT * error)
    merged = own.join(siblings, ["host", "branch"]).select(
        "host",
        "template",
        "wide",
        F.when(alike, F.col("all_blocked")).otherwise(F.col("blocked")).alias("blocked"),
        F.when(alike, F.col("all_labelled")).otherwise(F.col("labelled")).alias("labelled"),
    )
    everywhere = own.groupBy("wide").agg(
        F.sum("blocked").alias("t_blocked"), F.sum("labelled").alias("t_labelled")
    )
    wide_share = F.col("t_blocked") / (F.col("t_labelled") + PRIOR_EXAMPLES)
    everywhere = everywhere.select("wide", wide_share.alias("wide_share"))
    share = (F.col("blocked") + PRIOR_EXAMPLES * F.col("wide_share")) / (F.col("labelled") + PRIOR_EXAMPLES)
    return merged.join(everywhere, "wide").select("host", "template", share.alias("share"))


def judge_urls(pages: DataFrame, rules: dict[str, str], page_id: str = "page_id", url: str = "url") -> DataFrame:
    """One row per page: ``(page_id, host, path, rule, verdict, template, share)``.

    ``rules`` maps a host and path start to ``allow`` or ``block``; the longest that
    fits decides. For other URLs ``rule`` is null and the verdict is ``block`` if the
    URL's template has a smoothed share of blocked examples of at least one half.

    A null URL, or one without ``://``, has an empty host and path and is judged by
    the template they form. Repeated rows are judged each. Only the two named columns
    are read.
    """
    host, path = url_host(F.col(url)), url_path(F.col(url))
    split = pages.select(F.col(page_id).alias("page_id"), host.alias("host"), path.alias("path"))
    split = split.withColumn("rule", longest_rule(F.col("host"), F.col("path"), rules)).withColumn(
        "shape", _shape(F.col("path"))
    )
    blocking = [r for r, verdict in rules.items() if verdict == "block"]
    # A path counts once in the tree, however many pages have it.
    paths = split.groupBy("host", "path", "shape").agg(
        F.count("rule").alias("labelled"), F.count_if(F.col("rule").isin(blocking)).alias("blocked")
    )
    shapes = paths.groupBy("host", "shape").agg(
        F.count("*").alias("n"), F.sum("labelled").alias("labelled"), F.sum("blocked").alias("blocked")
    )
    folder = new_run_folder(pages.sparkSession, "url-templates")
    templates = _templates(save_and_reload(shapes, f"{folder}/shapes"), folder)
    judged = templates.select("host", "shape", "template").join(_shares(templates), ["host", "template"])
    judged = save_and_reload(judged, f"{folder}/judged")
    verdict = F.when(F.col("rule").isin(blocking), "block").when(F.col("rule").isNotNull(), "allow")
    learned = F.when(F.col("share") >= 0.5, "block").otherwise("allow")
    return split.join(judged, ["host", "shape"], "left").select(
        "page_id", "host", "path", "rule", F.coalesce(verdict, learned).alias("verdict"), "template", "share"
    )
