"""Allow or block URLs by rules, and by templates of paths learned from what rules decide.

Per host, path segments form a tree.  Values with digits and rare values are variable and
become wildcards; so do branches whose labelled share does not differ significantly from
that of their siblings.  A template is rejected by the smoothed share of blocked URLs.
Labels speak for unlabelled branches only below a branch that differed from its siblings;
elsewhere unlabelled branches get a wildcard of their own, ``?``, which has no labels.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwatch.llm.common import stored, table

#: Rules of host and path; each also covers the subdomains of its host.
RULES = {"org/": "allow", "example.org/es/": "block", "example.org/en/1": "block",
         "com/fr/": "allow", "com/de/": "block"}
DEPTH = 3
RARE = 0.02
SIGNIFICANT = 1.96
PRIOR_WEIGHT = 10
MOST_PRIOR = 0.4
CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host with A-Z in lower case, and path; both empty without ``://``."""
    at = F.instr(url, "://")
    rest = F.when(at > 0, F.substring(url, at + 3, F.length(url))).otherwise("")
    rest = F.coalesce(rest, F.lit(""))
    return (F.translate(F.regexp_extract(rest, r"^[^/?#]*", 0), CAPITALS, CAPITALS.lower()),
            F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1))


def fitting_rule(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest rule that fits, or null."""
    out = F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: (len(r), r)):
        name, slash, start = rule.partition("/")
        fits = ((host == name) | host.endswith("." + name)) & path.startswith(slash + start)
        out = F.when(fits, F.lit(rule)).otherwise(out)
    return out


def _templates(paths: DataFrame) -> DataFrame:
    """``(host, segments, good, bad, template)`` with the template of each distinct path."""
    rows = paths.withColumn("template", F.lit("")).withColumn("told", F.lit(False))
    for depth in range(DEPTH):
        value = F.get("segments", F.lit(depth))
        rows = rows.withColumn("value", F.coalesce(value, F.lit("")))
        branch = rows.groupBy("host", "template", "value").agg(*(F.sum(c).alias(c) for c in ("n", "good", "bad")))
        parent = branch.groupBy("host", "template").agg(*(F.sum(c).alias("all_" + c) for c in ("n", "good", "bad")))
        own = F.nullif(F.col("good") + F.col("bad"), F.lit(0))
        rest = F.nullif(F.col("all_good") + F.col("all_bad") - F.col("good") - F.col("bad"), F.lit(0))
        share = F.col("all_bad") / (own + rest)
        apart = F.abs(F.col("bad") / own - (F.col("all_bad") - F.col("bad")) / rest)
        differs = apart > SIGNIFICANT * F.sqrt(share * (1 - share) * (1 / own + 1 / rest))
        fixed = (branch.join(parent, ["host", "template"]).where(rest.isNotNull())
                 .select("host", "template", "value", F.when(own.isNull(), False)
                         .when(differs & (F.col("n") >= RARE * F.col("all_n")), True).alias("fixed"))
                 .where("fixed is not null"))
        rows = rows.join(fixed, ["host", "template", "value"], "left").withColumn("template", F.concat(
            "template", F.when(F.col("value") == "", "").when(F.col("fixed"), F.concat(F.lit("/"), "value"))
            .when(~F.col("fixed") & ~F.col("told"), "/?").otherwise("/*")))
        rows = rows.withColumn("told", F.col("told") | F.coalesce("fixed", F.lit(False))).drop("fixed", "value")
    return rows


def judge_urls(pages: DataFrame, rules: dict[str, str] = RULES) -> DataFrame:
    """``(page_id, host, path, rule, verdict, template)`` for every row.

    ``pages`` has ``page_id`` and ``url``.  URLs that a rule decides label the templates of
    their host; the others get the verdict of their template.  Templates without labels
    follow the share of all labelled URLs, at most MOST_PRIOR, and so are allowed.
    Segments past DEPTH do not count.  A null URL has an empty host and path.
    """
    host, path = host_and_path(F.col("url"))
    urls = pages.select("page_id", host.alias("host"), path.alias("path"))
    urls = urls.withColumn("rule", fitting_rule(F.col("host"), F.col("path"), rules))
    verdict = F.lit(None).cast("string")
    for rule, what in rules.items():
        verdict = F.when(F.col("rule") == rule, F.lit(what)).otherwise(verdict)
    segment = F.slice(F.filter(F.split("path", "/"), lambda s: s != ""), 1, DEPTH)
    shape = F.transform(segment, lambda s: F.when(s.rlike("[0-9]") | (F.length(s) > 40), "*").otherwise(s))
    urls = urls.withColumn("ruled", verdict).withColumn("segments", shape)
    paths = stored(urls.groupBy("host", "segments").agg(
        F.count(F.lit(1)).alias("n"), F.count_if(F.col("ruled") == "allow").alias("good"),
        F.count_if(F.col("ruled") == "block").alias("bad")), "paths")
    known = paths.agg(F.sum("bad"), F.sum(F.col("good") + F.col("bad"))).first()
    prior = min(MOST_PRIOR, (known[0] or 0) / max(1, known[1] or 0))
    templates = stored(_templates(paths), "templates")
    purity = ((F.sum("bad") + PRIOR_WEIGHT * prior) / (F.sum("bad") + F.sum("good") + PRIOR_WEIGHT))
    judged = (templates.groupBy("host", "template").agg(purity.alias("blocked_share"))
              .join(templates.select("host", "template", "segments"), ["host", "template"]))
    return (urls.join(judged, ["host", "segments"], "left")
            .select("page_id", "host", "path", "rule",
                    F.coalesce("ruled", F.when(F.col("blocked_share") >= 0.5, "block").otherwise("allow")).alias("verdict"),
                    "template"))


def page_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Judge the URL of every page."""
    return judge_urls(table(spark, data_dir, "pages", "page_id", "url"))
