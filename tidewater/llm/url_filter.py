"""URL verdicts by host and path rules, and by a classifier trained on them.

Allow and block rules judge the URLs they fit.  Those URLs are also the
labelled examples from which gradient-boosted trees learn to judge the rest, by
lexical features: lengths, depth, digits, entropy, parameters, and how often
URLs of the same host suffix were blocked.
"""

from __future__ import annotations

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.staging import staged
from tidewater.sources.tables import read_table

#: Verdict and rule: a host suffix and the start of a path.
RULES = (("allow", "org/"), ("block", "example.org/es/"), ("block", "example.org/en/1"),
         ("allow", "com/fr/"), ("block", "com/de/"))


def host_and_path(url: str) -> tuple[Column, Column]:
    """The host (A-Z lower-cased) and path of a URL; both empty without ``://``."""
    text = F.coalesce(url, F.lit(""))
    host = F.regexp_extract(text, r"://([^/?#]*)", 1)
    return (F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"),
            F.regexp_extract(text, r"://[^/?#]*([^?#]*)", 1))


def matching_rule(rules: tuple[tuple[str, str], ...]) -> Column:
    """Verdict and text of the longest rule that fits ``host`` and ``path``, or null."""
    fits = []
    for verdict, rule in sorted(rules, key=lambda r: -len(r[1])):
        host, slash, path = rule.partition("/")
        on_host = (F.col("host") == host) | F.endswith("host", F.lit("." + host))
        fits.append(F.when(on_host & F.startswith("path", F.lit(slash + path)),
                           F.struct(F.lit(verdict).alias("verdict"), F.lit(rule).alias("rule"))))
    return F.coalesce(*fits)


def lexical_features(url: str) -> dict[str, Column]:
    """What the characters of a URL tell."""
    text = F.coalesce(url, F.lit(""))
    size = F.greatest(F.length(text), F.lit(1))
    count = lambda c: F.length(text) - F.length(F.replace(text, c, F.lit("")))
    share = lambda c: count(c) / size
    return {
        "length": F.length(text), "host_length": F.length("host"), "path_length": F.length("path"),
        "depth": F.regexp_count("path", F.lit("/[^/]")), "labels": F.size(F.split("host", r"\.")),
        "digits": F.regexp_count(text, F.lit("[0-9]")) / size, "hyphens": count(F.lit("-")),
        "parameters": F.regexp_count(text, F.lit("[?&][^=&#]+=")),
        "entropy": F.aggregate(F.array_distinct(F.split(text, "")), F.lit(0.0), lambda a, c: a - F.when(
            c != "", share(c) * F.log2(share(c))).otherwise(0.0)),
    }


def judged_urls(pages: DataFrame, rules: tuple[tuple[str, str], ...] = RULES, max_examples: int = 200_000,
                trees: int = 15, depth: int = 4) -> DataFrame:
    """host, path, rule and verdict (allow or block) of the ``url`` of every row.

    The trees are fitted on a random sample of about ``max_examples`` of the
    URLs that rules judge; the suffix statistics come from all of them.  Where
    the rules show one verdict only, or none, there is nothing to learn and the
    others are allowed.  A null URL has an empty host and path.  Rows that
    share an id are judged each on its own.
    """
    host, path = host_and_path("url")
    features = lexical_features("url")
    parts = pages.select("page_id", "url", host.alias("host"), path.alias("path"))
    rows = parts.select("page_id", "host", "path", F.substring_index("host", ".", -1).alias("suffix"),
                        matching_rule(rules).alias("match"),
                        *[f.cast("double").alias(name) for name, f in features.items()])
    blocked = (F.col("match.verdict") == "block").cast("double")
    rows = staged(rows.withColumn("label", blocked), "urls")
    suffixes = rows.groupBy("suffix").agg(
        F.log1p(F.count(F.lit(1))).alias("suffix_urls"),
        # One blocked and one allowed URL are assumed, so rare suffixes stay near a half.
        ((F.sum(F.coalesce("label", F.lit(0.0))) + 1) / (F.count("label") + 2)).alias("suffix_blocked"))
    rows = rows.join(suffixes, "suffix")
    columns = [*features, "suffix_urls", "suffix_blocked"]
    counts = {r["label"]: r["count"] for r in rows.groupBy("label").count().collect() if r["label"] is not None}
    if len(counts) < 2:
        learned = rows.withColumn("score", F.lit(0.0))
    else:
        assemble = VectorAssembler(inputCols=columns, outputCol="features")
        examples = rows.filter("label is not null")
        share = max_examples / sum(counts.values())
        if share < 1:
            examples = examples.sample(share, seed=7)
        model = GBTClassifier(maxIter=trees, maxDepth=depth, seed=7).fit(
            assemble.transform(examples).select("features", "label"))
        learned = model.transform(assemble.transform(rows)).withColumn(
            "score", vector_to_array("probability")[1])
    return learned.select(
        "page_id", "host", "path", F.col("match.rule").alias("rule"),
        F.coalesce("match.verdict", F.when(F.col("score") > 0.5, "block").otherwise("allow")).alias("verdict"),
        "score")


def page_url_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Verdict on the URL of every page."""
    return judged_urls(read_table(spark, root, "pages").select("page_id", "url"))
