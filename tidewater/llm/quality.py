"""Quality rules: plain limits, then robust multivariate outliers.

Every document gets word, symbol and repetition counts.  Plain limits reject
very short and mostly repeated texts.  The rest is judged against its own
language and source: the minimum covariance determinant gives the centre and
covariance of the group's most concentrated three quarters, so that junk does
not shift the standard it is measured by, and a document is rejected if its
Mahalanobis distance from that centre is too large.  Groups too small for an
estimate of their own are judged by that of their language, or of all documents.

All steps are aggregations and row expressions; groups of any size combine
before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.staging import staged
from tidewater.sources.tables import read_table

#: Separates words: space, tab, line feed, vertical tab, form feed, carriage return.
SPACE = r"[ \t\n\x0B\f\r]+"
SYMBOLS = "#*$%&|<>"
#: The smallest standard deviation of each transformed statistic that counts as
#: spread: below it, differences say nothing about quality.
FLOOR = 0.15
FEATURES = 4


def with_text_statistics(docs: DataFrame) -> DataFrame:
    """Add the counts that the rules use; a null text has no words.

    ``n_dup_lines`` are lines with a word that equal an earlier line, and
    ``n_repeat_words`` the words inside three-word windows that occur twice or
    more in the text.
    """
    text = F.coalesce("text", F.lit(""))
    words = F.filter(F.split(text, SPACE), lambda w: w != "")
    lines = F.filter(F.split(text, "\n", -1), lambda x: F.translate(x, " \t\x0b\f\r", "") != "")
    counted = docs.select(
        "*", words.alias("_words"), lines.alias("_lines"),
        F.length(F.translate(text, " \t\n\x0b\f\r", "")).cast("bigint").alias("word_chars"),
        (F.length(text) - F.length(F.translate(text, SYMBOLS, ""))).cast("bigint").alias("n_symbols"))
    windows = F.transform("_words", lambda _, i: F.xxhash64(
        F.get("_words", i), F.get("_words", i + 1), F.get("_words", i + 2)))
    hashed = counted.select("*", windows.alias("_hashes"), F.size("_words").cast("bigint").alias("n_words"),
                            (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("bigint").alias("n_dup_lines"))
    hashed = hashed.withColumn("_hashes", F.slice("_hashes", 1, F.greatest(F.size("_hashes") - 2, F.lit(0))))
    # Most texts repeat no window; only the others are sorted to find them.
    repeats = F.size(F.array_distinct("_hashes")) < F.size("_hashes")
    placed = F.when(repeats, F.array_sort(F.transform("_hashes", lambda h, i: F.struct(h.alias("h"), i.alias("i")))))
    hashed = hashed.withColumn("_placed", placed)
    again = F.filter("_placed", lambda x, i: (x["h"] == F.get("_placed", i - 1)["h"])
                     | (x["h"] == F.get("_placed", i + 1)["h"]))
    starts = F.array_sort(F.transform(again, lambda x: x["i"]))
    covered = F.aggregate(
        starts, F.struct(F.lit(0).alias("n"), F.lit(-3).alias("last")),
        lambda a, i: F.struct((a["n"] + F.least(i - a["last"], F.lit(3))).alias("n"), i.alias("last")))
    return (hashed.withColumn("n_repeat_words", F.coalesce(covered["n"], F.lit(0)).cast("bigint"))
            .drop("_words", "_lines", "_hashes", "_placed"))


def _features() -> list[Column]:
    """Ratios on scales where a group of similar texts is about normal."""
    words = F.greatest("n_words", F.lit(1))
    return [F.log(F.greatest("word_chars", F.lit(1)) / words), F.log(0.05 + F.col("n_symbols") / words),
            F.log1p("n_dup_lines"), 2 * F.col("n_repeat_words") / words]


def _distance() -> Column:
    """Squared Mahalanobis distance of x0.. from m0.. under the Cholesky factor l."""
    solved: list[Column] = []
    for i in range(FEATURES):
        rest = F.col(f"x{i}") - F.col(f"m{i}")
        for j, z in enumerate(solved):
            rest = rest - F.col(f"l{i}{j}") * z
        solved.append(rest / F.col(f"l{i}{i}"))
    return sum((z * z for z in solved[1:]), solved[0] * solved[0])


def _with_cholesky(estimates: DataFrame) -> DataFrame:
    """Replace the covariances c00, c10, ... by their Cholesky factor l00, l10, ..."""
    for i in range(FEATURES):
        for j in range(i + 1):
            rest = F.col(f"c{i}{j}") + (FLOOR ** 2 if i == j else 0)
            for k in range(j):
                rest = rest - F.col(f"l{i}{k}") * F.col(f"l{j}{k}")
            value = F.sqrt(F.greatest(rest, F.lit(FLOOR ** 2))) if i == j else rest / F.col(f"l{j}{j}")
            estimates = estimates.withColumn(f"l{i}{j}", value)
    return estimates.drop(*[f"c{i}{j}" for i in range(FEATURES) for j in range(i + 1)])


def covariance_estimates(rows: DataFrame, core: float = 0.75, steps: int = 3) -> DataFrame:
    """Minimum-covariance-determinant centre and Cholesky factor per ``group``.

    ``rows`` has the columns group and x0..x3.  Starting from medians and
    quartiles, each concentration step takes the ``core`` share of rows closest
    to the current centre and estimates centre and covariance from them, which
    never raises the determinant.  ``middle`` is the median distance, by which
    distances are scaled to those of a normal distribution.
    """
    pairs = [(i, j) for i in range(FEATURES) for j in range(i + 1)]
    quartiles = rows.groupBy("group").agg(F.count(F.lit(1)).alias("n"), *[
        F.percentile_approx(f"x{i}", [0.25, 0.5, 0.75], 1000).alias(f"q{i}") for i in range(FEATURES)])
    current = staged(_with_cholesky(quartiles.select(
        "group", "n", *[F.get(f"q{i}", F.lit(1)).alias(f"m{i}") for i in range(FEATURES)],
        *[(F.pow((F.get(f"q{i}", F.lit(2)) - F.get(f"q{i}", F.lit(0))) / 1.349, F.lit(2)) if i == j
           else F.lit(0.0)).alias(f"c{i}{j}") for i, j in pairs])), "covariance")
    for step in range(steps + 1):
        judged = rows.join(current, "group").withColumn("d", _distance())
        cut = judged.groupBy("group").agg(F.percentile_approx("d", [0.5, core], 1000).alias("cut"))
        if step == steps:
            return staged(current.join(cut.select("group", F.get("cut", F.lit(0)).alias("middle")), "group"),
                          "covariance")
        near = judged.join(staged(cut, "covariance"), "group").filter(F.col("d") <= F.get("cut", F.lit(1)))
        current = staged(_with_cholesky(near.groupBy("group").agg(
            F.first("n").alias("n"), *[F.avg(f"x{i}").alias(f"m{i}") for i in range(FEATURES)],
            *[F.covar_pop(f"x{i}", f"x{j}").alias(f"c{i}{j}") for i, j in pairs])), "covariance")


def judged_documents(docs: DataFrame, min_words: int = 50, max_repeated: int = 50,
                     cutoff: float = 100.0, min_group: int = 50) -> DataFrame:
    """The statistics of every row of ``docs`` with ``base_failed`` and ``kept``.

    A text fails the plain limits with fewer than ``min_words`` words or more
    than ``max_repeated`` percent repeated ones.  Among the others of its
    language and source (null is a value of its own), it is rejected if its
    scaled squared distance exceeds ``cutoff``.  Groups of fewer than
    ``min_group`` such rows are judged by the estimate of their language, and if
    that has too few as well, by that of all documents.
    """
    counts = with_text_statistics(docs.select("doc_id", "text", "lang", "source")).drop("text")
    failed = (F.col("n_words") < min_words) | (100 * F.col("n_repeat_words") > max_repeated * F.col("n_words"))
    counts = staged(counts.withColumn("base_failed", failed), "quality")
    level = lambda k, lang, source: F.struct(F.lit(k).alias("level"), lang.alias("lang"), source.alias("source"))
    none = F.lit(None).cast("string")
    rows = counts.select("*", level(0, F.col("lang"), F.col("source")).alias("own"),
                         level(1, F.col("lang"), none).alias("language"), level(2, none, none).alias("everything"),
                         *[x.alias(f"x{i}") for i, x in enumerate(_features())])
    usable = rows.filter("not base_failed")
    groups = staged(usable.groupBy("own", "language", "everything").agg(F.count(F.lit(1)).alias("rows")), "quality")
    languages = groups.groupBy("language").agg(F.sum("rows").alias("language_rows"))
    standards = staged(groups.join(languages, "language").select("own", F.when(
        F.col("rows") >= min_group, F.col("own")).when(F.col("language_rows") >= min_group, F.col("language"))
        .otherwise(F.col("everything")).alias("group")), "quality")
    # A row counts towards every estimate that some group is judged by.
    levels = usable.select(F.explode(F.array("own", "language", "everything")).alias("group"),
                           *[f"x{i}" for i in range(FEATURES)])
    estimates = covariance_estimates(staged(levels.join(standards.select("group").distinct(), "group"), "quality"))
    # 3.36 is the median squared distance of four normal variables.  A group
    # below it is narrower than the floor and keeps its plain distances.
    scaled = _distance() * 3.36 / F.greatest("middle", F.lit(3.36))
    outlier = F.coalesce(scaled > cutoff, F.lit(False))
    return rows.join(standards.join(estimates, "group"), "own", "left").select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
        (~F.col("base_failed") & ~outlier).alias("kept"), F.round(scaled, 3).alias("distance"))


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Statistics and verdict of every document."""
    return judged_documents(read_table(spark, root, "documents"))
