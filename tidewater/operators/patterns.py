"""Event-sequence patterns per key: adjacent runs, counted repeats, timers.

Matching is per key in event-time order.  To keep a hot key from landing in
one task, rows are cut into time chunks of ``width``; every row within
``within`` of a chunk's start is also copied into the previous chunk.  A
match that starts in chunk ``c`` and spans less than ``within`` (with
``within <= width``) then lies wholly inside chunk ``c`` plus its copied
rows, so the look-ahead inside each ``(key, chunk)`` is exact for every row
that can start a match.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidewater.operators.running import Prefix, running
from tidewater.session import scratch_path


def with_following(df: DataFrame, keys: list[str], order: list[str], time_col: str,
                   cols: list[str], n: int, within: int, width: int | None) -> DataFrame:
    """Add ``<col>_next<i>`` (i = 1..n): the key's i-th following row's value.

    Values are exact whenever the i-th follower's ``time_col`` is less than
    ``within`` after the current row; further followers may read as null.
    ``order`` must start with ``time_col``.  ``width=None`` uses one window
    per key.
    """
    def leads(frame: DataFrame, part: list[str]) -> DataFrame:
        w = Window.partitionBy(*part).orderBy(*order)
        return frame.withColumns({f"{c}_next{i}": F.lead(c, i).over(w)
                                  for c in cols for i in range(1, n + 1)})

    if width is None:
        return leads(df, keys)
    if within > width:
        raise ValueError("chunk width must be at least the pattern's time bound")
    chunk = F.floor(F.col(time_col) / F.lit(width))
    home = df.withColumn("_chunk", chunk).withColumn("_home", F.lit(True))
    # Rows early in a chunk also serve the previous chunk's look-ahead.
    borrowed = (home.filter(F.col(time_col) - F.col("_chunk") * F.lit(width) < F.lit(within))
                .withColumn("_chunk", F.col("_chunk") - 1)
                .withColumn("_home", F.lit(False)))
    out = leads(home.unionByName(borrowed), [*keys, "_chunk"])
    return out.filter("_home").drop("_chunk", "_home")


def _stored(df: DataFrame) -> DataFrame:
    """``df`` written to the shared scratch folder and read back."""
    path = scratch_path(df.sparkSession, "timer")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def reachable(roots: DataFrame, links: DataFrame) -> DataFrame:
    """``node`` for all roots and what they lead to over ``links`` (from, to).

    Every node has one link at most.  Each pass follows all links and then joins
    them to links of twice the length, so a chain of a million takes twenty passes.
    """
    links, found = _stored(links), roots.select("node")
    while not links.isEmpty():
        found = _stored(found.union(found.join(links, F.col("node") == F.col("from")).select("to")))
        onward = links.select(F.col("from").alias("to"), F.col("to").alias("end"))
        links = _stored(links.join(onward, "to").select("from", F.col("end").alias("to")))
    return found


def timer_alerts(df: DataFrame, key: str, time_col: str, tiebreak: str,
                 is_fail: Column, is_success: Column, wait: int, n: int,
                 chunk_width: int | None = None) -> DataFrame:
    """Failure-timer alerts per key (first failure opens ``time + wait``).

    Failures up to the deadline join the list; a success at or before it
    clears the list silently; at the first row past the deadline (or at the
    end) a list of ``n`` or more failures gives one alert.  Other rows are
    ignored.  Times are whole numbers.

    The list is empty right after a success and at any row more than ``wait``
    after the previous one, so the key's rows are cut there into stretches (found
    with skew-safe running maxima).  Within a stretch every failure has a known
    successor, the first failure after its deadline.  The failures that open a
    list are those that the stretch's first one leads to.
    Returns ``key, first_time, last_time, fails``.
    """
    if chunk_width is not None and 2 * wait >= chunk_width:
        raise ValueError("chunk width must be over twice the timer's time")
    rel = (df.filter(is_fail | is_success)
           .select(F.col(key).alias("_k"), F.col(time_col).alias("_t"),
                   F.col(tiebreak).alias("_o"), is_fail.alias("_fail")))
    pos = F.struct(F.col("_t"), F.col("_o"))
    chunk = None if chunk_width is None else F.floor(F.col("_t") / F.lit(chunk_width))
    marked = running(rel, ["_k"], ["_t", "_o"], [
        Prefix("_prev_t", "max", F.col("_t")),
        Prefix("_prev_pos", "max", pos),
        Prefix("_prev_success", "max", F.when(~F.col("_fail"), pos)),
    ], chunk=chunk, inclusive=False)
    cut = (F.col("_prev_pos").isNull()
           | (F.col("_t") - F.col("_prev_t") > F.lit(wait))
           | (F.col("_prev_pos") == F.col("_prev_success")))
    marked = marked.withColumn("_cut", F.when(cut, pos))
    parts = running(marked, ["_k"], ["_t", "_o"], [Prefix("_part", "max", F.col("_cut"))],
                    chunk=chunk, inclusive=True)

    # Failures of one time share their successor, and a success ends its stretch.
    times = parts.groupBy("_k", "_part", "_t").agg(
        F.count_if("_fail").alias("fails"), F.max(~F.col("_fail")).alias("success"))
    home = times.withColumns({"_chunk": F.lit(0) if chunk is None else chunk, "_home": F.lit(True)})
    if chunk is not None:
        # Rows early in a chunk also serve the previous chunk's look-ahead.
        early = F.col("_t") - F.col("_chunk") * F.lit(chunk_width) < F.lit(2 * wait)
        home = home.unionByName(home.filter(early).withColumns({"_chunk": F.col("_chunk") - 1, "_home": F.lit(False)}))
    ahead = Window.partitionBy("_k", "_part", "_chunk").orderBy("_t")
    until, after = ahead.rangeBetween(0, wait), ahead.rangeBetween(wait + 1, 2 * wait)
    failed_at = F.when(F.col("fails") > 0, F.col("_t"))
    node = lambda time: F.struct("_k", "_part", time.alias("_t"))
    openings = _stored(home.select(
        node(F.col("_t")).alias("node"), node(F.min(failed_at).over(after)).alias("next"),
        F.max(failed_at).over(until).alias("last_time"), F.sum("fails").over(until).cast("int").alias("count"),
        F.max("success").over(until).alias("cleared"), "fails", "_home").filter("_home and fails > 0"))
    roots = openings.filter("node._t = node._part._t")
    starts = reachable(roots, openings.filter("next._t is not null").select(F.col("node").alias("from"), F.col("next").alias("to")))
    return (openings.filter((F.col("count") >= n) & ~F.col("cleared")).join(starts, "node")
            .select(F.col("node._k").alias("key"), F.col("node._t").alias("first_time"), "last_time",
                    F.col("count").alias("fails")))
