"""Connected components of a link table, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.llm.staging import staged


def _lowest(links: DataFrame) -> DataFrame:
    """The smallest partner of every node, or the node itself if smaller."""
    return links.groupBy("a").agg(F.least(F.col("a"), F.min("b")).alias("low"))


def component_roots(links: DataFrame) -> DataFrame:
    """The smallest node reachable from each linked node: columns node, root.

    ``links`` has the columns a and b, in either direction and with repeats.
    Each pass links a node's larger partners to its smallest one, then every
    node and its smaller partners to the smallest of them, until each
    component is a star around its smallest node.  Passes are written to the
    shared folder; minima combine before the shuffle, so the centre of a large
    star does not gather its partners in one task.  Nodes without a link to
    another node are not returned.
    """
    links = staged(links.select("a", "b").filter("a <> b").distinct(), "components")
    state = None
    while True:
        both = links.union(links.select("b", "a"))
        large = (both.filter("b > a").join(_lowest(both), "a")
                 .select(F.col("b").alias("a"), F.col("low").alias("b")).distinct())
        low = _lowest(large)
        links = staged(large.join(low, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
                       .union(low.select("a", "low")).filter("a <> b").distinct(), "components")
        new = links.agg(F.count("a"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if new == state:
            return links.select(F.col("a").alias("node"), F.col("b").alias("root"))
        state = new
