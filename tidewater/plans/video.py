"""Video plays: dimension enrichment, rankings, per-country stats, delivery.

The country-to-area dimension may list a country more than once; its
current row is the one with the greatest ``updated_at`` and, among equal
times, the greatest area (a null area ranks lowest).  Countries match
exactly, case and spaces included.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.session import scratch_path
from tidewater.sinks.topic import read_topic_messages, refuse_updating, write_topic_messages
from tidewater.sources.tables import read_table

PLAY_COLUMNS = ["play_id", "vid", "uid", "start_time", "country"]


def _plays(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "video_plays")


def current_areas(areas: DataFrame) -> DataFrame:
    """One row per country: ``country, area, area_updated_at`` of its current row."""
    last = areas.groupBy("country").agg(F.max(F.struct("updated_at", "area")).alias("_m"))
    return last.select("country", F.col("_m.area").alias("area"),
                       F.col("_m.updated_at").alias("area_updated_at"))


def enrich(plays: DataFrame, areas: DataFrame, how: str) -> DataFrame:
    """Plays joined to the current area of their country.

    Spark ships the dimension to every task while it is below the session's
    broadcast threshold, and otherwise shuffles both sides and splits skewed
    countries.
    """
    return plays.join(current_areas(areas), "country", how)


def video_area_lookup(spark: SparkSession, root: str) -> DataFrame:
    """Plays with the sales area of their country; plays of unknown countries are dropped."""
    plays = _plays(spark, root)
    return enrich(plays, read_table(spark, root, "country_areas"), "inner").select(*PLAY_COLUMNS, "area")


def video_area_lookup_left(spark: SparkSession, root: str) -> DataFrame:
    """Every play with the sales area of its country, null when unknown."""
    plays = _plays(spark, root)
    return enrich(plays, read_table(spark, root, "country_areas"), "left").select(*PLAY_COLUMNS, "area")


def video_area_keyed_lookup(spark: SparkSession, root: str) -> DataFrame:
    """Per play, the area and its update time of the latest matching row."""
    plays = _plays(spark, root)
    out = enrich(plays, read_table(spark, root, "country_areas"), "left")
    return out.select("play_id", "country", "area", "area_updated_at")


def overwrite_name(items: DataFrame, dim: DataFrame, key: str, dim_key: str,
                   dim_name: str) -> DataFrame:
    """Replace each item's name by the dimension's; a miss gives null."""
    d = dim.select(F.col(dim_key).alias("_dk"), F.col(dim_name).alias("name"))
    return items.join(d, items[key] == d["_dk"], "left").drop("_dk")


def lineitem_part_name(spark: SparkSession, root: str) -> DataFrame:
    """``l_orderkey, l_linenumber, l_partkey, name``: each line item with its part's name."""
    items = read_table(spark, root, "lineitem").select("l_orderkey", "l_linenumber", "l_partkey")
    return overwrite_name(items, read_table(spark, root, "part"), "l_partkey", "p_partkey", "p_name")


def top_videos(plays: DataFrame, n: int = 2) -> DataFrame:
    """Most played videos per country; ties by video id."""
    counts = (plays.filter(F.col("country").isNotNull() & F.col("vid").isNotNull())
              .groupBy("country", "vid").agg(F.count(F.lit(1)).alias("plays")))
    w = Window.partitionBy("country").orderBy(F.desc("plays"), "vid")
    ranked = counts.withColumn("vid_rank", F.row_number().over(w).cast("int"))
    return ranked.filter(F.col("vid_rank") <= n).select("country", "vid_rank", "vid", "plays")


def top_videos_per_country(spark: SparkSession, root: str) -> DataFrame:
    """``country, vid_rank, vid, plays``: the two most played videos per country."""
    return top_videos(_plays(spark, root))


def country_stats(plays: DataFrame) -> DataFrame:
    return plays.groupBy("country").agg(
        F.count(F.lit(1)).alias("plays"), F.count("uid").alias("plays_with_uid"),
        F.countDistinct("uid").alias("users"), F.min("start_time").alias("first_start"))


def country_play_stats(spark: SparkSession, root: str) -> DataFrame:
    """``country, plays, plays_with_uid, users, first_start`` per country."""
    return country_stats(_plays(spark, root))


def play_messages(plays: DataFrame) -> DataFrame:
    """Topic messages: key play id as text, value the play as JSON with nulls written."""
    refuse_updating(plays)
    return plays.select(F.col("play_id").cast("string").alias("key"),
                        F.to_json(F.struct(*PLAY_COLUMNS), {"ignoreNullFields": "false"})
                        .alias("value"))


def plays_to_topic(spark: SparkSession, root: str, topic: str | None = None) -> DataFrame:
    """Plays appended to a topic, then the topic's messages read back."""
    topic = topic or scratch_path(spark, "plays_topic")
    write_topic_messages(play_messages(_plays(spark, root)), topic)
    return read_topic_messages(spark, topic).select("key", "value")


_CURRENT = """
with a as (select country, area, updated_at from country_areas
           qualify row_number() over (partition by country
                                      order by updated_at desc nulls last,
                                               area desc nulls last) = 1)"""

VIDEO_AREA_LOOKUP_SQL = _CURRENT + """
select p.play_id, p.vid, p.uid, p.start_time, p.country, a.area
from video_plays p join a on p.country = a.country"""

VIDEO_AREA_LOOKUP_LEFT_SQL = _CURRENT + """
select p.play_id, p.vid, p.uid, p.start_time, p.country, a.area
from video_plays p left join a on p.country = a.country"""

VIDEO_AREA_KEYED_LOOKUP_SQL = _CURRENT + """
select p.play_id, p.country, a.area, a.updated_at as area_updated_at
from video_plays p left join a on p.country = a.country"""

LINEITEM_PART_NAME_SQL = """
select l.l_orderkey, l.l_linenumber, l.l_partkey, p.p_name as name
from lineitem l left join part p on l.l_partkey = p.p_partkey"""

TOP_VIDEOS_PER_COUNTRY_SQL = """
with c as (select country, vid, count(*)::bigint as plays from video_plays
           where country is not null and vid is not null group by 1, 2)
select country, vid_rank::int as vid_rank, vid, plays
from (select *, row_number() over (partition by country order by plays desc, vid) as vid_rank
      from c)
where vid_rank <= 2"""

COUNTRY_PLAY_STATS_SQL = """
select country, count(*)::bigint as plays, count(uid)::bigint as plays_with_uid,
       count(distinct uid)::bigint as users, min(start_time) as first_start
from video_plays group by country"""

PLAYS_TO_TOPIC_SQL = """
select play_id::varchar as key,
       to_json(struct_pack(play_id := play_id, vid := vid, uid := uid, start_time := start_time,
                           country := country))::varchar as value
from video_plays"""
