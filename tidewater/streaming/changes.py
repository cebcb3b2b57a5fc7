"""Results of joins and aggregations kept current by their changes.

Each micro-batch adds only what its own rows change: the pairs that a new row
makes, or the difference between the images before and after an update.  What
was computed before is neither read nor computed again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidewater.operators.cdc import changelog, envelopes
from tidewater.sinks import keyed
from tidewater.streaming.jobs import BASE_EVERY, run_available


def left_join_changes_stream(left: DataFrame, right: DataFrame, key: str, work: str,
                             every: str | None = None, base_every: int = BASE_EVERY) -> StreamingQuery:
    """The left join of two streams on ``key``, without a time limit, as a changelog.

    Spark's stream join finds the pairs of new rows with all earlier ones.  A row
    of ``left`` that has no partner yet is inserted with nulls for the columns of
    ``right``, and withdrawn when its first partner arrives.  Such rows wait in the keyed
    table ``{work}/open``, the only stored rows that a batch reads.

    ``{work}/changes`` gets the rows with ``op`` +I or -D.  ``after_changes`` turns
    them into the join's result.
    """
    own, others = left.columns, [f for f in right.schema if f.name != key]
    partners = right.select(F.col(key).alias("_key"), *[f.name for f in others])
    pairs = left.join(partners, left[key] == partners["_key"]).drop("_key")
    single = left.select("*", *[F.lit(None).cast(f.dataType).alias(f.name) for f in others])
    rows = pairs.withColumn("_pair", F.lit(True)).unionByName(single.withColumn("_pair", F.lit(False)))
    waiting, padding = f"{work}/open", [F.lit(None).cast(f.dataType).alias(f.name) for f in others]

    def write(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            found = batch.filter("_pair").drop("_pair")
            keys = found.select(key).distinct()
            # A new row with an earlier partner is in a pair of this batch, too.
            alone = batch.filter("not _pair").select(own).join(keys, key, "left_anti").select(own)
            opened = alone.groupBy(*own).agg(F.count(F.lit(1)).alias("copies")).select(
                *own, F.lit(batch_id).alias("since"), "copies", F.lit(False).alias(keyed.DELETED))
            inserted = found.unionByName(alone.select(*own, *padding)).withColumn("op", F.lit("+I"))
            if batch_id:
                answered = keyed.read_current(batch.sparkSession, waiting, [*own, "since"], before=batch_id) \
                    .join(keys, key, "left_semi")
                withdrawn = answered.select(*own, *padding, F.explode(F.sequence(F.lit(1), "copies")).alias("_")).drop("_")
                inserted = inserted.unionByName(withdrawn.withColumn("op", F.lit("-D")))
                opened = opened.unionByName(answered.select(*own, "since", "copies").withColumn(keyed.DELETED, F.lit(True)))
            keyed.write_batch(inserted, f"{work}/changes", batch_id)
            keyed.write_batch(opened, waiting, batch_id)
            if (batch_id + 1) % base_every == 0:
                keyed.write_current_base(batch.sparkSession, waiting, [*own, "since"], batch_id)
        finally:
            batch.unpersist()

    return run_available(rows.writeStream.foreachBatch(write).option("checkpointLocation", f"{work}/checkpoint"), every)


def after_changes(changes: DataFrame) -> DataFrame:
    """The rows that remain after all +I and -D rows, repeated ones as often as they occur."""
    own = [c for c in changes.columns if c not in ("op", "_batch")]
    left = changes.groupBy(*own).agg(F.sum(F.when(F.col("op") == "+I", 1).otherwise(-1)).alias("_copies"))
    return left.filter("_copies > 0").select(*own, F.explode(F.sequence(F.lit(1), F.col("_copies").cast("int"))).alias("_")).drop("_")


def score_sums_stream(feed: DataFrame, work: str, checkpoint: str, every: str | None = None,
                      base_every: int = BASE_EVERY) -> StreamingQuery:
    """Number of students and sum of scores per gender, kept current from the change feed.

    A row's image after its last change counts as +1 and its score, the image
    that it replaces as -1 and minus its score; an update thus moves a student to
    another gender or score.  The replaced images are those of the keyed table
    ``{work}/scores``, so lost messages leave no trace in the sums, and changes at or before a
    row's stored source position count for nothing.  Scores are added as
    decimals, so that what is added can be taken away exactly.
    """
    images, sums = f"{work}/scores", f"{work}/sums"

    def signed(rows: DataFrame, side: str, sign: int) -> DataFrame:
        score = F.col(f"{side}.score").try_cast("decimal(28,9)") * sign
        return rows.filter(f"not {side}.{keyed.DELETED}").select(
            f"{side}.gender", F.lit(sign).alias("students"),
            F.when(F.col(f"{side}.score").isNotNull(), sign).alias("scored"), score.alias("total"))

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        image = lambda name: F.try_element_at("image", F.lit(name))
        row = F.struct(image("gender").alias("gender"), image("score").try_cast("double").alias("score"),
                       F.col("kind").isin("-U", "-D").alias(keyed.DELETED), F.col("change_pos").alias(keyed.SEQ))
        rows = (changelog(envelopes(batch)).filter(F.col("table_name") == "scores")
                .groupBy("row_id").agg(F.max_by(row, "change_pos").alias("new")))
        if batch_id:
            stored = keyed.last_writes(keyed.read_log(spark, images, batch_id), ["row_id"], by_seq=True)
            rows = rows.join(stored.withColumnRenamed("_w", "old"), "row_id", "left")
            rows = rows.filter(F.col("old").isNull() | (F.col(f"new.{keyed.SEQ}") > F.col(f"old.{keyed.SEQ}")))
        rows = rows.persist()
        try:
            changed = signed(rows, "new", 1)
            if batch_id:
                changed = changed.unionAll(signed(rows.filter("old is not null"), "old", -1))
            keyed.write_batch(_score_sums(changed), sums, batch_id)
            keyed.write_batch(rows.select("row_id", "new.*"), images, batch_id)
            if (batch_id + 1) % base_every == 0:
                keyed.write_base(_score_sums(keyed.read_log(spark, sums, batch_id + 1)), sums, batch_id)
                keyed.write_current_base(spark, images, ["row_id"], batch_id, by_seq=True)
        finally:
            rows.unpersist()

    return run_available(feed.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint), every)


def _score_sums(rows: DataFrame) -> DataFrame:
    total = F.sum("total").cast("decimal(38,9)").alias("total")
    return rows.groupBy("gender").agg(F.sum("students").alias("students"), F.sum("scored").alias("scored"), total)


def mean_scores(spark: SparkSession, work: str) -> DataFrame:
    """``gender, students, avg_score`` from the sums of ``score_sums_stream``."""
    sums = _score_sums(keyed.read_log(spark, f"{work}/sums")).filter("students > 0")
    return sums.select("gender", "students", F.when(
        F.col("scored") > 0, F.col("total").cast("double") / F.col("scored")).alias("avg_score"))
