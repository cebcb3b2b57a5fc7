"""Streaming jobs: keyed aggregates that resume, watermarks, early results.

Every job writes through ``foreachBatch`` into a keyed table
(``tidewater.sinks.keyed``): each micro-batch lands in its own batch folder,
so re-running a batch after a failure overwrites rather than duplicates.
The checkpoint folder holds the source offsets and the aggregation state,
so a stopped job resumes where it stopped.
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidewater.functions.timefmt import UTC8_MS, local_day_text, ms_from_ntz
from tidewater.plans.activity import merged_sketches, visitor_sketches
from tidewater.plans.app_log import counts_per_window, page_views, top_pages
from tidewater.sinks import keyed
from tidewater.sources.app_log import event_time_ms, parsed_app_log, write_events


def run_available(stream_writer, every: str | None = None) -> StreamingQuery:
    """Start a writer and return its query.

    With ``every`` the query keeps running on a processing-time trigger and
    the caller stops it; without, it processes what is available now and
    this call waits for it to finish.
    """
    if every:
        return stream_writer.trigger(processingTime=every).start()
    query = stream_writer.trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception():
        raise query.exception()
    return query


#: Micro-batches after which a keyed table gets a new base.
BASE_EVERY = 50


def upsert_into(table: str, keys: list[str] | None = None, base_every: int = BASE_EVERY):
    """``foreachBatch`` callback writing each micro-batch as one keyed batch.

    With ``keys`` the table's current rows become a new base every ``base_every`` batches.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        keyed.write_batch(batch, table, batch_id)
        if keys and (batch_id + 1) % base_every == 0:
            keyed.write_current_base(batch.sparkSession, table, keys, batch_id)
    return write


# ---------------------------------------------------------------- sensors

def sensor_counts_stream(readings: DataFrame, table: str, checkpoint: str,
                         every: str | None = None) -> StreamingQuery:
    """Readings and level total per sensor, updated into a keyed table.

    The running counts live in the checkpoint's state store; only changed
    sensors are written per micro-batch (update mode).
    """
    counts = readings.groupBy("id").agg(F.count(F.lit(1)).alias("readings"),
                                        F.sum(F.col("vc").cast("long")).alias("vc_total"))
    writer = (counts.writeStream.outputMode("update").foreachBatch(upsert_into(table, ["id"]))
              .option("checkpointLocation", checkpoint))
    return run_available(writer, every)


def read_state(spark: SparkSession, checkpoint: str) -> DataFrame:
    """The keyed state of a streaming aggregation as a table of key and value."""
    return spark.read.format("statestore").load(checkpoint)


# ---------------------------------------------------------------- activity

def activity_user_counts_stream(events: DataFrame, table: str, checkpoint: str,
                                every: str | None = None) -> StreamingQuery:
    """Lines per (activity, event, uid) kept current in a keyed table.

    Exact unique visitors on a stream need per-user state; keeping one row
    per user in the keyed table (instead of a set per group in one state
    row) lets ``rollup_pv_uv`` derive pv and uv with an ordinary aggregation.
    """
    counts = events.groupBy("activity", "event", "uid").agg(F.count(F.lit(1)).alias("lines"))
    writer = (counts.writeStream.outputMode("update").foreachBatch(upsert_into(table, ["activity", "event", "uid"]))
              .option("checkpointLocation", checkpoint))
    return run_available(writer, every)


def rollup_pv_uv(spark: SparkSession, table: str) -> DataFrame:
    current = keyed.read_current(spark, table, ["activity", "event", "uid"])
    return current.groupBy("activity", "event").agg(F.sum("lines").cast("long").alias("pv"),
                                                    F.count(F.lit(1)).alias("uv"))


def visitor_sketches_stream(events: DataFrame, table: str, checkpoint: str, every: str | None = None,
                            base_every: int = BASE_EVERY) -> StreamingQuery:
    """Lines and a sketch of the visitors per (activity, event) of every micro-batch.

    The stream keeps no state, and a stored sketch has the same size for any
    number of visitors.  ``read_visitor_sketches`` merges them; the merged rows are
    the base of later reads.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        keyed.write_batch(visitor_sketches(batch), table, batch_id)
        if (batch_id + 1) % base_every == 0:
            keyed.write_base(merged_sketches(keyed.read_log(batch.sparkSession, table, batch_id + 1)), table, batch_id)

    return run_available(events.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint), every)


def read_visitor_sketches(spark: SparkSession, table: str) -> DataFrame:
    """``activity, event, pv, uv_approx`` from the stored sketches."""
    return merged_sketches(keyed.read_log(spark, table)).select(
        "activity", "event", "pv", F.hll_sketch_estimate("visitors").alias("uv_approx"))


# ---------------------------------------------------------------- app log

def event_time_column(records: DataFrame) -> DataFrame:
    """Good app-log records with ``event_time`` (an instant) from the message."""
    good = parsed_app_log(records)
    return (good.withColumn("event_ts", event_time_ms())
            .filter(F.col("event_ts").isNotNull())
            .withColumn("event_time", F.timestamp_millis("event_ts")))


def late_row_counts_stream(records: DataFrame, out: str, checkpoint: str,
                           delay: str = "5 seconds", size: str = "1 minute") -> StreamingQuery:
    """Per-window event counts, each window emitted once when the watermark passes it.

    Rows whose window has already been emitted are dropped, as a closed
    window cannot change in append mode.
    """
    events = event_time_column(records).withWatermark("event_time", delay)
    counts = events.groupBy(F.window("event_time", size).alias("w")).agg(
        F.count(F.lit(1)).alias("events"))
    flat = counts.select(F.unix_millis("w.start").alias("window_start"),
                         F.unix_millis("w.end").alias("window_end"), "events")
    writer = (flat.writeStream.outputMode("append").format("parquet").option("path", out)
              .option("checkpointLocation", checkpoint))
    return run_available(writer)


def watermark_column_stream(records: DataFrame, out: str, checkpoint: str,
                            delay_ms: int = 5_000) -> StreamingQuery:
    """Each event with the watermark in force when its micro-batch ran.

    Spark notes a micro-batch's watermark in the checkpoint before it runs the
    batch.  It is read from there once and added as a constant, which holds after
    a restart, too.  It is null until the first batch is done.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        noted = batch.sparkSession.read.text(f"{checkpoint}/offsets/{batch_id}").select(
            F.max(F.regexp_extract("value", r'"batchWatermarkMs":([0-9]+)', 1).try_cast("long"))).first()[0]
        rows = batch.withColumns({"watermark_ms": F.lit(noted or None).cast("long"),
                                  "batch_id": F.lit(batch_id).cast("long")})
        rows.write.mode("overwrite").parquet(f"{out}/_batch={batch_id}")

    events = event_time_column(records).withWatermark("event_time", f"{delay_ms} milliseconds")
    rows = events.select("kafka_partition", "kafka_offset", "event_ts")
    return run_available(rows.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint))


def closed_top_pages_stream(records: DataFrame, out: str, checkpoint: str, delay: str = "3 days", n: int = 2,
                            every: str | None = None) -> StreamingQuery:
    """The ``n`` most viewed pages of each sliding window, once, when the window closes.

    All counts of a window come in the micro-batch in which the watermark passes its
    end, so they are ranked there.
    """
    counts = counts_per_window(page_views(records).withWatermark("event_time", delay))

    def write(batch: DataFrame, batch_id: int) -> None:
        top_pages(batch, n).write.mode("overwrite").parquet(f"{out}/_batch={batch_id}")

    return run_available(counts.writeStream.outputMode("append").foreachBatch(write)
                         .option("checkpointLocation", checkpoint), every)


# ---------------------------------------------------------------- logins

def login_minute_counts_stream(logins: DataFrame, table: str, checkpoint: str,
                               arrival_col: str | None = None) -> StreamingQuery:
    """Login attempts per processing-time minute by event date (UTC+8).

    The keyed table is keyed by date, so each minute's count overwrites the
    date's row, as the job's sink does.  The minute comes from the processing
    clock, or from ``arrival_col`` (an ingest time carried by the rows) when
    given, which makes runs repeatable.  Minutes that have passed leave the state.
    """
    arrival = F.col(arrival_col) if arrival_col else F.current_timestamp()
    stamped = logins.withColumn("proc_time", arrival).withColumn(
        "event_date", local_day_text(F.col("event_time") * 1000, UTC8_MS, "yyyy-MM-dd")).withWatermark(
        "proc_time", "1 minute")
    counts = stamped.groupBy(F.window("proc_time", "1 minute").alias("w"), "event_date").agg(
        F.count(F.lit(1)).alias("attempts"))

    def write(batch: DataFrame, batch_id: int) -> None:
        last = batch.groupBy("event_date").agg(
            F.max_by(F.struct(F.col("w.start").alias("minute_start"), "attempts"),
                     F.col("w.start")).alias("m"))
        keyed.write_batch(last.select("event_date", "m.minute_start", "m.attempts"), table, batch_id)

    writer = (counts.writeStream.outputMode("update").foreachBatch(write)
              .option("checkpointLocation", checkpoint))
    return run_available(writer)


# ---------------------------------------------------------------- purchases

def early_fire_stream(purchases: DataFrame, table: str, checkpoint: str,
                      every: str | None = None) -> StreamingQuery:
    """Partial daily aggregates published while the day window is open.

    One update-mode aggregation keyed by (day window, dim); with a
    processing-time trigger every ``every`` (60 seconds in production) the
    keyed table holds the latest partial result of each open day.
    """
    ts = F.timestamp_millis(ms_from_ntz(F.col("row_time")))
    rows = purchases.withColumn("event_time", ts).withWatermark("event_time", "5 seconds")
    agg = rows.groupBy(F.window("event_time", "1 day").alias("w"), "dim").agg(
        F.count(F.lit(1)).alias("purchases"), F.sum("price").alias("revenue"))
    flat = agg.select(F.unix_millis("w.start").alias("window_start"), "dim", "purchases", "revenue")
    writer = (flat.writeStream.outputMode("update").foreachBatch(upsert_into(table, ["window_start", "dim"]))
              .option("checkpointLocation", checkpoint))
    return run_available(writer, every)


# ---------------------------------------------------------------- ingest

def ingest_stream(records: DataFrame, out: str, checkpoint: str,
                  every: str | None = None) -> StreamingQuery:
    """Typed app events by UTC day plus a quarantine, from a record stream.

    Each micro-batch is parsed and written once, into its own batch folder, so a
    retried batch overwrites itself; the checkpoint holds the offsets to resume
    from.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        write_events(batch, f"{out}/_batch={batch_id}", "overwrite")

    return run_available(records.writeStream.foreachBatch(write)
                         .option("checkpointLocation", checkpoint), every)


# ---------------------------------------------------------------- CDC

def mirror_stream(feed: DataFrame, table: str, checkpoint: str,
                  every: str | None = None) -> StreamingQuery:
    """Keep current images per (table, id) from a change-record stream.

    Each micro-batch contributes its last change per key, stamped with the
    source position; reading with ``keyed.read_current(..., by_seq=True)``
    lets the newest position win, so replays and duplicates change nothing.
    """
    from tidewater.operators.cdc import changelog, envelopes

    def write(batch: DataFrame, batch_id: int) -> None:
        changes = changelog(envelopes(batch))
        last = changes.groupBy("table_name", "row_id").agg(
            F.max_by(F.struct("kind", "image"), F.col("change_pos")).alias("_w"),
            F.max("change_pos").alias(keyed.SEQ))
        rows = last.select("table_name", "row_id", F.col("_w.image").alias("image"),
                           keyed.SEQ, F.col("_w.kind").isin("-U", "-D").alias(keyed.DELETED))
        keyed.write_batch(rows, table, batch_id)
        if (batch_id + 1) % BASE_EVERY == 0:
            keyed.write_current_base(batch.sparkSession, table, ["table_name", "row_id"], batch_id, by_seq=True)

    return run_available(feed.writeStream.foreachBatch(write)
                         .option("checkpointLocation", checkpoint), every)


# ---------------------------------------------------------------- lookups

def lookup_stream(plays: DataFrame, load_dim, out: str, checkpoint: str, how: str = "inner",
                  refresh_seconds: float = 3600.0) -> StreamingQuery:
    """Enrich each micro-batch with the dimension, re-read after ``refresh_seconds``.

    ``load_dim()`` returns the dimension's current rows keyed by country.
    The dimension is cached between refreshes, as a lookup cache with expiry
    would hold it.
    """
    cache = {"dim": None, "at": 0.0}

    def write(batch: DataFrame, batch_id: int) -> None:
        now = time.monotonic()
        if cache["dim"] is None or now - cache["at"] >= refresh_seconds:
            if cache["dim"] is not None:
                cache["dim"].unpersist()
            cache["dim"] = load_dim().persist()
            cache["at"] = now
        dim = cache["dim"]
        batch.join(dim, "country", how).write.mode("overwrite").parquet(f"{out}/_batch={batch_id}")

    return run_available(plays.writeStream.foreachBatch(write)
                         .option("checkpointLocation", checkpoint))


# ---------------------------------------------------------------- stream joins

def _order_side(orders: DataFrame) -> DataFrame:
    return orders.select(F.col("order_id").alias("o_id"), "user_id", "order_ts",
                         F.timestamp_millis("order_ts").alias("o_time"))


def _payment_side(payments: DataFrame) -> DataFrame:
    return payments.select(F.col("order_id").alias("p_id"), "pay_id", "pay_money", "pay_ts",
                           F.timestamp_millis("pay_ts").alias("p_time"))


def pair_stream(orders: DataFrame, payments: DataFrame, out: str, checkpoint: str) -> StreamingQuery:
    """Inner join of two streams on order id with no time bound (append).

    Both sides stay in the join state, so every later partner still pairs;
    the final output equals the batch join.
    """
    o, p = _order_side(orders), _payment_side(payments)
    joined = o.join(p, o.o_id == p.p_id).select(
        F.col("o_id").alias("order_id"), "order_ts", "pay_id", "pay_money")
    return run_available(joined.writeStream.format("parquet").option("path", out)
                         .option("checkpointLocation", checkpoint))


def interval_pair_stream(orders: DataFrame, payments: DataFrame, out: str, checkpoint: str,
                         bound: str = "10 minutes") -> StreamingQuery:
    """Orders paired with payments within ``bound`` either side, as streams.

    Watermarks on both sides let Spark drop join state once no partner can
    arrive inside the bound; output is append-only and never retracted.
    """
    o = _order_side(orders).withWatermark("o_time", bound)
    p = _payment_side(payments).withWatermark("p_time", bound)
    cond = ((o.o_id == p.p_id)
            & (p.p_time >= o.o_time - F.expr(f"INTERVAL {bound}"))
            & (p.p_time <= o.o_time + F.expr(f"INTERVAL {bound}")))
    joined = o.join(p, cond).select(F.col("o_id").alias("order_id"), "user_id", "order_ts",
                                    "pay_id", "pay_money", "pay_ts")
    return run_available(joined.writeStream.format("parquet").option("path", out)
                         .option("checkpointLocation", checkpoint))


# ---------------------------------------------------------------- daily pv/uv

def daily_pv_uv_stream(purchases: DataFrame, out: str, checkpoint: str,
                       delay: str = "5 seconds", buckets: int = 1024) -> StreamingQuery:
    """Daily pv, price sum/max/min and exact uv per dim, each day emitted once.

    Streams cannot count distinct values directly, so the first aggregation
    keys by (day, dim, user bucket, user) and the second merges its rows per
    (day, dim): each user contributes one row, making uv a plain count.
    Both aggregations run in append mode on the event-time watermark, so a
    day's row is written once, when the watermark passes the day's end, and
    state for closed days is dropped.
    """
    ts = F.timestamp_millis(ms_from_ntz(F.col("row_time")))
    rows = purchases.withColumn("event_time", ts).withWatermark("event_time", delay)
    per_user = rows.groupBy(F.window("event_time", "1 day").alias("w"), "dim",
                            F.pmod(F.col("user_id"), F.lit(buckets)).alias("bucket"),
                            "user_id").agg(
        F.count(F.lit(1)).alias("pv"), F.sum("price").alias("sum_price"),
        F.max("price").alias("max_price"), F.min("price").alias("min_price"))
    per_day = per_user.groupBy("w", "dim").agg(
        F.sum("pv").cast("long").alias("pv"), F.sum("sum_price").cast("long").alias("sum_price"),
        F.max("max_price").alias("max_price"), F.min("min_price").alias("min_price"),
        F.count(F.lit(1)).alias("uv"))
    flat = per_day.select(F.unix_millis("w.start").alias("window_start"), "dim", "pv",
                          "sum_price", "max_price", "min_price", "uv")
    return run_available(flat.writeStream.outputMode("append").format("parquet")
                         .option("path", out).option("checkpointLocation", checkpoint))


# ---------------------------------------------------------------- app events

def event_counts_stream(records: DataFrame, table: str, checkpoint: str,
                        every: str | None = None) -> StreamingQuery:
    """Records per eventId and those with an account, as an updating stream.

    Update mode writes only the event ids whose counts changed in a
    micro-batch; the keyed table's current content equals the batch counts.
    """
    good = parsed_app_log(records)
    counts = good.groupBy(F.col("v.eventId").alias("event_id")).agg(
        F.count(F.lit(1)).alias("events"), F.count("v.account").alias("with_account"))
    return run_available(counts.writeStream.outputMode("update").foreachBatch(upsert_into(table, ["event_id"]))
                         .option("checkpointLocation", checkpoint), every)


# ---------------------------------------------------------------- cumulative windows

def cumulative_steps_stream(purchases: DataFrame, work: str, step_ms: int = 5_000,
                            period_ms: int = 86_400_000) -> tuple[StreamingQuery, StreamingQuery]:
    """Keep per-step revenue and each user's first step per day current.

    Two update-mode aggregations feed two keyed tables: revenue per (day,
    step) and the first step per (day, user).  Neither copies rows per
    window; ``cumulative_from_steps`` turns the tables into the windows.
    """
    ms = ms_from_ntz(F.col("row_time"))
    rows = purchases.select(
        (F.floor(ms / F.lit(period_ms)) * F.lit(period_ms)).cast("long").alias("day"),
        F.floor((ms % F.lit(period_ms)) / F.lit(step_ms)).cast("int").alias("step"),
        "price", "user_id")
    steps = rows.groupBy("day", "step").agg(F.sum("price").alias("price"))
    users = rows.groupBy("day", "user_id").agg(F.min("step").alias("step"))
    q1 = run_available(steps.writeStream.outputMode("update")
                       .foreachBatch(upsert_into(f"{work}/steps", ["day", "step"]))
                       .option("checkpointLocation", f"{work}/steps_checkpoint"))
    q2 = run_available(users.writeStream.outputMode("update")
                       .foreachBatch(upsert_into(f"{work}/users", ["day", "user_id"]))
                       .option("checkpointLocation", f"{work}/users_checkpoint"))
    return q1, q2


def cumulative_from_steps(spark: SparkSession, work: str, step_ms: int = 5_000,
                          period_ms: int = 86_400_000) -> DataFrame:
    """The cumulative windows computed from the two keyed step tables."""
    from tidewater.plans.purchases import windows_from_steps
    steps = keyed.read_current(spark, f"{work}/steps", ["day", "step"]).withColumnRenamed(
        "price", "_price")
    users = keyed.read_current(spark, f"{work}/users", ["day", "user_id"])
    new_users = users.groupBy("day", "step").agg(F.count(F.lit(1)).alias("_new"))
    return windows_from_steps(steps, new_users, step_ms, period_ms)


def bounded_left_join_stream(orders: DataFrame, payments: DataFrame, out: str, checkpoint: str,
                             bound: str = "1 hour") -> StreamingQuery:
    """Orders left-joined to payments within ``bound`` either side, as streams.

    Spark's stream-stream left outer join: join state older than the bound
    (in event time, behind the watermarks) is dropped, so a much later
    payment no longer matches, and an order without a partner is emitted
    with null payment fields once the watermark passes its bound.
    """
    o = _order_side(orders).withWatermark("o_time", bound)
    p = _payment_side(payments).withWatermark("p_time", bound)
    cond = ((o.o_id == p.p_id)
            & (p.p_time >= o.o_time - F.expr(f"INTERVAL {bound}"))
            & (p.p_time <= o.o_time + F.expr(f"INTERVAL {bound}")))
    joined = o.join(p, cond, "left").select(F.col("o_id").alias("order_id"), "order_ts",
                                            "pay_id", "pay_money")
    return run_available(joined.writeStream.format("parquet").option("path", out)
                         .option("checkpointLocation", checkpoint))


# ---------------------------------------------------------------- rolled word counts

def word_counts_rolled_stream(docs: DataFrame, out: str, checkpoint: str, max_rows: int,
                              every: str | None = None) -> StreamingQuery:
    """Normalised word counts written as text part files on every trigger.

    Each micro-batch writes the words whose counts changed as ``word<TAB>count``
    lines into its own folder, starting a new part file after ``max_rows``
    lines; ``every`` sets the interval between triggers.
    """
    from tidewater.functions.text import normalized_words

    counts = (docs.select(F.explode(normalized_words(F.col("text"))).alias("word"))
              .groupBy("word").agg(F.count(F.lit(1)).alias("cnt")))

    def write(batch: DataFrame, batch_id: int) -> None:
        lines = batch.select(F.concat_ws("\t", "word", F.col("cnt").cast("string")).alias("value"))
        (lines.write.mode("overwrite").option("maxRecordsPerFile", max_rows)
         .text(f"{out}/_batch={batch_id}"))

    return run_available(counts.writeStream.outputMode("update").foreachBatch(write)
                         .option("checkpointLocation", checkpoint), every)


def read_rolled_counts(spark: SparkSession, out: str) -> DataFrame:
    """``word, cnt`` with each word's count from the latest batch that wrote it."""
    lines = spark.read.text(out)
    parts = F.split(F.col("value"), "\t", 2)
    rows = lines.select(parts[0].alias("word"), parts[1].cast("long").alias("cnt"), "_batch")
    return rows.groupBy("word").agg(F.max_by("cnt", "_batch").alias("cnt"))


# ---------------------------------------------------------------- CDC ranking

def top_ranks_stream(feed: DataFrame, mirror: str, ranks: str, checkpoint: str, n: int = 2,
                     every: str | None = None) -> StreamingQuery:
    """Keep the top ``n`` names by total score per gender current from a change feed.

    Each micro-batch applies its changes to the scores mirror, then re-ranks
    only the genders its rows touched (before and after images) from the
    mirror's current rows, and writes ranks ``1..n`` of those genders into a
    table keyed by (gender, name_rank): filled ranks are upserted and ranks
    left empty are deleted.
    """
    from tidewater.operators.cdc import changelog, envelopes
    from tidewater.plans.cdc import score_columns, top_names_per_gender

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        changes = changelog(envelopes(batch)).filter(F.col("table_name") == "scores").persist()
        try:
            last = changes.groupBy("table_name", "row_id").agg(
                F.max_by(F.struct("kind", "image"), F.col("change_pos")).alias("_w"),
                F.max("change_pos").alias(keyed.SEQ))
            keyed.write_batch(last.select("table_name", "row_id", F.col("_w.image").alias("image"),
                                          keyed.SEQ,
                                          F.col("_w.kind").isin("-U", "-D").alias(keyed.DELETED)),
                              mirror, batch_id)
            touched = (changes.select(F.try_element_at("image", F.lit("gender")).alias("gender"))
                       .distinct())
            current = keyed.read_current(spark, mirror, ["table_name", "row_id"], by_seq=True)
            scores = current.select(*score_columns()).join(touched, "gender")
            top = top_names_per_gender(scores, n)
            # Ranks 1..n of every touched gender; those left without a name are deleted.
            grid = touched.select("gender",
                                  F.explode(F.sequence(F.lit(1), F.lit(n))).alias("name_rank"))
            rows = (grid.join(top, ["gender", "name_rank"], "left")
                    .withColumn(keyed.DELETED, F.col("name").isNull()))
            keyed.write_batch(rows, ranks, batch_id)
        finally:
            changes.unpersist()

    return run_available(feed.writeStream.foreachBatch(write)
                         .option("checkpointLocation", checkpoint), every)
