"""HTTP endpoints as a source, polled from Spark tasks.

The endpoints are rows of a DataFrame (``url``, ``method``, ``body``), so
many endpoints are fetched in parallel across tasks, each task using a
bounded pool of connections.  A response other than 200 fails the job, as a
source that silently skipped errors would lose data.  ``poll_stream``
repeats the poll on a processing-time trigger (60 seconds by default).

``fetch`` is the transport: ``fetch(method, url, body, timeout) -> (status,
text)``.  The default uses the standard library; callers may pass another.
"""

from __future__ import annotations

import datetime as dt
import urllib.error
import urllib.request
from concurrent.futures import ThreadPoolExecutor
from typing import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

Fetch = Callable[[str, str, "str | None", float], "tuple[int, str]"]

RESPONSE_SCHEMA = "url string, status int, body string, fetched_at timestamp"


def urllib_fetch(method: str, url: str, body: str | None, timeout: float) -> tuple[int, str]:
    """Send one request with the standard library; return status and text."""
    data = body.encode("utf-8") if body is not None else None
    req = urllib.request.Request(url, data=data, method=method.upper(),
                                 headers={"Content-Type": "application/json"})
    try:
        with urllib.request.urlopen(req, timeout=timeout) as resp:
            return resp.status, resp.read().decode("utf-8", "replace")
    except urllib.error.HTTPError as err:
        return err.code, err.read().decode("utf-8", "replace")


class EndpointError(RuntimeError):
    """An endpoint answered with a status other than 200."""


def _poll_partition(batches: Iterator[pd.DataFrame], fetch: Fetch, pool: int,
                    timeout: float) -> Iterator[pd.DataFrame]:
    with ThreadPoolExecutor(max_workers=pool) as ex:
        for pdf in batches:
            reqs = list(zip(pdf["url"], pdf["method"], pdf["body"]))
            results = list(ex.map(lambda r: fetch(r[1] or "GET", r[0], r[2], timeout), reqs))
            for (url, _, _), (status, _) in zip(reqs, results):
                if status != 200:
                    raise EndpointError(f"{url} answered {status}")
            now = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
            yield pd.DataFrame({"url": [r[0] for r in reqs],
                                "status": pd.Series([s for s, _ in results], dtype="int32"),
                                "body": [b for _, b in results],
                                "fetched_at": [now] * len(reqs)})


def poll_once(endpoints: DataFrame, fetch: Fetch = urllib_fetch, pool: int = 50,
              timeout: float = 5.0) -> DataFrame:
    """One row per endpoint response (all must be 200)."""
    rows = endpoints.select("url", F.coalesce(F.col("method"), F.lit("GET")).alias("method"),
                            F.col("body").cast("string").alias("body"))
    return rows.mapInPandas(lambda it: _poll_partition(it, fetch, pool, timeout), RESPONSE_SCHEMA)


def parse_bodies(responses: DataFrame, schema: str) -> DataFrame:
    """Responses whose JSON body is parsed by a declared schema into ``data``."""
    return responses.withColumn("data", F.from_json("body", schema))


def poll_stream(spark: SparkSession, endpoints: DataFrame, out: str, checkpoint: str,
                every: str = "60 seconds", fetch: Fetch = urllib_fetch):
    """Poll the endpoints on every trigger and append the responses under ``out``.

    Each micro-batch's responses go to their own batch folder, so a retried
    trigger overwrites instead of duplicating.  Returns the running query.
    """
    ticks = spark.readStream.format("rate").option("rowsPerSecond", 1).load()

    def poll(_: DataFrame, batch_id: int) -> None:
        poll_once(endpoints, fetch).write.mode("overwrite").parquet(f"{out}/_batch={batch_id}")

    return (ticks.writeStream.foreachBatch(poll).option("checkpointLocation", checkpoint)
            .trigger(processingTime=every).start())
