"""Posting rows to an HTTP endpoint as JSON.

Rows become JSON objects in Spark (booleans as 1/0, dates and timestamps as
text, nulls written), then each task posts its rows with a bounded pool of
connections.  The result has one row per posted row with the status, so
callers can count or retry failures.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from typing import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidewater.sources.http import Fetch, urllib_fetch


def _wire(field: T.StructField) -> Column:
    col = F.col(f"`{field.name}`")
    if isinstance(field.dataType, T.BooleanType):
        return col.cast("int").alias(field.name)
    if isinstance(field.dataType, T.DateType):
        return F.date_format(col, "yyyy-MM-dd").alias(field.name)
    if isinstance(field.dataType, (T.TimestampType, T.TimestampNTZType)):
        return F.date_format(col, "yyyy-MM-dd HH:mm:ss").alias(field.name)
    return col


def json_payloads(df: DataFrame) -> DataFrame:
    """One ``payload`` JSON text per row, in the endpoint's wire format."""
    return df.select(F.to_json(F.struct(*[_wire(f) for f in df.schema.fields]),
                               {"ignoreNullFields": "false"}).alias("payload"))


def _post_partition(batches: Iterator[pd.DataFrame], url: str, fetch: Fetch, pool: int,
                    timeout: float) -> Iterator[pd.DataFrame]:
    with ThreadPoolExecutor(max_workers=pool) as ex:
        for pdf in batches:
            bodies = list(pdf["payload"])
            results = list(ex.map(lambda b: fetch("POST", url, b, timeout), bodies))
            yield pd.DataFrame({"payload": bodies,
                                "status": pd.Series([s for s, _ in results], dtype="int32")})


def post_rows(df: DataFrame, url: str, fetch: Fetch = urllib_fetch, pool: int = 8,
              timeout: float = 5.0) -> DataFrame:
    """POST every row; returns ``payload, status`` per row (lazy until acted on)."""
    return json_payloads(df).mapInPandas(
        lambda it: _post_partition(it, url, fetch, pool, timeout), "payload string, status int")
