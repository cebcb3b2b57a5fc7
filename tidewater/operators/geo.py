"""Enriching events with province and city from a reverse-geocoding service.

Only distinct coordinates are sent to the service: events are reduced to
their distinct ``(longitude, latitude)`` pairs, the pairs are looked up from
Spark tasks with a bounded pool of concurrent requests (unordered, like an
asynchronous lookup), and the answers are joined back on the coordinates.
A failed lookup (status other than 200, or an unreadable answer) gives null
province and city; the event is kept.
"""

from __future__ import annotations

import json
from concurrent.futures import ThreadPoolExecutor
from typing import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.sources.http import Fetch, urllib_fetch

PLACE_SCHEMA = "lon double, lat double, province string, city string"


def _answer(status: int, text: str) -> tuple[str | None, str | None]:
    if status != 200:
        return None, None
    try:
        doc = json.loads(text)
    except ValueError:
        return None, None
    if not isinstance(doc, dict):
        return None, None
    return doc.get("province"), doc.get("city")


def _lookup_partition(batches: Iterator[pd.DataFrame], url: str, fetch: Fetch, pool: int,
                      timeout: float) -> Iterator[pd.DataFrame]:
    with ThreadPoolExecutor(max_workers=pool) as ex:
        for pdf in batches:
            pairs = list(zip(pdf["lon"], pdf["lat"]))
            calls = ex.map(lambda p: fetch("GET", f"{url}?lng={p[0]}&lat={p[1]}", None, timeout),
                           pairs)
            answers = [_answer(*r) for r in calls]
            yield pd.DataFrame({"lon": [p[0] for p in pairs], "lat": [p[1] for p in pairs],
                                "province": [a[0] for a in answers],
                                "city": [a[1] for a in answers]})


def lookup_places(coords: DataFrame, url: str, fetch: Fetch = urllib_fetch, pool: int = 50,
                  timeout: float = 5.0) -> DataFrame:
    """Province and city for each distinct ``(lon, lat)`` row."""
    return coords.mapInPandas(lambda it: _lookup_partition(it, url, fetch, pool, timeout),
                              PLACE_SCHEMA)


def enrich_places(events: DataFrame, url: str, lon: str = "longitude", lat: str = "latitude",
                  fetch: Fetch = urllib_fetch, pool: int = 50) -> DataFrame:
    """Events with ``province`` and ``city`` added (null when unknown or failed).

    Events without coordinates (null or 0.0) are not looked up.
    """
    usable = F.col(lon).isNotNull() & F.col(lat).isNotNull() & ((F.col(lon) != 0) | (F.col(lat) != 0))
    coords = (events.filter(usable).select(F.col(lon).alias("lon"), F.col(lat).alias("lat"))
              .distinct())
    places = lookup_places(coords, url, fetch, pool)
    cond = (events[lon] == places["lon"]) & (events[lat] == places["lat"])
    return events.join(places, cond, "left").drop("lon", "lat")


def launches_by_province(events: DataFrame, url: str, fetch: Fetch = urllib_fetch) -> DataFrame:
    """App launches per province and new-user flag (launches filtered first)."""
    launches = events.filter(F.col("event_id") == "launch")
    enriched = enrich_places(launches, url, fetch=fetch)
    return enriched.groupBy("province", "is_new").agg(F.count(F.lit(1)).alias("launches"))
