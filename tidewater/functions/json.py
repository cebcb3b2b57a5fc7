"""Lateral expansion of JSON arrays held in a text column."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def explode_json_array(df: DataFrame, json_col: str, path: str, element_ddl: str,
                       outer: bool = False) -> DataFrame:
    """One row per element of the array at ``path`` beside the parent's columns.

    ``element_ddl`` declares the element struct (e.g. ``package STRING,
    activetime INT``).  With ``outer`` a parent whose array is missing or
    empty keeps one row of nulls, like a left lateral join; otherwise it
    yields no row, like an inner lateral join.
    """
    arr = F.from_json(F.get_json_object(F.col(json_col), path), f"ARRAY<STRUCT<{element_ddl}>>")
    expand = F.inline_outer if outer else F.inline
    return df.select("*", expand(arr))
