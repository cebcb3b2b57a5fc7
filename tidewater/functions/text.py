"""Text helpers: labels, null-preserving concatenation, JSON fields, tokens."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def add_suffix(col: Column, suffix: str = "_suffix") -> Column:
    """``col + suffix``; a null value is written as the text ``null``."""
    return F.concat(F.coalesce(col.cast("string"), F.lit("null")), F.lit(suffix))


def concat_fields(a: Column, b: Column, sep: str = ",") -> Column:
    """``a,b`` with each null written as ``null`` (``concat_ws`` would skip it)."""
    return F.concat(F.coalesce(a.cast("string"), F.lit("null")), F.lit(sep),
                    F.coalesce(b.cast("string"), F.lit("null")))


def json_field_text(json_col: Column, field: str) -> Column:
    """A top-level JSON field as text; a missing field or JSON null gives ""."""
    return F.coalesce(F.get_json_object(json_col, f"$.{field}"), F.lit(""))


def last_token(col: Column) -> Column:
    """The last run of non-whitespace characters, null when there is none."""
    token = F.regexp_extract(col, r"(\S+)\s*$", 1)
    return F.when(token != "", token)


def words_on_space(text: Column) -> Column:
    """Words of a text cut into lines at \\n and each line split on one space.

    Empty lines give no words; empty pieces at a line's end are dropped while
    inner and leading empty pieces stay as the word "".
    """
    lines = F.filter(F.split(text, "\n", -1), lambda line: line != "")
    # A line of spaces only has nothing but trailing empty pieces.
    trimmed = F.filter(F.transform(lines, lambda line: F.rtrim(line, F.lit(" "))),
                       lambda line: line != "")
    return F.flatten(F.transform(trimmed, lambda line: F.split(line, " ", -1)))


def normalized_words(text: Column) -> Column:
    """Lower-cased maximal runs of ASCII letters, digits and underscore."""
    # Extract before lower-casing: some non-ASCII letters lower-case to ASCII.
    return F.transform(F.regexp_extract_all(text, F.lit(r"([A-Za-z0-9_]+)"), 1), F.lower)
