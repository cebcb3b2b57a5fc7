"""The column helpers as SQL functions, for jobs written in SQL.

They are SQL-bodied temporary functions, so Spark inlines them into the
plan; no Python runs per row.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

DEFINITIONS = [
    "CREATE OR REPLACE TEMPORARY FUNCTION add_suffix(s STRING) RETURNS STRING "
    "RETURN concat(coalesce(s, 'null'), '_suffix')",
    "CREATE OR REPLACE TEMPORARY FUNCTION concat_fields(a STRING, b STRING) RETURNS STRING "
    "RETURN concat(coalesce(a, 'null'), ',', coalesce(b, 'null'))",
    "CREATE OR REPLACE TEMPORARY FUNCTION json_field(line STRING, field STRING) RETURNS STRING "
    "RETURN coalesce(get_json_object(line, concat('$.', field)), '')",
    "CREATE OR REPLACE TEMPORARY FUNCTION format_time(t TIMESTAMP) RETURNS STRING "
    "RETURN date_format(t, 'yyyy-MM-dd HH:mm:ss')",
]


def register_sql_functions(spark: SparkSession) -> None:
    """Make add_suffix, concat_fields, json_field and format_time callable from SQL."""
    for statement in DEFINITIONS:
        spark.sql(statement)
