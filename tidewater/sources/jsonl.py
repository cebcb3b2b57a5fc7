"""JSON-lines files read by a declared schema.

Nested objects load as structs or string maps and arrays as arrays, exactly
as declared; nothing is inferred from the data.  ``on_error`` says what a
malformed line does: ``drop`` it, keep it as a row of ``null`` fields, or
``fail`` the job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

_MODES = {"drop": "DROPMALFORMED", "null": "PERMISSIVE", "fail": "FAILFAST"}


def read_json_lines(spark: SparkSession, path: str, schema: T.StructType | str,
                    on_error: str = "drop") -> DataFrame:
    """Rows of the JSON-lines files under ``path`` with the declared schema."""
    if on_error not in _MODES:
        raise ValueError(f"on_error must be one of {sorted(_MODES)}")
    if on_error != "drop":
        return spark.read.schema(schema).option("mode", _MODES[on_error]).json(path)
    # Drop malformed lines explicitly: keep the raw text in a corrupt column,
    # filter on it, then remove it (the reader's own drop mode is not applied
    # consistently to every action).
    ddl = schema if isinstance(schema, T.StructType) else T.StructType.fromDDL(schema)
    with_corrupt = T.StructType([*ddl.fields, T.StructField("_corrupt", T.StringType())])
    rows = (spark.read.schema(with_corrupt).option("mode", "PERMISSIVE")
            .option("columnNameOfCorruptRecord", "_corrupt").json(path))
    return rows.filter(F.col("_corrupt").isNull()).drop("_corrupt")
