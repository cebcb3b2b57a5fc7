"""SQL script jobs: sources, views and sinks declared in one script.

A script is one Spark SQL compound statement (``BEGIN ... END``), so Spark
itself runs the statements in order; the job only fills in the folders of
the source tables and the sink.  Sources are temporary views over files and
the sink is a directory written with ``INSERT OVERWRITE DIRECTORY``, so
running a script twice in one session does not collide in the catalog.
"""

from __future__ import annotations

from pathlib import Path
from string import Template

from pyspark.sql import DataFrame, SparkSession

from tidewater.session import scratch_path

SCRIPTS = Path(__file__).parent / "sql"


def run_script(spark: SparkSession, script: str, **folders: str) -> None:
    """Run a compound SQL script after substituting ``${name}`` folders."""
    spark.sql(Template(script).substitute(**folders))


def sql_script_job(spark: SparkSession, root: str, sink: str | None = None) -> DataFrame:
    """Failed logins per user and hour, inserted by a script into a file sink."""
    sink = sink or scratch_path(spark, "sql_script_job")
    script = (SCRIPTS / "login_failures_by_hour.sql").read_text()
    run_script(spark, script, tables=root.rstrip("/"), sink=sink)
    return spark.read.parquet(sink).select("user_id", "hour_start", "fails")


SQL_SCRIPT_JOB_SQL = """
select user_id, event_time // 3600 * 3600 as hour_start, count(*)::bigint as fails
from login_events where event_type = 'fail' and user_id is not null group by 1, 2"""
