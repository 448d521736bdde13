"""Job that builds web sessions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marketlens.operators.sessions import usable_events, web_sessions
from marketlens.plans.common import output_dir
from marketlens.sources import write_table


def build_web_sessions(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the visits of all users, and apart from them the events without user or time."""
    out = output_dir(spark, out_dir)
    events, rest = usable_events(spark.read.parquet(f"{data_dir}/events.parquet"))
    write_table(rest, out, "events_quarantine")
    return spark.read.parquet(write_table(web_sessions(events), out, "web_sessions"))
