"""Writers and readers for derived tables (one folder per table)."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

log = logging.getLogger(__name__)


def table_path(out_dir: str, name: str) -> str:
    return f"{out_dir.rstrip('/')}/{name}"


def write_table(
    df: DataFrame,
    out_dir: str,
    name: str,
    partition_by: list[str] | None = None,
    sort_within: list[str] | None = None,
) -> str:
    """Overwrite one Parquet table (snappy); reruns replace, never append."""
    path = table_path(out_dir, name)
    data = df
    if partition_by:
        # Range-partition on the folder columns plus the sort key: each task writes a contiguous
        # slice, so a folder gets few files, and a very large folder (one busy month) is split
        # across many tasks instead of landing in one.
        data = data.repartitionByRange(*partition_by, *(sort_within or []))
    if sort_within:
        data = data.sortWithinPartitions(*(partition_by or []), *sort_within)
    writer = data.write.mode("overwrite").option("compression", "snappy")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def read_table(spark: SparkSession, out_dir: str, name: str) -> DataFrame:
    """Read a derived table, with an error naming the table when it is absent."""
    path = table_path(out_dir, name)
    try:
        return spark.read.parquet(path)
    except AnalysisException as exc:
        raise FileNotFoundError(f"derived table {name!r} not found at {path}") from exc


def table_exists(spark: SparkSession, out_dir: str, name: str) -> bool:
    try:
        read_table(spark, out_dir, name).schema
        return True
    except FileNotFoundError:
        return False


def write_json_document(df: DataFrame, path: str) -> str:
    """Write a small report as one JSON array in one file (overwrite)."""
    rows = F.to_json(F.collect_list(F.struct(*df.columns)), {"ignoreNullFields": "false"})
    df.agg(rows.alias("value")).write.mode("overwrite").text(path)
    return path


def write_csv(df: DataFrame, path: str) -> str:
    """Write rows as CSV with a header (overwrite)."""
    df.write.mode("overwrite").option("header", True).option("escape", '"').csv(path)
    return path
