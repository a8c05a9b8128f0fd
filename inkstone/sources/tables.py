"""Read the project's Parquet tables by name from a dataset folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from inkstone.session import ship_package

TABLES = (
    "glyph_files",
    "feed_messages",
    "train_runs",
    "step_log",
    "score_log",
    "checkpoint_tensors",
)


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One table of the dataset folder, read lazily so Catalyst can prune columns and push filters."""
    ship_package(spark)
    return spark.read.parquet(table_path(data_dir, name))
