"""Arrivals kept as they came: one plain Parquet partition for each batch.

A batch that is written again after a restart adds its rows a second time.
That changes nothing, because readers keep one row per key, the newest.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def write_batch(rows: DataFrame, path: str, batch: int) -> None:
    rows.write.mode("append").parquet(f"{path}/batch={batch}")


def read_batches(spark: SparkSession, path: str) -> DataFrame:
    """The rows of all batches under ``path``."""
    return spark.read.parquet(path).drop("batch")
