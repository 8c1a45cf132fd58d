"""Readers for the corpus tables: ``documents``, ``labels`` and ``pages``."""

from pyspark.sql import DataFrame, SparkSession

from areastat.llm.training import held_out


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the Parquet table ``<folder>/<name>.parquet``, which may be a single file or a directory."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def read_training_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Read the labels available for training, excluding those of held-out documents."""
    return read_table(spark, folder, "labels").where(~held_out())
