"""Intermediate tables written to the shared folder, which cuts their lineage."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from medsupply.session import shared_dir


def new_folder(spark: SparkSession, name: str) -> str:
    """A path in the shared folder that no other run uses."""
    return f"{shared_dir(spark)}/medsupply/llm/{name}-{uuid.uuid4().hex}"


def saved(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once as Parquet and read back, so that later jobs and lost executors start from the files."""
    path = new_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
