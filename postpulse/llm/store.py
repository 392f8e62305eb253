"""Tables the operators read, and intermediate tables that outlive executors."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import fresh_work_dir, table_path


def load(spark: SparkSession, root: str, name: str) -> DataFrame:
    """A whole stored table below a folder of tables."""
    return spark.read.parquet(table_path(root, name))


def materialize(df: DataFrame, purpose: str) -> DataFrame:
    """Write a table below the shared checkpoint folder and read it back.

    The plan behind the result is a plain scan: a lost executor costs a
    reread, never a recomputation, and every reader sees the same rows."""
    path = fresh_work_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def whole_rows(df: DataFrame) -> DataFrame:
    """One column ``row`` holding every input column, so that helper columns
    beside it can never clash with the names of the input."""
    return df.select(F.struct("*").alias("row"))
