"""Layer tables stored as Parquet folders below one root.

A table ``name`` lives at ``<root>/<name>.parquet``.  Reads always return the
declared schema, so an absent table is an empty typed frame.  Appends resolve
columns by name, never by position, and may partition by an audit date.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession

from .. import schemas
from ..session import table_path


def _hadoop_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def path_exists(spark: SparkSession, path: str) -> bool:
    p, fs = _hadoop_path(spark, path)
    return bool(fs.exists(p))


def is_folder(spark: SparkSession, path: str) -> bool:
    p, fs = _hadoop_path(spark, path)
    return bool(fs.exists(p)) and bool(fs.getFileStatus(p).isDirectory())


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read a whole layer table; a table that does not exist yet reads as empty."""
    path = table_path(root, name)
    schema = schemas.TABLE_SCHEMAS.get(name)
    if not path_exists(spark, path):
        if schema is None:
            raise FileNotFoundError(path)
        return spark.createDataFrame([], schema)
    if schema is None:
        return spark.read.parquet(path)
    return conform(spark.read.schema(schema).parquet(path), schema)


def conform(df: DataFrame, schema) -> DataFrame:
    """Select the declared columns by name and cast them to the declared types."""
    return df.select([df[f.name].cast(f.dataType).alias(f.name) for f in schema.fields])


def is_partitioned_by(spark: SparkSession, path: str, column: str) -> bool:
    """True when the table folder holds ``column=value`` subfolders."""
    p, fs = _hadoop_path(spark, path)
    if not fs.exists(p) or not fs.getFileStatus(p).isDirectory():
        return False
    return any(st.isDirectory() and st.getPath().getName().startswith(f"{column}=")
               for st in fs.listStatus(p))


def holds_flat_files(spark: SparkSession, path: str) -> bool:
    """True when a table is one file, or its folder holds data files directly."""
    p, fs = _hadoop_path(spark, path)
    if not fs.exists(p):
        return False
    return any(st.isFile() and st.getPath().getName().endswith(".parquet") and st.getLen() and
               not st.getPath().getName().startswith(("_", ".")) for st in fs.listStatus(p))


def holds_rows_or_schema(spark: SparkSession, path: str) -> bool:
    """True when a table holds a data file, at any depth."""
    p, fs = _hadoop_path(spark, path)
    if not fs.exists(p):
        return False
    files = fs.listFiles(p, True)
    while files.hasNext():
        if files.next().getPath().getName().endswith(".parquet"):
            return True
    return False


def append_table(df: DataFrame, path: str, schema=None,
                 partition_by: str | None = None) -> None:
    """Append rows to a table folder, matching columns by name.

    A table without rows yet is partitioned by ``partition_by``; any other
    keeps the layout it has, so that readers always see one consistent layout.
    In a table that a stream writes, the rows get a folder beside its batches,
    with a negative number."""
    if schema is not None:
        df = conform(df, schema)
    writer = df.write.mode("append")
    if partition_by and not holds_flat_files(spark_of(df), path):
        writer = writer.partitionBy(partition_by)
    if is_partitioned_by(spark_of(df), path, "batch_id"):
        path = f"{path}/batch_id={-time.time_ns()}"
    writer.parquet(path)


def spark_of(df: DataFrame) -> SparkSession:
    return df.sparkSession


def overwrite_folder(df: DataFrame, path: str, partition_by: str | None = None) -> None:
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(partition_by)
    writer.parquet(path)


def swap_in(spark: SparkSession, staged: str, target: str) -> str | None:
    """Make a fully written folder the table at ``target``.

    The previous table is renamed aside, not deleted, so readers that opened it
    keep working and it can be restored.  Returns the folder it was moved to.
    """
    staged_p, fs = _hadoop_path(spark, staged)
    target_p, _ = _hadoop_path(spark, target)
    previous = None
    if fs.exists(target_p):
        previous = f"{target}.previous-{uuid.uuid4().hex[:8]}"
        prev_p, _ = _hadoop_path(spark, previous)
        if not fs.rename(target_p, prev_p):
            raise IOError(f"could not move {target} aside")
    if not fs.rename(staged_p, target_p):
        raise IOError(f"could not move {staged} to {target}")
    return previous


def use_batch_folders(rows: DataFrame, path: str, partition_by: str | None) -> str | None:
    """Store a table's rows anew in the layout of streams, as a batch with a
    negative number, and swap it in.  Returns where the previous table was moved."""
    staged = f"{path}.staged-{uuid.uuid4().hex[:12]}"
    writer = rows.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(partition_by)
    writer.parquet(f"{staged}/batch_id={-time.time_ns()}")
    return swap_in(rows.sparkSession, staged, path)


def delete_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder that the calling run wrote itself."""
    p, fs = _hadoop_path(spark, path)
    fs.delete(p, True)


LAYER_TABLES = ("raw_posts", "master_posts", "post_sentiment")
PARTITION_COLUMNS = {"raw_posts": "_data_ingest_date", "master_posts": "_data_master_date",
                     "post_sentiment": "_data_sentiment_date"}


def create_layer_tables(spark: SparkSession, root: str, names=LAYER_TABLES) -> list[str]:
    """Create the empty typed tables that do not exist yet below ``root``.

    Existing tables are left untouched, so the call is safe to repeat."""
    created = []
    for name in names:
        path = table_path(root, name)
        if not path_exists(spark, path):
            empty = spark.createDataFrame([], schemas.TABLE_SCHEMAS[name])
            empty.write.partitionBy(PARTITION_COLUMNS[name]).parquet(path)
            created.append(name)
    return created


def count_rows(spark: SparkSession, root: str, name: str) -> int:
    return read_table(spark, root, name).count()
