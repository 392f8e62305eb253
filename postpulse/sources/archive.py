"""Post records as archive files deliver them: JSON lines, CSV or Parquet."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .. import schemas

_NESTED = (T.ArrayType, T.StructType, T.MapType)


def read_archive(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Read archive files with the declared 38-field post schema.

    CSV columns are matched to fields by header name; CSV has no nested
    values, so lists and structs come as JSON text in their cells and are
    parsed into their declared types."""
    if fmt != "csv":
        return spark.read.schema(schemas.ARCHIVE).format(fmt).load(path)
    df = (spark.read.option("header", "true").option("inferSchema", "false")
          .option("escape", "\"").option("multiLine", "true").csv(path))
    present = set(df.columns)

    def field(f: T.StructField):
        if f.name not in present:
            return F.lit(None).cast(f.dataType).alias(f.name)
        if isinstance(f.dataType, _NESTED):
            return F.from_json(f.name, f.dataType).alias(f.name)
        return F.col(f.name).try_cast(f.dataType).alias(f.name)

    return df.select([field(f) for f in schemas.ARCHIVE.fields])


def parse_lines(lines: DataFrame) -> DataFrame:
    """Add ``post`` and ``good`` to lines of JSON (column ``line``).

    A line is good when it is one JSON object with an id whose values fit the
    fields of a post.  Absent fields are NULL and unknown ones are ignored.  Only
    bad lines keep their text, so that stored or cached rows hold a post once."""
    unread = T.StructField("_unread", T.StringType())
    read = F.from_json("line", T.StructType([*schemas.ARCHIVE.fields, unread]), {"columnNameOfCorruptRecord": "_unread"})
    # Inside brackets, a second value or stray text behind the object shows.
    values = F.from_json(F.concat(F.lit("["), "line", F.lit("]")), "array<string>")
    parsed = lines.withColumn("_read", read).select(
        *lines.columns, F.col("_read").dropFields("_unread").alias("post"),
        F.coalesce((F.size(values) == 1) & F.col("line").rlike(r"^\s*\{") & F.col("_read._unread").isNull()
                   & F.col("_read.id").isNotNull(), F.lit(False)).alias("good"))
    return parsed.withColumn("line", F.when(~F.col("good"), F.col("line")))
