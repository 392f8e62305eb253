"""The search catalog: a headerless UTF-8 CSV of (name, query) lines.

Line order matters, because a name listed twice takes the query of its last
line, so the reader numbers the lines.  Fields after the second are kept in
``extra`` and otherwise ignored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


# A first field, quoted or not, and the comma behind it.
SECOND_FIELD = r"""^("([^"]|"")*"|[^,"]*),"""


def read_catalog_csv(spark: SparkSession, path: str) -> DataFrame:
    """(line_no, name, query, extra) from catalog CSV files, lines numbered from 1."""
    files = spark.read.text(path, wholetext=True)
    lines = files.select(F.posexplode(F.split(F.col("value"), r"\r?\n")).alias("pos", "line"))
    lines = lines.where(F.length("line") > 0)
    fields = F.from_csv(F.col("line"), "name STRING, query STRING, extra STRING",
                        {"escape": '"', "mode": "PERMISSIVE"})
    return lines.select(
        (F.col("pos") + 1).cast("long").alias("line_no"),
        fields["name"].alias("name"),
        # An empty field reads as NULL, like one that is not there.
        F.when(fields["query"].isNull() & F.col("line").rlike(SECOND_FIELD), "").otherwise(fields["query"]).alias("query"),
        fields["extra"].alias("extra"),
    )
