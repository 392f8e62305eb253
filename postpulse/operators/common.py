"""Helpers shared by the operators."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import fresh_work_dir

# Largest number of rows and bytes a side may have to be broadcast explicitly.
BROADCAST_ROW_LIMIT = 200_000
BROADCAST_BYTE_LIMIT = 32 * 1024 * 1024


def _row_bytes(df: DataFrame):
    """Approximate size of a row: the bytes of its texts, 8 for any other value."""
    total = F.lit(0)
    for name, kind in df.dtypes:
        column = F.col(f"`{name}`")
        if kind in ("string", "binary"):
            total += F.coalesce(F.octet_length(column), F.lit(0))
        elif kind.startswith(("array", "map", "struct")):
            total += F.coalesce(F.length(column.cast("string")), F.lit(0))
        else:
            total += 8
    return total


def bounded_broadcast(df: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT,
                      max_bytes: int = BROADCAST_BYTE_LIMIT) -> DataFrame:
    """Mark a small dimension side for broadcast after checking its size.

    The check reads at most ``max_rows + 1`` rows and adds up their bytes.  A
    side over either limit is returned unmarked and the join falls back to a
    shuffle join, where adaptive execution can still split skewed partitions.
    """
    rows, held = df.limit(max_rows + 1).agg(F.count(F.lit(1)), F.sum(_row_bytes(df))).first()
    if rows <= max_rows and (held or 0) <= max_bytes:
        return F.broadcast(df)
    return df


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Write rows below the shared checkpoint folder and read them back, so that
    they are computed once and outlive any executor."""
    path = fresh_work_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def row_key(columns: list[str]):
    """128-bit key of a row that tells NULL from every value and one column's
    value from its neighbour's."""
    parts = []
    for name in columns:
        text = F.col(name).cast("string")
        parts.append(F.coalesce(F.concat(F.length(text).cast("string"), F.lit(":"), text), F.lit("-")))
    return F.md5(F.concat_ws(" ", *parts))


def text_key(text) -> list:
    """Two independent 64-bit hashes standing for a text in join and group keys,
    so that long texts are not shuffled just to regroup rows."""
    c = F.col(text) if isinstance(text, str) else text
    return [F.xxhash64(c), F.hash(c).cast("long") * F.lit(4294967296) + F.length(c)]
