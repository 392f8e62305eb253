"""Python functions over the texts of a table, other columns passing untouched."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

# Types of added columns, by their names in Spark schemas.
TYPES = {"long": pa.int64(), "double": pa.float64(), "binary": pa.binary(), "string": pa.string(),
         "array<struct<start:long,stop:long,tokens:long>>": pa.list_(pa.struct(
             [("start", pa.int64()), ("stop", pa.int64()), ("tokens", pa.int64())]))}


def from_texts(documents: DataFrame, make: Callable[[list], list], added: dict[str, str]) -> DataFrame:
    """(doc_id, added columns): ``make`` gets the texts of a batch and returns a
    list of values per added column."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = make(batch.column("text").to_pylist())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), *(pa.array(v, TYPES[kind]) for v, kind in zip(values, added.values()))],
                names=["doc_id", *added])
    fields = ", ".join(f"{name} {kind}" for name, kind in added.items())
    return documents.select("doc_id", "text").mapInArrow(run, f"doc_id {documents.schema['doc_id'].dataType.simpleString()}, {fields}")


def hits_in_texts(documents: DataFrame, find: Callable[[list], list[tuple]], added: dict[str, str]) -> DataFrame:
    """(doc_id, added columns) of each hit; ``find`` returns hits as the number
    of the text in the batch, then the added values."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at, *values = list(zip(*find(batch.column("text").to_pylist()))) or [()] * (1 + len(added))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").take(pa.array(at, pa.int64())),
                 *(pa.array(v, TYPES[kind]) for v, kind in zip(values, added.values()))], names=["doc_id", *added])
    fields = ", ".join(f"{name} {kind}" for name, kind in added.items())
    return documents.select("doc_id", "text").mapInArrow(run, f"doc_id {documents.schema['doc_id'].dataType.simpleString()}, {fields}")


def keep_texts(documents: DataFrame, keep: Callable[[list], list[bool]]) -> DataFrame:
    """The rows whose text ``keep`` accepts, with all their columns."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = batch.schema.get_field_index("text")
            yield batch.filter(pa.array(keep(batch.column(at).to_pylist()), pa.bool_()))
    return documents.mapInArrow(run, documents.schema)
