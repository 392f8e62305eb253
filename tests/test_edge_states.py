"""Table states and values that once went wrong: long chains, quiet streams,
split dates, odd numbers, empty fields and repeated reports."""

import pytest

from postpulse import schemas
from postpulse.functions.convert import millis_text_to_timestamp
from postpulse.operators.common import row_key
from postpulse.operators.components import component_labels
from postpulse.sources.catalog import read_catalog_csv
from postpulse.sources.tables import append_table, create_layer_tables, is_partitioned_by, read_table


def test_a_long_chain_is_one_component(spark):
    chain = [(i * 7919 % 300, (i + 1) * 7919 % 300) for i in range(299)]
    got = component_labels(spark.createDataFrame([*chain, (900, 901), (5, 5)], "a long, b long")).collect()
    assert {r.node: r.label for r in got} == {**{i: 0 for i in range(300)}, 900: 900, 901: 900}
    assert len(got) == 302


def raw_rows(spark, rows):
    """Raw posts made up for the test from (id, likes, ingest date)."""
    df = spark.createDataFrame(rows, "id string, nlikes string, _data_ingest_date string")
    known = {"id", "nlikes"}
    return df.selectExpr(*[c if c in known else "cast(_data_ingest_date as date) _data_ingest_date"
                           if c == "_data_ingest_date" else f"cast(null as string) {c}" for c in schemas.RAW_COLUMNS])


def test_only_decimal_text_is_a_time(spark):
    texts = ["1772395873107.0", "1772395873107", " 12 ", "12d", "0x1p3", "nan", "", None, "1e3"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] is not None for r in df.select(millis_text_to_timestamp("t")).collect()]
    assert got == [True, True, True, False, False, False, False, False, True]


def test_row_key_tells_null_columns_apart(spark):
    df = spark.createDataFrame([(5, None), (None, 5), (5, 5)], "a long, b long")
    assert df.select(row_key(["a", "b"])).distinct().count() == 3


def test_empty_catalog_query_is_not_missing(spark, scratch):
    with open(f"{scratch}/searches.csv", "w", encoding="utf-8") as file:
        file.write("one,game one\ntwo,\nthree\n")
    got = {r.name: r.query for r in read_catalog_csv(spark, f"{scratch}/searches.csv").collect()}
    assert got == {"one": "game one", "two": "", "three": None}


def test_rows_appended_to_an_empty_table_are_split_by_date(spark, scratch):
    create_layer_tables(spark, scratch)
    for _ in range(2):
        append_table(raw_rows(spark, [("1", "1", "2026-03-02")]), f"{scratch}/raw_posts.parquet", schemas.RAW,
                     "_data_ingest_date")
    assert is_partitioned_by(spark, f"{scratch}/raw_posts.parquet", "_data_ingest_date")
    assert read_table(spark, scratch, "raw_posts").count() == 2
