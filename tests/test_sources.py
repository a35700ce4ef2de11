"""Readers and writers: save modes, CSV and JSON round trips, schema-on-read."""

import pytest
from pyspark.sql import types as T

from tradelens.operators.clean import sanitize_columns
from tradelens.sources.files import (
    materialize,
    read_csv,
    read_json,
    read_with_schema,
    write_csv,
    write_json,
    write_parquet,
)

# Made-up rows with awkward text: quotes, commas, line breaks, padding, '' and NULL.
ROWS = [(1, 'say "hi", ok', "  padded  "), (2, "two\nlines", ""), (3, None, "x,y"), (4, "", None)]
SCHEMA = "id long, a string, b string"


def test_save_modes(spark, scratch):
    df = spark.createDataFrame(ROWS, SCHEMA)
    path = f"{scratch}/t"
    write_parquet(df, path, "error")
    with pytest.raises(Exception):
        write_parquet(df, path, "error")
    calls = []

    def build():
        calls.append(1)
        return df.limit(1)

    assert materialize(spark, path, build, "reuse").count() == 4
    assert calls == []
    assert materialize(spark, path, build, "overwrite").count() == 1
    assert calls == [1]
    with pytest.raises(ValueError):
        write_parquet(df, path, "append")


def test_csv_round_trip_keeps_text(spark, scratch):
    df = spark.createDataFrame(ROWS, SCHEMA)
    write_csv(df, f"{scratch}/csv")
    back = read_csv(spark, f"{scratch}/csv", T._parse_datatype_string(SCHEMA))
    assert sorted(back.collect()) == sorted(df.collect())


def test_json_round_trip_omits_nulls(spark, scratch):
    df = spark.createDataFrame(ROWS, SCHEMA)
    write_json(df, f"{scratch}/json")
    text = "".join(r.value for r in spark.read.text(f"{scratch}/json").collect())
    assert "null" not in text
    back = read_json(spark, f"{scratch}/json", T._parse_datatype_string(SCHEMA))
    assert sorted(back.collect()) == sorted(df.collect())


def test_sanitize_columns_rules(spark):
    df = spark.createDataFrame([(1, 2, 3)], "`a (b)` int, `c;d` int, `e f` int")
    assert sanitize_columns(df).columns == ["a_b", "cd", "e_f"]
    with pytest.raises(ValueError):
        sanitize_columns(spark.createDataFrame([(1, 2)], "`a b` int, `a_b` int"))
    with pytest.raises(ValueError):
        sanitize_columns(spark.createDataFrame([(1,)], "`()` int"))


def test_read_with_schema_keeps_values_and_pads(spark, scratch):
    spark.createDataFrame([(1, 2.5)], "`my id` long, price double").write.parquet(f"{scratch}/p")
    schema = T.StructType([T.StructField("my_id", T.LongType()), T.StructField("price", T.DoubleType()),
                           T.StructField("quantity", T.IntegerType())])
    assert read_with_schema(spark, schema, f"{scratch}/p").collect()[0] == (1, 2.5, None)
