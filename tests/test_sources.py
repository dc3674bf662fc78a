"""Readers: declared schemas cast stored types, case-insensitive names, JDBC option checks."""

import datetime as dt
import os

import pytest
from pyspark.sql import types as T

from tidemark.schemas import DEALER_PRICES
from tidemark.sources.tables import conform, read_jdbc, read_table, stored_schema


def test_stored_types_are_cast_to_declared(spark, scratch_dir):
    path = os.path.join(scratch_dir, "p")
    spark.createDataFrame(
        [("a", dt.date(2024, 6, 28), 99.5, dt.datetime(2024, 6, 28, 9))],
        "CUSIP string, dateofindication date, Price double, LoadedAt timestamp",
    ).write.parquet(path)
    out = read_table(spark, path, DEALER_PRICES)
    assert [f.dataType for f in out.schema.fields] == [f.dataType for f in DEALER_PRICES.fields]
    assert out.columns == DEALER_PRICES.fieldNames()
    assert str(out.first().Price) == "99.5000"


def test_stored_schema_follows_a_rewritten_file(spark, scratch_dir):
    path = os.path.join(scratch_dir, "t")
    spark.createDataFrame([(1,)], "a int").write.parquet(path)
    assert stored_schema(spark, path).fieldNames() == ["a"]
    spark.createDataFrame([(1, "x")], "a int, b string").write.mode("overwrite").parquet(path)
    assert stored_schema(spark, path).fieldNames() == ["a", "b"]


def test_conform_can_drop_undeclared_columns(spark):
    df = spark.createDataFrame([(1, 2)], "a long, extra long")
    schema = T.StructType([T.StructField("A", T.LongType())])
    assert conform(df, schema, keep_extra=False).columns == ["A"]


def test_partitioned_jdbc_read_needs_bounds(spark):
    with pytest.raises(ValueError):
        read_jdbc(spark, "jdbc:none://nowhere", "t", partition_column="id", num_partitions=4)
