"""Readers: Parquet extracts and JDBC tables, checked against declared schemas."""

from __future__ import annotations

import datetime as _dt
from collections.abc import Callable, Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.schemas import TABLES


def conform(df: DataFrame, schema: T.StructType, keep_extra: bool = True) -> DataFrame:
    """Check ``df`` against a declared schema.

    Declared columns must be present (matched case-insensitively, like the source database's
    identifiers) and are cast to their declared type when stored differently. Undeclared
    columns follow in their stored order when ``keep_extra`` is set.
    """
    by_lower = {c.lower(): c for c in df.columns}
    missing = [f.name for f in schema.fields if f.name.lower() not in by_lower]
    if missing:
        raise ValueError(f"missing declared columns {missing}; found {df.columns}")
    stored = {f.name: f.dataType for f in df.schema.fields}
    cols = []
    for f in schema.fields:
        src = by_lower[f.name.lower()]
        c = F.col(f"`{src}`")
        if stored[src] != f.dataType:
            c = c.cast(f.dataType)
        cols.append(c.alias(f.name))
    if keep_extra:
        declared = {f.name.lower() for f in schema.fields}
        cols += [F.col(f"`{c}`") for c in df.columns if c.lower() not in declared]
    return df.select(*cols)


# Stored schemas by (path, modification time, length): inferring one reads Parquet footers on
# the driver, which costs more than planning a small query; a changed file gets a new entry.
_STORED_SCHEMAS: dict[tuple[str, int, int], T.StructType] = {}


def _status(spark: SparkSession, path: str):
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).getFileStatus(hpath)


def stamp(spark: SparkSession, path: str) -> tuple[int, int]:
    """Modification time and length of a file or folder: both stay the same until it is replaced."""
    status = _status(spark, path)
    return status.getModificationTime(), status.getLen()


def is_folder(spark: SparkSession, path: str) -> bool:
    """Whether a table is stored as a folder of files."""
    return _status(spark, path).isDirectory()


def stored_schema(spark: SparkSession, path: str) -> T.StructType:
    """The schema a Parquet table is stored with (cached per path and modification stamp)."""
    key = (path, *stamp(spark, path))
    if key not in _STORED_SCHEMAS:
        _STORED_SCHEMAS[key] = spark.read.parquet(path).schema
    return _STORED_SCHEMAS[key]


def read_table(
    spark: SparkSession,
    path: str,
    schema: T.StructType | None = None,
    keep_extra: bool = True,
) -> DataFrame:
    """Read a Parquet table (file or folder), conformed to ``schema`` when given."""
    df = spark.read.schema(stored_schema(spark, path)).parquet(path)
    return conform(df, schema, keep_extra) if schema is not None else df


def shuffle_tasks(rows: DataFrame, per_split: int = 4) -> int:
    """Tasks for a shuffle of whole rows: ``per_split`` for each part that ``rows`` is read in.

    Parts of a table have a bounded size, so a task's share stays the same however large the table is.
    """
    return per_split * rows.rdd.getNumPartitions()


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def load(spark: SparkSession, tables_dir: str, name: str, keep_extra: bool = True) -> DataFrame:
    """Read one of the book's tables from a folder of Parquet extracts by its table name."""
    return read_table(spark, table_path(tables_dir, name), TABLES[name], keep_extra)


def load_all(spark: SparkSession, tables_dir: str, names: Iterable[str]) -> dict[str, DataFrame]:
    return {n: load(spark, tables_dir, n) for n in names}


def read_jdbc(
    spark: SparkSession,
    url: str,
    table: str,
    properties: Mapping[str, str] | None = None,
    partition_column: str | None = None,
    lower_bound: int | None = None,
    upper_bound: int | None = None,
    num_partitions: int | None = None,
    schema: T.StructType | None = None,
) -> DataFrame:
    """Read a table of the source database over JDBC.

    With ``partition_column`` and bounds, Spark opens ``num_partitions`` parallel range reads
    instead of one cursor; filters and column pruning are pushed into the generated SQL.
    """
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table)
    for k, v in (properties or {}).items():
        reader = reader.option(k, v)
    if partition_column is not None:
        if lower_bound is None or upper_bound is None or not num_partitions:
            raise ValueError("partitioned JDBC reads need bounds and a partition count")
        reader = (
            reader.option("partitionColumn", partition_column)
            .option("lowerBound", str(lower_bound))
            .option("upperBound", str(upper_bound))
            .option("numPartitions", str(num_partitions))
        )
    df = reader.load()
    return conform(df, schema) if schema is not None else df


def read_query(
    spark: SparkSession,
    sql: str,
    url: str | None = None,
    properties: Mapping[str, str] | None = None,
    args: Mapping[str, object] | None = None,
) -> DataFrame:
    """Use the result of a SQL statement as a table.

    With ``url`` the statement runs in the source database (JDBC ``query`` option); otherwise it
    runs in Spark over registered views, with ``args`` bound as named parameters (``:as_of``)
    rather than pasted into the text.
    """
    if url is None:
        return spark.sql(sql, args=dict(args or {}))
    if args:
        raise ValueError("bind parameters are only supported for Spark SQL statements")
    reader = spark.read.format("jdbc").option("url", url).option("query", sql)
    for k, v in (properties or {}).items():
        reader = reader.option(k, v)
    return reader.load()


def query_as_of(spark: SparkSession, sql: str, as_of: _dt.date, **tables: DataFrame) -> DataFrame:
    """Run a Spark SQL statement with the run date bound as ``:as_of``.

    ``tables`` are the frames that the statement names in braces, such as ``{marks}``.
    """
    return spark.sql(sql, args={"as_of": as_of}, **tables)


def for_each_feed(
    feeds: Mapping[str, DataFrame], op: Callable[[DataFrame], DataFrame]
) -> dict[str, DataFrame]:
    """Apply one lazy plan to several feeds, keeping results separate by feed name."""
    return {name: df.transform(op) for name, df in feeds.items()}
